"""Benchmark windows in documents against a search at every word."""

import random
import re

from viewership.llm import decontamination

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def expected(docs, items, window):
    windows = {}
    for item, text in items:
        words = words_of(text)
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(item)
    out = []
    for doc, text in docs:
        words, hit, found = words_of(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[tuple(words[i:i + size])]
        out.append((doc, len(words), len(hit), sorted(str(i) for i in found - {None})))
    return sorted(out, key=repr)


def made_up_tables():
    """Invented items of 0 to 25 words, and documents that quote them in part."""
    pick = random.Random(8)
    word = lambda: pick.choice(["Red", "blue", "ÄB", "äb", "x1", "the", "the", "K"])
    items = [(i, " ".join(word() for _ in range(size))) for i, size in enumerate([0, 1, 3, 4, 5, 9, 10, 11, 25, 25])]
    items += [items[8], (None, "only - the - last"), (77, None), (78, items[7][1].upper())]
    docs = []
    for i in range(80):
        quoted = pick.choice(items)[1] or ""
        cut = pick.randrange(12) if i % 2 else 0
        docs.append((i, " ".join(word() for _ in range(pick.randrange(30))) + "; " + quoted[cut:] + ". " + word()))
    return docs + [docs[3], (3, "another text of id 3"), (None, docs[5][1]), (91, None), (92, ""), (93, (items[9][1] + "\n") * 400)], items


def test_hits_match_brute_force(spark, monkeypatch):
    docs, items = made_up_tables()
    left = spark.createDataFrame([(*d, "x", 0) for d in docs], "doc_id long, text string, window string, n_words int")
    right = spark.createDataFrame([(*i, "y") for i in items], "item_id long, text string, doc_id string")
    for rows_sent in (1_000_000, 0):  # with and without sending the benchmark to every worker
        monkeypatch.setattr(decontamination, "SENT_ROWS", rows_sent)
        found = decontamination.contamination(left, right, window=10).select("doc_id", "n_words", "n_hit", "items")
        assert sorted((tuple(r) for r in found.collect()), key=repr) == expected(docs, items, 10)


def test_documents_without_a_benchmark_are_clean(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in decontamination.contamination(docs, none).collect()] == [(1, 2, 0, 0, [])]
    assert decontamination.contamination(docs.limit(0), spark.createDataFrame([(1, "some")], none.schema)).count() == 0
