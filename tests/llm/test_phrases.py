"""Phrase mining against a count of every phrase in plain Python."""

import random
import re
from collections import Counter

import numpy as np

from viewership.llm import phrases

SCHEMA = "lang string, text string, symbol int, phrase string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, max_words, min_count, top):
    counts, total = {}, Counter()
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            own.update(tuple(words[i:i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1))
    out = []
    for lang, own in counts.items():
        frequent = [p for p, a in own.items() if len(p) > 1 and a >= min_count]
        covered = {p[i:i + n] for p in frequent for n in range(2, len(p)) for i in range(len(p) - n + 1)
                   if 100 * own[p] >= 50 * own[p[i:i + n]]}
        ranked = []
        for p in set(frequent) - covered:
            score, k = min((10**6 * own[p]**2 // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -own[p], " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -score)
                for i, (score, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def made_up_rows():
    """Invented texts: few words, so that many phrases are frequent and tie."""
    pick = random.Random(5)
    words = ["New", "york", "the", "city", "é", "İx", "of", "a\x00b"]
    rows = [(pick.choice(["en", "de", None]), "".join(pick.choice(words) + pick.choice([" ", " ", "\t", ", ", "\n", "  "])
                                                      for _ in range(pick.randrange(40)))) for _ in range(150)]
    return rows + rows[:20] + [("en", None), ("en", ""), ("fr", " ,; "), ("en", "new york " * 3000)]


def test_phrases_match_brute_force(spark, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    for max_words, top in ((3, 2000), (4, 7)):
        got = sorted(tuple(r) for r in phrases.collocations(docs, max_words, 10, top).collect())
        assert got == expected(rows, max_words, 10, top)
    # With room for few symbols, and small slices of text, the counts are the same.
    monkeypatch.setattr(phrases, "SLICE_BYTES", 300)
    got = sorted(tuple(r) for r in phrases.collocations(docs, 3, 10, 2000, frequent=3).collect())
    assert got == expected(rows, 3, 10, 2000)


def test_empty_table_has_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_dense_and_sparse_tiles_count_alike():
    draw = np.random.default_rng(3)
    a, b = (np.append(draw.integers(0, 90, 200_000), draw.integers(0, 10_000, 20_000)) for _ in range(2))
    got = {(x, y): n for x, y, n in zip(*map(np.ndarray.tolist, phrases.count_pairs(a, b)))}
    assert got == Counter(zip(a.tolist(), b.tolist()))
