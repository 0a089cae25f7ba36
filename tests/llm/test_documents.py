"""Document operators against brute-force versions. All texts, ids and personal data
here are made up for the tests."""

import os
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from viewership.llm import (byte_pairs, mixing, near_duplicates, pseudonyms, quality, repeated_lines,
                            repeated_passages, token_files)

WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, source string, kept string, spans int"


def words(text):
    return re.findall(WORD, text or "")


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages and lines, repeats, and odd rows."""
    random.seed(5)
    vocabulary = ["".join(random.choices("abcdeé", k=random.randint(1, 7))) for _ in range(400)]
    def prose(n):
        return " ".join(random.choices(vocabulary, k=n))
    passage, line = prose(40), "This line stands in very many of the documents"
    texts = [prose(random.randint(1, 150)) for _ in range(30)]
    texts += [texts[3]] * 4 + [texts[4] + " end", "Start " + texts[5], texts[6].replace(" a", " b", 1)]
    texts += [f"{prose(20)} {passage}\t{prose(9)}" for _ in range(6)]
    texts += [f"{prose(5)}\n  {line.upper() if i % 2 else line}\n{prose(5)}" for i in range(8)]
    texts += [prose(30) + "\n" + prose(3) + "\n" + " x y z" * 30, None, "", " \n\t ", "one", "one two", "| # | " * 20, prose(20000)]
    out = [(i * 3, t, ["a", "b", None][i % 3] if i % 4 else "hot", "clash", 1) for i, t in enumerate(texts)]
    return out + [out[7], (None, texts[8], None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


def test_long_words_of_two_letters_differ(spark):
    """Words whose letters alternate so that plain polynomial hashes of them are equal."""
    flips = [bin(i).count("1") % 2 for i in range(2048)]
    texts = ["".join("ab"[f ^ turn] for f in flips[:n]) for n in (64, 1024, 2048) for turn in (0, 1)]
    table = spark.createDataFrame([(i, t.upper() if i == 5 else t) for i, t in enumerate(texts + texts[5:])], "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(table).collect()
    assert {r.doc_id: r.component_id for r in found} == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 5}


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80), (2, 50)])
def test_near_duplicate_groups(docs, rows, size, percent):
    sets = {}
    for i, text, *_ in rows:
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        if i is not None:
            sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = near_duplicates.near_duplicate_groups(docs, near_duplicates.Similarity(size, percent), chunk=3).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == {
        (i, len(s), group[i]) for i, s in sets.items()}
    assert [r.component_id for r in found if r.doc_id is None] == [None]


def test_sketch_grows_with_the_texts(spark):
    sizes = [repeated_passages.sketch_bits_for(spark.range(n).select(F.repeat(F.lit("word "), 20000).alias("text")))
             for n in (0, 20_000, 200_000)]
    assert sizes == [27, 28, 30]


def test_repeated_passages(docs, rows):
    seen, want = {}, {}
    for i, text, *_ in sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0)):
        w, covered = words(text), set()
        for k in range(len(w) - 19):
            if seen.setdefault(tuple(w[k:k + 20]), (i, k)) != (i, k):
                covered |= set(range(k, k + 20))
        want[i] = (len(w), len(covered), " ".join(x for k, x in enumerate(w) if k not in covered))
    found = repeated_passages.without_repeated_passages(docs, sketch_bits=21).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == want


def test_shared_lines(docs, rows):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    holders = defaultdict(set)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(-1 if i is None else i)
    found = repeated_lines.without_shared_lines(docs).collect()
    assert len(found) == len(rows) and sum(r.n_dropped for r in found) >= 7  # the planted line is in eight documents
    for r in found:
        lines = (r.text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == r.doc_id]
        assert (r.n_lines, r.n_dropped, r.kept_text) == (len(lines), len(lines) - len(kept), "\n".join(kept))


def test_quality_measures_and_order(docs, rows):
    found = quality.judge(docs, measures=tuple(quality.MEASURES)).collect()
    assert len(found) == len(rows)
    for r in found:
        text, w = r.text or "", words(r.text)
        runs = Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        repeated = {j for k in range(len(w) - 4) if runs[tuple(w[k:k + 5])] > 1 for j in range(k, k + 5)}
        lines = [x for x in text.split("\n") if words(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.kept is not bool(len(w) < 10 or 5 * len(repeated) > len(w) or 10 * r.n_symbols > len(w)
                                  or 20 * r.n_dup_lines > len(w) or not 2 * len(w) <= r.word_chars <= 15 * len(w))
    assert set(quality.cascade_order(docs, fraction=1.0)) == set(quality.RULES)


def test_mix_meets_its_targets(docs, rows):
    found = mixing.mix_sizes(docs, block_words=16, shards=4).collect()
    assert len(found) == len(rows) and sorted(map(repr, found)) == sorted(
        map(repr, mixing.mix_sizes(docs.repartition(5), block_words=16, shards=4).collect()))
    taken, target = Counter(), {}
    for r in found:
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source_size] += r.taken
        target[r.source_size] = r.target
    assert len(target) == 4 and all(abs(taken[s] - t) <= 1 for s, t in target.items())
    assert sum(target.values()) == pytest.approx(sum(r.size for r in found))
    texts = mixing.mix_texts(docs, block_words=16, shards=4)
    assert texts.columns == [*docs.columns, "output_shard"]


def test_slots_are_permutations(spark):
    targets = spark.createDataFrame([("=a", 1003 * 16 + 5, 2.5 * (1003 * 16 + 5)), ("=b", 7, 21.0), ("=c", 16, 0.0)],
                                    "source_key string, source_size long, target double")
    passes = defaultdict(list)
    for r in mixing.draw_slots(targets, 16, 8, 1).orderBy("slot").collect():
        passes[r.source_key, r["pass"]].append((r.block, r.words))
    full = passes["=a", 0]
    assert sorted(b for b, _ in full) == list(range(1004)) and full != sorted(full) and full != passes["=a", 1]
    assert len({b for b, _ in passes["=a", 2]}) == len(passes["=a", 2])
    assert sum(n for (s, _), v in passes.items() if s == "=a" for _, n in v) == 40133  # 40132.5 rounded up
    assert [passes["=b", i] for i in range(3)] == [[(0, 7)]] * 3


def test_pseudonyms_keep_formats(spark):
    # Invented numbers; the card numbers have valid check digits, 1234567890123456 has not.
    text = ("4080250821787625 4080-2508-2178-7625 +1 (714) 555-9345 10.20.30.40 2024-02-29 29.02.2024 12/31/1999 "
            "a.b@c.example.com 4bb0c75cc3b0398440b6ca30dd75e60ee4a65a87 999.1.1.1 1234567890123456 2024-13-45 v1.2 17")
    table = spark.createDataFrame([(1, text), (2, None), (3, "clean text"), (4, "x 4080250821787625"), (5, "")], "n_found long, text string")
    found = [r.text for r in pseudonyms.pseudonymise(table, "key").collect()]
    before, after = text.split(), found[0].split()
    assert after[-5:] == before[-5:] and not set(before[:-5]) & set(after[:-5]) - {"+1"}
    assert [re.sub("[0-9]", "9", x) for x in after[:5]] == [re.sub("[0-9]", "9", x) for x in before[:5]]
    assert after[0] == after[1].replace("-", "") and found[3] == f"x {after[0]}"
    digits = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(after[0]))]
    assert sum(d - 9 * (d > 9) for d in digits) % 10 == 0
    year, month, day = after[6].split("-")
    assert after[7] == f"{day}.{month}.{year}"
    assert found[1:3] == [None, "clean text"] and found[4] == ""


def test_pseudonyms_of_neighbouring_numbers(spark):
    # Invented numbers; both card numbers have valid check digits.
    cards = ["4080250821787625", "4080 2508 2178 7625", "4080-2508-2178-7625", "40802508 21787625", "378282246310005", "3782 822463 10005"]
    others = ["10.20.30.40", "100.20.30.40", "714-555-9345", "2024-02-29", "a.b@c.example.com"]
    plain = ["123", "12/27", "12", "7", "1999"]
    pairs = [(a, b) for a in cards for b in cards + others + plain] + [(a, b) for a in others for b in others + plain]
    pairs += [(b, a) for a, b in pairs]
    mails = ["4080250821787625@c.example.com", "x-4080250821787625.y@c.example.com", "x@4080250821787625.example.com"]
    texts = cards + others + plain + mails + [f"{a} {b}" for a, b in pairs]
    table = spark.createDataFrame(list(enumerate(texts)), "i long, text string").repartition(4)
    found = {texts[r.i]: r.text for r in pseudonyms.pseudonymise(table, "key").collect()}
    assert all(found[x] != x for x in cards + others) and all(found[x] == x for x in plain)
    assert all(re.fullmatch("user-[0-9a-f]{12}@example.invalid", found[x]) for x in mails)
    wrong = [(a, b, found[f"{a} {b}"]) for a, b in pairs if found[f"{a} {b}"] != f"{found[a]} {found[b]}"]
    assert not wrong


def test_pseudonyms_of_other_spellings(spark):
    # Invented values. Each row holds one value in two spellings, which stay linked.
    pairs = [("2024-02-29", "2024/02/29"), ("2024-02-29", "2024-02-29T10:00:00"), ("+1 714-555-9345", "+17145559345"),
             ("+49 301 555 9345", "+493015559345"), ("+353 21 555 9345", "+353215559345")]
    secret = "4BB0C75CC3B0398440B6CA30DD75E60EE4A65A87"
    table = spark.createDataFrame([(i, x) for i, pair in enumerate(pairs) for x in pair] + [(99, secret)], "i long, text string")
    found = {}
    for r in pseudonyms.pseudonymise(table, "key").collect():
        found.setdefault(r.i, []).append(r.text)
    for i, (a, b) in enumerate(pairs):
        digits = [re.sub("[^0-9]", "", x.split("T")[0]) for x in found[i]]
        assert found[i][0] != a and digits[0] == digits[1] and [re.sub("[0-9]", "9", x) for x in found[i]] == [re.sub("[0-9]", "9", x) for x in (a, b)]
    assert found[1][1].endswith("T10:00:00") and found[2][1].startswith("+1") and found[4][1].startswith("+353")
    assert found[99][0] != secret and re.fullmatch("[0-9A-F]{40}", found[99][0])


def test_date_pseudonyms_are_one_to_one(spark):
    days = spark.range(3000).select(F.date_format(F.date_add(F.lit("1990-01-01").cast("date"), F.col("id").cast("int")), "yyyy-MM-dd").alias("text"))
    assert pseudonyms.pseudonymise(days, "key").select("text").distinct().count() == 3000


def test_byte_pairs_equal_the_library(docs, rows):
    path = byte_pairs.default_rank_path()
    with open(path, "rb") as f:
        own = byte_pairs.BytePairs(f.read())
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=own.ranks, special_tokens={})
    texts = ["a" * 3000, " " * 700, "".join(random.Random(3).choices("etaoinshr", k=2500)), "don't 12345   é漢字🙂\x1c!"]
    assert [np.frombuffer(x, "<i4").tolist() for x in own.encode(texts)] == [library.encode_ordinary(t) for t in texts]
    encoded = byte_pairs.encode_texts(docs.withColumn("copy", F.col("text")), path)
    found = byte_pairs.decode_tokens(encoded, path).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.token_ids == library.encode_ordinary(r["copy"] or "") and r.decoded == (r["copy"] or "").encode()


def test_token_files_round_trip(docs, rows, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = token_files.write_token_files(docs, str(tmp_path), path)
    found = token_files.read_token_files(files, str(tmp_path)).orderBy("start").collect()
    library, start = Tokenizer.from_file(path), 0
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    assert len(found) == len(rows)
    for r, (i, text, *_) in zip(found, ordered):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert (r.doc_id, r.start, np.frombuffer(r.token_ids, "<u4").tolist()) == (i, start, ids)
        start += len(ids)


def test_packed_numbers():
    numbers = np.array([0, 255, 256, 65535, 65536, 2 ** 24, 2 ** 32 - 1], dtype=np.uint32)
    for n in range(len(numbers) + 1):
        assert token_files.unpack(*token_files.pack(numbers[:n]), n).tolist() == numbers[:n].tolist()


def test_empty_tables(docs, tmp_path):
    empty = docs.where("false")
    path = byte_pairs.default_rank_path()
    for found in (near_duplicates.near_duplicate_groups(empty), repeated_passages.without_repeated_passages(empty, sketch_bits=21),
                  repeated_lines.without_shared_lines(empty), quality.judge(empty), mixing.mix_sizes(empty), mixing.mix_texts(empty),
                  pseudonyms.pseudonymise(empty, "key"), byte_pairs.decode_tokens(byte_pairs.encode_texts(empty, path), path)):
        assert found.count() == 0


def test_lines_are_probed_over_many_tasks(spark):
    # Made-up documents with one line each that nobody shares, and one that all share.
    own = [(i, f"{i} is a line of this document and of no other one\nthis line stands in every single document of them") for i in range(3000)]
    docs = spark.createDataFrame(own, "doc_id long, text string").repartition(4)
    small = repeated_lines.shared_lines(docs, probe_rows=500)
    assert small.count() == 2999
    lines = docs.select("doc_id", "text").mapInArrow(repeated_lines._document_lines(40), repeated_lines.LINES)
    assert repeated_lines.shared_line_index(lines, 6000, 5, 1_000_000, 500).first()["slices"] >= 12
