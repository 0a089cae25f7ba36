"""Phrases whose words stand together more often than their parts suggest.

Phrases grow level by level: two neighbouring words make a pair, two neighbouring pairs
that share a word make a phrase of three, and so on. At each level

1. every task numbers the symbols of the level before (words, pairs, ...) by their
   frequency, so that common ones have small numbers;
2. the table of neighbours is cut into tiles of numbers. Well-filled tiles are counted by
   direct address, in a dense array with a cell for each pair; all others as a sorted list
   of coordinates;
3. counts are summed over all tasks, and what is frequent is ranked anew for the next level.

A phrase can't be more frequent than its parts, so neighbours of which one is known to be
rare are left out. Symbols are 64-bit hashes; texts of phrases are put together from
the words at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewership.llm.batches import small_batches
from viewership.llm.words import mix
from viewership.session import checkpoint_root

HELD_BYTES = 1 << 24   # text a task gathers before it counts
SLICE_BYTES = 1 << 22  # text counted at once
TILE = 512             # numbers along one side of a tile
RANKED_PARTS = 64
TILES = 8              # tiles along one side of the region that can be dense
# Lower-case letters, line feeds for all ends of pieces, and blanks for tabs.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\v\f\r\t", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" ")


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Plain text of one language at a time, cut only where pieces end."""
    held: dict[str, list[bytes]] = {}
    size: dict[str, int] = {}

    def release(lang: str) -> Iterator[tuple[str, bytes]]:
        text = b"\n".join(held.pop(lang)).translate(_PLAIN)
        del size[lang]
        at = 0
        while at < len(text):
            end = text.rfind(b"\n", at, at + SLICE_BYTES) if len(text) > at + SLICE_BYTES else len(text)
            end = end if end >= 0 else text.find(b"\n", at)
            end = end if end >= 0 else len(text)
            yield lang, text[at:end]
            at = end + 1

    for batch in batches:
        langs = pc.fill_null(batch["lang"], "und").to_pylist()
        for lang, text in zip(langs, batch["text"].cast(pa.binary())):
            if text.is_valid:
                held.setdefault(lang, []).append(text.as_py())
                size[lang] = size.get(lang, 0) + len(held[lang][-1]) + 1
        while sum(size.values()) >= HELD_BYTES:
            yield from release(max(size, key=size.get))
    for lang in list(held):
        yield from release(lang)


@dataclass
class Tokens:
    """Words of a text: a number for each place, the distinct words by number, and the
    piece that each place lies in."""

    codes: np.ndarray
    words: pa.Array
    piece: np.ndarray

    @classmethod
    def of(cls, text: bytes) -> Tokens:
        data = np.frombuffer(text, dtype=np.uint8)
        solid = (data != 32) & (data != 10)
        edges = np.flatnonzero(np.diff(solid, prepend=False, append=False))
        start, end = edges[::2], edges[1::2]
        offsets = np.append(0, np.cumsum(end - start))
        words = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(data[solid])]).dictionary_encode()
        return cls(np.asarray(words.indices), words.dictionary, np.searchsorted(np.flatnonzero(data == 10), start))

    def hashes(self, lang: str) -> np.ndarray:
        """One symbol for each distinct word; languages have symbols of their own."""
        seed = xxhash.xxh3_64_intdigest(lang)
        return np.array([xxhash.xxh3_64_intdigest(w, seed) for w in self.words.to_pylist()], dtype=np.uint64)


def _joined(head: np.ndarray, tail: np.ndarray) -> np.ndarray:
    """The symbol of two neighbours."""
    return mix(mix(head) * np.uint64(3) + tail)


@dataclass
class Frequent:
    """Symbols of one level in ascending order with their frequency rank. If `complete`,
    all others are rare."""

    symbols: np.ndarray
    rank: np.ndarray
    complete: bool

    def ranks(self, symbols: np.ndarray) -> np.ndarray:
        """Ranks; known rare symbols have -1, unknown ones a rank behind all others."""
        other = -1 if self.complete else len(self.symbols)
        if not len(self.symbols):
            return np.full(len(symbols), other)
        at = np.searchsorted(self.symbols, symbols)
        at[at == len(self.symbols)] = 0
        return np.where(self.symbols[at] == symbols, self.rank[at], other)


def count_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of numbers and how often each occurs."""
    out = []
    tile = np.where((a < TILE * TILES) & (b < TILE * TILES), a // TILE * TILES + b // TILE, TILES * TILES)
    filled = np.bincount(tile, minlength=TILES * TILES + 1)[:-1]
    sparse = np.ones(len(a), dtype=bool)
    for t in np.flatnonzero(filled * 8 >= TILE * TILE):
        own = tile == t
        sparse &= ~own
        counts = np.bincount(a[own] % TILE * TILE + b[own] % TILE)
        cells = np.flatnonzero(counts)
        out.append((cells // TILE + t // TILES * TILE, cells % TILE + t % TILES * TILE, counts[cells]))
    a, b = a[sparse], b[sparse]
    side = int(b.max()) + 1 if len(b) else 1
    cells, counts = np.unique(a * side + b, return_counts=True)
    out.append((cells // side, cells % side, counts))
    return tuple(np.concatenate(x) for x in zip(*out))


def count_words(docs: DataFrame) -> DataFrame:
    """lang, word, symbol and n of all words, and for each lang a row without a word that
    counts them all."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in _by_language(batches):
            tokens = Tokens.of(text)
            words = pa.concat_arrays([tokens.words.cast(pa.large_string()).cast(pa.string()), pa.nulls(1, pa.string())])
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(words)), words, pa.array(np.append(tokens.hashes(lang), np.uint64(0)).view(np.int64)),
                pa.array(np.append(np.bincount(tokens.codes, minlength=len(words) - 1), len(tokens.codes)))],
                ["lang", "word", "symbol", "n"])

    return (docs.mapInArrow(run, "lang string, word string, symbol long, n long")
            .groupBy("lang", "word", "symbol").agg(F.sum("n").alias("n")))


def count_neighbours(docs: DataFrame, level: int, known: Frequent) -> DataFrame:
    """head, tail and n of all neighbouring symbols of a level that may both be frequent."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in _by_language(batches):
            tokens = Tokens.of(text)
            symbols, codes = tokens.hashes(lang), tokens.codes
            for _ in range(level - 1):
                symbols, codes = np.unique(_joined(symbols[codes[:-1]], symbols[codes[1:]]), return_inverse=True)
            rank = shared.value.ranks(symbols)
            order = np.argsort(rank, kind="stable")
            number = np.empty(len(order), dtype=np.int64)
            number[order] = np.arange(len(order))
            use = rank[codes] >= 0
            use = use[:-1] & use[1:] & (tokens.piece[level:] == tokens.piece[:max(len(tokens.piece) - level, 0)])
            head, tail, n = count_pairs(number[codes[:-1][use]], number[codes[1:][use]])
            names = symbols[order].view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(names[head]), pa.array(names[tail]), pa.array(n)], ["head", "tail", "n"])

    return docs.mapInArrow(run, "head long, tail long, n long").groupBy("head", "tail").agg(F.sum("n").alias("a"))


def most_frequent(phrases: DataFrame, limit: int) -> Frequent:
    """The symbols of the about `limit` most frequent phrases (symbol, a)."""
    n = phrases.count()
    if n > limit:
        least = phrases.agg(F.percentile_approx("a", 1 - limit / n)).first()[0]
        phrases = phrases.where(F.col("a") > least)
    rows = phrases.select("symbol", "a").toArrow()
    symbols, a = np.asarray(rows["symbol"]).view(np.uint64), np.asarray(rows["a"])
    rank = np.empty(len(a), dtype=np.int64)
    rank[np.lexsort((symbols, -a))] = np.arange(len(a))
    order = np.argsort(symbols)
    return Frequent(symbols[order], rank[order], n <= limit)


def _with_symbol(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        head, tail = (np.asarray(batch[c]).view(np.uint64) for c in ("head", "tail"))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_joined(head, tail).view(np.int64))],
                                         [*batch.schema.names, "symbol"])


def _longer(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """Frequent neighbours with their words and the counts of all their beginnings (`firsts`) and
    ends (`lasts`), shortest first."""
    head = parts.select(F.col("symbol").alias("head"), "lang", F.col("phrase").alias("start"), "firsts", F.col("a").alias("l"))
    tail = parts.select(F.col("symbol").alias("tail"), "word", "lasts", F.col("a").alias("r"))
    return (pairs.mapInArrow(_with_symbol, "head long, tail long, a long, symbol long").join(head, "head").join(tail, "tail")
            .select("lang", F.concat_ws(" ", "start", "word").alias("phrase"), "word", "symbol", "a", "head", "tail",
                    F.concat("firsts", F.array("l")).alias("firsts"), F.concat("lasts", F.array("r")).alias("lasts")))


def _weakest_cut(words: int) -> Column:
    """score, k, l and r of the cut with the lowest score. Decimals hold the products."""
    wide = lambda c: c.cast("decimal(38,0)")
    cuts = []
    for k in range(1, words):
        left, right = F.col("firsts")[k - 1], F.col("lasts")[words - k - 1]
        score = F.call_function("div", wide(F.lit(1_000_000)) * wide(F.col("a")) * wide(F.col("a")), wide(left) * wide(right))
        cuts.append(F.struct(score.cast("long").alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r")))
    return F.array_min(F.array(*cuts))


def collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, top: int = 2000,
                 covered_percent: int = 50, frequent: int = 1 << 21) -> DataFrame:
    """The best phrases of each lang of `docs` (text, lang, any others): lang, rank, phrase,
    a, l, r, n, score.

    A-Z are read as a-z. Texts are cut into pieces at `.,;:!?` and line ends, and phrases
    of 2 to max_words words are counted within pieces, overlaps included. `a` is the
    phrase's count, at least min_count; `l` and `r` are those of its two parts at the cut
    with the lowest score, a * a / (l * r) in millionths; `n` counts all words of the lang.
    A phrase is left out if a longer one that holds it has covered_percent of its count.
    `top` phrases are ranked by score, count and text. A null lang is `und`; null and empty
    texts have no words. Without frequent phrases there are no rows.

    At most about `frequent` symbols of a level are sent to every worker. Others are counted
    all the same: then more pairs go through the shuffle.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    small_batches(spark)
    docs = docs.select(F.col("text").cast("string"), F.col("lang").cast("string"))
    counted = count_words(docs).where(F.col("word").isNull() | (F.col("n") >= min_count)).checkpoint()
    totals = counted.where("word IS NULL").select("lang", "n")
    none = F.array().cast("array<long>")
    levels = [counted.where("word IS NOT NULL").select(
        "lang", F.col("word").alias("phrase"), "word", "symbol", F.col("n").alias("a"), none.alias("firsts"), none.alias("lasts"))]
    for level in range(1, max_words):
        pairs = count_neighbours(docs, level, most_frequent(levels[-1], frequent)).where(F.col("a") >= min_count)
        levels.append(_longer(pairs.checkpoint(), levels[-1]).checkpoint())
    found = []
    for words in range(2, max_words + 1):
        phrases = levels[words - 1]
        if words < max_words:
            # What is inside any longer phrase is also inside one that has a single word more.
            longer = levels[words]
            held = (longer.select(F.col("head").alias("symbol"), "a").unionByName(longer.select(F.col("tail").alias("symbol"), "a"))
                    .groupBy("symbol").agg(F.max("a").alias("longer")))
            phrases = phrases.join(held, "symbol", "left").where(
                F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a")))
        found.append(phrases.select("lang", "phrase", "a", _weakest_cut(words).alias("cut")))
    for more in found[1:]:
        found[0] = found[0].unionByName(more)
    # The best of each part of a language first, so that no task ranks all of its phrases.
    ranked = found[0].withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS)))
    for group in (["lang", "part"], ["lang"]):
        best = Window.partitionBy(*group).orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return (ranked.join(totals, "lang")
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language of `documents`."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet"))
