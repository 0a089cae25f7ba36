"""Groups of documents whose word shingles overlap almost fully (Jaccard join).

1. Documents are split into blocks that no link crosses. The space of shingle
   hashes is cut into one segment more than two linked documents can differ in
   shingles, so they agree on all shingles of some segments. Of these, each document
   may leave out its most common ones, as long as one is sure to be left; so passages
   that many documents quote join nothing. Documents that share one of the other
   segments are joined, and the connected components are the blocks.
2. Inside a block a signature tree finds the linked pairs. Its nodes hold the
   OR-combined bitmaps of their documents' shingles and the range of their sizes.
   Two nodes are visited together only if some pair below them can still overlap
   enough; pairs of leaves are compared exactly.
3. The components of the links are the groups.

Documents with equal shingle sets are one entry from the start. A block of more
than `chunk` entries is searched in pairs of chunks, each by a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewership.llm.batches import small_batches
from viewership.llm.words import mix, range_hashes, SEQUENCE_BASE, word_chunks
from viewership.operators.components import connected_components
from viewership.session import checkpoint_root

LEAF = 8
FANOUT = 8
WIDEST = 13  # a bitmap has at most 2**WIDEST bits


@dataclass(frozen=True)
class Similarity:
    """Documents link when their sets of `words`-word shingles have a Jaccard
    similarity of at least `percent` / 100."""

    words: int = 5
    percent: int = 80

    def linked(self, a: np.ndarray, b: np.ndarray) -> bool:
        both = len(np.intersect1d(a, b, assume_unique=True))
        return 100 * both >= self.percent * (len(a) + len(b) - both)

    def differ(self, size: int) -> int:
        """Shingles that two linked sets of at most `size` can have in one only."""
        t = Fraction(self.percent, 100)
        return int((1 - t) / (1 + t) * 2 * size)

    def bands(self, size: int) -> list[int]:
        """Size bands in which a set is listed. Band b ends at 2**(b + 1) - 1. A set is
        also listed in the next one if a linked set may be that large."""
        band = size.bit_length() - 1
        return [band, band + 1] if size * 100 >= self.percent << (band + 1) else [band]


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, A-Z read as a-z. A text of
    fewer words is one shingle; a text without words has none."""
    for _, _, chunk in word_chunks(column, lower=True):
        runs, whole = chunk.runs(words)
        for a, b in zip(chunk.bounds[:-1], chunk.bounds[1:]):
            if b - a >= words:
                yield np.unique(runs[a:b - words + 1])
            elif b > a:
                short = range_hashes(chunk.hashes[a:b], np.array([0]), np.array([b - a]), SEQUENCE_BASE)
                yield mix(short + np.uint64(b - a))
            else:
                yield np.zeros(0, dtype=np.uint64)


def segment_keys(shingles: np.ndarray, similarity: Similarity) -> list[tuple[int, np.ndarray]]:
    """For each size band of a set: its keys, and how many of them it may leave out.

    A key stands for all shingles of one segment. Any linked set differs from this one in
    at most `differ` shingles and so has all but `differ` of its keys. If both leave out
    one key fewer than that, the most common ones first, they still share one. A set that
    fills no more than `differ` segments gets one more key, which all such sets of the
    band share; with this many segments they are rare.
    """
    out = []
    differ = len(shingles) * (100 - similarity.percent) // similarity.percent
    for band in similarity.bands(len(shingles)):
        most = similarity.differ((2 << band) - 1)
        segments = most + most // 10 + 4 if most else 1
        segment = ((shingles >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
        first = np.flatnonzero(np.diff(segment, prepend=segment[0] + np.uint64(1)))
        keys = mix(np.add.reduceat(mix(shingles), first) + mix(segment[first] + np.uint64(band << 40)))
        if len(first) <= differ:
            keys = np.append(keys, mix(np.array([band + (1 << 60)], dtype=np.uint64)))
        out.append((max(0, len(first) - differ - 1), keys.view(np.int64)))
    return out


def _describe(similarity: Similarity):
    """Size, a 64-bit sum that stands for the set, and packed segment keys of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, keys = [], [], []
            for s in shingle_sets(batch["text"], similarity.words):
                sizes.append(len(s))
                sums.append(int(mix(mix(s) ^ np.uint64(len(s))).sum(dtype=np.uint64).view(np.int64)))
                keys.append(_pack(segment_keys(s, similarity)) if len(s) else b"")
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()), pa.array(keys, pa.binary())],
                ["doc_id", "n_shingles", "set_hash", "keys"])
    return run


def _pack(bands: list[tuple[int, np.ndarray]]) -> bytes:
    return b"".join(np.append([len(keys), spare], keys).astype(np.int64).tobytes() for spare, keys in bands)


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each key of each band."""
    for batch in batches:
        found, counts, spares, bands, entries = [], [], [], [], []
        for entry, packed in zip(batch["entry"].to_pylist(), batch["keys"].to_pylist()):
            numbers, at, band = np.frombuffer(packed, dtype=np.int64), 0, 0
            while at < len(numbers):
                n, spare = int(numbers[at]), int(numbers[at + 1])
                found.append(numbers[at + 2:at + 2 + n])
                for column, value in ((counts, n), (spares, spare), (bands, band), (entries, entry)):
                    column.append(value)
                at, band = at + 2 + n, band + 1
        if found:
            columns = [np.repeat(np.array(c, dtype=t), counts) for c, t in
                       ((entries, np.int64), (bands, np.int32), (spares, np.int32))]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), *map(pa.array, columns)],
                                             ["key", "entry", "band", "spare"])


def near_duplicate_groups(docs: DataFrame, similarity: Similarity = Similarity(), chunk: int = 2048) -> DataFrame:
    """Each row of `docs` (doc_id, text) with n_shingles and component_id, the
    smallest doc_id that links lead to.

    Null and empty texts have no shingles and are linked with nothing. Rows of one
    doc_id are one document if their shingles are equal; otherwise each row has its
    own group, named by the same rule. Rows without a doc_id have a null component_id
    and link nothing. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    small_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    described = docs.mapInArrow(
        _describe(similarity), "doc_id long, n_shingles long, set_hash long, keys binary").checkpoint()
    sets = (described.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_hash")
            .agg(F.min("doc_id").alias("entry"), F.min_by("keys", "doc_id").alias("keys")))

    same_key = Window.partitionBy("key")
    common_first = Window.partitionBy("entry", "band").orderBy(F.desc("holders"), "key")
    edges = (sets.select("entry", "keys").mapInArrow(_unpack, "key long, entry long, band int, spare int")
             .withColumn("holders", F.count("*").over(same_key)).where("holders > 1")
             .withColumn("place", F.row_number().over(common_first)).where("place > spare")
             .withColumn("b", F.first("entry").over(same_key.orderBy("entry"))).where("b <> entry")
             .select(F.col("entry").alias("a"), "b"))
    blocks = connected_components(edges).withColumnsRenamed({"node": "doc_id", "component": "block"})
    sizes = blocks.groupBy("block").agg(F.ceil(F.count("*") / chunk).cast("int").alias("chunks"))
    dealt = (blocks.join(sizes, "block")
             .withColumn("mine", F.pmod(F.xxhash64("doc_id"), "chunks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
             .where("chunks = 1 OR mine <> other")
             .select("doc_id", "block", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j")))

    def compare(table: pa.Table) -> pa.Table:
        ids = np.asarray(table["doc_id"])
        group = SignatureTree(list(shingle_sets(table["text"], similarity.words)), similarity).groups()
        least = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(least, group, ids)
        return pa.table({"a": ids, "b": least[group]})

    links = (docs.join(dealt, "doc_id").select("block", "i", "j", "doc_id", "text")
             .groupBy("block", "i", "j").applyInArrow(compare, "a long, b long"))
    groups = connected_components(links).withColumnsRenamed({"node": "entry", "component": "group"})
    members = described.join(sets.select("set_hash", "entry"), "set_hash", "left").join(groups, "entry", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("group", "entry", "doc_id"))
    return members.select("doc_id", "n_shingles", component.alias("component_id"))


class SignatureTree:
    """A tree over shingle sets, sorted by size, that is searched against itself."""

    def __init__(self, sets: list[np.ndarray], similarity: Similarity):
        self.similarity = similarity
        self.order = np.argsort([len(s) for s in sets], kind="stable")
        self.sets = [sets[i] for i in self.order]
        size = np.array([len(s) for s in self.sets])
        width = 1 << min(WIDEST, max(6, int(np.median(size)).bit_length() + 2))
        bitmap = np.zeros((len(sets), width // 64), dtype=np.uint64)
        filled = np.zeros(len(sets), dtype=np.int64)
        for i, s in enumerate(self.sets):
            bits = np.zeros(width, dtype=bool)
            bits[(s & np.uint64(width - 1)).astype(np.int64)] = True
            bitmap[i], filled[i] = np.packbits(bits).view(np.uint64), np.count_nonzero(bits)
        # A set has more shingles than bits when some of them share a bit.
        excess = size - filled
        self.group = np.arange(len(sets))
        self.levels = []
        step = 1
        while True:
            self.levels.append((step, bitmap, size if step == 1 else low, size if step == 1 else high, excess))
            if len(bitmap) == 1:
                break
            fan = LEAF if step == 1 else FANOUT
            at = np.arange(0, len(bitmap), fan)
            _, _, low, high, _ = self.levels[-1]
            low, high = np.minimum.reduceat(low, at), np.maximum.reduceat(high, at)
            bitmap, excess = np.bitwise_or.reduceat(bitmap, at, axis=0), np.maximum.reduceat(excess, at)
            step *= fan

    def groups(self) -> np.ndarray:
        """A group number for each set, in the order given: equal if links lead from one to the other."""
        self._visit(len(self.levels) - 1, 0, 0)
        out = np.empty(len(self.sets), dtype=np.int64)
        out[self.order] = self.group
        return out

    def _may_link(self, level: int, a: int, b: int) -> bool:
        """Whether some pair below the two nodes may overlap enough."""
        _, bitmap, low, high, excess = self.levels[level]
        if 100 * min(high[a], high[b]) < self.similarity.percent * max(low[a], low[b]):
            return False
        common = int(np.bitwise_count(bitmap[a] & bitmap[b]).sum())
        most = min(common + excess[a], common + excess[b], high[a], high[b])
        return (100 + self.similarity.percent) * most >= self.similarity.percent * (low[a] + low[b])

    def _visit(self, level: int, a: int, b: int) -> None:
        step = self.levels[level][0]
        below = self.group[a * step:(a + 1) * step], self.group[b * step:(b + 1) * step]
        if below[0][0] == below[1][0] and all((g == g[0]).all() for g in below):
            return  # all of one group already, or one and the same set
        if a != b and not self._may_link(level, a, b):
            return
        if level == 0:
            if self.similarity.linked(self.sets[a], self.sets[b]):
                self.group[self.group == self.group[b]] = self.group[a]
            return
        fan = step // self.levels[level - 1][0]
        n = len(self.levels[level - 1][1])
        for i in range(a * fan, min((a + 1) * fan, n)):
            for j in range(i if a == b else b * fan, min((b + 1) * fan, n)):
                self._visit(level - 1, i, j)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of `documents` that share 90 % of their three-word shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"), Similarity(words=3, percent=90))
