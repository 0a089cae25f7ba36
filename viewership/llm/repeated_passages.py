"""Removal of passages that repeat across or within documents.

A window is `window` consecutive words of one document. Words that lie in a window
whose word sequence also starts earlier are removed; the first occurrence stays.

1. Each partition counts, in a count-min sketch, the window anchors it holds. The
   anchor of a window is its run of `anchor` words with the smallest hash, so equal
   windows have equal anchors, and neighbouring windows mostly share theirs. The
   sketches are merged. A count can only be too high, so no repeat is lost.
2. Only windows whose anchor is estimated repeated are grouped, exactly, by their
   words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewership.llm.words import Words, word_chunks

SLICE_BITS = 20
SKETCH_BITS = 27, 30  # the smallest and the largest sketch that is chosen
BYTES_PER_CELL = 16
NO_ID = -(1 << 63)
PLACE_BITS = 40


def _least_in_reach(values: np.ndarray, reach: int, least=np.minimum) -> np.ndarray:
    """The least of each `reach` consecutive values, from their first on; the last few see fewer."""
    have = 1
    while have < reach:
        step = min(have, reach - have)
        values = np.append(least(values[:-step], values[step:]), values[-step:]) if len(values) > step else values
        have += step
    return values


class Windows:
    """The windows of a chunk of texts: where they start, and the hash of their anchor."""

    def __init__(self, words: Words, window: int, anchor: int):
        self.words, self.window = words, window
        runs, _ = words.runs(anchor)
        reach = window - anchor + 1
        least = _least_in_reach(runs, reach)
        last = np.repeat(words.bounds[1:], np.diff(words.bounds))
        self.inside = np.arange(len(runs)) + window <= last
        self.anchor_at_start = least
        # A run is an anchor if it is the least of some window that holds it.
        chosen = np.where(self.inside, least, 0)
        most = _least_in_reach(chosen[::-1], reach, np.maximum)[::-1]
        self.anchors = runs[(most == runs) & (runs != 0)]


def _cells(anchors: np.ndarray, bits: int) -> list[np.ndarray]:
    """A cell of each of the sketch's two rows."""
    mask = np.uint64((1 << bits) - 1)
    return [(anchors & mask).astype(np.int64), ((anchors >> np.uint64(32)) & mask).astype(np.int64)]


def sketch_bits_for(docs: DataFrame) -> int:
    """Bits of a sketch in which the anchors of `docs` fill at most about a quarter of the
    cells; there is about one anchor in six words. Ends at the largest of SKETCH_BITS."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return min(max((size // BYTES_PER_CELL).bit_length() + 1, SKETCH_BITS[0]), SKETCH_BITS[1])


def repeated_anchor_sketch(docs: DataFrame, window: int, anchor: int, bits: int) -> np.ndarray:
    """For each of two rows of 2**bits cells, whether its count is over one, as packed
    bits: 2**(bits - 2) bytes, whatever the input."""
    flush = 1 << 21

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, _, words in word_chunks(batch["text"]):
                held.append(Windows(words, window, anchor).anchors)
                size += len(held[-1])
                if size >= flush:
                    yield from send(held)
                    held, size = [], 0
        if size:
            yield from send(held)

    def send(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        pieces, once, more = [], [], []
        for row, cells in enumerate(_cells(np.concatenate(held), bits)):
            cells, counts = np.unique(cells, return_counts=True)
            at = np.searchsorted(cells, np.arange(0, (1 << bits) + 1, 1 << SLICE_BITS))
            for i in np.flatnonzero(np.diff(at)):
                own, many = cells[at[i]:at[i + 1]] - (int(i) << SLICE_BITS), counts[at[i]:at[i + 1]] > 1
                pieces.append((row << (bits - SLICE_BITS)) + int(i))
                once.append(own[~many].astype(np.uint32).tobytes())
                more.append(own[many].astype(np.uint32).tobytes())
        yield pa.RecordBatch.from_arrays(
            [pa.array(pieces, pa.int32()), pa.array(once, pa.binary()), pa.array(more, pa.binary())],
            ["piece", "once", "more"])

    def merge(parts: pa.Table) -> pa.Table:
        counts = np.zeros(1 << SLICE_BITS, dtype=np.uint8)
        for once, more in zip(parts["once"], parts["more"]):
            cells = np.frombuffer(once.as_py(), dtype=np.uint32)
            counts[cells] = np.minimum(counts[cells] + 1, 2)
            counts[np.frombuffer(more.as_py(), dtype=np.uint32)] = 2
        return pa.table({"piece": parts["piece"][:1], "bits": pa.array([np.packbits(counts > 1).tobytes()])})

    merged = (docs.select("text").mapInArrow(count, "piece int, once binary, more binary")
              .groupBy("piece").applyInArrow(merge, "piece int, bits binary"))
    sketch = np.zeros((2 << (bits - SLICE_BITS), 1 << (SLICE_BITS - 3)), dtype=np.uint8)
    for row in merged.collect():
        sketch[row["piece"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return sketch.reshape(2, -1)


def _estimated_repeated(sketch: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    bits = (sketch.shape[1] * 8).bit_length() - 1
    first, second = _cells(anchors, bits)
    hit = lambda row, cell: (row[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1
    return (hit(sketch[0], first) & hit(sketch[1], second)).astype(bool)


def _text_tags(column: pa.Array) -> np.ndarray:
    """A small hash of each text, in the bits above a word's place."""
    tags = [hashlib.blake2b(t or b"", digest_size=2).digest() for t in column.cast(pa.binary()).to_pylist()]
    return np.frombuffer(b"".join(tags), dtype="<u2").astype(np.int64) << PLACE_BITS


def repeated_spans(docs: DataFrame, window: int = 20, anchor: int = 10, sketch_bits: int | None = None) -> DataFrame:
    """Spans of words to remove from `docs` (doc_id, text): doc_id, place, n_windows.

    A span starts at word `place` and covers n_windows windows, each starting one word
    later than the one before. Earlier means a smaller doc_id (null is the smallest) or,
    in one document, an earlier start. The bits of `place` from PLACE_BITS on hold a tag
    of the text: rows that share a doc_id but not the text are told apart by it, and
    rows equal in both are never repeats of each other.

    The sketch takes 2**(sketch_bits - 2) bytes on every worker and grows with the texts,
    up to 256 MB for some 8 GB of them. Beyond that, more windows go to the exact grouping;
    the result stays the same.
    """
    spark = docs.sparkSession
    sketch_bits = sketch_bits or sketch_bits_for(docs)
    sketch = spark.sparkContext.broadcast(repeated_anchor_sketch(docs, window, anchor, sketch_bits))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(pc.fill_null(batch["doc_id"], NO_ID))
            tags = _text_tags(batch["text"])
            found = []
            for first, last, words in word_chunks(batch["text"]):
                seen = Windows(words, window, anchor)
                at = np.flatnonzero(seen.inside)
                at = at[_estimated_repeated(sketch.value, seen.anchor_at_start[at])]
                if len(at):
                    row = np.searchsorted(words.bounds, at, side="right") - 1
                    found.append((words.runs(window)[0][at].view(np.int64), ids[first + row],
                                  at - words.bounds[row] + tags[first + row]))
            if found:
                yield _thin(*(np.concatenate(x) for x in zip(*found)))

    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        candidates, "key long, doc_id long, place long, n_windows int, repeated boolean")
    # Known repeats need no partner: they are dealt by document, not by their words.
    same = Window.partitionBy("key", "repeated").orderBy("doc_id", "place")
    return (rows.withColumn("later", F.rank().over(same) > 1).where("repeated OR later")
            .select("doc_id", "place", "n_windows"))


def _thin(key: np.ndarray, doc: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    """One row for the first occurrence of each window in a batch, and one for each
    run of later occurrences, which are repeats for certain."""
    order = np.lexsort((place, doc, key))
    key, doc, place = key[order], doc[order], place[order]
    new = np.append(True, key[1:] != key[:-1])
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    later = (doc != doc[first]) | (place != place[first])
    by = np.lexsort((place[later], doc[later]))
    d, p = doc[later][by], place[later][by]
    opens = np.flatnonzero(np.append(True, (d[1:] != d[:-1]) | (p[1:] > p[:-1] + 1))) if len(d) else np.zeros(0, int)
    length = p[np.append(opens[1:], len(p)) - 1] - p[opens] + 1 if len(d) else opens
    n, m = int(new.sum()), len(opens)
    return pa.RecordBatch.from_arrays([
        pa.array(np.concatenate([key[new], d[opens] * 31 + p[opens]])), pa.array(np.concatenate([doc[new], d[opens]])),
        pa.array(np.concatenate([place[new], p[opens]])),
        pa.array(np.concatenate([np.ones(n), length]).astype(np.int32)), pa.array(np.arange(n + m) >= n),
    ], ["key", "doc_id", "place", "n_windows", "repeated"])


def without_repeated_passages(docs: DataFrame, window: int = 20, anchor: int = 10,
                              sketch_bits: int | None = None) -> DataFrame:
    """Each row of `docs` (doc_id, text) with n_words, n_removed and kept_text, the
    words that stay joined by single spaces. Null and empty texts have no words; texts
    shorter than a window keep all of theirs. Other columns are ignored."""
    spans = (repeated_spans(docs, window, anchor, sketch_bits).groupBy("doc_id")
             .agg(F.collect_list(F.struct("place", "n_windows")).alias("spans"))
             .withColumnRenamed("doc_id", "spans_of"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tags, totals, removed, kept = _text_tags(batch["text"]), [], [], []
            for text, tag, spans in zip(batch["text"].cast(pa.binary()), tags, batch["spans"]):
                words = (text.as_py() or b"").split()
                totals.append(len(words))
                if spans.is_valid:
                    place = np.asarray(spans.values.field("place")) - tag
                    length = np.asarray(spans.values.field("n_windows"))
                    own = (place >= 0) & (place < 1 << PLACE_BITS)
                    edge = np.zeros(len(words) + 1, dtype=np.int64)
                    np.add.at(edge, place[own], 1)
                    np.add.at(edge, place[own] + length[own] + window - 1, -1)
                    words = [w for w, covered in zip(words, np.cumsum(edge).tolist()) if not covered]
                removed.append(totals[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    return (docs.join(spans, F.coalesce("doc_id", F.lit(NO_ID)) == F.col("spans_of"), "left")
            .select("doc_id", "text", "spans")
            .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_text string"))


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each of `documents` without its repeated 20-word windows."""
    kept = without_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
