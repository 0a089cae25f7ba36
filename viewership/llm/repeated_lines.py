"""Removal of lines that many documents share, such as menus and notices.

Lines are compared by a key: the line without white space at its ends, A-Z read as
a-z. Keys found in enough documents go into an index cut into shards. A shard is a
minimal perfect hash with three arrays behind it: a fingerprint of the key, the number
of documents that hold it, and the document that keeps it. Documents send their keys'
hashes to the shards and learn which of their lines to drop; lines are never joined.

A key is told by 96 bits of its hash: 64 choose its place, 32 are the fingerprint.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewership.llm.batches import small_batches
from viewership.llm.perfect_hash import PerfectHash
from viewership.session import checkpoint_root

BLANKS = " \t\n\v\f\r"
NO_ID = -(1 << 63)
LINES = "key long, print int, doc_id long"


def line_hash(line: str, min_chars: int) -> int | None:
    """128 bits for a line's key, or None if the key is too short to count."""
    line = line.strip(BLANKS)
    return xxhash.xxh3_128_intdigest(line.encode().lower()) if len(line) >= min_chars else None


def _keys(hashes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(b"".join(h.to_bytes(16, "little") for h in hashes), dtype="<i8").reshape(-1, 2)
    return raw[:, 0], raw[:, 1].astype(np.int32)


def _document_lines(min_chars: int):
    """One row for each distinct key of each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, counts = [], []
            for text in batch["text"].to_pylist():
                own = {line_hash(line, min_chars) for line in (text or "").split("\n")} - {None}
                hashes += own
                counts.append(len(own))
            key, fingerprint = _keys(hashes)
            ids = np.repeat(np.asarray(pc.fill_null(batch["doc_id"], NO_ID)), counts)
            yield pa.RecordBatch.from_arrays(list(map(pa.array, (key, fingerprint, ids))), ["key", "print", "doc_id"])
    return run


def shared_line_index(lines: DataFrame, probes: int, min_documents: int, shard_keys: int, probe_rows: int) -> DataFrame:
    """The index of keys found in at least min_documents documents: shard, shards,
    slices and the pickled arrays. `slices` says over how many tasks a shard's probes
    are dealt: its part of all `probes`, and its shared lines, so that a line found in a
    third of all documents burdens none."""
    found = (lines.groupBy("key", "print")
             .agg(F.countDistinct("doc_id").alias("documents"), F.max("doc_id").alias("keeper")))
    shared = found.where(F.col("documents") >= min_documents).checkpoint()
    shards = max(1, -(-shared.count() // shard_keys))

    def build(keys: pa.Table) -> pa.Table:
        place = np.asarray(keys["key"]).view(np.uint64)
        index = PerfectHash(place)
        at = index.numbers(place)
        arrays = []
        for name in ("print", "documents", "keeper"):
            values = np.asarray(keys[name])
            arrays.append(np.empty_like(values))
            arrays[-1][at] = values
        slices = 1 + (probes // shards + int(np.asarray(keys["documents"]).sum())) // probe_rows
        return pa.table({"shard": keys["shard"][:1], "slices": pa.array([slices], pa.int32()),
                         "arrays": pa.array([pickle.dumps((index, *arrays))], pa.binary())})

    return (shared.withColumn("shard", F.pmod("key", F.lit(shards)).cast("int"))
            .groupBy("shard").applyInArrow(build, "shard int, slices int, arrays binary")
            .withColumn("shards", F.lit(shards)).checkpoint())


def shared_lines(docs: DataFrame, min_chars: int = 40, min_documents: int = 5, shard_keys: int = 1_000_000,
                 probe_rows: int = 2_000_000) -> DataFrame:
    """doc_id and key of the lines to drop from `docs`: those whose key has at least
    min_chars code points and is found in at least min_documents documents, except in
    the largest doc_id that holds it. A null doc_id counts as the smallest."""
    lines = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_document_lines(min_chars), LINES)
    # At most so many lines are long enough: a document's lines, or its length over min_chars.
    most = F.least(F.char_length("text") - F.char_length(F.replace("text", F.lit("\n"), F.lit(""))) + 1,
                   F.char_length("text") / max(min_chars, 1))
    probes = int(docs.agg(F.sum(most)).first()[0] or 0)
    index = shared_line_index(lines, probes, min_documents, shard_keys, probe_rows)
    # One number for each shard, that is for each million shared lines.
    plan = {r["shard"]: r["slices"] for r in index.select("shard", "slices").collect()}
    shards = (index.select("shards").first() or [1])[0]
    slices = np.array([plan.get(i, 0) for i in range(shards)])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = np.asarray(batch["key"]) % shards
            batch = batch.filter(pa.array(slices[shard] > 0))
            shard = shard[slices[shard] > 0]
            part = np.asarray(batch["doc_id"]) % slices[shard]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(shard.astype(np.int32)), pa.array(part.astype(np.int32))],
                [*batch.schema.names, "shard", "slice"])

    def probe(asked: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(asked) or not len(shard):
            return pa.table({"doc_id": pa.array([], pa.int64()), "key": pa.array([], pa.int64())})
        index, prints, _, keepers = pickle.loads(shard["arrays"][0].as_py())
        at = index.numbers(np.asarray(asked["key"]).view(np.uint64))
        drop = (at >= 0) & (prints[at] == np.asarray(asked["print"])) & (keepers[at] != np.asarray(asked["doc_id"]))
        return asked.select(["doc_id", "key"]).filter(pa.array(drop))

    probes = lines.mapInArrow(deal, f"{LINES}, shard int, slice int")
    copies = index.withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    return (probes.groupBy("shard", "slice").cogroup(copies.groupBy("shard", "slice"))
            .applyInArrow(probe, "doc_id long, key long"))


def without_shared_lines(docs: DataFrame, min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """`docs` (doc_id, text, any others) with n_lines, n_dropped and kept_text added.

    A null or empty text is one empty line, which stays. Rows of one doc_id count as
    one document. kept_text holds the lines that stay, as they were, joined by \\n.
    """
    checkpoint_root(docs.sparkSession)
    small_batches(docs.sparkSession)
    drops = (shared_lines(docs, min_chars, min_documents).distinct().groupBy("doc_id")
             .agg(F.collect_list("key").alias("drops")).withColumnRenamed("doc_id", "drops_of"))
    kept_type = "n_lines long, n_dropped long, kept_text string"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, dropped, texts = [], [], []
            for text, drops in zip(batch[text_at].to_pylist(), batch[-1].to_pylist()):
                lines = (text or "").split("\n")
                totals.append(len(lines))
                if drops:
                    hashes = [line_hash(line, min_chars) for line in lines]
                    keys = iter(_keys([h for h in hashes if h is not None])[0].tolist())
                    drops = set(drops)
                    lines = [line for line, h in zip(lines, hashes) if h is None or next(keys) not in drops]
                dropped.append(totals[-1] - len(lines))
                texts.append("\n".join(lines))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(totals, pa.int64()), pa.array(dropped, pa.int64()), pa.array(texts, pa.string())],
                [*names, "n_lines", "n_dropped", "kept_text"])

    docs = docs.drop("n_lines", "n_dropped", "kept_text")
    names, text_at = docs.columns, docs.columns.index("text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    joined = docs.join(drops, F.coalesce(docs["doc_id"].cast("long"), F.lit(NO_ID)) == drops["drops_of"], "left")
    return joined.select(*(docs[f"`{n}`"] for n in names), drops["drops"]).mapInArrow(cut, f"{schema}, {kept_type}")


def documents_without_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each of `documents` without lines of 40 or more characters that
    five or more of them share."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return without_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
