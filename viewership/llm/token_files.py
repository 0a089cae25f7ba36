"""Token ids in compact binary files, and reading them back.

A file holds the documents of one range of doc_id. Its ids are replaced by their rank in
the file by frequency, so that common tokens get small numbers. Numbers take one to four
bytes; their lengths stand apart, four to a control byte. Readers find the lengths of four
numbers in a table and gather all bytes at once.

Layout: a line of JSON with the length of each section, then the sections: vocab (ids by
rank, 32 bits each), doc_ids (64 bits each), and control and data bytes of the documents'
lengths and of the ids.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from viewership.llm.batches import small_batches
from viewership.llm.files import open_folder, write_file
from viewership.session import checkpoint_root

NO_ID = -(1 << 63)
SECTIONS = ("vocab", "doc_ids", "length_control", "length_data", "control", "data")
CACHED_WORDS = 2_000_000
_SIZES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1


def pack(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of 32-bit numbers."""
    numbers = np.append(numbers, np.zeros(-len(numbers) % 4)).astype("<u4")
    size = 1 + (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    control = ((size.reshape(-1, 4) - 1) << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=1).astype(np.uint8)
    used = np.arange(4) < size[:, None]
    return control.tobytes(), numbers.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The first n numbers that pack() wrote."""
    size = _SIZES[np.frombuffer(control, dtype=np.uint8)].ravel()
    out = np.zeros((len(size), 4), dtype=np.uint8)
    out[np.arange(4) < size[:, None]] = np.frombuffer(data, dtype=np.uint8)
    return out.view("<u4").ravel()[:n]


def token_file(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> list[bytes]:
    """The parts of a file."""
    counts = np.bincount(ids) if len(ids) else np.zeros(0, dtype=np.int64)
    vocab = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    rank = np.zeros(len(counts), dtype=np.uint32)
    rank[vocab] = np.arange(len(vocab))
    parts = [vocab.astype("<u4").tobytes(), doc_ids.astype("<i8").tobytes(), *pack(lengths), *pack(rank[ids])]
    return [json.dumps(dict(zip(SECTIONS, map(len, parts)))).encode() + b"\n", *parts]


def read_token_file(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """doc_ids, lengths and all ids of a file."""
    head, _, rest = content.partition(b"\n")
    sections, at = {}, 0
    for name, size in json.loads(head).items():
        sections[name] = memoryview(rest)[at:at + size]
        at += size
    doc_ids = np.frombuffer(sections["doc_ids"], dtype="<i8")
    lengths = unpack(sections["length_control"], sections["length_data"], len(doc_ids)).astype(np.int64)
    ranks = unpack(sections["control"], sections["data"], int(lengths.sum()))
    return doc_ids, lengths, np.frombuffer(sections["vocab"], dtype="<u4")[ranks]


class WordEncoder:
    """Encodes texts word by word, and each distinct word once. For tokenizers that read
    A-Z as a-z and never join characters across white space, this gives the ids of the
    whole text."""

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes], end_id: int) -> list[bytes]:
        """Little-endian 32-bit ids of each text and the end id."""
        # Letters are read in lower case anyway, but names of special tokens are not.
        words = [(text if b"<|" in text else text.lower()).split() for text in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = list(set().union(*words).difference(self.known))
        for word, found in zip(new, self.tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)):
            self.known[word] = np.array(found.ids, dtype="<u4").tobytes()
        end = end_id.to_bytes(4, "little")
        return [b"".join(map(self.known.__getitem__, w)) + end for w in words]


_encoders: dict[int, WordEncoder] = {}


def _on_worker(tokenizer: str) -> WordEncoder:
    """An encoder that the tasks of one worker share, with the words it knows."""
    key = hash(tokenizer)
    if key not in _encoders:
        _encoders[key] = WordEncoder(tokenizer)
    return _encoders[key]


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 1) -> DataFrame:
    """Writes the ids of `docs` (doc_id, text) to files in `folder`, in ascending order of
    doc_id, nulls first. Returns the list of files: part, name, n_ids. Null texts are empty
    ones, with the end id alone."""
    small_batches(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, doc_ids, ids = _on_worker(tokenizer.value), [], []
        for batch in batches:
            doc_ids.append(np.asarray(pc.fill_null(batch["doc_id"], NO_ID)))
            for at in range(0, len(batch), 256):  # split words take many times the room of their text
                texts = batch["text"].slice(at, 256).cast(pa.binary()).to_pylist()
                ids += encoder.encode([t or b"" for t in texts], end_id)
        if ids:
            task = TaskContext.get()
            name = f"part-{task.partitionId():06d}.ids"
            lengths = np.array([len(x) // 4 for x in ids])
            write_file(folder, name, token_file(np.concatenate(doc_ids), lengths, np.frombuffer(b"".join(ids), dtype="<u4")),
                       task.taskAttemptId())
            yield pa.RecordBatch.from_arrays(
                [pa.array([task.partitionId()]), pa.array([name]), pa.array([int(lengths.sum())])], ["part", "name", "n_ids"])

    return (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id", "text").mapInArrow(write, "part long, name string, n_ids long").checkpoint())


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """The documents of token files: doc_id, start (ids of all documents before), n_tokens
    and token_ids (binary, 32 bits each, little-endian). `files` has a row for each file."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("name", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("offset"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        for batch in batches:
            for name, offset in zip(batch["name"].to_pylist(), batch["offset"].to_pylist()):
                with system.open_input_stream(f"{path}/{name}") as f:
                    doc_ids, lengths, ids = read_token_file(f.read())
                ends = np.cumsum(lengths)
                for at in range(0, len(doc_ids), 1000):
                    some = slice(at, at + 1000)
                    own = [ids[e - n:e].tobytes() for e, n in zip(ends[some], lengths[some])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids[some], mask=doc_ids[some] == NO_ID), pa.array(offset + ends[some] - lengths[some]),
                         pa.array(lengths[some]), pa.array(own, pa.binary())],
                        ["doc_id", "start", "n_tokens", "token_ids"])

    # Each task opens its own files, so only their names are shuffled.
    return offsets.repartition(max(1, files.count())).mapInArrow(
        read, "doc_id long, start long, n_tokens long, token_ids binary")


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """`documents` written to token files and read back, with a checksum of each one's ids."""
    folder = f"{checkpoint_root(spark)}/token-ids-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    files = write_token_files(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_token_files(files, folder).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
