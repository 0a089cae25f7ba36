"""Byte-level byte-pair encoding on padded numpy matrices, and decoding.

Texts are split by a pattern, and distinct pieces are encoded together: pieces of about
one length form a matrix of ids with a piece in each row. In every round each row merges
its leftmost pair of the lowest rank, found by a hashed lookup of pairs. Rows without a
pair to merge leave the matrix. Pieces longer than WIDEST bytes, such as a long run of
letters, are merged one at a time with a heap, which stays fast at any length.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewership.llm.batches import small_batches

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WIDEST = 256
NONE = np.iinfo(np.int32).max
CACHED_PIECES = 150_000


class PairTable:
    """Ranks of pairs of ids in an open-addressed hash table."""

    def __init__(self, pairs: dict[tuple[int, int], int]):
        self.bits = max(4, (2 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, dtype=np.int64)
        self.ranks = np.full(1 << self.bits, NONE, dtype=np.int32)
        keys = np.array([a << 32 | b for a, b in pairs], dtype=np.int64)
        ranks = np.array(list(pairs.values()), dtype=np.int32)
        at = self._home(keys)
        while len(keys):
            free = self.keys[at] == -1
            self.keys[at[free]] = keys[free]  # of several for one place, one stays
            placed = self.keys[at] == keys
            self.ranks[at[placed]] = ranks[placed]
            keys, ranks, at = keys[~placed], ranks[~placed], (at[~placed] + 1) & (len(self.keys) - 1)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, NONE where it has none."""
        keys = (left.astype(np.int64) << 32 | right.astype(np.int64)).ravel()
        out = np.full(len(keys), NONE, dtype=np.int32)
        rows = np.flatnonzero(right.ravel() >= 0)
        at = self._home(keys[rows])
        while len(rows):
            found = self.keys[at]
            hit = found == keys[rows]
            out[rows[hit]] = self.ranks[at[hit]]
            on = ~hit & (found != -1)
            rows, at = rows[on], (at[on] + 1) & (len(self.keys) - 1)
        return out.reshape(left.shape)


class BytePairs:
    """Encoder and decoder for a table of ranks: a line for each token, with its bytes in
    base 64 and its rank, which is its id."""

    def __init__(self, rank_file: bytes, split: str = SPLIT):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines())}
        self.tokens = np.full(max(self.ranks.values()) + 1, b"", dtype=object)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.split = regex.compile(split)
        pairs = {(self.ranks[t[:i]], self.ranks[t[i:]]): rank for t, rank in self.ranks.items()
                 for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks}
        self.table = PairTable(pairs)
        self.byte_ids = np.array([self.ranks[bytes([i])] for i in range(256)], dtype=np.int32)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        pieces = [self.split.findall(text) for text in texts]
        wanted = set().union(*pieces)
        if len(self.known) > CACHED_PIECES:  # go on with those in use
            self.known = {p: self.known[p] for p in wanted.intersection(self.known)}
        new = list(wanted.difference(self.known))
        self.known.update(zip(new, self._encode_pieces([p.encode() for p in new])))
        return [b"".join(map(self.known.__getitem__, p)) for p in pieces]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(self.tokens[ids].tolist())

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        out: list[bytes] = [b""] * len(pieces)
        length = np.array([len(p) for p in pieces], dtype=np.int64)
        for i in np.flatnonzero(length > WIDEST):
            out[i] = self._encode_long(pieces[i])
        low, width = 0, 4
        while low < WIDEST:
            rows = np.flatnonzero((length > low) & (length <= width))
            for some in np.array_split(rows, -(-len(rows) * width // (1 << 20)) or 1):
                self._merge_matrix(some, [pieces[i] for i in some], width, out)
            low, width = width, 2 * width
        return out

    def _merge_matrix(self, rows: np.ndarray, pieces: list[bytes], width: int, out: list[bytes]) -> None:
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), dtype=np.uint8).reshape(-1, width)
        length = np.array([len(p) for p in pieces], dtype=np.int64)
        ids = np.where(np.arange(width) < length[:, None], self.byte_ids[raw], np.int32(-1))
        ranks = np.column_stack([self.table.lookup(ids[:, :-1], ids[:, 1:]), np.full(len(ids), NONE, np.int32)])
        while len(ids):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(ids)), at]
            done = best == NONE
            ready, size = ids[done].astype("<i4").tobytes(), 4 * ids.shape[1]
            for i, (row, n) in enumerate(zip(rows[done].tolist(), length[done].tolist())):
                out[row] = ready[i * size:i * size + 4 * n]
            rows, length, ids, ranks, at, best = (x[~done] for x in (rows, length, ids, ranks, at, best))
            if not len(ids):
                break
            line, column = np.arange(len(ids)), np.arange(ids.shape[1])
            length = length - 1
            # Close the gap right of the merged pair.
            source = np.minimum(column + (column > at[:, None]), len(column) - 1)
            ids, ranks = np.take_along_axis(ids, source, axis=1), np.take_along_axis(ranks, source, axis=1)
            ids[:, -1], ranks[:, -1] = -1, NONE
            ids[line, at] = best
            right = ids[line, np.minimum(at + 1, len(column) - 1)]
            ranks[line, at] = self.table.lookup(ids[line, at], right)
            inner = at > 0
            ranks[line[inner], at[inner] - 1] = self.table.lookup(ids[line[inner], at[inner] - 1], best[inner])

    def _rank(self, left: int, right: int) -> int:
        """The rank of the token that two tokens make, NONE if there is none."""
        return self.ranks.get(self.tokens[left] + self.tokens[right], NONE) if min(left, right) >= 0 else NONE

    def _encode_long(self, piece: bytes) -> bytes:
        ids = self.byte_ids[np.frombuffer(piece, dtype=np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        ranks = self.table.lookup(np.array(ids[:-1]), np.array(ids[1:])).tolist()
        heap = [(rank, i) for i, rank in enumerate(ranks) if rank != NONE]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if ids[i] < 0 or j >= len(ids) or self._rank(ids[i], ids[j]) != rank:
                continue  # one of the two has been merged since
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(ids) and (found := self._rank(ids[a], ids[b])) != NONE:
                    heapq.heappush(heap, (found, a))
        return np.array([i for i in ids if i >= 0], dtype="<i4").tobytes()


_loaded: dict[int, BytePairs] = {}


def _on_worker(rank_file) -> BytePairs:
    """The encoder for a broadcast rank file, built once in each worker."""
    key = hash(rank_file.value)
    if key not in _loaded:
        _loaded[key] = BytePairs(rank_file.value)
    return _loaded[key]


def encode_texts(docs: DataFrame, rank_path: str) -> DataFrame:
    """`docs` (text, any others) with token_ids, an array of int, in place of text. Null and
    empty texts have no ids. The rank file, a few MB, is read by the driver."""
    with open(rank_path, "rb") as f:
        rank_file = docs.sparkSession.sparkContext.broadcast(f.read())
    small_batches(docs.sparkSession)
    docs = docs.drop("token_ids")
    rest = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _on_worker(rank_file)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids = pairs.encode([t or "" for t in part["text"].to_pylist()])
                offsets = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), dtype="<i4")))
                yield pa.RecordBatch.from_arrays([*(part[c] for c in rest), lists], [*rest, "token_ids"])

    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in rest)
    return docs.select(*(F.col(f"`{c}`") for c in rest), "text").mapInArrow(run, f"{schema}{', ' * bool(rest)}token_ids array<int>")


def decode_tokens(encoded: DataFrame, rank_path: str) -> DataFrame:
    """`encoded` (token_ids, any others) with `decoded`, the bytes that the ids stand for,
    null for null."""
    with open(rank_path, "rb") as f:
        rank_file = encoded.sparkSession.sparkContext.broadcast(f.read())
    encoded = encoded.drop("decoded")
    names = encoded.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _on_worker(rank_file)
        for batch in batches:
            texts = [pairs.decode(ids.values.to_numpy()) if ids.is_valid else None for ids in batch[names.index("token_ids")]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*names, "decoded"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{schema}, decoded binary")


def default_rank_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Each of `documents` encoded and decoded again, as digests of the ids and the bytes."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    decoded = decode_tokens(encode_texts(docs, default_rank_path()), default_rank_path())
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
