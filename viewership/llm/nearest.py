"""Approximate nearest neighbours by multiprobe p-stable hashing.

Each table projects a vector on a few random directions and cuts every
projection into slots of one width; the slots together name a bucket. A query
visits its own bucket and the perturbed buckets around it in the order of their
estimated success: the smaller the squared distance from the query's projections
to a bucket, the sooner. What the tables find is merged and ranked by the exact
inner product.

Buckets follow the angle between vectors. Where lengths differ, a long vector can
have a large inner product at a wide angle, so the longest vectors share one more
bucket, which every query visits.

A query that has found fewer neighbours than asked for is compared with all rows.

Buckets are dealt to tasks by hash. A bucket of more than `bucket_rows` rows is
cut into slices that go to different tasks, and all of them are searched.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewership.session import checkpoint_root

FOUND = "query_id long, vec_id long, score double"
LONG = -1  # code of the bucket of the longest vectors, in table 0
LONG_SHARE = 0.05
ROWS_AT_ONCE = 5000


@dataclass(frozen=True)
class HashTables:
    """`tables` tables of `directions` projections cut at `width`. `probes` buckets
    are visited in each. For unit vectors without clusters, the hardest case, these
    values find over 90 % of the true 20 nearest; clustered vectors need fewer probes."""

    tables: int = 3
    directions: int = 8
    width: float = 1.8
    probes: int = 2000
    seed: int = 7

    def slots(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Where vectors fall along the table's directions, in slots. Vectors are
        scaled to the mean length that random directions expect."""
        rng = np.random.default_rng([self.seed, table])
        size = vectors.shape[1]
        directions = rng.normal(size=(size, self.directions))
        if size >= self.directions:
            directions = np.linalg.qr(directions)[0] * np.sqrt(size)
        length = np.linalg.norm(vectors, axis=1, keepdims=True)
        return (vectors / length @ directions + rng.uniform(0, self.width, self.directions)) / self.width

    def codes(self, slots: np.ndarray) -> np.ndarray:
        """One number for the bucket at each row of whole slots."""
        place = np.array([1 << (7 * i) for i in range(self.directions)], dtype=np.int64)
        return (np.clip(slots, -63, 63).astype(np.int64) + 63) @ place

    def visits(self, slots: np.ndarray, table: int) -> np.ndarray:
        """Buckets that each query visits, best first, and in table 0 the longest vectors'."""
        steps = np.array(list(itertools.product((-1, 0, 1), repeat=self.directions)), dtype=np.int8)
        home = np.floor(slots)
        inside = slots - home
        away = np.stack([inside, np.zeros_like(inside), 1 - inside], axis=2) ** 2
        cost = np.zeros((len(slots), len(steps)))
        for i in range(self.directions):
            cost += away[:, i][:, steps[:, i] + 1]
        best = np.argsort(cost, axis=1, kind="stable")[:, :self.probes]
        found = np.stack([self.codes(h + steps[b]) for h, b in zip(home, best)])
        return found if table else np.insert(found, 0, LONG, axis=1)


def usable_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """vec_id and vector (array of double) of rows that can be compared: those that
    are null, empty, zero or hold a null, NaN or infinite component are left out."""
    vector = F.col(vector_column).cast("array<double>")
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (table.select(F.col(id_column).cast("long").alias("vec_id"), vector.alias("vector"))
            .where(F.col("vec_id").isNotNull() & ~bad & F.exists("vector", lambda x: x != 0)))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, hashing: HashTables = HashTables(),
            part_rows: int = 100_000, bucket_rows: int = 20_000) -> DataFrame:
    """The k rows of `vectors` with the largest inner product with each row of
    `queries` (both vec_id, vector): query_id, rank, vec_id, score.

    Ties go to the smaller vec_id; a query doesn't find rows of its own vec_id. Of
    rows with one and the same vector only the k + 1 smallest ids are indexed, as no
    other can be among the k nearest of anything. Vectors of another length than the
    query's are no candidates. An empty side gives an empty result.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    same = Window.partitionBy("vector").orderBy("vec_id")
    distinct = (vectors.distinct().withColumn("copy", F.row_number().over(same))
                .where(F.col("copy") <= k + 1).drop("copy"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, matrix in _by_length(batches):
            for t in range(hashing.tables):
                codes = hashing.codes(np.floor(hashing.slots(matrix, t)))
                yield _rows(ids, matrix, table=np.full(len(ids), t, np.int32), code=codes,
                            length=np.linalg.norm(matrix, axis=1))

    index = distinct.mapInArrow(place, "vec_id long, vector array<double>, table int, code long, length double").checkpoint()
    sizes = index.groupBy(F.size("vector").alias("size")).agg(
        F.count("*").alias("rows"), F.max("length").alias("longest"),
        F.percentile_approx("length", [0.5, 1 - LONG_SHARE]).alias("usual")).collect()
    parts = max(1, -(-sum(r["rows"] for r in sizes) // (part_rows * hashing.tables)))
    # Lengths within a tenth of the median hardly change the order by angle.
    limits = {r["size"]: max(1.1 * r["usual"][0], r["usual"][1]) for r in sizes}
    limits = {r["size"]: limits[r["size"]] for r in sizes if r["longest"] >= limits[r["size"]]}
    if limits:
        limit = F.create_map(*(F.lit(x) for pair in limits.items() for x in pair))[F.size("vector")]
        long = F.coalesce(F.col("length") >= limit, F.lit(False))
        index = (index.where(~long | (F.col("table") == 0))
                 .withColumn("code", F.when(long, LONG).otherwise(F.col("code"))))
    # At most one entry for every bucket_rows indexed rows.
    cut = {(r["table"], r["code"]): -(-r["count"] // bucket_rows) for r in
           index.groupBy("table", "code").count().where(F.col("count") > bucket_rows).collect()}

    def part_of(table: int, codes: np.ndarray, slices: np.ndarray) -> np.ndarray:
        mixed = (codes + slices * 1_000_003).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed >> np.uint64(33)) % np.uint64(parts)).astype(np.int64) * hashing.tables + table

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tables, codes = (np.asarray(batch[c]) for c in ("vec_id", "table", "code"))
            pieces = np.array([cut.get(x, 1) for x in zip(tables.tolist(), codes.tolist())], dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["vector"], batch["code"], pa.array(part_of(tables, codes, ids % pieces))],
                ["vec_id", "vector", "code", "part"])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, matrix in _by_length(batches):
            for t in range(hashing.tables):
                visits = hashing.visits(hashing.slots(matrix, t), t)
                who, where = [], []
                for i, codes in enumerate(visits):
                    extra = [(c, s) for c in codes.tolist() for s in range(1, cut.get((t, c), 1))] if cut else []
                    more = np.array(extra, dtype=np.int64).reshape(-1, 2)
                    to = np.unique(part_of(t, np.concatenate([codes, more[:, 0]]),
                                           np.concatenate([np.zeros(len(codes), np.int64), more[:, 1]])))
                    who.append(np.full(len(to), i))
                    where.append(to)
                who = np.concatenate(who)
                yield _rows(ids[who], matrix[who], part=np.concatenate(where))

    def search(members: pa.Table, asked: pa.Table) -> pa.Table:
        return _search(members, asked, k, hashing)

    def search_all(members: pa.Table, asked: pa.Table) -> pa.Table:
        return _search(members, asked, k, None)

    dealt = index.mapInArrow(deal, "vec_id long, vector array<double>, code long, part long")
    routed = queries.mapInArrow(route, "vec_id long, vector array<double>, part long")
    found = dealt.groupBy("part").cogroup(routed.groupBy("part")).applyInArrow(search, FOUND).distinct().checkpoint()
    full = found.groupBy("query_id").count().where(F.col("count") >= k)
    short = queries.join(full, F.col("vec_id") == F.col("query_id"), "left_anti").checkpoint()
    if not short.isEmpty():
        # Table 0 holds every row once, over all of its parts.
        sent = short.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit((parts - 1) * hashing.tables), F.lit(hashing.tables)).cast("array<long>")))
        rest = dealt.where(F.col("part") % hashing.tables == 0).groupBy("part").cogroup(sent.groupBy("part"))
        found = found.unionByName(rest.applyInArrow(search_all, FOUND))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and matrices of at most 1,000 vectors of one length."""
    for batch in batches:
        ids, lists = np.asarray(batch["vec_id"]), batch["vector"]
        sizes = np.asarray(lists.value_lengths())
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            for some in np.array_split(at, -(-len(at) // 1000)):
                yield ids[some], np.asarray(lists.take(pa.array(some)).flatten()).reshape(len(some), size)


def _rows(ids: np.ndarray, matrix: np.ndarray, **more: np.ndarray) -> pa.RecordBatch:
    at = np.arange(len(ids) + 1, dtype=np.int32) * matrix.shape[1]
    vectors = pa.ListArray.from_arrays(pa.array(at), pa.array(matrix.ravel()))
    return pa.RecordBatch.from_arrays([pa.array(ids), vectors, *map(pa.array, more.values())],
                                      ["vec_id", "vector", *more])


def _search(members: pa.Table, asked: pa.Table, k: int, hashing: HashTables | None) -> pa.Table:
    """The best k members of each query's visited buckets, in one part of one table.
    Without `hashing` every query visits all members."""
    out = []
    if len(members) and len(asked):
        table = int(members["part"][0].as_py() % hashing.tables) if hashing else 0
        queries = list(_by_length(asked.combine_chunks().to_batches()))
        for size in {m.shape[1] for _, m in queries}:
            own = members.filter(pa.compute.equal(pa.compute.list_value_length(members["vector"]), size))
            if not len(own):
                continue
            own = own.sort_by("code").combine_chunks()
            ids = np.asarray(own["vec_id"])
            matrix = np.asarray(own["vector"].combine_chunks().flatten()).reshape(len(ids), size)
            buckets, first = np.unique(np.asarray(own["code"]) if hashing else np.arange(len(ids)) // ROWS_AT_ONCE, return_index=True)
            last = np.append(first[1:], len(ids))
            for query_ids, wanted in queries:
                if wanted.shape[1] == size:
                    visits = (hashing.visits(hashing.slots(wanted, table), table) if hashing
                              else np.broadcast_to(buckets, (len(wanted), len(buckets))))
                    out.append(_best(query_ids, wanted, visits, ids, matrix, buckets, first, last, k))
    q, v, s = (np.concatenate(x) for x in zip(*out)) if out else ([], [], [])
    return pa.table({"query_id": pa.array(q, pa.int64()), "vec_id": pa.array(v, pa.int64()),
                     "score": pa.array(s, pa.float64())})


def _best(query_ids, wanted, visits, ids, matrix, buckets, first, last, k):
    """Scores bucket after bucket for all queries that visit it, and keeps what can
    still be among a query's k best."""
    at = np.searchsorted(buckets, visits)
    at[at == len(buckets)] = 0
    query, column = np.nonzero(buckets[at] == visits)
    bucket = at[query, column]
    order = np.argsort(bucket, kind="stable")
    query, bucket = query[order], bucket[order]
    bounds = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
    floor = np.full(len(wanted), -np.inf)
    held, size = [], 0

    def compact():
        nonlocal held, size
        q, m = (np.concatenate(x) for x in zip(*held))
        # Row by row, so that equal vectors have equal scores.
        s = np.concatenate([(wanted[q[i:i + 65536]] * matrix[m[i:i + 65536]]).sum(axis=1)
                            for i in range(0, len(q), 65536)])
        by = np.lexsort((ids[m], -s, q))
        q, m, s = q[by], m[by], s[by]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        keep = rank < k
        full = rank == k - 1
        floor[q[full]] = s[full] - 1e-9 * (1 + np.abs(s[full]))
        held, size = [(q[keep], m[keep])], int(keep.sum())
        return q[keep], m[keep], s[keep]

    for a, b in zip(bounds[:-1], bounds[1:]):
        who, rows = query[a:b], slice(first[bucket[a]], last[bucket[a]])
        score = wanted[who] @ matrix[rows].T
        i, j = np.nonzero((score >= floor[who][:, None]) & (ids[rows][None, :] != query_ids[who][:, None]))
        held.append((who[i], j + rows.start))
        size += len(i)
        if size > 200_000 + 2 * k * len(wanted):
            compact()
    if not size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    q, m, s = compact()
    return query_ids[q], ids[m], s


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other rows of every twentieth row of `embeddings`."""
    vectors = usable_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), "vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
