"""Parquet tables owned by the jobs: the load log, history, snapshot,
settled answers, quarantine and metric lines.

Each table is partitioned so a run rewrites only what it touches: loads by
hour, history and answers by source and day. The snapshot is kept as whole
versions (snapshot.py). Parquet
has no MERGE, and Spark cannot overwrite a path it is reading, so a rewrite
first writes the new contents of the touched partitions to a staging folder
of this run, then swaps them in with a dynamic partition overwrite. Each
step is safe to rerun after a stop. Only staging folders this store created
are ever removed.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewership import schemas
from viewership.session import checkpoint_root
from viewership.sources.snapshot import Snapshot, source_label

ANSWERS = T.StructType([
    T.StructField("tick", schemas.TS), T.StructField("kind", T.StringType()),
    T.StructField("endpoint", T.StringType()), T.StructField("source", T.StringType()),
    T.StructField("response_id", T.LongType()), T.StructField("fetched_at", schemas.TS),
    T.StructField("status", T.IntegerType()), T.StructField("body", T.StringType()),
])
QUARANTINE = T.StructType(list(schemas.LOADS.fields) + [T.StructField("rule", T.StringType())])
VIEWERS = T.StructType([f for f in schemas.LOADS.fields if f.name != "ip"])
SECRETS = T.StructType([T.StructField("ts", schemas.TS), T.StructField("secret", T.StringType())])
ARCHIVE = T.StructType([T.StructField("visitor", T.StringType()) if f.name == "ip" else f
                        for f in schemas.EDGE_REQUESTS.fields if f.name != "user_agent"])
DONE = T.StructType([T.StructField("tick", schemas.TS)])
LINES = T.StructType([T.StructField("tick", schemas.TS), T.StructField("value", T.StringType())])

HOUR = "yyyy-MM-dd-HH"
RANGE = 1_000_000  # rows that one task sorts, some 170 MB of loads
SMALL_RANGE = 100_000  # shorter ranges aren't worth a task of their own


def _hour():
    return F.date_format("ts", HOUR)


# Table -> (schema, partition columns and how each is derived from a row).
LAYOUT = {
    "loads": (schemas.LOADS, {"hour": _hour}),
    "quarantine": (QUARANTINE, {"rule": lambda: F.col("rule"), "hour": _hour}),
    "viewers": (VIEWERS, {"hour": _hour}),
    "archive": (ARCHIVE, {"hour": _hour}),
    "secrets": (SECRETS, {"hour": _hour}),
    "history": (schemas.HISTORY, {"source_label": source_label,
                                  "day": lambda: F.date_format("ts", "yyyy-MM-dd")}),
    "rejected": (schemas.HISTORY, {"day": lambda: F.date_format("ts", "yyyy-MM-dd")}),
    "answers": (ANSWERS, {"source_label": source_label,
                          "day": lambda: F.date_format("tick", "yyyy-MM-dd")}),
    "runs": (schemas.RUNS, {"day": lambda: F.date_format("tick", "yyyy-MM-dd")}),
    "done": (DONE, {"day": lambda: F.date_format("tick", "yyyy-MM-dd")}),
    "lines": (LINES, {"minute": lambda: F.date_format("tick", "yyyy-MM-dd-HH-mm")}),
    "counts": (schemas.HISTORY, {"day": lambda: F.date_format("ts", "yyyy-MM-dd")}),
}


class TableStore:
    """The job-owned tables under ``root`` (a shared folder on a cluster)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.snapshot = Snapshot(spark, f"{self.root}/latest")
        self._made: list[str] = []

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def exists(self, name: str) -> bool:
        fs, p = self._fs(self.path(name))
        return fs.exists(p)

    def newest_hour(self, name: str) -> str | None:
        """The newest hour for which a table kept by hour has a partition."""
        fs, p = self._fs(self.path(name))
        names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
        return max((n.removeprefix("hour=") for n in names if n.startswith("hour=") and n[5].isdigit()), default=None)

    def _full_schema(self, name: str) -> T.StructType:
        schema, parts = LAYOUT[name]
        extra = [T.StructField(c, T.StringType()) for c in parts if c not in schema.fieldNames()]
        return T.StructType(list(schema.fields) + extra)

    def read(self, name: str, with_partitions: bool = False) -> DataFrame:
        """The table's rows; empty (with its schema) before the first write."""
        if name == "latest":
            return self.snapshot.read()
        schema, parts = LAYOUT[name]
        if not self.exists(name):
            df = self.spark.createDataFrame([], self._full_schema(name))
        else:
            df = self.spark.read.schema(self._full_schema(name)).parquet(self.path(name))
        if "hour" in parts:  # a row that has an hour but no time marks an emptied partition
            df = df.where("ts IS NOT NULL OR hour IS NULL")
        return df if with_partitions else df.select(*schema.fieldNames())

    def read_touched(self, name: str, rows: DataFrame) -> DataFrame:
        """The stored rows of the partitions that ``rows`` fall into. The range of each partition column prunes the
        scan; a semi-join picks the partitions within it."""
        schema, parts = LAYOUT[name]
        keys = rows.select(*(F.col(c) if c in schema.fieldNames() else expr().alias(c) for c, expr in parts.items())).distinct()
        stored = self.read(name, with_partitions=True)
        bounds = keys.agg(*(f(c).alias(f"{c}_{n}") for c in parts for n, f in (("low", F.min), ("high", F.max)))).first()
        for c in parts:
            stored = stored.where(F.col(c).between(F.lit(bounds[f"{c}_low"]), F.lit(bounds[f"{c}_high"])))
        # There is one key for each folder at most, so the keys go to the stored rows, not the other way round.
        return stored.join(F.broadcast(keys), list(parts), "left_semi").select(*schema.fieldNames())

    def _with_parts(self, name: str, df: DataFrame) -> DataFrame:
        schema, parts = LAYOUT[name]
        out = df.select(*schema.fieldNames())
        for c, expr in parts.items():
            if c not in schema.fieldNames():
                out = out.withColumn(c, expr())
        return out

    def _laid_out(self, name: str, df: DataFrame) -> DataFrame:
        """Rows as they are written: few files to a partition, however large it
        is, and each file in time order, so that readers can skip parts of it."""
        schema, parts = LAYOUT[name]
        time = [f.name for f in schema.fields if f.dataType == schemas.TS][:1]
        return (self._with_parts(name, df).hint("rebalance", *map(F.col, parts))
                .sortWithinPartitions(*parts, *time))

    def append(self, name: str, df: DataFrame) -> None:
        """Adds rows; the commit of a Spark write is all or nothing."""
        _, parts = LAYOUT[name]
        self._laid_out(name, df).write.mode("append").partitionBy(*parts).parquet(self.path(name))

    def distinct_rows(self, name: str, df: DataFrame, size: int | None = None) -> DataFrame:
        """Each distinct row once, laid out as it is written. Rows are shuffled only once, by ranges of time, which
        brings copies together. One sort then puts copies side by side, so that they go without a table of all rows
        in memory, and already is the order in which rows are stored. With ``size``, about how many rows there are
        (counted if not given), the ranges grow in number, not in length, so that each can be sorted in memory."""
        schema, parts = LAYOUT[name]
        size = df.count() if size is None else size
        spread = min(self.spark.sparkContext.defaultParallelism, size // SMALL_RANGE)
        rows = self._with_parts(name, df.repartitionByRange(1 + max(size // RANGE, spread), "ts"))
        copies = Window.partitionBy(*parts, "ts", *(c for c in schema.fieldNames() if c != "ts")).orderBy("ts")
        return (rows.withColumn("copy", F.row_number().over(copies)).where("copy = 1").drop("copy")
                .sortWithinPartitions(*parts, "ts"))

    def append_distinct(self, name: str, df: DataFrame, size: int | None = None) -> None:
        """Adds each distinct row of a table kept by hour once."""
        self.distinct_rows(name, df, size).write.mode("append").partitionBy(*LAYOUT[name][1]).parquet(self.path(name))

    def _stage(self, name: str, df: DataFrame) -> DataFrame:
        staging = f"{self.root}/_staging/{name}-{uuid.uuid4().hex[:12]}"
        _, parts = LAYOUT[name]
        df.write.mode("overwrite").partitionBy(*parts).parquet(staging)
        self._made.append(staging)
        return self.spark.read.schema(self._full_schema(name)).parquet(staging)

    def replace_partitions(self, name: str, rows: DataFrame) -> None:
        """Replaces every partition ``rows`` touches with exactly ``rows``;
        untouched partitions stay as they are."""
        _, parts = LAYOUT[name]
        staged = self._stage(name, self._laid_out(name, rows))
        (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*parts).parquet(self.path(name)))
        self.drop_staging()

    def expire(self, name: str, cutoff: datetime) -> None:
        """Removes the rows of a table kept by hour that are older than ``cutoff``, in one write
        however many hours have passed. An emptied partition keeps a row without values."""
        _, parts = LAYOUT[name]
        cut_hour = F.date_format(F.lit(cutoff), HOUR)
        stored = self.read(name, with_partitions=True).where(F.col("hour") <= cut_hour)
        old = F.col("ts") < F.lit(cutoff)
        touched = stored.where(old).select(*parts).distinct()
        kept = stored.where((F.col("hour") == cut_hour) & ~old)
        staged = self._stage(name, kept.unionByName(touched, allowMissingColumns=True).hint("rebalance", *map(F.col, parts)))
        (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*parts).parquet(self.path(name)))
        self.drop_staging()

    def write(self, name: str, df: DataFrame) -> None:
        """Writes a table from scratch (first load or full rebuild) from rows
        that do not read this table."""
        if name == "latest":
            return self.snapshot.write(df)
        _, parts = LAYOUT[name]
        self._laid_out(name, df).write.mode("overwrite").partitionBy(*parts).parquet(self.path(name))

    def seed(self, name: str, df: DataFrame) -> None:
        """Writes a table unless an earlier run has written it already."""
        if name == "latest" and any(self.snapshot.versions()):
            return
        fs, done = self._fs(f"{self.path(name)}/_SUCCESS")
        if not fs.exists(done):
            self.write(name, df)

    def drop_staging(self) -> None:
        """Removes the staging folders this store made in this run."""
        while self._made:
            fs, p = self._fs(self._made.pop())
            fs.delete(p, True)


def append_counts(store: TableStore, rows: DataFrame, name: str = "history") -> None:
    """Appends rows whose key is not stored yet; a retry adds nothing."""
    checkpoint_root(store.spark)
    rows = rows.select(*schemas.HISTORY.fieldNames()).checkpoint()
    key = ["ts", "source", "stream", "method"]
    stored = store.read_touched(name, rows).select(*key)
    store.append(name, rows.join(stored, key, "left_anti").checkpoint())
