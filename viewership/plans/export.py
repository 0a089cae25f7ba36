"""Export of the load log, history and snapshot to a relational database
under the stored tables' original names and columns.

Rows the database's constraints would refuse are rejected before the write:
NULLs, unknown labels, over-long text, counts outside a 16-bit integer, and
all but one row per primary key (the largest count for history and
snapshot, any copy for loads).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewership import config
from viewership.session import prepare
from viewership.sources import tables

# Target table, its primary key and its columns in order (stored name -> column).
TARGETS = {
    "hls_pl_loads": (["ts", "ip", "uid", "stream"],
                     [("ts", "timestamp"), ("ip", "ip"), ("uid", "uid"), ("stream", "stream")]),
    "viewcount": (["ts", "source", "stream", "method"],
                  [("ts", "timestamp"), ("source", "source"), ("stream", "stream"),
                   ("viewers", "count"), ("method", "method")]),
    "viewers_latest": (["source", "stream", "method"],
                       [("source", "source"), ("stream", "stream"), ("method", "method"),
                        ("ts", "timestamp"), ("viewers", "count")]),
}


def _acceptable(name: str) -> F.Column:
    if name == "hls_pl_loads":
        return (F.col("ts").isNotNull() & F.col("ip").isNotNull() & F.col("uid").isNotNull()
                & F.col("stream").isNotNull() & (F.char_length("ip") <= config.LOAD_IP_MAX)
                & (F.char_length("stream") <= config.LOAD_STREAM_MAX))
    ok = F.lit(True)
    for c in ("ts", "source", "stream", "method", "viewers"):
        ok = ok & F.col(c).isNotNull()
    return (ok & F.col("source").isin(*config.SOURCES) & F.col("method").isin(*config.METHODS)
            & (F.char_length("stream") <= config.STORED_STREAM_MAX)
            & F.col("viewers").between(config.COUNT_MIN, config.COUNT_MAX))


def exportable(name: str, df: DataFrame) -> DataFrame:
    """The rows of one table that the database would accept, one per key,
    renamed to the target's columns."""
    key, cols = TARGETS[name]
    ok = df.where(_acceptable(name))
    if name == "hls_pl_loads":
        best = ok.dropDuplicates(key)
    else:
        rank = F.row_number().over(Window.partitionBy(*key).orderBy(F.col("viewers").desc()))
        best = ok.withColumn("_r", rank).where(F.col("_r") == 1).drop("_r")
    return best.select(*[F.col(src).alias(dst) for src, dst in cols])


def export_counts(loads: DataFrame, history: DataFrame, latest: DataFrame) -> DataFrame:
    """Rows each target would receive and reject. Output: ``table, written,
    rejected``."""
    parts = []
    for name, df in (("hls_pl_loads", loads), ("viewcount", history), ("viewers_latest", latest)):
        written = exportable(name, df).agg(F.count("*")).scalar()
        parts.append(df.agg(F.count("*").alias("total")).select(
            F.lit(name).alias("table"), written.alias("written"),
            (F.col("total") - written).alias("rejected")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def jdbc_export(spark: SparkSession, root: str, url: str, properties: dict,
                mode: str = "append") -> DataFrame:
    """Writes the three tables to the database at ``url`` and reads back the
    written row counts. Output: ``table, written, rejected``."""
    prepare(spark)
    sources = {"hls_pl_loads": tables.loads(spark, root), "viewcount": tables.history(spark, root),
               "viewers_latest": tables.latest(spark, root)}
    rows = []
    for name, df in sources.items():
        exportable(name, df).write.jdbc(url, name, mode=mode, properties=properties)
        written = spark.read.jdbc(url, name, properties=properties).count()
        rows.append((name, written, df.count() - written))
    return spark.createDataFrame(rows, "table string, written bigint, rejected bigint")
