"""Monitoring metrics: one value per (source, stream) per run, zero for
every required series that was not observed, formatted as sender lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewership.functions import metric_line

def required_grid(ticks: DataFrame, required: DataFrame) -> DataFrame:
    """Every required ``(source, stream)`` at every tick, with 0 viewers.

    The output is exactly ticks x required series, so it is a product by
    definition.
    """
    series = required.select("source", "stream").distinct()
    return ticks.select("tick").distinct().crossJoin(series).withColumn("viewers", F.lit(0).cast("bigint"))


def zero_fill(observed: DataFrame, required: DataFrame, ticks: DataFrame) -> DataFrame:
    """Observed series plus a zero for each required series not observed.

    Observed series that are not required are kept. A union and a keyed
    maximum (observed counts are never negative) instead of a full outer
    join, so the merge combines map-side. Output: ``tick, source, stream,
    viewers``.
    """
    obs = observed.select("tick", "source", "stream", F.col("viewers").cast("bigint"))
    both = obs.withColumn("seen", F.lit(1)).unionByName(
        required_grid(ticks, required).withColumn("seen", F.lit(0)))
    return both.groupBy("tick", "source", "stream").agg(
        F.max_by("viewers", "seen").alias("viewers"))


def run_hosts(runs: DataFrame) -> DataFrame:
    """The reporting host of each tick: that of its earliest run."""
    return runs.groupBy("tick").agg(F.min_by("host", "started_at").alias("host"))


def lines(metrics: DataFrame, hosts: DataFrame) -> DataFrame:
    """Sender lines per tick. Output: ``tick, value``."""
    return metrics.join(hosts, "tick").select(
        "tick", metric_line(F.col("host"), F.col("source"), F.col("stream"), F.col("viewers")).alias("value"))


def label(metrics: DataFrame, failed: DataFrame) -> DataFrame:
    """Tells observed metrics from true zeros and zeros of failed polls.

    ``failed``: ``tick, source`` of sources whose poll failed. Output:
    ``tick, source, stream, viewers, state``.
    """
    f = failed.select("tick", "source").distinct().withColumn("failed", F.lit(True))
    return metrics.join(f, ["tick", "source"], "left").select(
        "tick", "source", "stream", "viewers",
        F.when(F.col("viewers") >= 1, "observed").when(F.col("failed"), "failed")
        .otherwise("empty").alias("state"))
