"""The audience of all channels at each run, and what it tells about broadcasts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewership.operators.hls import valid_loads


def _minutes(first: str, last: str):
    return F.explode(F.sequence(F.date_trunc("minute", first), F.date_trunc("minute", last), F.expr("INTERVAL 1 MINUTE")))


def tick_audiences(runs: DataFrame, failures: DataFrame, counts: DataFrame, sources: tuple[str, ...]) -> DataFrame:
    """One row for each run tick and source: the sum of its viewers over all streams, 0 if
    none, and whether the source did not fail. `failures` has tick, source and reason.

    Output: ``tick, source, ok, reason, viewers``.
    """
    base = runs.select("tick").distinct().select("tick", F.explode(F.array(*map(F.lit, sources))).alias("source"))
    sums = counts.groupBy("tick", "source").agg(F.sum("viewers").alias("viewers"))
    failed = failures.select("tick", "source", "reason", F.lit(True).alias("failed"))
    return base.join(sums, ["tick", "source"], "left").join(failed, ["tick", "source"], "left").select(
        "tick", "source", F.col("failed").isNull().alias("ok"), "reason", F.coalesce("viewers", F.lit(0)).cast("bigint").alias("viewers"))


def broadcasts(decoded: DataFrame, active: DataFrame, runs: DataFrame, stream: str, app: str = "live",
               gap: timedelta = timedelta(minutes=30)) -> DataFrame:
    """When a stream was on air: ticks at which an expected edge lists it, whatever its
    viewers, joined to one broadcast while they are less than ``gap`` apart.

    Output: ``started, ended``, the first and last tick on air.
    """
    edges = active.where("source = 'rtmp'").select("tick", F.col("endpoint").alias("edge"))
    on_air = (decoded.where((F.col("app") == app) & (F.col("stream") == stream)).join(edges, ["tick", "edge"], "left_semi")
              .join(runs, "tick", "left_semi").select("tick").distinct())
    # Ticks are whole minutes, so a second less keeps those exactly `gap` apart separate.
    within = f"{int(gap.total_seconds()) - 1} seconds"
    return on_air.groupBy(F.session_window("tick", within)).agg(
        F.min("tick").alias("started"), F.max("tick").alias("ended")).drop("session_window")


def broadcast_report(shows: DataFrame, audiences: DataFrame, loads: DataFrame) -> DataFrame:
    """How large each broadcast's audience was on every channel. ``runs`` counts ticks at which
    the source did not fail; without any, its figures are null. ``reach`` counts the distinct
    HLS viewers between the first and last tick.

    Output: ``started, ended, source, runs, peak, peak_at, mean, reach``.
    """
    on_air = shows.select("started", "ended", _minutes("started", "ended").alias("tick"))
    sources = shows.select("started", "ended", F.explode(F.array(*map(F.lit, ("hls", "rtmp", "icecast", "youtube")))).alias("source"))
    sizes = (on_air.drop("ended").join(audiences.where("ok"), "tick").groupBy("started", "source").agg(
        F.count("*").alias("runs"), F.max("viewers").alias("peak"),
        F.max_by("tick", F.struct("viewers", -F.unix_micros("tick"))).alias("peak_at"), F.avg("viewers").alias("mean")))
    # One row for each minute on air: small next to the loads, whatever their number.
    seen = valid_loads(loads).select("ts", "uid", F.date_trunc("minute", "ts").alias("tick")).join(F.broadcast(on_air), "tick")
    reach = (seen.where("ts <= ended").groupBy("started").agg(F.count_distinct("uid").alias("reach"))
             .withColumn("source", F.lit("hls")))
    return sources.join(sizes, ["started", "source"], "left").join(reach, ["started", "source"], "left").select(
        "started", "ended", "source", F.coalesce("runs", F.lit(0)).cast("bigint").alias("runs"), "peak", "peak_at", "mean",
        F.when(F.col("source") == "hls", F.coalesce("reach", F.lit(0))).cast("bigint").alias("reach"))


def broadcast_flow(shows: DataFrame, sessions: DataFrame) -> DataFrame:
    """How many viewing sessions went on, began and ended in each minute of a broadcast. A
    session has a load in nearly each of its minutes, so the rows in between are no more
    than the loads.

    Output: ``started, minute, watching, joined, departed``.
    """
    first, last = F.date_trunc("minute", "started"), F.date_trunc("minute", "ended")
    present = sessions.select(first.alias("first"), last.alias("last"), _minutes("started", "ended").alias("minute"))
    counted = present.groupBy("minute").agg(
        F.count("*").alias("watching"), F.count_if(F.col("first") == F.col("minute")).alias("joined"),
        F.count_if(F.col("last") == F.col("minute")).alias("departed"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return shows.select("started", _minutes("started", "ended").alias("minute")).join(counted, "minute", "left").select(
        "started", "minute", count("watching"), count("joined"), count("departed"))


def bridged_audiences(audiences: DataFrame, max_age: timedelta = timedelta(minutes=10)) -> DataFrame:
    """The audience over all channels at each tick. Where a source failed, its last good
    value younger than ``max_age`` stands in, and ``bridged`` counts such sources.

    Output: ``tick, hls, rtmp, icecast, youtube, total, bridged``.
    """
    # Every good value serves the few ticks that it is young enough for.
    until = F.col("good_tick") + F.lit(max_age) - F.expr("INTERVAL 1 MINUTE")
    good = audiences.where("ok").select("source", F.col("tick").alias("good_tick"), "viewers").withColumn(
        "tick", F.explode(F.sequence("good_tick", until, F.expr("INTERVAL 1 MINUTE"))))
    last = good.groupBy("tick", "source").agg(F.max(F.struct("good_tick", "viewers")).alias("last"))
    rows = audiences.select("tick", "source").join(last, ["tick", "source"], "left")
    columns = [F.max(F.when(F.col("source") == s, F.col("last.viewers"))).alias(s) for s in ("hls", "rtmp", "icecast", "youtube")]
    return rows.groupBy("tick").agg(*columns, F.sum("last.viewers").alias("total"),
                                    F.count_if(F.col("last.good_tick") < F.col("tick")).alias("bridged"))
