"""Reports over all channels: the audience at each run, the course of broadcasts, the cost of
searching, and what runs leave behind that stop at the first source that fails."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewership.config import DEFAULTS, SOURCES, RunParameters
from viewership.operators import audience, hls, metrics, tables as ops, youtube
from viewership.plans.metrics import RunInputs
from viewership.plans.polls import materialize
from viewership.plans.runs import publish_lines
from viewership.session import new_run_dir
from viewership.sources import documents
from viewership.sources.store import TableStore, append_counts

SEARCH_INTERVALS = (5, 10, 15, 20, 30, 60)
DAILY_QUOTA = 10_000
SEARCH_COST, LOOKUP_COST = 102, 2


def _counts(r: RunInputs, records: DataFrame) -> DataFrame:
    """What every source counted at every run. Output: ``tick, source, stream, viewers``."""
    p = r.params
    videos = youtube.refresh_counts(records).select("tick", F.lit("youtube").alias("source"), F.col("video").alias("stream"), "viewers")
    return (hls.trailing_backfill(r.loads, r.runs, p.trailing, p.method).select("tick", "source", "stream", "viewers")
            .unionByName(r.rtmp_viewers(p.rtmp_app)).unionByName(r.icecast_listeners()).unionByName(videos))


def _failures(r: RunInputs, records: DataFrame) -> DataFrame:
    videos = youtube.refresh_health(records).withColumn("source", F.lit("youtube"))
    return r.health().unionByName(videos).where(~F.col("ok")).select("tick", "source", "reason")


def _audiences(r: RunInputs) -> DataFrame:
    return materialize(audience.tick_audiences(r.runs, _failures(r, r.records()), _counts(r, r.records()), SOURCES))


def _broadcasts(r: RunInputs) -> DataFrame:
    p = r.params
    return materialize(audience.broadcasts(documents.decode_rtmp(r.answers), r.active, r.runs, p.watch_stream, p.rtmp_app))


def broadcast_report_job(spark: SparkSession, root: str, params: RunParameters = DEFAULTS) -> DataFrame:
    """After an event: when each broadcast ran, and its audience on every channel."""
    r = RunInputs(spark, root, params)
    return audience.broadcast_report(_broadcasts(r), _audiences(r), r.loads)


def broadcast_flow_job(spark: SparkSession, root: str, params: RunParameters = DEFAULTS) -> DataFrame:
    """Viewers who watched, came and left in each minute of every broadcast."""
    r = RunInputs(spark, root, params)
    return audience.broadcast_flow(_broadcasts(r), hls.sessions(r.loads))


def audience_timeline_job(spark: SparkSession, root: str, params: RunParameters = DEFAULTS) -> DataFrame:
    """The audience over all channels at every run, with failed polls bridged."""
    return audience.bridged_audiences(_audiences(RunInputs(spark, root, params)), params.max_age)


def strict_backfill_job(spark: SparkSession, root: str, params: RunParameters = DEFAULTS) -> DataFrame:
    """Replays every run as one that stops at the first source that fails. What the sources
    before it counted is stored in history; only runs that reach the end publish metric lines.
    The video step carries its cache over the runs that reach it.

    Output: ``tick, source, outcome, reason, viewers``; one row for each run tick and source.
    """
    r = RunInputs(spark, root, params)
    polled = r.health()
    stopped = polled.where(~F.col("ok")).select("tick").distinct()
    records = materialize(youtube.refresh(r.facts().join(stopped, "tick", "left_anti"), None, params.max_age))
    counts = materialize(_counts(r, records))
    order = {source: i for i, source in enumerate(("hls", "rtmp", "icecast", "youtube"))}
    rank = F.element_at(F.create_map(*(F.lit(x) for pair in order.items() for x in pair)), F.col("source"))
    rows = audience.tick_audiences(r.runs, _failures(r, records), counts, tuple(order)).withColumn("place", rank)
    first = rows.where(~F.col("ok")).groupBy("tick").agg(F.min("place").alias("stop"))
    at_stop = F.col("place") == F.col("stop")
    done = F.col("stop").isNull() | (F.col("place") < F.col("stop"))
    result = materialize(rows.join(first, "tick", "left").select(
        "tick", "source", F.when(done, "done").when(at_stop, "failed").otherwise("not reached").alias("outcome"),
        F.when(at_stop, F.col("reason")).alias("reason"), F.when(done, F.col("viewers")).alias("viewers")))

    store = TableStore(spark, new_run_dir(spark, "strict"))
    store.write("history", r.history)
    finished = result.where("outcome = 'done'").select("tick", "source")
    append_counts(store, ops.polled_rows(counts.where("source <> 'hls'").join(finished, ["tick", "source"], "left_semi")))
    whole = r.runs.join(result.where("outcome <> 'done'"), "tick", "left_anti")
    totals = result.where("source = 'youtube'").select("tick", "source", F.lit("live").alias("stream"), "viewers")
    observed = counts.where("source <> 'youtube'").unionByName(totals).join(whole, "tick", "left_semi")
    publish_lines(store, metrics.lines(metrics.zero_fill(observed, r.required, whole), metrics.run_hosts(whole)))
    return result


def search_schedule_job(spark: SparkSession, root: str, params: RunParameters = DEFAULTS) -> DataFrame:
    """What searching for live videos at different intervals would have cost and missed. Every
    interval replays all runs with a cache of its own.

    Output: ``search_every, searches, lookups, units, busiest_day, within_quota, failed,
    counted, missed``.
    """
    r = RunInputs(spark, root, params)
    facts = materialize(r.facts())
    every = youtube.viewers_all(documents.decode_videos(r.answers), r.runs).agg(F.coalesce(F.sum("viewers"), F.lit(0)).alias("every"))
    trials = None
    for minutes in SEARCH_INTERVALS:
        scheduled = facts.withColumn("scheduled", F.minute("tick") % minutes == 0)
        records = youtube.refresh(scheduled, None, params.max_age).withColumn("search_every", F.lit(minutes))
        trials = records if trials is None else trials.unionByName(records)
    record = lambda name: F.col("record") == name
    by_day = trials.groupBy("search_every", F.to_date("tick").alias("day")).agg(
        F.count_if(record("health") & (F.col("via") == "search")).alias("searches"),
        F.count_distinct(F.when(record("select"), F.struct("tick", "video"))).alias("lookups"),
        F.count_if(record("health") & ~F.col("ok")).alias("failed"),
        F.coalesce(F.sum(F.when(record("count"), F.col("viewers"))), F.lit(0)).alias("counted"))
    by_day = by_day.withColumn("units", SEARCH_COST * F.col("searches") + LOOKUP_COST * F.col("lookups"))
    sums = by_day.groupBy("search_every").agg(*(F.sum(c).alias(c) for c in ("searches", "lookups", "units", "failed", "counted")),
                                              F.max("units").alias("busiest_day"))
    # Without runs there are no records; every interval still has its row.
    intervals = spark.range(1).select(F.explode(F.array(*map(F.lit, SEARCH_INTERVALS))).alias("search_every"))
    number = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return intervals.join(sums, "search_every", "left").select(
        "search_every", number("searches"), number("lookups"), number("units"), number("busiest_day"),
        (F.coalesce("busiest_day", F.lit(0)) <= DAILY_QUOTA).alias("within_quota"), number("failed"), number("counted"),
        (every.scalar() - F.coalesce("counted", F.lit(0))).cast("bigint").alias("missed"))
