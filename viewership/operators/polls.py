"""Polled sources: settling answers, expected requests, poll health and the
RTMP and Icecast viewer counts.

A run polls every configured RTMP edge and the Icecast server. One missing
or bad answer voids that source for the run (its counts are unknown, not
zero); the other sources continue. These operators work on any number of
run ticks at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewership import config
from viewership.functions import strip_ws
from viewership.sources import documents as docs

# Failure reasons of a polled source, in the order they are reported.
REASONS = ("missing", "status", "document", "count")
POLLED = ("rtmp", "icecast")
_KIND_OF = {"rtmp": config.RTMP_KIND, "icecast": config.ICECAST_KIND}


def settle_answers(responses: DataFrame) -> DataFrame:
    """One answer per ``(tick, kind, endpoint)``: the attempt with the latest
    ``fetched_at``, ties to the largest ``response_id``; exact copies count
    once. A hash aggregate with map-side combining: no sort of the log.

    Output: ``tick, kind, endpoint, source, response_id, fetched_at, status,
    body``.
    """
    latest = F.max_by(
        F.struct("source", "response_id", "fetched_at", "status", "body"),
        F.struct("fetched_at", "response_id"))
    return responses.groupBy("tick", "kind", "endpoint").agg(latest.alias("a")).select(
        "tick", "kind", "endpoint", "a.source", "a.response_id", "a.fetched_at",
        "a.status", "a.body")


def run_ticks(runs: DataFrame) -> DataFrame:
    """Distinct run minutes; two runs in one minute count once."""
    return runs.select("tick").distinct()


def clean_targets(targets: DataFrame) -> DataFrame:
    """Endpoints trimmed of white space; RTMP host names lower-cased."""
    ep = strip_ws(F.col("endpoint"))
    return targets.select(
        "source", "kind",
        F.when(F.col("source") == "rtmp", F.lower(ep)).otherwise(ep).alias("endpoint"),
        "active_from", "active_to")


def active_targets(targets: DataFrame, runs: DataFrame) -> DataFrame:
    """Every endpoint a run must poll, for every distinct run tick.

    Targets are expanded to the hours of their active span (clipped to the
    runs' span) and equi-joined with the ticks on the hour, then the exact
    ``[active_from, active_to)`` test is applied: an equi-join, not a
    pairing of every tick with every target.
    Output: ``tick, source, kind, endpoint``.
    """
    ticks = run_ticks(runs)
    span = ticks.agg(F.min("tick").alias("lo"), F.max("tick").alias("hi")).first()
    spark = runs.sparkSession
    if span is None or span["lo"] is None:
        return spark.createDataFrame([], "tick timestamp, source string, kind string, endpoint string")
    lo, hi = F.lit(span["lo"]), F.lit(span["hi"])
    t = clean_targets(targets)
    start = F.date_trunc("hour", F.greatest(F.coalesce("active_from", lo), lo))
    stop = F.date_trunc("hour", F.least(F.coalesce("active_to", hi), hi))
    hours = t.select("*", F.explode(F.when(start <= stop, F.sequence(
        start, stop, F.expr("INTERVAL 1 HOUR")))).alias("hour"))
    joined = hours.join(ticks.withColumn("hour", F.date_trunc("hour", "tick")), "hour")
    live = joined.where(
        (F.col("active_from").isNull() | (F.col("active_from") <= F.col("tick")))
        & (F.col("active_to").isNull() | (F.col("active_to") > F.col("tick"))))
    return live.select("tick", "source", "kind", "endpoint").distinct()


def expected_answers(active: DataFrame, answers: DataFrame) -> DataFrame:
    """Each expected RTMP and Icecast request matched to its settled answer.

    Output: ``tick, source, kind, endpoint, answered, response_id, status``.
    """
    wanted = active.where(F.col("kind").isin(config.RTMP_KIND, config.ICECAST_KIND))
    got = answers.select("tick", "kind", "endpoint", "response_id", "status")
    return wanted.join(got, ["tick", "kind", "endpoint"], "left").select(
        "tick", "source", "kind", "endpoint",
        F.col("response_id").isNotNull().alias("answered"), "response_id", "status")


def unrequested_answers(responses: DataFrame, active: DataFrame) -> DataFrame:
    """RTMP and Icecast answers no run asked for, with their attempt count.

    Output: ``tick, source, kind, endpoint, attempts``.
    """
    polled = responses.where(F.col("kind").isin(config.RTMP_KIND, config.ICECAST_KIND))
    counted = polled.groupBy("tick", "kind", "endpoint").agg(
        F.min("source").alias("source"),
        F.count_distinct("response_id").alias("attempts"))
    return counted.join(active, ["tick", "kind", "endpoint"], "left_anti").select(
        "tick", "source", "kind", "endpoint", "attempts")


def _failure_rank(answers: DataFrame) -> DataFrame:
    """Per settled RTMP or Icecast answer: 2 bad status, 3 invalid document,
    4 unreadable count, NULL when fine. Each kind parses only its own
    documents."""
    body = F.col("body")
    status_ok = F.coalesce(F.col("status") == 200, F.lit(False))

    def ranked(valid, readable):
        return (F.when(~status_ok, F.lit(2))
                .when(~F.coalesce(valid, F.lit(False)), F.lit(3))
                .when(~F.coalesce(readable, F.lit(False)), F.lit(4)))

    rtmp = answers.where(F.col("kind") == config.RTMP_KIND).select(
        "tick", "kind", "endpoint", "status", "body", docs.rtmp_document(body).alias("doc"))
    rtmp = rtmp.select("tick", "kind", "endpoint", ranked(
        docs.rtmp_well_formed(body, F.col("doc")) & F.coalesce(F.size("doc.server") >= 1, F.lit(False)),
        docs.rtmp_readable(F.col("doc"))).alias("rank"))
    ice = answers.where(F.col("kind") == config.ICECAST_KIND).select(
        "tick", "kind", "endpoint", "status", docs.json_object(body, "icestats STRING, _corrupt_record STRING").alias("doc"))
    ice = ice.select("tick", "kind", "endpoint", ranked(
        docs.icecast_valid(F.col("doc")), docs.icecast_readable(F.col("doc"))).alias("rank"))
    return rtmp.unionByName(ice)


def _reason(rank: Column) -> Column:
    """The name of a failure rank, NULL for none."""
    return F.when(rank.isNotNull(), F.element_at(F.array(*[F.lit(r) for r in REASONS]), rank))


def request_failures(active: DataFrame, answers: DataFrame) -> DataFrame:
    """Each expected RTMP and Icecast request with the rank of its failure:
    1 unanswered, others as for answers, NULL when fine.

    Output: ``tick, source, kind, endpoint, rank``.
    """
    wanted = active.where(F.col("kind").isin(config.RTMP_KIND, config.ICECAST_KIND))
    ranked = _failure_rank(answers).withColumn("answered", F.lit(True))
    return wanted.join(ranked, ["tick", "kind", "endpoint"], "left").select(
        "tick", "source", "kind", "endpoint",
        F.when(F.col("answered").isNull(), F.lit(1)).otherwise(F.col("rank")).alias("rank"))


def outages(failures: DataFrame) -> DataFrame:
    """Unbroken runs of failed requests of each endpoint, over the ticks that
    expect it. ``recovered`` tells whether a good answer followed.

    Output: ``source, kind, endpoint, first_tick, last_tick, ticks, reason,
    recovered``.
    """
    key = ["source", "kind", "endpoint"]
    good = F.when(F.col("rank").isNull(), 1).otherwise(0)
    # Failures with the same number of good answers before them are one outage.
    rows = failures.select(
        *key, "tick", "rank", F.sum(good).over(Window.partitionBy(*key).orderBy("tick")).alias("before"),
        F.sum(good).over(Window.partitionBy(*key)).alias("all"))
    return rows.where(F.col("rank").isNotNull()).groupBy(*key, "before", "all").agg(
        F.min("tick").alias("first_tick"), F.max("tick").alias("last_tick"), F.count("*").alias("ticks"),
        _reason(F.min_by("rank", "tick")).alias("reason")).select(
        *key, "first_tick", "last_tick", "ticks", "reason", (F.col("all") > F.col("before")).alias("recovered"))


def poll_health(runs: DataFrame, active: DataFrame, answers: DataFrame) -> DataFrame:
    """For every distinct run tick and polled source (rtmp, icecast): ``ok``
    when every expected request has a good answer; nothing expected is ok.

    ``reason`` is the first of missing, status, document, count that occurs.
    Output: ``tick, source, ok, reason``.
    """
    worst = request_failures(active, answers).groupBy("tick", "source").agg(F.min("rank").alias("rank"))
    base = run_ticks(runs).select("tick", F.explode(F.array(*[F.lit(s) for s in POLLED])).alias("source"))
    return base.join(worst, ["tick", "source"], "left").select(
        "tick", "source", F.col("rank").isNull().alias("ok"),
        _reason(F.col("rank")).alias("reason"))


def healthy_ticks(health: DataFrame, source: str) -> DataFrame:
    return health.where((F.col("source") == source) & F.col("ok")).select("tick")


def rtmp_edge_viewers(decoded: DataFrame, active: DataFrame, health: DataFrame,
                      app: str = "live") -> DataFrame:
    """Viewers per tick, edge and stream after removing the publisher.

    Only expected edges of healthy ticks count; each stream element gives
    ``nclients - 1`` and values below one are dropped before summing.
    Output: ``tick, edge, stream, viewers``.
    """
    return _edge_counts(decoded.join(healthy_ticks(health, "rtmp"), "tick", "left_semi"), _edges(active), app)


def _edges(active: DataFrame) -> DataFrame:
    return active.where(F.col("kind") == config.RTMP_KIND).select("tick", F.col("endpoint").alias("edge"))


def _edge_counts(decoded: DataFrame, edges: DataFrame, app: str) -> DataFrame:
    rows = (decoded.where(F.col("app") == app)
            .join(edges, ["tick", "edge"], "left_semi")
            .select("tick", "edge", "stream", (F.col("nclients") - 1).alias("v"))
            .where(F.col("v") >= 1))
    return rows.groupBy("tick", "edge", "stream").agg(F.sum("v").alias("viewers"))


def rtmp_viewers(edge_viewers: DataFrame) -> DataFrame:
    """Per-edge counts summed over edges. Output: ``tick, source, stream,
    viewers``."""
    return edge_viewers.groupBy("tick", "stream").agg(F.sum("viewers").alias("viewers")).select(
        "tick", F.lit("rtmp").alias("source"), "stream", "viewers")


def icecast_listeners(answers: DataFrame, active: DataFrame, health: DataFrame) -> DataFrame:
    """Listeners per tick and mount: the last positive entry in document
    order wins; repeated mounts are not summed.

    Output: ``tick, source, stream, viewers``.
    """
    expected = active.where(F.col("kind") == config.ICECAST_KIND).select("tick", "endpoint")
    mine = answers.join(expected, ["tick", "endpoint"], "left_semi")
    rows = (docs.decode_icecast(mine)
            .join(healthy_ticks(health, "icecast"), "tick", "left_semi")
            .where(F.col("listeners") >= 1))
    return rows.groupBy("tick", "mount").agg(F.max_by("listeners", "pos").alias("viewers")).select(
        "tick", F.lit("icecast").alias("source"), F.col("mount").alias("stream"), "viewers")


def edge_shares(decoded: DataFrame, active: DataFrame, app: str = "live") -> DataFrame:
    """Each expected edge's share of every stream's RTMP viewers at a tick. An
    edge that is silent or lacks the stream has a share of 0 while others
    report, whatever the health of the poll; with no viewers at all at a tick,
    its edges have a row without a stream.

    Output: ``tick, edge, stream, viewers, share``.
    """
    edges = _edges(active)
    counts = _edge_counts(decoded, edges, app)
    totals = counts.groupBy("tick", "stream").agg(F.sum("viewers").alias("total"))
    return edges.join(totals, "tick", "left").join(counts, ["tick", "edge", "stream"], "left").select(
        "tick", "edge", "stream", F.coalesce("viewers", F.lit(0)).cast("bigint").alias("viewers"),
        F.round(F.coalesce("viewers", F.lit(0)) / F.col("total"), 4).alias("share"))
