"""Distinct-viewer counts from the HLS playlist-load log.

Three counting methods estimate the same audience: distinct addresses
(``ip``), distinct viewer cookies (``uid``) and distinct address-cookie pairs
(``ip+uid``). They are never summed. All three come out of one aggregation,
so the log is scanned once and Catalyst plans one Expand for the three
distinct counts; repeated playlist reloads collapse in the map-side partial
aggregate before anything is shuffled, which also defuses hot addresses such
as a carrier NAT.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewership import config
from viewership.functions import valid_load

HLS = "hls"
_STACK = "stack(3, 'ip', n_ip, 'uid', n_uid, 'ip+uid', n_pair) as (method, viewers)"


def valid_loads(loads: DataFrame) -> DataFrame:
    """Loads every method accepts; the others are ignored by all counts."""
    return loads.where(valid_load())


def count_methods(rows: DataFrame, keys: list[str], method: str | None = None) -> DataFrame:
    """Exact distinct ``ip``, ``uid`` and ``(ip, uid)`` per key, long form, or only
    those of one method.

    Output: ``*keys, method, viewers``; one row per key and method.
    """
    if method:
        return rows.groupBy(*keys).agg(F.count_distinct(*method.split("+")).alias("viewers")).select(
            *keys, F.lit(method).alias("method"), "viewers")
    agg = rows.groupBy(*keys).agg(
        F.count_distinct("ip").alias("n_ip"),
        F.count_distinct("uid").alias("n_uid"),
        F.count_distinct("ip", "uid").alias("n_pair"),
    )
    return agg.select(*keys, F.expr(_STACK))


def bucket_viewers(loads: DataFrame, unit: str = "minute") -> DataFrame:
    """Distinct viewers per time bucket (``minute``, ``hour``, ``day``, ...)
    and stream, by each method. ``ts`` is the bucket start.

    Output: ``ts, source, stream, method, viewers``.
    """
    rows = valid_loads(loads).select(
        F.date_trunc(unit, "ts").alias("ts"), "stream", "ip", "uid")
    return count_methods(rows, ["ts", "stream"]).select(
        "ts", F.lit(HLS).alias("source"), "stream", "method", "viewers")


def minute_viewers(loads: DataFrame) -> DataFrame:
    return bucket_viewers(loads, "minute")


def trailing_viewers(loads: DataFrame, as_of: datetime,
                     trailing: timedelta = timedelta(seconds=60)) -> DataFrame:
    """Distinct viewers per stream over ``[as_of - trailing, as_of]``.

    Both bounds are inclusive. The time filter is on the raw ``ts`` so it
    reaches the Parquet scan as a pushed predicate.
    Output: ``source, stream, method, ts, viewers`` with ``ts = as_of``.
    """
    lo = as_of - trailing
    rows = valid_loads(loads.where((F.col("ts") >= F.lit(lo)) & (F.col("ts") <= F.lit(as_of))))
    return count_methods(rows.select("stream", "ip", "uid"), ["stream"]).select(
        F.lit(HLS).alias("source"), "stream", "method",
        F.lit(as_of).cast("timestamp").alias("ts"), "viewers")


def _covering_ticks(ts: Column, trailing: timedelta) -> Column:
    """Minute ticks ``T`` whose window ``[T - trailing, T]`` holds ``ts``:
    every minute start from ceil(ts) to floor(ts + trailing)."""
    floor_ts = F.date_trunc("minute", ts)
    first = F.when(floor_ts == ts, floor_ts).otherwise(floor_ts + F.expr("INTERVAL 1 MINUTE"))
    last = F.date_trunc("minute", ts + F.lit(trailing))
    return F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MINUTE")))


def trailing_backfill(loads: DataFrame, ticks: DataFrame,
                      trailing: timedelta = timedelta(seconds=60), method: str | None = None) -> DataFrame:
    """Trailing counts for every tick of ``ticks`` (column ``tick``, minute
    starts), as each run would have stored them, by all methods or by one.

    Each load is expanded to the few ticks whose window covers it (one or
    two for a 60 s window), then equi-joined with the ticks: no range join
    and no pairing of ticks with whole tables.
    Output: ``tick, source, stream, method, viewers``.
    """
    expanded = valid_loads(loads).select(
        F.explode(_covering_ticks(F.col("ts"), trailing)).alias("tick"), "stream", "ip", "uid")
    run_ticks = ticks.select("tick").distinct()
    rows = expanded.join(run_ticks, "tick", "left_semi")
    return count_methods(rows, ["tick", "stream"], method).select(
        "tick", F.lit(HLS).alias("source"), "stream", "method", "viewers")


def retain(loads: DataFrame, as_of: datetime,
           retention: timedelta = timedelta(hours=12)) -> DataFrame:
    """Loads that survive the purge: ``ts >= as_of - retention``; every other
    row, copies and invalid rows included, is kept unchanged."""
    return loads.where(F.col("ts") >= F.lit(as_of - retention))


def current_values(latest: DataFrame, method: str, as_of: datetime,
                   max_age: timedelta = timedelta(minutes=10)) -> DataFrame:
    """Fresh HLS snapshot rows of one method: ``ts > as_of - max_age``
    (strict). Output: ``stream, viewers``."""
    return latest.where(
        (F.col("source") == HLS) & (F.col("method") == method)
        & (F.col("ts") > F.lit(as_of - max_age))).select("stream", "viewers")


def replace_hls_snapshot(latest: DataFrame, fresh: DataFrame) -> DataFrame:
    """The snapshot with every ``hls`` row replaced by ``fresh`` (same
    columns); rows of other sources pass through unchanged."""
    cols = ["source", "stream", "method", "ts", "viewers"]
    return latest.where(F.col("source") != HLS).select(*cols).unionByName(fresh.select(*cols))


def playlist_requests(requests: DataFrame) -> DataFrame:
    """Edge access-log rows that are playlist requests by the tracker's
    routing rule. Output keeps ``request_id, ts, edge, ip, path``."""
    from viewership.functions import is_playlist_path
    return requests.where(is_playlist_path(F.col("path"))).select(
        "request_id", "ts", "edge", "ip", "path")


def edge_log_viewers(requests: DataFrame) -> DataFrame:
    """Distinct addresses per minute and stream from edge access logs, over
    all edges together. The stream is the first folder below ``/hls/``, as
    written; over-long streams and addresses are ignored, as in the load log.

    Output: ``ts, source, stream, method, viewers``.
    """
    rows = playlist_requests(requests).select(
        F.date_trunc("minute", "ts").alias("ts"), F.split_part("path", F.lit("/"), F.lit(3)).alias("stream"), "ip")
    rows = rows.where((F.char_length("stream") <= config.LOAD_STREAM_MAX) & (F.char_length("ip") <= config.LOAD_IP_MAX))
    return rows.groupBy("ts", "stream").agg(F.count_distinct("ip").alias("viewers")).select(
        "ts", F.lit(HLS).alias("source"), "stream", F.lit("ip").alias("method"), "viewers")


def sessions(loads: DataFrame, gap: timedelta = timedelta(seconds=60)) -> DataFrame:
    """Viewing sessions of each cookie: loads at most ``gap`` apart, whatever
    their address and stream. Repeated rows count once.

    Output: ``uid, started, ended, loads, streams``.
    """
    in_time = Window.partitionBy("uid").orderBy("ts")
    rows = valid_loads(loads).select("ts", "ip", "uid", "stream").distinct()
    rows = rows.withColumn("previous", F.lag("ts").over(in_time))
    starts = F.when(F.col("ts") <= F.col("previous") + F.lit(gap), 0).otherwise(1)
    # Rows of one instant share a session, whichever of them comes first.
    rows = rows.withColumn("session", F.sum(starts).over(in_time))
    return rows.groupBy("uid", "session").agg(
        F.min("ts").alias("started"), F.max("ts").alias("ended"), F.count("*").alias("loads"),
        F.count_distinct("stream").alias("streams")).drop("session")


def approx_bucket_sketches(loads: DataFrame, unit: str = "minute", lg_k: int = 14) -> DataFrame:
    """Mergeable HyperLogLog sketches per bucket, stream and method.

    Sketches of small buckets can be unioned into larger ones (or across log
    partitions) without rereading the log. Output: ``ts, stream, method,
    sketch``.
    """
    rows = valid_loads(loads).select(
        F.date_trunc(unit, "ts").alias("ts"), "stream",
        F.col("ip").alias("k_ip"),
        F.col("uid").cast("string").alias("k_uid"),
        # uid has no '|', so the last '|' splits the pair: the key is exact.
        F.concat_ws("|", "ip", F.col("uid").cast("string")).alias("k_pair"))
    agg = rows.groupBy("ts", "stream").agg(
        F.hll_sketch_agg("k_ip", lg_k).alias("s_ip"),
        F.hll_sketch_agg("k_uid", lg_k).alias("s_uid"),
        F.hll_sketch_agg("k_pair", lg_k).alias("s_pair"))
    return agg.select("ts", "stream", F.expr(
        "stack(3, 'ip', s_ip, 'uid', s_uid, 'ip+uid', s_pair) as (method, sketch)"))


def merge_sketches(sketches: DataFrame, unit: str) -> DataFrame:
    """Unions sketches into coarser buckets (e.g. minutes into hours)."""
    return sketches.groupBy(F.date_trunc(unit, "ts").alias("ts"), "stream", "method").agg(
        F.hll_union_agg("sketch", True).alias("sketch"))


def estimate(sketches: DataFrame) -> DataFrame:
    """Sketch estimates as viewer counts, never below one."""
    return sketches.select(
        "ts", F.lit(HLS).alias("source"), "stream", "method",
        F.greatest(F.round(F.hll_sketch_estimate("sketch")).cast("bigint"), F.lit(1)).alias("viewers"))


def method_divergence(counts: DataFrame) -> DataFrame:
    """Side by side, the three method counts of each bucket and stream and
    how far the cookie-based counts exceed the address count: a high ratio
    points at addresses shared by many viewers, such as a carrier NAT.

    Input: long-form counts (``ts, stream, method, viewers``). Output:
    ``ts, stream, ip, uid, ip_uid, uid_per_ip, pairs_per_ip``.
    """
    wide = counts.groupBy("ts", "stream").agg(
        F.max(F.when(F.col("method") == "ip", F.col("viewers"))).alias("ip"),
        F.max(F.when(F.col("method") == "uid", F.col("viewers"))).alias("uid"),
        F.max(F.when(F.col("method") == "ip+uid", F.col("viewers"))).alias("ip_uid"))
    return wide.select("ts", "stream", "ip", "uid", "ip_uid",
                       F.round(F.col("uid") / F.col("ip"), 4).alias("uid_per_ip"),
                       F.round(F.col("ip_uid") / F.col("ip"), 4).alias("pairs_per_ip"))
