"""Jobs that merge counts into history, update the snapshot and check the
stored tables' rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewership.config import DEFAULTS, RunParameters
from viewership.plans.sqltext import naive_utc
from viewership.operators import hls, tables as ops, youtube
from viewership.plans.hls import MINUTE_VIEWERS_TZ
from viewership.plans.youtube import VideoInputs, one_run_span
from viewership.session import prepare
from viewership.sources import tables

# History merged with the minute counts: the larger value wins on a stored key.
UPSERT_MAX_TZ = f"""
WITH n AS ({MINUTE_VIEWERS_TZ}),
s AS (SELECT ts, source, stream, method, max(viewers) AS stored FROM count_history
      GROUP BY ts, source, stream, method)
SELECT h.ts, h.source, h.stream, h.method, h.viewers FROM count_history h
WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.ts = h.ts AND n.source = h.source
                  AND n.stream = h.stream AND n.method = h.method)
UNION ALL
SELECT n.ts, n.source, n.stream, n.method, greatest(n.viewers, coalesce(s.stored, n.viewers))
FROM n LEFT JOIN s ON n.ts = s.ts AND n.source = s.source AND n.stream = s.stream AND n.method = s.method
"""

# History merged with the minute counts: the new value overwrites a stored key.
UPSERT_REPLACE_TZ = f"""
WITH n AS ({MINUTE_VIEWERS_TZ})
SELECT h.ts, h.source, h.stream, h.method, h.viewers FROM count_history h
WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.ts = h.ts AND n.source = h.source
                  AND n.stream = h.stream AND n.method = h.method)
UNION ALL SELECT ts, source, stream, method, viewers FROM n
"""

# One row per key of the history rows with a count and known labels.
COMPACT_TZ = """
SELECT ts, source, stream, method, max(viewers) AS viewers FROM count_history
WHERE viewers IS NOT NULL AND source IN ('icecast', 'rtmp', 'youtube', 'hls')
  AND method IN ('ip', 'uid', 'ip+uid', 'live')
GROUP BY ts, source, stream, method
"""

# Minute counts whose key is already stored, with the stored rows they meet.
KEY_CONFLICTS_TZ = f"""
WITH n AS ({MINUTE_VIEWERS_TZ})
SELECT n.ts, n.source, n.stream, n.method, n.viewers AS new_viewers,
       count(*) AS stored_rows, max(h.viewers) AS stored_max
FROM n JOIN count_history h
  ON n.ts = h.ts AND n.source = h.source AND n.stream = h.stream AND n.method = h.method
GROUP BY n.ts, n.source, n.stream, n.method, n.viewers
"""


def _rule_sql(table: str, rules: dict, key: str) -> str:
    parts = [f"SELECT '{table}' AS \"table\", '{r}' AS rule, CAST(count(*) FILTER (WHERE {c}) AS BIGINT) AS rows "
             f"FROM {table}" for r, c in rules.items()]
    parts.append(
        f"SELECT '{table}', 'duplicate_key', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) "
        f"FROM (SELECT count(*) AS n FROM {table} WHERE "
        + " AND ".join(f"{k} IS NOT NULL" for k in key.split(", "))
        + f" GROUP BY {key})")
    return "\nUNION ALL\n".join(parts)


_STORED_RULES = {
    "null": "ts IS NULL OR source IS NULL OR stream IS NULL OR method IS NULL OR viewers IS NULL",
    "source": "source NOT IN ('icecast', 'rtmp', 'youtube', 'hls')",
    "method": "method NOT IN ('ip', 'uid', 'ip+uid', 'live')",
    "stream_length": "length(stream) > 16",
    "count_range": "viewers NOT BETWEEN -32768 AND 32767",
}

# Rows of each stored table breaking each rule, zero counts included.
CONTRACT_VIOLATIONS_TZ = "\nUNION ALL\n".join([
    _rule_sql("playlist_loads", {
        "null": "ts IS NULL OR ip IS NULL OR uid IS NULL OR stream IS NULL",
        "ip_length": "length(ip) > 45",
        "stream_length": "length(stream) > 10",
    }, "ts, ip, uid, stream"),
    _rule_sql("count_history", _STORED_RULES, "ts, source, stream, method"),
    _rule_sql("latest_values", _STORED_RULES, "source, stream, method"),
])


def _minute_counts(spark: SparkSession, root: str) -> DataFrame:
    return hls.minute_viewers(tables.loads(spark, root))


def upsert_max_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored history with the minute counts merged in by maximum."""
    prepare(spark)
    return ops.upsert_history(tables.history(spark, root), _minute_counts(spark, root), "max")


def upsert_replace_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored history with the minute counts overwriting stored keys."""
    prepare(spark)
    return ops.upsert_history(tables.history(spark, root), _minute_counts(spark, root), "replace")


def key_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Minute counts that meet already-stored keys."""
    prepare(spark)
    return ops.key_conflicts(tables.history(spark, root), _minute_counts(spark, root))


def polled_counts(v: VideoInputs) -> DataFrame:
    """Per-tick counts of every polled source: RTMP and Icecast of healthy
    ticks and the refreshed per-video counts. Output: ``tick, source,
    stream, viewers``."""
    rtmp = v.rtmp_viewers(v.params.rtmp_app)
    ice = v.icecast_listeners()
    vids = youtube.refresh_counts(v.records()).select(
        "tick", F.lit("youtube").alias("source"), F.col("video").alias("stream"), "viewers")
    return rtmp.unionByName(ice).unionByName(vids)


def history_append_job(spark: SparkSession, root: str, params: RunParameters = DEFAULTS) -> DataFrame:
    """Stored history plus every run's polled counts not yet stored."""
    v = VideoInputs(spark, root, params)
    return ops.append_history(v.history, ops.polled_rows(polled_counts(v)))


def history_backfill_job(spark: SparkSession, root: str, params: RunParameters = DEFAULTS) -> DataFrame:
    """The complete history: stored rows, HLS minutes merged by maximum,
    then every run's polled counts appended."""
    v = VideoInputs(spark, root, params)
    minutes = v.keep(hls.minute_viewers(tables.loads(spark, root)))  # the merge reads these few rows several times
    merged = ops.upsert_history(v.history, minutes, "max")
    return ops.append_history(merged, ops.polled_rows(polled_counts(v)))


def contract_violations_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the load log, history and snapshot breaking each stored rule."""
    prepare(spark)
    return ops.violations(tables.loads(spark, root), tables.history(spark, root),
                          tables.latest(spark, root))


def video_step(v: VideoInputs, latest: DataFrame) -> DataFrame:
    """One video step at ``v.params.tick`` starting from the stored
    snapshot's youtube rows. Output: refresh records of that tick."""
    tick = v.params.tick
    facts = v.facts().where(F.col("tick") == F.lit(tick))
    initial = latest.where(F.col("source") == "youtube").select(
        F.col("stream").alias("video"), F.col("ts").alias("stamp"), "viewers")
    return v.keep(youtube.refresh(facts, initial, v.params.max_age))


def latest_replace_job(spark: SparkSession, root: str, params: RunParameters = DEFAULTS) -> DataFrame:
    """The snapshot after one run's polled steps at ``params.tick``: healthy
    sources replaced, failed ones kept, hls untouched."""
    v = VideoInputs(spark, root, params, one_run_span(params))
    latest = tables.latest(spark, root)
    at = F.col("tick") == F.lit(params.tick)
    health = v.health().where(at & F.col("ok")).select("source")
    steps = video_step(v, latest)
    yt_ok = youtube.refresh_health(steps).where(F.col("ok")).select(F.lit("youtube").alias("source"))
    fresh_counts = (v.rtmp_viewers(params.rtmp_app).where(at)
                    .unionByName(v.icecast_listeners().where(at))
                    .unionByName(youtube.refresh_counts(steps).select(
                        "tick", F.lit("youtube").alias("source"), F.col("video").alias("stream"),
                        "viewers")))
    return ops.replace_sources(latest, ops.snapshot_rows(fresh_counts), health.unionByName(yt_ok))


def latest_rebuild_job(spark: SparkSession, root: str, params: RunParameters = DEFAULTS) -> DataFrame:
    """The snapshot as it stands after the last run, rebuilt from scratch:
    hls from the last tick, each polled source from its last healthy tick."""
    v = VideoInputs(spark, root, params)
    last = F.lit(v.runs.agg(F.max("tick")).first()[0]).cast("timestamp")
    loads = tables.loads(spark, root).where(F.col("ts").between(last - F.lit(params.trailing), last))
    hls_rows = hls.trailing_backfill(loads, v.runs.where(F.col("tick") == last), params.trailing).select(
        "source", "stream", "method", F.col("tick").alias("ts"), "viewers")
    health = v.health().where(F.col("ok"))
    records = v.records()
    yt_health = youtube.refresh_health(records).where(F.col("ok")).select(
        "tick", F.lit("youtube").alias("source"))
    last_ok = health.select("tick", "source").unionByName(yt_health).groupBy("source").agg(
        F.max("tick").alias("tick"))
    counts = (v.rtmp_viewers(params.rtmp_app).unionByName(v.icecast_listeners())
              .unionByName(youtube.refresh_counts(records).select(
                  "tick", F.lit("youtube").alias("source"), F.col("video").alias("stream"), "viewers")))
    polled = counts.join(last_ok, ["source", "tick"])
    return hls_rows.unionByName(ops.snapshot_rows(polled))


# Oracle statements as published: timestamps as naive UTC values.
UPSERT_MAX_SQL = naive_utc(UPSERT_MAX_TZ, 'ts')
UPSERT_REPLACE_SQL = naive_utc(UPSERT_REPLACE_TZ, 'ts')
COMPACT_SQL = naive_utc(COMPACT_TZ, 'ts')
KEY_CONFLICTS_SQL = naive_utc(KEY_CONFLICTS_TZ, 'ts')
CONTRACT_VIOLATIONS_SQL = CONTRACT_VIOLATIONS_TZ
