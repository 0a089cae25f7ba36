"""HLS jobs: viewer counts by minute, hour and day, trailing counts, purge,
snapshot read-back and replacement, playlist selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewership.config import DEFAULTS, RunParameters
from viewership.plans.sqltext import naive_utc
from viewership.operators import hls
from viewership.session import prepare
from viewership.sources import tables

_VALID = ("ip IS NOT NULL AND uid IS NOT NULL AND stream IS NOT NULL "
          "AND length(ip) <= 45 AND length(stream) <= 10")


def _bucket_sql(unit: str) -> str:
    return f"""
WITH v AS (
  SELECT date_trunc('{unit}', ts) AS ts, stream, ip, uid FROM playlist_loads WHERE {_VALID}
)
SELECT ts, 'hls' AS source, stream, 'ip' AS method, count(*) AS viewers
  FROM (SELECT DISTINCT ts, stream, ip FROM v) GROUP BY ts, stream
UNION ALL
SELECT ts, 'hls', stream, 'uid', count(*)
  FROM (SELECT DISTINCT ts, stream, uid FROM v) GROUP BY ts, stream
UNION ALL
SELECT ts, 'hls', stream, 'ip+uid', count(*)
  FROM (SELECT DISTINCT ts, stream, ip, uid FROM v) GROUP BY ts, stream
"""


def _ts(value) -> str:
    return f"TIMESTAMPTZ '{value.isoformat()}'"


# Distinct viewers per minute, hour and day by each method (DuckDB).
MINUTE_VIEWERS_TZ = _bucket_sql("minute")
HOURLY_VIEWERS_TZ = _bucket_sql("hour")
DAILY_VIEWERS_TZ = _bucket_sql("day")

# Distinct viewers per stream in the trailing minute up to as_of.
TRAILING_VIEWERS_TZ = f"""
WITH v AS (
  SELECT stream, ip, uid FROM playlist_loads
  WHERE {_VALID} AND ts BETWEEN {_ts(DEFAULTS.as_of)} - INTERVAL 60 SECOND AND {_ts(DEFAULTS.as_of)}
)
SELECT 'hls' AS source, stream, 'ip' AS method, {_ts(DEFAULTS.as_of)} AS ts, count(DISTINCT ip) AS viewers
  FROM v GROUP BY stream
UNION ALL SELECT 'hls', stream, 'uid', {_ts(DEFAULTS.as_of)}, count(DISTINCT uid) FROM v GROUP BY stream
UNION ALL SELECT 'hls', stream, 'ip+uid', {_ts(DEFAULTS.as_of)}, count(*)
  FROM (SELECT DISTINCT stream, ip, uid FROM v) GROUP BY stream
"""

# Trailing-minute counts at every distinct run tick.
TRAILING_BACKFILL_TZ = f"""
WITH t AS (SELECT DISTINCT tick FROM runs),
vl AS (SELECT ts, stream, ip, uid FROM playlist_loads WHERE {_VALID}),
v AS (
  SELECT t.tick, vl.stream, vl.ip, vl.uid FROM t JOIN vl
    ON vl.ts BETWEEN t.tick - INTERVAL 60 SECOND AND t.tick
)
SELECT tick, 'hls' AS source, stream, 'ip' AS method, count(DISTINCT ip) AS viewers FROM v GROUP BY tick, stream
UNION ALL SELECT tick, 'hls', stream, 'uid', count(DISTINCT uid) FROM v GROUP BY tick, stream
UNION ALL SELECT tick, 'hls', stream, 'ip+uid', count(*)
  FROM (SELECT DISTINCT tick, stream, ip, uid FROM v) GROUP BY tick, stream
"""

# Loads that survive the twelve-hour purge at as_of.
RETENTION_TZ = f"""
SELECT ts, ip, uid, stream FROM playlist_loads
WHERE ts >= {_ts(DEFAULTS.as_of)} - INTERVAL 12 HOUR
"""

# Playlist requests by the routing rule, query string ignored.
PLAYLIST_REQUESTS_TZ = """
SELECT request_id, ts, edge, ip, path FROM edge_requests
WHERE split_part(path, '?', 1) LIKE '/hls/%/%.m3u8'
"""

# Fresh HLS snapshot rows of the configured method at the run's tick.
CURRENT_TZ = f"""
SELECT stream, viewers FROM latest_values
WHERE source = 'hls' AND method = '{DEFAULTS.method}'
  AND ts > {_ts(DEFAULTS.tick)} - INTERVAL 10 MINUTE
"""

# The snapshot with its hls rows replaced by the trailing counts at as_of.
LATEST_REPLACE_TZ = f"""
SELECT source, stream, method, ts, viewers FROM latest_values WHERE source <> 'hls'
UNION ALL
SELECT source, stream, method, ts, viewers FROM ({TRAILING_VIEWERS_TZ})
"""


def minute_viewers_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct viewers per minute, stream and method over the whole log."""
    prepare(spark)
    return hls.bucket_viewers(tables.loads(spark, root), "minute")


def hourly_viewers_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct viewers per clock hour; a viewer counts once per hour."""
    prepare(spark)
    return hls.bucket_viewers(tables.loads(spark, root), "hour")


def daily_viewers_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct viewers per UTC day."""
    prepare(spark)
    return hls.bucket_viewers(tables.loads(spark, root), "day")


def minute_viewers_approx_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct viewers per minute from HyperLogLog sketches."""
    prepare(spark)
    return hls.estimate(hls.approx_bucket_sketches(tables.loads(spark, root), "minute"))


def hourly_viewers_approx_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate hourly viewers: minute sketches unioned into hours."""
    prepare(spark)
    minutes = hls.approx_bucket_sketches(tables.loads(spark, root), "minute")
    return hls.estimate(hls.merge_sketches(minutes, "hour"))


def trailing_viewers_job(spark: SparkSession, root: str,
                         params: RunParameters = DEFAULTS) -> DataFrame:
    """Current viewers: the trailing minute up to ``params.as_of``."""
    prepare(spark)
    return hls.trailing_viewers(tables.loads(spark, root), params.as_of, params.trailing)


def trailing_backfill_job(spark: SparkSession, root: str,
                          params: RunParameters = DEFAULTS) -> DataFrame:
    """Trailing counts at every run tick, as each run would have stored them."""
    prepare(spark)
    return hls.trailing_backfill(tables.loads(spark, root), tables.runs(spark, root),
                                 params.trailing)


def retention_job(spark: SparkSession, root: str,
                  params: RunParameters = DEFAULTS) -> DataFrame:
    """The load log after the twelve-hour purge at ``params.as_of``."""
    prepare(spark)
    return hls.retain(tables.loads(spark, root), params.as_of, params.retention)


def playlist_requests_job(spark: SparkSession, root: str) -> DataFrame:
    """Playlist requests selected from raw edge access logs."""
    prepare(spark)
    return hls.playlist_requests(tables.edge_requests(spark, root))


def current_job(spark: SparkSession, root: str, params: RunParameters = DEFAULTS) -> DataFrame:
    """Fresh HLS snapshot values of the configured method at the run's tick."""
    prepare(spark)
    return hls.current_values(tables.latest(spark, root), params.method, params.tick,
                              params.max_age)


def latest_replace_job(spark: SparkSession, root: str,
                       params: RunParameters = DEFAULTS) -> DataFrame:
    """The snapshot with its hls rows replaced by trailing counts at as_of."""
    prepare(spark)
    fresh = hls.trailing_viewers(tables.loads(spark, root), params.as_of, params.trailing)
    return hls.replace_hls_snapshot(tables.latest(spark, root), fresh)


# The three minute counts side by side, with cookie-to-address ratios.
METHOD_DIVERGENCE_TZ = f"""
SELECT ts, stream,
  max(viewers) FILTER (WHERE method = 'ip') AS ip,
  max(viewers) FILTER (WHERE method = 'uid') AS uid,
  max(viewers) FILTER (WHERE method = 'ip+uid') AS ip_uid,
  round(max(viewers) FILTER (WHERE method = 'uid') / max(viewers) FILTER (WHERE method = 'ip'), 4) AS uid_per_ip,
  round(max(viewers) FILTER (WHERE method = 'ip+uid') / max(viewers) FILTER (WHERE method = 'ip'), 4) AS pairs_per_ip
FROM ({MINUTE_VIEWERS_TZ}) GROUP BY ts, stream
"""


def method_divergence_job(spark: SparkSession, root: str) -> DataFrame:
    """Per minute and stream, the three counts and their ratios."""
    prepare(spark)
    return hls.method_divergence(hls.bucket_viewers(tables.loads(spark, root), "minute"))


# Distinct addresses per minute and stream among the playlist requests of edge logs.
EDGE_LOG_VIEWERS_TZ = """
SELECT date_trunc('minute', ts) AS ts, 'hls' AS source, split_part(path, '/', 3) AS stream,
       'ip' AS method, count(DISTINCT ip) AS viewers
FROM edge_requests
WHERE split_part(path, '?', 1) LIKE '/hls/%/%.m3u8' AND length(split_part(path, '/', 3)) <= 10 AND length(ip) <= 45
GROUP BY ALL
"""

# Sessions of each cookie: loads at most 60 seconds apart.
SESSIONS_TZ = f"""
WITH l AS (SELECT DISTINCT ts, ip, uid, stream FROM playlist_loads WHERE {_VALID}),
t AS (SELECT DISTINCT uid, ts FROM l),
s AS (SELECT uid, ts AS started, lead(ts) OVER (PARTITION BY uid ORDER BY ts) AS following FROM (
  SELECT uid, ts, lag(ts) OVER (PARTITION BY uid ORDER BY ts) AS previous FROM t)
  WHERE previous IS NULL OR ts > previous + INTERVAL 60 SECOND)
SELECT s.uid, s.started, max(l.ts) AS ended, count(*) AS loads, count(DISTINCT l.stream) AS streams
FROM s JOIN l ON l.uid = s.uid AND l.ts >= s.started AND (s.following IS NULL OR l.ts < s.following)
GROUP BY s.uid, s.started
"""


def edge_log_viewers_job(spark: SparkSession, root: str) -> DataFrame:
    """Viewers by address from raw edge logs, where no tracker keeps a load log."""
    prepare(spark)
    return hls.edge_log_viewers(tables.edge_requests(spark, root))


def sessions_job(spark: SparkSession, root: str) -> DataFrame:
    """When each viewer came, how long they stayed, whether they changed streams."""
    prepare(spark)
    return hls.sessions(tables.loads(spark, root))


# Oracle statements as published: timestamps as naive UTC values.
MINUTE_VIEWERS_SQL = naive_utc(MINUTE_VIEWERS_TZ, 'ts')
HOURLY_VIEWERS_SQL = naive_utc(HOURLY_VIEWERS_TZ, 'ts')
DAILY_VIEWERS_SQL = naive_utc(DAILY_VIEWERS_TZ, 'ts')
TRAILING_VIEWERS_SQL = naive_utc(TRAILING_VIEWERS_TZ, 'ts')
TRAILING_BACKFILL_SQL = naive_utc(TRAILING_BACKFILL_TZ, 'tick')
RETENTION_SQL = naive_utc(RETENTION_TZ, 'ts')
PLAYLIST_REQUESTS_SQL = naive_utc(PLAYLIST_REQUESTS_TZ, 'ts')
CURRENT_SQL = CURRENT_TZ
LATEST_REPLACE_SQL = naive_utc(LATEST_REPLACE_TZ, 'ts')
EDGE_LOG_VIEWERS_SQL = naive_utc(EDGE_LOG_VIEWERS_TZ, 'ts')
SESSIONS_SQL = naive_utc(SESSIONS_TZ, 'started', 'ended')
METHOD_DIVERGENCE_SQL = naive_utc(METHOD_DIVERGENCE_TZ, 'ts')
