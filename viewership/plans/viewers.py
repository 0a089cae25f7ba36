"""Jobs that count or keep viewers without keeping their addresses."""

from __future__ import annotations

import secrets as randomness

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewership.config import DEFAULTS, RunParameters
from viewership.operators import viewers
from viewership.plans.hls import HOURLY_VIEWERS_TZ, DAILY_VIEWERS_TZ, _VALID
from viewership.plans.runs import ingest_loads, purge_loads
from viewership.plans.sqltext import naive_utc
from viewership.session import job_dir, prepare
from viewership.sources import tables
from viewership.sources.store import SECRETS, TableStore


def _reach_sql(period: str, counts: str) -> str:
    return f"""
SELECT '{period}' AS period, c.ts, c.stream, c.viewers, coalesce(n.newcomers, 0) AS newcomers, e.everyone
FROM (SELECT * FROM ({counts}) WHERE method = 'uid') c
LEFT JOIN (SELECT date_trunc('{period}', first) AS ts, stream, count(*) AS newcomers FROM (
  SELECT stream, uid, min(ts) AS first FROM playlist_loads WHERE {_VALID} GROUP BY stream, uid) GROUP BY ALL) n
  ON n.ts = c.ts AND n.stream = c.stream
JOIN (SELECT date_trunc('{period}', ts) AS ts, count(DISTINCT uid) AS everyone FROM playlist_loads WHERE {_VALID} GROUP BY ALL) e
  ON e.ts = c.ts
"""


# Viewers, newcomers and viewers of all streams by hour and day, from the loads themselves.
REACH_SQL = naive_utc(f"{_reach_sql('hour', HOURLY_VIEWERS_TZ)} UNION ALL {_reach_sql('day', DAILY_VIEWERS_TZ)}", "ts")


def record_viewers(store: TableStore, loads: DataFrame) -> None:
    """Adds the viewers of these loads to the stored records; a repeated call adds nothing."""
    records = viewers.viewer_records(loads)
    store.append("viewers", records.join(store.read_touched("viewers", records), ["ts", "stream", "uid"], "left_anti"))


def reach_after_purge_job(spark: SparkSession, root: str, params: RunParameters = DEFAULTS) -> DataFrame:
    """Stores newly landed loads, records their viewers and purges what is older than the
    retention time. The report reads only the records, which hold no addresses."""
    prepare(spark)
    store = TableStore(spark, job_dir(spark, "reach", root))
    record_viewers(store, ingest_loads(store, tables.loads(spark, root)))
    purge_loads(store, params)
    return viewers.reach(store.read("viewers"))


def households_job(spark: SparkSession, root: str) -> DataFrame:
    """Viewers and households per hour and stream."""
    prepare(spark)
    return viewers.households(tables.loads(spark, root))


def hourly_secrets(store: TableStore, requests: DataFrame) -> DataFrame:
    """The secrets of all stored hours, after giving every hour of the requests one. They are
    drawn from the system's random source; only hours, 24 a day, reach the driver."""
    hours = requests.select(F.date_trunc("hour", "ts").alias("ts")).distinct()
    new = [(r.ts, randomness.token_hex(32)) for r in hours.join(store.read("secrets"), "ts", "left_anti").collect()]
    if new:
        store.append("secrets", store.spark.createDataFrame(new, SECRETS))
    return store.read("secrets")


def archive_requests(store: TableStore, requests: DataFrame, params: RunParameters = DEFAULTS) -> None:
    """Adds requests to the archive, each once, and forgets the secrets of hours that began
    before ``as_of - retention``. From then on nobody can tell which address a code of those
    hours stands for. A request that lands later still gets a code of a new secret."""
    new = requests.join(store.read_touched("archive", requests).select("request_id"), "request_id", "left_anti")
    store.append("archive", viewers.coded_requests(new, hourly_secrets(store, new)))
    store.expire("secrets", params.as_of - params.retention)


def edge_log_archive_job(spark: SparkSession, root: str, params: RunParameters = DEFAULTS) -> DataFrame:
    """Edge access logs that may be kept: hourly codes in place of addresses, no access
    tokens. Viewers of a minute or an hour can still be counted. Returns the archive."""
    prepare(spark)
    store = TableStore(spark, job_dir(spark, "edge-archive", root))
    archive_requests(store, tables.edge_requests(spark, root), params)
    return store.read("archive")
