"""Viewers without their addresses: records that outlive the purge of the load log,
households, and edge logs with codes in place of addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewership.operators.components import connected_components
from viewership.operators.hls import valid_loads

PERIODS = ("hour", "day")
CODE_LENGTH = 40


def viewer_records(loads: DataFrame) -> DataFrame:
    """Who watched which stream in which hour: one row for each hour, stream and cookie
    of the valid loads. Output: ``ts, stream, uid``."""
    return valid_loads(loads).select(F.date_trunc("hour", "ts").alias("ts"), "stream", "uid").distinct()


def reach(records: DataFrame) -> DataFrame:
    """Viewers, newcomers and the viewers of all streams together, by hour and by day, from
    viewer records alone. A newcomer's first hour with the stream lies in the period.

    Output: ``period, ts, stream, viewers, newcomers, everyone``.
    """
    def by_period(rows: DataFrame) -> DataFrame:
        starts = F.array(*(F.struct(F.lit(p).alias("period"), F.date_trunc(p, "ts").alias("ts")) for p in PERIODS))
        return rows.select(F.inline(starts), *(c for c in rows.columns if c != "ts"))

    first = records.groupBy("stream", "uid").agg(F.min("ts").alias("ts"))
    newcomers = by_period(first).groupBy("period", "ts", "stream").agg(F.count("*").alias("newcomers"))
    everyone = by_period(records).groupBy("period", "ts").agg(F.count_distinct("uid").alias("everyone"))
    viewers = by_period(records).groupBy("period", "ts", "stream").agg(F.count_distinct("uid").alias("viewers"))
    return (viewers.join(newcomers, ["period", "ts", "stream"], "left").join(everyone, ["period", "ts"])
            .select("period", "ts", "stream", "viewers", F.coalesce("newcomers", F.lit(0)).cast("bigint").alias("newcomers"), "everyone"))


def household_members(loads: DataFrame, most_at_home: int = 10) -> DataFrame:
    """Cookies linked through home addresses. An address with more than ``most_at_home``
    cookies is a shared network and links nobody. Cookies without a link have no row.

    Output: ``uid, household``, the household being its smallest cookie.
    """
    pairs = valid_loads(loads).select("ip", "uid").distinct()
    homes = pairs.groupBy("ip").agg(F.count("*").alias("n"), F.min("uid").alias("b")).where(F.col("n").between(2, most_at_home))
    links = pairs.join(homes, "ip").select(F.col("uid").alias("a"), "b")
    return connected_components(links).withColumnsRenamed({"node": "uid", "component": "household"})


def households(loads: DataFrame, most_at_home: int = 10) -> DataFrame:
    """Distinct viewers and distinct households per hour and stream.
    Output: ``ts, stream, viewers, households``."""
    return (viewer_records(loads).join(household_members(loads, most_at_home), "uid", "left").groupBy("ts", "stream")
            .agg(F.count("*").alias("viewers"), F.count_distinct(F.coalesce("household", "uid")).alias("households")))


def address_code(ip: Column, secret: Column) -> Column:
    """A code for an address that only the secret leads back to; null for no address."""
    return F.left(F.sha2(F.concat(secret, F.lit(":"), ip), 256), F.lit(CODE_LENGTH))


def coded_requests(requests: DataFrame, secrets: DataFrame) -> DataFrame:
    """Edge requests fit to keep: ``visitor`` in place of the address, no query string and no
    user agent. ``secrets`` holds one secret for each hour (``ts, secret``); at 24 rows a day
    it is sent to every task, so that a busy hour isn't gathered in one."""
    hours = secrets.select(F.col("ts").alias("secret_hour"), "secret")
    return (requests.join(F.broadcast(hours), F.date_trunc("hour", "ts") == F.col("secret_hour"))
            .select("request_id", "ts", "edge", address_code(F.col("ip"), F.col("secret")).alias("visitor"), "method",
                    F.substring_index("path", "?", 1).alias("path"), "status", "bytes"))
