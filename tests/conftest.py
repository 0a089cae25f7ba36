"""Shared fixtures: one local Spark session, the test-data folder and a
DuckDB connection over the same tables for oracle comparisons."""

from __future__ import annotations

import os
import tempfile
import time
from datetime import datetime, timezone
from decimal import Decimal

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

TABLE_NAMES = ["playlist_loads", "edge_requests", "poll_targets", "poll_responses",
               "count_history", "latest_values", "required_series", "runs"]


def data_root(scale: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    from viewership.session import build_session
    s = build_session("local[4]", "viewership-tests", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="viewership-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def small_root():
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def mid_root():
    return data_root("sf0.01")


def duck(root: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, Decimal):
        return int(value) if value == int(value) else float(value)
    if isinstance(value, float) and value.is_integer():
        return int(value)
    return value


def rows_of_spark(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def rows_of_sql(root: str, sql: str):
    con = duck(root)
    return sorted((tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, root: str, sql: str):
    got = rows_of_spark(df)
    want = rows_of_sql(root, sql)
    if got != want:
        gs, ws = set(got), set(want)
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; "
            f"extra {sorted(gs - ws, key=repr)[:5]}; missing {sorted(ws - gs, key=repr)[:5]}")
