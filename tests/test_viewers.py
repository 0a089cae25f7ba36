"""Viewer records, households and archived edge logs. Loads and requests written out here are
made up for the tests."""

import glob
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same, data_root, duck, norm, rows_of_spark
from viewership import schemas
from viewership.config import RunParameters, utc
from viewership.operators import hls, viewers as ops
from viewership.plans import runs, viewers
from viewership.sources import tables
from viewership.sources.store import TableStore

START = datetime(2024, 1, 1)


def hours(n):
    return START + timedelta(hours=n)


def load_rows(spark, rows):
    return spark.createDataFrame([(hours(h), ip, uid, stream) for h, ip, uid, stream in rows], schemas.LOADS)


def stored_values(folder, column):
    """All values of a column in whatever Parquet file lies below a folder, with their times."""
    for path in glob.glob(f"{folder}/**/*.parquet", recursive=True):
        table = pq.ParquetFile(path).read()
        if column in table.column_names:
            yield from zip(map(norm, table["ts"].to_pylist()), table[column].to_pylist())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reach_after_purge(spark, scale, tmp_path):
    root = data_root(scale)
    spark.conf.set("viewership.store.dir", str(tmp_path))
    try:
        for _ in range(2):
            assert_same(viewers.reach_after_purge_job(spark, root), root, viewers.REACH_SQL)
    finally:
        spark.conf.unset("viewership.store.dir")
    cutoff = datetime(2026, 11, 20, 17, 2, 30)
    kept = [ts for ts, ip in stored_values(tmp_path, "ip") if ip is not None]
    assert kept and min(kept) >= cutoff


def test_reach_grows_with_each_increment(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    parts = [[(0, "198.51.100.1", 1, "hall"), (1, "198.51.100.1", 1, "hall"), (1, "198.51.100.1", 2, "foyer")],
             [(30, "198.51.100.2", 1, "hall"), (30, "198.51.100.2", 3, "hall"), (30, None, 4, "hall"), (30, "198.51.100.2", 3, "hall")],
             [(0, "198.51.100.3", 3, "hall")]]  # the last one lands long after its time
    for part in parts:
        viewers.record_viewers(store, runs.ingest_loads(store, load_rows(spark, part)))
        runs.purge_loads(store, RunParameters(as_of=utc(2024, 1, 2, 7)))
    found = {(r.period, r.ts, r.stream): (r.viewers, r.newcomers, r.everyone) for r in ops.reach(store.read("viewers")).collect()}
    assert found == {
        ("hour", hours(0), "hall"): (2, 2, 2), ("hour", hours(1), "hall"): (1, 0, 2), ("hour", hours(1), "foyer"): (1, 1, 2),
        ("hour", hours(30), "hall"): (2, 0, 2), ("day", hours(0), "hall"): (2, 2, 3), ("day", hours(0), "foyer"): (1, 1, 3),
        ("day", hours(24), "hall"): (2, 0, 2)}
    assert {r.ts for r in store.read("loads").collect()} == {hours(30)}


def test_purge_empties_many_hours_at_once(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rows = [(h, "198.51.100.1", h, "hall") for h in range(100)] + [(h, None, h, "hall") for h in range(100)]
    runs.ingest_loads(store, load_rows(spark, rows))
    for _ in range(2):
        runs.purge_loads(store, RunParameters(as_of=utc(2024, 1, 4, 12)))
        for name in ("loads", "quarantine"):
            assert sorted(r.uid for r in store.read(name).collect()) == list(range(72, 100))
    runs.ingest_loads(store, load_rows(spark, rows[:5]))
    assert store.read("loads").count() == 33


def test_load_without_a_time_leaves_no_address(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    landed = spark.createDataFrame([(None, "198.51.100.1", 1, "hall")], schemas.LOADS)
    for _ in range(2):
        runs.ingest_loads(store, landed)
        runs.purge_loads(store, RunParameters())
    assert [(r.ts, r.ip, r.uid) for r in store.read("quarantine").collect()] == [(None, None, 1)]


def brute_households(root):
    con = duck(root)
    con.execute("CREATE VIEW v AS SELECT * FROM playlist_loads WHERE ip IS NOT NULL AND uid IS NOT NULL AND stream IS NOT NULL "
                "AND length(ip) <= 45 AND length(stream) <= 10")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for _, cookies in con.execute("SELECT ip, list(DISTINCT uid) FROM v GROUP BY ip").fetchall():
        if len(cookies) <= 10:
            for other in cookies[1:]:
                parent[find(other)] = find(cookies[0])
    seen = con.execute("SELECT date_trunc('hour', ts), stream, list(DISTINCT uid) FROM v GROUP BY ALL").fetchall()
    return sorted(((norm(ts), stream, len(c), len({find(u) for u in c})) for ts, stream, c in seen), key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_households_match_a_plain_walk(spark, scale):
    root = data_root(scale)
    assert rows_of_spark(viewers.households_job(spark, root)) == brute_households(root)


def test_households_join_over_chains_but_not_over_shared_networks(spark):
    chain = [(0, f"198.51.100.{i}", uid, "hall") for i in range(20) for uid in (i, i + 1)]
    shared = [(0, "192.0.2.1", 100 + uid, "hall") for uid in range(11)]
    home = [(0, "192.0.2.2", 200 + uid, "hall") for uid in range(10)]
    found = ops.households(load_rows(spark, chain + shared + home + home)).collect()
    assert [tuple(r) for r in found] == [(START, "hall", 21 + 11 + 10, 1 + 11 + 1)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_archive_keeps_viewers_but_no_addresses(spark, scale, tmp_path):
    root = data_root(scale)
    requests = tables.edge_requests(spark, root)
    spark.conf.set("viewership.store.dir", str(tmp_path))
    try:
        archive = viewers.edge_log_archive_job(spark, root)
        first = rows_of_spark(archive)
        assert rows_of_spark(viewers.edge_log_archive_job(spark, root)) == first
    finally:
        spark.conf.unset("viewership.store.dir")
    kept = ["request_id", "ts", "edge", "method", "status", "bytes"]
    assert rows_of_spark(archive.select(*kept)) == rows_of_spark(requests.select(*kept))
    assert archive.where("path LIKE '%?%' OR visitor IS NULL OR visitor = ''").isEmpty()
    pairs = archive.join(requests.select("request_id", "ip"), "request_id").select(F.date_trunc("hour", "ts").alias("hour"), "ip", "visitor").distinct()
    n = pairs.count()
    assert n == pairs.select("hour", "ip").distinct().count() == pairs.select("visitor").distinct().count()
    short = requests.where("char_length(ip) <= 45")
    coded = archive.join(short.select("request_id"), "request_id", "left_semi").withColumnRenamed("visitor", "ip")
    assert rows_of_spark(hls.edge_log_viewers(coded)) == rows_of_spark(hls.edge_log_viewers(short))
    assert not list(stored_values(tmp_path, "ip"))
    secrets = [ts for ts, secret in stored_values(tmp_path, "secret") if secret is not None]
    assert secrets and min(secrets) >= datetime(2026, 11, 20, 17, 2, 30)
