from datetime import datetime, timedelta

import pytest
from pyspark.sql import Row

from tests import brute
from tests.conftest import assert_same, data_root, rows_of_spark
from viewership import schemas
from viewership.operators import tables as ops
from viewership.plans import tables


@pytest.mark.parametrize("job,sql", [
    (tables.upsert_max_job, tables.UPSERT_MAX_SQL),
    (tables.upsert_replace_job, tables.UPSERT_REPLACE_SQL),
    (tables.key_conflicts_job, tables.KEY_CONFLICTS_SQL),
    (tables.contract_violations_job, tables.CONTRACT_VIOLATIONS_SQL),
])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_oracle(spark, job, sql, scale):
    root = data_root(scale)
    assert_same(job(spark, root), root, sql)


def test_upsert_idempotent(spark, small_root):
    from viewership.operators import hls
    from viewership.sources import tables as t
    new = hls.minute_viewers(t.loads(spark, small_root))
    once = ops.upsert_history(t.history(spark, small_root), new, "max")
    twice = ops.upsert_history(once, new, "max")
    assert rows_of_spark(once) == rows_of_spark(twice)


def test_append_matches_brute_force(spark):
    root = data_root("sf0.001")
    stored = brute.read(root, "count_history")
    keys = {(r["ts"], r["source"], r["stream"], r["method"]) for r in stored}
    _, rtmp = brute.rtmp_viewers(root)
    ice = brute.icecast_listeners(root)
    result, _ = brute.youtube_refresh(root)
    new = [(t, "rtmp", s, "live", n) for (t, s), n in rtmp.items()]
    new += [(t, "icecast", s, "live", n) for (t, s), n in ice.items()]
    new += [(t, "youtube", v, "live", n) for t, rec in result.items() if rec["ok"]
            for v, n in rec["counted"].items()]
    want = sorted([(r["ts"], r["source"], r["stream"], r["method"], r["viewers"]) for r in stored]
                  + [x for x in new if x[:4] not in keys], key=repr)
    got = rows_of_spark(tables.history_append_job(spark, root))
    assert got == want
    again = ops.append_history(tables.history_append_job(spark, root),
                               ops.polled_rows(tables.polled_counts(tables.VideoInputs(spark, root))))
    assert len(rows_of_spark(again)) == len(want)


def test_replace_sources_clears_and_keeps(spark):
    # Made-up snapshot rows for the test.
    t0 = datetime(2024, 1, 1)
    latest = spark.createDataFrame([
        Row(source="rtmp", stream="a", method="live", ts=t0, viewers=3),
        Row(source="icecast", stream="b", method="live", ts=t0, viewers=4),
        Row(source="hls", stream="c", method="uid", ts=t0, viewers=5)], schemas.LATEST)
    fresh = spark.createDataFrame([], schemas.LATEST)
    replaced = spark.createDataFrame([Row(source="rtmp")])
    out = {(r.source, r.stream) for r in ops.replace_sources(latest, fresh, replaced).collect()}
    assert out == {("icecast", "b"), ("hls", "c")}


def test_violations_by_hand(spark):
    # Made-up rows for the test, each breaking one stored-table rule.
    t0 = datetime(2024, 1, 1)
    hist = spark.createDataFrame([
        Row(ts=t0, source="hls", stream="a" * 16, method="uid", viewers=32767),
        Row(ts=t0, source="hls", stream="a" * 17, method="uid", viewers=32768),
        Row(ts=t0, source="dash", stream="b", method="UID", viewers=None),
        Row(ts=t0, source="dash", stream="b", method="UID", viewers=None)], schemas.HISTORY)
    loads = spark.createDataFrame([Row(ts=t0, ip="x", uid=None, stream="s")], schemas.LOADS)
    latest = spark.createDataFrame([], schemas.LATEST)
    got = {(r.table, r.rule): r.rows for r in ops.violations(loads, hist, latest).collect()}
    assert got[("count_history", "stream_length")] == 1
    assert got[("count_history", "count_range")] == 1
    assert got[("count_history", "source")] == 2
    assert got[("count_history", "method")] == 2
    assert got[("count_history", "null")] == 2
    assert got[("count_history", "duplicate_key")] == 2
    assert got[("playlist_loads", "null")] == 1
    assert got[("latest_values", "null")] == 0
