from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import Row

from tests.conftest import assert_same, rows_of_spark
from viewership import schemas
from viewership.operators import hls as ops
from viewership.plans import hls


def utc(*a):
    return datetime(*a, tzinfo=timezone.utc)


@pytest.mark.parametrize("job,sql", [
    (hls.minute_viewers_job, hls.MINUTE_VIEWERS_SQL),
    (hls.hourly_viewers_job, hls.HOURLY_VIEWERS_SQL),
    (hls.daily_viewers_job, hls.DAILY_VIEWERS_SQL),
    (hls.trailing_viewers_job, hls.TRAILING_VIEWERS_SQL),
    (hls.trailing_backfill_job, hls.TRAILING_BACKFILL_SQL),
    (hls.retention_job, hls.RETENTION_SQL),
    (hls.playlist_requests_job, hls.PLAYLIST_REQUESTS_SQL),
    (hls.current_job, hls.CURRENT_SQL),
    (hls.latest_replace_job, hls.LATEST_REPLACE_SQL),
    (hls.method_divergence_job, hls.METHOD_DIVERGENCE_SQL),
])
def test_matches_oracle(spark, mid_root, job, sql):
    assert_same(job(spark, mid_root), mid_root, sql)


def _loads(spark, rows):
    return spark.createDataFrame([Row(ts=t, ip=i, uid=u, stream=s) for t, i, u, s in rows],
                                 schemas.LOADS)


# Made-up playlist loads for the test, with boundary times and invalid rows.
HAND = [
    (utc(2024, 1, 1, 12, 0, 0), "192.0.2.1", 1, "tv-1080"),
    (utc(2024, 1, 1, 12, 0, 10), "192.0.2.1", 1, "tv-1080"),
    (utc(2024, 1, 1, 12, 0, 20), "192.0.2.1", 2, "tv-1080"),
    (utc(2024, 1, 1, 12, 0, 25), "192.0.2.1", 3, "tv-1080"),
    (utc(2024, 1, 1, 12, 0, 30), "2001:db8::1", 3, "tv-1080"),
    (utc(2024, 1, 1, 12, 0, 59, 999999), "192.0.2.1", 1, "tv-720"),
    (utc(2024, 1, 1, 12, 1, 0), "192.0.2.1", 1, "tv-1080"),
    # invalid rows every method ignores
    (utc(2024, 1, 1, 12, 0, 5), None, 9, "tv-1080"),
    (utc(2024, 1, 1, 12, 0, 5), "192.0.2.9", None, "tv-1080"),
    (utc(2024, 1, 1, 12, 0, 5), "192.0.2.9", 9, "tv-1080-backup"),
    (utc(2024, 1, 1, 12, 0, 5), "1" * 46, 9, "tv-1080"),
]


def _as_map(df, key):
    return {tuple(r[k] for k in key) + (r["method"],): r["viewers"] for r in df.collect()}


def test_minute_counts_by_hand(spark):
    got = _as_map(ops.minute_viewers(_loads(spark, HAND)), ["ts", "stream"])
    m0 = datetime(2024, 1, 1, 12, 0)
    assert got[(m0, "tv-1080", "ip")] == 2
    assert got[(m0, "tv-1080", "uid")] == 3
    assert got[(m0, "tv-1080", "ip+uid")] == 4
    assert got[(m0, "tv-720", "ip")] == 1
    assert got[(datetime(2024, 1, 1, 12, 1), "tv-1080", "uid")] == 1
    assert len(got) == 9


def test_trailing_bounds_inclusive(spark):
    got = _as_map(ops.trailing_viewers(_loads(spark, HAND), utc(2024, 1, 1, 12, 1, 30)), ["stream"])
    assert got == {("tv-1080", "ip"): 2, ("tv-1080", "uid"): 2, ("tv-1080", "ip+uid"): 2,
                   ("tv-720", "ip"): 1, ("tv-720", "uid"): 1, ("tv-720", "ip+uid"): 1}


def test_backfill_equals_single_trailing(spark):
    loads = _loads(spark, HAND)
    ticks = spark.createDataFrame([Row(tick=utc(2024, 1, 1, 12, m)) for m in range(0, 3)],
                                  "tick timestamp")
    back = ops.trailing_backfill(loads, ticks)
    for m in range(0, 3):
        t = utc(2024, 1, 1, 12, m)
        one = {(r["stream"], r["method"]): r["viewers"] for r in ops.trailing_viewers(loads, t).collect()}
        at = {(r["stream"], r["method"]): r["viewers"]
              for r in back.where(back.tick == t.replace(tzinfo=None)).collect()}
        assert one == at


def test_laws_and_repeats(spark, small_root):
    from viewership.sources import tables
    loads = tables.loads(spark, small_root)
    once = rows_of_spark(ops.minute_viewers(loads))
    twice = rows_of_spark(ops.minute_viewers(loads.unionByName(loads)))
    assert once == twice
    by = {}
    for ts, _, stream, method, n in once:
        by.setdefault((ts, stream), {})[method] = n
    for v in by.values():
        assert min(v.values()) >= 1
        assert max(v["ip"], v["uid"]) <= v["ip+uid"] <= v["ip"] * v["uid"]


def test_retention_keeps_cutoff_and_copies(spark):
    loads = _loads(spark, HAND + HAND[:2])
    kept = ops.retain(loads, utc(2024, 1, 2, 0, 0, 25)).collect()
    assert len(kept) == 4
    assert min(r.ts for r in kept) == datetime(2024, 1, 1, 12, 0, 25)


def test_playlist_rule(spark):
    paths = ["/hls/a/i.m3u8", "/hls/a/i.m3u8?u=1", "/hls//i.m3u8", "/hls/a/b/i.m3u8",
             "/hls/i.m3u8", "/HLS/a/i.m3u8", "/real/hls/a/i.m3u8", "/hls/a/1.ts?r=a.m3u8",
             "/hls/a/i.m3u8.bak", "/hls/a/i.m3u8\n"]
    df = spark.createDataFrame([Row(request_id=i, ts=utc(2024, 1, 1), edge="e", ip="x", path=p)
                                for i, p in enumerate(paths)])
    kept = sorted(r.request_id for r in ops.playlist_requests(df).collect())
    assert kept == [0, 1, 2, 3]


def test_approx_within_tolerance(spark, mid_root):
    exact = {(r[0], r[2], r[3]): r[4] for r in hls.minute_viewers_job(spark, mid_root).collect()}
    approx = {(r[0], r[2], r[3]): r[4] for r in hls.minute_viewers_approx_job(spark, mid_root).collect()}
    assert exact.keys() == approx.keys()
    close = 0
    for k, n in exact.items():
        a = approx[k]
        assert a >= 1
        assert abs(a - n) <= max(0.25 * n, 1 if n < 10 else 0)
        close += abs(a - n) <= 0.1 * n or (n < 10 and abs(a - n) <= 1)
    assert close >= 0.99 * len(exact)


def test_hourly_approx_within_tolerance(spark, mid_root):
    exact = {(r[0], r[2], r[3]): r[4] for r in hls.hourly_viewers_job(spark, mid_root).collect()}
    approx = {(r[0], r[2], r[3]): r[4] for r in hls.hourly_viewers_approx_job(spark, mid_root).collect()}
    assert exact.keys() == approx.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= max(0.1 * n, 1)
