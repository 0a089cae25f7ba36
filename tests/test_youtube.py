from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.conftest import assert_same, data_root
from viewership.operators import youtube as steps
from viewership.plans import youtube
from viewership.sources.store import TableStore


@pytest.mark.parametrize("job,sql", [
    (youtube.search_decode_job, youtube.SEARCH_DECODE_SQL),
    (youtube.video_decode_job, youtube.VIDEO_DECODE_SQL),
    (youtube.viewers_all_job, youtube.VIEWERS_ALL_SQL),
    (youtube.backfill_total_job, youtube.BACKFILL_TOTAL_SQL),
    (youtube.cached_videos_job, youtube.CACHED_VIDEOS_SQL),
])
def test_matches_oracle(spark, mid_root, job, sql):
    assert_same(job(spark, mid_root), mid_root, sql)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request):
    return data_root(request.param)


@pytest.fixture(scope="module")
def replay(root):
    return brute.youtube_refresh(root)


def test_onset_matches_brute_force(spark, root):
    want = brute.onset(root)
    got = {r.tick: r.onset for r in youtube.stream_onset_job(spark, root).collect()}
    assert got == want
    assert {True, False, None} <= set(want.values())


def test_refresh_matches_brute_force(spark, root, replay):
    result, _ = replay
    want = {(t, v): n for t, rec in result.items() if rec["ok"] for v, n in rec["counted"].items()}
    got = {(r.tick, r.video): r.viewers for r in youtube.refresh_job(spark, root).collect()}
    assert got == want
    assert want


def test_selection_matches_brute_force(spark, root, replay):
    result, _ = replay
    want = {(t, v): via for t, rec in result.items() for v, via in rec.get("selected", {}).items()}
    got = {(r.tick, r.video): r.via for r in youtube.selected_videos_job(spark, root).collect()}
    assert got == want
    assert {"search", "cache"} == set(want.values())


def test_health_matches_brute_force(spark, root, replay):
    result, _ = replay
    want = {t: (rec["ok"], rec["reason"]) for t, rec in result.items()}
    got = {r.tick: (r.ok, r.reason) for r in youtube.video_health_job(spark, root).collect()}
    assert got == want


def test_failing_searches_leave_small_groups(spark):
    # Made-up ticks: every search fails; the snapshot's video is answered until 03:30.
    first, age = datetime(2024, 5, 1, 0, 30), timedelta(minutes=10)
    ticks = [first + timedelta(minutes=i) for i in range(2000)]
    facts = spark.createDataFrame(
        [(t, False, False, None, False, [], [("v", True, 5)] if i <= 180 else None) for i, t in enumerate(ticks)],
        "tick timestamp, scheduled boolean, forced boolean, onset boolean, search_ok boolean, search_ids array<string>, "
        "videos array<struct<video:string,valid:boolean,viewers:bigint>>")
    initial = spark.createDataFrame([("v", first - timedelta(minutes=1), 4)], "video string, stamp timestamp, viewers bigint")
    sizes = [r["count"] for r in steps._segments(facts, age, initial).groupBy("segment").count().collect()]
    assert sum(sizes) == 2000 and max(sizes) <= 240
    assert [r.tick for r in steps.refresh_counts(steps.refresh(facts, initial, age)).orderBy("tick").collect()] == ticks[:181]
    # A snapshot stamped 01:55 is in use until 02:05, also past the full hour.
    late = spark.createDataFrame([("v", first + timedelta(minutes=85), 4)], initial.schema)
    silent = facts.selectExpr("* except (videos)", "if(false, videos, null) as videos")
    found = steps.refresh_selection(steps.refresh(silent, late, age)).orderBy("tick").collect()
    assert [r.tick for r in found] == ticks[:95]


def test_refresh_goes_on_where_it_stopped(spark, tmp_path):
    root = data_root("odd")
    want, snapshot = brute.youtube_refresh(root)
    store = TableStore(spark, str(tmp_path))
    ticks = sorted(want)
    # Stops after a third and two thirds of the runs.
    for until in (ticks[len(ticks) // 3], ticks[len(ticks) * 2 // 3], ticks[-1]):
        inputs = youtube.VideoInputs(spark, root)
        facts = inputs.facts()
        inputs.facts = lambda facts=facts, until=until: facts.where(F.col("tick") <= F.lit(until))
        youtube.refresh_stored(inputs, store)
    got = {(r.ts, r.stream): r.viewers for r in store.read("counts").collect()}
    assert got == {(t, v): n for t, step in want.items() if step["ok"] for v, n in step["counted"].items()}
    assert {r.stream: (r.ts, r.viewers) for r in store.read("latest").collect()} == snapshot
