import os
from datetime import datetime

import pytest
from pyspark.sql import Row

from tests import brute
from tests.conftest import data_root, duck, norm, rows_of_spark
from viewership import schemas
from viewership.operators import metrics as ops
from viewership.plans import metrics
from viewership.plans.hls import TRAILING_BACKFILL_SQL


def expected_backfill(root):
    con = duck(root)
    hls_rows = con.execute(f"SELECT tick, stream, viewers FROM ({TRAILING_BACKFILL_SQL}) WHERE method = 'uid'").fetchall()
    _, rtmp = brute.rtmp_viewers(root)
    ice = brute.icecast_listeners(root)
    replay, _ = brute.youtube_refresh(root)
    obs = {}
    for t, s, n in hls_rows:
        obs[(norm(t), "hls", s)] = n
    for (t, s), n in rtmp.items():
        obs[(t, "rtmp", s)] = n
    for (t, s), n in ice.items():
        obs[(t, "icecast", s)] = n
    for t, rec in replay.items():
        if rec["ok"]:
            obs[(t, "youtube", "live")] = sum(rec["counted"].values())
    required = [(r["source"], r["stream"]) for r in brute.read(root, "required_series")]
    for t in brute.ticks(root):
        for s, st in required:
            obs.setdefault((t, s, st), 0)
    return obs, replay


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_backfill_matches_brute_force(spark, scale):
    root = data_root(scale)
    want, replay = expected_backfill(root)
    got = {(r.tick, r.source, r.stream): r.viewers for r in metrics.metrics_backfill_job(spark, root).collect()}
    assert got == want
    labels = {(r.tick, r.source, r.stream): r.state for r in metrics.zero_or_failed_job(spark, root).collect()}
    health = brute.health(root)
    for (t, s, st), n in want.items():
        if n >= 1:
            assert labels[(t, s, st)] == "observed"
        elif s in ("rtmp", "icecast") and health[(t, s)] is not None:
            assert labels[(t, s, st)] == "failed"
        elif s == "youtube" and not replay[t]["ok"]:
            assert labels[(t, s, st)] == "failed"
        else:
            assert labels[(t, s, st)] == "empty"


def test_zero_fill_by_hand(spark):
    # Made-up series, observations and host name for the test.
    t = datetime(2024, 1, 1, 12, 0)
    required = spark.createDataFrame(
        [Row(source="hls", stream="lobby"), Row(source="hls", stream="stage"), Row(source="icecast", stream="talk")],
        schemas.REQUIRED)
    observed = spark.createDataFrame([Row(tick=t, source="hls", stream="lobby", viewers=3),
                                      Row(tick=t, source="rtmp", stream="rehearsal", viewers=2)])
    ticks = spark.createDataFrame([Row(tick=t)])
    out = ops.zero_fill(observed, required, ticks).collect()
    assert {(r.source, r.stream): r.viewers for r in out} == {
        ("hls", "lobby"): 3, ("hls", "stage"): 0, ("icecast", "talk"): 0, ("rtmp", "rehearsal"): 2}
    hosts = spark.createDataFrame([Row(tick=t, host="mon1")])
    lines = {r.value for r in ops.lines(ops.zero_fill(observed, required, ticks), hosts).collect()}
    assert '"mon1" trapper.streams.viewers[hls,lobby] 3' in lines


def test_tick_metrics_consistent_with_steps(spark, small_root):
    r = metrics.RunInputs(spark, small_root)
    got = {(x.source, x.stream): x.viewers for x in r.tick_metrics().collect()}
    assert len(got) >= 12
    for x in r.hls_step().collect():
        assert got[("hls", x.stream)] == x.viewers
    for x in r.rtmp_step().collect():
        assert got[("rtmp", x.stream)] == x.viewers
    lines = [x.value for x in metrics.metric_lines_job(spark, small_root).collect()]
    assert len(lines) == len(got)
    assert all(v.startswith('"') and "trapper.streams.viewers[" in v for v in lines)


def test_dry_run_writes_no_file(spark, small_root):
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")

    def files():
        return {os.path.join(at, name) for at, _, names in os.walk(folder) for name in names}

    before = files()
    found = rows_of_spark(metrics.dry_run_job(spark, small_root))
    assert files() == before
    assert found == rows_of_spark(metrics.zero_fill_job(spark, small_root))
    assert files() != before


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_one_run_reports_what_the_backfill_has_for_its_tick(spark, scale):
    root = data_root(scale)
    want, _ = expected_backfill(root)
    tick = norm(metrics.DEFAULTS.tick)
    polled = {(s, st): n for (t, s, st), n in want.items() if t == tick and s != "youtube"}
    # The video step of a single run starts from the stored snapshot.
    snapshot = {r["stream"]: (r["ts"], r["viewers"]) for r in brute.read(root, "latest_values") if r["source"] == "youtube"}
    step = brute.youtube_step(root, tick, snapshot)
    polled[("youtube", "live")] = sum(step["counted"].values()) if step["ok"] else 0
    for job in (metrics.zero_fill_job, metrics.dry_run_job):
        assert {(r.source, r.stream): r.viewers for r in job(spark, root).collect()} == polled
    host = min((r["started_at"], r["run_id"], r["host"]) for r in brute.read(root, "runs") if r["tick"] == tick)[2]
    lines = {f'"{host}" trapper.streams.viewers[{s},{st}] {n}' for (s, st), n in polled.items()}
    assert {r.value for r in metrics.metric_lines_job(spark, root).collect()} == lines
