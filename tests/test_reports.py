"""Session, edge-log, outage and compaction reports, chosen sources and stopped runs."""

import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import Row

from tests import brute
from tests.conftest import assert_same, data_root
from viewership.config import RunParameters
from viewership.operators import hls as hls_ops
from viewership.plans import hls, metrics, polls, runs, tables
from viewership.sources.store import TableStore


@pytest.mark.parametrize("job,sql", [
    (hls.sessions_job, hls.SESSIONS_SQL),
    (hls.edge_log_viewers_job, hls.EDGE_LOG_VIEWERS_SQL),
    (runs.history_compact_job, tables.COMPACT_SQL),
])
def test_matches_sql(spark, job, sql):
    for scale in ("sf0.001", "odd"):
        assert_same(job(spark, data_root(scale)), data_root(scale), sql)


def test_session_bounds_by_hand(spark):
    # Made-up loads: 60 s apart is one session, a microsecond more starts another.
    t = datetime(2024, 1, 1, 23, 59, 30)
    rows = [(t, "a"), (t, "b"), (t + timedelta(seconds=60), "a"), (t + timedelta(seconds=120, microseconds=1), "a")]
    loads = spark.createDataFrame([Row(ts=ts, ip="10.0.0.1", uid=7, stream=s) for ts, s in [*rows, rows[0]]])
    found = {(r.started, r.ended, r.loads, r.streams) for r in hls_ops.sessions(loads).collect()}
    assert found == {(t, rows[2][0], 3, 2), (rows[3][0], rows[3][0], 1, 1)}


def test_outages_match_a_walk_over_ticks(spark, small_root):
    answers, want = brute.settled(small_root), {}
    expected = sorted((s, k, e, t) for t, s, k, e in brute.active(small_root) if k in ("rtmp_stat", "icecast_status"))
    for *key, t in expected:
        rank, spans = brute.failure(key[1], answers.get((t, key[1], key[2]))), want.setdefault(tuple(key), [])
        if rank is None:
            if spans:
                spans[-1][-1] = True
        elif spans and not spans[-1][-1]:
            spans[-1][1:3] = t, spans[-1][2] + 1
        else:
            spans.append([t, t, 1, ("missing", "status", "document", "count")[rank - 1], False])
    found = {tuple(r) for r in polls.endpoint_outages_job(spark, small_root).collect()}
    assert found == {(*key, *span) for key, spans in want.items() for span in spans} and found


def test_silent_edge_shows_up(spark, small_root):
    answers = brute.settled(small_root)
    silent = {(t, e) for t, _, k, e in brute.active(small_root) if k == "rtmp_stat" and (t, k, e) not in answers}
    rows = polls.rtmp_edge_share_job(spark, small_root).collect()
    assert silent and silent <= {(r.tick, r.edge) for r in rows}
    assert all(r.viewers == 0 for r in rows if (r.tick, r.edge) in silent)


def test_source_switched_off_reports_zeros(spark, small_root):
    rows = metrics.source_choice_job(spark, small_root).collect()
    required = {r["stream"] for r in brute.read(small_root, "required_series") if r["source"] == "rtmp"}
    found = [r for r in rows if r.source == "rtmp"]
    assert len(found) == len(required) * len(brute.ticks(small_root)) and not any(r.viewers for r in found)
    assert any(r.viewers for r in rows if r.source == "icecast")


def test_failed_source_stops_the_run(spark, small_root):
    watched = {r["ts"].replace(second=0, microsecond=0) + timedelta(minutes=1)
               for r in brute.read(small_root, "playlist_loads") if r["uid"] and r["ip"] == "100.64.0.10"}
    t = min(t for (t, s), rank in brute.health(small_root).items() if s == "rtmp" and rank and t in watched)
    t = t.replace(tzinfo=timezone.utc)
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    runs.seed_store(spark, small_root, store)
    run = runs.Run(spark, small_root, store, RunParameters(tick=t, as_of=t, on_error="stop"))
    with pytest.raises(runs.SourceFailed):
        run.all_steps()
    assert store.read("latest").where("source = 'hls'").count() and not store.exists("lines")


def test_lines_are_one_text_file_a_tick(spark):
    ticks = [datetime(2024, 1, 1, 0, m) for m in (1, 2)]
    lines = spark.createDataFrame([Row(tick=t, value=f'"h" line {i}') for t in ticks for i in range(5)])
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    for _ in range(2):
        runs.publish_lines(store, lines)
    text = spark.read.text(store.path("sender"))
    assert text.count() == 10 and len(text.inputFiles()) == 2
