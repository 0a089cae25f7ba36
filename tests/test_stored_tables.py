"""Stored tables over many partitions, after reruns and with missing values.
All loads, counts and documents here are made up for the tests."""

import glob
import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from viewership import schemas
from viewership.plans import runs
from viewership.sources import documents
from viewership.sources.store import TableStore
from viewership.streaming import jobs as streaming

START = datetime(2024, 1, 1)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "tables"))


def load_rows(spark, rows):
    return spark.createDataFrame([Row(ts=t, ip=ip, uid=uid, stream=s) for t, ip, uid, s in rows], schemas.LOADS)


def test_loads_of_a_thousand_hours(spark, store):
    landed = load_rows(spark, [(START + timedelta(hours=h), "198.51.100.7", h, "lobby") for h in range(1000)]).coalesce(2)
    assert runs.ingest_loads(store, landed).count() == 1000
    assert runs.ingest_loads(store, landed).count() == 1000


def test_history_of_four_hundred_days(spark, store):
    def counts(n):
        return spark.createDataFrame([Row(ts=START + timedelta(days=d), source="hls", stream="lobby", method="ip", viewers=n)
                                      for d in range(400)], schemas.HISTORY).coalesce(2)
    for n in (3, 5, 4):
        runs.merge_counts(store, counts(n))
    assert {(r.n, r.m) for r in store.read("history").agg(F.count("*").alias("n"), F.min("viewers").alias("m")).collect()} == {(400, 5)}


def test_quarantine_holds_each_bad_load_once(spark, store):
    landed = load_rows(spark, [(START, None, 1, "lobby"), (START, "198.51.100.7", None, None), (START, "x" * 46, 1, "lobby")])
    for _ in range(3):
        runs.ingest_loads(store, landed)
    assert sorted(r.rule for r in store.read("quarantine").collect()) == ["ip_length", "null", "null"]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_distinct_loads_are_shuffled_once(spark, store):
    landed = load_rows(spark, [(START + timedelta(minutes=m % 90), "198.51.100.7", m % 180, "lobby") for m in range(900)])
    rows = store.distinct_rows("loads", landed)
    assert rows.count() == 180
    assert plan_of(rows).count("Exchange") == 1


def test_copies_of_loads_are_found_by_one_sort(spark, store):
    """A table of all rows in memory would grow with the loads of a task."""
    landed = load_rows(spark, [(START + timedelta(minutes=m), "198.51.100.7", m, s) for m in (61, 0, 61, 0, 5) for s in ("lobby", "hall")])
    rows = store.distinct_rows("loads", landed)
    plan = plan_of(rows)
    assert "HashAggregate" not in plan and plan.count("Sort [") == 1
    assert sorted((r.uid, r.stream, r.hour) for r in rows.collect()) == [
        (0, "hall", "2024-01-01-00"), (0, "lobby", "2024-01-01-00"), (5, "hall", "2024-01-01-00"),
        (5, "lobby", "2024-01-01-00"), (61, "hall", "2024-01-01-01"), (61, "lobby", "2024-01-01-01")]


def test_ranges_of_loads_grow_in_number(spark, store):
    landed = load_rows(spark, [(START, "198.51.100.7", 1, "lobby")])
    for size, ranges in ((90_000_000, 91), (200_000_000, 201)):
        assert f"ASC NULLS FIRST, {ranges})" in plan_of(store.distinct_rows("loads", landed, size))


def test_stored_loads_are_not_shuffled_to_pick_hours(spark, store):
    landed = load_rows(spark, [(START + timedelta(hours=h), "198.51.100.7", h, "lobby") for h in range(5)])
    runs.ingest_loads(store, landed)
    touched = store.read_touched("loads", landed.where("uid IN (1, 3)").checkpoint())
    assert sorted(r.uid for r in touched.collect()) == [1, 3]
    assert "SortMergeJoin" not in plan_of(touched)


def test_load_stream_keeps_no_state_of_viewers(spark, store, tmp_path):
    def land(rows):
        load_rows(spark, rows).write.mode("append").parquet(f"{tmp_path}/landed")
        streaming._run(streaming.loads_ingest_stream(
            streaming.file_stream(spark, f"{tmp_path}/landed", schemas.LOADS), store, f"{tmp_path}/progress"))
        return sorted(r.uid for r in store.read("loads").collect())

    at = lambda hour, uid: (START + timedelta(hours=hour), "198.51.100.7", uid, "lobby")
    assert land([at(0, 1), at(0, 1), at(20, 2)]) == [1, 2]
    # A copy from another batch, a load within the last 12 hours and one that is late.
    assert land([at(20, 2), at(9, 3), at(7, 4)]) == [1, 2, 3]
    assert not os.path.exists(f"{tmp_path}/progress/state")


def snapshot_rows(spark, source, viewers, tick=START):
    return spark.createDataFrame([(source, "lobby", "ip", tick, viewers)], "source string, stream string, method string, ts timestamp, viewers long")


def test_snapshot_changes_in_one_step(spark, store):
    at = lambda minute: START + timedelta(minutes=minute)
    now = lambda: sorted((r.source, r.viewers) for r in store.read("latest").collect())
    store.write("latest", snapshot_rows(spark, "hls", 3).unionByName(snapshot_rows(spark, "", 1)))
    reader = store.read("latest")  # opened before the changes
    with pytest.raises(Exception):
        store.snapshot.replace(["hls"], snapshot_rows(spark, "hls", 4).withColumn("stream", F.raise_error(F.lit("made to fail"))), at(5))
    assert now() == [("", 1), ("hls", 3)]
    store.snapshot.replace(["hls"], snapshot_rows(spark, "hls", 5), at(5))
    assert now() == [("", 1), ("hls", 5)]
    assert sorted(r.viewers for r in reader.collect()) == [1, 3]


def test_late_run_does_not_hide_newer_values(spark, store):
    at = lambda minute: START + timedelta(minutes=minute)
    for minute in (3, 7, 5):
        store.snapshot.replace(["hls"], snapshot_rows(spark, "hls", minute), at(minute))
    assert [r.viewers for r in store.read("latest").collect()] == [7]
    seen = {minute: [r.viewers for r in store.snapshot.read(before=at(minute)).collect()] for minute in (3, 5, 6, 8)}
    assert seen == {3: [], 5: [3], 6: [5], 8: [7]}


def test_empty_source_label_is_kept(spark, store):
    rows = [(START, "", "lobby", "ip", 1), (START, "hls", "lobby", "ip", 2)]
    store.write("history", spark.createDataFrame(rows, schemas.HISTORY))
    assert sorted(r.source for r in store.read("history").collect()) == ["", "hls"]


@pytest.mark.parametrize("job", [runs.loads_ingest_job, streaming.loads_ingest_job, streaming.incremental_rollup_job])
def test_second_run_stores_nothing_new(spark, small_root, job, tmp_path):
    spark.conf.set("viewership.store.dir", str(tmp_path))
    try:
        first = sorted(map(repr, job(spark, small_root).collect()))
        files = sorted(glob.glob(f"{tmp_path}/*/**/*.parquet", recursive=True))
        assert sorted(map(repr, job(spark, small_root).collect())) == first
        assert len(os.listdir(tmp_path)) == 1 and files
    finally:
        spark.conf.unset("viewership.store.dir")


def rtmp(app="live", stream="lobby", tag="name", count="4"):
    return (f"<rtmp><server><application><name>{app}</name><live><stream><{tag}>{stream}</{tag}>"
            f"<nclients>{count}</nclients></stream></live></application></server></rtmp>")


@pytest.mark.parametrize("body, found", [
    (rtmp(count="1234567890123456789"), [("live", "lobby", 1234567890123456789)]),
    (rtmp(app=" live ", stream=" a "), [(" live ", " a ", 4)]),
    (rtmp(tag="NAME"), [("live", None, 4)]),
])
def test_rtmp_names_are_exact(spark, body, found):
    answers = spark.createDataFrame([Row(tick=START, kind="rtmp_stat", endpoint="e", status=200, body=body)])
    assert [(r.app, r.stream, r.nclients) for r in documents.decode_rtmp(answers).collect()] == found


@pytest.mark.parametrize("body, valid", [
    ('{"icestats": {}}', True), (' {"icestats": {"source": []}}\n', True), ("{'icestats': {}}", False),
    ('{"icestats": {}} trailing', False), ('{"icestats": {}}]', False), ('{"icestats": {}}}', False),
    ('{"icestats": {}}, {}', False), ("[]", False), ("", False)])
def test_json_bodies_are_whole_objects(spark, body, valid):
    row = spark.createDataFrame([Row(body=body)]).select(
        F.coalesce(documents.icecast_valid(documents.json_object(F.col("body"), schemas.ICECAST_DOC)), F.lit(False)).alias("ok"))
    assert row.first().ok is valid
