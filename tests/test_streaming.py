import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import Row

from tests.conftest import data_root, rows_of_spark
from viewership import schemas
from viewership.plans import hls, metrics, runs, tables, youtube
from viewership.sources.store import TableStore
from viewership.streaming import jobs


@pytest.fixture(scope="module")
def root():
    return data_root("sf0.001")


def test_minute_viewers_one_batch_equals_batch(spark, root):
    assert rows_of_spark(jobs.minute_viewers_job(spark, root)) == rows_of_spark(hls.minute_viewers_job(spark, root))


def test_ingest_streams_equal_batch(spark, root):
    assert rows_of_spark(jobs.loads_ingest_job(spark, root)) == rows_of_spark(runs.loads_ingest_job(spark, root))
    assert rows_of_spark(jobs.responses_ingest_job(spark, root)) == rows_of_spark(runs.responses_ingest_job(spark, root))


def test_rollup_equals_upsert_max(spark, root):
    assert rows_of_spark(jobs.incremental_rollup_job(spark, root)) == rows_of_spark(tables.upsert_max_job(spark, root))


def test_polls_and_videos_equal_batch(spark, root):
    from viewership.operators import tables as ops
    from viewership.sources import tables as t
    appended = tables.history_append_job(spark, root)
    want = appended.join(t.history(spark, root).select(*ops.HISTORY_KEY), ops.HISTORY_KEY, "left_anti")
    assert rows_of_spark(jobs.polls_job(spark, root)) == rows_of_spark(want)
    assert rows_of_spark(jobs.youtube_refresh_job(spark, root)) == rows_of_spark(youtube.refresh_job(spark, root))


def test_trailing_and_metrics_equal_batch(spark, root):
    from pyspark.sql import functions as F
    back = hls.trailing_backfill_job(spark, root)
    last = back.sparkSession.read.schema(schemas.RUNS).parquet(f"{root}/runs.parquet").agg(F.max("tick")).first()[0]
    want = back.where(F.col("tick") == last).select("source", "stream", "method", F.col("tick").alias("ts"), "viewers")
    assert rows_of_spark(jobs.trailing_viewers_job(spark, root)) == rows_of_spark(want)
    assert rows_of_spark(jobs.metrics_job(spark, root)) == rows_of_spark(metrics.metric_lines_backfill(spark, root))


def _land(spark, folder, name, rows):
    import pyarrow as pa
    import pyarrow.parquet as pq
    from datetime import timezone
    table = pa.table({
        "ts": pa.array([r.ts.replace(tzinfo=timezone.utc) for r in rows], pa.timestamp("us", tz="UTC")),
        "ip": [r.ip for r in rows], "uid": pa.array([r.uid for r in rows], pa.int64()),
        "stream": [r.stream for r in rows]})
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def test_minute_viewers_across_batches_and_restart(spark):
    # Made-up loads landed in three files, one run per file on one checkpoint.
    d = datetime(2024, 1, 1)
    landing = tempfile.mkdtemp(prefix="landing-")
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    ck = tempfile.mkdtemp(prefix="ckpt-")

    def run():
        stream = jobs.file_stream(spark, landing, schemas.LOADS)
        jobs._run(jobs.minute_viewers_stream(stream, store, ck))
        return {(r.ts, r.method): r.viewers for r in store.read("counts").collect() if r.stream == "s"}

    _land(spark, landing, "b1", [Row(ts=d.replace(second=5), ip="i1", uid=1, stream="s"),
                                 Row(ts=d.replace(second=15), ip="i1", uid=1, stream="s"),
                                 Row(ts=d.replace(second=25), ip="i1", uid=2, stream="s")])
    got = run()
    assert (got[(d, "ip")], got[(d, "uid")], got[(d, "ip+uid")]) == (1, 2, 2)
    _land(spark, landing, "b2", [Row(ts=d.replace(second=45), ip="i2", uid=2, stream="s"),
                                 Row(ts=d.replace(hour=13), ip="i1", uid=1, stream="s")])
    got = run()
    assert (got[(d, "ip")], got[(d, "uid")], got[(d, "ip+uid")]) == (2, 2, 3)
    _land(spark, landing, "b3", [Row(ts=d.replace(second=50), ip="i9", uid=9, stream="s"),
                                 Row(ts=d.replace(hour=2), ip="i1", uid=1, stream="s")])
    got = run()
    assert got[(d, "ip")] == 2 and got[(d, "ip+uid")] == 3
    assert got[(d.replace(hour=2), "uid")] == 1


def test_polls_restart_equals_one_run(spark, root):
    import pyarrow.compute as pc
    import pyarrow.parquet as pq
    from viewership.sources import tables as t
    # Split the landed runs into two arrivals at a tick boundary.
    runs_table = pq.read_table(os.path.join(root, "runs.parquet")).sort_by("tick")
    cut = runs_table.column("tick")[runs_table.num_rows // 2]
    first = runs_table.filter(pc.less_equal(runs_table["tick"], cut))
    second = runs_table.filter(pc.greater(runs_table["tick"], cut))
    landing = tempfile.mkdtemp(prefix="runs-")
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    ck = tempfile.mkdtemp(prefix="ckpt-")
    store.write("history", t.history(spark, root))
    jobs._run(jobs.answers_ingest_stream(jobs.file_stream(spark, os.path.join(root, "poll_responses.parquet"),
                                                          schemas.RESPONSES), store, f"{ck}/answers"))
    handle = jobs.polls_handler(spark, root, store)
    for i, part in enumerate([first, second]):
        pq.write_table(part, os.path.join(landing, f"runs-{i}.parquet"))
        jobs._run(jobs.tick_stream(spark, jobs.file_stream(spark, landing, schemas.RUNS), f"{ck}/ticks", True, handle))
    # The emitted rows equal the one-shot job's (which leaves out keys stored
    # before the stream began) plus those stored keys.
    got = rows_of_spark(store.read("counts"))
    assert got == rows_of_spark(jobs.polls_job(spark, root).unionByName(
        store.read("counts").join(t.history(spark, root).select("ts", "source", "stream", "method"),
                                  ["ts", "source", "stream", "method"], "left_semi")))
    latest = {(r.source, r.stream): r.viewers for r in store.read("latest").collect()}
    rebuilt = {(r.source, r.stream): r.viewers for r in tables.latest_rebuild_job(spark, root).collect()
               if r.source != "hls"}
    assert latest == rebuilt


def test_run_waits_for_its_answers_and_is_processed_once(spark, tmp_path):
    # One edge; runs and documents are made up for the test.
    at = lambda minute: datetime(2024, 1, 1, 12, minute)
    root, store = str(tmp_path), TableStore(spark, str(tmp_path / "store"))
    spark.createDataFrame([(1, "rtmp", "rtmp_stat", "edge.example.net", None, None)], schemas.TABLES["poll_targets"]).write.parquet(f"{root}/poll_targets.parquet")
    seen = []

    def land(runs=(), answers=()):
        for name, rows, schema in (("runs", runs, schemas.RUNS), ("answers", answers, schemas.RESPONSES)):
            spark.createDataFrame(list(rows), schema).write.mode("append").parquet(f"{root}/{name}")
        source = lambda name, schema: jobs.file_stream(spark, f"{root}/{name}", schema)
        jobs._run(jobs.run_stream(spark, root, store, source("runs", schemas.RUNS), source("answers", schemas.RESPONSES), f"{root}/progress",
                                  lambda ready: seen.append([(r.tick.minute, r.host) for r in ready.orderBy("started_at").collect()])))

    run = lambda i, minute, host="first": (i, at(minute), at(minute), False, host)
    answer = lambda i, minute: (i, at(minute), at(minute), "rtmp", "rtmp_stat", "edge.example.net", 200, "<rtmp/>")
    land(runs=[run(1, 1), run(2, 2)], answers=[answer(1, 2)])
    assert seen == []  # 12:01 waits, and 12:02 comes after it
    land(answers=[answer(2, 1)])
    assert seen == [[(1, "first"), (2, "first")]]
    land(runs=[run(3, 2, "second"), run(4, 3)])
    assert len(seen) == 1  # a second run of 12:02 changes nothing; 12:03 waits
    land(runs=[run(5, 14)])
    assert seen[1:] == [[(3, "first")]]  # no longer than for ten minutes
