import tempfile
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tests.conftest import rows_of_spark
from viewership.config import DEFAULTS
from viewership.plans import metrics, polls, runs
from viewership.sources import tables
from viewership.sources.store import TableStore


def _store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="store-"))


def test_ingest_is_idempotent_and_quarantines(spark):
    root = __import__("tests.conftest", fromlist=["data_root"]).data_root("odd")
    store = _store(spark)
    landed = tables.loads(spark, root)
    first = rows_of_spark(runs.ingest_loads(store, landed))
    second = rows_of_spark(runs.ingest_loads(store, landed))
    assert first == second
    assert len(first) == len(set(first))
    rules = {r.rule for r in store.read("quarantine").collect()}
    assert rules and rules <= set(runs.LOAD_RULES)
    valid = landed.where("ip is not null and uid is not null and stream is not null "
                         "and char_length(ip) <= 45 and char_length(stream) <= 10").distinct()
    assert rows_of_spark(valid) == first


def test_answers_ingest_matches_settled(spark, small_root):
    store = _store(spark)
    landed = tables.responses(spark, small_root)
    cols = ["tick", "kind", "endpoint", "source", "response_id", "fetched_at", "status", "body"]
    once = rows_of_spark(runs.ingest_answers(store, landed).select(*cols))
    again = rows_of_spark(runs.ingest_answers(store, landed).select(*cols))
    assert once == again == rows_of_spark(polls.settled_answers_job(spark, small_root).select(*cols))


def test_tick_run_writes_and_matches_dry_run(spark, small_root):
    store = _store(spark)
    runs.seed_store(spark, small_root, store)
    before_history = store.read("history").count()
    dry = {(r.source, r.stream): r.viewers for r in metrics.dry_run_job(spark, small_root).collect()}
    got = {(r.source, r.stream): r.viewers
           for r in runs.Run(spark, small_root, store, DEFAULTS).all_steps().collect()}
    assert got == dry
    cutoff = DEFAULTS.as_of - DEFAULTS.retention
    assert store.read("loads").where(F.col("ts") < F.lit(cutoff)).count() == 0
    assert store.read("history").count() > before_history
    latest = store.read("latest")
    hls_rows = latest.where("source = 'hls'").collect()
    from viewership.operators import hls
    fresh = hls.trailing_viewers(tables.loads(spark, small_root), DEFAULTS.tick)
    assert len(hls_rows) == fresh.count()
    assert all(r.ts == DEFAULTS.tick.replace(tzinfo=None) for r in hls_rows)
    lines = store.read("lines").collect()
    assert len(lines) == len(got)
    # A second run at the same tick adds no history rows for the polled sources.
    n = store.read("history").where("method = 'live'").count()
    runs.Run(spark, small_root, store, DEFAULTS).rtmp()
    assert store.read("history").where("method = 'live'").count() == n


def test_failed_source_keeps_snapshot(spark, small_root):
    from tests import brute
    health = brute.health(small_root)
    failed = sorted(t for (t, s), v in health.items() if s == "rtmp" and v is not None)
    assert failed
    t = failed[0]
    params = DEFAULTS.__class__(tick=t.replace(tzinfo=DEFAULTS.tick.tzinfo),
                                as_of=t.replace(tzinfo=DEFAULTS.tick.tzinfo) + timedelta(seconds=30))
    store = _store(spark)
    runs.seed_store(spark, small_root, store)
    before = rows_of_spark(store.read("latest").where("source = 'rtmp'"))
    out = runs.Run(spark, small_root, store, params).rtmp().collect()
    assert out == []
    assert rows_of_spark(store.read("latest").where("source = 'rtmp'")) == before
    assert isinstance(t, datetime)
