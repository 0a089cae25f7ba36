"""Streaming jobs over landed files.

Loads and answers are landed into the table store as they arrive; run ticks
drive everything that happens "per run". Progress lives in each query's
checkpoint and every batch write is idempotent (anti-joins against stored
keys, maximum merges, partition replacement), so a batch replayed after a
stop changes nothing and a restarted job ends where an unbroken one would.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewership import schemas
from viewership.config import DEFAULTS, RunParameters
from viewership.functions import valid_load
from viewership.operators import hls, metrics, polls, tables as ops, youtube
from viewership.plans.metrics import RunInputs
from viewership.plans.polls import materialize
from viewership.plans.runs import ingest_answers, ingest_loads
from viewership.session import job_dir, prepare
from viewership.sources import tables
from viewership.sources.store import HOUR, TableStore

LATENESS = "12 hours"
MINUTE_LATENESS = "12 hours 1 minute"  # a load is up to a minute later than its minute
_IDENTITY = ("stack(3, 'ip', ip, 'uid', cast(uid as string), "
             "'ip+uid', concat(ip, '|', cast(uid as string))) as (method, identity)")


def file_stream(spark: SparkSession, path: str, schema) -> DataFrame:
    """A file stream over a landing folder, or over one landed file (given
    as a pattern that matches only that file)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        path = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(schema).parquet(path)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _writer(df: DataFrame, checkpoint: str, once: bool):
    w = df.writeStream.option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if once else w.trigger(processingTime="1 minute")


# -- loads -----------------------------------------------------------------

def minute_viewers_stream(loads: DataFrame, store: TableStore, checkpoint: str,
                          once: bool = True) -> StreamingQuery:
    """Per-minute distinct viewers from a load stream.

    Each valid load becomes one ``(method, identity)`` row per method; rows
    are deduplicated per minute and stream, then counted, in update mode, so
    a minute's count is revised as its loads arrive. The watermark on the
    minute (12 h) bounds the state and drops only rows that are that late.
    Every batch merges the revised counts by maximum into the ``counts``
    table (the emitted values) and into history, touched days only.
    """
    rows = loads.where(valid_load()).select(
        F.date_trunc("minute", "ts").alias("minute"), "stream", F.expr(_IDENTITY))
    counted = (rows.withWatermark("minute", MINUTE_LATENESS)
               .dropDuplicates(["minute", "stream", "method", "identity"])
               .groupBy("minute", "stream", "method").count())

    def merge(batch: DataFrame, batch_id: int) -> None:
        new = materialize(batch.select(F.col("minute").alias("ts"), F.lit("hls").alias("source"),
                                       "stream", "method", F.col("count").alias("viewers")))
        for name in ("counts", "history"):
            stored = store.read_touched(name, new)
            store.replace_partitions(name, ops.upsert_history(stored.drop("day"), new, "max"))

    return _writer(counted, checkpoint, once).outputMode("update").foreachBatch(merge).start()


def loads_ingest_stream(loads: DataFrame, store: TableStore, checkpoint: str,
                        once: bool = True) -> StreamingQuery:
    """Lands loads as they arrive; invalid rows go to quarantine with their rule. The store
    holds every load already, so it also tells repeats apart and the stream keeps no state of
    its own. The event-time watermark is 12 h behind the newest stored hour; rows from before
    it are late and left out."""

    def land(batch: DataFrame, batch_id: int) -> None:
        newest = store.newest_hour("loads")
        if newest:
            late = F.col("ts") < F.to_timestamp(F.lit(newest), HOUR) - F.expr(f"INTERVAL {LATENESS}")
            batch = batch.where(~F.coalesce(late, F.lit(False)))
        ingest_loads(store, batch)

    return _writer(loads, checkpoint, once).foreachBatch(land).start()


def answers_ingest_stream(answers: DataFrame, store: TableStore, checkpoint: str,
                          once: bool = True) -> StreamingQuery:
    """Lands answers as they arrive; a later attempt for the same request
    replaces an earlier one, none is dropped for lateness."""

    def land(batch: DataFrame, batch_id: int) -> None:
        ingest_answers(store, batch)

    return _writer(answers, checkpoint, once).foreachBatch(land).start()


# -- per-run processing driven by the tick stream ---------------------------

def _batch_inputs(spark: SparkSession, root: str, store: TableStore, batch_runs: DataFrame,
                  params: RunParameters) -> RunInputs:
    """Run inputs limited to one micro-batch of run ticks, reading answers,
    loads, history and snapshot from the store."""
    r = RunInputs(spark, root, params)
    r.runs = materialize(batch_runs.select(*schemas.RUNS.fieldNames()))
    stored = store.read("answers")
    r.responses = stored
    r.answers = stored.join(r.runs.select("tick").distinct(), "tick", "left_semi")
    r.active = polls.active_targets(tables.poll_targets(spark, root), r.runs)
    r.history = store.read("history")
    r.loads = store.read("loads")
    first = r.runs.agg(F.min("tick")).first()[0]
    r.latest = store.snapshot.read(before=first)  # a repeated batch starts from the same values
    return r


def process_polled(r: RunInputs, store: TableStore) -> DataFrame:
    """Polled steps of a batch of ticks, in tick order: counts appended to
    history (and to ``counts``, the emitted rows), each source's snapshot
    replaced by its last healthy tick of the batch, the video cache carried
    from the stored snapshot. Returns the per-tick polled metrics
    ``tick, source, stream, viewers``."""
    youtube_rows = r.latest.where(F.col("source") == "youtube").select(
        F.col("stream").alias("video"), F.col("ts").alias("stamp"), "viewers")
    records = materialize(youtube.refresh(r.facts(), youtube_rows, r.params.max_age))
    vids = youtube.refresh_counts(records).select(
        "tick", F.lit("youtube").alias("source"), F.col("video").alias("stream"), "viewers")
    counts = materialize(r.rtmp_viewers(r.params.rtmp_app).unionByName(r.icecast_listeners()).unionByName(vids))
    new = ops.polled_rows(counts)
    # "counts" keeps every emitted row; history gets the rows whose key it
    # does not hold yet. Both anti-joins make a replayed batch a no-op.
    new = materialize(new)
    for name in ("counts", "history"):
        stored = store.read_touched(name, new)
        store.append(name, new.join(stored.select(*ops.HISTORY_KEY), ops.HISTORY_KEY, "left_anti"))
    ok = r.health().where(F.col("ok")).select("tick", "source").unionByName(
        youtube.refresh_health(records).where(F.col("ok")).select("tick", F.lit("youtube").alias("source")))
    last = materialize(ok.groupBy("source").agg(F.max("tick").alias("tick")))
    store.snapshot.replace([r["source"] for r in last.collect()], ops.snapshot_rows(counts.join(last, ["source", "tick"])),
                           r.runs.agg(F.max("tick")).first()[0])
    yt_ok = youtube.refresh_health(records).where(F.col("ok")).select("tick")
    totals = youtube.total_per_tick(youtube.refresh_counts(records), yt_ok).select(
        "tick", "source", "stream", "viewers")
    return r.rtmp_viewers(r.params.rtmp_app).unionByName(r.icecast_listeners()).unionByName(totals)


def polls_handler(spark: SparkSession, root: str, store: TableStore, params: RunParameters = DEFAULTS):
    """Per batch of run ticks: the polled steps and their metric lines."""

    def handle(batch_runs: DataFrame) -> None:
        r = _batch_inputs(spark, root, store, batch_runs, params)
        polled = materialize(process_polled(r, store))
        store.replace_partitions("lines", metrics.lines(polled, metrics.run_hosts(r.runs)))

    return handle


def tick_stream(spark: SparkSession, runs: DataFrame, checkpoint: str, once: bool,
                handle) -> StreamingQuery:
    """Drives ``handle(batch_runs)`` with every micro-batch of run rows,
    whether or not loads or answers arrived for them."""

    def each(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            handle(batch)

    return _writer(runs, checkpoint, once).foreachBatch(each).start()


def process_ready(spark: SparkSession, root: str, store: TableStore, handle, patience: timedelta) -> None:
    """Hands the stored runs that weren't processed yet to ``handle``, in the order of their
    ticks: all before the first one that still waits for an answer. A run waits until
    another is ``patience`` newer."""
    waiting = materialize(store.read("runs").join(store.read("done"), "tick", "left_anti"))
    span = waiting.agg(F.min("tick").alias("first"), F.max("tick").alias("last")).first()
    if span["first"] is None:
        return
    answers = store.read("answers").where(F.col("tick").between(F.lit(span["first"]), F.lit(span["last"])))
    unanswered = (polls.active_targets(tables.poll_targets(spark, root), waiting)
                  .join(answers, ["tick", "kind", "endpoint"], "left_anti").where(F.col("tick") > F.lit(span["last"] - patience)))
    blocked = unanswered.agg(F.min("tick")).first()[0]
    ready = waiting if blocked is None else waiting.where(F.col("tick") < F.lit(blocked))
    if not ready.isEmpty():
        handle(ready)
        store.append("done", ready.select("tick").distinct())


def run_stream(spark: SparkSession, root: str, store: TableStore, runs: DataFrame, answers: DataFrame, checkpoint: str,
               handle, patience: timedelta = timedelta(minutes=10), once: bool = True) -> StreamingQuery:
    """Lands answers and runs from one stream, whichever comes first, and processes each run
    tick once, when its answers are there. Another run of a minute that is done changes
    nothing. What waits is kept in the store, so it survives a restart."""
    both = runs.select(F.struct(*runs.columns).alias("run")).unionByName(
        answers.select(F.struct(*answers.columns).alias("answer")), allowMissingColumns=True)

    def each(batch: DataFrame, batch_id: int) -> None:
        landed = batch.where("answer IS NOT NULL").select("answer.*")
        if not landed.isEmpty():
            ingest_answers(store, landed)
        new = batch.where("run IS NOT NULL").select("run.*").dropDuplicates(["run_id"])
        store.append("runs", materialize(new.join(store.read("runs").select("run_id"), "run_id", "left_anti")))
        process_ready(spark, root, store, handle, patience)

    return _writer(both, checkpoint, once).foreachBatch(each).start()


def _run_landed(spark: SparkSession, root: str, store: TableStore, checkpoint: str, handle) -> None:
    """Streams the landed runs and answers. They are complete, so no run waits at the end."""
    source = lambda name, schema: file_stream(spark, tables.table_path(root, name), schema)
    _run(run_stream(spark, root, store, source("runs", schemas.RUNS), source("poll_responses", schemas.RESPONSES), checkpoint, handle))
    process_ready(spark, root, store, handle, timedelta(0))


# -- jobs over a folder of landed tables ------------------------------------

def _store(spark: SparkSession, name: str, root: str):
    prepare(spark)
    base = job_dir(spark, name, root)
    return TableStore(spark, f"{base}/tables"), f"{base}/checkpoints"


def minute_viewers_job(spark: SparkSession, root: str) -> DataFrame:
    """Streams the landed load log into per-minute counts; returns the last
    emitted count per minute, stream and method."""
    store, ck = _store(spark, "stream-minutes", root)
    store.seed("history", tables.history(spark, root))
    _run(minute_viewers_stream(file_stream(spark, tables.table_path(root, "playlist_loads"), schemas.LOADS),
                               store, f"{ck}/minutes"))
    return store.read("counts")


def loads_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Streams the landed load log into the store; returns the stored loads."""
    store, ck = _store(spark, "stream-loads", root)
    _run(loads_ingest_stream(file_stream(spark, tables.table_path(root, "playlist_loads"), schemas.LOADS),
                             store, f"{ck}/loads"))
    return store.read("loads")


def responses_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Streams the landed answers into the store; returns the stored answers."""
    store, ck = _store(spark, "stream-answers", root)
    _run(answers_ingest_stream(file_stream(spark, tables.table_path(root, "poll_responses"), schemas.RESPONSES),
                               store, f"{ck}/answers"))
    return store.read("answers").select("tick", "kind", "endpoint", "source", "response_id",
                                        "fetched_at", "status", "body")


def _land_loads(spark: SparkSession, root: str, store: TableStore, ck: str) -> None:
    _run(loads_ingest_stream(file_stream(spark, tables.table_path(root, "playlist_loads"), schemas.LOADS), store, f"{ck}/loads"))


def trailing_viewers_job(spark: SparkSession, root: str, params: RunParameters = DEFAULTS) -> DataFrame:
    """Keeps the snapshot's hls rows current from the load stream, refreshed
    at every run tick; returns the hls rows after the latest tick."""
    store, ck = _store(spark, "stream-trailing", root)
    store.seed("latest", tables.latest(spark, root))
    _land_loads(spark, root, store, ck)

    def handle(batch_runs: DataFrame) -> None:
        last = batch_runs.agg(F.max("tick")).first()[0]
        ticks = batch_runs.where(F.col("tick") == F.lit(last)).select("tick")
        loads = store.read("loads").where(F.col("ts").between(F.lit(last - params.trailing), F.lit(last)))
        rows = hls.trailing_backfill(loads, ticks, params.trailing).select(
            "source", "stream", "method", F.col("tick").alias("ts"), "viewers")
        store.snapshot.replace(["hls"], rows, last)

    _run(tick_stream(spark, file_stream(spark, tables.table_path(root, "runs"), schemas.RUNS),
                     f"{ck}/ticks", True, handle))
    return store.read("latest").where(F.col("source") == "hls")


def polls_job(spark: SparkSession, root: str, params: RunParameters = DEFAULTS) -> DataFrame:
    """Turns landed answers into polled history rows, snapshot updates and
    metrics, tick by tick; returns the polled rows appended to history."""
    store, ck = _store(spark, "stream-polls", root)
    store.seed("history", tables.history(spark, root))
    _run_landed(spark, root, store, f"{ck}/runs", polls_handler(spark, root, store, params))
    stored_before = tables.history(spark, root).select(*ops.HISTORY_KEY)
    return store.read("counts").join(stored_before, ops.HISTORY_KEY, "left_anti")


def youtube_refresh_job(spark: SparkSession, root: str, params: RunParameters = DEFAULTS) -> DataFrame:
    """Carries the tracked-video state from tick to tick over the answer and
    run streams; returns the per-video rows emitted."""
    store, ck = _store(spark, "stream-videos", root)
    store.seed("history", tables.history(spark, root))

    def handle(batch_runs: DataFrame) -> None:
        process_polled(_batch_inputs(spark, root, store, batch_runs, params), store)

    _run_landed(spark, root, store, f"{ck}/runs", handle)
    out = store.read("counts")
    return out.where(F.col("source") == "youtube").select(
        F.col("ts").alias("tick"), F.col("stream").alias("video"), "viewers")


def metrics_job(spark: SparkSession, root: str, params: RunParameters = DEFAULTS) -> DataFrame:
    """Publishes every run's zero-filled metric lines once its loads and
    answers have landed; returns the published ``tick, value`` lines."""
    store, ck = _store(spark, "stream-metrics", root)
    store.seed("history", tables.history(spark, root))
    _land_loads(spark, root, store, ck)
    required = tables.required(spark, root)

    def handle(batch_runs: DataFrame) -> None:
        r = _batch_inputs(spark, root, store, batch_runs, params)
        polled = process_polled(r, store)
        hls_rows = hls.trailing_backfill(r.loads, r.runs, params.trailing, params.method).select("tick", "source", "stream", "viewers")
        filled = metrics.zero_fill(polled.unionByName(hls_rows), required, r.runs)
        store.replace_partitions("lines", metrics.lines(filled, metrics.run_hosts(r.runs)))

    _run_landed(spark, root, store, f"{ck}/runs", handle)
    return store.read("lines")


def incremental_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    """Rolls each increment of newly landed loads into history: only the
    minutes the new loads touch are recounted, over every stored load of
    those minutes, and merged by maximum; only touched days are rewritten.
    Returns the history."""
    store, ck = _store(spark, "rollup", root)
    store.seed("history", tables.history(spark, root))
    stream = file_stream(spark, tables.table_path(root, "playlist_loads"), schemas.LOADS)
    _run(rollup_stream(stream, store, f"{ck}/rollup"))
    return store.read("history")


def rollup_stream(loads: DataFrame, store: TableStore, checkpoint: str, once: bool = True) -> StreamingQuery:
    """The incremental rollup as a stream: the file source remembers which
    files were processed, so each batch holds only new loads."""

    def roll(batch: DataFrame, batch_id: int) -> None:
        ingest_loads(store, batch)
        minutes = materialize(batch.where(valid_load()).select(F.date_trunc("minute", "ts").alias("ts"), "stream").distinct())
        span = minutes.agg(F.min("ts").alias("first"), F.max("ts").alias("last")).first()
        if span["first"] is None:
            return
        # Counts are far fewer than loads, so the touched minutes are picked among the counts.
        stored = store.read_touched("loads", minutes).where(
            (F.col("ts") >= F.lit(span["first"])) & (F.col("ts") < F.lit(span["last"] + timedelta(minutes=1))))
        new = materialize(hls.minute_viewers(stored).join(minutes, ["ts", "stream"], "left_semi"))
        hist = store.read_touched("history", new)
        store.replace_partitions("history", ops.upsert_history(hist.drop("day"), new, "max"))

    return _writer(loads, checkpoint, once).foreachBatch(roll).start()
