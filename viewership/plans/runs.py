"""The per-minute run with its side effects, and the jobs that keep the
stored tables: load and answer ingest, history and snapshot writes, metric
line publishing and full replays.

Order within a run follows the data dependencies: the HLS rollup is merged
into history before old loads are purged; RTMP history is appended before
the onset test reads it; the video step reads the previous snapshot.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewership.config import DEFAULTS, RunParameters
from viewership.operators import hls, metrics, polls, tables as ops, youtube
from viewership.plans.metrics import RunInputs
from viewership.plans.polls import materialize
from viewership.plans.sqltext import naive_utc
from viewership.plans.tables import video_step
from viewership.plans.youtube import one_run_span
from viewership.session import job_dir, new_run_dir, prepare
from viewership.sources import tables
from viewership.sources.store import TableStore, append_counts

LOAD_RULES = ("null", "ip_length", "stream_length")


def classify_loads(loads: DataFrame) -> DataFrame:
    """Each load with its first failing rule (NULL when valid), in the order
    null, ip_length, stream_length. Lengths count characters."""
    rule = (F.when(F.col("ip").isNull() | F.col("uid").isNull() | F.col("stream").isNull()
                   | F.col("ts").isNull(), "null")
            .when(F.char_length("ip") > 45, "ip_length")
            .when(F.char_length("stream") > 10, "stream_length"))
    return loads.withColumn("rule", rule)


def ingest_loads(store: TableStore, landed: DataFrame) -> DataFrame:
    """Quarantines invalid loads with their rule and stores each new distinct
    valid load once, by hour. A rerun over the same input stores nothing new.
    Returns the stored valid loads."""
    ruled = classify_loads(landed)
    # Without a time a load can't expire, so its address isn't kept.
    bad = ruled.where(F.col("rule").isNotNull()).withColumn("ip", F.when(F.col("ts").isNotNull(), F.col("ip")))
    bad = bad.dropDuplicates()
    if store.exists("quarantine"):
        stored_bad = store.read("quarantine")
        same = [bad[c].eqNullSafe(stored_bad[c]) for c in stored_bad.columns]
        bad = bad.join(stored_bad, same, "left_anti")
    store.append("quarantine", bad)
    # Loads hold addresses, so they are written to no place but the store.
    good = ruled.where(F.col("rule").isNull()).select("ts", "ip", "uid", "stream")
    new = good
    if store.exists("loads"):
        new = good.join(store.read_touched("loads", good), ["ts", "ip", "uid", "stream"], "left_anti")
    store.append_distinct("loads", new, landed.count())
    return store.read("loads")


def ingest_answers(store: TableStore, landed: DataFrame) -> DataFrame:
    """Settles landed answers together with the stored ones of the touched
    (source, day) partitions and rewrites just those partitions. Rerunning
    gives the same rows. Returns the stored answers."""
    settled = materialize(polls.settle_answers(landed))
    stored = store.read_touched("answers", settled)
    merged = polls.settle_answers(stored.drop("day").unionByName(settled.select(*stored.drop("day").columns)))
    store.replace_partitions("answers", merged)
    return store.read("answers")


def seed_store(spark: SparkSession, root: str, store: TableStore, loads: bool = True) -> None:
    """Starts a store from landed tables: the stored history, the snapshot and, for
    runs that count HLS viewers, the valid load log."""
    if loads:
        ingest_loads(store, tables.loads(spark, root))
    store.write("history", tables.history(spark, root))
    store.write("latest", tables.latest(spark, root))


def fresh_store(spark: SparkSession, root: str, name: str, loads: bool = True) -> TableStore:
    store = TableStore(spark, new_run_dir(spark, name))
    seed_store(spark, root, store, loads)
    return store


class SourceFailed(RuntimeError):
    """A source gave no usable answers and the run is to stop then."""


class Run:
    """One per-minute run at ``params.tick`` against a store."""

    def __init__(self, spark: SparkSession, root: str, store: TableStore,
                 params: RunParameters = DEFAULTS):
        prepare(spark)
        self.spark, self.root, self.store, self.params = spark, root, store, params

    def inputs(self) -> RunInputs:
        r = RunInputs(self.spark, self.root, self.params, one_run_span(self.params))
        r.loads = self.store.read("loads")
        r.history = self.store.read("history")
        r.latest = self.store.snapshot.read(before=self.params.tick)  # a repeated run starts from the same values
        return r

    def hls(self, at: datetime | None = None) -> DataFrame:
        """Rollup into history by maximum (touched days only), purge, snapshot
        replacement with the counts up to ``at`` (by default ``as_of``), read-back
        of the configured method."""
        p, store = self.params, self.store
        at = at or p.as_of
        merge_counts(store, hls.minute_viewers(store.read("loads")), "max")
        purge_loads(store, p)
        store.snapshot.replace(["hls"], hls.trailing_viewers(store.read("loads"), at, p.trailing), p.tick)
        return hls.current_values(store.snapshot.read(until=p.tick), p.method, at, p.max_age).select(
            F.lit("hls").alias("source"), "stream", "viewers")

    def _polled(self, source: str, counts: DataFrame, ok: bool) -> DataFrame:
        rows = materialize(counts.select("tick", "source", "stream", "viewers"))
        if ok:
            append_counts(self.store, ops.polled_rows(rows))
            self.store.snapshot.replace([source], ops.snapshot_rows(rows), self.params.tick)
        elif self.params.on_error == "stop":
            raise SourceFailed(source)
        return rows.select("source", "stream", "viewers")

    def _healthy(self, r: RunInputs, source: str) -> bool:
        at = F.col("tick") == F.lit(self.params.tick)
        return r.health().where(at & (F.col("source") == source) & F.col("ok")).count() > 0

    def rtmp(self) -> DataFrame:
        r = self.inputs()
        at = F.col("tick") == F.lit(self.params.tick)
        return self._polled("rtmp", r.rtmp_viewers(self.params.rtmp_app).where(at), self._healthy(r, "rtmp"))

    def icecast(self) -> DataFrame:
        r = self.inputs()
        at = F.col("tick") == F.lit(self.params.tick)
        return self._polled("icecast", r.icecast_listeners().where(at), self._healthy(r, "icecast"))

    def youtube(self) -> tuple[DataFrame, DataFrame]:
        """Per-video counts and the ``(youtube, live)`` total when the step
        succeeds (no total row when it fails)."""
        r = self.inputs()
        rec = video_step(r, r.latest)
        ok = youtube.refresh_health(rec).where(F.col("ok")).count() > 0
        counts = youtube.refresh_counts(rec).select(
            "tick", F.lit("youtube").alias("source"), F.col("video").alias("stream"), "viewers")
        self._polled("youtube", counts, ok)
        total = youtube.refresh_health(rec).where(F.col("ok")).join(
            counts.groupBy("tick").agg(F.sum("viewers").alias("n")), "tick", "left").select(
            F.lit("youtube").alias("source"), F.lit("live").alias("stream"),
            F.coalesce("n", F.lit(0)).cast("bigint").alias("viewers"))
        return counts.select(F.col("stream").alias("video"), "viewers"), total

    def all_steps(self) -> DataFrame:
        """The steps of the enabled sources in order, HLS, RTMP, Icecast and video,
        then the zero-filled metric set, whose lines are published. A run that a
        failed source stops publishes nothing; what earlier steps stored stays.
        Output: ``tick, source, stream, viewers``."""
        steps = {"hls": lambda: materialize(self.hls(self.params.tick)), "rtmp": self.rtmp, "icecast": self.icecast,
                 "youtube": lambda: self.youtube()[1]}
        observed = self.spark.createDataFrame([], "source string, stream string, viewers bigint")
        for source, step in steps.items():
            if source in self.params.sources:
                observed = observed.unionByName(step())
        observed = observed.withColumn("tick", F.lit(self.params.tick).cast("timestamp"))
        runs = tables.runs(self.spark, self.root)
        ticks = runs.where(F.col("tick") == F.lit(self.params.tick)).select("tick")
        result = materialize(metrics.zero_fill(observed, tables.required(self.spark, self.root), ticks))
        publish_lines(self.store, metrics.lines(result, metrics.run_hosts(runs)))
        return result


def merge_counts(store: TableStore, new: DataFrame, how: str = "max") -> None:
    """Merges per-minute counts into the stored history, rewriting only the
    (source, day) partitions the counts touch."""
    new = materialize(new)
    touched = store.read_touched("history", new)
    store.replace_partitions("history", ops.upsert_history(touched.drop("day"), new, how))


def purge_loads(store: TableStore, params: RunParameters) -> None:
    """Removes stored loads older than ``as_of - retention``, quarantined ones included, so
    that no address is kept longer."""
    for name in ("loads", "quarantine"):
        store.expire(name, params.as_of - params.retention)


def loads_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Ingests the landed load log into this input's store: quarantine, repeats
    dropped, valid loads by hour. Returns the stored loads."""
    prepare(spark)
    store = TableStore(spark, job_dir(spark, "loads-ingest", root))
    return ingest_loads(store, tables.loads(spark, root))


def responses_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Lands the polled answers into this input's store, one per request, by source
    and day. Returns the stored answers."""
    prepare(spark)
    store = TableStore(spark, job_dir(spark, "answers-ingest", root))
    return ingest_answers(store, tables.responses(spark, root)).select(
        "tick", "kind", "endpoint", "source", "response_id", "fetched_at", "status", "body")


def retention_store_job(spark: SparkSession, root: str, params: RunParameters = DEFAULTS) -> DataFrame:
    """Stores the landed load log as it is, rolls its minutes into history
    first, then purges rows older than ``as_of - retention``. Returns the
    stored log afterwards: every surviving row, copies and invalid rows
    included."""
    prepare(spark)
    store = TableStore(spark, new_run_dir(spark, "retention"))
    store.write("loads", tables.loads(spark, root))
    store.write("history", tables.history(spark, root))
    merge_counts(store, hls.minute_viewers(store.read("loads")), "max")
    purge_loads(store, params)
    return store.read("loads")


def _history_store(spark: SparkSession, root: str, name: str) -> TableStore:
    prepare(spark)
    store = TableStore(spark, new_run_dir(spark, name))
    store.write("history", tables.history(spark, root))
    return store


def upsert_max_store_job(spark: SparkSession, root: str) -> DataFrame:
    """Merges the minute counts into a stored history by maximum, touched
    days only; returns the stored history."""
    store = _history_store(spark, root, "upsert-max")
    merge_counts(store, hls.minute_viewers(tables.loads(spark, root)), "max")
    return store.read("history")


def upsert_replace_store_job(spark: SparkSession, root: str) -> DataFrame:
    """Merges the minute counts into a stored history, new values winning;
    returns the stored history."""
    store = _history_store(spark, root, "upsert-replace")
    merge_counts(store, hls.minute_viewers(tables.loads(spark, root)), "replace")
    return store.read("history")


def history_compact_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes the history anew, in time order and with one row per key. Rows without
    a count or with unknown labels go to the `rejected` table beside it. The stored
    history stays until both are complete, so a stopped run can be repeated."""
    prepare(spark)
    history = tables.history(spark, root)
    store = TableStore(spark, new_run_dir(spark, "history-compact"))
    store.write("rejected", history.where(~ops.countable()))
    store.write("history", ops.compact_history(history))
    return store.read("history")


def history_append_store_job(spark: SparkSession, root: str, params: RunParameters = DEFAULTS) -> DataFrame:
    """Appends every run's polled counts to a stored history, skipping
    stored keys; returns the stored history."""
    from viewership.plans.tables import polled_counts
    from viewership.plans.youtube import VideoInputs
    store = _history_store(spark, root, "append")
    append_counts(store, ops.polled_rows(polled_counts(VideoInputs(spark, root, params))))
    return store.read("history")


def history_backfill_store_job(spark: SparkSession, root: str, params: RunParameters = DEFAULTS) -> DataFrame:
    """Rebuilds the stored history: HLS minutes merged by maximum, then every
    run's polled counts appended. Each step is safe to rerun."""
    from viewership.plans.tables import polled_counts
    from viewership.plans.youtube import VideoInputs
    store = _history_store(spark, root, "history-backfill")
    merge_counts(store, hls.minute_viewers(tables.loads(spark, root)), "max")
    append_counts(store, ops.polled_rows(polled_counts(VideoInputs(spark, root, params))))
    return store.read("history")


def _latest_store(spark: SparkSession, root: str, name: str) -> TableStore:
    prepare(spark)
    store = TableStore(spark, new_run_dir(spark, name))
    store.write("latest", tables.latest(spark, root))
    return store


def hls_latest_replace_store_job(spark: SparkSession, root: str,
                                 params: RunParameters = DEFAULTS) -> DataFrame:
    """Replaces the stored snapshot's hls rows with the trailing counts at
    ``as_of`` in one step; returns the stored snapshot."""
    store = _latest_store(spark, root, "hls-latest")
    fresh = hls.trailing_viewers(tables.loads(spark, root), params.as_of, params.trailing)
    store.snapshot.replace(["hls"], fresh, params.tick)
    return store.read("latest")


def latest_replace_store_job(spark: SparkSession, root: str, params: RunParameters = DEFAULTS) -> DataFrame:
    """Replaces the stored snapshot's rows of each source that is healthy at
    ``params.tick``, all in one step; failed sources keep theirs. Returns the snapshot."""
    from viewership.plans.tables import latest_replace_job
    store = _latest_store(spark, root, "latest-replace")
    store.snapshot.write(latest_replace_job(spark, root, params), params.tick)
    return store.read("latest")


def latest_rebuild_store_job(spark: SparkSession, root: str, params: RunParameters = DEFAULTS) -> DataFrame:
    """Writes the rebuilt snapshot as a new version, partitioned by source; returns
    it as stored."""
    from viewership.plans.tables import latest_rebuild_job
    prepare(spark)
    store = TableStore(spark, new_run_dir(spark, "latest-rebuild"))
    store.write("latest", latest_rebuild_job(spark, root, params))
    return store.read("latest")


def hls_tick_store_job(spark: SparkSession, root: str, params: RunParameters = DEFAULTS) -> DataFrame:
    """One run's HLS step with its writes: history merge, purge, snapshot."""
    return Run(spark, root, fresh_store(spark, root, "hls-tick"), params).hls()


def rtmp_tick_store_job(spark: SparkSession, root: str, params: RunParameters = DEFAULTS) -> DataFrame:
    """One run's RTMP step with its history append and snapshot update."""
    return Run(spark, root, fresh_store(spark, root, "rtmp-tick", loads=False), params).rtmp()


def icecast_tick_store_job(spark: SparkSession, root: str, params: RunParameters = DEFAULTS) -> DataFrame:
    """One run's Icecast step with its history append and snapshot update."""
    return Run(spark, root, fresh_store(spark, root, "icecast-tick", loads=False), params).icecast()


def youtube_tick_store_job(spark: SparkSession, root: str, params: RunParameters = DEFAULTS) -> DataFrame:
    """One run's video step with its history append and snapshot update. A step
    that succeeds reports its total."""
    run = Run(spark, root, fresh_store(spark, root, "youtube-tick", loads=False), params)
    counts, total = run.youtube()
    publish_lines(run.store, metrics.lines(total.withColumn("tick", F.lit(params.tick).cast("timestamp")),
                                           metrics.run_hosts(tables.runs(spark, root))))
    return counts


def tick_run_job(spark: SparkSession, root: str, params: RunParameters = DEFAULTS) -> DataFrame:
    """The whole run at ``params.tick``: every step, both tables updated,
    lines published. Returns the metric set."""
    return Run(spark, root, fresh_store(spark, root, "tick-run"), params).all_steps()


def publish_lines(store: TableStore, lines: DataFrame) -> DataFrame:
    """Writes each tick's lines as its own partition, and as one text file below
    `sender` for the monitoring sender to read; a rerun replaces them."""
    lines = materialize(lines)
    store.replace_partitions("lines", lines)
    (lines.select("value", F.date_format("tick", "yyyy-MM-dd-HH-mm").alias("minute")).repartition("minute")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("minute").text(store.path("sender")))
    return store.read("lines")


def publish_metrics_job(spark: SparkSession, root: str, params: RunParameters = DEFAULTS) -> DataFrame:
    """Sender lines of every run, written per tick. Output: ``tick, value``."""
    r = RunInputs(spark, root, params)
    store = TableStore(spark, new_run_dir(spark, "publish"))
    return publish_lines(store, metrics.lines(r.all_metrics(), metrics.run_hosts(r.runs)))


def tick_run_backfill_job(spark: SparkSession, root: str, params: RunParameters = DEFAULTS) -> DataFrame:
    """Replays every run: writes the complete history, the final snapshot and
    every tick's lines. Returns the metric sets of every run."""
    from viewership.plans.tables import history_backfill_job, latest_rebuild_job
    store = TableStore(spark, new_run_dir(spark, "replay"))
    ingest_loads(store, tables.loads(spark, root))
    store.write("history", history_backfill_job(spark, root, params))
    store.write("latest", latest_rebuild_job(spark, root, params))
    r = RunInputs(spark, root, params)
    result = materialize(r.all_metrics())
    publish_lines(store, metrics.lines(result, metrics.run_hosts(r.runs)))
    return result


# Each distinct valid load once: what the load ingest stores.
LOADS_INGEST_SQL = naive_utc("""
SELECT DISTINCT ts, ip, uid, stream FROM playlist_loads
WHERE ip IS NOT NULL AND uid IS NOT NULL AND stream IS NOT NULL
  AND length(ip) <= 45 AND length(stream) <= 10
""", "ts")
