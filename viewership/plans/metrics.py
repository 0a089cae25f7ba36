"""Per-run steps and the metric set they report, for one tick or every tick."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewership.config import DEFAULTS, RunParameters
from viewership.operators import hls, metrics, youtube
from viewership.plans.tables import video_step
from viewership.plans.youtube import VideoInputs, one_run_span
from viewership.sources import tables


class RunInputs(VideoInputs):
    """All landed tables one run or a replay of runs reads."""

    def __init__(self, spark: SparkSession, root: str, params: RunParameters = DEFAULTS,
                 span=None):
        super().__init__(spark, root, params, span)
        self.loads = tables.loads(spark, root)
        self.latest = tables.latest(spark, root)
        self.required = tables.required(spark, root)

    # -- one run at params.tick ------------------------------------------
    def hls_step(self) -> DataFrame:
        """Fresh trailing counts of the configured method at the run's tick, the one
        instant of its metric set, as read back from the replaced snapshot.
        Output: ``source, stream, viewers``."""
        p = self.params
        fresh = hls.trailing_viewers(self.loads, p.tick, p.trailing)
        snap = hls.replace_hls_snapshot(self.latest, fresh)
        return hls.current_values(snap, p.method, p.tick, p.max_age).select(
            F.lit("hls").alias("source"), "stream", "viewers")

    def _at_tick(self, df: DataFrame) -> DataFrame:
        return df.where(F.col("tick") == F.lit(self.params.tick)).select("source", "stream", "viewers")

    def rtmp_step(self) -> DataFrame:
        return self._at_tick(self.rtmp_viewers(self.params.rtmp_app))

    def icecast_step(self) -> DataFrame:
        return self._at_tick(self.icecast_listeners())

    def video_records(self) -> DataFrame:
        if getattr(self, "_video", None) is None:
            self._video = video_step(self, self.latest)
        return self._video

    def youtube_step(self) -> DataFrame:
        """Per-video counts of the run's video step. Output: ``video,
        viewers``."""
        return youtube.refresh_counts(self.video_records()).select("video", "viewers")

    def youtube_total(self) -> DataFrame:
        """``(youtube, live, total)`` when the video step succeeded."""
        rec = self.video_records()
        ok = youtube.refresh_health(rec).where(F.col("ok")).select("tick")
        total = youtube.refresh_counts(rec).groupBy("tick").agg(F.sum("viewers").alias("n"))
        return ok.join(total, "tick", "left").select(
            F.lit("youtube").alias("source"), F.lit("live").alias("stream"),
            F.coalesce("n", F.lit(0)).cast("bigint").alias("viewers"))

    def tick_metrics(self) -> DataFrame:
        """The zero-filled metric set of the run. Output: ``source, stream,
        viewers``."""
        steps = {"hls": self.hls_step, "rtmp": self.rtmp_step, "icecast": self.icecast_step, "youtube": self.youtube_total}
        observed = self.spark.createDataFrame([], "source string, stream string, viewers bigint")
        for source, step in steps.items():
            if source in self.params.sources:
                observed = observed.unionByName(step())
        observed = observed.withColumn("tick", F.lit(self.params.tick).cast("timestamp"))
        ticks = self.runs.where(F.col("tick") == F.lit(self.params.tick)).select("tick")
        return metrics.zero_fill(observed, self.required, ticks).select("source", "stream", "viewers")

    # -- every run --------------------------------------------------------
    def all_metrics(self) -> DataFrame:
        """Zero-filled metric sets of every run tick. Output: ``tick,
        source, stream, viewers``."""
        p = self.params
        hls_rows = self.enabled("hls", lambda: hls.trailing_backfill(self.loads, self.runs, p.trailing, p.method).select("tick", "source", "stream", "viewers"))
        observed = (hls_rows.unionByName(self.rtmp_viewers(p.rtmp_app)).unionByName(self.icecast_listeners())
                    .unionByName(self.enabled("youtube", self.video_totals)))
        return metrics.zero_fill(observed, self.required, self.runs)

    def video_totals(self) -> DataFrame:
        """The total of every run whose video step succeeded."""
        records = self.records()
        ok = youtube.refresh_health(records).where(F.col("ok")).select("tick")
        vids = youtube.refresh_counts(records)
        return youtube.total_per_tick(vids, ok.join(self.runs, "tick", "left_semi").select("tick"))

    def failed_sources(self) -> DataFrame:
        polled = self.health().where(~F.col("ok")).select("tick", "source")
        vids = youtube.refresh_health(self.records()).where(~F.col("ok")).select(
            "tick", F.lit("youtube").alias("source"))
        return polled.unionByName(vids)


def zero_fill_job(spark: SparkSession, root: str, params: RunParameters = DEFAULTS) -> DataFrame:
    """The metric set one run reports, zeros included."""
    return RunInputs(spark, root, params, one_run_span(params)).tick_metrics()


def dry_run_job(spark: SparkSession, root: str, params: RunParameters = DEFAULTS) -> DataFrame:
    """The run's would-be metric set. Nothing is written: results that several steps
    read, a few rows each, are kept in memory."""
    r = RunInputs(spark, root, params, one_run_span(params))
    r.keep = lambda df: df.persist(StorageLevel.MEMORY_ONLY)
    return r.tick_metrics()


def metric_lines_job(spark: SparkSession, root: str, params: RunParameters = DEFAULTS) -> DataFrame:
    """The run's metric set as monitoring sender lines."""
    r = RunInputs(spark, root, params, one_run_span(params))
    m = r.tick_metrics().withColumn("tick", F.lit(params.tick).cast("timestamp"))
    return metrics.lines(m, metrics.run_hosts(r.runs)).select("value")


def metrics_backfill_job(spark: SparkSession, root: str, params: RunParameters = DEFAULTS) -> DataFrame:
    """Zero-filled metric sets of every run in the data."""
    return RunInputs(spark, root, params).all_metrics()


def source_choice_job(spark: SparkSession, root: str,
                      params: RunParameters = RunParameters(sources=("hls", "icecast", "youtube"))) -> DataFrame:
    """Metric sets of every run where RTMP is switched off: it reports zeros, and
    only stored history can tell that a stream has started."""
    return RunInputs(spark, root, params).all_metrics()


def zero_or_failed_job(spark: SparkSession, root: str, params: RunParameters = DEFAULTS) -> DataFrame:
    """Every reported metric labelled observed, empty or failed."""
    r = RunInputs(spark, root, params)
    return metrics.label(r.all_metrics(), r.failed_sources())


def metric_lines_backfill(spark: SparkSession, root: str, params: RunParameters = DEFAULTS) -> DataFrame:
    """Sender lines of every run. Output: ``tick, value``."""
    r = RunInputs(spark, root, params)
    return metrics.lines(r.all_metrics(), metrics.run_hosts(r.runs))
