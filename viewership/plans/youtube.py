"""Video-platform jobs: decoders, per-video counts, onset, search decision
and the run-to-run refresh of tracked videos."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewership.config import DEFAULTS, RunParameters
from viewership.plans.sqltext import naive_utc
from viewership.operators import tables as ops, youtube
from viewership.plans.polls import SETTLED_ANSWERS_TZ, PollInputs, materialize
from viewership.session import job_dir
from viewership.sources import documents, tables
from viewership.sources.store import TableStore, append_counts

_INT = "CASE WHEN regexp_matches(trim({x}), '^[+-]?[0-9]{{1,18}}$') THEN CAST(trim({x}) AS BIGINT) END"


def _ts(value) -> str:
    return f"TIMESTAMPTZ '{value.isoformat()}'"


# Settled answers of one kind whose body is a JSON object with an items array.
def _items_answers(kind: str) -> str:
    return f"""
SELECT * FROM ({SETTLED_ANSWERS_TZ})
WHERE kind = '{kind}' AND status = 200 AND json_valid(body)
  AND json_type(body) = 'OBJECT' AND json_type(body, '$.items') = 'ARRAY'
"""


# Video ids listed by each valid channel-search answer, with their position.
SEARCH_DECODE_TZ = f"""
WITH a AS ({_items_answers('yt_search')}),
i AS (SELECT tick, endpoint, body, unnest(range(CAST(json_array_length(body, '$.items') AS BIGINT))) AS pos FROM a)
SELECT tick, endpoint AS channel, CAST(pos AS INTEGER) AS pos,
       json_extract_string(body, '$.items[' || pos || '].id.videoId') AS video
FROM i WHERE json_extract_string(body, '$.items[' || pos || '].id.videoId') IS NOT NULL
"""

# First item's concurrent viewer figure of each valid video answer.
VIDEO_DECODE_TZ = f"""
WITH a AS ({_items_answers('yt_video')}),
v AS (SELECT tick, endpoint AS video, CAST(json_array_length(body, '$.items') AS INTEGER) AS items,
             json_extract_string(body, '$.items[0].liveStreamingDetails.concurrentViewers') AS viewers_text
      FROM a)
SELECT tick, video, items, viewers_text, {_INT.format(x='viewers_text')} AS viewers FROM v
"""

# Positive per-video figures of every landed answer at run ticks.
VIEWERS_ALL_TZ = f"""
SELECT tick, video, viewers FROM ({VIDEO_DECODE_TZ})
WHERE viewers >= 1 AND tick IN (SELECT tick FROM runs)
"""

# Total per run tick over every landed video answer, zero when none.
BACKFILL_TOTAL_TZ = f"""
SELECT r.tick, 'youtube' AS source, 'live' AS stream, CAST(coalesce(sum(v.viewers), 0) AS BIGINT) AS viewers
FROM (SELECT DISTINCT tick FROM runs) r LEFT JOIN ({VIEWERS_ALL_TZ}) v ON v.tick = r.tick
GROUP BY r.tick
"""

# Video ids of the snapshot that are still fresh at the run's tick.
CACHED_VIDEOS_TZ = f"""
SELECT DISTINCT stream AS video FROM latest_values
WHERE source = 'youtube' AND ts > {_ts(DEFAULTS.tick)} - INTERVAL 10 MINUTE
"""



def one_run_span(params: RunParameters):
    """Run ticks one run at ``params.tick`` depends on: its own and those of
    the onset look-back."""
    return (params.tick - params.lookback, params.tick)


class VideoInputs(PollInputs):
    """Poll inputs plus history, for onset and the video refresh."""

    def __init__(self, spark: SparkSession, root: str, params: RunParameters = DEFAULTS,
                 span=None):
        super().__init__(spark, root, span)
        self.root = root
        self.params = params
        self.history = tables.history(spark, root)

    def enabled(self, source: str, rows: Callable[[], DataFrame]) -> DataFrame:
        """The counts of a source, or none where it is switched off; its
        answers are then never read."""
        if source in self.params.sources:
            return rows()
        return self.spark.createDataFrame([], "tick timestamp, source string, stream string, viewers bigint")

    def rtmp_viewers(self, app: str = "live") -> DataFrame:
        return self.enabled("rtmp", lambda: super(VideoInputs, self).rtmp_viewers(app))

    def icecast_listeners(self) -> DataFrame:
        return self.enabled("icecast", super().icecast_listeners)

    def onset(self) -> DataFrame:
        p, history = self.params, self.history
        if self.span:  # single runs look back no further than this
            history = history.where(F.col("ts").between(*map(F.lit, self.span)))
        return youtube.stream_onset(history, self.rtmp_viewers(p.rtmp_app), self.runs,
                                    p.watch_source, p.watch_stream, p.lookback, p.recent)

    def facts(self) -> DataFrame:
        return youtube.tick_facts(self.runs, self.active, self.answers, self.onset(),
                                  self.params.search_every_minutes)

    def records(self, initial: DataFrame | None = None) -> DataFrame:
        """Refresh records of every tick, checkpointed once per job: several
        outputs (counts, selection, health, totals) read them."""
        if initial is None and getattr(self, "_records", None) is not None:
            return self._records
        out = materialize(youtube.refresh(self.facts(), initial, self.params.max_age))
        if initial is None:
            self._records = out
        return out


def search_decode_job(spark: SparkSession, root: str) -> DataFrame:
    """Video ids listed by each landed channel-search answer."""
    return documents.decode_search(PollInputs(spark, root).answers)


def video_decode_job(spark: SparkSession, root: str) -> DataFrame:
    """Concurrent viewer figure of each landed video answer."""
    return documents.decode_videos(PollInputs(spark, root).answers)


def viewers_all_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-video viewers from every landed answer, at run ticks."""
    p = PollInputs(spark, root)
    return youtube.viewers_all(documents.decode_videos(p.answers), p.runs)


def backfill_total_job(spark: SparkSession, root: str) -> DataFrame:
    """Video-platform total per run tick from every landed answer."""
    p = PollInputs(spark, root)
    return youtube.total_per_tick(youtube.viewers_all(documents.decode_videos(p.answers), p.runs), p.runs)


def cached_videos_job(spark: SparkSession, root: str, params: RunParameters = DEFAULTS) -> DataFrame:
    """Fresh video ids of the stored snapshot at the run's tick."""
    PollInputs(spark, root)
    return youtube.cached_videos(tables.latest(spark, root), params.tick, params.max_age)


def stream_onset_job(spark: SparkSession, root: str, params: RunParameters = DEFAULTS) -> DataFrame:
    """Onset of the watched RTMP stream at every run tick."""
    return VideoInputs(spark, root, params).onset()


def search_due_job(spark: SparkSession, root: str, params: RunParameters = DEFAULTS) -> DataFrame:
    """Whether the run at ``params.tick`` must search, and why."""
    v = VideoInputs(spark, root, params, one_run_span(params))
    facts = v.facts().where(F.col("tick") == F.lit(params.tick))
    cached = youtube.cached_videos(tables.latest(spark, root), params.tick, params.max_age)
    return youtube.search_due(facts, cached)


def refresh_stored(v: VideoInputs, store: TableStore) -> None:
    """Takes the stored video state through all runs after the last one it has seen: counts go
    to history and to ``counts``, and the videos of the last success replace those of the
    snapshot. The ticks are marked as done at the end, so a stopped run can be repeated."""
    done = store.read("done").agg(F.max("tick")).first()[0]
    facts = v.facts() if done is None else v.facts().where(F.col("tick") > F.lit(done))
    stored = store.snapshot.read(until=done).where("source = 'youtube'").select(
        F.col("stream").alias("video"), F.col("ts").alias("stamp"), "viewers")
    records = materialize(youtube.refresh(facts, stored if done else None, v.params.max_age))
    health = youtube.refresh_health(records)
    counts = youtube.refresh_counts(records).select("tick", F.lit("youtube").alias("source"), F.col("video").alias("stream"), "viewers")
    for name in ("counts", "history"):
        append_counts(store, ops.polled_rows(counts), name)
    last = health.where("ok").agg(F.max("tick")).first()[0]
    if last:
        store.snapshot.replace(["youtube"], ops.snapshot_rows(counts.where(F.col("tick") == F.lit(last))), last)
    store.append("done", health.select("tick"))


def refresh_job(spark: SparkSession, root: str, params: RunParameters = DEFAULTS) -> DataFrame:
    """Counted videos of every run, carrying the cache from run to run. The state is kept
    in this input's store, and a later run goes on from there."""
    v = VideoInputs(spark, root, params)
    store = TableStore(spark, job_dir(spark, "videos", root))
    store.seed("history", v.history)
    refresh_stored(v, store)
    return store.read("counts").select(F.col("ts").alias("tick"), F.col("stream").alias("video"), "viewers")


def selected_videos_job(spark: SparkSession, root: str, params: RunParameters = DEFAULTS) -> DataFrame:
    """Video ids each run selected, and whether by search or from cache."""
    return youtube.refresh_selection(VideoInputs(spark, root, params).records()).dropDuplicates(
        ["tick", "video"])


def video_health_job(spark: SparkSession, root: str, params: RunParameters = DEFAULTS) -> DataFrame:
    """Whether each run's video step succeeded, and why not."""
    return youtube.refresh_health(VideoInputs(spark, root, params).records())


# Oracle statements as published: timestamps as naive UTC values.
SEARCH_DECODE_SQL = naive_utc(SEARCH_DECODE_TZ, 'tick')
VIDEO_DECODE_SQL = naive_utc(VIDEO_DECODE_TZ, 'tick')
VIEWERS_ALL_SQL = naive_utc(VIEWERS_ALL_TZ, 'tick')
BACKFILL_TOTAL_SQL = naive_utc(BACKFILL_TOTAL_TZ, 'tick')
CACHED_VIDEOS_SQL = CACHED_VIDEOS_TZ
