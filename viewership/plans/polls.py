"""Polled-source jobs: active targets, answer matching, poll health, the
RTMP and Icecast decoders and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewership.config import DEFAULTS, RunParameters
from viewership.plans.sqltext import naive_utc
from viewership.operators import polls
from viewership.session import checkpoint_root, prepare
from viewership.sources import documents, tables

# Every endpoint each distinct run tick must poll, cleaned and deduplicated.
ACTIVE_TARGETS_TZ = """
SELECT DISTINCT r.tick, t.source, t.kind,
  CASE WHEN t.source = 'rtmp' THEN lower(trim(t.endpoint)) ELSE trim(t.endpoint) END AS endpoint
FROM (SELECT DISTINCT tick FROM runs) r
JOIN poll_targets t
  ON (t.active_from IS NULL OR t.active_from <= r.tick)
 AND (t.active_to IS NULL OR t.active_to > r.tick)
"""

# One answer per request: latest fetched_at, ties to the largest response_id.
SETTLED_ANSWERS_TZ = """
SELECT tick, kind, endpoint, source, response_id, fetched_at, status, body
FROM (SELECT DISTINCT * FROM poll_responses)
QUALIFY row_number() OVER (PARTITION BY tick, kind, endpoint
                           ORDER BY fetched_at DESC, response_id DESC) = 1
"""

# Expected RTMP and Icecast requests matched to their settled answers.
EXPECTED_ANSWERS_TZ = f"""
WITH a AS ({ACTIVE_TARGETS_TZ}), s AS ({SETTLED_ANSWERS_TZ})
SELECT a.tick, a.source, a.kind, a.endpoint, s.response_id IS NOT NULL AS answered,
       s.response_id, s.status
FROM a LEFT JOIN s ON a.tick = s.tick AND a.kind = s.kind AND a.endpoint = s.endpoint
WHERE a.kind IN ('rtmp_stat', 'icecast_status')
"""

# Landed RTMP and Icecast answers that no run expected.
UNREQUESTED_ANSWERS_TZ = f"""
WITH a AS ({ACTIVE_TARGETS_TZ})
SELECT p.tick, min(p.source) AS source, p.kind, p.endpoint,
       count(DISTINCT p.response_id) AS attempts
FROM poll_responses p
WHERE p.kind IN ('rtmp_stat', 'icecast_status')
  AND NOT EXISTS (SELECT 1 FROM a WHERE a.tick = p.tick AND a.kind = p.kind
                                    AND a.endpoint = p.endpoint)
GROUP BY p.tick, p.kind, p.endpoint
"""


def materialize(df: DataFrame) -> DataFrame:
    """Cuts the lineage of a small intermediate result that several
    branches of a job read, by checkpointing it to the shared checkpoint
    folder; later branches read it instead of recomputing its inputs."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


class PollInputs:
    """The landed poll tables of one data folder, settled once per job.

    ``span`` (``lo, hi``) limits every input to run ticks in that closed
    range; the tick filter reaches the Parquet scans, so a job about one run
    reads only the answers that run can see.
    """

    def __init__(self, spark: SparkSession, root: str, span=None):
        prepare(spark)
        self.spark = spark
        self.span = span
        self.runs = self._limit(tables.runs(spark, root))
        self.responses = self._limit(tables.responses(spark, root))
        self.answers = polls.settle_answers(self.responses)
        self.active = polls.active_targets(tables.poll_targets(spark, root), self.runs)
        self._health = None
        self.keep = materialize  # how results that several branches read are kept

    def _limit(self, df: DataFrame) -> DataFrame:
        if self.span is None:
            return df
        lo, hi = self.span
        return df.where((F.col("tick") >= F.lit(lo)) & (F.col("tick") <= F.lit(hi)))

    def health(self) -> DataFrame:
        """Poll health per tick and source. Computed once per job and
        checkpointed: it is one row per tick and source, and every count
        below depends on it."""
        if self._health is None:
            self._health = self.keep(polls.poll_health(self.runs, self.active, self.answers))
        return self._health

    def rtmp_edge_viewers(self, app: str = "live") -> DataFrame:
        return polls.rtmp_edge_viewers(documents.decode_rtmp(self.answers), self.active,
                                       self.health(), app)

    def rtmp_viewers(self, app: str = "live") -> DataFrame:
        return polls.rtmp_viewers(self.rtmp_edge_viewers(app))

    def icecast_listeners(self) -> DataFrame:
        return polls.icecast_listeners(self.answers, self.active, self.health())


def active_targets_job(spark: SparkSession, root: str) -> DataFrame:
    """Endpoints each run must poll, cleaned and deduplicated."""
    return PollInputs(spark, root).active


def settled_answers_job(spark: SparkSession, root: str) -> DataFrame:
    """One settled answer per (tick, kind, endpoint), columns in landing order."""
    answers = PollInputs(spark, root).answers
    return answers.select("tick", "kind", "endpoint", "source", "response_id",
                          "fetched_at", "status", "body")


def expected_answers_job(spark: SparkSession, root: str) -> DataFrame:
    """Expected RTMP and Icecast requests matched to their answers."""
    p = PollInputs(spark, root)
    return polls.expected_answers(p.active, p.answers)


def unrequested_answers_job(spark: SparkSession, root: str) -> DataFrame:
    """Landed RTMP and Icecast answers no run asked for."""
    p = PollInputs(spark, root)
    return polls.unrequested_answers(p.responses, p.active)


def poll_health_job(spark: SparkSession, root: str) -> DataFrame:
    """Health of the RTMP and Icecast polls at every run tick."""
    return PollInputs(spark, root).health()


def rtmp_decode_job(spark: SparkSession, root: str) -> DataFrame:
    """Every stream element of every landed, well-formed RTMP answer."""
    return documents.decode_rtmp(PollInputs(spark, root).answers)


def rtmp_edge_viewers_job(spark: SparkSession, root: str,
                          params: RunParameters = DEFAULTS) -> DataFrame:
    """RTMP viewers per run, edge and stream, publisher removed."""
    return PollInputs(spark, root).rtmp_edge_viewers(params.rtmp_app)


def rtmp_viewers_job(spark: SparkSession, root: str,
                     params: RunParameters = DEFAULTS) -> DataFrame:
    """RTMP viewers per run and stream, summed over expected edges."""
    return PollInputs(spark, root).rtmp_viewers(params.rtmp_app)


def rtmp_edge_share_job(spark: SparkSession, root: str,
                        params: RunParameters = DEFAULTS) -> DataFrame:
    """Each edge's share of every stream's RTMP viewers, per run."""
    p = PollInputs(spark, root)
    return polls.edge_shares(documents.decode_rtmp(p.answers), p.active, params.rtmp_app)


def endpoint_outages_job(spark: SparkSession, root: str) -> DataFrame:
    """When each polled edge or Icecast server gave no usable answers, and why."""
    p = PollInputs(spark, root)
    return polls.outages(polls.request_failures(p.active, p.answers))


def icecast_decode_job(spark: SparkSession, root: str) -> DataFrame:
    """Every mount entry of every landed, valid Icecast answer."""
    return documents.decode_icecast(PollInputs(spark, root).answers)


def icecast_listeners_job(spark: SparkSession, root: str) -> DataFrame:
    """Icecast listeners per run and mount."""
    return PollInputs(spark, root).icecast_listeners()


# Oracle statements as published: timestamps as naive UTC values.
ACTIVE_TARGETS_SQL = naive_utc(ACTIVE_TARGETS_TZ, 'tick')
SETTLED_ANSWERS_SQL = naive_utc(SETTLED_ANSWERS_TZ, 'tick', 'fetched_at')
EXPECTED_ANSWERS_SQL = naive_utc(EXPECTED_ANSWERS_TZ, 'tick')
UNREQUESTED_ANSWERS_SQL = naive_utc(UNREQUESTED_ANSWERS_TZ, 'tick')
