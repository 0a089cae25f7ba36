"""Video-platform discovery and counts.

A channel search is expensive, so a run searches only on schedule (every
20 minutes), when forced, or when the watched RTMP stream has just started
and no video is cached; otherwise it reuses the video ids of the snapshot
that are still fresh. Each selected video is then looked up, and one bad
lookup voids the run's video step.

The cache makes runs depend on earlier runs. The dependency is cut at every
*anchor*: a scheduled or forced run whose search and lookups all succeed
selects exactly the search result, whatever came before. Ticks are split
into segments that start at an anchor, and each segment is replayed in its
own group with ``applyInPandas``; a group holds only the few ticks between
two anchors, so the replay is spread over the cluster. While searches keep
failing there are no anchors; then a segment also starts with an hour whose
first tick can have nothing cached.
"""

from __future__ import annotations

from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewership import config
from viewership.operators.polls import run_ticks
from viewership.sources import documents as docs

_EPOCH = datetime(1970, 1, 1)

REFRESH_SCHEMA = ("tick timestamp, record string, video string, viewers bigint, "
                  "via string, ok boolean, reason string")


def video_answers(answers: DataFrame) -> DataFrame:
    """Every settled video answer with its validity: status 200, an items
    array and, when present, an integer viewer figure.

    Output: ``tick, video, valid, viewers``.
    """
    vids = answers.where(F.col("kind") == config.VIDEO_KIND)
    decoded = docs.decode_videos(vids)
    good = decoded.select("tick", "video", (F.col("viewers_text").isNull()
                                           | F.col("viewers").isNotNull()).alias("valid"), "viewers")
    return vids.select("tick", F.col("endpoint").alias("video")).join(
        good, ["tick", "video"], "left").select(
        "tick", "video", F.coalesce("valid", F.lit(False)).alias("valid"), "viewers")


def viewers_all(decoded_videos: DataFrame, runs: DataFrame) -> DataFrame:
    """Every landed video answer with a positive figure, at run ticks.
    Output: ``tick, video, viewers``."""
    return (decoded_videos.where(F.col("viewers") >= 1)
            .join(run_ticks(runs), "tick", "left_semi")
            .select("tick", "video", "viewers"))


def total_per_tick(per_video: DataFrame, runs: DataFrame) -> DataFrame:
    """Sum of per-video viewers at every run tick, 0 when there are none.
    Output: ``tick, source, stream, viewers``."""
    sums = per_video.groupBy("tick").agg(F.sum("viewers").alias("viewers"))
    return run_ticks(runs).join(sums, "tick", "left").select(
        "tick", F.lit("youtube").alias("source"), F.lit("live").alias("stream"),
        F.coalesce("viewers", F.lit(0)).cast("bigint").alias("viewers"))


def cached_videos(latest: DataFrame, as_of: datetime,
                  max_age: timedelta = timedelta(minutes=10)) -> DataFrame:
    """Video ids of the snapshot stamped later than ``as_of - max_age``."""
    return latest.where((F.col("source") == "youtube") & (F.col("ts") > F.lit(as_of - max_age))).select(
        F.col("stream").alias("video")).distinct()


def stream_onset(history: DataFrame, rtmp_counts: DataFrame, runs: DataFrame,
                 watch_source: str = "rtmp", watch_stream: str = "nova-1080",
                 lookback: timedelta = timedelta(minutes=30),
                 recent: timedelta = timedelta(minutes=5)) -> DataFrame:
    """Whether the watched stream first drew viewers within ``recent`` after a
    quiet ``lookback``: true if the earliest watched row in
    ``(T - lookback, T]`` is later than ``T - recent``, false if not, NULL
    if there is none.

    Watched rows are bucketed by ``lookback``; each tick probes the two
    buckets its window can touch, so the range test is an equi-join on the
    bucket plus a filter, not a nested loop. Output: ``tick, onset``.
    """
    width = int(lookback.total_seconds() * 1_000_000)
    stored = history.where((F.col("source") == watch_source) & (F.col("stream") == watch_stream)).select("ts")
    fresh = rtmp_counts.where(F.col("stream") == watch_stream).select(F.col("tick").alias("ts"))
    watched = stored.unionByName(fresh).select(
        "ts", F.floor(F.unix_micros("ts") / width).alias("bucket"))
    ticks = run_ticks(runs)
    lo = F.col("tick") - F.lit(lookback)
    probes = ticks.select("tick", F.explode(F.array_distinct(F.array(
        F.floor(F.unix_micros(lo) / width), F.floor(F.unix_micros("tick") / width)))).alias("bucket"))
    hits = probes.join(watched, "bucket").where(
        (F.col("ts") > F.col("tick") - F.lit(lookback)) & (F.col("ts") <= F.col("tick")))
    first = hits.groupBy("tick").agg(F.min("ts").alias("first_ts"))
    return ticks.join(first, "tick", "left").select(
        "tick", (F.col("first_ts") > F.col("tick") - F.lit(recent)).alias("onset"))


def _scheduled(tick, every: int):
    return (F.minute(tick) % every) == 0


def tick_facts(runs: DataFrame, active: DataFrame, answers: DataFrame, onset: DataFrame,
               search_every: int = 20) -> DataFrame:
    """Everything the video step needs at each run tick, one row per tick:
    schedule, force flag, onset, search outcome and ids, and every landed
    video answer with its validity.
    """
    forced = runs.groupBy("tick").agg(F.max("yt_update").alias("forced"))
    channels = active.where(F.col("kind") == config.SEARCH_KIND).select(
        "tick", F.col("endpoint").alias("channel"))
    search = answers.where(F.col("kind") == config.SEARCH_KIND).select(
        "tick", F.col("endpoint").alias("channel"),
        docs.json_object(F.col("body"), "items STRING, _corrupt_record STRING").alias("doc"),
        "status")
    search = search.select("tick", "channel", (F.coalesce(F.col("status") == 200, F.lit(False))
                                               & docs.items_valid(F.col("doc"))).alias("valid"))
    per_channel = channels.join(search, ["tick", "channel"], "left")
    search_ok = per_channel.groupBy("tick").agg(
        F.bool_and(F.coalesce("valid", F.lit(False))).alias("search_ok"))
    found = docs.decode_search(answers.join(
        channels.withColumnRenamed("channel", "endpoint"), ["tick", "endpoint"], "left_semi"))
    ids = found.groupBy("tick").agg(
        F.array_distinct(F.transform(F.array_sort(F.collect_list(F.struct("channel", "pos", "video"))),
                                     lambda s: s["video"])).alias("search_ids"))
    vids = video_answers(answers).groupBy("tick").agg(
        F.collect_list(F.struct("video", "valid", "viewers")).alias("videos"))
    base = forced.join(onset, "tick", "left")
    return (base.join(search_ok, "tick", "left").join(ids, "tick", "left").join(vids, "tick", "left")
            .select("tick", _scheduled(F.col("tick"), search_every).alias("scheduled"),
                    "forced", "onset", F.coalesce("search_ok", F.lit(False)).alias("search_ok"),
                    F.coalesce("search_ids", F.array().cast("array<string>")).alias("search_ids"),
                    "videos"))


def _anchors(facts: DataFrame) -> DataFrame:
    """Marks ticks whose outcome does not depend on the cache."""
    valid_ids = F.transform(F.filter(F.coalesce("videos", F.array().cast(
        "array<struct<video:string,valid:boolean,viewers:bigint>>")), lambda v: v["valid"]),
        lambda v: v["video"])
    all_looked_up = F.size(F.array_except(F.col("search_ids"), valid_ids)) == 0
    anchor = (F.col("scheduled") | F.col("forced")) & F.col("search_ok") & all_looked_up
    return facts.withColumn("anchor", anchor)


def _segments(facts: DataFrame, max_age: timedelta, initial: DataFrame | None = None) -> DataFrame:
    """Segment id of each tick: the latest start at or before it; ticks
    before the first start get the epoch. Starts are anchors and the first
    ticks of an hour before which, for ``max_age``, no video had viewers and
    the ``initial`` snapshot had no stamp.

    A running maximum within each day, carried across days through a
    one-row-per-day table, so no window holds more than a day of ticks. Both
    come from one window stage over the day, so the facts are computed once.
    """
    by_day = Window.partitionBy("day")
    before = by_day.orderBy("tick").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.exists("videos", lambda v: v["valid"] & (v["viewers"] >= 1))
    f = _anchors(facts).withColumn("day", F.date_trunc("day", "tick")).withColumns({
        "last_tick": F.max("tick").over(before), "last_seen": F.max(F.when(seen, F.col("tick"))).over(before)})
    # The day before isn't looked at, so a day's first max_age has no such start.
    oldest = F.col("tick") - F.lit(max_age)
    empty = ((F.date_trunc("hour", "last_tick") < F.date_trunc("hour", "tick")) & (oldest >= F.col("day"))
             & (F.coalesce("last_seen", "day") <= oldest))
    if initial is not None:
        f = f.withColumn("stamp", initial.agg(F.max("stamp")).scalar())
        empty = empty & (F.coalesce("stamp", "day") <= oldest)
    start_tick = F.when(F.col("anchor") | F.coalesce(empty, F.lit(False)), F.col("tick"))
    w = f.select("*",
                 F.max(start_tick).over(by_day.orderBy("tick").rowsBetween(
                     Window.unboundedPreceding, 0)).alias("in_day"),
                 F.max(start_tick).over(by_day).alias("day_start"))
    days = w.select("day", "day_start").distinct()
    carried = days.select("day", F.max("day_start").over(
        Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    return (w.join(carried, "day", "left")
            .withColumn("segment", F.coalesce("in_day", "carried", F.lit(_EPOCH).cast("timestamp")))
            .drop("in_day", "carried", "day", "anchor", "day_start", "last_tick", "last_seen", "stamp"))


def _truthy(value) -> bool:
    return value is not None and not (isinstance(value, float) and pd.isna(value)) and bool(value)


def _naive(value) -> pd.Timestamp:
    ts = pd.Timestamp(value)
    return ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo is not None else ts


def _replay(max_age: timedelta):
    """Builds the per-segment replay: ticks in order, carrying the snapshot."""

    def step(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        snap = {}
        init = pdf[pdf["tick"].isna()]
        for row in init.itertuples():
            for s in row.init if row.init is not None else []:
                snap[s["video"]] = (_naive(s["stamp"]), s["viewers"])
        ticks = pdf[pdf["tick"].notna()].sort_values("tick")
        for row in ticks.itertuples():
            t = _naive(row.tick)
            cached = [v for v, (stamp, _) in snap.items() if stamp > t - max_age]
            due = _truthy(row.scheduled) or _truthy(row.forced) or (_truthy(row.onset) and not cached)
            if due:
                if not _truthy(row.search_ok):
                    out.append((t, "health", None, None, "search", False, "search"))
                    continue
                selected, via = list(row.search_ids), "search"
            else:
                selected, via = cached, "cache"
            for v in selected:
                out.append((t, "select", v, None, via, None, None))
            answers = {}
            for a in row.videos if row.videos is not None else []:
                answers[a["video"]] = a
            if any(v not in answers or not answers[v]["valid"] for v in selected):
                out.append((t, "health", None, None, via, False, "video"))
                continue
            counted = {}
            for v in selected:
                n = answers[v]["viewers"]
                if n is not None and not pd.isna(n) and n >= 1:
                    counted[v] = int(n)
            for v, n in counted.items():
                out.append((t, "count", v, n, via, None, None))
            out.append((t, "health", None, None, via, True, None))
            snap = {v: (t, n) for v, n in counted.items()}
        return pd.DataFrame(out, columns=["tick", "record", "video", "viewers", "via", "ok", "reason"])

    return step


def refresh(facts: DataFrame, initial: DataFrame | None = None,
            max_age: timedelta = timedelta(minutes=10)) -> DataFrame:
    """Replays the video step over every tick of ``facts``.

    ``initial`` (``video, stamp, viewers``) is the snapshot before the first
    tick; it seeds the segment that precedes the first start. Output
    records: ``select`` (tick, video, via), ``count`` (tick, video,
    viewers), ``health`` (tick, via, ok, reason).
    """
    seg = _segments(facts, max_age, initial).withColumn("init", F.lit(None).cast(
        "array<struct<video:string,stamp:timestamp,viewers:bigint>>"))
    if initial is not None:
        # The snapshot seeds the ticks before the first start (segment at the
        # epoch); at a start the cache is ignored or empty, so later segments never need it.
        # It holds the videos of a single run, so the one state row is small.
        state = initial.agg(F.collect_list(F.struct("video", "stamp", "viewers")).alias("init")).select(
            F.lit(None).cast("timestamp").alias("tick"), F.lit(_EPOCH).cast("timestamp").alias("segment"),
            "init")
        seg = seg.unionByName(state, allowMissingColumns=True)
    return seg.groupBy("segment").applyInPandas(_replay(max_age), REFRESH_SCHEMA)


def refresh_counts(records: DataFrame) -> DataFrame:
    return records.where(F.col("record") == "count").select("tick", "video", "viewers")


def refresh_selection(records: DataFrame) -> DataFrame:
    return records.where(F.col("record") == "select").select("tick", "video", "via")


def refresh_health(records: DataFrame) -> DataFrame:
    return records.where(F.col("record") == "health").select("tick", "ok", "reason")


def search_due(facts: DataFrame, cached: DataFrame) -> DataFrame:
    """Search decision at each tick of ``facts`` given a fixed cache.
    Output: ``tick, scheduled, forced, onset, cached, due``."""
    n = cached.agg(F.count("*")).scalar()
    return facts.withColumn("cached", n.cast("bigint")).select(
        "tick", "scheduled", "forced", "onset", "cached",
        (F.col("scheduled") | F.col("forced")
         | (F.coalesce("onset", F.lit(False)) & (F.col("cached") == 0))).alias("due"))
