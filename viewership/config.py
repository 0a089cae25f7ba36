"""Labels, limits and default run parameters shared by every module."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone

# Stored-table labels: the four sources and the four counting methods.
SOURCES = ("icecast", "rtmp", "youtube", "hls")
METHODS = ("ip", "uid", "ip+uid", "live")
HLS_METHODS = ("ip", "uid", "ip+uid")

# Column limits of the stored tables (characters) and the count range of a
# 16-bit signed integer, which is what the stored count column holds.
LOAD_IP_MAX = 45
LOAD_STREAM_MAX = 10
STORED_STREAM_MAX = 16
COUNT_MIN = -32768
COUNT_MAX = 32767

# Document kinds landed by the poller.
RTMP_KIND = "rtmp_stat"
ICECAST_KIND = "icecast_status"
SEARCH_KIND = "yt_search"
VIDEO_KIND = "yt_video"

# Metric line sent to the monitoring server: host, source, stream, viewers.
METRIC_LINE_FORMAT = '"%s" trapper.streams.viewers[%s,%s] %d'


def utc(*args: int) -> datetime:
    """A timezone-aware UTC datetime."""
    return datetime(*args, tzinfo=timezone.utc)


@dataclass(frozen=True)
class RunParameters:
    """Settings of one per-minute run; each is an argument, never a clock read.

    ``tick`` is the run's minute and ``as_of`` the instant the HLS step
    counts up to. ``method`` is the HLS counting method reported in metrics.
    """

    tick: datetime = utc(2026, 11, 21, 5, 2, 0)
    as_of: datetime = utc(2026, 11, 21, 5, 2, 30)
    method: str = "uid"
    retention: timedelta = timedelta(hours=12)
    trailing: timedelta = timedelta(seconds=60)
    max_age: timedelta = timedelta(minutes=10)
    watch_source: str = "rtmp"
    watch_stream: str = "nova-1080"
    lookback: timedelta = timedelta(minutes=30)
    recent: timedelta = timedelta(minutes=5)
    search_every_minutes: int = 20
    rtmp_app: str = "live"
    sources: tuple = field(default=("hls", "rtmp", "icecast", "youtube"))
    on_error: str = "skip"  # or "stop": a failed source ends the run


DEFAULTS = RunParameters()
