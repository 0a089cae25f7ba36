"""Scalar column builders. Each returns a Column and stays inside codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewership import config

# A whole decimal integer, optionally signed.
_INTEGER = r"^[+-]?[0-9]+$"

# Playlist routing rule of the tracker: a path under /hls/ with at least one
# more directory level, ending in .m3u8. Matched against the path without
# its query string.
PLAYLIST_PATH = r"(?s)^/hls/.*/.*\.m3u8\z"


def strip_ws(col: Column) -> Column:
    """Removes leading and trailing white space of any kind."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def as_integer(text: Column) -> Column:
    """Text holding an integer after trimming, as BIGINT; otherwise, or if it
    does not fit, NULL."""
    trimmed = strip_ws(text)
    return F.when(trimmed.rlike(_INTEGER), trimmed.try_cast("bigint"))


def valid_load(ip: str = "ip", uid: str = "uid", stream: str = "stream") -> Column:
    """A playlist load every counting method accepts: no NULL identity or
    stream, and text within the stored-table limits (characters)."""
    return (F.col(ip).isNotNull() & F.col(uid).isNotNull() & F.col(stream).isNotNull()
            & (F.char_length(ip) <= config.LOAD_IP_MAX)
            & (F.char_length(stream) <= config.LOAD_STREAM_MAX))


def is_playlist_path(path: Column) -> Column:
    """True for playlist requests: the part before the first '?' matches the
    routing rule. Case-sensitive; the query string is never examined."""
    return F.substring_index(path, "?", 1).rlike(PLAYLIST_PATH)


def mount_of(listenurl: Column) -> Column:
    """Icecast mount name: the text after the last '/', extension and query
    kept; '' when the URL ends with '/'."""
    return F.substring_index(listenurl, "/", -1)


def metric_line(host: Column, source: Column, stream: Column, viewers: Column) -> Column:
    """One monitoring sender line; nothing is escaped or trimmed."""
    return F.format_string(config.METRIC_LINE_FORMAT, host, source, stream, viewers)
