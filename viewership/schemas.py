"""Declared schemas of every table the library reads or writes.

Nothing is inferred: readers apply these schemas so a malformed landing file
fails loudly instead of silently changing column types.
"""

from pyspark.sql import types as T

TS = T.TimestampType()

LOADS = T.StructType([
    T.StructField("ts", TS),
    T.StructField("ip", T.StringType()),
    T.StructField("uid", T.LongType()),
    T.StructField("stream", T.StringType()),
])

EDGE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("ts", TS),
    T.StructField("edge", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("user_agent", T.StringType()),
])

POLL_TARGETS = T.StructType([
    T.StructField("target_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("active_from", TS),
    T.StructField("active_to", TS),
])

RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("tick", TS),
    T.StructField("fetched_at", TS),
    T.StructField("source", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

HISTORY = T.StructType([
    T.StructField("ts", TS),
    T.StructField("source", T.StringType()),
    T.StructField("stream", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("viewers", T.LongType()),
])

LATEST = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("stream", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("ts", TS),
    T.StructField("viewers", T.LongType()),
])

REQUIRED = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("stream", T.StringType()),
])

RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("tick", TS),
    T.StructField("started_at", TS),
    T.StructField("yt_update", T.BooleanType()),
    T.StructField("host", T.StringType()),
])

# Table name -> schema, under the names the landed tables carry.
TABLES = {
    "playlist_loads": LOADS,
    "edge_requests": EDGE_REQUESTS,
    "poll_targets": POLL_TARGETS,
    "poll_responses": RESPONSES,
    "count_history": HISTORY,
    "latest_values": LATEST,
    "required_series": REQUIRED,
    "runs": RUNS,
}

# Documents inside poll_responses.body. Counts are read as text and cast
# later, so a bad value can be told apart from a missing one.
RTMP_DOC = (
    "server ARRAY<STRUCT<application: ARRAY<STRUCT<name: STRING, "
    "live: STRUCT<stream: ARRAY<STRUCT<name: STRING, nclients: STRING>>>>>>>, "
    "_corrupt_record STRING"
)
ICECAST_ENTRIES = "ARRAY<STRUCT<listenurl: STRING, listeners: STRING>>"
ICECAST_DOC = "icestats STRING, _corrupt_record STRING"
ITEMS_DOC = "items STRING, _corrupt_record STRING"
SEARCH_ITEMS = "ARRAY<STRUCT<id: STRUCT<videoId: STRING>>>"
VIDEO_ITEMS = "ARRAY<STRUCT<liveStreamingDetails: STRUCT<concurrentViewers: STRING>>>"
