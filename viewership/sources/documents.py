"""Decoders for the status documents landed in ``poll_responses.body``.

Spark parses every document JVM-side (``from_xml``, ``from_json``); nothing
is parsed in Python. Each decoder keeps enough of the parse to tell a valid
document from an error page or a truncated body, because a failed poll must
never be read as "no viewers".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewership import config, schemas
from viewership.functions import as_integer, mount_of, strip_ws

_PERMISSIVE = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}

# The first element of the document, after any declaration, processing
# instruction, comment or doctype, must be <rtmp>.
_RTMP_ROOT = r"(?s)^\s*(<\?.*?\?>\s*|<!--.*?-->\s*|<!DOCTYPE[^>]*>\s*)*<rtmp[\s/>]"


# An element named like one of ours but for its case, which Spark's reader
# would take for ours.
_RTMP_NAMES = "rtmp|server|application|live|stream|name|nclients"
_OTHER_CASE = rf"<(/?)(?!(?:{_RTMP_NAMES})[\s/>])((?i:{_RTMP_NAMES}))(?=[\s/>])"


def rtmp_document(body: Column) -> Column:
    """Parsed RTMP statistics: arrays at every repeated level, so a lone
    server, application or stream is a list of one. Element names and texts
    count exactly as written."""
    return F.from_xml(F.regexp_replace(body, _OTHER_CASE, "<$1other-$2"), schemas.RTMP_DOC,
                      _PERMISSIVE | {"ignoreSurroundingSpaces": "false"})


def rtmp_well_formed(body: Column, doc: Column) -> Column:
    """Well-formed XML whose root element is ``rtmp``."""
    return doc["_corrupt_record"].isNull() & body.rlike(_RTMP_ROOT)


def rtmp_readable(doc: Column, app: str = "live") -> Column:
    """Every stream under ``live`` of the application named ``app`` has an
    integer ``nclients``; other applications are not examined."""
    apps = F.flatten(F.transform(doc["server"], lambda s: F.coalesce(
        s["application"], F.array().cast("array<struct<name:string,live:struct<stream:array<struct<name:string,nclients:string>>>>>"))))
    bad = F.exists(apps, lambda a: (a["name"] == F.lit(app)) & F.coalesce(
        F.exists(a["live"]["stream"], lambda s: as_integer(s["nclients"]).isNull()), F.lit(False)))
    return ~F.coalesce(bad, F.lit(False))


def json_object(body: Column, schema: str) -> Column:
    """The parsed document, or NULL unless the body is one whole JSON object.

    Spark's reader stops at the end of the first value. Text after it breaks
    the body as a list's only element or as an object's only value.
    """
    strict = {"allowSingleQuotes": "false"}
    alone = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", strict)
    held = F.from_json(F.concat(F.lit('{"value":'), body, F.lit("}")), "value string", strict)
    whole = (F.size(alone) == 1) & held["value"].isNotNull()
    return F.when(whole, F.from_json(body, schema, _PERMISSIVE | strict))


def _starts(text: Column, ch: str) -> Column:
    return F.coalesce(F.substring(text, 1, 1) == F.lit(ch), F.lit(False))


def icecast_valid(doc: Column) -> Column:
    """A JSON object whose ``icestats`` is an object."""
    return doc["_corrupt_record"].isNull() & _starts(doc["icestats"], "{")


def icecast_entries(doc: Column) -> tuple[Column, Column]:
    """(entries, present): ``icestats.source`` as a list of entries, a lone
    object wrapped in a list; ``present`` tells an absent source apart from
    one that could not be read."""
    src = F.get_json_object(doc["icestats"], "$.source")
    as_list = F.when(_starts(src, "{"), F.concat(F.lit("["), src, F.lit("]"))).otherwise(src)
    entries = F.from_json(as_list, schemas.ICECAST_ENTRIES)
    return entries, src.isNotNull()


def icecast_readable(doc: Column) -> Column:
    """Every entry has ``listenurl`` and an integer ``listeners``."""
    entries, present = icecast_entries(doc)
    ok = F.forall(entries, lambda e: e["listenurl"].isNotNull() & as_integer(e["listeners"]).isNotNull())
    return F.when(~present, F.lit(True)).otherwise(F.coalesce(ok, F.lit(False)))


def items_valid(doc: Column) -> Column:
    """A JSON object with an ``items`` array (search and video answers)."""
    return doc["_corrupt_record"].isNull() & _starts(doc["items"], "[")


def decode_rtmp(answers: DataFrame) -> DataFrame:
    """One row per stream element of well-formed RTMP answers with status
    200, over every server and application.

    Output: ``tick, edge, app, stream, nclients_text, nclients``.
    """
    docs = answers.where((F.col("kind") == config.RTMP_KIND) & (F.col("status") == 200)).select(
        "tick", F.col("endpoint").alias("edge"), "body",
        rtmp_document(F.col("body")).alias("doc"))
    docs = docs.where(rtmp_well_formed(F.col("body"), F.col("doc")))
    servers = docs.select("tick", "edge", F.explode("doc.server").alias("srv"))
    apps = servers.select("tick", "edge", F.explode("srv.application").alias("app"))
    streams = apps.select("tick", "edge", F.col("app.name").alias("app"),
                          F.explode("app.live.stream").alias("s"))
    text = strip_ws(F.col("s.nclients"))
    return streams.select("tick", "edge", "app", F.col("s.name").alias("stream"),
                          text.alias("nclients_text"), as_integer(text).alias("nclients"))


def decode_icecast(answers: DataFrame) -> DataFrame:
    """One row per mount entry of valid Icecast answers, in document order.

    Output: ``tick, pos, listenurl, mount, listeners``.
    """
    docs = answers.where((F.col("kind") == config.ICECAST_KIND) & (F.col("status") == 200)).select(
        "tick", "endpoint", json_object(F.col("body"), schemas.ICECAST_DOC).alias("doc"))
    docs = docs.where(icecast_valid(F.col("doc")))
    entries, _ = icecast_entries(F.col("doc"))
    rows = docs.select("tick", "endpoint", F.posexplode(entries).alias("pos", "e"))
    return rows.select("tick", F.col("pos").cast("int").alias("pos"),
                       F.col("e.listenurl").alias("listenurl"),
                       mount_of(F.col("e.listenurl")).alias("mount"),
                       as_integer(F.col("e.listeners")).alias("listeners"))


def decode_search(answers: DataFrame) -> DataFrame:
    """Video ids listed by valid channel-search answers.

    Output: ``tick, channel, pos, video``; items without an id are skipped.
    """
    docs = answers.where((F.col("kind") == config.SEARCH_KIND) & (F.col("status") == 200)).select(
        "tick", F.col("endpoint").alias("channel"),
        json_object(F.col("body"), schemas.ITEMS_DOC).alias("doc"))
    docs = docs.where(items_valid(F.col("doc")))
    items = F.from_json(F.col("doc.items"), schemas.SEARCH_ITEMS)
    rows = docs.select("tick", "channel", F.posexplode(items).alias("pos", "item"))
    return rows.where(F.col("item.id.videoId").isNotNull()).select(
        "tick", "channel", F.col("pos").cast("int").alias("pos"),
        F.col("item.id.videoId").alias("video"))


def decode_videos(answers: DataFrame) -> DataFrame:
    """The first item's concurrent viewer figure of each valid video answer.

    Output: ``tick, video, items, viewers_text, viewers``; ``video`` is the
    requested id (the answer's endpoint).
    """
    docs = answers.where((F.col("kind") == config.VIDEO_KIND) & (F.col("status") == 200)).select(
        "tick", F.col("endpoint").alias("video"),
        json_object(F.col("body"), schemas.ITEMS_DOC).alias("doc"))
    docs = docs.where(items_valid(F.col("doc")))
    text = F.get_json_object(F.col("doc.items"), "$[0].liveStreamingDetails.concurrentViewers")
    return docs.select("tick", "video",
                       F.json_array_length(F.col("doc.items")).cast("int").alias("items"),
                       text.alias("viewers_text"), as_integer(text).alias("viewers"))
