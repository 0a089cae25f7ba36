"""Hand-built status documents, one rule each. All documents, hosts and ids
here are made up for the test."""

from datetime import datetime

from pyspark.sql import Row

from viewership import schemas
from viewership.operators import polls
from viewership.sources import documents

T0 = datetime(2024, 1, 1, 12, 0)


def rtmp_doc(*apps):
    body = "".join(
        f"<application><name>{name}</name>"
        + ("" if streams is None else "<live>" + "".join(
            f"<stream><name>{s}</name><nclients>{n}</nclients></stream>" for s, n in streams) + "</live>")
        + "</application>" for name, streams in apps)
    return f'<?xml version="1.0" encoding="utf-8" ?>\n<rtmp><server>{body}</server></rtmp>'


def _inputs(spark, answers, edges, tick=T0):
    runs = spark.createDataFrame([Row(run_id=1, tick=tick, started_at=tick, yt_update=False, host="h")],
                                 schemas.RUNS)
    targets = spark.createDataFrame(
        [Row(target_id=i, source="rtmp", kind="rtmp_stat", endpoint=e, active_from=None, active_to=None)
         for i, e in enumerate(edges)]
        + [Row(target_id=99, source="icecast", kind="icecast_status", endpoint="http://ice", active_from=None,
               active_to=None)], schemas.POLL_TARGETS)
    rows = [Row(response_id=i, tick=tick, fetched_at=tick, source=s, kind=k, endpoint=e, status=st, body=b)
            for i, (s, k, e, st, b) in enumerate(answers)]
    resp = spark.createDataFrame(rows, schemas.RESPONSES)
    answers_df = polls.settle_answers(resp)
    active = polls.active_targets(targets, runs)
    health = polls.poll_health(runs, active, answers_df)
    return answers_df, active, health


def _ice(body, status=200):
    return ("icecast", "icecast_status", "http://ice", status, body)


OK_ICE = _ice('{"icestats": {}}')


def _health(health):
    return {r.source: (r.ok, r.reason) for r in health.collect()}


def test_rtmp_publisher_removed_per_edge_then_summed(spark):
    answers = [("rtmp", "rtmp_stat", f"e{i}", 200, rtmp_doc(("live", [("a", n)])))
               for i, n in enumerate([5, 3, 1, 0])] + [OK_ICE]
    a, act, h = _inputs(spark, answers, ["e0", "e1", "e2", "e3"])
    total = polls.rtmp_viewers(polls.rtmp_edge_viewers(documents.decode_rtmp(a), act, h)).collect()
    assert [(r.stream, r.viewers) for r in total] == [("a", 6)]


def test_rtmp_relay_lone_application_and_empty_live(spark):
    answers = [("rtmp", "rtmp_stat", "e0", 200, rtmp_doc(("relay", [("r", 9)]), ("live", [("007", 3)]))),
               ("rtmp", "rtmp_stat", "e1", 200, rtmp_doc(("live", []))),
               ("rtmp", "rtmp_stat", "e2", 200, rtmp_doc(("live", None))),
               ("rtmp", "rtmp_stat", "e3", 200, rtmp_doc(("relay", [("r", "x")]))), OK_ICE]
    a, act, h = _inputs(spark, answers, ["e0", "e1", "e2", "e3"])
    assert _health(h)["rtmp"] == (True, None)
    total = polls.rtmp_viewers(polls.rtmp_edge_viewers(documents.decode_rtmp(a), act, h)).collect()
    assert [(r.stream, r.viewers) for r in total] == [("007", 2)]


def test_rtmp_failures(spark):
    cases = {
        "document": rtmp_doc(("live", [("a", 3)]))[:40],
        "count": rtmp_doc(("live", [("a", "x")])),
    }
    for reason, body in cases.items():
        _, _, h = _inputs(spark, [("rtmp", "rtmp_stat", "e0", 200, body), OK_ICE], ["e0"])
        assert _health(h)["rtmp"] == (False, reason)
    _, _, h = _inputs(spark, [("rtmp", "rtmp_stat", "e0", 200, "<html><body>busy</body></html>"), OK_ICE], ["e0"])
    assert _health(h)["rtmp"] == (False, "document")
    _, _, h = _inputs(spark, [("rtmp", "rtmp_stat", "e0", 503, "<html/>"), OK_ICE], ["e0", "e1"])
    assert _health(h)["rtmp"] == (False, "missing")
    _, _, h = _inputs(spark, [("rtmp", "rtmp_stat", "e0", 503, "<html/>"), OK_ICE], ["e0"])
    assert _health(h) == {"rtmp": (False, "status"), "icecast": (True, None)}


def test_icecast_rules(spark):
    def listeners(body, status=200):
        a, act, h = _inputs(spark, [_ice(body, status)], [])
        rows = polls.icecast_listeners(a, act, h).collect()
        return _health(h)["icecast"], {r.stream: r.viewers for r in rows}

    assert listeners('{"icestats": {"source": {"listenurl": "http://ice/x", "listeners": 3}}}') == ((True, None), {"x": 3})
    assert listeners('{"icestats": {}}') == ((True, None), {})
    assert listeners('{}') == ((False, "document"), {})
    assert listeners('{"icestats": {"source": [{"listenurl": "http://i/a/x", "listeners": 7}, '
                     '{"listenurl": "http://i/b/x", "listeners": " 4 "}, '
                     '{"listenurl": "http://i/c/x", "listeners": 0}]}}') == ((True, None), {"x": 4})
    assert listeners('{"icestats": {"source": [{"listenurl": "http://i/a"}]}}') == ((False, "count"), {})
    assert listeners('{"icestats": {}}', status=403) == ((False, "status"), {})


def test_video_figures(spark):
    docs = {"v1": '{"items": [{"liveStreamingDetails": {"concurrentViewers": "12"}}]}',
            "v2": '{"items": [{"liveStreamingDetails": {"concurrentViewers": "5"}}]}',
            "v3": '{"items": [{"liveStreamingDetails": {"concurrentViewers": "0"}}]}',
            "v4": '{"items": []}',
            "v5": '{"items": [{"liveStreamingDetails": {}}]}',
            "v6": '{"items": [{"liveStreamingDetails": {"concurrentViewers": "n/a"}}]}'}
    resp = spark.createDataFrame([Row(response_id=i, tick=T0, fetched_at=T0, source="youtube", kind="yt_video",
                                      endpoint=v, status=200, body=b) for i, (v, b) in enumerate(docs.items())],
                                 schemas.RESPONSES)
    out = {r.video: (r.items, r.viewers_text, r.viewers) for r in documents.decode_videos(resp).collect()}
    assert out["v1"] == (1, "12", 12) and out["v4"] == (0, None, None) and out["v5"] == (1, None, None)
    assert out["v6"] == (1, "n/a", None)
    positive = {v: n for v, (_, _, n) in out.items() if n is not None and n >= 1}
    assert sum(positive.values()) == 17 and len(positive) == 2


def test_settle_takes_latest_attempt(spark):
    t1 = datetime(2024, 1, 1, 12, 0, 5)
    resp = spark.createDataFrame([
        Row(response_id=1, tick=T0, fetched_at=T0, source="rtmp", kind="rtmp_stat", endpoint="e", status=503, body=None),
        Row(response_id=2, tick=T0, fetched_at=t1, source="rtmp", kind="rtmp_stat", endpoint="e", status=200, body="b"),
        Row(response_id=2, tick=T0, fetched_at=t1, source="rtmp", kind="rtmp_stat", endpoint="e", status=200, body="b"),
        Row(response_id=3, tick=T0, fetched_at=T0, source="rtmp", kind="rtmp_stat", endpoint="e", status=200, body="c")],
        schemas.RESPONSES)
    out = polls.settle_answers(resp).collect()
    assert len(out) == 1 and out[0].response_id == 2
