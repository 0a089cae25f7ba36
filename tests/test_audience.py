"""Reports over all channels against a plain walk over the ticks."""

from datetime import timedelta

import pytest

from tests import brute
from tests.conftest import data_root, duck, norm
from viewership.plans import reports
from viewership.plans.hls import SESSIONS_SQL, TRAILING_BACKFILL_SQL

SOURCES = ("hls", "rtmp", "icecast", "youtube")
MINUTE = timedelta(minutes=1)


class Walk:
    def __init__(self, root):
        self.root, self.ticks, self.health = root, brute.ticks(root), brute.health(root)
        self.videos, _ = brute.youtube_refresh(root)
        self.counts = {}
        for tick, n in duck(root).execute(
                f"SELECT tick, sum(viewers) FROM ({TRAILING_BACKFILL_SQL}) WHERE method = 'uid' GROUP BY tick").fetchall():
            self.counts[(norm(tick), "hls")] = int(n)
        for source, found in (("rtmp", brute.rtmp_viewers(root)[1]), ("icecast", brute.icecast_listeners(root))):
            for (tick, _), n in found.items():
                self.counts[(tick, source)] = self.counts.get((tick, source), 0) + n

    def ok(self, tick, source):
        return source == "hls" or (self.videos[tick]["ok"] if source == "youtube" else self.health[(tick, source)] is None)

    def audience(self, tick, source):
        return sum(self.videos[tick]["counted"].values()) if source == "youtube" else self.counts.get((tick, source), 0)

    def broadcasts(self):
        answers, shows = brute.settled(self.root), []
        for tick in sorted({t for t, _, kind, ep in brute.active(self.root) if kind == "rtmp_stat" and self.lists(answers.get((t, kind, ep)))}):
            if shows and tick - shows[-1][1] < timedelta(minutes=30):
                shows[-1][1] = tick
            else:
                shows.append([tick, tick])
        return shows

    @staticmethod
    def lists(answer):
        doc = brute.rtmp_parse(answer["body"] or "") if answer and answer["status"] == 200 else None
        return doc is not None and any((app, name) == ("live", "nova-1080") for app, name, _ in brute.rtmp_streams(doc))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def walk(request):
    return Walk(data_root(request.param))


def test_broadcast_report(spark, walk):
    want = {}
    for started, ended in walk.broadcasts():
        reach = duck(walk.root).execute(
            "SELECT count(DISTINCT uid) FROM playlist_loads WHERE ip IS NOT NULL AND stream IS NOT NULL AND length(ip) <= 45 "
            "AND length(stream) <= 10 AND ts BETWEEN ?::TIMESTAMP AND ?::TIMESTAMP", [started, ended]).fetchone()[0]
        for source in SOURCES:
            sizes = [(walk.audience(t, source), t) for t in walk.ticks if started <= t <= ended and walk.ok(t, source)]
            peak = max(n for n, _ in sizes) if sizes else None
            want[(started, source)] = (ended, len(sizes), peak, min((t for n, t in sizes if n == peak), default=None),
                                       sizes and round(sum(n for n, _ in sizes) / len(sizes), 6) or (0.0 if sizes else None),
                                       reach if source == "hls" else None)
    got = {(r.started, r.source): (r.ended, r.runs, r.peak, r.peak_at, None if r["mean"] is None else round(r["mean"], 6), r.reach)
           for r in reports.broadcast_report_job(spark, walk.root).collect()}
    assert len(walk.broadcasts()) > 1 and got == want


def test_broadcast_flow(spark, walk):
    sessions = [(norm(a), norm(b)) for a, b in duck(walk.root).execute(f"SELECT started, ended FROM ({SESSIONS_SQL})").fetchall()]
    want = {}
    for started, ended in walk.broadcasts():
        for i in range(int((ended - started) / MINUTE) + 1):
            minute = started + i * MINUTE
            end = minute + MINUTE
            want[(started, minute)] = (sum(a < end and b >= minute for a, b in sessions),
                                       sum(minute <= a < end for a, _ in sessions), sum(minute <= b < end for _, b in sessions))
    got = {(r.started, r.minute): (r.watching, r.joined, r.departed) for r in reports.broadcast_flow_job(spark, walk.root).collect()}
    assert got == want


def test_audience_timeline(spark, walk):
    want = {}
    for tick in walk.ticks:
        last = {s: max((t for t in walk.ticks if tick - timedelta(minutes=10) < t <= tick and walk.ok(t, s)), default=None) for s in SOURCES}
        sizes = [None if last[s] is None else walk.audience(last[s], s) for s in SOURCES]
        want[tick] = (*sizes, sum(n for n in sizes if n is not None), sum(t is not None and t < tick for t in last.values()))
    got = {r.tick: tuple(r)[1:] for r in reports.audience_timeline_job(spark, walk.root).collect()}
    assert got == want


def test_runs_that_stop_at_the_first_failure(spark, walk):
    reached = lambda t: walk.ok(t, "rtmp") and walk.ok(t, "icecast")
    videos, _ = brute.youtube_refresh(walk.root, reached=reached)
    reasons = (None, "missing", "status", "document", "count")
    want = {}
    for tick in walk.ticks:
        stopped = False
        for source in SOURCES:
            if stopped:
                want[(tick, source)] = ("not reached", None, None)
                continue
            reason = None if source == "hls" else videos[tick]["reason"] if source == "youtube" else reasons[walk.health[(tick, source)] or 0]
            stopped = reason is not None
            n = None if stopped else sum(videos[tick]["counted"].values()) if source == "youtube" else walk.audience(tick, source)
            want[(tick, source)] = ("failed" if stopped else "done", reason, n)
    got = {(r.tick, r.source): (r.outcome, r.reason, r.viewers) for r in reports.strict_backfill_job(spark, walk.root).collect()}
    assert got == want and {o for o, *_ in want.values()} == {"done", "failed", "not reached"}


def test_search_intervals(spark, walk):
    every = sum(n or 0 for t in walk.ticks for (tick, kind, _), a in brute.settled(walk.root).items()
                if tick == t and kind == "yt_video" for valid, n in [brute.video_answer(a)] if valid and (n or 0) > 0)
    want = {}
    for interval in reports.SEARCH_INTERVALS:
        steps, _ = brute.youtube_refresh(walk.root, search_every=interval)
        days = {}
        for t, s in steps.items():
            days[t.date()] = days.get(t.date(), 0) + 102 * s["due"] + 2 * len(s.get("selected", ()))
        counted = sum(sum(s["counted"].values()) for s in steps.values() if s["ok"])
        want[interval] = (sum(s["due"] for s in steps.values()), sum(len(s.get("selected", ())) for s in steps.values()), sum(days.values()),
                          max(days.values()), max(days.values()) <= 10_000, sum(not s["ok"] for s in steps.values()), counted, every - counted)
    got = {r.search_every: tuple(r)[1:] for r in reports.search_schedule_job(spark, walk.root).collect()}
    assert got == want
