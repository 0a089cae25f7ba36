from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests import brute
from tests.conftest import assert_same, rows_of_spark
from viewership.plans import polls


@pytest.mark.parametrize("job,sql", [
    (polls.active_targets_job, polls.ACTIVE_TARGETS_SQL),
    (polls.settled_answers_job, polls.SETTLED_ANSWERS_SQL),
    (polls.expected_answers_job, polls.EXPECTED_ANSWERS_SQL),
    (polls.unrequested_answers_job, polls.UNREQUESTED_ANSWERS_SQL),
])
def test_matches_oracle(spark, mid_root, job, sql):
    assert_same(job(spark, mid_root), mid_root, sql)


REASONS = [None, "missing", "status", "document", "count"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request):
    from tests.conftest import data_root
    return data_root(request.param)


def test_health_matches_brute_force(spark, root):
    want = {k: (v is None, REASONS[v] if v else None) for k, v in brute.health(root).items()}
    got = {(r.tick, r.source): (r.ok, r.reason) for r in polls.poll_health_job(spark, root).collect()}
    assert got == want
    assert any(not ok for ok, _ in want.values())


def test_rtmp_counts_match_brute_force(spark, root):
    per_edge, total = brute.rtmp_viewers(root)
    got_edge = {(r.tick, r.edge, r.stream): r.viewers for r in polls.rtmp_edge_viewers_job(spark, root).collect()}
    got_total = {(r.tick, r.stream): r.viewers for r in polls.rtmp_viewers_job(spark, root).collect()}
    assert got_edge == per_edge
    assert got_total == total


def test_icecast_listeners_match_brute_force(spark, root):
    want = brute.icecast_listeners(root)
    got = {(r.tick, r.stream): r.viewers for r in polls.icecast_listeners_job(spark, root).collect()}
    assert got == want


def test_decoders_cover_all_answers(spark, root):
    ans = brute.settled(root)
    n_streams = 0
    for (t, k, ep), a in ans.items():
        if k == "rtmp_stat" and a["status"] == 200:
            doc = brute.rtmp_parse(a["body"] or "")
            if doc is not None:
                n_streams += sum(1 for _ in brute.rtmp_streams(doc))
    assert polls.rtmp_decode_job(spark, root).count() == n_streams
    n_entries = 0
    for (t, k, ep), a in ans.items():
        if k == "icecast_status" and a["status"] == 200:
            doc = brute.ice_parse(a["body"] or "")
            if doc is not None:
                n_entries += len(brute.ice_entries(doc))
    assert polls.icecast_decode_job(spark, root).count() == n_entries


def test_edge_shares_match_brute_force(spark, root):
    answers, counts, streams = brute.settled(root), {}, {}
    edges = {(t, ep) for t, _, kind, ep in brute.active(root) if kind == "rtmp_stat"}
    for t, edge in edges:
        answer = answers.get((t, "rtmp_stat", edge))
        doc = brute.rtmp_parse(answer["body"] or "") if answer and answer["status"] == 200 else None
        for app, name, clients in brute.rtmp_streams(doc) if doc is not None else []:
            viewers = (brute.as_int(clients) or 0) - 1
            if app == "live" and viewers >= 1:
                counts[(t, edge, name)] = counts.get((t, edge, name), 0) + viewers
                streams.setdefault(t, {}).setdefault(name, 0)
                streams[t][name] += viewers
    want = {}
    for t, edge in edges:
        want.update({(t, edge, name): (counts.get((t, edge, name), 0), total) for name, total in streams.get(t, {}).items()}
                    or {(t, edge, None): (0, None)})
    got = {(r.tick, r.edge, r.stream): (r.viewers, r.share) for r in polls.rtmp_edge_share_job(spark, root).collect()}
    assert got == {key: (n, total and float(Decimal(n / total).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)))
                   for key, (n, total) in want.items()}
