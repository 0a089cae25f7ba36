"""Straightforward single-process re-computation of the poll and video
rules, used to check the Spark jobs on small data. Parses documents with the
standard library, shares no code with the library."""

from __future__ import annotations

import json
import os
import re
import xml.etree.ElementTree as ET
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

INT = re.compile(r"^[+-]?[0-9]{1,18}$")


def read(root, name):
    rows = pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()
    for r in rows:
        for k, v in r.items():
            if isinstance(v, datetime):
                r[k] = v.astimezone(timezone.utc).replace(tzinfo=None)
    return rows


def as_int(text):
    if text is None:
        return None
    if isinstance(text, bool):
        return None
    if isinstance(text, int):
        return text
    if not isinstance(text, str):
        return None
    t = text.strip()
    return int(t) if INT.match(t) else None


def settled(root):
    best = {}
    for r in read(root, "poll_responses"):
        k = (r["tick"], r["kind"], r["endpoint"])
        if k not in best or (r["fetched_at"], r["response_id"]) > (best[k]["fetched_at"], best[k]["response_id"]):
            best[k] = r
    return best


def ticks(root):
    return sorted({r["tick"] for r in read(root, "runs")})


def active(root):
    out = set()
    targets = read(root, "poll_targets")
    for t in ticks(root):
        for g in targets:
            if (g["active_from"] is None or g["active_from"] <= t) and (g["active_to"] is None or g["active_to"] > t):
                ep = g["endpoint"].strip()
                if g["source"] == "rtmp":
                    ep = ep.lower()
                out.add((t, g["source"], g["kind"], ep))
    return out


def rtmp_parse(body):
    try:
        root = ET.fromstring(body)
    except Exception:
        return None
    if root.tag != "rtmp":
        return None
    return root


def rtmp_streams(root):
    for srv in root.findall("server"):
        for app in srv.findall("application"):
            name = app.findtext("name")
            live = app.find("live")
            if live is None:
                continue
            for st in live.findall("stream"):
                yield name, st.findtext("name"), st.findtext("nclients")


def ice_parse(body):
    try:
        doc = json.loads(body)
    except Exception:
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("icestats"), dict):
        return None
    return doc


def ice_entries(doc):
    src = doc["icestats"].get("source")
    if src is None:
        return []
    if isinstance(src, dict):
        return [src]
    return src


def failure(kind, ans):
    if ans is None:
        return 1
    if ans["status"] != 200:
        return 2
    if kind == "rtmp_stat":
        root = rtmp_parse(ans["body"] or "")
        if root is None or not root.findall("server"):
            return 3
        for app, _, n in rtmp_streams(root):
            if app == "live" and as_int(n) is None:
                return 4
        return None
    doc = ice_parse(ans["body"] or "")
    if doc is None:
        return 3
    for e in ice_entries(doc):
        if not isinstance(e, dict) or e.get("listenurl") is None or as_int(e.get("listeners")) is None:
            return 4
    return None


def health(root):
    ans = settled(root)
    act = active(root)
    out = {}
    for t in ticks(root):
        for source, kind in (("rtmp", "rtmp_stat"), ("icecast", "icecast_status")):
            ranks = [failure(kind, ans.get((t, kind, ep)))
                     for (tt, s, k, ep) in act if tt == t and k == kind]
            ranks = [r for r in ranks if r is not None]
            out[(t, source)] = min(ranks) if ranks else None
    return out


def rtmp_viewers(root):
    ans = settled(root)
    act = active(root)
    h = health(root)
    per_edge, total = {}, {}
    for (t, s, k, ep) in act:
        if k != "rtmp_stat" or h[(t, "rtmp")] is not None:
            continue
        a = ans[(t, k, ep)]
        for app, name, n in rtmp_streams(rtmp_parse(a["body"])):
            if app != "live":
                continue
            v = as_int(n) - 1
            if v < 1:
                continue
            per_edge[(t, ep, name)] = per_edge.get((t, ep, name), 0) + v
            total[(t, name)] = total.get((t, name), 0) + v
    return per_edge, total


def icecast_listeners(root):
    ans = settled(root)
    act = active(root)
    h = health(root)
    out = {}
    for (t, s, k, ep) in act:
        if k != "icecast_status" or h[(t, "icecast")] is not None:
            continue
        for e in ice_entries(ice_parse(ans[(t, k, ep)]["body"])):
            n = as_int(e.get("listeners"))
            if n >= 1:
                out[(t, e["listenurl"].split("/")[-1])] = n
    return out


def video_answer(ans):
    """(valid, viewers or None) of one settled video answer."""
    if ans is None or ans["status"] != 200:
        return False, None
    try:
        doc = json.loads(ans["body"] or "")
    except Exception:
        return False, None
    if not isinstance(doc, dict) or not isinstance(doc.get("items"), list):
        return False, None
    items = doc["items"]
    if not items:
        return True, None
    first = items[0] if isinstance(items[0], dict) else {}
    lsd = first.get("liveStreamingDetails") or {}
    if "concurrentViewers" not in lsd or lsd["concurrentViewers"] is None:
        return True, None
    n = as_int(lsd["concurrentViewers"])
    return (n is not None), n


def search_answer(ans):
    if ans is None or ans["status"] != 200:
        return None
    try:
        doc = json.loads(ans["body"] or "")
    except Exception:
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("items"), list):
        return None
    ids = []
    for it in doc["items"]:
        vid = (it.get("id") or {}).get("videoId") if isinstance(it, dict) else None
        if vid is not None:
            ids.append(vid)
    return ids


def onset(root, watch_stream="nova-1080"):
    rows = [r["ts"] for r in read(root, "count_history")
            if r["source"] == "rtmp" and r["stream"] == watch_stream]
    _, total = rtmp_viewers(root)
    rows += [t for (t, s) in total if s == watch_stream]
    out = {}
    for t in ticks(root):
        inside = [x for x in rows if t - timedelta(minutes=30) < x <= t]
        out[t] = None if not inside else min(inside) > t - timedelta(minutes=5)
    return out


class VideoSteps:
    """The video step of a run: what it does at a tick with a given snapshot."""

    def __init__(self, root):
        self.ans, self.on, self.forced, self.channels = settled(root), onset(root), {}, {}
        for r in read(root, "runs"):
            self.forced[r["tick"]] = self.forced.get(r["tick"], False) or r["yt_update"]
        for t, _, kind, ep in sorted(active(root)):
            if kind == "yt_search":
                self.channels.setdefault(t, []).append(ep)

    def __call__(self, t, snap, search_every=20):
        cached = [v for v, (stamp, _) in snap.items() if stamp > t - timedelta(minutes=10)]
        due = (t.minute % search_every == 0) or self.forced[t] or (bool(self.on[t]) and len(cached) == 0)
        rec = {"due": due, "cached": len(cached), "onset": self.on[t], "forced": self.forced[t]}
        selected, via = cached, "cache"
        if due:
            found = [search_answer(self.ans.get((t, "yt_search", ch))) for ch in self.channels.get(t, [])]
            if None in found:
                return {**rec, "ok": False, "reason": "search"}
            selected, via = list(dict.fromkeys(i for ids in found for i in ids)), "search"
        rec["selected"] = {v: via for v in selected}
        answers = {v: video_answer(self.ans.get((t, "yt_video", v))) for v in selected}
        if not all(valid for valid, _ in answers.values()):
            return {**rec, "ok": False, "reason": "video"}
        return {**rec, "ok": True, "reason": None, "counted": {v: n for v, (_, n) in answers.items() if n is not None and n >= 1}}


def youtube_step(root, tick, snapshot):
    return VideoSteps(root)(tick, snapshot)


def youtube_refresh(root, snapshot=None, reached=lambda tick: True, search_every=20):
    """Tick-by-tick replay over the ticks that reach the step. Returns per-tick dict with
    ok, reason, selected, counted and the final snapshot."""
    step, snap, result = VideoSteps(root), dict(snapshot or {}), {}
    for t in filter(reached, ticks(root)):
        result[t] = step(t, snap, search_every)
        if result[t]["ok"]:
            snap = {v: (t, n) for v, n in result[t]["counted"].items()}
    return result, snap
