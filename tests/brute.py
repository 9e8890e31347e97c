"""Brute-force references computed in plain Python over small tables."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq

from reqscope.sources.wire import request_class


def _reason(m) -> str | None:
    words = len(m.dictionary)
    tags = len(m.tag_name)
    timers = len(m.timer_hit_count)
    used = sum(m.timer_tag_count[:timers])
    ids = list(m.tag_name) + list(m.tag_value[:tags]) + list(m.timer_tag_name[:used]) + list(m.timer_tag_value[:used])
    if any(i >= words for i in ids):
        return "bad id"
    if (len(m.tag_value) < tags or len(m.timer_value) < timers or len(m.timer_tag_count) < timers
            or used > len(m.timer_tag_name) or used > len(m.timer_tag_value)):
        return "short array"
    return None


def decoded(path: str) -> list[dict]:
    """Every packet as a dict: feed, received_at, payload, reason, and the request row when accepted."""
    table = pq.read_table(path).to_pylist()
    cls = request_class()
    out = []
    for p in table:
        m = cls()
        try:
            m.ParseFromString(p["payload"] or b"")
            reason = _reason(m)
        except Exception:
            reason = "undecodable"
        row = dict(p, reason=reason)
        if reason is None:
            d = list(m.dictionary)
            offset = 0
            timers = []
            for i, h in enumerate(m.timer_hit_count):
                c = m.timer_tag_count[i]
                timers.append((h, m.timer_value[i], [d[x] for x in m.timer_tag_name[offset:offset + c]],
                               [d[x] for x in m.timer_tag_value[offset:offset + c]]))
                offset += c
            ts = p["received_at"].replace(microsecond=0)
            row.update(
                hostname=m.hostname, server_name=m.server_name, script_name=m.script_name,
                req_count=m.request_count or 1, timestamp=ts,
                tags=[(d[n], d[m.tag_value[i]]) for i, n in enumerate(m.tag_name)], timers=timers,
            )
        out.append(row)
    return out


def fold(path: str) -> str:
    """Path folding written from the rule, without regular expressions."""
    if not path.startswith("/"):
        return path
    second = path.find("/", 1)
    if second < 0:
        return path
    rest = path[second + 1:]
    if "." not in rest or rest.endswith("."):
        return path
    return "/" + path[1:second] + "/*"


def floor(ts: dt.datetime, seconds: int) -> dt.datetime:
    epoch = int(ts.timestamp())
    return dt.datetime.fromtimestamp(epoch - epoch % seconds, dt.timezone.utc)
