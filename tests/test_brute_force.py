"""Queries without reference SQL, against brute-force Python over the same tables."""

import collections
import os

import pyarrow.parquet as pq
import pytest

from reqscope.plans import queries as q
from tests.brute import decoded, floor, fold


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    return path


@pytest.fixture(scope="module")
def packets(folder):
    return decoded(f"{folder}/packets.parquet")


def _utc(ts):
    return ts if ts.tzinfo else ts.replace(tzinfo=__import__("datetime").timezone.utc)


def test_rejects_and_reasons(spark, folder, packets):
    got = collections.Counter((r["feed"], r["reason"]) for r in q.packet_rejects(spark, folder).collect())
    want = collections.Counter((p["feed"], p["reason"]) for p in packets if p["reason"])
    assert got == want


def test_request_rows_from_packets(spark, folder, packets):
    got = collections.Counter(
        (r["feed"], r["hostname"], r["script_name"], r["req_count"], int(_utc(r["timestamp"]).timestamp()),
         tuple((t["name"], t["value"]) for t in r["tags"]),
         tuple((t["hit_count"], tuple(t["tag_name"]), tuple(t["tag_value"])) for t in r["timers"]))
        for r in q.requests_from_packets(spark, folder).collect()
    )
    want = collections.Counter(
        (p["feed"], p["hostname"], p["script_name"], p["req_count"], int(p["timestamp"].timestamp()),
         tuple(p["tags"]), tuple((t[0], tuple(t[2]), tuple(t[3])) for t in p["timers"]))
        for p in packets if p["reason"] is None
    )
    assert got == want


def test_feed_volume_per_minute(spark, folder, packets):
    want = collections.defaultdict(lambda: [0, 0, 0, 0])
    for p in packets:
        k = (p["feed"], int(floor(p["received_at"], 60).timestamp()))
        want[k][0] += 1
        want[k][1 if p["reason"] is None else 2] += 1
        want[k][3] += len(p["payload"])
    got = {(r["feed"], int(_utc(r["minute"]).timestamp())): [r["packets"], r["accepted"], r["rejected"], r["bytes"]]
           for r in q.feed_volume_per_minute(spark, folder).collect()}
    assert got == dict(want)


def test_nginx_path_queries(spark, folder, packets):
    nginx = [p for p in packets if p["reason"] is None and p["feed"] == "nginx"]
    hourly = collections.Counter()
    fan = collections.defaultdict(set)
    for p in nginx:
        hourly[(int(floor(p["timestamp"], 3600).timestamp()), fold(p["script_name"]))] += p["req_count"]
        fan[fold(p["script_name"])].add(p["script_name"])
    top = collections.defaultdict(list)
    for (h, path), n in hourly.items():
        top[h].append((-n, path))
    want = {(h, i + 1): (path, -n) for h, items in top.items() for i, (n, path) in enumerate(sorted(items)[:20])}
    got = {(int(_utc(r["hour"]).timestamp()), r["rank"]): (r["path"], r["req_count"])
           for r in q.busiest_paths_hourly_topk(spark, folder).collect()}
    assert got == want
    got_fan = {r["path"]: r["raw_paths"] for r in q.folded_path_fanout(spark, folder).collect()}
    assert got_fan == {k: len(v) for k, v in fan.items()}


def test_heavy_hitters_within_bounds(spark, folder, packets):
    nginx = [p for p in packets if p["reason"] is None and p["feed"] == "nginx"]
    total = sum(p["req_count"] for p in nginx)
    true = collections.Counter()
    for p in nginx:
        true[fold(p["script_name"])] += p["req_count"]
    got = {r["path"]: r["req_count"] for r in q.heavy_hitter_paths_approx(spark, folder).collect()}
    assert {p for p, n in true.items() if n >= 0.01 * total} <= set(got)
    assert all(true[p] >= 0.009 * total and abs(n - true[p]) <= 0.001 * total for p, n in got.items())


def test_php_vs_nginx(spark, folder, packets):
    want = collections.defaultdict(lambda: [0, 0])
    for p in packets:
        if p["reason"] is None and p["feed"] in ("php", "nginx"):
            want[(p["server_name"], int(floor(p["timestamp"], 60).timestamp()))][p["feed"] == "nginx"] += p["req_count"]
    got = {(r["server_name"], int(_utc(r["minute"]).timestamp())): [r["php_req_count"], r["nginx_req_count"]]
           for r in q.php_vs_nginx_per_minute(spark, folder).collect()}
    assert got == dict(want)


def _rows(folder):
    return pq.read_table(f"{folder}/request_rows.parquet").to_pylist()


def test_approximate_percentiles_within_rank_error(spark, folder):
    groups = collections.defaultdict(list)
    for r in _rows(folder):
        groups[(r["script_name"], int(floor(r["timestamp"], 3600).timestamp()))].append(r["req_time"])
    got = q.latency_percentiles_approx(spark, folder).collect()
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r["script_name"], int(_utc(r["hour"]).timestamp()))]
        n = len(values)
        assert r["rows"] == n
        for name, qv in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            v = r[name]
            assert v in values
            assert sum(x < v for x in values) <= qv * n + 0.01 * n
            assert sum(x <= v for x in values) >= qv * n - 0.01 * n


def test_approximate_distinct_scripts(spark, folder):
    exact = collections.defaultdict(set)
    for r in _rows(folder):
        exact[(r["hostname"], int(floor(r["timestamp"], 86400).timestamp()))].add(r["script_name"])
    for r in q.distinct_scripts_per_host_approx(spark, folder).collect():
        n = len(exact[(r["hostname"], int(_utc(r["day"]).timestamp()))])
        assert (r["scripts"] == n) if n <= 10 else abs(r["scripts"] - n) <= 0.05 * n


def test_memory_heaviest(spark, folder):
    rows = sorted(_rows(folder), key=lambda r: (-r["mem_peak_usage"], r["timestamp"], r["hostname"].encode(),
                                                r["script_name"].encode()))[:100]
    got = q.memory_heaviest_requests(spark, folder).orderBy("rank").collect()
    assert [g["rank"] for g in got] == list(range(1, len(rows) + 1))
    assert [(g["mem_peak_usage"], g["hostname"], g["script_name"]) for g in got] == [
        (r["mem_peak_usage"], r["hostname"], r["script_name"]) for r in rows
    ]


def test_quarantine_summary(spark, folder, packets):
    want = collections.defaultdict(lambda: [0, 0])
    for p in packets:
        if p["reason"]:
            k = (p["feed"], p["reason"], int(floor(p["received_at"], 86400).timestamp()))
            want[k][0] += 1
            want[k][1] += len(p["payload"])
    got = {(r["feed"], r["reason"], int(_utc(r["day"]).timestamp())): [r["packets"], r["bytes"]]
           for r in q.quarantine_summary(spark, folder).collect()}
    assert got == dict(want)


def test_request_tags_and_timers(spark, folder, packets):
    accepted = [p for p in packets if p["reason"] is None]
    want_tags = collections.Counter(
        (p["feed"], i + 1, n, v) for p in accepted for i, (n, v) in enumerate(p["tags"])
    )
    got_tags = collections.Counter((r["feed"], r["position"], r["name"], r["value"]) for r in q.request_tags(spark, folder).collect())
    assert got_tags == want_tags
    want_timers = collections.Counter(
        (p["feed"], i + 1, t[0], tuple(t[2]), tuple(t[3])) for p in accepted for i, t in enumerate(p["timers"])
    )
    got_timers = collections.Counter(
        (r["feed"], r["position"], r["hit_count"], tuple(r["tag_name"]), tuple(r["tag_value"]))
        for r in q.request_timers(spark, folder).collect()
    )
    assert got_timers == want_timers


def _f32(x):
    import numpy as np

    return None if x is None else float(np.float32(x))


def test_log_lines(spark, folder):
    import json

    want = collections.Counter()
    for r in _rows(folder):
        line = {"doc_size": int(r["doc_size"]), "mem_peak_usage": r["mem_peak_usage"], "req_time": _f32(r["req_time"]),
                "ru_utime": _f32(r["ru_utime"]), "ru_stime": _f32(r["ru_stime"]),
                "memory_footprint": r["memory_footprint"], "req_count": r["req_count"]}
        if r["timers"]:
            line["timers"] = json.dumps({"value": [_f32(t["value"]) for t in r["timers"]],
                                         "hit_count": [t["hit_count"] for t in r["timers"]],
                                         "tag_name": [t["tag_name"] for t in r["timers"]],
                                         "tag_value": [t["tag_value"] for t in r["timers"]]}, sort_keys=True)
        want[json.dumps(line, sort_keys=True)] += 1
    got = collections.Counter()
    for r in q.log_lines(spark, folder).collect():
        line = json.loads(r["line"])
        for k in ("req_time", "ru_utime", "ru_stime"):
            line[k] = _f32(line[k])
        if "timers" in line:
            t = json.loads(line["timers"])
            t["value"] = [_f32(v) for v in t["value"]]
            line["timers"] = json.dumps(t, sort_keys=True)
        got[json.dumps(line, sort_keys=True)] += 1
    assert got == want


def test_lines_minute_report(spark, folder):
    import json

    keys = ["hostname", "server_name", "script_name", "doc_size", "mem_peak_usage", "req_time", "ru_utime", "ru_stime",
            "status", "memory_footprint", "schema", "tags.name", "tags.value", "timers.value", "timers.hit_count",
            "timers.tag_name", "timers.tag_value", "req_count", "timestamp"]
    want = collections.defaultdict(lambda: [0, 0.0])
    for line in pq.read_table(f"{folder}/request_lines.parquet").column("line").to_pylist():
        if not line.strip():
            continue
        try:
            o = json.loads(line)
        except ValueError:
            continue
        if not isinstance(o, dict) or any(k not in o for k in keys) or len(o["tags.name"] or []) != len(o["tags.value"] or []):
            continue
        minute = o["timestamp"][:16]
        k = (o["hostname"], o["server_name"], o["script_name"], o["status"], o["schema"], minute)
        want[k][0] += o["req_count"]
        want[k][1] += _f32(o["req_time"])
    got = {(r["hostname"], r["server_name"], r["script_name"], r["status"], r["schema"], r["timestamp"].strftime("%Y-%m-%d %H:%M")):
           [r["req_count"], r["req_time_sum"]] for r in q.lines_minute_report(spark, folder).collect()}
    assert set(got) == set(want)
    for k, (n, t) in want.items():
        assert got[k][0] == n and abs(got[k][1] - t) <= 1e-9 * max(1.0, t)


def test_registered_deliveries_deliver_everything(spark, folder):
    lines = collections.Counter(r["line"] for r in q.bulk_insert_delivery(spark, folder).collect())
    assert lines == collections.Counter(r["line"] for r in q.jsonl_bulk_export(spark, folder).collect())
    entries = collections.Counter((r["labels"], r["ts"], r["line"]) for r in q.log_push_delivery(spark, folder).collect())
    streams = collections.Counter(
        (r["labels"], r["entries"][0]["ts"], r["entries"][0]["line"]) for r in q.log_streams(spark, folder).collect()
    )
    assert entries == streams
