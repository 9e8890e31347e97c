"""Bounded bodies and at-least-once delivery through a transport."""

import json
import os

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from reqscope.operators.logs import log_streams
from reqscope.plans import export
from reqscope.sinks.delivery import RecordingTransport, recorded_requests
from reqscope.sources.jsonl import jsonl_lines
from tests.compare import assert_same, spark_rows
from tests.rows import request, requests_df


class FailingTransport:
    def post(self, url, content_type, key, body):
        raise RuntimeError("sink unavailable")


def _rows(spark, n=57):
    return requests_df(spark, [request(f"2024-01-31 10:{i % 60:02d}:00", script=f"/p{i}.php") for i in range(n)]).repartition(3)


def test_push_bodies_are_bounded_and_complete(spark):
    streams = log_streams(_rows(spark))
    bodies = export.push_bodies(streams, "t", limit=10).collect()
    items = [s for b in bodies for s in json.loads(b["body"])["streams"]]
    assert all(1 <= len(json.loads(b["body"])["streams"]) <= 10 for b in bodies)
    assert len({b["body_id"] for b in bodies}) == len(bodies)
    expected = [json.loads(r[0]) for r in streams.select(F.to_json(F.struct("labels", "entries"))).collect()]
    assert sorted(map(json.dumps, items)) == sorted(map(json.dumps, expected))


def test_line_delivery_respects_the_cap_and_loses_nothing(spark, scratch):
    rows = _rows(spark)
    sink = RecordingTransport(f"{scratch}/sink")
    totals = export.deliver_lines(rows, sink, "http://store.test/?user=w", "db.requests", "t", cap_bytes=2000)
    delivered = export.recorded_lines(spark, sink.folder)
    assert totals["items"] == rows.count() == delivered.count()
    assert_same(spark_rows(delivered.select("line")), spark_rows(jsonl_lines(rows)))
    assert {r["statement"] for r in delivered.collect()} == {"INSERT INTO db.requests FORMAT JSONEachRow"}
    for (body,) in recorded_requests(spark, sink.folder).select("body").collect():
        assert len(body.encode()) <= 2000 or body.count("\n") == 1


def test_failed_post_fails_the_job(spark):
    with pytest.raises(PythonException, match="sink unavailable"):
        export.deliver_log_streams(log_streams(_rows(spark, 5)), FailingTransport(), "http://logs.test/push", "t")


def test_empty_input_posts_nothing(spark, scratch):
    sink = RecordingTransport(f"{scratch}/sink")
    totals = export.deliver_log_streams(log_streams(_rows(spark).limit(0)), sink, "http://logs.test/push", "t")
    assert totals["bodies"] == 0 and recorded_requests(spark, sink.folder).count() == 0


def test_push_body_law_on_stored_rows(spark, data_root):
    from reqscope.plans import queries as q

    folder = os.path.join(data_root, "sf0.01")
    bodies = q.push_bodies(spark, folder).collect()
    items = [s for b in bodies for s in json.loads(b["body"])["streams"]]
    assert all(0 < len(json.loads(b["body"])["streams"]) <= 1000 for b in bodies)
    streams = q.log_streams(spark, folder).select(F.to_json(F.struct("labels", "entries"))).collect()
    assert sorted(json.dumps(i, sort_keys=True) for i in items) == sorted(
        json.dumps(json.loads(r[0]), sort_keys=True) for r in streams
    )


def test_log_export_delivers_every_accepted_packet(spark, data_root):
    from reqscope.operators.logs import log_entries
    from reqscope.plans import queries as q

    folder = os.path.join(data_root, "sf0.001")
    delivered = spark_rows(q.log_export(spark, folder))
    php = q.requests_from_packets(spark, folder).where(F.col("feed") == "php")
    assert_same(delivered, spark_rows(log_entries(php)))


def test_http_transport_retries_then_fails(monkeypatch):
    import urllib.request

    from reqscope.sinks.delivery import DeliveryError, HttpTransport

    calls = []

    class Reply:
        def __init__(self, status):
            self.status = status

        def __enter__(self):
            return self

        def __exit__(self, *exc):
            return False

    def flaky(request, timeout):
        calls.append(request.full_url)
        if len(calls) == 1:
            raise OSError("connection reset")
        return Reply(200 if len(calls) == 2 else 503)

    monkeypatch.setattr(urllib.request, "urlopen", flaky)
    transport = HttpTransport(attempts=3, backoff_seconds=0)
    transport.post("http://logs.test/push", "application/json", "k1", "{}")
    assert len(calls) == 2
    monkeypatch.setattr(urllib.request, "urlopen", lambda request, timeout: Reply(500))
    with pytest.raises(DeliveryError, match="answered 500"):
        transport.post("http://logs.test/push", "application/json", "k2", "{}")


def test_a_batch_delivered_again_replaces_its_record(spark, scratch):
    sink = RecordingTransport(f"file://{scratch}/sink")
    for key, n in (("a", 57), ("b", 5), ("a", 8)):
        totals = export.deliver_lines(_rows(spark, n), sink, "http://store.test/", "db.requests", key, cap_bytes=2000)
        assert totals["items"] == n and totals["bodies"] > 0
    assert export.recorded_lines(spark, sink.folder).count() == 13
    assert {r.key[0] for r in recorded_requests(spark, sink.folder).collect()} == {"a", "b"}
