"""Ingest jobs and their streaming form over real landed packets."""

import json
import os

import pytest
from pyspark.sql import functions as F

from reqscope.operators.reports import minute_report, path_report, tag_report
from reqscope.operators.requests import conform, to_requests
from reqscope.plans import ingest
from reqscope.plans.tables import read
from reqscope.sources.packets import decode_packets
from reqscope.streaming import feeds
from tests.compare import assert_same, spark_rows


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def _expected_rows(spark, tables, feed):
    packets = read(spark, tables, "packets").where(F.col("feed") == feed)
    return conform(to_requests(decode_packets(packets)))


def test_php_ingest_stores_rows_reports_and_quarantine(spark, tables, scratch):
    packets = read(spark, tables, "packets")
    target = ingest.FeedStore(scratch, "php")
    stored = ingest.php_feed_ingest(spark, packets, scratch, "landed")
    expected = _expected_rows(spark, tables, "php")
    first = spark_rows(stored)
    assert_same(first, spark_rows(expected))
    assert_same(spark_rows(ingest.stored_minute_report(spark, target)), spark_rows(minute_report(stored)))
    assert_same(spark_rows(ingest.stored_tag_report(spark, target)), spark_rows(tag_report(stored)))
    quarantined = ingest.stored_quarantine(spark, target).count()
    assert quarantined + len(first) == packets.where(F.col("feed") == "php").count()
    assert sorted(os.listdir(f"{target.raw}")) == ["month=202401", "month=202402"]

    again = ingest.php_feed_ingest(spark, packets, scratch, "landed")
    assert_same(spark_rows(again), first)
    assert ingest.stored_quarantine(spark, target).count() == quarantined
    fresh = ingest.stored_requests(spark, target)
    assert_same(spark_rows(ingest.stored_minute_report(spark, target)), spark_rows(minute_report(fresh)))


def test_nginx_ingest_keeps_only_the_path_report(spark, tables, scratch):
    report = ingest.nginx_path_feed(spark, read(spark, tables, "packets"), scratch, "landed")
    assert_same(spark_rows(report), spark_rows(path_report(_expected_rows(spark, tables, "nginx"))))
    target = ingest.FeedStore(scratch, "nginx")
    assert not os.path.exists(target.raw)
    assert os.path.isdir(target.minute) and os.path.isdir(target.quarantine)


def _land(spark, tables, landing, parts, which):
    packets = read(spark, tables, "packets").withColumn("slice", F.pmod(F.hour("received_at"), F.lit(parts)))
    for i in which:
        packets.where(F.col("slice") == i).drop("slice").coalesce(1).write.mode("append").parquet(landing)


def test_php_stream_survives_restart_and_replay(spark, tables, scratch):
    landing, root, cp = f"{scratch}/landing", f"{scratch}/store", f"{scratch}/cp"
    _land(spark, tables, landing, 3, [0, 1])
    feeds.php_feed_stream(spark, landing, root, cp, available_now=True, max_files_per_trigger=1).awaitTermination()
    _land(spark, tables, landing, 3, [2])
    feeds.php_feed_stream(spark, landing, root, cp, available_now=True, max_files_per_trigger=1).awaitTermination()
    # A micro-batch that runs twice replaces its own partitions.
    with open(f"{cp}/sources/0/0") as log:
        first_files = [json.loads(line)["path"] for line in log.read().splitlines()[1:]]
    writer = feeds.php_feed_writer(root)
    writer(spark.read.schema(read(spark, tables, "packets").schema).parquet(*first_files), 0)
    target = ingest.FeedStore(root, "php")
    stored = ingest.stored_requests(spark, target)
    assert_same(spark_rows(stored), spark_rows(_expected_rows(spark, tables, "php")))
    assert_same(spark_rows(ingest.stored_minute_report(spark, target)), spark_rows(minute_report(stored)))
    assert_same(spark_rows(ingest.stored_tag_report(spark, target)), spark_rows(tag_report(stored)))


def test_nginx_stream_equals_batch(spark, tables, scratch):
    landing, root, cp = f"{scratch}/landing", f"{scratch}/store", f"{scratch}/cp"
    _land(spark, tables, landing, 2, [0, 1])
    feeds.nginx_feed_stream(spark, landing, root, cp, available_now=True, max_files_per_trigger=1).awaitTermination()
    merged = ingest.stored_minute_report(spark, ingest.FeedStore(root, "nginx"))
    assert_same(spark_rows(merged), spark_rows(path_report(_expected_rows(spark, tables, "nginx"))))


class FlakyTransport:
    """Records bodies, but fails the first post of micro-batch 1 (a made-up outage)."""

    def __init__(self, folder, marker):
        self.folder, self.marker = folder, marker

    def post(self, url, content_type, key, body):
        if "-000000000001-" in key and not os.path.exists(self.marker):
            open(self.marker, "w").close()
            raise RuntimeError("log store unavailable")
        os.makedirs(self.folder, exist_ok=True)
        with open(f"{self.folder}/{key}.json", "w") as record:
            json.dump({"key": key, "url": url, "content_type": content_type, "body": body}, record)


def test_log_stream_fails_loudly_and_recovers_on_restart(spark, tables, scratch):
    from pyspark.errors import StreamingQueryException

    from reqscope.operators.logs import log_entries
    from reqscope.plans.export import recorded_entries

    landing, cp = f"{scratch}/landing", f"{scratch}/cp"
    _land(spark, tables, landing, 2, [0, 1])
    transport = FlakyTransport(f"{scratch}/sink", f"{scratch}/failed-once")

    def start():
        return feeds.log_export_stream(spark, landing, transport, "http://logs.test/push", f"{scratch}/quarantine", cp,
                                       available_now=True, max_files_per_trigger=1)

    with pytest.raises(StreamingQueryException, match="log store unavailable"):
        start().awaitTermination()
    start().awaitTermination()
    delivered = spark_rows(recorded_entries(spark, f"{scratch}/sink").select("labels", "ts", "line"))
    php = to_requests(decode_packets(read(spark, tables, "packets").where(F.col("feed") == "php")))
    assert_same(delivered, spark_rows(log_entries(php)))


def test_insert_streams_post_each_feed_to_its_table_and_recover(spark, tables, scratch):
    from pyspark.errors import StreamingQueryException

    from reqscope.plans.export import recorded_lines
    from reqscope.sources.jsonl import jsonl_lines

    landing = f"{scratch}/landing"
    _land(spark, tables, landing, 2, [0, 1])
    config = read(spark, tables, "feeds")

    def start():
        return feeds.bulk_insert_streams(
            spark, landing, config.union(config),  # repeated settings start no second stream
            lambda feed, table: FlakyTransport(f"{scratch}/sink-{feed}", f"{scratch}/failed-{feed}"),
            f"{scratch}/quarantine", f"{scratch}/cp", available_now=True, max_files_per_trigger=1)

    for query in start():
        with pytest.raises(StreamingQueryException, match="log store unavailable"):
            query.awaitTermination()
    for query in start():
        query.awaitTermination()
    for feed, table in (("php", "telemetry.requests"), ("nginx", "telemetry.nginx_requests")):
        posted = recorded_lines(spark, f"{scratch}/sink-{feed}")
        assert_same(spark_rows(posted.select("line")), spark_rows(jsonl_lines(_expected_rows(spark, tables, feed))))
        assert {r.statement for r in posted.collect()} == {f"INSERT INTO {table} FORMAT JSONEachRow"}
    assert not os.path.exists(f"{scratch}/sink-logs")


def test_insert_streams_use_each_feeds_own_period(spark):
    from reqscope.schemas import FEEDS

    rows = [("php", "h", 1, "http://a.test", "db.a", 5, True), ("php ", "h", 2, "http://b.test", "db.b", None, False),
            ("logs", "h", 3, "http://c.test", "", 7, False)]
    assert feeds.insert_targets(spark.createDataFrame(rows, FEEDS)) == [
        ("php", "db.a", "http://a.test", 5), ("php ", "db.b", "http://b.test", 60)]


def test_routing_drives_ingest_by_configuration(spark, tables, scratch):
    jobs = ingest.ingest_routed(spark, read(spark, tables, "packets"), read(spark, tables, "feeds"), scratch, "landed")
    assert jobs == {"php": "raw rows and reports", "nginx": "path report"}
    assert_same(spark_rows(ingest.stored_requests(spark, ingest.FeedStore(scratch, "php"))),
                spark_rows(_expected_rows(spark, tables, "php")))
    assert not os.path.exists(ingest.FeedStore(scratch, "nginx").raw)


def test_routed_stream_feeds_both_stores(spark, tables, scratch):
    landing, root, cp = f"{scratch}/landing", f"{scratch}/store", f"{scratch}/cp"
    _land(spark, tables, landing, 2, [0, 1])
    feeds.routed_feed_stream(spark, landing, read(spark, tables, "feeds"), root, cp, available_now=True,
                             max_files_per_trigger=1).awaitTermination()
    php = ingest.stored_requests(spark, ingest.FeedStore(root, "php"))
    assert_same(spark_rows(php), spark_rows(_expected_rows(spark, tables, "php")))
    merged = ingest.stored_minute_report(spark, ingest.FeedStore(root, "nginx"))
    assert_same(spark_rows(merged), spark_rows(path_report(_expected_rows(spark, tables, "nginx"))))


def test_processing_time_trigger(spark, tables, scratch):
    landing, root, cp = f"{scratch}/landing", f"{scratch}/store", f"{scratch}/cp"
    _land(spark, tables, landing, 2, [0, 1])
    query = feeds.nginx_feed_stream(spark, landing, root, cp, trigger_seconds=1)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    merged = ingest.stored_minute_report(spark, ingest.FeedStore(root, "nginx"))
    assert_same(spark_rows(merged), spark_rows(path_report(_expected_rows(spark, tables, "nginx"))))
