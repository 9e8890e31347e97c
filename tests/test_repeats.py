"""A packet is stored once, whichever files and micro-batches its copies land in."""

from reqscope.operators.reports import minute_report, tag_report
from reqscope.plans import ingest
from reqscope.streaming import feeds
from tests.compare import assert_same, spark_rows
from tests.packets import encode, packets_df


def test_repeats_across_batches_restarts_and_replays(spark, scratch):
    landing, root, cp = f"{scratch}/landing", f"{scratch}/store", f"{scratch}/cp"
    one = encode(hostname="one", dictionary=["http_host", "h"], tag_name=[0], tag_value=[1])
    two, broken = encode(hostname="two"), b"\xff\xff"
    night, noon = "2024-01-31 23:59:59", "2024-02-01 12:00:00"
    landed = [
        [("php", night, one), ("php", night, one), ("php", night, broken), ("nginx", night, one)],
        [("php", night, one), ("php", night, two), ("php", noon, one), ("php", noon, b"")],
        [("php", noon, b""), ("php", night, broken), ("php", night, two), ("php", noon, two)],
    ]
    for rows in landed:  # the stream restarts from its checkpoint for each file
        packets_df(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        feeds.php_feed_stream(spark, landing, root, cp, available_now=True, repeats=False).awaitTermination()
    target = ingest.FeedStore(root, "php")

    def stored():
        return sorted((f"{r.timestamp:%m-%d}", r.hostname) for r in ingest.stored_requests(spark, target).collect())

    expected = [("01-31", "one"), ("01-31", "two"), ("02-01", ""), ("02-01", "one"), ("02-01", "two")]
    assert stored() == expected and ingest.stored_quarantine(spark, target).count() == 1
    # A micro-batch that runs again replaces what it stored itself.
    feeds.php_feed_writer(root, repeats=False)(packets_df(spark, landed[1]), 1)
    assert stored() == expected
    rows = ingest.stored_requests(spark, target)
    assert_same(spark_rows(ingest.stored_minute_report(spark, target)), spark_rows(minute_report(rows)))
    assert_same(spark_rows(ingest.stored_tag_report(spark, target)), spark_rows(tag_report(rows)))
