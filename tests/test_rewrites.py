"""Rewrites of stored tables lose no row, whatever lands or runs at the same time."""

import pytest

from reqscope.operators.reports import minute_report, tag_report
from reqscope.plans import maintenance
from reqscope.plans.ingest import FeedStore
from reqscope.schemas import MINUTE_REPORT, REQUESTS, TAG_REPORT
from reqscope.sources import store
from tests.rows import request, requests_df


def times(df):
    return sorted(str(r["timestamp"]) for r in df.select("timestamp").collect())


def test_a_batch_that_lands_during_a_rewrite_is_kept(spark, scratch):
    root = f"{scratch}/raw"
    store.append_batch(requests_df(spark, [request("2024-01-10 00:00:00")]), root, "a")
    snapshot = store.take_snapshot(spark, root, [202401])
    store.append_batch(requests_df(spark, [request("2024-01-11 00:00:00")]), root, "b")
    store.write_generations(spark, root, store.read_snapshot(spark, root, REQUESTS, snapshot), snapshot, 1)
    assert times(store.read_table(spark, root, REQUESTS)) == ["2024-01-10 00:00:00", "2024-01-11 00:00:00"]


def test_the_second_of_two_overlapping_rewrites_fails(spark, scratch):
    root = f"{scratch}/raw"
    store.append_batch(requests_df(spark, [request("2024-01-10 00:00:00")]), root, "a")
    first, second = (store.take_snapshot(spark, root, [202401]) for _ in range(2))
    store.write_generations(spark, root, store.read_snapshot(spark, root, REQUESTS, first), first, 1)
    with pytest.raises(store.RewriteConflict):
        store.write_generations(spark, root, store.read_snapshot(spark, root, REQUESTS, second), second, 1)
    assert times(store.read_table(spark, root, REQUESTS)) == ["2024-01-10 00:00:00"]


def test_a_changed_rerun_replaces_months_that_are_empty_now(spark, scratch):
    root = f"{scratch}/raw"
    january, february = request("2024-01-31 00:00:00"), request("2024-02-01 00:00:00")
    store.append_batch(requests_df(spark, [january, february]), root, "a")
    store.append_batch(requests_df(spark, [january]), root, "a")
    assert times(store.read_table(spark, root, REQUESTS)) == ["2024-01-31 00:00:00"]
    assert store.read_batch(spark, root, REQUESTS, "a").count() == 1


def test_compacting_stored_reports_keeps_every_count(spark, scratch):
    target = FeedStore(scratch, "php")
    rows = requests_df(spark, [request("2024-01-10 00:00:00", tags=[("http_host", "h")])])
    for key in "abc":
        store.append_batch(minute_report(rows), target.minute, key)
        store.append_batch(tag_report(rows), target.tags, key)
    for _ in range(2):
        maintenance.compact_stored_reports(spark, target)
        for root, schema in ((target.minute, MINUTE_REPORT), (target.tags, TAG_REPORT)):
            assert [r["req_count"] for r in store.read_table(spark, root, schema).collect()] == [3]


def test_backfill_returns_the_whole_first_minute(spark, scratch):
    rows = requests_df(spark, [request("2024-01-10 10:00:10"), request("2024-01-10 10:01:00"), request("2024-01-10 10:02:00")])
    report = maintenance.report_backfill(spark, rows, FeedStore(scratch, "php"), "2024-01-10 10:00:30", "2024-01-10 10:02:00")
    assert times(report) == ["2024-01-10 10:00:00", "2024-01-10 10:01:00"]
    assert maintenance.report_backfill(spark, rows, FeedStore(scratch, "php"), "2024-01-11 00:00:00", "2024-01-11 00:00:00").count() == 0
