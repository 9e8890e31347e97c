"""Maintenance jobs on stored tables: compaction, backfill and range scans.

All of them write new generations (see ``reqscope.sources.store``) and
switch readers only after the write has committed; none rewrites a folder
that readers may be reading.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reqscope.functions import day_bucket, minute_bucket, month_key
from reqscope.operators.partials import compact_minute_partials, compact_tag_partials
from reqscope.operators.reports import merge_minute_partials, merge_tag_partials, minute_report, tag_report
from reqscope.plans import catalog
from reqscope.plans.ingest import FeedStore
from reqscope.schemas import DIMS, MINUTE_REPORT, REQUESTS, TAG_REPORT
from reqscope.sources import store


def scan_requests_range(spark: SparkSession, raw_root: str, start: str, end: str) -> DataFrame:
    """Stored raw rows with start <= timestamp < end (UTC, 'yyyy-MM-dd HH:mm:ss')."""
    return store.read_table(spark, raw_root, REQUESTS, start, end)


def host_requests(spark: SparkSession, raw_root: str, hostname: str) -> DataFrame:
    """All stored raw rows of one host, from all months.

    Batches stored with ``lookup="hostname"`` are skipped where their filters rule the host out.
    """
    return store.read_table(spark, raw_root, REQUESTS).where(F.col("hostname") == hostname)


def compact_raw_month(spark: SparkSession, raw_root: str, month: int, files: int | None = None) -> DataFrame:
    """Rewrite one closed month into fewer time-ordered files; return the month read back.

    The rows are unchanged.  ``files`` defaults to the number of input
    splits Spark plans for the month (about one per 128 MB), so small batch
    files are merged into split-sized ones.
    """
    snapshot = store.take_snapshot(spark, raw_root, [month])
    rows = store.read_snapshot(spark, raw_root, REQUESTS, snapshot)
    store.write_generations(spark, raw_root, rows, snapshot, files or max(1, store.scan_partitions(rows)))
    return store.read_month(spark, raw_root, REQUESTS, month)


def _months(df: DataFrame) -> list[int]:
    """Distinct month keys of a report (one row per month reaches the driver)."""
    return sorted(r[0] for r in df.select(month_key("timestamp")).distinct().collect())


def compact_report(spark: SparkSession, partials: DataFrame, target_root: str, kind: str = "minute",
                   batch_key: str = "compacted") -> DataFrame:
    """Merge per-flush report rows and store them as batch ``batch_key``; return the stored report.

    ``kind`` is 'minute' (keys include the feed) or 'tag'.  Rows equal in
    every column, flush id included, count once.  Earlier batches are kept,
    and the same batch stored again is replaced.
    """
    if kind == "minute":
        store.append_batch(compact_minute_partials(partials), target_root, batch_key)
        return merge_minute_partials(store.read_table(spark, target_root, _with_feed(MINUTE_REPORT)), ["feed", *DIMS, "timestamp"])
    store.append_batch(compact_tag_partials(partials), target_root, batch_key)
    return merge_tag_partials(store.read_table(spark, target_root, TAG_REPORT))


def compact_stored_reports(spark: SparkSession, target: FeedStore) -> None:
    """Merge a feed's stored minute and tag reports to one row per key, while ingest goes on.

    Rows of different batches all count, even when they are equal.  Batches
    that land meanwhile are kept for the next compaction.
    """
    reports = ((target.minute, "minute_report", MINUTE_REPORT, merge_minute_partials), (target.tags, "tag_report", TAG_REPORT, merge_tag_partials))
    for root, part, schema, merge in reports:
        months = store.stored_months(spark, root)
        if months:
            snapshot = store.take_snapshot(spark, root, months)
            rows = store.read_snapshot(spark, root, schema, snapshot)
            store.write_generations(spark, root, merge(rows), snapshot, max(1, store.scan_partitions(rows)))
            show_rewrite(spark, target, part, months)


def expire_requests(spark: SparkSession, target: FeedStore, days: int = 1) -> dt.datetime | None:
    """Delete raw rows from before midnight UTC of the newest row's day, less ``days``; return that time.

    Reports are left alone.  The months concerned are written anew without the
    expired rows, and readers switch to the new files in one step.  Then the
    files that held expired rows are overwritten, so a query that was already
    reading them fails and has to run again.  Running the job again deletes
    nothing more, and finishes one that was interrupted.
    """
    months = store.stored_months(spark, target.raw)
    newest = None
    for month in reversed(months):
        newest = store.read_month(spark, target.raw, REQUESTS, month).agg(F.max(day_bucket("timestamp")).cast("long")).first()[0]
        if newest is not None:
            break
    if newest is None:
        return None
    cutoff = dt.datetime.fromtimestamp(newest, dt.timezone.utc) - dt.timedelta(days=days)
    expired = F.col("timestamp") < F.lit(cutoff)
    months = [m for m in months if m <= cutoff.year * 100 + cutoff.month]
    if months:
        snapshot = store.take_snapshot(spark, target.raw, months)
        rows = store.read_snapshot(spark, target.raw, REQUESTS, snapshot)
        if not rows.where(expired).isEmpty():
            store.write_generations(spark, target.raw, rows.where(~expired), snapshot, max(1, store.scan_partitions(rows)))
            show_rewrite(spark, target, "requests", months)
        store.erase_replaced(spark, target.raw, REQUESTS, months)
    return cutoff


def show_rewrite(spark: SparkSession, target: FeedStore, part: str, months: list[int]) -> None:
    """Let the SQL table of a stored table follow a rewrite of ``months``, if the store has a database."""
    for name, (feed, of, _) in catalog.TABLES.items():
        if target.database and (feed, of) == (target.feed, part):
            catalog.show_rewrite(spark, target.root, target.database, name, months)


def _with_feed(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField("feed", T.StringType())] + list(schema.fields))


def _floor_text(ts: str | None, unit: str) -> str | None:
    if ts is None:
        return None
    if unit == "day":
        return ts[:10] + " 00:00:00"
    return ts[:16] + ":00"


def _ceil_text(ts: str | None, unit: str) -> str | None:
    """Round 'yyyy-MM-dd HH:mm:ss' up to a whole minute or day (UTC wall clock)."""
    if ts is None:
        return None
    floor = _floor_text(ts, unit)
    if floor == ts:
        return ts
    step = dt.timedelta(days=1) if unit == "day" else dt.timedelta(minutes=1)
    return (dt.datetime.strptime(floor, "%Y-%m-%d %H:%M:%S") + step).strftime("%Y-%m-%d %H:%M:%S")


def _replace_range(spark: SparkSession, root: str, schema: T.StructType, fresh: DataFrame, start: str | None,
                   end: str | None, bucket) -> None:
    """Replace the stored rows whose bucket lies in [start, end) by ``fresh``, in one new generation."""
    inside = F.lit(True)
    if start:
        inside = inside & (bucket("timestamp") >= F.to_timestamp(F.lit(start + "Z"), "yyyy-MM-dd HH:mm:ssX"))
    if end:
        inside = inside & (bucket("timestamp") < F.to_timestamp(F.lit(end + "Z"), "yyyy-MM-dd HH:mm:ssX"))
    fresh = fresh.persist()
    try:
        low, high = store.month_range(start, end)
        stored = [m for m in store.stored_months(spark, root) if (low or m) <= m <= (high or m)]
        months = sorted(set(_months(fresh)) | set(stored))
        if not months:
            return
        snapshot = store.take_snapshot(spark, root, months)
        kept = store.read_snapshot(spark, root, schema, snapshot).where(~inside)
        rows = kept.unionByName(fresh.select(*schema.fieldNames()))
        store.write_generations(spark, root, rows, snapshot, max(1, store.scan_partitions(rows)))
    finally:
        fresh.unpersist()


def report_backfill(spark: SparkSession, requests: DataFrame, target: FeedStore, start: str | None = None,
                    end: str | None = None) -> DataFrame:
    """Rebuild the minute and daily tag reports from raw rows for [start, end).

    The minute range is widened to whole minutes and the tag range to whole
    days, so a rebuilt bucket always holds all of its rows.  Stored rows of
    buckets in the range are replaced; others are left alone.  Returns the
    merged report of the rebuilt minutes, read back.  A range that ends where
    it starts, or before, rebuilds nothing.
    """
    if start and end and start >= end:
        return store.read_table(spark, target.minute, MINUTE_REPORT).limit(0)
    m_start, m_end = _floor_text(start, "minute"), _ceil_text(end, "minute")
    d_start, d_end = _floor_text(start, "day"), _ceil_text(end, "day")

    def within(lo: str | None, hi: str | None) -> F.Column:
        cond = F.lit(True)
        if lo:
            cond = cond & (F.col("timestamp") >= F.to_timestamp(F.lit(lo + "Z"), "yyyy-MM-dd HH:mm:ssX"))
        if hi:
            cond = cond & (F.col("timestamp") < F.to_timestamp(F.lit(hi + "Z"), "yyyy-MM-dd HH:mm:ssX"))
        return cond

    _replace_range(spark, target.minute, MINUTE_REPORT, minute_report(requests.where(within(m_start, m_end))),
                   m_start, m_end, minute_bucket)
    _replace_range(spark, target.tags, TAG_REPORT, tag_report(requests.where(within(d_start, d_end))),
                   d_start, d_end, day_bucket)
    merged = merge_minute_partials(store.read_table(spark, target.minute, MINUTE_REPORT))
    return merged.where(within(m_start, m_end))


# Reference SQL (DuckDB, over ``request_rows``): the rows the range scan and the
# month compaction must return for their default parameters.
SCAN_REQUESTS_RANGE_SQL = """
SELECT * REPLACE (timezone('UTC', "timestamp") AS "timestamp") FROM request_rows
WHERE "timestamp" >= TIMESTAMPTZ '2024-01-31 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2024-02-01 12:00:00+00'
"""

COMPACT_RAW_MONTH_SQL = """
SELECT * REPLACE (timezone('UTC', "timestamp") AS "timestamp") FROM request_rows
WHERE "timestamp" >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2024-02-01 00:00:00+00'
"""
