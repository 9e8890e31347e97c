"""Reports written batch by batch, merged on read; compaction and range scans."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reqscope.operators.reports import merge_minute_partials, minute_report, tag_report
from reqscope.plans import maintenance
from reqscope.plans.ingest import FeedStore
from reqscope.schemas import MINUTE_REPORT, REQUESTS
from reqscope.sources import store
from tests.compare import assert_same, plan_text, spark_rows
from tests.rows import request, requests_df

BATCH0 = [request("2024-01-31 23:59:01", 0.5, 1), request("2024-01-31 23:59:20", 0.25, 3)]
BATCH1 = [request("2024-01-31 23:59:59", 1.0, 1), request("2024-02-01 00:00:00", 2.0, 1)]


def _merged(spark, root):
    return merge_minute_partials(store.read_table(spark, root, MINUTE_REPORT))


def test_minute_split_over_two_batches(spark, scratch):
    root = f"{scratch}/minute"
    for key, rows in (("b0", BATCH0), ("b1", BATCH1)):
        store.append_batch(minute_report(requests_df(spark, rows)), root, key)
    assert store.read_table(spark, root, MINUTE_REPORT).count() == 3
    store.append_batch(minute_report(requests_df(spark, BATCH1)), root, "b1")
    got = sorted((r["timestamp"].strftime("%Y%m %H:%M"), r["req_count"], r["req_time_sum"], r["req_time_max"])
                 for r in _merged(spark, root).collect())
    assert got == [("202401 23:59", 5, 1.75, 1.0), ("202402 00:00", 1, 2.0, 2.0)]


@settings(max_examples=3, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=3), min_size=8, max_size=8))
def test_merge_over_any_split_equals_one_shot(spark, splits):
    rows = [request(f"2024-01-31 10:0{i % 3}:{i:02d}", 0.125 * (i + 1), i % 3, script=f"/s{i % 2}.php") for i in range(8)]
    parts = [minute_report(requests_df(spark, [r for r, s in zip(rows, splits) if s == k])) for k in range(4)]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    one_shot = minute_report(requests_df(spark, rows))
    assert_same(spark_rows(merge_minute_partials(union)), spark_rows(one_shot))
    assert one_shot.agg(F.sum("req_count")).first()[0] == requests_df(spark, rows).agg(F.sum("req_count")).first()[0]
    assert_same(spark_rows(merge_minute_partials(one_shot)), spark_rows(one_shot))


def _raw_store(spark, scratch):
    root = f"{scratch}/raw"
    store.append_batch(requests_df(spark, BATCH0 + [request("2024-01-30 08:00:00")]), root, "b0")
    store.append_batch(requests_df(spark, BATCH1), root, "b1")
    return root


def test_range_scan_prunes_months(spark, scratch):
    root = _raw_store(spark, scratch)
    df = maintenance.scan_requests_range(spark, root, "2024-02-01 00:00:00", "2024-03-01 00:00:00")
    assert [r["timestamp"].strftime("%Y-%m-%d %H:%M:%S") for r in df.collect()] == ["2024-02-01 00:00:00"]
    plan = plan_text(df)
    assert "PartitionFilters: [isnotnull(month" in plan and "(month#" in plan
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in plan


def test_compaction_keeps_every_row_and_switches_readers(spark, scratch):
    root = _raw_store(spark, scratch)
    before = spark_rows(store.read_month(spark, root, REQUESTS, 202401))
    after = maintenance.compact_raw_month(spark, root, 202401, files=1)
    assert_same(spark_rows(after), before)
    assert store.batch_keys(spark, root, 202401) == ["b0", "b1"]
    plan = plan_text(store.read_month(spark, root, REQUESTS, 202401))
    assert "NOT batch#" in plan and "IN (b0,b1)" in plan
    live = store.read_month(spark, root, REQUESTS, 202401).inputFiles()
    assert sum("/_generations/gen=g" in f for f in live) == 1
    assert store.read_month(spark, root, REQUESTS, 202402).count() == 1
    store.append_batch(requests_df(spark, [request("2024-01-15 00:00:00")]), root, "late")
    assert store.read_month(spark, root, REQUESTS, 202401).count() == len(before) + 1


def test_backfill_replaces_range_and_is_repeatable(spark, scratch):
    target = FeedStore(f"{scratch}/store", "php")
    raw = requests_df(spark, BATCH0 + BATCH1)
    store.append_batch(minute_report(raw), target.minute, "old")
    store.append_batch(tag_report(raw), target.tags, "old")
    for _ in range(2):
        out = maintenance.report_backfill(spark, raw, target, "2024-01-31 00:00:00", "2024-02-01 00:00:00")
    assert sorted(r["req_count"] for r in out.collect()) == [5]
    total = _merged(spark, target.minute).agg(F.sum("req_count")).first()[0]
    assert total == 6


def test_bounded_range_lists_only_its_months(spark, scratch):
    root = _raw_store(spark, scratch)
    df = maintenance.scan_requests_range(spark, root, "2024-02-01 00:00:00", "2024-03-01 00:00:00")
    assert all("month=202402" in f for f in df.inputFiles())
    assert store.months_between(202311, 202402) == [202311, 202312, 202401, 202402]
    empty = maintenance.scan_requests_range(spark, root, "2023-01-01 00:00:00", "2023-02-01 00:00:00")
    assert empty.count() == 0


def test_stored_files_are_ordered_by_time(spark, scratch):
    import glob

    import pyarrow.parquet as pq

    rows = requests_df(spark, [request(f"2024-01-{d:02d} {h:02d}:00:00") for d in (31, 30, 29) for h in (23, 5, 12)] +
                       [request("2024-02-01 03:00:00"), request("2024-02-01 01:00:00")]).repartition(2)
    root = f"{scratch}/raw"
    store.append_batch(rows, root, "b0")
    maintenance.compact_raw_month(spark, root, 202401, files=2)
    files = glob.glob(f"{root}/month=*/batch=*/*.parquet") + glob.glob(f"{root}/_generations/gen=*/month=*/*.parquet")
    assert files
    for f in files:
        ts = pq.read_table(f, columns=["timestamp"]).column(0).to_pylist()
        assert ts == sorted(ts), f


def test_looking_up_a_host_skips_files_of_others(spark, scratch):
    hosts = [f"web{i}" for i in range(40)] + ["WEB7", "web7 "]
    rows = [request(f"2024-0{1 + i % 2}-10 10:00:{i % 60:02d}", host=h) for i in range(50) for h in [*hosts, *["web1"] * 40]]
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "500b")
    try:
        store.append_batch(requests_df(spark, rows), scratch, "a", lookup="hostname")
    finally:
        spark.conf.unset(size)
    found = maintenance.host_requests(spark, scratch, "web7")
    assert [r.hostname for r in found.collect()] == ["web7"] * 50
    assert maintenance.host_requests(spark, scratch, "web1").count() == 50 * 41
    plan = found._jdf.queryExecution().executedPlan()
    scan = plan.collectLeaves().head()
    assert 50 <= scan.metrics().apply("numOutputRows").value() < len(rows) / 3
