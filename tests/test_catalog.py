"""SQL tables show what is stored, batch after batch, without being declared again."""

import os
import uuid

import pytest

from reqscope.plans import maintenance
from reqscope.plans.catalog import TABLES, declare_tables
from reqscope.plans.ingest import FeedStore, ingest_nginx_batch, ingest_php_batch
from tests.packets import encode, packets_df


@pytest.fixture()
def database(spark):
    name = f"telemetry_{uuid.uuid4().hex[:8]}"
    yield name
    spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")


def packets(spark, *times):
    """Made-up requests of both feeds, each with a tag that the tag report needs."""
    payload = encode(hostname="web1", script_name="/a.php", dictionary=["http_host", "h"], tag_name=[0], tag_value=[1])
    return packets_df(spark, [(feed, t, payload) for t in times for feed in ("php", "nginx")])


def counts(spark, database):
    found = {}
    for name in TABLES:
        for r in spark.sql(f"SELECT month, sum(req_count) AS n FROM {database}.{name} GROUP BY month").collect():
            found[name, r.month] = r.n
    return found


def expected(january, february):
    names = [n for n in TABLES if n != "nginx_requests"]
    return {(n, m): k for n in names for m, k in ((202401, january), (202402, february)) if k}


def test_new_batches_show_without_declaring_again(spark, scratch, database):
    php, nginx = (FeedStore(scratch, feed, database) for feed in ("php", "nginx"))
    assert declare_tables(spark, scratch, database) == list(TABLES)
    assert counts(spark, database) == {}
    for key, times in (("a", ["2024-01-31 10:00:00", "2024-01-31 10:00:00"]), ("b", ["2024-01-31 11:00:00", "2024-02-01 11:00:00"])):
        ingest_php_batch(packets(spark, *times), php, key)
        ingest_nginx_batch(packets(spark, *times), nginx, key)
    assert counts(spark, database) == expected(3, 1)
    declare_tables(spark, scratch, database)
    assert counts(spark, database) == expected(3, 1)
    # A batch stored again replaces its rows, in SQL as well.
    for store, ingest in ((php, ingest_php_batch), (nginx, ingest_nginx_batch)):
        ingest(packets(spark, "2024-01-31 11:00:00"), store, "b")
    assert counts(spark, database) == expected(3, 0)


def test_tables_follow_compaction_and_start_with_what_is_stored(spark, scratch, database):
    target = FeedStore(scratch, "php", database)
    declare_tables(spark, scratch, database)
    for key in "abc":
        ingest_php_batch(packets(spark, "2024-01-31 10:00:00"), target, key)
    maintenance.compact_stored_reports(spark, target)
    ingest_php_batch(packets(spark, "2024-01-31 12:00:00"), target, "d")
    rows = spark.table(f"{database}.report_by_all").select("req_count").collect()
    assert sorted(r.req_count for r in rows) == [1, 3]
    later = f"{database}_later"
    try:
        declare_tables(spark, scratch, later)
        assert counts(spark, later) == counts(spark, database)
    finally:
        spark.sql(f"DROP DATABASE IF EXISTS {later} CASCADE")
    assert os.path.isdir(target.minute)  # the tables are external: dropping them keeps the rows
    plan = spark.sql(f"SELECT * FROM {database}.requests WHERE month = 202402")._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(month" in plan


def test_columns_have_the_declared_types(spark, scratch, database):
    declare_tables(spark, scratch, database)
    for name, (_, _, schema) in TABLES.items():
        fields = [(f.name, f.dataType) for f in spark.table(f"{database}.{name}").schema]
        assert fields[:-2] == [(f.name, f.dataType) for f in schema] and [f[0] for f in fields[-2:]] == ["month", "batch"]
