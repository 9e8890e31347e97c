"""Queries over stored per-flush report rows.

A flush that was written twice leaves identical rows (the same flush id and
values), so these queries first drop exact repeats, then merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqscope.functions import minute_bucket
from reqscope.operators.reports import hourly_rollup, merge_minute_partials, merge_tag_partials
from reqscope.schemas import DIMS


def drop_replayed(partials: DataFrame) -> DataFrame:
    """Rows equal in every column count once."""
    return partials.dropDuplicates()


def compact_minute_partials(partials: DataFrame) -> DataFrame:
    """One row per feed, dimensions and minute from per-flush rows."""
    return merge_minute_partials(drop_replayed(partials).drop("flush_id"), ["feed", *DIMS, "timestamp"])


def compact_tag_partials(partials: DataFrame) -> DataFrame:
    """One row per tag-report key from per-flush rows."""
    return merge_tag_partials(drop_replayed(partials).drop("flush_id"))


def hourly_rollup_of_partials(partials: DataFrame) -> DataFrame:
    """Per feed, dimensions and hour, from per-flush minute rows."""
    return hourly_rollup(drop_replayed(partials).drop("flush_id"), ["feed", *DIMS])


def country_os_matrix(tag_partials: DataFrame) -> DataFrame:
    """Daily request counts by country and operating system."""
    t = drop_replayed(tag_partials).select(F.col("timestamp").alias("day"), "country", "os", "req_count")
    return t.groupBy("day", "country", "os").agg(F.sum("req_count").cast("bigint").alias("req_count"))


def raw_vs_report_reconciliation(requests: DataFrame, partials: DataFrame, feed: str = "php") -> DataFrame:
    """Minute by minute, stored raw request counts against the stored report's."""
    raw = requests.select(minute_bucket("timestamp").alias("minute"), "req_count").groupBy("minute").agg(
        F.sum("req_count").cast("bigint").alias("raw_req_count")
    )
    rep = (
        drop_replayed(partials.where(F.col("feed") == feed))
        .select(minute_bucket("timestamp").alias("minute"), "req_count")
        .groupBy("minute")
        .agg(F.sum("req_count").cast("bigint").alias("report_req_count"))
    )
    joined = raw.join(rep, "minute", "full_outer")
    raw_c = F.coalesce(F.col("raw_req_count"), F.lit(0)).cast("bigint")
    rep_c = F.coalesce(F.col("report_req_count"), F.lit(0)).cast("bigint")
    return joined.select("minute", raw_c.alias("raw_req_count"), rep_c.alias("report_req_count"), (raw_c == rep_c).alias("matches"))


# Reference SQL (DuckDB, over ``report_partials``, ``tag_partials`` and ``request_rows``).

_PARTIAL_MERGE_SQL = """
    sum(req_count)::BIGINT AS req_count, sum(req_time_sum) AS req_time_sum, sum(ru_utime_sum) AS ru_utime_sum,
    sum(ru_stime_sum) AS ru_stime_sum, sum(doc_size_sum) AS doc_size_sum, max(req_time_max) AS req_time_max,
    max(ru_utime_max) AS ru_utime_max, max(ru_stime_max) AS ru_stime_max, max(doc_size_max) AS doc_size_max,
    max(mem_peak_usage_max) AS mem_peak_usage_max, max(memory_footprint_max) AS memory_footprint_max"""

COMPACT_MINUTE_REPORTS_SQL = f"""
SELECT feed, hostname, server_name, script_name, status, schema, {_PARTIAL_MERGE_SQL},
       timezone('UTC', "timestamp") AS "timestamp"
FROM (SELECT DISTINCT * FROM report_partials)
GROUP BY feed, hostname, server_name, script_name, status, schema, "timestamp"
"""

HOURLY_ROLLUP_SQL = f"""
SELECT feed, hostname, server_name, script_name, status, schema, {_PARTIAL_MERGE_SQL},
       make_timestamp((epoch_us("timestamp") // 3600000000) * 3600000000) AS "timestamp"
FROM (SELECT DISTINCT * FROM report_partials)
GROUP BY feed, hostname, server_name, script_name, status, schema, make_timestamp((epoch_us("timestamp") // 3600000000) * 3600000000)
"""

COMPACT_TAG_REPORTS_SQL = """
SELECT hostname, server_name, script_name, status, schema, os, country, http_host, sum(req_count)::BIGINT AS req_count,
       timezone('UTC', "timestamp") AS "timestamp"
FROM (SELECT DISTINCT * FROM tag_partials)
GROUP BY hostname, server_name, script_name, status, schema, os, country, http_host, "timestamp"
"""

COUNTRY_OS_MATRIX_SQL = """
SELECT timezone('UTC', "timestamp") AS day, country, os, sum(req_count)::BIGINT AS req_count
FROM (SELECT DISTINCT * FROM tag_partials) GROUP BY ALL
"""

RAW_VS_REPORT_RECONCILIATION_SQL = """
WITH raw AS (SELECT make_timestamp((epoch_us("timestamp") // 60000000) * 60000000) AS minute, sum(req_count)::BIGINT AS n
             FROM request_rows GROUP BY 1),
rep AS (SELECT make_timestamp((epoch_us("timestamp") // 60000000) * 60000000) AS minute, sum(req_count)::BIGINT AS n
        FROM (SELECT DISTINCT * FROM report_partials WHERE feed = 'php') GROUP BY 1)
SELECT coalesce(raw.minute, rep.minute) AS minute, coalesce(raw.n, 0) AS raw_req_count,
       coalesce(rep.n, 0) AS report_req_count, coalesce(raw.n, 0) = coalesce(rep.n, 0) AS matches
FROM raw FULL OUTER JOIN rep ON raw.minute = rep.minute
"""
