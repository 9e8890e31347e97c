"""The per-minute, per-path and daily tag reports, and merging of partial rows.

Reports are plain grouped aggregates.  Spark plans each one as a partial
aggregate before the shuffle and a final one after it, so only one row per
key and input partition crosses the network, however skewed the keys are.
Stored report rows are partial (one per key and flush); ``merge_*`` folds
them into one row per key and is safe to apply again to its own output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqscope.functions import day_bucket, hour_bucket, minute_bucket, normalize_path
from reqscope.operators.requests import promote_tags
from reqscope.schemas import (
    DIMS,
    MAX_MEASURES,
    MINUTE_REPORT_COLUMNS,
    PROMOTED_TAGS,
    SUM_MEASURES,
    TAG_REPORT_COLUMNS,
)


def minute_measures() -> list[Column]:
    """Sums and maxima of one minute's request rows."""
    c = F.col
    return [
        F.sum("req_count").cast("bigint").alias("req_count"),
        F.sum(c("req_time").cast("double")).alias("req_time_sum"),
        F.sum(c("ru_utime").cast("double")).alias("ru_utime_sum"),
        F.sum(c("ru_stime").cast("double")).alias("ru_stime_sum"),
        F.sum(c("doc_size").cast("double")).alias("doc_size_sum"),
        F.max("req_time").alias("req_time_max"),
        F.max("ru_utime").alias("ru_utime_max"),
        F.max("ru_stime").alias("ru_stime_max"),
        F.max("doc_size").alias("doc_size_max"),
        F.max("mem_peak_usage").alias("mem_peak_usage_max"),
        F.max("memory_footprint").alias("memory_footprint_max"),
    ]


def minute_report(requests: DataFrame, dims: list[str] = DIMS) -> DataFrame:
    """One row per dimensions and minute with request sums and maxima."""
    bucketed = requests.withColumn("timestamp", minute_bucket("timestamp"))
    return bucketed.groupBy(*dims, "timestamp").agg(*minute_measures()).select(*MINUTE_REPORT_COLUMNS)


def fold_paths(requests: DataFrame) -> DataFrame:
    """Replace script_name by its folded form."""
    return requests.withColumn("script_name", normalize_path("script_name"))


def path_report(requests: DataFrame) -> DataFrame:
    """The minute report grouped by folded path, to bound path cardinality."""
    return minute_report(fold_paths(requests))


def tag_report(requests: DataFrame, tags: list[str] = PROMOTED_TAGS, required: str = "http_host") -> DataFrame:
    """Daily request counts by dimensions and promoted tags.

    Rows without a non-empty ``required`` tag are dropped.  The tags are
    projected first, then filtered, then grouped.
    """
    promoted = promote_tags(requests.select(*DIMS, "tags", "req_count", "timestamp"), tags)
    kept = promoted.where(F.col(required) != "")
    daily = kept.withColumn("timestamp", day_bucket("timestamp"))
    return (
        daily.groupBy(*DIMS, *tags, "timestamp")
        .agg(F.sum("req_count").cast("bigint").alias("req_count"))
        .select(*DIMS, *tags, "req_count", "timestamp")
    )


def merge_minute_partials(partials: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Fold partial minute-report rows into one row per key.

    Sums add up, maxima take the maximum; nulls are ignored, so a column is
    null only when all its partial values are.
    """
    keys = keys or [*DIMS, "timestamp"]
    aggs = [F.sum(m).cast("double" if m != "req_count" else "bigint").alias(m) for m in SUM_MEASURES]
    aggs += [F.max(m).alias(m) for m in MAX_MEASURES]
    merged = partials.groupBy(*keys).agg(*aggs)
    lead = [k for k in keys if k not in MINUTE_REPORT_COLUMNS]
    return merged.select(*lead, *MINUTE_REPORT_COLUMNS)


def merge_tag_partials(partials: DataFrame) -> DataFrame:
    """Fold partial tag-report rows into one row per key by adding counts."""
    keys = [*DIMS, *PROMOTED_TAGS, "timestamp"]
    return (
        partials.groupBy(*keys)
        .agg(F.sum("req_count").cast("bigint").alias("req_count"))
        .select(*TAG_REPORT_COLUMNS)
    )


def hourly_rollup(minute_rows: DataFrame, keys: list[str]) -> DataFrame:
    """Roll minute-report rows up to hours (``keys`` without the timestamp)."""
    hourly = minute_rows.withColumn("timestamp", hour_bucket("timestamp"))
    return merge_minute_partials(hourly, [*keys, "timestamp"])


# Reference SQL (DuckDB, over the stored request rows as ``request_rows``).

_MEASURES_SQL = """
    sum(req_count)::BIGINT AS req_count,
    sum(req_time::DOUBLE) AS req_time_sum,
    sum(ru_utime::DOUBLE) AS ru_utime_sum,
    sum(ru_stime::DOUBLE) AS ru_stime_sum,
    sum(doc_size::DOUBLE) AS doc_size_sum,
    max(req_time) AS req_time_max,
    max(ru_utime) AS ru_utime_max,
    max(ru_stime) AS ru_stime_max,
    max(doc_size) AS doc_size_max,
    max(mem_peak_usage) AS mem_peak_usage_max,
    max(memory_footprint) AS memory_footprint_max"""

MINUTE_REPORT_SQL = f"""
SELECT hostname, server_name, script_name, status, schema, {_MEASURES_SQL},
       make_timestamp((epoch_us("timestamp") // 60000000) * 60000000) AS "timestamp"
FROM request_rows
GROUP BY hostname, server_name, script_name, status, schema, make_timestamp((epoch_us("timestamp") // 60000000) * 60000000)
"""

PATH_REPORT_SQL = f"""
WITH folded AS (
  SELECT * REPLACE (CASE WHEN starts_with(script_name, '/') AND NOT ends_with(script_name, '.')
                              AND contains(substr(script_name, length(split_part(script_name, '/', 2)) + 3), '.')
                         THEN '/' || split_part(script_name, '/', 2) || '/*'
                         ELSE script_name END AS script_name)
  FROM request_rows)
SELECT hostname, server_name, script_name, status, schema, {_MEASURES_SQL},
       make_timestamp((epoch_us("timestamp") // 60000000) * 60000000) AS "timestamp"
FROM folded
GROUP BY hostname, server_name, script_name, status, schema, make_timestamp((epoch_us("timestamp") // 60000000) * 60000000)
"""

TAG_REPORT_SQL = """
WITH promoted AS (
  SELECT hostname, server_name, script_name, status, schema, req_count, "timestamp",
         coalesce(list_filter(tags, lambda t: t.name = 'os')[1].value, '') AS os,
         coalesce(list_filter(tags, lambda t: t.name = 'country')[1].value, '') AS country,
         coalesce(list_filter(tags, lambda t: t.name = 'http_host')[1].value, '') AS http_host
  FROM request_rows)
SELECT hostname, server_name, script_name, status, schema, os, country, http_host,
       sum(req_count)::BIGINT AS req_count,
       make_timestamp((epoch_us("timestamp") // 86400000000) * 86400000000) AS "timestamp"
FROM promoted
WHERE http_host <> ''
GROUP BY ALL
"""
