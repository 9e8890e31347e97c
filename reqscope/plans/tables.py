"""Readers of the landed and stored input tables, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reqscope.schemas import COMPACTED_BATCHES, FEEDS, PACKETS, REPORT_PARTIALS, REQUEST_LINES, REQUESTS, TAG_PARTIALS

SCHEMAS = {
    "packets": PACKETS,
    "request_rows": REQUESTS,
    "request_lines": REQUEST_LINES,
    "report_partials": REPORT_PARTIALS,
    "tag_partials": TAG_PARTIALS,
    "feeds": FEEDS,
    "busy_requests": REQUESTS,
    "compacted_batches": COMPACTED_BATCHES,
}


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` from ``<tables_dir>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir}/{name}.parquet")
