"""Log export: label strings, JSON lines and one-entry log streams per request."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqscope.functions import format_utc, label_string, log_line, merge_labels
from reqscope.schemas import DIMS

ISO_SECOND = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def labels_column() -> F.Column:
    """The label string of a request row."""
    return label_string(merge_labels([F.col(d) for d in DIMS], F.col("tags")))


def line_column() -> F.Column:
    """The JSON line of a request row's log entry."""
    c = F.col
    return log_line(
        c("doc_size"), c("mem_peak_usage"), c("req_time"), c("ru_utime"), c("ru_stime"),
        c("memory_footprint"), c("req_count"), c("timers"),
    )


def label_sets(requests: DataFrame) -> DataFrame:
    """Timestamp and label string of each request row."""
    return requests.select("timestamp", labels_column().alias("labels"))


def log_lines(requests: DataFrame) -> DataFrame:
    """Timestamp and log-entry JSON line of each request row."""
    return requests.select("timestamp", line_column().alias("line"))


def log_entries(requests: DataFrame) -> DataFrame:
    """Flat (labels, ts, line) per request row."""
    return requests.select(
        labels_column().alias("labels"),
        format_utc("timestamp", ISO_SECOND).alias("ts"),
        line_column().alias("line"),
    )


def log_streams(requests: DataFrame) -> DataFrame:
    """One stream per request: its labels and a single timestamped entry."""
    entries = log_entries(requests)
    return entries.select(
        "labels",
        F.array(F.struct(F.col("ts"), F.col("line"))).alias("entries"),
    )


def stream_json(streams: DataFrame) -> DataFrame:
    """Each stream rendered as the JSON object a push body lists."""
    return streams.select(F.to_json(F.struct("labels", "entries")).alias("item"))


# Reference SQL (DuckDB): label strings of stored request rows.
LABEL_SETS_SQL = """
WITH r AS (
  SELECT row_number() OVER () AS rid, "timestamp",
         list_concat([{'name': 'hostname', 'value': hostname},
                      {'name': 'server_name', 'value': server_name},
                      {'name': 'script_name', 'value': script_name},
                      {'name': 'status', 'value': status::VARCHAR},
                      {'name': 'schema', 'value': schema}],
                     list_transform(tags, lambda t: {'name': t.name, 'value': t.value})) AS ps
  FROM request_rows),
pairs AS (
  SELECT rid, "timestamp", unnest(ps) AS p, unnest(generate_series(1, len(ps))) AS pos FROM r),
merged AS (
  SELECT rid, any_value("timestamp") AS "timestamp", p.name AS name,
         min(pos) AS first_pos, arg_max(p.value, pos) AS last_value
  FROM pairs GROUP BY rid, p.name)
SELECT timezone('UTC', any_value("timestamp")) AS "timestamp",
       '{' || string_agg(name || '="' || replace(replace(replace(last_value, '\\', '\\\\'), '"', '\\"'), chr(10), '\\n') || '"', ','
                         ORDER BY first_pos) || '}' AS labels
FROM merged GROUP BY rid
"""
