"""Declared schemas of every table the jobs read or write.

Readers always pass one of these, so no job infers a schema from data.
"""

from __future__ import annotations

from pyspark.sql import types as T

DIMS = ["hostname", "server_name", "script_name", "status", "schema"]
"""Report dimensions: host, virtual server, script path, HTTP status, scheme."""

PROMOTED_TAGS = ["os", "country", "http_host"]
"""Request tags that the daily tag report turns into columns."""

PACKETS = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.BinaryType()),
    ]
)

_LONGS = T.ArrayType(T.LongType())
_FLOATS = T.ArrayType(T.FloatType())
_STRINGS = T.ArrayType(T.StringType())

# Decoded message fields, in wire-field order, with their Spark types.
MESSAGE_FIELDS = T.StructType(
    [
        T.StructField("hostname", T.StringType()),
        T.StructField("server_name", T.StringType()),
        T.StructField("script_name", T.StringType()),
        T.StructField("request_count", T.LongType()),
        T.StructField("document_size", T.LongType()),
        T.StructField("memory_peak", T.LongType()),
        T.StructField("request_time", T.FloatType()),
        T.StructField("ru_utime", T.FloatType()),
        T.StructField("ru_stime", T.FloatType()),
        T.StructField("timer_hit_count", _LONGS),
        T.StructField("timer_value", _FLOATS),
        T.StructField("timer_tag_count", _LONGS),
        T.StructField("timer_tag_name", _LONGS),
        T.StructField("timer_tag_value", _LONGS),
        T.StructField("dictionary", _STRINGS),
        T.StructField("status", T.LongType()),
        T.StructField("memory_footprint", T.LongType()),
        T.StructField("schema", T.StringType()),
        T.StructField("tag_name", _LONGS),
        T.StructField("tag_value", _LONGS),
    ]
)

MESSAGES = T.StructType(
    [PACKETS["feed"], PACKETS["received_at"]] + list(MESSAGE_FIELDS.fields) + [T.StructField("error", T.StringType())]
)

TAG = T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())])

TIMER = T.StructType(
    [
        T.StructField("hit_count", T.LongType()),
        T.StructField("value", T.FloatType()),
        T.StructField("tag_name", _STRINGS),
        T.StructField("tag_value", _STRINGS),
    ]
)

REQUESTS = T.StructType(
    [
        T.StructField("hostname", T.StringType()),
        T.StructField("server_name", T.StringType()),
        T.StructField("script_name", T.StringType()),
        T.StructField("req_time", T.FloatType()),
        T.StructField("doc_size", T.FloatType()),
        T.StructField("mem_peak_usage", T.LongType()),
        T.StructField("status", T.LongType()),
        T.StructField("memory_footprint", T.LongType()),
        T.StructField("schema", T.StringType()),
        T.StructField("ru_utime", T.FloatType()),
        T.StructField("ru_stime", T.FloatType()),
        T.StructField("tags", T.ArrayType(TAG)),
        T.StructField("timers", T.ArrayType(TIMER)),
        T.StructField("req_count", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)
REQUEST_COLUMNS = REQUESTS.fieldNames()

MINUTE_REPORT = T.StructType(
    [
        T.StructField("hostname", T.StringType()),
        T.StructField("server_name", T.StringType()),
        T.StructField("script_name", T.StringType()),
        T.StructField("status", T.LongType()),
        T.StructField("schema", T.StringType()),
        T.StructField("req_count", T.LongType()),
        T.StructField("req_time_sum", T.DoubleType()),
        T.StructField("ru_utime_sum", T.DoubleType()),
        T.StructField("ru_stime_sum", T.DoubleType()),
        T.StructField("doc_size_sum", T.DoubleType()),
        T.StructField("req_time_max", T.FloatType()),
        T.StructField("ru_utime_max", T.FloatType()),
        T.StructField("ru_stime_max", T.FloatType()),
        T.StructField("doc_size_max", T.FloatType()),
        T.StructField("mem_peak_usage_max", T.LongType()),
        T.StructField("memory_footprint_max", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)
MINUTE_REPORT_COLUMNS = MINUTE_REPORT.fieldNames()
SUM_MEASURES = ["req_count", "req_time_sum", "ru_utime_sum", "ru_stime_sum", "doc_size_sum"]
MAX_MEASURES = [
    "req_time_max",
    "ru_utime_max",
    "ru_stime_max",
    "doc_size_max",
    "mem_peak_usage_max",
    "memory_footprint_max",
]

TAG_REPORT = T.StructType(
    [
        T.StructField("hostname", T.StringType()),
        T.StructField("server_name", T.StringType()),
        T.StructField("script_name", T.StringType()),
        T.StructField("status", T.LongType()),
        T.StructField("schema", T.StringType()),
        T.StructField("os", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("http_host", T.StringType()),
        T.StructField("req_count", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)
TAG_REPORT_COLUMNS = TAG_REPORT.fieldNames()

REPORT_PARTIALS = T.StructType(
    list(MINUTE_REPORT.fields)
    + [T.StructField("feed", T.StringType()), T.StructField("flush_id", T.LongType())]
)
TAG_PARTIALS = T.StructType(list(TAG_REPORT.fields) + [T.StructField("flush_id", T.LongType())])

COMPACTED_BATCHES = T.StructType(
    [
        T.StructField("flush_id", T.LongType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("compacted_at", T.TimestampType()),
    ]
)

FEEDS = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("listen_host", T.StringType()),
        T.StructField("listen_port", T.IntegerType()),
        T.StructField("sink_url", T.StringType()),
        T.StructField("target_table", T.StringType()),
        T.StructField("flush_seconds", T.IntegerType()),
        T.StructField("stores_raw", T.BooleanType()),
    ]
)

REQUEST_LINES = T.StructType([T.StructField("line", T.StringType())])

LOG_STREAMS = T.StructType(
    [
        T.StructField("labels", T.StringType()),
        T.StructField(
            "entries",
            T.ArrayType(T.StructType([T.StructField("ts", T.StringType()), T.StructField("line", T.StringType())])),
        ),
    ]
)

REJECTS = T.StructType(list(PACKETS.fields) + [T.StructField("reason", T.StringType())])
