"""Column expressions shared by batch and streaming jobs.

Each function maps Columns to a Column and stays inside the JVM, so Catalyst
can push, prune and code-generate around it.
"""

from reqscope.functions.nested import resolve_tags, resolve_timers, tag_lookup
from reqscope.functions.paths import is_nested_file, normalize_path
from reqscope.functions.text import label_string, log_line, merge_labels, timers_json
from reqscope.functions.time import (
    day_bucket,
    format_utc,
    hour_bucket,
    minute_bucket,
    month_key,
    second_bucket,
)
from reqscope.functions.values import default_req_count

__all__ = [
    "day_bucket",
    "default_req_count",
    "format_utc",
    "hour_bucket",
    "is_nested_file",
    "label_string",
    "log_line",
    "merge_labels",
    "minute_bucket",
    "month_key",
    "normalize_path",
    "resolve_tags",
    "resolve_timers",
    "second_bucket",
    "tag_lookup",
    "timers_json",
]
