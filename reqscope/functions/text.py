"""Label strings and JSON lines of the log export."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reqscope.schemas import DIMS

JSON_KEEP_NULLS = {"ignoreNullFields": "false"}


def merge_labels(dims: list[Column], tags: Column) -> Column:
    """Dimensions overlaid with tags: later values win, first positions stay.

    ``dims`` are the dimension columns in label order, named by their alias
    in ``DIMS`` order.  Names compare exactly.
    """
    pairs = F.concat(
        F.array(*[F.struct(F.lit(n).alias("name"), d.cast("string").alias("value")) for n, d in zip(DIMS, dims)]),
        F.coalesce(tags, F.array().cast("array<struct<name:string,value:string>>")),
    )
    names = F.array_distinct(pairs.getField("name"))
    merged = F.transform(names, lambda n: F.element_at(F.filter(pairs, lambda p: p.getField("name") == n), -1))
    # Most rows repeat no name; only the others need the overlay.
    return F.when(F.size(names) == F.size(pairs), pairs).otherwise(merged)


def escape_label_value(value: Column) -> Column:
    """Escape backslash, double quote and line feed in a label value."""
    v = F.replace(value, F.lit("\\"), F.lit("\\\\"))
    v = F.replace(v, F.lit('"'), F.lit('\\"'))
    return F.replace(v, F.lit("\n"), F.lit("\\n"))


def label_string(labels: Column) -> Column:
    """Render ``{a="x",b="y"}`` in label order, without spaces or sorting."""
    parts = F.transform(
        labels,
        lambda p: F.concat(p.getField("name"), F.lit('="'), escape_label_value(p.getField("value")), F.lit('"')),
    )
    return F.concat(F.lit("{"), F.array_join(parts, ","), F.lit("}"))


def timers_json(timers: Column) -> Column:
    """JSON object of the timers' four parallel arrays."""
    return F.to_json(
        F.struct(
            timers.getField("value").alias("value"),
            timers.getField("hit_count").alias("hit_count"),
            timers.getField("tag_name").alias("tag_name"),
            timers.getField("tag_value").alias("tag_value"),
        ),
        JSON_KEEP_NULLS,
    )


def log_line(doc_size: Column, mem_peak_usage: Column, req_time: Column, ru_utime: Column,
             ru_stime: Column, memory_footprint: Column, req_count: Column, timers: Column) -> Column:
    """JSON line of a log entry: the measures, then the timers JSON as a string.

    A null memory footprint is written as null; ``timers`` appears only when
    the request has timers.
    """
    measures = [
        doc_size.cast("bigint").alias("doc_size"),
        mem_peak_usage.alias("mem_peak_usage"),
        req_time.alias("req_time"),
        ru_utime.alias("ru_utime"),
        ru_stime.alias("ru_stime"),
        memory_footprint.alias("memory_footprint"),
        req_count.alias("req_count"),
    ]
    with_timers = F.to_json(F.struct(*measures, timers_json(timers).alias("timers")), JSON_KEEP_NULLS)
    without = F.to_json(F.struct(*measures), JSON_KEEP_NULLS)
    return F.when(F.size(timers) > 0, with_timers).otherwise(without)
