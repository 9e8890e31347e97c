"""Bulk-insert JSON lines: rendering request rows and loading them back.

A line is one JSON object with 19 keys in a fixed order; the nested tags and
timers travel as parallel arrays under dotted names.  Loading accepts the
shapes a sender produces when some timer has no tags: the per-timer tag
lists as an object keyed by position, or as a short array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reqscope.functions import format_utc
from reqscope.functions.text import JSON_KEEP_NULLS
from reqscope.schemas import REQUEST_COLUMNS

LINE_TIME = "yyyy-MM-dd HH:mm:ss"

# The keys of a line, in the order they are written.
LINE_KEYS = [
    "hostname", "server_name", "script_name", "doc_size", "mem_peak_usage", "req_time",
    "ru_utime", "ru_stime", "status", "memory_footprint", "schema", "tags.name", "tags.value",
    "timers.value", "timers.hit_count", "timers.tag_name", "timers.tag_value", "req_count", "timestamp",
]

_LIST_OF_LISTS = "array<array<string>>"
_BY_POSITION = "map<string,array<string>>"

LINE_SCHEMA = T.StructType(
    [
        T.StructField("hostname", T.StringType()),
        T.StructField("server_name", T.StringType()),
        T.StructField("script_name", T.StringType()),
        T.StructField("doc_size", T.DoubleType()),
        T.StructField("mem_peak_usage", T.LongType()),
        T.StructField("req_time", T.FloatType()),
        T.StructField("ru_utime", T.FloatType()),
        T.StructField("ru_stime", T.FloatType()),
        T.StructField("status", T.LongType()),
        T.StructField("memory_footprint", T.LongType()),
        T.StructField("schema", T.StringType()),
        T.StructField("tags.name", T.ArrayType(T.StringType())),
        T.StructField("tags.value", T.ArrayType(T.StringType())),
        T.StructField("timers.value", T.ArrayType(T.FloatType())),
        T.StructField("timers.hit_count", T.ArrayType(T.LongType())),
        # Either a list of lists or an object keyed by position: kept as JSON text.
        T.StructField("timers.tag_name", T.StringType()),
        T.StructField("timers.tag_value", T.StringType()),
        T.StructField("req_count", T.LongType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("_corrupt", T.StringType()),
    ]
)


def _field(name: str) -> Column:
    return F.col("j").getField(name)


def jsonl_lines(requests: DataFrame) -> DataFrame:
    """One bulk-insert JSON line per request row; a null is written as null."""
    c = F.col
    row = F.struct(
        c("hostname"),
        c("server_name"),
        c("script_name"),
        c("doc_size").cast("bigint").alias("doc_size"),
        c("mem_peak_usage"),
        c("req_time"),
        c("ru_utime"),
        c("ru_stime"),
        c("status"),
        c("memory_footprint"),
        c("schema"),
        c("tags").getField("name").alias("tags.name"),
        c("tags").getField("value").alias("tags.value"),
        c("timers").getField("value").alias("timers.value"),
        c("timers").getField("hit_count").alias("timers.hit_count"),
        c("timers").getField("tag_name").alias("timers.tag_name"),
        c("timers").getField("tag_value").alias("timers.tag_value"),
        c("req_count"),
        format_utc("timestamp", LINE_TIME).alias("timestamp"),
    )
    return requests.select(F.to_json(row, JSON_KEEP_NULLS).alias("line"))


def _tag_lists(raw: Column) -> Column:
    """Both readings of a per-timer tag-list field, parsed once per line."""
    return F.struct(
        F.ltrim(raw).startswith("{").alias("keyed"),
        F.from_json(raw, _LIST_OF_LISTS).alias("list"),
        F.from_json(raw, _BY_POSITION).alias("map"),
    )


def _per_timer(lists: Column, i: Column) -> Column:
    """Tag list of timer ``i``; a missing position gives an empty list."""
    picked = F.when(lists.getField("keyed"), F.element_at(lists.getField("map"), i.cast("string"))).otherwise(
        F.get(lists.getField("list"), i)
    )
    return F.coalesce(picked, F.array().cast("array<string>"))


def _parsed(lines: DataFrame) -> DataFrame:
    """Each line parsed once: its key list and its typed fields.

    The parse is produced through a one-element ``inline`` so that the
    filters on its result (accepted or rejected) stay above it; pushed
    below a plain projection, each reference would parse the line again.
    """
    strict = {"allowSingleQuotes": "false"}
    opts = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt", **strict}
    # In brackets, a line with text after its object, or with two objects, is no list of one.
    alone = F.size(F.from_json(F.concat(F.lit("["), F.col("line"), F.lit("]")), "array<string>", strict)) == 1
    once = F.struct(
        F.col("line").alias("line"),
        F.when(alone, F.json_object_keys("line")).alias("keys"),
        F.from_json("line", LINE_SCHEMA, opts).alias("j"),
    )
    return lines.select(F.inline(F.array(once)))


def _reason() -> Column:
    required = F.array(*[F.lit(k) for k in LINE_KEYS])
    names, values = _field("tags.name"), _field("tags.value")
    ts = F.try_to_timestamp(F.concat(_field("timestamp"), F.lit("Z")), F.lit(LINE_TIME + "X"))
    return (
        F.when(F.col("keys").isNull(), F.lit("not a json object"))
        .when(F.size(F.array_except(required, F.col("keys"))) > 0, F.lit("missing key"))
        .when(_field("_corrupt").isNotNull(), F.lit("bad value"))
        .when(F.coalesce(F.size(names), F.lit(0)) != F.coalesce(F.size(values), F.lit(0)), F.lit("tag length mismatch"))
        .when(_field("timestamp").isNotNull() & ts.isNull(), F.lit("bad timestamp"))
    )


def _rows(parsed: DataFrame) -> DataFrame:
    parsed = parsed.withColumn("tn", _tag_lists(_field("timers.tag_name"))).withColumn(
        "tv", _tag_lists(_field("timers.tag_value"))
    )
    names = F.coalesce(_field("tags.name"), F.array().cast("array<string>"))
    values = _field("tags.value")
    hits = F.coalesce(_field("timers.hit_count"), F.array().cast("array<bigint>"))
    tags = F.transform(names, lambda n, i: F.struct(n.alias("name"), F.get(values, i).alias("value")))
    timers = F.transform(
        hits,
        lambda h, i: F.struct(
            h.alias("hit_count"),
            F.get(_field("timers.value"), i).alias("value"),
            _per_timer(F.col("tn"), i).alias("tag_name"),
            _per_timer(F.col("tv"), i).alias("tag_value"),
        ),
    )
    ts = F.try_to_timestamp(F.concat(_field("timestamp"), F.lit("Z")), F.lit(LINE_TIME + "X"))
    cols = {
        "hostname": _field("hostname"),
        "server_name": _field("server_name"),
        "script_name": _field("script_name"),
        "req_time": _field("req_time"),
        "doc_size": _field("doc_size").cast("float"),
        "mem_peak_usage": _field("mem_peak_usage"),
        "status": _field("status"),
        "memory_footprint": _field("memory_footprint"),
        "schema": _field("schema"),
        "ru_utime": _field("ru_utime"),
        "ru_stime": _field("ru_stime"),
        "tags": tags,
        "timers": timers,
        "req_count": _field("req_count"),
        "timestamp": ts,
    }
    return parsed.select(*[cols[n].alias(n) for n in REQUEST_COLUMNS])


def load_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split bulk-insert lines into typed request rows and rejected lines.

    Blank lines are skipped.  Returns (rows, rejects) where rejects has
    ``line`` and ``reason``.
    """
    nonblank = lines.where(~F.col("line").rlike(r"^\s*$"))
    checked = _parsed(nonblank).withColumn("reason", _reason())
    rows = _rows(checked.where(F.col("reason").isNull()))
    rejected = checked.where(F.col("reason").isNotNull()).select("line", "reason")
    return rows, rejected
