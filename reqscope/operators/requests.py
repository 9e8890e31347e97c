"""From decoded messages to typed request rows, and views of their nested parts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqscope.functions import default_req_count, resolve_tags, resolve_timers, second_bucket, tag_lookup
from reqscope.schemas import DIMS, PROMOTED_TAGS, REQUEST_COLUMNS


def request_columns(nested: bool = True) -> list[F.Column]:
    """Request-row columns computed from accepted message columns, in table order.

    Without ``nested`` the tags and timers are left out (for jobs that only
    aggregate the scalar measures).
    """
    c = F.col
    columns = [
        c("hostname"),
        c("server_name"),
        c("script_name"),
        c("request_time").alias("req_time"),
        c("document_size").cast("float").alias("doc_size"),
        c("memory_peak").alias("mem_peak_usage"),
        c("status"),
        c("memory_footprint"),
        c("schema"),
        c("ru_utime"),
        c("ru_stime"),
        resolve_tags(c("dictionary"), c("tag_name"), c("tag_value")).alias("tags"),
        resolve_timers(
            c("dictionary"),
            c("timer_hit_count"),
            c("timer_value"),
            c("timer_tag_count"),
            c("timer_tag_name"),
            c("timer_tag_value"),
        ).alias("timers"),
        default_req_count(c("request_count")).alias("req_count"),
        second_bucket(c("received_at")).alias("timestamp"),
    ]
    if not nested:
        columns = [col for col, name in zip(columns, REQUEST_COLUMNS) if name not in ("tags", "timers")]
    return columns


def to_requests(messages: DataFrame, keep_feed: bool = False) -> DataFrame:
    """One typed request row per accepted message, in the stored table's order."""
    extra = [F.col("feed")] if keep_feed else []
    return messages.where(F.col("error").isNull()).select(*extra, *request_columns())


def outcome(messages: DataFrame, nested: bool = True) -> DataFrame:
    """Per packet: feed, arrival, payload and error, and the request columns.

    The compact form of a decoded batch that ingest jobs cache: it holds the
    finished request columns (null for rejected packets) instead of the
    dictionary and id arrays.  ``messages`` is decoded with ``keep_payload``.
    """
    return messages.select("feed", "received_at", "payload", "error", *request_columns(nested))


def request_tags(messages: DataFrame) -> DataFrame:
    """One row per request tag of each accepted message, 1-based position."""
    c = F.col
    rows = messages.where(c("error").isNull()).select(
        "feed", "received_at", resolve_tags(c("dictionary"), c("tag_name"), c("tag_value")).alias("tags")
    )
    return rows.select("feed", "received_at", F.posexplode("tags").alias("pos", "tag")).select(
        "feed",
        "received_at",
        (c("pos") + 1).cast("int").alias("position"),
        c("tag.name").alias("name"),
        c("tag.value").alias("value"),
    )


def request_timers(messages: DataFrame) -> DataFrame:
    """One row per timer of each accepted message, with resolved tag lists."""
    c = F.col
    rows = messages.where(c("error").isNull()).select(
        "feed",
        "received_at",
        resolve_timers(
            c("dictionary"),
            c("timer_hit_count"),
            c("timer_value"),
            c("timer_tag_count"),
            c("timer_tag_name"),
            c("timer_tag_value"),
        ).alias("timers"),
    )
    return rows.select("feed", "received_at", F.posexplode("timers").alias("pos", "t")).select(
        "feed",
        "received_at",
        (c("pos") + 1).cast("int").alias("position"),
        c("t.hit_count").alias("hit_count"),
        c("t.value").alias("value"),
        c("t.tag_name").alias("tag_name"),
        c("t.tag_value").alias("tag_value"),
    )


def promote_tags(requests: DataFrame, names: list[str] = PROMOTED_TAGS) -> DataFrame:
    """Add one column per tag name: the first such tag's value, or ''."""
    return requests.withColumns({n: tag_lookup(F.col("tags"), n) for n in names})


def promoted_tags(requests: DataFrame) -> DataFrame:
    """Dimensions, timestamp and the promoted os, country and http_host tags."""
    return promote_tags(requests).select(*DIMS, "timestamp", *PROMOTED_TAGS)


def conform(requests: DataFrame) -> DataFrame:
    """Select the stored request columns in table order."""
    return requests.select(*REQUEST_COLUMNS)


# Reference SQL (DuckDB, over the stored request rows as ``request_rows``).
PROMOTED_TAGS_SQL = """
SELECT hostname, server_name, script_name, status, schema, timezone('UTC', "timestamp") AS "timestamp",
       coalesce(list_filter(tags, lambda t: t.name = 'os')[1].value, '') AS os,
       coalesce(list_filter(tags, lambda t: t.name = 'country')[1].value, '') AS country,
       coalesce(list_filter(tags, lambda t: t.name = 'http_host')[1].value, '') AS http_host
FROM request_rows
"""
