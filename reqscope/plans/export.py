"""Export jobs: bulk-insert delivery of request rows and log-store pushes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqscope.operators.bodies import body_id, make_bodies, render_lines, render_streams
from reqscope.operators.logs import log_streams, stream_json
from reqscope.operators.requests import outcome
from reqscope.schemas import PACKETS, REQUEST_COLUMNS
from reqscope.sinks.delivery import deliver, insert_url, recorded_requests
from reqscope.sources import store
from reqscope.sources.jsonl import jsonl_lines
from reqscope.sources.packets import decode_packets, rejects

DEFAULT_BODY_BYTES = 8_000_000
DEFAULT_STREAMS_PER_BODY = 1000
PART_ROWS = 10_000
PUSH_BODY_SCHEMA = "struct<streams:array<struct<labels:string,entries:array<struct<ts:string,line:string>>>>>"


def push_bodies(streams: DataFrame, batch_key: str, limit: int = DEFAULT_STREAMS_PER_BODY) -> DataFrame:
    """Log streams wrapped into ``{"streams": [...]}`` bodies of at most ``limit`` streams."""
    bodies = make_bodies(stream_json(streams), batch_key, render_streams, max_items=limit)
    return bodies.select(body_id(F.col("body_key")).alias("body_id"), "body")


def deliver_log_streams(streams: DataFrame, transport, url: str, batch_key: str,
                        limit: int = DEFAULT_STREAMS_PER_BODY) -> dict:
    """POST log streams as JSON push bodies; raises when a post fails."""
    bodies = make_bodies(stream_json(streams), batch_key, render_streams, max_items=limit)
    return deliver(bodies, transport, url, "application/json")


def deliver_lines(requests: DataFrame, transport, sink_url: str, table: str, batch_key: str,
                  cap_bytes: int = DEFAULT_BODY_BYTES) -> dict:
    """POST request rows as bulk-insert JSON lines in bodies of at most ``cap_bytes``.

    Each body goes to the table store's URL with its insert statement; a
    body exceeds the cap only when it holds a single longer line.
    """
    items = jsonl_lines(requests).select(F.col("line").alias("item"))
    bodies = make_bodies(items, batch_key, render_lines, max_bytes=cap_bytes)
    return deliver(bodies, transport, insert_url(sink_url, table), "text/plain")


def _export(packets: DataFrame, feed: str, quarantine_root: str, batch_key: str, part_rows: int,
            send: Callable[[DataFrame], dict]) -> dict:
    """Decode one feed's packets, quarantine the rejects and ``send`` the request rows of the rest.

    Packets are dealt to tasks of about ``part_rows`` and ordered by their
    content, so a batch that runs again, on whatever cluster, cuts the same bodies.
    """
    own = packets.select(*PACKETS.fieldNames()).where(F.col("feed") == feed)
    parts = own.count() // part_rows + 1
    own = own.repartition(parts, "received_at", "payload").sortWithinPartitions("received_at", "payload")
    decoded = outcome(decode_packets(own, keep_payload=True)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        store.append_batch(rejects(decoded), quarantine_root, batch_key, time_col="received_at")
        return send(decoded.where(F.col("error").isNull()).select(*REQUEST_COLUMNS))
    finally:
        decoded.unpersist()


def log_export(packets: DataFrame, transport, url: str, quarantine_root: str, batch_key: str, feed: str = "php",
               limit: int = DEFAULT_STREAMS_PER_BODY, part_rows: int = PART_ROWS) -> dict:
    """Push the log streams of one feed's packets; rejected packets go to the quarantine."""
    return _export(packets, feed, quarantine_root, batch_key, part_rows,
                   lambda rows: deliver_log_streams(log_streams(rows), transport, url, batch_key, limit))


def insert_packets(packets: DataFrame, transport, sink_url: str, table: str, quarantine_root: str, batch_key: str,
                   feed: str = "php", cap_bytes: int = DEFAULT_BODY_BYTES, part_rows: int = PART_ROWS) -> dict:
    """Post one feed's packets to the table store as JSON lines; rejected packets go to the quarantine."""
    return _export(packets, feed, quarantine_root, batch_key, part_rows,
                   lambda rows: deliver_lines(rows, transport, sink_url, table, batch_key, cap_bytes))


def recorded_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Entries of the push bodies a recording transport received: body_id, labels, ts, line."""
    bodies = recorded_requests(spark, folder).select(
        body_id(F.col("key")).alias("body_id"), F.from_json("body", PUSH_BODY_SCHEMA).alias("b")
    )
    streams = bodies.select("body_id", F.explode("b.streams").alias("s"))
    entries = streams.select("body_id", F.col("s.labels").alias("labels"), F.explode("s.entries").alias("e"))
    return entries.select("body_id", "labels", F.col("e.ts").alias("ts"), F.col("e.line").alias("line"))


def recorded_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the bulk-insert bodies a recording transport received: body_id, statement, line."""
    recs = recorded_requests(spark, folder)
    statement = F.url_decode(F.try_parse_url(F.col("url"), F.lit("QUERY"), F.lit("query")))
    lines = recs.select(
        body_id(F.col("key")).alias("body_id"),
        statement.alias("statement"),
        F.explode(F.split(F.regexp_replace("body", "\n$", ""), "\n")).alias("line"),
    )
    return lines
