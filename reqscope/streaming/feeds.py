"""Restartable streams of micro-batches over landed packet files.

Each feed is one streaming query with its own checkpoint.  A micro-batch
runs the same batch job as the batch ingest, keyed by the batch id, so a
micro-batch that runs twice (after a failure between writing and
committing) replaces its own partitions instead of adding to them, and a
restart from the checkpoint resumes with the next unprocessed files.  No
state store is used and no row is dropped for being late: report rows are
per-batch partials that readers merge.

Empty micro-batches write and post nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reqscope.operators.reports import minute_measures
from reqscope.operators.requests import to_requests
from reqscope.plans import export, ingest
from reqscope.schemas import DIMS, MINUTE_REPORT_COLUMNS
from reqscope.sources.packets import decode_packets, read_packets

DEFAULT_TRIGGER_SECONDS = 60


def batch_key(name: str, batch_id: int) -> str:
    """The stored batch key of a stream's micro-batch."""
    return f"{name}-{batch_id:012d}"


def _start(stream: DataFrame, handler, checkpoint: str, trigger_seconds: int, available_now: bool, name: str) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def php_feed_writer(root: str, name: str = "php", database: str | None = None, repeats: bool = True):
    """The micro-batch function of the php stream: raw rows, both reports, rejects.

    Without ``repeats``, a packet that landed before, in whatever batch, is left out.
    """
    target = ingest.FeedStore(root, "php", database)

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        key = batch_key(name, batch_id)
        if repeats:
            ingest.ingest_php_batch(batch, target, key)
            return
        packets = ingest.drop_repeats(batch, target, key)
        try:
            ingest.ingest_php_batch(packets, target, key)
        finally:
            packets.unpersist()

    return write


def nginx_feed_writer(root: str, name: str = "nginx", database: str | None = None):
    """The micro-batch function of the nginx stream: path report rows and rejects only."""
    target = ingest.FeedStore(root, "nginx", database)

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        ingest.ingest_nginx_batch(batch, target, batch_key(name, batch_id))

    return write


def routed_feed_writer(feeds: DataFrame, root: str, name: str = "routed"):
    """The micro-batch function of the routed stream: every configured feed from one read."""
    config = feeds.collect()

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        packets = batch.persist()
        try:
            spark = batch.sparkSession
            ingest.ingest_routed(spark, packets, spark.createDataFrame(config, feeds.schema), root,
                                 batch_key(name, batch_id))
        finally:
            packets.unpersist()

    return write


def log_export_writer(transport, url: str, quarantine_root: str, feed: str = "php", name: str = "logs",
                      limit: int = export.DEFAULT_STREAMS_PER_BODY):
    """The micro-batch function of the log stream: push bodies of the batch's entries."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        export.log_export(batch, transport, url, quarantine_root, batch_key(name, batch_id), feed, limit)

    return write


def php_feed_stream(spark: SparkSession, landing: str, root: str, checkpoint: str,
                    trigger_seconds: int = DEFAULT_TRIGGER_SECONDS, available_now: bool = False,
                    max_files_per_trigger: int | None = None, database: str | None = None,
                    repeats: bool = True) -> StreamingQuery:
    """Start the php ingest stream over ``landing`` into the store at ``root``."""
    stream = read_packets(spark, landing, streaming=True, max_files_per_trigger=max_files_per_trigger)
    return _start(stream, php_feed_writer(root, database=database, repeats=repeats), checkpoint, trigger_seconds, available_now, None)


def nginx_feed_stream(spark: SparkSession, landing: str, root: str, checkpoint: str,
                      trigger_seconds: int = DEFAULT_TRIGGER_SECONDS, available_now: bool = False,
                      max_files_per_trigger: int | None = None, database: str | None = None) -> StreamingQuery:
    """Start the nginx path-report stream over ``landing`` into the store at ``root``."""
    stream = read_packets(spark, landing, streaming=True, max_files_per_trigger=max_files_per_trigger)
    return _start(stream, nginx_feed_writer(root, database=database), checkpoint, trigger_seconds, available_now, None)


def routed_feed_stream(spark: SparkSession, landing: str, feeds: DataFrame, root: str, checkpoint: str,
                       trigger_seconds: int = DEFAULT_TRIGGER_SECONDS, available_now: bool = False,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start one stream that routes landed packets to every configured feed.

    Each micro-batch is read once and cached while the feed jobs run: raw
    rows and both reports for feeds that keep raw rows, the path report for
    the others, and a quarantine of unknown feeds.  ``feeds`` is the small
    configuration table, read once when the stream starts.
    """
    stream = read_packets(spark, landing, streaming=True, max_files_per_trigger=max_files_per_trigger)
    return _start(stream, routed_feed_writer(feeds, root), checkpoint, trigger_seconds, available_now, None)


def log_export_stream(spark: SparkSession, landing: str, transport, url: str, quarantine_root: str, checkpoint: str,
                      trigger_seconds: int = DEFAULT_TRIGGER_SECONDS, available_now: bool = False,
                      max_files_per_trigger: int | None = None, feed: str = "php") -> StreamingQuery:
    """Start the log export stream over ``landing``, posting through ``transport``."""
    stream = read_packets(spark, landing, streaming=True, max_files_per_trigger=max_files_per_trigger)
    handler = log_export_writer(transport, url, quarantine_root, feed)
    return _start(stream, handler, checkpoint, trigger_seconds, available_now, None)


def bulk_insert_writer(transport, sink_url: str, table: str, quarantine_root: str, feed: str, name: str = "insert"):
    """The micro-batch function of a bulk-insert stream: JSON lines of the batch's requests."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        export.insert_packets(batch, transport, sink_url, table, quarantine_root, batch_key(name, batch_id), feed)

    return write


def feed_folder(root: str, feed: str, table: str) -> str:
    """The folder below ``root`` for one feed and its target table, whatever characters their names hold."""
    return f"{root}/{quote(feed, safe='')}/{quote(table, safe='')}"


def insert_targets(feeds: DataFrame) -> list[tuple[str, str, str, int]]:
    """(feed, target table, sink URL, flush period in seconds) of every feed that has a target table."""
    rows = feeds.where("feed is not null and target_table != ''").groupBy("feed", "target_table").agg(
        F.min("sink_url").alias("sink_url"), F.coalesce(F.min("flush_seconds"), F.lit(DEFAULT_TRIGGER_SECONDS)).alias("seconds")
    )
    return [tuple(r) for r in rows.orderBy("feed", "target_table").collect()]


def bulk_insert_streams(spark: SparkSession, landing: str, feeds: DataFrame, transport: Callable[[str, str], object],
                        quarantine: str, checkpoint: str, available_now: bool = False,
                        max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start a stream for every configured feed that posts its requests to its own table.

    Each stream posts on the feed's own flush period, keeps its own
    checkpoint, and stops when a post fails; a restart repeats whole bodies
    and loses none.  ``transport`` gives the transport for a feed and table.
    ``feeds`` is the small configuration table, read once at the start.
    """
    started = []
    for feed, table, sink_url, seconds in insert_targets(feeds):
        stream = read_packets(spark, landing, streaming=True, max_files_per_trigger=max_files_per_trigger)
        handler = bulk_insert_writer(transport(feed, table), sink_url, table, feed_folder(quarantine, feed, table), feed)
        started.append(_start(stream, handler, feed_folder(checkpoint, feed, table), seconds, available_now, None))
    return started


def watermarked_minute_report(spark: SparkSession, landing: str, output: str, checkpoint: str,
                              lateness: str = "10 minutes", feed: str = "php",
                              trigger_seconds: int = DEFAULT_TRIGGER_SECONDS, available_now: bool = False,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """A minute report that emits each minute once, after a lateness watermark.

    Unlike the partial-row reports, this keeps per-minute state in the state
    store and appends a final row per key when the watermark passes the end
    of the minute; rows arriving after that are dropped.  Output is Parquet
    at ``output``.
    """
    packets = read_packets(spark, landing, streaming=True, max_files_per_trigger=max_files_per_trigger)
    requests = to_requests(decode_packets(packets.where(F.col("feed") == feed)))
    windowed = (
        requests.withWatermark("timestamp", lateness)
        .groupBy(*DIMS, F.window("timestamp", "1 minute").alias("w"))
        .agg(*minute_measures())
        .withColumn("timestamp", F.col("w.start"))
        .select(*MINUTE_REPORT_COLUMNS)
    )
    writer = windowed.writeStream.outputMode("append").format("parquet").option("path", output).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()
