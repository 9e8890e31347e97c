"""Ingest jobs: from landed packets to stored rows and report partials.

One batch of packets (a file, a landing folder, or one streaming
micro-batch) is decoded once, validated, and fanned out:

* php feed: raw request rows, minute report rows and daily tag report rows,
  plus a quarantine of rejected packets;
* nginx feed: only the per-minute path report, plus the quarantine.

Every output is written as the batch's own partitions (see
``reqscope.sources.store``), so running a batch again leaves the stored
result unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqscope.functions import hour_bucket
from reqscope.operators.joins import broadcast_if_small
from reqscope.operators.reports import merge_minute_partials, merge_tag_partials, minute_report, path_report, tag_report
from reqscope.operators.requests import outcome
from reqscope.operators.sketches import LATENCY_REPORT, latency_by_grain, latency_report
from reqscope.plans import catalog
from reqscope.schemas import DIMS, MINUTE_REPORT, PACKETS, PROMOTED_TAGS, REJECTS, REQUEST_COLUMNS, REQUESTS, TAG_REPORT
from reqscope.sources import store
from reqscope.sources.jsonl import load_lines
from reqscope.sources.packets import decode_packets, rejects


# Packets that were stored, by hour of arrival (Unix seconds) and batch.
SEEN = "received_at timestamp, digest string, hour long, batch string"


@dataclass(frozen=True)
class FeedStore:
    """Folders of one feed's stored tables below a store root, and the database that shows them to SQL users, if any."""

    root: str
    feed: str = "php"
    database: str | None = None

    @property
    def raw(self) -> str:
        return f"{self.root}/{self.feed}_requests"

    @property
    def minute(self) -> str:
        return f"{self.root}/{self.feed}_minute_report"

    @property
    def tags(self) -> str:
        return f"{self.root}/{self.feed}_tag_report"

    @property
    def seen(self) -> str:
        return f"{self.root}/{self.feed}_seen_packets"

    @property
    def latency(self) -> str:
        return f"{self.root}/{self.feed}_latency_report"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/{self.feed}_quarantine"


def spread(df: DataFrame) -> DataFrame:
    """Give a CPU-heavy step (packet decoding, JSON parsing) at least one task per core.

    Large inputs already arrive in many splits and are left alone; only an
    input with fewer splits than the cluster's default parallelism (a single
    small file) is redistributed, which costs one small round-robin shuffle.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def _feed(packets: DataFrame, feed: str) -> DataFrame:
    return packets.select(*PACKETS.fieldNames()).where(F.col("feed") == feed)


def ingest_php_batch(packets: DataFrame, target: FeedStore, batch_key: str) -> None:
    """Decode one batch of php packets and write raw rows, reports and rejects.

    The decoded batch is cached in its compact form (request columns and
    rejects, no dictionary arrays) while the raw rows and the quarantine are
    written; the reports then read the stored rows back.
    """
    spark = packets.sparkSession
    messages = decode_packets(spread(_feed(packets, target.feed)), keep_payload=True)
    decoded = outcome(messages).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        store.append_batch(decoded.where(F.col("error").isNull()).select(*REQUEST_COLUMNS), target.raw, batch_key)
        store.append_batch(rejects(decoded), target.quarantine, batch_key, time_col="received_at")
    finally:
        decoded.unpersist()
    written = store.read_batch(spark, target.raw, REQUESTS, batch_key)
    store.append_batch(minute_report(written), target.minute, batch_key, sort_cols=DIMS)
    store.append_batch(tag_report(written), target.tags, batch_key, sort_cols=DIMS + PROMOTED_TAGS)
    _show(spark, target, batch_key)


def _show(spark: SparkSession, target: FeedStore, batch_key: str) -> None:
    if target.database:
        catalog.show_batch(spark, target.root, target.database, target.feed, batch_key)


def ingest_nginx_batch(packets: DataFrame, target: FeedStore, batch_key: str) -> None:
    """Decode one batch of nginx packets and write path report rows and rejects.

    Raw rows are never stored: the decoded batch (scalar measures only) feeds
    the report directly.
    """
    messages = decode_packets(spread(_feed(packets, target.feed)), keep_payload=True)
    decoded = outcome(messages, nested=False).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        store.append_batch(path_report(decoded.where(F.col("error").isNull())), target.minute, batch_key, sort_cols=DIMS)
        store.append_batch(rejects(decoded), target.quarantine, batch_key, time_col="received_at")
    finally:
        decoded.unpersist()
    _show(packets.sparkSession, target, batch_key)


def drop_repeats(packets: DataFrame, target: FeedStore, batch_key: str) -> DataFrame:
    """The feed's packets that no other batch has stored, each once; remembers them as those of this batch.

    Copies of a packet have the same arrival time, so digests are kept by hour
    of arrival, and a batch is compared with the hours it has itself, however
    long ago they were.  No packet is too old to be stored or to be recognised.
    The same batch run again finds the same packets new.  The result is cached;
    the caller frees it.
    """
    spark = packets.sparkSession
    own = _feed(packets, target.feed).withColumn("digest", F.sha2("payload", 256)).dropDuplicates(["received_at", "digest"])
    own = own.withColumn("hour", hour_bucket("received_at").cast("long"))
    hours = [r.hour for r in own.select("hour").distinct().collect()]
    try:
        seen = spark.read.schema(SEEN).parquet(target.seen).where(F.col("hour").isin(hours) & (F.col("batch") != batch_key))
        own = own.join(seen.select("hour", "received_at", "digest"), ["hour", "received_at", "digest"], "left_anti")
    except AnalysisException:
        pass  # the first batch: nothing is remembered yet
    own = own.persist(StorageLevel.MEMORY_AND_DISK)
    digests = own.select("received_at", "digest", "hour", F.lit(batch_key).alias("batch"))
    writer = digests.repartition("hour").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("hour", "batch").parquet(target.seen)
    return own


def stored_requests(spark: SparkSession, target: FeedStore, start: str | None = None, end: str | None = None) -> DataFrame:
    """The stored raw rows of a feed, optionally within [start, end)."""
    return store.read_table(spark, target.raw, REQUESTS, start, end)


def stored_minute_report(spark: SparkSession, target: FeedStore) -> DataFrame:
    """The stored minute (or path) report, merged to one row per key."""
    return merge_minute_partials(store.read_table(spark, target.minute, MINUTE_REPORT))


def stored_tag_report(spark: SparkSession, target: FeedStore) -> DataFrame:
    """The stored daily tag report, merged to one row per key."""
    return merge_tag_partials(store.read_table(spark, target.tags, TAG_REPORT))


def add_latency_report(requests: DataFrame, target: FeedStore, batch_key: str) -> None:
    """Store one batch's sketches of request times and scripts; the same batch stored again is replaced."""
    store.append_batch(latency_report(requests), target.latency, batch_key)


def stored_latency(spark: SparkSession, target: FeedStore) -> DataFrame:
    """Percentiles and distinct scripts per server and hour, day and month, from the stored sketches alone."""
    return latency_by_grain(store.read_table(spark, target.latency, LATENCY_REPORT))


def stored_quarantine(spark: SparkSession, target: FeedStore) -> DataFrame:
    """The stored quarantine of a feed."""
    return store.read_table(spark, target.quarantine, REJECTS, time_col="received_at")


def php_feed_ingest(spark: SparkSession, packets: DataFrame, root: str, batch_key: str) -> DataFrame:
    """Ingest the php feed of ``packets`` into ``root``; return the stored raw rows."""
    target = FeedStore(root, "php")
    ingest_php_batch(packets, target, batch_key)
    return stored_requests(spark, target)


def nginx_path_feed(spark: SparkSession, packets: DataFrame, root: str, batch_key: str) -> DataFrame:
    """Ingest the nginx feed of ``packets`` into ``root``; return the merged path report."""
    target = FeedStore(root, "nginx")
    ingest_nginx_batch(packets, target, batch_key)
    return stored_minute_report(spark, target)


def load_bulk_lines(spark: SparkSession, lines: DataFrame, root: str, batch_key: str) -> DataFrame:
    """Load bulk-insert JSON lines into the raw table at ``<root>/requests``; return it.

    Rejected lines go to ``<root>/rejected_lines`` with their reason.  Both
    outputs replace only this batch's partitions, so a rerun changes nothing.
    """
    rows, rejected = load_lines(spread(lines))
    store.append_batch(rows, f"{root}/requests", batch_key)
    (
        rejected.withColumn("batch", F.lit(batch_key))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(f"{root}/rejected_lines")
    )
    return store.read_table(spark, f"{root}/requests", REQUESTS)


def route_feeds(packets: DataFrame, feeds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Attach each packet's feed configuration; split off unknown feeds.

    ``feeds`` is the small configuration table (one row per listener); it is
    joined by exact feed name.  Returns (routed, quarantined).
    """
    config = broadcast_if_small(feeds.select("feed", "target_table", "flush_seconds", "stores_raw"))
    routed = packets.join(config, "feed", "inner").select(
        "feed", "received_at", "payload", "target_table", "flush_seconds", "stores_raw"
    )
    unknown = packets.join(config.select("feed"), "feed", "left_anti").select(
        "feed", "received_at", "payload", F.lit("unknown feed").alias("reason")
    )
    return routed, unknown


# Reference SQL (DuckDB, over ``packets`` and ``feeds``): routed packets.
FEED_ROUTING_SQL = """
SELECT p.feed, timezone('UTC', p.received_at) AS received_at, p.payload, f.target_table, f.flush_seconds, f.stores_raw
FROM packets p JOIN feeds f ON p.feed = f.feed
"""


def ingest_routed(spark: SparkSession, packets: DataFrame, feeds: DataFrame, root: str, batch_key: str) -> dict[str, str]:
    """Route packets by the feed configuration and ingest each feed by its own job.

    A feed that keeps raw rows gets the full fan-out (raw rows, minute and
    tag reports); one that does not gets only the folded path report.  Feeds
    without a target table (the log export) are left to the export job, and
    packets of unknown feeds go to ``<root>/unknown_feeds``.  Returns the
    job run per feed.
    """
    routed, unknown = route_feeds(packets, feeds)
    store.append_batch(unknown, f"{root}/unknown_feeds", batch_key, time_col="received_at")
    config = feeds.where(F.col("target_table") != "").select("feed", "stores_raw").collect()
    jobs = {}
    for row in config:
        target = FeedStore(root, row["feed"])
        if row["stores_raw"]:
            ingest_php_batch(routed, target, batch_key)
            jobs[row["feed"]] = "raw rows and reports"
        else:
            ingest_nginx_batch(routed, target, batch_key)
            jobs[row["feed"]] = "path report"
    return jobs
