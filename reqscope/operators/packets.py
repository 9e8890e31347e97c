"""Queries over landed packets and the request rows decoded from them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reqscope.functions import day_bucket, hour_bucket, minute_bucket, normalize_path
from reqscope.functions.time import HOUR, MINUTE
from reqscope.operators.analytics import top_k
from reqscope.session import ensure_checkpoint_dir


def feed_volume_per_minute(messages: DataFrame) -> DataFrame:
    """Per feed and arrival minute: packets, accepted, rejected and payload bytes.

    ``messages`` is ``decode_packets(..., keep_payload=True)`` with the
    payload length in ``payload_bytes``.
    """
    m = messages.select("feed", minute_bucket("received_at").alias("minute"), "error", "payload_bytes")
    return m.groupBy("feed", "minute").agg(
        F.count("*").alias("packets"),
        F.sum(F.when(F.col("error").isNull(), 1).otherwise(0)).cast("bigint").alias("accepted"),
        F.sum(F.when(F.col("error").isNotNull(), 1).otherwise(0)).cast("bigint").alias("rejected"),
        F.sum("payload_bytes").cast("bigint").alias("bytes"),
    )


def repeated_packets(packets: DataFrame) -> DataFrame:
    """Packets that landed more than once, byte for byte, with their copy count."""
    counted = packets.groupBy("feed", "received_at", "payload").agg(F.count("*").alias("copies"))
    return counted.where(F.col("copies") > 1)


def dedupe_packets(packets: DataFrame) -> DataFrame:
    """One row per distinct (feed, received_at, payload)."""
    return packets.select("feed", "received_at", "payload").dropDuplicates()


def peak_concurrency(messages: DataFrame) -> DataFrame:
    """Per host and hour, the most requests that ran at the same time, and since when.

    ``messages`` are accepted packets, each a request that ended when it
    arrived.  Starts and ends are summed per moment, then per minute, so no
    window holds more than a minute of one host.
    """
    end, taken = F.unix_micros("received_at"), F.col("request_time").cast("double") * 1_000_000
    # A time that is not a number counts as greater than all others.
    timed = messages.where((taken >= 1) & (taken < end + 1)).select("hostname", (end - F.floor(taken)).alias("start"), end.alias("end"))
    hours = timed.withColumn("hour", F.explode(F.sequence(F.floor(F.col("start") / HOUR), F.floor((F.col("end") - 1) / HOUR))))
    begins = F.struct(F.greatest("start", F.col("hour") * HOUR).alias("at"), F.lit(1).alias("change"))
    ends = F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))
    key = ["hostname", "hour"]
    changes = hours.select(*key, F.inline(F.array(begins, ends))).where(F.col("at") < (F.col("hour") + 1) * HOUR)
    moments = changes.groupBy(*key, F.floor(F.col("at") / MINUTE).alias("minute"), "at").agg(F.sum("change").alias("change"))
    earlier = Window.partitionBy(*key).orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = moments.groupBy(*key, "minute").agg(F.sum("change").alias("change")).select(
        *key, "minute", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("running")
    )
    so_far = Window.partitionBy(*key, "minute").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = moments.withColumn("here", F.sum("change").over(so_far)).join(minutes, [*key, "minute"])
    # The greatest number wins, and the first moment among equals.
    best = F.max(F.struct((F.col("running") + F.col("here")).alias("peak"), (-F.col("at")).alias("at"))).alias("best")
    return running.groupBy(*key).agg(best).select(
        "hostname", F.timestamp_micros(F.col("hour") * HOUR).alias("hour"), "best.peak", F.timestamp_micros(-F.col("best.at")).alias("peak_at")
    )


def busiest_paths_hourly_topk(requests: DataFrame, k: int = 20) -> DataFrame:
    """Per hour, the k folded paths with the most requests."""
    r = requests.select(hour_bucket("timestamp").alias("hour"), normalize_path("script_name").alias("path"), "req_count")
    hourly = r.groupBy("hour", "path").agg(F.sum("req_count").cast("bigint").alias("req_count"))
    ranked = top_k(hourly, ["hour"], [F.col("req_count").desc(), F.col("path").asc()], k)
    return ranked.select("hour", F.col("rank").cast("int"), "path", "req_count")


def folded_path_fanout(requests: DataFrame) -> DataFrame:
    """How many distinct raw paths each folded path absorbs."""
    r = requests.select(normalize_path("script_name").alias("path"), "script_name", "req_count")
    return r.groupBy("path").agg(
        F.countDistinct("script_name").alias("raw_paths"),
        F.count("*").alias("packets"),
        F.sum("req_count").cast("bigint").alias("req_count"),
    )


def php_vs_nginx_per_minute(requests: DataFrame) -> DataFrame:
    """Per server and minute, requests seen by the application and web-server feeds."""
    r = requests.where(F.col("feed").isin("php", "nginx")).select(
        "server_name", minute_bucket("timestamp").alias("minute"), "feed", "req_count"
    )
    agg = r.groupBy("server_name", "minute").agg(
        F.sum(F.when(F.col("feed") == "php", F.col("req_count")).otherwise(0)).cast("bigint").alias("php_req_count"),
        F.sum(F.when(F.col("feed") == "nginx", F.col("req_count")).otherwise(0)).cast("bigint").alias("nginx_req_count"),
    )
    ratio = F.when(F.col("php_req_count") == 0, F.lit(None)).otherwise(F.col("nginx_req_count") / F.col("php_req_count"))
    return agg.withColumn("ratio", ratio.cast("double"))


def _local_heavy(error: float):
    """Per partition: exact path counts, keeping only those above ``error`` of the partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partials = []
        total = 0
        for b in batches:
            if b.num_rows == 0:
                continue
            t = pa.Table.from_batches([b])
            total += pc.sum(t.column("req_count")).as_py() or 0
            partials.append(t.group_by("path").aggregate([("req_count", "sum")]))
        if partials:
            merged = pa.concat_tables(partials).group_by("path").aggregate([("req_count_sum", "sum")])
            counts = merged.column("req_count_sum_sum")
            keep = pc.greater_equal(counts, pa.scalar(error * total, pa.float64()))
            kept = merged.filter(keep)
            yield pa.RecordBatch.from_pydict(
                {"path": kept.column("path").combine_chunks(), "req_count": kept.column("req_count_sum_sum").combine_chunks().cast(pa.int64()),
                 "total": pa.array([0] * kept.num_rows, pa.int64())}
            )
        yield pa.RecordBatch.from_pydict(
            {"path": pa.array([None], pa.string()), "req_count": pa.array([0], pa.int64()), "total": pa.array([total], pa.int64())}
        )

    return run


def heavy_hitter_paths_approx(requests: DataFrame, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Folded paths carrying at least ``share`` of all requests, estimated.

    Each partition counts its paths and forwards only those holding at least
    ``error`` of the partition's requests, so at most 1/error rows per
    partition cross the shuffle; the merged candidates are checkpointed.  An estimate therefore undercounts by at
    most ``error`` of the total; every path at or above ``share`` is
    reported, none below ``share - error``.
    """
    r = requests.select(normalize_path("script_name").alias("path"), F.col("req_count").cast("bigint").alias("req_count"))
    local = r.mapInArrow(_local_heavy(error), "path string, req_count bigint, total bigint")
    # The candidates are few (at most 1/error per partition); checkpointing
    # them lets the total and the threshold filter share one decode pass.
    ensure_checkpoint_dir(requests.sparkSession)
    merged = local.groupBy("path").agg(F.sum("req_count").alias("req_count"), F.sum("total").alias("total")).checkpoint()
    total = merged.where(F.col("path").isNull()).select(F.sum("total")).scalar()
    return merged.where(F.col("path").isNotNull() & (F.col("req_count") >= (share - error) * total)).select(
        "path", F.col("req_count").cast("bigint")
    )


# Reference SQL (DuckDB, over ``packets``).
REPEATED_PACKETS_SQL = """
SELECT feed, timezone('UTC', received_at) AS received_at, payload, count(*) AS copies
FROM packets GROUP BY ALL HAVING count(*) > 1
"""

DEDUPE_PACKETS_SQL = """
SELECT DISTINCT feed, timezone('UTC', received_at) AS received_at, payload FROM packets
"""


def quarantine_summary(messages: DataFrame) -> DataFrame:
    """Per feed, rejection reason and arrival day: rejected packets and their bytes.

    ``messages`` is ``decode_packets(..., keep_payload=True)``.
    """
    rejected = messages.where(F.col("error").isNotNull()).select(
        "feed", F.col("error").alias("reason"), day_bucket("received_at").alias("day"), "payload_bytes"
    )
    return rejected.groupBy("feed", "reason", "day").agg(
        F.count("*").alias("packets"), F.sum("payload_bytes").cast("bigint").alias("bytes")
    )
