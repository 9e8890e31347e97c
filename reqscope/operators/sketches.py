"""Latency percentiles and distinct scripts as mergeable sketches in a stored report.

A report row holds, per virtual server and hour, the number of requests, a
quantile sketch of their times and a distinct-count sketch of their scripts.
Rows of different batches and hours merge into any longer span without the
request rows they were made from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reqscope.functions import hour_bucket

# Sizes of the sketches: at these, ranks are off by about 0.4 % and distinct counts by about 0.8 % (one standard error).
QUANTILE_SIZE = 800
DISTINCT_BITS = 14

LATENCY_REPORT = T.StructType(
    [
        T.StructField("server_name", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("req_times", T.BinaryType()),
        T.StructField("scripts", T.BinaryType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

GRAINS = ("hour", "day", "month")


def latency_report(requests: DataFrame) -> DataFrame:
    """One row of sketches per server and hour."""
    hourly = requests.groupBy("server_name", hour_bucket("timestamp").alias("timestamp")).agg(
        F.count("*").alias("rows"),
        F.kll_sketch_agg_float("req_time", QUANTILE_SIZE).alias("req_times"),
        F.hll_sketch_agg("script_name", DISTINCT_BITS).alias("scripts"),
    )
    return hourly.select(*LATENCY_REPORT.fieldNames())


def latency_by_grain(report: DataFrame) -> DataFrame:
    """Requests, percentiles and distinct scripts per server and hour, day and month (UTC), merged from report rows."""
    utc = F.to_utc_timestamp("timestamp", F.current_timezone())
    starts = F.array(*(F.struct(F.lit(g).alias("grain"), F.from_utc_timestamp(F.date_trunc(g, utc), F.current_timezone()).alias("start")) for g in GRAINS))
    spans = report.select("server_name", "rows", "req_times", "scripts", F.inline(starts))
    merged = spans.groupBy("grain", "start", "server_name").agg(
        F.sum("rows").alias("rows"), F.kll_merge_agg_float("req_times", QUANTILE_SIZE).alias("t"), F.hll_union_agg("scripts").alias("s")
    )
    quantiles = [F.kll_sketch_get_quantile_float("t", F.lit(q)).alias(name) for name, q in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99))]
    return merged.select("grain", "start", "server_name", "rows", *quantiles, F.hll_sketch_estimate("s").alias("scripts"))
