"""Per-group percentiles of request time: exact (nearest rank) and approximate.

The exact method never sorts a whole group in one task.  It runs in two
passes over the data:

1. Count rows per group and per coarse value bucket (a logarithmic bucket
   about 0.4% wide).  A running sum over the buckets of a group, a few
   thousand rows at most, finds the bucket that holds each target rank.
2. Count rows per distinct value, only inside those target buckets, and run
   the same running sum within each bucket to find the value itself.

Both windows order pre-aggregated counts, so their partitions are bounded
by the number of buckets and the number of distinct float values inside a
0.4% range, however many rows a hot script sends in an hour.  The located
target buckets (three per group) are checkpointed; they are broadcast to the
second pass when few, and otherwise joined after the values are counted, so
no shuffle carries a hot group's raw rows to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqscope.functions import hour_bucket
from reqscope.operators.analytics import timer_contributions
from reqscope.operators.joins import is_small
from reqscope.session import ensure_checkpoint_dir

PERCENTS = {"p50": 50, "p95": 95, "p99": 99}
_STEPS_PER_E = 256  # buckets per factor e of value
_OFFSET = 1_000_000_000


def value_bucket(v: Column) -> Column:
    """A coarse bucket id that never decreases as the value grows."""
    d = v.cast("double")
    pos = F.floor(F.log(d) * _STEPS_PER_E).cast("bigint") + _OFFSET
    neg = -(F.floor(F.log(-d) * _STEPS_PER_E).cast("bigint") + _OFFSET)
    return (
        F.when(F.isnan(d), F.lit(3 * _OFFSET))
        .when(d == float("inf"), F.lit(2 * _OFFSET))
        .when(d == float("-inf"), F.lit(-2 * _OFFSET))
        .when(d > 0, pos)
        .when(d < 0, neg)
        .otherwise(F.lit(0))
        .cast("bigint")
    )


def exact_percentiles(df: DataFrame, keys: list[str], value: str, percents: dict[str, int] = PERCENTS) -> DataFrame:
    """Nearest-rank percentiles of ``value`` per group, plus the row count ``rows``.

    ``pq`` is the smallest value v with at least q of the group's rows <= v.
    """
    data = df.select(*keys, F.col(value).alias("v")).where(F.col("v").isNotNull()).withColumn("b", value_bucket(F.col("v")))
    coarse = data.groupBy(*keys, "b").agg(F.count("*").alias("c"))
    upto = Window.partitionBy(*keys).orderBy("b").rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy(*keys)
    coarse = coarse.withColumn("cum", F.sum("c").over(upto)).withColumn("rows", F.sum("c").over(everything))
    targets = F.array(
        *[
            F.struct(
                F.lit(name).alias("q"),
                F.greatest(F.lit(1).cast("bigint"), F.floor((F.col("rows") * pct + 99) / 100).cast("bigint")).alias("r"),
            )
            for name, pct in percents.items()
        ]
    )
    # Each target rank r lies in the bucket with cum - c < r <= cum.
    located = (
        coarse.select(*keys, "b", "c", "cum", "rows", F.inline(targets))
        .where((F.col("cum") - F.col("c") < F.col("r")) & (F.col("r") <= F.col("cum")))
        .select(*keys, "b", "q", (F.col("r") - (F.col("cum") - F.col("c"))).alias("r_in"), "rows")
    )
    ensure_checkpoint_dir(df.sparkSession)
    located = located.checkpoint()
    wanted = located.select(*keys, "b").distinct()
    if is_small(wanted):
        # Few target buckets: broadcast them and count only their rows.
        fine = data.join(F.broadcast(wanted), [*keys, "b"], "left_semi").groupBy(*keys, "b", "v").agg(
            F.count("*").alias("c")
        )
    else:
        # Many: count distinct values first (partial aggregation collapses a
        # hot group), so the join sees at most the distinct values of a bucket.
        counted = data.groupBy(*keys, "b", "v").agg(F.count("*").alias("c"))
        fine = counted.join(wanted, [*keys, "b"], "left_semi")
    within = Window.partitionBy(*keys, "b").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    fine = fine.withColumn("cum", F.sum("c").over(within))
    picked = located.join(fine, [*keys, "b"]).where(
        (F.col("cum") - F.col("c") < F.col("r_in")) & (F.col("r_in") <= F.col("cum"))
    )
    result = picked.groupBy(*keys).agg(
        F.first("rows").alias("rows"),
        *[F.max(F.when(F.col("q") == name, F.col("v"))).alias(name) for name in percents],
    )
    return result.select(*keys, F.col("rows").cast("bigint"), *percents)


def latency_percentiles_exact(requests: DataFrame) -> DataFrame:
    """Exact hourly p50, p95 and p99 request time per script."""
    r = requests.select("script_name", hour_bucket("timestamp").alias("hour"), "req_time")
    return exact_percentiles(r, ["script_name", "hour"], "req_time")


def timer_value_percentiles(requests: DataFrame) -> DataFrame:
    """Hourly nearest-rank percentiles of timer values per timer tag pair.

    Each timer counts once under each of its (tag name, tag value) pairs, or
    under ('', '') when it has no tags, as in the hourly timer breakdown.
    """
    c = timer_contributions(requests, hour_bucket("timestamp"), "hour")
    return exact_percentiles(c, ["hour", "tag_name", "tag_value"], "value")


def latency_percentiles_approx(requests: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Hourly percentiles from a mergeable quantile sketch (rank error 1/accuracy)."""
    r = requests.select("script_name", hour_bucket("timestamp").alias("hour"), "req_time")
    qs = F.percentile_approx("req_time", [p / 100 for p in PERCENTS.values()], accuracy)
    agg = r.groupBy("script_name", "hour").agg(F.count("*").alias("rows"), qs.alias("q"))
    return agg.select(
        "script_name", "hour", "rows", *[F.get(F.col("q"), i).alias(name) for i, name in enumerate(PERCENTS)]
    )


# Reference SQL (DuckDB): nearest-rank percentiles by sorting each group.
LATENCY_PERCENTILES_EXACT_SQL = """
WITH r AS (
  SELECT script_name, make_timestamp((epoch_us("timestamp") // 3600000000) * 3600000000) AS hour, req_time,
         row_number() OVER (PARTITION BY script_name, make_timestamp((epoch_us("timestamp") // 3600000000) * 3600000000)
                            ORDER BY req_time) AS rn,
         count(*) OVER (PARTITION BY script_name, make_timestamp((epoch_us("timestamp") // 3600000000) * 3600000000)) AS n
  FROM request_rows)
SELECT script_name, hour, any_value(n) AS rows,
       min(req_time) FILTER (WHERE rn * 100 >= n * 50) AS p50,
       min(req_time) FILTER (WHERE rn * 100 >= n * 95) AS p95,
       min(req_time) FILTER (WHERE rn * 100 >= n * 99) AS p99
FROM r GROUP BY script_name, hour
"""


# Reference SQL (DuckDB): timer value percentiles by sorting each group.
TIMER_VALUE_PERCENTILES_SQL = """
WITH c AS (
  SELECT make_timestamp((epoch_us("timestamp") // 3600000000) * 3600000000) AS hour, t.value AS value,
         unnest(CASE WHEN len(t.tag_name) > 0 THEN t.tag_name ELSE [''] END) AS tag_name,
         unnest(CASE WHEN len(t.tag_name) > 0 THEN t.tag_value ELSE [''] END) AS tag_value
  FROM (SELECT "timestamp", unnest(timers) AS t FROM request_rows)),
r AS (
  SELECT hour, tag_name, tag_value, value,
         row_number() OVER (PARTITION BY hour, tag_name, tag_value ORDER BY value) AS rn,
         count(*) OVER (PARTITION BY hour, tag_name, tag_value) AS n
  FROM c WHERE value IS NOT NULL)
SELECT hour, tag_name, tag_value, any_value(n) AS rows,
       min(value) FILTER (WHERE rn * 100 >= n * 50) AS p50,
       min(value) FILTER (WHERE rn * 100 >= n * 95) AS p95,
       min(value) FILTER (WHERE rn * 100 >= n * 99) AS p99
FROM r GROUP BY hour, tag_name, tag_value
"""
