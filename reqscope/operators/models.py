"""Learned views of request rows: latency anomalies, endpoint families, forecasts.

They learn from whole tables with distributed aggregates (quantile
sketches, MLlib k-means) and score with joins of aggregated series, so their
cost grows with the number of scripts and minutes, not with a driver loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqscope.functions import day_bucket, minute_bucket
from reqscope.functions.time import DAY, MINUTE
from reqscope.session import ensure_checkpoint_dir

MAD_TO_SIGMA = 1.4826
SPREAD_FLOOR = 0.01  # the spread used is at least 1% of the median, so a flat baseline still scores


def latency_anomaly_detection(requests: DataFrame, threshold: float = 4.0, min_rows: int = 2, accuracy: int = 1000) -> DataFrame:
    """Minutes whose mean request time is far from the script's usual minute.

    Normal latency per script is learned as the median of its per-minute
    mean request times, with the median absolute deviation as spread (both
    from mergeable quantile sketches), the spread being at least 1% of the
    median.  A minute with at least ``min_rows`` rows is flagged when its
    robust z-score exceeds ``threshold``.
    Columns: script_name, minute, rows, mean_req_time, median, mad, score.
    """
    per_minute = (
        requests.select("script_name", minute_bucket("timestamp").alias("minute"), F.col("req_time").cast("double").alias("rt"))
        .groupBy("script_name", "minute")
        .agg(F.count("*").alias("rows"), F.avg("rt").alias("mean_req_time"))
    )
    medians = per_minute.groupBy("script_name").agg(F.percentile_approx("mean_req_time", 0.5, accuracy).alias("median"))
    dev = per_minute.join(medians, "script_name").withColumn("dev", F.abs(F.col("mean_req_time") - F.col("median")))
    spread = dev.groupBy("script_name").agg(F.percentile_approx("dev", 0.5, accuracy).alias("mad"))
    floor = F.greatest(F.col("mad"), F.col("median") * SPREAD_FLOOR, F.lit(1e-6))
    scored = dev.join(spread, "script_name").withColumn("score", F.col("dev") / (MAD_TO_SIGMA * floor))
    return scored.where((F.col("rows") >= min_rows) & (F.col("score") > threshold)).select(
        "script_name", "minute", "rows", "mean_req_time", "median", "mad", "score"
    )


PROFILE_FEATURES = ["log_req_time_ms", "log_cpu_ms", "log_doc_size", "log_mem_mb", "log_rows"]


def script_profiles(requests: DataFrame) -> DataFrame:
    """Per script: mean latency, CPU, size and memory, on log scales."""
    agg = requests.groupBy("script_name").agg(
        F.count("*").alias("rows"),
        F.avg(F.col("req_time").cast("double") * 1000).alias("req_time_ms"),
        F.avg((F.col("ru_utime").cast("double") + F.col("ru_stime").cast("double")) * 1000).alias("cpu_ms"),
        F.avg(F.col("doc_size").cast("double")).alias("doc_size"),
        F.avg(F.col("mem_peak_usage").cast("double") / (1 << 20)).alias("mem_mb"),
    )
    return agg.select(
        "script_name",
        "rows",
        F.log1p(F.greatest(F.col("req_time_ms"), F.lit(0.0))).alias("log_req_time_ms"),
        F.log1p(F.greatest(F.col("cpu_ms"), F.lit(0.0))).alias("log_cpu_ms"),
        F.log1p(F.greatest(F.col("doc_size"), F.lit(0.0))).alias("log_doc_size"),
        F.log1p(F.greatest(F.col("mem_mb"), F.lit(0.0))).alias("log_mem_mb"),
        F.log1p(F.col("rows").cast("double")).alias("log_rows"),
    )


def script_profile_clustering(requests: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Families of endpoints: k-means over standardized script profiles.

    Columns: script_name, cluster, rows and the profile features.  With
    fewer than two scripts every script is in cluster 0; k never exceeds the
    number of scripts.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    ensure_checkpoint_dir(requests.sparkSession)
    profiles = script_profiles(requests).na.fill(0.0, PROFILE_FEATURES).checkpoint()
    scripts = profiles.count()
    if scripts < 2:
        return profiles.select("script_name", F.lit(0).alias("cluster"), "rows", *PROFILE_FEATURES)
    k = min(k, scripts)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=PROFILE_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
        ]
    )
    model = pipeline.fit(profiles)
    return model.transform(profiles).select("script_name", F.col("cluster").cast("int"), "rows", *PROFILE_FEATURES)


def traffic_forecast(requests: DataFrame) -> DataFrame:
    """Next-day per-minute request volume per server: the mean of past days.

    For each server and minute of the day, the forecast is the request count
    at that minute summed over the observed days, divided by the number of
    observed days (a day without traffic at that minute counts as 0).  The
    forecast day is the day after the last observed one.
    Columns: server_name, minute, forecast, days.
    """
    per_minute = (
        requests.select("server_name", minute_bucket("timestamp").alias("minute"), "req_count")
        .groupBy("server_name", "minute")
        .agg(F.sum("req_count").alias("req_count"))
        .withColumn("minute_of_day", F.pmod(F.unix_micros(F.col("minute")), F.lit(DAY)) / MINUTE)
    )
    days = requests.select(day_bucket("timestamp").alias("day"))
    n_days = days.select(F.countDistinct("day")).scalar()
    next_day = days.select(F.unix_micros(F.max("day")) + DAY).scalar()
    profile = per_minute.groupBy("server_name", "minute_of_day").agg(F.sum("req_count").alias("total"))
    return profile.select(
        "server_name",
        F.timestamp_micros(next_day + F.col("minute_of_day").cast("bigint") * MINUTE).alias("minute"),
        (F.col("total") / n_days).cast("double").alias("forecast"),
        n_days.cast("bigint").alias("days"),
    )
