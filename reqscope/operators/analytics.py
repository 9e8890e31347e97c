"""Dashboard queries over stored request rows.

All of them are grouped aggregates, windows over pre-aggregated series, or
top-k per group.  Series are always aggregated to one row per key and time
bucket before a window orders them, so a window partition holds at most one
row per second (or minute, or hour) of one key, never the raw rows of a hot
host or script.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqscope.functions import day_bucket, hour_bucket, minute_bucket, tag_lookup
from reqscope.operators.logs import labels_column
from reqscope.schemas import DIMS

MINUTE_SECONDS = 60
DAY_SECONDS = 86_400


def _double(c: str) -> Column:
    return F.col(c).cast("double")


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def _is_server_error(status: Column) -> Column:
    return status.between(500, 599)


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int) -> DataFrame:
    """Rows ranked 1..k within each group by ``order``.

    Spark plans a per-partition group limit before the shuffle, so each
    task sends at most k rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def daily_server_summary(requests: DataFrame) -> DataFrame:
    """Per virtual server and day: traffic, latency, errors and active hosts."""
    r = requests.withColumn("day", day_bucket("timestamp"))
    return r.groupBy("server_name", "day").agg(
        F.sum("req_count").cast("bigint").alias("req_count"),
        F.count("*").alias("row_count"),
        F.sum(_double("req_time")).alias("req_time_sum"),
        F.max("req_time").alias("req_time_max"),
        _count_if(_is_server_error(F.col("status"))).alias("error_rows"),
        F.countDistinct("hostname").alias("host_count"),
    )


def error_rate_by_script(requests: DataFrame) -> DataFrame:
    """Hourly share of requests answered with a 5xx status, per script."""
    r = requests.withColumn("hour", hour_bucket("timestamp"))
    agg = r.groupBy("script_name", "hour").agg(
        F.sum("req_count").cast("bigint").alias("req_count"),
        F.sum(F.when(_is_server_error(F.col("status")), F.col("req_count")).otherwise(0)).cast("bigint").alias("error_count"),
    )
    return agg.withColumn("error_share", F.try_divide("error_count", "req_count"))


def status_class(status: Column) -> Column:
    """'1xx'..'5xx' for statuses 100-599, else 'other'."""
    return F.when(status.between(100, 599), F.concat(F.floor(status / 100).cast("string"), F.lit("xx"))).otherwise(
        F.lit("other")
    )


def status_mix_hourly(requests: DataFrame) -> DataFrame:
    """Hourly request counts per server by status class."""
    r = requests.select(
        "server_name", hour_bucket("timestamp").alias("hour"), status_class(F.col("status")).alias("status_class"), "req_count"
    )
    return r.groupBy("server_name", "hour", "status_class").agg(F.sum("req_count").cast("bigint").alias("req_count"))


def slowest_scripts_daily_topk(requests: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the k scripts with the most total request time."""
    daily = requests.withColumn("day", day_bucket("timestamp")).groupBy("day", "script_name").agg(
        F.sum(_double("req_time")).alias("total"), F.sum("req_count").cast("bigint").alias("req_count")
    )
    ranked = top_k(daily, ["day"], [F.col("total").desc(), F.col("script_name").asc()], k)
    return ranked.select("day", F.col("rank").cast("int"), "script_name", "total", "req_count")


def distinct_scripts_per_host(requests: DataFrame) -> DataFrame:
    """Daily number of distinct scripts (exact) and rows per host."""
    r = requests.withColumn("day", day_bucket("timestamp"))
    return r.groupBy("hostname", "day").agg(
        F.countDistinct("script_name").alias("scripts"), F.count("*").alias("rows")
    )


def distinct_scripts_per_host_approx(requests: DataFrame, rsd: float = 0.005) -> DataFrame:
    """As ``distinct_scripts_per_host`` with a HyperLogLog++ estimate of bounded size."""
    r = requests.withColumn("day", day_bucket("timestamp"))
    return r.groupBy("hostname", "day").agg(
        F.approx_count_distinct("script_name", rsd).cast("bigint").alias("scripts"), F.count("*").alias("rows")
    )


def timer_contributions(requests: DataFrame, bucket: Column, name: str) -> DataFrame:
    """One row per timer and tag position (a timer without tags counts once under ('', ''))."""
    timers = requests.select(bucket.alias(name), F.explode("timers").alias("t"))
    t = F.col("t")
    tagged = F.transform(
        t.getField("tag_name"), lambda n, j: F.struct(n.alias("tag_name"), F.get(t.getField("tag_value"), j).alias("tag_value"))
    )
    untagged = F.array(F.struct(F.lit("").alias("tag_name"), F.lit("").alias("tag_value")))
    pairs = F.when(F.coalesce(F.size(t.getField("tag_name")), F.lit(0)) > 0, tagged).otherwise(untagged)
    return timers.select(
        name, t.getField("hit_count").alias("hit_count"), t.getField("value").alias("value"), F.inline(pairs)
    )


def timer_breakdown_hourly(requests: DataFrame) -> DataFrame:
    """Hourly timer contributions, hits and time by timer tag name and value."""
    c = timer_contributions(requests, hour_bucket("timestamp"), "hour")
    return c.groupBy("hour", "tag_name", "tag_value").agg(
        F.count("*").alias("timers"),
        F.sum("hit_count").cast("bigint").alias("hits"),
        F.sum(_double("value")).alias("value_sum"),
    )


def timer_tag_pairs_topk(requests: DataFrame, k: int = 20) -> DataFrame:
    """Per day, the k timer tag pairs with the most hits."""
    c = timer_contributions(requests, day_bucket("timestamp"), "day")
    daily = c.groupBy("day", "tag_name", "tag_value").agg(
        F.sum("hit_count").cast("bigint").alias("hits"), F.sum(_double("value")).alias("value_sum")
    )
    order = [F.col("hits").desc(), F.col("tag_name").asc(), F.col("tag_value").asc()]
    ranked = top_k(daily, ["day"], order, k)
    return ranked.select("day", F.col("rank").cast("int"), "tag_name", "tag_value", "hits", "value_sum")


def timer_share_by_script(requests: DataFrame) -> DataFrame:
    """Daily share of request time that the request's timers account for."""
    per_row = F.aggregate("timers", F.lit(0.0).cast("double"), lambda a, t: a + t.getField("value").cast("double"))
    r = requests.select("script_name", day_bucket("timestamp").alias("day"), _double("req_time").alias("rt"), per_row.alias("tv"))
    agg = r.groupBy("script_name", "day").agg(F.sum("rt").alias("req_time_sum"), F.sum("tv").alias("timer_value_sum"))
    return agg.withColumn(
        "share", F.when(F.col("req_time_sum") == 0, F.lit(None)).otherwise(F.col("timer_value_sum") / F.col("req_time_sum"))
    )


def cpu_load_by_host(requests: DataFrame) -> DataFrame:
    """Per host and minute: CPU seconds used and the mean number of busy cores."""
    r = requests.select(
        "hostname", minute_bucket("timestamp").alias("minute"), (_double("ru_utime") + _double("ru_stime")).alias("cpu")
    )
    agg = r.groupBy("hostname", "minute").agg(F.sum("cpu").alias("cpu_seconds"))
    return agg.withColumn("load", F.col("cpu_seconds") / MINUTE_SECONDS)


def memory_heaviest_requests(requests: DataFrame, k: int = 100) -> DataFrame:
    """The k rows with the highest peak memory (a per-partition top-k, then a merge)."""
    order = [F.col("mem_peak_usage").desc(), F.col("timestamp").asc(), F.col("hostname").asc(), F.col("script_name").asc()]
    top = requests.select(
        "hostname", "server_name", "script_name", "timestamp", "mem_peak_usage", "memory_footprint"
    ).orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "hostname", "server_name", "script_name", "timestamp", "mem_peak_usage", "memory_footprint")


def size_by_country(requests: DataFrame) -> DataFrame:
    """Daily requests and response bytes by the country tag ('' when absent)."""
    r = requests.select(
        tag_lookup(F.col("tags"), "country").alias("country"), day_bucket("timestamp").alias("day"), "req_count", "doc_size"
    )
    return r.groupBy("country", "day").agg(
        F.sum("req_count").cast("bigint").alias("req_count"),
        F.sum(_double("doc_size")).alias("doc_size_sum"),
        F.max("doc_size").alias("doc_size_max"),
    )


def tag_value_cardinality(requests: DataFrame) -> DataFrame:
    """Per tag name: rows carrying it, occurrences, and distinct values."""
    e = requests.select(F.col("tags").getField("name").alias("names"), F.posexplode("tags").alias("pos", "t"))
    name = F.col("t").getField("name")
    first = F.array_position(F.col("names"), name) == F.col("pos") + 1
    flat = e.select(name.alias("name"), F.col("t").getField("value").alias("value"), first.alias("first"))
    return flat.groupBy("name").agg(
        _count_if(F.col("first")).alias("rows"),
        F.count("*").alias("occurrences"),
        F.countDistinct("value").alias("values"),
    )


def _dimension_text(name: Column) -> Column:
    expr = F.lit(None).cast("string")
    for d in DIMS:
        expr = F.when(name == d, F.col(d).cast("string")).otherwise(expr)
    return expr


def tag_override_audit(requests: DataFrame) -> DataFrame:
    """Tag names that repeat within a row or shadow a dimension, with row counts.

    The daily tag report takes a repeated tag's first value while log labels
    take the last one and let it replace a dimension; these rows are where
    the two disagree.
    """
    r = requests.select(*DIMS, "tags", F.explode(F.array_distinct(F.col("tags").getField("name"))).alias("name"))
    n = F.col("name")
    same = F.filter("tags", lambda t: t.getField("name") == n)
    is_dim = n.isin(*DIMS)
    last = F.element_at(same, -1).getField("value")
    flags = r.select(
        "name",
        (F.size(same) >= 2).alias("repeated"),
        (F.size(F.array_distinct(same.getField("value"))) >= 2).alias("conflicting"),
        (is_dim & ~last.eqNullSafe(_dimension_text(n))).alias("shadowing"),
        is_dim.alias("is_dim"),
    )
    agg = flags.groupBy("name").agg(
        _count_if(F.col("repeated")).alias("repeated_rows"),
        _count_if(F.col("conflicting")).alias("conflicting_rows"),
        _count_if(F.col("shadowing")).alias("shadowing_rows"),
        F.max(F.col("is_dim").cast("int")).alias("_dim"),
    )
    return agg.where((F.col("repeated_rows") > 0) | (F.col("_dim") == 1)).drop("_dim")


def _per_second(requests: DataFrame) -> DataFrame:
    """One row per host and second with its row and request counts, and its UTC day."""
    return requests.groupBy("hostname", "timestamp").agg(
        F.count("*").alias("rows"), F.sum("req_count").cast("bigint").alias("req_count")
    ).withColumn("day", day_bucket("timestamp"))


def _gaps(per_second: DataFrame, gap_seconds: int) -> DataFrame:
    """Silences longer than ``gap_seconds`` between consecutive seconds of a host.

    Each window orders one host-day (at most 86,400 rows); silences that
    cross midnight come from a second window over each host's days (one
    row per day), pairing a day's first second with the previous active
    day's last one.
    """
    in_day = Window.partitionBy("hostname", "day").orderBy("timestamp")
    within = per_second.select(
        "hostname", F.lag("timestamp").over(in_day).alias("gap_start"), F.col("timestamp").alias("gap_end")
    ).where(F.col("gap_start").isNotNull())
    days = per_second.groupBy("hostname", "day").agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    across = days.select(
        "hostname",
        F.lag("last").over(Window.partitionBy("hostname").orderBy("day")).alias("gap_start"),
        F.col("first").alias("gap_end"),
    ).where(F.col("gap_start").isNotNull())
    gap = F.unix_seconds(F.col("gap_end")) - F.unix_seconds(F.col("gap_start"))
    return within.unionByName(across).where(gap > gap_seconds).withColumn("gap_seconds", gap.cast("bigint"))


def host_silence_gaps(requests: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Stretches longer than ``gap_seconds`` with no stored request from a host."""
    return _gaps(_per_second(requests), gap_seconds).select("hostname", "gap_start", "gap_end", "gap_seconds")


def host_activity_sessions(requests: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Activity sessions per host, split by more than ``gap_seconds`` of silence.

    A second starts a session when it is a host's first or ends a silence.
    Sessions are numbered without ordering a host's whole history: each
    host-day counts its session starts in a window of at most 86,400 rows,
    offset by the starts of the host's earlier days (a window over days).
    """
    seconds = _per_second(requests)
    starts = _gaps(seconds, gap_seconds).select("hostname", F.col("gap_end").alias("timestamp"), F.lit(1).alias("start"))
    firsts = seconds.groupBy("hostname").agg(F.min("timestamp").alias("timestamp")).withColumn("start", F.lit(1))
    marks = starts.unionByName(firsts).distinct()
    flagged = seconds.join(marks, ["hostname", "timestamp"], "left").withColumn("start", F.coalesce("start", F.lit(0)))
    in_day = Window.partitionBy("hostname", "day").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, 0)
    numbered = flagged.withColumn("n_in_day", F.sum("start").over(in_day))
    per_day = flagged.groupBy("hostname", "day").agg(F.sum("start").alias("starts"))
    before = Window.partitionBy("hostname").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.withColumn("offset", F.coalesce(F.sum("starts").over(before), F.lit(0))).select("hostname", "day", "offset")
    sessions = numbered.join(offsets, ["hostname", "day"]).withColumn("session", F.col("offset") + F.col("n_in_day"))
    return sessions.groupBy("hostname", "session").agg(
        F.min("timestamp").alias("session_start"),
        F.max("timestamp").alias("session_end"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("req_count").cast("bigint").alias("req_count"),
    ).drop("session")


def hourly_requests(requests: DataFrame, key: str = "server_name") -> DataFrame:
    """Requests per ``key`` and hour."""
    r = requests.select(key, hour_bucket("timestamp").alias("hour"), "req_count")
    return r.groupBy(key, "hour").agg(F.sum("req_count").cast("bigint").alias("req_count"))


def traffic_vs_previous_day(requests: DataFrame) -> DataFrame:
    """Hourly traffic per server next to the same hour one day earlier."""
    hourly = hourly_requests(requests)
    earlier = hourly.select(
        "server_name",
        F.timestamp_seconds(F.unix_seconds(F.col("hour")) + DAY_SECONDS).alias("hour"),
        F.col("req_count").alias("prev_req_count"),
    )
    joined = hourly.join(earlier, ["server_name", "hour"], "left")
    prev = F.coalesce(F.col("prev_req_count"), F.lit(0)).cast("bigint")
    return joined.select("server_name", "hour", "req_count", prev.alias("prev_req_count"), (F.col("req_count") - prev).alias("change"))


def apdex_by_script(requests: DataFrame, target_seconds: float = 0.5) -> DataFrame:
    """Daily Apdex per script: (satisfied + tolerating / 2) / rows."""
    t = F.lit(target_seconds).cast("double")
    rt = _double("req_time")
    r = requests.withColumn("day", day_bucket("timestamp"))
    agg = r.groupBy("script_name", "day").agg(
        F.count("*").alias("rows"),
        _count_if(rt <= t).alias("satisfied"),
        _count_if((rt > t) & (rt <= t * 4)).alias("tolerating"),
    )
    return agg.withColumn("apdex", (F.col("satisfied") + F.col("tolerating") / 2.0) / F.col("rows"))


def minute_requests(requests: DataFrame, key: str = "server_name") -> DataFrame:
    """Requests per ``key`` and minute."""
    r = requests.select(key, minute_bucket("timestamp").alias("minute"), "req_count")
    return r.groupBy(key, "minute").agg(F.sum("req_count").cast("bigint").alias("req_count"))


def sliding_rate_5min(requests: DataFrame, width_minutes: int = 5) -> DataFrame:
    """Requests per server in windows of ``width_minutes`` sliding by one minute."""
    per_minute = minute_requests(requests)
    shifted = per_minute.select(
        "server_name", F.explode(F.sequence(F.lit(0), F.lit(width_minutes - 1))).alias("k"), "minute", "req_count"
    ).withColumn("window_start", F.timestamp_seconds(F.unix_seconds(F.col("minute")) - F.col("k") * MINUTE_SECONDS))
    agg = shifted.groupBy("server_name", "window_start").agg(F.sum("req_count").cast("bigint").alias("req_count"))
    end = F.timestamp_seconds(F.unix_seconds(F.col("window_start")) + width_minutes * MINUTE_SECONDS)
    return agg.select("server_name", "window_start", end.alias("window_end"), "req_count")


def rate_spikes(requests: DataFrame, factor: float = 3.0, trailing_minutes: int = 60) -> DataFrame:
    """Minutes whose traffic exceeds ``factor`` times the trailing mean (empty minutes count 0).

    The trailing window runs over one server-day at a time; each minute is
    also copied, as context only, into the next day's partition when it is
    within ``trailing_minutes`` of midnight, so no window holds more than a
    day and an hour of minutes.
    """
    per_minute = minute_requests(requests).withColumn("m", F.unix_seconds(F.col("minute")))
    day = F.col("m") - F.pmod(F.col("m"), F.lit(DAY_SECONDS))
    tail = F.pmod(F.col("m"), F.lit(DAY_SECONDS)) >= DAY_SECONDS - trailing_minutes * MINUTE_SECONDS
    copies = F.when(tail, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    placed = per_minute.withColumn("shift", F.explode(copies)).withColumn("part", day + F.col("shift") * DAY_SECONDS)
    w = Window.partitionBy("server_name", "part").orderBy("m").rangeBetween(
        -trailing_minutes * MINUTE_SECONDS, -MINUTE_SECONDS
    )
    with_base = placed.withColumn(
        "baseline", F.coalesce(F.sum("req_count").over(w), F.lit(0)).cast("double") / trailing_minutes
    ).where(F.col("shift") == 0)
    return with_base.where((F.col("baseline") > 0) & (F.col("req_count") > factor * F.col("baseline"))).select(
        "server_name", "minute", "req_count", "baseline"
    )


# Upper bounds of the request-time histogram buckets, in milliseconds.
HISTOGRAM_BOUNDS_MS = [1, 2, 5, 10, 20, 50, 100, 200, 500, 1000, 2000, 5000, 10000]


def histogram_bucket(req_time: Column) -> Column:
    """Label of the first bucket whose bound is at least req_time * 1000 ms."""
    ms = req_time * F.lit(1000).cast("float")
    expr = F.lit("+Inf")
    for bound in reversed(HISTOGRAM_BOUNDS_MS):
        expr = F.when(ms <= F.lit(bound).cast("float"), F.lit(str(bound))).otherwise(expr)
    return expr


def req_time_histogram(requests: DataFrame) -> DataFrame:
    """Per-script row counts per request-time bucket (not cumulative)."""
    r = requests.select("script_name", histogram_bucket(F.col("req_time")).alias("le"))
    return r.groupBy("script_name", "le").agg(F.count("*").alias("rows"))


def https_share_daily(requests: DataFrame) -> DataFrame:
    """Daily requests, https requests and their share per server."""
    r = requests.withColumn("day", day_bucket("timestamp"))
    agg = r.groupBy("server_name", "day").agg(
        F.sum("req_count").cast("bigint").alias("req_count"),
        F.sum(F.when(F.col("schema") == "https", F.col("req_count")).otherwise(0)).cast("bigint").alias("https_count"),
    )
    return agg.withColumn("https_share", F.try_divide("https_count", "req_count"))


def label_set_cardinality(requests: DataFrame) -> DataFrame:
    """Hourly number of distinct log label strings, i.e. log streams."""
    r = requests.select(hour_bucket("timestamp").alias("hour"), labels_column().alias("labels"))
    return r.groupBy("hour").agg(F.countDistinct("labels").alias("label_sets"), F.count("*").alias("rows"))


# Reference SQL (DuckDB, over the stored request rows as ``request_rows``).
# Time buckets are computed on epoch milliseconds, like the Spark side.

_DAY = "make_timestamp((epoch_us(\"timestamp\") // 86400000000) * 86400000000)"
_HOUR = "make_timestamp((epoch_us(\"timestamp\") // 3600000000) * 3600000000)"
_MINUTE = "make_timestamp((epoch_us(\"timestamp\") // 60000000) * 60000000)"

DAILY_SERVER_SUMMARY_SQL = f"""
SELECT server_name, {_DAY} AS day, sum(req_count)::BIGINT AS req_count, count(*) AS row_count,
       sum(req_time::DOUBLE) AS req_time_sum, max(req_time) AS req_time_max,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS error_rows,
       count(DISTINCT hostname) AS host_count
FROM request_rows GROUP BY ALL
"""

ERROR_RATE_BY_SCRIPT_SQL = f"""
SELECT script_name, {_HOUR} AS hour, sum(req_count)::BIGINT AS req_count,
       coalesce(sum(req_count) FILTER (WHERE status BETWEEN 500 AND 599), 0)::BIGINT AS error_count,
       coalesce(sum(req_count) FILTER (WHERE status BETWEEN 500 AND 599), 0)::DOUBLE / sum(req_count) AS error_share
FROM request_rows GROUP BY ALL
"""

STATUS_MIX_HOURLY_SQL = f"""
SELECT server_name, {_HOUR} AS hour,
       CASE WHEN status BETWEEN 100 AND 599 THEN (status // 100)::VARCHAR || 'xx' ELSE 'other' END AS status_class,
       sum(req_count)::BIGINT AS req_count
FROM request_rows GROUP BY ALL
"""

SLOWEST_SCRIPTS_DAILY_TOPK_SQL = f"""
SELECT day, rank::INTEGER AS rank, script_name, total, req_count FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY total DESC, script_name ASC) AS rank FROM (
    SELECT {_DAY} AS day, script_name, sum(req_time::DOUBLE) AS total, sum(req_count)::BIGINT AS req_count
    FROM request_rows GROUP BY ALL))
WHERE rank <= 10
"""

DISTINCT_SCRIPTS_PER_HOST_SQL = f"""
SELECT hostname, {_DAY} AS day, count(DISTINCT script_name) AS scripts, count(*) AS rows
FROM request_rows GROUP BY ALL
"""

_CONTRIBUTIONS = """
  SELECT {bucket} AS {name}, t.hit_count AS hit_count, t.value AS value,
         unnest(CASE WHEN len(t.tag_name) > 0 THEN t.tag_name ELSE [''] END) AS tag_name,
         unnest(CASE WHEN len(t.tag_name) > 0 THEN t.tag_value ELSE [''] END) AS tag_value
  FROM (SELECT "timestamp", unnest(timers) AS t FROM request_rows)
"""

TIMER_BREAKDOWN_HOURLY_SQL = f"""
SELECT hour, tag_name, tag_value, count(*) AS timers, sum(hit_count)::BIGINT AS hits, sum(value::DOUBLE) AS value_sum
FROM ({_CONTRIBUTIONS.format(bucket=_HOUR, name="hour")}) GROUP BY ALL
"""

TIMER_TAG_PAIRS_TOPK_SQL = f"""
SELECT day, rank::INTEGER AS rank, tag_name, tag_value, hits, value_sum FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY hits DESC, tag_name ASC, tag_value ASC) AS rank FROM (
    SELECT day, tag_name, tag_value, sum(hit_count)::BIGINT AS hits, sum(value::DOUBLE) AS value_sum
    FROM ({_CONTRIBUTIONS.format(bucket=_DAY, name="day")}) GROUP BY ALL))
WHERE rank <= 20
"""

TIMER_SHARE_BY_SCRIPT_SQL = f"""
SELECT script_name, day, req_time_sum, timer_value_sum,
       CASE WHEN req_time_sum = 0 THEN NULL ELSE timer_value_sum / req_time_sum END AS share
FROM (
  SELECT script_name, {_DAY} AS day, sum(req_time::DOUBLE) AS req_time_sum,
         sum(coalesce(list_sum(list_transform(timers, lambda t: t.value::DOUBLE)), 0)) AS timer_value_sum
  FROM request_rows GROUP BY ALL)
"""

CPU_LOAD_BY_HOST_SQL = f"""
SELECT hostname, {_MINUTE} AS minute, sum(ru_utime::DOUBLE + ru_stime::DOUBLE) AS cpu_seconds,
       sum(ru_utime::DOUBLE + ru_stime::DOUBLE) / 60 AS load
FROM request_rows GROUP BY ALL
"""

SIZE_BY_COUNTRY_SQL = f"""
SELECT coalesce(list_filter(tags, lambda t: t.name = 'country')[1].value, '') AS country, {_DAY} AS day,
       sum(req_count)::BIGINT AS req_count, sum(doc_size::DOUBLE) AS doc_size_sum, max(doc_size) AS doc_size_max
FROM request_rows GROUP BY ALL
"""

TAG_VALUE_CARDINALITY_SQL = """
WITH e AS (SELECT row_number() OVER () AS rid, unnest(tags) AS t FROM request_rows)
SELECT t.name AS name, count(DISTINCT rid) AS rows, count(*) AS occurrences, count(DISTINCT t.value) AS values
FROM e GROUP BY t.name
"""

TAG_OVERRIDE_AUDIT_SQL = """
WITH r AS (SELECT row_number() OVER () AS rid, * FROM request_rows),
e AS (SELECT rid, hostname, server_name, script_name, status::VARCHAR AS status_text, schema,
             unnest(tags) AS t, unnest(generate_series(1, len(tags))) AS pos FROM r),
g AS (
  SELECT rid, t.name AS name, count(*) AS occ, count(DISTINCT t.value) AS vals, arg_max(t.value, pos) AS last_value,
         any_value(CASE t.name WHEN 'hostname' THEN hostname WHEN 'server_name' THEN server_name
                                WHEN 'script_name' THEN script_name WHEN 'status' THEN status_text
                                WHEN 'schema' THEN schema END) AS dim_value
  FROM e GROUP BY rid, t.name)
SELECT name,
       count(*) FILTER (WHERE occ >= 2) AS repeated_rows,
       count(*) FILTER (WHERE vals >= 2) AS conflicting_rows,
       count(*) FILTER (WHERE name IN ('hostname', 'server_name', 'script_name', 'status', 'schema')
                        AND last_value IS DISTINCT FROM dim_value) AS shadowing_rows
FROM g GROUP BY name
HAVING count(*) FILTER (WHERE occ >= 2) > 0 OR name IN ('hostname', 'server_name', 'script_name', 'status', 'schema')
"""

HOST_SILENCE_GAPS_SQL = """
SELECT hostname, timezone('UTC', gap_start) AS gap_start, timezone('UTC', gap_end) AS gap_end,
       (epoch(gap_end) - epoch(gap_start))::BIGINT AS gap_seconds FROM (
  SELECT hostname, lag("timestamp") OVER (PARTITION BY hostname ORDER BY "timestamp") AS gap_start, "timestamp" AS gap_end
  FROM (SELECT DISTINCT hostname, "timestamp" FROM request_rows))
WHERE epoch(gap_end) - epoch(gap_start) > 300
"""

TRAFFIC_VS_PREVIOUS_DAY_SQL = f"""
WITH h AS (SELECT server_name, {_HOUR} AS hour, sum(req_count)::BIGINT AS req_count FROM request_rows GROUP BY ALL)
SELECT a.server_name, a.hour, a.req_count, coalesce(b.req_count, 0)::BIGINT AS prev_req_count,
       (a.req_count - coalesce(b.req_count, 0))::BIGINT AS change
FROM h a LEFT JOIN h b ON a.server_name = b.server_name AND b.hour = a.hour - INTERVAL 1 DAY
"""

APDEX_BY_SCRIPT_SQL = f"""
SELECT script_name, day, rows, satisfied, tolerating, (satisfied + tolerating / 2.0) / rows AS apdex FROM (
  SELECT script_name, {_DAY} AS day, count(*) AS rows,
         count(*) FILTER (WHERE req_time <= 0.5) AS satisfied,
         count(*) FILTER (WHERE req_time > 0.5 AND req_time <= 2.0) AS tolerating
  FROM request_rows GROUP BY ALL)
"""

SLIDING_RATE_5MIN_SQL = f"""
WITH m AS (SELECT server_name, {_MINUTE} AS minute, sum(req_count) AS req_count FROM request_rows GROUP BY ALL)
SELECT server_name, minute - k * INTERVAL 1 MINUTE AS window_start,
       minute - k * INTERVAL 1 MINUTE + INTERVAL 5 MINUTE AS window_end, sum(req_count)::BIGINT AS req_count
FROM m, range(0, 5) AS r(k)
GROUP BY server_name, window_start, window_end
"""

RATE_SPIKES_SQL = f"""
WITH m AS (SELECT server_name, {_MINUTE} AS minute, sum(req_count)::BIGINT AS req_count FROM request_rows GROUP BY ALL),
b AS (
  SELECT server_name, minute, req_count,
         coalesce(sum(req_count) OVER (PARTITION BY server_name ORDER BY minute
                                       RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING), 0)::DOUBLE / 60
           AS baseline
  FROM m)
SELECT server_name, minute, req_count, baseline FROM b WHERE baseline > 0 AND req_count > 3 * baseline
"""

HOST_ACTIVITY_SESSIONS_SQL = """
WITH s AS (SELECT hostname, "timestamp", count(*) AS rows, sum(req_count) AS req_count FROM request_rows GROUP BY ALL),
f AS (
  SELECT *, CASE WHEN lag("timestamp") OVER w IS NULL
                   OR epoch("timestamp") - epoch(lag("timestamp") OVER w) > 300 THEN 1 ELSE 0 END AS new
  FROM s WINDOW w AS (PARTITION BY hostname ORDER BY "timestamp")),
n AS (SELECT *, sum(new) OVER (PARTITION BY hostname ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS session FROM f)
SELECT hostname, timezone('UTC', min("timestamp")) AS session_start, timezone('UTC', max("timestamp")) AS session_end,
       sum(rows)::BIGINT AS rows, sum(req_count)::BIGINT AS req_count
FROM n GROUP BY hostname, session
"""

REQ_TIME_HISTOGRAM_SQL = """
SELECT script_name,
       CASE WHEN ms <= 1 THEN '1' WHEN ms <= 2 THEN '2' WHEN ms <= 5 THEN '5' WHEN ms <= 10 THEN '10'
            WHEN ms <= 20 THEN '20' WHEN ms <= 50 THEN '50' WHEN ms <= 100 THEN '100' WHEN ms <= 200 THEN '200'
            WHEN ms <= 500 THEN '500' WHEN ms <= 1000 THEN '1000' WHEN ms <= 2000 THEN '2000'
            WHEN ms <= 5000 THEN '5000' WHEN ms <= 10000 THEN '10000' ELSE '+Inf' END AS le,
       count(*) AS rows
FROM (SELECT script_name, req_time * 1000::FLOAT AS ms FROM request_rows)
GROUP BY ALL
"""

HTTPS_SHARE_DAILY_SQL = f"""
SELECT server_name, day, req_count, https_count, https_count::DOUBLE / req_count AS https_share FROM (
  SELECT server_name, {_DAY} AS day, sum(req_count)::BIGINT AS req_count,
         coalesce(sum(req_count) FILTER (WHERE schema = 'https'), 0)::BIGINT AS https_count
  FROM request_rows GROUP BY ALL)
"""
