"""Why requests are slow: hosts, releases, timers and gradual drift, each against a fair comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqscope.functions import day_bucket, hour_bucket, minute_bucket, month_key
from reqscope.functions.nested import tag_lookup
from reqscope.operators.analytics import timer_contributions
from reqscope.operators.joins import broadcast_if_small
from reqscope.operators.percentiles import exact_percentiles
from reqscope.schemas import DIMS


def report_dimension_cost(requests: DataFrame) -> DataFrame:
    """How many minute-report rows a day has, as it is and with one dimension less, and how far that reduces its requests.

    Requests are merged to report keys first, so that only those are grouped
    once more for each dimension left out.
    """
    keys = requests.groupBy(minute_bucket("timestamp").alias("minute"), *DIMS).agg(F.count("*").alias("n"))
    less = ["", *DIMS]
    sets = [["minute", *(d for d in DIMS if d != dropped)] for dropped in less]
    grouped = keys.groupingSets(sets, "minute", *DIMS).agg(F.grouping_id().alias("id"), F.sum("n").alias("n"))
    # A bit of the grouping id is set for the column that was left out; the last dimension has the lowest.
    names = F.create_map(*(F.lit(x) for i, d in enumerate(less) for x in (0 if not d else 1 << (len(DIMS) - i), d)))
    daily = grouped.groupBy(day_bucket("minute").alias("day"), names[F.col("id")].alias("dropped")).agg(
        F.sum("n").alias("raw_rows"), F.count("*").alias("report_rows")
    )
    return daily.withColumn("reduction", F.col("raw_rows") / F.col("report_rows"))


def slow_hosts_daily(requests: DataFrame) -> DataFrame:
    """Each host's request time per day against what its scripts take on average over all hosts that day.

    Only one row per host, day and script reaches the comparison, however busy a script is.
    """
    own = requests.groupBy("hostname", day_bucket("timestamp").alias("day"), "script_name").agg(
        F.count("*").alias("n"), F.sum(F.col("req_time").cast("double")).alias("t")
    )
    peers = Window.partitionBy("day", "script_name")
    compared = own.withColumn("expected", F.col("n") * F.sum("t").over(peers) / F.sum("n").over(peers))
    daily = compared.groupBy("hostname", "day").agg(
        F.sum("n").alias("rows"), F.sum("t").alias("req_time_sum"), F.sum("expected").alias("expected_sum")
    )
    return daily.withColumn("slowness", F.try_divide("req_time_sum", "expected_sum"))


def latency_drift(requests: DataFrame, allowed: float = 0.625, alarm: float = 10.0) -> DataFrame:
    """Scripts that grow slower little by little: a cumulative sum of requests slower than the first day's median.

    Each hour adds its slow requests less the share ``allowed`` of all, and the
    sum never falls below zero.  That equals the running sum less its smallest
    value so far, so windows over hourly counts suffice.
    """
    timed = requests.select("script_name", "req_time", "timestamp")
    first = timed.groupBy("script_name").agg(F.min(day_bucket("timestamp")).alias("first_day"))
    dated = timed.join(broadcast_if_small(first), "script_name")
    in_first = day_bucket("timestamp") == F.col("first_day")
    median = exact_percentiles(dated.where(in_first), ["script_name"], "req_time", {"baseline": 50}).select("script_name", "baseline")
    later = dated.where(~in_first).join(broadcast_if_small(median), "script_name")
    hourly = later.groupBy("script_name", hour_bucket("timestamp").alias("hour")).agg(
        F.first("baseline").alias("baseline"), F.count("*").alias("rows"), F.count_if(F.col("req_time") > F.col("baseline")).alias("slow_rows")
    )
    so_far = Window.partitionBy("script_name").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    summed = hourly.withColumn("_sum", F.sum(F.col("slow_rows") - allowed * F.col("rows")).over(so_far))
    drift = summed.withColumn("drift", F.col("_sum") - F.least(F.lit(0.0), F.min("_sum").over(so_far)))
    # Hours without drift part the runs; the hour before a run belongs to its number, but not to the run.
    numbered = drift.withColumn("_run", F.count_if(F.col("drift") == 0).over(so_far))
    run = Window.partitionBy("script_name", "_run")
    since = F.when(F.col("drift") > 0, F.min(F.when(F.col("drift") > 0, F.col("hour"))).over(run))
    return numbered.select(
        "script_name", "hour", "baseline", "rows", "slow_rows", "drift", since.alias("since"), (F.col("drift") > alarm).alias("drifting")
    )


def _is_error(status: Column) -> Column:
    return status.between(500, 599)


def release_comparison(requests: DataFrame, base: str, new: str, tag: str = "app_version") -> DataFrame:
    """Latency and errors per script of two values of a tag, for scripts that have requests with both."""
    value = tag_lookup(F.col("tags"), tag)
    sides = F.when(value == base, "base").when(value == new, "new")
    rows = requests.select("script_name", "req_time", "status", sides.alias("side")).where("side is not null")
    keys = ["script_name", "side"]
    errors = rows.groupBy(*keys).agg((F.count_if(_is_error(F.col("status"))) / F.count("*")).alias("error_share"))
    both = exact_percentiles(rows, keys, "req_time", {"p50": 50, "p95": 95}).join(errors, keys)
    measures = ["rows", "p50", "p95", "error_share"]
    wide = both.groupBy("script_name").agg(
        *(F.max(F.when(F.col("side") == side, F.col(m))).alias(f"{side}_{m}") for m in measures for side in ("base", "new"))
    )
    return wide.where("base_rows is not null and new_rows is not null")


def slow_request_causes(requests: DataFrame) -> DataFrame:
    """Seconds per request under each timer tag, in the slowest 5 % of a script's requests and in the others."""
    limits = exact_percentiles(requests, ["script_name"], "req_time", {"p95": 95}).select("script_name", "p95")
    judged = requests.select("script_name", "req_time", "timers").join(broadcast_if_small(limits), "script_name")
    judged = judged.withColumn("slow", F.col("req_time") > F.col("p95"))
    counts = judged.groupBy("script_name").agg(F.count_if("slow").alias("slow_rows"), F.count_if(~F.col("slow")).alias("normal_rows"))
    timed = timer_contributions(judged, F.struct("script_name", "slow"), "of").groupBy("of.script_name", "tag_name", "tag_value").agg(
        *(F.sum(F.when(F.col("of.slow") == slow, F.col("value").cast("double")).otherwise(0.0)).alias(name) for slow, name in ((True, "s"), (False, "n")))
    )
    return timed.join(counts.where("slow_rows > 0"), "script_name").select(
        "script_name", "tag_name", "tag_value", "slow_rows", "normal_rows",
        (F.col("s") / F.col("slow_rows")).alias("slow_seconds"), F.coalesce(F.try_divide("n", "normal_rows"), F.lit(0.0)).alias("normal_seconds"),
    )


def report_freshness(partials: DataFrame, compacted: DataFrame) -> DataFrame:
    """Per feed and month, the newest stored minute and the number of batches not compacted yet."""
    stored = partials.groupBy("feed", month_key("timestamp").alias("month"), "flush_id").agg(F.max("timestamp").alias("newest"))
    done = compacted.where("compacted_at is not null").select("month", "flush_id", F.lit(True).alias("done")).distinct()
    open_batch = F.count_if(F.col("done").isNull())
    return stored.join(done, ["month", "flush_id"], "left").groupBy("feed", "month").agg(
        F.max("newest").alias("newest_minute"), open_batch.alias("open_batches")
    )


def latency_change_drivers(requests: DataFrame) -> DataFrame:
    """What each script adds to the change of its server's mean request time since the day before.

    The change splits into slower answers and a larger share of the traffic,
    each weighted with the mean of both days, so all effects of a server and
    day add up to the change of its mean.
    """
    day = day_bucket("timestamp")
    daily = requests.groupBy("server_name", day.alias("day"), "script_name").agg(
        F.count("*").alias("n"), F.sum(F.col("req_time").cast("double")).alias("t")
    )
    # Each day's figures count for the day itself and, as the past, for the next one.
    now = F.struct("day", F.col("n").alias("rows"), "t", F.lit(0).cast("long").alias("prev_rows"), F.lit(0.0).alias("prev_t"))
    past = F.struct((F.col("day") + F.expr("interval 24 hours")).alias("day"), F.lit(0).cast("long").alias("rows"), F.lit(0.0).alias("t"),
                    F.col("n").alias("prev_rows"), F.col("t").alias("prev_t"))
    both = daily.select("server_name", "script_name", F.inline(F.array(now, past))).groupBy("server_name", "day", "script_name").agg(
        *(F.sum(c).alias(c) for c in ("rows", "t", "prev_rows", "prev_t"))
    )
    server = Window.partitionBy("server_name", "day")
    shares = both.withColumn("all", F.sum("rows").over(server)).withColumn("prev_all", F.sum("prev_rows").over(server)).where("all > 0 and prev_all > 0")
    s, before = F.col("rows") / F.col("all"), F.col("prev_rows") / F.col("prev_all")
    m, mean_before = F.try_divide("t", "rows"), F.try_divide("prev_t", "prev_rows")
    stays = (F.col("rows") > 0) & (F.col("prev_rows") > 0)
    speed = F.when(stays, (m - mean_before) * (s + before) / 2).otherwise(0.0)
    mix = F.when(stays, (s - before) * (m + mean_before) / 2).when(F.col("rows") > 0, s * m).otherwise(-before * mean_before)
    return shares.select("server_name", "day", "script_name", "rows", "prev_rows", speed.alias("speed_effect"), mix.alias("mix_effect"))


def error_common_factors(requests: DataFrame, percent: int = 1) -> DataFrame:
    """Attributes, and pairs of them, found in at least ``percent`` of all 5xx answers, and how much likelier errors are with them.

    A pair is only as frequent as its rarer attribute, so pairs are built from
    frequent attributes alone.  There are at most 100 / ``percent`` of these for
    each attribute that an erroneous request has on average; their list goes to all tasks.
    """
    named = [F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in ("hostname", "schema", "script_name", "server_name")]
    known = F.filter("tags", lambda t: t["name"].isNotNull() & t["value"].isNotNull())
    names = F.array_distinct(F.transform(known, lambda t: t["name"]))
    first = F.transform(names, lambda n: F.struct(F.concat(F.lit("tag."), n).alias("name"), F.filter(known, lambda t: t["name"] == n)[0]["value"].alias("value")))
    rows = requests.select(_is_error(F.col("status")).alias("error"), F.array_sort(F.concat(F.array(*named), F.coalesce(first, F.array()))).alias("has"))
    total, errors = rows.agg(F.count("*"), F.count_if("error")).first()
    enough = lambda n: n * 100 >= errors * percent
    label = lambda a: F.concat(F.length(a["name"]).cast("string"), F.lit(" "), a["name"], a["value"])
    frequent = rows.where("error").select(F.explode("has").alias("a")).groupBy("a").count().where(enough(F.col("count")))
    frequent = [r[0] for r in frequent.select(label(F.col("a"))).collect()]
    rows = rows.select("error", F.filter("has", lambda a: label(a).isin(frequent)).alias("has"))
    nothing = F.lit(None).cast("struct<name:string,value:string>")
    alone = F.transform("has", lambda a: F.struct(a.alias("a"), nothing.alias("b")))
    pairs = F.flatten(F.transform("has", lambda a, i: F.transform(F.slice("has", i + 2, F.size("has")), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    counted = rows.select("error", F.inline(F.concat(alone, pairs))).groupBy("a", "b").agg(F.count("*").alias("rows"), F.count_if("error").alias("error_rows"))
    return counted.where(enough(F.col("error_rows"))).select(
        F.col("a.name").alias("name_1"), F.col("a.value").alias("value_1"), F.col("b.name").alias("name_2"), F.col("b.value").alias("value_2"),
        "rows", "error_rows", (F.col("error_rows") / F.col("rows") / F.lit(errors / total if errors else 1.0)).alias("lift"),
    )
