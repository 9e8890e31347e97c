"""Web-server errors matched with application requests near them, as both arrive.

Each micro-batch compares what is new with what earlier ones brought, however
late it lands: new errors with all application packets near them, and earlier
errors with the new packets only.  The counts are added up when they are read.
Packets near an error are counted by running sums, so a busy script never
pairs each error with each packet.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from reqscope.sources.packets import accepted, decode_packets, read_packets
from reqscope.streaming.feeds import _start, batch_key

ERROR = ["received_at", "hostname", "server_name", "script_name", "status"]
SEEN = "feed string, received_at timestamp, hostname string, server_name string, script_name string, status long, packets long, hour long, batch string"
MATCHES = "origin string, received_at timestamp, hostname string, server_name string, script_name string, status long, packets long, php_packets long, php_errors long"
HOUR = 3_600_000_000
CHUNK = 600_000_000


def _hour(micros) -> F.Column:
    return F.floor(micros / HOUR).cast("long")


def _failed() -> F.Column:
    return F.col("status").between(500, 599)


def count_near(rows: DataFrame, key: str, seconds: int) -> DataFrame:
    """For each nginx row of ``rows``, the php packets and errors at most ``seconds`` away on the same server and script.

    Rows of batch ``key`` count everything near them, earlier ones only what
    is new in it.  ``packets`` is the number of equal packets that a row is.
    """
    reach, at = seconds * 1_000_000, F.unix_micros("received_at")
    new = F.col("batch") == key
    chunk = lambda micros: F.floor(micros / CHUNK).cast("long")
    place = ["server_name", "script_name"]
    # An error looks at the running sums just before and just after its surroundings.
    web = rows.where("feed = 'nginx'").select(
        F.struct("batch", *ERROR, "packets").alias("error"), *place, chunk(at).alias("chunk"), new.alias("new"),
        F.inline(F.array(F.struct((at - reach).alias("at"), F.lit(0).alias("turn"), F.lit(-1).alias("sign")),
                         F.struct((at + reach).alias("at"), F.lit(2).alias("turn"), F.lit(1).alias("sign")))),
    )
    app = rows.where("feed = 'php'").select(
        *place, F.explode(F.sequence(chunk(at - reach), chunk(at + reach))).alias("chunk"), at.alias("at"), F.lit(1).alias("turn"),
        F.col("packets").alias("all"), F.when(_failed(), F.col("packets")).alias("all_failed"),
        F.when(new, F.col("packets")).alias("late"), F.when(new & _failed(), F.col("packets")).alias("late_failed"),
    )
    so_far = Window.partitionBy(*place, "chunk").orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda whole, late: F.coalesce(F.when(F.col("new"), F.sum(whole).over(so_far)).otherwise(F.sum(late).over(so_far)), F.lit(0))
    sums = web.unionByName(app, allowMissingColumns=True).select(
        "error", "sign", total("all", "late").alias("near"), total("all_failed", "late_failed").alias("failed")
    )
    counted = sums.where("sign is not null").groupBy("error").agg(
        F.sum(F.col("sign") * F.col("near")).alias("php_packets"), F.sum(F.col("sign") * F.col("failed")).alias("php_errors")
    )
    return counted.select(F.col("error.batch").alias("origin"), *[f"error.{c}" for c in [*ERROR, "packets"]], "php_packets", "php_errors")


def error_match_writer(root: str, seconds: int = 10, name: str = "matches"):
    """The micro-batch function of the match stream; a batch that runs again replaces what it stored."""
    reach = seconds * 1_000_000

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        spark, key, at = batch.sparkSession, batch_key(name, batch_id), F.unix_micros("received_at")
        messages = accepted(decode_packets(batch.where("feed in ('nginx', 'php')"))).where((F.col("feed") == "php") | _failed())
        host = F.when(F.col("feed") == "nginx", F.col("hostname")).alias("hostname")
        fresh = messages.groupBy("feed", "received_at", host, "server_name", "script_name", F.col("status").cast("long").alias("status")).agg(
            F.count("*").alias("packets")
        )
        fresh = fresh.withColumn("hour", _hour(at)).withColumn("batch", F.lit(key)).persist()
        try:
            hours = fresh.select(F.explode(F.sequence(_hour(at - reach), _hour(at + reach))).alias("hour")).distinct()
            hours = [r.hour for r in hours.collect()]
            out = fresh.repartition("hour").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            out.partitionBy("hour", "batch").parquet(f"{root}/seen")
            earlier = spark.read.schema(SEEN).parquet(f"{root}/seen").where(F.col("hour").isin(hours) & (F.col("batch") < key))
            found = count_near(fresh.unionByName(earlier), key, seconds).where((F.col("origin") == key) | (F.col("php_packets") > 0))
            found.withColumn("batch", F.lit(key)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                "batch"
            ).parquet(f"{root}/matches")
        finally:
            fresh.unpersist()

    return write


def web_error_stream(spark: SparkSession, landing: str, root: str, checkpoint: str, seconds: int = 10,
                     trigger_seconds: int = 60, available_now: bool = False,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Match each 5xx answer of the web server with php packets at most ``seconds`` earlier or later.

    Works on packets landed below ``landing`` and stores below ``root``;
    ``matched_errors`` reads the result.  No packet is too late to count.
    """
    stream = read_packets(spark, landing, streaming=True, max_files_per_trigger=max_files_per_trigger)
    return _start(stream, error_match_writer(root, seconds), checkpoint, trigger_seconds, available_now, None)


def matched_errors(spark: SparkSession, root: str) -> DataFrame:
    """One row per web-server error, with php_packets and php_errors near it; both are 0 if there are none."""
    try:
        stored = spark.read.schema(MATCHES).parquet(f"{root}/matches")
    except AnalysisException:  # nothing has landed yet
        stored = spark.createDataFrame([], MATCHES)
    merged = stored.groupBy("origin", *ERROR, "packets").agg(F.sum("php_packets").alias("php_packets"), F.sum("php_errors").alias("php_errors"))
    return merged.withColumn("copy", F.explode(F.expr("sequence(1, packets)"))).select(*ERROR, "php_packets", "php_errors")
