"""The watermarked minute report closes minutes and drops rows that arrive after."""

from pyspark.sql import functions as F

from reqscope.streaming import feeds
from tests.packets import encode, packets_df


def test_late_rows_are_dropped_after_the_watermark(spark, scratch):
    landing, out, cp = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/cp"

    # Packets with invented values, landed out of order on purpose.
    def land(times):
        rows = [("php", t, encode(hostname="h", script_name="/a.php", request_count=1, request_time=0.5)) for t in times]
        packets_df(spark, rows).coalesce(1).write.mode("append").parquet(landing)

    def run():
        feeds.watermarked_minute_report(spark, landing, out, cp, lateness="1 minute", available_now=True,
                                        max_files_per_trigger=1).awaitTermination()

    land(["2024-01-31 10:00:10", "2024-01-31 10:00:20"])
    run()
    land(["2024-01-31 10:05:00"])
    run()
    land(["2024-01-31 10:00:30", "2024-01-31 10:10:00"])
    run()
    report = spark.read.parquet(out).where(F.col("timestamp") == F.lit("2024-01-31 10:00:00").cast("timestamp"))
    assert [r["req_count"] for r in report.collect()] == [2]
