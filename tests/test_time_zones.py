"""Buckets and renderings are UTC whatever the session time zone is."""

import json

from pyspark.sql import functions as F

from reqscope.functions import day_bucket, format_utc, hour_bucket, month_key
from reqscope.operators.logs import log_entries
from reqscope.operators.reports import tag_report
from reqscope.sources.jsonl import jsonl_lines, load_lines
from tests.rows import request, requests_df


def test_utc_regardless_of_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        rows = requests_df(spark, [request("2024-01-31 23:59:59", tags=[("http_host", "h")])])
        r = rows.select(
            F.unix_seconds(day_bucket("timestamp")).alias("day"),
            F.unix_seconds(hour_bucket("timestamp")).alias("hour"),
            month_key("timestamp").alias("month"),
            format_utc("timestamp", "yyyy-MM-dd HH:mm:ss").alias("text"),
        ).first()
        assert r["day"] == 1706659200 and r["hour"] == 1706742000 and r["month"] == 202401
        assert r["text"] == "2024-01-31 23:59:59"
        assert log_entries(rows).first()["ts"] == "2024-01-31T23:59:59Z"
        assert json.loads(jsonl_lines(rows).first()["line"])["timestamp"] == "2024-01-31 23:59:59"
        loaded, _ = load_lines(jsonl_lines(rows))
        assert loaded.select(F.unix_seconds("timestamp")).first()[0] == 1706745599
        assert tag_report(rows).select(F.unix_seconds("timestamp")).first()[0] == 1706659200
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
