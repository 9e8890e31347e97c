"""Unusual values that must not stop a report."""

from pyspark.sql import functions as F

from reqscope.functions.paths import normalize_path
from reqscope.operators.analytics import error_rate_by_script, https_share_daily
from reqscope.operators.percentiles import exact_percentiles
from reqscope.sources.jsonl import jsonl_lines, load_lines
from tests.rows import request, requests_df


def test_a_request_count_of_zero_has_no_share(spark):
    rows = requests_df(spark, [request("2024-01-10 00:00:00")]).withColumn("req_count", F.lit(0).cast("bigint"))
    assert error_rate_by_script(rows).first()["error_share"] is None
    assert https_share_daily(rows).first()["https_share"] is None


def test_infinite_values_rank_last(spark):
    df = spark.createDataFrame([("a", v) for v in (1.0, 2.0, float("inf"), float("-inf"))], "k string, v double")
    row = exact_percentiles(df, ["k"], "v").first()
    assert (row["p50"], row["p99"]) == (1.0, float("inf"))


def test_paths_fold_below_the_first_directory(spark):
    cases = {
        "/static/app.js": "/static/*", "/api/v1.2/users": "/api/*", "//x.y": "//*", "/a/.env": "/a/*", "/a/b\nc.d": "/a/*",
        "/v1.2/users": "/v1.2/users", "/a/b.c.": "/a/b.c.", "a/b/c.d": "a/b/c.d", "/index.php": "/index.php", "/a/*": "/a/*", "": "",
    }
    df = spark.createDataFrame([(p,) for p in cases], "p string")
    assert {r.p: r.f for r in df.select("p", normalize_path("p").alias("f")).collect()} == cases


def test_only_one_whole_json_object_is_a_line(spark):
    good = jsonl_lines(requests_df(spark, [request("2024-01-10 00:00:00")])).first()["line"]
    size = good.replace('"doc_size":', '"doc_size":0.5,"was":')
    lines = [good, size, good + " tail", good + good, good + "," + good, good.replace('"', "'")]
    rows, rejected = load_lines(spark.createDataFrame([(x,) for x in lines], "line string"))
    assert rows.count() == 2 and rejected.count() == 4
    assert 0.5 in [r["doc_size"] for r in rows.collect()]
