"""Folding of request paths."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reqscope.functions import normalize_path

PATHS = [
    ("/index.php", "/index.php"),
    ("/static/app.js", "/static/*"),
    ("/static/img/a.b.png", "/static/*"),
    ("/api/users", "/api/users"),
    ("/api/v1.2/users", "/api/*"),
    ("/v1.2/users", "/v1.2/users"),
    ("/a/b.c.", "/a/b.c."),
    ("//x.y", "//*"),
    ("a/b/c.d", "a/b/c.d"),
    ("/a/.env", "/a/*"),
    ("/a/b.js?v=1.2", "/a/*"),
    ("/a/b\nc.d", "/a/*"),
]


def _fold(spark, paths):
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    return [r[0] for r in df.select(normalize_path(F.col("p"))).collect()]


def test_path_cases(spark):
    assert _fold(spark, [p for p, _ in PATHS]) == [f for _, f in PATHS]


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(alphabet="/.ab\n ", max_size=12), min_size=50, max_size=50))
def test_folding_is_idempotent(spark, paths):
    once = _fold(spark, paths)
    assert _fold(spark, once) == once
