"""Learned views on rows with an answer known by construction (values made up for the test)."""

from pyspark.sql import functions as F

from reqscope.operators import models
from tests.rows import request, requests_df


def _steady(script, minutes, req_time, host="web1", server="www.example.test"):
    return [request(f"2024-01-31 {10 + m // 60:02d}:{m % 60:02d}:{s:02d}", req_time + 0.001 * (s % 3), 1, host, script,
                    server=server)
            for m in range(minutes) for s in (5, 25, 45)]


def test_anomaly_detection_flags_the_slow_minute(spark):
    rows = _steady("/a.php", 30, 0.1) + [request("2024-01-31 10:40:0%d" % s, 3.0, 1, script="/a.php") for s in range(3)]
    flagged = models.latency_anomaly_detection(requests_df(spark, rows)).collect()
    assert [r["minute"].strftime("%H:%M") for r in flagged] == ["10:40"]


def test_clustering_separates_different_endpoints(spark):
    fast = [s for i in range(4) for s in _steady(f"/fast{i}.php", 2, 0.01)]
    slow = [r[:4] + (9_000_000.0, 512 << 20) + r[6:] for i in range(4) for r in _steady(f"/slow{i}.php", 2, 2.0)]
    out = models.script_profile_clustering(requests_df(spark, fast + slow), k=2).collect()
    cluster = {r["script_name"]: r["cluster"] for r in out}
    assert len({cluster[f"/fast{i}.php"] for i in range(4)}) == 1
    assert len({cluster[f"/slow{i}.php"] for i in range(4)}) == 1
    assert cluster["/fast0.php"] != cluster["/slow0.php"]


def test_forecast_of_a_repeating_day(spark):
    rows = [request(f"2024-01-{d:02d} 10:{m:02d}:00", 0.1, 2) for d in (29, 30, 31) for m in range(3)]
    out = models.traffic_forecast(requests_df(spark, rows)).orderBy("minute").collect()
    assert [r["minute"].strftime("%Y-%m-%d %H:%M") for r in out] == ["2024-02-01 10:00", "2024-02-01 10:01", "2024-02-01 10:02"]
    assert all(r["forecast"] == 2.0 and r["days"] == 3 for r in out)
    assert models.traffic_forecast(requests_df(spark, rows)).agg(F.sum("forecast")).first()[0] == 6.0
