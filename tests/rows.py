"""Helpers that build request rows for tests."""

from __future__ import annotations

from reqscope.schemas import REQUESTS
from tests.packets import at


def request(ts: str, req_time: float = 0.5, req_count: int = 1, host: str = "web1", script: str = "/a.php",
            status: int = 200, tags=None, timers=None, memory_footprint=1024, server: str = "www.example.test") -> tuple:
    return (
        host, server, script, req_time, 100.0, 2048, status, memory_footprint, "https", 0.25, 0.125,
        tags or [], timers or [], req_count, at(ts),
    )


def requests_df(spark, rows):
    return spark.createDataFrame(rows, REQUESTS)
