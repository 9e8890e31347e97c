"""Helpers that build request packets for tests."""

from __future__ import annotations

import datetime as dt

from reqscope.schemas import PACKETS
from reqscope.sources.wire import request_class

UTC = dt.timezone.utc


def encode(**fields) -> bytes:
    """Serialize a request message with the given fields."""
    message = request_class()()
    for name, value in fields.items():
        if isinstance(value, list):
            getattr(message, name).extend(value)
        else:
            setattr(message, name, value)
    return message.SerializeToString()


def at(text: str) -> dt.datetime:
    """A UTC timestamp from 'yyyy-MM-dd HH:mm:ss[.fff]'."""
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    return dt.datetime.strptime(text, fmt).replace(tzinfo=UTC)


def packets_df(spark, rows):
    """A packets DataFrame from (feed, 'time', payload bytes) tuples."""
    return spark.createDataFrame([(f, at(t), p) for f, t, p in rows], PACKETS)


# A worked request: a zero count, a repeated tag, a tag named like a
# dimension and a timer without tags.  Values are made up for the test.
WORKED = dict(
    hostname="web1",
    server_name="www.example.com",
    script_name="/shop/pay.php",
    status=200,
    schema="https",
    request_count=0,
    document_size=2048,
    memory_peak=4096,
    memory_footprint=8192,
    request_time=0.5,
    ru_utime=0.25,
    ru_stime=0.125,
    dictionary=["os", "linux", "ios", "hostname", "edge", "group", "db", "op", "select", "cache"],
    tag_name=[0, 3, 0],
    tag_value=[1, 4, 2],
    timer_hit_count=[2, 1, 3],
    timer_value=[0.25, 0.125, 0.0625],
    timer_tag_count=[2, 0, 1],
    timer_tag_name=[5, 7, 5],
    timer_tag_value=[6, 8, 9],
)
WORKED_AT = "2024-01-31 23:59:59.750"
