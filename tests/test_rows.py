"""Request rows from decoded packets: tags, timers, scalars and log renderings."""

import json

from pyspark.sql import functions as F

from reqscope.functions import tag_lookup
from reqscope.operators.logs import log_entries
from reqscope.operators.requests import request_tags, request_timers, to_requests
from reqscope.sources.packets import decode_packets
from tests.packets import WORKED, WORKED_AT, encode, packets_df


def _worked(spark):
    return decode_packets(packets_df(spark, [("php", WORKED_AT, encode(**WORKED))]))


def test_worked_request_row(spark):
    (row,) = to_requests(_worked(spark)).collect()
    assert row["req_count"] == 1
    assert [(t["name"], t["value"]) for t in row["tags"]] == [("os", "linux"), ("hostname", "edge"), ("os", "ios")]
    assert [t["tag_name"] for t in row["timers"]] == [["group", "op"], [], ["group"]]
    assert [t["tag_value"] for t in row["timers"]] == [["db", "select"], [], ["cache"]]
    assert [t["hit_count"] for t in row["timers"]] == [2, 1, 3]
    assert row["doc_size"] == 2048.0 and row["mem_peak_usage"] == 4096
    assert row["timestamp"].strftime("%Y-%m-%d %H:%M:%S") == "2024-01-31 23:59:59"


def test_tag_lookup_takes_first_value(spark):
    rows = to_requests(_worked(spark)).select(
        tag_lookup(F.col("tags"), "os").alias("os"), tag_lookup(F.col("tags"), "http_host").alias("h")
    ).collect()
    assert (rows[0]["os"], rows[0]["h"]) == ("linux", "")


def test_labels_line_and_ts(spark):
    (row,) = log_entries(to_requests(_worked(spark))).collect()
    assert row["labels"] == (
        '{hostname="edge",server_name="www.example.com",script_name="/shop/pay.php",status="200",schema="https",os="ios"}'
    )
    assert row["ts"] == "2024-01-31T23:59:59Z"
    line = json.loads(row["line"])
    assert list(line) == ["doc_size", "mem_peak_usage", "req_time", "ru_utime", "ru_stime", "memory_footprint", "req_count", "timers"]
    assert line["doc_size"] == 2048 and line["req_count"] == 1 and line["memory_footprint"] == 8192
    assert json.loads(line["timers"]) == {
        "value": [0.25, 0.125, 0.0625],
        "hit_count": [2, 1, 3],
        "tag_name": [["group", "op"], [], ["group"]],
        "tag_value": [["db", "select"], [], ["cache"]],
    }


def test_line_without_timers_has_no_timers_key(spark):
    fields = {k: v for k, v in WORKED.items() if not k.startswith("timer_")}
    df = decode_packets(packets_df(spark, [("php", WORKED_AT, encode(**fields))]))
    (row,) = log_entries(to_requests(df)).collect()
    assert "timers" not in json.loads(row["line"])


def test_label_values_are_escaped(spark):
    # Made-up values with a quote, a backslash and a line break.
    fields = dict(WORKED, hostname='we"b\\1\nx', tag_name=[], tag_value=[])
    df = decode_packets(packets_df(spark, [("php", WORKED_AT, encode(**fields))]))
    (row,) = log_entries(to_requests(df)).collect()
    assert row["labels"].startswith('{hostname="we\\"b\\\\1\\nx",')


def test_tag_and_timer_listings(spark):
    tags = request_tags(_worked(spark)).orderBy("position").collect()
    assert [(r["position"], r["name"], r["value"]) for r in tags] == [(1, "os", "linux"), (2, "hostname", "edge"), (3, "os", "ios")]
    timers = request_timers(_worked(spark)).orderBy("position").collect()
    assert [(r["position"], r["hit_count"], r["tag_name"]) for r in timers] == [
        (1, 2, ["group", "op"]), (2, 1, []), (3, 3, ["group"])
    ]


def test_large_document_size_rounds_to_float(spark):
    df = decode_packets(packets_df(spark, [("php", WORKED_AT, encode(document_size=16777217))]))
    (row,) = to_requests(df).collect()
    assert row["doc_size"] == 16777216.0
