"""Bulk-insert JSON lines: export, load, and the odd shapes senders produce."""

import json
import os

import pytest

from reqscope.operators.requests import conform
from reqscope.plans.tables import read
from reqscope.sources.jsonl import LINE_KEYS, jsonl_lines, load_lines
from tests.compare import assert_same, spark_rows
from tests.rows import request, requests_df

TIMERS = [(2, 0.25, ["group", "op"], ["db", "select"]), (1, 0.125, [], []), (3, 0.0625, ["group"], ["cache"])]
TAGS = [("os", "linux"), ("hostname", "edge"), ("os", "ios")]


def _rows(spark):
    return requests_df(spark, [
        request("2024-01-31 23:59:59", tags=TAGS, timers=TIMERS),
        request("2024-02-01 00:00:00", memory_footprint=None, script="/ü/x.php"),
        request("2024-02-01 00:00:00", memory_footprint=None, script="/ü/x.php"),
    ])


def test_export_key_order_and_values(spark):
    lines = [json.loads(r["line"]) for r in jsonl_lines(_rows(spark)).collect()]
    assert list(lines[0]) == LINE_KEYS
    assert lines[0]["timers.tag_name"] == [["group", "op"], [], ["group"]]
    assert lines[0]["tags.name"] == ["os", "hostname", "os"] and lines[0]["doc_size"] == 100
    assert lines[0]["timestamp"] == "2024-01-31 23:59:59"
    assert lines[1]["memory_footprint"] is None


def test_load_undoes_export(spark):
    rows = _rows(spark)
    loaded, rejected = load_lines(jsonl_lines(rows))
    assert rejected.count() == 0
    assert_same(spark_rows(conform(loaded)), spark_rows(rows))


def test_odd_lines(spark):
    # Lines reshaped, cut off or corrupted on purpose; made up for the test.
    good = json.loads(jsonl_lines(_rows(spark)).first()["line"])
    keyed = dict(good, **{"timers.tag_name": {"0": ["group", "op"], "2": ["group"]},
                          "timers.tag_value": {"0": ["db", "select"], "2": ["cache"]}})
    short = dict(good, **{"timers.tag_name": [["group", "op"]], "timers.tag_value": [["db", "select"]]})
    missing = {k: v for k, v in good.items() if k != "status"}
    mismatch = dict(good, **{"tags.value": ["linux"]})
    extra = dict(good, unknown=1)
    lines = [json.dumps(keyed), json.dumps(short), json.dumps(missing), json.dumps(mismatch), json.dumps(extra),
             json.dumps(good)[:40], "   ", json.dumps(good).replace("/", "\\/")]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    loaded, rejected = load_lines(df)
    reasons = sorted(r["reason"] for r in rejected.collect())
    assert reasons == ["missing key", "not a json object", "tag length mismatch"]
    rows = loaded.collect()
    assert len(rows) == 4
    assert [t["tag_name"] for t in rows[0]["timers"]] == [["group", "op"], [], ["group"]]
    assert [t["tag_name"] for t in rows[1]["timers"]] == [["group", "op"], [], []]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_round_trip_over_stored_rows(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    rows = read(spark, path, "request_rows")
    loaded, rejected = load_lines(jsonl_lines(rows))
    assert rejected.count() == 0
    assert_same(spark_rows(conform(loaded)), spark_rows(rows))
