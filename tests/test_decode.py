"""Decoding and validation of packets."""

import pytest

from reqscope.sources.packets import decode_packets, decode_wire, packet_rejects
from tests.packets import WORKED, WORKED_AT, encode, packets_df

WIRE_CASES = [
    ("", {"hostname": "", "request_time": 0.0, "status": 0, "timer_hit_count": []}),
    ("0a01613d0000003f8001c801", {"hostname": "a", "request_time": 0.5, "status": 200}),
    ("50015002", {"timer_hit_count": [1, 2]}),
    ("52020102", {"timer_hit_count": [1, 2]}),
    ("0a01610a0162", {"hostname": "b"}),
    ("30ffffffff0f", {"memory_peak": 4294967295}),
    ("0a01619201030a0162", {"hostname": "a"}),
    ("0a0161b5010000803f", {"hostname": "a"}),
]


def _decode(spark, payloads, validate=True):
    df = packets_df(spark, [("php", "2024-01-31 10:00:00", p) for p in payloads])
    return (decode_packets(df) if validate else decode_wire(df)).collect()


@pytest.mark.parametrize("hexbytes,expected", WIRE_CASES)
def test_wire_cases_decode(spark, hexbytes, expected):
    (row,) = _decode(spark, [bytes.fromhex(hexbytes)], validate=False)
    assert row["error"] is None
    for k, v in expected.items():
        assert row[k] == v


# A truncated string and an invalid UTF-8 byte, made up for the test.
@pytest.mark.parametrize("hexbytes", ["0a0561", "0a01ff"])
def test_truncated_and_bad_utf8_are_undecodable(spark, hexbytes):
    (row,) = _decode(spark, [bytes.fromhex(hexbytes)])
    assert row["error"] == "undecodable"
    assert row["hostname"] is None and row["dictionary"] is None


def _with(**changes):
    fields = dict(WORKED)
    fields.update(changes)
    return encode(**fields)


# Deliberately corrupted variants of the worked request, made up for the test.
BAD = [
    ({"tag_name": [0, 3, 10]}, "bad id"),
    ({"tag_name": [0, 3, 4294967295]}, "bad id"),
    ({"tag_value": [1]}, "short array"),
    ({"timer_value": [0.25]}, "short array"),
    ({"timer_tag_count": [2]}, "short array"),
    ({"timer_tag_count": [2, 0, 5]}, "short array"),
    ({"timer_tag_value": [6, 8, 99]}, "bad id"),
    ({"tag_name": [0, 3, 10], "tag_value": [1]}, "bad id"),
    ({"timer_tag_count": [2, 0, 5], "timer_tag_name": [5, 7, 50]}, "bad id"),
]


@pytest.mark.parametrize("change,reason", BAD)
def test_malformed_messages_are_rejected_with_a_reason(spark, change, reason):
    (row,) = _decode(spark, [_with(**change)])
    assert row["error"] == reason


def test_timers_without_values_are_short(spark):
    (row,) = _decode(spark, [bytes.fromhex("50015002")])
    assert row["error"] == "short array"


def test_surplus_items_are_ignored(spark):
    (row,) = _decode(spark, [_with(tag_value=[1, 4, 2, 9])])
    assert row["error"] is None


def test_accepted_plus_rejected_equals_input(spark):
    payloads = [encode(**WORKED), b"\x0a\x05a", _with(tag_value=[1]), b"", encode(**WORKED)]
    df = packets_df(spark, [("php", WORKED_AT, p) for p in payloads])
    decoded = decode_packets(df).collect()
    rejected = packet_rejects(df).collect()
    assert len(decoded) == len(payloads)
    assert len(rejected) == sum(1 for r in decoded if r["error"] is not None) == 2
    assert {r["reason"] for r in rejected} == {"undecodable", "short array"}
    assert all(r["payload"] is not None for r in rejected)
