"""The command-line runner offers every query function."""

from reqscope.__main__ import available


def test_runner_lists_queries():
    names = set(available())
    assert {"minute_report", "decode_packets", "php_feed_ingest", "traffic_forecast"} <= names
    assert not any(n.startswith("_") for n in names)
