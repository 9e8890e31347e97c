"""Alerts of silent hosts do not depend on the order in which packets land."""

import random

from reqscope.streaming.silences import END, START, recorded_alerts, silent_host_stream, split_gaps
from tests.packets import encode, packets_df


def land_and_run(spark, scratch, rows):
    packets_df(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
    silent_host_stream(spark, f"{scratch}/landing", f"{scratch}/alerts", f"{scratch}/cp", available_now=True).awaitTermination()
    text = lambda t: t and f"{t:%H:%M:%S}"
    return sorted((r.hostname, text(r.last_seen), text(r.resumed_at)) for r in recorded_alerts(spark, f"{scratch}/alerts").collect())


def test_alerts_over_restarts_and_late_packets(spark, scratch):
    # Made-up hosts; the stream restarts from its checkpoint for every landed file.
    def packets(*rows):
        return [("php", f"2024-02-01 {t}", encode(hostname=h)) for h, t in rows]

    assert land_and_run(spark, scratch, packets(("a", "10:00:00"), ("b", "10:00:00"), ("b", "10:05:00"), ("", "10:30:00"))) == []
    # Host a has been silent for over five minutes: its alert is raised while that lasts.
    assert land_and_run(spark, scratch, packets(("b", "10:05:01"), ("b", "10:09:00"))) == [("a", "10:00:00", None)]
    # It returns, and so does the same packet again; b falls silent.
    back = packets(("a", "10:20:00"), ("a", "10:20:00"))
    assert land_and_run(spark, scratch, back) == [("a", "10:00:00", "10:20:00"), ("b", "10:09:00", None)]
    # Late packets split one silence and shorten the other; bytes that are no packet change nothing.
    late = packets(("a", "10:08:00"), ("b", "10:13:00")) + [("php", "2024-02-01 11:00:00", b"\xff\xff")]
    assert land_and_run(spark, scratch, late) == [("a", "10:00:00", "10:08:00"), ("a", "10:08:00", "10:20:00"), ("b", "10:13:00", None)]
    # A late packet close to both neighbours ends an alert altogether.
    assert land_and_run(spark, scratch, packets(("a", "10:04:00"))) == [("a", "10:08:00", "10:20:00"), ("b", "10:13:00", None)]


def test_gaps_equal_those_of_sorted_times():
    rng = random.Random(5)
    for _ in range(300):
        times = [rng.randrange(60) for _ in range(rng.randrange(1, 15))]
        gaps = [(START, END)]
        for t in times:
            gaps = split_gaps(gaps, t, t, 5)
        ordered = sorted(set(times))
        assert gaps == [(a, b) for a, b in zip([START, *ordered], [*ordered, END]) if b - a > 5]
