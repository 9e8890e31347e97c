"""Web-server errors find the application requests near them, in whatever order both land."""

import random

from reqscope.streaming.matches import error_match_writer, matched_errors, web_error_stream
from tests.packets import at, encode, packets_df


def expected(rows, seconds=10):
    """The definition, as a loop over all pairs."""
    out = []
    for feed, time, host, script, status in rows:
        if feed == "nginx" and 500 <= status <= 599:
            near = [s for f, t, _, p, s in rows if f == "php" and p == script and abs((at(t) - at(time)).total_seconds()) <= seconds]
            out.append((time[-12:], host, script, status, len(near), sum(500 <= s <= 599 for s in near)))
    return sorted(out)


def test_matches_equal_all_pairs_over_restarts_and_replays(spark, scratch):
    rng = random.Random(3)
    # Made-up traffic around midnight, so that neighbours lie in different chunks and hours.
    rows = [
        (rng.choice(["php", "nginx", "logs"]), f"2024-0{day} {clock}:{rng.randrange(60):02}.{rng.choice(['000', '500'])}",
         rng.choice(["h1", "h2"]), rng.choice(["/a", "/A", "/b?x"]), rng.choice([200, 499, 500, 503, 599, 600]))
        for day, clock in rng.choices([("1-31", "23:59"), ("2-01", "00:00"), ("2-01", "12:09"), ("2-01", "12:10")], k=240)
    ]
    rows += rows[:20] + [("nginx", "2024-02-01 18:00:00.000", "h1", "/alone", 500)] * 2
    rows += [("php", "2024-02-01 18:00:10.000", "h1", "/edge", 500), ("nginx", "2024-02-01 18:00:00.000", "h1", "/edge", 500)]
    rng.shuffle(rows)

    def packets(part):
        return packets_df(spark, [(f, t, encode(hostname=h, script_name=p, status=s)) for f, t, h, p, s in part] + [("nginx", "2024-02-01 18:00:00", b"\xff")])

    def found():
        return sorted((f"{r.received_at:%H:%M:%S.%f}"[:-3], r.hostname, r.script_name, r.status, r.php_packets, r.php_errors)
                      for r in matched_errors(spark, scratch).collect())

    for n in range(3):  # the stream restarts from its checkpoint for every landed file
        packets(rows[n::3]).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        web_error_stream(spark, f"{scratch}/landing", scratch, f"{scratch}/cp", available_now=True).awaitTermination()
    assert found() == expected(rows)
    error_match_writer(scratch)(packets(rows[1::3]), 1)
    assert found() == expected(rows)
