"""Old request rows leave the storage; reports, and the sketches in them, stay and still answer."""

import glob
import math
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from reqscope.operators.reports import minute_report
from reqscope.plans import maintenance
from reqscope.plans.ingest import FeedStore, add_latency_report, stored_latency, stored_minute_report, stored_requests
from reqscope.sources import store
from tests.compare import assert_same, spark_rows
from tests.rows import request, requests_df


def stored_times(root):
    """Timestamps in all files below ``root``, whether readers see them or not."""
    found = [pq.read_table(f, columns=["timestamp"]).column(0).to_pylist() for f in glob.glob(f"{root}/**/*.parquet", recursive=True) if "_manifest" not in f]
    return sorted({f"{t:%m-%d %H}" for times in found for t in times if t})


@pytest.mark.parametrize("compacted", [False, True])
def test_expired_rows_are_gone_from_storage(spark, scratch, compacted):
    target = FeedStore(scratch, "php")
    times = ["2023-12-30 05:00:00", "2024-01-30 23:00:00", "2024-01-31 00:00:00", "2024-01-31 00:00:00", "2024-02-01 12:00:00"]
    rows = requests_df(spark, [request(t) for t in times])
    for key, own in (("a", rows), ("b", rows.where("timestamp > '2024-01-30 23:30:00'"))):
        store.append_batch(own, target.raw, key)
        store.append_batch(minute_report(own), target.minute, key)
    if compacted:
        maintenance.compact_raw_month(spark, target.raw, 202401)
    reports = spark_rows(stored_minute_report(spark, target))
    for _ in range(2):
        assert f"{maintenance.expire_requests(spark, target):%Y-%m-%d %H:%M}" == "2024-01-31 00:00"
        left = sorted(f"{r.timestamp:%m-%d %H}" for r in stored_requests(spark, target).collect())
        assert left == ["01-31 00"] * 4 + ["02-01 12"] * 2
        assert stored_times(target.raw) == ["01-31 00", "02-01 12"]
        assert_same(spark_rows(stored_minute_report(spark, target)), reports)
    store.append_batch(requests_df(spark, [request("2024-01-31 07:00:00")]), target.raw, "late")
    assert stored_requests(spark, target).count() == 7


def test_nothing_to_expire(spark, scratch):
    target = FeedStore(scratch, "php")
    assert maintenance.expire_requests(spark, target) is None
    store.append_batch(requests_df(spark, [request("2024-01-31 07:00:00")]), target.raw, "a")
    maintenance.expire_requests(spark, target, days=400)
    assert stored_requests(spark, target).count() == 1


def test_sketches_answer_for_any_span(spark, scratch):
    rng = random.Random(4)
    rows = [request(f"2024-{rng.choice(['01-30', '01-31', '02-01'])} {rng.randint(0, 5):02d}:00:01", rng.expovariate(1), 7,
                    script=f"/{int(rng.paretovariate(0.5)) % 3000}", server=rng.choice(["a", "A"])) for _ in range(20_000)]
    target = FeedStore(scratch, "php")
    for part in (0, 1, 2, 3, 2):  # the third batch is stored twice and counts once
        add_latency_report(requests_df(spark, rows[part::4]), target, f"part{part}")
    groups = defaultdict(list)
    for r in rows:
        t = r[-1].replace(minute=0, second=0)
        for grain, start in (("hour", t), ("day", t.replace(hour=0)), ("month", t.replace(hour=0, day=1))):
            groups[grain, f"{start:%Y-%m-%d %H}", r[1]].append(r)
    got = stored_latency(spark, target).collect()
    assert {(r.grain, f"{r.start:%Y-%m-%d %H}", r.server_name) for r in got} == set(groups) and len(got) == len(groups)
    for r in got:
        own = groups[r.grain, f"{r.start:%Y-%m-%d %H}", r.server_name]
        assert r.rows == len(own)
        assert math.isclose(r.scripts, len({x[2] for x in own}), rel_tol=0.05)
        for share, value in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert sum(x[3] < value - 1e-6 for x in own) <= (share + 0.01) * len(own)
            assert sum(x[3] <= value + 1e-6 for x in own) >= (share - 0.01) * len(own)
