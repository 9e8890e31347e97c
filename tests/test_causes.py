"""Comparisons that explain slow requests, against plain loops over made-up rows."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reqscope.operators import causes
from reqscope.schemas import COMPACTED_BATCHES, DIMS, REPORT_PARTIALS, REQUEST_COLUMNS
from tests.compare import assert_same, spark_rows
from tests.packets import at
from tests.rows import request, requests_df

SCRIPTS = ["/a.php", "/A.php", "/b.php "]


def made_up(n=400):
    rng = random.Random(5)
    rows = []
    for _ in range(n):
        when = f"2024-01-{rng.choice((30, 30, 31, 31, 31)):02d} {rng.randint(0, 9):02d}:{rng.randint(0, 3):02d}:00"
        tags = [("app_version", rng.choice(["1.1.0", "2.0.1", "3"])), ("app_version", "1.1.0")][: rng.randint(0, 2)]
        timers = [(1, 0.25 * rng.randint(1, 4), ["group", "op"][:k], ["db", "select"][:k]) for k in range(rng.randint(0, 3))]
        rows.append(request(when, rng.choice([0.0, 0.25, 0.5, 1.0, 4.0]), rng.randint(0, 3), rng.choice(["h1", "H1", "h2"]), rng.choice(SCRIPTS),
                            rng.choice([200, 500, 599, 600]), tags, timers))
    return rows + rows[:3]


@pytest.fixture(scope="module")
def rows():
    return [dict(zip(REQUEST_COLUMNS, r)) for r in made_up()]


@pytest.fixture(scope="module")
def requests(spark):
    return requests_df(spark, made_up()).repartition(3).cache()


def nearest(values, share):
    return sorted(values)[max(0, math.ceil(share * len(values)) - 1)]


def floor(t, **to):
    return t.replace(minute=0, second=0, **to)


def test_each_dimension_left_out(requests, rows):
    expected = []
    for day in {floor(r["timestamp"], hour=0) for r in rows}:
        own = [r for r in rows if floor(r["timestamp"], hour=0) == day]
        for dropped in ("", *DIMS):
            keys = {(r["timestamp"], *(r[d] for d in DIMS if d != dropped)) for r in own}
            expected.append(dict(day=day, dropped=dropped, raw_rows=len(own), report_rows=len(keys), reduction=len(own) / len(keys)))
    assert_same(spark_rows(causes.report_dimension_cost(requests)), expected)


def test_hosts_against_their_peers(requests, rows):
    peers, own = defaultdict(list), defaultdict(list)
    for r in rows:
        peers[r["script_name"], floor(r["timestamp"], hour=0)].append(r["req_time"])
        own[r["hostname"], floor(r["timestamp"], hour=0)].append(r)
    expected = []
    for (host, day), mine in own.items():
        spent = sum(r["req_time"] for r in mine)
        usual = sum(sum(p := peers[r["script_name"], day]) / len(p) for r in mine)
        expected.append(dict(hostname=host, day=day, rows=len(mine), req_time_sum=spent, expected_sum=usual, slowness=spent / usual))
    got = spark_rows(causes.slow_hosts_daily(requests))
    assert_same(got, expected)
    assert math.isclose(sum(r["req_time_sum"] for r in got), sum(r["expected_sum"] for r in got))


def test_hosts_that_took_no_time(spark):
    got = causes.slow_hosts_daily(requests_df(spark, [request("2024-01-30 00:00:00", 0.0)])).first()
    assert (got.expected_sum, got.slowness) == (0.0, None)


def test_drift_equals_a_plain_loop(requests, rows):
    expected = []
    for script in SCRIPTS:
        own = [r for r in rows if r["script_name"] == script]
        first = min(floor(r["timestamp"], hour=0) for r in own)
        baseline = nearest([r["req_time"] for r in own if floor(r["timestamp"], hour=0) == first], 0.5)
        hours = defaultdict(list)
        for r in own:
            if floor(r["timestamp"], hour=0) > first:
                hours[floor(r["timestamp"])].append(r["req_time"] > baseline)
        drift, since = 0.0, None
        for hour, slow in sorted(hours.items()):
            drift = max(0.0, drift + sum(slow) - 0.4 * len(slow))
            since = (since or hour) if drift > 1e-9 else None
            expected.append(dict(script_name=script, hour=hour, baseline=baseline, rows=len(slow), slow_rows=sum(slow), drift=drift, since=since, drifting=drift > 3))
    assert {r["drifting"] for r in expected} == {True, False}
    assert_same(spark_rows(causes.latency_drift(requests, 0.4, 3)), expected)


def test_two_releases(requests, rows):
    sides = defaultdict(list)
    for r in rows:
        if r["tags"]:
            sides[r["script_name"], r["tags"][0][1]].append(r)
    expected = []
    for script in SCRIPTS:
        row = {"script_name": script}
        for side, value in (("base", "1.1.0"), ("new", "2.0.1")):
            own = sides[script, value]
            row[f"{side}_rows"] = len(own)
            row |= {f"{side}_p{p}": nearest([r["req_time"] for r in own], p / 100) for p in (50, 95)}
            row[f"{side}_error_share"] = sum(500 <= r["status"] < 600 for r in own) / len(own)
        expected.append(row)
    assert_same(spark_rows(causes.release_comparison(requests, "1.1.0", "2.0.1")), expected)
    assert causes.release_comparison(requests, "1.1.0", "none").count() == 0


def test_timers_of_slow_requests(requests, rows):
    expected = []
    for script in SCRIPTS:
        own = [r for r in rows if r["script_name"] == script]
        limit = nearest([r["req_time"] for r in own], 0.95)
        slow = [r["req_time"] > limit for r in own]
        spent = defaultdict(Counter)
        for r, is_slow in zip(own, slow):
            for _, value, names, values in r["timers"]:
                for pair in list(zip(names, values)) or [("", "")]:
                    spent[pair][is_slow] += value
        if any(slow):
            for (name, value), s in spent.items():
                expected.append(dict(script_name=script, tag_name=name, tag_value=value, slow_rows=sum(slow), normal_rows=len(slow) - sum(slow),
                                     slow_seconds=s[True] / sum(slow), normal_seconds=s[False] / (len(slow) - sum(slow))))
    assert_same(spark_rows(causes.slow_request_causes(requests)), expected)


def test_freshness_of_stored_reports(spark):
    def partial(feed, batch, when):
        return tuple({"feed": feed, "flush_id": batch, "timestamp": at(when)}.get(f.name) for f in REPORT_PARTIALS)

    stored = [partial("php", 1, "2024-01-31 23:59:00"), partial("php", 1, "2024-02-01 00:00:00"), partial("php", 2, "2024-01-31 10:00:00"),
              partial("php", 2, "2024-01-31 10:00:00"), partial("PHP", 3, "2024-01-31 10:00:00")]
    now = at("2024-03-01 00:00:00")
    done = [(1, 202401, now), (1, 202401, now), (2, 202401, None), (3, 202401, None), (3, 202401, now), (9, 202401, now)]
    got = causes.report_freshness(spark.createDataFrame(stored, REPORT_PARTIALS), spark.createDataFrame(done, COMPACTED_BATCHES))
    assert_same(spark_rows(got), [
        dict(feed="php", month=202401, newest_minute=at("2024-01-31 23:59:00"), open_batches=1),
        dict(feed="php", month=202402, newest_minute=at("2024-02-01 00:00:00"), open_batches=1),
        dict(feed="PHP", month=202401, newest_minute=at("2024-01-31 10:00:00"), open_batches=0)])


def test_empty_tables(spark):
    none = requests_df(spark, [])
    for query in (causes.report_dimension_cost, causes.slow_hosts_daily, causes.latency_drift, causes.slow_request_causes):
        assert query(none).count() == 0
    assert causes.release_comparison(none, "a", "b").where(F.lit(True)).count() == 0
