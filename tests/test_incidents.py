"""Error factors, drivers of latency changes and concurrency, against plain loops over made-up rows."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from reqscope.operators import causes
from reqscope.operators.packets import peak_concurrency
from tests.packets import at
from tests.rows import request, requests_df


def made_up(n, days):
    rng = random.Random(8)
    names = ["v", "os", "V", None]
    return [
        request(f"2024-01-{rng.choice(days)} 0{rng.randint(0, 9)}:00:00", rng.choice([0.0, 0.25, 1.0, 4.0]), host=rng.choice(["h1", "H1", ""]),
                script=rng.choice(["/a", "/b", "/c "]), status=rng.choice([200, 200, 500, 599, 600]), server=rng.choice(["s", "t"]),
                tags=[(rng.choice(names), rng.choice(["1", "2", "", None])) for _ in range(rng.randint(0, 4))])
        for _ in range(n)
    ]


def test_effects_add_up_to_the_change_of_the_mean(spark):
    rows = made_up(120, (28, 29, 31)) + [request("2024-01-30 01:00:00", 2.0, server="t", script="/new"), request("2024-01-28 01:00:00", server="gone")]
    times = defaultdict(list)
    for r in rows:
        times[r[1], r[14].day].append((r[2], r[3]))
    found = defaultdict(list)
    for r in causes.latency_change_drivers(requests_df(spark, rows)).collect():
        own, past = ([t for p, t in times[r.server_name, day] if p == r.script_name] for day in (r.day.day, r.day.day - 1))
        assert (r.rows, r.prev_rows) == (len(own), len(past)) and (own or past)
        if own and past:
            weight = len(own) / len(times[r.server_name, r.day.day]) + len(past) / len(times[r.server_name, r.day.day - 1])
            assert r.speed_effect == pytest.approx((sum(own) / len(own) - sum(past) / len(past)) * weight / 2)
        else:
            assert r.speed_effect == 0
        found[r.server_name, r.day.day].append(r.speed_effect + r.mix_effect)
    mean = lambda x: sum(t for _, t in x) / len(x)
    assert set(found) == {(s, day) for s, day in list(times) if times.get((s, day - 1)) and times[s, day]}
    for (server, day), effects in found.items():
        assert sum(effects) == pytest.approx(mean(times[server, day]) - mean(times[server, day - 1]))


@pytest.mark.parametrize("percent", [1, 20])
def test_factors_equal_all_singles_and_pairs(spark, percent):
    rows, counts, errors = made_up(300, (30, 31)), Counter(), Counter()
    for r in rows:
        has = {"hostname": r[0], "server_name": r[1], "script_name": r[2], "schema": r[8]}
        for name, value in r[11]:
            if name is not None and value is not None:
                has.setdefault(f"tag.{name}", value)
        for k in (1, 2):
            for factor in combinations(sorted(has.items()), k):
                counts[factor] += 1
                errors[factor] += 500 <= r[6] <= 599
    total = sum(500 <= r[6] <= 599 for r in rows)
    expected = {f: (counts[f], n, n / counts[f] / (total / len(rows))) for f, n in errors.items() if n * 100 >= total * percent}
    found = {
        ((r.name_1, r.value_1),) + (((r.name_2, r.value_2),) if r.name_2 else ()): (r.rows, r.error_rows, pytest.approx(r.lift))
        for r in causes.error_common_factors(requests_df(spark, rows), percent).collect()
    }
    assert expected == found
    assert causes.error_common_factors(requests_df(spark, [r for r in rows if r[6] == 200])).count() == 0


def test_peaks_equal_counts_at_every_moment(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["h", "H"]), f"2024-02-01 0{rng.randint(1, 2)}:{rng.choice([0, 0, 1, 59]):02}:{rng.randrange(0, 60, 5):02}",
             rng.choice([0.0, 5.0, 10.0, 65.0, 3700.0])) for _ in range(150)]
    odd = [("h", "2024-02-01 03:00:00", x) for x in (float("nan"), float("inf"), -1.0, 1e-7, 3e9)]
    runs = [(h, at(t).timestamp() - x, at(t).timestamp()) for h, t, x in rows if x]
    expected = {}
    for host in ("h", "H"):
        own = [(a, b) for h, a, b in runs if h == host]
        for hour in range(int(min(a for a, _ in own) // 3600), int(max(b for _, b in own) // 3600) + 1):
            moments = sorted({max(a, hour * 3600) for a, b in own if a < (hour + 1) * 3600 and b > hour * 3600})
            if moments:
                peak, first = max((sum(a <= m < b for a, b in own), -m) for m in moments)
                expected[host, hour * 3600] = (peak, -first)
    messages = spark.createDataFrame([(h, at(t), x) for h, t, x in rows + odd], "hostname string, received_at timestamp, request_time float")
    found = {(r.hostname, r.hour.timestamp()): (r.peak, r.peak_at.timestamp()) for r in peak_concurrency(messages).collect()}
    assert found == expected
