"""The two-pass exact percentiles against sorting each group."""

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reqscope.operators.percentiles import exact_percentiles

VALUES = st.one_of(
    st.sampled_from([0.0, -1.0, 1e-7, 0.5, 0.5, 2.0, 1e6]),
    st.floats(min_value=-1e3, max_value=1e5, allow_nan=False, width=32),
)


def _nearest_rank(values, pct):
    ordered = sorted(values)
    return ordered[max(1, math.ceil(len(ordered) * pct / 100)) - 1]


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 3), VALUES), min_size=1, max_size=400))
def test_matches_sorting(spark, rows):
    df = spark.createDataFrame([(g, float(np.float32(v))) for g, v in rows], "g int, v float")
    got = {r["g"]: r for r in exact_percentiles(df, ["g"], "v").collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(float(np.float32(v)))
    assert set(got) == set(groups)
    for g, values in groups.items():
        assert got[g]["rows"] == len(values)
        for name, pct in (("p50", 50), ("p95", 95), ("p99", 99)):
            assert got[g][name] == _nearest_rank(values, pct), (g, name)


def test_many_target_buckets_take_the_counted_path(spark, monkeypatch):
    from reqscope.operators import percentiles

    monkeypatch.setattr(percentiles, "is_small", lambda df, max_rows=0: False)
    rows = [(i % 4, float(np.float32((i * 7919) % 1000 / 7.0 - 20))) for i in range(2000)] + [(1, 0.0)] * 500
    df = spark.createDataFrame(rows, "g int, v float")
    got = {r["g"]: r for r in percentiles.exact_percentiles(df, ["g"], "v").collect()}
    for g in range(4):
        values = [v for k, v in rows if k == g]
        assert [got[g][n] for n in ("p50", "p95", "p99")] == [_nearest_rank(values, p) for p in (50, 95, 99)]
