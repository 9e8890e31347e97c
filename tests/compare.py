"""Order-insensitive comparison of query results from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import json
import math
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd

TABLES = ["packets", "request_rows", "request_lines", "report_partials", "tag_partials", "feeds"]


def duck(tables_dir: str, sql: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, row)) for row in cur.fetchall()]


def spark_rows(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]


def _scalar(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, np.floating):
        return _scalar(float(v))
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    return v


def _nested(v):
    """Nested values with floats rounded, so they compare as JSON text."""
    if isinstance(v, dict):
        return {k: _nested(x) for k, x in v.items()}
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_nested(x) for x in v]
    p = _scalar(v)
    return float(f"{p:.6g}") if isinstance(p, float) else p


def plain(v):
    """A comparable, hashable form: times as UTC epoch micros, nested values as JSON."""
    if isinstance(v, (dict, list, tuple, np.ndarray)):
        return json.dumps(_nested(v), sort_keys=True)
    return _scalar(v)


def _key(row: tuple):
    return tuple(("" if isinstance(x, float) else str(x)) for x in row) + tuple(
        (f"{x:.5g}" if isinstance(x, float) else "") for x in row
    )


def assert_same(actual: list[dict], expected: list[dict], columns: list[str] | None = None, rel: float = 1e-6):
    """Assert two results hold the same multiset of rows, floats to ``rel``."""
    columns = columns or (list(expected[0]) if expected else list(actual[0]) if actual else [])
    a = sorted((tuple(plain(r[c]) for c in columns) for r in actual), key=_key)
    e = sorted((tuple(plain(r[c]) for c in columns) for r in expected), key=_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        for c, x, y in zip(columns, ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), f"{c}: {x} != {y} in {ra} vs {re_}"
            elif isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
                assert math.isclose(float(x), float(y), rel_tol=rel), f"{c}: {x} != {y}"
            else:
                assert x == y, f"{c}: {x!r} != {y!r} in {ra} vs {re_}"


def plan_text(df) -> str:
    """The formatted physical plan of ``df``."""
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()
