"""Run one query over a folder of tables: ``python -m reqscope QUERY TABLES [--out PATH] [--show N]``."""

from __future__ import annotations

import argparse
import inspect

from reqscope.plans import queries
from reqscope.session import build_session


def available() -> dict:
    """Query functions of ``reqscope.plans.queries`` by name."""
    out = {}
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == queries.__name__ and not name.startswith("_") and params[:2] == ["spark", "d"]:
            out[name.removesuffix("_query")] = fn
    return out


def main() -> None:
    """Parse the command line and run one query."""
    runnable = available()
    parser = argparse.ArgumentParser(prog="python -m reqscope", description=__doc__)
    parser.add_argument("query", choices=sorted(runnable))
    parser.add_argument("tables", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args()
    spark = build_session(args.master)
    result = runnable[args.query](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
