"""SQL tables over a feed store, declared once and kept current by the jobs that write it.

``declare_tables`` creates one catalogue table per stored table, partitioned by
month and batch, on top of the store's own folders.  A job whose ``FeedStore``
names the database enters each batch it wrote (``show_batch``) and each rewrite
(``show_rewrite``), so SQL users see new rows without declaring or refreshing
anything.  Reports are stored as partial rows: queries add up sums and take
maxima, as they would over merged rows.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from reqscope.schemas import MINUTE_REPORT, REQUESTS, TAG_REPORT
from reqscope.sources import store

# (feed, stored table) of each SQL table.  The nginx feed keeps no request rows: its table stays
# empty, so that queries over both feeds' requests need no special case.
TABLES = {
    "requests": ("php", "requests", REQUESTS),
    "nginx_requests": ("nginx", "requests", REQUESTS),
    "report_by_all": ("php", "minute_report", MINUTE_REPORT),
    "nginx_report_by_all": ("nginx", "minute_report", MINUTE_REPORT),
    "report_by_tags": ("php", "tag_report", TAG_REPORT),
}


def _folder(root: str, name: str) -> str:
    feed, part, _ = TABLES[name]
    return f"{root}/{feed}_{part}"


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _spec(month: int | str, batch: str) -> str:
    return f"PARTITION (month = {int(month)}, batch = {_quoted(batch)})"


def declare_tables(spark: SparkSession, root: str, database: str) -> list[str]:
    """Create the tables of the store at ``root`` in ``database``, where they are missing; return their names.

    A new table starts with whatever the store holds.  Tables that exist are
    left as they are, so declaring again is harmless.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, (_, _, schema) in TABLES.items():
        table = f"`{database}`.`{name}`"
        if not spark.catalog.tableExists(table):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema) + ", month int, batch string"
            # The location is created by the first batch.
            spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet PARTITIONED BY (month, batch) LOCATION {_quoted(_folder(root, name))}")
            _enter(spark, table, store.live_partitions(spark, _folder(root, name)))
    return list(TABLES)


def _enter(spark: SparkSession, table: str, partitions: dict[tuple[int, str], str]) -> None:
    """Add partitions in few statements; those that are there already stay."""
    specs = [f"{_spec(*key)} LOCATION {_quoted(folder)}" for key, folder in sorted(partitions.items())]
    for at in range(0, len(specs), 500):
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(specs[at : at + 500])}")


def show_batch(spark: SparkSession, root: str, database: str, feed: str, batch: str) -> None:
    """Enter what ``batch`` stored for ``feed``, in every table of that feed.

    A batch that is stored again keeps its folders, so its new files show by themselves.
    """
    for name, (of, _, _) in TABLES.items():
        if of == feed:
            folder = _folder(root, name)
            found = {(m, batch): f"{folder}/month={m}/batch={batch}" for m in store.batch_months(spark, folder, batch)}
            _enter(spark, f"`{database}`.`{name}`", found)


def show_rewrite(spark: SparkSession, root: str, database: str, name: str, months: list[int]) -> None:
    """Let a table show the rewritten form of ``months`` in place of the batches it was made from."""
    table, folder = f"`{database}`.`{name}`", _folder(root, name)
    live = store.live_partitions(spark, folder, months)
    shown = spark.sql(f"SHOW PARTITIONS {table}").collect()
    parts = [dict(x.split("=", 1) for x in r[0].split("/")) for r in shown]
    stale = [_spec(p["month"], p["batch"]) for p in parts if int(p["month"]) in months and (int(p["month"]), p["batch"]) not in live]
    if stale:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(stale)}")
    _enter(spark, table, live)
