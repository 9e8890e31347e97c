"""Stored tables: month-partitioned Parquet with replay-safe batches.

Layout of a table rooted at ``root``::

    root/month=<yyyymm>/batch=<key>/part-*.parquet       appended batches
    root/_generations/gen=<g>/month=<yyyymm>/...         rewritten months
    root/_manifest/part-*.parquet                        (month, gen, batch)

A batch is written with dynamic partition overwrite of its own
``(month, batch)`` partitions, so writing the same batch again (a rerun, or a
streaming micro-batch that runs twice) replaces it instead of adding to it.

A month is rewritten (compacted, or a time range replaced) into a new
generation folder.  Only after that write has committed is a manifest row
appended naming the generation and the batches it absorbed; readers take,
per month, the newest generation in the manifest plus the batches it did not
absorb.  Nothing is overwritten in place, so a reader never sees a partly
written month, and no job deletes files that another job wrote.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reqscope.functions import month_key

GENERATIONS = "_generations"
# zstd stores about a fifth fewer bytes per request row than Spark's default snappy.
COMPRESSION = "zstd"
MANIFEST = "_manifest"
MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("month", T.IntegerType()),
        T.StructField("gen", T.StringType()),
        T.StructField("batch", T.StringType()),
    ]
)


def _with(schema: T.StructType, *fields: T.StructField) -> T.StructType:
    return T.StructType(list(schema.fields) + list(fields))


_MONTH = T.StructField("month", T.IntegerType())
_BATCH = T.StructField("batch", T.StringType())


def _read_or_none(spark: SparkSession, schema: T.StructType, path: str, months: list[int] | None = None) -> DataFrame | None:
    """Read a partitioned folder, listing only the given month folders when named."""
    try:
        if months is None:
            return spark.read.schema(schema).parquet(path)
        glob = f"{path}/month={{{','.join(str(m) for m in months)}}}"
        return spark.read.option("basePath", path).schema(schema).parquet(glob)
    except AnalysisException:
        return None


def months_between(lo: int, hi: int) -> list[int]:
    """Month keys from ``lo`` to ``hi`` inclusive, such as [202312, 202401]."""
    out, y, m = [], *divmod(lo, 100)
    while y * 100 + m <= hi:
        out.append(y * 100 + m)
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def month_range(start: str | None, end: str | None) -> tuple[int | None, int | None]:
    """Month keys covering the half-open UTC range [start, end)."""
    def key(ts: str) -> int:
        return int(ts[0:4]) * 100 + int(ts[5:7])

    hi = None
    if end:
        hi = key(end)
        if end[8:].strip() in ("01 00:00:00", "01"):
            y, m = divmod(hi, 100)
            hi = (y - 1) * 100 + 12 if m == 1 else hi - 1
    return (key(start) if start else None, hi)


def _month_filter(start: str | None, end: str | None) -> Column:
    lo, hi = month_range(start, end)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("month") >= lo)
    if hi is not None:
        cond = cond & (F.col("month") <= hi)
    return cond


def _time_filter(col: str, start: str | None, end: str | None) -> Column:
    cond = F.lit(True)
    if start:
        cond = cond & (F.col(col) >= F.to_timestamp(F.lit(start + "Z"), "yyyy-MM-dd HH:mm:ssX"))
    if end:
        cond = cond & (F.col(col) < F.to_timestamp(F.lit(end + "Z"), "yyyy-MM-dd HH:mm:ssX"))
    return cond


def _timestamp_stats(spark: SparkSession) -> None:
    """Write timestamps as INT64 micros, which carry Parquet min/max statistics."""
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def append_batch(df: DataFrame, root: str, batch_key: str, time_col: str = "timestamp", sort_cols: list[str] | None = None,
                 lookup: str | None = None) -> None:
    """Write ``df`` as batch ``batch_key``, replacing any earlier copy of it.

    Rows are partitioned by the UTC month of ``time_col`` and ordered by it
    within each file, so Parquet min/max statistics skip files on time.  With
    ``lookup``, rows that are equal in that column also share files, a very
    frequent value being spread over several, and Bloom filters let a search
    for one value skip the others.
    """
    _timestamp_stats(df.sparkSession)
    # Partition columns lead, so the writer's required ordering is already met
    # and each file stays ordered by time.
    order = ["month", "batch", time_col] + [c for c in (sort_cols or []) if c != time_col]
    out = df.withColumn("month", month_key(time_col)).withColumn("batch", F.lit(batch_key))
    spark = df.sparkSession
    before = _batch_files(spark, root, batch_key)
    filters = {}
    if lookup:
        out = out.hint("rebalance", "month", lookup)
        filters = {f"parquet.bloom.filter.enabled#{lookup}": "true", "parquet.bloom.filter.adaptive.enabled": "true"}
    (
        out.sortWithinPartitions(*order)
        .write.mode("overwrite")
        .options(**filters)
        .option("compression", COMPRESSION)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month", "batch")
        .parquet(root)
    )
    # A rerun may have no rows left in a month that the batch had before.
    after = _batch_files(spark, root, batch_key) if before else {}
    for month, files in before.items():
        if after.get(month) == files:
            spark.createDataFrame([], df.schema).write.mode("overwrite").parquet(f"{root}/month={month}/batch={batch_key}")


def _batch_files(spark: SparkSession, root: str, batch_key: str) -> dict[str, set[str]]:
    """The files of one batch by month, listing only that batch's folders."""
    try:
        paths = spark.read.schema(T.StructType([_BATCH])).parquet(f"{root}/month=*/batch={batch_key}").inputFiles()
    except AnalysisException:
        return {}
    found: dict[str, set[str]] = {}
    for path in paths:
        found.setdefault(path.rsplit("/month=", 1)[1].split("/", 1)[0], set()).add(path)
    return found


def _generation(root: str, month: int, gen: str) -> str:
    return f"{root}/{GENERATIONS}/gen={gen}/month={month}"


def _manifest(spark: SparkSession, root: str) -> DataFrame | None:
    return _read_or_none(spark, MANIFEST_SCHEMA, f"{root}/{MANIFEST}")


def _live(manifest: DataFrame | None, months: Column) -> tuple[list[tuple[int, str]], dict[int, list[str]]]:
    """Newest generation per month and the batches it absorbed.

    This is table metadata (one row per month and per absorbed batch), small
    enough to turn into partition filters on the driver.
    """
    if manifest is None:
        return [], {}
    scoped = manifest.where(months)
    newest = scoped.groupBy("month").agg(F.max("gen").alias("gen"))
    rows = scoped.join(newest, ["month", "gen"], "left_semi").collect()
    live = sorted({(r["month"], r["gen"]) for r in rows})
    absorbed: dict[int, list[str]] = {}
    for r in rows:
        if r["batch"] is not None:
            absorbed.setdefault(r["month"], []).append(r["batch"])
    return live, absorbed


def read_table(spark: SparkSession, root: str, schema: T.StructType, start: str | None = None,
               end: str | None = None, time_col: str = "timestamp") -> DataFrame:
    """The live rows of a stored table, optionally within [start, end).

    With both ends of the range given, only the month folders inside it are
    listed.  Month partitions outside the range, and batch partitions
    absorbed into a newer generation, are pruned before any file is opened;
    the time filter is pushed to the Parquet scan.
    """
    columns = schema.fieldNames()
    months = _month_filter(start, end)
    lo, hi = month_range(start, end)
    listed = months_between(lo, hi) if lo is not None and hi is not None else None
    live, absorbed = _live(_manifest(spark, root), months)
    parts: list[DataFrame] = []
    batches = _read_or_none(spark, _with(schema, _MONTH, _BATCH), root, listed)
    if batches is not None:
        keep = months
        for month, keys in absorbed.items():
            keep = keep & ~((F.col("month") == month) & F.col("batch").isin(*keys))
        parts.append(batches.where(keep).select(*columns))
    for month, gen in live:
        part = _read_or_none(spark, schema, _generation(root, month, gen))
        parts += [] if part is None else [part]
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(_time_filter(time_col, start, end))


def read_batch(spark: SparkSession, root: str, schema: T.StructType, batch_key: str) -> DataFrame:
    """The rows one batch wrote, read from its own folders."""
    try:
        return spark.read.schema(schema).parquet(f"{root}/month=*/batch={batch_key}")
    except AnalysisException:
        return spark.createDataFrame([], schema)


def batch_keys(spark: SparkSession, root: str, month: int) -> list[str]:
    """Batch keys stored for one month, from the listing of that month's folder only."""
    try:
        files = spark.read.option("basePath", root).schema(T.StructType([_MONTH, _BATCH])).parquet(
            f"{root}/month={month}"
        ).inputFiles()
    except AnalysisException:
        return []
    keys = set()
    marker = f"/month={month}/batch="
    for path in files:
        if marker in path:
            keys.add(path.split(marker, 1)[1].split("/", 1)[0])
    return sorted(keys)


def batch_months(spark: SparkSession, root: str, batch_key: str) -> list[int]:
    """Months in which a batch has files, from the listing of its own folders."""
    return sorted(int(month) for month in _batch_files(spark, root, batch_key))


def live_partitions(spark: SparkSession, root: str, months: list[int] | None = None) -> dict[tuple[int, str], str]:
    """The folders that hold a table's live rows, by month and batch; a rewritten month has its generation as a batch."""
    months = stored_months(spark, root) if months is None else months
    if not months:
        return {}
    snapshot = take_snapshot(spark, root, months)
    found = {(m, gen): _generation(root, m, gen) for m, gen in snapshot.generations.items()}
    for month, keys in snapshot.stored.items():
        found |= {(month, k): f"{root}/month={month}/batch={k}" for k in set(keys) - set(snapshot.absorbed.get(month, []))}
    return found


def new_generation_name() -> str:
    """A sortable, unique generation name: UTC time then a random suffix."""
    return "g" + time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]


class RewriteConflict(RuntimeError):
    """Another rewrite of the same months finished first; run this one again."""


@dataclass(frozen=True)
class Snapshot:
    """What a table held when a rewrite began: per month its generation, the batches in it, and all stored batches."""

    months: tuple[int, ...]
    generations: dict[int, str]
    absorbed: dict[int, list[str]]
    stored: dict[int, list[str]]


def stored_months(spark: SparkSession, root: str) -> list[int]:
    """Months with batches or generations."""
    found = set()
    for folder in (root, f"{root}/{GENERATIONS}"):
        part = _read_or_none(spark, T.StructType([_MONTH]), folder)
        if part is not None:
            found |= {int(f.rsplit("/month=", 1)[1].split("/", 1)[0]) for f in part.inputFiles()}
    return sorted(found)


def take_snapshot(spark: SparkSession, root: str, months: list[int]) -> Snapshot:
    """Fix what a rewrite of ``months`` reads and replaces; batches that land later stay as they are."""
    live, absorbed = _live(_manifest(spark, root), F.col("month").isin(*months))
    return Snapshot(tuple(months), dict(live), absorbed, {m: batch_keys(spark, root, m) for m in months})


def read_snapshot(spark: SparkSession, root: str, schema: T.StructType, snapshot: Snapshot) -> DataFrame:
    """Exactly the rows that the snapshot names."""
    out = spark.createDataFrame([], schema)
    for month in snapshot.months:
        keys = sorted(set(snapshot.stored[month]) - set(snapshot.absorbed.get(month, [])))
        paths = [f"{root}/month={month}/batch={k}" for k in keys]
        if month in snapshot.generations:
            part = _read_or_none(spark, schema, _generation(root, month, snapshot.generations[month]))
            out = out if part is None else out.union(part)
        if paths:
            out = out.union(spark.read.schema(schema).parquet(*paths))
    return out


def write_generations(spark: SparkSession, root: str, rows: DataFrame, snapshot: Snapshot, files: int,
                      time_col: str = "timestamp") -> str:
    """Write ``rows`` as new generations of the snapshot's months in one job, then switch readers.

    Rows are range-partitioned on (month, time) into ``files`` tasks and
    sorted within each, so each file covers one month and a disjoint time
    range.  The new generations replace the generations and batches of the
    snapshot and nothing else.  The manifest rows are appended only after the
    data write has committed, in one file, so readers switch all months
    together; if another rewrite of these months came first, they keep its
    result and ``RewriteConflict`` is raised.
    """
    _timestamp_stats(spark)
    gen = new_generation_name()
    (
        rows.withColumn("month", month_key(time_col))
        .repartitionByRange(max(1, files), "month", time_col)
        .sortWithinPartitions("month", time_col)
        .write.option("compression", COMPRESSION)
        .partitionBy("month")
        .parquet(f"{root}/{GENERATIONS}/gen={gen}")
    )
    now, _ = _live(_manifest(spark, root), F.col("month").isin(*snapshot.months))
    if dict(now) != snapshot.generations:
        raise RewriteConflict(f"months {snapshot.months} of {root} were rewritten meanwhile")
    entries = [(m, gen, b) for m in snapshot.months for b in (None, *snapshot.stored[m])]
    spark.createDataFrame(entries, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/{MANIFEST}")
    return gen


def erase_replaced(spark: SparkSession, root: str, schema: T.StructType, months: list[int]) -> None:
    """Overwrite the replaced batches and generations of ``months``, so that their rows are gone from storage.

    One job for all folders: each gets a single row of nulls, which readers
    never see because a newer generation stands in for the folder.
    """
    manifest = _manifest(spark, root)
    if manifest is None:
        return
    live, absorbed = _live(manifest, F.col("month").isin(*months))
    stored = {m: set(batch_keys(spark, root, m)) for m in months}
    batches = [(m, b) for m, keys in absorbed.items() for b in keys if b in stored[m]]
    old = [(r["gen"], r["month"]) for r in manifest.where(F.col("month").isin(*months)).select("gen", "month").distinct().collect()]
    written = {g for g in old if (g[1], g[0]) not in live and _read_or_none(spark, schema, _generation(root, g[1], g[0])) is not None}
    _blank(spark, root, schema, batches, ("month", "batch"))
    _blank(spark, f"{root}/{GENERATIONS}", schema, sorted(written), ("gen", "month"))


def _blank(spark: SparkSession, folder: str, schema: T.StructType, partitions: list[tuple], names: tuple[str, str]) -> None:
    if partitions:
        rows = spark.createDataFrame(partitions, list(names)).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema), *names)
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION)
        writer.partitionBy(*names).parquet(folder)


def read_month(spark: SparkSession, root: str, schema: T.StructType, month: int) -> DataFrame:
    """Live rows of one month."""
    y, m = divmod(month, 100)
    start = f"{y:04d}-{m:02d}-01 00:00:00"
    ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
    end = f"{ny:04d}-{nm:02d}-01 00:00:00"
    return read_table(spark, root, schema, start, end)


def scan_partitions(df: DataFrame) -> int:
    """Number of input splits Spark plans for ``df`` (about one per 128 MB)."""
    return df.rdd.getNumPartitions()
