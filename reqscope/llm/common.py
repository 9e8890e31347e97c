"""Shared helpers of the corpus operators: staged tables, word hashes, components."""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from weakref import WeakKeyDictionary

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from reqscope.session import run_folder


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Cuts the lineage, so a lost executor never repeats what came before.  What
    was shuffled for it leaves the disks at once.
    """
    folder, conf = run_folder(df.sparkSession, name), df.sparkSession.conf
    before = conf.get(DROP_SHUFFLES, "false")
    conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(folder)
    finally:
        conf.set(DROP_SHUFFLES, before)
    staged = df.sparkSession.read.schema(df.schema).parquet(folder)
    _STAGED[staged] = folder
    return staged


_STAGED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def free(*staged: DataFrame) -> None:
    """Delete tables that ``stage`` wrote, once all that was computed from them is written itself."""
    for table in staged:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_STAGED.pop(table))
        path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def python_values(column: pa.Array) -> list:
    """The column as Python values; lists of whole numbers by way of numpy, which is many times faster."""
    if not (pa.types.is_list(column.type) and pa.types.is_integer(column.type.value_type)) or column.values.null_count:
        return column.to_pylist()
    flat, edges = column.values.to_numpy(), column.offsets.to_pylist()
    return [flat[i:j].tolist() if valid else None for i, j, valid in zip(edges, edges[1:], column.is_valid().to_pylist())]


def annotate(docs: DataFrame, fields: str, start: Callable[[], Callable[[list], list[list]]], rows: int = 400, source: str = "text") -> DataFrame:
    """``docs`` with columns computed from the column ``source``, in one pass without a shuffle.

    ``start`` is called once per task and returns a function from a list of up
    to ``rows`` texts to one list of values for each new field.  A column of
    ``docs`` with the name of a new one is replaced.
    """
    added = StructType.fromDDL(fields)
    clashing = {name.lower() for name in added.names}
    docs = docs.select(*(f"`{c}`" for c in docs.columns if c.lower() not in clashing))
    types = [to_arrow_type(f.dataType) for f in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                values = compute(python_values(part.column(source)))
                columns = [pa.array(v, t) for v, t in zip(values, types)]
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], names=[*part.schema.names, *added.names])

    return docs.mapInArrow(run, StructType(docs.schema.fields + added.fields))


_WORD = re.compile(r"[^\W_]+")


def word_list(text: str | None) -> list[str]:
    """Lower-case runs of letters and digits."""
    return _WORD.findall(text.lower()) if text else []


class WordHashes(dict):
    """32-bit hash of each word, remembered for up to ``limit`` words."""

    def __init__(self, limit: int = 300_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        code = self[word] = zlib.crc32(word.encode("utf-8", "surrogatepass"))
        return code


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def shingle_hashes(words: list[str], k: int, hashes: WordHashes) -> np.ndarray:
    """64-bit hash of each run of ``k`` words in text order; a shorter text is one run."""
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    if not len(codes):
        return codes
    k = min(k, len(codes))
    out = np.zeros(len(codes) - k + 1, np.uint64)
    for i in range(k):
        out = out * np.uint64(0x100000001B3) + codes[i : len(codes) - k + 1 + i]
    return mix(out + np.uint64(k))


def semi_join(rows: DataFrame, keys: DataFrame, name: str, bits: int = 1 << 27) -> DataFrame:
    """The rows whose long column ``name`` occurs in ``keys``, for wide rows of which few stay.

    A filter of fixed size, one bit for each hash of a key, drops most of the
    others before the join deals the rest out, so they never cross the network.
    """
    slot = F.pmod(F.xxhash64(name), F.lit(bits))
    of_key = keys.select(slot.alias("slot"))
    bit = F.expr("shiftleft(1L, cast(slot % 64 as int))")
    words = of_key.groupBy(F.expr("slot div 64").alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(bits // 64, "<i8")
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    shared = rows.sparkSession.sparkContext.broadcast(table.view(np.uint8))

    @F.pandas_udf("boolean")
    def may_occur(slots: pd.Series) -> pd.Series:
        at = slots.to_numpy()
        return pd.Series(shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1)

    return rows.where(F.col(name).isNotNull()).where(may_occur(slot)).join(keys.select(name).distinct(), name, "left_semi")


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())


def components(edges: DataFrame, name: str, max_rounds: int = 50) -> DataFrame:
    """Connected components of an undirected graph given as (src, dst) long pairs.

    Every round moves a node's larger neighbours to its smallest one (a large
    star), and then all its smaller neighbours as well (a small star), until
    no edge changes.  Minima are aggregated before the shuffle, so no list of
    neighbours is ever gathered.  Returns (node, component) with the smallest
    node as component; nodes without edges do not appear.
    """
    edges = stage(edges.where("src != dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct(), name)
    last = _checksum(edges)
    for _ in range(max_rounds):
        both = edges.union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        low = both.groupBy("src").agg(F.min("dst").alias("low")).select("src", F.least("src", "low").alias("low"))
        large = both.where("dst > src").join(low, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct()
        least = large.groupBy("src").agg(F.min("dst").alias("low"))
        moved = large.join(least, "src")
        small = moved.select("src", F.col("low").alias("dst")).union(moved.where("dst != low").select(F.col("dst").alias("src"), F.col("low").alias("dst")))
        edges = stage(small.distinct(), name)
        now = _checksum(edges)
        if now == last:
            break
        last = now
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    roots = edges.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return edges.select(F.col("src").alias("node"), F.col("dst").alias("component")).union(roots)
