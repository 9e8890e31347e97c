"""Grouping of rendered items into bounded request bodies, per partition.

Bodies are cut from consecutive rows of one input partition, so building
them needs no shuffle and no group ever holds more than one body's worth of
rows.  Body keys are the partition index and a sequence number, plus a batch
key, which makes them stable when a task is retried: a retry rebuilds the
same bodies from the same split.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BODY_SCHEMA = "body_key string, body string, items int, bytes bigint"
# Bodies are handed back to Spark at most this many, or this many bytes, at a time.
FLUSH_BODIES = 64
FLUSH_BYTES = 16 << 20


def _cut(items: Iterator[str], max_items: int | None, max_bytes: int | None, sep_bytes: int):
    """Yield lists of consecutive items within the limits (a lone item may exceed max_bytes)."""
    chunk: list[str] = []
    size = 0
    for item in items:
        n = len(item.encode("utf-8")) + sep_bytes
        full = (max_items is not None and len(chunk) >= max_items) or (
            max_bytes is not None and chunk and size + n > max_bytes
        )
        if full:
            yield chunk
            chunk, size = [], 0
        chunk.append(item)
        size += n
    if chunk:
        yield chunk


def make_bodies(
    items: DataFrame,
    batch_key: str,
    render: Callable[[list[str]], str],
    max_items: int | None = None,
    max_bytes: int | None = None,
    sep_bytes: int = 1,
) -> DataFrame:
    """Cut the single string column ``item`` of ``items`` into bodies.

    ``render`` turns one chunk of items into the body text.  Empty input
    gives no body.
    """

    def cut_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()

        def stream() -> Iterator[str]:
            for b in batches:
                yield from b.column("item").to_pylist()

        keys, texts, counts, sizes = [], [], [], []
        for seq, chunk in enumerate(_cut(stream(), max_items, max_bytes, sep_bytes)):
            text = render(chunk)
            keys.append(f"{batch_key}-p{part:05d}-{seq:06d}")
            texts.append(text)
            counts.append(len(chunk))
            sizes.append(len(text.encode("utf-8")))
            if len(keys) >= FLUSH_BODIES or sum(sizes) >= FLUSH_BYTES:
                yield pa.RecordBatch.from_pydict(
                    {"body_key": keys, "body": texts, "items": pa.array(counts, pa.int32()), "bytes": pa.array(sizes, pa.int64())}
                )
                keys, texts, counts, sizes = [], [], [], []
        if keys:
            yield pa.RecordBatch.from_pydict(
                {"body_key": keys, "body": texts, "items": pa.array(counts, pa.int32()), "bytes": pa.array(sizes, pa.int64())}
            )

    return items.select("item").mapInArrow(cut_partition, BODY_SCHEMA)


def render_lines(chunk: list[str]) -> str:
    """A bulk-insert body: newline-terminated JSON lines."""
    return "".join(line + "\n" for line in chunk)


def render_streams(chunk: list[str]) -> str:
    """A log push body: the stream objects listed under ``streams``."""
    return '{"streams":[' + ",".join(chunk) + "]}"


def body_id(key: F.Column) -> F.Column:
    """A numeric id for a body key."""
    return F.xxhash64(key)
