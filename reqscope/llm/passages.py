"""Passages that several documents share, found by content-defined chunks.

A gear hash rolls over the bytes of each text.  A chunk begins at a word whose
hash is the smallest among the words around it, so borders depend on nearby
text alone and an insertion moves only the chunks it touches.  Chunks with
equal digests in several documents show where passages may repeat; there, every
run of the least number of words is compared, so borders cost no words.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reqscope.llm.common import free, mix, stage

REACH = 3  # words on either side that a chunk's first word is compared with
_ROLL = 16  # bytes that the gear hash depends on
_GAP = b"\xff" * _ROLL  # never part of UTF-8 text; its gear is zero
_GEAR = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
_GEAR[255] = 0


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """At each byte, the sum of the gears of the last 16 bytes, each doubled once per step back."""
    out, width = _GEAR[data], 1
    while width < _ROLL:
        out[width:] = out[width:] + (out[:-width] << np.uint32(width))
        width *= 2
    return out


def chunk_texts(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Byte offsets at which the chunks of each text start, with its end, and the words of each chunk."""
    data = np.frombuffer(_GAP + _GAP.join(texts) + _GAP, np.uint8)
    hashes = gear_hashes(data)
    blank = (data <= 32) | (data == 255)
    firsts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    # The hash after the first four bytes of a word, so that it depends on the word as well.
    hashed = hashes[np.minimum(firsts + 3, len(data) - 1)]
    least = np.ones(len(firsts), bool)
    for step in range(1, REACH + 1):
        least[step:] &= hashed[step:] <= hashed[:-step]
        least[:-step] &= hashed[:-step] <= hashed[step:]
    start = _ROLL
    for text in texts:
        low, high = np.searchsorted(firsts, [start, start + len(text)])
        cuts = np.flatnonzero(least[low:high])
        if low < high and (not len(cuts) or cuts[0]):
            cuts = np.insert(cuts, 0, 0)
        begins = firsts[low:high][cuts] - start
        yield np.append(begins, len(text)), np.diff(np.append(cuts, high - low))
        start += len(text) + _ROLL


_MOST = 1023


def _packed(words: np.ndarray) -> list[int]:
    """The words of each chunk, of the one before and of the one after it, ten bits each; ``_MOST`` means that many or more."""
    words = np.minimum(words, _MOST)
    around = np.concatenate([[0], words, [0]])
    return (words << 20 | around[:-2] << 10 | around[2:]).tolist()


def chunks(docs: DataFrame) -> DataFrame:
    """(digest, doc_id, start, stop, sizes) of each chunk; start and stop count bytes of UTF-8, sizes are packed words."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                texts = [x or b"" for x in part.column(1).to_pylist()]
                columns: list[list] = [[], [], [], [], []]
                for doc_id, text, (borders, words) in zip(part.column(0).to_pylist(), texts, chunk_texts(texts)):
                    edges = borders.tolist()
                    columns[0] += [xxhash.xxh3_64_intdigest(text[i:j].rstrip()) - (1 << 63) for i, j in zip(edges, edges[1:])]
                    columns[1] += [doc_id] * len(words)
                    columns[2] += edges[:-1]
                    columns[3] += edges[1:]
                    columns[4] += _packed(words)
                types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)], names=["digest", "doc_id", "start", "stop", "sizes"]
                )

    return docs.select(F.col("doc_id").cast("long"), F.encode(F.col("text").cast("string"), "UTF-8").alias("text")).mapInArrow(
        cut, "digest long, doc_id long, start int, stop int, sizes int"
    )


# A border depends on at most this many words to either side: those it is compared with, and what the hash takes in.
_MARGIN = 10


def promising(spans: list[tuple[int, int, int]], length: int) -> list[tuple[int, int]]:
    """The shared chunks (start, stop, sizes) that can lie in a repeated passage of ``length`` words.

    Chunks well inside a passage are shared.  So a passage takes in neighbouring
    shared chunks, no more than one other chunk at either end, and the few words
    beyond it that its border depends on.
    """
    kept, row, words = [], [], 0
    spans = sorted(spans)
    for i, (start, stop, sizes) in enumerate(spans):
        own, before, after = sizes >> 20, sizes >> 10 & _MOST, sizes & _MOST
        if not row:
            words = before + 2 * _MARGIN
            unsure = before == _MOST
        row.append((start, stop))
        words += own
        unsure = unsure or own == _MOST
        if i + 1 == len(spans) or spans[i + 1][0] != stop:
            if unsure or after == _MOST or words + after >= length:
                kept += row
            row = []
    return kept


_WORD = re.compile(rb"[^\x00-\x20]+")


def runs_around(text: bytes, spans: list[tuple[int, int]], length: int) -> Iterator[tuple[int, int, int, int]]:
    """(digest, word, start, stop) of each run of ``length`` words that holds one of the spans or lies in it.

    ``word`` is the number of the run's first word, and ``stop`` the byte at which the word after it starts.
    """
    found = [(m.start(), m[0]) for m in _WORD.finditer(text)]
    starts, words = [i for i, _ in found] + [len(text)], [w for _, w in found]
    done = 0
    for start, stop in sorted(spans):
        first, after = bisect_left(starts, start), bisect_left(starts, stop)
        low, high = sorted((first, after - length))
        for i in range(max(low, done), min(high, len(words) - length) + 1):
            yield xxhash.xxh3_64_intdigest(b" ".join(words[i : i + length])) - (1 << 63), i, starts[i], starts[i + length]
            done = i + 1


def _candidate_runs(docs: DataFrame, spans: DataFrame, length: int) -> DataFrame:
    """(digest, doc_id, word, start, stop) of the runs around the given chunks (doc_id, start, stop, sizes)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 50):
                rows = []
                for doc_id, text, own in zip(*(c.to_pylist() for c in batch.slice(at, 50).columns)):
                    own = promising([(x["start"], x["stop"], x["sizes"]) for x in own], length)
                    if own:
                        rows += [(digest, doc_id, *place) for digest, *place in runs_around(text or b"", own, length)]
                types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
                columns = list(zip(*rows)) or [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)], names=["digest", "doc_id", "word", "start", "stop"]
                )

    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop", "sizes")).alias("spans"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.encode(F.col("text").cast("string"), "UTF-8").alias("text"))
    return texts.join(spans, "doc_id").select("doc_id", "text", "spans").mapInArrow(
        cut, "digest long, doc_id long, word int, start int, stop int"
    )


def _shared_digests(rows: DataFrame) -> DataFrame:
    """(digest, first_doc_id) of digests that several documents have."""
    shared = rows.groupBy("digest").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last"))
    # Read back from a table, so that a join can split a line that a third of all documents have.
    return stage(shared.where("first_doc_id < last").drop("last"), "passage-digests")


def repeated_passages(docs: DataFrame, min_words: int = 51) -> DataFrame:
    """Passages of at least ``min_words`` words that an earlier document (by doc_id) already has.

    One row for each: doc_id, start and stop (bytes of the text in UTF-8),
    words, and first_doc_id, the first document with that many words of it.
    Passages that overlap or follow each other are one.  Null and blank texts
    have no passages; repeats within one document do not count.
    """
    docs = docs.where("doc_id is not null")
    cut = stage(chunks(docs), "passage-chunks")
    shared = _shared_digests(cut)
    # Staged, so that the many chunks are gone before texts are moved and runs written.
    spans = stage(cut.join(shared, "digest").select("doc_id", "start", "stop", "sizes"), "passage-spans")
    free(cut, shared)
    runs = stage(_candidate_runs(docs, spans, min_words), "passage-runs")
    free(spans)
    repeats = runs.join(_shared_digests(runs), "digest").where("doc_id > first_doc_id")
    in_order = Window.partitionBy("doc_id").orderBy("word")
    begins = (F.col("word") > F.coalesce(F.lag("word").over(in_order), F.lit(-min_words - 1)) + min_words).cast("int")
    return (
        repeats.withColumn("begins", begins)
        .withColumn("passage", F.sum("begins").over(in_order))
        .groupBy("doc_id", "passage")
        .agg(
            F.min("start").alias("start"),
            F.max("stop").alias("stop"),
            (F.max("word") - F.min("word") + min_words).cast("long").alias("words"),
            F.min("first_doc_id").alias("first_doc_id"),
        )
        .drop("passage")
    )


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the given passages cut out of their texts; texts left blank by that go."""
    spans = passages.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("_spans"))
    data = F.encode("text", "UTF-8")
    starts = F.concat(F.array(F.lit(0)), F.col("_spans.stop"))
    stops = F.concat(F.col("_spans.start"), F.array(F.octet_length("text")))
    kept = F.zip_with(starts, stops, lambda i, j: F.decode(F.substring(data, i + 1, j - i), "UTF-8"))
    return (
        docs.join(spans, "doc_id", "left")
        .withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(F.array_join(kept, "")))
        .where("_spans is null or trim(text) != ''")
        .select(*docs.columns)
    )
