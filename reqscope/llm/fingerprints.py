"""Fingerprints of texts that stay alike when parts of the text change.

Byte windows are ranked by how rare their entropy is among all windows of the
corpus.  The rarest of each neighbourhood goes into a chain of Bloom filters,
and two fingerprints are compared by the bits their filters share.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqscope.llm.common import mix

WIDTH = 32  # bytes in a window
REACH = 16  # windows on either side that a feature must be rarer than
FILTER_BYTES = 256
FILTER_FEATURES = 128
_HASHES = 5
_COUNTS = np.arange(WIDTH + 2)
_TERMS = np.round(1000 * _COUNTS * np.log2(np.maximum(_COUNTS, 1))).astype(np.int64)
_STEPS = np.diff(_TERMS)  # what the n-th equal byte of a window adds
LEVELS = int(_TERMS[WIDTH]) // 500 + 1


def window_levels(data: np.ndarray) -> np.ndarray:
    """Entropy level of each window, by steps of 1/64 bit; 0 is the most varied.

    Moving on by one byte changes the sum over equal bytes by the leaving and
    the entering byte alone; how many equals each has nearby follows from the
    sorted positions of every byte value.
    """
    n = len(data)
    order = np.argsort(data, kind="stable")
    keys = data[order].astype(np.int64) * (n + 2 * WIDTH) + order
    rank = np.arange(n)
    ahead, behind = np.empty(n, np.int64), np.empty(n, np.int64)
    ahead[order] = np.searchsorted(keys, keys + WIDTH) - rank
    behind[order] = rank + 1 - np.searchsorted(keys, keys - WIDTH, side="right")
    first = _TERMS[np.bincount(data[:WIDTH])].sum()
    change = _STEPS[behind[WIDTH:] - 1] - _STEPS[ahead[: n - WIDTH] - 1]
    return (np.append(first, first + np.cumsum(change)) // 500).astype(np.int64)


def level_counts(docs: DataFrame) -> np.ndarray:
    """How often each entropy level occurs among all windows of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                data = np.frombuffer((text.as_py() or "").encode("utf-8", "replace"), np.uint8)
                if len(data) >= WIDTH:
                    total += np.bincount(window_levels(data), minlength=LEVELS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(LEVELS)), pa.array(total)], names=["level", "n"])

    counted = docs.select("text").mapInArrow(count, "level long, n long").groupBy("level").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(LEVELS, np.int64)
    for row in counted:
        out[row.level] = row.n
    return out


def features(data: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and 64-bit hashes of the windows that are rarest in their neighbourhood, in text order.

    A text shorter than a window is one feature, an empty one has none.
    """
    if len(data) < WIDTH:
        whole = [int.from_bytes(hashlib.blake2b(data.tobytes(), digest_size=8).digest(), "big")] if len(data) else []
        return np.arange(len(whole)), np.array(whole, np.uint64)
    # Equally rare windows are told apart by some of their bytes.
    n = len(data) - WIDTH + 1
    some = (data[:n].astype(np.int64) * 31 + data[1 : n + 1]) * 17 + data[7 : n + 7]
    ranks = rarity[window_levels(data)] * (1 << 18) + some
    edge = np.full(REACH, np.iinfo(np.int64).max)
    least, width = np.concatenate([edge, ranks, edge]), 1
    while width < REACH:  # the least of each REACH ranks in a row, by doubling
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    at = np.flatnonzero((ranks < least[:n]) & (ranks <= least[REACH + 1 :]))
    hashes = np.zeros(len(at), np.uint64)
    for i in range(0, WIDTH, 8):
        part = np.zeros(len(at), np.uint64)
        for j in range(8):
            part = part << np.uint64(8) | data[at + i + j].astype(np.uint64)
        hashes = mix(hashes + part)
    return at, hashes


def edited_features(own: tuple[np.ndarray, np.ndarray], data: np.ndarray, same: int, rarity: np.ndarray) -> np.ndarray:
    """Feature hashes of ``data``, whose first ``same`` bytes are those of a text with the features ``own``."""
    settled = same - WIDTH - REACH  # windows before here have the neighbourhood that they had
    if settled <= REACH:
        return features(data, rarity)[1]
    at, hashes = features(data[settled - REACH :], rarity)
    return np.append(own[1][own[0] < settled], hashes[at >= REACH])


def fingerprint(hashes: np.ndarray) -> np.ndarray:
    """Chained Bloom filters (filter, byte) of a text's features."""
    _, first = np.unique(hashes, return_index=True)
    hashes = hashes[np.sort(first)]
    filters = np.zeros((-(-len(hashes) // FILTER_FEATURES), FILTER_BYTES * 8), np.uint8)
    owner = np.arange(len(hashes)) // FILTER_FEATURES
    for i in range(_HASHES):
        filters[owner, (hashes >> np.uint64(11 * i)).astype(np.int64) % (FILTER_BYTES * 8)] = 1
    return np.packbits(filters, axis=1)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """From 0 (no more bits in common than by chance) to 1: the mean best match of the shorter chain's filters.

    Two empty fingerprints are alike, an empty and another one are not.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if len(a) > len(b):
        a, b = b, a
    size_a, size_b = (np.bitwise_count(x).sum(1).astype(float) for x in (a, b))
    best = []
    for own, size in zip(a, size_a):
        common = np.bitwise_count(own & b).sum(1)
        chance = size * size_b / (FILTER_BYTES * 8)
        best.append(np.max((common - chance) / np.maximum(np.minimum(size, size_b) - chance, 1e-9)))
    return float(np.clip(np.mean(best), 0, 1))


def _in_blocks(docs: DataFrame, blocks: int) -> DataFrame:
    """(block, own, doc_id, text): ranges of doc_id, each followed by the first document of the next range.

    Blocks run by falling doc_id, so every document stands right before the
    next one, and the last document of all before the first.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    borders = sorted(set(docs.approxQuantile("doc_id", [i / blocks for i in range(1, blocks)], 0.2 / blocks))) if blocks > 1 else []
    block = F.size(F.filter(F.lit([float(b) for b in borders]), lambda b: b < F.col("doc_id"))) if borders else F.lit(0)
    docs = docs.withColumn("block", block.cast("int"))
    heads = {r.block: r.head for r in docs.groupBy("block").agg(F.max("doc_id").alias("head")).collect()}
    order = sorted(heads, reverse=True)
    # One guest for each block: the head of the next lower block, and after the last block the very first document.
    guests = [(heads[b], order[i - 1]) for i, b in enumerate(order)]
    if not guests:
        return docs.select("block", F.lit(True).alias("own"), "doc_id", "text")
    guest = docs.sparkSession.createDataFrame(guests, "doc_id long, block int")
    return docs.select("block", F.lit(True).alias("own"), "doc_id", "text").union(
        docs.drop("block").join(F.broadcast(guest), "doc_id").select("block", F.lit(False), "doc_id", "text")
    )


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint of every document and of an edited text, and how alike they are.

    The edited text has its last half replaced by the beginning of the next
    document, by falling doc_id.  Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint (base64 of the filters), near_edited and
    near_next.  A null text counts as empty and has an empty fingerprint.
    """
    spark = docs.sparkSession
    counts = level_counts(docs)
    rarity = np.argsort(np.argsort(counts, kind="stable"))
    blocks = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    shared = spark.sparkContext.broadcast(rarity)

    def data_of(text: str) -> np.ndarray:
        return np.frombuffer(text.encode("utf-8", "replace"), np.uint8)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = []
                for block, own, doc_id, text in zip(*(c.to_pylist() for c in batch.slice(at, 200).columns)):
                    found = features(data_of(text), shared.value)
                    marks = fingerprint(found[1])
                    if last and last[0] == block:
                        _, before_id, before, before_found, before_marks = last
                        half = len(before) // 2
                        same = before[: len(before) - half]
                        edited = same + text[:half]
                        edited_marks = fingerprint(edited_features(before_found, data_of(edited), len(data_of(same)), shared.value))
                        rows.append(
                            (
                                before_id,
                                len(before),
                                hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(),
                                base64.b64encode(before_marks.tobytes()).decode(),
                                base64.b64encode(edited_marks.tobytes()).decode(),
                                likeness(before_marks, edited_marks),
                                likeness(before_marks, marks),
                            )
                        )
                    last = (block, doc_id, text, found, marks) if own else None
                names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
                types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
                columns = list(zip(*rows)) or [()] * 7
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    dealt = _in_blocks(docs, blocks).repartition(blocks, "block").sortWithinPartitions("block", F.desc("own"), F.desc("doc_id"))
    return dealt.mapInArrow(
        compare,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )
