"""Packing of tokenized documents into training sequences of one fixed size.

The lengths are packed, not the documents: a histogram of at most ``size``
lengths goes to the driver, where lengths are placed longest first into the
sequences with the least in them.  Sequences with equal content are one
pattern with a count, so the plan has the size of the histogram, however many
documents there are.  Documents then look up their place by their rank among
the documents of equal length.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reqscope.llm.common import stage


class Placement(NamedTuple):
    """Pieces number ``first`` to ``last`` (exclusive) of one length, by rank.

    ``length`` tokens of each, from ``skip`` on, go to consecutive sequences
    from ``sequence`` on, at ``offset``.
    """

    piece_length: int
    first: int
    last: int
    skip: int
    length: int
    sequence: int
    offset: int


def plan_packing(histogram: dict[int, int], size: int) -> list[Placement]:
    """Shortest-pack-first packing of a histogram of piece lengths, without padding.

    There are as many sequences as the tokens fill; what is left over fills
    sequences whose sizes are powers of two, which need no padding.  The
    longest length left goes to the emptiest sequences.  Only where it does
    not fit there is it cut: one part fills the sequence, and the rest waits
    with the other pieces of its new length.
    """
    total = sum(length * count for length, count in histogram.items())
    # The emptiest sequences first: (-free, first sequence, count, capacity).
    packs = [(-size, 0, total // size, size)] if total >= size else []
    number = total // size
    for bit in range(size.bit_length()):
        if (total % size) >> bit & 1:
            packs.append((-(1 << bit), number, 1, 1 << bit))
            number += 1
    heapq.heapify(packs)
    runs = [(-length, length, 0, count, 0) for length, count in histogram.items() if length and count]
    heapq.heapify(runs)
    plan = []
    while runs:
        left, origin, first, count, skip = heapq.heappop(runs)
        free, sequence, packs_left, capacity = heapq.heappop(packs)
        n, length = min(count, packs_left), min(-left, -free)
        plan.append(Placement(origin, first, first + n, skip, length, sequence, capacity + free))
        if n < count:
            heapq.heappush(runs, (left, origin, first + n, count - n, skip))
        if length < -left:
            heapq.heappush(runs, (left + length, origin, first, n, skip + length))
        if n < packs_left:
            heapq.heappush(packs, (free, sequence + n, packs_left - n, capacity))
        if length < -free:
            heapq.heappush(packs, (free + length, sequence, n, capacity))
    return plan


# How a lower-casing tokenizer cuts its texts: endings after an apostrophe, runs of letters, digits, other signs.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# The same cuts in texts of ASCII and composed Latin letters alone, which lower-casing leaves composed.
_PLAIN = re.compile(r"[ \t\r\n!-~À-ÖØ-öø-į]*")
_UNITS = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[a-zß-öø-į]+|[0-9]|[^\sa-zß-öø-į0-9]+")


class WordEncoder:
    """Token ids of whole texts, remembered for each word.

    Holds for tokenizers that drop white space and never join across it.  A
    word is a stretch between blanks.  Where the tokenizer lower-cases and cuts
    by ``SPLIT``, Latin texts have fewer and shorter words: their letter runs.
    Up to ``limit`` words are remembered; unseen ones are encoded together.
    """

    MARK = "\x01"

    def __init__(self, path: str, limit: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.limit, self.known = limit, {}
        self.mark = self._ids([self.MARK])[0]
        if len(self.mark) != 1 or any(len(x) for x in self._ids([" \n "])):
            raise ValueError(f"{path} keeps white space; its texts cannot be encoded word by word")
        settings = json.loads(self.tokenizer.to_str())
        steps = [settings["pre_tokenizer"] or {}, *(settings["pre_tokenizer"] or {}).get("pretokenizers", [])]
        self.cuts_runs = any(x.get("pattern") == {"Regex": SPLIT} for x in steps) and self._ids(["A"])[0].tolist() == self._ids(["a"])[0].tolist()

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Encode the words in long lines, separated by a mark that none of them holds."""
        plain = [w for w in words if self.MARK not in w]
        odd = [w for w in words if self.MARK in w]
        self.known.update(zip(odd, (x.tobytes() for x in self._ids(odd))))
        lines = [plain[i : i + 1000] for i in range(0, len(plain), 1000)]
        for line, ids in zip(lines, self._ids([f" {self.MARK} ".join(x) for x in lines])):
            ends = np.append(np.flatnonzero(ids == self.mark[0]), len(ids))
            data, start = ids.tobytes(), 0
            for word, end in zip(line, (ends * 4).tolist()):
                self.known[word] = data[start:end]
                start = end + 4

    def words(self, text: str) -> list[str]:
        """Words whose ids, one after the other, are those of the text."""
        # A special token, such as <|name|>, is found before the text is cut.
        if self.cuts_runs and "<|" not in text and _PLAIN.fullmatch(text):
            return _UNITS.findall(text.lower())
        return text.replace("\n", " ").split(" ")

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Little-endian 32-bit ids of each text; a missing text has none."""
        words = [self.words(t or "") for t in texts]
        new = set().union(*words).difference(self.known)
        if len(self.known) + len(new) > self.limit:
            self.known.clear()
            new = set().union(*words)
        self._learn(list(new))
        return (b"".join(map(self.known.__getitem__, w)) for w in words)


_ENCODERS: dict[str, WordEncoder] = {}


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """(doc_id, ids binary, doc_tokens): every text's ids and then ``end_id``.

    ``ids`` holds little-endian unsigned 32-bit numbers.  A null or empty text
    is the end id alone.  ``tokenizer_path`` is a tokenizer file that every
    executor can open.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_path not in _ENCODERS:
            _ENCODERS[tokenizer_path] = WordEncoder(tokenizer_path)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [x + end for x in _ENCODERS[tokenizer_path].encode(part.column(1).to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.binary()), pa.array([len(x) // 4 for x in ids], pa.int64())],
                    names=["doc_id", "ids", "doc_tokens"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, ids binary, doc_tokens long"
    )


def pack(tokens: DataFrame, size: int = 4096) -> DataFrame:
    """Pack documents (doc_id, ids, doc_tokens) into sequences of at most ``size`` tokens.

    Returns one row per piece: doc_id, start, length, ids (its own tokens),
    doc_tokens, sequence_id and offset.  Every token is in exactly one piece,
    the pieces of a sequence follow each other without a gap, and all
    sequences are full, except at most one for each smaller power of two.
    Documents longer than ``size`` are cut at its multiples first.  An empty
    table gives an empty result.  Every row is a document of its own, also if
    its doc_id is null or repeated.
    """
    spark = tokens.sparkSession
    # Staged, so that a row keeps its key however often the table is read.
    tokens = stage(tokens.withColumn("row", F.monotonically_increasing_id()), "packing-rows")
    pieces = tokens.select(
        "row", "doc_tokens", F.explode(F.expr(f"sequence(0L, greatest(doc_tokens - 1, 0), {size}L)")).alias("start")
    ).withColumn("piece_length", F.least(F.lit(size), F.col("doc_tokens") - F.col("start")).cast("int"))
    # A length that many documents share is ranked in as many slices as there are shuffle partitions.
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("slice", F.expr(f"pmod(xxhash64(row, start), {slices})").cast("int"))
    counts = pieces.groupBy("piece_length", "slice").count()
    before = Window.partitionBy("piece_length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    counts_before = counts.select("piece_length", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("piece_length", "slice").orderBy("row", "start")
    ranked = (
        pieces.withColumn("number", F.row_number().over(within) - 1)
        .join(counts_before, ["piece_length", "slice"])
        .withColumn("number", F.col("number") + F.col("before"))
    )
    histogram = {r[0]: r[1] for r in counts.groupBy("piece_length").agg(F.sum("count")).collect()}
    plan = spark.createDataFrame(
        plan_packing(histogram, size),
        "piece_length int, first long, last long, skip long, length long, sequence long, offset long",
    )
    # The plan has a few rows for each length up to the size, so every executor can hold it.
    placed = (
        ranked.join(F.broadcast(plan), "piece_length")
        .where("number >= first and number < last")
        .selectExpr("row", "start + skip as start", "length", "sequence + number - first as sequence_id", "offset")
    )
    return (
        tokens.join(placed.hint("shuffle_hash"), "row")
        .withColumn("ids", F.expr("substring(ids, int(4 * start + 1), int(4 * length))"))
        .select("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")
    )
