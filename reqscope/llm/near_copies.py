"""Near-copies of texts: order-aware min-hash sketches, checked by banded alignment.

A text is the sequence of its five-word shingles, each labelled with how often
it occurred before.  A sketch keeps several of the smallest hashes *in text
order*, so texts share one only if they share those shingles in the same
order.  Texts that share a sketch are aligned, and linked if the shingles that
align make up at least the given share of all shingles of both.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqscope.llm.common import WordHashes, components, free, mix, semi_join, shingle_hashes, stage, word_list

SHINGLE_WORDS = 5
SKETCHES = 24
KEPT = 4
BLOCK = 400  # texts of a crowded bucket that one task compares with as many others
_FACTORS = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64)) | np.uint64(1)


def labelled_shingles(words: list[str], hashes: WordHashes) -> np.ndarray:
    """Hashes of a text's shingles in order; later repeats of a shingle get hashes of their own."""
    codes = shingle_hashes(words, SHINGLE_WORDS, hashes)
    order = np.argsort(codes, kind="stable")
    ranked = codes[order]
    new = np.ones(len(codes), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    if not new.all():
        starts = np.flatnonzero(new)
        seen = np.arange(len(codes)) - np.repeat(starts, np.diff(np.append(starts, len(codes))))
        codes[order] = np.where(seen > 0, mix(ranked + seen.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), ranked)
    return codes


def _scrambled(codes: np.ndarray, factor: np.uint64) -> np.ndarray:
    scrambled = codes * factor
    return scrambled ^ (scrambled >> np.uint64(32))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key for each hash function: the smallest ``KEPT`` shingles, in text order."""
    keys = []
    for number, factor in enumerate(_FACTORS):
        if len(shingles) > KEPT:
            least = np.sort(np.argpartition(_scrambled(shingles, factor), KEPT)[:KEPT])
        else:
            least = slice(None)
        key = number
        for code in shingles[least].tolist():
            key = (key * 0x100000001B3 + code) & 0xFFFFFFFFFFFFFFFF
        keys.append(key)
    return mix(np.array(keys, np.uint64))


def similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Aligned shingles over all shingles of both texts; 0.0 if that is below ``least``.

    Only shingles within the band of shifts that two texts so alike can have
    are aligned.  As no shingle occurs twice in a text, the best alignment is
    the longest increasing run of positions.
    """
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    enough = least / (1 + least) * (len(a) + len(b)) - 1e-9
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(at_a - at_b) <= len(a) + len(b) - 2 * enough
    at_a, at_b = at_a[near], at_b[near]
    if len(at_a) < enough:
        return 0.0
    at_a = at_a[np.argsort(at_b)]
    aligned = len(at_a)
    if (np.diff(at_a) < 0).any():
        ends: list[int] = []
        for i in at_a.tolist():
            k = bisect_left(ends, i)
            ends[k : k + 1] = [i]
        aligned = len(ends)
    return aligned / (len(a) + len(b) - aligned) if aligned >= enough else 0.0


def sketches(docs: DataFrame) -> DataFrame:
    """(doc_id, digest, shingles, keys): the words' digest, shingle hashes in order, and sketches.

    Each key comes with ``rest``, bits of the sketches that follow it, so that
    sorting by both puts the most similar texts of a bucket side by side.
    Texts without any letter or digit are left out.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = []
                for doc_id, text in zip(*(c.to_pylist() for c in batch.slice(at, 500).columns)):
                    words = word_list(text)
                    if not words:
                        continue
                    shingles = labelled_shingles(words, hashes)
                    keys = sketch(shingles)
                    top = keys >> np.uint64(52)
                    rest = sum(np.roll(top, -i) << np.uint64(51 - 12 * (i - 1)) for i in range(1, 5))
                    rows.append(
                        (
                            doc_id,
                            hashlib.blake2b(" ".join(words).encode("utf-8", "surrogatepass"), digest_size=16).digest(),
                            shingles.astype("<u4").tobytes(),
                            keys.view(np.int64),
                            rest.view(np.int64),
                        )
                    )
                columns = list(zip(*rows)) or [()] * 5
                types = [pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "digest", "shingles", "keys", "rests"]
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        compute, "doc_id long, digest binary, shingles binary, keys array<long>, rests array<long>"
    )


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of each row and the two before it, as far as they share its key."""
    keys, ids = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        keys = np.concatenate([keys, batch.column(0).to_numpy()])
        ids = np.concatenate([ids, batch.column(1).to_numpy()])
        fresh = len(keys) - batch.num_rows
        pairs = []
        for step in (1, 2):
            at = np.arange(max(fresh, step), len(keys))
            at = at[keys[at] == keys[at - step]]
            pairs.append(np.stack([ids[at], ids[at - step]]))
        a, b = np.concatenate(pairs, axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])
        keys, ids = keys[-2:], ids[-2:]


def shared_buckets(sketched: DataFrame) -> DataFrame:
    """(key, doc_id, rest, size) of every text for each of its sketches that other texts have too."""
    rows = sketched.select("doc_id", F.explode(F.arrays_zip("keys", "rests")).alias("k")).select("doc_id", "k.keys", "k.rests")
    rows = rows.withColumnsRenamed({"keys": "key", "rests": "rest"})
    shared = rows.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    return stage(rows.join(shared, "key"), "near-buckets")


def candidate_pairs(buckets: DataFrame) -> DataFrame:
    """Pairs (a, b) of texts to align first, a number in proportion to the texts.

    Every text meets the bucket's most typical member, the one whose other
    buckets are largest, and the texts next to it when the bucket is sorted by
    the sketches that follow.  That joins most near-copies, and all within
    buckets of two texts; ``links_between_classes`` finds the rest.
    """
    weights = buckets.groupBy("doc_id").agg(F.sum(F.log("size")).alias("weight"))
    hubs = buckets.join(weights, "doc_id").groupBy("key").agg(F.max(F.struct("weight", "doc_id")).alias("hub"))
    to_hub = buckets.join(hubs, "key").select(F.col("doc_id").alias("a"), F.col("hub.doc_id").alias("b"))
    parts = int(buckets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    beside = (
        buckets.select("key", "doc_id", "rest")
        .repartitionByRange(parts, "key", "rest", "doc_id")
        .sortWithinPartitions("key", "rest", "doc_id")
        .select("key", "doc_id")
        .mapInArrow(_neighbours, "a long, b long")
    )
    pairs = to_hub.union(beside).where("a != b")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def aligned_pairs(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b, similarity) whose texts align by at least ``least``."""
    pairs = stage(pairs, "near-pairs")
    both = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a")), "a").join(
        texts.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b")), "b"
    )

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            likeness = [
                similarity(np.frombuffer(x.as_py(), "<u4"), np.frombuffer(y.as_py(), "<u4"), least)
                for x, y in zip(batch.column(2), batch.column(3))
            ]
            out = pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(likeness, pa.float64())], names=["a", "b", "similarity"]
            )
            yield out.filter(pa.array([x >= least for x in likeness], pa.bool_()))

    return both.select("a", "b", "of_a", "of_b").mapInArrow(align, "a long, b long, similarity double")


def _links_of_block(least: float):
    """Links that join the classes of one block of texts, one for each two classes joined."""

    def compare(block: pa.Table) -> pa.Table:
        _, classes = np.unique(block["class_id"].to_numpy(), return_inverse=True)
        # Every pair to compare has a text outside the largest class, so those come first and meet all after them.
        largest = classes == np.bincount(classes).argmax()
        order = np.argsort(largest, kind="stable")
        ids, classes = block["doc_id"].to_numpy()[order], classes[order]
        texts = [np.frombuffer(x, "<u4") for x in block["shingles"].take(pa.array(order)).to_pylist()]
        lengths = np.array([len(t) for t in texts])
        edges = np.append(0, np.cumsum(lengths))
        distinct, codes = np.unique(np.concatenate(texts), return_inverse=True)
        own, links = np.zeros(len(distinct), bool), []
        for i in range(min(np.count_nonzero(~largest), len(texts) - 1)):
            own[codes[edges[i] : edges[i + 1]]] = True
            common = np.add.reduceat(own[codes[edges[i + 1] :]], edges[i + 1 : -1] - edges[i + 1], dtype=np.int64)
            own[codes[edges[i] : edges[i + 1]]] = False
            # Texts with too few shingles in common cannot align, in whatever order these stand.
            enough = common >= least / (1 + least) * (lengths[i] + lengths[i + 1 :]) - 1e-9
            for j in (np.flatnonzero(enough & (classes[i + 1 :] != classes[i])) + i + 1).tolist():
                if classes[j] != classes[i] and similarity(texts[i], texts[j], least) >= least:
                    links.append((ids[i], ids[j]))
                    classes[classes == classes[j]] = classes[i]
        a, b = zip(*links) if links else ((), ())
        return pa.table({"src": pa.array(a, pa.int64()), "dst": pa.array(b, pa.int64())})

    return compare


def links_between_classes(buckets: DataFrame, classes: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Links (src, dst) that join classes (node, component) whose texts share a sketch.

    All texts of a bucket are compared, unless they are of one class already.
    A crowded bucket is dealt into parts, and each two parts meet in a task.
    """
    known = F.coalesce("component", "doc_id").alias("class_id")
    members = buckets.where("size > 2").join(classes, F.col("doc_id") == F.col("node"), "left").select("key", "doc_id", "size", known)
    several = F.min("class_id") < F.max("class_id")
    apart = members.groupBy("key").agg(several.alias("apart")).where("apart").select("key")
    dealt = (
        members.join(apart, "key")
        .withColumn("parts", F.ceil(F.col("size") / BLOCK).cast("int"))
        .withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .where("parts = 1 or part != other")
        .select("key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "doc_id", "class_id")
    )
    dealt = stage(dealt, "near-blocks")
    block = ["key", "low", "high"]
    apart = dealt.groupBy(block).agg(several.alias("apart")).where("apart").select(block)
    return dealt.join(apart, block).join(texts, "doc_id").groupBy(block).applyInArrow(_links_of_block(least), "src long, dst long")


def near_copies(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """(doc_id, class_id, kept) of every document with a non-null doc_id.

    Documents with the same words, or whose aligned five-word shingles are at
    least ``least`` of all shingles of both, belong to one class, and so do
    chains of them.  The class is named after its smallest doc_id, which is
    the one kept.  A text that is null, empty or without letters and digits
    is a class of its own.  Rows that repeat a doc_id count as one document.
    """
    sketched = stage(sketches(docs.where("doc_id is not null")), "near-sketches")
    same = stage(sketched.groupBy("digest").agg(F.min("doc_id").alias("first")), "near-same")
    copies = sketched.select("doc_id", "digest").join(same, "digest").select(F.col("doc_id").alias("src"), F.col("first").alias("dst"))
    firsts = same.select(F.col("first").alias("doc_id"))
    distinct = stage(
        sketched.select("doc_id", "keys", "rests").join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "near-distinct"
    )
    buckets = shared_buckets(distinct)
    # Only texts that share a sketch are ever compared, so only their shingles move.
    texts = stage(semi_join(sketched.select("doc_id", "shingles"), buckets, "doc_id"), "near-texts")
    links = aligned_pairs(candidate_pairs(buckets), texts, least)
    classes = components(links.select(F.col("a").alias("src"), F.col("b").alias("dst")), "near-links")
    more = stage(links_between_classes(buckets, classes, texts, least), "near-more")
    if not more.isEmpty():
        classes = components(classes.select(F.col("node").alias("src"), F.col("component").alias("dst")).union(more), "near-links")
    free(distinct, buckets, texts, more)
    # Exact copies follow the class of their first one.
    of_copies = copies.distinct().join(classes, F.col("dst") == F.col("node"), "left").select(
        F.col("src").alias("doc_id"), F.coalesce("component", "dst").alias("class_id")
    )
    return (
        docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
        .join(of_copies, "doc_id", "left")
        .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
        .withColumn("kept", F.col("class_id") == F.col("doc_id"))
    )
