import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reqscope.llm import near_copies as copies
from reqscope.llm import passages
from reqscope.llm.common import DROP_SHUFFLES, WordHashes, semi_join, stage, word_list
from reqscope.llm.near_copies import labelled_shingles, near_copies, similarity, sketch
from reqscope.llm.passages import promising, repeated_passages, without_passages
from reqscope.session import shared_root


def words(seed: int, n: int) -> list[str]:
    """Made-up words, different for every seed."""
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9))) for _ in range(n)]


def changed(text: list[str], seed: int, edits: int) -> list[str]:
    rng, out = random.Random(seed), list(text)
    for i in rng.sample(range(len(out)), edits):
        out[i] = f"new{seed}x{i}"
    return out


def test_classes_equal_those_of_all_pairs(spark):
    texts = [words(i, 120) for i in range(12)]
    texts += [changed(texts[i % 12], 100 + i, 1 + i % 4) for i in range(60)]
    texts = [" ".join(t) for t in texts] + ["short text", "Short, text!", None, "", "...", "...", "a " * 300, "a " * 299]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("digest", F.lit("mine"))
    got = {r.doc_id: r.class_id for r in near_copies(docs.repartition(4)).collect()}
    codes = [labelled_shingles(word_list(t), WordHashes()) for t in texts]
    roots = list(range(len(texts)))
    for _ in range(5):
        for i, a in enumerate(codes):
            for j, b in enumerate(codes):
                if len(a) and len(b) and similarity(a, b, 0.8) >= 0.8:
                    roots[i] = roots[j] = min(roots[i], roots[j])
    assert got == dict(enumerate(roots))


def test_alignment_counts_shingles_in_the_same_order():
    base = words(1, 200)
    a, swapped = (labelled_shingles(t, WordHashes()) for t in (base, base[100:] + base[:100]))
    assert similarity(a, a, 0.8) == 1.0
    assert similarity(a, swapped, 0.8) == 0.0


def test_a_doubled_sentence_leaves_a_near_copy(spark):
    base = words(2, 200)
    texts = [base, base[:110] + base[100:]]
    counts = [Counter(zip(*(t[i:] for i in range(5)))) for t in texts]
    common, every = (counts[0] & counts[1]).total(), (counts[0] | counts[1]).total()
    assert similarity(*(labelled_shingles(t, WordHashes()) for t in texts), 0.8) == pytest.approx(common / every)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.class_id for r in near_copies(docs).collect()} == {0}


def test_all_near_copies_of_a_template_that_share_a_sketch_are_linked(spark, monkeypatch):
    monkeypatch.setattr(copies, "BLOCK", 30)
    template = words(3, 150)
    firsts = [changed(template, 1000 + i, 3) for i in range(400)]
    texts = firsts + [changed(t, 5000 + i, 2) for i, t in enumerate(firsts)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_copies(docs.repartition(4)).collect()}
    codes = [labelled_shingles(t, WordHashes()) for t in texts]
    pairs = [(i, i + 400) for i in range(400) if similarity(codes[i], codes[i + 400], 0.8) and set(sketch(codes[i])) & set(sketch(codes[i + 400]))]
    assert len(pairs) > 300 and len(set(got.values())) > 100
    assert [p for p in pairs if got[p[0]] != got[p[1]]] == []


def test_passages_of_over_fifty_words_are_found_and_cut(spark):
    shared, line = " ".join(words(7, 60)), " ".join(words(8, 15))
    texts = [f"{' '.join(words(20 + i, 80))} {shared if i % 2 else line} {' '.join(words(60 + i, 50))} é" for i in range(20)]
    docs = spark.createDataFrame([*enumerate(texts), (20, None), (21, ""), (22, shared), (23, shared)], "doc_id long, text string")
    found = repeated_passages(docs.repartition(3))
    assert {r.doc_id for r in found.collect()} == {i for i in range(3, 20, 2)} | {22, 23}
    left = {r.doc_id: r.text for r in without_passages(docs, found).collect()}
    assert left[1] == texts[1] and all(left[i] == texts[i] for i in range(0, 20, 2)) and left[20] is None
    assert all(shared not in left[i] and left[i].startswith(texts[i][:300]) and left[i].endswith(texts[i][-200:]) for i in range(3, 20, 2))


def test_passages_are_found_from_the_first_word_over_fifty(spark):
    texts = []
    for i in range(300):
        shared = words(10_000 + i, 50 + i % 2)
        texts += [" ".join(words(20_000 + 2 * i + k, 40) + shared + words(30_000 + 2 * i + k, 40)) for k in range(2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in repeated_passages(docs.repartition(3)).collect()}
    assert set(found) == {2 * i + 1 for i in range(1, 300, 2)}
    for doc_id, r in found.items():
        assert r.first_doc_id == doc_id - 1 and r.words == 51
        assert texts[doc_id].encode()[r.start : r.stop].decode().split() == words(10_000 + doc_id // 2, 51)


def test_chunks_are_gone_before_runs_are_written(spark, monkeypatch):
    root, left = Path(shared_root(spark).removeprefix("file:")) / "reqscope", {}
    chunks = lambda: set(root.glob("passage-chunks-*"))
    before, real = chunks(), passages.stage

    def noted(df, name):
        left[name] = chunks() - before
        return real(df, name)

    monkeypatch.setattr(passages, "stage", noted)
    docs = spark.createDataFrame([(i, " ".join(words(7, 60))) for i in range(3)], "doc_id long, text string")
    assert repeated_passages(docs).count() == 2
    assert left["passage-spans"] and not left["passage-runs"]


def test_staged_tables_leave_no_shuffle_files(spark):
    disks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    shuffled = lambda: {p for disk in disks for p in Path(disk).rglob("shuffle_*.data")}
    before, setting = shuffled(), spark.conf.get(DROP_SHUFFLES)
    staged = stage(spark.range(1000).groupBy((F.col("id") % 7).alias("key")).count(), "counts")
    assert shuffled() <= before and spark.conf.get(DROP_SHUFFLES) == setting
    assert {r["count"] for r in staged.collect()} == {142, 143}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_copies(docs).count() == 0
    assert without_passages(docs, repeated_passages(docs)).count() == 0


def test_lone_shared_chunks_are_no_passage():
    size = lambda own, before, after: own << 20 | before << 10 | after
    apart = [(0, 30, size(6, 5, 5)), (90, 120, size(6, 5, 5))]
    assert promising(apart, 51) == []
    together = [(0, 30, size(20, 0, 12)), (30, 60, size(12, 20, 0))]
    assert promising([*together, (99, 120, size(6, 5, 5))], 51) == [(0, 30), (30, 60)]
    assert promising([(0, 30, size(6, 1023, 0))], 2000) == [(0, 30)]  # more words than the packed sizes can tell


def test_rows_with_listed_keys_stay(spark):
    rows = spark.range(1000).selectExpr("id as doc_id", "string(id) as text").union(spark.sql("select null, 'no id'"))
    keys = spark.range(5).selectExpr("id * 7 as doc_id", "1 as more").union(spark.sql("select null, 2")).union(spark.sql("select 7, 3"))
    for bits in (64, 1 << 20):
        assert sorted(r.doc_id for r in semi_join(rows, keys, "doc_id", bits).collect()) == [0, 7, 14, 21, 28]
    assert semi_join(rows, keys.limit(0), "doc_id").count() == 0
