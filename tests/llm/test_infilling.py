import hashlib
import random

import pytest
from pyspark.sql import functions as F

from reqscope.llm.infilling import BLOCK, count_units, fill_in_middle, restore_text


def rewrite(doc_id, text):
    """The rules in plain Python: form, output, prefix and middle length."""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", text or "", None, None
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", a, b - a
    return "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", a, b - a


def test_texts_are_cut_by_the_draws_and_restored(spark):
    rng = random.Random(3)
    alphabet = "ab é\n\r <>PSM$1\\{}日\U0001f600́\x00"
    texts = ["".join(rng.choices(alphabet, k=n % 40 if n % 9 else BLOCK * (n % 4) + n % 3)) for n in range(300)]
    texts += ["", None, "<P> is a mark", "a<", "P>", "\U0001f600" * 70_000]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, Form string")
    got = fill_in_middle(docs).withColumn("restored", restore_text(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(texts) and len({r.form for r in got}) == 3
    for r in got:
        assert (r.form, r.output, r.prefix_chars, r.middle_chars) == rewrite(r.doc_id, r.text)
        assert r.restored == (r.text or "") and r.units == len(r.text or "")


def test_cuts_fall_between_the_units_asked_for(spark):
    docs = spark.createDataFrame([(i, " one two  three\nfour " * (i % 5)) for i in range(60)], "doc_id long, text string")
    got = fill_in_middle(docs, unit=r"(?:\s++|\S++)", rewritten=100).collect()
    for r in got:
        assert r.units == 9 * (r.doc_id % 5) - max(0, r.doc_id % 5 - 1)
        if r.form != "plain":
            for edge in (r.prefix_chars, r.prefix_chars + r.middle_chars):
                assert edge in (0, len(r.text)) or r.text[edge - 1].isspace() != r.text[edge].isspace()


@pytest.mark.parametrize("rows", [[], [(None, "no id"), (1, "twice"), (1, "twice")]])
def test_odd_tables(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.units for r in fill_in_middle(docs).collect()) == sorted(len(t) for _, t in rows)
    assert docs.select(count_units(F.col("text"))).count() == len(rows)
