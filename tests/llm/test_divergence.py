import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reqscope.llm import divergence
from reqscope.llm.divergence import source_divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def by_hand(docs, least=3, top=200):
    """The same report from whole counts in plain Python."""
    docs = [tuple(x or "" for x in d) for d in docs]
    lower = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t)
    found = [(lang, source, Counter(map(lower, TERM.findall(text)))) for lang, source, text in docs]
    rows = set()
    for lang in {d[0] for d in docs}:
        seen, counts = Counter(), defaultdict(Counter)
        for _, source, terms in (f for f in found if f[0] == lang):
            seen.update(terms.keys())
            counts[source].update(terms)
        kept = [t for t, n in seen.items() if n >= least]
        share = lambda c: (lambda total: {t: 1 + 1_000_000_000 * (c[t] + 1) // (total + len(kept)) for t in kept})(sum(c[t] for t in kept))
        all_q, shares = share(sum(counts.values(), Counter())), {s: share(c) for s, c in counts.items()}
        f = lambda p, q: (p - q) ** 2 // q
        for s, p in shares.items():
            pairs = [(o, sum(f(p[t], q[t]) for t in kept)) for o, q in shares.items() if o != s]
            terms = [(t, f(p[t], all_q[t])) for t in kept if counts[s][t] and p[t] > all_q[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))
                rows |= {(lang, s, part, *x, i) for i, x in enumerate(ranked, 1) if part == "pair" or i <= top}
    return rows


def made_up(n, seed=1):
    """Texts of invented words, some of them very long, with odd rows among them."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéß日", k=rng.choice((1, 2, 3, 5, 8, 13)))) for _ in range(150)] + ["x" * 70, "x" * 71, "prefix" * 3, "Prefix" * 9]
    rows = [(rng.choice(["en", "de", None]), rng.choice(["a", "b", "é", None, "c"]),
             rng.choice([" ", "1", "_-"]).join(rng.choices(words, weights=range(len(words)), k=rng.randint(0, 60)))) for _ in range(n)]
    return rows + [("en", "silent", None), ("en", "silent", "12 34"), ("fr", "one", "rare words"), ("fr", "two", ""), ("it", "alone", "ciao"), *rows[:5]]


@pytest.mark.parametrize("cells", [divergence.MATRIX_CELLS, 12])
def test_report_equals_whole_counts(spark, monkeypatch, cells):
    monkeypatch.setattr(divergence, "MATRIX_CELLS", cells)
    rows = made_up(200)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, term int").repartition(3)
    got = [tuple(r) for r in source_divergence(docs, top=20).collect()]
    assert len(got) == len(set(got)) and set(got) == by_hand(rows, top=20)


def test_matrix_of_a_block_of_terms():
    rng = np.random.default_rng(2)
    absent = rng.integers(1, 50, 5)
    weights, there = rng.integers(60, 900, (7, 5)), rng.random((7, 5)) < 0.5
    there[:, 0] = True
    whole = np.where(there, weights, absent)
    expected = sum((row[:, None] - row) ** 2 // row for row in whole) - 7 * ((absent[:, None] - absent) ** 2 // absent)
    owners, at = np.nonzero(there)
    total = np.zeros((2, 5), np.int64)
    divergence.add_terms(total, absent, 1, owners, at, weights[owners, at])
    assert (total == expected[1:3]).all()


def test_counts_are_handed_on_within_a_batch(spark):
    texts = [("en", "a", f"often word{'abcdefghij'[i % 10]}") for i in range(60)]
    groups = spark.createDataFrame(texts, "lang string, source string, text string").coalesce(1)
    groups = groups.select(*(F.col(c).cast("binary").alias(c) for c in groups.columns))
    rows = divergence.count_level(groups, 0, 8, None, chunk=50, most=20).collect()
    often = [r for r in rows if bytes(r.term) == b"often"]
    assert len(often) > 1 and sum(r.documents for r in often) == sum(r.times for r in often) == 60


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string")
    assert source_divergence(docs).columns == ["lang", "source", "part", "item", "value", "rank"]
    assert source_divergence(docs).count() == 0
