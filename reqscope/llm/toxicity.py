"""Severity of toxic text by cumulative-link ordinal regression.

All grades share one weight for each text feature; ordered thresholds tell
the grades apart.  Features are the words of a text and their beginnings.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqscope.llm.common import annotate, word_list


def word_features(word: str) -> tuple[int, ...]:
    """Hashes of the whole word and of its first four, five and six letters."""
    return tuple(zlib.crc32(x.encode("utf-8", "surrogatepass")) for x in ("=" + word, *(f"{n}{word[:n]}" for n in (4, 5, 6) if len(word) >= n)))


class Features(dict):
    """The features of each word among ``chosen`` (all if None), remembered for up to ``limit`` words."""

    def __init__(self, chosen: dict[int, float] | None = None, limit: int = 200_000):
        super().__init__()
        self.chosen, self.limit = chosen, limit

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= self.limit:
            self.clear()
        found = word_features(word)
        self[word] = found = found if self.chosen is None else tuple(x for x in found if x in self.chosen)
        return found

    def of(self, text: str | None) -> set[int]:
        return set().union(*map(self.__getitem__, word_list(text)))


class SeverityModel(NamedTuple):
    """Feature weights and rising thresholds; grade k or more has odds exp(score - thresholds[k - 1])."""

    weights: dict[int, float]
    thresholds: list[float]

    def at_least(self, features: set[int]) -> np.ndarray:
        """Probability of each grade from 1 on, or a higher one."""
        score = sum(self.weights.get(x, 0.0) for x in features)
        return 1 / (1 + np.exp(np.clip(np.array(self.thresholds) - score, -50, 50)))


def severity_grades(rows: list[np.ndarray], toxic: np.ndarray, marks: set[int], levels: int) -> np.ndarray:
    """0 for clean texts, and 1 to ``levels`` for toxic ones by how many telling features they have."""
    counts = np.array([sum(x in marks for x in row.tolist()) for row in rows])
    bounds = np.quantile(counts[toxic], np.arange(1, levels) / levels) if toxic.any() else []
    return np.where(toxic, 1 + np.searchsorted(bounds, counts), 0)


def fit_severity(rows: list[np.ndarray], toxic: np.ndarray, levels: int = 3, features: int = 3000, steps: int = 300) -> SeverityModel:
    """Fit on the feature hashes of labelled texts; ``toxic`` says which are.

    The labels hold no severity, so toxic texts are graded by the number of
    features they have that hardly occur in clean ones.  Without both kinds of
    label, every text gets grade 0.
    """
    if not toxic.any() or toxic.all():
        return SeverityModel({}, [9.0 + k for k in range(levels)])
    lengths = np.array([len(r) for r in rows])
    names, columns = np.unique(np.concatenate(rows), return_inverse=True)
    owners = np.repeat(np.arange(len(rows)), lengths)
    seen = [np.bincount(columns[toxic[owners] == side], minlength=len(names)) for side in (False, True)]
    share = [(seen[i] + 0.5) / (np.sum(toxic == bool(i)) + 1) for i in (0, 1)]
    # The surest signs of either kind: the log of the odds ratio over its standard error.
    odds = np.log(share[1] / share[0]) / np.sqrt(1 / (seen[0] + 0.5) + 1 / (seen[1] + 0.5))
    chosen = np.argsort(-np.abs(odds), kind="stable")[:features]
    chosen = chosen[(np.abs(odds[chosen]) > 2.5) & (seen[0] + seen[1] >= 5)[chosen]]
    marks = set(names[chosen[odds[chosen] > 4]].tolist())
    grades = severity_grades(rows, toxic, marks, levels)
    at = np.full(len(names), -1)
    at[chosen] = np.arange(len(chosen))
    own = at[columns] >= 0
    owners, columns = owners[own], at[columns[own]]
    above = grades[:, None] > np.arange(levels)
    weights, first, gaps = np.zeros(len(chosen)), 0.0, np.zeros(levels - 1)
    moments = [np.zeros(len(chosen) + levels) for _ in range(2)]
    for step in range(1, steps + 1):
        thresholds = first + np.append(0, np.cumsum(np.exp(gaps)))
        scores = np.bincount(owners, weights[columns], len(rows))
        # P(grade = k) is the difference of two neighbouring curves; the slope of its log follows from both.
        curve = 1 / (1 + np.exp(np.clip(thresholds - scores[:, None], -50, 50)))
        upper = np.hstack([np.ones((len(rows), 1)), curve, np.zeros((len(rows), 1))])
        row = np.arange(len(rows))
        chance = np.maximum(upper[row, grades] - upper[row, grades + 1], 1e-9)
        slope = upper * (1 - upper)
        error = (slope[row, grades] - slope[row, grades + 1]) / chance
        by_threshold = np.zeros_like(upper)
        by_threshold[row, grades] -= slope[row, grades] / chance
        by_threshold[row, grades + 1] += slope[row, grades + 1] / chance
        by_threshold = by_threshold[:, 1:-1].mean(0)
        later = np.cumsum(by_threshold[::-1])[::-1]
        rise = np.concatenate(
            [np.bincount(columns, error[owners], len(chosen)) / len(rows) - 1e-4 * weights, [later[0]], later[1:] * np.exp(gaps)]
        )
        moments[0] = 0.9 * moments[0] + 0.1 * rise
        moments[1] = 0.99 * moments[1] + 0.01 * rise**2
        move = 0.05 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        weights, first, gaps = weights + move[: len(chosen)], first + move[len(chosen)], gaps + move[len(chosen) + 1 :]
    thresholds = first + np.append(0, np.cumsum(np.exp(gaps)))
    return SeverityModel(dict(zip(names[chosen].tolist(), weights.tolist())), thresholds.tolist())


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Features and label of up to ``rows`` toxic and ``rows`` clean labelled texts, picked by hash."""
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", (F.col("toxic") > 0).alias("toxic"))
    picks = [known.where(F.col("toxic") == side).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for side in (True, False)]
    # Two bounded samples of ids, so every executor can hold them.
    texts = docs.select("doc_id", "text").join(F.broadcast(picks[0].union(picks[1])), "doc_id").select("toxic", "text")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features()
        for batch in batches:
            found = [np.fromiter(features.of(t), "<u4").tobytes() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["toxic", "features"])

    found = texts.mapInArrow(extract, "toxic boolean, features binary").collect()
    return [np.frombuffer(r.features, "<u4") for r in found], np.array([r.toxic for r in found], bool)


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``docs`` with severity (the expected grade), grade (the highest likelier reached than not) and toxic.

    A text is toxic if grade 1 or more is likelier than not.  Null and empty
    texts have severity 0.0 and are not toxic.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        model = shared.value
        features, none = Features(model.weights), np.zeros(len(model.thresholds))

        def score(texts: list[str | None]) -> list[list]:
            chances = [model.at_least(features.of(t)) if t else none for t in texts]
            grades = [int((c >= 0.5).sum()) for c in chances]
            return [[float(c.sum()) for c in chances], grades, [g > 0 for g in grades]]

        return score

    return annotate(docs, "severity double, grade int, toxic boolean", start)


def rate_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 4000) -> DataFrame:
    """``docs`` with severity, grade and toxic, learned from up to ``sample_rows`` toxic and as many clean labels.

    ``labels`` has doc_id and toxic (0 or 1); rows with a null in either are
    not used.
    """
    return score_severity(docs, fit_severity(*labelled_sample(docs, labels, sample_rows)))
