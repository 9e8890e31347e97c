"""Language of each text by a bidirectional gated recurrent network over its bytes.

Both directions read windows of a fixed number of bytes; every byte gets
language probabilities from the two states around it, and a document pools
those of all its bytes.  Training is backpropagation through time in numpy.
"""

from __future__ import annotations

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reqscope.llm.common import annotate

WINDOW = 96
PAD = 0  # NUL fills the end of a text's last window; its positions do not count


def windows(data: bytes) -> np.ndarray:
    """A text's bytes as rows of ``WINDOW`` bytes."""
    rows = -(-len(data) // WINDOW)
    return np.frombuffer(data.ljust(rows * WINDOW, b"\0"), np.uint8).reshape(rows, WINDOW)


class ByteGru:
    """Gated recurrent units in two directions with one output layer.

    ``byte`` holds what each byte adds to the update gate, reset gate and
    candidate; ``state`` what the last state adds.  The first axis is the
    direction.
    """

    def __init__(self, languages: list[str], hidden: int = 8, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages, self.hidden = languages, hidden
        self.params = {
            "byte": rng.normal(0, 0.3, (2, 256, 3 * hidden)),
            "state": rng.normal(0, 0.4 / np.sqrt(hidden), (2, hidden, 3 * hidden)),
            "out": rng.normal(0, 0.3, (2, hidden, len(languages))),
            "bias": np.zeros(len(languages)),
        }
        self.params = {k: v.astype(np.float32) for k, v in self.params.items()}

    def _read(self, x: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States (time, direction, row, unit) after each byte; the second direction reads backwards."""
        n, p, steps = self.hidden, self.params, x.shape[1]
        h = np.zeros((2, len(x), n), np.float32)
        states = np.empty((steps, *h.shape), np.float32)
        columns = np.ascontiguousarray(x.T)
        for t in range(steps):
            own = np.stack([p["byte"][0].take(columns[t], 0), p["byte"][1].take(columns[steps - 1 - t], 0)])
            past = h @ p["state"]
            gates = np.tanh((own[..., : 2 * n] + past[..., : 2 * n]) * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)
            update, reset = gates[..., :n], gates[..., n:]
            new = np.tanh(own[..., 2 * n :] + reset * past[..., 2 * n :])
            if keep is not None:
                keep.append((h, update, reset, new, past[..., 2 * n :]))
            h = h + update * (new - h)
            states[t] = h
        return states

    def _chances(self, states: np.ndarray) -> np.ndarray:
        """Language probabilities (time, row, language) of every byte."""
        scores = states[:, 0] @ self.params["out"][0] + states[::-1, 1] @ self.params["out"][1] + self.params["bias"]
        scores = np.exp(scores - scores.max(-1, keepdims=True))
        return scores / scores.sum(-1, keepdims=True)

    def position_chances(self, x: np.ndarray) -> np.ndarray:
        """Probabilities (row, position, language) for rows of bytes."""
        return self._chances(self._read(x)).swapaxes(0, 1)

    def window_chances(self, x: np.ndarray) -> np.ndarray:
        """Sum of the probabilities (row, language) over the bytes of each window, without its padding.

        One more column sums the largest probability at each byte.
        """
        chances = self._chances(self._read(x))
        chances = np.concatenate([chances, chances.max(-1, keepdims=True)], -1)
        return np.einsum("tbl,tb->bl", chances, (x.T != PAD).astype(np.float32))

    def gradients(self, x: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss over all bytes that are not padding, and its gradients, back through time."""
        keep: list = []
        p, n, steps = self.params, self.hidden, x.shape[1]
        states = self._read(x, keep)
        chances = self._chances(states)
        counts = (x.T != PAD)[..., None] / max(1, np.count_nonzero(x != PAD))
        rows = np.arange(len(x))
        loss = -float((np.log(chances[:, rows, labels] + 1e-9) * counts[..., 0]).sum())
        error = chances.copy()
        error[:, rows, labels] -= 1
        error = (error * counts).astype(np.float32)
        grads = {k: np.zeros_like(v) for k, v in p.items()}
        grads["bias"] = error.sum((0, 1))
        both = np.stack([error, error[::-1]], 1)  # in the order in which each direction read
        grads["out"] = np.einsum("tdbh,tdbl->dhl", states, both, optimize=True)
        columns, carried = x.T, np.zeros_like(states[0])
        for t in reversed(range(steps)):
            h, update, reset, new, past = keep[t]
            carried = carried + both[t] @ p["out"].swapaxes(1, 2)
            by_new = carried * update * (1 - new * new)
            by_update = carried * (new - h) * update * (1 - update)
            by_reset = by_new * past * reset * (1 - reset)
            by_byte = np.concatenate([by_update, by_reset, by_new], -1)
            by_past = np.concatenate([by_update, by_reset, by_new * reset], -1)
            grads["state"] += h.swapaxes(1, 2) @ by_past
            for d, column in ((0, columns[t]), (1, columns[steps - 1 - t])):
                np.add.at(grads["byte"][d], column, by_byte[d])
            carried = carried * (1 - update) + by_past @ p["state"].swapaxes(1, 2)
        return loss, grads

    def train(self, x: np.ndarray, labels: np.ndarray, steps: int = 250, rows: int = 192, seed: int = 7) -> ByteGru:
        """Adam over random batches of windows."""
        rng = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.params.items()}
        second = {k: np.zeros_like(v) for k, v in self.params.items()}
        for step in range(1, steps + 1):
            pick = rng.integers(0, len(x), min(rows, len(x)))
            _, grads = self.gradients(x[pick], labels[pick])
            rate = 0.03 * (1 - 0.9 * step / steps)
            for k, g in grads.items():
                g = np.clip(g, -1, 1)
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                self.params[k] -= (rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
        return self


def learn_languages(samples: DataFrame, texts_per_language: int = 150, windows_per_text: int = 12) -> ByteGru | None:
    """Train on up to ``texts_per_language`` texts of every language in ``samples`` (doc_id, text, lang).

    Texts are picked by a hash of their own words, and windows spread over
    each text.  None if no row has both a text and a language.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    known = samples.where("lang is not null and trim(text) != ''").select("lang", "text")
    rows = known.withColumn("n", F.row_number().over(order)).where(F.col("n") <= texts_per_language)
    # Long texts stay on the executors: each gives a few stretches from all over it.
    width = WINDOW
    at = F.sequence(F.lit(0), F.lit(windows_per_text - 1))
    stretches = F.transform(at, lambda i: F.substring("text", (F.length("text") * i / windows_per_text).cast("int") + 1, F.lit(width)))
    found = rows.select("lang", stretches.alias("stretches")).collect()
    if not found:
        return None
    languages = sorted({r.lang for r in found})
    data = [(languages.index(r.lang), s.encode("utf-8", "replace")[:WINDOW]) for r in sorted(found) for s in set(r.stretches) if s.strip()]
    x = np.concatenate([windows(s) for _, s in data])
    return ByteGru(languages).train(x, np.array([k for k, _ in data]))


_LETTER = regex.compile(r"\p{L}")


def label_languages(docs: DataFrame, model: ByteGru | None) -> DataFrame:
    """``docs`` with lang_pred, score and clarity, from the whole text of each document.

    The score is the mean probability of the language over the text's bytes,
    and the clarity that of the likeliest language at each byte, which stays
    high where a text changes between languages.  Texts that are null or have
    no letter are ``und`` with 0.0 for both, as are all texts without a model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        model = shared.value

        def pooled(texts: list[bytes]) -> np.ndarray:
            """Mean language probabilities of each text and its clarity, a thousand windows at a time."""
            x = np.concatenate([windows(t) for t in texts])
            owners = np.repeat(np.arange(len(texts)), [-(-len(t) // WINDOW) for t in texts])
            total = np.zeros((len(texts), len(model.languages) + 1))
            for i in range(0, len(x), 1024):
                np.add.at(total, owners[i : i + 1024], model.window_chances(x[i : i + 1024]))
            return total / np.maximum(total[:, :-1].sum(1, keepdims=True), 1e-9)

        def predict(texts: list[str | None]) -> list[list]:
            names, scores, clarity = ["und"] * len(texts), [0.0] * len(texts), [0.0] * len(texts)
            lettered = [i for i, t in enumerate(texts) if t and _LETTER.search(t)] if model else []
            if lettered:
                for i, row in zip(lettered, pooled([texts[i].encode("utf-8", "replace") for i in lettered])):
                    names[i], scores[i] = model.languages[row[:-1].argmax()], min(1.0, float(row[:-1].max()))
                    clarity[i] = min(1.0, float(row[-1]))
            return [names, scores, clarity]

        return predict

    return annotate(docs, "lang_pred string, score double, clarity double", start)
