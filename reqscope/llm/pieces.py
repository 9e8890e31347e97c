"""SentencePiece encoding and decoding with the likeliest segmentation.

Ordinary texts are segmented word by word.  A giant text is cut into chunks;
each chunk gives a matrix of its best score from every state at its start to
every state at its end, where a state is the number of characters that the
piece across the border reaches over it.  Max-plus products of the matrices
give the states of the best segmentation, and every chunk is then encoded on
its own between the two states at its borders.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqscope.llm.common import annotate, stage

SPACE = "▁"
CHUNK = 50_000  # characters
# Letters, other characters and line breaks, with the blanks before them: no piece holds two of these.
_WORDS = re.compile(rf"{SPACE}*(?:[^\W\d_²³¹]+|(?:(?![{SPACE}\n])[\W\d_²³¹])+)|{SPACE}+|\n")


class PieceModel:
    """Pieces of a SentencePiece model with byte fallback, and their log-probabilities.

    Models made by merging score a piece by its rank.  Ranks become
    log-probabilities by Zipf's law, so the best segmentation has few and
    common pieces; other scores are taken as they are.
    """

    def __init__(self, path: str, remembered: int = 600_000):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.texts = [model.id_to_piece(i) for i in range(size)]
        self.bytes = {int(self.texts[i][3:5], 16): i for i in range(size) if model.is_byte(i)}
        normal = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        scores = {i: model.get_score(i) for i in normal}
        if len(self.bytes) < 256 or any(len(_WORDS.findall(self.texts[i])) != 1 for i in normal):
            raise ValueError(f"{path} has no byte fallback, or pieces that run across words")
        if all(float(s).is_integer() for s in scores.values()):
            scores = {i: -math.log(2 - s) for i, s in scores.items()}
        self.pieces = {self.texts[i]: (scores[i], i) for i in normal}
        # The score of each piece, and minus infinity for what only begins one.
        self.steps = {text[:k]: -math.inf for text in self.pieces for k in range(1, len(text))}
        self.steps |= {text: score for text, (score, _) in self.pieces.items()}
        self.unknown = min(scores.values()) - 10.0
        self.reach = max(map(len, self.pieces))
        self.known: dict[str, tuple[float, bytes]] = {}
        self.remembered = remembered

    def segment(self, text: str, starts: int, entry: int = 0) -> tuple[list[float], list[int]]:
        """Best score of each end position, and where its last piece begins; pieces begin before ``starts``."""
        n, steps = len(text), self.steps
        best, back = [-math.inf] * (n + 1), [0] * (n + 1)
        best[entry] = 0.0
        for i in range(entry, starts):
            so_far = best[i]
            if so_far == -math.inf:
                continue
            if text[i : i + 1] not in self.pieces and i < n and so_far + self.unknown > best[i + 1]:
                best[i + 1], back[i + 1] = so_far + self.unknown, i
            for j in range(i + 1, n + 1):
                score = steps.get(text[i:j])
                if score is None:  # no piece begins like this
                    break
                if so_far + score > best[j]:
                    best[j], back[j] = so_far + score, i
        return best, back

    def ids(self, text: str, starts: int, entry: int, end: int) -> tuple[float, bytes]:
        """Score and little-endian 32-bit ids of the best segmentation from ``entry`` to ``end``."""
        best, back = self.segment(text[:end], starts, entry)
        out, j = [], end
        while j > entry:
            i = back[j]
            found = self.pieces.get(text[i:j])
            out.append([found[1]] if found else [self.bytes[b] for b in text[i:j].encode("utf-8", "replace")])
            j = i
        return best[end], np.array([x for ids in reversed(out) for x in ids], "<i4").tobytes()

    def word(self, word: str) -> tuple[float, bytes]:
        found = self.known.get(word)
        if found is None:
            if len(self.known) >= self.remembered:
                self.known.clear()
            found = self.known[word] = self.ids(word, len(word), 0, len(word))
        return found

    def _parts(self, chunk: str) -> tuple[int, int]:
        """First and last place inside the chunk where a word begins, which no piece runs across."""
        places = [m.start() for m in (re.search(f"(?<=[^{SPACE}]){SPACE}", chunk),) if m]
        if not places:
            return 0, 0
        last = len(chunk)
        while True:
            last = chunk.rindex(SPACE, 0, last)
            if last and chunk[last - 1] != SPACE:
                return places[0], last

    def transfer(self, chunk: str, ahead: str) -> np.ndarray:
        """Best score from each state at the chunk's start to each at its end; ``ahead`` is the text after it."""
        out = np.full((self.reach, self.reach), -np.inf)
        first, last = self._parts(chunk)
        text, n = chunk + ahead[: self.reach - 1], len(chunk)
        if not first:
            for a in range(min(self.reach, n + 1)):
                row = self.segment(text, n, a)[0][n:]
                out[a, : len(row)] = row
            if n < self.reach:  # a piece may run over a whole short chunk
                for a in range(n + 1, self.reach):
                    out[a, a - n] = 0.0
            return out
        middle = sum(self.word(w)[0] for w in _WORDS.findall(chunk[first:last]))
        tail = np.array(self.segment(text[last:], n - last)[0][n - last :])
        for a in range(min(self.reach, first + 1)):
            out[a, : len(tail)] = self.segment(chunk[:first], first, a)[0][first] + middle + tail
        return out

    def encode_chunk(self, chunk: str, ahead: str, entry: int, exit: int) -> bytes:
        """Ids of the pieces that begin in the chunk, given how far pieces reach over its two borders."""
        first, last = self._parts(chunk)
        text, n = chunk + ahead[: self.reach - 1], len(chunk)
        if not first:
            return self.ids(text, n, entry, n + exit)[1] if entry < n else b""
        head = self.ids(chunk[:first], first, entry, first)[1]
        return head + b"".join(self.word(w)[1] for w in _WORDS.findall(chunk[first:last])) + self.ids(text[last:], n - last, 0, n - last + exit)[1]

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join([self.word(w)[1] for w in _WORDS.findall(marked(text))]), "<i4")

    def decode(self, ids: list[int]) -> str:
        texts, codes = self.texts, {i: b for b, i in self.bytes.items()}
        if codes.keys().isdisjoint(ids):
            whole = "".join([texts[i] for i in ids])
        else:
            whole = b"".join([bytes([codes[i]]) if i in codes else texts[i].encode() for i in ids]).decode("utf-8", "replace")
        return whole.replace(SPACE, " ")[1:]


def marked(text: str) -> str:
    """The text as pieces see it: blanks are visible, and one stands before the first word."""
    return SPACE + text.replace(" ", SPACE) if text else ""


def scan(matrices: list[np.ndarray]) -> list[int]:
    """States at all borders of consecutive chunks on the best way from state 0 to state 0."""
    score, back = np.where(np.arange(len(matrices[0])) == 0, 0.0, -np.inf), []
    for matrix in matrices:
        ways = score[:, None] + matrix
        back.append(ways.argmax(0))
        score = ways.max(0)
    states = [0]
    for way in reversed(back):
        states.append(int(way[states[-1]]))
    return states[::-1]


_MODELS: dict[str, PieceModel] = {}


def load(path: str) -> PieceModel:
    """The model of a file, kept by each Python worker."""
    if path not in _MODELS:
        _MODELS[path] = PieceModel(path)
    return _MODELS[path]


def encode_texts(docs: DataFrame, path: str, chunk: int = CHUNK) -> DataFrame:
    """(doc_id, piece_ids) of every document; null and empty texts have no pieces.

    ``path`` is a model file that every executor can open.  Texts longer than
    ``chunk`` characters are encoded in parallel chunks, with the same result.
    A literal U+2581 in a text counts as a blank.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    short = annotate(docs.where(F.length("text") <= chunk), "piece_ids array<int>", lambda: lambda texts: [[load(path).encode(t) for t in texts]])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                text = marked(text)
                for n, at in enumerate(range(0, len(text), chunk)):
                    ahead = text[at + chunk : at + chunk + load(path).reach]
                    yield pd.DataFrame({"doc_id": [doc_id], "n": [n], "chunk": [text[at : at + chunk]], "ahead": [ahead]})

    chunks = stage(docs.where(F.length("text") > chunk).mapInPandas(cut, "doc_id long, n int, chunk string, ahead string").repartition("doc_id", "n"), "pieces")

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            matrices = [load(path).transfer(c, a).ravel().tolist() for c, a in zip(batch["chunk"], batch["ahead"])]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n": batch["n"], "matrix": matrices})

    def connect(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("n")
        states = scan([np.reshape(m, (math.isqrt(len(m)), -1)) for m in rows["matrix"]])
        return pd.DataFrame({"doc_id": rows["doc_id"], "n": rows["n"], "entry": states[:-1], "exit": states[1:]})

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = [np.frombuffer(load(path).encode_chunk(*x), "<i4") for x in zip(batch["chunk"], batch["ahead"], batch["entry"], batch["exit"])]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n": batch["n"], "ids": ids})

    measured = chunks.mapInPandas(measure, "doc_id long, n int, matrix array<double>")
    borders = measured.groupBy("doc_id").applyInPandas(connect, "doc_id long, n int, entry int, exit int")
    parts = chunks.join(borders, ["doc_id", "n"]).select("doc_id", "n", "chunk", "ahead", "entry", "exit").mapInPandas(encode, "doc_id long, n int, ids array<int>")
    long = parts.groupBy("doc_id").agg(F.flatten(F.sort_array(F.collect_list(F.struct("n", "ids"))).getField("ids")).alias("piece_ids"))
    return short.select("doc_id", "piece_ids").union(long)


def decode_texts(encoded: DataFrame, path: str) -> DataFrame:
    """``encoded`` with ``text``, put together from its piece_ids."""
    return annotate(encoded, "text string", lambda: lambda rows: [[load(path).decode(ids or []) for ids in rows]], source="piece_ids")
