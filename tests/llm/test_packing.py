import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from reqscope.llm.packing import WordEncoder, pack, plan_packing, tokenize


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 50), max_size=30))
def test_plan_fills_every_sequence_with_every_token_once(histogram):
    sequences, pieces = {}, {}
    for p in plan_packing(histogram, 64):
        for i in range(p.last - p.first):
            sequences.setdefault(p.sequence + i, []).append((p.offset, p.length))
            pieces.setdefault((p.piece_length, p.first + i), []).append((p.skip, p.length))
    assert set(pieces) == {(length, i) for length, n in histogram.items() for i in range(n)}
    for spans, size in [(s, None) for s in sequences.values()] + [(s, k[0]) for k, s in pieces.items()]:
        at = 0
        for start, length in sorted(spans):
            assert start == at
            at += length
        assert at == size if size else at & (at - 1) == 0


def test_packed_pieces_hold_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Invented texts: empty, null, repeated, with a control mark, an end mark and one far longer than a sequence.
    texts = ["Hello, World!\nhello", None, "", "Hello, World!\nhello", "a \x01 b\x01c", "x<|endoftext|> y", "ÉTÉ   naïve 42's " * 400]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = pack(tokenize(docs, path, end_id=2), size=128).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [r.start for r in own] == np.cumsum([0] + [r.length for r in own])[:-1].tolist()
        assert b"".join(bytes(r.ids) for r in own) == ids.tobytes() and {r.doc_tokens for r in own} == {len(ids)}
        assert zlib.crc32(ids[: own[0].length].tobytes()) == zlib.crc32(bytes(own[0].ids))
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert all(n == 128 or n & (n - 1) == 0 for n in filled.values())


def test_remembered_words_give_the_tokenizers_ids():
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), limit=50)
    # Made-up texts with cut endings, composed and combining letters, letters that change length, and end marks.
    parts = ["'s", "'", "'LL", "dont", "Été", "e\u0301", "<\u0338", "İ", "ß", "Σ", "×", "½", "42", "_", "!?", " ", "\n", "\t", "\xa0", "\x01", "<|endoftext|>", "日本", "Mañana"]

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.lists(st.sampled_from(parts), max_size=12).map("".join), max_size=4))
    def check(texts):
        ids = [np.array(encoder.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
        assert list(encoder.encode(texts)) == ids

    assert encoder.cuts_runs
    check()


def test_rows_with_null_or_repeated_ids_are_packed_once(spark):
    # Made-up token ids; three rows share an id, two have none.
    rows = [(i, [10 * n + k for k in range(9)]) for n, i in enumerate([1, 1, 1, None, None, 2])]
    tokens = spark.createDataFrame([(i, np.array(ids, "<u4").tobytes(), len(ids)) for i, ids in rows], "doc_id long, ids binary, doc_tokens long")
    packed = pack(tokens.repartition(3), size=8).collect()
    got = sorted((r.doc_id or 0, k) for r in packed for k in np.frombuffer(r.ids, "<u4").tolist())
    assert got == sorted((i or 0, k) for i, ids in rows for k in ids)
    filled = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length


def test_no_documents_need_no_sequences(spark):
    assert pack(spark.createDataFrame([], "doc_id long, ids binary, doc_tokens long")).count() == 0
