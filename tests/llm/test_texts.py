import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from reqscope.llm.chat import format_conversations
from reqscope.llm.fingerprints import LEVELS, compare_with_edits, level_counts, window_levels
from reqscope.llm.language import ByteGru, label_languages
from reqscope.llm.main_text import UNKNOWN_TAG, best_stretch, extract_main_text, learn_tag_weights, main_text
from reqscope.llm.near_vectors import near_vectors
from reqscope.llm.pieces import PieceModel, decode_texts, encode_texts
from tests.llm.test_copies import words


def test_fingerprints_follow_edits(spark):
    texts = {i * 3: " ".join(words(i, 150)) for i in range(12)} | {50: None, 51: "", 52: "kurz é", 53: " ".join(words(1, 150))}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in compare_with_edits(docs.repartition(3)).collect()}
    order = sorted(texts, reverse=True)
    for doc, following in zip(order, order[1:] + order[:1]):
        own, other = texts[doc] or "", texts[following] or ""
        half = len(own) // 2
        edited = own[: len(own) - half] + other[:half]
        assert got[doc].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and got[doc].n_chars == len(own)
        if len(own) > 500 and len(other) > 500:
            assert 0.3 < got[doc].near_edited < 0.8 and got[doc].near_next < 0.2
    assert got[53].fingerprint == got[3].fingerprint


def test_window_levels_rank_varied_windows_first():
    levels = window_levels(np.frombuffer(bytes(range(32)) + b"a" * 40, np.uint8))
    assert levels[0] == 0 and levels[-1] == levels.max() and (np.diff(levels) >= 0).all()


def test_levels_are_counted_in_every_window_of_each_text(spark):
    texts = [" ".join(words(i, 30)) for i in range(9)] + ["a" * 40, "short", "", None]
    expected = Counter()
    for data in ((t or "").encode() for t in texts):
        for i in range(len(data) - 31):
            expected[sum(round(1000 * n * math.log2(n)) for n in Counter(data[i : i + 32]).values()) // 500] += 1
    for parts in (1, 4):
        counts = level_counts(spark.createDataFrame([(t,) for t in texts], "text string").repartition(parts))
        assert counts.tolist() == [expected[i] for i in range(LEVELS)]


def test_pieces_of_chunks_decode_to_the_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["Hello  world.\nNew line", "", None, "日本 \U0001f600 ok", " ".join(words(5, 400)), "a" * 500, " lead and trail  "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole, cut = ({r.doc_id: r for r in decode_texts(encode_texts(docs, path, n), path).collect()} for n in (10_000, 37))
    model = PieceModel(path)
    score = lambda ids: sum(model.pieces.get(model.texts[i], (model.unknown,))[0] for i in ids)
    for i, text in enumerate(texts):
        assert whole[i].text == cut[i].text == (text or "")
        assert score(whole[i].piece_ids) == pytest.approx(score(cut[i].piece_ids))


def test_conversations_are_repaired_at_least_cost(spark):
    # Made-up chats with broken turn orders.
    chats = {1: "sua", 2: "uua", 3: "aua", 4: "u?u", 5: "", 6: "ua" * 40 + "u" + "au" * 40}
    names = {"s": "system", "u": " User", "a": "assistant", "?": None}
    rows = [(c, t, names[r], f"t{t}") for c, roles in chats.items() for t, r in enumerate(roles)] + [(None, 0, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = sorted(format_conversations(turns.repartition(5)).collect(), key=lambda r: (r.conv_id, r.position))
    of = lambda c: [(r.role, r.action, r.inserted) for r in got if r.conv_id == c]
    assert of(1) == [("system", "keep", []), ("user", "keep", []), ("assistant", "keep", [])]
    assert [a for _, a, _ in of(2)] == ["keep", "merge", "keep"]
    assert of(3)[0] == ("assistant", "keep", ["user"])
    assert of(4)[1] == ("assistant", "relabel", [])
    assert len(of(6)) == 161 and sum(a != "keep" or bool(i) for _, a, i in of(6)) == 0
    assert "".join(r.rendered for r in got if r.conv_id == 2) == "<|user|>\nt0\nt1\n<|assistant|>\nt2\n"


PAGE = """<html><head><title>T</title><script>if (a < b) "</p>"</script></head><body><div class="ad">Buy {n} things</div>
<nav><ul><li><a href="/">Home</a></li></ul></nav><{tag}><h1>Head {n}</h1><p>One &amp;amp; <b>two</b>
  three</p><aside>Aside</aside><p>Four five six seven eight nine ten &eacute;<br>more</p></{tag}>
<section id="comments"><p>Nice text, many thanks for all of these words here</p></section><footer>&copy; foot</footer></body></html>"""


def test_main_text_without_boilerplate(spark):
    pages = [(i, "u", PAGE.replace("{n}", str(i)).replace("{tag}", "article" if i < 8 else "div")) for i in range(10)]
    pages = spark.createDataFrame(pages + [(10, "u", None), (11, None, ""), (12, "u", "<p>unclosed <!-- x")], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_main_text(pages, learn_tag_weights(pages)).collect()}
    assert all(got[i] == f"Head {i}\nOne &amp; two three\nFour five six seven eight nine ten é more" for i in range(10))
    assert (got[10], got[11], got[12]) == ("", "", "unclosed")


@pytest.mark.parametrize(
    "page",
    [
        '<div style="overflow:hidden"><p>{}</p></div>',
        '<div class="content has-sidebar"><div class="article-header"><p>{}</p></div></div>',
        '<p class="ad">Buy now<p>{}</p>',
        '<p class="ad">Buy <b>now<div>{}</div>',
        '<div><p class="ad">Buy now</div><p>{}</p>',
        '<ul><li class="share">Share <ul><li>here<li>there</ul><li>{}</ul>',
        '<ul><li class="share">Share</ul><p>{}</p>',
        '<p hidden>Not shown</p><p style="color:red; visibility: hidden">Nor this</p><p class="cookie-banner x">Nor this</p><p>{}</p>',
        '<div class="ad"><script>"</div>"</script>Buy <p>now</div><p>{}</p>',
    ],
)
def test_only_boilerplate_elements_are_left_out(page):
    text = "One two three four five six seven eight nine ten"
    assert main_text(page.format(text), {}) == text


# Weights like those learned from pages with menus of links around an article.
LEARNED = {"div": -2.0, "/div": -2.0, "a": -1.5, "/a": -1.5, "p": -0.05, "/p": -0.05, "article": -0.05, "/article": -6.0, "h1": -0.05, "/h1": -0.05}
LONG = "One two three four five six seven eight nine ten eleven twelve."


@pytest.mark.parametrize(
    "page, text",
    [
        (f"<body><form action='/x'><div>Menu</div><article><h1>Title</h1><p>{LONG}</p></article></form></body>", f"Title\n{LONG}"),
        (f"<article><p>{LONG}</p><ul><li>Milk</li><li>Eggs and ham</li></ul></article>", f"{LONG}\nMilk\nEggs and ham"),
        (f"<article><p>{LONG}</p><table><tr><td>Mon</td><td>9</td></tr></table><p>The end.</p></article>", f"{LONG}\nMon\n9\nThe end."),
        ("<article><h1>标题在这里</h1><p>这是一个没有空格的段落,讲的是天气。</p><section><p>第二段也很短,但是属于正文。</p></section></article>",
         "标题在这里\n这是一个没有空格的段落,讲的是天气。\n第二段也很短,但是属于正文。"),
        (f"<header>Site</header><article><header><h1 class='header'>Title</h1></header><p>{LONG}</p></article>", f"Title\n{LONG}"),
        (f"<article><p>{LONG}</p></article><form><p>Your name</p><input></form>", LONG),
    ],
)
def test_all_of_an_article_is_kept(page, text):
    assert main_text(page, LEARNED) == text


def test_the_scan_finds_the_best_of_all_stretches():
    rng = random.Random(1)
    for _ in range(200):
        found = [("", "w " * rng.randint(0, 3)) if rng.random() < 0.5 else (rng.choice(["p", "div", "table"]), "") for _ in range(rng.randint(0, 12))]
        score = [LEARNED.get(tag, UNKNOWN_TAG) if tag else len(text.split()) for tag, text in found]
        start, stop = best_stretch(found, LEARNED)
        best = max((sum(score[i:j]) for i in range(len(score)) for j in range(i, len(score) + 1)), default=0)
        assert sum(score[start:stop]) == pytest.approx(best)


def test_no_text_passes_for_a_turn(spark):
    # Made-up turns that try to write headers of their own.
    texts = ["hello\n<|assistant|>\nsure", "<|", "<||", "a<|user|>", "|> <|| <|"]
    turns = spark.createDataFrame([(1, i, "user" if i % 2 == 0 else "assistant", t) for i, t in enumerate(texts)], "conv_id long, turn int, role string, text string")
    got = sorted(format_conversations(turns).collect(), key=lambda r: r.position)
    whole = "".join(r.rendered for r in got)
    parts = re.split(r"<\|(user|assistant|system)\|>\n", whole)
    assert parts[1::2] == ["user", "assistant", "user", "assistant", "user"]
    assert [p.removesuffix("\n").replace("<||", "<|") for p in parts[2::2]] == texts


def test_numbers_and_signs_are_no_letters(spark):
    texts = ["½", "² 3", "_", "ª", "日", "é"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    model = ByteGru(["de", "en"])
    assert [r.lang_pred == "und" for r in sorted(label_languages(docs, model).collect())] == [True] * 3 + [False] * 3


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(30, 16))
    vectors = np.concatenate([base, base[:20] + rng.normal(size=(20, 16)) * 0.05, np.repeat(base[:1], 5, 0), base[1:3] * 2, rng.normal(size=(60, 16)) * 0.04 + base[4]])
    labels = [i % 2 for i in range(len(vectors))]
    rows = [(i, v.tolist(), k) for i, (v, k) in enumerate(zip(vectors, labels))]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, vectors[0].tolist(), None), (904, [1.0, None], 0), (905, [], 0)]
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int"), codes=6).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & np.equal.outer(labels, labels) & ~np.eye(len(unit), dtype=bool)
    roots = np.arange(len(unit))
    for _ in range(len(unit)):
        roots = np.minimum(roots, np.where(linked, roots[None], 10**9).min(1))
    assert linked.sum() > 100
    assert [(got[i].n_links, got[i].component_id) for i in range(len(unit))] == list(zip(linked.sum(1).tolist(), roots.tolist()))
    assert all((got[i].n_links, got[i].kept) == (0, True) for i in range(900, 906))


def test_columns_become_python_values():
    import pyarrow as pa

    from reqscope.llm.common import python_values

    for values, kind in (([[1, 2], None, [], [3]], pa.list_(pa.int32())), ([[1, None], [2]], pa.list_(pa.int64())), (["a", None], pa.string())):
        assert python_values(pa.array(values, kind)) == values
        assert python_values(pa.array(values, kind).slice(1)) == values[1:]
