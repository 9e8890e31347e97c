import random

import numpy as np

from reqscope.llm.language import ByteGru, label_languages, learn_languages
from reqscope.llm.toxicity import rate_toxicity


def test_gradients_match_finite_differences():
    net = ByteGru(["a", "b", "c"], hidden=4)
    net.params = {k: v.astype(np.float64) for k, v in net.params.items()}
    rng = np.random.default_rng(0)
    x, labels = rng.integers(1, 20, (5, 9)).astype(np.uint8), rng.integers(0, 3, 5)
    _, grads = net.gradients(x, labels)
    for name, grad in grads.items():
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        losses = []
        for move in (0.01, -0.02):
            net.params[name][at] += move
            losses.append(net.gradients(x, labels)[0])
        net.params[name][at] += 0.01
        assert abs((losses[0] - losses[1]) / 0.02 - grad[at]) < 1e-3


def test_languages_of_held_out_texts(spark):
    # Two made-up languages with letters of their own.
    rng = random.Random(3)
    sounds = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ürt", "eng", "pfo"]}
    text = lambda lang: " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(40))
    rows = [(i, text(lang), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    odd = [(100, None, "aa"), (101, "", None), (102, "123 !?", "bb"), (103, text("aa") * 300, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    model = learn_languages(docs.where("doc_id < 40"))
    got = {r.doc_id: r for r in label_languages(docs, model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows[40:]) and got[103].lang_pred == "aa"
    assert [(got[i].lang_pred, got[i].score) for i in (100, 101, 102)] == [("und", 0.0)] * 3
    assert learn_languages(docs.where("lang = 'none'")) is None
    assert {r.lang_pred for r in label_languages(docs, None).collect()} == {"und"}


def test_severity_of_held_out_texts(spark):
    # "grobl" stands for any insult.
    rng = random.Random(4)
    plain = lambda: " ".join(rng.choice(["tree", "river", "stone", "cloud", "meadow", "lamp"]) + str(rng.randint(0, 9)) for _ in range(30))
    rows = [(i, plain() + " groblig" * (i % 2) * (1 + i % 5), i % 2) for i in range(200)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows[:120]] + [(901, None)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in rate_toxicity(docs, labels).collect()}
    assert all(got[i].toxic == bool(toxic) for i, _, toxic in rows)
    assert not got[900].toxic and got[901].severity == 0.0
    assert not any(r.toxic for r in rate_toxicity(docs, labels.where("toxic = 0")).collect())
