import random

import corpus_pipeline

# Made-up texts are drawn from these words.
WORDS = {
    "de": "der die und nicht ein ich werden haben auch nach wir können über Straße müssen zwischen Zeit schon",
    "en": "the of and that with this which have they would there their about through people should where",
    "fr": "les des une est pour que dans qui avec sont cette mais nous être très où leurs aussi depuis",
}


def prose(lang: str, seed: int, n: int = 100) -> str:
    return " ".join(random.Random(f"{lang}{seed}").choices(WORDS[lang].split(), k=n))


def test_clean_texts_in_several_languages_are_kept(spark):
    known = [(prose(lang, i), lang) for lang in WORDS for i in range(60)]
    mixed = [("\n".join(prose(lang, 100 + i) for lang in langs), None) for i in range(5) for langs in (("de", "en"), ("de", "en", "fr"))]
    rows = [(i, *r) for i, r in enumerate([*known, *mixed, ("12 34 !", None), (None, None)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    lettered = set(range(len(known) + len(mixed)))
    assert {r.doc_id for r in corpus_pipeline.keep_clear_language(spark, docs, "").collect()} == lettered
    unlabelled = docs.selectExpr("doc_id", "text", "string(null) as lang")
    assert {r.doc_id for r in corpus_pipeline.keep_clear_language(spark, unlabelled, "").collect()} == lettered


def test_repeated_rows_are_kept_once(spark):
    rows = [(1, "one text"), (1, "one text"), (2, "one text"), (None, "a text without an id"), (3, "another text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_copy(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([rows[0], rows[3], rows[4]], key=str)
