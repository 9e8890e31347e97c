"""Turn a table of documents into packed training sequences.

Each stage takes the session, the documents its predecessor kept and the
folder of tables, and returns a DataFrame.  ``run`` writes every stage's
result as Parquet below the cluster's shared folder and reads it back for the
next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqscope.llm import language, near_copies, packing, passages, toxicity
from reqscope.llm.common import read_table, stage

LEAST_CLEAR = 0.5  # mean probability of the likeliest language at each byte, below which a text is in none


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose predicted severity is that of clean text."""
    return toxicity.rate_toxicity(docs, read_table(spark, sf_dir, "labels")).where("not toxic").select(*docs.columns)


def keep_clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with letters, in one or several languages that the network knows; all with letters if it knows none."""
    model = language.learn_languages(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    labelled = language.label_languages(docs, model)
    return labelled.where(f"lang_pred != 'und' and clarity >= {LEAST_CLEAR}").select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each class of near-copies; rows with equal doc_id and text are one."""
    copies = near_copies.near_copies(docs.select("doc_id", "text"), least=0.8).where("not kept")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns).dropDuplicates(["doc_id", "text"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has."""
    return passages.without_passages(docs, passages.repeated_passages(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of full training sequences, with their token ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.tokenize(docs, path, end_id=2), size=4096)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_clear_language),
    ("near copies", keep_one_copy),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
