"""One function per corpus job over a folder of tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqscope.llm import chat, divergence, fingerprints, infilling, language, main_text, near_copies, near_vectors, packing, passages, pieces, toxicity, url_filters
from reqscope.llm.common import read_table

PACKING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
URL_RULES = [
    url_filters.Rule("allow", "com", "/"),
    url_filters.Rule("block", "example.com", "/en/"),
    url_filters.Rule("allow", "www.example.com", "/en/"),
    url_filters.Rule("block", "net", "/es/"),
    url_filters.Rule("block", "net", "/fr/"),
]


def pack_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Training sequences of 4,096 tokens from all documents, as pieces with a checksum of their ids.

    The tokenizer file lies in the folder that ``TOKENIZER_DIR`` names on
    every machine.  A document with null text packs its end token alone.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], PACKING_TOKENIZER)
    tokens = packing.tokenize(read_table(spark, tables, "documents"), path, end_id=2)
    return packing.pack(tokens, size=4096).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The class of near-copies each document belongs to, and the one document of it to keep."""
    return near_copies.near_copies(read_table(spark, tables, "documents"), least=0.8)


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Every passage of over 50 words that an earlier document already has, with that document."""
    return passages.repeated_passages(read_table(spark, tables, "documents"))


def toxic_severity(spark: SparkSession, tables: str) -> DataFrame:
    """Expected toxicity grade of every document, learned from the labelled ones."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return toxicity.rate_toxicity(docs, read_table(spark, tables, "labels")).drop("text")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from two thirds of them by a hash of doc_id."""
    docs = read_table(spark, tables, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language.learn_languages(docs.where(~held_out))
    labelled = language.label_languages(docs.select("doc_id", "text"), model)
    return labelled.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page, without its menus, adverts and other boilerplate."""
    pages = read_table(spark, tables, "pages").select("page_id", "url", "html")
    texts = main_text.extract_main_text(pages, main_text.learn_tag_weights(pages))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def embedding_links(spark: SparkSession, tables: str) -> DataFrame:
    """How many near-equal vectors each embedding has, and which one of each group to keep."""
    return near_vectors.near_vectors(read_table(spark, tables, "embeddings"), least=0.98)


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all documents, each compared with a half-replaced text and with the next document."""
    return fingerprints.compare_with_edits(read_table(spark, tables, "documents"))


def chat_format(spark: SparkSession, tables: str) -> DataFrame:
    """All conversations in chat format, with the cheapest repair of turns that break its rules."""
    return chat.format_conversations(read_table(spark, tables, "conversations"))


def document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """SentencePiece ids of every document, and the text that they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    encoded = pieces.encode_texts(read_table(spark, tables, "documents"), path)
    return pieces.decode_texts(encoded, path).select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "text")


def source_wording(spark: SparkSession, tables: str) -> DataFrame:
    """How far the wording of each source departs from other sources of its language, and by which terms."""
    return divergence.source_divergence(read_table(spark, tables, "documents"))


def infilled_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents rewritten for learning to fill in a middle, as checksums of the new text and of the one restored from it."""
    docs = infilling.fill_in_middle(read_table(spark, tables, "documents").select("doc_id", "text"))
    digests = [
        F.sha2(text.cast("binary"), 256).alias(f"{name}_sha256")
        for name, text in (("output", F.col("output")), ("restored", infilling.restore_text(F.col("output"), F.col("form"))))
    ]
    return docs.select("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars", *digests)


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether to crawl each page's address: by rules, else by trees trained on the addresses that the rules decide."""
    pages = read_table(spark, tables, "pages").select("page_id", "url")
    return url_filters.filter_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "risk")
