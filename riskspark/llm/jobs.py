"""Corpus jobs over a folder of tables: each reads whole tables and returns a row for each of their rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.llm import chunk_dedup, html_text, language, near_duplicates, packing, pieces, quality_model, quality_rules, toxicity

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _part(parts: int) -> F.Column:
    """The share of ids that a document falls in, by checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into windows of 4096 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), _tokenizer(WORD_TOKENIZER))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of all pages."""
    return html_text.extract_main_text(_table(spark, folder, "pages"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of all documents, by a model that never saw a fifth of them."""
    docs = _table(spark, folder, "documents")
    model = language.learn_languages(docs, _part(5) != 0)
    return language.identify_languages(docs, model).select(
        "doc_id", (_part(5) == 0).alias("held_out"), F.col("lang").alias("lang_pred"), F.col("share").alias("score"), "spans")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from all documents the passages that earlier ones have."""
    docs = _table(spark, folder, "documents")
    return chunk_dedup.without_repeats(docs).select("doc_id", "text", F.char_length("text").cast("long").alias("n_chars_left"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose sets of three-word shingles are 90 % alike."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), words=3, percent=90)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents as sentencepiece ids."""
    encoded = pieces.encode_pieces(_table(spark, folder, "documents"), _tokenizer(PIECE_MODEL))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_ids"), "ids")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of all documents, by a model that never saw the labels of a third of them."""
    docs = _table(spark, folder, "documents")
    model = quality_model.learn_quality(docs, _table(spark, folder, "labels"), _part(3) != 1)
    return quality_model.quality_scores(docs, model).select(
        "doc_id", (_part(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Apply counting rules and language references to all documents."""
    docs = _table(spark, folder, "documents")
    return quality_rules.quality_rules(docs, quality_rules.learn_references(docs))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score the toxicity of all documents, by a model that never saw the labels of a quarter of them."""
    docs = _table(spark, folder, "documents")
    model = toxicity.learn_toxicity(docs, _table(spark, folder, "labels"), _part(4) != 2)
    return toxicity.toxicity_scores(docs, model).select(
        "doc_id", (_part(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
