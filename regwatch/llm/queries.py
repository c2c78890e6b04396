"""Ready-to-run jobs over the stored ``documents``: ``job(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regwatch.llm import (bpe, exact_dedup, jaccard_join, language, language_model, licenses, packing,
                          repetition, simhash_join, toxicity)
from regwatch.llm import personal_data as pii


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_hash(divisor: int):
    """crc32 of the id as text, modulo ``divisor``: the fold that a document belongs to."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model learned from the labelled documents."""
    documents = table(spark, data_dir, "documents")
    model = toxicity.train_on_labels(documents, table(spark, data_dir, "labels"))
    return toxicity.score(documents, model).select(
        "doc_id", (document_hash(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, for every document, the one that stays of all with the same text."""
    return exact_dedup.find_copies(table(spark, data_dir, "documents")).withColumnRenamed("digest", "text_sha256")


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least three quarters of their word 5-grams."""
    return jaccard_join.near_copies(table(spark, data_dir, "documents"))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words, symbols and repeats of every document and decide whether it is fit to keep."""
    return repetition.quality(table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language from the texts and languages of three quarters of them."""
    documents = table(spark, data_dir, "documents")
    model = language.train(documents.where(document_hash(4) != 2))
    return language.identify(documents, model).select(
        "doc_id", (document_hash(4) == 2).alias("held_out"), "lang_pred", "score", "spans")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return packing.pack(table(spark, data_dir, "documents"), f"{folder}/byte_bpe_50k.json")


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents with the multilingual ranks and decode them again, as digests."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.encode(table(spark, data_dir, "documents"), f"{folder}/byte_bpe_multi_50k.tiktoken", with_ids=False)


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model of four fifths of them."""
    documents = table(spark, data_dir, "documents")
    return language_model.score(documents, documents.where(document_hash(5) != 1)).select(
        "doc_id", (document_hash(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find e-mail and IP addresses, card and phone numbers, and what stands behind their labels."""
    found = pii.find_spans(table(spark, data_dir, "documents"))
    counts = [F.size(kind).cast("long").alias(f"n_{kind}") for kind in pii.FORMS]
    spelled, spans = pii.spelled, pii.all_spans
    return found.select("doc_id", *counts, F.sha2(spelled(spans(False)), 256).alias("base_sha256"), spelled(spans(True)).alias("spans"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licence notices in every document."""
    return licenses.find_licenses(table(spark, data_dir, "documents"))


def similar_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose fingerprints differ in at most four bits."""
    return simhash_join.near_copies(table(spark, data_dir, "documents")).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
