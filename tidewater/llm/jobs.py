"""The operators applied to a folder of ``<table>.parquet`` files, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (
    backoff, decontaminate, divergence, html, jaccard, licences, lines, minhash, packing, quality, toxicity, warc)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by five-word shingles at a Jaccard similarity of 0.75."""
    return jaccard.similar_documents(_table(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is kept, judged against texts labelled good."""
    return quality.rated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html.extracted(_table(spark, data_dir, "pages"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is verbatim benchmark text."""
    return decontaminate.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a backoff model of the others."""
    return backoff.scored(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token sequences of at most 2048; the tokenizer lies in ``TOKENIZER_DIR``."""
    return packing.packed(_table(spark, data_dir, "documents"), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All web pages written to packaged web archives and read back."""
    return warc.archived(_table(spark, data_dir, "pages")).drop("intact")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; learns from labels except those of every fifth document, by a checksum of its id."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.toxicity(docs, _table(spark, data_dir, "labels").where(~held_out))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def licence_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence statement in every document."""
    return licences.licences(_table(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line that repeats exactly or nearly in the documents, and which occurrence is kept."""
    return lines.repeated_lines(_table(spark, data_dir, "documents"))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source's words differ from those of the other sources of its language."""
    return divergence.source_divergence(_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by three-word shingles at a Jaccard similarity of 0.85, and which one is kept."""
    return minhash.near_duplicates(_table(spark, data_dir, "documents"))
