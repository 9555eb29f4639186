"""Jobs over stored tables: each takes (spark, tables_dir) and returns a DataFrame.

tables_dir holds documents, embeddings, pages and labels as <name>.parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.llm import (cap_links, html_text, licenses, mixing, near_copies, packing, passages, personal_data, shards, top_scores,
                          toxicity)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings with the same label and a cosine of 0.93 or more."""
    return cap_links.cap_links(_table(spark, tables_dir, "embeddings"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices of every document."""
    return licenses.license_notices(_table(spark, tables_dir, "documents"))


def top_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    return top_scores.top_scores(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens placed in sequences of 2048."""
    return packing.packed(_table(spark, tables_dir, "documents"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 40 shards of nearly equal bytes."""
    return shards.shard_of(_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"), "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible text of every page."""
    return html_text.page_texts(_table(spark, tables_dir, "pages"))


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share with earlier ones."""
    return passages.repeated_passages(_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    size = mixing.word_count(F.col("text"))
    return mixing.mixed(docs).select("doc_id", size.alias("size"), "source_size", "target", (size * F.col("copies")).alias("taken"))


def toxic_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    grammar = toxicity.fit_grammar(docs, _table(spark, tables_dir, "labels"))
    return (toxicity.score_texts(docs, grammar)
            .select("doc_id", toxicity.is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted"))


def near_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose word pairs agree to 80% or more."""
    return near_copies.near_copies(_table(spark, tables_dir, "documents"))


def private_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data and credentials in every document."""
    return personal_data.span_digests(personal_data.personal_data(_table(spark, tables_dir, "documents")))
