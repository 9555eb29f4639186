"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame: documents with their
columns, and packed pieces at the end. Results are written as Parquet between stages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.llm.mixing import mixed
from mailyard.llm.near_copies import near_copies
from mailyard.llm.packing import packed
from mailyard.llm.passages import without_repeats
from mailyard.llm.toxicity import fit_grammar, score_texts
from mailyard.session import shared_dir


def boxed(docs: DataFrame, *read: str) -> DataFrame:
    """The columns that an operator reads, beside the whole row, so that no other name can clash with its own."""
    return docs.select(*read, F.struct(*docs.columns).alias("__whole"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity grammar does not reject."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    rows = boxed(docs, "doc_id", "text")
    return score_texts(rows, fit_grammar(rows, labels)).where("predicted = 0").select("__whole.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80% or more of its five-word shingles."""
    gone = near_copies(docs, words=5).where(~F.col("kept")).select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages of 50 words or more that an earlier document holds."""
    return without_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    taken = mixed(boxed(docs, "doc_id", "source", "text")).where("copies > 0")
    return taken.withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("__whole.*")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 2048 tokens."""
    return packed(docs)


STAGES = [("toxicity", drop_toxic), ("near copies", drop_near_copies), ("repeated passages", cut_repeats),
          ("source mix", mix_sources), ("packing", pack)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages applied to the documents table; each writes its result to the session's shared folder."""
    folder = f"{shared_dir(spark)}/pipeline-{uuid.uuid4().hex[:12]}"
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
