"""From raw documents to packed training sequences, one written table after another.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)`` and works on all rows that
the step before kept; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwatch.llm import exact_dedup, ngram_join, packing, passages, quality_rules
from dropwatch.llm.queries import table, vocabulary
from dropwatch.llm.staging import stage


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts, that with the smallest id."""
    return exact_dedup.drop_copies(docs)


def unlike_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id."""
    return ngram_join.drop_near_copies(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, their texts without the passages that occur anywhere else."""
    clean = passages.remove_repeated(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return packing.pack(docs, vocabulary(), end_id=0).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", good_documents),
    ("exact dedup", distinct_documents),
    ("n-gram Jaccard join", unlike_documents),
    ("suffix-array dedup", without_repeated_passages),
    ("best-fit packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, apply in STAGES[:-1]:
        docs = stage(apply(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
