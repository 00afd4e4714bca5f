"""Jobs over the text tables of a data folder: ``(spark, data_dir) -> DataFrame``.

Each applies one operator with production settings to its whole table. Jobs that need token ids take
the vocabulary file from the folder that ``TOKENIZER_DIR`` names, unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwatch.llm import (
    chunked_bpe,
    exact_dedup,
    license_scan,
    main_text,
    masked_lm,
    ngram_join,
    packing,
    passages,
    quality_rules,
    token_shards,
    warc,
)
from dropwatch.llm.tokens import read_tokenizer


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary(path: str | None = None) -> str:
    """The tokenizer file's content; by default the word-level vocabulary of ``TOKENIZER_DIR``."""
    return read_tokenizer(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the equal document that stays and the size of its group."""
    found = exact_dedup.find_copies(table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    judged = quality_rules.judge(table(spark, data_dir, "documents"))
    return judged.select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_lines", "n_stop_words",
    )


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """The place of every piece of every document in training sequences of 2048 tokens."""
    packed = packing.pack(table(spark, data_dir, "documents"), vocabulary(tokenizer), end_id=0)
    return packed.withColumnRenamed("id", "doc_id").withColumn("piece", F.col("piece").cast("int"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list the records as read back from the files."""
    pages = table(spark, data_dir, "pages")
    folder = warc.new_archive_folder(pages)
    return warc.read_archives(warc.write_archives(pages, folder), folder).withColumnRenamed("id", "page_id")


def token_files(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of all documents and list the documents as read back from the files."""
    docs = table(spark, data_dir, "documents")
    folder = token_shards.new_shard_folder(docs)
    shards = token_shards.write_shards(docs, folder, vocabulary(tokenizer), end_id=2)
    return token_shards.read_shards(shards, folder).withColumnRenamed("id", "doc_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how much of it occurs elsewhere, and a digest of the rest."""
    clean = passages.without_repeats(table(spark, data_dir, "documents"))
    removed = F.col("n_bytes") - F.octet_length("kept")
    return clean.select(
        F.col("id").alias("doc_id"), "n_bytes", removed.cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the size of its shingle set and the first document of its near copies."""
    return ngram_join.near_copies(table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def encoded_texts(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    encoded = chunked_bpe.encode(table(spark, data_dir, "documents"), vocabulary(tokenizer))
    return encoded.select(
        F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence of every page, its own or that of its directory."""
    return license_scan.scan(table(spark, data_dir, "pages")).withColumnRenamed("id", "page_id")


def masked_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document by a masked language model that is trained on all documents."""
    docs = table(spark, data_dir, "documents")
    return masked_lm.score(docs, masked_lm.train(docs)).withColumnRenamed("id", "doc_id")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    found = main_text.extract(table(spark, data_dir, "pages"))
    return found.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))
