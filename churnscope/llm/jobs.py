"""The text operators applied to the stored tables.

Every function takes ``(spark, tables_dir)``, reads ``tables_dir/<table>.parquet``
and returns the operator's whole result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from churnscope.llm import decontamination, exact_dedup, line_dedup, packing, personal_data, quality, sharding, simhash, token_counts, toxicity

#: Bytes of text in one shard.
SHARD_BYTES = 64 * 2**20


def read_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def tokenizer_file(name: str) -> bytes:
    """The content of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, with 64 MiB of text at most in each shard."""
    return sharding.assign_shards(read_table(spark, tables_dir, "documents"), SHARD_BYTES)


def site_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the boilerplate lines of its source, with the number of lines dropped."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return line_dedup.without_boilerplate(docs, dropped_column="dropped_lines")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts of every document, and which document of it stays."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document, learned from the ``toxic`` labels."""
    return toxicity.toxicity_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learned from documents labelled as good and unlabelled ones."""
    return quality.quality_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that documents contain, one row per document and item."""
    return decontamination.benchmark_passages(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words and tokens of every document."""
    scores = token_counts.zipf_scores(tokenizer_file("piece_bpe_32k.model"))
    return token_counts.token_counts(read_table(spark, tables_dir, "documents"), scores)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data of every document: counts per kind, a hash of the plain findings, and all spans."""
    return personal_data.span_digests(personal_data.personal_data(read_table(spark, tables_dir, "documents")))
