"""From raw documents to training sequences: filter, clean, de-duplicate, decontaminate, pack.

Every stage takes ``(spark, docs, tables_dir)`` and returns the documents that
it leaves to the next one, with their columns; the last one returns the packed
pieces. Stages keep rows without an id or a text unless their rule names them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnscope.llm import decontamination, jobs, line_dedup, packing, quality, simhash
from churnscope.llm.frames import stored


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the quality classifier accepts."""
    return quality.good_documents(docs, jobs.read_table(spark, tables_dir, "labels"))


def without_boilerplate_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that many documents of the same source contain."""
    return line_dedup.without_boilerplate(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.one_per_component(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that contain no benchmark item."""
    return decontamination.clean_documents(docs, jobs.read_table(spark, tables_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all documents and their places in training sequences."""
    return packing.pack_documents(docs, jobs.tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("good_quality", good_quality),
    ("without_boilerplate_lines", without_boilerplate_lines),
    ("without_near_duplicates", without_near_duplicates),
    ("without_benchmark_passages", without_benchmark_passages),
    ("packed", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, each stored as Parquet before the next one reads it."""
    docs = jobs.read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
