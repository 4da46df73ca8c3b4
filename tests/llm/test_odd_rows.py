"""Every operator gives a defined result for odd rows and for empty tables."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from churnscope.llm import (
    decontamination,
    exact_dedup,
    line_dedup,
    packing,
    quality,
    secrets,
    sharding,
    simhash,
    token_counts,
    toxicity,
)
from tests.llm.rows import SCHEMA, SENTENCES, odd_documents


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(1, 1, 0), (2, 1, 0), (6, 0, 1), (None, 1, 1), (3, None, None), (77, 1, 1)]
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, SENTENCES[3]), (2, None), (3, ""), (None, "said")], "item_id long, text string")


def ranks() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def per_row(labels):
    """The operators that return one row for each row of the documents."""
    return {
        "shards": lambda docs: sharding.assign_shards(docs, 1000),
        "toxicity": lambda docs: toxicity.toxicity_scores(docs, labels),
        "lines": line_dedup.without_boilerplate,
        "copies": exact_dedup.exact_duplicates,
        "tokens": lambda docs: token_counts.token_counts(docs, {"▁": -1.0, "x": -2.0}),
        "near copies": simhash.near_duplicates,
        "quality": lambda docs: quality.quality_scores(docs, labels),
    }


def test_each_row_has_a_result(spark, per_row):
    docs = odd_documents(spark)
    for name, operator in per_row.items():
        assert operator(docs).count() == docs.count(), name


def test_empty_tables_give_empty_results(spark, per_row, benchmark):
    docs = spark.createDataFrame([], SCHEMA)
    for name, operator in per_row.items():
        assert operator(docs).count() == 0, name
    assert decontamination.benchmark_passages(docs, benchmark).count() == 0
    assert decontamination.benchmark_passages(odd_documents(spark), benchmark.limit(0)).count() == 0
    assert packing.pack_documents(docs, ranks()).count() == 0
    scanner = secrets.train(spark.createDataFrame([], "text string, is_secret int"))
    assert scanner.scan(docs).count() == 0


def test_odd_rows_in_passages_pieces_and_secrets(spark, benchmark):
    docs = odd_documents(spark)
    found = decontamination.benchmark_passages(docs, benchmark).collect()
    assert {(row.doc_id, row.item_id) for row in found} == {(9, 1), (9, None)}
    pieces = packing.pack_documents(docs, ranks()).collect()
    assert sum(row.piece == 0 for row in pieces) == docs.count()
    assert [row.length for row in pieces if row.doc_id in (3, 4)] == [1, 1]
    scanner = secrets.train(spark.createDataFrame([(None, 1), ("a", None)], "text string, is_secret int"))
    assert sorted((row.doc_id, row.word_index, row.n_chars) for row in scanner.scan(docs).collect()) == [(8, 0, 100_000), (9, 3, 6)]


def test_pipeline_stages_keep_the_columns_and_odd_rows_pass(spark, scratch_dir, labels, benchmark):
    docs = odd_documents(spark)
    for name, table in (("documents", docs), ("labels", labels), ("benchmark", benchmark)):
        table.write.parquet(f"{scratch_dir}/{name}.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, scratch_dir)
        assert left.schema.names == docs.schema.names
        assert left.count() <= docs.count()
    assert corpus_pipeline.run(spark, scratch_dir).count() > 0


def test_pipeline_stages_take_empty_tables(spark, scratch_dir, labels, benchmark):
    docs = spark.createDataFrame([], SCHEMA)
    for name, table in (("documents", docs), ("labels", labels), ("benchmark", benchmark)):
        table.write.parquet(f"{scratch_dir}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
