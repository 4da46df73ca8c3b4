"""Jobs that store their results: the report manifest, reruns and the risk merge."""

import os

import pytest
from pyspark.sql import functions as F

from churnscope import jobs
from churnscope.plans import quality, report, risk
from churnscope.sources import sinks
from churnscope.sources.tables import load_tables
from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tests.fixture import fixture_tables


def test_report_manifest_counts_each_stored_result(spark, scratch_dir):
    tables = fixture_tables(spark)
    manifest = {r.analysis: r.result_rows for r in report.store_report(spark, tables, scratch_dir).collect()}
    assert list(manifest) == list(report.REPORT)
    for name, result in report.run_report(tables).items():
        assert manifest[name] == result.count(), name


def test_report_rerun_replaces_results(spark, scratch_dir):
    tables = fixture_tables(spark)
    first = report.store_report(spark, tables, scratch_dir).collect()
    second = report.store_report(spark, tables, scratch_dir).collect()
    assert first == second
    stored = spark.read.parquet(f"{scratch_dir}/account_risk_segments")
    assert stored.count() == 6


def test_full_report_on_a_data_set(spark):
    rows = jobs.full_report(spark, data_dir("sf0.001")).collect()
    assert len(rows) == 13
    tables = load_tables(spark, data_dir("sf0.001"))
    expected = {name: result.count() for name, result in report.run_report(tables).items()}
    assert {r.analysis: r.result_rows for r in rows} == expected


def test_merge_updates_inserts_and_keeps(spark, scratch_dir):
    path = f"{scratch_dir}/risk"
    t = fixture_tables(spark)
    current = risk.account_risk_profile(t.accounts, t.subscriptions, t.feature_usage, t.support_tickets, t.churn_events)
    older = current.where(F.col("account_id") != 6).withColumn("risk_segment", F.lit("Healthy"))
    sinks.merge_by_key(spark, older, path, "account_id")
    merged = sinks.merge_by_key(spark, current, path, "account_id")
    assert_same_rows(merged.collect(), current.collect())
    again = sinks.merge_by_key(spark, current, path, "account_id")
    assert_same_rows(again.collect(), current.collect())
    extra = spark.createDataFrame([(99,)], "account_id long").join(current, "account_id", "left")
    assert sinks.merge_by_key(spark, extra.select(*current.columns), path, "account_id").count() == 7


def test_a_merge_that_stopped_while_writing_loses_no_rows(spark, scratch_dir):
    path = f"{scratch_dir}/labels"

    def labels(ids, label):
        return spark.createDataFrame([(i, label) for i in ids], "account_id long, label string")

    for number in range(3):
        sinks.merge_by_key(spark, labels(range(1, 7), f"merge {number}"), path, "account_id")
        # Writing marks a table as whole last, so without the mark it is as a stop would leave it.
        sinks.merge_by_key(spark, labels([6, 7], "stopped"), path, "account_id")
        os.remove(f"{path}/{sinks._whole_merges(spark, path)[-1][1]}/_SUCCESS")
        kept = sinks.read_merged(spark, path)
        assert {row.account_id: row.label for row in kept.collect() if row.account_id < 7} == dict.fromkeys(
            range(1, 7), f"merge {number}"
        )
        again = sinks.merge_by_key(spark, labels([6, 7], "run again"), path, "account_id")
        assert {row.account_id: row.label for row in again.collect()} == {
            **dict.fromkeys(range(1, 6), f"merge {number}"),
            6: "run again",
            7: "run again",
        }


def test_account_risk_snapshot_merge_matches_risk_segments(spark):
    root = data_dir("sf0.001")
    first = jobs.account_risk_snapshot_merge(spark, root).collect()
    second = jobs.account_risk_snapshot_merge(spark, root).collect()
    expected = jobs.account_risk_segments(spark, root).collect()
    assert_same_rows(first, expected)
    assert_same_rows(second, expected)


def test_clean_and_quarantined_usage_partition_the_distinct_logs(spark):
    root = data_dir("odd")
    t = load_tables(spark, root)
    checked = quality.checked_usage(t.feature_usage, t.subscriptions)
    clean = quality.clean_usage(checked).count()
    held = quality.quarantined_usage(checked).count()
    assert clean + held == t.feature_usage.select("usage_id").distinct().count()


class _Cluster:
    """A session on a cluster, as far as the choice of the output folder reads it."""

    def __init__(self, **settings):
        self.settings = {key.replace("_", "."): value for key, value in settings.items()}
        self.sparkContext = self.conf = self
        self.master = "spark://host:7077"

    def getConf(self):
        return self

    def get(self, key, default=None):
        return self.settings.get(key, default)


def test_a_cluster_needs_a_shared_folder(spark):
    """Spark's own default for the warehouse does not count as one, also after a table was read."""
    spark.range(1).collect()
    default = {"spark_sql_warehouse_dir": "file:/somewhere/spark-warehouse"}
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        sinks.output_root(_Cluster(**default))
    assert sinks.output_root(_Cluster(**default, spark_checkpoint_dir="/shared/")) == "/shared"
