"""Parameters and limits that the report's own settings do not reach."""

from __future__ import annotations

from pyspark.sql import functions as F

from churnscope.plans import adoption, support
from tests.compare import assert_same_rows
from tests.fixture import fixture_tables


def test_satisfaction_buckets_can_be_set(spark):
    t = fixture_tables(spark)
    rows = support.satisfaction_churn(t.support_tickets, t.churn_events, edges=(3.0,), labels=("Below 3", "3 and more"))
    assert_same_rows(
        rows.collect(),
        [("Below 3", 2, 1, 50.0), ("No score recorded", 1, 1, 100.0), ("3 and more", 1, 0, 0.0)],
    )


def test_the_lift_of_a_billion_accounts_neither_overflows_nor_loses_digits(spark):
    counts = spark.createDataFrame(
        [(10**9, 10**9, 2 * 10**9, 10**9), (1, 1, 16, 125), (3, 1, 0, 5)], "a long, b long, c long, d long"
    )
    lift = adoption._count_products_ratio((F.col("a"), F.col("b")), (F.col("c"), F.col("d")))
    # 1 / 2000 is exactly half of the last digit, which is rounded up.
    assert [row[0] for row in counts.select(lift).collect()] == [0.5, 0.001, None]
