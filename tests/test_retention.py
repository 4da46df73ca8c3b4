"""Cohort retention on hand-built accounts, computed by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from churnscope.plans.retention import cohort_retention, cohort_retention_observed
from churnscope.sources.tables import SCHEMAS


def test_only_the_exact_milestone_months_count(spark):
    starts = {
        1: [(2023, 1), (2023, 2), (2023, 4), (2023, 7), (2024, 1)],  # 1, 3, 6 and 12 months after the first
        2: [(2023, 1), (2023, 3), (2023, 5), (2023, 6), (2023, 8), (2023, 12), (2024, 2)],  # each a month off
        3: [(2024, 1), (2024, 2)],
    }
    months = [(account, year, month) for account, dates in starts.items() for year, month in dates]
    rows = [
        (i, account, dt.date(year, month, 9), None, "Pro", 1, Decimal("50.00"), 0, 0, 0, "monthly", 1)
        for i, (account, year, month) in enumerate(months)
    ]
    subs = spark.createDataFrame(rows, SCHEMAS["subscriptions"])
    first = ("2023-01", 2, 1, 1, 1, 1, 50.0, 50.0, 50.0, 50.0)
    assert [tuple(row) for row in cohort_retention(subs).collect()] == [
        first,
        ("2024-01", 1, 1, 0, 0, 0, 100.0, 0.0, 0.0, 0.0),
    ]
    assert [tuple(row) for row in cohort_retention_observed(subs).collect()] == [
        first,
        ("2024-01", 1, 1, None, None, None, 100.0, None, None, None),
    ]
    # As it was in June 2023: no later cohort, and no later milestone.
    past = cohort_retention_observed(subs, as_of=dt.date(2023, 6, 30))
    assert [tuple(row) for row in past.collect()] == [("2023-01", 2, 1, 1, None, None, 50.0, 50.0, None, None)]
