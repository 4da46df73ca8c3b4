"""Kaplan-Meier churn survival on hand-built accounts, computed by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from churnscope.plans.retention import churn_survival_curve
from churnscope.sources.tables import SCHEMAS


def test_survival_counts_censoring_and_ignores_churn_before_paying(spark):
    def paid(sid, acc, day, trial=0):
        return (sid, acc, day, None, "Pro", 1, Decimal("50.00"), trial, 0, 0, "monthly", 1)

    subs = spark.createDataFrame(
        [
            paid(1, 1, dt.date(2024, 1, 3)),  # churns two months in
            paid(2, 2, dt.date(2024, 1, 9)),  # never churns: censored at the data end (April)
            paid(3, 3, dt.date(2024, 2, 1)),  # churned while on trial, then paid: censored
            paid(4, 3, dt.date(2023, 12, 1), trial=1),
            paid(5, 4, dt.date(2024, 3, 1)),  # churns in its first month
            paid(6, None, dt.date(2024, 4, 1)),  # no account: only sets the data end
        ],
        SCHEMAS["subscriptions"],
    )
    churn = spark.createDataFrame(
        [
            (1, 1, dt.date(2024, 3, 20), "price", Decimal("0"), 0, 0, 0, None),
            (2, 3, dt.date(2023, 12, 20), "price", Decimal("0"), 0, 0, 0, None),
            (3, 4, dt.date(2024, 3, 30), "fit", Decimal("0"), 0, 0, 0, None),
            (4, 1, dt.date(2024, 4, 2), "fit", Decimal("0"), 0, 0, 1, None),
        ],
        SCHEMAS["churn_events"],
    )
    rows = [tuple(r) for r in churn_survival_curve(subs, churn).collect()]
    # Clocks: account 1 churns at 2, 2 censored at 3, 3 censored at 2, 4 churns at 0.
    expected = [(0, 4, 1, 0, 0.75), (1, 3, 0, 0, 0.75), (2, 3, 1, 1, 0.5), (3, 1, 0, 1, 0.5)]
    assert [r[:4] for r in rows] == [e[:4] for e in expected]
    assert [r[4] for r in rows] == pytest.approx([e[4] for e in expected])
