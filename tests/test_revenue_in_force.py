"""Monthly revenue in force on hand-built periods, one of them open until the last date of the calendar."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from churnscope.plans.revenue import active_mrr_by_month, net_revenue_retention
from churnscope.sources.tables import SCHEMAS

LAST_DATE = dt.date(9999, 12, 31)


@pytest.fixture
def periods(spark):
    def paid(sid, acc, start, end, amount):
        return (sid, acc, start, end, "Pro", 1, Decimal(amount), 0, 0, 0, "monthly", 1)

    rows = [
        paid(1, 1, dt.date(2024, 1, 3), LAST_DATE, "100.00"),
        paid(2, 1, dt.date(2024, 3, 1), dt.date(2024, 4, 30), "50.00"),  # on top of the open period
        paid(3, 2, dt.date(2024, 1, 9), dt.date(2024, 2, 8), "30.00"),
        paid(4, 2, dt.date(2024, 4, 1), None, "40.00"),  # back after a month without a period
        paid(5, None, dt.date(2024, 2, 1), dt.date(2024, 2, 1), "7.00"),
    ]
    return spark.createDataFrame(rows, SCHEMAS["subscriptions"])


def test_active_mrr_of_an_open_ended_period(periods):
    rows = [tuple(row) for row in active_mrr_by_month(periods).collect()]
    assert rows[:5] == [
        ("2024-01", 2, 130.0),
        ("2024-02", 2, 137.0),
        ("2024-03", 1, 150.0),
        ("2024-04", 2, 190.0),
        ("2024-05", 1, 100.0),
    ]
    assert rows[-1] == ("9999-12", 1, 100.0)
    assert len(rows) == (9999 - 2024 + 1) * 12


def test_revenue_retention_of_an_open_ended_period(periods):
    rows = [tuple(row) for row in net_revenue_retention(periods).collect()]
    assert rows[:5] == [
        ("2024-02", 130.0, 130.0, 130.0, 100.0, 100.0),
        ("2024-03", 130.0, 100.0, 150.0, 76.92, 115.38),
        ("2024-04", 150.0, 150.0, 150.0, 100.0, 100.0),
        ("2024-05", 190.0, 100.0, 100.0, 52.63, 52.63),
        ("2024-06", 100.0, 100.0, 100.0, 100.0, 100.0),
    ]
    assert rows[-1] == ("9999-12", 100.0, 100.0, 100.0, 100.0, 100.0)
    assert len(rows) == (9999 - 2024 + 1) * 12 - 1
