"""The estimate of late usage against its definition, written out in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from churnscope import jobs
from churnscope.plans.arrival import late_usage_estimate
from churnscope.sources.tables import load_table
from tests.conftest import data_dir


def estimate(rows, as_of: dt.date) -> dict[dt.date, tuple[int, float, int]]:
    logs = {row.usage_id: (row.usage_date, row.ingested_at.date()) for row in rows}.values()
    arrived = [((as_of - day).days, max(0, (came - day).days)) for day, came in logs if came <= as_of and day <= as_of]
    growth = {}
    for d in range(1, max(delay for _, delay in arrived) + 1):
        before = sum(age >= d and delay <= d - 1 for age, delay in arrived)
        growth[d] = sum(age >= d and delay <= d for age, delay in arrived) / before if before else 1
    later = Counter(day for day, came in logs if came > as_of)
    result = {}
    for age, n in Counter(age for age, _ in arrived).items():
        expected = float(n)
        for d, factor in growth.items():
            expected *= factor if d > age else 1
        day = as_of - dt.timedelta(days=age)
        result[day] = (n, pytest.approx(expected), later[day])
    return result


@pytest.mark.parametrize("as_of", [None, dt.date(2024, 6, 15), dt.date(2023, 1, 4)])
def test_estimate_follows_its_definition(spark, as_of):
    usage = load_table(spark, data_dir("sf0.01"), "feature_usage")
    found = late_usage_estimate(usage, as_of) if as_of else jobs.late_usage_estimate(spark, data_dir("sf0.01"))
    rows = usage.selectExpr("usage_id", "usage_date", "ingested_at").collect()
    expected = estimate(rows, as_of or max(row.usage_date for row in rows))
    assert {row.usage_date: tuple(row)[1:] for row in found.collect()} == expected
