"""Shifts of feature usage against a search through all cuts, and on made-up usage with a known shift."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations
from math import log

import numpy as np
import pytest

from churnscope import jobs
from churnscope.plans.shifts import best_cut, usage_change_points
from churnscope.sources.tables import load_table
from tests.conftest import data_dir


def cut_cost(begins, used, total) -> float:
    n = len(total)
    share = [u / t for u, t in zip(used, total)]
    noise = sum((a - b) ** 2 / (1 / s + 1 / t) for a, b, s, t in zip(share, share[1:], total, total[1:])) / max(1, n - 1)
    cost = 0.0
    for a, b in zip(begins, [*begins[1:], n]):
        level = sum(used[a:b]) / sum(total[a:b])
        cost += sum(total[i] * (share[i] - level) ** 2 for i in range(a, b)) + 3 * noise * log(n)
    return cost


def test_best_cut_equals_a_search_through_all_cuts():
    rng = random.Random(1)
    shifts = 0
    for _ in range(60):
        n = rng.randrange(1, 10)
        total = [rng.randrange(50, 150) for _ in range(n)]
        shift = rng.randrange(n)
        used = [round(t * (0.2 if i < shift else 0.6) + rng.randrange(6)) for i, t in enumerate(total)]
        cuts = [(0, *rest) for k in range(n) for rest in combinations(range(1, n), k)]
        expected = min(cuts, key=lambda cut: (round(cut_cost(cut, used, total), 7), len(cut)))
        found = best_cut(np.array(used, dtype=float), np.array(total, dtype=float))
        assert cut_cost(found, used, total) == pytest.approx(cut_cost(expected, used, total), abs=1e-6)
        assert len(found) == len(expected)
        shifts += len(found) > 1
    assert shifts > 10


def test_a_known_shift_is_found(spark):
    """A made-up feature whose share doubles from week 20 on; repeated logs, names in other cases and an empty week count as they should."""
    rng = random.Random(2)
    monday = dt.date(2024, 1, 1)
    rows = []
    for week in range(40):
        for name, n in (("Export ", 100 if week < 20 else 200), ("search", 900 if week < 20 else 800), (None, 50)):
            day = monday + dt.timedelta(weeks=week, days=rng.randrange(7))
            rows += [(len(rows) + 1, day, name, 0 if week == 5 else n + rng.randrange(-5, 6))] * 2
    usage = spark.createDataFrame(rows, "usage_id long, usage_date date, feature_name string, usage_count long")
    found = usage_change_points(usage).where("feature_name = 'export'").orderBy("first_week").collect()
    assert [(row.first_week, row.last_week) for row in found] == [
        (monday, monday + dt.timedelta(weeks=19)),
        (monday + dt.timedelta(weeks=20), monday + dt.timedelta(weeks=39)),
    ]
    assert [row.share_pct for row in found] == pytest.approx([10, 20], abs=0.5)


def test_runs_cover_all_weeks_of_stored_usage(spark):
    found = jobs.usage_change_points(spark, data_dir("odd")).collect()
    weeks = load_table(spark, data_dir("odd"), "feature_usage").selectExpr("min(trunc(usage_date, 'week')) a", "max(trunc(usage_date, 'week')) b")
    first, last = weeks.first()
    for name in {row.feature_name for row in found}:
        runs = sorted((row.first_week, row.last_week) for row in found if row.feature_name == name)
        assert (runs[0][0], runs[-1][1]) == (first, last)
        assert all(before[1] < after[0] for before, after in zip(runs, runs[1:]))
