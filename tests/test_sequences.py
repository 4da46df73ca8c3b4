"""Feature sequences before a churn on hand-worked rows."""

from __future__ import annotations

import datetime as dt

from churnscope.plans.sequences import feature_sequences_before_churn


def test_sequences_need_later_days_and_may_have_gaps(spark):
    """Made-up usage: account 1 uses a, b and a on three days; account 2 uses a and b on one day; account 3 came too late."""
    left = dt.date(2024, 6, 30)
    days = {1: [("a", 20), ("x", 15), ("B ", 10), ("A", 5), ("b", 40), ("a", 35)], 2: [("a", 9), ("b", 9)], 3: [("a", 9), ("b", 8)]}
    usage = [(account, left - dt.timedelta(ago), name) for account, uses in days.items() for name, ago in uses]
    usage += [(1, left, "late"), (1, left - dt.timedelta(3), None), (None, left, "a")]
    starts = {1: 60, 2: 90, 3: 59}
    subs = [(account, account, left - dt.timedelta(ago), 0) for account, ago in starts.items()]
    found = feature_sequences_before_churn(
        spark.createDataFrame(usage, "subscription_id long, usage_date date, feature_name string"),
        spark.createDataFrame(subs + subs[:1], "subscription_id long, account_id long, start_date date, is_trial int"),
        spark.createDataFrame([(a, left) for a in (1, 2, 3)] + [(1, left + dt.timedelta(9))], "account_id long, churn_date date"),
    )
    rows = {row.sequence: tuple(row)[1:] for row in found.collect()}
    both = {"a > x", "a > b", "a > a", "x > b", "x > a", "a > x > b", "a > x > a", "a > b > a", "x > b > a"}
    assert set(rows) == both | {"b > a"}
    assert rows["a > b"] == (1, 50.0, 0, 0.0)
    assert rows["b > a"] == (1, 50.0, 1, 50.0)
