"""Trial conversion on hand-built accounts, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from churnscope.plans import conversion
from churnscope.sources.tables import SCHEMAS

# Account, industry, referral source, and 1 (trial), 0 (paid) or None (unknown) for each of its subscription rows.
ACCOUNTS = [
    (1, "Tech", "ads", [1, 0]),
    (2, "Tech", "ads", [1, 1]),
    (3, "Tech", None, [0, 1, 1]),
    (4, "tech ", "web", [1, None]),
    (5, None, "web", [0, 0]),
    (6, None, "web", []),
    (7, "Edu", "web", [1, 0]),
]
UNKNOWN = [(8, [1, 0]), (None, [1, 0])]  # trials of an account that is not in the table, and of none


@pytest.fixture(scope="module")
def accounts(spark):
    rows = [(account, industry, source) for account, industry, source, _ in ACCOUNTS]
    return spark.createDataFrame(rows, "account_id long, industry string, referral_source string")


@pytest.fixture(scope="module")
def subscriptions(spark):
    kinds = [(account, trial) for account, *_, trials in [*ACCOUNTS, *UNKNOWN] for trial in trials]
    rows = [
        (i, account, dt.date(2024, 1, 1), None, "Pro", 1, None, trial, 0, 0, "monthly", 1)
        for i, (account, trial) in enumerate(kinds)
    ]
    return spark.createDataFrame(rows, SCHEMAS["subscriptions"])


def test_overall_counts_accounts_with_a_trial(subscriptions):
    assert [tuple(row) for row in conversion.trial_conversion_overall(subscriptions).collect()] == [(6, 4, 2, 66.67)]


def test_no_trial_gives_no_rate(subscriptions):
    found = conversion.trial_conversion_overall(subscriptions.where("is_trial = 0")).collect()
    assert [tuple(row) for row in found] == [(0, 0, 0, None)]


def test_by_source_leaves_out_unknown_accounts(accounts, subscriptions):
    found = [tuple(row) for row in conversion.trial_conversion_by_source(accounts, subscriptions).collect()]
    assert found == [(None, 1, 1, 100.0), ("ads", 2, 1, 50.0), ("web", 2, 1, 50.0)]


def test_by_industry_takes_values_as_stored(accounts, subscriptions):
    found = [tuple(row) for row in conversion.trial_conversion_by_industry(accounts, subscriptions).collect()]
    assert found == [("Edu", 1, 1, 100.0), ("Tech", 3, 2, 66.67), ("tech ", 1, 0, 0.0)]
