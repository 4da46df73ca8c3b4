"""The hazard model against account-months built one by one, and the support effect against all pairs and planted effects."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from churnscope import jobs
from churnscope.plans import causes
from tests.compare import assert_same_rows, duckdb_over
from tests.conftest import data_dir

MONTHS_SQL = """
WITH paid AS (SELECT * FROM subscriptions WHERE is_trial = 0 AND account_id IS NOT NULL AND start_date IS NOT NULL),
spans AS (
    SELECT p.account_id, date_trunc('month', min(start_date)) AS began,
           (SELECT date_trunc('month', min(churn_date)) FROM churn_events c WHERE c.account_id = p.account_id) AS gone
    FROM paid p GROUP BY p.account_id
),
months AS (
    SELECT account_id, began, gone, CAST(unnest(generate_series(
        CAST(began + INTERVAL 1 MONTH AS TIMESTAMP),
        CAST(coalesce(gone, (SELECT date_trunc('month', max(churn_date)) FROM churn_events)) AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM spans
),
tickets AS (
    SELECT account_id, CAST(date_trunc('month', submitted_at AT TIME ZONE 'UTC') + INTERVAL 1 MONTH AS DATE) AS month,
           count(*) AS tickets, count(*) FILTER (escalation_flag = 1) AS escalations
    FROM support_tickets GROUP BY ALL
),
used AS (
    SELECT p.account_id, CAST(date_trunc('month', usage_date) + INTERVAL 1 MONTH AS DATE) AS month, count(DISTINCT feature_name) AS features
    FROM feature_usage u JOIN paid p USING (subscription_id) GROUP BY ALL
),
changed AS (
    SELECT account_id, CAST(date_trunc('month', start_date) + INTERVAL 1 MONTH AS DATE) AS month,
           max(upgrade_flag) AS up, max(downgrade_flag) AS down
    FROM paid GROUP BY ALL
)
SELECT datediff('month', began, month), coalesce(tickets, 0), coalesce(escalations, 0), coalesce(features, 0),
       coalesce(up, 0), coalesce(down, 0), 1, coalesce(month = gone, false)
FROM months LEFT JOIN tickets USING (account_id, month) LEFT JOIN used USING (account_id, month)
LEFT JOIN changed USING (account_id, month)
"""


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_hazard_is_at_the_maximum_of_its_likelihood(spark, data_set):
    rows = np.array(duckdb_over(data_dir(data_set)).execute(MONTHS_SQL).fetchall(), dtype=float)
    x, y = rows[:, :7], rows[:, 7]
    found = {row.factor: row for row in jobs.churn_hazard_model(spark, data_dir(data_set)).collect()}
    names = [*causes.FACTORS, "intercept"]
    b = np.log([found[name].odds_ratio for name in names])
    chance = 1 / (1 + np.exp(-x @ b))
    assert np.abs(x.T @ (y - chance) - b).max() < 1e-6
    errors = np.sqrt(np.diag(np.linalg.inv(x.T @ (x * (chance * (1 - chance))[:, None]) + np.eye(7))))
    assert np.log([found[name].odds_low for name in names]) == pytest.approx(b - 1.96 * errors)
    assert np.log([found[name].odds_high for name in names]) == pytest.approx(b + 1.96 * errors)


def test_hazard_recovers_known_effects(spark):
    """Made-up account-months in which an escalation triples the odds and tickets do nothing."""
    rng = np.random.default_rng(4)
    rows = []
    for tickets in range(4):
        for escalations in range(3):
            odds = np.exp(-3) * 3.0**escalations
            rows.append((5, tickets, escalations, 2, 0, 0, 50_000, int(rng.binomial(50_000, odds / (1 + odds)))))
    counts = spark.createDataFrame(rows, ", ".join(f"{name} long" for name in [*causes.FACTORS, "months", "churned"]))
    coefficients, errors = causes.fit_hazard(counts)
    assert np.exp(coefficients[2]) == pytest.approx(3, rel=0.05)
    assert abs(coefficients[1]) < 4 * errors[1]


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_support_effect_equals_a_join_of_all_pairs(spark, data_set):
    expected = duckdb_over(data_dir(data_set)).execute(causes.SUPPORT_EFFECT_SQL).fetchall()
    assert expected
    assert_same_rows(jobs.support_effect_on_churn(spark, data_dir(data_set)).collect(), expected)


@pytest.mark.parametrize("effect", [0, 0.4])
def test_support_effect_is_found_only_where_there_is_one(spark, effect):
    """Made-up accounts of which a fifth leave within 90 days, and more after an escalated ticket if there is an effect."""
    rng = random.Random(6)
    start = dt.date(2024, 1, 3)
    day = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)
    bad = {account: rng.random() < 0.5 for account in range(3000)}
    gone = [account for account in bad if rng.random() < 0.2 + effect * bad[account]]
    accounts = spark.createDataFrame([(account, "Pro ") for account in bad], "account_id long, plan_tier string")
    paid = spark.createDataFrame([(account, start, 0) for account in bad], "account_id long, start_date date, is_trial int")
    tickets = spark.createDataFrame(
        [(account, account, day, int(bad[account])) for account in bad],
        "ticket_id long, account_id long, submitted_at timestamp, escalation_flag int",
    )
    events = [(account, dt.date(2024, 4, 1)) for account in gone] + [(-1, dt.date(2024, 12, 1))]
    churn = spark.createDataFrame(events, "account_id long, churn_date date")
    row = causes.support_effect_on_churn(accounts, paid, tickets, churn).first()
    assert (row.plan_tier, row.cases) == ("pro", sum(bad.values()))
    assert row.case_churn_pct - row.control_churn_pct == pytest.approx(100 * effect, abs=5)
