"""Paid cohorts: each account's first paid month and the month offsets after it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions.expressions import month_label, month_offset


def dated_paid_rows(subs: DataFrame) -> DataFrame:
    """Paid rows (``is_trial = 0``) with a non-NULL account and start date."""
    return subs.where(
        (F.col("is_trial") == 0)
        & F.col("account_id").isNotNull()
        & F.col("start_date").isNotNull()
    )


def account_cohorts(subs: DataFrame) -> DataFrame:
    """``account_id, cohort_month, first_paid_date`` for every paying account.

    The cohort is the calendar month of the first paid start, not of signup
    or of a trial.
    """
    return (
        dated_paid_rows(subs)
        .groupBy("account_id")
        .agg(F.min("start_date").alias("first_paid_date"))
        .select("account_id", month_label(F.col("first_paid_date")).alias("cohort_month"), "first_paid_date")
    )


def cohort_activity(subs: DataFrame) -> DataFrame:
    """``account_id, cohort_month, months_since_start`` for every dated paid row.

    Repeated rows are kept. The offset counts calendar-month boundaries from
    the account's first paid start, so 31 January to 1 February is 1. The
    per-account first date comes from a partial aggregate joined back on the
    account, so a very busy account is split by the join's skew handling
    rather than sorted whole inside one window task.
    """
    cohorts = account_cohorts(subs)
    return dated_paid_rows(subs).select("account_id", "start_date").join(
        cohorts, "account_id", "inner"
    ).select(
        "account_id",
        "cohort_month",
        month_offset(F.col("start_date"), F.col("first_paid_date")).alias("months_since_start"),
    )


# Reference SQL (DuckDB, tables as views by name) stating the same results,
# used by the test suite.

ACCOUNT_COHORTS_SQL = """
SELECT account_id, strftime(min(start_date), '%Y-%m') AS cohort_month,
       min(start_date) AS first_paid_date
FROM subscriptions
WHERE is_trial = 0 AND account_id IS NOT NULL AND start_date IS NOT NULL
GROUP BY account_id
"""

COHORT_ACTIVITY_SQL = f"""
WITH cohorts AS ({ACCOUNT_COHORTS_SQL})
SELECT s.account_id, c.cohort_month,
       CAST((year(s.start_date) - year(c.first_paid_date)) * 12
            + month(s.start_date) - month(c.first_paid_date) AS BIGINT) AS months_since_start
FROM subscriptions s JOIN cohorts c ON s.account_id = c.account_id
WHERE s.is_trial = 0 AND s.start_date IS NOT NULL
"""
