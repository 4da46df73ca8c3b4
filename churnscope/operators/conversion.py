"""Trial and paid membership of accounts, and the trial-to-paid as-of match."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def is_trial():
    """``is_trial = 1``; NULL or any other value is not a trial."""
    return F.col("is_trial") == 1


def is_paid():
    """``is_trial = 0``; NULL or any other value is not paid."""
    return F.col("is_trial") == 0


def account_conversion_status(subs: DataFrame) -> DataFrame:
    """One row per non-NULL ``account_id`` of ``subs``: ``had_trial``, ``has_paid``.

    ``had_trial`` is true when any row has ``is_trial = 1``, ``has_paid`` when
    any has ``is_trial = 0``; NULL or other flag values count toward neither,
    so both can be false. One partial aggregation keyed by account, so a hot
    account is combined map-side before the shuffle.
    """
    return (
        subs.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            (F.count_if(is_trial()) > 0).alias("had_trial"),
            (F.count_if(is_paid()) > 0).alias("has_paid"),
        )
    )


def trial_next_paid(subs: DataFrame) -> DataFrame:
    """For each distinct (account, trial start), the next strictly later paid start.

    Columns ``account_id, trial_date, paid_date, diff_days``. Trials with no
    later paid row are absent, and a paid row on the trial's own day does not
    match.

    The rows are first reduced to one per (account, day) with a trial flag and
    a paid flag, so an account holds at most one row per calendar day however
    many subscription rows it has. A window per account ordered by day,
    descending, then carries the smallest paid day seen so far over the frame
    that ends one row before the current one: exactly the earliest paid day
    strictly after it. This replaces the self join on ``paid > trial``, which
    would build every trial x paid pair of an account.
    """
    days = (
        subs.where(
            F.col("account_id").isNotNull()
            & F.col("start_date").isNotNull()
            & (is_trial() | is_paid())
        )
        .groupBy("account_id", "start_date")
        .agg(
            (F.count_if(is_trial()) > 0).alias("_trial"),
            (F.count_if(is_paid()) > 0).alias("_paid"),
        )
    )
    later = (
        Window.partitionBy("account_id")
        .orderBy(F.col("start_date").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        days.withColumn("paid_date", F.min(F.when(F.col("_paid"), F.col("start_date"))).over(later))
        .where(F.col("_trial") & F.col("paid_date").isNotNull())
        .select(
            "account_id",
            F.col("start_date").alias("trial_date"),
            "paid_date",
            F.datediff("paid_date", "start_date").cast("long").alias("diff_days"),
        )
    )


# Reference SQL (DuckDB, tables as views by name) stating the same results
# with joins instead of windows, used by the test suite.

ACCOUNT_CONVERSION_STATUS_SQL = """
SELECT account_id,
       count(*) FILTER (WHERE is_trial = 1) > 0 AS had_trial,
       count(*) FILTER (WHERE is_trial = 0) > 0 AS has_paid
FROM subscriptions
WHERE account_id IS NOT NULL
GROUP BY account_id
"""

TRIAL_NEXT_PAID_SQL = """
WITH trials AS (
    SELECT DISTINCT account_id, start_date AS trial_date
    FROM subscriptions
    WHERE is_trial = 1 AND account_id IS NOT NULL AND start_date IS NOT NULL
)
SELECT t.account_id, t.trial_date, min(p.start_date) AS paid_date,
       CAST(min(p.start_date) - t.trial_date AS BIGINT) AS diff_days
FROM trials t
JOIN subscriptions p
  ON p.account_id = t.account_id AND p.is_trial = 0 AND p.start_date > t.trial_date
GROUP BY t.account_id, t.trial_date
"""
