"""Paid-usage engagement of every account, with its churn segment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.operators.churn import with_churned_flag
from churnscope.operators.usage import ACCOUNT_USAGE_SUMMARY_SQL, account_usage_summary

CHURNED = "Churned"
RETAINED = "Retained"


def account_engagement(
    accounts: DataFrame, subs: DataFrame, usage: DataFrame, churn: DataFrame, summary: DataFrame | None = None
) -> DataFrame:
    """One row per ``accounts`` row with its churn segment and paid usage.

    Columns ``account_id, churn_segment, distinct_features,
    total_usage_events, avg_duration_mins``. An account without paid usage has
    0 features but NULL events and duration. Both joins are keyed by account,
    and the usage summary is already partitioned by account from its own
    aggregation, so only ``accounts`` is shuffled for them. ``summary`` is the
    stored result of :func:`account_usage_summary`, if there is one.
    """
    summary = account_usage_summary(usage, subs) if summary is None else summary
    base = with_churned_flag(accounts.select("account_id"), churn)
    return base.join(summary, "account_id", "left").select(
        "account_id",
        F.when(F.col("is_churned"), CHURNED).otherwise(RETAINED).alias("churn_segment"),
        F.coalesce(F.col("distinct_features"), F.lit(0)).cast("long").alias("distinct_features"),
        "total_usage_events",
        "avg_duration_mins",
    )


# Reference SQL (DuckDB, tables as views by name) stating the same result,
# used by the test suite.

ACCOUNT_ENGAGEMENT_SQL = f"""
WITH churned AS (SELECT DISTINCT account_id FROM churn_events),
usage AS ({ACCOUNT_USAGE_SUMMARY_SQL})
SELECT a.account_id,
       CASE WHEN c.account_id IS NOT NULL THEN 'Churned' ELSE 'Retained' END AS churn_segment,
       coalesce(u.distinct_features, 0) AS distinct_features,
       u.total_usage_events,
       u.avg_duration_mins
FROM accounts a
LEFT JOIN churned c ON a.account_id = c.account_id
LEFT JOIN usage u ON a.account_id = u.account_id
"""
