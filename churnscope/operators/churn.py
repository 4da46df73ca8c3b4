"""The churned set, plan-change labels, and churn rates and shares by segment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.functions.expressions import ratio

# Labels of the plan change that preceded a churn event.
UPGRADED = "Upgraded before churn"
DOWNGRADED = "Downgraded before churn"
BOTH = "Both"
NO_CHANGE = "No plan change"


def churned_accounts(churn: DataFrame) -> DataFrame:
    """Distinct non-NULL ``account_id`` appearing in churn events, whatever the reason.

    ``churn_events`` is the record of churn; the accounts' hand-kept
    ``churn_flag`` is not read.
    """
    return churn.where(F.col("account_id").isNotNull()).select("account_id").distinct()


def with_churned_flag(df: DataFrame, churn: DataFrame, name: str = "is_churned") -> DataFrame:
    """Add boolean ``name``: the row's ``account_id`` appears in churn events.

    A left join to the distinct churned set, so each row keeps its
    multiplicity and a NULL key is simply not churned.
    """
    marker = churned_accounts(churn).withColumn("_churn_hit", F.lit(True))
    return (
        df.join(marker, "account_id", "left")
        .withColumn(name, F.coalesce(F.col("_churn_hit"), F.lit(False)))
        .drop("_churn_hit")
    )


def plan_change_label(upgrade: Column, downgrade: Column) -> Column:
    """Label from the (upgrade, downgrade) flags; a NULL flag is not read as 0."""
    return (
        F.when((upgrade == 1) & (downgrade == 0), UPGRADED)
        .when((downgrade == 1) & (upgrade == 0), DOWNGRADED)
        .when((upgrade == 1) & (downgrade == 1), BOTH)
        .otherwise(NO_CHANGE)
    )


def classify_plan_change(churn: DataFrame) -> DataFrame:
    """``churn_event_id, account_id, plan_change_pattern`` for every churn event."""
    return churn.select(
        "churn_event_id",
        "account_id",
        plan_change_label(
            F.col("preceding_upgrade_flag"), F.col("preceding_downgrade_flag")
        ).alias("plan_change_pattern"),
    )


def churn_rate_by_segment(
    segments: DataFrame,
    churn: DataFrame,
    by: str,
    order_by: str | None = None,
    names: tuple[str, str, str] = ("accounts", "churned", "churn_rate_pct"),
) -> DataFrame:
    """Churn rate per value of ``by`` over a table with one row per account.

    Columns ``by`` and, by default, ``accounts, churned, churn_rate_pct``
    (percent, 2 decimals). ``segments`` must hold one row per account in
    ``account_id``. With ``order_by`` the result also carries
    ``_order = min(order_by)`` for callers that sort buckets by their smallest
    member; it is left to them to drop it.
    """
    total_name, churned_name, rate_name = names
    aggs = [
        F.count(F.lit(1)).alias(total_name),
        F.count_if(F.col("_is_churned")).alias(churned_name),
    ]
    if order_by is not None:
        aggs.append(F.min(order_by).alias("_order"))
    grouped = with_churned_flag(segments, churn, "_is_churned").groupBy(by).agg(*aggs)
    return grouped.withColumn(
        rate_name, ratio(F.col(churned_name), F.col(total_name), 2, scale=100)
    )


def churn_share_by(churn: DataFrame, by: Column | str, *aggs: Column) -> DataFrame:
    """Each group's count of churn events and its share of all events.

    Columns: the group key, ``churn_events``, ``pct_of_churns`` (percent of all
    rows, 2 decimals), then ``aggs``. The grand total is an uncorrelated scalar
    subquery: Spark computes the one value once and hands it to every task.
    """
    grouped = churn.groupBy(by).agg(F.count(F.lit(1)).alias("churn_events"), *aggs)
    total = churn.agg(F.count(F.lit(1))).scalar()
    return grouped.select(
        grouped.columns[0],
        "churn_events",
        ratio(F.col("churn_events"), total, 2, scale=100).alias("pct_of_churns"),
        *grouped.columns[2:],
    )


# Reference SQL (DuckDB, tables as views by name) stating the same results,
# used by the test suite.

CHURNED_ACCOUNTS_SQL = """
SELECT DISTINCT account_id FROM churn_events WHERE account_id IS NOT NULL
"""

CLASSIFY_PLAN_CHANGE_SQL = """
SELECT churn_event_id, account_id,
       CASE WHEN preceding_upgrade_flag = 1 AND preceding_downgrade_flag = 0 THEN 'Upgraded before churn'
            WHEN preceding_downgrade_flag = 1 AND preceding_upgrade_flag = 0 THEN 'Downgraded before churn'
            WHEN preceding_upgrade_flag = 1 AND preceding_downgrade_flag = 1 THEN 'Both'
            ELSE 'No plan change' END AS plan_change_pattern
FROM churn_events
"""
