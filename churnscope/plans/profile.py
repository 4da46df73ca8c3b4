"""Data-set profile: table sizes, distinct industries and features, subscription period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions.expressions import month_label
from churnscope.sources.tables import Tables


def dataset_profile(tables: Tables) -> DataFrame:
    """One row of table sizes and spans.

    Each table contributes a one-row aggregate, read as scalar subqueries of
    one select; Spark merges the subqueries over the same table, so each
    table is scanned once and nothing but the aggregates moves.
    """
    accounts = tables.accounts.agg(
        F.count(F.lit(1)).alias("accounts_rows"),
        F.count_distinct("industry").alias("distinct_industries"),
    )
    subs = tables.subscriptions.agg(
        F.count(F.lit(1)).alias("subscriptions_rows"),
        month_label(F.min("start_date")).alias("first_subscription_month"),
        month_label(F.max("start_date")).alias("last_subscription_month"),
    )
    usage = tables.feature_usage.agg(
        F.count(F.lit(1)).alias("feature_usage_rows"),
        F.count_distinct("feature_name").alias("distinct_features"),
    )
    tickets = tables.support_tickets.agg(F.count(F.lit(1)).alias("support_tickets_rows"))
    churn = tables.churn_events.agg(
        F.count(F.lit(1)).alias("churn_events_rows"),
        F.count_distinct("account_id").alias("churned_accounts"),
    )
    def value(df: DataFrame, name: str):
        return df.select(name).scalar().alias(name)

    return accounts.select(
        "accounts_rows",
        value(subs, "subscriptions_rows"),
        value(usage, "feature_usage_rows"),
        value(tickets, "support_tickets_rows"),
        value(churn, "churn_events_rows"),
        "distinct_industries",
        value(usage, "distinct_features"),
        value(churn, "churned_accounts"),
        value(subs, "first_subscription_month"),
        value(subs, "last_subscription_month"),
    )


# Reference SQL (DuckDB, tables as views by name) stating the same result,
# used by the test suite.

DATASET_PROFILE_SQL = """
SELECT (SELECT count(*) FROM accounts) AS accounts_rows,
       (SELECT count(*) FROM subscriptions) AS subscriptions_rows,
       (SELECT count(*) FROM feature_usage) AS feature_usage_rows,
       (SELECT count(*) FROM support_tickets) AS support_tickets_rows,
       (SELECT count(*) FROM churn_events) AS churn_events_rows,
       (SELECT count(DISTINCT industry) FROM accounts) AS distinct_industries,
       (SELECT count(DISTINCT feature_name) FROM feature_usage) AS distinct_features,
       (SELECT count(DISTINCT account_id) FROM churn_events) AS churned_accounts,
       (SELECT strftime(min(start_date), '%Y-%m') FROM subscriptions) AS first_subscription_month,
       (SELECT strftime(max(start_date), '%Y-%m') FROM subscriptions) AS last_subscription_month
"""
