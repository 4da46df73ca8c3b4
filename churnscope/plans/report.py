"""The whole report: the thirteen analyses over one set of inputs, stored as tables."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.operators.cohorts import COHORT_ACTIVITY_SQL
from churnscope.operators.usage import account_usage_summary
from churnscope.plans import adoption, churn, conversion, retention, revenue, risk, support
from churnscope.sources.sinks import checkpointed, write_table
from churnscope.sources.tables import Tables

# The thirteen analyses of the report, in report order. Each takes the tables
# and the paid usage summary of the accounts, which three of them read.
REPORT: dict[str, Callable[[Tables, DataFrame], DataFrame]] = {
    "trial_conversion_overall": lambda t, summary: conversion.trial_conversion_overall(t.subscriptions),
    "trial_conversion_by_source": lambda t, summary: conversion.trial_conversion_by_source(t.accounts, t.subscriptions),
    "days_to_convert": lambda t, summary: conversion.days_to_convert(t.subscriptions),
    "feature_adoption": lambda t, summary: adoption.feature_adoption(t.feature_usage, t.subscriptions),
    "feature_breadth_churn": lambda t, summary: adoption.feature_breadth_churn(
        t.feature_usage, t.subscriptions, t.churn_events, summary=summary
    ),
    "cohort_retention": lambda t, summary: retention.cohort_retention(t.subscriptions),
    "mrr_trend": lambda t, summary: revenue.mrr_trend(t.subscriptions),
    "churn_by_reason": lambda t, summary: churn.churn_by_reason(t.churn_events),
    "plan_change_before_churn": lambda t, summary: churn.plan_change_before_churn(t.churn_events),
    "engagement_by_churn": lambda t, summary: churn.engagement_by_churn(
        t.accounts, t.subscriptions, t.feature_usage, t.churn_events, summary
    ),
    "ticket_volume_churn": lambda t, summary: support.ticket_volume_churn(t.support_tickets, t.churn_events),
    "satisfaction_churn": lambda t, summary: support.satisfaction_churn(t.support_tickets, t.churn_events),
    "account_risk_segments": lambda t, summary: risk.account_risk_segments(
        t.accounts, t.subscriptions, t.feature_usage, t.support_tickets, t.churn_events, summary=summary
    ),
}


def run_report(tables: Tables) -> dict[str, DataFrame]:
    """Every analysis of the report as a lazy DataFrame, by name.

    The paid usage of every account is summed and stored first, so the usage
    log is joined to the subscriptions once, not once for each analysis.
    """
    summary = checkpointed(account_usage_summary(tables.feature_usage, tables.subscriptions))
    return {name: build(tables, summary) for name, build in REPORT.items()}


def store_report(spark: SparkSession, tables: Tables, out_dir: str, parallelism: int = 4) -> DataFrame:
    """Write every analysis to ``<out_dir>/<name>`` and return the manifest.

    The analyses are independent, so up to ``parallelism`` of them are
    submitted at once from a thread pool and Spark schedules their stages
    side by side. Each write replaces the previous run's table, so a rerun
    after a stop never leaves two copies. The manifest has one row per
    analysis: ``analysis`` and ``result_rows``, counted from the stored table.
    """
    results = run_report(tables)
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in results}
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        for future in [pool.submit(write_table, df, paths[name]) for name, df in results.items()]:
            future.result()
    counts = [
        spark.read.parquet(paths[name]).agg(F.count(F.lit(1)).alias("result_rows")).select(
            F.lit(name).alias("analysis"), "result_rows"
        )
        for name in results
    ]
    return reduce(DataFrame.unionByName, counts)


# Reference SQL (DuckDB, tables as views by name) with as many rows as each report analysis.
REPORT_SQL: dict[str, str] = {
    "trial_conversion_overall": "SELECT 1",
    "trial_conversion_by_source": """
        SELECT DISTINCT referral_source FROM accounts
        WHERE account_id IN (SELECT account_id FROM subscriptions WHERE is_trial = 1)
    """,
    "days_to_convert": conversion.DAYS_TO_CONVERT_SQL,
    "feature_adoption": adoption.FEATURE_ADOPTION_SQL,
    "feature_breadth_churn": adoption.FEATURE_BREADTH_CHURN_SQL,
    "cohort_retention": f"SELECT DISTINCT cohort_month FROM ({COHORT_ACTIVITY_SQL})",
    "mrr_trend": revenue.MRR_TREND_SQL,
    "churn_by_reason": churn.CHURN_BY_REASON_SQL,
    "plan_change_before_churn": churn.PLAN_CHANGE_BEFORE_CHURN_SQL,
    "engagement_by_churn": churn.ENGAGEMENT_BY_CHURN_SQL,
    "ticket_volume_churn": support.TICKET_VOLUME_CHURN_SQL,
    "satisfaction_churn": support.SATISFACTION_CHURN_SQL,
    "account_risk_segments": risk.ACCOUNT_RISK_SEGMENTS_SQL,
}

# Reference SQL (DuckDB) for the report's manifest: each analysis's row count.
FULL_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS analysis, count(*) AS result_rows FROM ({sql})" for name, sql in REPORT_SQL.items()
)
