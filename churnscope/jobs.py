"""One ``(spark, root) -> DataFrame`` function per analysis.

Each loads the tables it reads from ``<root>/<table>.parquet`` (columns
checked against their declared types) and returns the analysis as a lazy
DataFrame; the caller decides whether to show, collect or write it.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope import operators as ops
from churnscope.plans import (
    adoption,
    arrival,
    causes,
    churn,
    companies,
    conversion,
    expansion,
    history,
    models,
    profile,
    quality,
    recommendations,
    report,
    retention,
    revenue,
    risk,
    sequences,
    shifts,
    similarity,
    support,
    topics,
)
from churnscope.sources import sinks
from churnscope.sources.tables import load_table, load_tables
from churnscope.streaming import alerts, jobs as streaming_jobs
from churnscope.streaming.sources import table_stream


log = logging.getLogger(__name__)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return load_table(spark, root, name)


# Conversion


def trial_conversion_overall(spark: SparkSession, root: str) -> DataFrame:
    return conversion.trial_conversion_overall(_t(spark, root, "subscriptions"))


def trial_conversion_by_source(spark: SparkSession, root: str) -> DataFrame:
    return conversion.trial_conversion_by_source(_t(spark, root, "accounts"), _t(spark, root, "subscriptions"))


def trial_conversion_by_industry(spark: SparkSession, root: str) -> DataFrame:
    return conversion.trial_conversion_by_industry(_t(spark, root, "accounts"), _t(spark, root, "subscriptions"))


def days_to_convert(spark: SparkSession, root: str) -> DataFrame:
    return conversion.days_to_convert(_t(spark, root, "subscriptions"))


def conversion_by_trial_month(spark: SparkSession, root: str) -> DataFrame:
    return conversion.conversion_by_trial_month(_t(spark, root, "subscriptions"))


def days_to_convert_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return conversion.days_to_convert_percentiles(_t(spark, root, "subscriptions"))


def days_to_convert_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return conversion.days_to_convert_quantiles_approx(_t(spark, root, "subscriptions"))


def account_conversion_status(spark: SparkSession, root: str) -> DataFrame:
    return ops.account_conversion_status(_t(spark, root, "subscriptions"))


def trial_next_paid(spark: SparkSession, root: str) -> DataFrame:
    return ops.trial_next_paid(_t(spark, root, "subscriptions"))


# Feature adoption


def feature_adoption(spark: SparkSession, root: str) -> DataFrame:
    return adoption.feature_adoption(_t(spark, root, "feature_usage"), _t(spark, root, "subscriptions"))


def feature_breadth_churn(spark: SparkSession, root: str) -> DataFrame:
    return adoption.feature_breadth_churn(
        _t(spark, root, "feature_usage"), _t(spark, root, "subscriptions"), _t(spark, root, "churn_events")
    )


def paid_feature_usage(spark: SparkSession, root: str) -> DataFrame:
    return ops.paid_feature_usage(_t(spark, root, "feature_usage"), _t(spark, root, "subscriptions"))


def account_usage_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.account_usage_summary(_t(spark, root, "feature_usage"), _t(spark, root, "subscriptions"))


def account_feature_breadth(spark: SparkSession, root: str) -> DataFrame:
    return ops.account_feature_breadth(_t(spark, root, "feature_usage"), _t(spark, root, "subscriptions"))


# Retention and revenue


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return retention.cohort_retention(_t(spark, root, "subscriptions"))


def cohort_retention_observed(spark: SparkSession, root: str) -> DataFrame:
    return retention.cohort_retention_observed(_t(spark, root, "subscriptions"))

def churn_survival_curve(spark: SparkSession, root: str) -> DataFrame:
    return retention.churn_survival_curve(_t(spark, root, "subscriptions"), _t(spark, root, "churn_events"))


def cohort_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    return retention.cohort_lifetime_value(_t(spark, root, "subscriptions"))


def account_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return ops.account_cohorts(_t(spark, root, "subscriptions"))


def cohort_activity(spark: SparkSession, root: str) -> DataFrame:
    return ops.cohort_activity(_t(spark, root, "subscriptions"))


def mrr_trend(spark: SparkSession, root: str) -> DataFrame:
    return revenue.mrr_trend(_t(spark, root, "subscriptions"))


def mrr_growth(spark: SparkSession, root: str) -> DataFrame:
    return revenue.mrr_growth(_t(spark, root, "subscriptions"))


# Churn


def churned_accounts(spark: SparkSession, root: str) -> DataFrame:
    return ops.churned_accounts(_t(spark, root, "churn_events"))


def churn_by_reason(spark: SparkSession, root: str) -> DataFrame:
    return churn.churn_by_reason(_t(spark, root, "churn_events"))


def churn_by_reason_normalized(spark: SparkSession, root: str) -> DataFrame:
    return churn.churn_by_reason_normalized(_t(spark, root, "churn_events"))


def churn_return_by_reason(spark: SparkSession, root: str) -> DataFrame:
    return churn.churn_return_by_reason(_t(spark, root, "churn_events"), _t(spark, root, "subscriptions"))


def classify_plan_change(spark: SparkSession, root: str) -> DataFrame:
    return ops.classify_plan_change(_t(spark, root, "churn_events"))


def plan_change_before_churn(spark: SparkSession, root: str) -> DataFrame:
    return churn.plan_change_before_churn(_t(spark, root, "churn_events"))


def churn_share_by_month(spark: SparkSession, root: str) -> DataFrame:
    return churn.churn_share_by_month(_t(spark, root, "churn_events"))


def account_engagement(spark: SparkSession, root: str) -> DataFrame:
    return ops.account_engagement(
        _t(spark, root, "accounts"),
        _t(spark, root, "subscriptions"),
        _t(spark, root, "feature_usage"),
        _t(spark, root, "churn_events"),
    )


def engagement_by_churn(spark: SparkSession, root: str) -> DataFrame:
    return churn.engagement_by_churn(
        _t(spark, root, "accounts"),
        _t(spark, root, "subscriptions"),
        _t(spark, root, "feature_usage"),
        _t(spark, root, "churn_events"),
    )


def churn_rate_by_industry(spark: SparkSession, root: str) -> DataFrame:
    return churn.churn_rate_by_industry(_t(spark, root, "accounts"), _t(spark, root, "churn_events"))


def churn_rate_by_plan_tier(spark: SparkSession, root: str) -> DataFrame:
    return churn.churn_rate_by_plan_tier(_t(spark, root, "accounts"), _t(spark, root, "churn_events"))


def churn_source_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return churn.churn_source_reconciliation(_t(spark, root, "accounts"), _t(spark, root, "churn_events"))


# Support


def account_ticket_volume(spark: SparkSession, root: str) -> DataFrame:
    return ops.account_ticket_volume(_t(spark, root, "support_tickets"))


def ticket_volume_churn(spark: SparkSession, root: str) -> DataFrame:
    return support.ticket_volume_churn(_t(spark, root, "support_tickets"), _t(spark, root, "churn_events"))


def account_satisfaction(spark: SparkSession, root: str) -> DataFrame:
    return ops.account_satisfaction(_t(spark, root, "support_tickets"))


def satisfaction_churn(spark: SparkSession, root: str) -> DataFrame:
    return support.satisfaction_churn(_t(spark, root, "support_tickets"), _t(spark, root, "churn_events"))


def account_support_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.account_support_summary(_t(spark, root, "support_tickets"))


# Risk and profile


def account_risk_segments(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return risk.account_risk_segments(
        t.accounts, t.subscriptions, t.feature_usage, t.support_tickets, t.churn_events
    )


def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.dataset_profile(load_tables(spark, root))


# Revenue, risk and ticket operations


def mrr_by_industry_month(spark: SparkSession, root: str) -> DataFrame:
    return revenue.mrr_by_industry_month(_t(spark, root, "subscriptions"), _t(spark, root, "accounts"))


def active_mrr_by_month(spark: SparkSession, root: str) -> DataFrame:
    return revenue.active_mrr_by_month(_t(spark, root, "subscriptions"))


def mrr_movement(spark: SparkSession, root: str) -> DataFrame:
    return revenue.mrr_movement(_t(spark, root, "subscriptions"))

def net_revenue_retention(spark: SparkSession, root: str) -> DataFrame:
    return revenue.net_revenue_retention(_t(spark, root, "subscriptions"))


def plan_tier_migration(spark: SparkSession, root: str) -> DataFrame:
    return revenue.plan_tier_migration(_t(spark, root, "subscriptions"))


def top_accounts_by_mrr(spark: SparkSession, root: str) -> DataFrame:
    return revenue.top_accounts_by_mrr(_t(spark, root, "subscriptions"), _t(spark, root, "accounts"))


def risk_segment_summary(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return risk.risk_segment_summary(t.accounts, t.subscriptions, t.feature_usage, t.support_tickets, t.churn_events)


def ticket_resolution_by_priority(spark: SparkSession, root: str) -> DataFrame:
    return support.ticket_resolution_by_priority(_t(spark, root, "support_tickets"))


def ticket_sla_breaches(spark: SparkSession, root: str) -> DataFrame:
    return support.ticket_sla_breaches(_t(spark, root, "support_tickets"))


def ticket_backlog_by_month(spark: SparkSession, root: str) -> DataFrame:
    return support.ticket_backlog_by_month(_t(spark, root, "support_tickets"))


# Usage detail and approximate counts


def feature_usage_daily(spark: SparkSession, root: str) -> DataFrame:
    return adoption.feature_usage_daily(_t(spark, root, "feature_usage"))


def feature_reach_by_month(spark: SparkSession, root: str) -> DataFrame:
    return adoption.feature_reach_by_month(_t(spark, root, "feature_usage"), _t(spark, root, "subscriptions"))


def top_features_by_industry(spark: SparkSession, root: str) -> DataFrame:
    return adoption.top_features_by_industry(
        _t(spark, root, "feature_usage"), _t(spark, root, "subscriptions"), _t(spark, root, "accounts")
    )


def approx_feature_reach(spark: SparkSession, root: str) -> DataFrame:
    return adoption.approx_feature_reach(_t(spark, root, "feature_usage"), _t(spark, root, "subscriptions"))


def approx_heavy_features(spark: SparkSession, root: str) -> DataFrame:
    return adoption.approx_heavy_features(_t(spark, root, "feature_usage"))


def approx_active_accounts_by_month(spark: SparkSession, root: str) -> DataFrame:
    return revenue.approx_active_accounts_by_month(_t(spark, root, "subscriptions"))


def feature_usage_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return adoption.feature_usage_anomalies(_t(spark, root, "feature_usage"))


def feature_churn_lift(spark: SparkSession, root: str) -> DataFrame:
    return adoption.feature_churn_lift(
        _t(spark, root, "feature_usage"),
        _t(spark, root, "subscriptions"),
        _t(spark, root, "accounts"),
        _t(spark, root, "churn_events"),
    )


def usage_decline_accounts(spark: SparkSession, root: str) -> DataFrame:
    return adoption.usage_decline_accounts(_t(spark, root, "feature_usage"), _t(spark, root, "subscriptions"))


def feature_cooccurrence_pairs(spark: SparkSession, root: str) -> DataFrame:
    return similarity.feature_cooccurrence_pairs(_t(spark, root, "feature_usage"), _t(spark, root, "subscriptions"))


def similar_accounts(spark: SparkSession, root: str) -> DataFrame:
    return similarity.similar_accounts(_t(spark, root, "feature_usage"), _t(spark, root, "subscriptions"))


# Stored results: the report, the risk snapshot and clean tables.


def stored_results_dir(spark: SparkSession, root: str) -> str:
    """Folder for the tables stored from the data set at ``root``.

    Under the session's shared output root (see
    :func:`churnscope.sources.sinks.output_root`), one folder per input data
    set, so results of different inputs never mix.
    """
    digest = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    name = root.rstrip("/").rsplit("/", 1)[-1]
    return f"{sinks.output_root(spark)}/churnscope/{name}-{digest}"


def churn_hazard_model(spark: SparkSession, root: str) -> DataFrame:
    """How much each factor multiplies an account's odds of churning in a given month."""
    tables = (_t(spark, root, name) for name in ("subscriptions", "feature_usage", "support_tickets", "churn_events"))
    return causes.churn_hazard_model(*tables)


def support_effect_on_churn(spark: SparkSession, root: str) -> DataFrame:
    """Churn after a first escalated ticket, against similar accounts without one."""
    tables = (_t(spark, root, name) for name in ("accounts", "subscriptions", "support_tickets", "churn_events"))
    return causes.support_effect_on_churn(*tables)


def usage_change_points(spark: SparkSession, root: str) -> DataFrame:
    """The runs of weeks over which each feature kept its share of all usage."""
    return shifts.usage_change_points(_t(spark, root, "feature_usage"))


def late_usage_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Usage logs that have arrived per day, and how many are to be expected in the end."""
    return arrival.late_usage_estimate(_t(spark, root, "feature_usage"))


def feature_sequences_before_churn(spark: SparkSession, root: str) -> DataFrame:
    """Orders of feature use that are common in the last month before an account churns."""
    tables = (_t(spark, root, name) for name in ("feature_usage", "subscriptions", "churn_events"))
    return sequences.feature_sequences_before_churn(*tables)


def feature_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Features that each account is likely to adopt next; the hit rate is logged beside that of the most used features."""
    found = recommendations.feature_recommendations(_t(spark, root, "feature_usage"), _t(spark, root, "subscriptions"))
    log.info("recommended features: hit rate %s, most used features %s", found.hit_rate, found.popular_hit_rate)
    return found.features


def ticket_topics(spark: SparkSession, root: str) -> DataFrame:
    """The main topic of every ticket; each topic's typical words and its share per churn segment are stored beside it."""
    found = topics.ticket_topics(_t(spark, root, "support_tickets"), _t(spark, root, "churn_events"))
    base = f"{stored_results_dir(spark, root)}/ticket_topics"
    sinks.write_table(found.words, f"{base}/words")
    sinks.write_table(found.shares, f"{base}/shares")
    return found.tickets


def mrr_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """MRR by month, industry and plan tier, with all subtotals."""
    return revenue.mrr_subtotals(_t(spark, root, "subscriptions"), _t(spark, root, "accounts"))


def account_name_matches(spark: SparkSession, root: str) -> DataFrame:
    """The company of every account, by accounts with equal or nearly equal names."""
    return companies.account_name_matches(_t(spark, root, "accounts"))


def full_report(spark: SparkSession, root: str) -> DataFrame:
    """Run the thirteen report analyses, store each, return the manifest."""
    out = f"{stored_results_dir(spark, root)}/report"
    return report.store_report(spark, load_tables(spark, root), out)


def account_risk_snapshot_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge the current risk labels into the stored risk table by account and return it."""
    t = load_tables(spark, root)
    current = risk.account_risk_profile(
        t.accounts, t.subscriptions, t.feature_usage, t.support_tickets, t.churn_events
    )
    path = f"{stored_results_dir(spark, root)}/account_risk_snapshot"
    return sinks.merge_by_key(spark, current, path, "account_id")


def table_load_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.table_load_check(load_tables(spark, root))


def dedupe_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    """Store the de-duplicated billing history and return the stored table."""
    path = f"{stored_results_dir(spark, root)}/subscriptions_clean"
    sinks.write_table(quality.dedupe_subscriptions(_t(spark, root, "subscriptions")), path)
    return spark.read.parquet(path)


def usage_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Store clean and quarantined usage logs separately; return the stored quarantine."""
    # Both tables are written from one stored copy of the checked logs.
    checked = sinks.checkpointed(
        quality.checked_usage(_t(spark, root, "feature_usage"), _t(spark, root, "subscriptions"))
    )
    base = stored_results_dir(spark, root)
    sinks.write_table(quality.clean_usage(checked), f"{base}/feature_usage_clean")
    sinks.write_table(quality.quarantined_usage(checked), f"{base}/feature_usage_quarantine")
    return spark.read.parquet(f"{base}/feature_usage_quarantine")


def clean_tables_build(spark: SparkSession, root: str) -> DataFrame:
    """Store clean, linked versions of the five tables and the rows set aside; return the counts."""
    return quality.store_clean_tables(load_tables(spark, root), f"{stored_results_dir(spark, root)}/tables")


def risk_label_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Store every account's risk label at each past month end; return how many of each churned soon after."""
    t = load_tables(spark, root)
    labels = risk.risk_labels_by_month(t.accounts, t.subscriptions, t.feature_usage, t.support_tickets, t.churn_events)
    path = f"{stored_results_dir(spark, root)}/risk_labels_by_month"
    sinks.write_table(labels, path)
    return risk.risk_label_backtest(spark.read.parquet(path))


# History, growth and win-back


def month_end_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return history.month_end_scorecard(_t(spark, root, "subscriptions"), _t(spark, root, "churn_events"))


def onboarding_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    return history.onboarding_by_cohort(
        _t(spark, root, "subscriptions"), _t(spark, root, "feature_usage"), _t(spark, root, "support_tickets")
    )


def feature_adoption_before_expansion(spark: SparkSession, root: str) -> DataFrame:
    return expansion.feature_adoption_before_expansion(_t(spark, root, "feature_usage"), _t(spark, root, "subscriptions"))


def seat_utilization(spark: SparkSession, root: str) -> DataFrame:
    users = spark.read.parquet(_table_path(root, "usage_users"))
    return expansion.seat_utilization(_t(spark, root, "subscriptions"), _t(spark, root, "feature_usage"), users)


def winback_targets(spark: SparkSession, root: str) -> DataFrame:
    return expansion.winback_targets(
        _t(spark, root, "churn_events"), _t(spark, root, "subscriptions"), _t(spark, root, "accounts")
    )


# Streaming jobs: each reads its table as a stream and keeps its state under
# the stored-results folder of the data set, so calling it again resumes.


# Bumped whenever the stored partial layout of a streaming job changes, so a
# new layout starts from fresh state instead of reading partials it cannot merge.
STREAM_STATE_VERSION = "v2"


def _stream_state(spark: SparkSession, root: str, name: str) -> str:
    return f"{stored_results_dir(spark, root)}/streaming/{STREAM_STATE_VERSION}/{name}"


def _table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def streaming_usage_dedup(spark: SparkSession, root: str) -> DataFrame:
    stream = table_stream(spark, _table_path(root, "feature_usage"), "feature_usage")
    return streaming_jobs.store_distinct_usage(stream, _stream_state(spark, root, "usage_dedup"))


def streaming_feature_usage_daily(spark: SparkSession, root: str) -> DataFrame:
    stream = table_stream(spark, _table_path(root, "feature_usage"), "feature_usage")
    return streaming_jobs.maintain_feature_usage_daily(stream, _stream_state(spark, root, "feature_usage_daily"))


def streaming_usage_daily_cutoff(spark: SparkSession, root: str) -> DataFrame:
    stream = table_stream(spark, _table_path(root, "feature_usage"), "feature_usage")
    return streaming_jobs.maintain_usage_daily_cutoff(stream, _stream_state(spark, root, "usage_daily_cutoff"))


def streaming_arrival_delay(spark: SparkSession, root: str) -> DataFrame:
    stream = table_stream(spark, _table_path(root, "feature_usage"), "feature_usage")
    return streaming_jobs.maintain_arrival_delay(stream, _stream_state(spark, root, "arrival_delay"))


def streaming_subscription_usage_totals(spark: SparkSession, root: str) -> DataFrame:
    stream = table_stream(spark, _table_path(root, "feature_usage"), "feature_usage")
    return streaming_jobs.maintain_subscription_usage_totals(
        stream, _stream_state(spark, root, "subscription_usage_totals")
    )


def streaming_ticket_status(spark: SparkSession, root: str) -> DataFrame:
    stream = table_stream(spark, _table_path(root, "support_tickets"), "support_tickets")
    return streaming_jobs.maintain_ticket_status(stream, _stream_state(spark, root, "ticket_status"))


def streaming_churn_by_reason(spark: SparkSession, root: str) -> DataFrame:
    stream = table_stream(spark, _table_path(root, "churn_events"), "churn_events")
    return streaming_jobs.maintain_churn_by_reason(stream, _stream_state(spark, root, "churn_by_reason"))


def streaming_risk_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The moment at which each account became High Risk, from the event tables as streams."""
    tickets, usage, churned = (
        table_stream(spark, _table_path(root, table), table) for table in ("support_tickets", "feature_usage", "churn_events")
    )
    fixed = (_t(spark, root, table) for table in ("accounts", "subscriptions"))
    return alerts.raise_risk_alerts(tickets, usage, churned, *fixed, _stream_state(spark, root, "risk_alerts"), complete=True)


def streaming_mrr_trend(spark: SparkSession, root: str) -> DataFrame:
    stream = table_stream(spark, _table_path(root, "subscriptions"), "subscriptions")
    return streaming_jobs.maintain_mrr_trend(stream, _stream_state(spark, root, "mrr_trend"))


# Learned scores


def churn_propensity_model(spark: SparkSession, root: str) -> DataFrame:
    """Churn probability of every account from a model trained outside the hold-out.

    The hold-out ROC AUC is logged; :func:`churn_propensity_evaluation`
    returns it as a row.
    """
    predictions, auc = models.churn_propensity(load_tables(spark, root))
    log.info("churn propensity model: hold-out ROC AUC %.4f", auc)
    return predictions


def churn_propensity_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """One row: the churn model's hold-out ROC AUC and the number of hold-out accounts."""
    tables = load_tables(spark, root)
    _, auc = models.churn_propensity(tables)
    held = tables.accounts.where(F.pmod("account_id", F.lit(models.HOLDOUT_MOD)) == 0).agg(F.count(F.lit(1)))
    return held.select(F.lit(auc).cast("double").alias("holdout_auc"), F.col(held.columns[0]).alias("holdout_accounts"))


def satisfaction_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted satisfaction score of every ticket.

    The hold-out RMSE and that of predicting the training mean are logged;
    :func:`satisfaction_model_evaluation` returns them as a row.
    """
    predictions, rmse, baseline = models.satisfaction_model(load_tables(spark, root))
    log.info("satisfaction model: hold-out RMSE %.5f, training-mean RMSE %.5f", rmse, baseline)
    return predictions


def satisfaction_model_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """One row: the satisfaction model's hold-out RMSE and that of the training-mean baseline."""
    _, rmse, baseline = models.satisfaction_model(load_tables(spark, root))
    return spark.range(1).select(
        F.lit(rmse).cast("double").alias("holdout_rmse"), F.lit(baseline).cast("double").alias("baseline_rmse")
    )


def churn_reason_inference(spark: SparkSession, root: str) -> DataFrame:
    """The likely reason of every churn event; the hold-out accuracy is logged beside that of the most common reason."""
    reasons, accuracy, baseline = models.churn_reasons(load_tables(spark, root))
    log.info("churn reasons: hold-out accuracy %s, most common reason %s", accuracy, baseline)
    return reasons


def account_usage_clusters(spark: SparkSession, root: str) -> DataFrame:
    return models.account_usage_clusters(load_tables(spark, root))


def mrr_forecast(spark: SparkSession, root: str) -> DataFrame:
    return models.mrr_forecast(_t(spark, root, "subscriptions"))
