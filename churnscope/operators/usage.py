"""Paid feature usage: usage logs attributed to accounts through paid subscription rows.

``feature_usage`` is the largest table and is skewed: one subscription can own
a tenth of all logs. The per-account summaries join the logs to the paid rows
and aggregate per (account, feature) straight after the join, in the same
stage, so what leaves each task is one partial row per (account, feature) it
saw, however hot the subscription or account. That join hashes each task's
share of the paid rows and reads the logs past them, so no task sorts or keeps
logs; adaptive execution splits a hot subscription across tasks (the paid side
of that key is only the few rows sharing its id).

A usage log pairs with *every* paid subscription row carrying its
``subscription_id``: a repeated subscription row repeats its usage, as a plain
join does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions.expressions import bucket, range_labels

USAGE_COLUMNS = (
    "feature_name",
    "is_beta_feature",
    "usage_count",
    "usage_duration_secs",
    "error_count",
)

BREADTH_EDGES = (3, 7, 12)


def paid_subscriptions(subs: DataFrame) -> DataFrame:
    """``subscription_id, account_id`` of every paid row (``is_trial = 0``), repeats kept."""
    return subs.where(
        (F.col("is_trial") == 0) & F.col("subscription_id").isNotNull()
    ).select("subscription_id", "account_id")


def paid_feature_usage(usage: DataFrame, subs: DataFrame) -> DataFrame:
    """Every pair of a usage log and a paid subscription row with the same id.

    Columns ``account_id`` (of the subscription row, may be NULL),
    ``subscription_id`` and the usage columns unchanged. Usage of trial,
    unknown or NULL subscriptions is absent.
    """
    return usage.join(paid_subscriptions(subs), "subscription_id", "inner").select(
        "account_id", "subscription_id", *USAGE_COLUMNS
    )


def paid_usage_by_account_feature(usage: DataFrame, subs: DataFrame) -> DataFrame:
    """Paid usage summed per (non-NULL account, feature name as stored).

    Columns ``account_id, feature_name, _usage, _secs, _timed``: the sums of
    ``usage_count`` and ``usage_duration_secs`` and the number of pairs with a
    duration. Aggregated in the join's own stage, so only partial rows shuffle.
    """
    paid = paid_subscriptions(subs).where(F.col("account_id").isNotNull())
    return (
        usage.select("subscription_id", "feature_name", "usage_count", "usage_duration_secs")
        .join(paid.hint("shuffle_hash"), "subscription_id", "inner")
        .groupBy("account_id", "feature_name")
        .agg(
            F.sum("usage_count").alias("_usage"),
            F.sum("usage_duration_secs").alias("_secs"),
            F.count("usage_duration_secs").alias("_timed"),
        )
    )


def account_usage_summary(usage: DataFrame, subs: DataFrame) -> DataFrame:
    """Paid usage per non-NULL account.

    Columns ``account_id, distinct_features, total_usage_events,
    avg_duration_mins``: distinct non-NULL feature names as stored, the sum of
    ``usage_count``, and the mean of ``usage_duration_secs / 60`` over pairs
    with a duration (unrounded, NULL if none). Accounts without paid usage are
    absent.
    """
    return (
        paid_usage_by_account_feature(usage, subs)
        .groupBy("account_id")
        .agg(
            F.count("feature_name").alias("distinct_features"),
            F.sum("_usage").alias("total_usage_events"),
            F.sum("_secs").alias("_secs"),
            F.sum("_timed").alias("_timed"),
        )
        .select(
            "account_id",
            "distinct_features",
            "total_usage_events",
            F.when(F.col("_timed") > 0, F.col("_secs") / (F.col("_timed") * 60)).alias(
                "avg_duration_mins"
            ),
        )
    )


def account_feature_breadth(
    usage: DataFrame, subs: DataFrame, edges: Sequence[int] = BREADTH_EDGES, summary: DataFrame | None = None
) -> DataFrame:
    """Distinct paid features per account and its breadth bucket.

    Columns ``account_id, feature_count, feature_breadth_bucket``. With the
    default edges the buckets are ``1-3 features`` (0 included), ``4-7``,
    ``8-12`` and ``13+``; each edge is the inclusive top of its bucket.

    ``summary`` is the stored result of :func:`account_usage_summary`, if
    there is one; the logs are then not read again.
    """
    labels = range_labels(edges, "features")
    summary = account_usage_summary(usage, subs) if summary is None else summary
    return summary.select(
        "account_id",
        F.col("distinct_features").alias("feature_count"),
        bucket(F.col("distinct_features"), edges, labels).alias("feature_breadth_bucket"),
    )


def account_feature_sets(usage: DataFrame, subs: DataFrame) -> DataFrame:
    """One row per (non-NULL account, non-NULL feature name) used on a paid subscription."""
    return (
        paid_usage_by_account_feature(usage, subs)
        .where(F.col("feature_name").isNotNull())
        .select("account_id", "feature_name")
    )


# Reference SQL (DuckDB, tables as views by name) stating the same results
# from the row-level join, used by the test suite.

PAID_FEATURE_USAGE_SQL = """
SELECT s.account_id, u.subscription_id, u.feature_name, u.is_beta_feature,
       u.usage_count, u.usage_duration_secs, u.error_count
FROM feature_usage u
JOIN subscriptions s ON u.subscription_id = s.subscription_id
WHERE s.is_trial = 0
"""

ACCOUNT_USAGE_SUMMARY_SQL = f"""
SELECT account_id,
       count(DISTINCT feature_name) AS distinct_features,
       CAST(sum(usage_count) AS BIGINT) AS total_usage_events,
       CASE WHEN count(usage_duration_secs) > 0
            THEN CAST(sum(usage_duration_secs) AS DOUBLE)
                 / CAST(60 * count(usage_duration_secs) AS DOUBLE) END AS avg_duration_mins
FROM ({PAID_FEATURE_USAGE_SQL})
WHERE account_id IS NOT NULL
GROUP BY account_id
"""

ACCOUNT_FEATURE_BREADTH_SQL = f"""
SELECT account_id, distinct_features AS feature_count,
       CASE WHEN distinct_features <= 3 THEN '1-3 features'
            WHEN distinct_features <= 7 THEN '4-7 features'
            WHEN distinct_features <= 12 THEN '8-12 features'
            ELSE '13+ features' END AS feature_breadth_bucket
FROM ({ACCOUNT_USAGE_SUMMARY_SQL})
"""

ACCOUNT_FEATURE_SETS_SQL = """
SELECT DISTINCT s.account_id, u.feature_name
FROM feature_usage u
JOIN subscriptions s ON u.subscription_id = s.subscription_id
WHERE s.is_trial = 0 AND s.account_id IS NOT NULL AND u.feature_name IS NOT NULL
"""
