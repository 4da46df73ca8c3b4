"""Feature adoption: reach, volume and errors per feature, and breadth against churn."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.expressions import month_label, ratio, sort_small
from churnscope.operators.churn import churn_rate_by_segment, with_churned_flag
from churnscope.operators.usage import (
    ACCOUNT_FEATURE_SETS_SQL,
    ACCOUNT_FEATURE_BREADTH_SQL,
    BREADTH_EDGES,
    account_feature_breadth,
    account_feature_sets,
    paid_subscriptions,
    paid_usage_by_account_feature,
)
from churnscope.plans.sql_rounding import pct_sql, round_ratio_sql


def feature_adoption(usage: DataFrame, subs: DataFrame) -> DataFrame:
    """Reach, volume, duration and error rate per (feature_name, is_beta_feature), as stored.

    ``adopting_subscriptions`` counts every distinct subscription in the usage
    log (trial and unknown ones included), while the rate's denominator counts
    distinct *paid* subscriptions, so the rate can exceed 100. Usage events
    are ``sum(usage_count)``; duration is the mean logged seconds over 60;
    the error rate is errors per 100 uses, NULL when the group has no uses.
    Ordered by adoption rate descending.

    The denominator is an uncorrelated scalar subquery, computed once.
    """
    paid_total = (
        subs.where(F.col("is_trial") == 0).agg(F.count_distinct("subscription_id")).scalar()
    )
    grouped = usage.groupBy("feature_name", "is_beta_feature").agg(
        F.count_distinct("subscription_id").alias("adopting_subscriptions"),
        F.sum("usage_count").alias("total_usage_events"),
        F.sum("usage_duration_secs").alias("_secs"),
        F.count("usage_duration_secs").alias("_timed"),
        F.sum("error_count").alias("_errors"),
    )
    return (
        grouped.select(
            "feature_name",
            "is_beta_feature",
            "adopting_subscriptions",
            ratio(F.col("adopting_subscriptions"), paid_total, 2, scale=100).alias(
                "adoption_rate_pct"
            ),
            "total_usage_events",
            ratio(F.col("_secs"), F.col("_timed") * 60, 1).alias("avg_duration_mins"),
            ratio(F.col("_errors"), F.col("total_usage_events"), 2, scale=100).alias("error_rate_pct"),
        )
        .transform(sort_small, F.col("adoption_rate_pct").desc(), "feature_name", "is_beta_feature")
    )


def feature_breadth_churn(
    usage: DataFrame,
    subs: DataFrame,
    churn: DataFrame,
    edges: Sequence[int] = BREADTH_EDGES,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Churn rate per feature-breadth bucket, buckets in ascending order.

    Columns ``feature_breadth_bucket, total_accounts, churned_accounts,
    churn_rate_pct``. Only accounts with paid usage appear. ``summary`` is the
    stored result of :func:`account_usage_summary`, if there is one.
    """
    return (
        churn_rate_by_segment(
            account_feature_breadth(usage, subs, edges, summary),
            churn,
            "feature_breadth_bucket",
            order_by="feature_count",
            names=("total_accounts", "churned_accounts", "churn_rate_pct"),
        )
        .transform(sort_small, "_order")
        .drop("_order")
    )


# Reference SQL (DuckDB, tables as views by name) stating the same results,
# used by the test suite.

FEATURE_ADOPTION_SQL = f"""
WITH paid AS (
    SELECT count(DISTINCT subscription_id) AS n FROM subscriptions WHERE is_trial = 0
)
SELECT feature_name, is_beta_feature,
       count(DISTINCT subscription_id) AS adopting_subscriptions,
       {pct_sql("count(DISTINCT subscription_id)", "(SELECT n FROM paid)")} AS adoption_rate_pct,
       CAST(sum(usage_count) AS BIGINT) AS total_usage_events,
       {round_ratio_sql("sum(usage_duration_secs)", "60 * count(usage_duration_secs)", 1)}
           AS avg_duration_mins,
       {pct_sql("sum(error_count)", "sum(usage_count)")} AS error_rate_pct
FROM feature_usage
GROUP BY feature_name, is_beta_feature
ORDER BY adoption_rate_pct DESC
"""

FEATURE_BREADTH_CHURN_SQL = f"""
WITH breadth AS ({ACCOUNT_FEATURE_BREADTH_SQL}),
churned AS (SELECT DISTINCT account_id FROM churn_events)
SELECT b.feature_breadth_bucket,
       count(*) AS total_accounts,
       count(c.account_id) AS churned_accounts,
       {pct_sql("count(c.account_id)", "count(*)")} AS churn_rate_pct
FROM breadth b LEFT JOIN churned c ON b.account_id = c.account_id
GROUP BY b.feature_breadth_bucket
ORDER BY min(b.feature_count)
"""


def _count_products_ratio(numerators: tuple[Column, Column], denominators: tuple[Column, Column]) -> Column:
    """The ratio of two products of counts, rounded half up to 3 decimals; NULL if the divisor is 0.

    The products stay whole numbers up to 10^34, so counts of up to 10^17 cannot
    overflow, and the rounding is done by whole division, so it is exact.
    """
    top, bottom = (a.cast("decimal(17,0)") * b.cast("decimal(17,0)") for a, b in (numerators, denominators))
    thousandths = F.call_function("div", top * 2000 + bottom, F.nullif(bottom * 2, F.lit(0)))
    return thousandths / F.lit(1000.0)


def feature_churn_lift(
    usage: DataFrame, subs: DataFrame, accounts: DataFrame, churn: DataFrame
) -> DataFrame:
    """Churn rate of accounts using each feature against accounts that do not.

    The population is the ``accounts`` table; an account uses a feature when
    the name (as stored) is in its paid feature set, and it churned when it
    appears in churn events. Columns ``feature_name, users, churned_users,
    users_churn_rate_pct, non_users, non_users_churn_rate_pct, churn_lift``:
    rates in percent to 2 decimals, and the lift (users' rate over
    non-users' rate) to 3 decimals, both exact and rounded half away from
    zero; NULL when a denominator is 0. Ordered by lift descending (NULL
    last), then name.

    Non-users are the population minus the users, so only users are counted
    per feature: one aggregation over (account, feature) rows, with the
    population totals as scalar subqueries.
    """
    population = with_churned_flag(
        accounts.where(F.col("account_id").isNotNull()).select("account_id").dropDuplicates(["account_id"]),
        churn,
    )
    total = population.agg(F.count(F.lit(1))).scalar()
    total_churned = population.agg(F.count_if(F.col("is_churned"))).scalar()
    per_feature = (
        account_feature_sets(usage, subs)
        .join(population, "account_id", "inner")
        .groupBy("feature_name")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.count_if(F.col("is_churned")).alias("churned_users"),
        )
    )
    users, churned = F.col("users"), F.col("churned_users")
    non_users = total - users
    churned_non = total_churned - churned
    return per_feature.select(
        "feature_name",
        "users",
        "churned_users",
        ratio(churned, users, 2, scale=100).alias("users_churn_rate_pct"),
        non_users.alias("non_users"),
        ratio(churned_non, non_users, 2, scale=100).alias("non_users_churn_rate_pct"),
        _count_products_ratio((churned, non_users), (users, churned_non)).alias("churn_lift"),
    ).transform(sort_small, F.col("churn_lift").desc_nulls_last(), "feature_name")


def distinct_usage(usage: DataFrame) -> DataFrame:
    """Usage logs with re-deliveries kept once (rows sharing a ``usage_id`` are identical)."""
    return usage.dropDuplicates(["usage_id"])


def feature_usage_daily(usage: DataFrame) -> DataFrame:
    """Daily totals per (usage_date, feature_name as stored) over distinct logs.

    Columns ``usage_date, feature_name, log_rows, total_usage, total_errors,
    active_subscriptions, total_duration_secs``; missing errors and durations
    sum as 0. Re-deliveries are dropped by a shuffle on ``usage_id`` before
    the aggregation, which then combines map-side.
    """
    return distinct_usage(usage).groupBy("usage_date", "feature_name").agg(
        F.count(F.lit(1)).alias("log_rows"),
        F.sum("usage_count").alias("total_usage"),
        F.coalesce(F.sum("error_count"), F.lit(0)).cast("long").alias("total_errors"),
        F.count_distinct("subscription_id").alias("active_subscriptions"),
        F.coalesce(F.sum("usage_duration_secs"), F.lit(0)).cast("long").alias("total_duration_secs"),
    )


def feature_reach_by_month(usage: DataFrame, subs: DataFrame) -> DataFrame:
    """Monthly active paid accounts per feature, and their share of that month's paying users.

    Over paid usage pairs with an account and a feature name: ``active_accounts``
    per (month of usage, feature), ``paying_accounts_in_month`` over all
    features of the month, ``reach_pct`` the ratio (2 decimals). The pairs are
    first reduced to distinct (month, feature, account), which combines
    map-side right after the join; both counts are plain counts of that
    reduced table, and the per-month totals (one row per month) join back.
    """
    paid = paid_subscriptions(subs).where(F.col("account_id").isNotNull())
    reduced = (
        usage.where(F.col("feature_name").isNotNull())
        .select("subscription_id", "usage_date", "feature_name")
        .join(paid, "subscription_id", "inner")
        .select(month_label(F.col("usage_date")).alias("month"), "feature_name", "account_id")
        .distinct()
    )
    per_feature = reduced.groupBy("month", "feature_name").agg(F.count(F.lit(1)).alias("active_accounts"))
    per_month = (
        reduced.select("month", "account_id")
        .distinct()
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("paying_accounts_in_month"))
    )
    return per_feature.join(per_month, per_feature["month"].eqNullSafe(per_month["month"]), "inner").select(
        per_feature["month"],
        "feature_name",
        "active_accounts",
        "paying_accounts_in_month",
        ratio(F.col("active_accounts"), F.col("paying_accounts_in_month"), 2, scale=100).alias("reach_pct"),
    )


def top_features_by_industry(
    usage: DataFrame, subs: DataFrame, accounts: DataFrame, top: int = 5
) -> DataFrame:
    """The ``top`` most used features of each industry, on paid usage.

    Paid usage with a feature name, joined to ``accounts`` (unknown accounts
    dropped); ``total_usage`` per (industry, feature) as stored. Ranked within
    each industry by usage descending, then name. The usage is summed per
    (account, feature) before it meets ``accounts``, and the ranking window
    sees one row per feature of an industry, never the raw logs.
    """
    per_account = paid_usage_by_account_feature(usage, subs).where(F.col("feature_name").isNotNull())
    per_industry = (
        per_account.join(accounts.select("account_id", "industry"), "account_id", "inner")
        .groupBy("industry", "feature_name")
        .agg(F.sum("_usage").alias("total_usage"))
    )
    ranking = Window.partitionBy("industry").orderBy(F.col("total_usage").desc(), F.col("feature_name").asc())
    return (
        per_industry.withColumn("rank", F.row_number().over(ranking))
        .where(F.col("rank") <= top)
        .select("industry", F.col("rank").cast("int").alias("rank"), "feature_name", "total_usage")
        .transform(sort_small, "industry", "rank")
    )


# Relative standard deviation asked of the HyperLogLog++ sketches: a 5%
# relative error is then five standard deviations away.
APPROX_RSD = 0.01


def approx_feature_reach(usage: DataFrame, subs: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Approximate distinct subscriptions and paying accounts per feature over all usage.

    ``subscriptions_approx`` counts distinct subscriptions among the feature's
    logs; ``accounts_approx`` distinct accounts of paid rows matched to them.
    Both are HyperLogLog++ sketches merged across partitions, so memory per
    feature is fixed however many distinct ids it has. The set of features is
    exact.
    """
    paid = paid_subscriptions(subs).where(F.col("account_id").isNotNull())
    return (
        usage.select("subscription_id", "feature_name")
        .join(paid, "subscription_id", "left")
        .groupBy("feature_name")
        .agg(
            F.approx_count_distinct("subscription_id", rsd).alias("subscriptions_approx"),
            F.approx_count_distinct("account_id", rsd).alias("accounts_approx"),
        )
        .transform(sort_small, "feature_name")
    )


def approx_heavy_features(usage: DataFrame, share: float = 0.01) -> DataFrame:
    """Features holding at least ``share`` of all distinct usage logs, with their log counts.

    Counting per feature is one partial aggregation over a key set as small as
    the feature catalog, so the counts are exact. The total, logs without a
    feature name included, is the sum of those few counts.
    """
    return (
        distinct_usage(usage)
        .groupBy("feature_name")
        .agg(F.count(F.lit(1)).alias("log_rows_approx"))
        .withColumn("_total", F.sum("log_rows_approx").over(Window.partitionBy()))
        .where(F.col("feature_name").isNotNull() & (F.col("log_rows_approx") >= F.lit(share) * F.col("_total")))
        .drop("_total")
        .transform(sort_small, F.col("log_rows_approx").desc(), "feature_name")
    )


def usage_decline_accounts(
    usage: DataFrame,
    subs: DataFrame,
    recent_days: int = 28,
    prior_days: int = 56,
    max_ratio: float = 0.5,
) -> DataFrame:
    """Paying accounts whose paid usage rate dropped sharply at the end of the data.

    The data ends at the latest ``usage_date`` in the log. Per non-NULL
    account, over its paid usage (logs matched to ``is_trial = 0`` rows):
    ``recent_usage`` is the sum of ``usage_count`` over the last
    ``recent_days`` days and ``prior_usage`` over the ``prior_days`` days
    before them. An account is listed when ``prior_usage > 0`` and its daily
    rate fell below ``max_ratio`` times the earlier rate, compared exactly
    (``recent / recent_days < max_ratio * prior / prior_days``).
    ``rate_change_pct`` is the change of the daily rate in percent, rounded
    half away from zero to 2 decimals. Ordered by that change, then account.

    The date window is a filter on the log before the join, and the two sums
    are one aggregation per account after it.
    """
    end = usage.agg(F.max("usage_date")).scalar()
    recent_start = F.date_sub(end, recent_days - 1)
    window_start = F.date_sub(end, recent_days + prior_days - 1)
    paid = paid_subscriptions(subs).where(F.col("account_id").isNotNull())
    totals = (
        usage.where((F.col("usage_date") >= window_start) & (F.col("usage_date") <= end))
        .select("subscription_id", "usage_date", "usage_count")
        .join(paid, "subscription_id", "inner")
        .groupBy("account_id")
        .agg(
            F.coalesce(F.sum(F.when(F.col("usage_date") >= recent_start, F.col("usage_count"))), F.lit(0)).alias(
                "recent_usage"
            ),
            F.coalesce(F.sum(F.when(F.col("usage_date") < recent_start, F.col("usage_count"))), F.lit(0)).alias(
                "prior_usage"
            ),
        )
    )
    recent_scaled = F.col("recent_usage").cast("decimal(38,0)") * F.lit(prior_days)
    prior_scaled = F.col("prior_usage").cast("decimal(38,0)") * F.lit(recent_days)
    return (
        totals.where(
            (F.col("prior_usage") > 0)
            & (recent_scaled < F.lit(Decimal(str(max_ratio))) * prior_scaled)
        )
        .select(
            "account_id",
            "prior_usage",
            "recent_usage",
            ratio(recent_scaled - prior_scaled, prior_scaled, 2, scale=100).alias("rate_change_pct"),
        )
        .orderBy("rate_change_pct", "account_id")
    )


def feature_usage_anomalies(
    usage: DataFrame, history_days: int = 28, threshold: float = 3.0
) -> DataFrame:
    """Days on which a feature's usage departs sharply from its previous four weeks.

    Over distinct logs with a feature name, ``daily_usage`` is the day's sum of
    ``usage_count`` (0 on days without logs between the feature's first and
    last day). A day with ``history_days`` earlier days is flagged when the
    population standard deviation of those days is positive and the day lies
    more than ``threshold`` deviations from their mean. Columns
    ``feature_name, usage_date, daily_usage, baseline_mean, zscore``.

    Each feature's window holds one row per calendar day, so it is bounded by
    the calendar, not by the logs. Days without logs follow from the feature's
    next day with logs, so the daily sums are read once.
    """
    daily = (
        distinct_usage(usage)
        .where(F.col("feature_name").isNotNull() & F.col("usage_date").isNotNull())
        .groupBy("feature_name", "usage_date")
        .agg(F.sum("usage_count").alias("_usage"))
    )
    by_day = Window.partitionBy("feature_name").orderBy("usage_date")
    last_quiet_day = F.coalesce(F.date_sub(F.lead("usage_date").over(by_day), 1), F.col("usage_date"))
    dense = (
        daily.withColumn("_until", last_quiet_day)
        .select(
            "feature_name",
            "_usage",
            F.posexplode(F.sequence("usage_date", "_until")).alias("_quiet_days", "usage_date"),
        )
        .withColumn("daily_usage", F.when(F.col("_quiet_days") == 0, F.coalesce("_usage", F.lit(0))).otherwise(0).cast("long"))
    )
    before = by_day.rowsBetween(-history_days, -1)
    x = F.col("daily_usage").cast("double")
    stats = dense.select(
        "feature_name",
        "usage_date",
        "daily_usage",
        F.count(x).over(before).alias("_n"),
        F.avg(x).over(before).alias("baseline_mean"),
        F.stddev_pop(x).over(before).alias("_sd"),
    )
    return stats.where(
        (F.col("_n") == history_days)
        & (F.col("_sd") > 0)
        & (F.abs(F.col("daily_usage") - F.col("baseline_mean")) > F.lit(threshold) * F.col("_sd"))
    ).select(
        "feature_name",
        "usage_date",
        "daily_usage",
        "baseline_mean",
        ((F.col("daily_usage") - F.col("baseline_mean")) / F.col("_sd")).alias("zscore"),
    )


FEATURE_USAGE_DAILY_SQL = """
WITH logs AS (SELECT DISTINCT * FROM feature_usage)
SELECT usage_date, feature_name,
       count(*) AS log_rows,
       CAST(sum(usage_count) AS BIGINT) AS total_usage,
       CAST(coalesce(sum(error_count), 0) AS BIGINT) AS total_errors,
       count(DISTINCT subscription_id) AS active_subscriptions,
       CAST(coalesce(sum(usage_duration_secs), 0) AS BIGINT) AS total_duration_secs
FROM logs
GROUP BY usage_date, feature_name
"""

FEATURE_REACH_BY_MONTH_SQL = f"""
WITH pairs AS (
    SELECT strftime(u.usage_date, '%Y-%m') AS month, u.feature_name, s.account_id
    FROM feature_usage u JOIN subscriptions s ON u.subscription_id = s.subscription_id
    WHERE s.is_trial = 0 AND s.account_id IS NOT NULL AND u.feature_name IS NOT NULL
),
paying AS (SELECT month, count(DISTINCT account_id) AS n FROM pairs GROUP BY month)
SELECT p.month, p.feature_name, count(DISTINCT p.account_id) AS active_accounts,
       any_value(m.n) AS paying_accounts_in_month,
       {pct_sql("count(DISTINCT p.account_id)", "any_value(m.n)")} AS reach_pct
FROM pairs p JOIN paying m ON p.month IS NOT DISTINCT FROM m.month
GROUP BY p.month, p.feature_name
"""

TOP_FEATURES_BY_INDUSTRY_SQL = """
WITH totals AS (
    SELECT a.industry, u.feature_name, CAST(sum(u.usage_count) AS BIGINT) AS total_usage
    FROM feature_usage u
    JOIN subscriptions s ON u.subscription_id = s.subscription_id
    JOIN accounts a ON a.account_id = s.account_id
    WHERE s.is_trial = 0 AND u.feature_name IS NOT NULL
    GROUP BY a.industry, u.feature_name
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY industry ORDER BY total_usage DESC, feature_name) AS rk
    FROM totals
)
SELECT industry, CAST(rk AS INTEGER) AS rank, feature_name, total_usage
FROM ranked WHERE rk <= 5
ORDER BY industry, rank
"""

APPROX_HEAVY_FEATURES_SQL = """
WITH logs AS (SELECT DISTINCT * FROM feature_usage)
SELECT feature_name, count(*) AS log_rows_approx
FROM logs
WHERE feature_name IS NOT NULL
GROUP BY feature_name
HAVING count(*) >= 0.01 * (SELECT count(*) FROM logs)
ORDER BY log_rows_approx DESC, feature_name
"""

FEATURE_USAGE_ANOMALIES_SQL = """
WITH logs AS (SELECT DISTINCT * FROM feature_usage WHERE feature_name IS NOT NULL),
daily AS (
    SELECT feature_name, usage_date, sum(usage_count) AS usage
    FROM logs GROUP BY feature_name, usage_date
),
spans AS (
    SELECT feature_name, min(usage_date) AS lo, max(usage_date) AS hi FROM daily GROUP BY feature_name
),
days AS (
    SELECT feature_name, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS usage_date
    FROM spans
),
dense AS (
    SELECT d.feature_name, d.usage_date, CAST(coalesce(x.usage, 0) AS BIGINT) AS daily_usage
    FROM days d LEFT JOIN daily x ON x.feature_name = d.feature_name AND x.usage_date = d.usage_date
),
history AS (
    SELECT cur.feature_name, cur.usage_date, cur.daily_usage,
           count(*) AS n, avg(CAST(h.daily_usage AS DOUBLE)) AS mean,
           stddev_pop(CAST(h.daily_usage AS DOUBLE)) AS sd
    FROM dense cur
    JOIN dense h ON h.feature_name = cur.feature_name
        AND h.usage_date >= cur.usage_date - INTERVAL 28 DAY AND h.usage_date < cur.usage_date
    GROUP BY cur.feature_name, cur.usage_date, cur.daily_usage
)
SELECT feature_name, usage_date, daily_usage, mean AS baseline_mean,
       (daily_usage - mean) / sd AS zscore
FROM history
WHERE n = 28 AND sd > 0 AND abs(daily_usage - mean) > 3 * sd
"""

FEATURE_CHURN_LIFT_SQL = f"""
WITH pop AS (
    SELECT DISTINCT account_id,
           account_id IN (SELECT account_id FROM churn_events WHERE account_id IS NOT NULL) AS churned
    FROM accounts WHERE account_id IS NOT NULL
),
tot AS (SELECT count(*) AS n, count(*) FILTER (WHERE churned) AS c FROM pop),
fs AS ({ACCOUNT_FEATURE_SETS_SQL}),
per AS (
    SELECT fs.feature_name, count(*) AS users, count(*) FILTER (WHERE pop.churned) AS cu
    FROM fs JOIN pop ON pop.account_id = fs.account_id
    GROUP BY 1
)
SELECT feature_name, users, cu AS churned_users,
       {pct_sql("cu", "users")} AS users_churn_rate_pct,
       n - users AS non_users,
       {pct_sql("c - cu", "n - users")} AS non_users_churn_rate_pct,
       {round_ratio_sql("cu * (n - users)", "users * (c - cu)", 3)} AS churn_lift
FROM per, tot
"""

USAGE_DECLINE_ACCOUNTS_SQL = f"""
WITH bounds AS (SELECT max(usage_date) AS e FROM feature_usage),
logs AS (
    SELECT s.account_id, u.usage_date, u.usage_count
    FROM feature_usage u
    JOIN subscriptions s ON u.subscription_id = s.subscription_id, bounds b
    WHERE s.is_trial = 0 AND s.account_id IS NOT NULL
      AND u.usage_date BETWEEN b.e - INTERVAL 83 DAY AND b.e
),
totals AS (
    SELECT l.account_id,
           coalesce(sum(l.usage_count) FILTER (WHERE l.usage_date >= b.e - INTERVAL 27 DAY), 0) AS recent_usage,
           coalesce(sum(l.usage_count) FILTER (WHERE l.usage_date < b.e - INTERVAL 27 DAY), 0) AS prior_usage
    FROM logs l, bounds b
    GROUP BY l.account_id
)
SELECT account_id, prior_usage, recent_usage,
       {round_ratio_sql("recent_usage * 56 - prior_usage * 28", "prior_usage * 28", 2, scale=100)} AS rate_change_pct
FROM totals
WHERE prior_usage > 0 AND recent_usage * 56 * 2 < prior_usage * 28
ORDER BY rate_change_pct, account_id
"""
