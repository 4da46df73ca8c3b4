"""Account health profile and rule-based risk label."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.expressions import month_index, month_label, ratio, sort_small, utc_date
from churnscope.operators.churn import with_churned_flag
from churnscope.operators.support import account_support_summary
from churnscope.operators.support import ACCOUNT_SUPPORT_SUMMARY_SQL
from churnscope.operators.usage import ACCOUNT_USAGE_SUMMARY_SQL, account_usage_summary, paid_subscriptions
from churnscope.plans.revenue import distinct_paid_rows
from churnscope.plans.sql_rounding import pct_sql

# Risk labels, checked in this order; the first that applies wins.
CHURNED = "Churned"
HIGH_RISK = "High Risk"
MEDIUM_RISK = "Medium Risk"
HEALTHY = "Healthy"

RISK_COLUMNS = (
    "account_id",
    "account_name",
    "industry",
    "plan_tier",
    "churned",
    "ticket_count",
    "avg_satisfaction",
    "escalation_count",
    "distinct_features",
    "total_usage_events",
    "risk_segment",
)


def account_risk_profile(
    accounts: DataFrame,
    subs: DataFrame,
    usage: DataFrame,
    tickets: DataFrame,
    churn: DataFrame,
    high_tickets: int = 5,
    medium_tickets: int = 3,
    low_features: int = 3,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Health profile and risk label for every ``accounts`` row, unordered.

    Rules, first match wins: churned (in churn events) is ``Churned``;
    ``high_tickets`` or more tickets with ``low_features`` or fewer paid
    features is ``High Risk``; ``medium_tickets`` or more tickets, or
    ``low_features`` or fewer features, is ``Medium Risk``; else ``Healthy``.
    Missing counts are 0, so an account with no activity is Medium Risk;
    ``avg_satisfaction`` stays NULL without scores. Ordered by label, tickets
    descending, then account.

    The support and usage summaries are aggregated per account before they
    meet ``accounts``; all three joins are keyed by account, so the
    aggregates arrive already partitioned for them. ``summary`` is the stored
    result of :func:`account_usage_summary`, if there is one.
    """
    summary = account_usage_summary(usage, subs) if summary is None else summary
    usage_summary = summary.select("account_id", "distinct_features", "total_usage_events")
    profile = (
        with_churned_flag(accounts.select("account_id", "account_name", "industry", "plan_tier"), churn)
        .join(account_support_summary(tickets), "account_id", "left")
        .join(usage_summary, "account_id", "left")
    )
    tickets_n = F.coalesce(F.col("ticket_count"), F.lit(0)).cast("long")
    features_n = F.coalesce(F.col("distinct_features"), F.lit(0)).cast("long")
    label = (
        F.when(F.col("is_churned"), CHURNED)
        .when((tickets_n >= high_tickets) & (features_n <= low_features), HIGH_RISK)
        .when((tickets_n >= medium_tickets) | (features_n <= low_features), MEDIUM_RISK)
        .otherwise(HEALTHY)
    )
    return profile.select(
        "account_id",
        "account_name",
        "industry",
        "plan_tier",
        F.col("is_churned").cast("int").alias("churned"),
        tickets_n.alias("ticket_count"),
        "avg_satisfaction",
        F.coalesce(F.col("escalation_count"), F.lit(0)).cast("long").alias("escalation_count"),
        features_n.alias("distinct_features"),
        F.coalesce(F.col("total_usage_events"), F.lit(0)).cast("long").alias("total_usage_events"),
        label.alias("risk_segment"),
    )


def account_risk_segments(
    accounts: DataFrame,
    subs: DataFrame,
    usage: DataFrame,
    tickets: DataFrame,
    churn: DataFrame,
    high_tickets: int = 5,
    medium_tickets: int = 3,
    low_features: int = 3,
    summary: DataFrame | None = None,
) -> DataFrame:
    """:func:`account_risk_profile`, ordered by label, tickets descending, then account.

    The result has one row per account, so this is a global sort (a range
    shuffle), not a single-task one.
    """
    return account_risk_profile(
        accounts, subs, usage, tickets, churn, high_tickets, medium_tickets, low_features, summary
    ).orderBy("risk_segment", F.col("ticket_count").desc(), "account_id")


def risk_segment_summary(
    accounts: DataFrame, subs: DataFrame, usage: DataFrame, tickets: DataFrame, churn: DataFrame
) -> DataFrame:
    """Accounts and latest-month MRR per risk label.

    ``latest_mrr`` sums, over the label's accounts, the amounts of distinct
    paid rows starting in the month of the latest paid start date; the month
    is a scalar subquery. ``pct_of_accounts`` is the label's share of all
    accounts rows. Ordered by label.
    """
    paid = distinct_paid_rows(subs)
    latest = paid.agg(month_index(F.max("start_date"))).scalar()
    latest_mrr = (
        paid.where(month_index(F.col("start_date")) == latest)
        .where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.sum("mrr_amount").alias("_latest"))
    )
    labelled = account_risk_profile(accounts, subs, usage, tickets, churn).select("account_id", "risk_segment")
    per_label = (
        labelled.join(latest_mrr, "account_id", "left")
        .groupBy("risk_segment")
        .agg(F.count(F.lit(1)).alias("accounts"), F.sum("_latest").alias("_latest"))
    )
    return per_label.select(
        "risk_segment",
        "accounts",
        F.coalesce(F.col("_latest").cast("double"), F.lit(0.0)).alias("latest_mrr"),
        ratio(F.col("accounts"), accounts.agg(F.count(F.lit(1))).scalar(), 2, scale=100).alias(
            "pct_of_accounts"
        ),
    ).transform(sort_small, "risk_segment")


# Reference SQL (DuckDB, tables as views by name) stating the same result,
# used by the test suite.

ACCOUNT_RISK_SEGMENTS_SQL = f"""
WITH churned AS (SELECT DISTINCT account_id FROM churn_events),
t AS ({ACCOUNT_SUPPORT_SUMMARY_SQL}),
u AS ({ACCOUNT_USAGE_SUMMARY_SQL}),
j AS (
    SELECT a.account_id, a.account_name, a.industry, a.plan_tier,
           CAST(c.account_id IS NOT NULL AS INTEGER) AS churned,
           coalesce(t.ticket_count, 0) AS ticket_count,
           t.avg_satisfaction,
           coalesce(t.escalation_count, 0) AS escalation_count,
           coalesce(u.distinct_features, 0) AS distinct_features,
           coalesce(u.total_usage_events, 0) AS total_usage_events
    FROM accounts a
    LEFT JOIN churned c ON a.account_id = c.account_id
    LEFT JOIN t ON a.account_id = t.account_id
    LEFT JOIN u ON a.account_id = u.account_id
)
SELECT *,
       CASE WHEN churned = 1 THEN 'Churned'
            WHEN ticket_count >= 5 AND distinct_features <= 3 THEN 'High Risk'
            WHEN ticket_count >= 3 OR distinct_features <= 3 THEN 'Medium Risk'
            ELSE 'Healthy' END AS risk_segment
FROM j
ORDER BY risk_segment, ticket_count DESC, account_id
"""

RISK_SEGMENT_SUMMARY_SQL = f"""
WITH risk AS ({ACCOUNT_RISK_SEGMENTS_SQL}),
paid AS (SELECT DISTINCT * FROM subscriptions WHERE is_trial = 0),
latest AS (
    SELECT account_id, sum(mrr_amount) AS amount FROM paid
    WHERE strftime(start_date, '%Y-%m') = (SELECT strftime(max(start_date), '%Y-%m') FROM paid)
    GROUP BY account_id
)
SELECT r.risk_segment, count(*) AS accounts,
       CAST(coalesce(sum(l.amount), 0) AS DOUBLE) AS latest_mrr,
       {pct_sql("count(*)", "(SELECT count(*) FROM accounts)")} AS pct_of_accounts
FROM risk r LEFT JOIN latest l ON l.account_id = r.account_id
GROUP BY r.risk_segment
ORDER BY r.risk_segment
"""


#: Days after a month end in which a churn event counts for the labels of that month.
BACKTEST_DAYS = 90


def risk_labels_by_month(
    accounts: DataFrame,
    subs: DataFrame,
    usage: DataFrame,
    tickets: DataFrame,
    churn: DataFrame,
    high_tickets: int = 5,
    medium_tickets: int = 3,
    low_features: int = 3,
) -> DataFrame:
    """The risk label that every account had at each past month end, and whether it churned soon after.

    Columns ``month, account_id, risk_segment, churned_next_90_days``: one row
    per account and month, from the month of its signup to the last month that
    ended 90 days or more before the latest churn event. The rules are those
    of :func:`account_risk_profile`, over what had happened by the month's end.

    A label only changes on a few days of an account's life: its first churn,
    the tickets that reach a limit, the first feature beyond the low ones.
    These days are found once per account and compared with every month end.
    """
    by_day = Window.partitionBy("account_id").orderBy("_day")
    ticket_days = (
        tickets.where(F.col("account_id").isNotNull())
        .dropDuplicates(["ticket_id"])
        .groupBy("account_id", utc_date(F.col("submitted_at")).alias("_day"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_so_far", F.sum("_n").over(by_day))
        .groupBy("account_id")
        .agg(
            F.min(F.when(F.col("_so_far") >= medium_tickets, F.col("_day"))).alias("_medium_day"),
            F.min(F.when(F.col("_so_far") >= high_tickets, F.col("_day"))).alias("_high_day"),
        )
    )
    feature_days = (
        usage.where(F.col("feature_name").isNotNull())
        .select("subscription_id", "feature_name", "usage_date")
        .join(paid_subscriptions(subs).where(F.col("account_id").isNotNull()), "subscription_id")
        .groupBy("account_id", "feature_name")
        .agg(F.min("usage_date").alias("_day"))
        .groupBy("account_id")
        .agg(F.get(F.array_sort(F.collect_list("_day")), F.lit(low_features)).alias("_feature_day"))
    )
    churn_days = churn.groupBy("account_id").agg(F.array_sort(F.collect_set("churn_date")).alias("_churn_days"))
    # The last month end that lies far enough back is the day before the month of the day after it.
    last_end = F.date_sub(F.trunc(F.date_sub(F.max("churn_date"), BACKTEST_DAYS - 1), "month"), 1)
    last_month = F.trunc(churn.agg(last_end).scalar(), "month")
    signup_month = F.trunc("signup_date", "month")
    months = (
        accounts.select("account_id", "signup_date")
        .dropDuplicates(["account_id"])
        .where(signup_month <= last_month)
        .join(ticket_days, "account_id", "left")
        .join(feature_days, "account_id", "left")
        .join(churn_days, "account_id", "left")
        .withColumn("_month", F.explode(F.sequence(signup_month, last_month, F.expr("INTERVAL 1 MONTH"))))
        .withColumn("_end", F.last_day("_month"))
    )

    def reached(day: str):
        return F.coalesce(F.col(day) <= F.col("_end"), F.lit(False))

    few_features = ~reached("_feature_day")
    soon = F.exists(
        "_churn_days", lambda day: (day > F.col("_end")) & (day <= F.date_add("_end", BACKTEST_DAYS))
    )
    return months.select(
        month_label(F.col("_month")).alias("month"),
        "account_id",
        F.when(F.coalesce(F.get("_churn_days", F.lit(0)) <= F.col("_end"), F.lit(False)), CHURNED)
        .when(reached("_high_day") & few_features, HIGH_RISK)
        .when(reached("_medium_day") | few_features, MEDIUM_RISK)
        .otherwise(HEALTHY)
        .alias("risk_segment"),
        F.coalesce(soon, F.lit(False)).alias("churned_next_90_days"),
    )


def risk_label_backtest(labels: DataFrame) -> DataFrame:
    """How many accounts of each past label churned in the next 90 days, from :func:`risk_labels_by_month`."""
    churned = F.col("churned_next_90_days")
    return (
        labels.groupBy("month", "risk_segment")
        .agg(F.count(F.lit(1)).alias("accounts"), F.count_if(churned).alias("churned_next_90_days"))
        .withColumn("churn_rate_pct", ratio(churned, F.col("accounts"), 2, scale=100))
        .transform(sort_small, "month", "risk_segment")
    )


RISK_LABEL_BACKTEST_SQL = f"""
WITH ends AS (
    SELECT last_day(CAST(m AS DATE)) AS d
    FROM (SELECT unnest(generate_series(
        (SELECT date_trunc('month', min(signup_date)) FROM accounts), (SELECT max(churn_date) FROM churn_events), INTERVAL 1 MONTH
    )) AS m)
    WHERE d + 90 <= (SELECT max(churn_date) FROM churn_events)
),
seen AS (SELECT account_id, d FROM (SELECT DISTINCT account_id, signup_date FROM accounts) JOIN ends ON signup_date <= d),
uses AS (
    SELECT s.account_id, u.feature_name, min(u.usage_date) AS day
    FROM feature_usage u JOIN subscriptions s USING (subscription_id) WHERE s.is_trial = 0 GROUP BY ALL
),
features AS (
    SELECT a.account_id, d, count(DISTINCT feature_name) AS n FROM seen a JOIN uses u ON u.account_id = a.account_id AND day <= d GROUP BY ALL
),
requests AS (
    SELECT a.account_id, d, count(DISTINCT ticket_id) AS n FROM seen a
    JOIN support_tickets t ON t.account_id = a.account_id AND CAST(submitted_at AS DATE) <= d GROUP BY ALL
),
exits AS (
    SELECT a.account_id, d, bool_or(churn_date <= d) AS gone, bool_or(churn_date > d AND churn_date <= d + 90) AS soon
    FROM seen a JOIN churn_events c ON c.account_id = a.account_id GROUP BY ALL
),
labelled AS (
    SELECT strftime(d, '%Y-%m') AS month, coalesce(soon, false) AS soon,
           CASE WHEN gone THEN 'Churned'
                WHEN coalesce(r.n, 0) >= 5 AND coalesce(f.n, 0) <= 3 THEN 'High Risk'
                WHEN coalesce(r.n, 0) >= 3 OR coalesce(f.n, 0) <= 3 THEN 'Medium Risk'
                ELSE 'Healthy' END AS risk_segment
    FROM seen LEFT JOIN features f USING (account_id, d) LEFT JOIN requests r USING (account_id, d)
    LEFT JOIN exits USING (account_id, d)
)
SELECT month, risk_segment, count(*) AS accounts, count(*) FILTER (WHERE soon) AS churned_next_90_days,
       {pct_sql("count(*) FILTER (WHERE soon)", "count(*)")} AS churn_rate_pct
FROM labelled GROUP BY month, risk_segment
"""
