"""The report's figures over time: as they stood at past month ends, and per cohort of new customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.expressions import month_index, month_label, ratio, sort_small, utc_date
from churnscope.operators.cohorts import dated_paid_rows
from churnscope.plans.retention import MILESTONES
from churnscope.plans.revenue import calendar_months, distinct_paid_rows, label_of_index
from churnscope.plans.sql_rounding import pct_sql

#: Days of a new customer that count as onboarding.
ONBOARDING_DAYS = 30


def _event(month: Column, measure: str, value: Column | None = None) -> Column:
    """An amount that counts towards ``measure`` from ``month`` on."""
    value = F.lit(1) if value is None else value.cast("int")
    return F.struct(month.alias("_m"), F.lit(measure).alias("_measure"), value.alias("_value"))


def month_end_scorecard(subs: DataFrame, churn: DataFrame) -> DataFrame:
    """Conversion, revenue, churn and retention as they stood at the end of every month.

    One row per month from the first to the last ``start_date``:
    ``trial_accounts`` so far and the share of them that has paid,
    ``total_mrr`` of the paid rows starting in the month, ``churned_accounts``
    so far, and for each milestone the share of accounts that paid again
    exactly so many months after their first paid month, over those that have
    reached it. Shares are NULL while no account qualifies.

    Every account adds to a figure from one month on. These months are counted
    in one aggregation and summed up over the calendar, so no past month is
    computed on its own.
    """
    month = month_index(F.col("start_date"))
    dated = subs.where(F.col("start_date").isNotNull())
    paid = F.col("is_trial") == 0
    accounts = (
        dated.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            F.min(F.when(F.col("is_trial") == 1, month)).alias("_trial"),
            F.min(F.when(paid, month)).alias("_paid"),
            F.collect_set(F.when(paid, month)).alias("_months"),
        )
    )
    trial, first = F.col("_trial"), F.col("_paid")
    converted = F.when(trial.isNotNull() & first.isNotNull(), F.greatest(trial, first))
    steps = [_event(trial, "trial"), _event(converted, "converted")]
    for k in MILESTONES:
        steps += [_event(first + k, f"due_{k}"), _event(first + k, f"kept_{k}", F.array_contains("_months", first + k))]
    span = dated.agg(F.min(month).alias("_lo"), F.max(month).alias("_hi"))
    left = (
        churn.where(F.col("account_id").isNotNull() & F.col("churn_date").isNotNull())
        .groupBy("account_id")
        .agg(F.min(month_index(F.col("churn_date"))).alias("_churn"))
        .select(_event(F.greatest(F.col("_churn"), span.select("_lo").scalar()), "churned").alias("_event"))
    )
    measures = ["trial", "converted", "churned", *(f"{kind}_{k}" for k in MILESTONES for kind in ("due", "kept"))]
    events = accounts.select(F.explode(F.array(*steps)).alias("_event")).unionByName(left).select("_event.*")
    counts = events.groupBy("_m").agg(*[F.sum(F.when(F.col("_measure") == name, F.col("_value"))).alias(name) for name in measures])
    revenue = dated.where(paid).groupBy(month.alias("_m")).agg(F.sum("mrr_amount").alias("_mrr"))
    so_far = Window.orderBy("_m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = calendar_months(span).join(counts, "_m", "left").join(revenue, "_m", "left").select(
        "_m", "_mrr", *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in measures]
    )
    return totals.select(
        label_of_index(F.col("_m")).alias("month"),
        F.col("trial").alias("trial_accounts"),
        ratio(F.col("converted"), F.col("trial"), 2, scale=100).alias("conversion_rate_pct"),
        F.coalesce(F.col("_mrr").cast("double"), F.lit(0.0)).alias("total_mrr"),
        F.col("churned").alias("churned_accounts"),
        *[ratio(F.col(f"kept_{k}"), F.col(f"due_{k}"), 1, scale=100).alias(f"m{k}_retention_pct") for k in MILESTONES],
    ).transform(sort_small, "month")


def onboarding_by_cohort(subs: DataFrame, usage: DataFrame, tickets: DataFrame) -> DataFrame:
    """What accounts did in their first 30 paid days, for those still paying 3 months later and the others.

    One row per month of the first paid start (``cohort_month``) and
    ``retained_m3``, which is NULL while the third month after it lies beyond
    the data. ``avg_features_used``, ``avg_usage_events`` and ``avg_tickets``
    are means over all accounts of the row, those without any included.

    Logs are cut to the onboarding days right after their join to the paid
    rows, and repeated logs are dropped from what is left.
    """
    paid = dated_paid_rows(distinct_paid_rows(subs))
    month = month_index(F.col("start_date"))
    accounts = paid.groupBy("account_id").agg(F.min("start_date").alias("_first"), F.collect_set(month).alias("_months"))
    third = month_index(F.col("_first")) + 3
    onboarding = F.col("_day").between(F.col("_first"), F.date_add("_first", ONBOARDING_DAYS - 1))
    firsts = accounts.select("account_id", "_first")
    used = (
        usage.select("usage_id", "subscription_id", "feature_name", "usage_count", F.col("usage_date").alias("_day"))
        .join(paid.select("subscription_id", "account_id").join(firsts, "account_id"), "subscription_id")
        .where(onboarding)
        .dropDuplicates(["usage_id"])
        .groupBy("account_id", "feature_name")
        .agg(F.sum("usage_count").alias("_events"))
        .groupBy("account_id")
        .agg(F.count("feature_name").alias("_features"), F.sum("_events").alias("_events"))
    )
    asked = (
        tickets.groupBy("account_id", utc_date(F.col("submitted_at")).alias("_day"))
        .agg(F.count(F.lit(1)).alias("_tickets"))
        .join(firsts, "account_id")
        .where(onboarding)
        .groupBy("account_id")
        .agg(F.sum("_tickets").alias("_tickets"))
    )
    observed = third <= subs.agg(F.max(month)).scalar()
    return (
        accounts.select(
            "account_id",
            month_label(F.col("_first")).alias("cohort_month"),
            F.when(observed, F.array_contains("_months", third)).alias("retained_m3"),
        )
        .join(used, "account_id", "left")
        .join(asked, "account_id", "left")
        .groupBy("cohort_month", "retained_m3")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.avg(F.coalesce("_features", F.lit(0))).alias("avg_features_used"),
            F.avg(F.coalesce("_events", F.lit(0))).alias("avg_usage_events"),
            F.avg(F.coalesce("_tickets", F.lit(0))).alias("avg_tickets"),
        )
        .transform(sort_small, "cohort_month", "retained_m3")
    )


# Reference SQL (DuckDB, tables as views by name) stating the same results, used by the test suite.


def _retention_sql(k: int) -> str:
    kept = f"count(*) FILTER (WHERE p.first + {k} <= m AND EXISTS (FROM paid q WHERE q.account_id = p.account_id AND q.m = p.first + {k}))"
    return f"(SELECT {pct_sql(kept, f'count(*) FILTER (WHERE p.first + {k} <= m)', 1)} FROM firsts p) AS m{k}_retention_pct"


MONTH_END_SCORECARD_SQL = f"""
WITH rows AS (
    SELECT *, year(start_date) * 12 + month(start_date) - 1 AS m FROM subscriptions WHERE start_date IS NOT NULL
),
paid AS (SELECT DISTINCT account_id, m FROM rows WHERE is_trial = 0 AND account_id IS NOT NULL),
firsts AS (SELECT account_id, min(m) AS first FROM paid GROUP BY 1),
trials AS (SELECT account_id, min(m) AS first FROM rows WHERE is_trial = 1 AND account_id IS NOT NULL GROUP BY 1),
months AS (SELECT unnest(generate_series((SELECT min(m) FROM rows), (SELECT max(m) FROM rows))) AS m)
SELECT printf('%04d-%02d', m // 12, m % 12 + 1) AS month,
       (SELECT count(*) FROM trials t WHERE t.first <= m) AS trial_accounts,
       (SELECT {pct_sql("count(p.account_id)", "count(*)")}
        FROM trials t LEFT JOIN firsts p ON p.account_id = t.account_id AND p.first <= m
        WHERE t.first <= m) AS conversion_rate_pct,
       (SELECT CAST(coalesce(sum(mrr_amount), 0) AS DOUBLE) FROM rows r WHERE r.m = months.m AND is_trial = 0) AS total_mrr,
       (SELECT count(DISTINCT account_id) FROM churn_events
        WHERE year(churn_date) * 12 + month(churn_date) - 1 <= m) AS churned_accounts,
       {", ".join(_retention_sql(k) for k in MILESTONES)}
FROM months
ORDER BY month
"""

ONBOARDING_BY_COHORT_SQL = """
WITH paid AS (
    SELECT DISTINCT subscription_id, account_id, start_date FROM subscriptions
    WHERE is_trial = 0 AND account_id IS NOT NULL AND start_date IS NOT NULL
),
firsts AS (SELECT account_id, min(start_date) AS first FROM paid GROUP BY 1),
logs AS (SELECT DISTINCT * FROM feature_usage),
accounts_seen AS (
    SELECT f.account_id, strftime(first, '%Y-%m') AS cohort_month,
           CASE WHEN date_trunc('month', first) + INTERVAL 3 MONTH <= (SELECT max(start_date) FROM subscriptions)
                THEN EXISTS (FROM paid p WHERE p.account_id = f.account_id
                             AND date_trunc('month', p.start_date) = date_trunc('month', first) + INTERVAL 3 MONTH)
           END AS retained_m3,
           (SELECT count(DISTINCT feature_name) FROM logs u JOIN paid p USING (subscription_id)
            WHERE p.account_id = f.account_id AND usage_date BETWEEN first AND first + 29) AS features,
           (SELECT coalesce(sum(usage_count), 0) FROM logs u JOIN paid p USING (subscription_id)
            WHERE p.account_id = f.account_id AND usage_date BETWEEN first AND first + 29) AS events,
           (SELECT count(*) FROM support_tickets t WHERE t.account_id = f.account_id
            AND CAST(submitted_at AS DATE) BETWEEN first AND first + 29) AS tickets
    FROM firsts f
)
SELECT cohort_month, retained_m3, count(*) AS accounts, avg(features) AS avg_features_used,
       avg(events) AS avg_usage_events, avg(tickets) AS avg_tickets
FROM accounts_seen GROUP BY ALL
"""
