"""Cohort retention of paying accounts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.expressions import month_index, month_label, ratio, sort_small
from churnscope.operators.cohorts import dated_paid_rows
from churnscope.plans.revenue import distinct_paid_rows
from churnscope.plans.sql_rounding import money_mean_sql

MILESTONES = (1, 3, 6, 12)


def _cohort_grid(subs: DataFrame, milestones: Sequence[int]) -> DataFrame:
    # One row per account: its first paid date and the set of month indexes
    # in which it has a paid row. The set is bounded by the number of calendar
    # months the data spans, not by how many rows the account has, and is
    # merged map-side, so no account's rows are ever gathered in one place.
    per_account = (
        dated_paid_rows(subs)
        .groupBy("account_id")
        .agg(
            F.min("start_date").alias("_first"),
            F.collect_set(month_index(F.col("start_date"))).alias("_months"),
        )
    )
    first_index = month_index(F.col("_first"))
    flags = [
        F.array_contains("_months", first_index + F.lit(k)).alias(f"_at_{k}") for k in milestones
    ]
    return (
        per_account.select(month_label(F.col("_first")).alias("cohort_month"), *flags)
        .groupBy("cohort_month")
        .agg(
            F.count(F.lit(1)).alias("cohort_size"),
            *[F.count_if(F.col(f"_at_{k}")).alias(f"retained_m{k}") for k in milestones],
        )
    )


def cohort_retention(subs: DataFrame, milestones: Sequence[int] = MILESTONES) -> DataFrame:
    """Cohorts by first paid month with accounts retained at each milestone.

    ``retained_mK`` counts cohort accounts with a paid row starting exactly K
    calendar months after the cohort month (so it can rise with K); 0 when
    none, including milestones not reached yet. Percentages have 1 decimal.
    Ordered by cohort month.
    """
    grid = _cohort_grid(subs, milestones)
    return grid.select(
        "cohort_month",
        "cohort_size",
        *[f"retained_m{k}" for k in milestones],
        *[
            ratio(F.col(f"retained_m{k}"), F.col("cohort_size"), 1, scale=100).alias(
                f"m{k}_retention_pct"
            )
            for k in milestones
        ],
    ).transform(sort_small, "cohort_month")


def cohort_retention_observed(
    subs: DataFrame, milestones: Sequence[int] = MILESTONES, as_of: date | None = None
) -> DataFrame:
    """:func:`cohort_retention` with milestones not yet observable shown as NULL.

    The as-of month is that of the latest start date of any subscription row;
    a milestone K whose month (cohort month + K) is after it gets NULL count
    and rate instead of 0. The as-of month is a scalar subquery, computed once.

    With ``as_of`` the grid is the one of that date's month: rows that start
    in a later month are left out, and so are their cohorts.
    """
    if as_of is None:
        asof = subs.agg(month_index(F.max("start_date"))).scalar()
    else:
        asof = month_index(F.lit(as_of))
        subs = subs.where(month_index(F.col("start_date")) <= asof)
    grid = cohort_retention(subs, milestones)
    cohort_index = month_index(F.to_date(F.col("cohort_month"), "yyyy-MM"))

    def observed(name: str, k: int):
        return F.when(cohort_index + F.lit(k) <= asof, F.col(name)).alias(name)

    return grid.select(
        "cohort_month",
        "cohort_size",
        *[observed(f"retained_m{k}", k) for k in milestones],
        *[observed(f"m{k}_retention_pct", k) for k in milestones],
    ).transform(sort_small, "cohort_month")


def cohort_lifetime_value(subs: DataFrame, milestones: Sequence[int] = MILESTONES) -> DataFrame:
    """Paid MRR accumulated per account of each cohort by months after the cohort month.

    Over distinct paid rows with an account and a start date (a missing
    amount counts as 0), an account's cohort is the month of its first paid
    start. For each milestone ``k``, ``ltv_month_k`` is the sum of the
    cohort's amounts on rows starting at most ``k`` calendar months after
    each account's first paid start, over the cohort's accounts, rounded half
    away from zero to 2 decimals; NULL while ``cohort month + k`` lies after
    the latest paid start month, since the milestone is not observable yet.
    Columns ``cohort_month, accounts, ltv_month_<k>...``, ordered by cohort.

    Rows are summed per account and month first, which combines map-side. So
    what is then gathered per account, to find its first month, is at most one
    row for each calendar month, however many rows the account has.
    """
    rows = distinct_paid_rows(subs).where(F.col("account_id").isNotNull() & F.col("start_date").isNotNull())
    last_month = dated_paid_rows(subs).agg(F.max(month_index(F.col("start_date")))).scalar()
    amount = F.coalesce(F.col("mrr_amount"), F.lit(0).cast("decimal(18,2)"))
    monthly = rows.groupBy("account_id", month_index(F.col("start_date")).alias("_month")).agg(
        F.sum(amount).alias("_amount")
    )
    offset = F.col("_month") - F.col("_cohort")
    per_account = (
        monthly.withColumn("_cohort", F.min("_month").over(Window.partitionBy("account_id")))
        .groupBy("account_id", "_cohort")
        .agg(*[F.sum(F.when(offset <= k, F.col("_amount"))).alias(f"_upto_{k}") for k in milestones])
    )
    per_cohort = per_account.groupBy("_cohort").agg(
        F.count(F.lit(1)).alias("accounts"), *[F.sum(f"_upto_{k}").alias(f"_sum_{k}") for k in milestones]
    )
    return per_cohort.select(
        month_label(F.make_date((F.col("_cohort") / 12).cast("int"), (F.col("_cohort") % 12 + 1).cast("int"), F.lit(1))).alias(
            "cohort_month"
        ),
        "accounts",
        *[
            F.when(F.col("_cohort") + k <= last_month, ratio(F.col(f"_sum_{k}"), F.col("accounts"), 2)).alias(
                f"ltv_month_{k}"
            )
            for k in milestones
        ],
    ).transform(sort_small, "cohort_month")


def churn_survival_curve(subs: DataFrame, churn: DataFrame) -> DataFrame:
    """Share of paying accounts not yet churned, by months since their first paid month.

    Kaplan-Meier over paid accounts: an account's clock starts at its first
    paid month (paid rows with an account and a start date) and stops at the
    month of its first churn event in or after that month, or, for accounts
    without one, is censored at the data end (the latest month of any paid
    ``start_date`` or ``churn_date``). For each offset ``t`` from 0 to the
    longest clock: ``at_risk`` accounts whose clock reaches ``t``,
    ``churned`` and ``censored`` accounts whose clock stops at ``t``, and
    ``survival`` the running product of ``1 - churned / at_risk``.

    Accounts are reduced to one clock each by an aggregation on
    ``account_id``; the running sums and product run over one row per month
    offset, a domain bounded by the length of the history.
    """
    paid = subs.where(
        (F.col("is_trial") == 0) & F.col("account_id").isNotNull() & F.col("start_date").isNotNull()
    )
    data_end = F.greatest(
        subs.where(F.col("is_trial") == 0).agg(F.max(month_index(F.col("start_date")))).scalar(),
        churn.agg(F.max(month_index(F.col("churn_date")))).scalar(),
    )
    first = paid.groupBy("account_id").agg(F.min(month_index(F.col("start_date"))).alias("_first"))
    churn_months = churn.where(F.col("account_id").isNotNull() & F.col("churn_date").isNotNull()).select(
        "account_id", month_index(F.col("churn_date")).alias("_c")
    )
    clocks = (
        first.join(churn_months, "account_id", "left")
        .groupBy("account_id", "_first")
        .agg(F.min(F.when(F.col("_c") >= F.col("_first"), F.col("_c"))).alias("_c"))
        .select(
            (F.coalesce(F.col("_c"), data_end) - F.col("_first")).alias("_t"),
            F.col("_c").isNotNull().alias("_event"),
        )
    )
    stops = clocks.groupBy("_t").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("_event")).alias("churned"),
        F.count_if(~F.col("_event")).alias("censored"),
    )
    offsets = stops.agg(F.max("_t").alias("_hi")).select(F.explode(F.sequence(F.lit(0), F.col("_hi"))).alias("_t"))
    later = Window.orderBy("_t").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = Window.orderBy("_t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    grid = (
        offsets.join(stops, "_t", "left")
        .select(
            "_t",
            F.coalesce(F.col("_n"), F.lit(0)).alias("_n"),
            F.coalesce(F.col("churned"), F.lit(0)).alias("churned"),
            F.coalesce(F.col("censored"), F.lit(0)).alias("censored"),
        )
        .withColumn("at_risk", F.sum("_n").over(later))
    )
    return (
        grid.withColumn("_factor", 1.0 - F.col("churned") / F.col("at_risk"))
        .select(
            F.col("_t").cast("int").alias("months_since_first_paid"),
            F.col("at_risk").cast("long").alias("at_risk"),
            F.col("churned").cast("long").alias("churned"),
            F.col("censored").cast("long").alias("censored"),
            F.product("_factor").over(so_far).alias("survival"),
        )
        .transform(sort_small, "months_since_first_paid")
    )


CHURN_SURVIVAL_CURVE_SQL = """
WITH first_paid AS (
    SELECT account_id, min(year(start_date) * 12 + month(start_date) - 1) AS f
    FROM subscriptions
    WHERE is_trial = 0 AND account_id IS NOT NULL AND start_date IS NOT NULL
    GROUP BY 1
),
bounds AS (
    SELECT (SELECT max(year(start_date) * 12 + month(start_date) - 1) FROM subscriptions WHERE is_trial = 0) AS p,
           (SELECT max(year(churn_date) * 12 + month(churn_date) - 1) FROM churn_events) AS c
),
data_end AS (SELECT CASE WHEN p IS NULL THEN c WHEN c IS NULL THEN p ELSE greatest(p, c) END AS e FROM bounds),
clocks AS (
    SELECT fp.account_id,
           (SELECT min(year(ce.churn_date) * 12 + month(ce.churn_date) - 1)
            FROM churn_events ce
            WHERE ce.account_id = fp.account_id
              AND year(ce.churn_date) * 12 + month(ce.churn_date) - 1 >= fp.f) AS c,
           fp.f
    FROM first_paid fp
),
durations AS (
    SELECT coalesce(c, (SELECT e FROM data_end)) - f AS t, c IS NOT NULL AS event FROM clocks
),
offsets AS (SELECT unnest(generate_series(0, (SELECT max(t) FROM durations))) AS t),
grid AS (
    SELECT o.t,
           (SELECT count(*) FROM durations d WHERE d.t >= o.t) AS at_risk,
           (SELECT count(*) FROM durations d WHERE d.t = o.t AND d.event) AS churned,
           (SELECT count(*) FROM durations d WHERE d.t = o.t AND NOT d.event) AS censored
    FROM offsets o
)
SELECT CAST(t AS INTEGER) AS months_since_first_paid, at_risk, churned, censored,
       product(1.0 - CAST(churned AS DOUBLE) / at_risk) OVER (ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS survival
FROM grid
ORDER BY t
"""

COHORT_LIFETIME_VALUE_SQL = f"""
WITH paid AS (
    SELECT DISTINCT * FROM subscriptions
    WHERE is_trial = 0 AND account_id IS NOT NULL AND start_date IS NOT NULL
),
firsts AS (SELECT account_id, min(start_date) AS f FROM paid GROUP BY 1),
rows AS (
    SELECT p.account_id, year(f.f) * 12 + month(f.f) - 1 AS ci,
           (year(p.start_date) - year(f.f)) * 12 + month(p.start_date) - month(f.f) AS off,
           coalesce(p.mrr_amount, 0) AS amt
    FROM paid p JOIN firsts f ON f.account_id = p.account_id
),
bounds AS (SELECT max(year(start_date) * 12 + month(start_date) - 1) AS lm FROM paid),
per_cohort AS (
    SELECT ci, count(DISTINCT account_id) AS n,
           sum(amt) FILTER (WHERE off <= 1) AS s1,
           sum(amt) FILTER (WHERE off <= 3) AS s3,
           sum(amt) FILTER (WHERE off <= 6) AS s6,
           sum(amt) FILTER (WHERE off <= 12) AS s12
    FROM rows GROUP BY ci
)
SELECT printf('%04d-%02d', ci // 12, ci % 12 + 1) AS cohort_month, n AS accounts,
       CASE WHEN ci + 1 <= lm THEN {money_mean_sql('s1', 'n', 2)} END AS ltv_month_1,
       CASE WHEN ci + 3 <= lm THEN {money_mean_sql('s3', 'n', 2)} END AS ltv_month_3,
       CASE WHEN ci + 6 <= lm THEN {money_mean_sql('s6', 'n', 2)} END AS ltv_month_6,
       CASE WHEN ci + 12 <= lm THEN {money_mean_sql('s12', 'n', 2)} END AS ltv_month_12
FROM per_cohort, bounds
ORDER BY cohort_month
"""
