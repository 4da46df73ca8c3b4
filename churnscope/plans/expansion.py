"""Signs of growth and of loss: features used before an account expands, seats in use, churned accounts to win back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.expressions import month_index, ratio, sort_small
from churnscope.operators.cohorts import dated_paid_rows
from churnscope.plans.revenue import distinct_paid_rows
from churnscope.plans.sql_rounding import pct_sql

#: Days before an expansion in which use of a feature counts.
DAYS_BEFORE = 90

#: Usage logs whose users one task of :func:`seat_utilization` handles.
LOGS_PER_TASK = 1 << 19

#: Characters that :func:`winback_targets` removes around a churn reason.
WHITE_SPACE = " \t\n\r"


def feature_adoption_before_expansion(usage: DataFrame, subs: DataFrame) -> DataFrame:
    """Per feature, the share of expanding accounts that used it shortly before, against all other accounts.

    An account expands in a calendar month whose paid MRR is above that of the
    month before, both positive. ``expanding_users`` used the feature on one of
    the 90 days before the first day of such a month; ``other_users`` are
    accounts that never expanded and used it at any time. The shares are
    percentages of all accounts of each kind, NULL if there are none.

    The expansion days of an account (one per calendar month at most) travel
    with its subscriptions, so the log is joined once and reduced to one row
    per account and feature in the same stage.
    """
    paid = dated_paid_rows(distinct_paid_rows(subs))
    monthly = paid.groupBy("account_id", F.trunc("start_date", "month").alias("_day")).agg(
        F.sum(F.coalesce("mrr_amount", F.lit(0))).alias("_mrr")
    )
    by_month = Window.partitionBy("account_id").orderBy("_day")
    before, before_day = F.lag("_mrr").over(by_month), F.lag("_day").over(by_month)
    expanded = (before > 0) & (F.col("_mrr") > before) & (F.add_months(before_day, 1) == F.col("_day"))
    accounts = (
        monthly.withColumn("_expansion", F.when(expanded, F.col("_day")))
        .groupBy("account_id")
        .agg(F.collect_list("_expansion").alias("_expansions"))
    )
    expanding = F.size("_expansions") > 0
    shortly_before = F.exists(
        "_expansions", lambda day: (F.col("usage_date") < day) & (F.col("usage_date") >= F.date_sub(day, DAYS_BEFORE))
    )
    owners = paid.select("subscription_id", "account_id").join(accounts, "account_id")
    return (
        usage.where(F.col("feature_name").isNotNull())
        .select("subscription_id", "feature_name", "usage_date")
        .join(owners, "subscription_id")
        .groupBy("account_id", "feature_name")
        .agg(F.bool_or(expanding).alias("_expanding"), F.bool_or(shortly_before).alias("_before"))
        .groupBy("feature_name")
        .agg(F.count_if("_before").alias("expanding_users"), F.count_if(~F.col("_expanding")).alias("other_users"))
        .select(
            "feature_name",
            "expanding_users",
            ratio(F.col("expanding_users"), accounts.agg(F.count_if(expanding)).scalar(), 2, 100).alias("expanding_pct"),
            "other_users",
            ratio(F.col("other_users"), accounts.agg(F.count_if(~expanding)).scalar(), 2, 100).alias("other_pct"),
        )
        .transform(sort_small, "feature_name")
    )


def seat_utilization(subs: DataFrame, usage: DataFrame, usage_users: DataFrame) -> DataFrame:
    """Seats in use against seats paid for, per account with a paid subscription row.

    The users of a paid row are the distinct people in ``usage_users``
    (``usage_id, user_ids``) behind its usage logs. ``seats_used`` sums them
    over the account's ``billed_periods``, so a person counts once in each;
    ``over_limit_periods`` have more users than seats. ``utilization_pct`` is
    NULL if no seats were paid for.

    The logs are counted first, so that more logs mean more tasks, not larger ones.
    """
    tasks = 1 + usage.count() // LOGS_PER_TASK
    users = (
        usage.select("usage_id", "subscription_id")
        .repartition(tasks, "usage_id")
        .join(usage_users.select("usage_id", "user_ids").repartition(tasks, "usage_id").hint("shuffle_hash"), "usage_id")
        .select("subscription_id", F.explode("user_ids").alias("_user"))
        .where(F.col("_user").isNotNull())
        .repartition(tasks, "subscription_id", "_user")
        .distinct()
        .groupBy("subscription_id")
        .agg(F.count(F.lit(1)).alias("_users"))
    )
    used = F.coalesce("_users", F.lit(0))
    return (
        distinct_paid_rows(subs)
        .where(F.col("account_id").isNotNull())
        .select("subscription_id", "account_id", "seats")
        .join(users, "subscription_id", "left")
        .groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("billed_periods"),
            F.sum("seats").alias("seats_paid"),
            F.sum(used).alias("seats_used"),
            F.count_if(used > F.col("seats")).alias("_over"),
        )
        .select(
            "account_id",
            "billed_periods",
            "seats_paid",
            "seats_used",
            ratio(F.col("seats_used"), F.col("seats_paid"), 2, scale=100).alias("utilization_pct"),
            F.col("_over").alias("over_limit_periods"),
        )
    )


def winback_targets(churn: DataFrame, subs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Churned accounts that have not come back, with the revenue that winning them back may bring.

    An account is listed if its last churn event is no reactivation and no paid
    row starts after it. ``lost_mrr`` is the MRR of its last paid start up to
    then, ``reactivation_rate_pct`` the share of reactivations among all events
    of the same ``reason`` (without case and surrounding white space), and
    ``expected_mrr`` that share of the lost MRR. Ordered by it, highest first.
    """
    events = churn.withColumn("reason", F.lower(F.btrim("reason_code", F.lit(WHITE_SPACE))))
    rates = events.groupBy(F.col("reason").alias("_reason")).agg(
        ratio(F.count_if(F.col("is_reactivation") == 1), F.count(F.lit(1)), 2, scale=100).alias("reactivation_rate_pct")
    )
    last = (
        events.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.max(F.struct("churn_date", "churn_event_id", "reason", "is_reactivation")).alias("_last"))
        .select("account_id", F.col("_last.churn_date").alias("last_churn_date"), "_last.reason", "_last.is_reactivation")
        .where(F.coalesce(F.col("is_reactivation") != 1, F.lit(True)))
    )
    paid = dated_paid_rows(distinct_paid_rows(subs)).groupBy("account_id", "start_date").agg(F.sum("mrr_amount").alias("_mrr"))
    after = F.col("start_date") > F.col("last_churn_date")
    lost = (
        last.join(paid, "account_id", "left")
        .groupBy("account_id", "last_churn_date", "reason")
        .agg(
            F.coalesce(F.bool_or(after), F.lit(False)).alias("_back"),
            F.max(F.when(~after, F.struct("start_date", "_mrr"))).alias("_paid"),
        )
        .where(~F.col("_back"))
        .withColumn("lost_mrr", F.coalesce(F.col("_paid._mrr").cast("double"), F.lit(0.0)))
    )
    return (
        lost.join(rates, F.col("reason").eqNullSafe(F.col("_reason")))
        .join(accounts.select("account_id", "account_name"), "account_id", "left")
        .select(
            "account_id",
            "account_name",
            "last_churn_date",
            "reason",
            "lost_mrr",
            "reactivation_rate_pct",
            (F.col("lost_mrr") * F.col("reactivation_rate_pct") / 100).alias("expected_mrr"),
        )
        .orderBy(F.desc("expected_mrr"), "account_id")
    )


# Reference SQL (DuckDB, tables as views by name) stating the same results, used by the test suite.

_PAID_SQL = """
SELECT DISTINCT subscription_id, account_id, start_date, mrr_amount, seats FROM subscriptions
WHERE is_trial = 0 AND account_id IS NOT NULL"""

FEATURE_ADOPTION_BEFORE_EXPANSION_SQL = f"""
WITH paid AS ({_PAID_SQL} AND start_date IS NOT NULL),
mrr AS (
    SELECT account_id, date_trunc('month', start_date) AS m, sum(coalesce(mrr_amount, 0)) AS amount FROM paid GROUP BY ALL
),
expansions AS (
    SELECT c.account_id, c.m FROM mrr c JOIN mrr p ON p.account_id = c.account_id AND p.m + INTERVAL 1 MONTH = c.m
    WHERE p.amount > 0 AND c.amount > p.amount
),
used AS (SELECT p.account_id, u.feature_name, u.usage_date FROM feature_usage u JOIN paid p USING (subscription_id)),
totals AS (
    SELECT count(DISTINCT e.account_id) AS expanding, count(DISTINCT p.account_id) - count(DISTINCT e.account_id) AS others
    FROM paid p LEFT JOIN expansions e ON e.account_id = p.account_id
),
users AS (
    SELECT feature_name,
           count(DISTINCT u.account_id) FILTER (WHERE u.usage_date < e.m AND u.usage_date >= e.m - INTERVAL 90 DAY) AS a,
           count(DISTINCT u.account_id) FILTER (WHERE e.m IS NULL) AS b
    FROM used u LEFT JOIN expansions e ON e.account_id = u.account_id
    WHERE feature_name IS NOT NULL GROUP BY 1
)
SELECT feature_name, a AS expanding_users, {pct_sql("a", "expanding")} AS expanding_pct,
       b AS other_users, {pct_sql("b", "others")} AS other_pct
FROM users, totals
"""

SEAT_UTILIZATION_SQL = f"""
WITH paid AS ({_PAID_SQL}),
people AS (SELECT usage_id, unnest(user_ids) AS person FROM usage_users),
users AS (
    SELECT subscription_id, count(DISTINCT person) AS n FROM feature_usage JOIN people USING (usage_id) GROUP BY 1
)
SELECT account_id, count(*) AS billed_periods, CAST(sum(seats) AS BIGINT) AS seats_paid,
       CAST(sum(coalesce(n, 0)) AS BIGINT) AS seats_used, {pct_sql("sum(coalesce(n, 0))", "sum(seats)")} AS utilization_pct,
       count(*) FILTER (WHERE n > seats) AS over_limit_periods
FROM paid LEFT JOIN users USING (subscription_id) GROUP BY account_id
"""

WINBACK_TARGETS_SQL = f"""
WITH paid AS ({_PAID_SQL}),
events AS (SELECT *, lower(trim(reason_code, ' ' || chr(9) || chr(10) || chr(13))) AS reason FROM churn_events),
rates AS (
    SELECT reason, {pct_sql("count(*) FILTER (WHERE is_reactivation = 1)", "count(*)")} AS rate FROM events GROUP BY 1
),
last AS (
    SELECT * FROM events
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY churn_date DESC, churn_event_id DESC) = 1
),
lost AS (
    SELECT account_id, churn_date, reason,
           coalesce((SELECT CAST(sum(mrr_amount) AS DOUBLE) FROM paid p
                     WHERE p.account_id = l.account_id AND p.start_date = (
                         SELECT max(start_date) FROM paid q WHERE q.account_id = l.account_id AND q.start_date <= l.churn_date
                     )), 0) AS lost_mrr
    FROM last l
    WHERE is_reactivation IS DISTINCT FROM 1
      AND NOT EXISTS (FROM paid p WHERE p.account_id = l.account_id AND p.start_date > l.churn_date)
)
SELECT account_id, account_name, churn_date AS last_churn_date, l.reason, lost_mrr, rate AS reactivation_rate_pct,
       lost_mrr * rate / 100 AS expected_mrr
FROM lost l JOIN rates r ON l.reason IS NOT DISTINCT FROM r.reason LEFT JOIN accounts a USING (account_id)
"""
