"""What goes with churn once time is taken into account: a monthly hazard model, and the effect of escalated tickets."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.expressions import month_index, utc_date
from churnscope.operators.cohorts import dated_paid_rows
from churnscope.sources.sinks import stored

FACTORS = ["tenure_months", "tickets", "escalations", "features", "upgrade", "downgrade"]

#: Steps of Newton's method at most, and the largest change of a coefficient at which it ends.
STEPS = 100
PRECISION = 1e-11
#: Standard errors to each side of a 95 % interval.
WIDTH = 1.96

#: Days after an escalated ticket in which a churn is counted.
WATCHED_DAYS = 90
#: Tickets from which each bucket begins.
TICKET_BUCKETS = (1, 3, 6)


def first_churn(churn: DataFrame) -> DataFrame:
    return churn.groupBy("account_id").agg(F.min("churn_date").alias("churned_on"))


def _monthly_activity(subs: DataFrame, usage: DataFrame, tickets: DataFrame) -> DataFrame:
    """``account_id``, ``month`` and the factors of every month in which an account did anything."""
    paid = dated_paid_rows(subs)
    owners = paid.select("subscription_id", "account_id").distinct()
    used = (
        usage.where("feature_name IS NOT NULL")
        .select("subscription_id", month_index(F.col("usage_date")).alias("month"), "feature_name")
        .join(owners, "subscription_id")
        .select("account_id", "month", "feature_name")
        .distinct()
    )
    opened = tickets.where("account_id IS NOT NULL").withColumn("month", month_index(utc_date(F.col("submitted_at"))))
    changes = paid.withColumn("month", month_index(F.col("start_date")))
    counts = {
        "tickets": (opened, F.count("*")),
        "escalations": (opened.where("escalation_flag = 1"), F.count("*")),
        "features": (used, F.count("*")),
        "upgrade": (changes, F.max((F.col("upgrade_flag") == 1).cast("long"))),
        "downgrade": (changes, F.max((F.col("downgrade_flag") == 1).cast("long"))),
    }
    parts = [
        rows.groupBy("account_id", "month").agg(count.alias("value")).withColumn("factor", F.lit(name))
        for name, (rows, count) in counts.items()
    ]
    values = reduce(DataFrame.unionByName, parts).groupBy("account_id", "month")
    return values.agg(*(F.coalesce(F.sum(F.when(F.col("factor") == name, F.col("value"))), F.lit(0)).alias(name) for name in counts))


def months_at_risk(subs: DataFrame, usage: DataFrame, tickets: DataFrame, churn: DataFrame) -> DataFrame:
    """How many account-months had each combination of factors, and how many ended in churn.

    Columns: the factors, ``months`` and ``churned``. An account is at risk from
    the month after its first paid one until the month of its first churn or,
    without one, of the last churn on record. Only months after some activity
    are built one by one; the others differ in tenure alone, and their number
    follows from how long accounts were at risk.
    """
    last = churn.agg(F.max("churn_date")).scalar()
    spans = (
        dated_paid_rows(subs)
        .groupBy("account_id")
        .agg(F.min(month_index(F.col("start_date"))).alias("began"))
        .join(first_churn(churn), "account_id", "left")
        .select(
            "account_id",
            "began",
            (month_index(F.coalesce("churned_on", last)) - F.col("began")).alias("span"),
            F.col("churned_on").isNotNull().alias("left"),
        )
        .where("span > 0")
    )
    spans = stored(spans, "accounts-at-risk")
    churned = F.when(F.col("left") & (F.col("tenure_months") == F.col("span")), F.col("n")).otherwise(0)
    lengths = spans.groupBy("span", "left").agg(F.count("*").alias("n"))
    every = lengths.withColumn("tenure_months", F.explode(F.expr("sequence(1L, span)"))).withColumn("churned", churned)
    active = (
        _monthly_activity(subs, usage, tickets)
        .join(spans, "account_id")
        .withColumn("tenure_months", F.col("month") + 1 - F.col("began"))
        .where("tenure_months BETWEEN 1 AND span")
        .withColumn("n", F.lit(1))
        .withColumn("churned", churned)
    )
    active = active.groupBy(*FACTORS).agg(F.sum("n").alias("months"), F.sum("churned").alias("churned"))
    active = stored(active, "active-months")
    sums = [F.sum("months").alias("months"), F.sum("churned").alias("churned")]
    quiet = every.select("tenure_months", F.col("n").alias("months"), "churned").unionByName(
        active.select("tenure_months", (-F.col("months")).alias("months"), (-F.col("churned")).alias("churned"))
    )
    quiet = quiet.groupBy("tenure_months").agg(*sums).withColumns({name: F.lit(0).cast("long") for name in FACTORS[1:]})
    return active.unionByName(quiet.select(*active.columns)).groupBy(*FACTORS).agg(*sums).where("months > 0")


def fit_hazard(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The coefficients (the intercept last) that maximise the penalised likelihood, and their standard errors.

    The penalty is half the sum of the squared coefficients. Every step of
    Newton's method is one aggregation; only its sums reach the driver.
    """
    columns = [*(F.col(name).cast("double") for name in FACTORS), F.lit(1.0)]
    size = len(columns)
    upper = [(i, j) for i in range(size) for j in range(i, size)]
    coefficients = np.zeros(size)
    best, best_value, step = coefficients, -np.inf, np.full(size, np.inf)
    for _ in range(STEPS):
        score = reduce(Column.__add__, (column * float(b) for column, b in zip(columns, coefficients)))
        chance = 1 / (1 + F.exp(-F.col("score")))
        log_likelihood = F.col("churned") * F.col("score") - F.col("months") * (
            F.greatest("score", F.lit(0.0)) + F.log1p(F.exp(-F.abs("score")))
        )
        spread = F.col("months") * chance * (1 - chance)
        sums = counts.withColumn("score", score).agg(
            F.sum(log_likelihood),
            *(F.sum((F.col("churned") - F.col("months") * chance) * column) for column in columns),
            *(F.sum(spread * columns[i] * columns[j]) for i, j in upper),
        )
        value, *rest = (x or 0.0 for x in sums.first())
        value -= coefficients @ coefficients / 2
        if value < best_value - 1e-9 * abs(best_value):
            step = step / 2  # too far: go half the way
            coefficients = best + step
            continue
        best, best_value = coefficients, value
        curvature = np.eye(size)
        for (i, j), total in zip(upper, rest[size:]):
            curvature[i, j] += total
            curvature[j, i] = curvature[i, j]
        step = np.linalg.solve(curvature, np.array(rest[:size]) - coefficients)
        if np.abs(step).max() < PRECISION:
            break
        coefficients = coefficients + step
    return best, np.sqrt(np.diag(np.linalg.inv(curvature)))


def churn_hazard_model(subs: DataFrame, usage: DataFrame, tickets: DataFrame, churn: DataFrame) -> DataFrame:
    """How much each factor multiplies the odds that an account churns in a given month, with 95 % intervals.

    The factors are those of the calendar month before, and the months since
    the first paid one. Accounts that have not churned count for as long as
    they were seen. One row per factor and for the ``intercept``.
    """
    counts = stored(months_at_risk(subs, usage, tickets, churn), "months-at-risk")
    coefficients, errors = fit_hazard(counts)
    ends = np.exp([coefficients, coefficients - WIDTH * errors, coefficients + WIDTH * errors]).T.tolist()
    rows = [(name, *values) for name, values in zip([*FACTORS, "intercept"], ends)]
    return subs.sparkSession.createDataFrame(rows, "factor string, odds_ratio double, odds_low double, odds_high double")


def _first_ticket_days(tickets: DataFrame) -> DataFrame:
    """``account_id``, the ``days`` on which it reached each ticket bucket, and ``escalated_on``."""
    dated = tickets.where("account_id IS NOT NULL").select(
        "account_id", utc_date(F.col("submitted_at")).alias("day"), "ticket_id", "escalation_flag"
    )
    place = F.row_number().over(Window.partitionBy("account_id").orderBy("day", "ticket_id"))
    first = dated.select("account_id", "day", "ticket_id").withColumn("place", place).where(F.col("place") <= max(TICKET_BUCKETS))
    reached = first.groupBy("account_id").agg(
        F.array(*(F.min(F.when(F.col("place") == n, F.col("day"))) for n in TICKET_BUCKETS)).alias("days")
    )
    escalated = dated.where("escalation_flag = 1").groupBy("account_id").agg(F.min("day").alias("escalated_on"))
    return reached.join(escalated, "account_id", "left")


def support_effect_on_churn(accounts: DataFrame, subs: DataFrame, tickets: DataFrame, churn: DataFrame) -> DataFrame:
    """Churn in the 90 days after an account's first escalated ticket, against similar accounts without one.

    A case is compared, as of that day, with the accounts that began to pay in
    the same month, have the same plan tier and as many tickets (1-2, 3-5, 6 or
    more), and have neither churned nor had an escalated ticket. Columns:
    ``plan_tier``, ``cases``, ``case_churn_pct`` and ``control_churn_pct``, the
    mean over the cases of their controls' percentage. Cases without a control
    and cases whose 90 days are not over are left out.

    Cases and controls are never paired. A control belongs to a bucket for a
    stretch of days, so how many there are on a day is a running total of the
    stretches that began and ended.
    """
    last = churn.agg(F.max("churn_date")).scalar()
    paid = dated_paid_rows(subs).groupBy("account_id").agg(F.min("start_date").alias("paid_from"))
    people = (
        accounts.select("account_id", F.lower(F.btrim("plan_tier", F.lit(" \t\n\r"))).alias("plan_tier"))
        .join(paid, "account_id")
        .join(_first_ticket_days(tickets), "account_id")
        .join(first_churn(churn), "account_id", "left")
        .withColumn("cohort", month_index(F.col("paid_from")))
    )
    people = stored(people, "accounts-with-tickets")
    group = ["plan_tier", "cohort", "bucket"]
    day = F.col("escalated_on")
    alive = (F.col("paid_from") <= day) & (F.col("churned_on").isNull() | (F.col("churned_on") > day))
    cases = (
        people.where(alive & (F.date_add(day, WATCHED_DAYS) <= last))
        .withColumn("bucket", F.size(F.filter("days", lambda reached: reached <= day)) - 1)
        .withColumn("soon", F.coalesce(F.col("churned_on") <= F.date_add(day, WATCHED_DAYS), F.lit(False)))
        .groupBy(*group, day.alias("day"))
        .agg(F.count("*").alias("cases"), F.count_if("soon").alias("case_churns"))
    )

    stretches = people.select(
        "plan_tier", "cohort", "paid_from", "churned_on", "escalated_on", "days", F.posexplode("days").alias("bucket", "reached")
    ).where("reached IS NOT NULL")
    never = F.lit("9999-01-01").cast("date")
    begin = F.greatest("reached", "paid_from")
    end = F.least(F.coalesce(F.get("days", F.col("bucket") + 1), never), F.coalesce("churned_on", never), F.coalesce("escalated_on", never))
    # On the 90 days before it churns, a control counts as one that churns.
    soon = F.when(F.col("churned_on").isNotNull(), F.greatest(begin, F.date_sub("churned_on", WATCHED_DAYS)))
    changes = F.array(
        *(
            F.struct(F.when(begin < end, at).alias("day"), F.lit(controls).alias("controls"), F.lit(churns).alias("control_churns"))
            for at, controls, churns in (
                (begin, 1, 0), (end, -1, 0), (F.when(soon < end, soon), 0, 1), (F.when(soon < end, end), 0, -1)
            )
        )
    )
    changes = stretches.select(*group, F.explode(changes).alias("change")).select(*group, "change.*").where("day IS NOT NULL")
    changes = changes.groupBy(*group, "day").agg(F.sum("controls").alias("controls"), F.sum("control_churns").alias("control_churns"))

    until = Window.partitionBy(*group).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    timeline = changes.unionByName(cases, allowMissingColumns=True).groupBy(*group, "day").agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("controls", "control_churns", "cases", "case_churns"))
    )
    timeline = timeline.withColumns({name: F.sum(name).over(until) for name in ("controls", "control_churns")})
    compared = timeline.where("cases > 0 AND controls > 0").groupBy("plan_tier")
    n = F.sum("cases")
    return compared.agg(
        n.alias("cases"),
        (100 * F.sum("case_churns") / n).alias("case_churn_pct"),
        (F.sum(100 * F.col("cases") * F.col("control_churns") / F.col("controls")) / n).alias("control_churn_pct"),
    )


# Reference SQL (DuckDB, tables as views by name): every case with each of its controls.
SUPPORT_EFFECT_SQL = """
WITH opened AS (
    SELECT account_id, CAST(submitted_at AT TIME ZONE 'UTC' AS DATE) AS day, escalation_flag FROM support_tickets
),
candidates AS (
    SELECT a.account_id, lower(trim(a.plan_tier, chr(9) || chr(10) || chr(13) || ' ')) AS plan_tier, min(s.start_date) AS paid_from,
           (SELECT min(churn_date) FROM churn_events c WHERE c.account_id = a.account_id) AS churned_on,
           (SELECT min(day) FROM opened o WHERE o.account_id = a.account_id AND escalation_flag = 1) AS escalated_on
    FROM accounts a JOIN subscriptions s ON s.account_id = a.account_id AND s.is_trial = 0 AND s.start_date IS NOT NULL
    GROUP BY ALL
),
cases AS (
    SELECT *, escalated_on AS d FROM candidates
    WHERE paid_from <= escalated_on AND (churned_on IS NULL OR churned_on > escalated_on)
      AND escalated_on + 90 <= (SELECT max(churn_date) FROM churn_events)
),
sized AS (
    SELECT d, account_id, CASE WHEN n >= 6 THEN 3 WHEN n >= 3 THEN 2 ELSE 1 END AS size
    FROM (
        SELECT d, account_id, count(*) AS n FROM (SELECT DISTINCT d FROM cases) JOIN opened ON day <= d GROUP BY ALL
    )
),
pairs AS (
    SELECT c.account_id, c.plan_tier, coalesce(c.churned_on <= c.d + 90, false) AS case_left,
           avg(CASE WHEN o.churned_on <= c.d + 90 THEN 100.0 ELSE 0 END) AS control_pct
    FROM cases c
    JOIN sized cs ON cs.d = c.d AND cs.account_id = c.account_id
    JOIN candidates o ON o.plan_tier IS NOT DISTINCT FROM c.plan_tier AND o.paid_from <= c.d
     AND date_trunc('month', o.paid_from) = date_trunc('month', c.paid_from)
     AND (o.churned_on IS NULL OR o.churned_on > c.d) AND (o.escalated_on IS NULL OR o.escalated_on > c.d)
    JOIN sized os ON os.d = c.d AND os.account_id = o.account_id AND os.size = cs.size
    GROUP BY ALL
)
SELECT plan_tier, count(*) AS cases, avg(CASE WHEN case_left THEN 100.0 ELSE 0 END) AS case_churn_pct,
       avg(control_pct) AS control_churn_pct
FROM pairs GROUP BY plan_tier
"""
