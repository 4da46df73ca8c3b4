"""Trial-to-paid conversion: rates, speed and their distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions.expressions import month_label, ratio, sort_small
from churnscope.operators.conversion import TRIAL_NEXT_PAID_SQL, account_conversion_status, trial_next_paid
from churnscope.operators.quantiles import nearest_rank
from churnscope.plans.sql_rounding import pct_sql, round_ratio_sql

PERCENTILES = (50, 75, 90, 99)


def trial_conversion_overall(subs: DataFrame) -> DataFrame:
    """One row: trial accounts, how many also paid, how many did not, and the rate.

    A trial account has any ``is_trial = 1`` row; it converted if it has any
    ``is_trial = 0`` row, before or after the trial. Accounts that only paid
    are not counted. The rate is NULL when there are no trial accounts.
    """
    return (
        account_conversion_status(subs)
        .where(F.col("had_trial"))
        .agg(
            F.count(F.lit(1)).alias("total_trial_accounts"),
            F.count_if(F.col("has_paid")).alias("converted_accounts"),
        )
        .select(
            "total_trial_accounts",
            "converted_accounts",
            (F.col("total_trial_accounts") - F.col("converted_accounts")).alias("unconverted_accounts"),
            ratio(F.col("converted_accounts"), F.col("total_trial_accounts"), 2, scale=100).alias(
                "conversion_rate_pct"
            ),
        )
    )


def trial_conversion_by(accounts: DataFrame, subs: DataFrame, by: str) -> DataFrame:
    """Trial conversion per value of an ``accounts`` column, as stored.

    Columns ``by, had_trial, converted, trial_conversion_rate_pct``. Trial
    accounts missing from ``accounts`` are left out; values without a trial
    account do not appear. Ordered by rate descending, then ``by``.
    """
    trials = account_conversion_status(subs).where(F.col("had_trial"))
    return (
        accounts.select("account_id", by)
        .join(trials, "account_id", "inner")
        .groupBy(by)
        .agg(
            F.count(F.lit(1)).alias("had_trial"),
            F.count_if(F.col("has_paid")).alias("converted"),
        )
        .withColumn(
            "trial_conversion_rate_pct", ratio(F.col("converted"), F.col("had_trial"), 2, scale=100)
        )
        .transform(sort_small, F.col("trial_conversion_rate_pct").desc(), F.col(by).asc())
    )


def trial_conversion_by_source(accounts: DataFrame, subs: DataFrame) -> DataFrame:
    """Trial conversion per ``referral_source``."""
    return trial_conversion_by(accounts, subs, "referral_source")


def trial_conversion_by_industry(accounts: DataFrame, subs: DataFrame) -> DataFrame:
    """Trial conversion per ``industry``."""
    return trial_conversion_by(accounts, subs, "industry")


def days_to_convert(subs: DataFrame) -> DataFrame:
    """One row: mean (1 decimal), min and max days from a trial start to the next paid start.

    The unit is a distinct (account, trial date); see
    :func:`churnscope.operators.trial_next_paid`. All NULL when nothing matches.
    """
    return trial_next_paid(subs).agg(
        ratio(F.sum("diff_days"), F.count("diff_days"), 1).alias("avg_days_to_convert"),
        F.min("diff_days").alias("min_days"),
        F.max("diff_days").alias("max_days"),
    )


def conversion_by_trial_month(subs: DataFrame) -> DataFrame:
    """Trial accounts and conversion grouped by the month of each account's first dated trial.

    Columns ``trial_month, trial_accounts, converted_accounts,
    conversion_rate_pct``, ordered by month. Trial accounts whose trial rows
    all lack a date are left out.
    """
    per_account = (
        subs.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            F.min(F.when(F.col("is_trial") == 1, F.col("start_date"))).alias("_first_trial"),
            (F.count_if(F.col("is_trial") == 0) > 0).alias("_paid"),
        )
        .where(F.col("_first_trial").isNotNull())
    )
    return (
        per_account.groupBy(month_label(F.col("_first_trial")).alias("trial_month"))
        .agg(
            F.count(F.lit(1)).alias("trial_accounts"),
            F.count_if(F.col("_paid")).alias("converted_accounts"),
        )
        .withColumn(
            "conversion_rate_pct",
            ratio(F.col("converted_accounts"), F.col("trial_accounts"), 2, scale=100),
        )
        .transform(sort_small, "trial_month")
    )


def days_to_convert_percentiles(
    subs: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Exact nearest-rank percentiles of the days to convert.

    One row per whole percent ``p``: ``percentile`` (``p`` as a double) and
    ``days``, the diff at rank ``ceil(p * n / 100)`` of the ``n`` sorted diffs.
    No rows when nothing converts.

    Exact without sorting every unit; see
    :func:`churnscope.operators.quantiles.nearest_rank`.
    """
    hits = nearest_rank(trial_next_paid(subs), "diff_days", percentiles)
    return hits.select(F.col("_p").cast("double").alias("percentile"), F.col("diff_days").alias("days")).transform(
        sort_small, "percentile"
    )



def days_to_convert_quantiles_approx(
    subs: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of the days to convert for very large histories.

    Uses Spark's mergeable quantile summaries (``percentile_approx``): each
    partition builds a summary and only the summaries are merged, so the
    diffs are never sorted or gathered. The rank error is at most
    ``n / accuracy``.
    """
    fractions = [p / 100 for p in percentiles]
    summary = trial_next_paid(subs).agg(
        F.percentile_approx("diff_days", fractions, accuracy).alias("_days"),
        F.count(F.lit(1)).alias("_n"),
    )
    wanted = F.array(*[F.lit(float(p)) for p in percentiles])
    return (
        summary.where(F.col("_n") > 0)
        .select(F.posexplode(wanted).alias("_i", "percentile"), "_days")
        .select("percentile", F.element_at("_days", F.col("_i") + 1).cast("long").alias("days"))
        .transform(sort_small, "percentile")
    )


# Reference SQL (DuckDB, tables as views by name) stating the same results,
# used by the test suite.

DAYS_TO_CONVERT_SQL = f"""
WITH matched AS ({TRIAL_NEXT_PAID_SQL})
SELECT {round_ratio_sql("sum(diff_days)", "count(diff_days)", 1)} AS avg_days_to_convert,
       CAST(min(diff_days) AS BIGINT) AS min_days,
       CAST(max(diff_days) AS BIGINT) AS max_days
FROM matched
"""

CONVERSION_BY_TRIAL_MONTH_SQL = f"""
WITH per_account AS (
    SELECT account_id,
           min(start_date) FILTER (WHERE is_trial = 1) AS first_trial,
           count(*) FILTER (WHERE is_trial = 0) > 0 AS converted
    FROM subscriptions
    WHERE account_id IS NOT NULL
    GROUP BY account_id
)
SELECT strftime(first_trial, '%Y-%m') AS trial_month,
       count(*) AS trial_accounts,
       count(*) FILTER (WHERE converted) AS converted_accounts,
       {pct_sql("count(*) FILTER (WHERE converted)", "count(*)")} AS conversion_rate_pct
FROM per_account
WHERE first_trial IS NOT NULL
GROUP BY trial_month
ORDER BY trial_month
"""

DAYS_TO_CONVERT_PERCENTILES_SQL = f"""
WITH matched AS ({TRIAL_NEXT_PAID_SQL}),
ranked AS (
    SELECT diff_days, row_number() OVER (ORDER BY diff_days) AS rank_no,
           count(*) OVER () AS n
    FROM matched
),
wanted AS (SELECT unnest([50, 75, 90, 99]) AS p)
SELECT CAST(w.p AS DOUBLE) AS percentile, CAST(r.diff_days AS BIGINT) AS days
FROM wanted w JOIN ranked r ON r.rank_no = (w.p * r.n + 99) // 100
ORDER BY percentile
"""
