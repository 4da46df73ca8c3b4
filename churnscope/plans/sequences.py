"""The orders in which accounts use features in their last month before they churn."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions.expressions import ratio
from churnscope.sources.sinks import stored

#: Length of each of the two compared periods, in days.
PERIOD_DAYS = 30
#: Features in the longest sequence.
LONGEST = 3


def leavers(subs: DataFrame, churn: DataFrame) -> DataFrame:
    """``account_id`` and ``left_on``: accounts whose first churn came two periods or more after their first paid start."""
    left = churn.where("account_id IS NOT NULL").groupBy("account_id").agg(F.min("churn_date").alias("left_on"))
    started = subs.where("is_trial = 0").groupBy("account_id").agg(F.min("start_date").alias("started"))
    return (
        left.join(started, "account_id")
        .where(F.date_diff("left_on", "started") >= 2 * PERIOD_DAYS)
        .select("account_id", "left_on")
    )


def usage_before_leaving(usage: DataFrame, subs: DataFrame, left: DataFrame) -> DataFrame:
    """One row per leaver and period (0 the last one, 1 the one before) with its ``uses``: each feature and its days.

    The days of a feature are gathered before the shuffle, so a busy account
    sends at most one period's days per feature from each task.
    """
    paid = subs.where("is_trial = 0").select("subscription_id", "account_id").distinct().join(left, "account_id")
    days_before = F.date_diff("left_on", "usage_date")
    return (
        usage.where("feature_name IS NOT NULL")
        .select("subscription_id", "usage_date", F.lower(F.btrim("feature_name", F.lit(" \t\n\r"))).alias("feature"))
        .join(paid, "subscription_id")
        .where(days_before.between(1, 2 * PERIOD_DAYS))
        .groupBy("account_id", (days_before > PERIOD_DAYS).cast("int").alias("period"), "feature")
        .agg(F.collect_set("usage_date").alias("days"))
        .groupBy("account_id", "period")
        .agg(F.collect_list(F.struct("feature", "days")).alias("uses"))
    )


def _extended(followed: DataFrame) -> DataFrame:
    """Every followed sequence with one more feature, and the earliest day on which the longer one is complete."""
    next_uses = F.transform(
        "uses",
        lambda use: F.struct(
            F.concat_ws(" > ", F.col("sequence"), use["feature"]).alias("sequence"),
            F.array_min(F.filter(use["days"], lambda day: F.col("ended").isNull() | (day > F.col("ended")))).alias("ended"),
        ),
    )
    return followed.select(
        "period", "uses", F.inline(F.filter(next_uses, lambda use: use["ended"].isNotNull()))
    )


def feature_sequences_before_churn(
    usage: DataFrame, subs: DataFrame, churn: DataFrame, min_pct: int = 5
) -> DataFrame:
    """Sequences of two or three features that at least ``min_pct`` percent of the leavers follow in their last 30 days.

    Columns: ``sequence``, ``last_accounts``, ``last_pct``, ``prior_accounts``
    and ``prior_pct``, where the prior period is the 30 days before. An account
    follows a sequence if it used the features in that order on ever later
    days, with any other use between.

    Sequences grow by one feature at a time. Only the earliest day on which an
    account completes a sequence matters for what can follow, and only common
    sequences are extended, since none is more common than its beginning.
    """
    left = stored(leavers(subs, churn), "leavers")
    n = left.count()
    histories = stored(usage_before_leaving(usage, subs, left), "usage-before-leaving")
    followed = histories.select(
        "period", "uses", F.lit(None).cast("string").alias("sequence"), F.lit(None).cast("date").alias("ended")
    )
    found = []
    for _ in range(LONGEST):
        followed = _extended(followed)
        counts = followed.groupBy("sequence").agg(
            F.count_if(F.col("period") == 0).alias("last_accounts"), F.count_if(F.col("period") == 1).alias("prior_accounts")
        )
        common = stored(counts.where((F.col("last_accounts") > 0) & (F.col("last_accounts") * 100 >= min_pct * n)), "sequences")
        followed = followed.join(common.select("sequence"), "sequence", "left_semi")
        found.append(common)
    longer = found[1]
    for common in found[2:]:
        longer = longer.unionByName(common)
    return longer.select(
        "sequence",
        "last_accounts",
        ratio(F.col("last_accounts"), F.lit(n), 2, scale=100).alias("last_pct"),
        "prior_accounts",
        ratio(F.col("prior_accounts"), F.lit(n), 2, scale=100).alias("prior_pct"),
    ).orderBy(F.desc("last_accounts"), "sequence")


# Reference SQL (DuckDB, tables as views by name) stating the same result by
# joining the days of use, used by the test suite.

FEATURE_SEQUENCES_SQL = """
WITH gone AS (
    SELECT account_id, min(churn_date) AS left_on FROM churn_events GROUP BY account_id
), leaver AS (
    SELECT account_id, left_on FROM gone
    WHERE EXISTS (
        SELECT 1 FROM subscriptions s
        WHERE s.account_id = gone.account_id AND s.is_trial = 0 AND s.start_date <= left_on - 60
    )
), used AS (
    SELECT DISTINCT account_id, left_on - usage_date <= 30 AS is_last, usage_date AS day,
           lower(trim(feature_name, chr(32) || chr(9) || chr(10) || chr(13))) AS name
    FROM feature_usage JOIN subscriptions USING (subscription_id) JOIN leaver USING (account_id)
    WHERE is_trial = 0 AND feature_name IS NOT NULL AND left_on - usage_date BETWEEN 1 AND 60
), followed AS (
    SELECT DISTINCT a.account_id, a.is_last, a.name || ' > ' || b.name AS sequence
    FROM used a JOIN used b ON a.account_id = b.account_id AND a.is_last = b.is_last AND a.day < b.day
    UNION ALL
    SELECT DISTINCT a.account_id, a.is_last, a.name || ' > ' || b.name || ' > ' || c.name
    FROM used a JOIN used b ON a.account_id = b.account_id AND a.is_last = b.is_last AND a.day < b.day
    JOIN used c ON b.account_id = c.account_id AND b.is_last = c.is_last AND b.day < c.day
), counted AS (
    SELECT sequence, count(*) FILTER (is_last) AS last_accounts, count(*) FILTER (NOT is_last) AS prior_accounts,
           (SELECT count(*) FROM leaver) AS n
    FROM followed GROUP BY sequence
)
SELECT sequence, last_accounts, round(100.0 * last_accounts / n, 2)::DOUBLE AS last_pct,
       prior_accounts, round(100.0 * prior_accounts / n, 2)::DOUBLE AS prior_pct
FROM counted WHERE last_accounts * 100 >= 5 * n AND last_accounts > 0
"""
