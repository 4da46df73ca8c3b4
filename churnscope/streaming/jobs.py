"""Incrementally maintained results, fed by streams of the raw tables.

Each function takes a streaming DataFrame and a state folder, runs the query
until the available input is consumed (or keeps it running), and returns the
current result as a batch DataFrame over what is stored. Running a job again
over the same input adds nothing: the checkpoint remembers consumed files and
the de-duplication state remembers seen keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.expressions import month_label, ratio, sort_small
from churnscope.streaming.rollup import checkpoint_path, read_partials, run_to_end, start_rollup, state_on_disk

HOUR = 3600
DAY = 86400


def _day_start_seconds(date_col, days_after: int = 0):
    return (F.unix_date(date_col).cast("long") + days_after) * DAY


def store_distinct_usage(usage_stream: DataFrame, out_dir: str, available_now: bool = True) -> DataFrame:
    """Append every usage log once to the Parquet table at ``<out_dir>/usage``.

    Re-deliveries repeat a ``usage_id`` and may arrive in any later batch; the
    streaming de-duplication state remembers every id seen, and the file sink
    commits each batch's files atomically through its log, so a restart
    neither loses nor repeats rows. Returns the stored table.
    """
    spark = usage_stream.sparkSession
    table = f"{out_dir.rstrip('/')}/usage"
    query = (
        usage_stream.dropDuplicates(["usage_id"])
        .writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint_path(out_dir))
        .outputMode("append")
    )
    query = query.trigger(availableNow=True) if available_now else query
    with state_on_disk(spark):
        started = query.start()
    run_to_end(started)
    return spark.read.parquet(table)


def maintain_feature_usage_daily(usage_stream: DataFrame, state_dir: str) -> DataFrame:
    """Daily usage totals per (usage_date, feature_name), late logs included.

    Re-delivered logs count once. Each batch is stored as partial sums per
    (day, feature, subscription), so late logs simply add to their day, and
    the distinct subscription count stays exact.
    """
    measures = ["usage_count", "error_count", "usage_duration_secs"]
    run_to_end(
        start_rollup(
            usage_stream.select("usage_id", "usage_date", "feature_name", "subscription_id", *measures),
            ["usage_date", "feature_name", "subscription_id"],
            [
                F.count(F.lit(1)).alias("log_rows"),
                F.sum("usage_count").alias("total_usage"),
                F.sum("error_count").alias("total_errors"),
                F.sum("usage_duration_secs").alias("total_duration_secs"),
            ],
            state_dir,
            dedupe_key="usage_id",
        )
    )
    partial = read_partials(usage_stream.sparkSession, state_dir)
    per_subscription = partial.groupBy("usage_date", "feature_name", "subscription_id").agg(
        F.sum("log_rows").alias("log_rows"),
        F.sum("total_usage").alias("total_usage"),
        F.sum("total_errors").alias("total_errors"),
        F.sum("total_duration_secs").alias("total_duration_secs"),
    )
    return per_subscription.groupBy("usage_date", "feature_name").agg(
        F.sum("log_rows").cast("long").alias("log_rows"),
        F.sum("total_usage").cast("long").alias("total_usage"),
        F.coalesce(F.sum("total_errors"), F.lit(0)).cast("long").alias("total_errors"),
        F.count("subscription_id").alias("active_subscriptions"),
        F.coalesce(F.sum("total_duration_secs"), F.lit(0)).cast("long").alias("total_duration_secs"),
    )


def maintain_usage_daily_cutoff(usage_stream: DataFrame, state_dir: str, close_after_days: int = 7) -> DataFrame:
    """Daily totals that close ``close_after_days`` days after the day ends.

    A log counts only if it arrives before 00:00 UTC of ``usage_date`` plus
    ``close_after_days + 1`` days; later logs are dropped and counted per
    (day, feature) in the side table ``dropped``. A day is reported once it is
    closed, that is once the stream has seen a log ingested at or after its
    cutoff, so its totals never change afterwards.
    """
    cutoff = _day_start_seconds(F.col("usage_date"), close_after_days + 1)
    on_time = F.unix_seconds("ingested_at") < cutoff

    def dropped(partial: DataFrame) -> DataFrame:
        late = partial.where(~F.col("_on_time"))
        return late.select("usage_date", "feature_name", F.col("log_rows").alias("dropped_rows"))

    def progress(partial: DataFrame) -> DataFrame:
        return partial.agg(F.max("max_ingested_at").alias("max_ingested_at"))

    run_to_end(
        start_rollup(
            usage_stream.select("usage_id", "usage_date", "feature_name", "usage_count", "ingested_at"),
            ["usage_date", "feature_name", on_time.alias("_on_time")],
            [
                F.count(F.lit(1)).alias("log_rows"),
                F.sum("usage_count").alias("total_usage"),
                F.max("ingested_at").alias("max_ingested_at"),
            ],
            state_dir,
            dedupe_key="usage_id",
            side_outputs={"dropped": dropped, "progress": progress},
        )
    )
    spark = usage_stream.sparkSession
    seen_until = read_partials(spark, state_dir, "progress").agg(F.max("max_ingested_at")).scalar()
    closed = F.unix_seconds(F.lit(seen_until)) >= cutoff
    return (
        read_partials(spark, state_dir)
        .where(F.col("_on_time"))
        .groupBy("usage_date", "feature_name")
        .agg(
            F.sum("log_rows").cast("long").alias("log_rows"),
            F.sum("total_usage").cast("long").alias("total_usage"),
        )
        .where(closed)
    )


def dropped_late_usage(spark: SparkSession, state_dir: str) -> DataFrame:
    """Logs dropped by :func:`maintain_usage_daily_cutoff` per (usage_date, feature_name)."""
    return (
        read_partials(spark, state_dir, "dropped")
        .groupBy("usage_date", "feature_name")
        .agg(F.sum("dropped_rows").cast("long").alias("dropped_rows"))
    )


def maintain_arrival_delay(usage_stream: DataFrame, state_dir: str) -> DataFrame:
    """Per usage day: logs, logs arriving two or more days after the day, and the worst delay.

    The delay is whole hours (rounded down) from 00:00 UTC of the day after
    ``usage_date`` to ``ingested_at``; negative means on time.
    """
    delay_hours = F.floor(
        (F.unix_seconds("ingested_at") - _day_start_seconds(F.col("usage_date"), 1)) / HOUR
    ).cast("long")
    late = F.unix_seconds("ingested_at") >= _day_start_seconds(F.col("usage_date"), 2)
    run_to_end(
        start_rollup(
            usage_stream,
            ["usage_date"],
            [
                F.count(F.lit(1)).alias("log_rows"),
                F.count_if(late).alias("late_rows"),
                F.max(delay_hours).alias("max_delay_hours"),
            ],
            state_dir,
            dedupe_key="usage_id",
        )
    )
    return (
        read_partials(usage_stream.sparkSession, state_dir)
        .groupBy("usage_date")
        .agg(
            F.sum("log_rows").cast("long").alias("log_rows"),
            F.sum("late_rows").cast("long").alias("late_rows"),
            F.max("max_delay_hours").cast("long").alias("max_delay_hours"),
        )
    )


def maintain_subscription_usage_totals(usage_stream: DataFrame, state_dir: str) -> DataFrame:
    """Running usage per subscription: logs, uses, distinct features, first and last day."""
    run_to_end(
        start_rollup(
            usage_stream.select("usage_id", "subscription_id", "feature_name", "usage_count", "usage_date"),
            ["subscription_id", "feature_name"],
            [
                F.count(F.lit(1)).alias("log_rows"),
                F.sum("usage_count").alias("total_usage"),
                F.min("usage_date").alias("first_usage_date"),
                F.max("usage_date").alias("last_usage_date"),
            ],
            state_dir,
            dedupe_key="usage_id",
        )
    )
    per_feature = (
        read_partials(usage_stream.sparkSession, state_dir)
        .groupBy("subscription_id", "feature_name")
        .agg(
            F.sum("log_rows").alias("log_rows"),
            F.sum("total_usage").alias("total_usage"),
            F.min("first_usage_date").alias("first_usage_date"),
            F.max("last_usage_date").alias("last_usage_date"),
        )
    )
    return per_feature.groupBy("subscription_id").agg(
        F.sum("log_rows").cast("long").alias("log_rows"),
        F.sum("total_usage").cast("long").alias("total_usage"),
        F.count("feature_name").alias("distinct_features"),
        F.min("first_usage_date").alias("first_usage_date"),
        F.max("last_usage_date").alias("last_usage_date"),
    )


def maintain_ticket_status(ticket_stream: DataFrame, state_dir: str) -> DataFrame:
    """Per-account ticket counts, open tickets, escalations and latest submission.

    Each batch stores the figures of the accounts it touches, and nothing of
    the others is written again.
    """
    run_to_end(
        start_rollup(
            ticket_stream.where(F.col("account_id").isNotNull()),
            ["account_id"],
            [
                F.count(F.lit(1)).alias("tickets"),
                F.count_if(F.col("closed_at").isNull()).alias("open_tickets"),
                F.count_if(F.col("escalation_flag") == 1).alias("escalations"),
                F.max("submitted_at").alias("last_submitted_at"),
            ],
            state_dir,
        )
    )
    return (
        read_partials(ticket_stream.sparkSession, state_dir)
        .groupBy("account_id")
        .agg(
            F.sum("tickets").alias("tickets"),
            F.sum("open_tickets").alias("open_tickets"),
            F.sum("escalations").alias("escalations"),
            F.max("last_submitted_at").alias("last_submitted_at"),
        )
    )


def maintain_churn_by_reason(churn_stream: DataFrame, state_dir: str) -> DataFrame:
    """Churn-by-reason figures over every churn event seen so far.

    Partial counts and refund sums per reason are stored per batch; the shares,
    means and rates are derived from their totals when read.
    """
    run_to_end(
        start_rollup(
            churn_stream,
            ["reason_code"],
            [
                F.count(F.lit(1)).alias("churn_events"),
                F.sum("refund_amount_usd").alias("_refunds"),
                F.count("refund_amount_usd").alias("_refunded"),
                F.count_if(F.col("is_reactivation") == 1).alias("_reactivated"),
            ],
            state_dir,
            dedupe_key="churn_event_id",
        )
    )
    totals = (
        read_partials(churn_stream.sparkSession, state_dir)
        .groupBy("reason_code")
        .agg(
            F.sum("churn_events").cast("long").alias("churn_events"),
            F.sum("_refunds").alias("_refunds"),
            F.sum("_refunded").alias("_refunded"),
            F.sum("_reactivated").alias("_reactivated"),
        )
        .where(F.col("churn_events") > 0)
    )
    all_events = totals.agg(F.sum("churn_events")).scalar()
    return totals.select(
        "reason_code",
        "churn_events",
        ratio(F.col("churn_events"), all_events, 2, scale=100).alias("pct_of_churns"),
        ratio(F.col("_refunds"), F.col("_refunded"), 2).alias("avg_refund_usd"),
        F.col("_refunds").cast("double").alias("total_refund_usd"),
        ratio(F.col("_reactivated"), F.col("churn_events"), 2, scale=100).alias("reactivation_rate_pct"),
    ).transform(sort_small, F.col("churn_events").desc(), F.col("reason_code").asc())


def maintain_mrr_trend(subs_stream: DataFrame, state_dir: str) -> DataFrame:
    """Monthly paid MRR and paying accounts over every subscription row seen so far.

    Partials per (month, account) keep the distinct account count exact while
    repeated rows still add their amounts, as in the batch report.
    """
    paid = subs_stream.where(F.col("is_trial") == 0).withColumn("month", month_label(F.col("start_date")))
    run_to_end(
        start_rollup(
            paid,
            ["month", "account_id"],
            [F.sum("mrr_amount").alias("_mrr"), F.count("mrr_amount").alias("_priced")],
            state_dir,
        )
    )
    per_account = (
        read_partials(subs_stream.sparkSession, state_dir)
        .groupBy("month", "account_id")
        .agg(F.sum("_mrr").alias("_mrr"), F.sum("_priced").alias("_priced"))
    )
    return (
        per_account.groupBy("month")
        .agg(
            F.count("account_id").alias("active_accounts"),
            F.sum("_mrr").alias("_mrr"),
            F.sum("_priced").alias("_priced"),
        )
        .select(
            "month",
            "active_accounts",
            F.col("_mrr").cast("double").alias("total_mrr"),
            ratio(F.col("_mrr"), F.col("_priced"), 0).alias("avg_mrr_per_account"),
        )
        .transform(sort_small, "month")
    )


# Reference SQL (DuckDB, tables as views by name) for the final results of
# the jobs whose batch counterpart has none, used by the test suite.

ARRIVAL_DELAY_SQL = """
WITH logs AS (SELECT DISTINCT * FROM feature_usage)
SELECT usage_date, count(*) AS log_rows,
       count(*) FILTER (WHERE epoch(ingested_at) >= epoch(usage_date) + 2 * 86400) AS late_rows,
       CAST(max(floor((epoch(ingested_at) - (epoch(usage_date) + 86400)) / 3600)) AS BIGINT) AS max_delay_hours
FROM logs GROUP BY usage_date
"""

SUBSCRIPTION_USAGE_TOTALS_SQL = """
WITH logs AS (SELECT DISTINCT * FROM feature_usage)
SELECT subscription_id, count(*) AS log_rows, CAST(sum(usage_count) AS BIGINT) AS total_usage,
       count(DISTINCT feature_name) AS distinct_features,
       min(usage_date) AS first_usage_date, max(usage_date) AS last_usage_date
FROM logs GROUP BY subscription_id
"""

TICKET_STATUS_SQL = """
SELECT account_id, count(*) AS tickets,
       count(*) FILTER (WHERE closed_at IS NULL) AS open_tickets,
       count(*) FILTER (WHERE escalation_flag = 1) AS escalations,
       max(submitted_at) AS last_submitted_at
FROM support_tickets WHERE account_id IS NOT NULL GROUP BY account_id
"""

USAGE_DAILY_CUTOFF_SQL = """
WITH logs AS (SELECT DISTINCT * FROM feature_usage)
SELECT usage_date, feature_name, count(*) AS log_rows, CAST(sum(usage_count) AS BIGINT) AS total_usage
FROM logs
WHERE epoch(ingested_at) < epoch(usage_date) + 8 * 86400
  AND epoch(usage_date) + 8 * 86400 <= (SELECT max(epoch(ingested_at)) FROM feature_usage)
GROUP BY usage_date, feature_name
"""

USAGE_DEDUP_SQL = "SELECT DISTINCT * FROM feature_usage"
