"""Per-account support history: ticket volume, satisfaction, escalations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions.expressions import bucket, range_labels, ratio
from churnscope.plans.sql_rounding import round_ratio_sql

TICKET_EDGES = (2, 5)

# Satisfaction buckets of an account's mean score; each edge opens the next bucket.
NO_SCORE = "No score recorded"
SATISFACTION_LABELS = ("Low (< 2.5)", "Medium (2.5-3.9)", "High (4.0-5.0)")
SATISFACTION_EDGES = (2.5, 4.0)


def _with_account(tickets: DataFrame) -> DataFrame:
    return tickets.where(F.col("account_id").isNotNull())


def account_ticket_volume(tickets: DataFrame, edges: Sequence[int] = TICKET_EDGES) -> DataFrame:
    """``account_id, ticket_count, ticket_segment`` for every account with a ticket.

    With the default edges the segments are ``1-2 tickets``, ``3-5 tickets``
    and ``6+ tickets``. Ids unknown to ``accounts`` are kept.
    """
    labels = range_labels(edges, "tickets")
    return (
        _with_account(tickets)
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("ticket_count"))
        .withColumn("ticket_segment", bucket(F.col("ticket_count"), edges, labels))
    )


def account_satisfaction(
    tickets: DataFrame,
    edges: Sequence[float] = SATISFACTION_EDGES,
    labels: Sequence[str] = SATISFACTION_LABELS,
) -> DataFrame:
    """``account_id, avg_score, sat_bucket`` from the unrounded mean score.

    A mean below the first edge is ``Low``, below the second ``Medium``,
    otherwise ``High``; an edge value belongs to the higher bucket. Accounts
    whose tickets carry no score get ``No score recorded``.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("need exactly one more label than edges")
    score = F.col("avg_score")
    expr = F.when(score.isNull(), NO_SCORE)
    for edge, label in zip(edges, labels):
        expr = expr.when(score < F.lit(edge), label)
    return (
        _with_account(tickets)
        .groupBy("account_id")
        .agg(F.avg("satisfaction_score").alias("avg_score"))
        .withColumn("sat_bucket", expr.otherwise(labels[-1]))
    )


def account_support_summary(tickets: DataFrame) -> DataFrame:
    """``account_id, ticket_count, avg_satisfaction, escalation_count`` per account.

    ``avg_satisfaction`` is the mean non-NULL score rounded half away from zero
    to 2 decimals (NULL if none); ``escalation_count`` counts
    ``escalation_flag = 1``.
    """
    return (
        _with_account(tickets)
        .groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("ticket_count"),
            F.sum("satisfaction_score").alias("_score_sum"),
            F.count("satisfaction_score").alias("_scored"),
            F.count_if(F.col("escalation_flag") == 1).alias("escalation_count"),
        )
        .select(
            "account_id",
            "ticket_count",
            ratio(F.col("_score_sum"), F.col("_scored"), 2).alias("avg_satisfaction"),
            "escalation_count",
        )
    )


# Reference SQL (DuckDB, tables as views by name) stating the same results,
# used by the test suite.

ACCOUNT_TICKET_VOLUME_SQL = """
SELECT account_id, count(*) AS ticket_count,
       CASE WHEN count(*) <= 2 THEN '1-2 tickets'
            WHEN count(*) <= 5 THEN '3-5 tickets'
            ELSE '6+ tickets' END AS ticket_segment
FROM support_tickets
WHERE account_id IS NOT NULL
GROUP BY account_id
"""

ACCOUNT_SATISFACTION_SQL = """
SELECT account_id, avg(satisfaction_score) AS avg_score,
       CASE WHEN avg(satisfaction_score) IS NULL THEN 'No score recorded'
            WHEN avg(satisfaction_score) < 2.5 THEN 'Low (< 2.5)'
            WHEN avg(satisfaction_score) < 4.0 THEN 'Medium (2.5-3.9)'
            ELSE 'High (4.0-5.0)' END AS sat_bucket
FROM support_tickets
WHERE account_id IS NOT NULL
GROUP BY account_id
"""

ACCOUNT_SUPPORT_SUMMARY_SQL = f"""
SELECT account_id, count(*) AS ticket_count,
       {round_ratio_sql("sum(satisfaction_score)", "count(satisfaction_score)", 2, num_unit=10000)}
           AS avg_satisfaction,
       count(*) FILTER (WHERE escalation_flag = 1) AS escalation_count
FROM support_tickets
WHERE account_id IS NOT NULL
GROUP BY account_id
"""
