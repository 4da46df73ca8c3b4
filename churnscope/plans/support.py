"""Support history against churn, and ticket operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.expressions import month_index, month_label, ratio, sort_small, utc_date

from churnscope.operators.churn import churn_rate_by_segment
from churnscope.operators.quantiles import nearest_rank
from churnscope.operators.support import (
    ACCOUNT_SATISFACTION_SQL,
    ACCOUNT_TICKET_VOLUME_SQL,
    SATISFACTION_EDGES,
    SATISFACTION_LABELS,
    TICKET_EDGES,
    account_satisfaction,
    account_ticket_volume,
)
from churnscope.plans.sql_rounding import pct_sql


def ticket_volume_churn(
    tickets: DataFrame, churn: DataFrame, edges: Sequence[int] = TICKET_EDGES
) -> DataFrame:
    """Churn rate per ticket-volume bucket, buckets in ascending order.

    Columns ``ticket_segment, accounts, churned, churn_rate_pct``. Every ticket
    counts, before or after a churn; accounts without tickets are absent.
    """
    return (
        churn_rate_by_segment(
            account_ticket_volume(tickets, edges), churn, "ticket_segment", order_by="ticket_count"
        )
        .transform(sort_small, "_order")
        .drop("_order")
    )


def satisfaction_churn(
    tickets: DataFrame,
    churn: DataFrame,
    edges: Sequence[float] = SATISFACTION_EDGES,
    labels: Sequence[str] = SATISFACTION_LABELS,
) -> DataFrame:
    """Churn rate per satisfaction bucket, ordered by rate descending, then bucket.

    ``edges`` and ``labels`` set the buckets as in :func:`account_satisfaction`.
    """
    return churn_rate_by_segment(account_satisfaction(tickets, edges, labels), churn, "sat_bucket").transform(
        sort_small, F.col("churn_rate_pct").desc(), F.col("sat_bucket").asc()
    )


# Reference SQL (DuckDB, tables as views by name) stating the same results,
# used by the test suite.

TICKET_VOLUME_CHURN_SQL = f"""
WITH seg AS ({ACCOUNT_TICKET_VOLUME_SQL}),
churned AS (SELECT DISTINCT account_id FROM churn_events)
SELECT s.ticket_segment, count(*) AS accounts, count(c.account_id) AS churned,
       {pct_sql("count(c.account_id)", "count(*)")} AS churn_rate_pct
FROM seg s LEFT JOIN churned c ON s.account_id = c.account_id
GROUP BY s.ticket_segment
ORDER BY min(s.ticket_count)
"""

SATISFACTION_CHURN_SQL = f"""
WITH seg AS ({ACCOUNT_SATISFACTION_SQL}),
churned AS (SELECT DISTINCT account_id FROM churn_events)
SELECT s.sat_bucket, count(*) AS accounts, count(c.account_id) AS churned,
       {pct_sql("count(c.account_id)", "count(*)")} AS churn_rate_pct
FROM seg s LEFT JOIN churned c ON s.account_id = c.account_id
GROUP BY s.sat_bucket
ORDER BY churn_rate_pct DESC, s.sat_bucket
"""


# Service targets per priority (compared without case or surrounding blanks):
# first response within this many minutes, resolution within this many hours.
SLA_TARGETS = {
    "urgent": (60, 24),
    "high": (240, 48),
    "medium": (480, 96),
    "low": (1440, 168),
}


def ticket_sla_breaches(tickets: DataFrame, targets: dict[str, tuple[int, int]] = SLA_TARGETS) -> DataFrame:
    """Tickets that missed their first-response or resolution target, per month and priority.

    Month is the UTC month of ``submitted_at``; priority is compared without
    case or surrounding blanks (NULL as ``unknown``). A ticket breaches its
    response target when ``first_response_time_minutes`` exceeds the
    priority's minutes, and its resolution target when
    ``resolution_time_hours`` exceeds the priority's hours; a missing time or
    a priority without targets is no breach. Columns ``month, priority,
    tickets, response_breaches, resolution_breaches, breach_rate_pct`` (tickets
    with either breach, percent of tickets, 2 decimals half away from zero).
    Ordered by month, then priority.

    The targets are a map literal in the plan, so the whole job is one
    aggregation with partial sums before its shuffle.
    """
    priority = F.coalesce(F.lower(F.trim(F.col("priority"))), F.lit("unknown"))
    response_target = F.create_map(*[x for name, (m, _) in targets.items() for x in (F.lit(name), F.lit(m))])
    resolution_target = F.create_map(*[x for name, (_, h) in targets.items() for x in (F.lit(name), F.lit(h))])
    rows = tickets.where(F.col("submitted_at").isNotNull()).select(
        month_label(utc_date(F.col("submitted_at"))).alias("month"),
        priority.alias("priority"),
        F.coalesce(
            F.col("first_response_time_minutes") > F.element_at(response_target, priority), F.lit(False)
        ).alias("_late_response"),
        F.coalesce(
            F.col("resolution_time_hours") > F.element_at(resolution_target, priority), F.lit(False)
        ).alias("_late_resolution"),
    )
    grouped = rows.groupBy("month", "priority").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if("_late_response").alias("response_breaches"),
        F.count_if("_late_resolution").alias("resolution_breaches"),
        F.count_if(F.col("_late_response") | F.col("_late_resolution")).alias("_either"),
    )
    return grouped.select(
        "month",
        "priority",
        "tickets",
        "response_breaches",
        "resolution_breaches",
        ratio(F.col("_either"), F.col("tickets"), 2, scale=100).alias("breach_rate_pct"),
    ).transform(sort_small, "month", "priority")


def ticket_resolution_by_priority(tickets: DataFrame) -> DataFrame:
    """Resolution speed, escalation and satisfaction per ``priority`` as stored.

    Columns ``priority, tickets, open_tickets, avg_resolution_hours,
    median_first_response_minutes, escalation_rate_pct, avg_satisfaction``.
    The median is the lower median (rank ``ceil(n / 2)``), computed exactly
    from counts per distinct minute value. Means are unrounded.
    """
    stats = tickets.groupBy("priority").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("closed_at").isNull()).alias("open_tickets"),
        F.avg("resolution_time_hours").alias("avg_resolution_hours"),
        (F.count_if(F.col("escalation_flag") == 1) * 100.0 / F.count(F.lit(1))).cast("double").alias(
            "escalation_rate_pct"
        ),
        F.avg("satisfaction_score").alias("avg_satisfaction"),
    )
    medians = nearest_rank(tickets, "first_response_time_minutes", [50], by=["priority"]).select(
        "priority", F.col("first_response_time_minutes").alias("median_first_response_minutes")
    )
    return (
        stats.join(medians, stats["priority"].eqNullSafe(medians["priority"]), "left")
        .select(
            stats["priority"],
            "tickets",
            "open_tickets",
            "avg_resolution_hours",
            F.col("median_first_response_minutes").cast("int").alias("median_first_response_minutes"),
            "escalation_rate_pct",
            "avg_satisfaction",
        )
        .transform(sort_small, "priority")
    )


def ticket_backlog_by_month(tickets: DataFrame) -> DataFrame:
    """Tickets opened, closed and still open at each UTC month end.

    One row per month from the earliest to the latest ``submitted_at`` month.
    A ticket is open at the end of month ``m`` when it was submitted in or
    before ``m`` and closes after ``m`` (or never). Each ticket contributes
    +1 to its submission month and -1 to its closing month (its submission
    month if it closed no later than that), and a
    running sum over the month calendar gives the open count, so no ticket is
    ever expanded across the months it stays open.
    """
    opened_m = month_index(utc_date(F.col("submitted_at")))
    closed_m = month_index(utc_date(F.col("closed_at")))
    marks = tickets.where(F.col("submitted_at").isNotNull()).select(
        opened_m.alias("_open_m"), closed_m.alias("_close_m")
    )
    span = marks.agg(F.min("_open_m").alias("_lo"), F.max("_open_m").alias("_hi"))
    opened = marks.groupBy(F.col("_open_m").alias("_m")).agg(F.count(F.lit(1)).alias("opened"))
    closed = (
        tickets.where(F.col("closed_at").isNotNull())
        .groupBy(month_index(utc_date(F.col("closed_at"))).alias("_m"))
        .agg(F.count(F.lit(1)).alias("closed"))
    )
    delta = (
        marks.select(F.col("_open_m").alias("_m"), F.lit(1).alias("_d"))
        .unionByName(
            marks.where(F.col("_close_m").isNotNull()).select(
                F.greatest("_close_m", "_open_m").alias("_m"), F.lit(-1).alias("_d")
            )
        )
        .groupBy("_m")
        .agg(F.sum("_d").alias("_d"))
    )
    calendar = span.select(F.explode(F.sequence(F.col("_lo"), F.col("_hi"))).alias("_m"))
    running = Window.orderBy("_m").rowsBetween(Window.unboundedPreceding, 0)
    return (
        calendar.join(opened, "_m", "left")
        .join(closed, "_m", "left")
        .join(delta, "_m", "left")
        .select(
            F.format_string("%04d-%02d", (F.col("_m") / 12).cast("int"), (F.col("_m") % 12 + 1).cast("int")).alias(
                "month"
            ),
            F.coalesce(F.col("opened"), F.lit(0)).cast("long").alias("opened"),
            F.coalesce(F.col("closed"), F.lit(0)).cast("long").alias("closed"),
            F.sum(F.coalesce(F.col("_d"), F.lit(0))).over(running).cast("long").alias("open_at_month_end"),
        )
        .transform(sort_small, "month")
    )

TICKET_RESOLUTION_BY_PRIORITY_SQL = """
WITH ranked AS (
    SELECT priority, first_response_time_minutes AS v,
           row_number() OVER (PARTITION BY priority ORDER BY first_response_time_minutes) AS rn,
           count(*) OVER (PARTITION BY priority) AS n
    FROM support_tickets WHERE first_response_time_minutes IS NOT NULL
),
medians AS (SELECT priority, v FROM ranked WHERE rn = (n + 1) // 2),
stats AS (
    SELECT priority, count(*) AS tickets,
           count(*) FILTER (WHERE closed_at IS NULL) AS open_tickets,
           avg(resolution_time_hours) AS avg_resolution_hours,
           CAST(count(*) FILTER (WHERE escalation_flag = 1) AS DOUBLE) * 100 / count(*) AS escalation_rate_pct,
           avg(satisfaction_score) AS avg_satisfaction
    FROM support_tickets GROUP BY priority
)
SELECT s.priority, s.tickets, s.open_tickets, s.avg_resolution_hours,
       CAST(m.v AS INTEGER) AS median_first_response_minutes,
       s.escalation_rate_pct, s.avg_satisfaction
FROM stats s LEFT JOIN medians m ON s.priority IS NOT DISTINCT FROM m.priority
ORDER BY s.priority
"""

TICKET_BACKLOG_BY_MONTH_SQL = """
WITH t AS (
    SELECT timezone('UTC', submitted_at) AS s, timezone('UTC', closed_at) AS c
    FROM support_tickets WHERE submitted_at IS NOT NULL
),
calendar AS (
    SELECT unnest(generate_series(date_trunc('month', min(s)), date_trunc('month', max(s)), INTERVAL 1 MONTH)) AS m
    FROM t
)
SELECT strftime(m, '%Y-%m') AS month,
       (SELECT count(*) FROM t WHERE date_trunc('month', t.s) = calendar.m) AS opened,
       (SELECT count(*) FROM support_tickets x
        WHERE date_trunc('month', timezone('UTC', x.closed_at)) = calendar.m) AS closed,
       (SELECT count(*) FROM t WHERE t.s < calendar.m + INTERVAL 1 MONTH
          AND (t.c IS NULL OR t.c >= calendar.m + INTERVAL 1 MONTH)) AS open_at_month_end
FROM calendar
ORDER BY month
"""

TICKET_SLA_BREACHES_SQL = f"""
WITH targets(priority, minutes, hours) AS (
    VALUES ('urgent', 60, 24), ('high', 240, 48), ('medium', 480, 96), ('low', 1440, 168)
),
rows AS (
    SELECT strftime(CAST(t.submitted_at AT TIME ZONE 'UTC' AS DATE), '%Y-%m') AS month,
           coalesce(lower(trim(t.priority)), 'unknown') AS priority,
           coalesce(t.first_response_time_minutes > g.minutes, false) AS late_response,
           coalesce(t.resolution_time_hours > g.hours, false) AS late_resolution
    FROM support_tickets t
    LEFT JOIN targets g ON g.priority = coalesce(lower(trim(t.priority)), 'unknown')
    WHERE t.submitted_at IS NOT NULL
),
grouped AS (
    SELECT month, priority, count(*) AS tickets,
           count(*) FILTER (WHERE late_response) AS response_breaches,
           count(*) FILTER (WHERE late_resolution) AS resolution_breaches,
           count(*) FILTER (WHERE late_response OR late_resolution) AS either
    FROM rows GROUP BY 1, 2
)
SELECT month, priority, tickets, response_breaches, resolution_breaches,
       {pct_sql("either", "tickets")} AS breach_rate_pct
FROM grouped
ORDER BY month, priority
"""
