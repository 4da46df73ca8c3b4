"""Recurring revenue (MRR) by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.expressions import month_index, month_label, ratio, sort_small
from churnscope.plans.sql_rounding import money_mean_sql, round_ratio_sql


def _paid(subs: DataFrame) -> DataFrame:
    return subs.where(F.col("is_trial") == 0)


def _monthly_mrr(subs: DataFrame) -> DataFrame:
    return (
        _paid(subs)
        .groupBy(month_label(F.col("start_date")).alias("month"))
        .agg(
            F.count_distinct("account_id").alias("active_accounts"),
            F.sum("mrr_amount").alias("_mrr"),
            F.count("mrr_amount").alias("_priced"),
        )
    )


def mrr_trend(subs: DataFrame) -> DataFrame:
    """Paying accounts and MRR per month of paid rows' start dates.

    Only rows that start in a month count; nothing carries forward and empty
    months are absent; undated rows form one NULL month. ``active_accounts``
    is a distinct count of accounts while ``avg_mrr_per_account`` is the mean
    per *row* (0 decimals), as the original report defines it. Ordered by month.
    """
    return (
        _monthly_mrr(subs)
        .select(
            "month",
            "active_accounts",
            F.col("_mrr").cast("double").alias("total_mrr"),
            ratio(F.col("_mrr"), F.col("_priced"), 0).alias("avg_mrr_per_account"),
        )
        .transform(sort_small, "month")
    )


def mrr_growth(subs: DataFrame) -> DataFrame:
    """Monthly MRR with the change from the previous reported month.

    Columns ``month, total_mrr, prev_total_mrr, mrr_change, mrr_change_pct,
    is_pullback``. The previous month is the previous *reported* month. The
    window runs over one row per month, so its single partition is bounded by
    the calendar, not by the data.
    """
    by_month = Window.orderBy("month")
    monthly = _monthly_mrr(subs).where(F.col("month").isNotNull())
    with_prev = monthly.select("month", "_mrr").withColumn("_prev", F.lag("_mrr").over(by_month))
    change = F.col("_mrr") - F.col("_prev")
    return with_prev.select(
        "month",
        F.col("_mrr").cast("double").alias("total_mrr"),
        F.col("_prev").cast("double").alias("prev_total_mrr"),
        change.cast("double").alias("mrr_change"),
        ratio(change, F.col("_prev"), 2, scale=100).alias("mrr_change_pct"),
        F.coalesce(change < 0, F.lit(False)).alias("is_pullback"),
    ).transform(sort_small, "month")


# Reference SQL (DuckDB, tables as views by name) stating the same results,
# used by the test suite.

MRR_TREND_SQL = f"""
SELECT strftime(start_date, '%Y-%m') AS month,
       count(DISTINCT account_id) AS active_accounts,
       CAST(sum(mrr_amount) AS DOUBLE) AS total_mrr,
       {money_mean_sql("sum(mrr_amount)", "count(mrr_amount)", 0)} AS avg_mrr_per_account
FROM subscriptions
WHERE is_trial = 0
GROUP BY month
ORDER BY month
"""

MRR_GROWTH_SQL = f"""
WITH monthly AS (
    SELECT strftime(start_date, '%Y-%m') AS month, sum(mrr_amount) AS mrr,
           row_number() OVER (ORDER BY strftime(start_date, '%Y-%m')) AS n
    FROM subscriptions
    WHERE is_trial = 0 AND start_date IS NOT NULL
    GROUP BY month
)
SELECT cur.month,
       CAST(cur.mrr AS DOUBLE) AS total_mrr,
       CAST(prev.mrr AS DOUBLE) AS prev_total_mrr,
       CAST(cur.mrr - prev.mrr AS DOUBLE) AS mrr_change,
       {round_ratio_sql("cur.mrr - prev.mrr", "prev.mrr", 2, 100, 100, 100)} AS mrr_change_pct,
       coalesce(cur.mrr - prev.mrr < 0, false) AS is_pullback
FROM monthly cur LEFT JOIN monthly prev ON prev.n = cur.n - 1
ORDER BY cur.month
"""


def approx_active_accounts_by_month(subs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """:func:`mrr_trend`'s months with an approximate distinct count of paying accounts.

    ``active_accounts_approx`` is a HyperLogLog++ sketch (fixed memory per
    month however many accounts pay); ``total_mrr`` is exact.
    """
    return (
        _paid(subs)
        .groupBy(month_label(F.col("start_date")).alias("month"))
        .agg(
            F.approx_count_distinct("account_id", rsd).alias("active_accounts_approx"),
            F.sum("mrr_amount").cast("double").alias("total_mrr"),
        )
        .transform(sort_small, "month")
    )


def distinct_paid_rows(subs: DataFrame) -> DataFrame:
    """Paid rows with repeated export copies kept once.

    Rows that share a ``subscription_id`` are identical copies, so keeping
    one row per id is the same as dropping identical rows, and shuffles on
    one column instead of all of them.
    """
    return _paid(subs).dropDuplicates(["subscription_id"])


def mrr_by_industry_month(subs: DataFrame, accounts: DataFrame) -> DataFrame:
    """New-period MRR per (start month, account industry as stored).

    Paid rows with a start date joined to ``accounts``; rows of unknown
    accounts are dropped. Columns ``month, industry, active_accounts,
    subscription_rows, total_mrr``; repeated rows count each time.
    """
    rows = _paid(subs).where(F.col("start_date").isNotNull()).select("account_id", "start_date", "mrr_amount")
    return (
        rows.join(accounts.select("account_id", "industry"), "account_id", "inner")
        .groupBy(month_label(F.col("start_date")).alias("month"), "industry")
        .agg(
            F.count_distinct("account_id").alias("active_accounts"),
            F.count(F.lit(1)).alias("subscription_rows"),
            F.sum("mrr_amount").cast("double").alias("total_mrr"),
        )
        .transform(sort_small, "month", "industry")
    )


def mrr_subtotals(subs: DataFrame, accounts: DataFrame) -> DataFrame:
    """New-period MRR by start month, industry and plan tier, with the subtotals of every combination and the grand total.

    Industry and tier are compared in lower case without surrounding white
    space. ``all_months``, ``all_industries`` and ``all_tiers`` tell a subtotal
    from rows whose own value is NULL. Paid rows are summed once to the finest
    groups; all subtotals are made from those.
    """
    industry, tier = (F.lower(F.btrim(name, F.lit(" \t\n\r"))).alias(name) for name in ("industry", "plan_tier"))
    finest = (
        _paid(subs)
        .where(F.col("start_date").isNotNull())
        .select("account_id", month_label(F.col("start_date")).alias("month"), tier, "mrr_amount")
        .join(accounts.select("account_id", industry), "account_id")
        .groupBy("month", "industry", "plan_tier")
        .agg(F.count("*").alias("rows"), F.sum("mrr_amount").alias("mrr"))
    )
    return (
        finest.cube("month", "industry", "plan_tier")
        .agg(
            *(
                (F.grouping(column) == 1).alias(name)
                for column, name in (("month", "all_months"), ("industry", "all_industries"), ("plan_tier", "all_tiers"))
            ),
            F.sum("rows").alias("subscription_rows"),
            F.sum("mrr").cast("double").alias("total_mrr"),
        )
        .transform(sort_small, "all_months", "month", "all_industries", "industry", "all_tiers", "plan_tier")
    )


def calendar_months(span: DataFrame) -> DataFrame:
    """One row per month index from ``_lo`` to ``_hi`` of the one-row ``span``."""
    return span.select(F.explode(F.sequence(F.col("_lo"), F.col("_hi"))).alias("_m"))


def label_of_index(index: Column) -> Column:
    return F.format_string("%04d-%02d", (index / 12).cast("int"), (index % 12 + 1).cast("int"))


def _covered_months() -> tuple[Column, Column]:
    """The first and last month that a subscription row covers, as ``_start`` and ``_end``."""
    start = month_index(F.col("start_date"))
    end = F.when(F.col("end_date") >= F.col("start_date"), month_index(F.col("end_date"))).otherwise(start)
    return start.alias("_start"), end.alias("_end")


def _change(month: Column, **amounts: Column) -> Column:
    return F.struct(month.alias("_m"), *(amount.alias(name) for name, amount in amounts.items()))


def _running_totals(changes: DataFrame, amounts: list[str]) -> DataFrame:
    """Running totals of monthly ``changes``: a row for each month from the first change to the one before the last.

    The window without partitions sees one row per month.
    """
    in_order = Window.orderBy("_m")
    monthly = changes.groupBy("_m").agg(*(F.sum(amount).alias(amount) for amount in amounts))
    totals = monthly.select(
        "_m", F.lead("_m").over(in_order).alias("_next"), *(F.sum(amount).over(in_order).alias(amount) for amount in amounts)
    )
    return totals.select(F.explode(F.sequence(F.col("_m"), F.col("_next") - 1)).alias("_m"), *amounts)


def active_mrr_by_month(subs: DataFrame) -> DataFrame:
    """MRR in force per month, each paid period counted in every month it covers.

    Distinct paid rows with a start date and an amount cover each month from
    the start month to the ``end_date`` month (only the start month when the
    end is missing or before the start). One row per month from the earliest
    start to the latest covered month, empty months included with 0.
    Columns ``month, active_accounts, active_mrr``.

    A row adds its amount in its start month and takes it back after its last
    one, and the months are running totals of these changes. A row therefore
    costs the same however long it lasts. An account is added only for months
    that its earlier rows do not cover yet.
    """
    rows = distinct_paid_rows(subs).where(
        F.col("start_date").isNotNull() & F.col("mrr_amount").isNotNull()
    )
    periods = rows.groupBy("account_id", *_covered_months()).agg(F.sum("mrr_amount").alias("_amount"))
    earlier = Window.partitionBy("account_id").orderBy("_start", "_end").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max("_end").over(earlier), F.col("_start") - 1)
    added = (F.col("account_id").isNotNull() & (F.col("_end") > F.col("_covered"))).cast("long")
    none = F.lit(0).cast("decimal(28,2)")
    changes = periods.withColumn("_covered", covered).select(
        F.inline(
            F.array(
                _change(F.col("_start"), active_accounts=F.lit(0).cast("long"), active_mrr=F.col("_amount")),
                _change(F.greatest("_start", F.col("_covered") + 1), active_accounts=added, active_mrr=none),
                _change(F.col("_end") + 1, active_accounts=-added, active_mrr=-F.col("_amount")),
            )
        )
    )
    return (
        _running_totals(changes, ["active_accounts", "active_mrr"])
        .select(
            label_of_index(F.col("_m")).alias("month"),
            "active_accounts",
            F.col("active_mrr").cast("double").alias("active_mrr"),
        )
        .transform(sort_small, "month")
    )


def mrr_movement(subs: DataFrame) -> DataFrame:
    """Monthly MRR split into new, expansion, contraction, churned and reactivated.

    Over distinct paid rows with an account and a start date (a missing
    amount counts as 0), ``mrr(a, m)`` is the account's amount starting in
    month ``m``. For each account and month, compared with the month before:
    the first paid month is ``new``; later, growth between two positive months
    is ``expansion``, shrinkage ``contraction``; a drop to 0 is ``churned``
    (the previous amount) and a rise from 0 ``reactivated``. One row per month
    from the first to the last paid start month, 0 when nothing qualifies.

    Each (account, month) amount is sent to its own month as ``current`` and
    to the next month as ``previous``, so the comparison is one aggregation
    keyed by (account, month) with no self join and no per-account sort of
    raw rows.
    """
    rows = distinct_paid_rows(subs).where(
        F.col("account_id").isNotNull() & F.col("start_date").isNotNull()
    )
    per_month = rows.groupBy("account_id", month_index(F.col("start_date")).alias("_m")).agg(
        F.sum(F.coalesce(F.col("mrr_amount"), F.lit(0))).alias("_amount")
    )
    span = per_month.agg(F.min("_m").alias("_lo"), F.max("_m").alias("_hi"))
    first = per_month.groupBy("account_id").agg(F.min("_m").alias("_first"))
    zero = F.lit(0).cast("decimal(28,2)")
    shifted = per_month.select(
        "account_id", "_m", F.col("_amount").alias("_cur"), zero.alias("_prev")
    ).unionByName(
        per_month.select(
            "account_id", (F.col("_m") + 1).alias("_m"), zero.alias("_cur"), F.col("_amount").alias("_prev")
        )
    )
    pairs = (
        shifted.groupBy("account_id", "_m")
        .agg(F.sum("_cur").alias("_cur"), F.sum("_prev").alias("_prev"))
        .join(first, "account_id", "inner")
        .where(F.col("_m") <= span.select("_hi").scalar())
    )
    cur, prev = F.col("_cur"), F.col("_prev")
    later = F.col("_m") > F.col("_first")
    moves = pairs.groupBy("_m").agg(
        F.sum(F.when(F.col("_m") == F.col("_first"), cur)).alias("new_mrr"),
        F.sum(F.when(later & (prev > 0) & (cur > prev), cur - prev)).alias("expansion_mrr"),
        F.sum(F.when(later & (cur > 0) & (cur < prev), prev - cur)).alias("contraction_mrr"),
        F.sum(F.when(later & (cur == 0) & (prev > 0), prev)).alias("churned_mrr"),
        F.sum(F.when(later & (prev == 0) & (cur > 0), cur)).alias("reactivated_mrr"),
    )
    amounts = ["new_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr", "reactivated_mrr"]
    return (
        calendar_months(span)
        .join(moves, "_m", "left")
        .select(
            label_of_index(F.col("_m")).alias("month"),
            *[F.coalesce(F.col(a).cast("double"), F.lit(0.0)).alias(a) for a in amounts],
        )
        .transform(sort_small, "month")
    )


def net_revenue_retention(subs: DataFrame) -> DataFrame:
    """Monthly net and gross revenue retention of the MRR in force.

    Over distinct paid rows with an account, a start date and an amount, an
    account's in-force MRR in month ``m`` is the sum of the amounts of its
    rows covering ``m`` (start month to ``end_date`` month, as in
    :func:`active_mrr_by_month`). For each month ``m`` after the first
    covered month, the base is the accounts with positive in-force MRR in
    ``m - 1``: ``starting_mrr`` is their MRR in ``m - 1``, ``net_mrr`` their
    MRR in ``m`` (expansion included), ``retained_mrr`` the same capped at
    each account's starting amount (no expansion). ``net_retention_pct`` and
    ``gross_retention_pct`` are those over ``starting_mrr``, in percent
    rounded half away from zero to 2 decimals, NULL when the base is empty.
    One row per month up to the last covered month.

    An account's MRR is kept as its changes only. In the month of a change it
    is compared with the amount before; in the months until the next change
    it counts as fully retained. The months are running totals of these
    parts, so a row costs the same however long it lasts.
    """
    rows = distinct_paid_rows(subs).where(
        F.col("account_id").isNotNull() & F.col("start_date").isNotNull() & F.col("mrr_amount").isNotNull()
    )
    starts_and_ends = F.array(
        _change(F.col("_start"), _amount=F.col("mrr_amount")), _change(F.col("_end") + 1, _amount=-F.col("mrr_amount"))
    )
    steps = (
        rows.select("account_id", "mrr_amount", *_covered_months())
        .select("account_id", F.inline(starts_and_ends))
        .groupBy("account_id", "_m")
        .agg(F.sum("_amount").alias("_step"))
    )
    of_account = Window.partitionBy("account_id").orderBy("_m")
    levels = steps.select(
        "_m",
        F.lead("_m").over(of_account).alias("_next"),
        F.sum("_step").over(of_account).alias("_cur"),
        (F.sum("_step").over(of_account) - F.col("_step")).alias("_prev"),
    )
    cur, prev = F.col("_cur"), F.col("_prev")
    zero = F.lit(0).cast("decimal(38,2)")
    compared = {
        "_start": F.when(prev > 0, prev).otherwise(zero),
        "_retained": F.when(prev > 0, F.least(cur, prev)).otherwise(zero),
        "_net": F.when(prev > 0, cur).otherwise(zero),
    }
    steady = F.greatest(cur, zero)
    changes = levels.select(
        F.inline(
            F.array(
                _change(F.col("_m"), **compared),
                _change(F.col("_m") + 1, **{name: steady - amount for name, amount in compared.items()}),
                _change(F.coalesce("_next", F.col("_m") + 1), **{name: -steady for name in compared}),
            )
        )
    )
    span = Window.partitionBy()
    # The first month has none before it; the last change falls two months after the last covered month.
    return (
        _running_totals(changes, list(compared))
        .withColumns({"_first": F.min("_m").over(span), "_after": F.max("_m").over(span)})
        .where((F.col("_m") > F.col("_first")) & (F.col("_m") < F.col("_after")))
        .select(
            label_of_index(F.col("_m")).alias("month"),
            F.col("_start").cast("double").alias("starting_mrr"),
            F.col("_retained").cast("double").alias("retained_mrr"),
            F.col("_net").cast("double").alias("net_mrr"),
            ratio(F.col("_retained"), F.col("_start"), 2, scale=100).alias("gross_retention_pct"),
            ratio(F.col("_net"), F.col("_start"), 2, scale=100).alias("net_retention_pct"),
        )
        .transform(sort_small, "month")
    )


def plan_tier_migration(subs: DataFrame) -> DataFrame:
    """Accounts moving between plan tiers, per month.

    Over distinct paid rows with an account and a start date, an account's
    tier in month ``m`` is the ``plan_tier`` (as stored; NULL shown as
    ``unknown``) of its latest row starting in ``m`` (latest ``start_date``,
    then largest ``subscription_id``). A migration happens in ``m`` when that
    tier differs from the account's tier in its previous month with a paid
    start. Columns ``month, from_tier, to_tier, accounts``, one row per
    (month, from, to) with at least one account, ordered by month, then
    accounts descending, then the tiers.

    Rows are first reduced to one per (account, month) by an aggregation, so
    the window that finds the previous month sees at most one row per month
    of history for an account, however many rows a large account has.
    """
    tier = F.coalesce(F.col("plan_tier"), F.lit("unknown"))
    monthly = (
        distinct_paid_rows(subs)
        .where(F.col("account_id").isNotNull() & F.col("start_date").isNotNull())
        .groupBy("account_id", month_index(F.col("start_date")).alias("_m"))
        .agg(F.max_by(tier, F.struct("start_date", "subscription_id")).alias("to_tier"))
    )
    previous = Window.partitionBy("account_id").orderBy("_m")
    moves = monthly.withColumn("from_tier", F.lag("to_tier").over(previous)).where(
        F.col("from_tier").isNotNull() & (F.col("from_tier") != F.col("to_tier"))
    )
    return (
        moves.groupBy("_m", "from_tier", "to_tier")
        .agg(F.count(F.lit(1)).alias("accounts"))
        .select(label_of_index(F.col("_m")).alias("month"), "from_tier", "to_tier", "accounts")
        .transform(sort_small, "month", F.col("accounts").desc(), "from_tier", "to_tier")
    )


def top_accounts_by_mrr(subs: DataFrame, accounts: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` accounts by total paid MRR over the whole history.

    Over distinct paid rows with an account, ``total_mrr`` sums the amounts
    (0 if all missing) and ``paid_rows`` counts the rows. Ranked by total
    descending, then account id; ``account_name`` is NULL for unknown
    accounts. Spark keeps only the best ``top`` rows of every partition before
    merging them, so nothing is sorted globally, and the name lookup joins
    just those rows.
    """
    totals = (
        distinct_paid_rows(subs)
        .where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            F.coalesce(F.sum("mrr_amount"), F.lit(0).cast("decimal(28,2)")).alias("_total"),
            F.count(F.lit(1)).alias("paid_rows"),
        )
    )
    best = totals.orderBy(F.col("_total").desc(), F.col("account_id").asc()).limit(top)
    ranked = best.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("_total").desc(), F.col("account_id").asc()))
    )
    return (
        ranked.join(accounts.select("account_id", "account_name"), "account_id", "left")
        .select(
            F.col("rank").cast("int").alias("rank"),
            "account_id",
            "account_name",
            F.col("_total").cast("double").alias("total_mrr"),
            "paid_rows",
        )
        .transform(sort_small, "rank")
    )

MRR_BY_INDUSTRY_MONTH_SQL = """
SELECT strftime(s.start_date, '%Y-%m') AS month, a.industry,
       count(DISTINCT s.account_id) AS active_accounts,
       count(*) AS subscription_rows,
       CAST(sum(s.mrr_amount) AS DOUBLE) AS total_mrr
FROM subscriptions s JOIN accounts a ON s.account_id = a.account_id
WHERE s.is_trial = 0 AND s.start_date IS NOT NULL
GROUP BY month, a.industry
ORDER BY month, a.industry
"""

MRR_SUBTOTALS_SQL = """
WITH paid AS (
    SELECT strftime(s.start_date, '%Y-%m') AS month,
           lower(trim(a.industry, chr(32) || chr(9) || chr(10) || chr(13))) AS industry,
           lower(trim(s.plan_tier, chr(32) || chr(9) || chr(10) || chr(13))) AS plan_tier,
           s.mrr_amount
    FROM subscriptions s JOIN accounts a ON s.account_id = a.account_id
    WHERE s.is_trial = 0 AND s.start_date IS NOT NULL
)
SELECT month, industry, plan_tier,
       grouping(month) = 1 AS all_months, grouping(industry) = 1 AS all_industries, grouping(plan_tier) = 1 AS all_tiers,
       count(*) AS subscription_rows, CAST(sum(mrr_amount) AS DOUBLE) AS total_mrr
FROM paid GROUP BY CUBE (month, industry, plan_tier)
"""

ACTIVE_MRR_BY_MONTH_SQL = """
WITH paid AS (
    SELECT DISTINCT * FROM subscriptions
    WHERE is_trial = 0 AND start_date IS NOT NULL AND mrr_amount IS NOT NULL
),
covering AS (
    SELECT account_id, mrr_amount,
           CAST(date_trunc('month', start_date) AS DATE) AS first_month,
           CAST(date_trunc('month', CASE WHEN end_date >= start_date THEN end_date ELSE start_date END)
                AS DATE) AS last_month
    FROM paid
),
calendar AS (
    SELECT CAST(unnest(generate_series(min(first_month), max(last_month), INTERVAL 1 MONTH)) AS DATE) AS m
    FROM covering
)
SELECT strftime(c.m, '%Y-%m') AS month,
       count(DISTINCT v.account_id) AS active_accounts,
       CAST(coalesce(sum(v.mrr_amount), 0) AS DOUBLE) AS active_mrr
FROM calendar c LEFT JOIN covering v ON v.first_month <= c.m AND c.m <= v.last_month
GROUP BY c.m
ORDER BY month
"""

MRR_MOVEMENT_SQL = """
WITH paid AS (
    SELECT DISTINCT * FROM subscriptions
    WHERE is_trial = 0 AND account_id IS NOT NULL AND start_date IS NOT NULL
),
amounts AS (
    SELECT account_id, year(start_date) * 12 + month(start_date) - 1 AS m,
           sum(coalesce(mrr_amount, 0)) AS amount
    FROM paid GROUP BY account_id, m
),
span AS (SELECT min(m) AS lo, max(m) AS hi FROM amounts),
firsts AS (SELECT account_id, min(m) AS f FROM amounts GROUP BY account_id),
grid AS (
    SELECT account_id, f, unnest(range(f, (SELECT hi FROM span) + 1)) AS m FROM firsts
),
compared AS (
    SELECT g.m, g.f, coalesce(cur.amount, 0) AS cur, coalesce(prev.amount, 0) AS prev
    FROM grid g
    LEFT JOIN amounts cur ON cur.account_id = g.account_id AND cur.m = g.m
    LEFT JOIN amounts prev ON prev.account_id = g.account_id AND prev.m = g.m - 1
),
calendar AS (SELECT unnest(range(lo, hi + 1)) AS m FROM span)
SELECT printf('%04d-%02d', c.m // 12, c.m % 12 + 1) AS month,
       CAST(coalesce(sum(x.cur) FILTER (WHERE x.m = x.f), 0) AS DOUBLE) AS new_mrr,
       CAST(coalesce(sum(x.cur - x.prev) FILTER (WHERE x.m > x.f AND x.prev > 0 AND x.cur > x.prev), 0) AS DOUBLE)
           AS expansion_mrr,
       CAST(coalesce(sum(x.prev - x.cur) FILTER (WHERE x.m > x.f AND x.cur > 0 AND x.cur < x.prev), 0) AS DOUBLE)
           AS contraction_mrr,
       CAST(coalesce(sum(x.prev) FILTER (WHERE x.m > x.f AND x.cur = 0 AND x.prev > 0), 0) AS DOUBLE)
           AS churned_mrr,
       CAST(coalesce(sum(x.cur) FILTER (WHERE x.m > x.f AND x.prev = 0 AND x.cur > 0), 0) AS DOUBLE)
           AS reactivated_mrr
FROM calendar c LEFT JOIN compared x ON x.m = c.m
GROUP BY c.m
ORDER BY month
"""

TOP_ACCOUNTS_BY_MRR_SQL = """
WITH paid AS (SELECT DISTINCT * FROM subscriptions WHERE is_trial = 0 AND account_id IS NOT NULL),
totals AS (
    SELECT account_id, coalesce(sum(mrr_amount), 0) AS total, count(*) AS paid_rows
    FROM paid GROUP BY account_id
),
ranked AS (SELECT *, row_number() OVER (ORDER BY total DESC, account_id) AS rk FROM totals)
SELECT CAST(r.rk AS INTEGER) AS rank, r.account_id, a.account_name,
       CAST(r.total AS DOUBLE) AS total_mrr, r.paid_rows
FROM ranked r LEFT JOIN accounts a ON a.account_id = r.account_id
WHERE r.rk <= 20
ORDER BY rank
"""


NET_REVENUE_RETENTION_SQL = f"""
WITH paid AS (
    SELECT DISTINCT * FROM subscriptions
    WHERE is_trial = 0 AND account_id IS NOT NULL AND start_date IS NOT NULL AND mrr_amount IS NOT NULL
),
covering AS (
    SELECT account_id, mrr_amount,
           year(start_date) * 12 + month(start_date) - 1 AS s,
           CASE WHEN end_date >= start_date THEN year(end_date) * 12 + month(end_date) - 1
                ELSE year(start_date) * 12 + month(start_date) - 1 END AS e
    FROM paid
),
in_force AS (
    SELECT account_id, m, sum(mrr_amount) AS amount
    FROM (SELECT account_id, mrr_amount, unnest(generate_series(s, e)) AS m FROM covering)
    GROUP BY 1, 2
),
span AS (SELECT min(m) + 1 AS lo, max(m) AS hi FROM in_force),
base AS (
    SELECT p.m + 1 AS m, sum(p.amount) AS start_mrr,
           sum(least(coalesce(c.amount, 0), p.amount)) AS retained,
           sum(coalesce(c.amount, 0)) AS net
    FROM in_force p
    LEFT JOIN in_force c ON c.account_id = p.account_id AND c.m = p.m + 1
    WHERE p.amount > 0
    GROUP BY 1
),
calendar AS (SELECT unnest(generate_series(lo, hi)) AS m FROM span)
SELECT printf('%04d-%02d', k.m // 12, k.m % 12 + 1) AS month,
       CAST(coalesce(b.start_mrr, 0) AS DOUBLE) AS starting_mrr,
       CAST(coalesce(b.retained, 0) AS DOUBLE) AS retained_mrr,
       CAST(coalesce(b.net, 0) AS DOUBLE) AS net_mrr,
       {round_ratio_sql("b.retained", "b.start_mrr", 2, scale=100, num_unit=100, den_unit=100)} AS gross_retention_pct,
       {round_ratio_sql("b.net", "b.start_mrr", 2, scale=100, num_unit=100, den_unit=100)} AS net_retention_pct
FROM calendar k LEFT JOIN base b ON b.m = k.m
ORDER BY month
"""

PLAN_TIER_MIGRATION_SQL = """
WITH paid AS (
    SELECT DISTINCT * FROM subscriptions
    WHERE is_trial = 0 AND account_id IS NOT NULL AND start_date IS NOT NULL
),
ranked AS (
    SELECT account_id, year(start_date) * 12 + month(start_date) - 1 AS m,
           coalesce(plan_tier, 'unknown') AS tier,
           row_number() OVER (PARTITION BY account_id, year(start_date) * 12 + month(start_date) - 1
                              ORDER BY start_date DESC, subscription_id DESC) AS pos
    FROM paid
),
monthly AS (SELECT account_id, m, tier FROM ranked WHERE pos = 1),
moves AS (
    SELECT m, lag(tier) OVER (PARTITION BY account_id ORDER BY m) AS from_tier, tier AS to_tier
    FROM monthly
)
SELECT printf('%04d-%02d', m // 12, m % 12 + 1) AS month, from_tier, to_tier, count(*) AS accounts
FROM moves
WHERE from_tier IS NOT NULL AND from_tier <> to_tier
GROUP BY m, from_tier, to_tier
ORDER BY month, accounts DESC, from_tier, to_tier
"""
