"""Data quality: load checks, de-duplicated billing history and usage quarantine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.sources.sinks import checkpointed, write_table
from churnscope.sources.tables import SCHEMAS, Tables

# Reasons a usage log is quarantined, checked in this order.
NULL_SUBSCRIPTION = "null_subscription"
UNKNOWN_SUBSCRIPTION = "unknown_subscription"
NULL_FEATURE = "null_feature"
INCONSISTENT_COUNTS = "negative_or_inconsistent_counts"


def _table_check(name: str, df: DataFrame) -> DataFrame:
    key = SCHEMAS[name].fieldNames()[0]
    # Copies of a row are counted first, then the rows of a key, so the table is read once.
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_row.groupBy(key).agg(F.sum("_copies").alias("_rows"), F.sum(F.col("_copies") - 1).alias("_repeated"))
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("row_count"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_rows"))), F.lit(0)).alias("null_key_rows"),
        F.coalesce(F.sum("_repeated"), F.lit(0)).alias("repeated_rows"),
        F.count_if(F.col(key).isNotNull() & (F.col("_rows") > 1)).alias("repeated_keys"),
    ).select(F.lit(name).alias("table_name"), "*")


def table_load_check(tables: Tables) -> DataFrame:
    """One row per table: rows, rows with a NULL key, repeated rows and repeated keys.

    The key is each table's first column. ``repeated_rows`` is rows minus
    distinct whole rows; ``repeated_keys`` counts non-NULL keys on more than
    one row. Loading the tables already checked their declared columns.
    """
    checks = [_table_check(name, df) for name, df in tables.as_dict().items()]
    return reduce(DataFrame.unionByName, checks)


def dedupe_subscriptions(subs: DataFrame) -> DataFrame:
    """The billing history with repeated export rows removed, all columns unchanged.

    Rows sharing a ``subscription_id`` are identical copies, so one row per id
    is kept; nothing else is dropped or altered.
    """
    return subs.dropDuplicates(["subscription_id"])


def checked_usage(usage: DataFrame, subs: DataFrame) -> DataFrame:
    """Distinct usage logs with the ``reason`` of the first check that each fails, NULL if it passes all.

    Reasons, in order: NULL subscription, unknown subscription, NULL feature,
    more errors than uses.
    """
    known = subs.where(F.col("subscription_id").isNotNull()).select("subscription_id").distinct()
    flagged = (
        usage.dropDuplicates(["usage_id"])
        .join(known.withColumn("_known", F.lit(True)), "subscription_id", "left")
    )
    reason: Column = (
        F.when(F.col("subscription_id").isNull(), NULL_SUBSCRIPTION)
        .when(F.col("_known").isNull(), UNKNOWN_SUBSCRIPTION)
        .when(F.col("feature_name").isNull(), NULL_FEATURE)
        .when(F.col("error_count") > F.col("usage_count"), INCONSISTENT_COUNTS)
    )
    return flagged.withColumn("reason", reason).drop("_known")


def quarantined_usage(checked: DataFrame) -> DataFrame:
    """The :func:`checked_usage` logs that fail a check: ``usage_id, subscription_id, feature_name, usage_date, reason``."""
    return checked.where(F.col("reason").isNotNull()).select(
        "usage_id", "subscription_id", "feature_name", "usage_date", "reason"
    )


def clean_usage(checked: DataFrame) -> DataFrame:
    """The :func:`checked_usage` logs that pass every check, with the usage table's columns."""
    return checked.where(F.col("reason").isNull()).select(*SCHEMAS["feature_usage"].fieldNames())


#: Columns whose clean values are in lower case without surrounding white space.
LABEL_COLUMNS = ("industry", "referral_source", "plan_tier", "feature_name", "priority", "reason_code")
WHITE_SPACE = " \t\n\r"

#: Tables in the order in which they are cleaned: the column that repeated copies share, and the table and column that rows link to.
CLEANING: dict[str, tuple[str | None, tuple[str, str] | None]] = {
    "accounts": (None, None),
    "subscriptions": ("subscription_id", ("accounts", "account_id")),
    "feature_usage": ("usage_id", ("subscriptions", "subscription_id")),
    "support_tickets": (None, ("accounts", "account_id")),
    "churn_events": (None, ("accounts", "account_id")),
}


def store_clean_tables(tables: Tables, out_dir: str) -> DataFrame:
    """Store a clean and a quarantined version of every table, and return their row counts.

    Copies of a subscription or usage log are dropped. Rows whose account (for
    usage logs: whose clean subscription) is missing or unknown go to
    ``<out_dir>/quarantine/<table>`` as they are, all others to
    ``<out_dir>/clean/<table>`` with their labels in one spelling. A rerun
    replaces both.

    Returns ``table_name, raw_rows, repeated_rows, quarantined_rows,
    clean_rows``, counted from what is stored.
    """
    spark = tables.accounts.sparkSession
    counts = []
    for name, (copies_share, link) in CLEANING.items():
        raw = tables.as_dict()[name]
        rows = raw.dropDuplicates([copies_share]) if copies_share else raw
        linked = F.lit(True)
        if link:
            parent, key = link
            known = spark.read.parquet(f"{out_dir}/clean/{parent}").select(key).distinct().withColumn("_known", F.lit(True))
            rows = checkpointed(rows.join(known, key, "left"))
            linked = F.col("_known").isNotNull()
        labels = {c: F.lower(F.btrim(c, F.lit(WHITE_SPACE))) for c in LABEL_COLUMNS if c in raw.columns}
        write_table(rows.where(linked).select(*raw.columns).withColumns(labels), f"{out_dir}/clean/{name}")
        write_table(rows.where(~linked).select(*raw.columns), f"{out_dir}/quarantine/{name}")
        clean, held = (
            spark.read.parquet(f"{out_dir}/{part}/{name}").agg(F.count(F.lit(1))).scalar() for part in ("clean", "quarantine")
        )
        total = F.col("raw_rows")
        counts.append(
            raw.agg(F.count(F.lit(1)).alias("raw_rows")).select(
                F.lit(name).alias("table_name"),
                "raw_rows",
                (total - held - clean).alias("repeated_rows"),
                held.alias("quarantined_rows"),
                clean.alias("clean_rows"),
            )
        )
    return reduce(DataFrame.unionByName, counts)


CLEAN_TABLES_SQL = """
WITH subs AS (SELECT DISTINCT * FROM subscriptions),
logs AS (SELECT DISTINCT * FROM feature_usage),
linked_subs AS (SELECT subscription_id FROM subs WHERE account_id IN (SELECT account_id FROM accounts)),
counts AS (
    SELECT 'accounts' AS table_name, count(*) AS raw_rows, count(*) AS kept, count(*) AS clean_rows FROM accounts
    UNION ALL
    SELECT 'subscriptions', (SELECT count(*) FROM subscriptions), count(*), (SELECT count(*) FROM linked_subs) FROM subs
    UNION ALL
    SELECT 'feature_usage', (SELECT count(*) FROM feature_usage), count(*),
           count(*) FILTER (WHERE subscription_id IN (SELECT subscription_id FROM linked_subs)) FROM logs
    UNION ALL
    SELECT 'support_tickets', count(*), count(*), count(*) FILTER (WHERE account_id IN (SELECT account_id FROM accounts))
    FROM support_tickets
    UNION ALL
    SELECT 'churn_events', count(*), count(*), count(*) FILTER (WHERE account_id IN (SELECT account_id FROM accounts))
    FROM churn_events
)
SELECT table_name, raw_rows, raw_rows - kept AS repeated_rows, kept - clean_rows AS quarantined_rows, clean_rows FROM counts
"""

TABLE_LOAD_CHECK_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS table_name, count(*) AS row_count,
       count(*) FILTER (WHERE {key} IS NULL) AS null_key_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS repeated_rows,
       (SELECT count(*) FROM (SELECT {key} FROM {name} WHERE {key} IS NOT NULL
                              GROUP BY {key} HAVING count(*) > 1)) AS repeated_keys
FROM {name}"""
    for name, key in (
        (n, SCHEMAS[n].fieldNames()[0]) for n in SCHEMAS
    )
)

DEDUPE_SUBSCRIPTIONS_SQL = "SELECT DISTINCT * FROM subscriptions"

USAGE_QUARANTINE_SQL = """
WITH logs AS (SELECT DISTINCT * FROM feature_usage)
SELECT usage_id, subscription_id, feature_name, usage_date,
       CASE WHEN subscription_id IS NULL THEN 'null_subscription'
            WHEN subscription_id NOT IN (SELECT subscription_id FROM subscriptions
                                         WHERE subscription_id IS NOT NULL) THEN 'unknown_subscription'
            WHEN feature_name IS NULL THEN 'null_feature'
            WHEN error_count > usage_count THEN 'negative_or_inconsistent_counts' END AS reason
FROM logs
WHERE subscription_id IS NULL
   OR subscription_id NOT IN (SELECT subscription_id FROM subscriptions WHERE subscription_id IS NOT NULL)
   OR feature_name IS NULL
   OR error_count > usage_count
"""
