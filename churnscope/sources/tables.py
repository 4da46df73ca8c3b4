"""The five raw tables: declared schemas, loading and column checks.

Each table is read from ``<root>/<name>.parquet``. Loading checks that every
declared column is present with its declared type and fails with a message
naming the table and the column otherwise; columns not declared are dropped,
so downstream plans only ever see the declared shape. Parquet scans stay lazy:
the check reads only the file footers, and column pruning and filter pushdown
still reach the scan because the projection is a plain ``select``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_LONG = T.LongType()
_INT = T.IntegerType()
_STR = T.StringType()
_DATE = T.DateType()
_TS = T.TimestampType()
_DBL = T.DoubleType()
_MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Declared column types of the five tables, in their stored column order.
SCHEMAS: dict[str, T.StructType] = {
    "accounts": _schema(
        ("account_id", _LONG),
        ("account_name", _STR),
        ("industry", _STR),
        ("country", _STR),
        ("signup_date", _DATE),
        ("referral_source", _STR),
        ("plan_tier", _STR),
        ("seats", _INT),
        ("churn_flag", _INT),
    ),
    "subscriptions": _schema(
        ("subscription_id", _LONG),
        ("account_id", _LONG),
        ("start_date", _DATE),
        ("end_date", _DATE),
        ("plan_tier", _STR),
        ("seats", _INT),
        ("mrr_amount", _MONEY),
        ("is_trial", _INT),
        ("upgrade_flag", _INT),
        ("downgrade_flag", _INT),
        ("billing_frequency", _STR),
        ("auto_renew_flag", _INT),
    ),
    "feature_usage": _schema(
        ("usage_id", _LONG),
        ("subscription_id", _LONG),
        ("usage_date", _DATE),
        ("feature_name", _STR),
        ("is_beta_feature", _INT),
        ("usage_count", _LONG),
        ("usage_duration_secs", _LONG),
        ("error_count", _LONG),
        ("ingested_at", _TS),
    ),
    "support_tickets": _schema(
        ("ticket_id", _LONG),
        ("account_id", _LONG),
        ("submitted_at", _TS),
        ("closed_at", _TS),
        ("priority", _STR),
        ("first_response_time_minutes", _INT),
        ("resolution_time_hours", _DBL),
        ("satisfaction_score", _DBL),
        ("escalation_flag", _INT),
        ("subject", _STR),
        ("body", _STR),
    ),
    "churn_events": _schema(
        ("churn_event_id", _LONG),
        ("account_id", _LONG),
        ("churn_date", _DATE),
        ("reason_code", _STR),
        ("refund_amount_usd", _MONEY),
        ("preceding_upgrade_flag", _INT),
        ("preceding_downgrade_flag", _INT),
        ("is_reactivation", _INT),
        ("feedback_text", _STR),
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def check_columns(df: DataFrame, table: str) -> DataFrame:
    """Return ``df`` projected to ``table``'s declared columns, or raise.

    Raises :class:`SchemaMismatch` naming every missing column and every
    column whose stored type differs from the declared one.
    """
    declared = SCHEMAS[table]
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name} ({field.dataType.simpleString()})")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {table}: " + "; ".join(problems))
    return df.select(*declared.fieldNames())


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def load_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one table from ``<root>/<table>.parquet`` and check its columns."""
    if table not in SCHEMAS:
        raise KeyError(f"unknown table {table}; expected one of {', '.join(TABLE_NAMES)}")
    return check_columns(spark.read.parquet(table_path(root, table)), table)


@dataclass(frozen=True)
class Tables:
    """The five input tables of one data set."""

    accounts: DataFrame
    subscriptions: DataFrame
    feature_usage: DataFrame
    support_tickets: DataFrame
    churn_events: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLE_NAMES}


def load_tables(spark: SparkSession, root: str) -> Tables:
    """Load and check all five tables under ``root``."""
    return Tables(**{name: load_table(spark, root, name) for name in TABLE_NAMES})
