"""A six-account fixture small enough to work out every analysis by hand.

The rows are made up for the tests. Each account exercises a corner:

1. repeated trial date, a second trial, 31 Jan to 1 Feb as month 1, mean score
   exactly 4.0, a feature with zero usage;
2. paid only before its trial, two paid rows in one month, reactivated yet
   churned, no scores;
3. never paid, trial-only usage, exactly five tickets;
4. trial and paid on the same day, mean score exactly 2.5, churn outranking
   High Risk, a NULL flag and a NULL reason;
5. no trial; reaches months 6 and 12 by month boundaries only;
6. no activity at all; its churn_flag is set but must be ignored.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from churnscope.sources.tables import SCHEMAS, Tables

# (table, given columns, rows); every other declared column is NULL.
FIXTURE = {
    "accounts": (
        ("account_id", "account_name", "industry", "plan_tier", "referral_source", "churn_flag"),
        [
            (1, "A1", "Tech", "Pro", "organic", 0),
            (2, "A2", "Tech", "Basic", "ads", 1),
            (3, "A3", "Health", "Basic", "ads", 0),
            (4, "A4", "Health", "Pro", "organic", 0),
            (5, "A5", "Edu", "Enterprise", "partner", 0),
            (6, "A6", "Edu", "Basic", "partner", 1),
        ],
    ),
    "subscriptions": (
        ("subscription_id", "account_id", "start_date", "is_trial", "mrr_amount"),
        [
            (10, 1, "2024-01-01", 1, "0"),
            (11, 1, "2024-01-01", 1, "0"),
            (12, 1, "2024-01-31", 0, "100"),
            (13, 1, "2024-02-01", 0, "100"),
            (14, 1, "2024-02-10", 1, "0"),
            (15, 1, "2024-04-30", 0, "150"),
            (20, 2, "2024-01-05", 0, "50"),
            (21, 2, "2024-01-20", 0, "51"),
            (22, 2, "2024-03-01", 1, "0"),
            (30, 3, "2024-02-01", 1, "0"),
            (40, 4, "2024-02-15", 1, "0"),
            (41, 4, "2024-02-15", 0, "201"),
            (50, 5, "2023-02-28", 0, "500"),
            (51, 5, "2023-08-01", 0, "500"),
            (52, 5, "2024-02-01", 0, "500"),
        ],
    ),
    "feature_usage": (
        ("subscription_id", "feature_name", "is_beta_feature", "usage_count", "usage_duration_secs", "error_count"),
        [
            (12, "a", 0, 10, 60, 1),
            (13, "b", 0, 5, 120, 0),
            (13, "c", 0, 5, 180, 0),
            (15, "d", 0, 0, 240, 2),
            (20, "a", 0, 10, 600, 0),
            (20, "a", 1, 4, 300, 1),
            (30, "a", 0, 20, 60, 1),
        ],
    ),
    "support_tickets": (
        ("account_id", "satisfaction_score", "escalation_flag"),
        [
            (1, 4.0, 0), (1, None, 0), (2, None, 1),
            (3, 1.0, 1), (3, 2.0, 1), (3, 2.0, 0), (3, 2.0, 0), (3, 2.0, 0),
            (4, 2.0, 0), (4, 3.0, 0), (4, 2.0, 0), (4, 3.0, 0), (4, None, 0), (4, None, 0),
        ],
    ),
    "churn_events": (
        ("account_id", "reason_code", "refund_amount_usd", "is_reactivation", "preceding_upgrade_flag", "preceding_downgrade_flag"),
        [
            (2, "pricing", "10.00", 0, 1, 0),
            (2, "pricing", None, 1, 1, 1),
            (4, "support", "5.00", 0, 0, 1),
            (4, None, "0.00", 0, 1, None),
        ],
    ),
}

_KEYS = {"feature_usage": "usage_id", "support_tickets": "ticket_id", "churn_events": "churn_event_id"}


def _convert(value, dtype):
    if value is None:
        return None
    name = dtype.typeName()
    if name == "date":
        return dt.date.fromisoformat(value)
    if name == "decimal":
        return Decimal(value)
    return value


def build_table(spark: SparkSession, table: str, columns, rows):
    schema = SCHEMAS[table]
    types = {f.name: f.dataType for f in schema.fields}
    full = []
    for i, row in enumerate(rows):
        given = dict(zip(columns, row))
        if table in _KEYS and _KEYS[table] not in given:
            given[_KEYS[table]] = i + 1
        full.append(tuple(_convert(given.get(f.name), types[f.name]) for f in schema.fields))
    return spark.createDataFrame(full, schema)


def fixture_tables(spark: SparkSession, overrides: dict | None = None) -> Tables:
    """The fixture as :class:`Tables`; ``overrides`` replaces tables by name."""
    spec = dict(FIXTURE)
    spec.update(overrides or {})
    return Tables(**{name: build_table(spark, name, *spec[name]) for name in SCHEMAS})
