"""Live risk alerts: the exact moments, whatever the batches, and nothing twice after a restart."""

from __future__ import annotations

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnscope import jobs
from churnscope.sources.tables import SCHEMAS, load_table
from churnscope.streaming.alerts import RISK_ALERTS_SQL, raise_risk_alerts
from churnscope.streaming.sources import table_stream
from tests.compare import assert_same_rows, duckdb_over
from tests.conftest import data_dir

STREAMS = {"support_tickets": "submitted_at", "feature_usage": "ingested_at", "churn_events": "churn_date"}


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_alerts_equal_their_sql_and_are_stored_once(spark, data_set):
    expected = duckdb_over(data_dir(data_set)).execute(RISK_ALERTS_SQL).fetchall()
    assert expected
    for _ in range(2):
        assert_same_rows(jobs.streaming_risk_alerts(spark, data_dir(data_set)).collect(), expected)


@pytest.mark.parametrize("in_order", [True, False])
def test_alerts_do_not_depend_on_batches_or_restarts(spark, scratch_dir, in_order):
    """In order, alerts are stored along the way; shuffled, only once everything is there."""
    rng = random.Random(7)
    for table, moment in STREAMS.items():
        rows = pq.read_table(os.path.join(data_dir("odd"), f"{table}.parquet"))
        rows = rows.sort_by(moment) if in_order else rows.take(rng.sample(range(len(rows)), len(rows)))
        os.makedirs(os.path.join(scratch_dir, table))
        os.makedirs(os.path.join(scratch_dir, f"later-{table}"))
        cuts = [0, *sorted(rng.sample(range(len(rows)), 3)), len(rows)]
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            path = os.path.join(scratch_dir, table if i < 3 else f"later-{table}", f"{i}.parquet")
            pq.write_table(pa.concat_tables([rows.slice(a, b - a), rows.slice(max(0, a - 5), 5 if a else 0)]), path)
            os.utime(path, (1_000_000 + i, 1_000_000 + i))
    fixed = [load_table(spark, data_dir("odd"), table) for table in ("accounts", "subscriptions")]
    known = []
    for complete in (False, True):
        if complete:
            for table in STREAMS:
                os.rename(os.path.join(scratch_dir, f"later-{table}", "3.parquet"), os.path.join(scratch_dir, table, "3.parquet"))
        streams = [table_stream(spark, os.path.join(scratch_dir, table), table, 1) for table in STREAMS]
        late = 1 if in_order else 10_000
        found = raise_risk_alerts(*streams, *fixed, os.path.join(scratch_dir, "state"), late, complete).collect()
        assert set(known) <= set(found)
        assert complete or bool(found) == in_order
        known = found
    assert_same_rows(known, duckdb_over(data_dir("odd")).execute(RISK_ALERTS_SQL).fetchall())


def test_events_at_the_very_moment_count(spark, scratch_dir):
    """Accounts 1 to 4 open their fifth ticket at midnight; made up for the test."""
    day = dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc)

    def arrived(table, rows):
        fields = [field for field in SCHEMAS[table] if field.name in rows[0]]
        given = spark.createDataFrame([tuple(row[field.name] for field in fields) for row in rows], StructType(fields))
        missing = {field.name: F.lit(None).cast(field.dataType) for field in SCHEMAS[table] if field not in fields}
        given.withColumns(missing).write.parquet(os.path.join(scratch_dir, table))

    arrived("support_tickets", [
        {"ticket_id": 10 * account + i, "account_id": account, "submitted_at": day - dt.timedelta(days=i)}
        for account in (1, 2, 3, 4) for i in range(5)
    ])
    arrived("churn_events", [
        {"churn_event_id": 1, "account_id": 1, "churn_date": day.date()},  # churned in time
        {"churn_event_id": 2, "account_id": 2, "churn_date": day.date() + dt.timedelta(days=1)},
    ])
    arrived("feature_usage", [
        {"usage_id": 10 * account + i, "subscription_id": account, "feature_name": f"f{i}",
         "ingested_at": day + dt.timedelta(microseconds=(account == 4 and i == 3))}
        for account in (3, 4) for i in range(4)
    ])
    accounts = spark.createDataFrame([(i,) for i in range(1, 6)], "account_id long")
    paid = spark.createDataFrame([(i, i, 0) for i in range(1, 6)], "subscription_id long, account_id long, is_trial int")
    streams = [table_stream(spark, os.path.join(scratch_dir, table), table) for table in STREAMS]
    found = raise_risk_alerts(*streams, accounts, paid, os.path.join(scratch_dir, "state"), complete=True)
    assert sorted((row.account_id, row.distinct_features) for row in found.collect()) == [(2, 0), (4, 3)]
