"""Joins of the usage log keep no more in a task's memory than they need, however long the log is."""

import datetime as dt
import re
from decimal import Decimal

from churnscope.operators.usage import account_usage_summary
from churnscope.plans import expansion
from churnscope.sources.tables import SCHEMAS

DAY = dt.date(2024, 1, 1)


def _tables(spark):
    subs = spark.createDataFrame(
        [(i, 10 * i, DAY, None, "Basic", 2, Decimal("10.00"), 0, 0, 0, "monthly", 1) for i in (1, 2)],
        SCHEMAS["subscriptions"],
    )
    logs = [(1, 1, "alerts"), (2, 1, "export"), (3, 1, "alerts"), (4, 2, "alerts"), (5, 9, "alerts"), (5, 9, "alerts")]
    usage = spark.createDataFrame(
        [(i, sub, DAY, name, 0, 1, 60, 0, dt.datetime(2024, 1, 2)) for i, sub, name in logs], SCHEMAS["feature_usage"]
    )
    return subs, usage


def test_usage_summary_does_not_sort_the_logs(spark, capsys):
    subs, usage = _tables(spark)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        summary = account_usage_summary(usage, subs)
        summary.explain()
        assert "Sort" not in capsys.readouterr().out
        assert sorted(map(tuple, summary.collect())) == [(10, 2, 3, 1.0), (20, 1, 1, 1.0)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_seat_utilization_takes_more_tasks_for_more_logs(spark, capsys, monkeypatch):
    monkeypatch.setattr(expansion, "LOGS_PER_TASK", 2, raising=False)
    subs, usage = _tables(spark)
    users = spark.createDataFrame(
        [(1, [7, 8, None]), (2, [8, 9]), (3, [7]), (4, None), (5, [7])], "usage_id long, user_ids array<long>"
    )
    seats = expansion.seat_utilization(subs, usage, users)
    seats.explain()
    # Six logs, two a task, and one task for a rest.
    plan = capsys.readouterr().out
    assert "SortMergeJoin [usage_id" not in plan
    assert re.search(r"hashpartitioning\(subscription_id#\d+L, _user#\d+L, 4\)", plan)
    assert sorted(map(tuple, seats.collect())) == [(10, 1, 2, 3, 150.0, 1), (20, 1, 2, 0, 0.0, 0)]
