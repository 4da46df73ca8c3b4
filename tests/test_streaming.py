"""Streaming jobs: final results, multi-batch input with re-deliveries, and restarts."""

import os
from datetime import date, datetime

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from churnscope import jobs
from churnscope.plans import adoption, revenue
from churnscope.sources.tables import SCHEMAS, SchemaMismatch
from churnscope.streaming import jobs as streaming
from churnscope.streaming.rollup import read_partials, run_to_end, start_rollup
from churnscope.streaming.sources import table_stream
from tests.compare import assert_same_rows, duckdb_over
from tests.conftest import data_dir

SQL_CASES = {
    "streaming_usage_dedup": (jobs.streaming_usage_dedup, streaming.USAGE_DEDUP_SQL),
    "streaming_feature_usage_daily": (jobs.streaming_feature_usage_daily, adoption.FEATURE_USAGE_DAILY_SQL),
    "streaming_usage_daily_cutoff": (jobs.streaming_usage_daily_cutoff, streaming.USAGE_DAILY_CUTOFF_SQL),
    "streaming_arrival_delay": (jobs.streaming_arrival_delay, streaming.ARRIVAL_DELAY_SQL),
    "streaming_subscription_usage_totals": (
        jobs.streaming_subscription_usage_totals,
        streaming.SUBSCRIPTION_USAGE_TOTALS_SQL,
    ),
    "streaming_ticket_status": (jobs.streaming_ticket_status, streaming.TICKET_STATUS_SQL),
    "streaming_mrr_trend": (jobs.streaming_mrr_trend, revenue.MRR_TREND_SQL),
}


@pytest.mark.parametrize("name", sorted(SQL_CASES))
def test_final_result_matches_reference_sql(spark, name):
    job, sql = SQL_CASES[name]
    root = data_dir("odd")
    expected = duckdb_over(root).execute(sql).fetchall()
    assert_same_rows(job(spark, root).collect(), expected)
    # Running the job again resumes from its checkpoint and adds nothing.
    assert_same_rows(job(spark, root).collect(), expected)


def _arrival_files(src: str, folder: str, order: str = "ingested_at", repeat: bool = True, parts: int = 6) -> list[str]:
    """Write ``src`` as files in the order of a column; re-deliveries go into a later file.

    Made-up arrival pattern for the test: the table is cut into ``parts`` slices
    and, with ``repeat``, a copy of every tenth row is delivered again with the
    slice after its own.
    """
    table = pq.read_table(src).sort_by(order)
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    paths = []
    for i in range(parts):
        piece = table.slice(bounds[i], bounds[i + 1] - bounds[i])
        if i > 0 and repeat:
            previous = table.slice(bounds[i - 1], bounds[i] - bounds[i - 1])
            piece = pa.concat_tables([piece, previous.take(np.arange(0, previous.num_rows, 10))])
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(piece, path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        paths.append(path)
    return paths


# Per streaming job: its table, the column that its rows arrive by, whether it drops re-deliveries, and its result.
BATCHED = {
    "usage_dedup": ("feature_usage", "ingested_at", True, streaming.store_distinct_usage, streaming.USAGE_DEDUP_SQL),
    "usage_daily": (
        "feature_usage",
        "ingested_at",
        True,
        streaming.maintain_feature_usage_daily,
        adoption.FEATURE_USAGE_DAILY_SQL,
    ),
    "usage_daily_cutoff": (
        "feature_usage",
        "ingested_at",
        True,
        streaming.maintain_usage_daily_cutoff,
        streaming.USAGE_DAILY_CUTOFF_SQL,
    ),
    "arrival_delay": (
        "feature_usage",
        "ingested_at",
        True,
        streaming.maintain_arrival_delay,
        streaming.ARRIVAL_DELAY_SQL,
    ),
    "subscription_usage": (
        "feature_usage",
        "ingested_at",
        True,
        streaming.maintain_subscription_usage_totals,
        streaming.SUBSCRIPTION_USAGE_TOTALS_SQL,
    ),
    "ticket_status": (
        "support_tickets",
        "submitted_at",
        False,
        streaming.maintain_ticket_status,
        streaming.TICKET_STATUS_SQL,
    ),
    "mrr_trend": ("subscriptions", "start_date", False, streaming.maintain_mrr_trend, revenue.MRR_TREND_SQL),
}


@pytest.mark.parametrize("name", BATCHED)
def test_result_over_several_batches_and_a_restart(spark, scratch_dir, name):
    table, order, repeat, maintain, sql = BATCHED[name]
    arriving, landing = os.path.join(scratch_dir, "arriving"), os.path.join(scratch_dir, "landing")
    os.makedirs(arriving)
    os.makedirs(landing)
    files = _arrival_files(os.path.join(data_dir("odd"), f"{table}.parquet"), arriving, order, repeat, parts=4)
    for arrived in (files[:3], files[3:], []):
        for path in arrived:
            os.rename(path, os.path.join(landing, os.path.basename(path)))
        result = maintain(table_stream(spark, landing, table, 1), os.path.join(scratch_dir, "state"))
    assert_same_rows(result.collect(), duckdb_over(data_dir("odd")).execute(sql).fetchall())
    if name == "usage_daily_cutoff":
        late = """
            SELECT usage_date, feature_name, count(*) FROM (SELECT DISTINCT * FROM feature_usage)
            WHERE epoch(ingested_at) >= epoch(usage_date) + 8 * 86400 GROUP BY ALL
        """
        expected = duckdb_over(data_dir("odd")).execute(late).fetchall()
        dropped = streaming.dropped_late_usage(spark, os.path.join(scratch_dir, "state"))
        assert expected
        assert_same_rows(dropped.collect(), expected)


def test_a_stream_of_files_with_other_columns_is_refused(spark, scratch_dir):
    source = pq.read_table(os.path.join(data_dir("odd"), "support_tickets.parquet"))
    pq.write_table(source.drop_columns(["closed_at"]), os.path.join(scratch_dir, "part-0.parquet"))
    with pytest.raises(SchemaMismatch, match="support_tickets.*closed_at"):
        table_stream(spark, scratch_dir, "support_tickets")


def test_a_stream_may_start_before_any_file_arrives(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    stream = table_stream(spark, landing, "support_tickets")
    assert streaming.maintain_ticket_status(stream, os.path.join(scratch_dir, "state")).collect() == []


def test_multi_batch_stream_with_redeliveries_and_restart(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    paths = _arrival_files(os.path.join(data_dir("odd"), "feature_usage.parquet"), landing)
    state = os.path.join(scratch_dir, "state")
    held_back = paths[-1]
    waiting = os.path.join(scratch_dir, "not-yet-arrived.parquet")
    os.rename(held_back, waiting)

    stream = table_stream(spark, landing, "feature_usage", max_files_per_trigger=1)
    partial_rows = streaming.maintain_feature_usage_daily(stream, state).agg({"log_rows": "sum"}).collect()[0][0]
    batches = spark.read.parquet(os.path.join(state, "partials")).select("batch_id").distinct().count()
    assert batches == len(paths) - 1  # one micro-batch per file taken

    os.rename(waiting, held_back)
    stream = table_stream(spark, landing, "feature_usage", max_files_per_trigger=1)
    final = streaming.maintain_feature_usage_daily(stream, state)
    expected = adoption.feature_usage_daily(spark.read.parquet(os.path.join(data_dir("odd"), "feature_usage.parquet")))
    assert_same_rows(final.collect(), expected.collect())
    assert partial_rows < final.agg({"log_rows": "sum"}).collect()[0][0]

    again = streaming.maintain_feature_usage_daily(table_stream(spark, landing, "feature_usage", 1), state)
    assert_same_rows(again.collect(), expected.collect())


def _usage_log(usage_id, subscription_id, day, feature, count, seconds, errors, arrived):
    usage_date = day and date(2024, 1, day)
    return usage_id, subscription_id, usage_date, feature, 0, count, seconds, errors, arrived and datetime(2024, 1, arrived, 12)


# Usage logs made up for the test, in two deliveries: NULLs in every column but the id, log 1 three times, 6 and 8 late.
ODD_LOGS = (
    [
        _usage_log(1, 10, 1, "export", 5, 60, 1, 1),
        _usage_log(1, 10, 1, "export", 5, 60, 1, 1),
        _usage_log(2, 10, 1, None, 2, None, None, 2),
        _usage_log(3, None, 1, "export", 3, 30, 0, 3),
        _usage_log(4, 11, None, "export", 7, 10, 0, 2),
        _usage_log(5, 11, 1, "export", None, 20, None, None),
    ],
    [
        _usage_log(1, 10, 1, "export", 5, 60, 1, 1),
        _usage_log(6, 10, 1, "export", 9, 1, 1, 20),
        _usage_log(7, 10, 19, "export", 1, 1, 1, 19),
        _usage_log(8, 12, 1, None, 1, None, None, 12),
    ],
)


def _after_odd_logs(spark, folder, maintain):
    """What ``maintain`` returns after the two deliveries of odd logs, each taken by a run of its own."""
    landing = os.path.join(folder, "landing")
    for logs in ODD_LOGS:
        spark.createDataFrame(logs, SCHEMAS["feature_usage"]).coalesce(1).write.mode("append").parquet(landing)
        result = maintain(table_stream(spark, landing, "feature_usage"), os.path.join(folder, "state"))
    return result


def test_daily_cutoff_over_odd_logs(spark, scratch_dir):
    result = _after_odd_logs(spark, scratch_dir, streaming.maintain_usage_daily_cutoff)
    assert_same_rows(result.collect(), [(date(2024, 1, 1), "export", 2, 8), (date(2024, 1, 1), None, 1, 2)])
    dropped = streaming.dropped_late_usage(spark, os.path.join(scratch_dir, "state"))
    assert_same_rows(dropped.collect(), [(date(2024, 1, 1), "export", 1), (date(2024, 1, 1), None, 1)])


def test_daily_feature_usage_over_odd_logs(spark, scratch_dir):
    first, last = date(2024, 1, 1), date(2024, 1, 19)
    result = _after_odd_logs(spark, scratch_dir, streaming.maintain_feature_usage_daily)
    expected = [
        (first, "export", 4, 17, 2, 2, 111),
        (first, None, 2, 3, 0, 2, 0),
        (None, "export", 1, 7, 0, 1, 10),
        (last, "export", 1, 1, 1, 1, 1),
    ]
    assert_same_rows(result.collect(), expected)


def test_subscription_totals_over_odd_logs(spark, scratch_dir):
    first, last = date(2024, 1, 1), date(2024, 1, 19)
    result = _after_odd_logs(spark, scratch_dir, streaming.maintain_subscription_usage_totals)
    expected = [(10, 4, 17, 1, first, last), (11, 2, 7, 1, first, first), (12, 1, 1, 0, first, first), (None, 1, 3, 1, first, first)]
    assert_same_rows(result.collect(), expected)


def test_side_outputs_are_built_from_the_partial_rows_of_a_batch(spark, scratch_dir):
    landing, state = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "state")
    spark.createDataFrame(ODD_LOGS[0], SCHEMAS["feature_usage"]).write.parquet(landing)
    stream = table_stream(spark, landing, "feature_usage")
    logs = F.count(F.lit(1)).alias("logs")
    several = {"several": lambda partial: partial.where("logs > 1")}
    run_to_end(start_rollup(stream, ["feature_name"], [logs], state, dedupe_key="usage_id", side_outputs=several))
    assert_same_rows(read_partials(spark, state, "several").select("feature_name", "logs").collect(), [("export", 4)])


# Per usage job: the columns that it counts by, beside the id of a log.
COUNTED_COLUMNS = {
    streaming.maintain_feature_usage_daily: {
        "usage_date",
        "feature_name",
        "subscription_id",
        "usage_count",
        "error_count",
        "usage_duration_secs",
    },
    streaming.maintain_usage_daily_cutoff: {"usage_date", "feature_name", "usage_count", "ingested_at"},
    streaming.maintain_subscription_usage_totals: {"subscription_id", "feature_name", "usage_count", "usage_date"},
}


@pytest.mark.parametrize("maintain", COUNTED_COLUMNS)
def test_only_counted_columns_reach_the_shuffle_for_deduplication(spark, scratch_dir, monkeypatch, maintain):
    taken = set()

    def start(stream, *args, **options):
        taken.update(stream.columns)
        return start_rollup(stream, *args, **options)

    monkeypatch.setattr(streaming, "start_rollup", start)
    _after_odd_logs(spark, scratch_dir, maintain)
    assert taken == {"usage_id"} | COUNTED_COLUMNS[maintain]
