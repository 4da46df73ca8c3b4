"""Risk alerts from three live streams: an account is reported once, as of the moment at which it became High Risk.

An account is High Risk while it has not churned, has opened five tickets and
uses three features or fewer. Tickets only add up, features only add up, and
churn is for good, so the fifth ticket decides: the account is High Risk then
or never. The state therefore keeps an account's first five tickets, first
four features and first churn, whatever order they arrive in.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.sources.sinks import table_exists, write_table
from churnscope.streaming.rollup import checkpoint_path, run_to_end

TICKETS = 5
FEATURES = 3
DAY = 86400

#: The earliest events of each kind that can still decide an alert.
DECISIVE = {"ticket": TICKETS, "feature": FEATURES + 1, "churn": 1}

STATE_SCHEMA = "account_id long, kind string, item string, moment timestamp"
ALERT_SCHEMA = "account_id long, alerted_at timestamp, distinct_features long"


def account_events(tickets: DataFrame, usage: DataFrame, churn: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """All events as ``account_id``, ``kind``, ``item`` and the ``moment`` from which they count.

    A ticket counts from its submission, a usage log from its arrival and a
    churn event from the start of its day (UTC). Usage belongs to the account
    that its paid subscription is billed to.
    """
    paid = subscriptions.where("is_trial = 0 AND account_id IS NOT NULL").select("subscription_id", "account_id").distinct()
    used = usage.where("feature_name IS NOT NULL").join(paid, "subscription_id")
    return reduce(
        DataFrame.unionByName,
        [
            rows.select("account_id", F.lit(kind).alias("kind"), item.cast("string").alias("item"), moment.alias("moment"))
            for kind, rows, item, moment in (
                ("ticket", tickets, F.col("ticket_id"), F.col("submitted_at")),
                ("feature", used, F.col("feature_name"), F.col("ingested_at")),
                ("churn", churn, F.lit(""), F.timestamp_seconds(F.unix_date("churn_date").cast("long") * DAY)),
            )
        ],
    ).where("account_id IS NOT NULL")


def decisive_events(events: DataFrame) -> DataFrame:
    """The first events of each account and kind; a repeated ticket or feature counts from its first moment."""
    first = events.groupBy("account_id", "kind", "item").agg(F.min("moment").alias("moment"))
    place = F.row_number().over(Window.partitionBy("account_id", "kind").orderBy("moment", "item"))
    # The most that any kind needs is taken first, which Spark does before the shuffle.
    ranked = first.withColumn("place", place).where(F.col("place") <= max(DECISIVE.values()))
    needed = F.create_map(*(F.lit(x) for pair in DECISIVE.items() for x in pair))[F.col("kind")]
    return ranked.where(F.col("place") <= needed).drop("place")


def high_risk_moments(decisive: DataFrame) -> DataFrame:
    """``account_id``, ``alerted_at`` and ``distinct_features`` of every account that was High Risk at some time."""

    def moments(kind: str):
        return F.sort_array(F.collect_list(F.when(F.col("kind") == kind, F.col("moment"))))

    accounts = decisive.groupBy("account_id").agg(
        F.get(moments("ticket"), F.lit(TICKETS - 1)).alias("alerted_at"),
        moments("feature").alias("features"),
        F.get(moments("churn"), F.lit(0)).alias("churned_at"),
    )
    used = F.size(F.filter("features", lambda moment: moment <= F.col("alerted_at"))).cast("long")
    at_risk = F.col("churned_at").isNull() | (F.col("churned_at") > F.col("alerted_at"))
    found = accounts.where(F.col("alerted_at").isNotNull() & at_risk)
    return found.select("account_id", "alerted_at", used.alias("distinct_features")).where(F.col("distinct_features") <= FEATURES)


class AlertTable:
    """Stored alerts and the state behind them, written so that a batch that is run again changes nothing."""

    def __init__(self, spark: SparkSession, folder: str, accounts: DataFrame):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.accounts = accounts.select("account_id").distinct()
        self.alerts_path = f"{self.folder}/alerts"
        if not table_exists(spark, f"{self.alerts_path}/part=none"):
            write_table(spark.createDataFrame([], ALERT_SCHEMA), f"{self.alerts_path}/part=none")

    def alerts(self) -> DataFrame:
        return self.spark.read.schema(f"{ALERT_SCHEMA}, part string").parquet(self.alerts_path)

    def state(self, batch_id: int) -> DataFrame:
        """The decisive events after a batch; two folders are written in turn, so the state before it stays whole."""
        path = f"{self.folder}/events-{batch_id % 2}"
        if batch_id < 0 or not table_exists(self.spark, path):
            return self.spark.createDataFrame([], STATE_SCHEMA)
        return self.spark.read.schema(STATE_SCHEMA).parquet(path)

    def take(self, batch: DataFrame, batch_id: int, lateness_days: int) -> None:
        """Add a batch of events, and store the alerts that no event still to come can change."""
        batch.persist()  # read for the state and for the progress
        merged = decisive_events(self.state(batch_id - 1).unionByName(batch))
        write_table(merged, f"{self.folder}/events-{batch_id % 2}")
        latest = [F.max(F.when(F.col("kind") == kind, F.col("moment"))).alias(kind) for kind in DECISIVE]
        write_table(batch.agg(*latest), f"{self.folder}/progress/batch_id={batch_id}")
        batch.unpersist()
        seen = self.progress().agg(*(F.max(kind) for kind in DECISIVE)).first()
        if None not in seen:
            settled = F.col("alerted_at") < F.lit(min(seen) - timedelta(days=lateness_days))
            self.store(high_risk_moments(self.state(batch_id)).where(settled), f"batch-{batch_id}")

    def progress(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/progress")

    def finish(self) -> None:
        """Store the alerts that are left, for a caller who knows that everything so far has arrived."""
        if table_exists(self.spark, f"{self.folder}/progress/batch_id=0"):
            last = self.progress().agg(F.max("batch_id")).first()[0]
            self.store(high_risk_moments(self.state(last)), f"end-{last}")

    def store(self, found: DataFrame, part: str) -> None:
        """Store the alerts in ``found`` that are in no other part of the table."""
        known = self.alerts().where(F.col("part") != part).select("account_id")
        new = found.join(self.accounts, "account_id", "left_semi").join(known, "account_id", "left_anti")
        write_table(new, f"{self.alerts_path}/part={part}")


def raise_risk_alerts(
    tickets: DataFrame,
    usage: DataFrame,
    churn: DataFrame,
    accounts: DataFrame,
    subscriptions: DataFrame,
    state_dir: str,
    lateness_days: int = 1,
    complete: bool = False,
    available_now: bool = True,
) -> DataFrame:
    """Append an alert for every account that becomes High Risk, and return the stored alerts.

    ``tickets``, ``usage`` and ``churn`` are streams; ``accounts`` and
    ``subscriptions`` are fixed. Returns ``account_id``, ``alerted_at`` (the
    submission of the fifth ticket) and ``distinct_features`` at that moment.

    An alert is stored as soon as all three streams have come ``lateness_days``
    further than its moment, so neither the order of events within that time nor
    the split into batches matters. ``complete`` says that what the streams
    hold now is everything that has happened; the alerts left over are then
    stored too. An alert is never withdrawn or repeated, also after a restart.
    """
    spark = tickets.sparkSession
    table = AlertTable(spark, state_dir, accounts)
    writer = (
        account_events(tickets, usage, churn, subscriptions)
        .writeStream.foreachBatch(lambda batch, batch_id: table.take(batch, batch_id, lateness_days))
        .option("checkpointLocation", checkpoint_path(state_dir))
    )
    run_to_end((writer.trigger(availableNow=True) if available_now else writer).start())
    if complete:
        table.finish()
    return table.alerts().drop("part")


# Reference SQL (DuckDB, tables as views by name) of the alerts after all events.
RISK_ALERTS_SQL = """
WITH fifth AS (
    SELECT account_id, list_sort(list(submitted_at))[5] AS alerted_at
    FROM support_tickets GROUP BY account_id HAVING count(*) >= 5
)
SELECT f.account_id, f.alerted_at, (
    SELECT count(DISTINCT u.feature_name) FROM feature_usage u
    WHERE u.ingested_at <= f.alerted_at
      AND u.subscription_id IN (SELECT s.subscription_id FROM subscriptions s WHERE s.is_trial = 0 AND s.account_id = f.account_id)
) AS distinct_features
FROM fifth f
WHERE f.account_id IN (SELECT account_id FROM accounts)
  AND NOT EXISTS (
    SELECT 1 FROM churn_events c
    WHERE c.account_id = f.account_id AND epoch(c.churn_date) <= epoch(f.alerted_at)
  )
  AND distinct_features <= 3
"""
