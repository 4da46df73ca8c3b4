"""How much of the most recent usage is still to arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.expressions import utc_date
from churnscope.sources.sinks import stored


def late_usage_estimate(usage: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Per usage day, the logs that arrived by ``as_of`` and how many are to be expected in the end.

    ``as_of`` is the latest usage day unless given. Older days tell by what
    factor the logs of a day grow from one day after it to the next; the logs
    of a recent day are multiplied by the factors of the days that it has not
    seen yet. ``later_logs`` arrived after ``as_of``, to judge the estimate on
    past days. Logs that were delivered twice count once.

    Logs are counted per usage day and delay first; all that follows works on
    those few counts.
    """
    logs = usage.dropDuplicates(["usage_id"]).select("usage_date", utc_date(F.col("ingested_at")).alias("arrived"))
    as_of = F.lit(as_of) if as_of else usage.agg(F.max("usage_date")).scalar()
    counts = (
        logs.where(F.col("usage_date") <= as_of)
        .withColumn("age", F.date_diff(as_of, "usage_date"))
        .groupBy("usage_date", "age", F.greatest(F.date_diff("arrived", "usage_date"), F.lit(0)).alias("delay"))
        .agg(F.count("*").alias("logs"))
    )
    counts = stored(counts, "usage-delays")
    arrived = counts.where("delay <= age")
    longest = arrived.agg(F.max("delay")).first()[0] or 0

    # A count is in the total of every day from its delay on that its usage day has lived to see.
    seen = arrived.where("age >= 1").withColumn("day", F.explode(F.sequence("delay", F.least("age", F.lit(longest)))))
    totals = seen.groupBy("day").agg(F.sum("logs").alias("upto"), F.sum(F.when(F.col("delay") < F.col("day"), F.col("logs"))).alias("before"))
    days = usage.sparkSession.range(1, longest + 1).select(F.col("id").cast("int").alias("day"))
    growth = days.join(totals, "day", "left").withColumn("growth", F.coalesce(F.col("upto") / F.col("before"), F.lit(1.0)))
    still = growth.select((F.col("day") - 1).alias("age"), F.product("growth").over(Window.orderBy(F.desc("day"))).alias("factor"))

    known = F.col("delay") <= F.col("age")
    per_day = counts.groupBy("usage_date", "age").agg(
        F.coalesce(F.sum(F.when(known, F.col("logs"))), F.lit(0)).alias("arrived_logs"),
        F.coalesce(F.sum(F.when(~known, F.col("logs"))), F.lit(0)).alias("later_logs"),
    )
    return per_day.where("arrived_logs > 0").join(still, "age", "left").select(
        "usage_date",
        "arrived_logs",
        (F.col("arrived_logs") * F.coalesce("factor", F.lit(1.0))).alias("expected_logs"),
        "later_logs",
    )
