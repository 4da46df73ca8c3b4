"""Exact nearest-rank percentiles per group, without sorting any group's rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank(
    df: DataFrame, value: str, percents: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """For each group of ``by``, the value at rank ``ceil(p * n / 100)`` of its sorted values.

    Columns: ``by``, ``_p`` (the whole percent) and ``value``. NULL values are
    skipped; groups without values are absent. The rows are first counted per
    distinct (group, value), a partial aggregate, so each group's window only
    sees one row per distinct value: bounded by the value domain (days,
    minutes, ...), not by how many rows the group has, even for a group that
    holds a third of the data.
    """
    by = list(by)
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*by).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*by)
    ranked = counts.select(
        *by,
        value,
        F.sum("_n").over(running).alias("_through"),
        F.sum("_n").over(whole).alias("_total"),
    ).select(*by, value, "_through", "_total", F.explode(F.array(*[F.lit(int(p)) for p in percents])).alias("_p"))
    # ceil(p * n / 100) in integer arithmetic.
    target = F.floor((F.col("_p") * F.col("_total") + 99) / 100)
    return ranked.where(F.col("_through") >= target).groupBy(*by, "_p").agg(F.min(value).alias(value))
