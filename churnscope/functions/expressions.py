"""Column expressions shared by the analyses.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them evaluates Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Numerators are carried as decimal(20, 4): up to 10^16 with four decimals,
# which holds any count and any sum of money or ratings. Denominators are
# decimal(20, 2): counts or sums of money. Spark then divides with at least
# 16 decimals, far below the smallest gap between a ratio of such values and
# a rounding tie, so rounding the quotient once gives the exact answer.
_NUM = "decimal(20,4)"
_DEN = "decimal(20,2)"


def ratio(numerator: Column, denominator: Column, digits: int, scale: int = 1) -> Column:
    """``scale * numerator / denominator`` rounded half away from zero, as double.

    Rounding is done on the exact decimal quotient, so ``23 / 40`` gives 0.58
    and a mean of 100 and 101 gives 101, never a result shifted by binary
    floating point. NULL when the denominator is 0 or NULL. The numerator may
    be a count, a sum of money or a sum of ratings with up to four decimals;
    the denominator a count or a sum of money.
    """
    num = numerator.cast(_NUM)
    if scale != 1:
        num = num * F.lit(scale).cast(f"decimal({len(str(abs(scale)))},0)")
    quotient = F.try_divide(num, denominator.cast(_DEN))
    return F.round(quotient, digits).cast("double")


def sort_small(df: DataFrame, *cols) -> DataFrame:
    """Sort a result whose size is bounded by a small domain, in one task.

    For per-month, per-feature, per-bucket or per-reason results: the rows
    move to one partition and are sorted there, which skips the sampling pass
    and range shuffle of a global sort. Results that grow with the data (one
    row per account) use ``orderBy`` instead.
    """
    return df.repartition(1).sortWithinPartitions(*cols)


def month_label(date: Column) -> Column:
    """Calendar month of a date as ``yyyy-MM``."""
    return F.date_format(date, "yyyy-MM")


def month_index(date: Column) -> Column:
    """Months since year 0 (``year * 12 + month - 1``), for month arithmetic."""
    return (F.year(date) * 12 + F.month(date) - 1).cast("long")


def month_offset(later: Column, earlier: Column) -> Column:
    """Calendar-month boundaries crossed from ``earlier`` to ``later``.

    31 January to 1 February is 1, 1 February to 28 February is 0.
    """
    return month_index(later) - month_index(earlier)


def utc_date(ts: Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def bucket(value: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """First label whose upper edge (inclusive) holds ``value``; the last label otherwise.

    ``labels`` has one more entry than ``edges``. A NULL value falls through to
    the last label, as a searched CASE with an ELSE does.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("need exactly one more label than edges")
    expr = None
    for edge, label in zip(edges, labels):
        cond = value <= F.lit(edge)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    if expr is None:
        return F.lit(labels[-1])
    return expr.otherwise(labels[-1])


def range_labels(edges: Sequence[int], unit: str) -> list[str]:
    """Labels ``1-3 features``, ``4-7 features``, ..., ``13+ features`` from integer edges."""
    labels = []
    low = 1
    for edge in edges:
        labels.append(f"{low}-{edge} {unit}")
        low = edge + 1
    labels.append(f"{low}+ {unit}")
    return labels
