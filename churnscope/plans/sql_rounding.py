"""Exact half-away-from-zero rounding written as integer SQL, for the reference SQL.

The reference SQL next to each analysis states its result independently of
the Spark plan, in a dialect (DuckDB's) whose ``round`` works on binary
doubles. To state the exact answer it rounds ratios of integers instead:
``q = a / b`` rounded to ``digits`` is ``sign(a b) * floor((2 s |a| + |b|) / (2 |b|)) / s``
with ``s = 10^digits``, computed in 128-bit integers.
"""

from __future__ import annotations


def round_ratio_sql(
    num: str, den: str, digits: int, scale: int = 1, num_unit: int = 1, den_unit: int = 1
) -> str:
    """SQL for ``round(scale * num / den, digits)``, half away from zero; NULL if ``den`` is 0.

    ``num_unit`` and ``den_unit`` turn decimal operands into integers (100 for
    money, 10000 for ratings with up to four decimals).
    """
    s = 10**digits
    a = f"(CAST(({num}) * {num_unit} AS HUGEINT) * {scale * den_unit})"
    b = f"(CAST(({den}) * {den_unit} AS HUGEINT) * {num_unit})"
    return (
        f"(CASE WHEN ({den}) <> 0 THEN CAST(sign({a}) * sign({b}) * "
        f"((2 * {s} * abs({a}) + abs({b})) // (2 * abs({b}))) AS DOUBLE) / {s} END)"
    )


def pct_sql(num: str, den: str, digits: int = 2) -> str:
    """SQL for ``round(100 * num / den, digits)`` of two counts."""
    return round_ratio_sql(num, den, digits, scale=100)


def money_mean_sql(total: str, count: str, digits: int) -> str:
    """SQL for a mean of money (two decimals) rounded to ``digits``."""
    return round_ratio_sql(total, count, digits, num_unit=100)
