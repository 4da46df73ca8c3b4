"""Column expressions shared by the analyses."""

from churnscope.functions.expressions import (
    bucket,
    month_index,
    month_label,
    month_offset,
    ratio,
    sort_small,
    utc_date,
)

__all__ = ["bucket", "month_index", "month_label", "month_offset", "ratio", "sort_small", "utc_date"]
