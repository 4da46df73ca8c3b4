"""Helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from churnscope.sources.sinks import stored

__all__ = ["stored", "unused_name"]


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it (names compare without case)."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
