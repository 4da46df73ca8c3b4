"""Table schemas, checked loading and table writers."""

from churnscope.sources.tables import (
    SCHEMAS,
    TABLE_NAMES,
    SchemaMismatch,
    Tables,
    check_columns,
    load_table,
    load_tables,
)

__all__ = [
    "SCHEMAS",
    "TABLE_NAMES",
    "SchemaMismatch",
    "Tables",
    "check_columns",
    "load_table",
    "load_tables",
]
