"""Loading tables: a missing column or one of another type is refused by every job that reads all tables."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from churnscope import jobs
from churnscope.sources.tables import TABLE_NAMES, SchemaMismatch
from tests.conftest import data_dir


def _without_column(table: pa.Table) -> pa.Table:
    return table.drop_columns(["satisfaction_score"])


def _as_text(table: pa.Table) -> pa.Table:
    at = table.column_names.index("satisfaction_score")
    return table.set_column(at, "satisfaction_score", table["satisfaction_score"].cast(pa.string()))


@pytest.mark.parametrize("job", [jobs.table_load_check, jobs.full_report])
@pytest.mark.parametrize("change", [_without_column, _as_text])
def test_a_table_with_other_columns_is_refused(spark, scratch_dir, job, change):
    for name in TABLE_NAMES:
        table = pq.read_table(os.path.join(data_dir("odd"), f"{name}.parquet"))
        pq.write_table(change(table) if name == "support_tickets" else table, f"{scratch_dir}/{name}.parquet")
    with pytest.raises(SchemaMismatch, match="support_tickets.*satisfaction_score"):
        job(spark, scratch_dir)
