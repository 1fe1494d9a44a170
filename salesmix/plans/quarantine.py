"""Quarantine PPC, stock-out, limit and history rows that are partly or wholly invalid."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from salesmix.operators.quality import CHECKED_TABLES, find_invalid_rows
from salesmix.sinks.reports import overwrite_table


def quarantine_unusable(tables: Mapping[str, DataFrame], output_path: str) -> DataFrame:
    """Overwrite the quarantine table at `output_path` and return row counts by table and status.

    Values are parsed only once: a table's `ok` count is its row count minus its quarantined rows.
    """
    quarantined_df = overwrite_table(find_invalid_rows(tables), output_path)
    count_deltas = quarantined_df.selectExpr(
        "table_name", "stack(2, status, 1, 'ok', -1) AS (status, rows)"
    )
    base_counts = (
        tables[name].selectExpr(
            f"'{name}' AS table_name", "'ok' AS status", "1 AS rows"
        )
        for name in CHECKED_TABLES
    )
    return (
        reduce(DataFrame.unionByName, base_counts, count_deltas)
        .groupBy("table_name", "status")
        .agg(expr("sum(rows) AS row_count"))
        .filter("row_count > 0")
    )
