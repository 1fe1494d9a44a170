"""Tests that the streaming summary selects and reads rows with few shuffles. Data is synthetic."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import DataFrame

from salesmix.operators.screening import screen
from salesmix.streaming import summary
from tests.builders import order_row, write_tables
from tests.compare import assert_same_rows
from tests.test_scale import count_shuffled_rows

JANUARY = date(2019, 1, 1)


@pytest.mark.parametrize("sizes", [(5_000, 10, 5), (10, 5_000, 5), (0, 5_000, 5)])
def test_read_shuffles_only_potentially_superseded_rows(spark, tmp_path, sizes):
    table = summary._versioned_table(spark, str(tmp_path), ["sku", "month_start"])
    latest_qty_by_sku = {}
    for load_id, size in enumerate(sizes):
        df = spark.range(size).selectExpr(
            "nullif(id, 3) AS sku",
            f"DATE '{JANUARY}' AS month_start",
            f"id + {load_id} AS qty",
        )
        summary._upsert(table, str(load_id), df)
        latest_qty_by_sku |= {None if n == 3 else n: n + load_id for n in range(size)}
    expected = [(sku, JANUARY, qty) for sku, qty in latest_qty_by_sku.items()]
    assert_same_rows(table.read().drop("version"), expected)
    assert count_shuffled_rows(table.read()) < 100
