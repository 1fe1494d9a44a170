"""Tests that the full pipeline minimizes shuffles regardless of lookup table size."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from salesmix.plans.flow import SalesPipeline
from tests.builders import EXAMPLE_TABLES, order_row, write_tables
from tests.compare import assert_same_rows
from tests.test_scale import get_final_plan


def get_shuffle_keys(df: DataFrame) -> list[str]:
    """Execute a query and return the partitioning keys of each hash shuffle."""
    df.collect()
    plan = re.sub(r"#\d+", "", df._jdf.queryExecution().executedPlan().toString())
    return re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", plan.partition("Initial Plan")[0]
    )


@pytest.fixture(scope="module")
def flow(shuffling_spark, messy_dir) -> SalesPipeline:
    return SalesPipeline.from_folder(shuffling_spark, messy_dir)


def test_exception_candidates_are_shuffled_once_and_keep_all_reasons(
    spark, shuffling_spark, tmp_path
):
    # Synthetic order lines: one with no ASIN, one whose ASIN maps to two SKUs, and two rejected lines.
    edge_cases = [
        order_row("2019-01-05", None, "$20"),
        order_row("2031-05-05", "twin", "$20"),
        order_row("2031-05-06", "twin", "$20", channel="Non-Amazon"),
        order_row("2031-05-07", "twin", "$20", 0),
        order_row(None, None, "$20"),
    ]
    tables = {
        "order_lines": edge_cases * 2,
        "asin_map": [("twin", "A"), ("twin", "B"), ("twin", "B")],
    }
    folder = write_tables(tmp_path, EXAMPLE_TABLES | tables)
    exceptions = SalesPipeline.from_folder(shuffling_spark, folder).order_exceptions
    expected = [
        (None, None, "no_sku"),
        ("twin", "A", "no_limit"),
        ("twin", "B", "no_limit"),
    ]
    expected += [("twin", None, "zero_qty"), (None, None, "order_date")]
    assert_same_rows(exceptions.select("asin", "sku", "reason"), expected * 2)
    assert_same_rows(
        exceptions, SalesPipeline.from_folder(spark, folder).order_exceptions
    )
    assert get_final_plan(exceptions).count("SortMergeJoin") == 1
