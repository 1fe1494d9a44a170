"""Test that no task buffers a whole file split or sorts the full input. All rows are synthetic."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from salesmix.operators import catalog, sales
from salesmix.plans.flow import SalesPipeline
from salesmix.streaming import summary
from tests import builders
from tests.compare import assert_same_rows
from tests.test_scale import get_final_plan, make_skewed_df
from tests.test_step_sizes import MONTHS, ROWS_PER_TASK, SKUS, assert_evenly_partitioned
from tests.test_task_sizes import make_session

SKU_MONTHS = [(n, month, day) for n in range(SKUS) for month, day in MONTHS.items()]


@pytest.fixture
def session(spark):
    return make_session(spark, ROWS_PER_TASK)


def make_stored_pipeline(session, input_dir, **tables: list) -> SalesPipeline:
    return SalesPipeline.from_folder(
        session, builders.write_tables(input_dir, builders.EXAMPLE_TABLES | tables)
    )


def assert_aggregated_in_small_partitions(df: DataFrame, row_predicate: str) -> None:
    """Assert one row per group, small partitions, and no aggregate or sort in the scan stage."""
    assert_evenly_partitioned(df, len(SKU_MONTHS), row_predicate)
    scan_stage_plan = get_final_plan(df).rpartition("Exchange")[2]
    assert not re.search("Aggregate|Sort", scan_stage_plan)


@pytest.mark.parametrize("by_price", [True, False])
def test_order_lines_are_aggregated_in_small_partitions(session, tmp_path, by_price):
    lines = [builders.order_row(day, f"a{n}", "$60", 3) for n, _, day in SKU_MONTHS] * 2
    orders = make_stored_pipeline(session, tmp_path, order_lines=lines).clean_orders
    row_predicate = "line_count = 2 AND qty = 6 AND receipts = 120 AND unit_price = 20"
    assert_aggregated_in_small_partitions(
        sales.preaggregate_orders(orders, by_price), row_predicate
    )


def test_skewed_listing_is_aggregated_across_partitions(session, tmp_path):
    lines = [builders.order_row(day, "a1", f"${n}", 1) for n, _, day in SKU_MONTHS] * 2
    orders = make_stored_pipeline(session, tmp_path, order_lines=lines).clean_orders
    assert_aggregated_in_small_partitions(
        sales.preaggregate_orders(orders, by_price=True), "line_count = 2"
    )


@pytest.mark.parametrize("listed, sorts", [(2 * ROWS_PER_TASK, False), (1_000, True)])
def test_sku_join_sorts_only_when_lookup_is_too_large(session, listed, sorts):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    listings = session.range(listed).selectExpr(
        "string(id) AS asin", "concat('S', id) AS sku"
    )
    input_df = session.range(4_000).selectExpr("string(id % 2000) AS asin")
    mapped_df = catalog.map_asin_to_sku(input_df, listings)
    assert ("Sort" in get_final_plan(mapped_df)) == sorts
    assert_same_rows(mapped_df, [(str(n), f"S{n}") for n in range(listed)] * 2)


def test_sku_join_splits_skewed_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    listings = catalog.build_listing_lookup(
        session.range(1_000).selectExpr("id AS asin", "-id AS sku")
    )
    mapped_df = catalog.map_asin_to_sku(
        make_skewed_df(session).withColumnRenamed("key", "asin"), listings
    )
    assert "ShuffledHashJoin(skew=true)" in get_final_plan(mapped_df)


def test_latest_records_are_selected_in_small_partitions(session):
    versions = session.range(2 * len(SKU_MONTHS)).selectExpr(
        "id DIV 2 AS sku", "id % 2 AS version"
    )
    assert_aggregated_in_small_partitions(
        summary._get_latest_records(["sku"], versions), "version = 1"
    )


def test_overlapping_ppc_exports_are_deduplicated_in_small_partitions(
    session, tmp_path
):
    lines = [builders.ppc_row(day, f"a{n}", 4) for n, _, day in SKU_MONTHS] * 2
    counts = make_stored_pipeline(session, tmp_path, ppc_lines=lines).listing_ppc
    assert_aggregated_in_small_partitions(counts, "ppc_orders = 4")


def test_highest_price_limits_are_selected_in_small_partitions(session, tmp_path):
    limit_rows = [
        (f"S{n}", "2019", m, price, "0.25")
        for n, m, _ in SKU_MONTHS
        for price in ("20", "40")
    ]
    limits = make_stored_pipeline(
        session, tmp_path, liquidation_limits=limit_rows
    ).price_limits
    assert_aggregated_in_small_partitions(
        limits, "normal_price = 40 AND price_limit = 30"
    )


def test_inventory_exports_are_aggregated_in_small_partitions(session, tmp_path):
    lines = [
        builders.stockout_row(f"INVENTORY {month} 2019.csv", f"a{n}", days)
        for n, month, _ in SKU_MONTHS
        for days in (5, None, 2)
    ]
    stockouts = make_stored_pipeline(
        session, tmp_path, stockout_lines=lines
    ).listing_stockouts
    assert_aggregated_in_small_partitions(stockouts, "out_of_stock_days = 2")
