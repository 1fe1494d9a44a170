"""Tests that steps other than the daily aggregation also bound partition size. Data is synthetic."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc

from salesmix.analytics import mix
from salesmix.models import incrementality, panel
from salesmix.operators import skew
from salesmix.plans.flow import SalesPipeline
from salesmix.session import materialize
from tests.builders import (
    EXAMPLE_TABLES,
    order_row,
    ppc_row,
    stockout_row,
    write_tables,
)
from tests.test_scale import get_final_plan, max_partition_rows
from tests.test_task_sizes import make_session

SKUS = 2_000
ROWS_PER_TASK = 400
MONTHS = {"January": "2019-01-05", "February": "2019-02-05"}
EXPECTED_PARTITIONS = SKUS * len(MONTHS) // ROWS_PER_TASK


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write tables where every SKU has identical sales, PPC and stockout data for two months."""
    sku_months = [(n, month, day) for n in range(SKUS) for month, day in MONTHS.items()]
    tables = {
        "order_lines": [order_row(day, f"a{n}", "$60", 3) for n, _, day in sku_months],
        "ppc_lines": [ppc_row(day, f"a{n}", 1) for n, _, day in sku_months] * 2,
        "stockout_lines": [
            stockout_row(f"INVENTORY {m} 2019.csv", f"a{n}", 2)
            for n, m, _ in sku_months
        ],
        "shopify_history": [
            (f"S{n}", "US", "2019", m, "5", "4", "10") for n, m, _ in sku_months
        ]
        * 2,
        "promotion_history": [],
        "wholesale_history": [],
        "asin_map": [(f"a{n}", f"S{n}") for n in range(SKUS)],
        "product_map": [(n, f"S{n}", "Acme", "Mugs") for n in range(SKUS)],
    }
    return write_tables(tmp_path_factory.mktemp("catalogue"), EXAMPLE_TABLES | tables)


@pytest.fixture
def flow(spark, folder) -> SalesPipeline:
    return SalesPipeline.from_folder(make_session(spark, ROWS_PER_TASK), folder)


def assert_evenly_partitioned(df: DataFrame, count: int, condition: str) -> None:
    """Assert that `df` has `count` rows, all satisfying `condition`, and no oversized partition."""
    materialized = materialize(df)
    assert tuple(
        materialized.selectExpr("count(*)", f"count_if({condition})").first()
    ) == (count, count)
    assert max_partition_rows(materialized) < 1.5 * count / EXPECTED_PARTITIONS


def count_last_shuffle_partitions(df: DataFrame, *keys: str) -> int:
    """Execute a query and return the partition count of its last repartition by `keys`, or 0 if none."""
    keys_pattern = "".join(rf"{key}#\d+, " for key in keys)
    match = re.search(
        rf"hashpartitioning\({keys_pattern}(\d+)\), REPARTITION_BY_NUM",
        get_final_plan(df),
    )
    return int(match[1]) if match else 0


def test_monthly_growth_keeps_partitions_small(flow):
    zero_growth = "month_growth <=> if(month(month_start) = 2, 0, NULL)"
    assert_evenly_partitioned(
        mix.monthly_growth(flow.monthly_sales), 6 * SKUS, zero_growth
    )


def test_ppc_deduplication_keeps_partitions_small(flow):
    assert_evenly_partitioned(flow.sku_ppc, 2 * SKUS, "ppc_orders = 1")


def test_stockout_first_listing_selection_keeps_partitions_small(flow):
    assert_evenly_partitioned(flow.sku_stockouts, 2 * SKUS, "out_of_stock_days = 2")


def test_sales_type_pivot_keeps_partitions_small(flow):
    condition = "ppc_qty = 1 AND organic_qty = 2 AND shopify_qty = 4 AND country = 'US'"
    assert_evenly_partitioned(
        mix.sales_type_pivot(flow.monthly_facts), 2 * SKUS, condition
    )


def test_history_sheet_aggregation_keeps_partitions_small(flow):
    assert_evenly_partitioned(
        flow.history_types, 2 * SKUS, "sales_qty = 4 AND avg_sale_price = 10"
    )


def test_portion_smoothing_keeps_partitions_small(flow):
    assert_evenly_partitioned(
        flow.allocation_basis, 2 * SKUS, f"smoothed_portion = 1 / {SKUS}"
    )


def test_materialized_daily_sales_stockout_join_keeps_partitions_small(flow):
    flow.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    flow.store("daily_sales", "sku_stockouts")
    report = flow.daily_report(flow.daily_sales)
    assert_evenly_partitioned(
        report, 2 * SKUS, "revenue = 60 AND out_of_stock_days = 2"
    )


def test_rolling_features_keep_partitions_small(flow):
    activity = materialize(panel.aggregate_monthly_activity(flow.daily_sales))
    panel_df = panel.build_monthly_panel(
        activity, flow.sku_stockouts, panel.to_month_index(date(2019, 3, 1))
    )
    features = panel_df.selectExpr(f"{panel.rolling_sql('max(qty)', 12)} AS most")
    assert_evenly_partitioned(features, 3 * SKUS, "most = 3")


def test_ppc_incrementality_keeps_partitions_small(flow):
    stockouts = flow.sku_stockouts.filter("month(month_start) = 1")
    estimate = incrementality.ppc_incrementality(
        flow.daily_sales, flow.sku_ppc, flow.promotions, stockouts, flow.products
    )
    assert (
        count_last_shuffle_partitions(estimate, "sku", "marketplace")
        >= EXPECTED_PARTITIONS
    )
    assert [(row.ppc_orders, row.observations) for row in estimate.collect()] == [
        (2 * SKUS, 1)
    ]


def test_running_totals_over_one_large_group_keep_partitions_small(flow):
    df = flow.spark.range(8_000).selectExpr("id", "id DIV 8000 AS key", "2 AS units")
    ranked = materialize(skew.with_running_totals(df, ["key"], [asc("id")], ["units"]))
    condition = "place = id + 1 AND running_units = 2 * place AND total_units = 16000"
    assert ranked.count() == ranked.filter(condition).count() == 8_000
    assert (
        ranked.groupBy("range_id").count().agg(F.max("count")).first()[0]
        < 1.5 * ROWS_PER_TASK
    )
    # Ranges are hash-partitioned, so one partition may hold several of them.
    assert max_partition_rows(ranked) < 8_000 / 3
