"""Test sales attribution on small datasets that can be verified by hand."""

from __future__ import annotations

from datetime import date

import pytest

from salesmix.operators import attribution, limits
from salesmix.plans.flow import AttributionRules, SalesPipeline
from salesmix.queries import attribution as attribution_queries
from salesmix.queries import quality
from tests.builders import make_pipeline, order_row, ppc_row, stockout_row
from tests.compare import assert_same_rows

JANUARY = date(2019, 1, 1)
FEBRUARY = date(2019, 2, 1)
TWO_SKU_LOOKUPS = {
    "asin_map": [("a", "A"), ("b", "B")],
    "product_map": [(1, "A", "Acme", "Mugs"), (2, "B", "Acme", "Mugs")],
}


def test_example_allocates_ppc_per_marketplace(spark, example_dir):
    assert_same_rows(
        attribution_queries.allocate_ppc(spark, example_dir),
        [
            ("A", "UK", JANUARY, 50, 20, None, None),
            ("A", "UK", FEBRUARY, 10, 20, 4, 6),
            ("A", "US", JANUARY, 6, 19, 2, 4),
            ("A", "US", FEBRUARY, 2, 20, 5, -3),
            ("B", "US", JANUARY, 2, 30, 0, 2),
            ("B", "US", FEBRUARY, 2, 10, 3, -1),
        ],
    )


def test_example_reports_every_dropped_order_line(spark, example_dir):
    assert_same_rows(
        quality.order_exceptions(spark, example_dir).select("asin", "sku", "reason"),
        [
            ("a1", None, "price"),
            ("a1", None, "customer_pays"),
            ("a1", None, "zero_qty"),
            ("zz", None, "no_sku"),
            ("b1", "B", "no_limit"),
        ],
    )
    assert_same_rows(
        quality.skus_missing_product(spark, example_dir), [("C", "not_listed")]
    )


def test_units_without_ppc_data_can_count_as_organic(spark, example_dir):
    pipeline = SalesPipeline.from_folder(
        spark, example_dir, AttributionRules(missing_ppc="organic")
    )
    missing_ppc_df = pipeline.allocation.filter("ppc_total IS NULL")
    allocation_df = missing_ppc_df.select("marketplace", "ppc_orders", "organic_orders")
    assert_same_rows(allocation_df, [("UK", 0, 50)])


def test_ppc_and_organic_orders_are_rounded_independently(spark):
    lines = [
        order_row("2019-01-05", "a", "30", 3),
        order_row("2019-01-05", "b", "30", 3),
    ]
    pipeline = make_pipeline(
        spark,
        order_lines=lines,
        ppc_lines=[ppc_row("2019-01-05", "a", 3)],
        **TWO_SKU_LOOKUPS,
    )
    allocation_df = pipeline.allocation.select(
        "product_sum", "ppc_orders", "organic_orders"
    )
    assert_same_rows(allocation_df, [(3, 2, 2)] * 2)


def test_group_with_zero_net_sales_has_zero_portions(spark):
    lines = [
        order_row("2019-01-05", "a", "20", 2),
        order_row("2019-01-05", "b", "-20", -2),
    ]
    portions = make_pipeline(spark, order_lines=lines, **TWO_SKU_LOOKUPS).portions
    assert_same_rows(portions.select("portion"), [(0,)] * 2)


def test_promotions_are_deduplicated_before_summing(spark):
    promotions = [
        ("A", "US", "2019", "January", "5", qty, "4") for qty in ("2", "3", "3.0")
    ]
    lines = [order_row("2019-01-05", "a", "100", 10)]
    pipeline = make_pipeline(
        spark, order_lines=lines, promotion_history=promotions, **TWO_SKU_LOOKUPS
    )
    assert_same_rows(
        pipeline.daily_net_sales.select("promotion_qty", "net_qty"), [(5, 5)]
    )


def test_order_matches_highest_price_limit_once_using_float_comparison(spark):
    limit_rows = [
        ("A", "2019", "January", "20", limit) for limit in ("0.5", "0.25", "0.25")
    ]
    limit_rows.append(("B", "2019", "January", "10", "0.9"))
    lines = [order_row("2019-01-05", "a", "12"), order_row("2019-01-05", "b", "1")]
    pipeline = make_pipeline(
        spark, order_lines=lines, liquidation_limits=limit_rows, **TWO_SKU_LOOKUPS
    )
    liquidations_df = limits.filter_liquidation_orders(
        pipeline.clean_orders, pipeline.listings, pipeline.price_limits
    )
    assert_same_rows(liquidations_df.select("sku"), [("A",)])


def test_order_joins_to_each_distinct_sku_and_null_keys_do_not_match(spark):
    asin_sku_pairs = [("x", "A"), ("x", "A"), ("x", "B"), (None, "C"), ("x", None)]
    lines = [order_row("2019-01-05", asin, "9") for asin in ("x", "X", None)]
    pipeline = make_pipeline(spark, order_lines=lines, asin_map=asin_sku_pairs)
    assert_same_rows(pipeline.sku_orders.select("sku", "qty"), [("A", 1), ("B", 1)])


def test_stockout_days_come_from_first_listing_even_if_null(spark):
    file_name = "INVENTORY May 2019.csv"
    lines = [
        stockout_row(file_name, "a", None),
        stockout_row(file_name, "b", 4),
        stockout_row(file_name, "b", None),
    ]
    pipeline = make_pipeline(
        spark, stockout_lines=lines, asin_map=[("a", "A"), ("b", "A"), ("b", "B")]
    )
    assert_same_rows(
        pipeline.sku_stockouts.select("sku", "out_of_stock_days"),
        [("A", None), ("B", 4)],
    )


@pytest.mark.parametrize(
    "window_rows, expected",
    [(1, [0.25, 0.75, 0.5]), (2, [0.25, 0.5, 0.625]), (3, [0.25, 0.5, 0.5])],
)
def test_smoothing_skips_months_without_sales(spark, window_rows, expected):
    rows = [
        ("A", "US", date(2019, m, 1), share)
        for m, share in ((1, 0.25), (6, 0.75), (7, 0.5))
    ]
    portions = spark.createDataFrame(
        rows, ["sku", "marketplace", "month_start", "portion"]
    )
    smoothed_df = attribution.smooth_portions(portions, window_rows).orderBy(
        "month_start"
    )
    assert [row.smoothed_portion for row in smoothed_df.collect()] == expected


@pytest.mark.parametrize(
    "rules", [AttributionRules(0), AttributionRules(missing_ppc="ignore")]
)
def test_rejects_invalid_attribution_rules(spark, rules):
    with pytest.raises(ValueError, match="must be"):
        make_pipeline(spark, rules).allocation.collect()
