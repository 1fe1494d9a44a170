"""Test queries on small synthetic boundary cases against hand-calculated results."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from salesmix.functions.dates import MONTH_NAMES
from salesmix.queries import all_queries
from tests.builders import (
    EXAMPLE_TABLES,
    EXPORTED_AT,
    order_row,
    ppc_row,
    stockout_row,
    write_tables,
)
from tests.compare import assert_same_rows
from tests.together import start_concurrent_cases

LOOKUP_TABLES = {
    "asin_map": [(sku.lower(), sku) for sku in "ABCDEF"],
    "product_map": [(n, sku, "Acme", "Mugs") for n, sku in enumerate("ABCDEF")],
}
CASES: dict[str, tuple[str, list[tuple], dict]] = {}


def register_case(
    query_name: str, columns: str, expected: list[tuple], **tables: list[tuple]
) -> None:
    CASES[query_name] = columns, expected, LOOKUP_TABLES | tables


def make_date(month: int, day: int = 1, year: int = 2019) -> date:
    return date(year, month, day)


def sale_row(
    sale_date: date, sku: str, qty: float, unit_price: float = 10, **overrides
) -> tuple:
    return order_row(
        str(sale_date), sku.lower(), str(qty * unit_price), qty, **overrides
    )


def history_row(sale_date: date, sku: str, qty: int) -> tuple:
    return (
        sku,
        "US",
        str(sale_date.year),
        MONTH_NAMES[sale_date.month - 1],
        str(sale_date.day),
        str(qty),
        "10",
    )


def limit_row_at_15(month: str) -> tuple:
    return "A", "2019", month, "20", "0.25"


def period_stockout_row(period: str, days: int) -> tuple:
    return stockout_row(f"INVENTORY {period}.csv", "a", days)


register_case(
    "abc_classes",
    "sku place cumulative_share abc_class",
    [("A", 1, 0.8, "A"), ("B", 2, 0.95, "B"), ("C", 3, 0.975, "C"), ("D", 4, 1, "C")],
    order_lines=[
        sale_row(make_date(1), s, 1, price)
        for s, price in zip("DCBAE", (2.5, 2.5, 15, 80, -5))
    ],
)
register_case(
    "capped_ppc_allocation",
    "sku month_start ppc_qty organic_qty",
    [
        ("A", make_date(1), 0, 9),
        ("B", make_date(1), 0, 1),
        ("A", make_date(2), 1, 0),
        ("B", make_date(2), 5, 4),
    ],
    order_lines=[
        sale_row(make_date(m), s, qty)
        for m, s, qty in zip((1, 1, 2, 2), "ABAB", (9, 1, 1, 9))
    ],
    ppc_lines=[ppc_row("2019-02-01", "a", 6)],
)
register_case(
    "whole_unit_ppc_allocation",
    "sku ppc_orders organic_qty",
    [("A", 2, -1), ("B", 1, 0), ("C", 1, 0), ("D", 0, -1)],
    order_lines=[
        sale_row(make_date(1), sku, qty) for sku, qty in zip("CBAD", (1, 1, 1, -1))
    ],
    ppc_lines=[ppc_row("2019-01-01", "d", 4)],
)
register_case(
    "intermittent_demand_rate",
    "sku demand_days last_date demand_size gap_days daily_rate",
    [("A", 3, make_date(1, 19), 10, 5, 2)],
    order_lines=[
        sale_row(make_date(1, day), sku, qty)
        for day, sku, qty in zip((1, 5, 7, 19, 1), "AAAAB", (10, 20, -1, 1, 3))
    ],
)
register_case(
    "seasonal_index",
    "marketplace month_number years season_index",
    [("US", month, 1, {1: 9, 12: 3}.get(month, 0)) for month in range(1, 13)],
    order_lines=[sale_row(make_date(1), "A", 18), sale_row(make_date(12), "B", 6)]
    + [sale_row(make_date(month), "A", 1, marketplace="UK") for month in (1, 11)],
)
register_case(
    "daily_sales_anomalies",
    "date median_qty mad score",
    [(make_date(1, 2), 0, 0, 5.5), (make_date(1, 4), 0, 0, -5.5)],
    order_lines=[
        sale_row(make_date(1, day), "A", qty)
        for day, qty in enumerate((5, 5.5, -5, -5.5), 1)
    ],
)
register_case(
    "promotion_lift",
    "date sold_qty baseline_days baseline_qty lift_qty",
    [(make_date(1, 29), 7, 28, 4, 3), (make_date(1, 30), 1, 27, 2, -1)],
    order_lines=[
        sale_row(make_date(1, day), "A", qty)
        for day, qty in ((1, 58), (2, 54), (29, 7), (30, 1))
    ],
    promotion_history=[
        history_row(make_date(1, day), "A", qty)
        for day, qty in ((28, 0), (29, 1), (30, 1))
    ],
)
register_case(
    "rolling_sales_velocity",
    "net_qty qty_7d qty_28d sale_days_28d velocity",
    [(1, 1, 1, 1, 1 / 28), (2, 3, 3, 2, 3 / 28), (4, 6, 7, 3, 0.25), (7, 7, 14, 4, 0.5)]
    + [(15, 22, 28, 4, 1)],
    order_lines=[
        sale_row(make_date(1, d), "A", qty)
        for d, qty in zip((1, 7, 8, 28, 29), (1, 2, 4, 7, 15))
    ],
)
register_case(
    "monthly_growth",
    "sales_qty previous_month_qty previous_year_qty month_growth year_growth",
    [
        (2, 0, 0, None, None),
        (-1, 0, 0, None, None),
        (4, -1, 0, None, None),
        (6, 4, 2, 0.5, 2),
    ],
    shopify_history=[
        history_row(make_date(m, 1, 2018), "A", qty)
        for m, qty in ((1, 2), (11, -1), (12, 4))
    ]
    + [history_row(make_date(1), "A", 6)],
)
register_case(
    "sales_mix_rollup",
    "level sales_type skus sales_qty qty_share",
    [
        (level, *metrics)
        for level in ("group", "brand", "country")
        for metrics in [("Shopify", 2, 3, 0.75), ("Wholesale", 1, 1, 0.25)]
        + [("Shopify", 1, 2, None), ("Wholesale", 1, -2, None)]
    ],
    shopify_history=[
        history_row(make_date(1), "A", 3),
        history_row(make_date(1), "B", 0),
        history_row(make_date(2), "A", 2),
    ],
    wholesale_history=[
        history_row(make_date(1), "B", 1),
        history_row(make_date(2), "A", -2),
    ],
)
register_case(
    "sales_type_pivot",
    "ppc_qty organic_qty shopify_qty wholesale_qty total_qty total_revenue out_of_stock_days",
    [(2, 3, 3, 0, 8, 80, 4)],
    order_lines=[sale_row(make_date(1), "A", 5)],
    ppc_lines=[ppc_row("2019-01-09", "a", 2)],
    shopify_history=[history_row(make_date(1), "A", 3)],
    stockout_lines=[period_stockout_row("January 2019", 4)],
)
register_case(
    "top_skus_per_group",
    "place sku",
    list(enumerate("CABDE", 1)),
    shopify_history=[
        history_row(make_date(1), s, qty)
        for s, qty in zip("FEDCBA", (-1, -1, 0, 5, 1, 1))
    ],
)
register_case(
    "stockout_lost_sales",
    "month_start out_days in_stock_days sold_qty lost_qty",
    [(make_date(2), 9, 81, 162, 18), (make_date(3), 31, 50, 100, 62)],
    order_lines=[
        sale_row(make_date(12, 31, 2018), "A", 62),
        sale_row(make_date(1), "A", 100),
    ],
    stockout_lines=[
        period_stockout_row("February 2019", 9),
        period_stockout_row("March 2019", 40),
    ],
)
register_case(
    "stockout_streaks",
    "first_month last_month months out_days",
    [(make_date(12, 1, 2018), make_date(1), 2, 32), (make_date(3), make_date(3), 1, 2)],
    stockout_lines=[period_stockout_row("December 2018", 40)]
    + [
        period_stockout_row(f"{month} 2019", days)
        for month, days in zip(MONTH_NAMES, (1, 0, 2))
    ],
)
register_case(
    "stockout_period_from_end",
    "year month day",
    [(2019, "January", 31), (2020, "February", 29), *[(None, None, None)] * 3],
    stockout_lines=[
        ("US", "a", 1, end_date, "INVENTORY May 2019.csv", EXPORTED_AT)
        for end_date in (
            " 1/31/2019 23:59",
            "2020-02-29T0",
            "2019-02-29",
            "2019-01-311",
            None,
        )
    ],
)
register_case(
    "liquidation_episodes",
    "first_date last_date sale_days qty lowest_price",
    [
        (make_date(1), make_date(1, 15), 2, 4, 8),
        (make_date(1, 30), make_date(1, 30), 1, 2, 15),
    ],
    order_lines=[
        sale_row(make_date(1, d), "A", 2, p)
        for d, p in ((1, 10), (15, 8), (20, 16), (30, 15))
    ],
    liquidation_limits=[limit_row_at_15("January")],
)
register_case(
    "liquidation_limit_sensitivity",
    "limit_pct tested_qty liquidation_lines liquidation_qty",
    [(pct, 7, 2, 3) if pct <= 25 else (pct, 7, 1, 1) for pct in range(5, 55, 5)],
    order_lines=[
        sale_row(make_date(1), *line)
        for line in zip("AAAB", (2, 1, 4, 9), (15, 10, 20, 1))
    ],
    liquidation_limits=[limit_row_at_15("January")],
)
register_case(
    "liquidations_with_carried_limits",
    "month_start limit_month price_limit amazon_qty liquidation_qty",
    [
        (make_date(1), None, None, 1, 0),
        (make_date(2), make_date(2), 15, 2, 2),
        (make_date(12), make_date(2), 15, 12, 4),
    ],
    order_lines=[
        sale_row(make_date(month), "A", qty, price)
        for month, qty, price in ((1, 1, 10), (2, 2, 15), (12, 4, 10), (12, 8, 15.01))
    ],
    liquidation_limits=[limit_row_at_15("February")],
)
register_case(
    "observed_normal_prices",
    "month_start line_count observed_price lines_at_price sheet_price",
    [
        (make_date(1), 2, 10, 2, 20),
        (make_date(3), 3, 10, 2, None),
        (make_date(4), 2, 12, 1, None),
    ],
    order_lines=[
        sale_row(make_date(m), "A", 1, price)
        for m, price in ((1, 10), (1, 10), (3, 12), (4, 11))
    ],
    liquidation_limits=[limit_row_at_15("January")],
)
register_case(
    "unit_reconciliation",
    "ordered unmapped non_amazon liquidation promotion no_product no_ppc_total attributed",
    [
        (13, 1, 1, 1, 1, 1, 0, 8),
        (50, *[0] * 5, 50, 0),
        (4, *[0] * 6, 4),
        (10, *[0] * 6, 10),
    ],
    **EXAMPLE_TABLES,
)
register_case(
    "ppc_allocation_gap",
    "reported allocated gap skus negative_organic_skus",
    [
        (2, 2, 0, 2, 0),
        (8, 8, 0, 2, 2),
        (None, 0, None, 1, 0),
        (4, 4, 0, 1, 0),
        (3, 0, -3, 0, 0),
    ],
    **EXAMPLE_TABLES
    | {"ppc_lines": [*EXAMPLE_TABLES["ppc_lines"], ppc_row("2019-03-01", "a1", 3)]},
)
register_case(
    "promotions_beyond_sales",
    "date problem promotion_qty available_qty excess_qty",
    [
        (make_date(1, 2), "exceeds_sales", 3, 2, 1),
        (make_date(1, 3), "no_sales", 1, 0, 1),
    ],
    order_lines=[sale_row(make_date(1, 1), "A", 2), sale_row(make_date(1, 2), "A", 2)],
    promotion_history=[
        history_row(make_date(1, d), "A", q)
        for d, q in zip((1, 1, 2, 3, 4), (2, 2, 3, 1, 0))
    ],
)
register_case(
    "revenue_against_receipts",
    "qty receipts reported_revenue weighted_price",
    [(4, 70, 60, 17.5), (0, 0, 0, None)],
    order_lines=[sale_row(make_date(1), "A", 1), sale_row(make_date(1), "A", 3, 20)]
    + [sale_row(make_date(2), "A", 1), sale_row(make_date(2, 2), "A", -1)],
)
register_case(
    "price_elasticity",
    "observations series elasticity",
    [(3, 2, -2)],
    order_lines=[sale_row(make_date(1), "A", 16), sale_row(make_date(2), "A", 4, 20)]
    + [sale_row(make_date(3), "A", -1), sale_row(make_date(1), "B", 1, 99)],
)
register_case(
    "lookup_conflicts",
    "table_name lookup_key period answers row_count",
    [("asin_map", "a", "", 2, 3), ("product_map", "A", "", 2, 2)]
    + [("liquidation_limits", "A", "2019-05", 2, 2)],
    asin_map=[("a", "A"), ("a", "A"), ("a", "B"), ("b", "B"), ("b", "B"), ("b", None)],
    product_map=[(1, "A", "Acme", "Mugs"), (2, "A", "Acme", None)],
    liquidation_limits=[limit_row_at_15("May"), ("A", "2019", "May", "20", "0.5")]
    + [limit_row_at_15("June"), ("A", "2019", "June", "30", "0.5")],
)
register_case(
    "overlapping_order_exports",
    "file_name line_count seen_before repeated_within",
    [("z", 2, 0, 1), ("a", 3, 2, 1), ("b", 1, 1, 0)],
    order_lines=[
        sale_row(make_date(1), "A", 1, file_name="z", exported_at=datetime(2019, 2, 1))
    ]
    * 2
    + [
        sale_row(make_date(1), sku, 1, file_name=file)
        for sku, file in zip("BAAB", "baaa")
    ],
)
register_case(
    "near_miss_keys",
    "key_kind written suggestion candidates",
    [("asin", "é1", " É1", 2), ("sku", "b ", "B", 1)],
    order_lines=[sale_row(make_date(1), asin, 1) for asin in ("é1", "é 1", "x")],
    asin_map=[("É1", "A"), (" É1", "A"), ("x", "b ")],
)
register_case(
    "refund_exposure",
    "sku sold_qty refunded_qty refunded_receipts requested_qty refund_rate",
    [("A", 8, 2, 20, 1, 0.25)],
    order_lines=[
        sale_row(make_date(1), sku, qty, refunded=refund_status)
        for sku, qty, refund_status in zip(
            "AAAB", (5, 2, 1, -1), (None, " YES", "requested", "Yes")
        )
    ],
)
register_case(
    "order_arrival_lag",
    "lag_months line_count qty arrived_share",
    [(0, 1, 2, 0.25), (1, 2, 4, 0.75), (3, 1, 2, 1)],
    order_lines=[
        sale_row(day, "A", 2)
        for day in (
            make_date(3),
            make_date(2, 28),
            make_date(2),
            make_date(12, 31, 2018),
        )
    ],
)
register_case(
    "campaign_returns",
    "campaign_id days spend ppc_orders sold_qty receipts cost_per_order",
    [(1, 2, 6, 3, 2, 20, 2), (2, 423, None, 3, 5, 50, None), (3, 0, 0, 0, 0, 0, None)],
    order_lines=[
        sale_row(make_date(1, day), "A", qty)
        for day, qty in ((1, 8), (2, 1), (3, 2), (4, 4))
    ],
    ppc_lines=[ppc_row("2019-01-03", "a", 6)] * 2,
    ad_campaigns=[
        (1, "US", "a", make_date(1, 2), make_date(1, 3), 3.0),
        (2, "US", "a", make_date(1, 3), None, None),
    ]
    + [(3, "US", "a", make_date(1, 4), make_date(1, 3), 1.0)],
)
register_case(
    "orders_in_declared_date_formats",
    "date date_format",
    [
        (make_date(5, 1), "M/d/yyyy"),
        (make_date(1, 13), "d/M/yyyy"),
        (make_date(9, 5), "MMM d, yyyy"),
    ]
    + [
        (make_date(6, 7), "d MMM yyyy"),
        (make_date(1, 2), "yyyy/M/d"),
        (make_date(1, 3), "yyyy-M-d"),
    ],
    order_lines=[
        order_row(raw_date, "a", "1")
        for raw_date in [
            "05/01/2019",
            "13/01/2019",
            " sEP 5, 2019 1:00",
            "7 June 2019",
            "2019/1/2T",
        ]
        + [
            "2019-01-03",
            "Sept 5, 2019",
            "2019-02-30",
            "0000-01-01",
            "1/1/20190",
            "43511",
            None,
        ]
    ],
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("by_hand")

    def run_case(name: str) -> None:
        columns, expected, tables = CASES[name]
        result_df = all_queries()[name](spark, write_tables(base_dir / name, tables))
        assert_same_rows(result_df.select(columns.split()), expected)

    yield from start_concurrent_cases(request, "test_worked_example", run_case)


@pytest.mark.parametrize("name", CASES)
def test_worked_example(results, name):
    results[name].result()
