"""Liquidation limits: the price at or below which a sale is classified as a liquidation."""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from salesmix.functions.dates import date_from_parts, month_start
from salesmix.functions.numbers import parse_number, parse_integer
from salesmix.operators.catalog import map_asin_to_sku
from salesmix.operators.partitioning import partition_if_large
from salesmix.operators.sharing import with_columns_evaluated_once
from salesmix.operators.sizes import can_broadcast
from salesmix.operators.skew import join_lookup, join_skewed

# A limit applies to one SKU and calendar month, across all marketplaces and currencies.
LIMIT_KEY = ["sku", "month_start"]

IS_LIQUIDATION = "channel = 'Amazon' AND unit_price <= price_limit"
IS_MISSING_LIMIT = "channel = 'Amazon' AND price_limit IS NULL"

_LINE_COLUMNS = ("sku", "marketplace", "date", "qty", "price", "unit_price")


def type_limits(sheet: DataFrame) -> DataFrame:
    """Add `month_start`, `normal_value` and `limit_value`; each is null if it cannot be parsed."""
    return with_columns_evaluated_once(
        sheet,
        month_start=date_from_parts(parse_integer("limit_year"), col("limit_month")),
        normal_value=parse_number("normal_price"),
        limit_value=parse_number("liquidation_limit"),
    )


def clean_limits(sheet: DataFrame) -> DataFrame:
    """Keep the valid rows of the limits sheet, including duplicates, and add `price_limit`."""
    return (
        type_limits(sheet)
        .selectExpr(
            *LIMIT_KEY,
            "normal_value AS normal_price",
            "limit_value AS liquidation_limit",
            "normal_value * (1 - limit_value) AS price_limit",
        )
        .filter(
            "sku IS NOT NULL AND month_start IS NOT NULL AND price_limit IS NOT NULL"
        )
    )


def price_limits(sheet: DataFrame) -> DataFrame:
    """Return the highest limit per SKU and month, so an order qualifies if it meets any limit."""
    max_limit_sql = (
        "max(struct(price_limit, normal_price, -liquidation_limit AS negated)) AS best"
    )
    return (
        partition_if_large(clean_limits(sheet), *LIMIT_KEY)
        .groupBy(*LIMIT_KEY)
        # Aggregate price_limit separately so selecting only it prunes the struct and avoids a sort.
        .agg(expr(max_limit_sql), expr("max(price_limit) AS price_limit"))
        .selectExpr(
            *LIMIT_KEY,
            "best.normal_price",
            "-best.negated AS liquidation_limit",
            "price_limit",
        )
    )


def attach_price_limit(sales: DataFrame, limits: DataFrame) -> DataFrame:
    """Add `month_start` and that month's `price_limit`, which is null if the SKU has none."""
    with_month = sales.withColumn("month_start", month_start())
    return join_lookup(
        with_month, limits.select(*LIMIT_KEY, "price_limit"), LIMIT_KEY, "left"
    )


def filter_liquidation_orders(
    orders: DataFrame, listings: DataFrame, limits: DataFrame
) -> DataFrame:
    """Return Amazon order lines priced at or below their limit, using at most one shuffle."""
    if can_broadcast(listings):
        with_limits = attach_price_limit(map_asin_to_sku(orders, listings), limits)
    else:
        with_month = orders.withColumn("month_start", month_start())
        with_limits = join_skewed(
            with_month, listings.join(limits, "sku"), ["asin", "month_start"]
        )
    return with_limits.filter(IS_LIQUIDATION).select(*_LINE_COLUMNS)


def orders_missing_limit(sku_orders: DataFrame, limits: DataFrame) -> DataFrame:
    """Return Amazon order lines that have no limit and so are never classified as liquidations."""
    return (
        attach_price_limit(sku_orders, limits)
        .filter(IS_MISSING_LIMIT)
        .select(*_LINE_COLUMNS)
    )


def generate_limits(
    product_map: DataFrame,
    start: date,
    end: date,
    normal_price: float,
    liquidation_limit: float,
) -> DataFrame:
    """Generate the same limit for every SKU and monthly step from `start` to `end` (exclusive)."""
    num_steps = _count_monthly_steps(start, end)
    first_month_sql = f"DATE '{start.replace(day=1).isoformat()}'"
    return (
        product_map.select("sku")
        .filter("sku IS NOT NULL")
        .distinct()
        .selectExpr(
            "sku", f"explode(slice(sequence(0, {num_steps}), 1, {num_steps})) AS step"
        )
        .select(
            "sku",
            expr(f"add_months({first_month_sql}, step) AS month_start"),
            lit(float(normal_price)).alias("normal_price"),
            lit(float(liquidation_limit)).alias("liquidation_limit"),
        )
    )


def _count_monthly_steps(start: date, end: date) -> int:
    month_diff = (end.year - start.year) * 12 + end.month - start.month
    last_step_day = min(start.day, calendar.monthrange(end.year, end.month)[1])
    return max(month_diff + (last_step_day < end.day), 0)
