"""Analytics for tuning liquidation limits and detecting liquidation episodes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_if,
    datediff,
    explode,
    expr,
    lag,
    last,
    lit,
    struct,
)

from salesmix.functions.dates import month_start
from salesmix.operators.catalog import map_asin_to_sku
from salesmix.operators.limits import LIMIT_KEY
from salesmix.operators.sharing import mark_for_exchange_reuse
from salesmix.operators.skew import join_lookup
from salesmix.schemas import MONTH_KEY, SERIES_KEY


def aggregate_monthly_prices(orders: DataFrame, listings: DataFrame) -> DataFrame:
    """Aggregate Amazon order lines by ASIN, marketplace, month and unit price, then map to SKUs."""
    monthly_prices = (
        orders.filter("channel = 'Amazon'")
        .groupBy("asin", "marketplace", month_start(), "unit_price")
        .agg(expr("count(*) AS line_count"), expr("sum(qty) AS qty"))
    )
    return map_asin_to_sku(monthly_prices, listings)


def observed_normal_prices(
    orders: DataFrame, listings: DataFrame, limits: DataFrame, window_months: int = 3
) -> DataFrame:
    """Infer the normal price as the modal order line price in a window ending with the current month.

    Ties resolve to the higher price. Marketplaces are pooled, since limits are not keyed by them.
    """
    monthly_prices = aggregate_monthly_prices(
        orders.filter("qty > 0 AND unit_price > 0"), listings
    )
    price_counts = (
        monthly_prices.selectExpr(
            "*", f"explode(sequence(0, {window_months - 1})) AS age"
        )
        .groupBy(
            "sku",
            expr("add_months(month_start, age) AS month_start"),
            expr("floor(unit_price * 100 + 0.5D) AS cents"),
        )
        .agg(expr("sum(line_count) AS lines"), expr("min(age) AS age"))
    )
    return (
        price_counts.groupBy(*LIMIT_KEY)
        .agg(
            expr("sum(lines) AS line_count"),
            expr("max(struct(lines, cents)) AS winner"),
            expr("min(age) = 0 AS sold_this_month"),
        )
        .filter("sold_this_month")
        .join(limits, LIMIT_KEY, "left")
        .selectExpr(
            *LIMIT_KEY,
            "line_count",
            "winner.cents / 100 AS observed_price",
            "winner.lines AS lines_at_price",
            "normal_price AS sheet_price",
        )
    )


def liquidations_with_carried_limits(
    orders: DataFrame, listings: DataFrame, limits: DataFrame
) -> DataFrame:
    """Count liquidation units, forward-filling each SKU's limit into months without one.

    The as-of join is implemented by forward-filling a table with one row per SKU and month, then
    equi-joining the sales to it.
    """
    monthly_prices = mark_for_exchange_reuse(
        aggregate_monthly_prices(orders.filter("marketplace IS NOT NULL"), listings)
    )
    known_limits = limits.selectExpr(
        *LIMIT_KEY, "month_start AS limit_month", "price_limit"
    )
    sku_window = Window.partitionBy("sku").orderBy("month_start")
    fill_cols = ["limit_month", "price_limit"]
    effective_limits = (
        monthly_prices.select(*LIMIT_KEY)
        .unionByName(known_limits, allowMissingColumns=True)
        .groupBy(*LIMIT_KEY)
        .agg(*(F.max(name).alias(name) for name in fill_cols))
        .withColumns(
            {name: last(name, ignorenulls=True).over(sku_window) for name in fill_cols}
        )
    )
    return (
        join_lookup(monthly_prices, effective_limits, LIMIT_KEY, "left")
        # Group by a struct: reusing the join's partitioning would stop AQE from splitting a skewed SKU.
        .groupBy(struct(*MONTH_KEY).alias("month"), *fill_cols)
        .agg(
            expr("sum(qty) AS amazon_qty"),
            expr("sum(if(unit_price <= price_limit, qty, 0)) AS liquidation_qty"),
        )
        .select("month.*", *fill_cols, "amazon_qty", "liquidation_qty")
    )


def liquidation_limit_sensitivity(
    orders: DataFrame,
    listings: DataFrame,
    limits: DataFrame,
    limit_percents: Sequence[int] = range(5, 55, 5),
) -> DataFrame:
    """Count the order lines and units classified as liquidations at each uniform limit percentage."""
    monthly_prices = aggregate_monthly_prices(
        orders.filter("marketplace IS NOT NULL"), listings
    )
    is_liquidation_sql = "unit_price <= normal_price * (1 - limit_pct / 100)"
    return (
        join_lookup(
            monthly_prices, limits.select(*LIMIT_KEY, "normal_price"), LIMIT_KEY
        )
        .withColumn("limit_pct", explode(lit(list(limit_percents))))
        .groupBy("marketplace", "month_start", "limit_pct")
        .agg(
            expr("sum(qty) AS tested_qty"),
            expr(f"sum(if({is_liquidation_sql}, line_count, 0)) AS liquidation_lines"),
            expr(f"sum(if({is_liquidation_sql}, qty, 0)) AS liquidation_qty"),
        )
    )


def liquidation_episodes(daily_sales: DataFrame, max_gap_days: int = 14) -> DataFrame:
    """Sessionize liquidation days into episodes. A gap over `max_gap_days` starts a new episode."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("date")
    exceeds_max_gap = datediff("date", lag("date").over(series_window)) > max_gap_days
    return (
        daily_sales.filter("kind = 'Liquidation'")
        .withColumn("after_pause", exceeds_max_gap)
        .withColumn("episode", count_if("after_pause").over(series_window))
        .groupBy(*SERIES_KEY, "episode")
        .agg(
            expr("min(date) AS first_date"),
            expr("max(date) AS last_date"),
            expr("count(*) AS sale_days"),
            expr("sum(qty) AS qty"),
            expr("min(unit_price) AS lowest_price"),
        )
        .drop("episode")
    )
