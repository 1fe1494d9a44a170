"""Aggregate order lines into daily and monthly sales, and compute net units for attribution.

The steps operate on *partial aggregates*: rows that summarize `line_count` order lines with their
total `qty` and `receipts`, mean `unit_price` and `last_exported_at`. These can be rolled up to any
coarser grain. Order lines can therefore be pre-aggregated before a join, which reduces a
best-selling listing to a few rows per day, and new loads can be merged into stored daily totals.

All prices are simple means, from lines to days and from days to months; none is weighted by units.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from salesmix.functions.dates import month_start
from salesmix.operators.catalog import map_asin_to_sku
from salesmix.operators.limits import IS_LIQUIDATION, attach_price_limit
from salesmix.operators.partitioning import partition_if_large
from salesmix.schemas import DAY_KEY, MONTH_KEY, PRODUCT_KEY

# Maps each kind of daily sales to its column prefix in the ledgers.
KINDS = {"Amazon": "amazon", "Liquidation": "liquidation", "Non-Amazon": "non_amazon"}

DAILY_SALES_COLUMNS = ["kind", *DAY_KEY, "line_count", "qty", "unit_price"]

_LISTING_DAY = ("asin", "marketplace", "date", "channel")


def preaggregate_orders(orders: DataFrame, by_price: bool) -> DataFrame:
    """Pre-aggregate channel-labelled order lines by listing, marketplace, day and channel.

    With `by_price`, also group by unit price, which the liquidation check requires. Lines without
    a marketplace belong to no report and are dropped.
    """
    keys = list(_LISTING_DAY)
    agg_exprs = [
        "count(*) AS line_count",
        "sum(qty) AS qty",
        "sum(price) AS receipts",
        "max(exported_at) AS last_exported_at",
    ]
    if by_price:
        keys.append("unit_price")
    else:
        agg_exprs.append("avg(unit_price) AS unit_price")
    lines = partition_if_large(orders.filter("marketplace IS NOT NULL"), *keys)
    return lines.groupBy(*keys).agg(*map(expr, agg_exprs))


def sku_tallies(
    orders: DataFrame, listings: DataFrame, by_price: bool = False
) -> DataFrame:
    """Aggregate channel-labelled order lines with `preaggregate_orders` and map ASINs to SKUs."""
    return map_asin_to_sku(preaggregate_orders(orders, by_price), listings)


def label_channels(aggregates: DataFrame) -> DataFrame:
    """Add `month_start` and set `kind` to the channel, for callers that ignore liquidations."""
    return aggregates.selectExpr(
        "*", "channel AS kind", "trunc(date, 'month') AS month_start"
    )


def label_kinds(aggregates: DataFrame, limits: DataFrame) -> DataFrame:
    """Add `kind` and `month_start` to per-price aggregates. Liquidations also count as Amazon.

    The daily and monthly aggregations reuse this join's partitioning, so it sets their task size.
    """
    aggregates = partition_if_large(aggregates, "sku", month_start())
    kinds_sql = f"if({IS_LIQUIDATION}, array('Amazon', 'Liquidation'), array(channel))"
    return attach_price_limit(aggregates, limits).selectExpr(
        "*", f"explode({kinds_sql}) AS kind"
    )


def daily_sales(aggregates: DataFrame, *extra_columns: str) -> DataFrame:
    """Roll up labelled aggregates to one row per kind, SKU, marketplace and day.

    `extra_columns` are passed through and must be functionally dependent on the SKU. Also grouping
    by `month_start` lets Spark reuse the partitioning of the limits join.
    """
    return aggregates.groupBy("kind", *DAY_KEY, "month_start", *extra_columns).agg(
        expr("sum(line_count) AS line_count"),
        expr("sum(qty) AS qty"),
        expr("sum(unit_price * line_count) / sum(line_count) AS unit_price"),
        expr("sum(receipts) AS receipts"),
        expr("max(last_exported_at) AS last_exported_at"),
    )


def monthly_amazon_units(orders: DataFrame, listings: DataFrame) -> DataFrame:
    """Sum Amazon units per SKU, marketplace and month, without daily detail or prices."""
    units_by_listing = (
        orders.filter("channel = 'Amazon' AND marketplace IS NOT NULL")
        .groupBy("asin", "marketplace", month_start())
        .agg(expr("sum(qty) AS qty"))
    )
    return (
        map_asin_to_sku(units_by_listing, listings)
        .groupBy(*MONTH_KEY)
        .agg(expr("sum(qty) AS qty"))
    )


def to_promotion_aggregates(promotions: DataFrame) -> DataFrame:
    """Convert promotion entries to aggregates in a Promotion channel, to be unioned with sales.

    The union lets them be subtracted without an extra join or shuffle of the daily rows.
    """
    return promotions.selectExpr(*DAY_KEY, "'Promotion' AS channel", "qty")


def daily_ledger(aggregates: DataFrame) -> DataFrame:
    """Pivot labelled sales and promotion aggregates by kind into one row per SKU and day.

    A kind's units and price are null on days with no sales of that kind. `net_qty` is Amazon units
    minus liquidations and promotions. It may be negative, and it is null on days without Amazon
    sales, so a promotion on such a day is never subtracted.
    """
    agg_exprs = [
        expr("coalesce(sum(qty) FILTER (WHERE kind = 'Promotion'), 0) AS promotion_qty")
    ]
    for kind, prefix in KINDS.items():
        agg_exprs += _qty_and_price_aggs(kind, prefix)
    return (
        aggregates.groupBy(*DAY_KEY, "month_start")
        .agg(*agg_exprs)
        .selectExpr(
            "*", "amazon_qty - coalesce(liquidation_qty, 0) - promotion_qty AS net_qty"
        )
    )


def _qty_and_price_aggs(kind: str, prefix: str) -> list[Column]:
    filter_sql = f"FILTER (WHERE kind = '{kind}')"
    return [
        expr(f"sum(qty) {filter_sql} AS {prefix}_qty"),
        expr(
            f"sum(unit_price * line_count) {filter_sql} / sum(line_count) {filter_sql} AS {prefix}_price"
        ),
    ]


def daily_net_sales(ledger: DataFrame) -> DataFrame:
    """Return net units and their components for each `daily_ledger` row with Amazon sales."""
    return ledger.filter("net_qty IS NOT NULL").selectExpr(
        *DAY_KEY,
        "amazon_qty",
        "coalesce(liquidation_qty, 0) AS liquidation_qty",
        "promotion_qty",
        "net_qty",
        "amazon_price AS unit_price",
    )


def monthly_ledger(ledger: DataFrame) -> DataFrame:
    """Roll up `daily_ledger` by month. `promotion_qty` includes only the units subtracted."""
    agg_exprs = [
        "sum(net_qty) AS net_qty",
        "sum(promotion_qty) FILTER (WHERE net_qty IS NOT NULL) AS promotion_qty",
        *(f"sum({prefix}_qty) AS {prefix}_qty" for prefix in KINDS.values()),
        *(f"avg({prefix}_price) AS {prefix}_price" for prefix in KINDS.values()),
    ]
    return ledger.groupBy(*MONTH_KEY).agg(*map(expr, agg_exprs))


def monthly_net_sales(product_ledger: DataFrame) -> DataFrame:
    """Select net units and mean price from a `monthly_ledger` with brand and product group."""
    return product_ledger.filter("net_qty IS NOT NULL").selectExpr(
        *MONTH_KEY, *PRODUCT_KEY, "net_qty", "amazon_price AS avg_sale_price"
    )


def select_monthly_order_types(product_ledger: DataFrame) -> DataFrame:
    """Unpivot the two sales types derived directly from orders: Liquidations and Non-Amazon."""
    unpivot_sql = """stack(2,
        'Liquidations', liquidation_qty, liquidation_price,
        'Non-Amazon', non_amazon_qty, non_amazon_price
    ) AS (sales_type, sales_qty, avg_sale_price)"""
    return product_ledger.selectExpr(*MONTH_KEY, *PRODUCT_KEY, unpivot_sql).filter(
        "sales_qty IS NOT NULL"
    )
