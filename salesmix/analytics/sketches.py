"""Approximate aggregations using mergeable sketches, each built in one pass over the order lines."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, hll_sketch_agg, xxhash64

from salesmix.functions.dates import month_start
from salesmix.operators.skew import join_lookup

# 2^14 registers give a standard error of about 0.8%.
HLL_LOG_REGISTERS = 14

# A KLL sketch of this size has a rank error of at most about 0.15%, with 99% confidence.
KLL_SIZE = 2048

# Keeps the error in a listing's count below 0.03% of its marketplace's order lines.
FREQUENT_ITEM_COUNTERS = 10_000

_HAS_LISTING = "marketplace IS NOT NULL AND asin IS NOT NULL"


def monthly_listing_sketches(orders: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the listings sold in each marketplace and month."""
    # Hash the ASIN first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("asin"), HLL_LOG_REGISTERS)
    return (
        orders.filter(_HAS_LISTING)
        .groupBy("marketplace", month_start())
        .agg(expr("count(*) AS line_count"), sketch.alias("sketch"))
    )


def active_listings(sketches: DataFrame) -> DataFrame:
    """Estimate distinct listing counts per month, year and overall by merging monthly sketches."""
    periods_sql = (
        "array(left(string(month_start), 7), left(string(month_start), 4), 'all')"
    )
    return (
        sketches.selectExpr("*", f"explode({periods_sql}) AS period")
        .groupBy("marketplace", "period")
        .agg(
            expr("sum(line_count) AS line_count"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS listings"),
        )
    )


def best_sellers(orders: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Find listings whose estimated share of their marketplace's order lines is at least `min_share`.

    At most 1 / `min_share` listings can reach that share, so the top-k sketch captures all of them.
    """
    top_k = math.ceil(1 / min_share)
    num_counters = max(FREQUENT_ITEM_COUNTERS, 40 * top_k)
    return (
        orders.filter(_HAS_LISTING)
        .groupBy("marketplace")
        .agg(
            expr("count(*) AS marketplace_lines"),
            expr(f"approx_top_k(asin, {top_k}, {num_counters}) AS frequent"),
        )
        .selectExpr("*", "inline(frequent) AS (asin, estimated_lines)")
        .filter(col("estimated_lines") >= min_share * col("marketplace_lines"))
        .select("marketplace", "asin", "marketplace_lines", "estimated_lines")
    )


def price_quantiles(
    orders: DataFrame, listings: DataFrame, products: DataFrame
) -> DataFrame:
    """Estimate the p10, p50 and p90 Amazon unit price per marketplace, product group and year.

    The two dimension tables are joined first, so order lines need one lookup and are shuffled only
    if it is too large to broadcast. Each task then builds partial sketches by grouping key.
    """
    product_groups = products.filter("product_group IS NOT NULL")
    group_lookup = listings.join(product_groups, "sku").select("asin", "product_group")
    amazon_orders = orders.filter("channel = 'Amazon' AND marketplace IS NOT NULL")
    quantile_exprs = (
        f"kll_sketch_get_quantile_double(sketch, 0.{p}D) AS p{p}" for p in (10, 50, 90)
    )
    return (
        join_lookup(amazon_orders, group_lookup, ["asin"])
        .groupBy("marketplace", "product_group", expr("year(date) AS year"))
        .agg(
            expr("count(*) AS line_count"),
            expr(f"kll_sketch_agg_double(unit_price, {KLL_SIZE}) AS sketch"),
        )
        .selectExpr("* EXCEPT (sketch)", *quantile_exprs)
    )
