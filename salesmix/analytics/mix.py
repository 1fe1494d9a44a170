"""Reporting views over the monthly facts, and SKU rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    expr,
    row_number,
    try_divide,
    year,
    zeroifnull,
)

from salesmix.functions.dates import month_index
from salesmix.functions.numbers import snap_to_zero
from salesmix.operators.catalog import map_asin_to_sku
from salesmix.operators.partitioning import partition_if_large
from salesmix.operators.skew import with_running_totals
from salesmix.schemas import PRODUCT_KEY, SALES_TYPES


def sales_mix_rollup(facts: DataFrame) -> DataFrame:
    """Roll up each sales type by product group, brand and country, with its share of units.

    There is no cross-country total because currencies differ. A SKU has one row per country,
    month and sales type, so the row count equals the distinct SKU count.
    """
    base_cols = ["country", "month_start", "sales_type"]
    level_sql = """
        CASE
            WHEN grouping(brand) = 1 THEN 'country'
            WHEN grouping(product_group) = 1 THEN 'brand'
            ELSE 'group'
        END AS level
    """
    grouping_sets = [[*base_cols, *PRODUCT_KEY], [*base_cols, "brand"], base_cols]
    totals = facts.groupingSets(grouping_sets, *base_cols, *PRODUCT_KEY).agg(
        expr(level_sql),
        expr("count(*) AS skus"),
        expr("sum(sales_qty) AS sales_qty"),
        expr("sum(revenue) AS revenue"),
    )
    partition_cols = ["level", "country", "month_start", *PRODUCT_KEY]
    total_qty = snap_to_zero(
        F.sum("sales_qty").over(Window.partitionBy(*partition_cols))
    )
    qty_share = try_divide("sales_qty", total_qty) + 0.0
    return totals.select(
        *partition_cols,
        "sales_type",
        "skus",
        "sales_qty",
        "revenue",
        qty_share.alias("qty_share"),
    )


def units_by_type() -> list[Column]:
    """Return seven `<type>_qty` aggregates over monthly facts. Sales types without rows yield 0."""
    return [
        expr(f"sum(if(sales_type = '{name}', sales_qty, 0)) AS {prefix}_qty")
        for name, prefix in SALES_TYPES.items()
    ]


def sales_type_pivot(facts: DataFrame) -> DataFrame:
    """Pivot the units of all seven sales types into columns, per SKU, country and month."""
    return facts.groupBy("sku", "country", "month_start", *PRODUCT_KEY).agg(
        *units_by_type(),
        expr("sum(sales_qty) AS total_qty"),
        expr("sum(revenue) AS total_revenue"),
        expr("max(out_of_stock_days) AS out_of_stock_days"),
    )


def top_skus_per_group(facts: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` SKUs by units sold for each brand, product group, country and year.

    Spark also applies the limit on `place` before the shuffle, so each task emits only its local
    top SKUs per group, regardless of group size.
    """
    group_key = ["country", "year", *PRODUCT_KEY]
    rank_window = Window.partitionBy(*group_key).orderBy(desc("sales_qty"), "sku")
    return (
        facts.withColumn("year", year("month_start"))
        .groupBy(*group_key, "sku")
        .agg(
            expr("sum(sales_qty) AS sales_qty"),
            expr("sum(if(sales_type = 'PPC', sales_qty, 0)) AS ppc_qty"),
            expr("sum(revenue) AS revenue"),
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(*group_key, "place", "sku", "sales_qty", "ppc_qty", "revenue")
    )


def monthly_growth(facts: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year unit growth, null unless the base is positive."""
    series_key = ["sales_type", "sku", "country"]
    series_window = Window.partitionBy(*series_key).orderBy("month_index")

    def get_lagged_units(months: int) -> Column:
        return zeroifnull(
            F.sum("sales_qty").over(series_window.rangeBetween(-months, -months))
        )

    def build_growth_sql(base_col: str) -> str:
        return (
            f"CASE WHEN {base_col} > 0 THEN (sales_qty - {base_col}) / {base_col} END"
        )

    return (
        partition_if_large(facts, *series_key)
        .withColumn("month_index", month_index("month_start"))
        .select(
            *series_key,
            "month_start",
            "sales_qty",
            get_lagged_units(1).alias("previous_month_qty"),
            get_lagged_units(12).alias("previous_year_qty"),
        )
        .selectExpr(
            "*",
            f"{build_growth_sql('previous_month_qty')} AS month_growth",
            f"{build_growth_sql('previous_year_qty')} AS year_growth",
        )
    )


def abc_classes(
    orders: DataFrame, listings: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank SKUs by order value within each marketplace and year, and assign ABC classes.

    A SKU is class A if the cumulative share of higher-ranked SKUs is below `a_percent`, B if below
    `b_percent`, and C otherwise. Amounts use integer cents, so the class boundaries are exact.
    """
    market_year_key = ["marketplace", "year"]
    listing_totals = (
        orders.filter("marketplace IS NOT NULL")
        .groupBy("asin", "marketplace", expr("year(date) AS year"))
        .agg(expr("sum(floor(price * 100 + 0.5D)) AS cents"))
    )
    sku_totals = (
        map_asin_to_sku(listing_totals, listings)
        .groupBy(*market_year_key, "sku")
        .agg(expr("sum(cents) AS cents"))
        .filter("cents > 0")
    )
    ranked = with_running_totals(
        sku_totals, market_year_key, [desc("cents"), asc("sku")], ["cents"]
    )
    scaled_preceding_sql = "CAST(running_cents - cents AS decimal(19)) * 100"
    total_sql = "CAST(total_cents AS decimal(19))"
    return ranked.selectExpr(
        *market_year_key,
        "sku",
        "cents AS receipts_cents",
        "place",
        "running_cents / total_cents AS cumulative_share",
        f"""
        CASE
            WHEN {scaled_preceding_sql} < {total_sql} * {a_percent} THEN 'A'
            WHEN {scaled_preceding_sql} < {total_sql} * {b_percent} THEN 'B'
            ELSE 'C'
        END AS abc_class
        """,
    )
