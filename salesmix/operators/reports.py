"""Build the published reports in their output schemas.

Revenue is always units times the mean price, which is not the same as the amount received.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from salesmix.functions.dates import month_name, report_date
from salesmix.operators.partitioning import partition_if_large
from salesmix.operators.stockouts import attach_stockout_days
from salesmix.schemas import MONTH_KEY, PRODUCT_KEY, SERIES_KEY

# Sales types that the summary assigns to the Non-Amazon channel. The Non-Amazon sales type itself
# is excluded, because those orders still come from the marketplace's exports.
OFF_MARKETPLACE_TYPES = ("Shopify", "Wholesale")

_LABELS = ["brand", "country", "sales_channel", "product_group", "sku", "sales_type"]
_MONTHLY_METRICS = ["sales_qty", "out_of_stock_days", "avg_sale_price", "revenue"]


def daily_report(daily_sales: DataFrame, stockouts: DataFrame) -> DataFrame:
    """Build the daily report from sales of any kind, with nullable brand and product group."""
    enriched = attach_stockout_days(daily_sales, stockouts).selectExpr(
        "*",
        "marketplace AS country",
        "if(kind = 'Non-Amazon', 'Non-Amazon', 'Amazon') AS sales_channel",
        "if(kind = 'Liquidation', 'Liquidation', '') AS sales_type",
        "qty * unit_price + 0D AS revenue",
    )
    return enriched.select(
        *_LABELS,
        report_date("date").alias("date"),
        *_year_and_month("date"),
        expr("day(date) AS day"),
        "qty",
        "out_of_stock_days",
        "unit_price",
        "revenue",
    )


def with_revenue(sales_by_type: DataFrame) -> DataFrame:
    """Add `country` and `revenue` to monthly sales by type. Null units and prices default to 0."""
    return sales_by_type.selectExpr(
        "sales_type",
        *MONTH_KEY,
        "marketplace AS country",
        *PRODUCT_KEY,
        "coalesce(double(sales_qty), 0) AS sales_qty",
        "coalesce(avg_sale_price, 0) AS avg_sale_price",
        "coalesce(sales_qty * avg_sale_price, 0) + 0D AS revenue",
    )


def monthly_facts(monthly_sales: DataFrame, stockouts: DataFrame) -> DataFrame:
    """Join stock-out days to the output of `with_revenue` to build the summary's fact table.

    `country` is aliased from the join key, so aggregating by SKU, country and month needs no
    further shuffle.
    """
    return attach_stockout_days(
        partition_if_large(monthly_sales, *MONTH_KEY), stockouts
    ).selectExpr(
        "sales_type",
        "sku",
        "marketplace AS country",
        "month_start",
        *PRODUCT_KEY,
        *_MONTHLY_METRICS,
    )


def sales_summary(
    facts: DataFrame, off_marketplace_types: Sequence[str] = OFF_MARKETPLACE_TYPES
) -> DataFrame:
    """Build the sales summary, the main report, from `monthly_facts`."""
    is_off_marketplace = col("sales_type").isin(*off_marketplace_types)
    channel = when(is_off_marketplace, "Non-Amazon").otherwise("Amazon")
    return facts.withColumn("sales_channel", channel).select(
        *_LABELS,
        report_date("month_start").alias("date"),
        *_year_and_month("month_start"),
        *_MONTHLY_METRICS,
    )


def build_monthly_report(facts: DataFrame, sales_type: str) -> DataFrame:
    """Build the report for one sales type from `monthly_facts`."""
    summary = sales_summary(facts.filter(col("sales_type") == sales_type))
    return summary.withColumnRenamed("sales_qty", "qty")


def build_ppc_totals_report(ppc_totals: DataFrame) -> DataFrame:
    """Build the report of PPC order totals per product group."""
    return ppc_totals.select(
        "marketplace",
        *_year_and_month("month_start"),
        *PRODUCT_KEY,
        expr("ppc_total AS ppc_orders"),
    )


def build_portions_report(portions: DataFrame) -> DataFrame:
    """Build the report of each SKU's unsmoothed share of its product group."""
    return portions.select(
        *SERIES_KEY, *_year_and_month("month_start"), "portion", *PRODUCT_KEY
    )


def build_limits_sheet(limits: DataFrame) -> DataFrame:
    """Format limits for manual editing, with year and month name columns."""
    return limits.select(
        "sku", *_year_and_month("month_start"), "normal_price", "liquidation_limit"
    )


def _year_and_month(column: str) -> list[Column]:
    return [expr(f"year({column}) AS year"), month_name(column).alias("month")]
