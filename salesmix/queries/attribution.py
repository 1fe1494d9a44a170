"""Queries for the pipeline steps from orders to attributed units."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmix.operators import attribution, limits
from salesmix.operators.sales import DAILY_SALES_COLUMNS
from salesmix.plans.flow import AttributionRules, SalesPipeline
from salesmix.schemas import MONTH_KEY, PRODUCT_KEY


def liquidation_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Amazon order lines priced at or below their SKU's monthly price limit."""
    pipeline = SalesPipeline.from_folder(spark, data_dir)
    return limits.filter_liquidation_orders(
        pipeline.clean_orders, pipeline.listings, pipeline.price_limits
    )


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily SKU units and mean unit price for Amazon, liquidation and Non-Amazon orders."""
    return SalesPipeline.from_folder(spark, data_dir).daily_sales.select(
        *DAILY_SALES_COLUMNS
    )


def daily_net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily Amazon units to attribute, net of liquidations and promotions."""
    return SalesPipeline.from_folder(spark, data_dir).daily_net_sales


def monthly_net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly net units and mean price per SKU and marketplace, with product attributes."""
    return SalesPipeline.from_folder(spark, data_dir).monthly_net_sales


def smooth_portions(
    spark: SparkSession, data_dir: str, window_rows: int = 2
) -> DataFrame:
    """Compute a moving average of each SKU's monthly share of its group, per marketplace."""
    portions = SalesPipeline.from_folder(spark, data_dir).portions
    smoothed_df = attribution.smooth_portions(portions, window_rows)
    return smoothed_df.select(*MONTH_KEY, "portion", "smoothed_portion")


def allocate_ppc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each SKU's monthly net units into PPC and organic orders."""
    return SalesPipeline.from_folder(spark, data_dir).allocation.drop(
        *PRODUCT_KEY, "ppc_total"
    )


def allocate_unadvertised_as_organic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allocation by sales type, treating units of unadvertised groups as organic."""
    pipeline = SalesPipeline.from_folder(
        spark, data_dir, AttributionRules(missing_ppc="organic")
    )
    return pipeline.allocated_types.selectExpr(
        "sales_type",
        *MONTH_KEY,
        "has_ppc_total",
        "sales_qty AS qty",
        "avg_sale_price",
        "sales_qty * avg_sale_price + 0D AS revenue",
    )


def summarize_sales_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly units, mean price and revenue for the five directly attributed sales types."""
    return SalesPipeline.from_folder(spark, data_dir).direct_types.selectExpr(
        "sales_type",
        *MONTH_KEY,
        *PRODUCT_KEY,
        "sales_qty",
        "avg_sale_price",
        "sales_qty * avg_sale_price + 0D AS revenue",
    )
