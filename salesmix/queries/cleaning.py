"""Queries that clean and cast the input tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from salesmix.functions.dates import DATE_FORMATS, parse_date_with_format
from salesmix.operators import orders, stockouts
from salesmix.plans.flow import SalesPipeline
from salesmix.session import materialize, new_scratch_path
from salesmix.sinks.reports import write_listing, write_report
from salesmix.sources.tables import read_table

MORE_DATE_FORMATS = (*DATE_FORMATS, "d/M/yyyy", "yyyy/M/d", "MMM d, yyyy", "d MMM yyyy")


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse order line amounts and dates, add a unit price, and drop invalid lines."""
    return SalesPipeline.from_folder(spark, data_dir).clean_orders.drop(
        "exported_at", "channel"
    )


def orders_in_declared_date_formats(
    spark: SparkSession,
    data_dir: str,
    date_formats: Sequence[str] = MORE_DATE_FORMATS,
    quarantine: str | None = None,
) -> DataFrame:
    """Clean order lines using the first matching date format, and quarantine rejected lines."""
    matched_format = parse_date_with_format("order_date", date_formats)["date_format"]
    validated_df = orders.validate_orders(
        read_table(spark, data_dir, "order_lines"), date_formats
    )
    materialized_df = materialize(
        validated_df.withColumn("date_format", matched_format)
    )
    write_listing(
        orders.filter_rejected_orders(materialized_df),
        quarantine or new_scratch_path(spark, "quarantine"),
    )
    return orders.filter_accepted_orders(materialized_df, "date_format").drop(
        "exported_at"
    )


def sku_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned order lines mapped from ASIN to SKU and labelled Amazon or Non-Amazon."""
    return SalesPipeline.from_folder(spark, data_dir).sku_orders


def product_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's brand and product group from its first row in the product map."""
    return SalesPipeline.from_folder(spark, data_dir).products


def price_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price at or below which an order is a liquidation, per SKU and month."""
    return SalesPipeline.from_folder(spark, data_dir).price_limits


def type_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union and cast the promotion, web shop and wholesale sheets, labelled by sales type."""
    return SalesPipeline.from_folder(spark, data_dir).typed_history


def dedupe_ppc_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily PPC counts per listing, deduplicated across overlapping exports."""
    return SalesPipeline.from_folder(spark, data_dir).listing_ppc


def dedupe_ppc_per_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily PPC counts per SKU, deduplicating identical counts across its listings."""
    return SalesPipeline.from_folder(spark, data_dir).sku_ppc


def min_stockout_per_asin(
    spark: SparkSession, data_dir: str, undated_files_path: str | None = None
) -> DataFrame:
    """Return the minimum stock-out count per listing and month, dated by the export's file name.

    File names with no parseable period are written to `undated_files_path`.
    """
    lines = read_table(spark, data_dir, "stockout_lines")
    audit_path = undated_files_path or new_scratch_path(
        spark, "stockout_files_without_period"
    )
    write_report(stockouts.find_files_without_period(lines), audit_path)
    return stockouts.min_stockout_per_asin(lines)


def stockout_per_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first listing's stock-out count for each SKU, marketplace and month."""
    return SalesPipeline.from_folder(spark, data_dir).sku_stockouts.drop("asin")


def stockout_period_from_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each inventory row's period from the End column instead of the file name."""
    return stockouts.stockout_period_from_end(
        read_table(spark, data_dir, "stockout_lines")
    )
