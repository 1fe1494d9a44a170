"""Data quality queries that report dropped records and the input problems to fix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmix.operators import catalog, limits, orders, quality, stockouts
from salesmix.operators.sharing import mark_for_exchange_reuse
from salesmix.plans.flow import SalesPipeline
from salesmix.plans.quarantine import quarantine_unusable
from salesmix.session import new_scratch_path
from salesmix.sinks.reports import overwrite_table
from salesmix.sources.tables import LazyTables, read_table


def orders_missing_price(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Quarantine order lines with an unparseable price, paid amount or date, with the reason."""
    validated_df = orders.validate_orders(read_table(spark, data_dir, "order_lines"))
    destination = quarantine or new_scratch_path(spark, "orders_missing_price")
    return overwrite_table(orders.orders_missing_price(validated_df), destination)


def orders_missing_unit_price(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Quarantine order lines whose quantity is zero or missing, with the reason."""
    validated_df = orders.validate_orders(read_table(spark, data_dir, "order_lines"))
    destination = quarantine or new_scratch_path(spark, "orders_missing_unit_price")
    return overwrite_table(orders.orders_missing_unit_price(validated_df), destination)


def orders_missing_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Amazon order lines that have no price limit for the liquidation check."""
    pipeline = SalesPipeline.from_folder(spark, data_dir)
    return limits.orders_missing_limit(pipeline.sku_orders, pipeline.price_limits)


def order_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order lines that are rejected, have no SKU or have no price limit."""
    exceptions_df = SalesPipeline.from_folder(spark, data_dir).order_exceptions
    return exceptions_df.drop("date", "line_price", "unit_price")


def unmapped_asins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ASINs with no SKU mapping, whose order, advertising or stock-out rows are dropped."""
    pipeline = SalesPipeline.from_folder(spark, data_dir)
    return pipeline.unmapped_asins(pipeline.clean_orders)


def skus_missing_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sold or advertised SKUs with no product mapping, which the monthly reports drop."""
    pipeline = SalesPipeline.from_folder(spark, data_dir)
    order_asins = (
        pipeline.clean_orders.filter("marketplace IS NOT NULL")
        .select("asin")
        .distinct()
    )
    return pipeline.skus_missing_product(
        catalog.map_asin_to_sku(order_asins, pipeline.listings)
    )


def near_miss_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched ASINs and SKUs that would match a lookup key if trimmed, ignoring case."""
    pipeline = SalesPipeline.from_folder(spark, data_dir)
    order_asins = mark_for_exchange_reuse(
        pipeline.clean_orders.select("asin", "marketplace").distinct()
    )
    sold_skus = catalog.map_asin_to_sku(
        order_asins.filter("marketplace IS NOT NULL"), pipeline.listings
    )
    unmatched_skus = pipeline.skus_missing_product(sold_skus).filter(
        "reason = 'not_listed'"
    )
    near_miss_asins = quality.near_miss_keys(
        pipeline.unmapped_asins(order_asins), pipeline.listings, "asin"
    )
    return near_miss_asins.unionByName(
        quality.near_miss_keys(unmatched_skus, pipeline.products, "sku")
    )


def stockout_files_without_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inventory files with no month and year in their name, with dropped row counts."""
    return stockouts.find_files_without_period(
        read_table(spark, data_dir, "stockout_lines")
    )


def unusable_input_rows(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Count advertising, stock-out, limit and history rows by status; quarantine invalid rows."""
    destination = quarantine or new_scratch_path(spark, "unusable_input_rows")
    return quarantine_unusable(LazyTables(spark, data_dir), destination)


def lookup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys with conflicting values in the manually maintained mapping and limit tables."""
    tables = LazyTables(spark, data_dir)
    return quality.lookup_conflicts(
        tables["asin_map"], tables["product_map"], tables["liquidation_limits"]
    )


def overlapping_order_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate lines per order export, since the reports do not deduplicate them."""
    return quality.overlapping_order_exports(read_table(spark, data_dir, "order_lines"))
