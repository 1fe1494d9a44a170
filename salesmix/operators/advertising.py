"""Aggregate pay-per-click (PPC) order counts from overlapping daily exports to monthly group totals.

The count is part of the deduplication key: equal counts for a day are deduplicated, and distinct
counts are summed. Use `get_latest_ppc` instead to let a corrected export replace the earlier count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from salesmix.functions.dates import date_from_parts, month_start
from salesmix.operators.catalog import map_asin_to_sku, require_product
from salesmix.operators.partitioning import partition_if_large
from salesmix.operators.sharing import with_columns_evaluated_once
from salesmix.schemas import DAY_KEY, GROUP_KEY, SERIES_KEY

LISTING_DAY = ["marketplace", "asin", "date"]


def date_ppc_lines(ppc_lines: DataFrame) -> DataFrame:
    """Add `date` from either of the two export date formats; null if neither is present."""
    parsed_date = date_from_parts(
        col("report_year"), col("report_month"), col("report_day")
    )
    return with_columns_evaluated_once(
        ppc_lines, date=coalesce("report_date", parsed_date)
    )


def filter_valid_ppc_lines(ppc_lines: DataFrame) -> DataFrame:
    """Keep rows that have a marketplace, an ASIN and a valid date."""
    return (
        date_ppc_lines(ppc_lines)
        .filter("marketplace IS NOT NULL AND asin IS NOT NULL AND date IS NOT NULL")
        .select(*LISTING_DAY, "ppc_orders", "file_name", "exported_at")
    )


def dedupe_ppc_exports(ppc_lines: DataFrame) -> DataFrame:
    """Return the distinct order counts reported for each listing and day."""
    counts = filter_valid_ppc_lines(ppc_lines).select(*LISTING_DAY, "ppc_orders")
    return partition_if_large(counts, *counts.columns).distinct()


def dedupe_ppc_per_sku(listing_counts: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the distinct order counts for each SKU and day, across all of the SKU's listings.

    Large inputs are partitioned by series, so monthly aggregation needs no further shuffle.
    """
    counts = map_asin_to_sku(listing_counts, listings).select(*DAY_KEY, "ppc_orders")
    return partition_if_large(counts, *SERIES_KEY).distinct()


def ppc_totals(sku_counts: DataFrame, products: DataFrame) -> DataFrame:
    """Sum daily counts into `ppc_total` per marketplace, month, brand and product group.

    Counts are pre-aggregated, so only one row per series and month is joined to the product lookup.
    """
    monthly_counts = sku_counts.groupBy(*SERIES_KEY, month_start()).agg(
        expr("sum(ppc_orders) AS ppc_orders")
    )
    return (
        require_product(monthly_counts, products)
        .groupBy(*GROUP_KEY)
        .agg(expr("coalesce(sum(ppc_orders), 0) AS ppc_total"))
    )


def get_latest_ppc(valid_lines: DataFrame) -> DataFrame:
    """Return the latest export's count for each listing and day from `filter_valid_ppc_lines`.

    Ties are broken by the greatest file name, then the highest count. The output has the same
    columns as the input, so new lines can be merged incrementally by reapplying this function.
    """
    return (
        valid_lines.groupBy(*LISTING_DAY)
        .agg(expr("max(struct(exported_at, file_name, ppc_orders)) AS newest"))
        .selectExpr(
            *LISTING_DAY, "newest.ppc_orders", "newest.file_name", "newest.exported_at"
        )
    )
