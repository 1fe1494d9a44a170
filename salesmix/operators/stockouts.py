"""Derive out-of-stock days per SKU and month from the monthly inventory exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import dayofmonth, expr, year

from salesmix.functions.dates import (
    DATE_FORMATS,
    month_name,
    parse_month_from_filename,
    parse_date,
)
from salesmix.operators.catalog import map_asin_to_sku
from salesmix.operators.partitioning import partition_if_large
from salesmix.operators.sharing import with_columns_evaluated_once
from salesmix.schemas import MONTH_KEY


def date_stockout_lines(stockout_lines: DataFrame) -> DataFrame:
    """Add `month_start`, parsed from the file name; null if the name contains no period."""
    return with_columns_evaluated_once(
        stockout_lines, month_start=parse_month_from_filename("file_name")
    )


def find_files_without_period(stockout_lines: DataFrame) -> DataFrame:
    """Return the inventory files with no period in their name, which are ignored until renamed."""
    file_counts = stockout_lines.groupBy("file_name").agg(expr("count(*) AS row_count"))
    return (
        date_stockout_lines(file_counts)
        .filter("month_start IS NULL")
        .drop("month_start")
    )


def min_stockout_per_asin(stockout_lines: DataFrame) -> DataFrame:
    """Return the minimum out-of-stock days across exports for each listing and month."""
    keys = ["marketplace", "asin", "month_start"]
    valid_lines = date_stockout_lines(stockout_lines).filter(
        "marketplace IS NOT NULL AND asin IS NOT NULL AND month_start IS NOT NULL"
    )
    return (
        partition_if_large(valid_lines, *keys)
        .groupBy(*keys)
        .agg(expr("min(out_of_stock_days) AS out_of_stock_days"))
    )


def stockout_per_sku(listing_stockouts: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the first listing's `asin` and out-of-stock days for each SKU and month."""
    return keep_first_listing(
        partition_if_large(map_asin_to_sku(listing_stockouts, listings), *MONTH_KEY)
    )


def keep_first_listing(stockouts: DataFrame) -> DataFrame:
    """Deduplicate by SKU and month, keeping the lowest ASIN and its minimum non-null day count.

    The output has the same schema as the input, so new rows can be merged in by applying this
    function again.
    """
    first_listing_sql = "min(struct(asin, out_of_stock_days IS NULL AS is_blank, out_of_stock_days)) AS winner"
    return (
        stockouts.groupBy(*MONTH_KEY)
        .agg(expr(first_listing_sql))
        .selectExpr(*MONTH_KEY, "winner.asin", "winner.out_of_stock_days")
    )


def attach_stockout_days(df: DataFrame, stockouts: DataFrame) -> DataFrame:
    """Add the monthly `out_of_stock_days`, 0 if unknown. It repeats on every row; never sum it."""
    joined = df.join(
        stockouts.select(*MONTH_KEY, "out_of_stock_days"), MONTH_KEY, "left"
    )
    return joined.withColumn(
        "out_of_stock_days", expr("coalesce(out_of_stock_days, 0)")
    )


def stockout_period_from_end(
    stockout_lines: DataFrame, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Derive the period from `end_date` instead of the file name. Unparseable dates yield nulls."""
    return with_columns_evaluated_once(
        stockout_lines, last_day=parse_date("end_date", date_formats)
    ).select(
        "marketplace",
        "asin",
        "out_of_stock_days",
        "file_name",
        year("last_day").alias("year"),
        month_name("last_day").alias("month"),
        dayofmonth("last_day").alias("day"),
    )
