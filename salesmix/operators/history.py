"""Parse and aggregate the manually maintained promotion, web shop and wholesale sales sheets."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from salesmix.functions.dates import date_from_parts, month_start
from salesmix.functions.numbers import parse_number, parse_integer
from salesmix.operators.partitioning import partition_if_large
from salesmix.operators.sharing import with_columns_evaluated_once
from salesmix.schemas import DAY_KEY, MONTH_KEY


def read_history_cells(sheet: DataFrame) -> DataFrame:
    """Add `date`, `qty_value` and `price_value`; each is null if it cannot be parsed."""
    sale_date = date_from_parts(
        parse_integer("sale_year"), col("sale_month"), parse_integer("sale_day")
    )
    return with_columns_evaluated_once(
        sheet,
        date=sale_date,
        qty_value=parse_number("qty"),
        price_value=parse_number("unit_price"),
    )


def union_and_cast_history(sheets: Mapping[str, DataFrame]) -> DataFrame:
    """Union the history sheets, keyed by sales type, and cast their columns. No rows are dropped.

    Quantities are truncated toward zero, since the sheets count whole units.
    """
    labelled_sheets = (
        sheet.withColumn("sales_type", lit(sales_type))
        for sales_type, sheet in sheets.items()
    )
    return read_history_cells(
        reduce(DataFrame.unionByName, labelled_sheets)
    ).selectExpr(
        "sales_type",
        *DAY_KEY,
        "qty_value - qty_value % 1 AS qty",
        "price_value AS unit_price",
    )


def clean_history(history: DataFrame) -> DataFrame:
    """Drop parsed rows with a null SKU, marketplace or date, and remove exact duplicates."""
    return history.filter(
        "sku IS NOT NULL AND marketplace IS NOT NULL AND date IS NOT NULL"
    ).distinct()


def aggregate_monthly_history(history: DataFrame) -> DataFrame:
    """Aggregate the output of `clean_history` by month. The price is an unweighted mean."""
    keys = ["sales_type", *MONTH_KEY]
    with_month = partition_if_large(
        history.withColumn("month_start", month_start()), *keys
    )
    return with_month.groupBy(*keys).agg(
        expr("coalesce(sum(qty), 0) AS sales_qty"),
        expr("avg(unit_price) AS avg_sale_price"),
    )
