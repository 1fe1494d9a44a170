"""Lost sales estimates and stock-out durations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, datediff, expr, zeroifnull

from salesmix.functions.dates import month_index
from salesmix.schemas import MONTH_KEY, SERIES_KEY


def filter_stockout_months(stockouts: DataFrame) -> DataFrame:
    """Return months with stock-outs, with `out_days` capped at the number of days in the month."""
    return stockouts.filter("out_of_stock_days > 0").selectExpr(
        *MONTH_KEY,
        "int(least(out_of_stock_days, day(last_day(month_start)))) AS out_days",
    )


def stockout_lost_sales(
    monthly_units: DataFrame, stockouts: DataFrame, window_months: int = 3
) -> DataFrame:
    """Estimate lost units from the in-stock sales rate over a window ending with the current month."""
    trailing_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy("month_index")
        .rangeBetween(1 - window_months, 0)
    )
    calendar_days = datediff(
        add_months("month_start", 1), add_months("month_start", 1 - window_months)
    )
    return (
        filter_stockout_months(stockouts)
        .unionByName(monthly_units.select(*MONTH_KEY, "qty"), allowMissingColumns=True)
        .withColumn("month_index", month_index("month_start"))
        .select(
            *MONTH_KEY,
            "out_days",
            (calendar_days - F.sum("out_days").over(trailing_window))
            .cast("int")
            .alias("in_stock_days"),
            zeroifnull(F.sum("qty").over(trailing_window)).alias("sold_qty"),
        )
        .filter("out_days IS NOT NULL")
        .selectExpr(
            "*",
            "try_divide(greatest(sold_qty, 0), in_stock_days) * out_days AS lost_qty",
        )
    )


def stockout_streaks(stockouts: DataFrame) -> DataFrame:
    """Find streaks of consecutive months in which a SKU was out of stock for at least one day."""
    row_number = F.row_number().over(
        Window.partitionBy(*SERIES_KEY).orderBy("month_start")
    )
    return (
        filter_stockout_months(stockouts)
        # Gaps and islands: month index minus row number is constant within a streak and identifies it.
        .withColumn("streak", month_index("month_start") - row_number)
        .groupBy(*SERIES_KEY, "streak")
        .agg(
            expr("min(month_start) AS first_month"),
            expr("max(month_start) AS last_month"),
            expr("int(count(*)) AS months"),
            expr("sum(out_days) AS out_days"),
        )
        .drop("streak")
    )
