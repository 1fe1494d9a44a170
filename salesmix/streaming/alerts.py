"""Alert when a SKU's liquidation units in one marketplace and month reach a threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, when
from pyspark.sql.streaming import StreamingQuery

from salesmix.plans.loads import daily_sales_table, labelled_tallies
from salesmix.schemas import MONTH_KEY
from salesmix.sinks.monthly_table import MonthlyTable
from salesmix.streaming.feeds import result_path
from salesmix.streaming.runner import start_foreach_batch

ALERT_THRESHOLD_UNITS = 10.0


def find_liquidation_alerts(
    daily_liquidations: DataFrame, threshold: float = ALERT_THRESHOLD_UNITS
) -> DataFrame:
    """Find the first day on which month-to-date liquidation units reach the threshold."""
    running_window = (
        Window.partitionBy(*MONTH_KEY)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    threshold_date = when(col("running_qty") >= threshold, col("date"))
    return (
        daily_liquidations.withColumn("running_qty", F.sum("qty").over(running_window))
        .groupBy(*MONTH_KEY)
        .agg(
            F.min(threshold_date).alias("alert_date"),
            min_by("running_qty", threshold_date).alias("qty_at_alert"),
            F.sum("qty").alias("month_qty"),
        )
        .filter("alert_date IS NOT NULL")
    )


def start_liquidation_alerts(
    order_lines: DataFrame,
    listings: DataFrame,
    limits: DataFrame,
    root: str,
    trigger_interval: str | None = None,
    threshold: float = ALERT_THRESHOLD_UNITS,
) -> StreamingQuery:
    """Start the alerts query. Late orders can change an alert date; late returns can retract it."""
    daily_table = daily_sales_table(order_lines.sparkSession, f"{root}/days")
    alerts_table = MonthlyTable(order_lines.sparkSession, result_path(root))

    def process_batch(load_id: str, batch_df: DataFrame) -> None:
        liquidations = labelled_tallies(batch_df, listings, limits).filter(
            "kind = 'Liquidation'"
        )
        months = daily_table.merge(load_id, liquidations)
        alerts_table.replace(
            load_id,
            find_liquidation_alerts(daily_table.read(months), threshold),
            months,
        )

    return start_foreach_batch(order_lines, root, process_batch, trigger_interval)
