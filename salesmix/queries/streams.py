"""Run streaming jobs until all available data is processed. Each returns its output table.

Rerunning a job with the same `root` resumes from its checkpoint and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmix.operators.reports import build_ppc_totals_report
from salesmix.operators.sales import DAILY_SALES_COLUMNS
from salesmix.plans import loads
from salesmix.plans.flow import SalesPipeline
from salesmix.schemas import EXPORT_TABLES
from salesmix.session import new_scratch_path
from salesmix.sinks.monthly_table import MonthlyTable
from salesmix.sources.tables import LazyTables, table_path
from salesmix.streaming import alerts, feeds, matching, order_files
from salesmix.streaming.runner import stream_table
from salesmix.streaming.summary import SummaryStream


def stream_order_files(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest each new order file once and return its accepted and rejected record counts."""
    root = root or new_scratch_path(spark, "order_files")
    order_files.start_order_files(
        _stream(spark, data_dir, "export_files"), root
    ).awaitTermination()
    return order_files.read_loaded_table(spark, root, "files")


def stream_daily_sales(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update daily Amazon, liquidation and Non-Amazon sales from the order stream."""
    root = root or new_scratch_path(spark, "daily_sales")
    pipeline = SalesPipeline.from_folder(spark, data_dir)
    lines = _stream(spark, data_dir, "order_lines")
    feeds.start_daily_sales(
        lines, pipeline.listings, pipeline.price_limits, root
    ).awaitTermination()
    daily_table = loads.daily_sales_table(spark, feeds.result_path(root))
    return daily_table.read().select(*DAILY_SALES_COLUMNS)


def stream_ppc_totals(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update monthly advertising totals per product group from overlapping exports."""
    root = root or new_scratch_path(spark, "ppc_totals")
    pipeline = SalesPipeline.from_folder(spark, data_dir)
    lines = _stream(spark, data_dir, "ppc_lines")
    feeds.start_ppc_totals(
        lines, pipeline.listings, pipeline.products, root
    ).awaitTermination()
    return build_ppc_totals_report(
        loads.ppc_totals_table(spark, feeds.result_path(root)).read()
    )


def stream_stockouts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update monthly stock-out days per SKU from inventory exports and corrections."""
    root = root or new_scratch_path(spark, "stockouts")
    listings = SalesPipeline.from_folder(spark, data_dir).listings
    lines = _stream(spark, data_dir, "stockout_lines")
    feeds.start_stockouts(lines, listings, root).awaitTermination()
    return loads.stockouts_table(spark, feeds.result_path(root)).read()


def stream_liquidation_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return an alert per SKU, marketplace and month if liquidation units reach the threshold."""
    root = root or new_scratch_path(spark, "liquidation_alerts")
    pipeline = SalesPipeline.from_folder(spark, data_dir)
    lines = _stream(spark, data_dir, "order_lines")
    query = alerts.start_liquidation_alerts(
        lines, pipeline.listings, pipeline.price_limits, root
    )
    query.awaitTermination()
    return MonthlyTable(spark, feeds.result_path(root)).read()


def stream_orders_with_ppc(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Match units sold with advertising orders per listing and day across the two streams."""
    root = root or new_scratch_path(spark, "orders_with_ppc")
    streams = _stream(spark, data_dir, "order_lines"), _stream(
        spark, data_dir, "ppc_lines"
    )
    matching.start_orders_with_ppc(*streams, root).awaitTermination()
    return matching.read_matches(spark, root).drop("month_start")


def stream_sales_summary(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update the full monthly summary from the order, advertising and stock-out streams."""
    root = root or new_scratch_path(spark, "sales_summary")
    summary = SummaryStream(spark, LazyTables(spark, data_dir), root)
    summary.catch_up(
        {table: _stream(spark, data_dir, table) for table in EXPORT_TABLES}
    )
    return summary.read()


def _stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return stream_table(spark, table_path(data_dir, table), table)
