"""One streaming job per export feed, each maintaining a table under its own root directory.

Lookups are static DataFrames, so changes to them apply only to rows that arrive after a restart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from salesmix.functions.dates import DATE_FORMATS
from salesmix.plans import loads
from salesmix.sinks.monthly_table import MonthlyTable
from salesmix.streaming.runner import start_foreach_batch


def result_path(root: str) -> str:
    """Return the output table path under a streaming job's root directory."""
    return f"{root}/table"


def start_daily_sales(
    order_lines: DataFrame,
    listings: DataFrame,
    limits: DataFrame,
    root: str,
    trigger_interval: str | None = None,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> StreamingQuery:
    """Start a query that updates daily Amazon, liquidation and Non-Amazon sales."""
    daily_table = loads.daily_sales_table(order_lines.sparkSession, result_path(root))

    def process_batch(load_id: str, batch_df: DataFrame) -> None:
        daily_table.merge(
            load_id, loads.labelled_tallies(batch_df, listings, limits, date_formats)
        )

    return start_foreach_batch(order_lines, root, process_batch, trigger_interval)


def start_ppc_totals(
    ppc_lines: DataFrame,
    listings: DataFrame,
    products: DataFrame,
    root: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates advertising totals, deduplicating counts across all batches."""
    counts_table = MonthlyTable(
        ppc_lines.sparkSession, f"{root}/counts", combine=lambda df: df
    )
    totals_table = loads.ppc_totals_table(ppc_lines.sparkSession, result_path(root))

    def process_batch(load_id: str, batch_df: DataFrame) -> None:
        loads.merge_ppc(
            counts_table, totals_table, load_id, batch_df, listings, products
        )

    return start_foreach_batch(ppc_lines, root, process_batch, trigger_interval)


def start_stockouts(
    stockout_lines: DataFrame,
    listings: DataFrame,
    root: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates monthly stock-out days per SKU."""
    table = loads.stockouts_table(stockout_lines.sparkSession, result_path(root))

    def process_batch(load_id: str, batch_df: DataFrame) -> None:
        loads.merge_stockouts(table, load_id, batch_df, listings)

    return start_foreach_batch(stockout_lines, root, process_batch, trigger_interval)
