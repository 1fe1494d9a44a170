"""Ingest each new order file exactly once into a cleaned table and a quarantine table.

    <root>/cleaned/      records that pass validation
    <root>/quarantine/   rejected records, with the rejection reason
    <root>/files/        one row per order file: its status and accepted and rejected counts

Each micro-batch appends by writing its own `load=<load_id>` partition of each table. A batch that
is replayed after a restart overwrites the same partitions, so writes are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from salesmix.operators.orders import (
    filter_accepted_orders,
    validate_orders,
    filter_rejected_orders,
)
from salesmix.session import materialize, run_concurrently
from salesmix.sinks.reports import write_report
from salesmix.sources.exports import read_order_files, usable_lines
from salesmix.sources.files import FilePatterns, empty_files, name_matches
from salesmix.streaming.runner import start_foreach_batch, stream_folder


def start_order_files(
    files: DataFrame,
    root: str,
    trigger_interval: str | None = None,
    pattern: str = FilePatterns.orders,
    on_batch_complete: Callable[[], None] = lambda: None,
) -> StreamingQuery:
    """Start a query that ingests files from the stream whose names match `pattern`."""

    def process_batch(load_id: str, batch_df: DataFrame) -> None:
        def write_partition(table: str, df: DataFrame) -> None:
            write_report(df, f"{root}/{table}/load={load_id}")

        records = materialize(validate_orders(read_order_files(batch_df, pattern)))
        lines = usable_lines(records)
        tables = {
            "cleaned": filter_accepted_orders(lines),
            "quarantine": filter_rejected_orders(lines),
        }
        run_concurrently(
            files.sparkSession,
            [partial(write_partition, *item) for item in tables.items()],
        )
        write_partition("files", _summarize_file_outcomes(records))
        on_batch_complete()

    return start_foreach_batch(
        files.filter(name_matches(pattern)), root, process_batch, trigger_interval
    )


def watch_order_folder(
    spark: SparkSession,
    folder: str,
    root: str,
    trigger_interval: str | None = None,
    pattern: str = FilePatterns.orders,
) -> StreamingQuery:
    """Ingest order files from a folder. Zero-byte files, which Spark skips, are listed separately."""

    def record_empty_files() -> None:
        records = read_order_files(empty_files(spark, folder), pattern)
        write_report(
            _summarize_file_outcomes(validate_orders(records)),
            f"{root}/files/load=empty",
        )

    return start_order_files(
        stream_folder(spark, folder),
        root,
        trigger_interval,
        pattern,
        record_empty_files,
    )


def read_loaded_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read the current contents of the "cleaned", "quarantine" or "files" table."""
    return spark.read.parquet(f"{root}/{table}").drop("load")


def _summarize_file_outcomes(records: DataFrame) -> DataFrame:
    is_usable = "status = 'ok' AND is_record"
    is_accepted = f"{is_usable} AND reason IS NULL"
    return records.groupBy("file_name", "status").agg(
        expr(f"count_if({is_accepted}) AS accepted"),
        expr(f"count_if({is_usable} AND reason IS NOT NULL) AS rejected"),
        expr(f"coalesce(sum(qty) FILTER (WHERE {is_accepted}), 0) AS accepted_qty"),
    )
