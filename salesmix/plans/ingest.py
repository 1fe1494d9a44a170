"""Ingestion jobs that each load one type of raw export and report rejected inputs.

Each job parses and casts the files once, writes the status and missing columns of every rejected
file to `<audit_root>/files_set_aside`, and returns the valid rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from salesmix.operators.advertising import dedupe_ppc_exports
from salesmix.operators.orders import (
    filter_accepted_orders,
    validate_orders,
    filter_rejected_orders,
)
from salesmix.operators.stockouts import min_stockout_per_asin
from salesmix.session import materialize, run_concurrently
from salesmix.sinks.reports import write_listing
from salesmix.sources import exports
from salesmix.sources.files import FilePatterns


def scan_orders_csv(
    files: DataFrame, audit_root: str, pattern: str = FilePatterns.orders
) -> DataFrame:
    """Return valid order lines and write rejected ones to `<audit_root>/rejected_records`."""
    records = materialize(validate_orders(exports.read_order_files(files, pattern)))
    lines = exports.usable_lines(records)
    _write_audit_tables(
        records, audit_root, rejected_records=filter_rejected_orders(lines)
    )
    return filter_accepted_orders(lines)


def scan_stockout_csv(
    files: DataFrame, audit_root: str, pattern: str = FilePatterns.stockouts
) -> DataFrame:
    """Return the minimum stock-out count per listing and month across all inventory exports."""
    records = materialize(exports.read_stockout_files(files, pattern))
    _write_audit_tables(records, audit_root)
    return min_stockout_per_asin(exports.usable_lines(records))


def scan_ppc_workbooks(
    files: DataFrame, audit_root: str, pattern: str = FilePatterns.ppc
) -> DataFrame:
    """Return deduplicated daily counts per listing across all PPC workbooks."""
    records = materialize(exports.read_ppc_files(files, pattern))
    _write_audit_tables(records, audit_root)
    return dedupe_ppc_exports(exports.usable_lines(records))


def _write_audit_tables(
    records: DataFrame, root: str, **extra_tables: DataFrame
) -> None:
    rejected_files = exports.file_statuses(records.filter("status <> 'ok'")).drop(
        "data_rows"
    )
    audit_tables = {"files_set_aside": rejected_files, **extra_tables}
    write_tasks = [
        partial(write_listing, df, f"{root}/{name}")
        for name, df in audit_tables.items()
    ]
    run_concurrently(records.sparkSession, write_tasks)
