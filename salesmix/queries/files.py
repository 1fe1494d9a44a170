"""Queries over raw files stored as binary in the `export_files` and `input_workbooks` tables.

The three export scans also write audit tables of rejected inputs under `audit_root`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from salesmix.plans import ingest
from salesmix.session import new_scratch_path
from salesmix.sources import exports, sheets
from salesmix.sources.files import FilePatterns
from salesmix.sources.tables import read_table


def scan_orders_csv(
    spark: SparkSession, data_dir: str, audit_root: str | None = None
) -> DataFrame:
    """Parse all Latin-1 order exports into cleaned order lines, regardless of column layout."""
    files = read_table(spark, data_dir, "export_files")
    root = audit_root or new_scratch_path(spark, "order_files")
    return ingest.scan_orders_csv(files, root).drop("exported_at")


def scan_stockout_csv(
    spark: SparkSession, data_dir: str, audit_root: str | None = None
) -> DataFrame:
    """Return the minimum count per listing and month from inventory exports, dated by file name."""
    files = read_table(spark, data_dir, "export_files")
    return ingest.scan_stockout_csv(
        files, audit_root or new_scratch_path(spark, "stockout_files")
    )


def scan_ppc_workbooks(
    spark: SparkSession, data_dir: str, audit_root: str | None = None
) -> DataFrame:
    """Parse all PPC workbooks, in either date layout, into distinct daily counts per listing."""
    files = read_table(spark, data_dir, "export_files")
    return ingest.scan_ppc_workbooks(
        files, audit_root or new_scratch_path(spark, "ppc_files")
    )


def audit_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file in the export directory with its type, status and any rejection reason."""
    files = read_table(spark, data_dir, "export_files")
    return exports.audit_files(files, exports.read_export_files(files))


def scan_input_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each saved workbook's six input sheets into one typed table with sheet row numbers."""
    return sheets.scan_input_workbooks(read_table(spark, data_dir, "input_workbooks"))


def load_sheet_with_fallback(
    spark: SparkSession,
    data_dir: str,
    pattern: str = FilePatterns.workbook,
    sheet: str = "Input-Cin7-Product-Map",
    fallback_table: str = "product_map",
) -> DataFrame:
    """Load a sheet from each folder's first workbook, falling back to a table as a run would."""

    def load_fallback() -> sheets.LoadedSheet:
        return sheets.LoadedSheet(
            fallback_table, read_table(spark, data_dir, fallback_table)
        )

    def load_from_folder(folder: str) -> DataFrame:
        files = read_table(spark, data_dir, folder)
        loaded_sheet = sheets.scan_named_sheet(files, pattern, sheet, load_fallback)
        source_cols = [
            lit(folder).alias("folder"),
            lit(loaded_sheet.origin).alias("origin"),
        ]
        return loaded_sheet.rows.select(*source_cols, "*")

    return load_from_folder("input_workbooks").unionByName(
        load_from_folder("export_files")
    )
