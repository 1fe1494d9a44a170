"""Turn a seller's order, advertising and stock-out exports into attributed sales reports."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from typing import TypeVar

from pyspark.sql import SparkSession

from salesmix.plans import default_limits, publish
from salesmix.plans.flow import AttributionRules, SalesPipeline
from salesmix.queries import all_queries
from salesmix.schemas import EXPORT_TABLES, SHEET_TABLES, InputError
from salesmix.session import build_session
from salesmix.sinks.reports import REPORT_FORMATS, write_report
from salesmix.sources import exports
from salesmix.sources.files import FilePatterns, read_folder
from salesmix.sources.tables import read_validated_tables, table_paths
from salesmix.streaming.order_files import watch_order_folder
from salesmix.streaming.runner import await_all, stream_table
from salesmix.streaming.summary import SummaryStream

Options = argparse.Namespace
Settings = TypeVar("Settings")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code: 0 on success, 2 for a missing input or column."""
    options = _build_parser().parse_args(argv)
    try:
        options.run(
            SparkSession.getActiveSession() or build_session(options.master), options
        )
    except InputError as error:
        print(f"salesmix: {error}", file=sys.stderr)
        return 2
    return 0


def _publish_files(spark: SparkSession, options: Options) -> None:
    """Publish the nine reports from a folder of raw exports."""
    published = publish.publish_from_files(
        spark,
        options.folder,
        options.output,
        table_paths(options.tables, SHEET_TABLES) if options.tables else None,
        _build_settings(FilePatterns, options),
        options.format,
        _build_settings(AttributionRules, options),
    )
    published.manifest().show(truncate=False)


def _publish_ranges(spark: SparkSession, options: Options) -> None:
    """Publish the nine reports from raw exports and the input workbooks of all product ranges."""
    published = publish.publish_from_all_workbooks(
        spark,
        options.folder,
        options.workbooks,
        options.output,
        _build_settings(FilePatterns, options),
        options.format,
        _build_settings(AttributionRules, options),
    )
    published.manifest().show(truncate=False)


def _publish_tables(spark: SparkSession, options: Options) -> None:
    """Publish the nine reports from stored tables."""
    paths = table_paths(options.tables, EXPORT_TABLES + SHEET_TABLES)
    rules = _build_settings(AttributionRules, options)
    published = publish.publish_from_tables(
        spark, paths, options.output, options.format, rules
    )
    published.manifest().show(truncate=False)


def _audit(spark: SparkSession, options: Options) -> None:
    """Validate every file in an export folder and write an audit report."""
    files = read_folder(spark, options.folder)
    patterns = _build_settings(FilePatterns, options)
    audit = exports.audit_files(
        files, exports.read_export_files(files, patterns), patterns
    )
    print(
        f"Checked {write_report(audit, options.output, options.format).row_count} files."
    )


def _refresh_limits(spark: SparkSession, options: Options) -> None:
    """Overwrite a limits table with the default for every SKU and month."""
    product_map = _load_validated_tables(spark, options, "product_map")["product_map"]
    defaults = _build_settings(default_limits.DefaultLimits, options)
    write_result = default_limits.refresh_limits(
        product_map, options.output, defaults, options.format
    )
    print(f"Wrote {write_result.row_count} limits.")


def _merge_limits(spark: SparkSession, options: Options) -> None:
    """Write the manual limits and fill in missing entries with the default."""
    pipeline = SalesPipeline(
        spark,
        _load_validated_tables(spark, options, "product_map", "liquidation_limits"),
    )
    defaults = _build_settings(default_limits.DefaultLimits, options)
    default_limits.store_limits(pipeline.price_limits, options.output)
    merged = default_limits.merge_limits(
        pipeline.tables["product_map"], options.output, defaults
    )
    merged.groupBy("origin").count().show()


def _workbook_limits(spark: SparkSession, options: Options) -> None:
    """Build the limits table from one input workbook or a folder of them."""
    files = read_folder(spark, options.workbooks)
    defaults = _build_settings(default_limits.DefaultLimits, options)
    write_result = default_limits.write_limits_from_workbooks(
        files, options.mode, options.output, defaults, options.workbook
    )
    print(f"Wrote {write_result.row_count} limits.")


def _watch_orders(spark: SparkSession, options: Options) -> None:
    """Stream order files from a folder into a cleaned table and a quarantine table."""
    query = watch_order_folder(
        spark, options.folder, options.output, options.every, options.orders
    )
    query.awaitTermination()


def _watch_summary(spark: SparkSession, options: Options) -> None:
    """Update the summary as files are added to the three export tables."""
    sheets = _load_validated_tables(spark, options, *SHEET_TABLES)
    rules = _build_settings(AttributionRules, options)
    summary = SummaryStream(spark, sheets, options.output, rules)
    paths = table_paths(options.tables, EXPORT_TABLES)
    streams = {table: stream_table(spark, path, table) for table, path in paths.items()}
    if options.every:
        await_all(summary.start(streams, options.every))
    else:
        summary.catch_up(streams)


def _query(spark: SparkSession, options: Options) -> None:
    """Run a predefined query and write its result."""
    result = all_queries()[options.name](spark, options.tables)
    print(
        f"Wrote {write_report(result, options.output, options.format).row_count} rows."
    )


def _load_validated_tables(spark: SparkSession, options: Options, *tables: str) -> dict:
    return read_validated_tables(spark, table_paths(options.tables, tables), tables)


def _build_settings(settings_cls: type[Settings], options: Options) -> Settings:
    return settings_cls(
        **{field.name: getattr(options, field.name) for field in fields(settings_cls)}
    )


def _parse_date_arg(text: str) -> date:
    """Parse a date formatted as `2017-01-31` or `2017.01.31.` (with a trailing dot)."""
    return date.fromisoformat(text.removesuffix(".").replace(".", "-"))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="salesmix", description=__doc__)
    parser.add_argument("--master", help="Spark master, such as local[8]")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    path_help = {
        "folder": "folder of raw export files",
        "tables": "folder of input tables, each stored as <name>.parquet",
        "workbooks": "an input workbook, or a folder of them",
        "output": "where the results go",
    }

    def add_command(
        name: str, handler: Callable, source_arg: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in (source_arg, "output"):
            subparser.add_argument(
                f"--{path_arg}", required=True, help=path_help[path_arg]
            )
        return subparser

    from_files = add_command("publish-files", _publish_files, "folder")
    from_tables = add_command("publish-tables", _publish_tables, "tables")
    ranges = add_command("publish-ranges", _publish_ranges, "folder")
    audit = add_command("audit", _audit, "folder")
    refresh = add_command("refresh-limits", _refresh_limits, "tables")
    merge = add_command("merge-limits", _merge_limits, "tables")
    from_workbooks = add_command("workbook-limits", _workbook_limits, "workbooks")
    watch_orders = add_command("watch-orders", _watch_orders, "folder")
    watch_summary = add_command("watch-summary", _watch_summary, "tables")
    query = add_command("query", _query, "tables")

    from_files.add_argument(
        "--tables", help="stored sheets, used if the folder has no workbook"
    )
    ranges.add_argument("--workbooks", required=True, help=path_help["workbooks"])
    from_workbooks.add_argument(
        "--mode", choices=default_limits.SHEETS_BY_MODE, default="merge"
    )
    from_workbooks.add_argument(
        "--workbook", default=FilePatterns.workbook, metavar="PATTERN"
    )
    watch_orders.add_argument(
        "--orders", default=FilePatterns.orders, metavar="PATTERN"
    )
    query.add_argument("name", choices=all_queries(), metavar="NAME")
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}"
        for name, query_fn in all_queries().items()
    )
    for subparser in (from_files, ranges, from_tables, audit, refresh, query):
        subparser.add_argument("--format", choices=REPORT_FORMATS, default="parquet")
    for subparser in (from_files, ranges, audit):
        for pattern in fields(FilePatterns):
            subparser.add_argument(
                f"--{pattern.name}", default=pattern.default, metavar="PATTERN"
            )
    for subparser in (from_files, ranges, from_tables, watch_summary):
        subparser.add_argument(
            "--smoothing-rows", type=int, default=AttributionRules.smoothing_rows
        )
        subparser.add_argument(
            "--missing-ppc",
            choices=("unattributed", "organic"),
            default=AttributionRules.missing_ppc,
            help="what becomes of the units of groups without advertising data",
        )
        subparser.add_argument(
            "--date-formats",
            nargs="+",
            default=AttributionRules.date_formats,
            metavar="FORMAT",
            help='tried in order, such as yyyy-M-d d/M/yyyy "MMM d, yyyy"',
        )
    for subparser in (refresh, merge, from_workbooks):
        for field in fields(default_limits.DefaultLimits):
            arg_type = _parse_date_arg if isinstance(field.default, date) else float
            subparser.add_argument(
                f"--{field.name.replace('_', '-')}",
                type=arg_type,
                default=field.default,
            )
    for subparser in (watch_orders, watch_summary):
        subparser.add_argument(
            "--every", help='such as "10 minutes"; without it, catch up and stop'
        )
    return parser
