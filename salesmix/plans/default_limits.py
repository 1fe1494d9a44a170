"""Jobs that populate the limits table with defaults, by full refresh or insert-only merge."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from salesmix.operators.limits import LIMIT_KEY, generate_limits, price_limits
from salesmix.operators.reports import build_limits_sheet
from salesmix.sinks.reports import (
    ReportFormat,
    WriteResult,
    write_listing,
    write_report,
)
from salesmix.sources.files import FilePatterns
from salesmix.sources.sheets import stack_workbooks
from salesmix.storage import Folder

log = logging.getLogger(__name__)

MERGED_LIMITS_SCHEMA = "sku string, month_start date, normal_price double, liquidation_limit double, origin string"

# Input sheets required by each write mode.
SHEETS_BY_MODE = {
    "refresh": ("Input-Cin7-Product-Map",),
    "merge": ("Input-Cin7-Product-Map", "Input-Liquidation-Limits"),
}


@dataclass(frozen=True)
class DefaultLimits:
    """Default monthly limits for every SKU, from `start` (inclusive) to `end` (exclusive)."""

    start: date = date(2017, 1, 1)
    end: date = date(2020, 1, 31)
    normal_price: float = 29.97
    liquidation_limit: float = 0.2

    def rows_for(self, product_map: DataFrame) -> DataFrame:
        """Generate one row per month for each SKU in the product map."""
        return generate_limits(
            product_map, self.start, self.end, self.normal_price, self.liquidation_limit
        )


def refresh_limits(
    product_map: DataFrame,
    output_path: str,
    defaults: DefaultLimits = DefaultLimits(),
    file_format: ReportFormat = "parquet",
) -> WriteResult:
    """Overwrite the limits at `output_path`, including manual overrides, with defaults.

    The Parquet output can be used as the `liquidation_limits` input of a full run.
    """
    result = write_report(
        build_limits_sheet(defaults.rows_for(product_map)), output_path, file_format
    )
    if not result:
        log.warning("No limits were written to %s.", output_path)
    return result


def store_limits(limits: DataFrame, target_path: str) -> None:
    """Create the target table for `merge_limits`, or complete it after an interrupted write."""
    _append_limits(limits.drop("price_limit"), "kept", target_path)


def merge_limits(
    product_map: DataFrame, target_path: str, defaults: DefaultLimits = DefaultLimits()
) -> DataFrame:
    """Insert a default for each SKU and month missing from the target, and return the table.

    Writes are append-only, so an interrupted run cannot lose a manual override, and the next merge
    inserts any rows that are still missing.
    """
    _append_limits(defaults.rows_for(product_map), "default", target_path)
    return _read_merged_limits(product_map.sparkSession, target_path)


def write_limits_from_workbooks(
    files: DataFrame,
    mode: Literal["refresh", "merge"],
    root: str,
    defaults: DefaultLimits = DefaultLimits(),
    pattern: str = FilePatterns.workbook,
) -> WriteResult:
    """Overwrite `<root>/limits` with defaults for the SKUs in all matching workbooks.

    Merge mode preserves their manual limits. Workbooks that are corrupt or missing a sheet are
    listed in `<root>/unusable_workbooks`; any sheets they do contain are still used.
    """
    tables, statuses = stack_workbooks(
        files, pattern, SHEETS_BY_MODE[mode], whole_only=False
    )
    limits = defaults.rows_for(tables["product_map"]).withColumn(
        "origin", lit("default")
    )
    if mode == "merge":
        manual_limits = price_limits(tables["liquidation_limits"]).drop("price_limit")
        overrides = manual_limits.withColumn("origin", lit("kept"))
        limits = overrides.unionByName(
            limits.join(manual_limits, LIMIT_KEY, "left_anti")
        )
    write_listing(statuses.filter("status <> 'ok'"), f"{root}/unusable_workbooks")
    return write_report(limits, f"{root}/limits")


def _append_limits(limits: DataFrame, origin: str, path: str) -> None:
    if Folder(limits.sparkSession, path).exists():
        limits = limits.join(
            _read_merged_limits(limits.sparkSession, path), LIMIT_KEY, "left_anti"
        )
    limits.withColumn("origin", lit(origin)).write.mode("append").parquet(path)


def _read_merged_limits(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MERGED_LIMITS_SCHEMA).parquet(path)
