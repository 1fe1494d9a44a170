"""Write reports as Parquet, or as CSV with a header row for spreadsheet and charting tools."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal, get_args

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructField, StructType

# "parquet-by-year" partitions by the year column, if present, to enable partition pruning.
ReportFormat = Literal["parquet", "parquet-by-year", "csv"]
REPORT_FORMATS = get_args(ReportFormat)

# Maps column names to CSV report headers. Unlisted columns keep their names.
REPORT_HEADERS = {
    "brand": "Brand",
    "country": "Country",
    "marketplace": "Market Place",
    "sales_channel": "Sales Channel",
    "product_group": "Product Group",
    "sku": "Cin7",
    "sales_type": "Sales Type",
    "date": "Date",
    "year": "Year",
    "month": "Month",
    "day": "Day",
    "qty": "Qty",
    "sales_qty": "Sales QTY",
    "out_of_stock_days": "Out of stock days",
    "unit_price": "Price/Qty",
    "avg_sale_price": "Avg Sale Price",
    "revenue": "Revenue",
    "ppc_orders": "PPC Orders",
    "portion": "Portion",
    "normal_price": "Normal Price",
    "liquidation_limit": "Liquidation Limit",
}

# RFC 4180 quoting. Nulls are written as empty fields and empty strings as "" to distinguish them.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark also reads "" as null unless nullValue is set to a sentinel that no report contains.
_NULL_SENTINEL = "\ufffe"


@dataclass(frozen=True)
class WriteResult:
    """Metrics collected during a write. Falsy if no rows were written."""

    row_count: int
    total: float = 0.0

    def __bool__(self) -> bool:
        return self.row_count > 0


def write_report(
    report: DataFrame,
    destination: str,
    file_format: ReportFormat = "parquet",
    sum_column: str | None = None,
) -> WriteResult:
    """Overwrite the destination, counting rows and summing `sum_column` during the write."""
    if file_format not in REPORT_FORMATS:
        raise ValueError(
            f"file_format must be one of {REPORT_FORMATS}, not {file_format!r}"
        )
    observation = Observation()
    total = F.sum(col(sum_column) if sum_column else lit(0)).cast("double")
    df = report.observe(
        observation, expr("count(*) AS row_count"), total.alias("total")
    )
    if file_format == "csv":
        csv_df = df.toDF(*map(_get_header, df.columns))
        csv_df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(destination)
    elif file_format == "parquet-by-year" and "year" in df.columns:
        # Force static overwrite; dynamic mode would keep stale partitions for years with no rows.
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy("year").parquet(destination)
    else:
        df.write.mode("overwrite").parquet(destination)
    return WriteResult(
        observation.get.get("row_count", 0), observation.get.get("total") or 0.0
    )


def write_listing(
    df: DataFrame, destination: str, file_format: ReportFormat = "parquet"
) -> WriteResult:
    """Write a heavily filtered DataFrame, rebalancing to avoid one small file per input split."""
    return write_report(df.hint("rebalance"), destination, file_format)


def overwrite_table(df: DataFrame, destination: str) -> DataFrame:
    """Rebalance `df`, overwrite the Parquet table at the destination and read it back."""
    write_listing(df, destination)
    return read_report(df.sparkSession, destination, df.schema)


def read_report(
    spark: SparkSession,
    source: str,
    schema: StructType,
    file_format: ReportFormat = "parquet",
) -> DataFrame:
    """Read the output of `write_report`, restoring the original column names and types."""
    if file_format != "csv":
        return spark.read.schema(schema).parquet(source).select(*schema.names)
    csv_schema = StructType(
        [StructField(_get_header(field.name), field.dataType) for field in schema]
    )
    reader = spark.read.schema(csv_schema).options(
        **_CSV_OPTIONS, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(source, multiLine=True, nullValue=_NULL_SENTINEL).toDF(
        *schema.names
    )


def _get_header(column: str) -> str:
    return REPORT_HEADERS.get(column, column)
