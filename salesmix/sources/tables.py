"""Input tables stored as Parquet."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from salesmix.operators.sizes import estimate_source_bytes
from salesmix.schemas import (
    EXPORT_TABLES,
    HISTORY_TABLES,
    TABLE_COLUMNS,
    InputError,
    table_schema,
)
from salesmix.session import run_concurrently
from salesmix.storage import Folder, peek_parquet

# Many inventory exports omit the End field and no report uses it, so the column is optional.
_OPTIONAL_COLUMNS = ("end_date",)

# For these tables, a folder without data files is treated as an empty table, not an error.
_ALLOW_EMPTY_TABLES = ("liquidation_limits", *HISTORY_TABLES)

# Alternative column names accepted on read. Generated limits are stored with these names.
_COLUMN_ALIASES = {"limit_year": "year", "limit_month": "month"}

_PARSE_HEAVY_TABLES = (*EXPORT_TABLES, "liquidation_limits", *HISTORY_TABLES)

# Spark's minimum split size is 4 MB, so scanning a table with few splits leaves most cores idle.
_MIN_SPLIT_BYTES = 4 * 2**20
_REPARTITION_THRESHOLD_BYTES = 2**19
_MIN_PARTITION_BYTES = 2**16


def table_path(folder: str, table: str) -> str:
    """Return the path of a table under `folder`, which may be a single file or a directory."""
    return f"{folder}/{table}.parquet"


def table_paths(folder: str, tables: Iterable[str]) -> dict[str, str]:
    """Return a mapping of table names to paths."""
    return {table: table_path(folder, table) for table in tables}


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    """Return an empty DataFrame with the input table's declared schema."""
    columns = (
        f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in TABLE_COLUMNS[table].items()
    )
    return spark.range(1).selectExpr(*columns).filter("false")


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table with its declared schema, or raise `InputError` if it or a column is missing.

    If all declared columns are present, no Spark job is triggered and their types are not
    validated. Otherwise, this falls back to `read_validated_tables`.
    """
    path = table_path(folder, table)
    if Folder(spark, path).exists():
        df = spark.read.schema(table_schema(table)).parquet(path)
        file_count, columns = peek_parquet(df)
        if columns.issuperset(TABLE_COLUMNS[table]):
            return _repartition_if_small(df, table, file_count)
    return read_validated_tables(spark, {table: path}, [table])[table]


class LazyTables(dict[str, DataFrame]):
    """A folder's tables, keyed by name and read on first access. Unused tables need not exist."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__()
        self._spark = spark
        self._folder = folder

    def __missing__(self, table: str) -> DataFrame:
        return self.setdefault(table, read_table(self._spark, self._folder, table))


def read_validated_tables(
    spark: SparkSession, paths: Mapping[str, str], tables: Iterable[str]
) -> dict[str, DataFrame]:
    """Read `tables` from their `paths` and validate each table's actual schema.

    Raises one `InputError` listing all missing tables and columns. History tables are optional.
    """
    names = list(tables)
    dfs = run_concurrently(
        spark, [partial(_open_table, spark, paths.get(n), n) for n in names]
    )
    return conform_tables(dict(zip(names, dfs)))


def conform_tables(tables: Mapping[str, DataFrame | None]) -> dict[str, DataFrame]:
    """Conform tables from any source to their declared schemas, or raise `InputError`."""
    conformed, errors = {}, []
    for table, df in tables.items():
        try:
            conformed[table] = _conform_to_schema(df, table)
        except InputError as error:
            errors.append(str(error))
    if errors:
        raise InputError("; ".join(errors))
    return conformed


def _open_table(spark: SparkSession, path: str | None, table: str) -> DataFrame | None:
    if path is None or not Folder(spark, path).exists():
        return empty_table(spark, table) if table in HISTORY_TABLES else None
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return empty_table(spark, table) if table in _ALLOW_EMPTY_TABLES else None
    return _repartition_if_small(df, table, file_count=peek_parquet(df)[0])


def _repartition_if_small(df: DataFrame, table: str, file_count: int) -> DataFrame:
    """Repartition if the scan would use under half the cores; parsing far outweighs the shuffle.

    Larger tables are never shuffled here. Adjacent rows stay together to help partial aggregation.
    """
    if table not in _PARSE_HEAVY_TABLES:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_source_bytes(df)
    scan_tasks = max(file_count, size_bytes // _MIN_SPLIT_BYTES)
    if size_bytes < _REPARTITION_THRESHOLD_BYTES or 2 * scan_tasks >= cores:
        return df
    block_id = expr("_metadata.row_index DIV 2048")
    return df.repartition(min(cores, size_bytes // _MIN_PARTITION_BYTES), block_id)


def _conform_to_schema(df: DataFrame | None, table: str) -> DataFrame:
    if df is None:
        raise InputError(f"{table} was not found")
    input_columns = set(df.columns)
    cast_exprs, missing_columns = [], []
    for name, dtype in TABLE_COLUMNS[table].items():
        source = next(
            (c for c in (name, _COLUMN_ALIASES.get(name)) if c in input_columns), None
        )
        if source is None and name not in _OPTIONAL_COLUMNS:
            missing_columns.append(name)
        cast_exprs.append(f"try_cast({source or 'NULL'} AS {dtype}) AS {name}")
    if missing_columns:
        raise InputError(f"{table} lacks the columns {', '.join(missing_columns)}")
    return df.selectExpr(*cast_exprs)
