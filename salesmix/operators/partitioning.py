"""Repartitioning helpers that keep task size stable as the input grows.

Adaptive query execution (AQE) coalesces partitions by compressed size. A pre-aggregated row is
about 20 bytes in a shuffle, but 30 times that in a task that sorts it for a join and then
aggregates it by day and month. The shuffles before such tasks are therefore sized by row count,
with an explicit number of partitions that AQE does not coalesce.

Scans are also split by compressed size, and a partial aggregation over a scan holds every key of
its split. An explicit repartition replaces the aggregation's own shuffle, so scan tasks hold no
aggregation state.

AQE does not split skewed partitions of these shuffles, so only partition order lines by the full
pre-aggregation key: a hot listing is then spread across its dates, and rows with equal keys are
aggregated as they stream in.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession

from salesmix.operators.sizes import estimate_largest_source_rows

# Session config key for the target number of input rows per task.
ROWS_PER_TASK_SETTING = "spark.salesmix.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 400_000

# Limits scheduler overhead. Only a higher `spark.sql.shuffle.partitions` raises this cap.
_MAX_PARTITIONS = 20_000

_EXACT_TYPES = ("string", "date", "int", "bigint")


def partition_by(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Hash-partition by `keys`, scaling the partition count with the input size."""
    num_partitions = _estimate_num_partitions(df)
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )


def partition_by_range(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Range-partition by `keys`, scaling the partition count with the input size."""
    num_partitions = _estimate_num_partitions(df)
    return (
        df.repartitionByRange(num_partitions, *keys)
        if num_partitions
        else df.repartitionByRange(*keys)
    )


def partition_if_large(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition by `keys` to size the next step's shuffle. Small inputs are left unchanged."""
    num_partitions = _estimate_num_partitions(df)
    return df.repartition(num_partitions, *keys) if num_partitions else df


def partition_for_writing(df: DataFrame, partition_column: str) -> DataFrame:
    """Repartition so a small output partition is written by one task and a large one by several.

    A write task sorts all its rows, so large inputs are range-partitioned. Floats are excluded from
    the range keys: a retried task may sum them in a different order and send their rows to a
    different partition.
    """
    num_partitions = _estimate_num_partitions(df)
    if not num_partitions:
        return df.hint("rebalance", partition_column)
    range_keys = (
        name
        for name, dtype in df.dtypes
        if dtype in _EXACT_TYPES and name != partition_column
    )
    return df.repartitionByRange(num_partitions, partition_column, *range_keys)


def fits_shuffle_partitions(df: DataFrame) -> bool:
    """Return whether the estimated rows per shuffle partition are within the per-task target."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return estimate_largest_source_rows(df) <= shuffle_partitions * _get_rows_per_task(
        df.sparkSession
    )


def _get_rows_per_task(spark: SparkSession) -> int:
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK))
    )
    if rows_per_task < 1:
        raise ValueError(
            f"{ROWS_PER_TASK_SETTING} must be at least 1, not {rows_per_task}"
        )
    return rows_per_task


def _estimate_num_partitions(df: DataFrame) -> int | None:
    """Estimate the partition count, or return None for streams or if Spark's default suffices."""
    spark = df.sparkSession
    rows_per_task = _get_rows_per_task(spark)
    if df.isStreaming:
        return None
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = math.ceil(estimate_largest_source_rows(df) / rows_per_task)
    if num_partitions <= min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return None
    return min(num_partitions, max(shuffle_partitions, _MAX_PARTITIONS))
