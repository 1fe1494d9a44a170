"""Estimate the size of a DataFrame before it is computed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmix.storage import Folder, count_parquet_rows, parquet_rows_per_byte

# Spark's own broadcast check uses the compressed size. This factor allows for in-memory expansion.
MEMORY_EXPANSION_FACTOR = 8

# Hash table overhead per row and per field.
_OVERHEAD_BYTES = 8

# Row counts are estimated from a sample of Parquet footers, falling back to a fixed ratio.
_SAMPLED_FOOTERS = 4
_ASSUMED_ROWS_PER_BYTE = 1 / 12


def estimate_source_bytes(df: DataFrame) -> int:
    """Sum the sizes of the DataFrame's source files. A source of unknown size counts as huge."""
    return sum(source.stats().sizeInBytes() for source in _get_leaf_relations(df))


def get_broadcast_threshold(df: DataFrame) -> int:
    """Return the session's auto-broadcast join threshold in bytes."""
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def can_broadcast(lookup: DataFrame) -> bool:
    """Return whether a lookup fits within the broadcast threshold.

    Assumes the lookup has no more rows than its sources. Repetitive data is highly compressible,
    so sources that are small on disk are also checked by row count.
    """
    threshold = get_broadcast_threshold(lookup)
    if estimate_source_bytes(lookup) * MEMORY_EXPANSION_FACTOR > threshold:
        return False
    row_bytes = lookup._jdf.schema().defaultSize() + _OVERHEAD_BYTES * (
        len(lookup.columns) + 1
    )
    return (
        row_bytes
        * sum(
            _count_source_rows(lookup, source) for source in _get_leaf_relations(lookup)
        )
        <= threshold
    )


def estimate_largest_source_rows(df: DataFrame) -> int:
    """Estimate the largest source's row count without a Spark job. Unknown sizes count as 0."""
    return max(
        _estimate_rows(df.sparkSession, source) for source in _get_leaf_relations(df)
    )


def _estimate_rows(spark: SparkSession, source) -> int:
    sql_conf = spark._jsparkSession.sessionState().conf()
    stats = source.stats()
    if stats.rowCount().isDefined():
        return stats.rowCount().get()
    size_bytes = stats.sizeInBytes()
    rows_per_byte = _ASSUMED_ROWS_PER_BYTE
    if size_bytes >= sql_conf.defaultSizeInBytes():
        size_bytes = 0
    if _is_parquet(source):
        files = source.relation().inputFiles()
        sampled_files = [
            files[i] for i in range(0, len(files), len(files) // _SAMPLED_FOOTERS + 1)
        ]
        rows_per_byte = parquet_rows_per_byte(spark, sampled_files) or rows_per_byte
    elif source.nodeName() == "LogicalRDD":
        # A checkpoint or micro-batch inherits its plan's size estimate, which every join inflates.
        size_bytes = min(
            size_bytes,
            source.rdd().getNumPartitions() * sql_conf.filesMaxPartitionBytes(),
        )
        if (checkpoint_path := source.rdd().getCheckpointFile()).isDefined():
            size_bytes = Folder(spark, checkpoint_path.get()).size()
    return round(size_bytes * rows_per_byte)


def _is_parquet(source) -> bool:
    return (
        source.nodeName() == "LogicalRelation"
        and source.relation().toString() == "parquet"
    )


def _get_leaf_relations(df: DataFrame) -> list:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(i) for i in range(leaves.size())]


def _count_source_rows(df: DataFrame, source) -> int:
    """Count a source's rows from plan statistics or Parquet footers, falling back to a job."""
    spark = df.sparkSession
    stats_row_count = source.stats().rowCount()
    if stats_row_count.isDefined():
        return stats_row_count.get()
    if _is_parquet(source):
        return count_parquet_rows(spark, source.relation().inputFiles())
    dataset_class = getattr(
        spark.sparkContext._jvm, "org.apache.spark.sql.classic.Dataset"
    )
    return (
        dataset_class.ofRows(spark._jsparkSession, source)
        .queryExecution()
        .toRdd()
        .count()
    )
