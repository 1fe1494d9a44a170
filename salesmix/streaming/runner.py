"""Create file streams and pass each micro-batch to a handler with a load ID."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from salesmix.schemas import TABLE_COLUMNS, InputError, table_schema
from salesmix.sources.files import BINARY_FILE_SCHEMA, as_file_rows
from salesmix.sources.tables import read_validated_tables
from salesmix.storage import Folder, peek_parquet


@dataclass(frozen=True)
class MicroBatchLimits:
    """Per-trigger input limits that split a backlog across multiple micro-batches."""

    max_bytes: int = 256 * 2**30
    max_files: int | None = None

    def limit(self, reader: DataStreamReader) -> DataStreamReader:
        """Apply `max_files` if set, otherwise `max_bytes`; Spark accepts only one of them."""
        if self.max_files is not None:
            return reader.option("maxFilesPerTrigger", self.max_files)
        return reader.option("maxBytesPerTrigger", self.max_bytes)


def stream_table(
    spark: SparkSession,
    path: str,
    table: str,
    batch_limits: MicroBatchLimits = MicroBatchLimits(),
) -> DataFrame:
    """Stream an input table's Parquet files using its declared schema.

    Raises `InputError` if the path does not exist or the existing files lack a required column.
    """
    if not Folder(spark, path).exists():
        raise InputError(f"{table} was not found")
    file_count, columns = peek_parquet(
        spark.read.schema(table_schema(table)).parquet(path)
    )
    if file_count and not columns.issuperset(TABLE_COLUMNS[table]):
        read_validated_tables(spark, {table: path}, [table])
    # The file source requires a directory or a glob, so use a glob to support single-file tables.
    glob = re.sub(r"\.parquet$", "[.]parquet", path)
    return (
        _build_stream_reader(spark, batch_limits)
        .schema(table_schema(table))
        .parquet(glob)
    )


def stream_folder(
    spark: SparkSession,
    folder: str,
    batch_limits: MicroBatchLimits = MicroBatchLimits(),
) -> DataFrame:
    """Stream raw files from a folder, one row per file."""
    reader = (
        _build_stream_reader(spark, batch_limits)
        .format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
    )
    return as_file_rows(reader.load(folder))


def _build_stream_reader(
    spark: SparkSession, batch_limits: MicroBatchLimits
) -> DataStreamReader:
    # The default maxFileAge skips files with a timestamp over a week older than the newest file's.
    return batch_limits.limit(spark.readStream).option("maxFileAge", "36500d")


def start_foreach_batch(
    stream: DataFrame,
    root: str,
    process_batch: Callable[[str, DataFrame], object],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each micro-batch's load ID and DataFrame.

    With a `trigger_interval`, such as "10 minutes", the query runs indefinitely; otherwise it stops
    after processing all available data. A batch replayed after a restart has the same load ID and
    rows, so a handler that applies each ID once gets exactly-once semantics. The checkpoint is
    stored under `root` with the output tables, because they must stay consistent with each other.
    """
    writer = stream.writeStream.option(
        "checkpointLocation", f"{root}/progress"
    ).foreachBatch(
        lambda batch_df, batch_id: process_batch(f"batch-{batch_id}", batch_df)
    )
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return writer.trigger(**trigger).start()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active = list(queries)
        while active:
            active = [
                query for query in active if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
