"""Limit the memory that Python workers use outside the executor heap.

Python workers are reused, and their allocators retain memory that a task has freed. Unless it is
released, each stage of a job would add to the peak memory usage of earlier stages.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**22

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `mapInArrow`, releasing freed memory to the OS at the end of each task."""

    def run_with_cleanup(batches: Batches) -> Batches:
        try:
            yield from func(batches)
        finally:
            _release_freed_memory()

    return df.mapInArrow(run_with_cleanup, schema)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches sent to Python workers to a few megabytes within this context.

    By default a batch may hold an entire input split of text, and the JVM and the worker each keep
    several copies of it. A batch size already set on the session is not overridden.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is not None:
        yield
        return
    spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(BATCH_BYTES_SETTING)


def _release_freed_memory() -> None:
    pa.default_memory_pool().release_unused()
    # NumPy and tokenizers allocate through the C library, and only glibc provides malloc_trim.
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
