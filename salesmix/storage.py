"""File operations not provided by Spark's readers and writers, for any Hadoop file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from contextlib import closing
from functools import partial

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A folder on shared storage, for file listings and small marker files. Never deletes data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._jvm = spark.sparkContext._jvm
        self._make_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._make_path(path)
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._location.getFileSystem(hadoop_conf)

    def exists(self) -> bool:
        """Return whether any file or directory matches the path, which may be a glob."""
        return bool(self._files.globStatus(self._location))

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the folder does not exist."""
        if not self._files.exists(self._location):
            return []
        # Concatenate in the JVM, because fetching an array costs several Py4J calls per element.
        file_util = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil")
        paths = file_util.stat2Paths(self._files.listStatus(self._location))
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        names = (path.rpartition("/")[2] for path in listing.splitlines())
        return sorted(name for name in names if not name.startswith((".", "_")))

    def size(self) -> int:
        """Return the total size of the folder's contents in bytes."""
        return self._files.getContentSummary(self._location).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file in the folder."""
        with closing(self._files.open(self._make_path(self._location, name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file, or raise `FileExistsError` if it already exists."""
        target_path = self._make_path(self._location, name)
        temp_path = self._make_path(self._location, f".draft-{uuid.uuid4().hex}")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())


def list_input_files(df: DataFrame) -> DataFrame:
    """Return a scan's input files as a DataFrame with a `uri` column, built entirely in the JVM."""
    spark = df.sparkSession
    jvm_class = partial(getattr, spark.sparkContext._jvm)
    uris = jvm_class("scala.Predef").genericWrapArray(df._jdf.inputFiles()).toSeq()
    encoder = jvm_class("org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, encoder).toDF(), spark
    ).toDF("uri")


def peek_parquet(df: DataFrame) -> tuple[int, set[str]]:
    """Return a Parquet scan's file count and its first file's column names, without a Spark job."""
    files = df._jdf.inputFiles()
    if not files:
        return 0, set()
    with _open_parquet_reader(df.sparkSession, files[0]) as reader:
        schema = reader.getFileMetaData().getSchema()
        return len(files), {
            schema.getFieldName(i) for i in range(schema.getFieldCount())
        }


def count_parquet_rows(spark: SparkSession, uris: Iterable[str]) -> int:
    """Sum the row counts in the footers of a few Parquet files, without a Spark job."""
    total = 0
    for uri in uris:
        with _open_parquet_reader(spark, uri) as reader:
            total += reader.getRecordCount()
    return total


def parquet_rows_per_byte(spark: SparkSession, uris: Sequence[str]) -> float:
    """Return rows per byte for a few Parquet files, using their footers; 0 if all are empty."""
    total_bytes = sum(_hadoop_input_file(spark, uri).getLength() for uri in uris)
    return count_parquet_rows(spark, uris) / max(total_bytes, 1)


def _open_parquet_reader(spark: SparkSession, uri: str) -> closing:
    jvm_class = partial(getattr, spark.sparkContext._jvm)
    input_file = _hadoop_input_file(spark, uri)
    hadoop_conf = input_file.getConfiguration()
    options = (
        jvm_class("org.apache.parquet.HadoopReadOptions").builder(hadoop_conf).build()
    )
    return closing(
        jvm_class("org.apache.parquet.hadoop.ParquetFileReader").open(
            input_file, options
        )
    )


def _hadoop_input_file(spark: SparkSession, uri: str):
    jvm_class = partial(getattr, spark.sparkContext._jvm)
    path = jvm_class("org.apache.hadoop.fs.Path")(jvm_class("java.net.URI")(uri))
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return jvm_class("org.apache.parquet.hadoop.util.HadoopInputFile").fromPath(
        path, hadoop_conf
    )
