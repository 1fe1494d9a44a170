"""Spark data source for reading and writing web archives (WARC).

    register_warc(spark)
    records.write.format("warc").mode("append").save(path)
    spark.read.format("warc").load(path).where("record_type = 'response'")

The reader bin-packs files into partitions by size. It supports predicate pushdown on the record
type and other header columns: headers are parsed first, and the content blocks of non-matching
records are skipped. If the schema omits both `payload` and `http_headers`, no blocks are read.

Read options are `partitionBytes` and `damaged` (`fail`, or `skip` to keep a corrupt file's records
up to the first error). Write options are `compression` (`gzip` or `none`), `compressionLevel` and
`fileBytes`. A path can be any URI supported by Arrow's filesystems.
"""

from __future__ import annotations

import io
import itertools
import operator
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession, datasource
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesmix.llm.warc_records import (
    CorruptArchiveError,
    Record,
    encode_record,
    encode_gzip_member,
    scan_records,
)

# WARC fields with a dedicated column. All others go in `other_headers`, with lowercased names.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
SCHEMA = (
    "".join(f"{column} string, " for column in HEADER_COLUMNS)
    + "content_length bigint, other_headers map<string,string>,"
    + " http_headers string, payload binary, file string, offset bigint"
)

_FIELD_OF_COLUMN = {column: field.lower() for column, field in HEADER_COLUMNS.items()}
_RESERVED_FIELDS = {*_FIELD_OF_COLUMN.values(), "content-length"}
_FILTERED_COLUMNS = {*HEADER_COLUMNS, "content_length", "file", "offset"}
_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, allowed_values: value in allowed_values,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}

_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")
_DEFAULT_BYTES = 2**27
_BATCH_BYTES, _BATCH_ROWS = 2**23, 4096


def register_warc(spark: SparkSession) -> None:
    """Register the `warc` format and enable filter pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    # Spark resolves Python data sources via the thread's active session, and a new thread has none.
    spark._jsparkSession.setActiveSession(spark._jsparkSession)


class WarcDataSource(datasource.DataSource):
    """Data source for a `.warc` or `.warc.gz` file, or a directory that is searched recursively."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "archives are never overwritten; append, or write to a new folder"
            )
        return WarcWriter(self.options)


@dataclass
class FilePartition(datasource.InputPartition):
    """The paths and sizes of the files that one task reads."""

    files: list[tuple[str, int]]


class WarcReader(datasource.DataSourceReader):
    """Reads one row per record. A directory without archives yields no rows."""

    def __init__(self, options: Mapping[str, str], schema: StructType) -> None:
        self._location = options["path"]
        self._partition_bytes = int(options.get("partitionBytes", _DEFAULT_BYTES))
        self._skip_damage = {"fail": False, "skip": True}[
            options.get("damaged", "fail")
        ]
        self._schema = to_arrow_schema(schema)
        self._tests: list[Callable[[dict], bool | None]] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterator[datasource.Filter]:
        for condition in filters:
            if predicate := _build_header_predicate(condition):
                self._tests.append(predicate)
            else:
                yield condition

    def partitions(self) -> list[FilePartition]:
        """Bin-pack files, largest first. Files are not split, as a payload can resemble a record."""
        partitions = [FilePartition([])]
        partition_size = 0
        for path, size in sorted(
            _list_archives(self._location), key=lambda f: (-f[1], f[0])
        ):
            if partition_size and partition_size + size > self._partition_bytes:
                partitions.append(FilePartition([]))
                partition_size = 0
            partitions[-1].files.append((path, size))
            partition_size += size
        return partitions

    def read(self, partition: FilePartition) -> Iterator[pa.RecordBatch]:
        batch_rows, batch_bytes = [], 0
        for row in itertools.chain.from_iterable(
            self._rows(*file) for file in partition.files
        ):
            batch_rows.append(row)
            batch_bytes += len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES or len(batch_rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(batch_rows, self._schema)
                batch_rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(batch_rows, self._schema)

    def _rows(self, path: str, size: int) -> Iterator[dict]:
        needs_block = not {"payload", "http_headers"}.isdisjoint(self._schema.names)
        filesystem, _ = _resolve_filesystem(self._location)
        with io.BufferedReader(filesystem.open_input_file(path), 2**16) as file:
            try:
                for record in scan_records(file, size):
                    row = _build_header_row(record, path)
                    if all(predicate(row) for predicate in self._tests):
                        yield row | _parse_block_columns(record) if needs_block else row
            except CorruptArchiveError as error:
                if not self._skip_damage:
                    raise CorruptArchiveError(f"{path}: {error}") from error


@dataclass
class StagedFiles(datasource.WriterCommitMessage):
    """The names of the files written by one task attempt."""

    names: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes one record per row, omitting null or missing fields and ignoring unknown columns.

    Tasks write hidden, uniquely named staging files. Only files from successful attempts are
    renamed on job commit, so readers never see partial output from a lost executor.
    """

    def __init__(self, options: Mapping[str, str]) -> None:
        self._location = options["path"]
        self._suffix = {"gzip": ".warc.gz", "none": ".warc"}[
            options.get("compression", "gzip")
        ]
        self._level = int(options.get("compressionLevel", 1))
        self._file_bytes = int(options.get("fileBytes", _DEFAULT_BYTES))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> StagedFiles:
        filesystem, output_dir = _resolve_filesystem(self._location)
        filesystem.create_dir(output_dir)
        chunks = (
            batch.slice(i, 256) for batch in iterator for i in range(0, len(batch), 256)
        )
        records = (self._encode(row) for chunk in chunks for row in chunk.to_pylist())
        names = []
        for first_record in records:
            names.append(f"part-{uuid.uuid4().hex}{self._suffix}")
            with filesystem.open_output_stream(
                f"{output_dir}/.{names[-1]}", None, 2**20
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self._file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return StagedFiles(names)

    def commit(self, messages: Sequence[StagedFiles]) -> None:
        filesystem, output_dir = _resolve_filesystem(self._location)
        filesystem.create_dir(output_dir)
        for name in (name for message in messages for name in message.names):
            filesystem.move(f"{output_dir}/.{name}", f"{output_dir}/{name}")

    def abort(self, messages: Sequence[StagedFiles | None]) -> None:
        filesystem, output_dir = _resolve_filesystem(self._location)
        for name in (name for message in messages if message for name in message.names):
            filesystem.delete_file(f"{output_dir}/.{name}")

    def _encode(self, row: dict) -> bytes:
        other_headers = dict(row.get("other_headers") or ())
        fields = {field: row.get(column) for column, field in HEADER_COLUMNS.items()}
        fields |= {
            name: value
            for name, value in other_headers.items()
            if name.lower() not in _RESERVED_FIELDS
        }
        http_headers = row.get("http_headers")
        block = row.get("payload") or b""
        if http_headers is not None:
            block = http_headers.encode("latin-1", "replace") + b"\r\n\r\n" + block
        record = encode_record(
            {k: v for k, v in fields.items() if v is not None}, block
        )
        return (
            encode_gzip_member(record, self._level)
            if self._suffix.endswith(".gz")
            else record
        )


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return a location's filesystem and path. As in Hadoop, file URIs are not percent-encoded."""
    if "://" in location and not location.startswith("file:"):
        return fs.FileSystem.from_uri(location.rstrip("/"))
    return fs.LocalFileSystem(), re.sub("^file:(//)?", "", location).rstrip("/")


def _list_archives(location: str) -> list[tuple[str, int]]:
    filesystem, path = _resolve_filesystem(location)
    if (file_info := filesystem.get_file_info(path)).is_file:
        return [(path, file_info.size)]
    return [
        (entry.path, entry.size)
        for entry in filesystem.get_file_info(fs.FileSelector(path, recursive=True))
        if entry.is_file
        and entry.path.endswith((".warc", ".warc.gz"))
        and not re.search("/[._]", entry.path.removeprefix(path))
    ]


def _build_header_row(record: Record, path: str) -> dict:
    return {
        **{
            column: record.fields.get(field)
            for column, field in _FIELD_OF_COLUMN.items()
        },
        "content_length": record.length,
        "other_headers": [
            field for field in record.fields.items() if field[0] not in _RESERVED_FIELDS
        ],
        "file": path,
        "offset": record.offset,
    }


def _parse_block_columns(record: Record) -> dict:
    """Read the block, splitting off the headers of an HTTP message. The payload is not decoded."""
    block = record.read_block()
    is_http = (
        record.fields.get("content-type", "").lower().startswith("application/http")
    )
    if not (is_http and (delimiter := _HTTP_HEADER_END.search(block))):
        return {"payload": block}
    return {
        "http_headers": block[: delimiter.start()].decode("latin-1"),
        "payload": block[delimiter.end() :],
    }


def _build_header_predicate(
    condition: datasource.Filter,
) -> Callable[[dict], bool | None] | None:
    """Convert a filter to a predicate on header rows, or return None if it cannot be pushed down.

    Predicates follow SQL three-valued logic and return None for unknown.
    """
    if isinstance(condition, datasource.Not):
        child = _build_header_predicate(condition.child)
        return child and (
            lambda row: None if (result := child(row)) is None else not result
        )
    column, *nested = condition.attribute
    if nested or column not in _FILTERED_COLUMNS:
        return None
    if isinstance(condition, (datasource.IsNull, datasource.IsNotNull)):
        return lambda row: (row[column] is None) == isinstance(
            condition, datasource.IsNull
        )
    compare = _COMPARISONS.get(type(condition))
    literal = condition.value
    if (
        compare is None
        or literal is None
        or isinstance(literal, tuple)
        and None in literal
    ):
        return None
    return lambda row: None if row[column] is None else compare(row[column], literal)
