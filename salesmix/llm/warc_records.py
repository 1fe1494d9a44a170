"""Encode and parse WARC records (ISO 28500), plain or gzipped per record. Runs on executors."""

from __future__ import annotations

import io
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_VERSION_LINE = b"WARC/1.1\r\n"
_RECORD_END = b"\r\n\r\n"
_MAX_LINE_BYTES = 2**24
_CHUNK_BYTES = 2**16

# Each gzip member is written with one extra field, "ML", which stores the member's length.
_GZIP_MAGIC = b"\x1f\x8b"
_MEMBER_START = (
    _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff" + b"\x08\x00ML\x04\x00"
)
_MEMBER_OVERHEAD = len(_MEMBER_START) + 12


class CorruptArchiveError(ValueError):
    """Raised when a file is not valid WARC or is truncated."""


def encode_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record, percent-encoding line breaks in fields to prevent header injection."""
    header_fields = {**fields, "Content-Length": len(block)}
    lines = (f"{name}: {value}" for name, value in header_fields.items())
    header = "".join(
        line.replace("\r", "%0D").replace("\n", "%0A") + "\r\n" for line in lines
    )
    return b"".join([_VERSION_LINE, header.encode(), b"\r\n", block, _RECORD_END])


def encode_gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into a gzip member that stores its length, so readers can seek past it."""
    body = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    length = struct.pack("<I", len(body) + _MEMBER_OVERHEAD)
    return (
        _MEMBER_START
        + length
        + body
        + struct.pack("<II", zlib.crc32(record), len(record))
    )


class Record:
    """A record with a parsed header and a lazy block, readable only until the scan advances."""

    def __init__(self, source: BinaryIO, offset: int) -> None:
        self.offset = offset
        self.fields = _read_fields(source)
        if not self.fields.get("content-length", "").isdecimal():
            raise CorruptArchiveError(f"the record at byte {offset} has no length")
        self.length = int(self.fields["content-length"])
        self.was_read = False
        self._source = source

    def read_block(self) -> bytes:
        """Read the content block. In a gzip file this also verifies the member's checksum."""
        block, self.was_read = self._source.read(self.length), True
        if len(block) < self.length:
            raise CorruptArchiveError(f"the record at byte {self.offset} is cut off")
        self._source.peek(1)
        return block


def scan_records(file: io.BufferedReader, size: int) -> Iterator[Record]:
    """Iterate over the records in a file of `size` bytes, skipping unread content blocks."""
    scan = _scan_members if file.peek(2).startswith(_GZIP_MAGIC) else _scan_plain
    return scan(file, size)


def _scan_plain(file: io.BufferedReader, size: int) -> Iterator[Record]:
    while _seek_next_record(file):
        record = Record(file, file.tell())
        end = file.tell() + record.length
        if end > size:
            raise CorruptArchiveError(f"the record at byte {record.offset} is cut off")
        yield record
        file.seek(end)


def _scan_members(file: io.BufferedReader, size: int) -> Iterator[Record]:
    """Scan gzip members. Skipping a member requires decompression unless it stores its length."""
    while (offset := file.tell()) < size:
        header = file.read(len(_MEMBER_START) + 4)
        member_length = (
            int.from_bytes(header[-4:], "little")
            if header.startswith(_MEMBER_START)
            else 0
        )
        if offset + member_length > size:
            raise CorruptArchiveError(f"the record at byte {offset} is cut off")
        file.seek(offset)
        member = io.BufferedReader(_GzipMemberReader(file), 1024)
        while _seek_next_record(member):
            yield (record := Record(member, offset))
            if member_length and not record.was_read:
                file.seek(offset + member_length)
                break
            remaining = 0 if record.was_read else record.length
            while remaining and (skipped := member.read(min(remaining, _CHUNK_BYTES))):
                remaining -= len(skipped)


class _GzipMemberReader(io.RawIOBase):
    """Lazily decompresses one gzip member. At EOF, the file is positioned just after the member."""

    def __init__(self, file: io.BufferedReader) -> None:
        self._file = file
        self._inflater = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        inflater, data = self._inflater, b""
        while not data and not inflater.eof:
            compressed = inflater.unconsumed_tail or self._file.read(4096)
            try:
                data = inflater.decompress(compressed, len(buffer))
            except zlib.error as error:
                raise CorruptArchiveError(str(error)) from error
            if inflater.eof:
                self._file.seek(-len(inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not data:
                raise CorruptArchiveError("the last gzip member is cut off")
        buffer[: len(data)] = data
        return len(data)


def _seek_next_record(source: io.BufferedReader) -> bool:
    """Skip blank lines between records and return whether another record follows."""
    while (lookahead := source.peek(1)[:4]) and lookahead[0] in b"\r\n":
        source.read(len(lookahead) - len(lookahead.lstrip(b"\r\n")))
    return bool(lookahead)


def _read_fields(source: BinaryIO) -> dict[str, str]:
    """Parse a record header, lowercasing field names and joining repeated fields with commas."""
    if not source.readline(64).startswith(b"WARC/"):
        raise CorruptArchiveError("a record does not begin with WARC/")
    fields, name = {}, ""
    while (line := source.readline(_MAX_LINE_BYTES)) not in (b"\r\n", b"\n"):
        if not line.endswith(b"\n"):
            raise CorruptArchiveError("a record's header is cut off")
        if line[0] in b" \t" and name:
            fields[name] += " " + line.strip().decode(errors="replace")
            continue
        name, _, value = (
            part.strip().decode(errors="replace") for part in line.partition(b":")
        )
        name = name.lower()
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields
