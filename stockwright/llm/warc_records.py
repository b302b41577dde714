"""Encode and parse WARC 1.1 records (ISO 28500), with one gzip member per record."""

from __future__ import annotations

import gzip
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

# The two gzip magic bytes, followed by the compression method (deflate).
GZIP_MAGIC = b"\x1f\x8b\x08"
# Maximum size in bytes of a stored (uncompressed) deflate block.
MAX_STORED_BLOCK = 65_535
# A member is rejected if its WARC header has not ended within this many bytes.
MAX_HEAD_BYTES = 1 << 24

_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/\d\.\d+\r\n")
_READ_SIZE, _INFLATE_SIZE = 1 << 20, 1 << 13


class Record(NamedTuple):
    """A record spanning archive bytes ``offset`` to ``end``. Damaged records have no headers."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes

    def payload(self) -> bytes:
        """Return the block without any HTTP header. Transfer and content encodings are kept."""
        if self.headers.get("content-type", "").startswith("application/http"):
            return self.block.partition(_BLANK_LINE)[2]
        return self.block


def encode_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialise a record as a gzip member that can be appended to an archive."""
    fields = {**headers, "Content-Length": len(block)}
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return gzip.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, 6, mtime=0
    )


class ArchiveReader:
    """Reads any byte range of an archive without an index or a scan of the preceding bytes."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file, self._size = file, file.size()
        self._buffer, self._buffer_start = b"", 0

    def records(self, start: int, end: int) -> Iterator[Record]:
        """Yield the records that start in a byte range, reading past its end if necessary.

        Adjacent ranges find their shared boundary in the same way, so together they cover every
        byte exactly once. Unreadable bytes are yielded as a damaged record, and reading resumes
        at the next valid record.
        """
        position = self._border(start, end) if start else 0
        stop = self._border(end, self._size) if position < end else position
        while position < stop:
            record = self._record_at(position)
            if record is None:
                valid_offsets = (
                    pos
                    for pos in self._candidates(position + 1, stop)
                    if self._record_at(pos)
                )
                record = Record(position, next(valid_offsets, stop), {}, b"")
            yield record
            position = record.end

    def _border(self, start: int, end: int) -> int:
        """Return the offset of the first record in a range, or ``end`` if there is none."""
        return next(filter(self._starts_record, self._candidates(start, end)), end)

    def _candidates(self, start: int, end: int) -> Iterator[int]:
        for position in range(start, min(end, self._size), _INFLATE_SIZE):
            chunk = self._read(
                position, min(_INFLATE_SIZE, end - position) + len(GZIP_MAGIC) - 1
            )
            yield from (
                position + match.start() for match in re.finditer(GZIP_MAGIC, chunk)
            )

    def _starts_record(self, offset: int) -> bool:
        """Return whether ``offset`` starts a top-level record rather than one in a nested archive.

        An archive nested in a payload is only visible where deflate stored it uncompressed. Its
        records parse, but a contiguous run of them cannot exceed one stored block or reach the
        end of the file.
        """
        position = offset
        while position < min(offset + MAX_STORED_BLOCK + 1, self._size):
            if (record := self._record_at(position)) is None:
                return False
            position = record.end
        return True

    def _record_at(self, offset: int) -> Record | None:
        """Parse the record at ``offset``. Return None on a bad version line, checksum or length."""
        decompressor = zlib.decompressobj(wbits=31)
        content = bytearray()
        position = offset
        headers, max_length = None, MAX_HEAD_BYTES
        while not decompressor.eof:
            chunk = self._read(position, _INFLATE_SIZE)
            position += len(chunk)
            try:
                content += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if headers is None and (header_end := content.find(_BLANK_LINE)) >= 0:
                headers = _parse_headers(content[:header_end])
                length_match = re.fullmatch(
                    "[0-9]{1,18}", headers.get("content-length", "")
                )
                if not length_match or not _VERSION_LINE.match(content):
                    return None
                start = header_end + len(_BLANK_LINE)
                end = start + int(length_match[0])
                max_length = end + len(_BLANK_LINE)
            if (
                not chunk
                or not b"WARC/".startswith(content[:5])
                or len(content) > max_length
            ):
                return None
        if (
            headers is None
            or len(content) < end
            or content[end:] not in (b"", _BLANK_LINE)
        ):
            return None
        block = bytes(memoryview(content)[start:end])
        return Record(offset, position - len(decompressor.unused_data), headers, block)

    def _read(self, position: int, size: int) -> bytes:
        start = position - self._buffer_start
        size = min(size, self._size - position)
        if start < 0 or start + size > len(self._buffer):
            self._buffer = self._file.read_at(
                min(_READ_SIZE, self._size - position), position
            )
            self._buffer_start, start = position, 0
        return self._buffer[start : start + size]


def _parse_headers(raw_header: bytes) -> dict[str, str]:
    """Parse header fields into a dict keyed by lower-case name, unfolding continuation lines."""
    lines = re.sub(r"\r\n[ \t]+", " ", raw_header.decode(errors="replace")).split(
        "\r\n"
    )
    fields = (line.partition(":") for line in lines[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in fields}
