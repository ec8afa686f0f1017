"""Encode and decode WARC records (ISO 28500), uncompressed or as one gzip member each."""

import io
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

# Magic bytes that start a record in uncompressed and compressed archives.
PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"

BLANK_LINE = b"\r\n\r\n"

_GZIP_WINDOW = 31
_GZIP_LEVEL = 3


class CorruptArchiveError(ValueError):
    """Raised when an expected record is missing, malformed or truncated."""


class Record(NamedTuple):
    """A record's header ``fields``, keyed by lowercase name, and its content ``block``."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block, with the HTTP header stripped if it is an HTTP message."""
        if self.fields.get("content-type", "").startswith("application/http"):
            return self.block.partition(BLANK_LINE)[2]
        return self.block


def encode(fields: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Encode a record as bytes, omitting header fields whose value is None."""
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}"
    record = b"".join([header.encode(), BLANK_LINE, block, BLANK_LINE])
    return zlib.compress(record, _GZIP_LEVEL, _GZIP_WINDOW) if compress else record


def read(stream: BinaryIO, offset: int, compressed: bool) -> Record:
    """Read the record at an offset already checked by ``find_record_end``."""
    stream.seek(offset)
    if compressed:
        stream = io.BytesIO(b"".join(_inflate(stream)))
    fields, length = _read_header(stream)
    block = stream.read(length)
    if compressed and stream.read() != BLANK_LINE:
        raise CorruptArchiveError("a gzip member must hold exactly one record")
    return Record(fields, block)


def find_record_end(
    stream: BinaryIO, offset: int, file_size: int, compressed: bool
) -> int | None:
    """Return the end offset of the candidate at ``offset``, or None if it cannot be a record."""
    stream.seek(offset)
    try:
        if compressed:
            for _ in _inflate(stream):
                pass
            return stream.tell()
        end = _read_header(stream)[1] + stream.tell() + len(BLANK_LINE)
    except (CorruptArchiveError, zlib.error):
        return None
    if end > file_size:
        return None
    stream.seek(end - len(BLANK_LINE))
    return end if stream.read(len(BLANK_LINE)) == BLANK_LINE else None


def _read_header(stream: BinaryIO) -> tuple[dict[str, str], int]:
    """Consume the record header and return its fields and the content length."""
    if stream.read(len(PLAIN_MAGIC) + 3) not in (b"WARC/1.0\r\n", b"WARC/1.1\r\n"):
        raise CorruptArchiveError("no WARC version")
    fields, name = {}, None
    while (line := stream.readline().decode(errors="replace")) != "\r\n":
        if name and line.startswith((" ", "\t")):
            fields[name] += f" {line.strip()}"
        elif ":" in line and line.endswith("\r\n"):
            name, value = line.split(":", 1)
            fields[name := name.lower()] = value.strip(" \t\r\n")
        else:
            raise CorruptArchiveError("a header line is no field")
    length = fields.get("content-length", "")
    if not (length.isdecimal() and len(length) < 20):
        raise CorruptArchiveError("no Content-Length")
    return fields, int(length)


def _inflate(stream: BinaryIO) -> Iterator[bytes]:
    """Decompress one gzip member in chunks, leaving the stream positioned just after it."""
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    while not decompressor.eof:
        if not (data := stream.read(4096)):
            raise CorruptArchiveError("a gzip member is cut short")
        yield decompressor.decompress(data)
    stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)
