"""Serialize and parse WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_GZIP_WBITS = 31
_READ_BYTES = 1 << 14
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_URI_CHARS = re.compile(r"[^\x21-\x7E]+")


class ArchiveError(ValueError):
    """Raised when an archive is truncated, or a record is corrupt or inconsistent with its header."""


class Record(NamedTuple):
    """A WARC record's byte range in the archive, header fields (keyed by lowercase name) and content block."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP header removed."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def escape_uri(uri: str) -> str:
    """Percent-encode everything except visible ASCII, so a URI can't break a header or an index line."""
    return _UNSAFE_URI_CHARS.sub(lambda match: quote(match[0], safe=""), uri)


def pack_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize and gzip a record, omitting fields whose value is None."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}".encode()
    return zlib.compress(header + _BLANK_LINE + block + _BLANK_LINE, level, _GZIP_WBITS)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the records of an archive, holding only one in memory at a time."""
    offset, buffer = 0, stream.read(_READ_BYTES)
    while buffer:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not buffer:
                raise ArchiveError(f"The record at byte {offset} is cut short.")
            try:
                chunks.append(decompressor.decompress(buffer))
            except zlib.error as error:
                raise ArchiveError(
                    f"The record at byte {offset} is damaged."
                ) from error
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data or stream.read(_READ_BYTES)
        yield _parse_record(b"".join(chunks), offset, length)
        offset += length


def _parse_record(content: bytes, offset: int, length: int) -> Record:
    header, _, body = content.partition(_BLANK_LINE)
    version, *lines = header.decode(errors="replace").split("\r\n")
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    block = body.removesuffix(_BLANK_LINE)
    if not version.startswith("WARC/") or fields.get("content-length") != str(
        len(block)
    ):
        raise ArchiveError(f"The gzip member at byte {offset} isn't one WARC record.")
    return Record(offset, length, fields, block)
