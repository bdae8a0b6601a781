"""Serialise and parse WARC 1.1 records (ISO 28500), using one gzip member per record for random access by offset."""

import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_VERSION = "WARC/1.1"
_SEPARATOR = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 15


class DamagedArchive(ValueError):
    """Raised when an archive is truncated or corrupt, or a record does not match its header."""


class Record(NamedTuple):
    """A WARC record: its header fields, keyed by lower-case name, and its content block."""

    fields: dict[str, str]
    block: bytes

    def http(self) -> tuple[dict[str, str], bytes]:
        """Split the block into HTTP headers and payload. A non-HTTP block is returned whole as the payload."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return {}, self.block
        header, _, payload = self.block.partition(_SEPARATOR)
        return _parse_header_fields(header), payload


def serialise_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialise a record as a gzip member, omitting fields whose value is None."""
    lines = [
        _VERSION,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    header = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(
        b"".join([header, _SEPARATOR, block, _SEPARATOR]), level, _GZIP_WBITS
    )


def read_records(stream: BinaryIO) -> Iterator[tuple[int, int, Record]]:
    """Yield ``(offset, length, record)`` for each gzip member, keeping only one record in memory at a time."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or stream.read(_READ_BYTES)):
                raise DamagedArchive(f"The record at offset {offset} is cut off")
            try:
                chunks.append(decompressor.decompress(buffer))
            except zlib.error as error:
                raise DamagedArchive(
                    f"The record at offset {offset} cannot be unpacked: {error}"
                ) from error
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, _parsed(b"".join(chunks), offset)
        offset += length


def _parsed(content: bytes, offset: int) -> Record:
    header, _, body = content.partition(_SEPARATOR)
    fields = _parse_header_fields(header)
    block = body[: -len(_SEPARATOR)]
    if not (
        header.startswith(b"WARC/")
        and body.endswith(_SEPARATOR)
        and fields.get("content-length") == str(len(block))
    ):
        raise DamagedArchive(f"The member at offset {offset} is not one whole record")
    return Record(fields, block)


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse ``name: value`` header fields, skipping the leading version or status line."""
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}
