"""Encode WARC records as gzip members, and scan for them from any file offset."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from clickloom.functions.record_framing import GZIP_WBITS

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_LEVEL = 3
BLANK_LINE = b"\r\n\r\n"

# Maximum size of a deflate stored (uncompressed) block, whose bytes are copied verbatim.
STORED_BLOCK_BYTES = 65_535
READ_BYTES = 8 << 10


class Member(NamedTuple):
    """A file's byte range from ``start`` to ``end``. A corrupt range has no header fields."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes | None


def compress_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a gzip member, omitting null fields and escaping control characters."""
    lines = ["WARC/1.1"]
    for name, value in {**fields, "Content-Length": len(block)}.items():
        if value is not None:
            lines.append(
                f"{name}: "
                + re.sub(r"[\x00-\x1f]", lambda match: quote(match[0]), str(value))
            )
    record = "\r\n".join(lines).encode() + BLANK_LINE + block + BLANK_LINE
    return zlib.compress(record, GZIP_LEVEL, GZIP_WBITS)


class MemberScanner:
    """Reads byte ranges of an archive, assigning each record to exactly one range."""

    def __init__(self, file: BinaryIO, size: int):
        self._file, self._size = file, size

    def scan(self, start: int, end: int) -> Iterator[Member]:
        """Yield the records that start in the byte range, even if they extend past its end.

        A task that starts shortly before corrupt data cannot distinguish the records there from
        nested ones. They are assigned to the previous range, whose task reaches them sequentially
        from a known record boundary.
        """
        record_offsets = filter(self._is_entry, self._candidates(start, end))
        position = next(record_offsets, self._size) if start else 0
        while position < self._size and (
            position < end or not self._is_entry(position)
        ):
            member = self._decode(position)
            if member is None:
                valid_offsets = filter(
                    self._decode, self._candidates(position + 1, self._size)
                )
                member = Member(position, next(valid_offsets, self._size), {}, None)
            yield member
            position = member.end

    def _candidates(self, start: int, end: int) -> Iterator[int]:
        for offset in range(start, end, READ_BYTES):
            self._file.seek(offset)
            chunk = self._file.read(min(READ_BYTES, end - offset) + len(GZIP_MAGIC) - 1)
            yield from (
                offset + match.start() for match in re.finditer(GZIP_MAGIC, chunk)
            )

    def _is_entry(self, start: int) -> bool:
        """Return whether a top-level record starts here, rather than one nested in a payload.

        A nested archive appears verbatim only within a single stored block, so a sequence of
        records that is longer than one block, or that ends at EOF, is not nested.
        """
        position = start
        while position < self._size and position - start <= STORED_BLOCK_BYTES:
            member = self._decode(position)
            if member is None:
                return False
            position = member.end
        return True

    def _decode(self, start: int) -> Member | None:
        """Return the member at an offset if it has a valid checksum and exactly one record."""
        self._file.seek(start)
        decompressor = zlib.decompressobj(GZIP_WBITS)
        data = bytearray()
        fields, body_offset, record_length = {}, 0, None
        try:
            while not decompressor.eof:
                compressed = self._file.read(READ_BYTES)
                data += decompressor.decompress(compressed)
                if not compressed or not b"WARC/".startswith(data[:5]):
                    return None
                if record_length is None and BLANK_LINE in data:
                    body_offset = data.index(BLANK_LINE) + len(BLANK_LINE)
                    fields = _fields(data[:body_offset])
                    record_length = (
                        body_offset + int(fields["content-length"]) + len(BLANK_LINE)
                    )
                if record_length is not None and len(data) > record_length:
                    return None
        except (zlib.error, KeyError, ValueError):
            return None
        if len(data) != record_length or "warc-type" not in fields:
            return None
        end = self._file.tell() - len(decompressor.unused_data)
        return Member(start, end, fields, bytes(data[body_offset : -len(BLANK_LINE)]))


def _fields(header: bytearray) -> dict[str, str]:
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    lines = (line.partition(":") for line in unfolded.split("\r\n")[1:] if line)
    return {name.lower(): value.strip(" \t") for name, _, value in lines}
