"""Vectorized TFRecord framing for Arrow arrays.

A frame consists of the payload length (8 bytes), the length checksum (4), the payload and the
payload checksum (4), all little-endian.
"""

from __future__ import annotations

import io
import struct
import zlib
from collections.abc import Iterator
from functools import reduce
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# TFRecord format constants. Checksums are masked CRC-32C values: rotated right, then offset.
LENGTH_BYTES = 8
CHECKSUM_BYTES = 4
HEAD_BYTES = LENGTH_BYTES + CHECKSUM_BYTES
CRC32C_POLYNOMIAL = 0x82F63B78
CHECKSUM_ROTATION = 15
CHECKSUM_OFFSET = 0xA282EAD8

# Frame validation statuses; `check_frames` returns indices into this tuple.
FRAME_STATUSES = ("ok", "truncated", "bad_checksum")

GZIP_WBITS = 16 + zlib.MAX_WBITS
INFLATE_BYTES = 1 << 20
CHUNK_BYTES = 192


def _build_crc_tables(byte_count: int) -> np.ndarray:
    """Build one lookup table per register byte to advance a CRC by ``byte_count`` zero bytes."""
    tables = np.arange(256, dtype=np.uint32) << np.array(
        [[0], [8], [16], [24]], np.uint32
    )
    for _ in range(8 * byte_count):
        tables = (tables >> 1) ^ ((tables & 1) * np.uint32(CRC32C_POLYNOMIAL))
    return tables


_AFTER_BYTE, _AFTER_WORD, _AFTER_CHUNK = map(_build_crc_tables, (1, 4, CHUNK_BYTES))


def get_byte_ranges(values: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a binary array's data buffer and the start and end offsets of each value.

    The buffer is zero-padded so that reading slightly past the end of a value is safe.
    """
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, content = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    data = np.pad(np.frombuffer(content or b"", np.uint8), (0, CHUNK_BYTES + 4))
    return data, bounds[:-1], bounds[1:]


def binary_array(data: np.ndarray | bytes, lengths: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` into consecutive values of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


def concatenate(*parts: pa.Array | bytes) -> pa.Array:
    """Concatenate binary arrays and constants element-wise. A row is null if any part is null."""
    arrow_parts = [
        pa.scalar(part, pa.large_binary()) if isinstance(part, bytes) else part
        for part in (*parts, b"")
    ]
    return pc.binary_join_element_wise(*arrow_parts)


def read_at(data: np.ndarray, positions: np.ndarray, dtype: str) -> np.ndarray:
    """Read fixed-width values at the given byte offsets."""
    count = max(len(data) - np.dtype(dtype).itemsize + 1, 0)
    return np.ndarray(count, dtype, data, strides=(1,))[positions]


def compute_checksums(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute the masked CRC-32C of each byte range.

    CRCs are linear, so each range is split into a short prefix and full chunks, whose CRCs are
    computed in vectorized form and then combined.
    """
    chunk_counts = (ends - starts) // CHUNK_BYTES
    prefix_ends = ends - chunk_counts * CHUNK_BYTES
    first_chunk = np.cumsum(chunk_counts) - chunk_counts
    chunk_starts = np.repeat(prefix_ends - first_chunk * CHUNK_BYTES, chunk_counts)
    chunk_starts += np.arange(len(chunk_starts)) * CHUNK_BYTES
    chunk_crcs = _compute_chunk_crcs(data, chunk_starts, chunk_starts + CHUNK_BYTES, 0)

    crc = _compute_chunk_crcs(data, starts, prefix_ends, 0xFFFFFFFF)
    active = np.arange(len(crc))
    for chunk_idx in range(chunk_counts.max(initial=0)):
        active = active[chunk_counts[active] > chunk_idx]
        crc[active] = (
            _advance_crc(crc[active], _AFTER_CHUNK)
            ^ chunk_crcs[first_chunk[active] + chunk_idx]
        )
    rotated = (~crc >> CHECKSUM_ROTATION) | (~crc << (32 - CHECKSUM_ROTATION))
    return rotated + np.uint32(CHECKSUM_OFFSET)


def _compute_chunk_crcs(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, initial: int
) -> np.ndarray:
    """Compute the CRC register for ranges of at most one chunk, advancing all one word at a time."""
    order = np.argsort(ends - starts, kind="stable")
    starts, lengths = starts[order], (ends - starts)[order]
    num_words = int(lengths.max(initial=0)) // 4 + 1
    words = (
        read_at(data, starts, f"V{4 * num_words}").view("<u4").reshape(-1, num_words)
    )
    crc = np.full(len(order), initial, np.uint32)
    for word_idx in range(num_words - 1):
        active = slice(np.searchsorted(lengths, 4 * word_idx + 4), None)
        crc[active] = _advance_crc(crc[active] ^ words[active, word_idx], _AFTER_WORD)
    for remaining in (3, 2, 1):
        active = np.flatnonzero(lengths % 4 >= remaining)
        crc[active] = _advance_crc(
            crc[active] ^ data[starts[active] + lengths[active] - remaining],
            _AFTER_BYTE,
        )
    crc[order] = crc.copy()
    return crc


def _advance_crc(crc: np.ndarray, tables: np.ndarray) -> np.ndarray:
    crc_bytes = crc.astype("<u4", copy=False).view(np.uint8)
    return reduce(
        np.bitwise_xor, (table.take(crc_bytes[i::4]) for i, table in enumerate(tables))
    )


def frame_payloads(payloads: pa.Array) -> np.ndarray:
    """Wrap each payload in a TFRecord frame and return the concatenated, uncompressed bytes."""

    def to_binary(numbers: np.ndarray, dtype: str) -> pa.Array:
        numbers = numbers.astype(dtype)
        return binary_array(numbers, np.full(len(numbers), numbers.itemsize))

    data, starts, ends = get_byte_ranges(payloads)
    lengths = to_binary(ends - starts, "<u8")
    frames = concatenate(
        lengths,
        to_binary(compute_checksums(*get_byte_ranges(lengths)), "<u4"),
        payloads.cast(pa.large_binary()),
        to_binary(compute_checksums(data, starts, ends), "<u4"),
    )
    content, _, ends = get_byte_ranges(frames)
    return content[: ends.max(initial=0)]


def decompress_gzip(content: bytes | BinaryIO) -> Iterator[bytes]:
    """Decompress gzip members incrementally, raising ``zlib.error`` if any is incomplete."""
    decompressor = zlib.decompressobj(GZIP_WBITS)
    stream = io.BytesIO(content) if isinstance(content, bytes) else content
    while pending := stream.read(INFLATE_BYTES):
        while pending:
            if decompressor.eof:
                decompressor = zlib.decompressobj(GZIP_WBITS)
            yield decompressor.decompress(pending, INFLATE_BYTES)
            pending = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    if not decompressor.eof:
        raise zlib.error("the gzip stream ends early")


def split_frames(content: bytes | BinaryIO) -> Iterator[pa.Array]:
    """Split a gzipped TFRecord file into arrays of frames without validating the length headers.

    Trailing bytes are yielded as a final frame, which :func:`check_frames` reports as invalid.
    """
    read_length = struct.Struct("<Q").unpack_from
    pending = bytearray()
    for chunk in decompress_gzip(content):
        pending += chunk
        lengths, position, size = [], 0, len(pending)
        while position + HEAD_BYTES <= size:
            length = HEAD_BYTES + read_length(pending, position)[0] + CHECKSUM_BYTES
            if position + length > size:
                break
            lengths.append(length)
            position += length
        if lengths:
            yield binary_array(pending[:position], np.array(lengths))
            del pending[:position]
    if pending:
        yield binary_array(pending, np.array([len(pending)]))


def check_frames(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Verify the length and payload checksums of every frame.

    Returns each frame's index into ``FRAME_STATUSES`` and its payload's start and end offsets.
    """
    payload_starts = np.minimum(starts + HEAD_BYTES, ends)
    payload_lengths = ends - starts - HEAD_BYTES - CHECKSUM_BYTES
    is_complete = (payload_lengths >= 0) & (
        read_at(data, starts, "<i8") == payload_lengths
    )
    header_valid = compute_checksums(data, starts, starts + LENGTH_BYTES) == read_at(
        data, starts + LENGTH_BYTES, "<u4"
    )
    payload_ends = payload_starts + np.where(
        is_complete & header_valid, payload_lengths, 0
    )
    payload_valid = compute_checksums(data, payload_starts, payload_ends) == read_at(
        data, payload_ends, "<u4"
    )
    truncated, bad_checksum = map(FRAME_STATUSES.index, ("truncated", "bad_checksum"))
    status_codes = np.select(
        [ends - starts < HEAD_BYTES, ~header_valid, ~is_complete, ~payload_valid],
        [truncated, bad_checksum, truncated, bad_checksum],
    )
    return status_codes, payload_starts, payload_ends
