"""Vectorized conversion between scalar Arrow columns and Example protobuf messages.

Message nesting, with field numbers:
features (1) > map entry (1) > name (1) and feature (2) > list > values (1).
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickloom.functions.record_framing import binary_array, concatenate, read_at

# Field numbers of the three list kinds that a feature can hold.
BYTES_LIST, FLOAT_LIST, INT64_LIST = 1, 2, 3

# Protocol buffer wire types.
VARINT, FIXED64, DELIMITED, FIXED32 = 0, 1, 2, 5
MAX_VARINT_BYTES = 10


def get_list_kind(data_type: pa.DataType) -> int:
    """Return the feature list kind used to store an Arrow type."""
    if pa.types.is_integer(data_type) or pa.types.is_boolean(data_type):
        return INT64_LIST
    return FLOAT_LIST if pa.types.is_floating(data_type) else BYTES_LIST


def encode_examples(features: Mapping[str, pa.Array]) -> pa.Array:
    """Serialize each row as an Example with features sorted by name, omitting null features."""
    entries = []
    for name, values in sorted(features.items()):
        key = _encode_delimited_field(1, pa.array([name.encode()], pa.large_binary()))[
            0
        ].as_py()
        # Log values repeat often, so serialize each distinct value only once.
        dict_array = values.dictionary_encode()
        kind = get_list_kind(values.type)
        feature = _encode_delimited_field(
            kind,
            _encode_delimited_field(1, _encode_values(dict_array.dictionary, kind)),
        )
        entry = _encode_delimited_field(
            1, concatenate(key, _encode_delimited_field(2, feature))
        )
        entries.append(entry.take(dict_array.indices).fill_null(b""))
    return _encode_delimited_field(1, concatenate(*entries))


def _encode_values(values: pa.Array, kind: int) -> pa.Array:
    if kind == INT64_LIST:
        return _encode_varints(values.cast(pa.int64()).to_numpy())
    if kind == FLOAT_LIST:
        return binary_array(values.to_numpy().astype("<f4"), np.full(len(values), 4))
    return values.cast(pa.large_binary())


def _encode_delimited_field(field_number: int, payloads: pa.Array) -> pa.Array:
    lengths = _encode_varints(pc.binary_length(payloads).to_numpy())
    return concatenate(bytes([_make_tag(field_number, DELIMITED)]), lengths, payloads)


def _make_tag(field_number: int, wire_type: int) -> int:
    return field_number << 3 | wire_type


def _encode_varints(values: np.ndarray) -> pa.Array:
    unsigned = values.astype(np.int64).view(np.uint64)
    shifts = np.arange(0, int(unsigned.max(initial=1)).bit_length(), 7, dtype=np.uint64)
    shifted = unsigned[:, None] >> shifts
    byte_mask = (shifted > 0) | (shifts == 0)
    varint_bytes = (shifted & 0x7F).astype(np.uint8) | (shifted > 0x7F).astype(
        np.uint8
    ) << 7
    return binary_array(varint_bytes[byte_mask], byte_mask.sum(axis=1))


class _Fields(NamedTuple):
    """Protobuf fields in columnar form: record index, parent row index, tag and byte range."""

    record: np.ndarray
    parent: np.ndarray
    tag: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def whole(cls, starts: np.ndarray, ends: np.ndarray) -> _Fields:
        indices = np.arange(len(starts))
        return cls(indices, indices, np.zeros_like(indices), starts, ends)

    def where(self, mask: np.ndarray) -> _Fields:
        return self if mask.all() else _Fields(*(column[mask] for column in self))

    def numbered(self, field_number: int) -> _Fields:
        return self.where(self.tag == _make_tag(field_number, DELIMITED))


def decode_examples(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    feature_kinds: Mapping[str, int],
) -> tuple[list[pa.Array], np.ndarray, np.ndarray]:
    """Decode the requested features from the Example in each byte range.

    The ranges must be in ascending order. Returns one column per feature (null where missing) and
    two masks: records that are malformed, and records where a requested feature is present but
    does not hold exactly one value of the expected kind.
    """
    malformed = np.zeros(len(starts), bool)
    feature_maps = _parse_fields(data, _Fields.whole(starts, ends), malformed).numbered(
        1
    )
    entries = _parse_fields(data, feature_maps, malformed).numbered(1)

    # Log values repeat often, so parse each distinct map entry only once.
    unique_entries, inverse_indices = _deduplicate_entries(data, entries)
    entry_malformed = np.zeros(len(unique_entries.start), bool)
    entry_fields = _parse_fields(data, unique_entries, entry_malformed)
    value_kinds, value_starts, value_ends = _locate_scalar_values(
        data, entry_fields.numbered(2), entry_malformed
    )
    column_indices = _get_column_indices(
        data, entry_fields.numbered(1), list(feature_kinds), len(entry_malformed)
    )
    malformed[entries.record[entry_malformed[inverse_indices]]] = True

    # For duplicate feature names, keep the last entry; -1 marks a missing feature.
    last_entries = np.full((len(feature_kinds) + 1) * len(starts), -1)
    np.maximum.at(
        last_entries,
        column_indices[inverse_indices] * len(starts) + entries.record,
        np.arange(len(inverse_indices)),
    )
    selected_entries = np.append(inverse_indices, -1)[last_entries].reshape(
        len(feature_kinds) + 1, len(starts)
    )

    columns = []
    mistyped = np.zeros(len(starts), bool)
    for column_idx, kind in enumerate(feature_kinds.values()):
        valid_entries = np.flatnonzero(
            (column_indices == column_idx) & (value_kinds == kind)
        )
        value_indices = np.full(len(entry_malformed) + 1, -1)
        value_indices[valid_entries] = np.arange(len(valid_entries))
        value_indices = value_indices[selected_entries[column_idx]]
        mistyped |= (selected_entries[column_idx] >= 0) & (value_indices < 0)
        values = _read_values(
            data, value_starts[valid_entries], value_ends[valid_entries], kind
        )
        columns.append(values.take(pa.array(value_indices, mask=value_indices < 0)))
    return columns, malformed, mistyped


def _deduplicate_entries(
    data: np.ndarray, entries: _Fields
) -> tuple[_Fields, np.ndarray]:
    """Deduplicate entries by content, returning the unique entries and the inverse indices."""
    bounds = np.concatenate(
        [[0], np.column_stack([entries.start, entries.end]).ravel()]
    )
    entry_bytes = binary_array(data, np.diff(bounds)).take(
        np.arange(1, len(bounds) - 1, 2)
    )
    dict_array = entry_bytes.dictionary_encode()
    inverse_indices = dict_array.indices.to_numpy().astype(np.intp)
    unique_indices = np.empty(len(dict_array.dictionary), np.intp)
    unique_indices[inverse_indices] = np.arange(len(inverse_indices))
    return (
        _Fields.whole(entries.start[unique_indices], entries.end[unique_indices]),
        inverse_indices,
    )


def _get_column_indices(
    data: np.ndarray, key_fields: _Fields, feature_names: list[str], num_entries: int
) -> np.ndarray:
    """Return each map key's index in ``feature_names``, or ``len(feature_names)`` if not found."""
    keys = pa.array([name.encode() for name in feature_names], pa.large_binary())
    matches = pc.index_in(
        _read_values(data, key_fields.start, key_fields.end, BYTES_LIST), keys
    )
    column_indices = np.full(num_entries, len(feature_names))
    column_indices[key_fields.parent] = matches.fill_null(len(feature_names)).to_numpy()
    return column_indices


def _parse_fields(
    data: np.ndarray, messages: _Fields, malformed: np.ndarray
) -> _Fields:
    """Return the fields of all messages in byte order, updating ``malformed`` in place.

    Iteration k parses the k-th field of every message.
    """
    field_batches = [[np.empty(0, np.int64)] * 4]
    parent = np.flatnonzero(messages.start < messages.end)
    position = messages.start[parent]
    while len(parent):
        limit = messages.end[parent]
        tag, tag_end = _read_varints(data, position)
        length, varint_end = _read_varints(data, np.minimum(tag_end, limit))
        wire_type = tag & 7
        start = np.where(wire_type == DELIMITED, varint_end, tag_end)
        end = np.select(
            [
                wire_type == candidate
                for candidate in (DELIMITED, VARINT, FIXED64, FIXED32)
            ],
            [varint_end + length, varint_end, tag_end + 8, tag_end + 4],
            default=-1,
        )
        is_valid = (tag >= 8) & (tag < 2**32) & (start <= end) & (end <= limit)
        malformed[messages.record[parent[~is_valid]]] = True
        field_batches.append([column[is_valid] for column in (parent, tag, start, end)])
        has_more = is_valid & (end < limit)
        parent, position = parent[has_more], end[has_more]
    columns = [np.concatenate(column) for column in zip(*field_batches)]
    if len(field_batches) > 2:
        order = np.argsort(columns[0], kind="stable")
        columns = [column[order] for column in columns]
    return _Fields(messages.record[columns[0]], *columns)


def _locate_scalar_values(
    data: np.ndarray, features: _Fields, malformed: np.ndarray
) -> np.ndarray:
    """Return the list kind and the start and end offsets of each map entry's scalar value.

    The kind is 0 if the entry does not hold exactly one value.
    """
    lists = _parse_fields(data, features, malformed)
    lists = lists.where((lists.tag & 7 == DELIMITED) & (lists.tag >> 3 <= INT64_LIST))
    values = _parse_fields(data, lists, malformed)
    kind = lists.tag[values.parent] >> 3
    entry_indices = features.parent[lists.parent[values.parent]]

    # Repeated numeric fields may use packed or unpacked encoding.
    size = values.end - values.start
    is_packed = values.tag == _make_tag(1, DELIMITED)
    is_float = (kind == FLOAT_LIST) & (
        is_packed | (values.tag == _make_tag(1, FIXED32))
    )
    is_integer = (
        (kind == INT64_LIST)
        & (is_packed | (values.tag == _make_tag(1, VARINT)))
        & (size > 0)
    )
    is_truncated = (is_float & (size % 4 > 0)) | (
        is_integer & (data[values.end - 1] > 0x7F)
    )
    malformed[values.record[is_truncated]] = True

    value_counts = np.where(is_float, size // 4, (kind == BYTES_LIST) & is_packed)
    is_single_varint = (
        _read_varints(data, values.start[is_integer])[1] == values.end[is_integer]
    )
    value_counts[is_integer] = np.where(is_single_varint, 1, 2)
    is_scalar = (value_counts == 1) & (
        np.bincount(entry_indices, value_counts)[entry_indices] == 1
    )
    result = np.zeros((3, len(malformed)), np.int64)
    result[:, entry_indices[is_scalar]] = (
        kind[is_scalar],
        values.start[is_scalar],
        values.end[is_scalar],
    )
    return result


def _read_values(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, kind: int
) -> pa.Array:
    if kind == INT64_LIST:
        return pa.array(_read_varints(data, starts)[0])
    if kind == FLOAT_LIST:
        return pa.array(read_at(data, starts, "<f4"))
    lengths = ends - starts
    positions = np.arange(lengths.sum()) + np.repeat(ends - np.cumsum(lengths), lengths)
    return binary_array(data[positions], lengths)


def _read_varints(
    data: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the varint at each start offset and return the values and end offsets.

    An unterminated varint gets the out-of-range end offset ``len(data)``.
    """
    current_bytes = data[starts]
    values = (current_bytes & 0x7F).astype(np.int64)
    ends = starts + 1
    active = np.flatnonzero(current_bytes > 0x7F)
    for shift in range(7, 7 * MAX_VARINT_BYTES, 7):
        if not len(active):
            break
        current_bytes = data[ends[active]]
        values[active] |= (current_bytes & 0x7F).astype(np.int64) << shift
        ends[active] += 1
        active = active[current_bytes > 0x7F]
    ends[active] = len(data)
    return values, ends
