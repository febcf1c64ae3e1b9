"""Test the vectorized Example codec and framing against bytewise reference code and protobuf."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.functions import record_framing
from clickloom.functions.example_codec import (
    BYTES_LIST,
    FLOAT_LIST,
    INT64_LIST,
    decode_examples,
    encode_examples,
)
from clickloom.functions.record_framing import (
    check_frames,
    frame_payloads,
    get_byte_ranges,
    split_frames,
)
from tests import plain_records as plain

FEATURE_TYPES = {"count": pa.int64(), "token": pa.binary(), "bid": pa.float32()}
FEATURE_KINDS = {"count": INT64_LIST, "token": BYTES_LIST, "bid": FLOAT_LIST}

rows = st.fixed_dictionaries(
    {
        "count": st.none() | st.integers(-(2**63), 2**63 - 1),
        "token": st.none() | st.binary(max_size=300),
        "bid": st.none() | st.floats(width=32, allow_nan=False),
    }
)
hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


def encode(batch):
    columns = {
        name: pa.array([row[name] for row in batch], dtype)
        for name, dtype in FEATURE_TYPES.items()
    }
    return encode_examples(columns).to_pylist()


def decode(payloads):
    """Return each payload's decoded values, or "malformed" or "mistyped" if it is invalid."""
    columns, malformed, mistyped = decode_examples(
        *get_byte_ranges(pa.array(payloads, pa.binary())), FEATURE_KINDS
    )
    decoded = pa.table(columns, names=list(FEATURE_KINDS)).to_pylist()
    return [
        "malformed" if is_malformed else "mistyped" if is_mistyped else row
        for row, is_malformed, is_mistyped in zip(decoded, malformed, mistyped)
    ]


@pytest.fixture(scope="module")
def example_class():
    """Build the Example message class from protobuf descriptors."""
    descriptor_pb2 = pytest.importorskip("google.protobuf.descriptor_pb2")
    message_factory = pytest.importorskip("google.protobuf.message_factory")
    field = descriptor_pb2.FieldDescriptorProto
    file_proto = descriptor_pb2.FileDescriptorProto(
        name="example.proto", syntax="proto3"
    )
    feature = file_proto.message_type.add(name="Feature", oneof_decl=[{"name": "kind"}])
    list_types = {
        "Bytes": field.TYPE_BYTES,
        "Floats": field.TYPE_FLOAT,
        "Longs": field.TYPE_INT64,
    }
    for number, (name, field_type) in enumerate(list_types.items(), start=1):
        values = field(
            name="value", number=1, type=field_type, label=field.LABEL_REPEATED
        )
        file_proto.message_type.add(name=name, field=[values])
        feature.field.add(
            name=name.lower(), number=number, type_name=name, oneof_index=0
        )
    key = field(name="key", number=1, type=field.TYPE_BYTES)
    value = field(name="value", number=2, type_name="Feature")
    entries = field(
        name="entry", number=1, type_name="Entry", label=field.LABEL_REPEATED
    )
    file_proto.message_type.add(name="Entry", field=[key, value])
    file_proto.message_type.add(name="Features", field=[entries])
    file_proto.message_type.add(
        name="Example", field=[field(name="map", number=1, type_name="Features")]
    )
    return message_factory.GetMessages([file_proto])["Example"]


@hypothesis_settings
@given(st.lists(rows, max_size=12))
def test_codec_round_trips_and_matches_reference_parser(batch):
    payloads = encode(batch)
    assert decode(payloads) == batch
    assert list(map(plain.parse_example, payloads)) == [
        {name: [value] for name, value in row.items() if value is not None}
        for row in batch
    ]


def test_malformed_payload_detection_matches_protobuf(example_class):
    decode_error = pytest.importorskip("google.protobuf.message").DecodeError
    (valid_payload,) = encode([{"count": -5, "token": b"zone", "bid": 0.5}])
    # Synthetic corruption: truncate at every offset and replace each byte with edge-case values.
    corrupted = [valid_payload[:size] for size in range(len(valid_payload) + 1)] + [
        valid_payload[:offset] + bytes([byte]) + valid_payload[offset + 1 :]
        for offset in range(len(valid_payload))
        for byte in (0, 1, 2, 8, 10, 13, 18, 26, 127, 128, 255)
    ]

    def is_valid_example(payload):
        try:
            example_class.FromString(payload)
        except decode_error:
            return False
        return True

    assert [result != "malformed" for result in decode(corrupted)] == list(
        map(is_valid_example, corrupted)
    )


def test_decodes_alternative_wire_encodings():
    def encode_entry(*fields):
        return plain.field(1, plain.field(1, b"".join(fields)))

    key = plain.field(1, b"count")
    unpacked_value = plain.field(2, plain.field(3, b"\x08" + plain.encode_varint(-9)))
    unknown_fields = b"\x10\x01\x19" + bytes(8) + b"\x25" + bytes(4)
    encodings = [
        encode_entry(key, unpacked_value),
        encode_entry(unpacked_value, key),
        unknown_fields + plain.example({"other": [b"x", b"y"], "count": -9}),
        plain.example({"count": b"replaced"}) + plain.example({"count": -9}),
    ]
    assert decode(encodings) == [{"count": -9, "token": None, "bid": None}] * len(
        encodings
    )


def test_feature_requires_single_value_of_declared_type():
    invalid_features = [
        {"count": []},
        {"count": [1, 2]},
        {"count": b"1"},
        {"token": 1},
        {"token": [b"", b""]},
    ]
    assert decode(list(map(plain.example, invalid_features))) == ["mistyped"] * len(
        invalid_features
    )


@hypothesis_settings
@given(st.lists(st.binary(max_size=40), max_size=12))
def test_arbitrary_payloads_do_not_affect_adjacent_records(payloads):
    valid_row = {"count": 1, "token": b"t", "bid": None}
    assert (
        decode([*payloads, *encode([valid_row]), *payloads])[len(payloads)] == valid_row
    )


@hypothesis_settings
@given(st.lists(st.binary(max_size=70), max_size=12))
def test_framing_matches_reference_implementation(payloads):
    framed = frame_payloads(pa.array(payloads, pa.binary()))
    assert framed.tobytes() == b"".join(map(plain.frame_record, payloads))


def test_long_payload_checksums_match_reference():
    rng = np.random.default_rng(0)
    payloads = [rng.bytes(size) for size in (*range(185, 200), 384, 385, 50_001, 0)]
    framed = frame_payloads(pa.array(payloads, pa.binary()))
    assert framed.tobytes() == b"".join(map(plain.frame_record, payloads))


@pytest.mark.parametrize("piece_bytes", [1, 7, 64, 1000])
def test_frame_splitting_is_independent_of_chunk_size(monkeypatch, piece_bytes):
    monkeypatch.setattr(record_framing, "INFLATE_BYTES", piece_bytes)
    payloads = [bytes(size) for size in (0, 1, 500, 3, 4000)]
    frames = pa.concat_arrays(
        list(split_frames(plain.shard(payloads) + plain.shard(payloads)))
    )
    errors, starts, ends = check_frames(*get_byte_ranges(frames))
    assert not np.any(errors)
    assert list(ends - starts) == list(map(len, payloads * 2))
