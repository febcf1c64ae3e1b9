"""Byte-by-byte reference codecs for TFRecord files and Examples, to verify the vectorized code."""

import base64
import gzip
import json
import struct
import zlib


def compute_masked_crc(data):
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = (crc >> 1) ^ (0x82F63B78 if crc & 1 else 0)
    crc ^= 0xFFFFFFFF
    return struct.pack("<I", (((crc >> 15) | (crc << 17)) + 0xA282EAD8) % 2**32)


def frame_record(payload):
    length = struct.pack("<Q", len(payload))
    return length + compute_masked_crc(length) + payload + compute_masked_crc(payload)


def shard(payloads):
    return gzip.compress(b"".join(map(frame_record, payloads)))


def read_shard(content):
    """Return the shard's status and the payloads read before the first error, if any."""
    try:
        data = gzip.decompress(content or b"?")
    except (OSError, EOFError, zlib.error):
        return "bad_gzip", []
    payloads = []
    while data:
        if len(data) < 12:
            return "truncated", payloads
        if compute_masked_crc(data[:8]) != data[8:12]:
            return "bad_checksum", payloads
        end = 12 + int.from_bytes(data[:8], "little")
        if len(data) < end + 4:
            return "truncated", payloads
        if compute_masked_crc(data[12:end]) != data[end : end + 4]:
            return "bad_checksum", payloads
        payloads.append(data[12:end])
        data = data[end + 4 :]
    return "ok" if payloads else "empty", payloads


def encode_varint(number):
    number %= 2**64
    return (
        bytes([number])
        if number < 128
        else bytes([number & 127 | 128]) + encode_varint(number >> 7)
    )


def field(number, body):
    return encode_varint(number << 3 | 2) + encode_varint(len(body)) + body


def example(features):
    """Serialize a feature dict as an Example. Each value is an int, bytes, or a list of either."""
    entries = b""
    for name, values in features.items():
        values = values if isinstance(values, list) else [values]
        if all(isinstance(value, int) for value in values):
            feature = field(3, field(1, b"".join(map(encode_varint, values))))
        else:
            feature = field(1, b"".join(field(1, value) for value in values))
        entries += field(1, field(1, name.encode()) + field(2, feature))
    return field(1, entries)


def _read_varint(data):
    for size, byte in enumerate(data[:10], start=1):
        if byte < 128:
            return (
                sum((b & 127) << 7 * i for i, b in enumerate(data[:size])),
                data[size:],
            )
    raise ValueError("cut varint")


def _fields(data):
    while data:
        tag, data = _read_varint(data)
        length, data = _read_varint(data)
        if tag & 7 != 2 or tag < 8 or length > len(data):
            raise ValueError("no nested message")
        yield tag >> 3, data[:length]
        data = data[length:]


def parse_example(payload):
    """Parse an Example into a dict of feature value lists, or return None if it is malformed."""
    features = {}
    try:
        for _, entry in _fields(dict(_fields(payload)).get(1, b"")):
            entry_fields = dict(_fields(entry))
            values = features[entry_fields.get(1, b"").decode()] = []
            for kind, items in _fields(entry_fields.get(2, b"")):
                for _, item in _fields(items):
                    if kind == 1:
                        values.append(item)
                    if kind == 2:
                        values += [value for (value,) in struct.iter_unpack("<f", item)]
                    while kind == 3 and item:
                        value, item = _read_varint(item)
                        values.append(value - 2**64 if value >= 2**63 else value)
    except ValueError:
        return None
    return features


def extract_scalar_features(features, types):
    """Return the scalar value of each feature in ``types``, using None for missing features.

    Return None instead of a list if ``features`` is None, or if a requested feature is present
    but is not a single value of the expected type.
    """
    if features is None:
        return None
    value_lists = [features.get(name) for name in types]
    for values, expected_type in zip(value_lists, types.values()):
        if values is not None and list(map(type, values)) != [expected_type]:
            return None
    return [values and values[0] for values in value_lists]


ENCODED_TYPES = dict.fromkeys(
    [
        "clicked",
        "int-feature-1",
        "categorical-feature-2_id",
        "categorical-feature-3_id",
    ],
    int,
)
RAW_TYPES = {
    "int-feature-1": int,
    "categorical-feature-2": bytes,
    "categorical-feature-3": bytes,
}


def read_encoded_records(shard_rows):
    """Return ``(shard_id, record_index, run_id, split, *values)`` per record of valid shards."""
    records = []
    for row in shard_rows:
        for split in ("train", "eval"):
            if row["file_name"].startswith(f"features_{split}"):
                status, payloads = read_shard(row["content"])
                parsed = [
                    extract_scalar_features(parse_example(payload), ENCODED_TYPES)
                    for payload in payloads
                ]
                if status == "ok" and all(
                    values and None not in values for values in parsed
                ):
                    records += [
                        (row["shard_id"], record_index, row["run_id"], split, *values)
                        for record_index, values in enumerate(parsed)
                    ]
    return records


def build_request(payload):
    return json.dumps({"b64": base64.b64encode(payload).decode()})


def parse_request(body):
    """Return the raw feature values in a request, or None if it is malformed."""
    try:
        payload = base64.b64decode(json.loads(body)["b64"], validate=True)
    except (TypeError, ValueError, KeyError):
        return None
    values = extract_scalar_features(parse_example(payload), RAW_TYPES)
    return values and [
        v.decode(errors="replace") if isinstance(v, bytes) else v for v in values
    ]
