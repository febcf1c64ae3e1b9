"""Read and validate gzip TFRecord shards, given as rows whose ``content`` is bytes or a path."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from clickloom.functions.arrow import map_batches
from clickloom.functions.example_codec import (
    BYTES_LIST,
    FLOAT_LIST,
    INT64_LIST,
    decode_examples,
    get_list_kind,
)
from clickloom.functions.record_framing import (
    FRAME_STATUSES,
    check_frames,
    get_byte_ranges,
    split_frames,
)
from clickloom.functions.sql import (
    quote_identifier,
    string_literal,
    string_array,
    with_expressions,
)
from clickloom.sources import files
from clickloom.sources.shard_writer import (
    EVAL_PREFIX,
    SCHEMA_FILE,
    SHARD_SUFFIX,
    TRAIN_PREFIX,
    to_feature_name,
)
from clickloom.sources.tables import SCHEMAS, is_parquet_table
from clickloom.sources.versions import resolve
from clickloom.workspace import ensure_min_partitions

STATUSES = (*FRAME_STATUSES, "bad_gzip", "bad_example")
STORED_TYPES = {BYTES_LIST: "BINARY", FLOAT_LIST: "FLOAT", INT64_LIST: "BIGINT"}

# Small shards are validated together, in batches of about this many uncompressed bytes.
RUN_BYTES = 1 << 20
POOL_BYTES = 256 << 10
# Above this decoded size, a shard is decoded twice rather than buffered in memory until validated.
HELD_BYTES = 64 << 20
READ_BUFFER_BYTES = 1 << 20


def find_shards(
    spark: SparkSession, path: str, prefixes: Sequence[str] = ("",)
) -> DataFrame:
    """Return shards whose ``file_name`` starts with any prefix, with ``shard_id`` and ``content``.

    The path is a Parquet table of shards or a directory to search recursively. For a directory,
    each shard's ID and content are its file path, and tasks stream the file.
    """
    if is_parquet_table(path):
        prefix_filter = " OR ".join(
            f"startswith(file_name, {string_literal(prefix)})" for prefix in prefixes
        )
        return ensure_min_partitions(
            spark.read.schema(SCHEMAS["example_shards"])
            .parquet(path)
            .where(prefix_filter)
        )
    file_glob = "{" + ",".join(f"{prefix}*{SHARD_SUFFIX}" for prefix in prefixes) + "}"
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=file_glob
    )
    return reader.load(resolve(spark, path)).selectExpr(
        "path AS shard_id",
        "substring_index(path, '/', -1) AS file_name",
        "path AS content",
    )


def find_labeled_shards(spark: SparkSession, path: str) -> DataFrame:
    """Return the train and eval shards with a ``split`` column."""
    return find_shards(spark, path, (TRAIN_PREFIX, EVAL_PREFIX)).selectExpr(
        "*", f"IF(startswith(file_name, '{TRAIN_PREFIX}'), 'train', 'eval') AS split"
    )


def read_shard_schema(spark: SparkSession, folder: str) -> StructType:
    """Read the schema stored alongside the shards."""
    return files.read_schema(spark, f"{folder}/{SCHEMA_FILE}")


def feature_kinds(schema: StructType) -> dict[str, int]:
    """Map each column's Example feature name to its list kind (bytes, float or int64)."""
    return {
        to_feature_name(field.name): get_list_kind(to_arrow_type(field.dataType))
        for field in schema
    }


def stored_column_ddl(schema: StructType) -> list[str]:
    """Return DDL for the columns as decoded from Examples, before :func:`restore_types`."""
    kinds = feature_kinds(schema).values()
    return [
        f"{quote_identifier(name)} {STORED_TYPES[kind]}"
        for name, kind in zip(schema.names, kinds)
    ]


def restore_types(schema: StructType) -> dict[str, str]:
    """Return SQL expressions that cast each stored column to its type in the schema."""
    return {
        f.name: f"CAST({quote_identifier(f.name)} AS {f.dataType.simpleString()})"
        for f in schema
    }


def read_examples(
    shards: DataFrame, schema: StructType, hold_back: bool = True
) -> DataFrame:
    """Return one row per record: the shard's other columns, ``status``, ``record_no`` and features.

    Each feature must have exactly one value, though nullable fields may be missing. A corrupt
    shard produces no records, only a single row with the failure reason as its status.

    Callers that fail on any corruption can disable ``hold_back``. Records are then streamed as they
    are decoded rather than buffered, so a corrupt shard may emit some before its status row.
    """
    kinds = feature_kinds(schema)
    required = [not field.nullable for field in schema]
    columns = ["status BIGINT", "record_no BIGINT", *stored_column_ddl(schema)]

    def decode(group: _ShardGroup) -> Iterator[tuple[np.ndarray, list]]:
        for shard_indices, record_numbers, data, starts, ends in group.sound_frames():
            values, malformed, type_mismatch = decode_examples(
                data, starts, ends, kinds
            )
            is_invalid = malformed | type_mismatch
            for column, is_required in zip(values, required):
                is_invalid |= is_required & column.is_null().to_numpy(
                    zero_copy_only=False
                )
            group.report(shard_indices[is_invalid], STATUSES.index("bad_example"))
            yield shard_indices, [pa.array(record_numbers), *values]

    def decode_buffered(group: _ShardGroup) -> Iterator[tuple[np.ndarray, list]]:
        batches, decoded_bytes = [], 0
        for shard_indices, values in decode(group):
            decoded_bytes += shard_indices.nbytes + sum(
                column.nbytes for column in values
            )
            if decoded_bytes <= HELD_BYTES:
                batches.append((shard_indices, values))
            else:
                batches.clear()
        # A shard is only known to be valid once it has been read in full.
        yield from batches if decoded_bytes <= HELD_BYTES else decode(group)

    def read_group(group: _ShardGroup) -> Iterator[tuple[np.ndarray, list]]:
        for shard_indices, values in (
            decode_buffered(group) if hold_back else decode(group)
        ):
            is_valid = group.status[shard_indices] == 0
            yield shard_indices[is_valid], [
                group.status[shard_indices[is_valid]],
                *(v.filter(is_valid) for v in values),
            ]
        corrupt_shards = np.flatnonzero(group.status)
        yield corrupt_shards, [
            group.status[corrupt_shards],
            *[pa.nulls(len(corrupt_shards))] * (len(kinds) + 1),
        ]

    return with_expressions(
        _map_shard_groups(shards, read_group, columns), restore_types(schema)
    )


def audit_shards(shards: DataFrame) -> DataFrame:
    """Validate the record framing of each shard without decoding its payloads.

    ``status`` is ``ok``, ``empty``, ``bad_gzip`` or the first framing error (``truncated`` or
    ``bad_checksum``). ``good_records`` and ``payload_bytes`` cover the records before that error.
    """

    def audit_group(group: _ShardGroup) -> Iterator[tuple[np.ndarray, list]]:
        totals = np.zeros((2, len(group.status)), np.int64)
        for shard_indices, _, _, starts, ends in group.sound_frames():
            np.add.at(totals[0], shard_indices, 1)
            np.add.at(totals[1], shard_indices, ends - starts)
        totals[:, group.status == STATUSES.index("bad_gzip")] = 0
        yield np.arange(len(group.status)), [group.status, *totals]

    audited_df = _map_shard_groups(
        shards,
        audit_group,
        ["status BIGINT", "good_records BIGINT", "payload_bytes BIGINT"],
    )
    return with_expressions(
        audited_df,
        {"status": "IF(status = 'ok' AND good_records = 0, 'empty', status)"},
    )


class _ShardGroup:
    """A group of small shards, or a single large one, that tracks the first error in each."""

    def __init__(self, contents: pa.Array):
        self._contents = contents
        self.status = np.zeros(len(contents), np.int64)

    def report(self, shards: np.ndarray, error_codes: np.ndarray | int) -> None:
        """Record an error code for each given shard that does not already have one."""
        self.status[shards] = np.where(
            self.status[shards] == 0, error_codes, self.status[shards]
        )

    def sound_frames(self) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of the valid records that precede each shard's first error.

        Each batch is ``(shard_indices, record_numbers, data, starts, ends)``.
        """
        for shard_indices, record_numbers, frames in self._runs():
            data, *bounds = get_byte_ranges(frames)
            error_codes, starts, ends = check_frames(data, *bounds)
            error_positions = np.flatnonzero(error_codes)
            corrupt_shards, first_indices = np.unique(
                shard_indices[error_positions], return_index=True
            )
            cutoffs = np.where(self.status == 0, len(shard_indices), 0)
            cutoffs[corrupt_shards] = np.minimum(
                cutoffs[corrupt_shards], error_positions[first_indices]
            )
            self.report(corrupt_shards, error_codes[error_positions[first_indices]])
            is_valid = np.arange(len(shard_indices)) < cutoffs[shard_indices]
            yield shard_indices[is_valid], record_numbers[is_valid], data, starts[
                is_valid
            ], ends[is_valid]

    def _runs(self) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
        chunks, buffered_bytes = [], 0
        for chunk in self._pieces():
            chunks.append(chunk)
            buffered_bytes += chunk[2].nbytes
            if buffered_bytes >= RUN_BYTES:
                yield _concat_chunks(chunks)
                chunks, buffered_bytes = [], 0
        if chunks:
            yield _concat_chunks(chunks)

    def _pieces(self) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
        for shard_index, content in enumerate(self._contents):
            record_count = 0
            try:
                with _open_content(content.as_py()) as stream:
                    for frames in split_frames(stream):
                        yield np.full(
                            len(frames), shard_index
                        ), record_count + np.arange(len(frames)), frames
                        record_count += len(frames)
            except zlib.error:
                self.status[shard_index] = STATUSES.index("bad_gzip")


def _open_content(content: bytes | str | None) -> pa.NativeFile:
    if isinstance(content, str):
        fs, path = files.get_arrow_fs_and_path(content)
        return fs.open_input_stream(
            path, compression=None, buffer_size=READ_BUFFER_BYTES
        )
    return pa.BufferReader(content or b"")


def _concat_chunks(chunks: list) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    shard_indices, record_numbers, frames = zip(*chunks)
    return (
        np.concatenate(shard_indices),
        np.concatenate(record_numbers),
        pa.concat_arrays(frames),
    )


def _map_shard_groups(
    shards: DataFrame,
    process_group: Callable[[_ShardGroup], Iterator[tuple[np.ndarray, list]]],
    columns: Sequence[str],
) -> DataFrame:
    """Replace ``content`` with the ``columns`` that ``process_group`` yields per shard index."""

    def process_batch(batch: pa.RecordBatch) -> Iterator[list]:
        sizes = pc.binary_length(batch["content"]).fill_null(0).to_numpy()
        _, group_starts = np.unique(
            np.cumsum(sizes, dtype=np.int64) // POOL_BYTES, return_index=True
        )
        for start, end in pairwise([*group_starts, len(batch)]):
            passthrough_cols = batch[start:end].drop_columns("content").columns
            for shard_indices, values in process_group(
                _ShardGroup(batch["content"][start:end])
            ):
                yield [
                    *(column.take(shard_indices) for column in passthrough_cols),
                    *values,
                ]

    status_exprs = {"status": f"{string_array(STATUSES)}[CAST(status AS INT)]"}
    return with_expressions(
        map_batches(shards, process_batch, ["content"], columns), status_exprs
    )
