"""Write DataFrames as numbered, gzip-compressed TFRecord shards of Examples."""

from __future__ import annotations

import posixpath
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructType,
)

from clickloom.functions.example_codec import encode_examples
from clickloom.functions.record_framing import GZIP_WBITS, frame_payloads
from clickloom.functions.sql import quote_identifier, aliased_columns
from clickloom.operators.lookup import join_lookup
from clickloom.sources import files
from clickloom.sources.folder_names import has_long_name, save_long_names, shorten_name
from clickloom.workspace import checkpoint

# File names of record shards: <prefix>-00003-of-00007.tfrecord.gz.
TRAIN_PREFIX = "features_train"
EVAL_PREFIX = "features_eval"
PREDICT_PREFIX = "features_predict"
SHARD_SUFFIX = ".tfrecord.gz"
SPLIT_TO_PREFIX_EXPR = "concat('features_', split)"

SCHEMA_FILE = "_schema.json"
GZIP_LEVEL = 3
# Gzip is not splittable, so roll over to a new shard after about this many uncompressed bytes.
SHARD_BYTES = 512 << 20
# Salt buckets are much smaller than tasks, so hash partitioning spreads rows evenly.
ROWS_PER_BUCKET = 2000

_SUPPORTED_TYPES = (
    BooleanType | IntegralType | FloatType | DoubleType | StringType | BinaryType
)


def to_feature_name(column: str) -> str:
    """A column's name inside Examples, where numbered features have hyphens: ``int-feature-1``."""
    return re.sub(r"^(int|float|categorical)_feature_(?=[0-9])", r"\1-feature-", column)


def encode_batch(batch: pa.RecordBatch, columns: Sequence[str]) -> pa.Array:
    """Serialize the given columns as one Example per row."""
    return encode_examples(
        {to_feature_name(column): batch[column] for column in columns}
    )


def write_examples(
    df: DataFrame,
    output_dir: str,
    columns: Sequence[str],
    prefix: str = SPLIT_TO_PREFIX_EXPR,
    partition_by: str | None = None,
    shuffle_by: str | None = None,
    group_files: Mapping[str, str] | None = None,
    shard_bytes: int = SHARD_BYTES,
    lane: str | None = None,
) -> DataFrame:
    """Write one Example per row to a directory, along with a schema file if none exists yet.

    Args:
        columns: Columns to write. Examples store floating-point values in 32 bits.
        prefix: SQL expression for the file name prefix of a row's shard group.
        partition_by: Column to partition the output by, with one subdirectory per value.
        shuffle_by: SQL expression for a deterministic random number. If set, rows are shuffled
            across tasks and sorted by it within each shard.
        group_files: Relative paths and contents of small sidecar files to write to every
            partition directory.
        lane: SQL expression for a salt. Rows of a shard group with the same salt go to the same
            task; see :func:`add_salt_column`. Without it, the shuffle spreads every shard group
            across all tasks.

    Returns:
        One row per shard, with its relative ``path`` and its number of ``records``.

    Tasks write hidden, uniquely named staging files. Only files reported by successful tasks are
    renamed to shards, so failed and speculative attempts add no output.
    """
    spark = df.sparkSession
    schema = _validate_example_schema(df, columns)
    if not files.exists(spark, f"{output_dir}/{SCHEMA_FILE}"):
        files.write_text(spark, f"{output_dir}/{SCHEMA_FILE}", schema.json())
    location = files.qualify_path(spark, output_dir)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_staging_files(
            _serialize_record_chunks(batches, columns, shard_bytes),
            location,
            partition_by,
        )

    def commit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _commit_files(batches, location, group_files or {})

    staged_df = _sort_by_output_file(
        df, columns, prefix, partition_by, shuffle_by, lane
    ).mapInArrow(
        write_partition,
        "owner STRING, subfolder STRING, prefix STRING, draft STRING, records BIGINT",
    )
    staged_df = checkpoint(staged_df)
    if partition_by and not staged_df.where(has_long_name(["owner"])).isEmpty():
        save_long_names(staged_df, ["owner"], output_dir)
    renames_df = _assign_shard_paths(staged_df).repartition(
        spark.sparkContext.defaultParallelism
    )
    return checkpoint(
        renames_df.mapInArrow(commit_partition, "path STRING, records BIGINT")
    )


def add_salt_column(
    df: DataFrame, group_keys: Sequence[str], random_expr: str
) -> DataFrame:
    """Add a random salt column, ``lane``, with a bucket count proportional to the group's size.

    Large groups are then written by many tasks, while a small group still produces a single file.
    This counts the rows in each group, so call it before any joins.
    """
    bucket_counts_df = df.groupBy(*group_keys).agg(
        *aliased_columns({"_lanes": f"ceil(count(*) / {ROWS_PER_BUCKET})"})
    )
    joined_df = join_lookup(
        df, checkpoint(bucket_counts_df.where("_lanes > 1")), group_keys
    )
    return joined_df.selectExpr(
        "* EXCEPT (_lanes)", f"pmod({random_expr}, coalesce(_lanes, 1)) AS lane"
    )


def _validate_example_schema(df: DataFrame, columns: Sequence[str]) -> StructType:
    schema = StructType([df.schema[column] for column in columns])
    for field in schema:
        if not isinstance(field.dataType, _SUPPORTED_TYPES):
            raise TypeError(
                f"cannot store {field.name} of type {field.dataType.simpleString()}"
            )
    return schema


def _sort_by_output_file(
    df: DataFrame,
    columns: Sequence[str],
    prefix: str,
    partition_by: str | None,
    shuffle_by: str | None,
    lane: str | None,
) -> DataFrame:
    """Add ``_group`` and ``_prefix`` and sort by them, so a task has one file open at a time."""
    group_expr = (
        f"coalesce(CAST({quote_identifier(partition_by)} AS STRING), '')"
        if partition_by
        else "''"
    )
    sort_keys = {"_group": group_expr, "_prefix": prefix} | (
        {"_draw": shuffle_by} if shuffle_by else {}
    )
    keyed_df = df.select(
        *columns, *aliased_columns(sort_keys | {"_lane": lane or shuffle_by or "0"})
    )
    if shuffle_by:
        keyed_df = keyed_df.repartition("_group", "_prefix", "_lane")
    return keyed_df.drop("_lane").sortWithinPartitions(*sort_keys).drop("_draw")


def _assign_shard_paths(staged_df: DataFrame) -> DataFrame:
    """Add each file's final ``path`` and flag each subdirectory's first file as ``opens_group``."""
    shard_window = "PARTITION BY subfolder, prefix"
    path_expr = f"""format_string('%s%s-%05d-of-%05d{SHARD_SUFFIX}', subfolder, url_encode(prefix),
        row_number() OVER ({shard_window} ORDER BY draft) - 1, count(*) OVER ({shard_window}))"""
    is_first_file_expr = (
        "subfolder <> '' AND draft = min(draft) OVER (PARTITION BY subfolder)"
    )
    return staged_df.select(
        "*", *aliased_columns({"path": path_expr, "opens_group": is_first_file_expr})
    )


class _RecordChunk(NamedTuple):
    """Consecutive records for one output file, keyed by partition value, prefix and file index."""

    file: tuple[str, str, int]
    records: int
    frames: np.ndarray


def _serialize_record_chunks(
    batches: Iterable[pa.RecordBatch], columns: Sequence[str], shard_bytes: int
) -> Iterator[_RecordChunk]:
    bytes_written: dict[tuple[str, str], int] = {}
    for batch in batches:
        keys = pc.binary_join_element_wise(batch["_group"], batch["_prefix"], "/")
        run_ends = pc.run_end_encode(keys).run_ends.to_pylist()
        for start, end in zip([0, *run_ends], run_ends):
            chunk = batch[start:end]
            shard_group = (chunk["_group"][0].as_py(), chunk["_prefix"][0].as_py())
            frames = frame_payloads(encode_batch(chunk, columns))
            byte_offset = bytes_written.get(shard_group, 0)
            bytes_written[shard_group] = byte_offset + len(frames)
            yield _RecordChunk(
                (*shard_group, byte_offset // shard_bytes), len(chunk), frames
            )


def _write_staging_files(
    chunks: Iterable[_RecordChunk], location: str, partition_by: str | None
) -> Iterator[pa.RecordBatch]:
    fs, root = files.get_arrow_fs_and_path(location)
    partition_id = TaskContext.get().partitionId()
    for (partition_value, prefix, file_index), file_chunks in groupby(
        chunks, key=lambda chunk: chunk.file
    ):
        short_name = shorten_name(partition_value)
        partition_dir = (
            f"{files.partition_folder_name(partition_by, short_name)}/"
            if partition_by
            else ""
        )
        staging_path = f"{partition_dir}_draft-{partition_id:09d}-{file_index:06d}-{uuid.uuid4().hex}"
        record_count = 0
        compressor = zlib.compressobj(GZIP_LEVEL, wbits=GZIP_WBITS)
        fs.create_dir(f"{root}/{partition_dir}".rstrip("/"))
        with fs.open_output_stream(
            f"{root}/{staging_path}", compression=None
        ) as stream:
            for chunk in file_chunks:
                stream.write(compressor.compress(chunk.frames))
                record_count += chunk.records
            stream.write(compressor.flush())
        yield pa.record_batch(
            [
                [partition_value],
                [partition_dir],
                [prefix],
                [staging_path],
                [record_count],
            ],
            names=["owner", "subfolder", "prefix", "draft", "records"],
        )


def _commit_files(
    batches: Iterable[pa.RecordBatch], location: str, group_files: Mapping[str, str]
) -> Iterator[pa.RecordBatch]:
    fs, root = files.get_arrow_fs_and_path(location)
    for batch in batches:
        for shard in batch.to_pylist():
            target_path = f"{root}/{shard['path']}"
            # A previous task attempt may have already renamed this file.
            if fs.get_file_info(target_path).type == arrow_fs.FileType.NotFound:
                fs.move(f"{root}/{shard['draft']}", target_path)
            if shard["opens_group"]:
                _write_text_files(fs, f"{root}/{shard['subfolder']}", group_files)
        yield batch.select(["path", "records"])


def _write_text_files(
    fs: arrow_fs.FileSystem, output_dir: str, texts: Mapping[str, str]
) -> None:
    for path, text in texts.items():
        fs.create_dir(posixpath.dirname(output_dir + path))
        with fs.open_output_stream(output_dir + path) as stream:
            stream.write(text.encode())
