"""Write text to a large number of partition directories on a mounted file system.

On such file systems, Spark's writer spawns a process to set the permissions of each directory, part
file and checksum file unless Hadoop's native library is installed. It also moves the directories
one at a time on commit. Here, tasks create and rename part files directly, in Spark's layout.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame

from clickloom.functions.record_framing import get_byte_ranges
from clickloom.functions.sql import quote_identifier
from clickloom.sources import files
from clickloom.workspace import materialize

# The placeholder for empty values and the characters to escape in Hive-style partition paths.
DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"
_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def write_text_parts(
    lines_df: DataFrame, path: str, partition_by: Sequence[str], lines_per_file: int
) -> None:
    """Write the ``line`` column to a new directory, partitioned by the given string columns.

    Tasks write hidden, uniquely named staging files. Only files reported by successful tasks are
    renamed to visible part files, so failed and speculative attempts add no output.
    """
    spark = lines_df.sparkSession
    keys = list(map(quote_identifier, partition_by))
    if files.exists(spark, path):
        raise FileExistsError(path)
    location = files.qualify_path(spark, path)
    sorted_df = lines_df.selectExpr(
        *(f"coalesce({key}, '') AS {key}" for key in keys),
        r"CAST(concat(coalesce(line, ''), '\n') AS BINARY) AS line",
    ).sortWithinPartitions(*keys)
    write_partition = partial(
        _write_staging_files, location, list(partition_by), lines_per_file
    )
    staged_df = materialize(
        sorted_df.mapInArrow(write_partition, "subfolder STRING, name STRING")
    )
    staged_df.mapInArrow(partial(_commit_files, location), staged_df.schema).count()
    files.write_bytes(spark, f"{path}/_SUCCESS")


def _runs(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], lines_per_file: int
) -> Iterator[tuple[tuple[str, int], np.ndarray]]:
    """Yield byte chunks of consecutive lines, keyed by partition directory and file index."""
    current_dir, lines_written = None, 0
    for batch in batches:
        data, byte_starts, byte_ends = get_byte_ranges(batch["line"])
        run_ends = {
            end
            for key in keys
            for end in pc.run_end_encode(batch[key]).run_ends.to_pylist()
        }
        for start_row, end_row in pairwise([0, *sorted(run_ends)]):
            partition_dir = "/".join(
                _format_partition_dir(key, batch[key][start_row].as_py())
                for key in keys
            )
            if partition_dir != current_dir:
                current_dir, lines_written = partition_dir, 0
            while start_row < end_row:
                file_index, lines_in_file = divmod(lines_written, lines_per_file)
                line_count = min(end_row - start_row, lines_per_file - lines_in_file)
                yield (partition_dir, file_index), data[
                    byte_starts[start_row] : byte_ends[start_row + line_count - 1]
                ]
                start_row, lines_written = (
                    start_row + line_count,
                    lines_written + line_count,
                )


def _format_partition_dir(column: str, value: str) -> str:
    escaped = _ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", value)
    return f"{column}={escaped or DEFAULT_PARTITION_NAME}"


def _write_staging_files(
    location: str,
    keys: Sequence[str],
    lines_per_file: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, root = files.get_arrow_fs_and_path(location)
    prefix = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4()}"
    for (partition_dir, file_index), chunks in groupby(
        _runs(batches, keys, lines_per_file), itemgetter(0)
    ):
        file_name = f"{prefix}.c{file_index:03d}.txt"
        fs.create_dir(f"{root}/{partition_dir}")
        with fs.open_output_stream(
            f"{root}/{partition_dir}/_{file_name}", compression=None
        ) as stream:
            for _, data in chunks:
                stream.write(data)
        yield pa.record_batch({"subfolder": [partition_dir], "name": [file_name]})


def _commit_files(
    location: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = files.get_arrow_fs_and_path(location)
    for batch in batches:
        for partition_dir, file_name in zip(*batch.to_pydict().values()):
            target_path = f"{root}/{partition_dir}/{file_name}"
            # A previous task attempt may have already renamed this file.
            if fs.get_file_info(target_path).type == arrow_fs.FileType.NotFound:
                fs.move(f"{root}/{partition_dir}/_{file_name}", target_path)
        yield batch
