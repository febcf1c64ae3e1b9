"""Running a Python function over whole documents, in Arrow batches of bounded size."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_SLICE = 256
RUN_BYTES = 4 << 20


def map_rows(
    rows: DataFrame, compute: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows, as tuples, through a generator of result tuples."""
    fields = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(fields)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in batch_by_bytes(compute(_iter_tuples(batches))):
            yield pa.record_batch(list(map(list, zip(*results))), schema=arrow_schema)

    return rows.mapInArrow(run, fields)


def _iter_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_SLICE):
            yield from zip(
                *(c.to_pylist() for c in batch.slice(start, ROWS_PER_SLICE).columns)
            )


def batch_by_bytes(
    rows: Iterable[tuple], run_bytes: int = RUN_BYTES
) -> Iterator[list[tuple]]:
    """Consecutive rows in lists, each of which ends once it holds ``run_bytes``."""
    run, size = [], 0
    for row in rows:
        run.append(row)
        size += sum(
            getattr(value, "nbytes", 0) or sys.getsizeof(value) for value in row
        )
        if size >= run_bytes:
            yield run
            run, size = [], 0
    if run:
        yield run
