"""Conversion helpers between Spark DataFrames and Arrow."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def map_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Iterable[list]],
    drop_columns: Sequence[str],
    add_columns: Sequence[str],
) -> DataFrame:
    """Apply ``batch_fn`` to each record batch using ``mapInArrow``.

    ``batch_fn`` yields lists of arrays: the retained columns followed by the new ones.
    ``add_columns`` declares the new columns in DDL, such as ``"status STRING"``. The arrays are
    cast to the output schema.
    """
    retained_fields = [field for field in df.schema if field.name not in drop_columns]
    schema = StructType(
        retained_fields + StructType.fromDDL(", ".join(add_columns)).fields
    )
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for arrays in batch_fn(batch):
                yield pa.record_batch(arrays, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small or empty DataFrame via Arrow, which avoids starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
