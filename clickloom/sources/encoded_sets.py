"""Encoded train and eval datasets, in either of the two preprocessing output formats.

``tfrecord`` stores shuffled record shards, for mini-batch trainers.
``parquet`` is much cheaper to write and read, and is not shuffled because training in this project
does not depend on example order.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickloom.sources import files
from clickloom.sources.folder_names import shorten_name, shorten_names
from clickloom.sources.shard_reader import find_labeled_shards, read_examples

ExampleFormat = Literal["tfrecord", "parquet"]

PARQUET_FOLDER = "examples"


def write_parquet_sets(encoded_df: DataFrame, output_dir: str) -> None:
    """Write encoded rows as Parquet, partitioned by ``config_id`` (if present) and ``split``."""
    partition_cols = [
        column for column in ("config_id", "split") if column in encoded_df.columns
    ]
    shorten_names(encoded_df, partition_cols).write.partitionBy(
        *partition_cols
    ).parquet(f"{output_dir}/{PARQUET_FOLDER}")


def read_encoded_sets(
    spark: SparkSession, path: str, schema: StructType, config_id: str | None = None
) -> DataFrame:
    """Read encoded examples from a directory or a shard table.

    The result has the schema's columns plus ``split``, ``shard_id``, ``record_no`` and ``status``.
    A corrupt shard produces a single row with the failure reason as its status.
    """
    if files.exists(spark, f"{path}/{PARQUET_FOLDER}"):
        reader = spark.read.schema(f"{schema.toDDL()}, config_id STRING, split STRING")
        examples_df = reader.parquet(f"{path}/{PARQUET_FOLDER}").selectExpr(
            "*", "_metadata.file_path AS shard_id", "_metadata.row_index AS record_no"
        )
        if config_id is not None:
            # An empty partition value is read back as null.
            examples_df = examples_df.where(
                examples_df["config_id"].eqNullSafe(shorten_name(config_id) or None)
            )
        return examples_df.selectExpr("* EXCEPT (config_id)", "'ok' AS status")
    if config_id is not None:
        path = f"{path}/{files.partition_folder_name('config_id', shorten_name(config_id))}"
    shards_df = find_labeled_shards(spark, path).select("shard_id", "split", "content")
    return read_examples(shards_df, schema)
