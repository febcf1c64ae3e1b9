"""Save and load fitted transforms."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickloom.operators.vocabulary import Transform
from clickloom.sources import files
from clickloom.sources.versions import resolve
from clickloom.spec import FeatureSpec

# Subdirectories of a saved transform.
TRANSFORM_FOLDER = "transform_fn"
RAW_METADATA_FOLDER = "raw_metadata"
TRANSFORMED_METADATA_FOLDER = "transformed_metadata"


def write_grouped(df: DataFrame, path: str, group_keys: tuple[str, ...]) -> None:
    """Write one Parquet table clustered by the group keys to enable data skipping on reads.

    Partitioning the output by group would create thousands of small files.
    """
    (
        df.hint("rebalance", *group_keys).sortWithinPartitions(*group_keys)
        if group_keys
        else df
    ).write.parquet(path)


def save_transform(transform: Transform, output_dir: str) -> None:
    """Save the vocabularies, all settings, and the raw and encoded schemas."""
    spark = transform.vocabulary.sparkSession
    spec = transform.spec
    write_grouped(
        transform.vocabulary,
        f"{output_dir}/{TRANSFORM_FOLDER}/vocabulary",
        transform.by,
    )
    layout = {"by": transform.by, "vocabulary": transform.vocabulary.schema.jsonValue()}
    files.write_text(
        spark, f"{output_dir}/{TRANSFORM_FOLDER}/layout.json", json.dumps(layout)
    )
    files.write_text(
        spark, f"{output_dir}/{TRANSFORM_FOLDER}/spec.json", spec.to_json()
    )
    for path, text in build_schema_files(spec).items():
        files.write_text(spark, f"{output_dir}/{path}", text)


def load_transform(spark: SparkSession, path: str) -> Transform:
    """Load a transform from its directory, or from the latest version under an output root."""
    transform_dir = f"{resolve(spark, path)}/{TRANSFORM_FOLDER}"
    layout = json.loads(files.read_text(spark, f"{transform_dir}/layout.json"))
    reader = spark.read.schema(StructType.fromJson(layout["vocabulary"]))
    return Transform(
        FeatureSpec.from_json(files.read_text(spark, f"{transform_dir}/spec.json")),
        reader.parquet(f"{transform_dir}/vocabulary"),
        tuple(layout["by"]),
    )


def load_schemas(spark: SparkSession, path: str) -> tuple[StructType, StructType]:
    """Load the raw and encoded schemas saved with a transform."""
    base_dir = resolve(spark, path)
    return (
        files.read_schema(spark, f"{base_dir}/{RAW_METADATA_FOLDER}/schema.json"),
        files.read_schema(
            spark, f"{base_dir}/{TRANSFORMED_METADATA_FOLDER}/schema.json"
        ),
    )


def build_schema_files(spec: FeatureSpec) -> dict[str, str]:
    """Return the contents of the raw and encoded schema files, keyed by relative path."""
    return {
        f"{RAW_METADATA_FOLDER}/schema.json": spec.raw_schema().json(),
        f"{TRANSFORMED_METADATA_FOLDER}/schema.json": spec.encoded_schema().json(),
    }
