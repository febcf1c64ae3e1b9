"""Jobs that convert click logs into record shards for training and serving.

A published folder contains ``transform_fn``, ``raw_metadata``, ``transformed_metadata``,
``quarantine`` and the shards, either at the top level or partitioned as ``config_id=<id>``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions.numeric import draw
from clickloom.functions.sql import quote_identifier, string_literal
from clickloom.operators.ordering import DEFAULT_SEED
from clickloom.operators.parsing import parse_log_lines, parse_text_fields
from clickloom.operators.vocabulary import Transform
from clickloom.sources import files
from clickloom.sources.click_logs import (
    EVAL_LOG,
    FILE_TO_SPLIT_EXPR,
    TEST_LOG,
    TRAIN_LOG,
    read_lines,
    read_log_folders,
    write_lines,
)
from clickloom.sources.encoded_sets import ExampleFormat, write_parquet_sets
from clickloom.sources.folder_names import restore_names
from clickloom.sources.quarantine import (
    select_valid_rows,
    rejected,
    require_accepted,
    write_quarantine,
)
from clickloom.sources.requests import encode_requests
from clickloom.sources.shard_reader import (
    find_labeled_shards,
    find_shards,
    read_examples,
    read_shard_schema,
)
from clickloom.sources.shard_writer import (
    PREDICT_PREFIX,
    add_salt_column,
    write_examples,
)
from clickloom.sources.transforms import (
    TRANSFORM_FOLDER,
    save_transform,
    build_schema_files,
)
from clickloom.sources.versions import publish_version, resolve
from clickloom.spec import DEFAULT_SPEC, FeatureSpec
from clickloom.workspace import cached, checkpoint


def preprocess_click_logs(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    frequency_threshold: int | None = None,
    spec: FeatureSpec = DEFAULT_SPEC,
    example_format: ExampleFormat = "tfrecord",
    seed: int = DEFAULT_SEED,
    config_id: str | None = None,
    with_test: bool = False,
) -> str:
    """Parse each configuration's logs, fit vocabularies on the train split and encode both splits.

    The examples are written together with the fitted transform. ``config_id`` limits the run to one
    configuration, and ``with_test`` also writes prediction requests from the test logs. Returns the
    published folder.
    """
    if frequency_threshold is not None:
        spec = replace(spec, frequency_threshold=frequency_threshold)
    lines = read_log_folders(
        spark, input_root, [TRAIN_LOG, EVAL_LOG] + [TEST_LOG] * with_test
    )
    if config_id is not None:
        lines = lines.where(lines["config_id"] == config_id)
    return preprocess_lines(lines, output_root, spec, example_format, seed, with_test)


def preprocess_lines(
    lines: DataFrame,
    output_root: str,
    spec: FeatureSpec = DEFAULT_SPEC,
    example_format: ExampleFormat = "tfrecord",
    seed: int = DEFAULT_SEED,
    with_test: bool = True,
) -> str:
    """Preprocess ``(config_id, file_name, line)`` rows as in :func:`preprocess_click_logs`.

    An optional ``line_id`` column is propagated to prediction requests and quarantined rows.
    """
    # Assign ids directly after the file scan so each line's random key is stable on task retry.
    labeled = lines.where(lines["file_name"].isin(TRAIN_LOG, EVAL_LOG)).selectExpr(
        f"{draw(seed, 'monotonically_increasing_id()')} AS draw",
        "* EXCEPT (file_name)",
        f"{FILE_TO_SPLIT_EXPR} AS split",
    )
    test_lines = lines.where(lines["file_name"] == TEST_LOG) if with_test else None
    parsed = parse_log_lines(labeled, spec)
    return _preprocess(
        parsed, spec, output_root, example_format, "config_id", test_lines=test_lines
    )


def preprocess_text_table(
    rows: DataFrame,
    spec: FeatureSpec,
    output_root: str,
    key: str = "example_id",
    example_format: ExampleFormat = "tfrecord",
    seed: int = DEFAULT_SEED,
) -> str:
    """Preprocess one log stored as a table of text fields, as in :func:`preprocess_click_logs`.

    Rows must also have a ``split`` column and a unique key, which is stored in each record.
    """
    text_rows = rows.where("split IN ('train', 'eval')").selectExpr(
        f"{draw(seed, quote_identifier(key))} AS draw",
        *map(quote_identifier, [key, "split", *spec.fields()]),
    )
    parsed = parse_text_fields(text_rows, spec)
    return _preprocess(parsed, spec, output_root, example_format, keep=[key])


def _preprocess(
    parsed: DataFrame,
    spec: FeatureSpec,
    output_root: str,
    example_format: ExampleFormat,
    partition_by: str | None = None,
    keep: Sequence[str] = (),
    test_lines: DataFrame | None = None,
) -> str:
    if example_format not in get_args(ExampleFormat):
        raise ValueError(f"example_format must be one of {get_args(ExampleFormat)}")
    partition_cols = [partition_by] if partition_by else []
    output_cols = [*keep, *spec.encoded_schema().names]
    with cached(parsed) as rows, publish_version(
        parsed.sparkSession, output_root
    ) as folder:
        transform = Transform.fit(
            select_valid_rows(rows).where("split = 'train'"), spec, partition_cols
        )
        save_transform(transform, folder)
        if example_format == "parquet":
            encoded = transform.encode(select_valid_rows(rows))
            write_parquet_sets(
                encoded.select(*partition_cols, "split", *output_cols), folder
            )
        else:
            valid_rows = (
                add_salt_column(
                    select_valid_rows(rows), [*partition_cols, "split"], "draw"
                )
                if partition_cols
                else select_valid_rows(rows)
            )
            write_examples(
                transform.encode(valid_rows),
                folder,
                output_cols,
                partition_by=partition_by,
                shuffle_by="draw",
                group_files=build_schema_files(spec),
                lane="lane" if partition_cols else None,
            )
        rejected_rows = rejected(
            rows,
            *partition_cols,
            *(keep or _line_key_columns(rows)),
            "split",
            "rejected_text",
        )
        if test_lines is not None:
            rejected_test_rows = _write_requests(test_lines, spec, folder)
            rejected_rows = rejected_rows.unionByName(
                rejected_test_rows.selectExpr("*", "'test' AS split")
            )
        write_quarantine(rejected_rows, folder)
    return folder


def export_prediction_requests(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    spec: FeatureSpec = DEFAULT_SPEC,
) -> str:
    """Convert each configuration's unlabeled log into record shards and JSON request lines.

    Tokens are left unencoded because the scoring model applies its own vocabulary.
    """
    lines = read_log_folders(spark, input_root, [TEST_LOG])
    with publish_version(spark, output_root) as folder:
        write_quarantine(_write_requests(lines, spec, folder), folder)
    return folder


def _write_requests(lines: DataFrame, spec: FeatureSpec, folder: str) -> DataFrame:
    """Write valid unlabeled lines as shards and requests, and return the rejected lines."""
    with cached(parse_log_lines(lines.drop("file_name"), spec, labeled=False)) as rows:
        write_examples(
            select_valid_rows(rows),
            folder,
            spec.fields(labeled=False),
            string_literal(PREDICT_PREFIX),
            "config_id",
        )
        requests = encode_requests(
            select_valid_rows(rows), spec, *_line_key_columns(rows)
        )
        path = f"{folder}/{PREDICT_PREFIX}"
        write_lines(requests.withColumnRenamed("body", "line"), path, ["config_id"])
        return checkpoint(
            rejected(rows, "config_id", *_line_key_columns(rows), "rejected_text")
        )


def _line_key_columns(rows: DataFrame) -> list[str]:
    return ["line_id"] if "line_id" in rows.columns else []


def read_request_lines(spark: SparkSession, output_root: str) -> DataFrame:
    """Read the lines written by :func:`export_prediction_requests` as ``(config_id, body)``."""
    path = f"{resolve(spark, output_root)}/{PREDICT_PREFIX}"
    return read_lines(spark, path, ["config_id"]).selectExpr(
        "config_id", "line AS body"
    )


def export_examples(rows: DataFrame, columns: Sequence[str], output_root: str) -> str:
    """Publish columns of any typed table as record shards, one set per ``split``."""
    with publish_version(rows.sparkSession, output_root) as folder:
        write_examples(rows, folder, columns)
    return folder


def read_exported_examples(spark: SparkSession, output_root: str) -> DataFrame:
    """Read all records in a published folder, with ``config_id`` (if present) and ``split``.

    A corrupt shard fails the read. Raw prediction records stored with encoded ones are excluded.
    """
    folder = resolve(spark, output_root)
    config_id_expr = r"regexp_extract(shard_id, '/config_id=([^/]*)/[^/]*$', 1)"
    split_expr = r"regexp_extract(file_name, '^features_(.*)-[0-9]+-of-[0-9]+[.]', 1)"
    is_encoded = files.exists(spark, f"{folder}/{TRANSFORM_FOLDER}")
    shards = (find_labeled_shards if is_encoded else find_shards)(
        spark, folder
    ).selectExpr(
        f"url_decode({config_id_expr}) AS config_id",
        f"url_decode({split_expr}) AS split",
        "content",
    )
    shards = restore_names(shards, ["config_id"], folder)
    schema = read_shard_schema(spark, folder)
    records = read_examples(shards, schema, hold_back=False).drop("record_no")
    return require_accepted(
        records.selectExpr("*", f"{string_literal(folder)} AS rejected_text")
    )
