"""Scoring requests: JSON lines ``{"b64": "..."}`` that each hold one raw, unlabeled Example."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clickloom.functions.arrow import map_batches
from clickloom.functions.example_codec import decode_examples
from clickloom.functions.record_framing import get_byte_ranges
from clickloom.functions.sql import (
    quote_identifier,
    string_literal,
    with_expression_barrier,
    with_expressions,
)
from clickloom.functions.text import from_base64, json_member, to_base64, variant_text
from clickloom.sources.ad_reports import read_report_lines
from clickloom.sources.files import decoded_path, exists
from clickloom.sources.folder_names import restore_names
from clickloom.sources.shard_reader import (
    feature_kinds,
    restore_types,
    stored_column_ddl,
)
from clickloom.sources.shard_writer import PREDICT_PREFIX, encode_batch
from clickloom.sources.tables import SCHEMAS, is_parquet_table
from clickloom.sources.versions import resolve
from clickloom.spec import FeatureSpec
from clickloom.workspace import ensure_min_partitions

# Request bodies in this exact format, as written by this module, can skip JSON parsing.
CANONICAL_BODY_PATTERN = r'\A\{"b64": "[A-Za-z0-9+/=]*+"\}\z'


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read ``request_id`` and ``body`` from a Parquet table or from text files of request bodies.

    Rows from text files also include ``file``, a zero-based ``line_no`` and their directory's
    ``config_id``. Their request ID is the body's ``key``, or null if it is missing.
    """
    if is_parquet_table(path):
        requests_df = spark.read.schema(SCHEMAS["prediction_requests"]).parquet(path)
        return ensure_min_partitions(requests_df.select("request_id", "body"))
    input_dir = resolve(spark, path)
    if exists(spark, f"{input_dir}/{PREDICT_PREFIX}"):
        input_dir = f"{input_dir}/{PREDICT_PREFIX}"
    partition_value_expr = (
        "regexp_replace(config_id, '^config_id=(__HIVE_DEFAULT_PARTITION__$)?', '')"
    )
    config_id_expr = f"IF(startswith(config_id, 'config_id='), {decoded_path(partition_value_expr)}, config_id)"
    requests_df = read_report_lines(spark, input_dir, "*.{txt,json,jsonl}").selectExpr(
        "try_cast(get_json_object(line, '$.key') AS BIGINT) AS request_id",
        f"{config_id_expr} AS config_id",
        "file_id AS file",
        "line_no",
        "line AS body",
    )
    return restore_names(requests_df, ["config_id"], input_dir)


def encode_requests(
    df: DataFrame, spec: FeatureSpec, key_col: str | None = None
) -> DataFrame:
    """Replace the raw features with a request ``body`` encoding them and an optional integer key."""
    feature_cols = spec.fields(labeled=False)

    def encode(batch: pa.RecordBatch) -> Iterator[list]:
        yield [
            *batch.drop_columns(feature_cols).columns,
            encode_batch(batch, feature_cols),
        ]

    key_expr = (
        f"""concat(', "key": ', {quote_identifier(key_col)})""" if key_col else "NULL"
    )
    body_expr = (
        f"""concat_ws('', '{{"b64": "', {to_base64("body")}, '"', {key_expr}, '}}')"""
    )
    return with_expressions(
        map_batches(df, encode, feature_cols, ["body BINARY"]), {"body": body_expr}
    )


def decode_requests(requests_df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Decode each ``body`` into raw feature columns (null if missing) and add a ``status``.

    The status is ``ok``, ``no_body``, ``bad_json`` (not an object with a string ``b64``),
    ``bad_base64``, ``bad_example`` or ``bad_feature`` (not a single value of the feature's type).
    """
    schema = spec.raw_schema(labeled=False)
    kinds = feature_kinds(schema)
    fast_path_expr = f"""IF(body RLIKE {string_literal(CANONICAL_BODY_PATTERN)}, split_part(body, '"', 4), NULL)"""
    member_expr = json_member("body", "b64", "variant")
    base64_expr = f"coalesce({fast_path_expr}, transform(array({member_expr}), value -> {variant_text('value')})[0])"
    payloads_df = with_expression_barrier(requests_df, "_text", base64_expr).selectExpr(
        *map(quote_identifier, requests_df.columns),
        "_text IS NULL AS _bad_json",
        f"{from_base64('_text')} AS _example",
    )

    def decode(batch: pa.RecordBatch) -> Iterator[list]:
        examples = batch["_example"]
        values, malformed, type_mismatch = decode_examples(
            *get_byte_ranges(examples), kinds
        )
        passthrough_cols = batch.drop_columns("_example").columns
        yield [*passthrough_cols, examples.is_null(), malformed, type_mismatch, *values]

    error_codes = ("bad_json", "bad_base64", "bad_example", "bad_feature")
    flag_ddl = [f"_{code} BOOLEAN" for code in error_codes[1:]]
    decoded_df = map_batches(
        payloads_df, decode, ["_example"], [*flag_ddl, *stored_column_ddl(schema)]
    )
    when_clauses = " ".join(f"WHEN _{code} THEN '{code}'" for code in error_codes)
    status_expr = f"CASE WHEN body IS NULL THEN 'no_body' {when_clauses} ELSE 'ok' END"
    return with_expressions(
        decoded_df, {**restore_types(schema), "status": status_expr}
    ).drop(*(f"_{code}" for code in error_codes))
