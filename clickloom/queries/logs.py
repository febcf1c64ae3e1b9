"""Queries for reading, writing and profiling tab-separated click logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import parsing
from clickloom.operators.profiling import profile_fields
from clickloom.plans import prepare
from clickloom.queries import sql_fragments as sql
from clickloom.queries.inputs import read_wide_text
from clickloom.sources import click_logs
from clickloom.sources.click_logs import FILE_TO_SPLIT_EXPR, TEST_LOG
from clickloom.sources.quarantine import select_valid_rows, rejected, write_quarantine
from clickloom.sources.tables import read_table
from clickloom.sources.versions import publish_version
from clickloom.spec import DEFAULT_SPEC, WIDE_SPEC
from clickloom.workspace import scratch_folder

# Wide log positions of the default model's label, integer feature and two categorical features.
DEFAULT_FIELD_POSITIONS = (0, 1, 14, 15)


def read_click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw log line into a typed row whose status is ``ok`` or the rejection reason."""
    lines_df = read_table(spark, data_dir, "log_lines")
    parsed_df = parsing.parse_log_lines(
        lines_df, DEFAULT_SPEC, labeled=f"file_name <> '{TEST_LOG}'"
    )
    field_exprs = (
        f"IF(status = 'ok', {name}, NULL) AS {name}" for name in DEFAULT_SPEC.fields()
    )
    return parsed_df.selectExpr(
        "line_id", "config_id", "file_name", "status", *field_exprs
    )


PARSED_LINES_SQL = f"FROM {sql.PARSED_LOG_LINES}"


def write_click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labeled examples as a text log and read it back with the declared schema."""
    path = scratch_folder(spark, "click-log")
    labeled_df = read_table(spark, data_dir, "click_log").where("clicked IS NOT NULL")
    click_logs.write_click_log(labeled_df.select(*DEFAULT_SPEC.fields()), path)
    return click_logs.read_click_log(spark, path)


_FILLED_FEATURES = """coalesce(int_feature_1, -1) AS int_feature_1,
    coalesce(categorical_feature_2, '') AS categorical_feature_2,
    coalesce(categorical_feature_3, '') AS categorical_feature_3"""

LABELED_LOG_SQL = (
    f"SELECT clicked, {_FILLED_FEATURES} FROM click_log WHERE clicked IS NOT NULL"
)


def read_unlabeled_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prediction inputs as a text log without a label field and read it back."""
    path = scratch_folder(spark, "unlabeled-log")
    unlabeled_df = read_table(spark, data_dir, "predict_log")
    click_logs.write_click_log(
        unlabeled_df.select(*DEFAULT_SPEC.fields(labeled=False)), path
    )
    return click_logs.read_unlabeled_log(spark, path)


UNLABELED_LOG_SQL = f"SELECT {_FILLED_FEATURES} FROM predict_log"


def _write_wide_logs(spark: SparkSession, data_dir: str, fields: Sequence[str]) -> str:
    wide_df = read_wide_text(spark, data_dir).selectExpr("*", "'wide' AS config_id")
    with publish_version(spark, scratch_folder(spark, "wide-logs")) as version_dir:
        click_logs.write_log_folders(
            click_logs.format_log_lines(wide_df, fields), version_dir, gather=False
        )
    return version_dir


def rewrite_wide_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the wide log's train and eval files as text and read back the copied fields."""
    source_dir = _write_wide_logs(spark, data_dir, WIDE_SPEC.fields())
    target_dir = prepare.rewrite_logs(
        spark, source_dir, scratch_folder(spark, "wide-copies")
    )
    fields_df = click_logs.split_text_fields(
        click_logs.read_log_folders(spark, target_dir), WIDE_SPEC.fields()
    )
    return fields_df.selectExpr(f"{FILE_TO_SPLIT_EXPR} AS split", *WIDE_SPEC.fields())


WIDE_FIELDS_SQL = f"""
SELECT split, {", ".join(f"nullif({name}, '') AS {name}" for name in WIDE_SPEC.fields())}
FROM wide_log"""


def rewrite_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy a single wide TSV file, selecting fields by position, and return the output lines."""
    source_dir = scratch_folder(spark, "wide-file")
    target_dir = scratch_folder(spark, "narrow-file")
    click_logs.write_click_log(
        read_wide_text(spark, data_dir).select(*WIDE_SPEC.fields()), source_dir
    )
    prepare.rewrite_tsv(spark, source_dir, target_dir, DEFAULT_FIELD_POSITIONS)
    return click_logs.read_lines(spark, target_dir).select("line")


_NARROW_LINE = " || chr(9) || ".join(
    sql.tsv_field(WIDE_SPEC.fields()[position]) for position in DEFAULT_FIELD_POSITIONS
)

NARROW_LINES_SQL = f"SELECT {_NARROW_LINE} AS line FROM wide_log"


def project_wide_log(
    spark: SparkSession,
    data_dir: str,
    positions: Sequence[int] = DEFAULT_FIELD_POSITIONS,
) -> DataFrame:
    """Write the wide log's fields at ``positions`` to one log per split and return the lines."""
    logs_dir = _write_wide_logs(
        spark, data_dir, [WIDE_SPEC.fields()[position] for position in positions]
    )
    return click_logs.read_log_folders(spark, logs_dir).selectExpr(
        f"{FILE_TO_SPLIT_EXPR} AS split", "line"
    )


NARROW_LOGS_SQL = f"SELECT split, {_NARROW_LINE} AS line FROM wide_log"


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill defaults and union both logs, quarantining click log rows with a missing label."""
    labeled_df = parsing.conform_schema(
        read_table(spark, data_dir, "click_log"), DEFAULT_SPEC
    )
    unlabeled_df = parsing.conform_schema(
        read_table(spark, data_dir, "predict_log"), DEFAULT_SPEC, labeled=False
    )
    columns = ["example_id", "split", *DEFAULT_SPEC.fields()]
    write_quarantine(rejected(labeled_df, *columns), scratch_folder(spark, "conformed"))
    combined_df = (
        select_valid_rows(labeled_df)
        .selectExpr("*", "true AS labeled")
        .unionByName(
            select_valid_rows(unlabeled_df).selectExpr("*", "false AS labeled"),
            allowMissingColumns=True,
        )
    )
    return combined_df.select("labeled", *columns)


CONFORMED_ROWS_SQL = f"""
SELECT true AS labeled, example_id, split, clicked, {_FILLED_FEATURES}
FROM click_log WHERE clicked IS NOT NULL
UNION ALL SELECT false, example_id, NULL, NULL, {_FILLED_FEATURES} FROM predict_log"""


def profile_wide_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each wide log field per split to distinguish integer from categorical features."""
    return profile_fields(
        read_wide_text(spark, data_dir), WIDE_SPEC.fields(), ["split"]
    )


FIELD_PROFILE_SQL = f"""
WITH counted AS (
    SELECT split, feature, token, count(*) AS n, {sql.integer("token")} AS number
    FROM {sql.tokens("wide_log", WIDE_SPEC.fields())} GROUP BY split, feature, token
)
SELECT split, feature, sum(n)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (token = ''), 0)::BIGINT AS missing,
    coalesce(sum(n) FILTER (token <> '' AND number IS NULL), 0)::BIGINT AS non_integers,
    min(number) AS min_integer, max(number) AS max_integer,
    count(*) FILTER (token <> '') AS distinct_values,
    first(token ORDER BY n DESC, token DESC) FILTER (token <> '') AS top_value,
    coalesce(max(n) FILTER (token <> ''), 0) AS top_count
FROM counted GROUP BY split, feature"""
