"""Queries that convert raw ad reports to labeled click logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import conversions
from clickloom.operators.factors import DEFAULT_FACTORS
from clickloom.operators.reports import infer_column_types
from clickloom.plans import prepare
from clickloom.queries import sql_fragments as sql
from clickloom.sources import ad_reports
from clickloom.sources.click_logs import (
    FILE_TO_SPLIT_EXPR,
    read_log_folders,
    split_text_fields,
)
from clickloom.sources.quarantine import select_valid_rows, rejected, write_quarantine
from clickloom.sources.tables import (
    REPORT_COUNTERS,
    REPORT_DIMENSIONS,
    REPORT_FIELDS,
    read_table,
    get_table_path,
)
from clickloom.spec import DEFAULT_SPEC
from clickloom.workspace import materialize, scratch_folder


def _report_rows_sql(
    int_columns: Sequence[str], string_columns: Sequence[str], required: Sequence[str]
) -> str:
    def field_expr(name: str) -> str:
        return f"nullif(f[list_position(names, '{name}')], '')"

    int_checks = (
        f"({field_expr(n)} IS NULL OR {sql.integer(field_expr(n))} IS NOT NULL)"
        for n in int_columns
    )
    return f"""
    WITH split_lines AS (SELECT *, {sql.fields("line", " ")} AS f FROM report_lines)
    SELECT file_id, line_no, config_id, split,
        {", ".join(f"{sql.integer(field_expr(name))} AS {name}" for name in int_columns)},
        {", ".join(f"{field_expr(name)} AS {name}" for name in string_columns)}
    FROM split_lines
    JOIN (SELECT file_id, f AS names FROM split_lines WHERE line_no = 0) USING (file_id)
    WHERE line_no <> 0 AND list_has_all(names, {list(required)}) AND len(f) = len(names)
        AND {" AND ".join(int_checks)}"""


def read_ad_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all report files into one typed table, quarantining invalid lines."""
    rows = materialize(
        ad_reports.read_ad_report(spark, get_table_path(data_dir, "report_lines"))
    )
    rejected_rows = rejected(rows, "file_id", "line_no", "rejected_text")
    write_quarantine(rejected_rows, scratch_folder(spark, "ad-report"))
    return select_valid_rows(rows)


TYPED_REPORT_SQL = _report_rows_sql(REPORT_COUNTERS, REPORT_DIMENSIONS, DEFAULT_FACTORS)


def infer_report_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each report file to detect schema drift."""
    return infer_column_types(read_table(spark, data_dir, "report_lines"))


COLUMN_TYPES_SQL = f"""
WITH split_lines AS (SELECT *, {sql.fields("line", " ")} AS f FROM report_lines),
headers AS (FROM split_lines WHERE line_no = 0),
names AS (
    SELECT file_id, unnest(range(len(f)))::INT AS column_position, unnest(f) AS column_name
    FROM headers
), cells AS (
    SELECT file_id, unnest(range(len(d.f)))::INT AS column_position, unnest(d.f) AS cell
    FROM split_lines d JOIN headers h USING (file_id)
    WHERE len(d.f) = len(h.f) AND d.line <> h.line
)
SELECT file_id, column_position, column_name,
    CASE WHEN count(nullif(cell, '')) = 0 THEN 'empty'
        WHEN bool_and(cell = '' OR {sql.integer("cell")} IS NOT NULL) THEN 'long'
        WHEN bool_and(regexp_full_match(cell, '([+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?)?'))
            THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(nullif(cell, '')) AS filled_values, count(*) FILTER (cell = '') AS empty_values
FROM names LEFT JOIN cells USING (file_id, column_position)
GROUP BY file_id, column_position, column_name"""


def prepare_click_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw reports to train and eval logs per configuration and read the logs back."""
    logs_dir = prepare.prepare_click_logs(
        spark,
        get_table_path(data_dir, "report_lines"),
        scratch_folder(spark, "click-logs"),
    )
    return split_text_fields(
        read_log_folders(spark, logs_dir), DEFAULT_SPEC.fields()
    ).selectExpr(
        "config_id",
        f"{FILE_TO_SPLIT_EXPR} AS split",
        "CAST(clicked AS BIGINT)",
        "CAST(int_feature_1 AS BIGINT)",
        *DEFAULT_SPEC.categoricals,
    )


_CLICK_LOG_FIELDS = """config_id, split, conversions AS clicked, impressions AS int_feature_1,
    zone_id::VARCHAR AS categorical_feature_2, nullif(geo, '') AS categorical_feature_3"""
_LOG_SOURCES = tuple(conversions.CLICK_LOG_SOURCES.values())
_LOG_SOURCE_ROWS = _report_rows_sql(_LOG_SOURCES[:2], _LOG_SOURCES[2:], _LOG_SOURCES)

PREPARED_LOGS_SQL = (
    f"SELECT {_CLICK_LOG_FIELDS} FROM {sql.expanded(f'({_LOG_SOURCE_ROWS})')}"
)


def report_to_click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the typed report to the click log schema without expanding conversions."""
    report = read_table(spark, data_dir, "ad_report")
    return conversions.report_to_click_log(report, keep=["config_id", "split"])


RENAMED_REPORT_SQL = f"SELECT {_CLICK_LOG_FIELDS} FROM ad_report"


def expand_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode report rows with multiple conversions into single-conversion rows."""
    report = read_table(spark, data_dir, "ad_report").select(
        "config_id", "split", *REPORT_FIELDS
    )
    return conversions.expand_conversions(report)


EXPANDED_REPORT_SQL = f"""
SELECT config_id, split, {", ".join(REPORT_FIELDS)}, copy_no FROM {sql.expanded("ad_report")}"""


def expansion_label_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the extra row from expansion inflates each zone's positive rate."""
    return conversions.compute_expansion_label_bias(
        read_table(spark, data_dir, "ad_report"), ["zone_id"]
    )


LABEL_BIAS_SQL = """
SELECT zone_id, count(*) AS report_rows, count(*) FILTER (conversions = 0) AS negatives,
    count(*) FILTER (conversions > 1) AS multi_rows, sum(conversions)::BIGINT AS total_conversions,
    total_conversions + multi_rows AS expanded_positives,
    expanded_positives / (expanded_positives + negatives) AS expanded_rate,
    total_conversions / (total_conversions + negatives) AS plain_rate
FROM ad_report WHERE conversions >= 0 GROUP BY zone_id"""
