"""Jobs that produce the tab-separated click logs used as preprocessing input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from clickloom.functions.sql import (
    array_of,
    string_array,
    with_expression_barrier,
    with_expressions,
)
from clickloom.functions.text import TAB, join_line, quote_field, split_line
from clickloom.operators.conversions import (
    CLICK_LOG_SOURCES,
    conversion_label,
    expand_conversions,
    build_labeled_examples,
)
from clickloom.operators.factors import (
    LABEL_FACTOR,
    group_factors_by_kind,
    parse_configs,
)
from clickloom.operators.lookup import join_lookup
from clickloom.operators.reports import parse_reports
from clickloom.sources.ad_reports import read_report_lines
from clickloom.sources.click_logs import (
    SPLIT_TO_FILE_EXPR,
    format_log_lines,
    read_lines,
    read_log_folders,
    write_lines,
    write_log_folders,
)
from clickloom.sources.quarantine import select_valid_rows, rejected, write_quarantine
from clickloom.sources.tables import REPORT_COUNTERS, REPORT_FIELDS
from clickloom.sources.versions import publish_version
from clickloom.spec import DEFAULT_SPEC
from clickloom.workspace import cached, checkpoint


def prepare_click_logs(spark: SparkSession, reports_path: str, output_root: str) -> str:
    """Convert raw ad reports into labeled train and eval logs for each configuration.

    Each report is parsed using its own header, and rows with multiple conversions are expanded.
    Unreadable files and lines are quarantined. Returns the published folder.
    """
    required_columns = list(CLICK_LOG_SOURCES.values())
    reports = parse_reports(
        read_report_lines(spark, reports_path),
        integers=[name for name in required_columns if name in REPORT_COUNTERS],
        texts=[name for name in required_columns if name not in REPORT_COUNTERS],
        required=required_columns,
    )
    with cached(reports) as rows, publish_version(spark, output_root) as folder:
        write_quarantine(
            rejected(rows, "file_id", "line_no", "config_id", "rejected_text"), folder
        )
        examples = build_labeled_examples(
            select_valid_rows(rows), keep=["config_id", "split"]
        )
        write_log_folders(format_log_lines(examples, DEFAULT_SPEC.fields()), folder)
    return folder


def rewrite_lines(
    lines: DataFrame, positions: Sequence[int] | None = None
) -> DataFrame:
    """Reserialize each ``line`` from its text fields, optionally selecting fields by position.

    Lines are not validated: if the quoting is malformed, quotes are treated as literal text.
    """
    fields_expr = rf"coalesce({split_line('line', TAB)}, split(line, '\t', -1))"
    if positions is None:
        line_expr = (
            rf"concat_ws('\t', transform({fields_expr}, text -> {quote_field('text')}))"
        )
        needs_quoting = r"""contains(line, '"') OR contains(line, '\r')"""
        return with_expressions(
            lines, {"line": f"IF({needs_quoting}, {line_expr}, line)"}
        )
    line_expr = join_line(f"get(fields, {int(position)})" for position in positions)
    lines_with_fields = with_expression_barrier(lines, "fields", fields_expr)
    return with_expressions(lines_with_fields, {"line": line_expr}).drop("fields")


def rewrite_tsv(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    positions: Sequence[int] | None = None,
) -> None:
    """Copy one tab-separated log to a new folder as text, preserving leading zeros."""
    lines = read_lines(spark, source_path, multi_line=True)
    write_lines(rewrite_lines(lines, positions), target_path)


def rewrite_logs(
    spark: SparkSession,
    source_root: str,
    target_root: str,
    positions: Sequence[int] | None = None,
) -> str:
    """Copy all logs under ``source_root`` as text, optionally selecting fields by position."""
    lines = read_log_folders(spark, source_root, multi_line=True)
    with publish_version(spark, target_root) as folder:
        # The input is already partitioned by log, so no repartitioning is needed.
        write_log_folders(rewrite_lines(lines, positions), folder, gather=False)
    return folder


def write_configured_logs(
    report: DataFrame, configs: DataFrame, catalog: DataFrame, output_root: str
) -> str:
    """Write each configuration's logs using the report fields in its factor list.

    Each line contains the label, the integer factors and then the categorical factors. A
    ``columns`` table alongside the logs records each configuration's column names and kinds.
    Report rows without a valid configuration are quarantined.
    """
    label_array = string_array([LABEL_FACTOR])
    config_layouts = checkpoint(
        group_factors_by_kind(
            parse_configs(configs), report_field_catalog(catalog)
        ).selectExpr(
            "config_id",
            "status",
            f"array_distinct(concat({label_array}, integer_factors, categorical_factors)) AS columns",
            f"size(array_union({label_array}, integer_factors)) AS first_categorical",
        )
    )
    field_index_expr = (
        f"CAST(array_position({string_array(REPORT_FIELDS)}, name) - 1 AS INT)"
    )
    field_indices = config_layouts.selectExpr(
        "config_id",
        "status",
        f"transform(columns, name -> {field_index_expr}) AS picks",
    )
    rows = join_lookup(report, field_indices, ["config_id"]).fillna(
        {"status": "missing"}
    )
    kind_expr = """CASE
        WHEN position = 0 THEN 'label' WHEN position < first_categorical THEN 'integer'
        ELSE 'categorical'
    END"""
    column_metadata = (
        select_valid_rows(config_layouts)
        .selectExpr("*", "posexplode(columns) AS (position, name)")
        .selectExpr("config_id", "position", "name", f"{kind_expr} AS kind")
    )
    with publish_version(report.sparkSession, output_root) as folder:
        write_log_folders(_format_configured_lines(select_valid_rows(rows)), folder)
        write_quarantine(rejected(rows, *report.columns), folder)
        column_metadata.write.parquet(f"{folder}/columns")
    return folder


def _format_configured_lines(rows: DataFrame) -> DataFrame:
    """Format the report fields indexed by ``picks`` once per row, then expand conversions."""

    def format_field(name: str) -> str:
        if isinstance(rows.schema[name].dataType, StringType):
            return quote_field(name)
        value_expr = conversion_label(name) if name == LABEL_FACTOR else name
        return f"coalesce(CAST({value_expr} AS STRING), '')"

    # Indexing past the end of `picks` returns null, which concat_ws skips.
    selected_fields_sql = ", ".join(
        f"get(texts, get(picks, {index}))" for index in range(len(REPORT_FIELDS))
    )
    lines = with_expression_barrier(
        rows, "texts", array_of(map(format_field, REPORT_FIELDS))
    ).selectExpr(
        "config_id",
        f"{SPLIT_TO_FILE_EXPR} AS file_name",
        rf"concat_ws('\t', {selected_fields_sql}) AS line",
        LABEL_FACTOR,
    )
    return expand_conversions(lines, LABEL_FACTOR)


def report_field_catalog(catalog: DataFrame) -> DataFrame:
    """Filter the catalog to factors that are fields of the typed ad report."""
    return catalog.where(catalog["factor"].isin(*REPORT_FIELDS))
