"""Parsing of space-separated report files, each with its own header.

The input is a DataFrame of lines: ``file_id``, ``line_no`` (0 is the header), ``line`` and any file
metadata columns. Headers are joined to the lines, so no single task has to process a whole file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from clickloom.functions.sql import (
    array_of,
    quote_identifier,
    string_literal,
    aliased_columns,
    string_array,
    with_expression_barrier,
    with_expressions,
)
from clickloom.functions.text import DECIMAL_PATTERN, SPACE, parse_integer, split_line
from clickloom.operators.lookup import join_lookup
from clickloom.workspace import checkpoint


def parse_report_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header line with its column ``names`` (null if quoting is malformed)."""
    return with_expression_barrier(
        lines.where("line_no = 0"), "names", split_line("line", SPACE)
    )


def header_position(name_expr: str) -> str:
    """Return SQL for a name's first zero-based index in a header's ``names``, or -1 if absent."""
    return f"CAST(coalesce(array_position(names, {name_expr}), 0) - 1 AS INT)"


def split_data_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Join each data line to its file's layout, split it into ``fields`` and add a ``status``.

    ``layouts`` has one row per readable file, with ``file_id`` and the header's ``width``. Lines of
    other files are marked ``bad_header``, including line 0, so every rejected file is reported.
    """
    joined = join_lookup(lines, layouts, ["file_id"]).where(
        "line_no <> 0 OR width IS NULL"
    )
    status_expr = """CASE
        WHEN width IS NULL THEN 'bad_header'
        WHEN fields IS NULL THEN 'broken_quoting'
        WHEN size(fields) <> width THEN 'bad_field_count'
        ELSE 'ok'
    END"""
    fields_df = with_expression_barrier(joined, "fields", split_line("line", SPACE))
    return with_expressions(fields_df, {"status": status_expr})


def parse_reports(
    lines: DataFrame,
    integers: Sequence[str],
    texts: Sequence[str],
    required: Sequence[str],
) -> DataFrame:
    """Parse the named columns from every data line and add a validation ``status``.

    Empty fields and missing columns become null; text is kept verbatim. A header must contain all
    ``required`` columns, and non-empty integer fields must be valid 64-bit integers. Rejected lines
    are preserved in ``rejected_text``.
    """
    columns = [*integers, *texts]
    layouts = (
        parse_report_headers(lines)
        .where(f"size(array_except({string_array(required)}, names)) = 0")
        .selectExpr(
            "file_id",
            "size(names) AS width",
            f"{array_of(header_position(string_literal(name)) for name in columns)} AS positions",
        )
    )
    field_exprs = {
        name: f"nullif(get(fields, positions[{i}]), '')"
        for i, name in enumerate(columns)
    }
    df = with_expressions(split_data_lines(lines, checkpoint(layouts)), field_exprs)
    integer_array = f"CAST({array_of(parse_integer(quote_identifier(name)) for name in integers)} AS ARRAY<BIGINT>)"
    integer_exprs = {name: f"numbers[{i}]" for i, name in enumerate(integers)}
    has_invalid_integer = " OR ".join(
        f"({quote_identifier(name)} IS NOT NULL AND {expr} IS NULL)"
        for name, expr in integer_exprs.items()
    )
    status_expr = f"IF(status = 'ok' AND ({has_invalid_integer or 'false'}), 'bad_integer', status)"
    df = with_expression_barrier(df, "numbers", integer_array)
    return with_expressions(df, {"status": status_expr, **integer_exprs}).selectExpr(
        *map(quote_identifier, [*lines.drop("line").columns, "status", *columns]),
        "IF(status = 'ok', NULL, line) AS rejected_text",
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type per file and column: ``empty``, ``long``, ``double`` or ``string``.

    Inference uses every valid line of the file except repeated headers.
    """
    headers = parse_report_headers(lines).where("names IS NOT NULL")
    layouts = headers.selectExpr("file_id", "size(names) AS width", "line AS header")
    type_names = ("empty", "long", "double", "string")
    type_index_expr = f"""CASE
        WHEN value = '' THEN 0
        WHEN {parse_integer("value")} IS NOT NULL THEN 1
        WHEN value RLIKE {string_literal(DECIMAL_PATTERN)} THEN 2
        ELSE 3
    END"""
    column_stats = (
        split_data_lines(lines, layouts)
        .where("status = 'ok' AND line <> header")
        .selectExpr("file_id", "posexplode(fields) AS (column_position, value)")
        .groupBy("file_id", "column_position")
        .agg(
            *aliased_columns(
                {
                    "type_number": f"max({type_index_expr})",
                    "filled_values": "count_if(value <> '')",
                    "empty_values": "count_if(value = '')",
                }
            )
        )
    )
    return (
        headers.selectExpr(
            "file_id", "posexplode(names) AS (column_position, column_name)"
        )
        .join(column_stats, ["file_id", "column_position"], "left")
        .selectExpr(
            "file_id",
            "column_position",
            "column_name",
            f"{string_array(type_names)}[coalesce(type_number, 0)] AS inferred_type",
            "coalesce(filled_values, 0) AS filled_values",
            "coalesce(empty_values, 0) AS empty_values",
        )
    )
