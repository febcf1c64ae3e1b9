"""Readers for space-delimited ad reports with a header row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions.sql import string_literal, aliased_columns
from clickloom.operators.factors import DEFAULT_FACTORS
from clickloom.operators.lookup import join_lookup
from clickloom.operators.reports import parse_reports
from clickloom.sources.files import decoded_path
from clickloom.sources.tables import (
    REPORT_COUNTERS,
    REPORT_DIMENSIONS,
    SCHEMAS,
    is_parquet_table,
)
from clickloom.workspace import checkpoint, materialize

# A report is held out if its file name, excluding extensions, ends in the word "eval" or "test".
HELD_OUT_NAME_PATTERN = r"(?:^|[_-])(?:eval|test)(?:\.|$)"


def read_report_lines(
    spark: SparkSession, path: str, file_glob: str = "*"
) -> DataFrame:
    """Read all reports as ``(file_id, line_no, config_id, split, line)`` rows.

    ``path`` is a Parquet table with this schema, a report file, or a directory tree of report
    files. For report files, ``file_id`` is the file path and ``config_id`` is the parent directory
    name. ``split`` is ``eval`` for names like ``week9_test.tsv`` or ``eval.txt``, and ``train``
    otherwise. Only report files matching ``file_glob`` are read.
    """
    if is_parquet_table(path):
        return spark.read.schema(SCHEMAS["report_lines"]).parquet(path)

    # Large files are read in multiple input splits. Row IDs are consecutive within a split, so
    # line numbers can be derived from the row ID and the line counts of the file's earlier splits.
    # Materialize the IDs because a rescan yields different splits if the executor count changes.
    lines = materialize(
        spark.read.text(
            path, recursiveFileLookup=True, pathGlobFilter=file_glob
        ).selectExpr(
            "_metadata.file_path AS url",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS row_id",
            "value AS line",
        )
    )
    file_name = decoded_path("element_at(split(url, '/'), -1)")
    input_splits = (
        lines.groupBy("url", "split_start")
        .agg(*aliased_columns({"first_id": "min(row_id)", "lines": "count(*)"}))
        .selectExpr(
            "url",
            "split_start",
            "sum(lines) OVER (PARTITION BY url ORDER BY split_start) - lines - first_id AS shift",
            f"{decoded_path('url')} AS file_id",
            f"""{decoded_path("element_at(split(url, '/'), -2)")} AS config_id""",
            f"IF({file_name} RLIKE {string_literal(HELD_OUT_NAME_PATTERN)}, 'eval', 'train') AS split",
        )
    )
    return join_lookup(
        lines, checkpoint(input_splits), ["url", "split_start"]
    ).selectExpr("file_id", "row_id + shift AS line_no", "config_id", "split", "line")


def read_ad_report(spark: SparkSession, path: str) -> DataFrame:
    """Parse each data line into the ten report fields and a ``status`` (``ok`` or error reason)."""
    lines = read_report_lines(spark, path)
    return parse_reports(
        lines, REPORT_COUNTERS, REPORT_DIMENSIONS, required=DEFAULT_FACTORS
    )
