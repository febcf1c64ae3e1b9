"""Convert ad report rows with conversion counts into labeled examples."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame

from clickloom.functions.sql import quote_identifier, aliased_columns, with_expressions
from clickloom.operators.repetition import repeat_rows
from clickloom.spec import DEFAULT_SPEC, FeatureSpec

# Maps each column of the default click log to its source column in the report.
CLICK_LOG_SOURCES = MappingProxyType(
    {
        "clicked": "conversions",
        "int_feature_1": "impressions",
        "categorical_feature_2": "zone_id",
        "categorical_feature_3": "geo",
    }
)


def expanded_row_count(count_expr: str = "conversions", extra_copy: bool = True) -> str:
    """Return SQL for the number of rows :func:`expand_conversions` produces per input row."""
    return f"IF({count_expr} > 1, {count_expr} + {int(extra_copy)}, 1L)"


def conversion_label(count_expr: str = "conversions") -> str:
    """Return SQL for the label of an expanded row: the conversion count capped at 1."""
    return f"IF({count_expr} > 1, 1, {count_expr})"


def expand_conversions(
    report_df: DataFrame, count_column: str = "conversions", extra_copy: bool = True
) -> DataFrame:
    """Explode multi-conversion rows into single-conversion rows, numbered by ``copy_no``.

    A row with n > 1 conversions produces n + 1 rows (the original plus n copies), or n rows if
    ``extra_copy`` is false. All other rows pass through unchanged. Only rows with a very large
    count are shuffled, in chunks, to distribute their expansion across tasks.
    """
    count_expr = quote_identifier(count_column)
    expanded_df = repeat_rows(report_df, expanded_row_count(count_expr, extra_copy))
    return with_expressions(expanded_df, {count_column: conversion_label(count_expr)})


def report_to_click_log(
    report_df: DataFrame,
    keep: Sequence[str] = (),
    source_columns: Mapping[str, str] = CLICK_LOG_SOURCES,
    spec: FeatureSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Select and rename report columns to match the click log schema; empty tokens become null."""
    exprs = {name: quote_identifier(source_columns[name]) for name in spec.fields()}
    exprs |= {
        name: f"nullif(CAST({exprs[name]} AS STRING), '')" for name in spec.categoricals
    }
    return report_df.select(*keep, *aliased_columns(exprs))


def build_labeled_examples(report_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert a report to the default click log schema, with one row per example."""
    click_log_df = report_to_click_log(report_df, keep)
    return expand_conversions(click_log_df, DEFAULT_SPEC.label).drop("copy_no")


def weight_conversions(df: DataFrame, count_column: str) -> DataFrame:
    """Like :func:`expand_conversions`, but add a ``copies`` weight instead of repeating rows."""
    count_expr = quote_identifier(count_column)
    return with_expressions(
        df,
        {
            "copies": expanded_row_count(count_expr),
            count_column: conversion_label(count_expr),
        },
    )


def compute_expansion_label_bias(report_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's positive rate with and without the extra copy."""
    agg_exprs = {
        "report_rows": "count(*)",
        "negatives": "count_if(conversions = 0)",
        "multi_rows": "count_if(conversions > 1)",
        "total_conversions": "sum(conversions)",
        "expanded_positives": "sum(conversions) + count_if(conversions > 1)",
    }
    return (
        report_df.where("conversions >= 0")
        .groupBy(*by)
        .agg(*aliased_columns(agg_exprs))
        .selectExpr(
            "*",
            "expanded_positives / (expanded_positives + negatives) AS expanded_rate",
            "total_conversions / (total_conversions + negatives) AS plain_rate",
        )
    )
