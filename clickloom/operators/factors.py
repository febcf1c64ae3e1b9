"""Look up and parse stored model configurations: JSON documents that list a model's factors."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.sql import (
    string_literal,
    aliased_columns,
    string_array,
    with_expression_barrier,
)
from clickloom.functions.text import json_member, variant_text
from clickloom.operators.lookup import join_lookup
from clickloom.operators.reports import parse_report_headers
from clickloom.workspace import checkpoint

# Factors prepended to every configuration, in order.
DEFAULT_FACTORS = ("impressions", "clicks", "conversions", "revenue")
LABEL_FACTOR = "conversions"
FACTOR_KINDS = ("integer", "float", "categorical")


def select_configs(
    configs_df: DataFrame, ids: Iterable[str] | None = None
) -> DataFrame:
    """Filter configurations by ``ids``, if given. The filter is pushed down to Parquet and JDBC."""
    return (
        configs_df
        if ids is None
        else configs_df.where(F.col("config_id").isin(list(ids)))
    )


def _deduplicate_configs(configs_df: DataFrame) -> DataFrame:
    """Return each id's ``stored_rows`` count and its JSON document, which is null if duplicated."""
    agg_exprs = {
        "stored_rows": "count(*)",
        "config_json": "IF(count(*) = 1, max(config_json), NULL)",
    }
    return configs_df.groupBy("config_id").agg(*aliased_columns(agg_exprs))


def fetch_configs(requested_df: DataFrame, configs_df: DataFrame) -> DataFrame:
    """Look up one row per requested id; ``status`` is ``found``, ``missing`` or ``duplicate``."""
    return requested_df.join(
        _deduplicate_configs(configs_df), "config_id", "left"
    ).selectExpr(
        *requested_df.columns,
        "coalesce(stored_rows, 0) AS stored_rows",
        """CASE coalesce(stored_rows, 0)
            WHEN 0 THEN 'missing' WHEN 1 THEN 'found' ELSE 'duplicate'
        END AS status""",
        "config_json",
    )


def parse_configs(
    configs_df: DataFrame, defaults: Sequence[str] = DEFAULT_FACTORS
) -> DataFrame:
    """Return one parsed row per id, with a ``status`` of ``ok``, ``duplicate`` or ``invalid``.

    For a valid configuration, ``entries`` contains the defaults followed by its factor list, with
    non-string entries rendered as JSON text. ``factors`` replaces those entries with null, since
    they are not factor names.
    """
    entries_expr = json_member("config_json", "factors", "array<string>")
    variants_expr = json_member("config_json", "factors", "array<variant>")
    # Parse the entries' types only if at least one looks like a non-string JSON value.
    needs_type_check = (
        r"exists(listed, entry -> entry RLIKE r'^(?:[-0-9\[{]|true$|false$)')"
    )
    strings_expr = f"transform({variants_expr}, entry -> {variant_text('entry')})"
    names_expr = f"coalesce(IF({needs_type_check}, {strings_expr}, NULL), listed)"
    return with_expression_barrier(
        _deduplicate_configs(configs_df), "listed", entries_expr
    ).selectExpr(
        "config_id",
        """CASE
            WHEN stored_rows > 1 THEN 'duplicate' WHEN listed IS NULL THEN 'invalid' ELSE 'ok'
        END AS status""",
        f"concat({string_array(defaults)}, listed) AS entries",
        f"concat({string_array(defaults)}, {names_expr}) AS factors",
    )


def extract_factors(
    parsed_df: DataFrame, defaults: Sequence[str] = DEFAULT_FACTORS
) -> DataFrame:
    """Explode each valid configuration into one row per entry, with its zero-based position."""
    return parsed_df.selectExpr(
        "config_id", "posexplode(entries) AS (factor_position, factor)"
    ).selectExpr("*", f"factor_position < {len(defaults)} AS is_default")


def _with_kinds(parsed_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Explode factor lists and add an ``is_<kind>`` flag per kind; a factor may have several."""
    flag_exprs = {
        f"is_{kind}": f"bool_or(kind = {string_literal(kind)})" for kind in FACTOR_KINDS
    }
    entries_df = parsed_df.selectExpr(
        "config_id", "status", "posexplode_outer(factors) AS (factor_position, factor)"
    )
    return join_lookup(
        entries_df,
        catalog_df.groupBy("factor").agg(*aliased_columns(flag_exprs)),
        ["factor"],
    )


def classify_factors(parsed_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Return the sorted ``<kind>_positions`` of each configuration's factors.

    The arrays are null unless ``status`` is ``ok``.
    """
    agg_exprs = {
        f"{kind}_positions": "IF(status = 'ok', "
        f"sort_array(collect_list(IF(is_{kind}, factor_position, NULL))), NULL)"
        for kind in FACTOR_KINDS
    }
    return (
        _with_kinds(parsed_df, catalog_df)
        .groupBy("config_id", "status")
        .agg(*aliased_columns(agg_exprs))
    )


def group_factors_by_kind(parsed_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Return each configuration's distinct ``<kind>_factors`` in list order.

    The arrays are empty unless ``status`` is ``ok``.
    """
    agg_exprs = {
        f"{kind}_factors": "array_distinct(sort_array(collect_list("
        f"IF(is_{kind}, struct(factor_position, factor), NULL))).factor)"
        for kind in FACTOR_KINDS
    }
    return (
        _with_kinds(parsed_df, catalog_df)
        .groupBy("config_id", "status")
        .agg(*aliased_columns(agg_exprs))
    )


def check_headers(report_lines_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Compare each report file's header with its configuration's factor list."""
    expected_df = parsed_df.where("status = 'ok'").selectExpr(
        "config_id", "array_compact(factors) AS expected"
    )
    headers_df = parse_report_headers(report_lines_df).selectExpr(
        "file_id", "config_id", f"coalesce(names, {string_array([])}) AS names"
    )
    comparison_df = join_lookup(
        headers_df, checkpoint(expected_df), ["config_id"]
    ).selectExpr(
        "*",
        "array_size(array_except(expected, names)) AS missing_columns",
        "array_size(array_except(names, expected)) AS extra_columns",
    )
    verdict_expr = """CASE
        WHEN expected IS NULL THEN 'no_config'
        WHEN names = expected THEN 'match'
        WHEN missing_columns + extra_columns = 0 THEN 'reordered'
        ELSE 'mismatch'
    END"""
    return comparison_df.selectExpr(
        "file_id",
        "config_id",
        f"{verdict_expr} AS verdict",
        "missing_columns",
        "extra_columns",
    )
