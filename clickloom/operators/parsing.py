"""Parse text lines and loosely typed rows into the model's input schema."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickloom.functions.sql import (
    quote_identifier,
    string_literal,
    with_expression_barrier,
    with_expressions,
)
from clickloom.functions.text import (
    TAB,
    is_non_empty,
    join_line,
    parse_decimal,
    parse_integer,
    split_line,
)
from clickloom.spec import MISSING_NUMBER, FeatureSpec


def fill_defaults(rows: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Cast the features to their types, filling null numbers with -1 and null tokens with ''."""
    defaults = (
        (spec.integers, "BIGINT", str(MISSING_NUMBER)),
        (spec.floats, "DOUBLE", str(MISSING_NUMBER)),
        (spec.categoricals, "STRING", "''"),
    )
    return with_expressions(
        rows,
        {
            name: f"coalesce(CAST({quote_identifier(name)} AS {data_type}), {default})"
            for names, data_type, default in defaults
            for name in names
        },
    )


def conform_schema(
    rows: DataFrame, spec: FeatureSpec, labeled: bool = True
) -> DataFrame:
    """Fill defaults and add a ``status``; if ``labeled``, null labels get ``missing_label``."""
    rows = fill_defaults(rows, spec)
    if not labeled:
        return with_expressions(rows, {"status": "'ok'"})
    label = quote_identifier(spec.label)
    return with_expressions(
        rows,
        {
            spec.label: f"CAST({label} AS BIGINT)",
            "status": f"IF({label} IS NULL, 'missing_label', 'ok')",
        },
    )


def parse_text_fields(rows: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Parse the string fields of labelled rows and add a ``status`` as in `parse_log_lines`."""
    return _cast_fields(
        rows, spec, "true", "true", join_line(map(quote_identifier, spec.fields()))
    )


def parse_log_lines(
    lines: DataFrame, spec: FeatureSpec, labeled: bool | str = True
) -> DataFrame:
    """Replace the tab-separated ``line`` with the spec's typed fields; empty numbers become -1.

    ``labeled`` is a boolean or per-row SQL predicate for whether a line starts with the label.
    ``status`` is the first of ``bad_fields``, ``missing_label``, ``bad_integer``, ``bad_float``
    and ``ok`` that applies. A rejected line is kept in ``rejected_text``; its fields are undefined.
    """
    columns_to_drop = ["fields", "line", *([] if labeled else [spec.label])]
    labeled = f"({labeled})"
    feature_offset = f"IF({labeled}, 1, 0)"
    features = spec.fields(labeled=False)
    field_exprs = {spec.label: f"IF({labeled}, get(fields, 0), NULL)"}
    for position, name in enumerate(features):
        field_exprs[name] = f"get(fields, {feature_offset} + {position})"
    split_rows = with_expression_barrier(lines, "fields", split_line("line", TAB))
    field_count_ok = (
        f"coalesce(size(fields) = {feature_offset} + {len(features)}, false)"
    )
    parsed = _cast_fields(
        with_expressions(split_rows, field_exprs), spec, labeled, field_count_ok, "line"
    )
    return parsed.drop(*columns_to_drop)


def _cast_fields(
    rows: DataFrame,
    spec: FeatureSpec,
    labeled: str,
    field_count_ok: str,
    rejected_text: str,
) -> DataFrame:
    # After this step a number is null if and only if its text failed to parse.
    parse_exprs = {spec.label: parse_integer(quote_identifier(spec.label))}
    for names, parse in ((spec.integers, parse_integer), (spec.floats, parse_decimal)):
        for name in names:
            parse_exprs[name] = (
                f"IF({quote_identifier(name)} <> '', {parse(quote_identifier(name))}, {MISSING_NUMBER})"
            )
    struct_fields = ", ".join(
        f"{string_literal(name)}, {sql}" for name, sql in parse_exprs.items()
    )
    rows = with_expression_barrier(rows, "_numbers", f"named_struct({struct_fields})")

    def any_invalid(names: tuple[str, ...]) -> str:
        return (
            " OR ".join(f"_numbers.{quote_identifier(name)} IS NULL" for name in names)
            or "false"
        )

    status = f"""CASE
        WHEN NOT {field_count_ok} THEN 'bad_fields'
        WHEN {labeled} AND NOT {is_non_empty(quote_identifier(spec.label))} THEN 'missing_label'
        WHEN {labeled} AND {any_invalid((spec.label,))} THEN 'bad_integer'
        WHEN {any_invalid(spec.integers)} THEN 'bad_integer'
        WHEN {any_invalid(spec.floats)} THEN 'bad_float'
        ELSE 'ok'
    END"""
    value_exprs = {name: f"_numbers.{quote_identifier(name)}" for name in parse_exprs}
    return with_expressions(
        rows.selectExpr("*", f"{status} AS status"),
        value_exprs | {"rejected_text": f"IF(status = 'ok', NULL, {rejected_text})"},
    ).drop("_numbers")
