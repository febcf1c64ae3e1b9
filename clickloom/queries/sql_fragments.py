"""DuckDB SQL fragments shared by the reference statements in the query modules."""

from __future__ import annotations

from collections.abc import Sequence

from clickloom.spec import DEFAULT_SPEC, WIDE_SPEC

NEWEST_EXPORT = "(SELECT max(export_id) AS export_id FROM export_weights)"


def integer(expr: str) -> str:
    """Build SQL that parses an optionally signed digit string as BIGINT, or null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END"


def fields(line: str, separator: str) -> str:
    """Build SQL that splits a line into unquoted fields, or null if its quoting is malformed."""
    field_pattern = f'("(?:[^"]|"")*"|[^"{separator}][^{separator}]*|){separator}'
    return f"""CASE WHEN regexp_full_match({line} || '{separator}', '(?:{field_pattern})*')
        THEN list_transform(
            regexp_extract_all({line} || '{separator}', '{field_pattern}', 1),
            lambda x: CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END)
        END"""


def tsv_field(expr: str) -> str:
    """Build SQL that formats a value as a TSV field, quoting it if needed."""
    text = f"coalesce(CAST({expr} AS VARCHAR), '')"
    return f"""CASE WHEN regexp_matches({text}, '["\\t\\n\\r]')
        THEN '"' || replace({text}, '"', '""') || '"' ELSE {text} END"""


def bucket(expr: str) -> str:
    """Build SQL that bucketizes an integer using the default boundaries."""
    return (
        f"CASE WHEN {expr} >= 3 THEN 4 WHEN {expr} >= 1 THEN {expr}::INT + 1 ELSE 0 END"
    )


def tokens(relation: str, columns: Sequence[str] = DEFAULT_SPEC.categoricals) -> str:
    """Build a subquery that unpivots columns into ``feature`` (name) and ``token`` (value)."""
    return f"""(SELECT *, unnest({list(columns)}) AS feature,
        unnest([{", ".join(f"coalesce({name}::VARCHAR, '')" for name in columns)}]) AS token
        FROM {relation})"""


def vocabulary(token_relation: str, by: str = "feature", weight: str = "1") -> str:
    """Build a subquery that indexes each group's tokens with count >= 100, most frequent first."""
    return f"""(SELECT {by}, token, sum({weight})::BIGINT AS token_count,
        row_number() OVER (PARTITION BY {by} ORDER BY sum({weight}) DESC, token DESC) - 1
            AS token_index
        FROM {token_relation} WHERE token <> '' GROUP BY {by}, token HAVING sum({weight}) >= 100)"""


def encoded(
    relation: str,
    vocab_relation: str,
    columns: Sequence[str] = DEFAULT_SPEC.categoricals,
    by: str = "",
) -> str:
    """Build a subquery that adds each column's vocabulary index as ``<column>_id`` (-1 if none)."""
    id_exprs = ", ".join(
        f"coalesce(v_{name}.token_index, -1) AS {name}_id" for name in columns
    )
    joins = " ".join(
        f"LEFT JOIN (FROM {vocab_relation} WHERE feature = '{name}' AND token <> '') v_{name}"
        f" ON v_{name}.token = r.{name}"
        + (f" AND v_{name}.{by} = r.{by}" if by else "")
        for name in columns
    )
    return f"(SELECT r.*, {id_exprs} FROM {relation} r {joins})"


def scored(relation: str, exports: str = NEWEST_EXPORT) -> str:
    """Build a subquery that scores each row once per model export.

    Adds the ``export_id``, ``logit`` and ``probability`` columns.
    """
    slots = {"bias": "0", "int_feature_1": bucket("int_feature_1")} | {
        name: f"CASE WHEN {name}_id >= 0 THEN {name}_id % 10000 END"
        for name in DEFAULT_SPEC.categoricals
    }
    joins = " ".join(
        f"LEFT JOIN (FROM export_weights WHERE feature = '{name}') w_{name}"
        f" ON w_{name}.export_id = e.export_id AND w_{name}.slot = {slot}"
        for name, slot in slots.items()
    )
    encoded_relation = encoded(
        f"(FROM {relation}, {exports})", "export_vocabulary", by="export_id"
    )
    logit = " + ".join(f"coalesce(w_{name}.weight, 0)" for name in slots)
    return f"""(SELECT e.*, {logit} AS logit, 1 / (1 + exp(-logit)) AS probability
        FROM {encoded_relation} e {joins})"""


def ranked(scored_relation: str, by: str = "1") -> str:
    """Build a subquery that adds ``midrank``, the rank by logit per group with ties averaged."""
    return f"""(SELECT *, rank() OVER (PARTITION BY {by} ORDER BY logit)
        + (count(*) OVER (PARTITION BY {by}, logit) - 1) / 2 AS midrank FROM {scored_relation})"""


def expanded(relation: str) -> str:
    """Build a subquery that explodes rows with n > 1 conversions into n + 1 rows with one each."""
    return f"""(SELECT * REPLACE (if(conversions > 1, 1, conversions) AS conversions),
        unnest(range(if(conversions > 1, conversions + 1, 1))) AS copy_no
        FROM {relation})"""


# Aggregate expressions over scored rows. ROC_AUC requires the midrank column from ranked().
LOG_LOSS = "avg(ln(1 + exp(CASE WHEN clicked = 1 THEN -logit ELSE logit END)))"
ROC_AUC = """(sum(midrank * clicked) - sum(clicked) * (sum(clicked) + 1) / 2)
    / nullif(sum(clicked) * sum(1 - clicked), 0)"""

TRAIN_ROWS = "(FROM click_log WHERE split = 'train' AND clicked IS NOT NULL)"
HELD_OUT_ROWS = "(FROM click_log WHERE split = 'eval' AND clicked IN (0, 1))"
TRAIN_VOCABULARY = vocabulary(tokens(TRAIN_ROWS))
DEPLOYED_VOCABULARY = f"""(SELECT feature, token, token_index FROM export_vocabulary
    WHERE export_id = {NEWEST_EXPORT})"""

_VALID_COUNTS_PREDICATE = " AND ".join(
    f"(coalesce({name}, '') = '' OR {integer(name)} IS NOT NULL)"
    for name in WIDE_SPEC.integers
)
VALID_WIDE_ROWS = f"(FROM wide_log WHERE {integer('clicked')} IS NOT NULL AND {_VALID_COUNTS_PREDICATE})"

PARSED_LOG_LINES = f"""(
    WITH split_lines AS (
        SELECT *, (file_name <> 'test.tsv')::INT AS shift, {fields("line", "\t")} AS f
        FROM log_lines
    ), checked AS (
        SELECT *, CASE
            WHEN f IS NULL OR len(f) <> 3 + shift THEN 'bad_fields'
            WHEN shift = 1 AND f[1] = '' THEN 'missing_label'
            WHEN shift = 1 AND {integer("f[1]")} IS NULL THEN 'bad_integer'
            WHEN f[1 + shift] <> '' AND {integer("f[1 + shift]")} IS NULL THEN 'bad_integer'
            ELSE 'ok' END AS status
        FROM split_lines
    )
    SELECT line_id, config_id, file_name, status,
        CASE WHEN status = 'ok' AND shift = 1 THEN {integer("f[1]")} END AS clicked,
        CASE WHEN status = 'ok' THEN coalesce({integer("f[1 + shift]")}, -1) END AS int_feature_1,
        CASE WHEN status = 'ok' THEN f[2 + shift] END AS categorical_feature_2,
        CASE WHEN status = 'ok' THEN f[3 + shift] END AS categorical_feature_3
    FROM checked)"""
