"""Strict parsing and formatting of delimited lines, numbers, JSON and base64.

Spark's CSV reader and casts are permissive: they trim whitespace, accept stray quotes and read
``2.0`` as a number. These expressions return null instead, so jobs can report a rejection reason.
"""

from __future__ import annotations

from collections.abc import Iterable

from clickloom.functions.sql import COLUMNS_PER_METHOD, array_of, string_literal

TAB = "\t"
SPACE = " "

INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z"
BASE64_PATTERN = r"\A[A-Za-z0-9+/]*+={0,2}\z"
QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'

_STRICT_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"


def is_non_empty(text: str) -> str:
    """Check whether the text is neither null nor empty."""
    return f"coalesce({text} <> '', false)"


def parse_integer(text: str) -> str:
    """Parse optionally signed ASCII digits as a BIGINT, returning null if invalid or out of range."""
    return f"IF({text} RLIKE {string_literal(INTEGER_PATTERN)}, try_cast({text} AS BIGINT), NULL)"


def parse_decimal(text: str) -> str:
    """Parse a DOUBLE with an optional sign, fraction and exponent, returning null if invalid."""
    return f"IF({text} RLIKE {string_literal(DECIMAL_PATTERN)}, try_cast({text} AS DOUBLE), NULL)"


def split_line(line: str, separator: str) -> str:
    """Split a line into unquoted fields, returning null if its quoting is malformed.

    A field that starts with a quote must end with the closing quote. Nearly all lines contain no
    quotes and take a fast path that skips the quoted-field regexes.
    """
    delimiter = separator if separator in (TAB, SPACE) else f"\\x{{{ord(separator):x}}}"
    field_pattern = (
        f'({QUOTED_FIELD_PATTERN}|[^"{delimiter}][^{delimiter}]*+|){delimiter}'
    )
    line_pattern = rf"\A(?:{field_pattern})*+\z"
    terminated_line = f"concat({line}, {string_literal(separator)})"
    unquoted_field = """replace(substring(field, 2, length(field) - 2), '""', '"')"""
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, {string_literal(delimiter)}, -1)
        WHEN {terminated_line} RLIKE {string_literal(line_pattern)} THEN transform(
            regexp_extract_all({terminated_line}, {string_literal(field_pattern)}, 1),
            field -> IF(startswith(field, '"'), {unquoted_field}, field))
    END"""


def split_records(content: str) -> str:
    """Split the contents of a TSV file into records, preserving newlines inside quoted fields."""
    field_pattern = rf"(?:{QUOTED_FIELD_PATTERN}(?=\t|\r?\n|\z)|[^\t\n]*+)"
    record_pattern = rf"(?!\z)({field_pattern}(?:\t{field_pattern})*+)(?:\n|\z)"
    return f"regexp_extract_all({content}, {string_literal(record_pattern)}, 1)"


def is_multiline_record(record: str) -> str:
    """Check whether a record has valid quoting and contains newlines, all inside quoted fields."""
    field_pattern = rf'(?:{QUOTED_FIELD_PATTERN}|[^"\t\n][^\t\n]*+|)'
    record_pattern = string_literal(
        rf"\A{field_pattern}(?:\t{field_pattern}(?=\t|\z))*+\z"
    )
    return rf"coalesce(contains({record}, '\n') AND {record} RLIKE {record_pattern}, false)"


def opens_quote(line: str) -> str:
    """Check whether an otherwise valid TSV line ends in an unterminated quoted field."""
    pattern = rf'\A(?:(?:{QUOTED_FIELD_PATTERN}|[^"\t][^\t]*+|)\t)*+"(?:[^"]++|"")*+\z'
    return f"""(contains({line}, '"') AND {line} RLIKE {string_literal(pattern)})"""


def closes_quote(line: str) -> str:
    """Check whether a line validly closes an open quoted field; null if it has no unescaped quote."""
    content_pattern = r'\A(?:[^"]++|"")*+'
    closing_pattern = string_literal(content_pattern + r'"(?:\t|\r?\z)')
    continuation_pattern = string_literal(content_pattern + r"\z")
    return (
        f"IF({line} RLIKE {continuation_pattern}, NULL, {line} RLIKE {closing_pattern})"
    )


def quote_field(text: str) -> str:
    """Format text as a TSV field, quoting only when needed. Null becomes an empty string."""
    needs_quoting = " OR ".join(
        f"contains({text}, {string_literal(char)})" for char in '\t"\n\r'
    )
    return f"""IF({needs_quoting}, concat('"', replace({text}, '"', '""'), '"'), coalesce({text}, ''))"""


def join_line(values: Iterable[str]) -> str:
    """Format the values as a single TSV line."""
    string_exprs = [f"CAST({value} AS STRING)" for value in values]
    if len(string_exprs) <= COLUMNS_PER_METHOD:
        return f"concat_ws({string_literal(TAB)}, {', '.join(map(quote_field, string_exprs))})"
    return f"concat_ws({string_literal(TAB)}, transform({array_of(string_exprs)}, text -> {quote_field('text')}))"


def json_member(document: str, key: str, data_type: str) -> str:
    """Extract a top-level field, returning null if the document is not a single JSON object.

    ``from_json`` ignores anything after the first value. To detect trailing content, the document
    is parsed as the first element of a two-element array. The second is a sentinel holding the
    document's hash, which the document cannot forge.
    """
    sentinel = f"md5({document})"
    entries = (
        f"""from_json(concat('[', {document}, ',{{"_end":"', {sentinel}, '"}}]'), """
        f"'array<struct<{key}: {data_type}, _end: string>>', {_STRICT_JSON})"
    )
    is_complete = f"size(pair) = 2 AND get(pair, 1)._end = {sentinel}"
    return f"transform(array({entries}), pair -> IF({is_complete}, pair[0].{key}, NULL))[0]"


def variant_text(value: str) -> str:
    """Extract a JSON string from a VARIANT, returning null for any other type."""
    return f"IF(schema_of_variant({value}) = 'STRING', CAST({value} AS STRING), NULL)"


def to_base64(content: str) -> str:
    """Encode as standard padded base64, removing the line breaks Spark adds every 76 characters."""
    return f"replace(base64({content}), '\\r\\n', '')"


def from_base64(text: str) -> str:
    """Decode standard padded base64, returning null if invalid."""
    is_valid = (
        f"length({text}) % 4 = 0 AND {text} RLIKE {string_literal(BASE64_PATTERN)}"
    )
    return f"IF({is_valid}, unbase64({text}), NULL)"
