"""Column expressions shared across operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.sql import quote_identifier

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW_COLUMN = "_row"


def text_or_empty(column: Column | str = "text") -> Column:
    """Replace nulls in a text column with the empty string."""
    return F.coalesce(column, F.lit(""))


def words(text: Column | str = "text", pattern: str = WORD_PATTERN) -> Column:
    """Extract the words of a text as an ordered array."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(pattern), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def text_digest(text: Column | str = "text") -> Column:
    """Return the 32-byte SHA-256 digest of a text."""
    return F.unhex(F.sha2(text_or_empty(text), 256))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is used inside a lambda."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def number_array(values: Iterable[float], element_type: str) -> Column:
    """Build a non-empty constant array that is a single query plan node regardless of length."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(
        f"ARRAY<{element_type}>"
    )


def pack_rows(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Pack each row into a struct alongside ``columns`` so temporary column names can't collide."""
    return df.select(F.struct("*").alias(ROW_COLUMN), *columns)


def unpack_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Restore rows packed by :func:`pack_rows`, adding or replacing the given columns."""
    replaced = {name.lower() for name in columns}
    fields = [
        name
        for name in df.schema[ROW_COLUMN].dataType.names
        if name.lower() not in replaced
    ]
    return df.select(
        *(f"{ROW_COLUMN}.{quote_identifier(name)}" for name in fields), *columns
    )
