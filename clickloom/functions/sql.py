"""Helpers for safely building and applying Spark SQL expression strings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Whole-stage codegen emits one Java method for a chain of operators, and the JVM does not JIT-compile
# methods over 8,000 bytes. Above this column count, splitting the work is several times faster.
COLUMNS_PER_METHOD = 9


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Escape a string as a SQL literal, preventing Spark's ``${variable}`` substitution."""
    return (
        "'" + text.replace("\\", r"\\").replace("'", r"\'").replace("${", r"$\{") + "'"
    )


def array_of(items: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(items)})"


def string_array(values: Iterable[str]) -> str:
    """Build a SQL array of string literals."""
    return f"CAST({array_of(map(string_literal, values))} AS ARRAY<STRING>)"


def aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Return one column per expression, aliased to its key."""
    return [
        F.expr(f"{expr} AS {quote_identifier(name)}")
        for name, expr in expressions.items()
    ]


def with_expressions(rows: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns in a single projection."""
    if not expressions:
        return rows
    return rows.withColumns({name: F.expr(expr) for name, expr in expressions.items()})


def with_expression_barrier(rows: DataFrame, name: str, expr: str) -> DataFrame:
    """Add a column that is evaluated once per row, even if downstream filters reference it.

    Predicate pushdown inlines a projected expression into every predicate that references it, but
    does not inline generator output.
    """
    projected_df = rows.selectExpr("*", f"{expr} AS _costly")
    return projected_df.selectExpr(
        "* EXCEPT (_costly)", f"explode(array(_costly)) AS {quote_identifier(name)}"
    )


def split_codegen_stage(rows: DataFrame, num_columns: int) -> DataFrame:
    """Insert a whole-stage codegen boundary if ``num_columns`` exceeds ``COLUMNS_PER_METHOD``.

    This preserves the existing partitions and does not trigger a shuffle.
    """
    return rows.coalesce(2**31 - 1) if num_columns > COLUMNS_PER_METHOD else rows
