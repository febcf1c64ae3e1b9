"""Partition directory names for column values of any length.

File systems limit names to 255 bytes, and escaping can triple a value's length. A value that might
not fit is replaced by its digest, and the original is saved in a lookup table next to the partitions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame

from clickloom.functions.sql import array_of, quote_identifier, with_expressions
from clickloom.operators.lookup import join_lookup
from clickloom.sources import files

LONG_NAMES_TABLE = "_long_names"
# Digests are longer than this limit, so they never collide with unhashed values.
MAX_NAME_BYTES = 80


def shorten_name(value: str) -> str:
    """Return the unescaped partition value, replaced by its digest if it is too long."""
    data = value.encode()
    return (
        f"sha384_{hashlib.sha384(data).hexdigest()}"
        if len(data) > MAX_NAME_BYTES
        else value
    )


def has_long_name(columns: Sequence[str]) -> str:
    """Return a SQL predicate that checks whether any of the columns exceeds ``MAX_NAME_BYTES``."""
    return (
        " OR ".join(
            f"octet_length({quote_identifier(c)}) > {MAX_NAME_BYTES}" for c in columns
        )
        or "false"
    )


def shorten_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Apply the SQL equivalent of :func:`shorten_name` to the given columns."""

    def build_short_name_expr(column: str) -> str:
        string_expr = f"CAST({quote_identifier(column)} AS STRING)"
        return f"IF({has_long_name([column])}, concat('sha384_', sha2({string_expr}, 384)), {string_expr})"

    return with_expressions(
        df, {column: build_short_name_expr(column) for column in columns}
    )


def save_long_names(df: DataFrame, columns: Sequence[str], base_dir: str) -> None:
    """Append the columns' distinct long values to the lookup table under ``base_dir``."""
    values_df = df.selectExpr(
        f"explode({array_of(map(quote_identifier, columns))}) AS name"
    )
    long_names_df = values_df.where(has_long_name(["name"])).distinct()
    long_names_df.write.mode("append").parquet(f"{base_dir}/{LONG_NAMES_TABLE}")


def restore_names(df: DataFrame, columns: Sequence[str], base_dir: str) -> DataFrame:
    """Reverse :func:`shorten_names` for rows read from ``base_dir``."""
    spark = df.sparkSession
    table_path = f"{base_dir}/{LONG_NAMES_TABLE}"
    if not columns or not files.exists(spark, table_path):
        return df
    long_names_df = spark.read.schema("name STRING").parquet(table_path).distinct()
    for column in columns:
        lookup_df = shorten_names(
            long_names_df.select("name", "name").toDF(column, "_long"), [column]
        )
        restore_exprs = {column: f"coalesce(_long, {quote_identifier(column)})"}
        df = with_expressions(
            join_lookup(df, lookup_df, [column]), restore_exprs
        ).selectExpr(*map(quote_identifier, df.columns))
    return df
