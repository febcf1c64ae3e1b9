"""Row replication with arbitrarily large repeat counts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickloom.workspace import get_target_parallelism

COPIES_PER_CHUNK = 10_000


def repeat_rows(df: DataFrame, count_expr: str) -> DataFrame:
    """Repeat each row ``count_expr`` times and add a zero-based ``copy_no``.

    ``count_expr`` is a SQL expression that must evaluate to at least 1. Rows are replicated within
    their partition unless the count exceeds ``COPIES_PER_CHUNK``. Those rows are split into chunks
    and repartitioned to spread the work across tasks.
    """
    exceeds_chunk_size = f"{count_expr} > {COPIES_PER_CHUNK}"
    chunks = df.selectExpr("*", "0L AS _first")
    if df.isStreaming or not df.where(exceeds_chunk_size).isEmpty():
        chunk_starts = (
            f"explode(sequence(0L, {count_expr} - 1, {COPIES_PER_CHUNK}L)) AS _first"
        )
        repartitioned = (
            df.where(exceeds_chunk_size)
            .selectExpr("*", chunk_starts)
            .repartition(get_target_parallelism(df.sparkSession))
        )
        chunks = chunks.where(f"NOT {exceeds_chunk_size}").unionByName(repartitioned)
    chunk_end = f"least(_first + {COPIES_PER_CHUNK}, {count_expr}) - 1"
    return chunks.selectExpr(
        "*", f"explode(sequence(_first, {chunk_end})) AS copy_no"
    ).drop("_first")
