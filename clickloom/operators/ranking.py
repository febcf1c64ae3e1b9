"""Ranks and prefix sums within arbitrarily large groups.

A window partition runs in a single task. To avoid that bottleneck, the rows are split into ordered
slices. Prefix sums are computed per slice and then offset by the totals of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.sql import quote_identifier, aliased_columns, with_expressions
from clickloom.workspace import checkpoint


def with_prefix_sums(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    value_exprs: Mapping[str, str],
) -> DataFrame:
    """Add an exclusive prefix sum within each group for every named SQL expression.

    The expression ``1`` gives a zero-based rank. The ordering must have no ties within a group.
    Slices come from range partitioning, which samples the data. A checkpoint keeps them stable,
    since recomputation would resample; it also makes the result cheap to reuse.
    """
    sliced = df.repartitionByRange(*by, *order_by).selectExpr(
        "*", "spark_partition_id() AS _slice"
    )
    local_sums = checkpoint(
        _with_local_prefix_sums(sliced, ["_slice", *by], order_by, value_exprs)
    )
    if local_sums.where("_slice > 0").isEmpty():
        return local_sums.drop("_slice")
    # Only a slice's first group can start in an earlier slice, so the broadcast has at most one
    # row per slice.
    offsets = F.broadcast(_compute_slice_offsets(local_sums, by, "_slice", value_exprs))
    return _add_slice_offsets(local_sums, offsets, by, "_slice", value_exprs).drop(
        "_slice"
    )


def with_sliced_prefix_sums(
    df: DataFrame,
    by: Sequence[str],
    slice_column: str,
    order_by: Sequence[Column | str],
    value_exprs: Mapping[str, str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Like :func:`with_prefix_sums`, for rows that already have a slice number.

    The slice number must be deterministic and increase with the sort order. No sampling or
    checkpoint is needed, and the rows are shuffled once, into ``num_partitions`` if given.
    """
    partitioned = (
        df.repartition(num_partitions, slice_column)
        if num_partitions
        else df.repartition(slice_column)
    )
    local_sums = _with_local_prefix_sums(
        partitioned, [slice_column, *by], order_by, value_exprs
    )
    return _add_slice_offsets(
        local_sums,
        _compute_slice_offsets(df, by, slice_column, value_exprs),
        by,
        slice_column,
        value_exprs,
    )


def _with_local_prefix_sums(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    value_exprs: Mapping[str, str],
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns(
        {
            name: F.expr(f"sum({expr})").over(running_window) - F.expr(expr)
            for name, expr in value_exprs.items()
        }
    )


def _compute_slice_offsets(
    df: DataFrame, by: Sequence[str], slice_column: str, value_exprs: Mapping[str, str]
) -> DataFrame:
    """Return the totals of the preceding slices for every slice of a group except the first."""
    sum_exprs = {name: f"sum({expr})" for name, expr in value_exprs.items()}
    offset_exprs = {name: quote_identifier(name) for name in value_exprs} | {
        "_earlier_slices": "1"
    }
    slice_totals = df.groupBy(*by, slice_column).agg(*aliased_columns(sum_exprs))
    offsets = (
        _with_local_prefix_sums(slice_totals, by, [slice_column], offset_exprs)
        .where("_earlier_slices > 0")
        .drop("_earlier_slices")
    )
    return offsets.toDF(*map(_offset_column_name, offsets.columns))


def _add_slice_offsets(
    df: DataFrame,
    offsets: DataFrame,
    by: Sequence[str],
    slice_column: str,
    value_exprs: Mapping[str, str],
) -> DataFrame:
    def offset_col(name: str) -> str:
        return quote_identifier(_offset_column_name(name))

    # Writing null-safe equality this way keeps the slice as the only join key, which avoids
    # shuffling the rows again.
    group_conditions = (
        f"coalesce({quote_identifier(key)} = {offset_col(key)}, {quote_identifier(key)} IS NULL AND {offset_col(key)} IS NULL)"
        for key in by
    )
    join_condition = " AND ".join(
        [
            f"{quote_identifier(slice_column)} = {offset_col(slice_column)}",
            *group_conditions,
        ]
    )
    total_exprs = {
        name: f"{quote_identifier(name)} + coalesce({offset_col(name)}, 0)"
        for name in value_exprs
    }
    joined = df.join(offsets, F.expr(join_condition), "left")
    return with_expressions(joined, total_exprs).drop(*offsets.columns)


def _offset_column_name(name: str) -> str:
    return f"_carried_{name}"
