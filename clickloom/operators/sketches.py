"""Approximate statistics from mergeable sketches.

Each estimate scans the data once and shuffles only fixed-size summaries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import takewhile

from pyspark.sql import DataFrame

from clickloom.functions.numeric import geometric_boundaries
from clickloom.functions.sql import (
    array_of,
    quote_identifier,
    string_literal,
    aliased_columns,
)
from clickloom.operators.profiling import append_null_row
from clickloom.operators.vocabulary import with_feature_names

# 2 ** 14 registers give distinct counts a standard error of 0.8%.
HLL_BITS = 14
# A KLL quantile sketch of this size has a rank error below 0.1%.
KLL_SIZE = 4096
MERGE_BUCKETS = 512


def build_feature_sketches(
    rows: DataFrame,
    sketch_exprs: Sequence[Mapping[str, str]],
    merge_exprs: Mapping[str, str],
) -> DataFrame:
    """Return one row of merged sketches per entry of ``sketch_exprs``, indexed by ``feature_no``.

    Partial sketches are merged in two stages, so no single task receives one from every partition.
    """
    structs = (
        f"named_struct({', '.join(f'{string_literal(name)}, {sql}' for name, sql in entry.items())})"
        for entry in sketch_exprs
    )
    return (
        rows.selectExpr("*", f"pmod(spark_partition_id(), {MERGE_BUCKETS}) AS _lane")
        .groupBy("_lane")
        .agg(*aliased_columns({"sketches": array_of(structs)}))
        .selectExpr("posexplode(sketches) AS (feature_no, entry)")
        .select("feature_no", "entry.*")
        .groupBy("feature_no")
        .agg(*aliased_columns(merge_exprs))
    )


def distinct_count(sketch: str, other_sketch: str | None = None) -> str:
    """Return SQL for the estimated cardinality of a union of HLL sketches.

    Unioning a sketch with itself forces the estimate to use only its registers, so the result does
    not depend on row order or duplicates.
    """
    union = f"hll_union_agg({sketch})"
    if other_sketch:
        union = f"hll_union({union}, hll_union_agg({other_sketch}))"
    return f"hll_sketch_estimate(hll_union({union}, {union}))"


def approx_distinct_tokens(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate distinct tokens per column in train, eval and overall; ``filled_rows`` is exact."""

    def build_sketch_exprs(column: str) -> dict[str, str]:
        aggregates = {"filled_rows": f"count_if({column} <> '')"}
        for split in ("train", "eval"):
            token_in_split = f"IF(split = '{split}' AND {column} <> '', {column}, NULL)"
            aggregates[split] = f"hll_sketch_agg({token_in_split}, {HLL_BITS})"
        return aggregates

    estimates = build_feature_sketches(
        append_null_row(rows.where("split IN ('train', 'eval')")),
        [build_sketch_exprs(quote_identifier(name)) for name in columns],
        {
            "filled_rows": "sum(filled_rows)",
            "train_tokens": distinct_count("train"),
            "eval_tokens": distinct_count("eval"),
            "all_tokens": distinct_count("train", "eval"),
        },
    )
    return with_feature_names(estimates, columns)


def approx_frequent_tokens(
    rows: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Find the tokens that occur in at least a ``min_support`` fraction of ``total_rows``.

    Tokens below half that frequency are never returned. The error in ``estimated_count`` is less
    than ``min_support * total_rows / 4``, regardless of row order.
    """
    max_items_tracked = math.ceil(30 / min_support)
    top_k = math.ceil(2 / min_support) + 1

    def build_sketch_exprs(column: str) -> dict[str, str]:
        counts_expr = (
            f"approx_top_k_accumulate(nullif({column}, ''), {max_items_tracked})"
        )
        return {"counts": counts_expr, "total_rows": "count(*)"}

    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(counts, {max_items_tracked}), {top_k})"
    frequent_tokens = (
        build_feature_sketches(
            rows,
            [build_sketch_exprs(quote_identifier(name)) for name in columns],
            {"top": top_k_expr, "total_rows": "sum(total_rows)"},
        )
        .selectExpr(
            "feature_no", "inline(top) AS (token, estimated_count)", "total_rows"
        )
        .where(
            f"token IS NOT NULL AND estimated_count >= {0.75 * min_support}D * total_rows"
        )
    )
    return with_feature_names(frequent_tokens, columns)


def approx_integer_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate quantiles of integer columns and count the bucket boundaries at or below each.

    Every estimate is a value that occurs in the data.
    """
    merged = build_feature_sketches(
        rows,
        [
            {
                "value_count": f"count({quote_identifier(name)})",
                "sketch": f"kll_sketch_agg_bigint({quote_identifier(name)}, {KLL_SIZE})",
            }
            for name in columns
        ],
        {
            "value_count": "sum(value_count)",
            "sketch": f"kll_merge_agg_bigint(sketch, {KLL_SIZE})",
        },
    )
    quantiles = array_of(
        f"struct({int(percentile)}, kll_sketch_get_quantile_bigint(sketch, {percentile / 100}D))"
        for percentile in percentiles
    )
    # For an integer x, x >= boundary is equivalent to x >= ceil(boundary), which avoids floats.
    ceilings = takewhile(
        lambda value: value < 2**63, map(math.ceil, geometric_boundaries(128))
    )
    boundaries = array_of(f"{ceiling}L" for ceiling in ceilings)
    return (
        with_feature_names(merged.where("value_count > 0"), columns)
        .selectExpr(
            "feature",
            "value_count",
            f"inline({quantiles}) AS (percent_point, estimate)",
        )
        .selectExpr(
            "feature",
            "percent_point",
            "value_count",
            "estimate",
            f"size(filter({boundaries}, boundary -> boundary <= estimate)) AS boundaries_below",
        )
    )
