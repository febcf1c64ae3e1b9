"""Estimate the cardinality of candidate feature crosses with Spark's HyperLogLog sketches."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from clickloom.functions.sql import quote_identifier, string_array
from clickloom.operators.profiling import append_null_row
from clickloom.operators.sketches import (
    HLL_BITS,
    distinct_count,
    build_feature_sketches,
)


def estimate_cross_cardinalities(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate the number of ``distinct_pairs`` of tokens for each pair of columns.

    ``filled_rows`` is the exact number of rows in which both tokens are present.
    """
    # Hash each token once, salted with its column index, so XORing two hashes distinguishes pairs.
    hashes_df = rows.selectExpr(
        *(
            f"IF({quote_identifier(name)} <> '', xxhash64({index}, {quote_identifier(name)}), NULL) AS {quote_identifier(name)}"
            for index, name in enumerate(columns)
        )
    )
    column_pairs = list(combinations(columns, 2))
    pair_hashes = (
        f"{quote_identifier(a)} ^ {quote_identifier(b)}" for a, b in column_pairs
    )
    estimates_df = build_feature_sketches(
        append_null_row(hashes_df),
        [
            {
                "filled": f"count({expr})",
                "sketch": f"hll_sketch_agg({expr}, {HLL_BITS})",
            }
            for expr in pair_hashes
        ],
        {"filled_rows": "sum(filled)", "distinct_pairs": distinct_count("sketch")},
    )
    return estimates_df.selectExpr(
        f"{string_array(a for a, _ in column_pairs)}[feature_no] AS feature_a",
        f"{string_array(b for _, b in column_pairs)}[feature_no] AS feature_b",
        "filled_rows",
        "distinct_pairs",
    )
