"""Exact profiling statistics for choosing a log's schema, frequency threshold and id space."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from clickloom.functions.numeric import id_slot
from clickloom.functions.sql import array_of, quote_identifier, aliased_columns
from clickloom.functions.text import parse_integer
from clickloom.operators.features import with_slots
from clickloom.operators.vocabulary import (
    Transform,
    with_feature_names,
    aggregate_tokens,
)
from clickloom.spec import UNKNOWN_ID, FeatureSpec


def append_null_row(rows: DataFrame) -> DataFrame:
    """Append an all-null row so a per-column summary lists every column even for empty input."""
    null_row = rows.sparkSession.range(1, numPartitions=1).drop("id")
    return rows.unionByName(null_row, allowMissingColumns=True)


def profile_fields(
    rows: DataFrame, fields: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Profile each text field's completeness, integer range, cardinality and most frequent value.

    Values are counted first, so each distinct value is parsed only once.
    """
    value_counts = aggregate_tokens(
        rows, fields, {"occurrences": "count(*)"}, by, keep_empty=True
    )
    most_frequent = "max(IF(token <> '', struct(occurrences, token), NULL))"
    agg_exprs = {
        "row_count": "sum(occurrences)",
        "missing": "sum(IF(token = '', occurrences, 0))",
        "non_integers": "sum(IF(token <> '' AND number IS NULL, occurrences, 0))",
        "min_integer": "min(number)",
        "max_integer": "max(number)",
        "distinct_values": "count_if(token <> '')",
        "top_value": f"{most_frequent}.token",
        "top_count": f"coalesce({most_frequent}.occurrences, 0)",
    }
    return (
        value_counts.selectExpr("*", f"{parse_integer('token')} AS number")
        .groupBy(*by, "feature")
        .agg(*aliased_columns(agg_exprs))
    )


def token_counts_by_split(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each token's ``train_count`` and ``eval_count``, treating null as the empty token."""
    count_exprs = {
        f"{split}_count": f"count_if(split = '{split}')" for split in ("train", "eval")
    }
    return aggregate_tokens(rows, columns, count_exprs, keep_empty=True)


def sweep_thresholds(
    rows: DataFrame, spec: FeatureSpec, thresholds: Sequence[int]
) -> DataFrame:
    """Compute vocabulary size and row coverage per categorical feature and threshold."""
    counts = token_counts_by_split(append_null_row(rows), spec.categoricals)

    def build_stats_struct(threshold: int) -> str:
        in_vocab = f"token <> '' AND train_count >= {max(int(threshold), 1)}"
        return f"""named_struct(
            'threshold', {int(threshold)},
            'vocabulary_size', count_if({in_vocab}),
            'overflow_tokens', greatest(count_if({in_vocab}) - {spec.id_space}, 0),
            'train_coverage', try_divide(sum(IF({in_vocab}, train_count, 0)), sum(train_count)),
            'eval_coverage', try_divide(sum(IF({in_vocab}, eval_count, 0)), sum(eval_count))
        )"""

    threshold_stats = counts.groupBy("feature").agg(
        *aliased_columns({"outcomes": array_of(map(build_stats_struct, thresholds))})
    )
    return threshold_stats.selectExpr("feature", "inline(outcomes)")


def feature_click_rates(encoded: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Compute support, click rate and lift per slot; rows with no active slot use slot -1."""
    label = quote_identifier(spec.label)
    slots = array_of(
        f"coalesce({quote_identifier(name)}, {UNKNOWN_ID}L)"
        for name in spec.slot_columns
    )
    counts = (
        with_slots(encoded.where(f"{label} IN (0, 1)"), spec)
        .selectExpr(label, f"posexplode({slots}) AS (feature_no, slot)")
        .groupBy("feature_no", "slot")
        .agg(
            *aliased_columns(
                {"examples": "count(*)", "positives": f"count_if({label} = 1)"}
            )
        )
    )
    # Each window partition is bounded by the feature's number of slots in the spec.
    feature_window = "OVER (PARTITION BY feature)"
    overall_rate = f"sum(positives) {feature_window} / sum(examples) {feature_window}"
    return with_feature_names(counts, spec.features).selectExpr(
        "*",
        "positives / examples AS click_rate",
        f"try_divide(positives / examples, {overall_rate}) AS lift",
    )


def profile_slot_collisions(rows: DataFrame, transform: Transform) -> DataFrame:
    """Return each vocabulary token's row count, and the token and row counts of its slot."""
    spec = transform.spec
    # Nulls are grouped under the empty token but must not count as occurrences of it.
    non_null_count = f"count_if({array_of(f'{quote_identifier(n)} IS NOT NULL' for n in spec.categoricals)}[feature_no])"
    token_counts = aggregate_tokens(
        rows, spec.categoricals, {"token_rows": non_null_count}, keep_empty=True
    )
    # Both sides grow with the data and have unique keys, so neither is broadcast.
    joined = transform.vocabulary.join(
        token_counts.hint("merge"), ["feature", "token"], "left"
    )
    tokens = joined.selectExpr(
        "feature",
        "token",
        "token_index",
        f"{id_slot('token_index', spec.id_space)} AS slot",
        "coalesce(token_rows, 0) AS token_rows",
    )
    # Tokens with a null slot cannot collide, so partition them by token to avoid a skewed window.
    slot_window = "OVER (PARTITION BY feature, slot, IF(slot IS NULL, token, NULL))"
    return tokens.selectExpr(
        "*",
        f"IF(slot IS NULL, NULL, count(*) {slot_window}) AS slot_tokens",
        f"IF(slot IS NULL, NULL, sum(token_rows) {slot_window}) AS slot_rows",
    )
