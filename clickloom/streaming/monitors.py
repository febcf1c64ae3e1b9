"""Streaming aggregations that monitor model and vocabulary drift.

The aggregates are stored in Spark's checkpointed state. Each micro-batch upserts the changed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.numeric import summed_log_loss
from clickloom.functions.sql import (
    array_of,
    quote_identifier,
    string_literal,
    aliased_columns,
)
from clickloom.functions.text import is_non_empty
from clickloom.operators.scoring import Model
from clickloom.operators.vocabulary import Transform, aggregate_tokens
from clickloom.spec import id_column
from clickloom.streaming.sinks import StreamTable, start_upserts
from clickloom.workspace import get_target_parallelism

# State keyed by time has only a few rows per day, regardless of traffic volume.
TIME_STATE_PARTITIONS = 2

HOURLY_QUALITY = StreamTable(
    "hourly_quality",
    "log_date DATE, log_hour INT, examples BIGINT, positives BIGINT, expected_positives DOUBLE, "
    "log_loss DOUBLE",
    keys=("log_date", "log_hour"),
)
NEW_TOKENS = StreamTable(
    "new_tokens",
    "feature STRING, token STRING, token_count BIGINT, positives BIGINT, first_date DATE",
    keys=("feature", "token"),
)
UNKNOWN_RATES = StreamTable(
    "unknown_rates",
    "start_date DATE, start_hour INT, feature STRING, examples BIGINT, missing BIGINT, "
    "unknown_tokens BIGINT, unknown_rate DOUBLE",
    keys=("start_date", "start_hour", "feature"),
)


def start_hourly_quality_monitor(
    df: DataFrame, model: Model, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Track log loss and expected versus observed clicks per event hour in ``HOURLY_QUALITY``."""
    label = quote_identifier(model.spec.label)
    agg_exprs = {
        "examples": "count(*)",
        "positives": f"sum({label})",
        "expected_positives": "sum(probability)",
        "log_loss": f"avg({summed_log_loss('logit', label, '1')})",
    }
    hourly_metrics_df = (
        model.score(df.where(f"{label} IN (0, 1) AND logged_at IS NOT NULL"))
        .groupBy(
            *aliased_columns(
                {"log_date": "to_date(logged_at)", "log_hour": "hour(logged_at)"}
            )
        )
        .agg(*aliased_columns(agg_exprs))
    )
    return start_upserts(
        hourly_metrics_df, HOURLY_QUALITY, output_dir, interval, TIME_STATE_PARTITIONS
    )


def start_new_token_monitor(
    df: DataFrame,
    transform: Transform,
    output_dir: str,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Track out-of-vocabulary tokens that reach the frequency threshold in ``NEW_TOKENS``.

    Counts never expire. The number of state partitions (one per core by default) is fixed when the
    query first starts.
    """
    spec = transform.spec
    label = quote_identifier(spec.label)
    agg_exprs = {
        "token_count": "count(*)",
        "positives": f"count_if({label} = 1)",
        "first_date": "to_date(min(logged_at))",
    }
    frequent_tokens_df = aggregate_tokens(
        df.where(f"{label} IS NOT NULL"), spec.categoricals, agg_exprs
    ).where(f"token_count >= {spec.frequency_threshold}")
    # Aggregation leaves one row per token, so this join has no hot keys.
    new_tokens_df = frequent_tokens_df.join(
        transform.vocabulary, ["feature", "token"], "left_anti"
    )
    num_partitions = state_partitions or get_target_parallelism(df.sparkSession)
    return start_upserts(
        new_tokens_df, NEW_TOKENS, output_dir, interval, num_partitions
    )


def start_unknown_token_rate_monitor(
    df: DataFrame,
    transform: Transform,
    output_dir: str,
    interval: str | None = None,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
) -> StreamingQuery:
    """Track each feature's out-of-vocabulary rate over sliding windows in ``UNKNOWN_RATES``."""

    def build_coverage_expr(feature: str) -> str:
        has_value_expr = is_non_empty(quote_identifier(feature))
        return f"""named_struct(
            'feature', {string_literal(feature)},
            'missing', count_if(NOT {has_value_expr}),
            'unknown_tokens', count_if({has_value_expr} AND {quote_identifier(id_column(feature))} IS NULL)
        )"""

    agg_exprs = {
        "examples": "count(*)",
        "features": array_of(map(build_coverage_expr, transform.spec.categoricals)),
    }
    rates_df = (
        transform.look_up(df.where("logged_at IS NOT NULL"))
        .groupBy(
            *aliased_columns(
                {
                    "span": f"window(logged_at, {string_literal(window_duration)}, {string_literal(slide_duration)})"
                }
            )
        )
        .agg(*aliased_columns(agg_exprs))
        .selectExpr(
            "to_date(span.start) AS start_date",
            "hour(span.start) AS start_hour",
            "examples",
            "inline(features)",
        )
        .selectExpr("*", "unknown_tokens / examples AS unknown_rate")
    )
    return start_upserts(
        rates_df, UNKNOWN_RATES, output_dir, interval, TIME_STATE_PARTITIONS
    )
