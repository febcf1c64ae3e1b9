"""Model selection jobs that train multiple model variants in parallel."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.sql import (
    array_of,
    quote_identifier,
    string_literal,
    aliased_columns,
    with_expressions,
)
from clickloom.operators.group_training import train_per_group
from clickloom.operators.patterns import count_patterns
from clickloom.operators.scoring import Model
from clickloom.operators.training import DEFAULT_L2
from clickloom.operators.vocabulary import (
    Transform,
    rank_tokens,
    select_group,
    token_counts,
)
from clickloom.sources.exports import export_model
from clickloom.spec import UNKNOWN_ID, FeatureSpec, id_column
from clickloom.workspace import checkpoint, materialize


def l2_regularization_path(
    df: DataFrame, spec: FeatureSpec, l2_values: Sequence[float], model_dir: str
) -> DataFrame:
    """Fit a model for each L2 strength and export the one with the lowest eval log loss."""
    labeled_df = df.where(f"{quote_identifier(spec.label)} IS NOT NULL")
    transform = Transform.fit(labeled_df.where("split = 'train'"), spec)
    l2_array_expr = array_of(f"{float(l2_value)!r}D" for l2_value in set(l2_values))
    patterns_df = count_patterns(transform.encode(labeled_df), spec, ["split"])
    variants_df = patterns_df.selectExpr("*", f"explode({l2_array_expr}) AS l2")
    fit_result = train_per_group(variants_df, spec, ["l2"], l2="l2")
    summary_df = checkpoint(fit_result.summary)
    best_row = (
        summary_df.where("eval_log_loss IS NOT NULL")
        .orderBy("eval_log_loss", "l2")
        .first()
    )
    if best_row:
        weights_df = select_group(fit_result.weights, {"l2": best_row["l2"]})
        export_model(
            Model(transform, weights_df),
            model_dir,
            best_row.asDict(),
            {"path": summary_df},
        )
    return summary_df


def tune_frequency_threshold(
    df: DataFrame, spec: FeatureSpec, thresholds: Sequence[int], l2: float = DEFAULT_L2
) -> DataFrame:
    """Refit vocabularies and model per threshold; return the summary with ``vocabulary_size``.

    Token IDs are assigned in descending frequency order, so a higher threshold's vocabulary is a
    prefix of a lower one's. Rows are counted and encoded once; each threshold is just an ID cutoff.
    """
    thresholds = sorted({int(threshold) for threshold in thresholds})
    labeled_df = df.where(f"{quote_identifier(spec.label)} IS NOT NULL")
    min_threshold_spec = replace(spec, frequency_threshold=thresholds[0])
    transform = Transform.fit(labeled_df.where("split = 'train'"), min_threshold_spec)
    vocabulary_sizes = transform.vocabulary.selectExpr(
        *(
            array_of(
                f"count_if(feature = {string_literal(name)} AND token_count >= {threshold})"
                for threshold in thresholds
            )
            for name in spec.categoricals
        )
    ).first()

    def build_variant_lookup(values: Sequence[int]) -> str:
        return f"{array_of(f'{value}L' for value in values)}[variant]"

    id_columns = [id_column(name) for name in spec.categoricals]
    counts_df = (
        transform.encode(labeled_df)
        .groupBy("split", *spec.encoded_schema().names)
        .count()
    )
    variants_df = with_expressions(
        counts_df.selectExpr(
            "*", f"explode(sequence(0, {len(thresholds) - 1})) AS variant"
        ),
        {
            name: f"IF({quote_identifier(name)} < {build_variant_lookup(sizes)}, {quote_identifier(name)}, {UNKNOWN_ID})"
            for name, sizes in zip(id_columns, vocabulary_sizes)
        },
    )
    patterns_df = count_patterns(variants_df, spec, ["variant", "split"], "count")
    return train_per_group(patterns_df, spec, ["variant"], l2).summary.selectExpr(
        f"CAST({build_variant_lookup(thresholds)} AS INT) AS threshold",
        f"{build_variant_lookup([sum(sizes) for sizes in zip(*vocabulary_sizes)])} AS vocabulary_size",
        "* EXCEPT (variant)",
    )


def backtest_weekly_retraining(
    df: DataFrame, spec: FeatureSpec, l2: float = DEFAULT_L2
) -> DataFrame:
    """Backtest retraining every Monday on previously delivered rows, evaluating on that week.

    The test set is the rows logged that week, excluding any delivered before it. Vocabularies
    are refit weekly. Returns the training summary for each ``week_start`` that has a model.
    """

    def truncate_to_week(timestamp_column: str) -> str:
        return f"date_sub(to_date({timestamp_column}), weekday(to_date({timestamp_column})))"

    delivered_week = truncate_to_week("delivered_at")
    logged_week = truncate_to_week("logged_at")
    week_exprs = {
        "delivered_week": delivered_week,
        "test_week": f"IF({logged_week} <= {delivered_week}, {logged_week}, NULL)",
    }
    history_df = materialize(
        df.where(f"{quote_identifier(spec.label)} IN (0, 1)")
        .groupBy(*aliased_columns(week_exprs), *spec.fields())
        .agg(F.count("*").alias("copies"))
    )
    # Safe to collect to the driver: at most 53 weeks per year.
    (test_weeks,) = history_df.selectExpr("collect_set(unix_date(test_week))").first()
    weekly_counts_df = token_counts(
        history_df, spec.categoricals, ["delivered_week"], "copies", spec.keep_empty
    )
    cumulative_counts_df = _cumulative_totals_by_week(
        weekly_counts_df, "token_count", test_weeks
    )
    vocabularies_df = rank_tokens(
        cumulative_counts_df, spec.frequency_threshold, ["week_start"]
    )

    # Assign a surrogate key to each token in any weekly vocabulary; map the long tail to unknown.
    known_tokens_df = vocabularies_df.select("feature", "token").distinct()
    token_codes_df = checkpoint(
        known_tokens_df.withColumn("code", F.monotonically_increasing_id())
    )
    coded_df = Transform(
        spec, token_codes_df.withColumnRenamed("code", "token_index")
    ).encode(history_df)
    coded_df = coded_df.withColumnsRenamed(
        {id_column(name): name for name in spec.categoricals}
    )
    coded_vocabularies_df = vocabularies_df.join(
        token_codes_df, ["feature", "token"]
    ).selectExpr(
        "week_start", "feature", "CAST(code AS STRING) AS token", "token_index"
    )

    deliveries_df = coded_df.groupBy("delivered_week", *spec.fields()).agg(
        F.expr("sum(copies) copies")
    )
    train_df = _cumulative_totals_by_week(
        deliveries_df, "copies", test_weeks
    ).selectExpr("*", "'train' AS split")
    test_df = coded_df.where("test_week IS NOT NULL").selectExpr(
        *map(quote_identifier, spec.fields()),
        "copies",
        "test_week AS week_start",
        "'eval' AS split",
    )
    encoded_df = Transform(
        spec, checkpoint(coded_vocabularies_df), ("week_start",)
    ).encode(train_df.unionByName(test_df))
    patterns_df = count_patterns(encoded_df, spec, ["week_start", "split"], "copies")
    return train_per_group(patterns_df, spec, ["week_start"], l2).summary


def _cumulative_totals_by_week(
    weekly_df: DataFrame, value_column: str, week_starts: Sequence[int]
) -> DataFrame:
    """Sum ``value_column`` per key over every ``delivered_week`` before each ``week_start``.

    All other columns form the key. Running totals are forward-filled until the key's next
    delivery, so each key yields one row per week regardless of how many earlier weeks contain it.
    """
    key_columns = [
        quote_identifier(name)
        for name in weekly_df.drop("delivered_week", value_column).columns
    ]
    window_clause = (
        f"OVER (PARTITION BY {', '.join(key_columns)} ORDER BY delivered_week)"
    )
    totals_df = weekly_df.selectExpr(
        *key_columns,
        f"sum({value_column}) {window_clause} AS {value_column}",
        "unix_date(delivered_week) AS _since",
        f"unix_date(lead(delivered_week) {window_clause}) AS _until",
    )
    week_starts_expr = f"CAST({array_of(map(str, week_starts))} AS ARRAY<INT>)"
    weeks_in_range_expr = f"filter({week_starts_expr}, _day -> _day > _since AND _day <= coalesce(_until, _day))"
    return totals_df.selectExpr(
        *key_columns, value_column, f"explode({weeks_in_range_expr}) AS _monday"
    ).selectExpr(
        *key_columns, value_column, "date_from_unix_date(_monday) AS week_start"
    )
