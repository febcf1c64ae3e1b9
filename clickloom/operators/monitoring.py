"""Monitoring for deployed models: segment metrics, token contributions, comparisons and drift."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from clickloom.functions.numeric import id_slot, probability
from clickloom.functions.sql import (
    array_of,
    quote_identifier,
    aliased_columns,
    string_array,
)
from clickloom.operators.features import bucketize
from clickloom.operators.metrics import evaluate_classifier, score_counts
from clickloom.operators.profiling import append_null_row
from clickloom.operators.scoring import Model, with_export_logits
from clickloom.operators.vocabulary import (
    Transform,
    melt_tokens,
    with_feature_names,
    aggregate_tokens,
)
from clickloom.spec import slot_column
from clickloom.workspace import scratch_folder

EXPORTS_PER_SCAN = 8


def score_with_exports(
    rows: DataFrame, models: Model, export_ids: Sequence[int]
) -> DataFrame:
    """Return one row per input row and export, with the ``export_id`` and its ``logit``."""
    ids_sql = f"CAST({array_of(f'{int(export_id)}L' for export_id in export_ids)} AS ARRAY<BIGINT>)"
    return (
        with_export_logits(rows, models, export_ids)
        .selectExpr("*", "posexplode(logits) AS (_position, logit)")
        .selectExpr(
            *map(quote_identifier, rows.columns),
            f"get({ids_sql}, _position) AS export_id",
            "logit",
        )
    )


def summarize_exports(
    rows: DataFrame, models: Model, summarize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Score the rows with every export and aggregate them per ``export_id`` using ``summarize``.

    Exports are scored in batches that share a scan, so neither a query plan nor the data collected
    for it grows with the number of exports.
    """
    export_ids = models.weights.select("export_id").distinct()

    def take_next_ids(candidates: DataFrame) -> list[int]:
        return [
            row.export_id
            for row in candidates.sort("export_id").take(EXPORTS_PER_SCAN + 1)
        ]

    pending_ids = take_next_ids(export_ids)
    folder = None
    while True:
        summary = summarize(
            score_with_exports(rows, models, pending_ids[:EXPORTS_PER_SCAN])
        )
        if len(pending_ids) <= EXPORTS_PER_SCAN:
            break
        folder = folder or scratch_folder(rows.sparkSession, "exports")
        summary.write.mode("append").parquet(folder)
        pending_ids = take_next_ids(
            export_ids.where(export_ids["export_id"] >= pending_ids[-1])
        )
    if folder is None:
        return summary
    return summary.unionByName(
        rows.sparkSession.read.schema(summary.schema).parquet(folder)
    )


def compare_exports(rows: DataFrame, models: Model) -> DataFrame:
    """Evaluate each export on the same rows and rank from 1 by log loss, newest first on ties."""

    def evaluate(scored: DataFrame) -> DataFrame:
        counts = score_counts(scored, models.spec.label, ["export_id"])
        return evaluate_classifier(counts, ["export_id"])

    # The unpartitioned window has only one row per export. Rounding treats losses that differ only
    # by summation order as ties.
    return summarize_exports(rows, models, evaluate).selectExpr(
        "*",
        "row_number() OVER (ORDER BY bround(log_loss, 12), export_id DESC) AS loss_rank",
    )


def evaluate_by_segment(
    scored: DataFrame, label: str, columns: Sequence[str]
) -> DataFrame:
    """Compute all metrics per ``feature`` and raw ``token``, treating null as the empty token."""
    segment_keys = ["feature_no", "token"]
    counts = score_counts(melt_tokens(scored, columns), label, segment_keys)
    return with_feature_names(evaluate_classifier(counts, segment_keys), columns)


def compute_score_shift(
    rows: DataFrame, models: Model, old_id: int, new_id: int, by: Sequence[str]
) -> DataFrame:
    """Compute the per-group change in predictions between two exports on the same rows."""
    old_prob = probability("logits[0]")
    new_prob = probability("logits[1]")
    agg_exprs = {
        "examples": "count(*)",
        "old_mean": f"avg({old_prob})",
        "new_mean": f"avg({new_prob})",
        "mean_shift": f"avg(abs({new_prob} - {old_prob}))",
        "max_shift": f"max(abs({new_prob} - {old_prob}))",
        "class_flips": "count_if((logits[0] > 0) <> (logits[1] > 0))",
    }
    return (
        with_export_logits(rows, models, [old_id, new_id])
        .groupBy(*by)
        .agg(*aliased_columns(agg_exprs))
    )


def get_top_token_contributions(
    rows: DataFrame, model: Model, top: int = 50
) -> DataFrame:
    """Return each feature's top positive and negative tokens by weight times row count."""
    spec = model.spec
    token_counts = aggregate_tokens(rows, spec.categoricals, {"token_rows": "count(*)"})
    # Spark applies the rank limit within each task before the shuffle.
    rank_window = (
        "PARTITION BY feature, direction ORDER BY abs(contribution) DESC, token"
    )
    return (
        token_counts.hint("merge")
        .join(model.transform.vocabulary, ["feature", "token"])
        .selectExpr("*", f"{id_slot('token_index', spec.id_space)} AS slot")
        .join(model.weights, ["feature", "slot"])
        .where("weight <> 0")
        .selectExpr(
            "*",
            "weight * token_rows AS contribution",
            "IF(weight > 0, 'up', 'down') AS direction",
        )
        .selectExpr(
            "feature",
            "direction",
            f"row_number() OVER ({rank_window}) AS contribution_rank",
            "token",
            "weight",
            "token_rows",
            "contribution",
        )
        .where(f"contribution_rank <= {int(top)}")
    )


def compute_serving_drift(
    train: DataFrame, served: DataFrame, transform: Transform
) -> DataFrame:
    """Compute each feature's population stability index (PSI) between training and serving data.

    Bins follow the transform: numeric buckets, or known, missing and unknown tokens.
    Every bin that occurs in either dataset is smoothed with a pseudocount of 0.5.
    """
    spec = transform.spec
    features = spec.fields(labeled=False)
    datasets = [
        bucketize(rows, spec.numerics, spec.boundary_count).selectExpr(
            *(
                f"{quote_identifier(slot_column(name))} AS {quote_identifier(name)}"
                for name in spec.numerics
            ),
            *map(quote_identifier, spec.categoricals),
            f"{is_train} AS _is_train",
        )
        for rows, is_train in ((train, True), (served, False))
    ]
    count_exprs = {"train": "count_if(_is_train)", "served": "count_if(NOT _is_train)"}
    has_own_bin = (
        "token = '' OR token_index IS NOT NULL"
        f" OR array_contains({string_array(spec.numerics)}, feature)"
    )
    bins = (
        aggregate_tokens(
            append_null_row(datasets[0].unionByName(datasets[1])),
            features,
            count_exprs,
            (),
            True,
        )
        .join(transform.vocabulary, ["feature", "token"], "left")
        .groupBy(
            "feature", *aliased_columns({"bin": f"IF({has_own_bin}, token, NULL)"})
        )
        .agg(
            *aliased_columns(
                {count_col: f"sum({count_col})" for count_col in count_exprs}
            )
        )
        .selectExpr(
            "*",
            "train + served > 0 AS occurs",
            "ln((served + 0.5D) / (train + 0.5D)) AS log_ratio",
        )
    )

    # The dataset totals cancel out of the logarithm, which avoids a second pass over the bins.
    def mean_log_ratio(count_col: str) -> str:
        weight = f"IF(occurs, {count_col} + 0.5D, 0)"
        return f"try_divide(sum({weight} * log_ratio), sum({weight}))"

    drift_exprs = {
        "bin_count": "count_if(occurs)",
        "psi": f"coalesce({mean_log_ratio('served')} - {mean_log_ratio('train')}, 0)",
        "train_unknown": "sum(IF(bin IS NULL, train, 0))",
        "predict_unknown": "sum(IF(bin IS NULL, served, 0))",
    }
    return bins.groupBy("feature").agg(*aliased_columns(drift_exprs))
