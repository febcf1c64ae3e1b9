"""Feature ablation: rank features by the held-out loss increase after refitting without each."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame

from clickloom.functions.arrow import create_small_dataframe
from clickloom.functions.sql import quote_identifier
from clickloom.operators.group_training import WAVE_WEIGHTS
from clickloom.operators.passes import TrainingBlocks
from clickloom.operators.patterns import Support, count_patterns, pattern_coordinates
from clickloom.operators.training import DEFAULT_L2, run_searches
from clickloom.operators.vocabulary import Transform
from clickloom.spec import FeatureSpec
from clickloom.workspace import materialize, ensure_min_partitions

ABLATION_SCHEMA = (
    "feature STRING, active_slots BIGINT, eval_log_loss DOUBLE, loss_increase DOUBLE"
)


def rank_features_by_ablation(
    df: DataFrame, spec: FeatureSpec, l2: float = DEFAULT_L2
) -> DataFrame:
    """Return each feature's training slot count, eval log loss without it, and loss increase.

    The increase over the full model is negative for a feature that only overfits. A feature cross
    counts as a separate feature and is retained when one of its inputs is ablated. The result is
    empty if there are no eval rows or the training data does not contain both labels.

    The patterns are materialized once and shared by all refits. The refits warm-start from the full
    model and are trained together, so each pass over the data updates many of them.
    """
    labeled_df = df.where(
        f"{quote_identifier(spec.label)} IS NOT NULL AND split IN ('train', 'eval')"
    )
    transform = Transform.fit(labeled_df.where("split = 'train'"), spec)
    patterns = materialize(
        count_patterns(transform.encode(labeled_df), spec, ["split"]).selectExpr(
            "split", "0L AS model", pattern_coordinates(spec), "examples", "positives"
        )
    )
    train_df, eval_df = (
        patterns.where(f"split = '{name}'") for name in ("train", "eval")
    )
    train_support, eval_support = (
        Support.count(split_df, spec).get(0) for split_df in (train_df, eval_df)
    )
    if (
        train_support is None
        or eval_support is None
        or not train_support.has_both_labels
    ):
        return create_small_dataframe(df.sparkSession, [], ABLATION_SCHEMA)

    def align_to_eval(weights: np.ndarray) -> np.ndarray:
        dense_weights = np.zeros(spec.width + 1)
        dense_weights[train_support.coordinates] = weights
        return dense_weights[eval_support.coordinates]

    with (
        TrainingBlocks(
            ensure_min_partitions(train_df), {0: train_support.coordinates}
        ) as train_blocks,
        TrainingBlocks(
            ensure_min_partitions(eval_df), {0: eval_support.coordinates}
        ) as eval_blocks,
    ):
        baseline_optimizer = train_support.search(l2)
        run_searches({0: baseline_optimizer}, train_blocks.sum_losses)
        # Indexed by feature number. Index 0 and features with no slots keep the baseline loss.
        losses = np.full(
            len(spec.features) + 1,
            eval_blocks.sum_losses({0: align_to_eval(baseline_optimizer.weights)})[0][
                0
            ],
        )
        for ablated_models in _fit_ablated_models(
            train_blocks, train_support, baseline_optimizer.weights, l2
        ):
            eval_weights = {
                feature: align_to_eval(values)
                for feature, values in ablated_models.items()
            }
            for feature, sums in eval_blocks.sum_losses_without(eval_weights).items():
                losses[feature] = sums[0]

    baseline_loss, *ablated_losses = (losses / eval_support.examples[0]).tolist()
    slot_counts = np.bincount(train_support.feature_of, minlength=len(losses))[
        1:
    ].tolist()
    ranking = [
        (*row, row[-1] - baseline_loss)
        for row in zip(spec.features, slot_counts, ablated_losses)
    ]
    ranking.sort(key=lambda row: row[-1], reverse=True)
    return create_small_dataframe(df.sparkSession, ranking, ABLATION_SCHEMA)


def _fit_ablated_models(
    train_blocks: TrainingBlocks,
    support: Support,
    baseline_weights: np.ndarray,
    l2: float,
) -> Iterator[dict[int, np.ndarray]]:
    """Yield refitted weights keyed by ablated feature number, in batches to bound memory use."""
    feature_indices = support.feature_of
    for batch in batched(
        np.unique(feature_indices)[1:].tolist(),
        max(WAVE_WEIGHTS // len(baseline_weights), 1),
    ):
        optimizers = {
            feature: support.search(
                l2, np.where(feature_indices == feature, 0, baseline_weights)
            )
            for feature in batch
        }
        run_searches(optimizers, train_blocks.sum_losses_without)
        yield {feature: optimizer.weights for feature, optimizer in optimizers.items()}
