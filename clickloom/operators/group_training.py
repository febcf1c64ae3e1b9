"""Train one model per group in a single run, from a few large groups to thousands of small ones."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row

from clickloom.functions.logistic import accumulate_loss_sums
from clickloom.functions.numeric import summed_log_loss
from clickloom.functions.sql import aliased_columns
from clickloom.operators.lookup import join_lookup
from clickloom.operators.passes import TrainingBlocks, to_examples
from clickloom.operators.patterns import Support, pattern_coordinates
from clickloom.operators.scoring import Weights
from clickloom.operators.training import (
    DEFAULT_L2,
    WEIGHTS_SCHEMA,
    weights_to_dataframe,
    run_searches,
)
from clickloom.spec import BIAS, FeatureSpec
from clickloom.workspace import checkpoint, get_target_parallelism

# Maximum number of pattern entries (patterns times features) assigned to one task.
MAX_ENTRIES_PER_TASK = 400_000
# Maximum total number of weights in a batch of models that are optimized together.
WAVE_WEIGHTS = 4_000_000


@dataclass(frozen=True)
class GroupFitResult:
    """The result of :func:`train_per_group`. Every DataFrame includes the grouping keys.

    Attributes:
        weights: ``feature``, ``slot``, ``examples`` and ``weight``.
        summary: One row per model, with ``train_examples``, ``eval_examples``, the minimized
            ``objective``, ``train_log_loss`` and ``eval_log_loss``.
        skipped: Groups for which no model was trained, with the ``reason``.
    """

    weights: DataFrame
    summary: DataFrame
    skipped: DataFrame


def train_per_group(
    patterns: DataFrame,
    spec: FeatureSpec,
    by: Sequence[str],
    l2: float | str = DEFAULT_L2,
    task_entries: int = MAX_ENTRIES_PER_TASK,
) -> GroupFitResult:
    """Fit a model on each group's ``train`` patterns and evaluate it on its ``eval`` patterns.

    ``patterns`` holds counts per group and ``split``; ``l2`` may be a SQL expression over the
    grouping keys. Group sizes are computed first. Small groups are trained in parallel, each within
    a single task. Larger groups are distributed across the cluster and share passes over the data.
    """
    patterns = checkpoint(patterns)
    groups_df = checkpoint(_describe_groups(patterns, spec, by, l2, task_entries))
    models_df = groups_df.where("reason IS NULL").drop("reason")
    train_df = (
        join_lookup(patterns.where("split = 'train'"), models_df, by)
        .where("model IS NOT NULL")
        .selectExpr(
            "model", "_l2", "_tasks", pattern_coordinates(spec), "examples", "positives"
        )
    )

    fitted_df = _fit_within_tasks(train_df.where("_tasks = 1"), spec)
    large_models = (
        models_df.where("_tasks > 1").select("model", "_l2").toLocalIterator()
    )
    for model_batch in batched(large_models, max(WAVE_WEIGHTS // (spec.width + 1), 1)):
        fitted_df = fitted_df.unionByName(
            _fit_across_tasks(train_df, spec, model_batch)
        )
    weights = checkpoint(
        fitted_df.join(models_df.select(*by, "model"), "model").drop("model")
    )
    return GroupFitResult(
        weights,
        _summarize(patterns, weights, spec, by, l2),
        groups_df.where("reason IS NOT NULL").select(*by, "reason"),
    )


def _describe_groups(
    patterns: DataFrame,
    spec: FeatureSpec,
    by: Sequence[str],
    l2: float | str,
    task_entries: int,
) -> DataFrame:
    agg_exprs = {
        "_tasks": f"ceil(count_if(split = 'train') * {len(spec.features) + 1} / {task_entries})",
        "reason": """CASE
            WHEN count_if(split = 'train') = 0 THEN 'no_training_examples'
            WHEN count_if(split = 'train' AND positives > 0) = 0 THEN 'no_positives'
            WHEN count_if(split = 'train' AND positives < examples) = 0 THEN 'no_negatives'
        END""",
    }
    return (
        patterns.groupBy(*by)
        .agg(*aliased_columns(agg_exprs))
        .selectExpr(
            "*",
            f"CAST({l2} AS DOUBLE) AS _l2",
            "monotonically_increasing_id() AS model",
        )
    )


def _fit_within_tasks(train_df: DataFrame, spec: FeatureSpec) -> DataFrame:
    def fit_group(patterns: pa.Table) -> pa.Table:
        unique_coordinates = np.unique(
            pc.list_flatten(patterns["coordinates"]).to_numpy()
        )
        coordinates = unique_coordinates[unique_coordinates >= 0]
        block = to_examples(patterns, coordinates)
        counts = (
            np.bincount(
                block.positions.ravel(), np.repeat(values, block.positions.shape[1])
            )
            for values in (block.examples, block.positives)
        )
        support = Support(
            spec, coordinates, *(count[: len(coordinates)] for count in counts)
        )
        optimizer = support.search(patterns["_l2"][0].as_py())
        run_searches(
            {0: optimizer}, lambda trials: {0: accumulate_loss_sums(block, trials[0])}
        )
        return _build_weights_table(
            support, optimizer.weights, patterns["model"][0].as_py()
        )

    # Small models are compute-heavy for their size, so Spark must not coalesce their partitions.
    num_partitions = get_target_parallelism(train_df.sparkSession)
    grouped_by_model = train_df.repartition(num_partitions, "model").groupBy("model")
    return grouped_by_model.applyInArrow(fit_group, f"{WEIGHTS_SCHEMA}, model BIGINT")


def _fit_across_tasks(
    train_df: DataFrame, spec: FeatureSpec, model_batch: Sequence[Row]
) -> DataFrame:
    # Keep few models in each partition to limit the number of vectors each task returns.
    train_df = checkpoint(
        train_df.where(train_df["model"].isin([model for model, _ in model_batch]))
        .selectExpr("*", "pmod(hash(coordinates), _tasks) AS _task")
        .repartition("model", "_task")
        .sortWithinPartitions("model")
        .select("model", "coordinates", "examples", "positives")
    )
    supports = Support.count(train_df, spec)
    optimizers = {model: supports[model].search(l2) for model, l2 in model_batch}
    coordinates = {model: support.coordinates for model, support in supports.items()}
    with TrainingBlocks(train_df, coordinates) as blocks:
        run_searches(optimizers, blocks.sum_losses)
    tables = [
        _build_weights_table(supports[model], optimizers[model].weights, model)
        for model in optimizers
    ]
    return weights_to_dataframe(train_df.sparkSession, pa.concat_tables(tables))


def _build_weights_table(support: Support, weights: np.ndarray, model: int) -> pa.Table:
    return support.table(weight=weights, model=np.full(len(weights), model, np.int64))


def _summarize(
    patterns: DataFrame,
    weights: DataFrame,
    spec: FeatureSpec,
    by: Sequence[str],
    l2: float | str,
) -> DataFrame:
    loss_expr = summed_log_loss("logit", "positives", "examples")
    agg_exprs = {}
    for split in ("train", "eval"):
        agg_exprs[f"{split}_examples"] = f"sum(IF(split = '{split}', examples, 0))"
        agg_exprs[f"{split}_loss"] = f"sum(IF(split = '{split}', {loss_expr}, 0))"
    losses_df = (
        Weights(weights, spec, by)
        .with_logit(patterns)
        .groupBy(*by)
        .agg(*aliased_columns(agg_exprs))
    )
    squared_norms_df = weights.groupBy(*by).agg(
        *aliased_columns(
            {"squares": f"sum(IF(feature = '{BIAS}', 0, weight * weight))"}
        )
    )
    metric_exprs = {
        "objective": f"train_loss + ({l2}) * squares / 2",
        "train_log_loss": "train_loss / train_examples",
        "eval_log_loss": "try_divide(eval_loss, eval_examples)",
    }
    return losses_df.join(squared_norms_df, list(by)).select(
        *by, "train_examples", "eval_examples", *aliased_columns(metric_exprs)
    )
