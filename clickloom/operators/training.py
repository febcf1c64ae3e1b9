"""Training of an L2-regularized logistic regression model on pattern counts.

The objective is the summed log loss plus ``l2 / 2`` times the sum of squared non-bias weights.

Training from scratch uses MLlib. MLlib cannot warm-start, resume after an interruption or fit many
models at once, so jobs that need those features run their own passes over the patterns.
"""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession

from clickloom.functions.arrow import map_batches
from clickloom.functions.logistic import LbfgsOptimizer
from clickloom.functions.sql import quote_identifier
from clickloom.operators.features import assemble_slots
from clickloom.operators.passes import TrainingBlocks, coordinate_matrix
from clickloom.operators.patterns import Support, pattern_coordinates
from clickloom.spec import FeatureSpec
from clickloom.workspace import checkpoint

DEFAULT_L2 = 60.0
MAX_PASSES = 500
PROGRESS_SECONDS = 5
MLLIB_TOLERANCE = 1e-6
# Online updates can use a looser tolerance because the next batch changes the weights again.
ONLINE_TOLERANCE = 1e-4
WEIGHTS_SCHEMA = "feature STRING, slot BIGINT, examples BIGINT, weight DOUBLE"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Fit:
    """Fitted weights for the bias and every slot seen in training, with convergence details."""

    support: Support
    values: np.ndarray
    objective: float
    passes: int
    converged: bool

    def weights(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame of ``feature``, ``slot``, ``examples`` and ``weight``."""
        return weights_to_dataframe(spark, self.support.table(weight=self.values))

    def with_logit(self, patterns: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return the ``keep`` columns (default: all) and the ``logit`` from the fitted weights."""
        spec = self.support.spec
        # Inactive features have index -1, which selects the extra trailing zero.
        dense_weights = np.zeros(spec.width + 2)
        dense_weights[self.support.coordinates] = self.values
        broadcast_weights = patterns.sparkSession.sparkContext.broadcast(dense_weights)

        def score_batch(batch: pa.RecordBatch) -> Iterator[list]:
            logits = broadcast_weights.value[coordinate_matrix(batch)].sum(axis=1)
            yield [*batch.drop_columns("coordinates").columns, logits]

        coordinates_expr = pattern_coordinates(spec)
        coordinates_df = patterns.selectExpr(
            *(map(quote_identifier, keep) if keep else "*"), coordinates_expr
        )
        return map_batches(
            coordinates_df, score_batch, ["coordinates"], ["logit DOUBLE"]
        )


def weights_to_dataframe(spark: SparkSession, weights: pa.Table) -> DataFrame:
    """Convert Arrow weights to a DataFrame, checkpointed so query plans do not embed the rows."""
    return checkpoint(spark.createDataFrame(weights))


def train_classifier(
    patterns: DataFrame, spec: FeatureSpec, l2: float = DEFAULT_L2
) -> Fit | None:
    """Train from scratch on pattern counts with MLlib; return None unless both labels occur.

    The patterns are read several times, so checkpoint them first.
    """
    support = Support.count(_to_single_model_rows(patterns, spec), spec).get(0)
    if support is None or not support.has_both_labels:
        return None
    weighted = patterns.selectExpr(
        "*", "stack(2, 1, positives, 0, examples - positives) AS (label, weight)"
    ).where("weight > 0")
    # MLlib's weights are dense, so trim the unused end of the id space.
    trimmed_support = support.narrowed()
    vectors = assemble_slots(weighted, trimmed_support.spec, ["label", "weight"])
    # MLlib averages the loss, so the penalty is divided by the number of examples as well.
    num_examples = int(support.examples[0])
    model = LogisticRegression(
        weightCol="weight",
        regParam=l2 / num_examples,
        standardization=False,
        maxIter=MAX_PASSES,
        tol=MLLIB_TOLERANCE,
    ).fit(vectors)
    weights = np.append(model.intercept, model.coefficients.toArray())[
        trimmed_support.coordinates
    ]
    passes = model.summary.totalIterations
    objective = model.summary.objectiveHistory[-1] * num_examples
    if passes >= MAX_PASSES:
        raise _convergence_error()
    return Fit(support, weights, objective, passes, converged=True)


def train_in_passes(
    patterns: DataFrame,
    spec: FeatureSpec,
    l2: float = DEFAULT_L2,
    start: DataFrame | None = None,
    max_passes: int | None = None,
    on_progress: Callable[[pa.Table], None] | None = None,
) -> Fit | None:
    """Minimize the same objective as :func:`train_classifier`, with support for resuming.

    ``start`` is a weights table to warm-start from. ``on_progress`` receives the best weights so
    far after each pass, throttled to once per ``PROGRESS_SECONDS``, and always at ``max_passes``.
    An unconverged fit is returned only when that limit is reached; if no limit is given, failing to
    converge raises an error.
    """
    train_df = _to_single_model_rows(patterns, spec)
    support = Support.count(train_df, spec).get(0)
    if support is None or not support.has_both_labels:
        return None
    optimizer = support.search(
        l2, None if start is None else support.gather(start, "weight")[0]
    )
    passes, last_report_time = 0, -math.inf
    with TrainingBlocks(train_df, {0: support.coordinates}) as blocks:
        while passes != max_passes and not optimizer.converged:
            if max_passes is None and passes == MAX_PASSES:
                raise _convergence_error()
            optimizer.update(blocks.sum_losses({0: optimizer.trial})[0])
            passes += 1
            _log.info("pass %d: objective %.6f", passes, optimizer.objective)
            should_report = (
                passes == max_passes
                or time.monotonic() - last_report_time >= PROGRESS_SECONDS
            )
            if on_progress and should_report:
                on_progress(support.table(weight=optimizer.weights))
                last_report_time = time.monotonic()
    return Fit(
        support, optimizer.weights, optimizer.objective, passes, optimizer.converged
    )


def update_weights(
    weights: DataFrame, patterns: DataFrame, spec: FeatureSpec, prior_precision: float
) -> DataFrame:
    """Update the weights incrementally from one batch using an online Laplace approximation.

    In the ``(feature, slot, weight, evidence)`` table, ``evidence`` is the precision accumulated
    from earlier batches. The batch loss is minimized with a quadratic penalty of strength
    ``prior_precision + evidence`` centered on each current weight; then the batch's curvature is
    added to the evidence. Rare slots therefore adapt quickly, while frequent ones average over all
    their examples.
    """
    batch_df = _to_single_model_rows(patterns, spec)
    support = Support.count(batch_df, spec).get(0)
    if support is None:
        return weights
    current_weights, evidence = support.gather(weights, "weight", "evidence")
    optimizer = LbfgsOptimizer(
        support.feature_of,
        current_weights,
        prior_precision + evidence,
        current_weights,
        ONLINE_TOLERANCE,
    )
    with TrainingBlocks(batch_df, {0: support.coordinates}) as blocks:
        run_searches({0: optimizer}, blocks.sum_losses)
    updates = support.table(
        weight=optimizer.weights, evidence=evidence + optimizer.curvature
    )
    updates_df = weights_to_dataframe(
        batch_df.sparkSession, updates.drop_columns("examples")
    )
    return weights.join(updates_df, ["feature", "slot"], "anti").unionByName(updates_df)


def run_searches(
    optimizers: dict[int, LbfgsOptimizer],
    sum_losses: Callable[[dict[int, np.ndarray]], dict[int, np.ndarray]],
) -> None:
    """Step all optimizers together, one pass at a time, until each has converged."""
    for _ in range(MAX_PASSES):
        trial_weights = {
            model_id: optimizer.trial
            for model_id, optimizer in optimizers.items()
            if not optimizer.converged
        }
        if not trial_weights:
            return
        for model_id, sums in sum_losses(trial_weights).items():
            optimizers[model_id].update(sums)
    raise _convergence_error()


def _convergence_error() -> ArithmeticError:
    return ArithmeticError(f"training did not converge in {MAX_PASSES} passes")


def _to_single_model_rows(patterns: DataFrame, spec: FeatureSpec) -> DataFrame:
    return patterns.selectExpr(
        "0L AS model", pattern_coordinates(spec), "examples", "positives"
    )
