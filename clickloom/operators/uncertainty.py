"""Metrics with error bounds: histogram-based AUC and bootstrap confidence intervals."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickloom.functions.arrow import create_small_dataframe
from clickloom.functions.numeric import softplus
from clickloom.functions.sql import quote_identifier, aliased_columns
from clickloom.operators.lookup import join_lookup
from clickloom.operators.metrics import (
    LABEL_PAIRS,
    LOG_LOSS,
    NEGATIVES,
    ROC_AUC,
    evaluate_classifier,
    rank_scores,
    score_counts,
)
from clickloom.workspace import checkpoint

LOGIT_RANGE = 32
BINS_PER_LOGIT = 128
RANK_BINS = 1024
RESAMPLES_PER_TASK = 125
INTERVALS_SCHEMA = (
    "metric STRING, estimate DOUBLE, lower_bound DOUBLE, upper_bound DOUBLE"
)

# At most 2 * LOGIT_RANGE * BINS_PER_LOGIT + 1 distinct bins.
_LOGIT_BIN = (
    f"floor(greatest(least(logit, {LOGIT_RANGE}), -{LOGIT_RANGE}) * {BINS_PER_LOGIT})"
)


def approx_auc(
    scored: DataFrame, label: str, by: Sequence[str], tolerance: float = 0.01
) -> DataFrame:
    """Estimate ``roc_auc`` per group within ``tolerance``, with exact example and positive counts.

    Pairs in the same logit histogram bin count as ties, which also gives an error bound. Only
    groups whose bound exceeds the tolerance are rescanned and ranked exactly.
    """
    scored = scored.where(f"{quote_identifier(label)} IN (0, 1)")
    bin_aggregates = {
        "examples": "count(*)",
        "positives": f"count_if({quote_identifier(label)} = 1)",
        "mixed": "min(logit) < max(logit)",
    }
    descending_bin_window = (
        f"OVER (PARTITION BY {', '.join(map(quote_identifier, by))} ORDER BY bin DESC)"
    )
    max_pair_error = f"sum(IF(mixed, positives / 2 * {NEGATIVES}, 0))"
    group_aggregates = {
        "examples": "sum(examples)",
        "positives": "sum(positives)",
        "roc_auc": ROC_AUC,
        "uncertain": f"{max_pair_error} > {0.99 * tolerance}D * {LABEL_PAIRS}",
    }
    estimates = checkpoint(
        scored.groupBy(*by, *aliased_columns({"bin": _LOGIT_BIN}))
        .agg(*aliased_columns(bin_aggregates))
        .selectExpr(
            "*",
            f"sum(positives) {descending_bin_window} - positives AS positives_above",
        )
        .groupBy(*by)
        .agg(*aliased_columns(group_aggregates))
    )
    accepted_estimates = estimates.where("NOT uncertain").drop("uncertain")
    uncertain_groups = estimates.where("uncertain").select(*by, "uncertain")
    if uncertain_groups.isEmpty():
        return accepted_estimates
    exact_counts = score_counts(
        join_lookup(scored, uncertain_groups, by).where("uncertain"), label, by
    )
    return accepted_estimates.unionByName(
        evaluate_classifier(exact_counts, by).select(*accepted_estimates.columns)
    )


def bootstrap_intervals(
    counts: DataFrame,
    confidence: float = 0.95,
    num_resamples: int = 1000,
    seed: int = 42,
) -> DataFrame:
    """Compute exact log loss and ROC AUC from score counts, with percentile bootstrap intervals.

    Rows with similar rank and logit are interchangeable for these metrics, so they are aggregated
    into a bounded number of bins. Each resample is a multinomial draw over the bins, so its cost is
    independent of the row count. The result is empty unless both labels occur.
    """
    ranked = rank_scores(counts)
    num_examples, log_loss, roc_auc = ranked.selectExpr(
        "sum(examples)", LOG_LOSS, ROC_AUC
    ).first()
    if roc_auc is None:
        return create_small_dataframe(counts.sparkSession, [], INTERVALS_SCHEMA)
    # A logit shared by many rows spans several rank bins, so it forms its own group.
    bin_keys = {
        "first_bin": f"floor(examples_above / {num_examples} * {RANK_BINS})",
        "last_bin": f"floor((examples_above + examples) / {num_examples} * {RANK_BINS})",
        "logit_bin": _LOGIT_BIN,
    }
    bin_aggregates = {
        "place": "min(examples_above)",
        "positives": "sum(positives)",
        "negatives": f"sum({NEGATIVES})",
        "positive_loss": f"sum(positives * {softplus('-logit')})",
        "negative_loss": f"sum({NEGATIVES} * {softplus('logit')})",
    }
    tail_probability = (1 - confidence) / 2
    estimate_expr = f"IF(metric = 'log_loss', {log_loss!r}D, {roc_auc!r}D)"
    bound_exprs = {
        "lower_bound": f"{estimate_expr} + percentile(deviation, {tail_probability}D)",
        "upper_bound": f"{estimate_expr} + percentile(deviation, {1 - tail_probability}D)",
    }
    task_offsets_expr = (
        f"explode(sequence(0, {num_resamples - 1}, {RESAMPLES_PER_TASK})) AS first"
    )
    deviations_schema = "log_loss DOUBLE, roc_auc DOUBLE"
    return (
        ranked.groupBy(*aliased_columns(bin_keys))
        .agg(*aliased_columns(bin_aggregates))
        .selectExpr(*bin_aggregates, task_offsets_expr)
        .groupBy("first")
        .applyInArrow(
            lambda bins: _resample(bins, num_resamples, seed), deviations_schema
        )
        .unpivot([], ["log_loss", "roc_auc"], "metric", "deviation")
        .where("NOT isnan(deviation)")
        .groupBy("metric")
        .agg(*aliased_columns({"estimate": estimate_expr, **bound_exprs}))
    )


def _resample(bins: pa.Table, num_resamples: int, seed: int) -> pa.Table:
    """Draw this task's resamples and return their log loss and ROC AUC deviations."""
    bins = bins.sort_by("place")
    task_offset = bins["first"][0].as_py()
    counts = np.stack([bins["positives"].to_numpy(), bins["negatives"].to_numpy()])
    losses = np.stack(
        [bins["positive_loss"].to_numpy(), bins["negative_loss"].to_numpy()]
    )
    draws = np.random.default_rng([seed, task_offset]).multinomial(
        counts.sum(),
        counts.ravel() / counts.sum(),
        min(RESAMPLES_PER_TASK, num_resamples - task_offset),
    )
    # Prepend the original counts as the baseline, so binning error cancels out of the deviations.
    samples = np.concatenate([counts[None], draws.reshape(-1, *counts.shape)]).astype(
        np.float64
    )
    positives = samples[:, 0]
    negatives = samples[:, 1]
    log_loss = (samples * losses / np.maximum(counts, 1)).sum(
        axis=(1, 2)
    ) / counts.sum()
    concordant_pairs = (negatives * (positives.cumsum(axis=1) - positives / 2)).sum(
        axis=1
    )
    with np.errstate(invalid="ignore"):
        roc_auc = concordant_pairs / (positives.sum(axis=1) * negatives.sum(axis=1))
    return pa.table(
        {"log_loss": log_loss[1:] - log_loss[0], "roc_auc": roc_auc[1:] - roc_auc[0]}
    )
