"""Jobs that train a model, evaluate it and export it with its transform."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions.sql import quote_identifier, with_expressions
from clickloom.operators.metrics import evaluate_classifier, merge_score_counts
from clickloom.operators.patterns import count_patterns
from clickloom.operators.scoring import Model
from clickloom.operators.training import DEFAULT_L2, train_in_passes
from clickloom.operators.vocabulary import Transform
from clickloom.sources.encoded_sets import read_encoded_sets
from clickloom.sources.exports import (
    export_model,
    load_model,
    load_training_state,
    save_training_state,
)
from clickloom.sources.quarantine import select_valid_rows, rejected, write_quarantine
from clickloom.sources.transforms import load_transform
from clickloom.sources.versions import publish_version, resolve
from clickloom.spec import FeatureSpec
from clickloom.workspace import materialize


@dataclass(frozen=True)
class TrainingResult:
    """The result of a training job.

    Attributes:
        status: ``exported`` on success; ``paused`` if ``max_passes`` was reached, in which case a
            rerun resumes from the saved state; or ``lacks_label`` if the training data does not
            contain both classes.
        model: The model reloaded from its export.
        held_out: The job's encoded eval rows with a label of 0 or 1.
    """

    status: Literal["exported", "paused", "lacks_label"]
    model: Model | None
    held_out: DataFrame


def train_and_export(
    encoded: DataFrame,
    transform: Transform,
    model_dir: str,
    l2: float = DEFAULT_L2,
    initial_model: Model | None = None,
    max_passes: int | None = None,
    sample_weight_expr: str = "1",
) -> TrainingResult:
    """Train on the encoded ``train`` split, evaluate on the ``eval`` split and publish the model.

    Weights are checkpointed during training. Saved state takes precedence over ``initial_model``.
    ``sample_weight_expr`` is a SQL expression for the number of examples each row represents.
    """
    spark, spec = encoded.sparkSession, transform.spec
    held_out = encoded.where(
        f"split = 'eval' AND {quote_identifier(spec.label)} IN (0, 1)"
    )
    patterns = materialize(count_patterns(encoded, spec, ["split"], sample_weight_expr))
    fit_result = train_in_passes(
        patterns.where("split = 'train'"),
        spec,
        l2,
        start=load_training_state(spark, model_dir)
        or (initial_model and initial_model.weights),
        max_passes=max_passes,
        on_progress=partial(save_training_state, spark, model_dir),
    )
    if fit_result is None or not fit_result.converged:
        return TrainingResult("paused" if fit_result else "lacks_label", None, held_out)

    scored = fit_result.with_logit(patterns.where("split = 'eval'"))
    metrics = evaluate_classifier(merge_score_counts(scored)).first().asDict()
    metrics |= {
        "l2": l2,
        "objective": fit_result.objective,
        "passes": fit_result.passes,
    }
    trained_model = Model(
        transform, fit_result.weights(spark), initial_model and initial_model.export_id
    )
    export_model(trained_model, model_dir, metrics)
    return TrainingResult("exported", load_model(spark, model_dir), held_out)


def train_on_log(
    rows: DataFrame, spec: FeatureSpec, model_dir: str, l2: float = DEFAULT_L2
) -> TrainingResult:
    """Fit vocabularies and train a model on typed rows with raw tokens and a ``split`` column."""
    labeled = rows.where(f"{quote_identifier(spec.label)} IS NOT NULL")
    transform = Transform.fit(labeled.where("split = 'train'"), spec)
    return train_and_export(transform.encode(labeled), transform, model_dir, l2)


def continue_training(
    rows: DataFrame,
    deployed_model: Model,
    model_dir: str,
    l2: float = DEFAULT_L2,
    max_passes: int | None = None,
) -> TrainingResult:
    """Warm-start training from a deployed model, reusing its vocabulary, and export the result."""
    encoded = deployed_model.transform.encode(rows)
    return train_and_export(
        encoded, deployed_model.transform, model_dir, l2, deployed_model, max_passes
    )


def run_experiment(
    spark: SparkSession,
    shard_path: str,
    model_dir: str,
    config_id: str | None = None,
    transform: Transform | None = None,
    crosses: Sequence[Sequence[int]] | None = None,
    l2: float = DEFAULT_L2,
    max_passes: int | None = None,
    boundary_count: int | None = None,
    id_space: int | None = None,
    cross_buckets: int | None = None,
) -> TrainingResult:
    """Train, evaluate and export a model from encoded record shards.

    Args:
        shard_path: The preprocessing output, any other folder of shards, or a table of shards.
        config_id: The configuration to train, if the shards are partitioned by configuration.
        transform: The transform that encoded the shards. Defaults to the one saved with them.
        crosses: Feature crosses to enable. Like ``boundary_count``, ``id_space`` and
            ``cross_buckets``, this overrides the saved spec without rerunning preprocessing.

    Corrupt shards and records with a label other than 0 or 1 are quarantined under
    ``<model_dir>/rejects``.
    """
    folder = resolve(spark, shard_path)
    transform = transform or load_transform(spark, folder)
    if config_id is not None:
        transform = transform.only(config_id=config_id)
    if transform.by:
        raise ValueError(
            "each configuration has its own ids, so choose one with config_id"
        )
    settings = {
        "crosses": crosses,
        "boundary_count": boundary_count,
        "id_space": id_space,
        "cross_buckets": cross_buckets,
    }
    overrides = {name: value for name, value in settings.items() if value is not None}
    spec = replace(transform.spec, **overrides)
    transform = replace(transform, spec=spec)

    status_expr = f"IF(status = 'ok' AND {quote_identifier(spec.label)} NOT IN (0, 1), 'bad_label', status)"
    records = read_encoded_sets(spark, folder, spec.encoded_schema(), config_id)
    records = with_expressions(records, {"status": status_expr})
    # Null out the ids of valid training records so only aggregated counts are materialized.
    is_valid_train = "status = 'ok' AND split = 'train'"
    id_exprs = {
        name: f"IF({is_valid_train}, NULL, {name})"
        for name in ("shard_id", "record_no")
    }
    records = materialize(
        with_expressions(records, id_exprs).groupBy(records.columns).count()
    )
    with publish_version(spark, f"{model_dir}/rejects") as rejects_dir:
        write_quarantine(rejected(records, "shard_id", "record_no"), rejects_dir)
    return train_and_export(
        select_valid_rows(records), transform, model_dir, l2, None, max_passes, "count"
    )
