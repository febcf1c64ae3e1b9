"""Queries for training, tuning and backtesting.

A query returns no rows unless the training data contains both classes.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickloom.functions.arrow import create_small_dataframe
from clickloom.operators import training
from clickloom.operators.factors import FACTOR_KINDS
from clickloom.operators.features import with_slots
from clickloom.operators.patterns import count_patterns
from clickloom.operators.vocabulary import fit_transform
from clickloom.plans import ablation, configurations, cross_search, experiment, tuning
from clickloom.plans import report_to_model as chain
from clickloom.plans.logs_to_predictions import predict_from_logs, read_line_results
from clickloom.queries.inputs import read_labeled_split, read_valid_wide_rows
from clickloom.sources.exports import load_model
from clickloom.sources.tables import read_table, get_table_path
from clickloom.spec import (
    DEFAULT_SPEC,
    WIDE_SPEC,
    ZONE_BY_COUNTRY,
    cross_name,
    slot_column,
)
from clickloom.workspace import checkpoint, scratch_folder

L2_STRENGTHS = (1, 6, 60, 600, 6000)
FREQUENCY_THRESHOLDS = (1, 10, 100, 1000)


def _predict_held_out(result: experiment.TrainingResult, schema: str) -> DataFrame:
    if result.model is None:
        return create_small_dataframe(result.held_out.sparkSession, [], schema)
    return result.model.score_encoded(result.held_out).select(
        *StructType.fromDDL(schema).names
    )


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the default model on the full training split and return its weights."""
    encoded, _ = fit_transform(
        read_labeled_split(spark, data_dir, "train"), DEFAULT_SPEC
    )
    patterns = checkpoint(count_patterns(encoded, DEFAULT_SPEC))
    fit = training.train_classifier(patterns, DEFAULT_SPEC)
    return (
        fit.weights(spark)
        if fit
        else create_small_dataframe(spark, [], training.WEIGHTS_SCHEMA)
    )


def train_with_crosses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and export a model with the zone-by-country feature cross, then score both splits."""
    spec = replace(DEFAULT_SPEC, crosses=(ZONE_BY_COUNTRY,))
    rows = read_table(spark, data_dir, "click_log").where("split IN ('train', 'eval')")
    model = experiment.train_on_log(
        rows, spec, scratch_folder(spark, "crossed-model")
    ).model
    if model is None:
        example_schema = "example_id BIGINT, split STRING, clicked BIGINT"
        return create_small_dataframe(
            spark, [], f"{example_schema}, cross_bucket BIGINT, probability DOUBLE"
        )
    scored = model.score_encoded(
        model.transform.encode(rows.where("clicked IN (0, 1)"))
    )
    cross_column = slot_column(cross_name(ZONE_BY_COUNTRY))
    return with_slots(scored, spec).selectExpr(
        "example_id",
        "split",
        "clicked",
        f"{cross_column} AS cross_bucket",
        "probability",
    )


def train_wide_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and export a model on all 39 features of the wide log, and score its held-out rows."""
    result = experiment.train_on_log(
        read_valid_wide_rows(spark, data_dir),
        WIDE_SPEC,
        scratch_folder(spark, "wide-model"),
    )
    return _predict_held_out(
        result, "example_id BIGINT, clicked BIGINT, probability DOUBLE"
    )


def run_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and export from stored shards, and return the reloaded model's scores."""
    result = experiment.run_experiment(
        spark,
        get_table_path(data_dir, "example_shards"),
        scratch_folder(spark, "experiment"),
        transform=load_model(spark, data_dir).transform,
    )
    return _predict_held_out(
        result, "shard_id BIGINT, record_no BIGINT, clicked BIGINT, probability DOUBLE"
    )


def continue_training(
    spark: SparkSession, data_dir: str, first_passes: int = 2
) -> DataFrame:
    """Warm-start from the latest export, publish the model and return the old and new weights.

    If training pauses after ``first_passes`` passes, it is resumed once.
    """
    # The warehouse is read-only here, so copy the deployed exports and publish alongside the copy.
    model_dir = scratch_folder(spark, "continued-model")
    for table_name in ("export_vocabulary", "export_weights"):
        read_table(spark, data_dir, table_name).write.parquet(
            get_table_path(model_dir, table_name)
        )
    deployed_model = load_model(spark, model_dir)
    rows = read_table(spark, data_dir, "click_log")
    result = experiment.continue_training(
        rows, deployed_model, model_dir, max_passes=first_passes
    )
    if result.status == "paused":
        result = experiment.continue_training(rows, deployed_model, model_dir)
    model = result.model
    weights = (
        model.weights
        if model
        else create_small_dataframe(spark, [], training.WEIGHTS_SCHEMA)
    )
    initial_weights = deployed_model.weights.withColumnRenamed("weight", "start_weight")
    return weights.join(initial_weights, ["feature", "slot"], "left").selectExpr(
        "feature",
        "slot",
        "examples",
        "coalesce(start_weight, 0) AS start_weight",
        "weight",
    )


def report_to_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from ad report to model export and return the held-out scores."""
    report = read_table(spark, data_dir, "ad_report")
    return chain.report_to_model(report, scratch_folder(spark, "report-to-model"))


def logs_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on each configuration's logs, score its test log and return per-line results."""
    lines = read_table(spark, data_dir, "log_lines")
    return read_line_results(
        spark, predict_from_logs(lines, scratch_folder(spark, "served-logs"))
    )


def train_per_configuration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and export a separate default model for every configuration in the ad report."""
    summary = configurations.train_per_configuration(
        read_table(spark, data_dir, "ad_report"),
        scratch_folder(spark, "configuration-models"),
    )
    return summary.drop("train_log_loss")


def _train_configured(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    return configurations.train_configured_models(
        read_table(spark, data_dir, "report_lines"),
        read_table(spark, data_dir, "feature_configs"),
        read_table(spark, data_dir, "factor_catalog"),
        model_dir,
    )


def train_configured_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and export each configuration's model on its own factors, and return the metrics."""
    summary = _train_configured(
        spark, data_dir, scratch_folder(spark, "configured-models")
    )
    return summary.selectExpr(
        "config_id",
        *(
            f"array_join({kind}_factors, ',') AS {kind}_factors"
            for kind in FACTOR_KINDS
        ),
        "train_examples",
        "eval_examples",
        "objective",
        "train_log_loss",
        "eval_log_loss",
    )


def score_configured_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and reload each configuration's model, then score its held-out report lines."""
    model_dir = scratch_folder(spark, "configured-models")
    _train_configured(spark, data_dir, model_dir)
    held_out = read_table(spark, data_dir, "report_lines").where(
        "split = 'eval' OR line_no = 0"
    )
    return configurations.score_configured_reports(held_out, model_dir)


def l2_regularization_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute losses for L2 strengths around the default and export the best model on eval."""
    rows = read_table(spark, data_dir, "click_log")
    model_dir = scratch_folder(spark, "l2-path")
    summary = tuning.l2_regularization_path(rows, DEFAULT_SPEC, L2_STRENGTHS, model_dir)
    return summary.selectExpr(
        "CAST(l2 AS INT)", "objective", "train_log_loss", "eval_log_loss"
    )


def tune_frequency_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare vocabulary size and held-out loss across frequency thresholds."""
    rows = read_table(spark, data_dir, "click_log")
    summary = tuning.tune_frequency_threshold(rows, DEFAULT_SPEC, FREQUENCY_THRESHOLDS)
    return summary.select("threshold", "vocabulary_size", "objective", "eval_log_loss")


def backtest_weekly_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest retraining every Monday, evaluating each model on the week that follows."""
    rows = read_table(spark, data_dir, "click_log")
    return tuning.backtest_weekly_retraining(rows, DEFAULT_SPEC).selectExpr(
        "week_start",
        "train_examples",
        "eval_examples AS test_examples",
        "eval_log_loss AS test_log_loss",
    )


def rank_features_by_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the increase in held-out loss from refitting the wide model without each feature."""
    return ablation.rank_features_by_ablation(
        read_valid_wide_rows(spark, data_dir), WIDE_SPEC
    )


def search_feature_crosses(
    spark: SparkSession,
    data_dir: str,
    min_likelihood_ratio: float = cross_search.MIN_LIKELIHOOD_RATIO,
) -> DataFrame:
    """Search the wide log for feature crosses and return them in selection order.

    Each cross must improve the eval likelihood by a factor of ``min_likelihood_ratio``.
    """
    return cross_search.search_feature_crosses(
        read_valid_wide_rows(spark, data_dir),
        WIDE_SPEC,
        min_likelihood_ratio=min_likelihood_ratio,
    )
