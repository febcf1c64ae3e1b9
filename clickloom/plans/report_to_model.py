"""End-to-end pipeline from an ad report to click logs, features, a model and held-out scores."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from clickloom.functions.arrow import create_small_dataframe
from clickloom.functions.sql import string_literal, aliased_columns, with_expressions
from clickloom.operators.conversions import build_labeled_examples
from clickloom.operators.parsing import parse_log_lines
from clickloom.operators.training import DEFAULT_L2
from clickloom.plans.experiment import run_experiment
from clickloom.plans.preprocess import preprocess_click_logs
from clickloom.sources.click_logs import (
    EVAL_LOG,
    format_log_lines,
    read_log_folders,
    write_log_folders,
)
from clickloom.sources.exports import list_active_exports, load_metrics, load_model
from clickloom.sources.transforms import load_transform
from clickloom.sources.versions import get_latest_version_path, publish_version
from clickloom.spec import DEFAULT_SPEC

POOLED = "pooled"
SCORES_SCHEMA = (
    "int_feature_1 BIGINT, categorical_feature_2 STRING, categorical_feature_3 STRING, "
    "examples BIGINT, positives BIGINT, probability DOUBLE"
)


def report_to_model(
    report: DataFrame,
    work_dir: str,
    frequency_threshold: int | None = None,
    l2: float = DEFAULT_L2,
) -> DataFrame:
    """Train one model on the report rows of all configurations, and score the held-out rows.

    The stages publish ``logs``, ``features`` and ``model`` under ``work_dir``. Stages already
    published with the same settings are skipped, so a rerun resumes an interrupted pipeline; use a
    new folder for new data. Unlabeled rows are quarantined in the features stage, and rows with a
    label other than 0 or 1 in the model stage.

    Returns the ``examples``, ``positives`` and ``probability`` of each distinct raw eval row, as
    scored by the reloaded export. The result is empty unless the training data has both classes.
    """
    spark, spec = report.sparkSession, DEFAULT_SPEC
    if frequency_threshold is not None:
        spec = replace(spec, frequency_threshold=frequency_threshold)
    logs_dir, features_dir, model_dir = (
        f"{work_dir}/{stage}" for stage in ("logs", "features", "model")
    )

    if not get_latest_version_path(spark, logs_dir):
        pooled_report = with_expressions(report, {"config_id": string_literal(POOLED)})
        examples = build_labeled_examples(pooled_report, keep=["config_id", "split"])
        with publish_version(spark, logs_dir) as folder:
            write_log_folders(
                format_log_lines(examples, spec.fields()), folder, gather=False
            )
    if (
        not get_latest_version_path(spark, features_dir)
        or load_transform(spark, features_dir).spec != spec
    ):
        preprocess_click_logs(
            spark, logs_dir, features_dir, spec=spec, example_format="parquet"
        )
    if (
        not list_active_exports(spark, model_dir)
        or load_model(spark, model_dir).spec != spec
        or load_metrics(spark, model_dir)["l2"] != l2
    ):
        training_result = run_experiment(spark, features_dir, model_dir, POOLED, l2=l2)
        if training_result.model is None:
            return create_small_dataframe(spark, [], SCORES_SCHEMA)

    fields = spec.fields(labeled=False)
    held_out = (
        parse_log_lines(read_log_folders(spark, logs_dir, [EVAL_LOG]), spec)
        .where(f"{spec.label} IN (0, 1)")
        .groupBy(*fields)
        .agg(
            *aliased_columns(
                {"examples": "count(*)", "positives": f"sum({spec.label})"}
            )
        )
    )
    scored = load_model(spark, model_dir).score(held_out)
    return scored.select(*fields, "examples", "positives", "probability")
