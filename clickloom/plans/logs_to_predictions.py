"""Pipeline from train, eval and test logs to per-configuration models and predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators.group_training import train_per_group
from clickloom.operators.patterns import count_patterns
from clickloom.operators.training import DEFAULT_L2
from clickloom.plans.configurations import BY_CONFIG, export_models_with_summary
from clickloom.plans.preprocess import preprocess_lines, read_exported_examples
from clickloom.plans.serve import read_predictions, score_prediction_requests
from clickloom.sources.quarantine import read_quarantine
from clickloom.sources.transforms import load_transform
from clickloom.sources.versions import publish_version, resolve
from clickloom.spec import DEFAULT_SPEC, FeatureSpec


def predict_from_logs(
    lines: DataFrame,
    output_root: str,
    spec: FeatureSpec = DEFAULT_SPEC,
    l2: float = DEFAULT_L2,
) -> str:
    """Preprocess, train, export and score; publish ``features``, ``model`` and ``predictions``.

    ``lines`` may come from ``read_log_folders``, optionally filtered to one configuration, or from
    ``read_log_files``. The spec sets bucket boundaries, id space and crosses. Training reads the
    written shards, and the reloaded export scores the written requests. All three outputs are
    published atomically, so results from runs with different settings are never mixed.
    """
    spark = lines.sparkSession
    with publish_version(spark, output_root) as folder:
        features_dir = preprocess_lines(lines, f"{folder}/features", spec)
        examples = read_exported_examples(spark, features_dir)
        patterns = count_patterns(examples, spec, [*BY_CONFIG, "split"])
        fit_result = train_per_group(patterns, spec, BY_CONFIG, l2)
        export_models_with_summary(
            fit_result,
            load_transform(spark, features_dir),
            f"{folder}/model",
            wanted=lines,
        )
        score_prediction_requests(
            spark, features_dir, f"{folder}/model", f"{folder}/predictions"
        )
    return folder


def read_line_results(spark: SparkSession, output_root: str) -> DataFrame:
    """Return the status and probability of each test line that has a ``line_id``.

    The status is ``ok``, ``no_model`` or ``rejected``.
    """
    folder = resolve(spark, output_root)
    scored = read_predictions(spark, f"{folder}/predictions").selectExpr(
        "request_id AS line_id", "config_id", "status", "probability"
    )
    rejected_rows = read_quarantine(spark, f"{folder}/features").where("split = 'test'")
    return scored.union(
        rejected_rows.selectExpr("line_id", "config_id", "'rejected'", "NULL")
    )
