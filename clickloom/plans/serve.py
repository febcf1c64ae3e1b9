"""Batch scoring of serialized requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators.lookup import join_lookup
from clickloom.sources.exports import load_model
from clickloom.sources.quarantine import rejected, write_quarantine
from clickloom.sources.requests import decode_requests, read_requests
from clickloom.sources.versions import publish_version, resolve
from clickloom.spec import BIAS
from clickloom.workspace import cached


def score_prediction_requests(
    spark: SparkSession,
    requests_path: str,
    model_dir: str,
    output_root: str,
    export_id: int | None = None,
    config_id: str | None = None,
) -> str:
    """Write one prediction per request, using the transform and weights of a single export.

    Requests that cannot be decoded get the status ``bad`` and are quarantined with a reason.
    Predictions for request files include ``config_id``, ``file`` and ``line_no``. If the export has
    per-configuration models, each request is scored by its configuration's model, or gets the
    status ``no_model`` if there is none. ``config_id`` filters both the request files and a
    per-configuration export to one configuration.
    """
    model = load_model(spark, model_dir, export_id)
    rows = read_requests(spark, requests_path)
    key_cols = rows.drop("body").columns
    if config_id is not None:
        model = model.only(config_id=config_id) if model.transform.by else model
        rows = (
            rows.where(rows["config_id"] == config_id)
            if "config_id" in key_cols
            else rows
        )
    status_expr = "IF(status = 'ok', 'ok', 'bad')"
    if model.transform.by:
        if "config_id" not in key_cols:
            raise ValueError(
                "the export holds a model per configuration; choose one by config_id"
            )
        trained_configs = model.weights.where(f"feature = '{BIAS}'").selectExpr(
            "config_id", "true trained"
        )
        rows = join_lookup(rows, trained_configs, ["config_id"])
        status_expr = (
            f"IF(status = 'ok' AND trained IS NULL, 'no_model', {status_expr})"
        )
    decoded = decode_requests(rows, model.spec)
    with cached(decoded) as requests, publish_version(spark, output_root) as folder:
        predictions = model.score(requests).selectExpr(
            *key_cols,
            f"{status_expr} AS status",
            *(
                f"IF({status_expr} = 'ok', {name}, NULL) AS {name}"
                for name in ("logit", "probability", "predicted_class")
            ),
        )
        # Deduplicate after scoring: redeliveries are identical, and scores are far cheaper to shuffle.
        predictions.distinct().write.parquet(f"{folder}/predictions")
        write_quarantine(rejected(requests, *key_cols, "body").distinct(), folder)
    return folder


def read_predictions(spark: SparkSession, output_root: str) -> DataFrame:
    """Read the predictions from the latest completed run."""
    return spark.read.parquet(f"{resolve(spark, output_root)}/predictions")
