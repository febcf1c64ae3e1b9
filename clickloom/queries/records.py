"""Queries for record shards and prediction requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators.metrics import evaluate_classifier, merge_score_counts
from clickloom.plans import preprocess, serve
from clickloom.queries import sql_fragments as sql
from clickloom.queries.inputs import read_wide_text
from clickloom.sources import shard_reader
from clickloom.sources.click_logs import (
    EVAL_LOG,
    TEST_LOG,
    TRAIN_LOG,
    write_log_folders,
)
from clickloom.sources.exports import load_model
from clickloom.sources.quarantine import select_valid_rows, rejected, write_quarantine
from clickloom.sources.requests import decode_requests
from clickloom.sources.shard_writer import EVAL_PREFIX
from clickloom.sources.tables import REPORT_FIELDS, read_table, get_table_path
from clickloom.sources.versions import publish_version
from clickloom.spec import DEFAULT_SPEC, WIDE_SPEC, id_column
from clickloom.workspace import materialize, scratch_folder, ensure_min_partitions


def _restore_log_files(
    spark: SparkSession, data_dir: str, file_names: Sequence[str]
) -> str:
    """Restore the given log files from ``log_lines`` and return their root directory."""
    lines = read_table(spark, data_dir, "log_lines")
    with publish_version(spark, scratch_folder(spark, "log-files")) as logs_dir:
        write_log_folders(lines.where(lines["file_name"].isin(*file_names)), logs_dir)
    return logs_dir


def preprocess_click_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each configuration's train and eval logs into shards and read the records back."""
    logs_dir = _restore_log_files(spark, data_dir, [TRAIN_LOG, EVAL_LOG])
    output_dir = preprocess.preprocess_click_logs(
        spark, logs_dir, scratch_folder(spark, "features")
    )
    return preprocess.read_exported_examples(spark, output_dir)


ENCODED_LOGS_SQL = f"""
WITH kept AS (
    FROM {sql.PARSED_LOG_LINES} WHERE status = 'ok' AND file_name IN ('train.tsv', 'eval.tsv')
), train AS (FROM kept WHERE file_name = 'train.tsv'),
known AS {sql.vocabulary(sql.tokens("train"), "config_id, feature")}
SELECT config_id, replace(file_name, '.tsv', '') AS split, clicked, int_feature_1,
    categorical_feature_2_id, categorical_feature_3_id
FROM {sql.encoded("kept", "known", by="config_id")}"""


def preprocess_wide_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the wide log's 39 features into shuffled shards and read the records back."""
    output_dir = preprocess.preprocess_text_table(
        read_wide_text(spark, data_dir),
        WIDE_SPEC,
        scratch_folder(spark, "wide-features"),
    )
    records = preprocess.read_exported_examples(spark, output_dir)
    return records.select("example_id", "split", *WIDE_SPEC.encoded_schema().names)


ENCODED_WIDE_LOG_SQL = f"""
WITH kept AS (FROM {sql.VALID_WIDE_ROWS} WHERE split IN ('train', 'eval')),
train AS (FROM kept WHERE split = 'train'),
known AS MATERIALIZED {sql.vocabulary(sql.tokens("train", WIDE_SPEC.categoricals))}
SELECT example_id, split, {sql.integer("clicked")} AS clicked,
    {", ".join(f"coalesce({sql.integer(name)}, -1) AS {name}" for name in WIDE_SPEC.integers)},
    {", ".join(map(id_column, WIDE_SPEC.categoricals))}
FROM {sql.encoded("kept", "known", WIDE_SPEC.categoricals)}"""


def export_prediction_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the unlabeled logs as shards and request lines, and return the decoded requests."""
    logs_dir = _restore_log_files(spark, data_dir, [TEST_LOG])
    output_dir = preprocess.export_prediction_requests(
        spark, logs_dir, scratch_folder(spark, "requests")
    )
    lines = preprocess.read_request_lines(spark, output_dir)
    return decode_requests(lines, DEFAULT_SPEC).drop("status")


def score_prediction_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all requests, score them with the latest export and return the saved predictions."""
    requests_path = get_table_path(data_dir, "prediction_requests")
    output_dir = scratch_folder(spark, "predictions")
    serve.score_prediction_requests(spark, requests_path, data_dir, output_dir)
    return serve.read_predictions(spark, output_dir)


def write_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the typed ad report as record shards per split and read the records back."""
    report = ensure_min_partitions(read_table(spark, data_dir, "ad_report"))
    output_dir = preprocess.export_examples(
        report, REPORT_FIELDS, scratch_folder(spark, "examples")
    )
    return preprocess.read_exported_examples(spark, output_dir).drop("config_id")


REPORT_EXAMPLES_SQL = f"SELECT split, {', '.join(REPORT_FIELDS)} FROM ad_report"


def _decode(shards: DataFrame) -> DataFrame:
    return shard_reader.read_examples(
        shards.drop("file_name"), DEFAULT_SPEC.encoded_schema()
    )


def _quarantine_corrupt_shards(records: DataFrame) -> DataFrame:
    """Quarantine corrupt shards and return the valid records.

    The input is materialized first so that decoding runs only once.
    """
    records = materialize(records)
    corrupt_shards = rejected(records, "shard_id", "run_id")
    write_quarantine(corrupt_shards, scratch_folder(records.sparkSession, "shards"))
    return select_valid_rows(records)


def read_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all valid train and eval shards, quarantining corrupt shards with a reason."""
    shards = shard_reader.find_labeled_shards(
        spark, get_table_path(data_dir, "example_shards")
    )
    return _quarantine_corrupt_shards(_decode(shards)).select(
        "shard_id", "record_no", "run_id", "split", *DEFAULT_SPEC.encoded_schema().names
    )


def audit_example_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the integrity of each stored shard and report how much of it is readable."""
    shards = shard_reader.find_shards(spark, get_table_path(data_dir, "example_shards"))
    return shard_reader.audit_shards(shards)


def evaluate_example_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the latest export on the already encoded eval shards of each preprocessing run."""
    shards = shard_reader.find_shards(
        spark, get_table_path(data_dir, "example_shards"), [EVAL_PREFIX]
    )
    records = _decode(shards).selectExpr(
        "* EXCEPT (shard_id, record_no)",
        "IF(status = 'ok', NULL, shard_id) AS shard_id",
    )
    record_counts = _quarantine_corrupt_shards(
        records.groupBy(records.columns).count()
    ).where("clicked IN (0, 1)")
    patterns = record_counts.selectExpr(
        "*", "count AS examples", "count * clicked AS positives"
    )
    scored = load_model(spark, data_dir).score_encoded(patterns)
    run_metrics = evaluate_classifier(
        merge_score_counts(scored, ["run_id"]), ["run_id"]
    )
    return run_metrics.select(
        "run_id", "examples", "positives", "log_loss", "accuracy", "roc_auc"
    )
