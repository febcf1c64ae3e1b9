"""Streaming queries that process all available input and return the final output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.queries import sql_fragments as sql
from clickloom.queries.inputs import read_labeled_split
from clickloom.sources.exports import load_model
from clickloom.sources.tables import stream_table
from clickloom.streaming import ingest, learning, monitors, serving
from clickloom.workspace import scratch_folder


def stream_prepare_click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the click log incrementally from the ad report stream."""
    output_dir = scratch_folder(spark, "streamed-log")
    ingest.start_click_log(
        stream_table(spark, data_dir, "ad_report"), output_dir
    ).awaitTermination()
    return ingest.read_appended_log(spark, output_dir)


DATED_CLICK_LOG_SQL = f"""
SELECT config_id, split, report_hour::DATE AS report_date, conversions AS clicked,
    impressions AS int_feature_1, zone_id::VARCHAR AS categorical_feature_2,
    nullif(geo, '') AS categorical_feature_3
FROM {sql.expanded("ad_report")}"""


def stream_encode_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode incoming log lines into examples using the deployed vocabulary."""
    output_dir = scratch_folder(spark, "streamed-examples")
    lines = stream_table(spark, data_dir, "log_lines")
    model = load_model(spark, data_dir)
    ingest.start_encoding(lines, model.transform, output_dir).awaitTermination()
    return ingest.build_encoded_examples_table().read(spark, output_dir)


DEPLOYED_LINE_ENCODING_SQL = f"""
SELECT line_id, config_id, file_name, clicked, int_feature_1,
    categorical_feature_2_id, categorical_feature_3_id
FROM {sql.encoded(sql.PARSED_LOG_LINES, sql.DEPLOYED_VOCABULARY)}
WHERE status = 'ok' AND file_name IN ('train.tsv', 'eval.tsv')"""


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming requests, returning one prediction each despite duplicate deliveries."""
    output_dir = scratch_folder(spark, "streamed-predictions")
    requests = stream_table(spark, data_dir, "prediction_requests")
    serving.start_scoring(
        requests, load_model(spark, data_dir), output_dir
    ).awaitTermination()
    return serving.PREDICTIONS.read(spark, output_dir)


def stream_new_frequent_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tokens that meet the frequency threshold but are not in the deployed vocabulary."""
    output_dir = scratch_folder(spark, "new-tokens")
    rows = stream_table(spark, data_dir, "click_log")
    model = load_model(spark, data_dir)
    monitors.start_new_token_monitor(
        rows, model.transform, output_dir
    ).awaitTermination()
    return monitors.NEW_TOKENS.read(spark, output_dir)


NEW_TOKENS_SQL = f"""
SELECT feature, token, count(*) AS token_count, count(*) FILTER (clicked = 1) AS positives,
    min(logged_at)::DATE AS first_date
FROM {sql.tokens("click_log")} ANTI JOIN {sql.DEPLOYED_VOCABULARY} USING (feature, token)
WHERE clicked IS NOT NULL AND token <> '' GROUP BY feature, token HAVING count(*) >= 100"""


def stream_hourly_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed model's log loss and calibration per event-time hour."""
    output_dir = scratch_folder(spark, "hourly-quality")
    rows = stream_table(spark, data_dir, "click_log")
    model = load_model(spark, data_dir)
    monitors.start_hourly_quality_monitor(rows, model, output_dir).awaitTermination()
    return monitors.HOURLY_QUALITY.read(spark, output_dir)


HOURLY_QUALITY_SQL = f"""
SELECT logged_at::DATE AS log_date, hour(logged_at)::INT AS log_hour, count(*) AS examples,
    sum(clicked)::BIGINT AS positives, sum(probability) AS expected_positives,
    {sql.LOG_LOSS} AS log_loss
FROM {sql.scored("click_log")} WHERE clicked IN (0, 1) AND logged_at IS NOT NULL GROUP BY ALL"""


def stream_unknown_token_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the out-of-vocabulary rate of scoring traffic over 24-hour sliding windows."""
    output_dir = scratch_folder(spark, "unknown-rates")
    rows = stream_table(spark, data_dir, "predict_log")
    model = load_model(spark, data_dir)
    monitors.start_unknown_token_rate_monitor(
        rows, model.transform, output_dir
    ).awaitTermination()
    return monitors.UNKNOWN_RATES.read(spark, output_dir)


UNKNOWN_RATES_SQL = f"""
WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, logged_at) - to_hours(unnest([0, 6, 12, 18])) AS opens
    FROM {sql.tokens("predict_log")} LEFT JOIN {sql.DEPLOYED_VOCABULARY} USING (feature, token)
    WHERE logged_at IS NOT NULL
)
SELECT opens::DATE AS start_date, hour(opens)::INT AS start_hour, feature, count(*) AS examples,
    count(*) FILTER (token = '') AS missing,
    count(*) FILTER (token <> '' AND token_index IS NULL) AS unknown_tokens,
    unknown_tokens / examples AS unknown_rate
FROM windowed GROUP BY opens, feature"""


def stream_online_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the deployed model on training batches in arrival order and return its new weights."""
    backlog = read_labeled_split(spark, data_dir, "train")
    deployed_model = load_model(spark, data_dir)
    weights = learning.train_on_backlog(
        backlog, deployed_model, scratch_folder(spark, "online-model")
    )
    return weights.drop("evidence")
