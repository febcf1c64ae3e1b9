"""Batch scoring and exact evaluation metrics for exported models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import metrics, monitoring
from clickloom.queries import sql_fragments as sql
from clickloom.queries.inputs import score_held_out_rows, read_labeled_split
from clickloom.sources.exports import (
    load_model,
    get_latest_export_ids,
    load_stored_models,
)
from clickloom.sources.tables import read_table
from clickloom.spec import DEFAULT_SPEC

_HELD_OUT_SCORES = sql.scored(sql.HELD_OUT_ROWS)


def score_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every unlabeled row with the latest export."""
    model = load_model(spark, data_dir)
    export_id = "NULL" if model.export_id is None else model.export_id
    return model.score(read_table(spark, data_dir, "predict_log")).selectExpr(
        "example_id",
        f"CAST({export_id} AS BIGINT) AS export_id",
        "logit",
        "probability",
        "predicted_class",
    )


PREDICTIONS_SQL = f"""
SELECT example_id, export_id, logit, probability, (logit > 0)::INT AS predicted_class
FROM {sql.scored("predict_log")}"""


def evaluate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics for the latest export on the full eval split."""
    score_counts_df = metrics.score_counts(
        score_held_out_rows(spark, data_dir), "clicked"
    )
    return metrics.evaluate_classifier(score_counts_df).drop("positives")


HELD_OUT_METRICS_SQL = f"""
SELECT count(*) AS examples, avg(clicked) AS label_mean, avg(probability) AS probability_mean,
    {sql.LOG_LOSS} AS log_loss, avg(((logit > 0)::INT = clicked)::INT) AS accuracy,
    avg(clicked) FILTER (logit > 0) AS precision_score,
    avg((logit > 0)::INT) FILTER (clicked = 1) AS recall_score, {sql.ROC_AUC} AS roc_auc,
    avg(precision_from_here) FILTER (clicked = 1) AS pr_auc
FROM (
    SELECT *, avg(clicked) OVER (ORDER BY logit DESC) AS precision_from_here
    FROM {sql.ranked(_HELD_OUT_SCORES)})"""


def compare_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stored exports on the same held-out rows to choose which one to serve."""
    eval_df = read_labeled_split(spark, data_dir, "eval")
    ranking_df = monitoring.compare_exports(
        eval_df, load_stored_models(spark, data_dir)
    )
    return ranking_df.select(
        "export_id", "examples", "log_loss", "roc_auc", "loss_rank"
    )


_SCORES_BY_EXPORT = sql.scored(
    sql.HELD_OUT_ROWS, "(SELECT DISTINCT export_id FROM export_weights)"
)

EXPORT_RANKING_SQL = f"""
SELECT export_id, count(*) AS examples, {sql.LOG_LOSS} AS log_loss, {sql.ROC_AUC} AS roc_auc,
    row_number() OVER (ORDER BY {sql.LOG_LOSS}, export_id DESC)::INT AS loss_rank
FROM {sql.ranked(_SCORES_BY_EXPORT, "export_id")} GROUP BY export_id"""


def evaluate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute held-out metrics per zone and per country to find underperforming segments."""
    segment_metrics_df = monitoring.evaluate_by_segment(
        score_held_out_rows(spark, data_dir), "clicked", DEFAULT_SPEC.categoricals
    )
    return segment_metrics_df.select(
        "feature",
        "token",
        "examples",
        "positives",
        "probability_mean",
        "log_loss",
        "roc_auc",
    )


SEGMENT_METRICS_SQL = f"""
SELECT feature, token, count(*) AS examples, sum(clicked)::BIGINT AS positives,
    avg(probability) AS probability_mean, {sql.LOG_LOSS} AS log_loss, {sql.ROC_AUC} AS roc_auc
FROM {sql.ranked(sql.tokens(_HELD_OUT_SCORES), "feature, token")} GROUP BY feature, token"""


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC and precision-recall curves on the held-out rows."""
    score_counts_df = metrics.score_counts(
        score_held_out_rows(spark, data_dir), "clicked"
    )
    return metrics.threshold_curve(score_counts_df)


CURVE_POINTS_SQL = f"""
WITH points AS (
    SELECT row_number() OVER down AS point_no, logit,
        (sum(sum(clicked)) OVER down)::BIGINT AS true_positives,
        (sum(sum(1 - clicked)) OVER down)::BIGINT AS false_positives
    FROM {_HELD_OUT_SCORES} GROUP BY logit WINDOW down AS (ORDER BY logit DESC)
)
SELECT *, true_positives / (true_positives + false_positives) AS precision_score,
    true_positives / nullif(max(true_positives) OVER (), 0) AS recall_score,
    false_positives / nullif(max(false_positives) OVER (), 0) AS false_positive_rate
FROM points"""


def calibration_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed click rates per score decile on the held-out rows."""
    scored_df = score_held_out_rows(spark, data_dir)
    deciles_df = metrics.calibration_by_quantile(
        scored_df, "clicked", "example_id", parts=10
    )
    return deciles_df.withColumnRenamed("part", "decile")


DECILE_CALIBRATION_SQL = f"""
SELECT decile, count(*) AS examples, sum(clicked)::BIGINT AS positives,
    avg(probability) AS probability_mean, avg(clicked) AS click_rate,
    sum(sum(clicked)) OVER (ORDER BY decile) / nullif(sum(sum(clicked)) OVER (), 0)
        AS captured_share
FROM (
    SELECT *, (10 * (row_number() OVER (ORDER BY logit DESC, example_id) - 1)
        // count(*) OVER () + 1)::INT AS decile
    FROM {_HELD_OUT_SCORES})
GROUP BY decile"""


def export_score_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-country prediction shift between the two latest exports."""
    export_ids = get_latest_export_ids(spark, data_dir, 2)
    serving_df = read_table(spark, data_dir, "predict_log").selectExpr(
        "*", "coalesce(categorical_feature_3, '') AS geo"
    )
    if len(export_ids) < 2:
        serving_df = serving_df.where("false")
        export_ids = [0, 0]
    new_id, old_id = export_ids
    return monitoring.compute_score_shift(
        serving_df, load_stored_models(spark, data_dir), old_id, new_id, ["geo"]
    )


_PREVIOUS_EXPORT = """(SELECT DISTINCT export_id FROM export_weights
    ORDER BY export_id DESC LIMIT 1 OFFSET 1)"""

SCORE_SHIFT_SQL = f"""
SELECT coalesce(n.categorical_feature_3, '') AS geo, count(*) AS examples,
    avg(o.probability) AS old_mean, avg(n.probability) AS new_mean,
    avg(abs(n.probability - o.probability)) AS mean_shift,
    max(abs(n.probability - o.probability)) AS max_shift,
    count(*) FILTER ((n.logit > 0) <> (o.logit > 0)) AS class_flips
FROM {sql.scored("predict_log")} n JOIN {sql.scored("predict_log", _PREVIOUS_EXPORT)} o
    USING (example_id)
GROUP BY geo"""


def top_token_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 zones and countries by contribution to serving scores, per direction."""
    serving_df = read_table(spark, data_dir, "predict_log")
    return monitoring.get_top_token_contributions(
        serving_df, load_model(spark, data_dir), top=50
    )


TOP_CONTRIBUTIONS_SQL = f"""
WITH traffic AS (
    SELECT feature, token, token_index % 10000 AS slot, count(*) AS token_rows
    FROM {sql.tokens("predict_log")} JOIN {sql.DEPLOYED_VOCABULARY} USING (feature, token)
    WHERE token <> '' AND token_index >= 0 GROUP BY ALL
), weighed AS (
    SELECT *, weight * token_rows AS contribution, if(weight > 0, 'up', 'down') AS direction
    FROM traffic JOIN export_weights USING (feature, slot)
    WHERE export_id = {sql.NEWEST_EXPORT} AND weight <> 0
)
SELECT feature, direction,
    row_number() OVER (PARTITION BY feature, direction ORDER BY abs(contribution) DESC, token)::INT
        AS contribution_rank,
    token, weight, token_rows, contribution
FROM weighed QUALIFY contribution_rank <= 50"""


def serving_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between the training and serving data."""
    return monitoring.compute_serving_drift(
        read_labeled_split(spark, data_dir, "train"),
        read_table(spark, data_dir, "predict_log"),
        load_model(spark, data_dir).transform,
    )


DRIFT_SQL = f"""
WITH sides AS (
    SELECT * REPLACE ({sql.bucket("int_feature_1")} AS int_feature_1) FROM (
        SELECT *, true AS is_train FROM {sql.TRAIN_ROWS}
        UNION ALL BY NAME SELECT *, false AS is_train FROM predict_log)
), bins AS (
    SELECT feature,
        CASE WHEN feature = 'int_feature_1' OR token = '' OR token_index IS NOT NULL THEN token
        END AS bin,
        count(*) FILTER (is_train) AS train, count(*) FILTER (NOT is_train) AS served
    FROM {sql.tokens("sides", DEFAULT_SPEC.features)}
    LEFT JOIN {sql.DEPLOYED_VOCABULARY} USING (feature, token) GROUP BY feature, bin
), shares AS (
    SELECT *, (train + 0.5) / sum(train + 0.5) OVER (PARTITION BY feature) AS p,
        (served + 0.5) / sum(served + 0.5) OVER (PARTITION BY feature) AS q
    FROM bins
)
SELECT feature, count(p) AS bin_count, coalesce(sum((q - p) * ln(q / p)), 0) AS psi,
    coalesce(sum(train) FILTER (bin IS NULL), 0)::BIGINT AS train_unknown,
    coalesce(sum(served) FILTER (bin IS NULL), 0)::BIGINT AS predict_unknown
FROM (SELECT unnest({DEFAULT_SPEC.features}) AS feature) LEFT JOIN shares USING (feature)
GROUP BY feature"""
