"""Queries for fitting, saving, applying and comparing vocabularies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import vocabulary
from clickloom.operators.profiling import sweep_thresholds, token_counts_by_split
from clickloom.operators.vocabulary import Transform
from clickloom.plans.token_store import TokenStore
from clickloom.queries import sql_fragments as sql
from clickloom.queries.inputs import (
    read_labeled_split,
    read_valid_wide_rows,
    read_wide_text,
)
from clickloom.sources import transforms
from clickloom.sources.exports import load_model
from clickloom.sources.tables import read_table
from clickloom.sources.versions import publish_version
from clickloom.spec import DEFAULT_SPEC, WIDE_SPEC
from clickloom.workspace import scratch_folder

SWEPT_THRESHOLDS = (1, 10, 50, 100, 1000)

_ENCODED_FEATURES = """coalesce(int_feature_1, -1) AS int_feature_1,
    categorical_feature_2_id, categorical_feature_3_id"""


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each categorical feature's tokens in the wide log's train and eval splits."""
    rows = read_wide_text(spark, data_dir).where("split IN ('train', 'eval')")
    return token_counts_by_split(rows, WIDE_SPEC.categoricals)


TOKEN_COUNTS_SQL = f"""
SELECT feature, token, count(*) FILTER (split = 'train') AS train_count,
    count(*) FILTER (split = 'eval') AS eval_count
FROM {sql.tokens("wide_log", WIDE_SPEC.categoricals)}
WHERE split IN ('train', 'eval') GROUP BY feature, token"""


def _fit_and_reload_transform(spark: SparkSession, data_dir: str) -> Transform:
    fitted_vocab = vocabulary.fit_vocabulary(
        read_labeled_split(spark, data_dir, "train"), DEFAULT_SPEC
    )
    with publish_version(spark, scratch_folder(spark, "transform")) as transform_dir:
        transforms.save_transform(Transform(DEFAULT_SPEC, fitted_vocab), transform_dir)
    return transforms.load_transform(spark, transform_dir)


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit vocabularies on the training split, save them and read them back."""
    return _fit_and_reload_transform(spark, data_dir).vocabulary


VOCABULARY_SQL = f"FROM {sql.TRAIN_VOCABULARY}"


def save_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a transform, then use it to encode ``predict_log``."""
    transform = _fit_and_reload_transform(spark, data_dir)
    encoded = transform.encode(read_table(spark, data_dir, "predict_log"))
    return encoded.select(
        "example_id", *DEFAULT_SPEC.encoded_schema(labeled=False).names
    )


RELOADED_ENCODING_SQL = f"""
SELECT example_id, {_ENCODED_FEATURES} FROM {sql.encoded("predict_log", sql.TRAIN_VOCABULARY)}"""


def fit_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit vocabularies on the training split and return the encoded split."""
    encoded, _ = vocabulary.fit_transform(
        read_labeled_split(spark, data_dir, "train"), DEFAULT_SPEC
    )
    return encoded.select("example_id", *DEFAULT_SPEC.encoded_schema().names)


def transform_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the held-out split using vocabularies fitted only on the training split."""
    transform = Transform.fit(
        read_labeled_split(spark, data_dir, "train"), DEFAULT_SPEC
    )
    encoded = transform.encode(read_labeled_split(spark, data_dir, "eval"))
    return encoded.select("example_id", *DEFAULT_SPEC.encoded_schema().names)


_ENCODED_CLICKS = f"""
SELECT example_id, clicked, {_ENCODED_FEATURES}
FROM {sql.encoded("click_log", sql.TRAIN_VOCABULARY)} WHERE clicked IS NOT NULL"""

ENCODED_TRAIN_SQL = f"{_ENCODED_CLICKS} AND split = 'train'"
ENCODED_EVAL_SQL = f"{_ENCODED_CLICKS} AND split = 'eval'"


def apply_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode ``predict_log`` using the latest export's vocabulary."""
    transform = load_model(spark, data_dir).transform
    encoded = transform.encode(read_table(spark, data_dir, "predict_log"))
    return encoded.select(
        "example_id", *DEFAULT_SPEC.encoded_schema(labeled=False).names
    )


DEPLOYED_ENCODING_SQL = f"""
SELECT example_id, {_ENCODED_FEATURES} FROM {sql.encoded("predict_log", sql.DEPLOYED_VOCABULARY)}"""


def merge_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the training rows' token counts, then upsert counts from the later rows.

    The later batch is merged twice to exercise idempotency.
    """
    rows = read_table(spark, data_dir, "click_log").where("clicked IS NOT NULL")
    store = TokenStore(
        spark, scratch_folder(spark, "token-counts"), DEFAULT_SPEC.categoricals
    )
    incremental_rows = rows.where("split <> 'train'")
    store.merge("history", rows.where("split = 'train'"))
    store.merge("later", incremental_rows)
    store.merge("later", incremental_rows)
    return store.counts().selectExpr(
        "*", f"token_count >= {DEFAULT_SPEC.frequency_threshold} AS in_vocabulary"
    )


MERGED_COUNTS_SQL = f"""
SELECT feature, token, count(*) AS token_count,
    min(logged_at)::DATE AS first_date, max(logged_at)::DATE AS last_date,
    CASE WHEN bool_and(split = 'train') THEN 'unchanged'
        WHEN bool_or(split = 'train') THEN 'updated' ELSE 'inserted' END AS merge_action,
    count(*) >= 100 AS in_vocabulary
FROM {sql.tokens("click_log")} WHERE clicked IS NOT NULL AND token <> '' GROUP BY feature, token"""


def vocabulary_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which tokens a refit would add, drop or reindex in the deployed vocabulary."""
    train_rows = read_labeled_split(spark, data_dir, "train")
    return vocabulary.compare_vocabularies(
        vocabulary.token_counts(train_rows, DEFAULT_SPEC.categoricals),
        DEFAULT_SPEC.frequency_threshold,
        load_model(spark, data_dir).transform.vocabulary,
    )


VOCABULARY_CHANGES_SQL = f"""
SELECT feature, token, deployed.token_index AS old_index, fresh.token_index AS new_index,
    coalesce(n, 0) AS train_count,
    CASE WHEN old_index IS NULL THEN 'added' WHEN new_index IS NULL THEN 'dropped'
        WHEN old_index = new_index THEN 'kept' ELSE 'moved' END AS change_kind
FROM {sql.DEPLOYED_VOCABULARY} deployed
FULL JOIN {sql.TRAIN_VOCABULARY} fresh USING (feature, token)
LEFT JOIN (SELECT feature, token, count(*) AS n FROM {sql.tokens(sql.TRAIN_ROWS)} GROUP BY ALL)
    USING (feature, token)"""


def vocabulary_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare vocabulary size and coverage across frequency thresholds on the wide log."""
    return sweep_thresholds(
        read_valid_wide_rows(spark, data_dir), WIDE_SPEC, SWEPT_THRESHOLDS
    )


THRESHOLD_SWEEP_SQL = f"""
WITH counts AS (
    SELECT feature, token, count(*) FILTER (split = 'train') AS train,
        count(*) FILTER (split = 'eval') AS eval
    FROM {sql.tokens(sql.VALID_WIDE_ROWS, WIDE_SPEC.categoricals)} GROUP BY feature, token
), checked AS (
    SELECT *, coalesce(token <> '' AND train >= threshold, false) AS known
    FROM (SELECT unnest({list(WIDE_SPEC.categoricals)}) AS feature)
        LEFT JOIN counts USING (feature),
        (SELECT unnest({list(SWEPT_THRESHOLDS)}) AS threshold)
)
SELECT feature, threshold, count(*) FILTER (known) AS vocabulary_size,
    greatest(vocabulary_size - 10000, 0) AS overflow_tokens,
    sum(train * known::INT) / nullif(sum(train), 0) AS train_coverage,
    sum(eval * known::INT) / nullif(sum(eval), 0) AS eval_coverage
FROM checked GROUP BY feature, threshold"""
