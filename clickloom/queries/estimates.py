"""Approximate queries with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions.sql import aliased_columns
from clickloom.functions.text import parse_integer
from clickloom.operators import cross_sizes, sketches
from clickloom.operators.metrics import score_counts
from clickloom.operators.monitoring import summarize_exports
from clickloom.operators.uncertainty import approx_auc, bootstrap_intervals
from clickloom.queries.inputs import score_held_out_rows, read_wide_text
from clickloom.sources.exports import load_stored_models
from clickloom.sources.tables import read_table
from clickloom.spec import WIDE_SPEC


def _read_wide_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_wide_text(spark, data_dir).where("split = 'train'")


def approx_distinct_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each categorical feature in the wide log to size its ID space."""
    return sketches.approx_distinct_tokens(
        read_wide_text(spark, data_dir), WIDE_SPEC.categoricals
    )


def approx_frequent_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which tokens occur in at least 1% of the wide log's training rows to detect skew."""
    frequent_tokens_df = sketches.approx_frequent_tokens(
        _read_wide_train(spark, data_dir), WIDE_SPEC.categoricals
    )
    return frequent_tokens_df.withColumnRenamed("total_rows", "train_rows")


def approx_integer_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the wide log's integer quantiles and the bucket boundary count that covers them."""
    integer_columns = aliased_columns(
        {name: parse_integer(name) for name in WIDE_SPEC.integers}
    )
    return sketches.approx_integer_quantiles(
        _read_wide_train(spark, data_dir).select(*integer_columns), WIDE_SPEC.integers
    )


def approx_cross_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality and hash bucket load factor of each pairwise feature cross."""
    cardinalities_df = cross_sizes.estimate_cross_cardinalities(
        _read_wide_train(spark, data_dir), WIDE_SPEC.categoricals
    )
    return cardinalities_df.selectExpr(
        "CAST(substring_index(feature_a, '_', -1) AS INT) AS feature_a",
        "CAST(substring_index(feature_b, '_', -1) AS INT) AS feature_b",
        "filled_rows",
        "distinct_pairs",
        f"distinct_pairs / {WIDE_SPEC.cross_buckets} AS bucket_load",
    )


def approx_daily_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stored export's daily ROC AUC to within 0.01 to monitor model degradation."""
    log_df = read_table(spark, data_dir, "click_log").where("logged_at IS NOT NULL")
    return summarize_exports(
        log_df.selectExpr("*", "to_date(logged_at) AS log_date"),
        load_stored_models(spark, data_dir),
        lambda scored_df: approx_auc(
            scored_df, "clicked", ["export_id", "log_date"], tolerance=0.01
        ),
    )


def metric_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap intervals for the latest export's held-out log loss and ROC AUC."""
    return bootstrap_intervals(
        score_counts(score_held_out_rows(spark, data_dir), "clicked")
    )
