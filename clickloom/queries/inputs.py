"""Shared helpers for reading query inputs from the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators.parsing import parse_text_fields
from clickloom.sources.exports import load_model
from clickloom.sources.quarantine import select_valid_rows
from clickloom.sources.tables import read_table
from clickloom.spec import WIDE_SPEC
from clickloom.workspace import ensure_min_partitions


def read_labeled_split(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """Read the labeled click log rows for the given split."""
    log_df = read_table(spark, data_dir, "click_log")
    return log_df.where(log_df["split"] == split).where("clicked IS NOT NULL")


def score_held_out_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the labeled eval split with the latest export."""
    return load_model(spark, data_dir).score(
        read_labeled_split(spark, data_dir, "eval")
    )


def read_wide_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the wide log with its fields as unparsed strings."""
    return ensure_min_partitions(read_table(spark, data_dir, "wide_log"))


def read_valid_wide_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the wide log, keeping rows whose label and integer features are valid integers."""
    return select_valid_rows(
        parse_text_fields(read_wide_text(spark, data_dir), WIDE_SPEC)
    )
