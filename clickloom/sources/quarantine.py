"""Quarantine rejected rows with their reason instead of failing the job or silently dropping them.

Parsers add a ``status`` column that holds either ``ok`` or the rejection reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.sources.versions import resolve

QUARANTINE_FOLDER = "quarantine"


def select_valid_rows(df: DataFrame) -> DataFrame:
    """Return the valid rows without the ``status`` and ``rejected_text`` columns."""
    return df.where("status = 'ok'").drop("status", "rejected_text")


def rejected(df: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of the rejected rows, plus their ``reason``."""
    return df.where("status <> 'ok'").selectExpr(*columns, "status AS reason")


def require_accepted(df: DataFrame) -> DataFrame:
    """Drop the validation columns, failing the job when a rejected row is evaluated."""
    error_expr = "raise_error(concat('rejected input (', status, '): ', coalesce(rejected_text, '')))"
    return df.where(f"IF(status = 'ok', true, {error_expr})").drop(
        "status", "rejected_text"
    )


def write_quarantine(rejected_df: DataFrame, output_dir: str) -> None:
    """Write rejected rows alongside a job's output."""
    rejected_df.hint("rebalance").write.parquet(f"{output_dir}/{QUARANTINE_FOLDER}")


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the rows rejected by the latest run of a job."""
    return spark.read.parquet(f"{resolve(spark, output_dir)}/{QUARANTINE_FOLDER}")
