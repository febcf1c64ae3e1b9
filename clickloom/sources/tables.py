"""Schemas and readers for the ad network's warehouse tables, each a Parquet file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions.arrow import create_small_dataframe
from clickloom.spec import WIDE_SPEC

# The fields of the hourly ad report.
REPORT_COUNTERS = ("impressions", "clicks", "conversions", "revenue", "campaign_clicks")
REPORT_DIMENSIONS = ("zone_id", "banner_id", "geo", "browser", "proxy")
REPORT_FIELDS = REPORT_COUNTERS + REPORT_DIMENSIONS

_RAW_FEATURES = (
    "int_feature_1 BIGINT, categorical_feature_2 STRING, categorical_feature_3 STRING"
)

# Timestamps are UTC TIMESTAMP_NTZ values, so dates and hours never depend on the session time zone.
SCHEMAS = {
    "click_log": (
        "example_id BIGINT, split STRING, logged_at TIMESTAMP_NTZ, delivered_at TIMESTAMP_NTZ, "
        f"clicked BIGINT, {_RAW_FEATURES}"
    ),
    "predict_log": f"example_id BIGINT, logged_at TIMESTAMP_NTZ, {_RAW_FEATURES}",
    "log_lines": "line_id BIGINT, config_id STRING, file_name STRING, line STRING",
    "ad_report": (
        "config_id STRING, split STRING, report_hour TIMESTAMP_NTZ, delivered_at TIMESTAMP_NTZ, "
        "impressions BIGINT, clicks BIGINT, conversions BIGINT, revenue BIGINT, "
        "campaign_clicks BIGINT, zone_id BIGINT, banner_id BIGINT, geo STRING, browser STRING, "
        "proxy STRING"
    ),
    "report_lines": "file_id BIGINT, line_no BIGINT, config_id STRING, split STRING, line STRING",
    "wide_log": "example_id BIGINT, split STRING, "
    + ", ".join(f"{field} STRING" for field in WIDE_SPEC.fields()),
    "example_shards": "shard_id BIGINT, run_id BIGINT, file_name STRING, content BINARY",
    "prediction_requests": "request_id BIGINT, sent_at TIMESTAMP_NTZ, body STRING",
    "feature_configs": "config_id STRING, config_json STRING",
    "factor_catalog": "factor STRING, kind STRING",
    "export_vocabulary": "export_id BIGINT, feature STRING, token STRING, token_index BIGINT",
    "export_weights": "export_id BIGINT, feature STRING, slot BIGINT, weight DOUBLE",
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the warehouse directory."""
    return f"{data_dir}/{table_name}.parquet"


def is_parquet_table(path: str) -> bool:
    """Return whether a path refers to a Parquet table rather than a directory of raw files."""
    return path.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    max_bytes_per_trigger: int = 256 << 30,
) -> DataFrame:
    """Stream a table's files with its declared schema, in micro-batches of bounded size."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", max_bytes_per_trigger
    )
    # Use a glob so that the path can be either a single file or a directory.
    return reader.parquet(get_table_path(data_dir, "{" + table_name + "}"))


def read_configs(
    spark: SparkSession, table: str, jdbc_url: str | None = None
) -> DataFrame:
    """Read stored configurations from a Parquet path or a JDBC table.

    The source must have either ``config_id`` and ``config_json`` or ``id`` and ``value`` columns.
    """
    configs_df = (
        spark.read.jdbc(jdbc_url, table) if jdbc_url else spark.read.parquet(table)
    )
    if "config_id" not in configs_df.columns:
        configs_df = configs_df.selectExpr("id AS config_id", "value AS config_json")
    return configs_df.select("config_id", "config_json")


def build_default_catalog(spark: SparkSession) -> DataFrame:
    """Build a factor catalog with report counters as integers and dimensions as categoricals."""
    factor_kinds = [(name, "integer") for name in REPORT_COUNTERS]
    factor_kinds += [(name, "categorical") for name in REPORT_DIMENSIONS]
    return create_small_dataframe(spark, factor_kinds, SCHEMAS["factor_catalog"])
