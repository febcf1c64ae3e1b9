"""Streaming ingestion of reports and log lines into click logs and encoded examples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickloom.operators.conversions import build_labeled_examples
from clickloom.operators.parsing import parse_log_lines
from clickloom.operators.vocabulary import Transform
from clickloom.sources.click_logs import EVAL_LOG, TRAIN_LOG
from clickloom.sources.quarantine import select_valid_rows, rejected
from clickloom.spec import DEFAULT_SPEC, FeatureSpec
from clickloom.streaming.sinks import StreamTable, start, start_foreach_batch
from clickloom.workspace import cached

_LINE_COLUMNS = "line_id BIGINT, config_id STRING, file_name STRING"

REJECTED_LINES = StreamTable(
    "quarantine", f"{_LINE_COLUMNS}, rejected_text STRING, reason STRING"
)


def start_click_log(
    reports_df: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append labeled examples from new reports to a log partitioned by split and report date."""
    dated_reports_df = reports_df.selectExpr("*", "to_date(report_hour) AS report_date")
    examples_df = build_labeled_examples(
        dated_reports_df, keep=["config_id", "split", "report_date"]
    )
    writer = examples_df.writeStream.format("parquet").partitionBy(
        "split", "report_date"
    )
    return start(writer.option("path", f"{output_dir}/log"), output_dir, interval)


def read_appended_log(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the log that :func:`start_click_log` has committed so far."""
    key_schema = "config_id STRING, split STRING, report_date DATE"
    schema = f"{key_schema}, {DEFAULT_SPEC.raw_schema().toNullable().toDDL()}"
    log_df = (
        spark.read.schema(schema).parquet(f"{output_dir}/log").fillna({"split": ""})
    )
    return log_df.select("config_id", "split", "report_date", *DEFAULT_SPEC.fields())


def build_encoded_examples_table(spec: FeatureSpec = DEFAULT_SPEC) -> StreamTable:
    """Build the definition of the table that :func:`start_encoding` appends to."""
    return StreamTable(
        "examples", f"{_LINE_COLUMNS}, {spec.encoded_schema().toNullable().toDDL()}"
    )


def start_encoding(
    lines_df: DataFrame,
    transform: Transform,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Parse incoming train and eval lines and encode them with a frozen transform.

    Invalid lines are appended to ``REJECTED_LINES`` with the rejection reason.
    """
    examples_table = build_encoded_examples_table(transform.spec)

    def encode_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_log_lines(batch_df, transform.spec)) as parsed_df:
            examples_table.add(
                transform.encode(select_valid_rows(parsed_df)), output_dir, batch_id
            )
            rejected_df = rejected(
                parsed_df, "line_id", "config_id", "file_name", "rejected_text"
            )
            REJECTED_LINES.add(rejected_df.hint("rebalance"), output_dir, batch_id)

    labeled_df = lines_df.where(lines_df["file_name"].isin(TRAIN_LOG, EVAL_LOG))
    return start_foreach_batch(labeled_df, encode_batch, output_dir, interval)
