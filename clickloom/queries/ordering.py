"""Queries for shuffling and batching the click log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import ordering
from clickloom.operators.ordering import BATCH_SIZE, EVAL_STEPS, TRAIN_STEPS
from clickloom.plans.schedules import write_shuffled, write_train_schedule
from clickloom.queries.inputs import read_labeled_split
from clickloom.sources.tables import read_table
from clickloom.workspace import scratch_folder


def shuffle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each split as deterministically shuffled shards and return each row's position."""
    log_df = read_table(spark, data_dir, "click_log")
    shuffled_df = write_shuffled(
        log_df, "example_id", scratch_folder(spark, "shuffled")
    )
    return shuffled_df.select("example_id", "split", "shuffle_position")


def assign_eval_batches(
    spark: SparkSession,
    data_dir: str,
    batch_size: int = BATCH_SIZE,
    steps: int = EVAL_STEPS,
) -> DataFrame:
    """Return the batch number and offset of each eval example in the first ``steps`` batches."""
    eval_df = read_labeled_split(spark, data_dir, "eval")
    return ordering.assign_eval_batches(eval_df, "example_id", batch_size, steps)


EVAL_BATCHES_SQL = """
SELECT example_id, place // 3000 AS batch_no, place % 3000 AS batch_offset
FROM (
    SELECT example_id, row_number() OVER (ORDER BY example_id) - 1 AS place
    FROM click_log WHERE split = 'eval' AND clicked IS NOT NULL)
WHERE batch_no < 100"""


def assign_train_batches(
    spark: SparkSession,
    data_dir: str,
    batch_size: int = BATCH_SIZE,
    steps: int = TRAIN_STEPS,
) -> DataFrame:
    """Write the training schedule and return how often and when each example occurs in it."""
    train_df = read_labeled_split(spark, data_dir, "train")
    output_dir = scratch_folder(spark, "schedule")
    schedule_df = write_train_schedule(
        train_df, "example_id", output_dir, batch_size, steps
    )
    return ordering.count_example_occurrences(train_df, schedule_df, "example_id")


def assign_batches(
    spark: SparkSession,
    data_dir: str,
    epochs: int = 1,
    batch_size: int = BATCH_SIZE,
    steps: int | None = None,
) -> DataFrame:
    """Assign shuffled training examples to batches per epoch, up to ``steps`` batches if set."""
    train_df = read_labeled_split(spark, data_dir, "train")
    return ordering.assign_train_batches(
        train_df, "example_id", batch_size, steps, epochs
    )
