"""Jobs that persist a deterministic read order for training examples."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickloom.operators.ordering import (
    BATCH_SIZE,
    DEFAULT_SEED,
    TRAIN_STEPS,
    assign_train_batches,
    shuffle_rows,
)
from clickloom.sources.versions import publish_version


def write_shuffled(
    rows: DataFrame,
    key: str,
    output_root: str,
    seed: int = DEFAULT_SEED,
    shards: int | None = None,
) -> DataFrame:
    """Shuffle and publish full rows to ``rows/split=<split>/shard=<n>``, then read them back.

    Reading a split's shards in ascending order yields rows sorted by ``shuffle_position``.
    """
    shuffled = shuffle_rows(rows, key, ["split"], seed, shards)
    with publish_version(rows.sparkSession, output_root) as folder:
        sorted_rows = shuffled.sortWithinPartitions(
            "split", "shard", "shuffle_position"
        )
        sorted_rows.write.partitionBy("split", "shard").parquet(f"{folder}/rows")
    written_rows = rows.sparkSession.read.schema(shuffled.schema).parquet(
        f"{folder}/rows"
    )
    return written_rows.fillna({"split": ""})


def write_train_schedule(
    examples: DataFrame,
    key: str,
    output_root: str,
    batch_size: int = BATCH_SIZE,
    steps: int = TRAIN_STEPS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Publish and return the training schedule, with ``epoch``, ``batch`` and key columns."""
    schedule = assign_train_batches(examples, key, batch_size, steps, seed=seed)
    with publish_version(examples.sparkSession, output_root) as folder:
        schedule.write.parquet(f"{folder}/schedule")
    return examples.sparkSession.read.schema(schedule.schema).parquet(
        f"{folder}/schedule"
    )
