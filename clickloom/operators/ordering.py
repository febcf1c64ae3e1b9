"""Shuffling and batching. Random values are key hashes, so reruns and retries are deterministic."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from clickloom.functions.numeric import RANDOM_HASH_RANGE, draw
from clickloom.functions.sql import quote_identifier, aliased_columns, with_expressions
from clickloom.operators.ranking import with_sliced_prefix_sums, with_prefix_sums
from clickloom.workspace import ensure_min_partitions

DEFAULT_SEED = 42

# Examples per batch, and the number of training and evaluation batches.
BATCH_SIZE = 3_000
TRAIN_STEPS = 1_000
EVAL_STEPS = 100

ROWS_PER_SHARD = 1_000_000
MAX_TASKS = 100_000
ROWS_PER_SLICE = 2_000
QUANTILE_ACCURACY = 10_000


def shuffle_rows(
    rows: DataFrame,
    key: str,
    by: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
    num_shards: int | None = None,
) -> DataFrame:
    """Number each group's rows from 0 in a random order that depends only on seed and unique key.

    Adds ``shuffle_position`` and ``shard``; each shard is a contiguous range of positions.
    """
    if num_shards is None:
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        num_shards = max(2 * parallelism, math.ceil(rows.count() / ROWS_PER_SHARD))
    sharded = rows.selectExpr(
        "*", f"{draw(seed, quote_identifier(key))} AS _draw"
    ).selectExpr("*", f"{_random_range_index(num_shards)} AS shard")
    # With more tasks than shards, hash partitioning rarely assigns several shards to one task.
    num_tasks = min(4 * num_shards, MAX_TASKS)
    rank_exprs = {"shuffle_position": "1"}
    return with_sliced_prefix_sums(
        sharded, by, "shard", ["_draw", key], rank_exprs, num_tasks
    ).drop("_draw")


def assign_eval_batches(
    examples: DataFrame, key: str, batch_size: int = BATCH_SIZE, steps: int = EVAL_STEPS
) -> DataFrame:
    """Assign ``batch_no`` and ``batch_offset`` in key order, for at most ``steps`` batches."""
    max_rows = _total_batch_rows(batch_size, steps)
    keys = _prefilter_smallest_keys(examples.select(key), max_rows)
    return (
        with_prefix_sums(keys, [], [F.asc(key)], {"place": "1"})
        .where(f"place < {max_rows}")
        .selectExpr(
            quote_identifier(key),
            f"place DIV {batch_size} AS batch_no",
            f"place % {batch_size} AS batch_offset",
        )
    )


def _prefilter_smallest_keys(keys: DataFrame, max_rows: int) -> DataFrame:
    """Reduce the sort input by pruning keys that cannot be among the ``max_rows`` smallest."""
    (field,) = keys.schema
    if not isinstance(field.dataType, NumericType):
        return keys
    # The approximate quantile has a guaranteed rank error bound; add twice that as a margin.
    quantile = (max_rows + 1) / max(keys.count(), 1) + 2 / QUANTILE_ACCURACY
    if quantile > 0.5:
        return keys
    key_expr = f"CAST({quote_identifier(field.name)} AS DOUBLE)"
    upper_bound = keys.selectExpr(
        f"percentile_approx({key_expr}, {quantile}D, {QUANTILE_ACCURACY})"
    ).first()[0]
    return keys.where(f"{key_expr} <= {upper_bound!r}D")


def assign_train_batches(
    examples: DataFrame,
    key: str,
    batch_size: int = BATCH_SIZE,
    steps: int | None = TRAIN_STEPS,
    epochs: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Reshuffle the examples each epoch and assign ``steps`` batches, which may span epochs.

    Returns ``epoch``, ``batch`` and the key. Whichever of ``steps`` and ``epochs`` is reached first
    ends the schedule; one of them may be None.
    """
    num_examples = max(examples.count(), 1)
    if steps is None:
        steps = epochs * num_examples
    max_rows = _total_batch_rows(batch_size, steps)
    if epochs is not None:
        max_rows = min(max_rows, epochs * num_examples)
    required_epochs = max(math.ceil(max_rows / num_examples), 1)

    # A slice holds part of a large epoch, or several small epochs.
    slices_per_epoch = math.ceil(num_examples / ROWS_PER_SLICE)
    epochs_per_slice = max(ROWS_PER_SLICE // num_examples, 1)
    first_slice = f"epoch DIV {epochs_per_slice} * {slices_per_epoch}"
    epoch_rows = (
        ensure_min_partitions(examples.select(key))
        .selectExpr("*", f"explode(sequence(0L, {required_epochs - 1}L)) AS epoch")
        .selectExpr("*", f"{draw(seed, 'epoch', quote_identifier(key))} AS _draw")
        .selectExpr(
            "*", f"{first_slice} + {_random_range_index(slices_per_epoch)} AS _slice"
        )
    )
    if num_examples > 4 * max_rows:
        # Only a prefix of the first epoch is needed. Sort just that if it has enough rows.
        prefix = epoch_rows.where(
            f"_slice <= {math.ceil(2 * max_rows / num_examples * slices_per_epoch)}"
        )
        if prefix.count() >= max_rows:
            epoch_rows = prefix
    return (
        with_sliced_prefix_sums(
            epoch_rows, ["epoch"], "_slice", ["_draw", key], {"rank": "1"}
        )
        .selectExpr("*", f"epoch * {num_examples} + rank AS place")
        .where(f"place < {max_rows}")
        .selectExpr("epoch", f"place DIV {batch_size} AS batch", quote_identifier(key))
    )


def count_example_occurrences(
    examples: DataFrame, schedule: DataFrame, key: str
) -> DataFrame:
    """Return each example's count (``visits``) in a schedule, and its first and last batch."""
    placeholders = with_expressions(
        examples.select(key), {"batch": "CAST(NULL AS BIGINT)"}
    )
    agg_exprs = {
        "visits": "count(batch)",
        "first_batch": "min(batch)",
        "last_batch": "max(batch)",
    }
    return (
        schedule.select(key, "batch")
        .unionByName(placeholders)
        .groupBy(key)
        .agg(*aliased_columns(agg_exprs))
    )


def _total_batch_rows(batch_size: int, steps: int) -> int:
    if batch_size < 1 or steps < 0:
        raise ValueError("batch_size must be positive and steps may not be negative")
    return batch_size * steps


def _random_range_index(num_ranges: int) -> str:
    """Return SQL for the index of the equal-width range that contains ``_draw``."""
    return (
        f"least(_draw DIV {(RANDOM_HASH_RANGE - 1) // num_ranges}L, {num_ranges - 1}L)"
    )
