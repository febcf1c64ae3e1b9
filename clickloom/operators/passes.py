"""Distributed loss and gradient passes over training data cached on the executors.

Each pass broadcasts the weights and collects the aggregated sums. Both scale with the model
dimension, which is fixed by the spec, regardless of the number of examples.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame

from clickloom.functions.logistic import ExampleBlock, accumulate_loss_sums
from clickloom.functions.record_framing import binary_array, get_byte_ranges
from clickloom.workspace import get_target_parallelism

# One row per pattern, so that Arrow's limit on rows per batch also bounds task memory.
BLOCK_SCHEMA = "model BIGINT, positions BINARY, examples DOUBLE, positives DOUBLE"
SUMS_SCHEMA = "model BIGINT, lane BIGINT, sums BINARY, rounded BINARY"

FAN_IN = 32
# Above this size, partial sums are tree-aggregated on executors and only the total is collected.
COLLECT_BYTES = 4 << 20
# Above this many weights, the total's gradient and Hessian diagonal are sent as float32.
ROUNDING_MIN_WEIGHTS = 10_000

Blocks = Iterator[tuple[int, ExampleBlock]]


def coordinate_matrix(patterns: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return ``coordinates`` as a matrix with one row per pattern and one column per feature."""
    return (
        pc.list_flatten(patterns["coordinates"]).to_numpy().reshape(len(patterns), -1)
    )


def to_examples(
    patterns: pa.Table | pa.RecordBatch, coordinates: np.ndarray
) -> ExampleBlock:
    """Convert patterns to a block that indexes a compact weight vector over ``coordinates``."""
    matrix = coordinate_matrix(patterns)
    positions = np.where(
        matrix < 0, len(coordinates), np.searchsorted(coordinates, matrix)
    )
    counts = (
        patterns[name].to_numpy().astype(np.float64)
        for name in ("examples", "positives")
    )
    return ExampleBlock(positions.astype(np.int32), *counts)


class TrainingBlocks:
    """Rows ``(model, coordinates, examples, positives)``, cached as blocks that NumPy can read."""

    def __init__(self, patterns: DataFrame, coordinates: Mapping[int, np.ndarray]):
        """``coordinates`` maps each model to the sorted coordinates that its patterns use."""
        self._context = patterns.sparkSession.sparkContext
        coordinates_bc = self._coordinates = self._context.broadcast(dict(coordinates))

        def serialize_blocks(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for model, rows in _split_by_model(batch):
                    positions, *counts = to_examples(rows, coordinates_bc.value[model])
                    packed = binary_array(
                        positions, np.full(len(rows), positions[0].nbytes)
                    )
                    yield pa.record_batch(
                        [np.full(len(rows), model), packed.cast(pa.binary()), *counts],
                        names=["model", *ExampleBlock._fields],
                    )

        self._blocks = patterns.mapInArrow(serialize_blocks, BLOCK_SCHEMA).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        # Materialize the cache now; otherwise each first-pass task would need two Python workers.
        self._blocks.count()
        # Each task returns one vector per model, so prefer fewer, larger tasks.
        max_tasks = 4 * get_target_parallelism(patterns.sparkSession)
        self._tasks = min(self._blocks.rdd.getNumPartitions(), max_tasks)

    def __enter__(self) -> TrainingBlocks:
        return self

    def __exit__(self, *_: object) -> None:
        self._blocks.unpersist()
        self._coordinates.unpersist()

    def sum_losses(self, weights: Mapping[int, np.ndarray]) -> dict[int, np.ndarray]:
        """Aggregate :func:`accumulate_loss_sums` for each model in ``weights`` in a single pass."""
        return self._run_pass(weights, _iter_model_blocks)

    def sum_losses_without(
        self, weights: Mapping[int, np.ndarray]
    ) -> dict[int, np.ndarray]:
        """Aggregate loss sums for one model's ablations in one pass, keyed by omitted feature."""
        return self._run_pass(weights, _iter_ablated_blocks)

    def _run_pass(
        self, weights: Mapping[int, np.ndarray], iter_blocks: Callable[..., Blocks]
    ) -> dict[int, np.ndarray]:
        weights_bc = self._context.broadcast(dict(weights))

        def compute_partial_sums(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partial_sums: dict[int, np.ndarray] = {}
            for batch in batches:
                for model, block in iter_blocks(batch, weights_bc.value):
                    partial_sums[model] = accumulate_loss_sums(
                        block, weights_bc.value[model], partial_sums.get(model)
                    )
            for model in list(partial_sums):
                yield _build_sums_batch(
                    model, TaskContext.get().partitionId(), partial_sums.pop(model)
                )

        num_partials = self._tasks
        sums = self._blocks.coalesce(num_partials).mapInArrow(
            compute_partial_sums, SUMS_SCHEMA
        )
        partial_bytes = 2 * sum(vector.nbytes for vector in weights.values())
        wide = {
            model: len(w)
            for model, w in weights.items()
            if len(w) > ROUNDING_MIN_WEIGHTS
        }
        while num_partials > FAN_IN or (
            num_partials > 1 and num_partials * partial_bytes > COLLECT_BYTES
        ):
            num_partials = math.ceil(num_partials / FAN_IN)
            sums = (
                sums.selectExpr("model", f"lane DIV {FAN_IN} AS lane", "sums")
                .repartition(
                    min(num_partials * len(weights), self._tasks), "model", "lane"
                )
                .mapInArrow(
                    partial(_merge_partial_sums, wide if num_partials == 1 else {}),
                    SUMS_SCHEMA,
                )
            )
        totals: dict[int, np.ndarray] = {}
        for model, _, exact, rounded in sums.collect():
            vector = np.insert(
                np.frombuffer(exact), 1, np.frombuffer(rounded, np.float32)
            )
            totals[model] = totals.get(model, 0) + vector
        weights_bc.destroy()
        return totals


def _split_by_model(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    models = pc.unique(batch["model"]).to_pylist()
    for model in models:
        yield model, (
            batch.filter(pc.equal(batch["model"], model)) if len(models) > 1 else batch
        )


def _iter_model_blocks(
    batch: pa.RecordBatch, weights: Mapping[int, np.ndarray]
) -> Blocks:
    return (
        (model, _deserialize_block(rows))
        for model, rows in _split_by_model(batch)
        if model in weights
    )


def _iter_ablated_blocks(
    batch: pa.RecordBatch, weights: Mapping[int, np.ndarray]
) -> Blocks:
    """Yield the same block once per feature in ``weights``, masking that feature in place."""
    block = _deserialize_block(batch)
    for feature, model_weights in weights.items():
        original_column = block.positions[:, feature].copy()
        block.positions[:, feature] = len(model_weights)
        yield feature, block
        block.positions[:, feature] = original_column


def _deserialize_block(rows: pa.RecordBatch) -> ExampleBlock:
    data, starts, ends = get_byte_ranges(rows["positions"])
    positions = data[starts[0] : ends[-1]].view(np.int32).reshape(len(rows), -1)
    counts = (rows[name].to_numpy() for name in ("examples", "positives"))
    return ExampleBlock(positions.astype(np.intp, order="F"), *counts)


def _merge_partial_sums(
    wide: Mapping[int, int], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals: dict[tuple[int, int], np.ndarray] = {}
    for batch in batches:
        for model, lane, sums in zip(*batch.columns):
            key = model.as_py(), lane.as_py()
            totals[key] = totals.get(key, 0) + np.frombuffer(sums.as_buffer())
    for (model, lane), total in totals.items():
        yield _build_sums_batch(model, lane, total, wide.get(model, 0))


def _build_sums_batch(
    model: int, lane: int, sums: np.ndarray, num_rounded_weights: int = 0
) -> pa.RecordBatch:
    """Serialize the sums as a one-row batch, optionally rounding the derivatives to float32.

    Only a final total may be rounded: partial gradients are large and cancel each other out.
    """
    loss, derivatives, rest = np.split(sums, [1, 1 + 2 * num_rounded_weights])
    parts = {"sums": np.append(loss, rest), "rounded": derivatives.astype(np.float32)}
    arrays = {name: [part.tobytes()] for name, part in parts.items()}
    return pa.record_batch({"model": [model], "lane": [lane], **arrays})
