"""Training data aggregated by pattern, a distinct combination of active slots.

Examples with the same active slots are grouped into one row with ``examples`` and ``positives``.
This shrinks a log with few features by orders of magnitude and eliminates hot keys. A weight's
index in the model is its coordinate: 0 for the bias, otherwise its feature vector index plus 1.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickloom.functions.logistic import LbfgsOptimizer
from clickloom.functions.sql import (
    array_of,
    quote_identifier,
    string_literal,
    aliased_columns,
    split_codegen_stage,
)
from clickloom.operators.features import with_slots
from clickloom.operators.scoring import filter_reachable_weights
from clickloom.spec import BIAS, FeatureSpec


def count_patterns(
    encoded: DataFrame,
    spec: FeatureSpec,
    by: Sequence[str] = (),
    sample_weight: str = "1",
) -> DataFrame:
    """Count ``examples`` and ``positives`` per slot combination, over rows labelled 0 or 1."""
    return count_slot_patterns(with_slots(encoded, spec), spec, by, sample_weight)


def count_slot_patterns(
    slots: DataFrame,
    spec: FeatureSpec,
    by: Sequence[str] = (),
    sample_weight: str = "1",
) -> DataFrame:
    """Like :func:`count_patterns`, for rows that already have slot columns."""
    label = quote_identifier(spec.label)
    count_exprs = {
        "examples": f"sum({sample_weight})",
        "positives": f"sum(IF({label} = 1, {sample_weight}, 0))",
    }
    return (
        slots.where(f"{label} IN (0, 1)")
        .groupBy(*by, *spec.slot_columns)
        .agg(*aliased_columns(count_exprs))
    )


def pattern_coordinates(spec: FeatureSpec) -> str:
    """Return SQL for a pattern's ``coordinates``: bias, then one per feature, -1 if inactive."""
    slot_offsets = zip(spec.slot_columns, _feature_offsets(spec)[1:])
    coordinate_exprs = (
        f"coalesce({quote_identifier(slot)} + {offset}, -1)"
        for slot, offset in slot_offsets
    )
    return f"CAST({array_of(['0', *coordinate_exprs])} AS ARRAY<INT>) AS coordinates"


def _feature_offsets(spec: FeatureSpec) -> np.ndarray:
    return np.array([0, *(block.offset + 1 for block in spec.blocks)])


@dataclass(frozen=True)
class Support:
    """The coordinates active in a model's examples, in ascending order, with their counts."""

    spec: FeatureSpec
    coordinates: np.ndarray
    examples: np.ndarray
    positives: np.ndarray

    @classmethod
    def count(cls, patterns: DataFrame, spec: FeatureSpec) -> dict[int, Support]:
        """Collect each model's support from the patterns; its size is bounded by the spec."""
        counts = (
            split_codegen_stage(patterns, len(spec.features))
            .selectExpr("*", "explode_outer(coordinates) AS coordinate")
            .where("coordinate >= 0")
            .groupBy("model", "coordinate")
            .agg(
                *aliased_columns(
                    {"examples": "sum(examples)", "positives": "sum(positives)"}
                )
            )
            .toArrow()
            .sort_by("coordinate")
        )
        models, *columns = (column.to_numpy() for column in counts.columns)
        return {
            int(model): cls(spec, *(column[models == model] for column in columns))
            for model in np.unique(models)
        }

    @property
    def has_both_labels(self) -> bool:
        """Whether both classes occur; otherwise the loss has no minimum and the bias diverges."""
        return bool(0 < self.positives[0] < self.examples[0])

    @property
    def feature_of(self) -> np.ndarray:
        """Each coordinate's feature index, where the bias is 0."""
        return (
            np.searchsorted(_feature_offsets(self.spec), self.coordinates, side="right")
            - 1
        )

    @property
    def slots(self) -> np.ndarray:
        """Each coordinate's slot within its feature."""
        return self.coordinates - _feature_offsets(self.spec)[self.feature_of]

    def narrowed(self) -> Support:
        """Return this support with the spec's id space truncated after the last slot in use."""
        spec = replace(
            self.spec, id_space=min(self.spec.id_space, int(self.slots.max()) + 1)
        )
        coordinates = _feature_offsets(spec)[self.feature_of] + self.slots
        return replace(self, spec=spec, coordinates=coordinates)

    def search(
        self, l2: float, initial_weights: np.ndarray | None = None
    ) -> LbfgsOptimizer:
        """Create an L-BFGS optimizer; by default the bias starts at the overall click log-odds."""
        if initial_weights is None:
            initial_weights = np.zeros(len(self.coordinates))
            initial_weights[0] = np.log(
                self.positives[0] / (self.examples[0] - self.positives[0])
            )
        return LbfgsOptimizer(
            self.feature_of,
            initial_weights,
            np.where(self.coordinates > 0, float(l2), 0.0),
        )

    def table(self, **columns: np.ndarray) -> pa.Table:
        """Build a table of per-coordinate values with ``feature``, ``slot`` and ``examples``."""
        return pa.table(
            {
                "feature": pa.array([BIAS, *self.spec.features]).take(self.feature_of),
                "slot": self.slots,
                "examples": self.examples.astype(np.int64),
                **columns,
            }
        )

    def gather(self, weights: DataFrame, *columns: str) -> list[np.ndarray]:
        """Collect columns of one model's weights as per-coordinate arrays, with 0 where missing."""
        offsets = zip([BIAS, *self.spec.features], _feature_offsets(self.spec))
        when_clauses = " ".join(
            f"WHEN {string_literal(name)} THEN {offset}" for name, offset in offsets
        )
        indexed_weights = filter_reachable_weights(weights, self.spec).selectExpr(
            f"CASE feature {when_clauses} END + slot", *columns
        )
        coordinates, *values = (
            column.to_numpy() for column in indexed_weights.toArrow().columns
        )
        dense = np.zeros((len(columns), self.spec.width + 1))
        dense[:, coordinates] = values
        return list(dense[:, self.coordinates])
