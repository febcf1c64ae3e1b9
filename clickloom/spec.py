"""Specification of click log fields and their encoding as model features."""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

MISSING_NUMBER = -1
UNKNOWN_ID = -1
BIAS = "bias"


def id_column(feature: str) -> str:
    """Return the column name for a categorical feature's vocabulary id."""
    return f"{feature}_id"


def slot_column(feature: str) -> str:
    """Return the column name for a feature's slot, the active index in its one-hot block."""
    return f"{feature}_slot"


def cross_name(positions: Iterable[int]) -> str:
    """Return the name of the feature cross over the given positions, such as ``cross_2_3``."""
    return "_".join(["cross", *map(str, positions)])


class FeatureBlock(NamedTuple):
    """The index range of one feature in the one-hot feature vector."""

    feature: str
    offset: int
    size: int


@dataclass(frozen=True)
class FeatureSpec:
    """Field names and feature settings, shared by preprocessing, training and scoring.

    A log line contains the label, followed by the integer, float and categorical fields.

    Attributes:
        frequency_threshold: Minimum number of training rows a token must appear in to be
            included in the vocabulary.
        keep_empty: Whether to treat the empty string as a regular vocabulary token.
        boundary_count: Number of geometric bucket boundaries per numeric feature.
        id_space: Number of weights per categorical feature; larger vocabulary ids wrap around.
        crosses: Feature crosses, as tuples of 1-based feature positions. Each cross is assigned
            the next position, so later crosses can reference earlier ones.
        cross_buckets: Number of weights per feature cross.
    """

    integers: tuple[str, ...] = ("int_feature_1",)
    categoricals: tuple[str, ...] = ("categorical_feature_2", "categorical_feature_3")
    floats: tuple[str, ...] = ()
    label: str = "clicked"
    frequency_threshold: int = 100
    keep_empty: bool = False
    boundary_count: int = 4
    id_space: int = 10_000
    crosses: tuple[tuple[int, ...], ...] = ()
    cross_buckets: int = 1_000_000

    def __post_init__(self) -> None:
        for attr_name in ("integers", "floats", "categoricals"):
            object.__setattr__(self, attr_name, tuple(getattr(self, attr_name)))
        object.__setattr__(self, "crosses", tuple(map(tuple, self.crosses)))

        names = [BIAS, self.label, *self.features]
        if len(set(names)) < len(names):
            raise ValueError(
                f"label and features need distinct names other than {BIAS!r}"
            )
        if any("." in name or "`" in name for name in names):
            raise ValueError("field names may not contain dots or backticks")
        if min(self.boundary_count, self.id_space, self.cross_buckets) < 1:
            raise ValueError(
                "boundary_count, id_space and cross_buckets must be positive"
            )
        for max_position, cross in enumerate(
            self.crosses, start=len(self.fields(labeled=False))
        ):
            if len(cross) < 2 or not all(
                1 <= position <= max_position for position in cross
            ):
                raise ValueError(
                    f"cross {cross} needs two or more positions from 1 to {max_position}"
                )

    @classmethod
    def from_ranges(
        cls,
        integers: Iterable[int],
        categoricals: Iterable[int],
        floats: Iterable[int] = (),
        **settings,
    ) -> FeatureSpec:
        """Create a spec with fields named by their position in the line; the label is field 0."""
        return cls(
            integers=tuple(f"int_feature_{position}" for position in integers),
            floats=tuple(f"float_feature_{position}" for position in floats),
            categoricals=tuple(
                f"categorical_feature_{position}" for position in categoricals
            ),
            **settings,
        )

    @classmethod
    def from_json(cls, text: str) -> FeatureSpec:
        """Deserialize a spec produced by :meth:`to_json`."""
        return cls(**json.loads(text))

    def to_json(self) -> str:
        """Serialize all settings to JSON."""
        return json.dumps(asdict(self))

    @property
    def numerics(self) -> tuple[str, ...]:
        """The integer and float fields, which are bucketized."""
        return self.integers + self.floats

    @property
    def features(self) -> list[str]:
        """The model's features in vector order: numerics, categoricals, crosses."""
        return [*self.numerics, *self.categoricals, *map(cross_name, self.crosses)]

    @property
    def slot_columns(self) -> list[str]:
        """The slot column of every feature, in vector order."""
        return [slot_column(feature) for feature in self.features]

    @property
    def blocks(self) -> list[FeatureBlock]:
        """The offset and size of each feature in the one-hot vector."""
        sizes = (
            [self.boundary_count + 1] * len(self.numerics)
            + [self.id_space] * len(self.categoricals)
            + [self.cross_buckets] * len(self.crosses)
        )
        return list(
            map(FeatureBlock, self.features, accumulate(sizes, initial=0), sizes)
        )

    @property
    def width(self) -> int:
        """The length of the one-hot vector, which is independent of the data."""
        return sum(block.size for block in self.blocks)

    def fields(self, labeled: bool = True) -> list[str]:
        """Return the field names in log line order. Rows to be scored have no label."""
        return [*([self.label] if labeled else []), *self.numerics, *self.categoricals]

    def raw_schema(self, labeled: bool = True) -> StructType:
        """Return the schema of decoded rows, with categorical tokens as strings."""
        return StructType(
            self._number_fields(labeled)
            + _build_non_nullable_fields(self.categoricals, StringType())
        )

    def encoded_schema(self, labeled: bool = True) -> StructType:
        """Return the schema of encoded rows, with tokens replaced by vocabulary ids."""
        id_fields = _build_non_nullable_fields(
            map(id_column, self.categoricals), LongType()
        )
        return StructType(self._number_fields(labeled) + id_fields)

    def _number_fields(self, labeled: bool) -> list[StructField]:
        long_columns = (self.label, *self.integers) if labeled else self.integers
        return _build_non_nullable_fields(
            long_columns, LongType()
        ) + _build_non_nullable_fields(self.floats, DoubleType())


def _build_non_nullable_fields(
    names: Iterable[str], data_type: DataType
) -> list[StructField]:
    return [StructField(name, data_type, nullable=False) for name in names]


# Default features: impressions, ad zone and country.
DEFAULT_SPEC = FeatureSpec()

# Feature cross of ad zone and country in the default layout; disabled unless a spec lists it.
ZONE_BY_COUNTRY = (2, 3)

# The 40-field layout: a label, 13 integer features and 26 categorical features.
WIDE_SPEC = FeatureSpec.from_ranges(integers=range(1, 14), categoricals=range(14, 40))
