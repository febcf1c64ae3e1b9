"""Scoring with a linear model whose weights are stored in a DataFrame."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from clickloom.functions.numeric import id_slot, probability
from clickloom.functions.sql import (
    array_of,
    quote_identifier,
    string_literal,
    aliased_columns,
)
from clickloom.operators.features import bucketize, with_slots
from clickloom.operators.lookup import FeatureLookup
from clickloom.operators.vocabulary import Transform, select_group, token_expr
from clickloom.spec import BIAS, FeatureSpec, slot_column
from clickloom.workspace import checkpoint


def filter_reachable_weights(weights: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Keep the weights whose slots are valid for the spec, at most ``spec.width + 1`` per model."""
    size_cases = " ".join(
        f"WHEN {string_literal(block.feature)} THEN {block.size}"
        for block in spec.blocks
    )
    return weights.where(
        f"slot >= 0 AND slot < CASE feature WHEN '{BIAS}' THEN 1 {size_cases} END"
    )


def collect_bucket_weights(
    weights: DataFrame, spec: FeatureSpec, by: Sequence[str] = ()
) -> dict[tuple, float]:
    """Collect the small set of bias and bucket weights, keyed by ``(*by, feature, slot)``."""
    bucket_weights_df = filter_reachable_weights(weights, spec).where(
        f"feature IN ({', '.join(map(string_literal, [BIAS, *spec.numerics]))})"
    )
    rows = bucket_weights_df.select(*by, "feature", "slot", "weight").collect()
    return {tuple(key): weight for *key, weight in rows}


def bucket_terms(
    bucket_weights: Mapping[tuple, float], spec: FeatureSpec, group: tuple = ()
) -> list[str]:
    """Return SQL terms for one model's bias and numeric features, inlined to avoid joins."""

    def weight_literal(feature: str, slot: int) -> str:
        return f"CAST('{bucket_weights.get((*group, feature, slot), 0.0)!r}' AS DOUBLE)"

    terms = [weight_literal(BIAS, 0)]
    for name in spec.numerics:
        weight_array = array_of(
            weight_literal(name, slot) for slot in range(spec.boundary_count + 1)
        )
        terms.append(
            f"coalesce({weight_array}[{quote_identifier(slot_column(name))}], 0)"
        )
    return terms


class Weights:
    """A ``(*by, feature, slot, weight)`` table for one or more models. Missing weights are 0."""

    def __init__(self, weights: DataFrame, spec: FeatureSpec, by: Sequence[str] = ()):
        slot_exprs = {
            name: quote_identifier(slot_column(name)) for name in spec.features
        }
        if by:
            self._constants = []
            self._joined = {BIAS: "0"} | slot_exprs
        else:
            self._constants = bucket_terms(collect_bucket_weights(weights, spec), spec)
            self._joined = {
                name: slot
                for name, slot in slot_exprs.items()
                if name not in spec.numerics
            }
        self._lookup = FeatureLookup(
            filter_reachable_weights(weights, spec),
            list(self._joined),
            "slot",
            "weight",
            by,
            max_rows=None if by else spec.width,
        )

    def with_logit(self, slots_df: DataFrame) -> DataFrame:
        """Add the ``logit``: the bias plus each active slot's weight, summed in feature order."""
        lookup_keys = {f"_{name}_weight": slot for name, slot in self._joined.items()}
        logit_expr = " + ".join(
            [
                *self._constants,
                *(f"coalesce({quote_identifier(name)}, 0)" for name in lookup_keys),
            ]
        )
        weighted = self._lookup.apply(slots_df, lookup_keys)
        return weighted.selectExpr(
            *map(quote_identifier, slots_df.columns), f"{logit_expr} AS logit"
        )


@dataclass(frozen=True)
class Model:
    """Weights together with the transform they were trained with."""

    transform: Transform
    weights: DataFrame
    export_id: int | None = None

    @property
    def spec(self) -> FeatureSpec:
        """The model's input feature spec."""
        return self.transform.spec

    @cached_property
    def _weights(self) -> Weights:
        return Weights(self.weights, self.spec, self.transform.by)

    def score(self, raw_df: DataFrame) -> DataFrame:
        """Add ``logit``, ``probability`` and ``predicted_class`` to rows with raw tokens."""
        return self._predict(self.transform.look_up(raw_df), raw_df.columns)

    def score_encoded(self, encoded_df: DataFrame) -> DataFrame:
        """Like :meth:`score`, for rows that the model's transform has already encoded."""
        return self._predict(encoded_df, encoded_df.columns)

    def only(self, **group: object) -> Model:
        """Return the model for a single group, such as ``only(config_id="popunder")``."""
        weights = select_group(self.weights, group)
        return Model(
            self.transform.only(**group),
            weights,
            group.get("export_id", self.export_id),
        )

    def _predict(
        self, encoded_df: DataFrame, passthrough_columns: Sequence[str]
    ) -> DataFrame:
        return self._weights.with_logit(with_slots(encoded_df, self.spec)).selectExpr(
            *map(quote_identifier, passthrough_columns),
            "logit",
            f"{probability('logit')} AS probability",
            "IF(logit > 0, 1, 0) AS predicted_class",
        )


def with_export_logits(
    df: DataFrame, models: Model, export_ids: Sequence[int]
) -> DataFrame:
    """Score raw rows with each of the given exports and add the results as a ``logits`` array.

    ``models`` is grouped by ``export_id``. Weights are first pivoted into one array per token, so
    each row needs one lookup per feature regardless of the number of exports.
    """
    spec = models.spec
    if spec.crosses:
        raise ValueError(
            "a model with crosses has no weight per token; use Model.score"
        )
    if not export_ids:
        return df.selectExpr("*", "CAST(array() AS ARRAY<DOUBLE>) AS logits")
    weights = models.weights.where(models.weights["export_id"].isin(*export_ids))
    pivot_expr = array_of(
        f"max(IF(export_id = {int(export_id)}, weight, NULL))"
        for export_id in export_ids
    )
    token_weights = (
        models.transform.known_tokens.selectExpr(
            "*", f"{id_slot('token_index', spec.id_space)} AS slot"
        )
        .join(weights, ["export_id", "feature", "slot"])
        .groupBy("feature", "token")
        .agg(*aliased_columns({"weights": pivot_expr}))
    )
    lookup_keys = {f"_{name}_weights": token_expr(name) for name in spec.categoricals}
    lookup = FeatureLookup(
        checkpoint(token_weights), spec.categoricals, "token", "weights"
    )
    bucket_weights = collect_bucket_weights(weights, spec, ["export_id"])
    logits_expr = array_of(
        " + ".join(
            bucket_terms(bucket_weights, spec, (export_id,))
            + [
                f"coalesce({quote_identifier(name)}[{position}], 0)"
                for name in lookup_keys
            ]
        )
        for position, export_id in enumerate(export_ids)
    )
    weighted = lookup.apply(
        bucketize(df, spec.numerics, spec.boundary_count), lookup_keys
    )
    return weighted.selectExpr(
        *map(quote_identifier, df.columns), f"{logits_expr} AS logits"
    )
