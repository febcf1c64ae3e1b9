"""Vocabularies that are fitted on training data and then applied unchanged to any dataset.

A vocabulary is a ``(*by, feature, token, token_index)`` table. The ``by`` columns let one job
fit and apply the vocabularies of many configurations at once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.sql import (
    array_of,
    quote_identifier,
    aliased_columns,
    string_array,
    with_expressions,
)
from clickloom.operators.lookup import FeatureLookup
from clickloom.operators.parsing import fill_defaults
from clickloom.operators.ranking import with_prefix_sums
from clickloom.spec import UNKNOWN_ID, FeatureSpec, id_column
from clickloom.workspace import checkpoint


def token_expr(column: str) -> str:
    """Return SQL that casts a column to a string token, mapping null to the empty string."""
    return f"coalesce(CAST({quote_identifier(column)} AS STRING), '')"


def melt_tokens(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode each row into one row per given column, adding ``feature_no`` and ``token``."""
    tokens = array_of(map(token_expr, columns))
    return df.selectExpr(
        "*", f"posexplode(CAST({tokens} AS ARRAY<STRING>)) AS (feature_no, token)"
    )


def with_feature_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``feature_no`` with the ``feature`` name. Intended for small, aggregated results."""
    name_exprs = {"feature_no": f"{string_array(columns)}[feature_no]"}
    return with_expressions(df, name_exprs).withColumnRenamed("feature_no", "feature")


def aggregate_tokens(
    df: DataFrame,
    columns: Sequence[str],
    aggregates: Mapping[str, str],
    by: Sequence[str] = (),
    keep_empty: bool = False,
) -> DataFrame:
    """Aggregate the rows per ``(*by, feature, token)`` for all columns, in one scan and shuffle."""
    melted = melt_tokens(df, columns)
    if not keep_empty:
        melted = melted.where("token <> ''")
    aggregated = melted.groupBy(*by, "feature_no", "token").agg(
        *aliased_columns(aggregates)
    )
    return with_feature_names(aggregated, columns)


def token_counts(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    weight_expr: str = "1",
    keep_empty: bool = False,
) -> DataFrame:
    """Compute each token's ``token_count``, weighting rows by the SQL ``weight_expr``."""
    return aggregate_tokens(
        df, columns, {"token_count": f"sum({weight_expr})"}, by, keep_empty
    )


def rank_tokens(counts: DataFrame, min_count: int, by: Sequence[str] = ()) -> DataFrame:
    """Drop rare tokens and index the rest from 0, ordered by count then token, both descending."""
    return with_prefix_sums(
        counts.where(f"token_count >= {int(min_count)}"),
        [*by, "feature"],
        [F.desc("token_count"), F.desc("token")],
        {"token_index": "1"},
    )


def fit_vocabulary(
    train_df: DataFrame,
    spec: FeatureSpec,
    by: Sequence[str] = (),
    weight_expr: str = "1",
) -> DataFrame:
    """Fit a vocabulary for every categorical feature."""
    counts = token_counts(train_df, spec.categoricals, by, weight_expr, spec.keep_empty)
    return rank_tokens(counts, spec.frequency_threshold, by)


@dataclass(frozen=True)
class Transform:
    """A feature spec and its fitted vocabularies, used to encode raw rows."""

    spec: FeatureSpec
    vocabulary: DataFrame
    by: tuple[str, ...] = ()

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        spec: FeatureSpec,
        by: Sequence[str] = (),
        weight_expr: str = "1",
    ) -> Transform:
        """Fit the vocabularies eagerly, so applying them never rescans the training data."""
        return cls(spec, fit_vocabulary(train_df, spec, by, weight_expr), tuple(by))

    @property
    def known_tokens(self) -> DataFrame:
        """The vocabulary entries, excluding the empty token unless ``spec.keep_empty`` is set."""
        return (
            self.vocabulary
            if self.spec.keep_empty
            else self.vocabulary.where("token <> ''")
        )

    @cached_property
    def _lookup(self) -> FeatureLookup:
        return FeatureLookup(
            self.known_tokens,
            self.spec.categoricals,
            "token",
            "token_index",
            self.by,
            ranked=True,
        )

    def look_up(self, df: DataFrame) -> DataFrame:
        """Add a ``<name>_id`` column per categorical feature, null for out-of-vocabulary tokens."""
        lookup_keys = {
            id_column(name): token_expr(name) for name in self.spec.categoricals
        }
        return self._lookup.apply(df, lookup_keys)

    def encode(self, df: DataFrame) -> DataFrame:
        """Fill in defaults and replace each token with its id, or -1 if out of vocabulary."""
        id_columns = map(id_column, self.spec.categoricals)
        encoded_df = with_expressions(
            self.look_up(fill_defaults(df, self.spec)),
            {
                name: f"coalesce({quote_identifier(name)}, {UNKNOWN_ID})"
                for name in id_columns
            },
        )
        return encoded_df.drop(*self.spec.categoricals)

    def only(self, **group: object) -> Transform:
        """Return the transform for a single group, such as ``only(config_id="popunder")``."""
        remaining_keys = tuple(key for key in self.by if key not in group)
        return Transform(
            self.spec, select_group(self.vocabulary, group), remaining_keys
        )


def select_group(df: DataFrame, group: Mapping[str, object]) -> DataFrame:
    """Filter to the rows with the given key values and drop the key columns."""
    for key, value in group.items():
        df = df.where(F.col(key) == value)
    return df.drop(*group)


def fit_transform(
    train_df: DataFrame, spec: FeatureSpec, by: Sequence[str] = ()
) -> tuple[DataFrame, Transform]:
    """Fit the vocabularies and return the encoded training data and the reusable transform."""
    transform = Transform.fit(train_df, spec, by)
    return transform.encode(train_df), transform


def compare_vocabularies(
    counts: DataFrame, min_count: int, deployed_vocabulary: DataFrame
) -> DataFrame:
    """Diff a vocabulary fitted on ``counts`` against the deployed one.

    Each token is labeled ``added``, ``dropped``, ``moved`` or ``kept``.
    """
    join_keys = ["feature", "token"]
    old_indices = deployed_vocabulary.selectExpr(*join_keys, "token_index AS old_index")
    candidate_tokens = checkpoint(
        counts.join(old_indices, join_keys, "full").where(
            f"token_count >= {int(min_count)} OR old_index IS NOT NULL"
        )
    )
    dropped_tokens = candidate_tokens.where(
        f"NOT coalesce(token_count >= {int(min_count)}, false)"
    )
    change_kind_expr = """CASE
        WHEN old_index IS NULL THEN 'added'
        WHEN token_index IS NULL THEN 'dropped'
        WHEN old_index <> token_index THEN 'moved'
        ELSE 'kept'
    END"""
    return (
        rank_tokens(candidate_tokens, min_count)
        .unionByName(dropped_tokens, allowMissingColumns=True)
        .selectExpr(
            *join_keys,
            "old_index",
            "token_index AS new_index",
            "coalesce(token_count, 0) AS train_count",
            f"{change_kind_expr} AS change_kind",
        )
    )
