"""Left joins from large fact tables to lookup tables with unique keys.

A lookup table is broadcast only after a size check. Above the limit, the rows are shuffled by join
key, except for hot keys, whose few lookup entries are broadcast instead. For a vocabulary the hot
keys come from its ranks; for other tables they are detected by sampling the rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType, MapType, StringType, StructType

from clickloom.functions.sql import (
    COLUMNS_PER_METHOD,
    array_of,
    quote_identifier,
    aliased_columns,
    split_codegen_stage,
    string_array,
)
from clickloom.workspace import checkpoint, materialize

BROADCAST_BYTES_KEY = "spark.clickloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20
ROW_OVERHEAD_BYTES = 48

# Any key outside the top 10,000 accounts for at most about 1/10,000 of the rows.
HOT_KEYS = 10_000
HOT_KEY_SAMPLE_FRACTION = 0.01
HOT_ENTRY_BYTES = 1024
STREAM_SALT_BUCKETS = 16
# A combined join materializes the rows and shuffles rows and keys, so a few joins are cheaper.
MAX_CHAINED_JOINS = 3


def join_lookup(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join the lookup table's non-key columns to the rows; unmatched rows get nulls.

    The table is read once for the size check and again for the join, so checkpoint it if it is
    expensive to compute.
    """
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), list(keys), "left")
    return _skew_join(rows, table, list(keys))


def fits_broadcast(table: DataFrame) -> bool:
    """Scan the table and return whether its estimated size is within the broadcast limit."""
    size_bytes = table.selectExpr(f"coalesce(sum({_row_bytes(table)}), 0)").first()[0]
    return size_bytes <= _get_broadcast_limit(table)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is within the limit; otherwise joins will shuffle it."""
    return F.broadcast(table) if fits_broadcast(table) else table


class FeatureLookup:
    """A long-format lookup table ``(*by, feature, key, value)`` that maps many columns at once.

    The smallest features share one broadcast, up to the limit. If more than a few remain, they
    share one shuffle join, so the number of shuffles does not grow with the number of columns.
    """

    def __init__(
        self,
        table: DataFrame,
        features: Sequence[str],
        key: str,
        value: str,
        by: Sequence[str] = (),
        max_rows: int | None = None,
        ranked: bool = False,
    ):
        """Check the table's size, unless it is numeric and ``max_rows`` guarantees that it fits.

        In a ``ranked`` table the keys are tokens, and the most frequent have the lowest values.
        """
        self._features = list(features)
        self._by = list(by)
        self._ranked = ranked
        self._table = table.select(
            *by,
            *aliased_columns(
                {
                    "_feature": f"CAST(array_position({string_array(features)}, feature) - 1 AS INT)",
                    "_key": quote_identifier(key),
                    "_value": quote_identifier(value),
                }
            ),
        ).where("_feature >= 0")
        self._numeric = isinstance(table.schema[key].dataType, IntegralType)
        limit = _get_broadcast_limit(table)
        known_to_fit = (
            max_rows is not None and max_rows * 2 * ROW_OVERHEAD_BYTES <= limit
        )
        self._large = (
            [] if known_to_fit or not features else self._features_beyond(limit)
        )

    def apply(self, rows: DataFrame, probes: Mapping[str, str]) -> DataFrame:
        """Add a column per feature; ``probes`` maps its name to join key SQL, in feature order."""
        if len(probes) != len(self._features):
            raise ValueError(f"expected one probe for each of {self._features}")
        indexed_probes = dict(enumerate(probes.items()))
        large_probes = {index: indexed_probes.pop(index) for index in self._large}
        if (
            len(large_probes) > (MAX_CHAINED_JOINS if self._ranked else 1)
            and not rows.isStreaming
        ):
            rows = self._join_melted(rows, large_probes)
        else:
            for index, (name, key) in large_probes.items():
                rows = self._join_one(rows, index, name, key)
        return self._join_broadcast(rows, indexed_probes) if indexed_probes else rows

    def _features_beyond(self, limit: int) -> list[int]:
        """Return the indices of the features that do not fit the limit, adding smallest first.

        Collects one size per feature to the driver.
        """
        size_expr = F.expr(f"sum({_row_bytes(self._table)}) AS size")
        sizes = sorted(
            (size, index)
            for index, size in self._table.groupBy("_feature").agg(size_expr).collect()
        )
        running_totals = accumulate(size for size, _ in sizes)
        return sorted(
            index for (_, index), total in zip(sizes, running_totals) if total > limit
        )

    def _entries(self, feature_indices: Sequence[int]) -> DataFrame:
        return self._table.where(
            f"_feature IN ({', '.join(map(str, feature_indices))})"
        )

    def _merged_key(self, feature_index: int | str, key: str) -> str:
        if self._numeric:
            return f"CAST({key} AS BIGINT) * {len(self._features)} + {feature_index}"
        return f"concat(CAST({feature_index} AS STRING), ':', {key})"

    def _join_broadcast(
        self, rows: DataFrame, probes: dict[int, tuple[str, str]]
    ) -> DataFrame:
        # Encoding the feature in the join key gives all joins the same build side, so Spark
        # builds and broadcasts it only once.
        entries = self._entries(list(probes)).selectExpr(
            "_value",
            self._merged_key("_feature", "_key"),
            *map(quote_identifier, self._by),
        )
        entries = F.broadcast(entries)
        temp_columns = []
        for join_count, (index, (name, key)) in enumerate(probes.items()):
            if join_count % COLUMNS_PER_METHOD == 0:
                rows = split_codegen_stage(rows, len(probes))
            left_keys = [self._merged_key(index, key), *map(quote_identifier, self._by)]
            right_keys = [
                f"_entry_{index}_{position}" for position in range(len(left_keys))
            ]
            condition = " AND ".join(
                f"{lhs} = {rhs}" for lhs, rhs in zip(left_keys, right_keys)
            )
            rows = rows.join(entries.toDF(name, *right_keys), F.expr(condition), "left")
            temp_columns += right_keys
        return rows.drop(*temp_columns)

    def _join_melted(
        self, rows: DataFrame, probes: dict[int, tuple[str, str]]
    ) -> DataFrame:
        rows = materialize(
            rows.selectExpr("*", "monotonically_increasing_id() AS _row")
        )
        key_structs = array_of(
            f"named_struct('_feature', {index}, '_key', {key})"
            for index, (_, key) in probes.items()
        )
        melted = rows.selectExpr(
            "_row", *map(quote_identifier, self._by), f"inline({key_structs})"
        )
        matched = _skew_join(
            melted.where("_key IS NOT NULL"),
            self._entries(list(probes)),
            [*self._by, "_feature", "_key"],
        ).where("_value IS NOT NULL")
        pivot_exprs = {
            name: f"max(IF(_feature = {index}, _value, NULL))"
            for index, (name, _) in probes.items()
        }
        return rows.join(
            matched.groupBy("_row").agg(*aliased_columns(pivot_exprs)), "_row", "left"
        ).drop("_row")

    def _join_one(
        self, rows: DataFrame, feature_index: int, name: str, key: str
    ) -> DataFrame:
        entries = (
            self._entries([feature_index])
            .drop("_feature")
            .withColumnRenamed("_value", name)
        )
        keyed = rows.selectExpr("*", f"{key} AS _key")
        join_fn = _ranked_join if self._ranked else _skew_join
        return join_fn(keyed, entries, [*self._by, "_key"]).drop("_key")


def _ranked_join(rows: DataFrame, ranks: DataFrame, keys: list[str]) -> DataFrame:
    """Left join token ranks in a single scan of the rows; the token is the last join key.

    A broadcast join resolves the top-ranked tokens. Those rows, and rows with an empty token, are
    then salted with their partition id, which matches nothing and avoids skew in the shuffle. A
    frequent token missing from the table relies on adaptive skew joins, or on salting in a stream.
    """
    (rank_col,), token = ranks.drop(*keys).columns, F.col(keys[-1])
    small_entries = ranks.where(
        f"{_row_bytes(ranks)} <= {HOT_ENTRY_BYTES} AND {quote_identifier(rank_col)} >= 0"
    )
    hot_entries = checkpoint(
        small_entries.orderBy(rank_col)
        .limit(HOT_KEYS)
        .withColumnRenamed(rank_col, "_hot")
    )
    is_resolved = F.col("_hot").isNotNull()
    if ranks.where(token == "").isEmpty():
        is_resolved |= token == ""

    salted = rows.join(F.broadcast(hot_entries), keys, "left").withColumn(
        "_lane", F.when(is_resolved, F.spark_partition_id()).otherwise(-1)
    )
    # A literal _lane would be optimized into a filter on the rows instead of a shuffle key.
    salted_ranks = ranks.selectExpr("*", "explode(array(-1)) AS _lane")
    keys = [*keys, "_lane"]
    if rows.isStreaming:
        joined = _salted_join(salted, salted_ranks, keys)
    else:
        joined = salted.join(salted_ranks.hint("merge"), keys, "left")
    return joined.withColumn(rank_col, F.coalesce("_hot", rank_col)).drop(
        "_hot", "_lane"
    )


def _skew_join(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    return (_salted_join if rows.isStreaming else _hot_key_join)(rows, table, keys)


def _salted_join(stream: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Left join with every key salted, because a stream cannot be sampled for hot keys."""
    salt = f"pmod(hash({', '.join(map(quote_identifier, stream.columns))}), {STREAM_SALT_BUCKETS}) AS _salt"
    replicated = table.selectExpr(
        "*", f"explode(sequence(0, {STREAM_SALT_BUCKETS - 1})) AS _salt"
    )
    return (
        stream.selectExpr("*", salt)
        .join(replicated, [*keys, "_salt"], "left")
        .drop("_salt")
    )


def _hot_key_join(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Left join using a broadcast for hot keys, including null, and a shuffle for the rest.

    The sample only determines each row's join strategy; the result is the same for any sample.
    """
    key_expr = f"struct({', '.join(map(quote_identifier, keys))}) AS _join_key"
    keyed = rows.selectExpr("*", key_expr)
    entries = table.dropna(subset=keys).selectExpr("*", key_expr).drop(*keys)
    counts = keyed.sample(HOT_KEY_SAMPLE_FRACTION, seed=0).groupBy("_join_key").count()
    hot_keys = F.broadcast(
        checkpoint(counts.orderBy(F.desc("count")).limit(HOT_KEYS).drop("count"))
    )
    hot_entries = F.broadcast(entries.join(hot_keys, "_join_key", "semi"))
    hot_rows = keyed.join(hot_keys, "_join_key", "semi").join(
        hot_entries, "_join_key", "left"
    )
    other_rows = keyed.join(hot_keys, "_join_key", "anti").join(
        entries.hint("merge"), "_join_key", "left"
    )
    return hot_rows.unionByName(other_rows).drop("_join_key")


def _get_broadcast_limit(table: DataFrame) -> int:
    return int(
        table.sparkSession.conf.get(BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES))
    )


def _row_bytes(table: DataFrame) -> str:
    """Return SQL that estimates a row's size in bytes in a broadcast hash table."""
    sizes = [f"{ROW_OVERHEAD_BYTES + 8 * len(table.schema)}L"]
    for field in table.schema:
        if isinstance(field.dataType, StringType):
            sizes.append(f"coalesce(octet_length({quote_identifier(field.name)}), 0)")
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            sizes.append(
                f"coalesce(4L * octet_length(to_json({quote_identifier(field.name)})), 0)"
            )
    return " + ".join(sizes)
