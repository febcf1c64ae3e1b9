"""Assign documents to equal-sized shards, co-locating linked ones by balanced label propagation.

Linked documents start in random shards. In each step, every document proposes a move to the shard
with most of its neighbours. Quotas per shard pair accept as many moves as capacity allows, highest
gain first (Ugander and Backstrom, 2013). Unlinked documents then fill the remaining capacity, so
shard row counts differ by at most one.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.expressions import ROW_COLUMN, number_array, pack_rows, unpack_rows
from clickloom.operators.lookup import broadcast_if_small, fits_broadcast
from clickloom.operators.ranking import with_prefix_sums
from clickloom.workspace import checkpoint

# Bounded because quotas are computed from one count per shard pair.
MAX_SHARDS = 1024
QUOTA_SWEEPS = 8

Flows = dict[tuple[int, int], int]


def link_within_groups(df: DataFrame, group_key: Column | str) -> DataFrame:
    """Link each ``doc_id`` to its group's minimum id (``neighbour_id``). Null keys are ignored."""
    members = df.select("doc_id", group_key).toDF("doc_id", "key").dropna()
    groups = members.groupBy("key").agg(
        F.min("doc_id").alias("neighbour_id"), F.expr("count(*) n")
    )
    representatives = broadcast_if_small(checkpoint(groups.where("n > 1").drop("n")))
    return (
        members.join(representatives, "key").where("neighbour_id < doc_id").drop("key")
    )


def assign_shards(
    df: DataFrame, links: DataFrame, num_shards: int, max_steps: int = 10, seed: int = 0
) -> DataFrame:
    """Add ``shard`` and ``slot``, a zero-based row index within the shard in pseudorandom order.

    Args:
        df: ``doc_id`` and any other columns. All columns are shuffled, so drop the text first.
        links: Undirected edges as ``doc_id`` and ``neighbour_id``. Duplicates are ignored.
        max_steps: Maximum number of iterations. The shards are balanced for any value.

    Balance takes priority over co-location: a group that exceeds a shard's capacity is split. Rows
    with null or duplicate ids are treated as unlinked, but each still gets its own slot. Ties are
    broken by seeded hashes, so the result does not depend on partitioning.
    """
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"expected from 1 to {MAX_SHARDS} shards")
    packed = checkpoint(pack_rows(df, "doc_id"))
    edges = _build_edges(links, packed)
    nodes = checkpoint(edges.groupBy("doc_id").agg(F.count("*").alias("degree")))
    capacities = _balanced_shard_sizes(packed.count(), num_shards)
    loads = _balanced_shard_sizes(nodes.count(), num_shards)
    free_slots = [capacity - load for capacity, load in zip(capacities, loads)]

    assignment = with_prefix_sums(
        nodes, [], [_draw(seed, "start"), F.col("doc_id")], {"rank": "1"}
    )
    assignment = assignment.selectExpr(
        "doc_id",
        "degree",
        f"CAST(rank % {num_shards} AS INT) AS shard",
        "0 AS refusals",
    )
    assignment, free_slots = _propagate_labels(
        checkpoint(assignment), edges, free_slots, max_steps, seed
    )

    joined = packed.join(
        broadcast_if_small(assignment.select("doc_id", "shard")), "doc_id", "left"
    )
    unlinked = _fill_remaining_capacity(joined.where("shard IS NULL"), free_slots, seed)
    sharded = joined.where("shard IS NOT NULL").unionByName(unlinked)
    numbered = with_prefix_sums(
        sharded, ["shard"], _row_order(seed, "slot"), {"slot": "1"}
    )
    return unpack_rows(numbered, "shard", "slot")


def write_shards(docs: DataFrame, assignment: DataFrame, output_dir: str) -> None:
    """Write the documents as Parquet, partitioned by shard and sorted by slot.

    Rows with the same id, including null, are matched one-to-one with that id's slots, so every row
    is written exactly once. They are ranked in slices to handle heavily skewed ids.
    """
    join_key = F.struct("doc_id").alias("key")
    slots = checkpoint(assignment.select(join_key, "shard", "slot"))
    duplicate_keys = checkpoint(
        slots.groupBy("key").count().where("count > 1").select("key")
    )
    duplicate_keys = (
        None if duplicate_keys.isEmpty() else broadcast_if_small(duplicate_keys)
    )

    def rank_duplicates(df: DataFrame, *order_by: Column) -> DataFrame:
        if duplicate_keys is None:
            return df.withColumn("turn", F.lit(0))
        ranked = with_prefix_sums(
            df.join(duplicate_keys, "key", "semi"), ["key"], order_by, {"turn": "1"}
        )
        return (
            df.join(duplicate_keys, "key", "anti")
            .withColumn("turn", F.lit(0))
            .unionByName(ranked)
        )

    row_hash = F.xxhash64(F.col(ROW_COLUMN).cast("string"))
    packed = pack_rows(
        docs, join_key, F.monotonically_increasing_id().alias("position")
    )
    ranked_docs = rank_duplicates(packed, row_hash, F.col("position"))
    joined = ranked_docs.join(
        rank_duplicates(slots, F.col("shard"), F.col("slot")), ["key", "turn"]
    )
    sharded = unpack_rows(joined, "shard", "slot")
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def compute_move_quotas(flows: Flows, free_slots: list[int]) -> tuple[Flows, list[int]]:
    """Return the move quota for each shard pair and the remaining capacity of each shard.

    Moves in opposite directions cancel out and need no spare capacity. Any other move uses a free
    slot in the target shard and releases one in the source shard.
    """
    quotas = {
        (a, b): min(count, flows.get((b, a), 0)) for (a, b), count in flows.items()
    }
    free_slots = list(free_slots)
    for source, target in sorted(flows) * QUOTA_SWEEPS:
        num_accepted = min(
            flows[source, target] - quotas[source, target], free_slots[target]
        )
        quotas[source, target] += num_accepted
        free_slots[target] -= num_accepted
        free_slots[source] += num_accepted
    return quotas, free_slots


def _balanced_shard_sizes(num_rows: int, num_shards: int) -> list[int]:
    return [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]


def _draw(seed: int, salt: str | int, *columns: str) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(salt), *(columns or ["doc_id"]))


def _row_order(seed: int, salt: str) -> list[Column]:
    return [
        _draw(seed, salt),
        F.col("doc_id"),
        F.xxhash64(F.col(ROW_COLUMN).cast("string")),
    ]


def _build_edges(links: DataFrame, df: DataFrame) -> DataFrame:
    """Build a deduplicated, bidirectional edge list over ids that occur exactly once in ``df``."""
    unique_ids = checkpoint(
        df.groupBy("doc_id").count().where("count = 1").select("doc_id")
    )
    pairs = links.where("doc_id <> neighbour_id").selectExpr(
        "least(doc_id, neighbour_id) AS low", "greatest(doc_id, neighbour_id) AS high"
    )
    for endpoint in ("low", "high"):
        pairs = pairs.join(unique_ids.toDF(endpoint), endpoint, "semi")
    bidirectional_expr = "stack(2, low, high, high, low) AS (doc_id, neighbour_id)"
    return checkpoint(pairs.distinct().selectExpr(bidirectional_expr))


def _propagate_labels(
    assignment: DataFrame,
    edges: DataFrame,
    free_slots: list[int],
    max_steps: int,
    seed: int,
) -> tuple[DataFrame, list[int]]:
    # One size check covers all lookup tables: each has at most one narrow row per linked document.
    maybe_broadcast = F.broadcast if fits_broadcast(assignment) else lambda df: df
    shards = range(len(free_slots))
    for step in range(max_steps):
        proposals = checkpoint(
            _propose_moves(maybe_broadcast(assignment), edges, seed, step)
        )
        if proposals.isEmpty():
            break
        moves = checkpoint(_drop_conflicting_moves(proposals, edges, maybe_broadcast))
        counts = moves.groupBy("shard", "target").count().collect()
        flows = {(shard, target): count for shard, target, count in counts}
        quotas, free_slots = compute_move_quotas(flows, free_slots)
        if not any(quotas.values()):
            break

        is_accepted = F.lit(True)
        if quotas != flows:
            order_by = [F.desc("gain"), _draw(seed, step), F.col("doc_id")]
            moves = with_prefix_sums(
                moves, ["shard", "target"], order_by, {"place": "1"}
            )
            quota_array = number_array(
                (quotas.get((a, b), 0) for a in shards for b in shards), "BIGINT"
            )
            is_accepted = (
                F.col("place")
                < quota_array[F.col("shard") * len(shards) + F.col("target")]
            )
        decisions = moves.select("doc_id", "target", is_accepted.alias("admitted"))
        updated = assignment.join(
            maybe_broadcast(decisions), "doc_id", "left"
        ).selectExpr(
            "doc_id",
            "degree",
            "IF(admitted, target, shard) AS shard",
            "refusals + IF(NOT admitted, 1, 0) AS refusals",
        )
        assignment = checkpoint(updated)
    return assignment, free_slots


def _propose_moves(
    assignment: DataFrame, edges: DataFrame, seed: int, step: int
) -> DataFrame:
    """Return the documents whose move to a ``target`` shard would reduce the edge cut by ``gain``.

    Priority goes to documents with the fewest rejected moves, then the highest gain per degree.
    """
    neighbour_shards = assignment.selectExpr(
        "doc_id AS neighbour_id", "shard AS target"
    )
    neighbour_counts = (
        edges.join(neighbour_shards, "neighbour_id").groupBy("doc_id", "target").count()
    )
    candidate = F.struct("count", _draw(seed, step, "target"), "target")
    best_moves = (
        neighbour_counts.join(assignment, "doc_id")
        .groupBy(assignment.columns)
        .agg(
            F.max(candidate).alias("best"),
            F.expr("sum(IF(target = shard, count, 0)) AS at_home"),
        )
        .selectExpr("*", "best.target", "best.count - at_home AS gain")
    )
    priority = F.struct(
        -F.col("refusals"), F.expr("gain / degree"), _draw(seed, step), "doc_id"
    )
    return best_moves.where("gain > 0").select(
        "doc_id", "shard", "target", "gain", priority.alias("priority")
    )


def _drop_conflicting_moves(
    proposals: DataFrame,
    edges: DataFrame,
    maybe_broadcast: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Drop a move if a neighbour has a higher-priority move out of its target shard."""
    neighbour_moves = proposals.selectExpr(
        "doc_id AS neighbour_id", "shard AS target", "priority AS theirs"
    )
    conflicts = edges.join(maybe_broadcast(proposals), "doc_id").join(
        maybe_broadcast(neighbour_moves), ["neighbour_id", "target"]
    )
    blocked_ids = conflicts.where("theirs > priority").select("doc_id").distinct()
    return proposals.join(maybe_broadcast(blocked_ids), "doc_id", "anti").drop(
        "priority"
    )


def _fill_remaining_capacity(
    df: DataFrame, free_slots: list[int], seed: int
) -> DataFrame:
    ranked = with_prefix_sums(df, [], _row_order(seed, "fill"), {"rank": "1"})
    full_shards = F.filter(
        number_array(accumulate(free_slots), "BIGINT"), lambda end: end <= F.col("rank")
    )
    return ranked.withColumn("shard", F.size(full_shards)).drop("rank")
