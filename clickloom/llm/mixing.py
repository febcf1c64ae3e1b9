"""Mix sources to target weights by systematic sampling.

Within a source, each document gets an interval from the prefix sum of expected copy counts, shifted
by a per-source random offset. A document is emitted once for every integer in its interval, so its
copy count is its expected count rounded up or down. Documents are sorted by size, which bounds the
error in a source's sampled word count by the length of its longest document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.expressions import (
    number_array,
    pack_rows,
    text_or_empty,
    unpack_rows,
    words,
)
from clickloom.operators.lookup import broadcast_if_small
from clickloom.operators.ranking import with_prefix_sums
from clickloom.operators.repetition import repeat_rows
from clickloom.workspace import checkpoint, materialize

# Expected copy counts are fixed-point multiples of 1 / COPY_SCALE, so sums are exact in any order.
COPY_SCALE = 1 << 24


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    sources = checkpoint(docs.select("source").distinct())
    ranked = with_prefix_sums(sources, [], [F.asc_nulls_last("source")], {"rank": "1"})
    weight = number_array(weight_cycle, "DOUBLE")[F.col("rank") % len(weight_cycle)]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document in the mix.

    Args:
        weights: ``source`` and ``weight``. Null is treated as a regular source. Sources without a
            positive weight are excluded, and duplicate entries resolve to the maximum weight.
        volume: Target word count of the mix, as a multiple of the corpus word count.
        max_epochs: Cap on each source's contribution, as a multiple of its word count. Any excess
            is redistributed to the other sources by weight.

    Returns:
        One row per input row: ``doc_id``, ``size`` in words, the source's ``source_size`` and
        ``target``, the sampled word count (``taken``), ``source`` and ``copies``.

    A text without words has size 0, and a source without words gets no copies. Ids may be null or
    duplicated. Rows with the same id, source and text are all counted and get the same number of
    copies. Ties in size are broken by a seeded hash, so the result does not depend on partitioning.
    """
    plan = _draw(docs, weights, volume, max_epochs, seed)
    return repeat_rows(plan, "repeats").selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs`` using the copy counts from :func:`plan_mix`."""
    plan = _draw(docs, weights, volume, max_epochs, seed).where("copies > 0")
    copy_counts = plan.select(F.struct("doc_id", "content").alias("identity"), "copies")
    packed = pack_rows(docs, F.struct("doc_id", _content_hash()).alias("identity"))
    return unpack_rows(
        packed.join(copy_counts, "identity").selectExpr(
            "*", "explode(sequence(1L, copies))"
        )
    )


def compute_source_targets(
    sources: DataFrame, volume: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` word count to a table of ``source``, ``source_size`` and ``weight``.

    Uses water-filling: sources reach their cap in order of size-to-weight ratio. Capping the next
    source raises the remaining words per unit of weight if that source exceeded its cap, and lowers
    it otherwise. Redistribution therefore converges to the maximum of these values.
    """
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    ordered = with_prefix_sums(
        sources.where("weight > 0"),
        [],
        [F.expr("source_size / weight"), F.col("source")],
        {"capped_words": "source_size", "capped_weight": "weight"},
    )
    remaining_words = volume * (total_words or 0) - max_epochs * F.col("capped_words")
    remaining_weight = (total_weight or 0.0) - F.col("capped_weight")
    words_per_weight = (
        ordered.agg(F.max(F.try_divide(remaining_words, remaining_weight))).first()[0]
        or 0.0
    )
    target = F.least(
        words_per_weight * F.col("weight"), max_epochs * F.col("source_size")
    )
    return sources.withColumn("target", target)


def _draw(
    docs: DataFrame, weights: DataFrame, volume: float, max_epochs: float, seed: int
) -> DataFrame:
    """Return each distinct document with its input (``repeats``) and sample (``copies``) counts."""
    if volume < 0 or max_epochs < 0:
        raise ValueError("volume and max_epochs must not be negative")
    size = F.size(words()).cast("long").alias("size")
    doc_stats = docs.select("doc_id", "source", _content_hash(), size)
    doc_sizes = materialize(
        doc_stats.groupBy(doc_stats.columns).agg(F.count("*").alias("repeats"))
    )

    sources = doc_sizes.groupBy("source").agg(
        F.expr("sum(size * repeats) AS source_size")
    )
    weight = F.expr("greatest(max(nanvl(CAST(weight AS DOUBLE), 0D)), 0D) AS weight")
    weighted = _join_on_source(sources, weights.groupBy("source").agg(weight)).fillna(
        {"weight": 0.0}
    )
    targets = compute_source_targets(
        checkpoint(weighted), volume, max_epochs
    ).withColumns(
        {
            "expected": F.expr(
                f"zeroifnull(floor({COPY_SCALE} * try_divide(target, source_size)))"
            ),
            "offset": F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(COPY_SCALE)),
        }
    )

    order_by = [F.col("size"), F.xxhash64(F.lit(seed), "content"), F.col("doc_id")]
    intervals = with_prefix_sums(
        _join_on_source(doc_sizes, broadcast_if_small(targets)),
        ["source"],
        order_by,
        {"start": "expected"},
    )
    copies_expr = f"(offset + start + expected) DIV {COPY_SCALE} - (offset + start) DIV {COPY_SCALE}"
    return intervals.withColumn("copies", F.expr(copies_expr))


def _content_hash() -> Column:
    return F.xxhash64("source", text_or_empty()).alias("content")


def _join_on_source(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    right_df = lookup_df.withColumnRenamed("source", "their_source")
    return df.join(right_df, F.expr("source <=> their_source"), "left").drop(
        "their_source"
    )
