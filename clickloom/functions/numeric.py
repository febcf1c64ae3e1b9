"""SQL expressions for bucketing, feature indexing, hashing and logistic regression."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

# Bucket boundary j is 1.5 ** j - 0.51.
BOUNDARY_GROWTH = Fraction("1.5")
BOUNDARY_SHIFT = Fraction("0.51")

RANDOM_HASH_RANGE = 2**63


def geometric_boundaries(count: int) -> list[Fraction]:
    """Return the first ``count`` bucket boundaries as exact fractions: 0.49, 0.99, 1.74, 2.865, ..."""
    return [BOUNDARY_GROWTH**power - BOUNDARY_SHIFT for power in range(count)]


def bucket_index(value: str, boundaries: Sequence[float | Fraction]) -> str:
    """Return the number of boundaries at or below the value, or null if the value is null."""
    when_clauses = " ".join(
        f"WHEN {value} < {float(boundary)!r}D THEN {index}"
        for index, boundary in enumerate(sorted(boundaries))
    )
    return f"CASE {when_clauses} WHEN {value} IS NOT NULL THEN {len(boundaries)} END"


def id_slot(token_id: str, id_space: int) -> str:
    """Return the vocabulary id modulo ``id_space``, or null (inactive) if the id is negative."""
    return f"IF({token_id} >= 0, pmod({token_id}, {id_space}L), NULL)"


def cross_bucket(slots: Sequence[str], num_buckets: int) -> str:
    """Hash an ordered tuple of slots to a deterministic bucket, or null if any slot is null."""
    all_not_null = " AND ".join(f"{slot} IS NOT NULL" for slot in slots)
    values = ", ".join(f"CAST({slot} AS BIGINT)" for slot in slots)
    return f"IF({all_not_null}, pmod(xxhash64({values}), {num_buckets}L), NULL)"


def draw(seed: int, *keys: str) -> str:
    """Return a pseudo-random number below ``RANDOM_HASH_RANGE``, stable across task retries."""
    return f"shiftrightunsigned(xxhash64({seed}L, {', '.join(keys)}), 1)"


def probability(logit: str) -> str:
    """Convert a logit to a probability with the logistic (sigmoid) function."""
    return f"(1 / (1 + exp(-({logit}))))"


def softplus(value: str) -> str:
    """Compute ``ln(1 + exp(value))`` without overflow."""
    return f"(greatest({value}, 0D) + log1p(exp(-abs({value}))))"


def summed_log_loss(logit: str, positive_count: str, example_count: str) -> str:
    """Compute the total unclipped log loss for a group of examples with the same logit."""
    return (
        f"({positive_count} * {softplus(f'-({logit})')}"
        f" + ({example_count} - {positive_count}) * {softplus(logit)})"
    )
