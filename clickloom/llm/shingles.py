"""Build a text's word shingle set and partition it into hash range segments."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import xxhash

# 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class SetPartition(NamedTuple):
    """A shingle set partitioned for comparison with the sets in one size band.

    Attributes:
        band: Maximum set size in the band.
        allowance: Maximum size of the symmetric difference with a matching set, when the smaller
            of the two sets is in this band.
        signatures: XOR of each segment's hashes with a salt derived from the band and segment.
        offsets: Start offset of each segment in the sorted hashes, plus the final end offset.
    """

    band: int
    allowance: int
    signatures: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class ShingleSimilarity:
    """Matches texts with at least ``percent``% Jaccard similarity on ``words``-word shingles.

    Text is ASCII-lowercased. A text shorter than ``words`` has one shingle, or none if it is blank.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "expected at least one word and a percentage from 1 to 100"
            )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the exact, unhashed shingle set."""
        tokens = text.lower().split()
        return set(
            zip(*(tokens[shift:] for shift in range(min(self.words, len(tokens)))))
        )

    def hashes(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes."""
        tokens = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = min(self.words, len(tokens))
        if not width:
            return tokens
        hashes = tokens[: len(tokens) - width + 1]
        for shift in range(1, width):
            hashes = _mix_hash(hashes) + tokens[shift : shift + len(hashes)]
        hashes = np.sort(_mix_hash(hashes))
        return hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))]

    def partitions(self, hashes: np.ndarray) -> Iterator[SetPartition]:
        """Yield a partition for the set's own band, then for each smaller band that could match."""
        prefix_xor = np.zeros(len(hashes) + 1, np.uint64)
        np.bitwise_xor.accumulate(hashes, out=prefix_xor[1:])
        for band in reversed(self._bands(len(hashes))):
            num_segments = self._segments(band)
            starts = np.arange(num_segments, dtype=np.uint64) * np.uint64(
                (2**64 - 1) // num_segments
            )
            offsets = np.concatenate((hashes.searchsorted(starts), [len(hashes)]))
            boundary_xor = prefix_xor[offsets]
            signatures = (
                boundary_xor[1:]
                ^ boundary_xor[:-1]
                ^ _mix_hash(starts + np.uint64(band))
            )
            max_diff = self._allowance(min(len(hashes), band))
            yield SetPartition(band, max_diff, signatures.view(np.int64), offsets)

    def _allowance(self, smaller_size: int) -> int:
        return smaller_size * (100 - self.percent) // self.percent

    def _segments(self, band: int) -> int:
        """Return the segment count: max differences + 1, plus extras to skip frequent subsets."""
        max_diff = self._allowance(band)
        return max_diff + 1 + (max_diff + 15) // 16

    def _bands(self, size: int) -> list[int]:
        bands = [1]
        while bands[-1] < size:
            bands.append(bands[-1] * 7 // 4 + 1)
        return [band for band in bands if 100 * band >= self.percent * size]


def _mix_hash(values: np.ndarray) -> np.ndarray:
    product = values * _HASH_MULTIPLIER
    return product ^ (product >> np.uint64(32))
