"""Document fingerprints from closed syncmers (Edgar, 2021).

A text is a sequence of symbols (words by default). A k-mer, or window of ``k`` symbols, is an
anchor if its first or last s-mer has the minimum hash among its s-mers. Selection depends only on
the k-mer itself, so an edit changes only the anchors it overlaps. About ``2 / (k - s + 1)`` of all
k-mers are anchors, and every window of ``2 * k - s - 1`` symbols contains a complete anchor.

All expressions are evaluated per row: duplicate rows get identical results, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickloom.llm.expressions import WORD_PATTERN, bind, words

# Character-level symbol pattern for scripts written without spaces.
CHARACTER_PATTERN = r"(?s)."


@dataclass(frozen=True)
class SyncmerConfig:
    """Syncmer parameters: the k-mer length, the s-mer length and the regex for one symbol."""

    k: int = 6
    s: int = 2
    symbol: str = WORD_PATTERN

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError("expected 0 < s < k")

    def anchors(self, text: Column | str) -> Column:
        """Return each anchor's ``hash`` and zero-based symbol ``position``, in order.

        A k-mer also qualifies if its first or last s-mer ties for the minimum hash.
        """

        def hash_smers(symbols: Column) -> Column:
            return F.transform(
                _starts(symbols, self.s),
                lambda start: F.xxhash64(*(symbols[start + n] for n in range(self.s))),
            )

        return bind(bind(words(text, self.symbol), hash_smers), self._closed)

    def fingerprint(self, text: Column | str) -> Column:
        """Return the distinct 32-bit anchor hashes as a sorted, space-separated hex string.

        A text too short to have an anchor falls back to the hash of all its symbols. Null and
        empty texts therefore share a fingerprint that matches no other.
        """

        def format_hashes(hashes: Column) -> Column:
            fallback = F.array(F.xxhash64(words(text, self.symbol)))
            hashes = F.when(F.size(hashes) > 0, hashes).otherwise(fallback)
            truncated = F.transform(
                hashes, lambda value: F.shiftrightunsigned(value, 32)
            )
            return F.array_join(
                F.transform(F.sort_array(F.array_distinct(truncated)), F.hex), " "
            )

        return bind(self.anchors(text)["hash"], format_hashes)

    def shared_passages(self, left: Column | str, right: Column | str) -> Column:
        """Return matching passages as ``left_start``, ``right_start`` and ``length``, in symbols.

        Each anchor in the right text is matched to its first occurrence in the left text.
        Overlapping or adjacent matches with the same relative offset are merged into one passage.
        """

        def tag_anchors(text: Column | str, side: int) -> Column:
            return F.transform(
                self.anchors(text),
                lambda anchor: F.struct(
                    anchor["hash"].alias("hash"),
                    F.lit(side).alias("side"),
                    anchor["position"].alias("position"),
                ),
            )

        matches = bind(
            F.sort_array(F.concat(tag_anchors(left, 0), tag_anchors(right, 1))),
            _match_anchors,
        )
        return bind(F.sort_array(matches), self._passages)

    def _closed(self, smer_hashes: Column) -> Column:
        last_offset = self.k - self.s

        def is_closed(start: Column) -> Column:
            if last_offset == 1:
                return F.lit(True)
            interior = [smer_hashes[start + n] for n in range(1, last_offset)]
            interior_min = F.least(*interior) if len(interior) > 1 else interior[0]
            return (
                F.least(smer_hashes[start], smer_hashes[start + last_offset])
                <= interior_min
            )

        def build_anchor(start: Column) -> Column:
            hashes = (
                smer_hashes[start + n]
                for n in (*range(0, last_offset, self.s), last_offset)
            )
            return F.struct(F.xxhash64(*hashes).alias("hash"), start.alias("position"))

        return F.transform(
            F.filter(_starts(smer_hashes, last_offset + 1), is_closed), build_anchor
        )

    def _passages(self, matches: Column) -> Column:
        def is_same_passage(prev: Column, match: Column) -> Column:
            is_contiguous = match["position"] - prev["position"] <= self.k
            return (match["shift"] == prev["shift"]) & is_contiguous

        def build_passage(run: Column) -> Column:
            first = matches[run["first"]]
            last = matches[run["last"]]
            return F.struct(
                (first["position"] + first["shift"]).alias("left_start"),
                first["position"].alias("right_start"),
                (last["position"] - first["position"] + self.k).alias("length"),
            )

        return F.sort_array(F.transform(_runs(matches, is_same_passage), build_passage))


def jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two fingerprints (0 to 1), or null if either is null."""

    def jaccard(sets: Column) -> Column:
        total_size = F.size(sets[0]) + F.size(sets[1])
        return bind(
            F.size(F.array_intersect(sets[0], sets[1])), lambda n: n / (total_size - n)
        )

    return bind(F.array(F.split(left, " "), F.split(right, " ")), jaccard)


def _starts(items: Column, width: int) -> Column:
    """Return the start index of each sliding window of ``width`` items."""
    last = F.size(items) - width
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(
        F.array().cast("ARRAY<INT>")
    )


def _runs(items: Column, is_same_run: Callable[[Column, Column], Column]) -> Column:
    """Group consecutive items into runs and return each run's ``first`` and ``last`` index."""
    run_starts = F.filter(
        _starts(items, 1),
        lambda index: (index == 0)
        | ~is_same_run(F.get(items, index - 1), items[index]),
    )

    def build_run(first: Column, next_start: Column) -> Column:
        last = F.coalesce(next_start, F.size(items)) - 1
        return F.struct(first.alias("first"), last.alias("last"))

    return bind(
        run_starts,
        lambda starts: F.zip_with(
            starts, F.slice(starts, 2, F.size(starts)), build_run
        ),
    )


def _match_anchors(anchors: Column) -> Column:
    """Match sorted anchors by hash, returning each right ``position`` and ``shift`` (left - right)."""

    def match_hash_group(run: Column) -> Column:
        first = anchors[run["first"]]

        def build_match(index: Column) -> Column:
            position = anchors[index]["position"]
            shift = first["position"] - position
            match = F.struct(shift.alias("shift"), position.alias("position"))
            return F.when(anchors[index]["side"] > first["side"], match)

        return F.array_compact(
            F.transform(F.sequence(run["first"], run["last"]), build_match)
        )

    runs = _runs(anchors, lambda prev, anchor: prev["hash"] == anchor["hash"])
    return F.flatten(F.transform(runs, match_hash_group))
