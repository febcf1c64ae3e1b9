"""Detect licenses and license notices anywhere in a text using word-bigram Dice similarity.

A passage is any contiguous span of whole lines or sentences. For a passage with ``a`` bigrams and
a template with ``b``, including repeats, the Dice coefficient is ``2 * shared / (a + b)``. It can
reach a threshold ``t`` only if the overlap, and therefore the smaller size, is at least
``t / (2 - t)`` of the larger size. This bound prunes templates twice: first for the whole text,
then for each passage.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.expressions import text_or_empty
from clickloom.llm.license_templates import DEFAULT_TEMPLATES
from clickloom.llm.tasks import map_rows
from clickloom.workspace import ensure_min_partitions

# Equivalent spellings, normalized before matching.
SPELLING_VARIANTS = {
    "licence": "license",
    "non-commercial": "noncommercial",
    "&": " and ",
}

_WORD_PATTERN = re.compile(r"[^\W_]+")
_SENTENCE_PATTERN = re.compile(r"\S.*?(?:[.!?](?=\s)|$)", re.MULTILINE)
_ROUNDING_TOLERANCE = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] = DEFAULT_TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Match each document against the given (license name, text) templates.

    Returns:
        One row per input row, regardless of its id: ``doc_id``, the ``license`` and ``dice`` of the
        best match (null if there is none, e.g. for null or empty text), all distinct ``licenses``,
        and the ``matches``, best first, with ``start`` and ``end`` as zero-based code point offsets.

    Matches do not overlap. The higher coefficient takes precedence; ties are broken by longer
    template, then license name in ascending order, then earlier passage.
    """
    matcher = LicenseMatcher(templates, threshold)
    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty())
    )
    matches = map_rows(
        ensure_min_partitions(texts),
        lambda rows: ((doc_id, matcher.find(text)) for doc_id, text in rows),
        "doc_id BIGINT, matches ARRAY<STRUCT<license STRING, dice DOUBLE, start INT, end INT>>",
    )
    return matches.selectExpr(
        "doc_id",
        "get(matches, 0).license AS license",
        "get(matches, 0).dice AS dice",
        "sort_array(array_distinct(matches.license)) AS licenses",
        "matches",
    )


def normalized_words(text: str) -> list[str]:
    """Split text into alphanumeric words after normalizing Unicode, case and spelling variants."""
    text = unicodedata.normalize("NFKC", text).lower()
    for variant, canonical in SPELLING_VARIANTS.items():
        text = text.replace(variant, canonical)
    return _WORD_PATTERN.findall(text)


class _Template(NamedTuple):
    size: int
    license: str
    bigrams: Counter


class LicenseMatcher:
    """Match text against size-sorted license templates using an inverted bigram index."""

    def __init__(self, templates: Iterable[tuple[str, str]], threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        self._threshold = threshold
        self._ratio = threshold / (2 - threshold) - _ROUNDING_TOLERANCE
        bigram_counts = (
            (name, Counter(pairwise(normalized_words(text))))
            for name, text in templates
        )
        parsed_templates = (
            _Template(bigrams.total(), name, bigrams) for name, bigrams in bigram_counts
        )
        self._templates = sorted(parsed_templates, key=lambda template: template.size)
        self._index = defaultdict(list)
        for idx, template in enumerate(self._templates):
            for bigram, count in template.bigrams.items():
                self._index[bigram].append((idx, count))

    def find(self, text: str) -> list[tuple[str, float, int, int]]:
        """Return (license, Dice coefficient, start, end) for the best non-overlapping matches."""
        candidates = self._possible_templates(normalized_words(text))
        if not candidates:
            return []
        ranked = sorted(
            self._passages(text, candidates), key=lambda m: (-m[0], -m[1], *m[2:])
        )
        matches, covered = [], bytearray(len(text))
        for dice, _, name, start, end in ranked:
            if covered.find(1, start, end) < 0:
                covered[start:end] = b"\1" * (end - start)
                matches.append((name, dice, start, end))
        return matches

    def _possible_templates(self, words: list[str]) -> list[_Template]:
        overlaps = Counter()
        for bigram in self._index.keys() & pairwise(words):
            for idx, count in self._index[bigram]:
                overlaps[idx] += count
        templates = (
            (self._templates[idx], count) for idx, count in sorted(overlaps.items())
        )
        return [
            template
            for template, count in templates
            if count >= self._ratio * template.size
        ]

    def _passages(self, text: str, templates: list[_Template]) -> Iterator[tuple]:
        sentences = [
            (match.span(), normalized_words(match[0]))
            for match in _SENTENCE_PATTERN.finditer(text)
        ]
        sentences = [(span, words) for span, words in sentences if words]
        bigrams = list(pairwise(word for _, words in sentences for word in words))
        offsets = [0, *accumulate(len(words) for _, words in sentences)]
        template_bigrams = set().union(*(template.bigrams for template in templates))
        cumulative_hits = [
            0,
            *accumulate(bigram in template_bigrams for bigram in bigrams),
        ]
        sizes = [template.size for template in templates]

        for first, ((start, _), _) in enumerate(sentences):
            for last in range(first, len(sentences)):
                low, high = offsets[first], offsets[last + 1] - 1
                size = high - low
                if self._ratio * size > sizes[-1]:
                    break
                if cumulative_hits[high] - cumulative_hits[low] < self._ratio * size:
                    continue
                passage = Counter(bigrams[low:high])
                min_idx = bisect_left(sizes, size * self._ratio)
                for template in templates[
                    min_idx : bisect_right(sizes, size / self._ratio)
                ]:
                    dice = (
                        2
                        * (passage & template.bigrams).total()
                        / (size + template.size)
                    )
                    if dice >= self._threshold:
                        yield dice, template.size, template.license, start, sentences[
                            last
                        ][0][1]
