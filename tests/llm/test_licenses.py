"""Test license scanning against a brute-force comparison of all passages and templates."""

import random
from collections import Counter
from itertools import pairwise

import pytest

from clickloom.llm import queries
from clickloom.llm.license_templates import DEFAULT_TEMPLATES, LICENSE_TEXTS
from clickloom.llm.licenses import LicenseMatcher, normalized_words, scan_licenses
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    add_conflicting_columns,
)

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def brute_force_license_matches(lines, templates, threshold):
    candidates = []
    for start_line in range(len(lines)):
        for end_line in range(start_line + 1, len(lines) + 1):
            text = "\n".join(lines[start_line:end_line])
            start = sum(len(line) + 1 for line in lines[:start_line])
            for name, template in templates:
                bigrams, template_bigrams = (
                    Counter(pairwise(normalized_words(t))) for t in (text, template)
                )
                dice = (
                    2
                    * (bigrams & template_bigrams).total()
                    / (bigrams.total() + template_bigrams.total())
                )
                if dice >= threshold:
                    candidates.append(
                        (
                            -dice,
                            -template_bigrams.total(),
                            name,
                            start,
                            start + len(text),
                        )
                    )
    matches = []
    for dice, _, name, start, end in sorted(candidates):
        if all(end <= match[2] or start >= match[3] for match in matches):
            matches.append((name, -dice, start, end))
    return matches


def test_detects_sample_notices_without_false_positives(
    spark, sample_dir, sample_texts
):
    rows_by_id = collect_by_id(queries.scan_document_licenses(spark, sample_dir))
    assert any(row.license for row in rows_by_id.values())
    for doc_id, text in sample_texts.items():
        expected_licenses = {
            name for notice, name in NOTICES.items() if notice in text.split("\n")
        }
        assert expected_licenses <= set(rows_by_id[doc_id].licenses)
        assert (
            not rows_by_id[doc_id].licenses
            or "license" in text.lower()
            or "rights" in text.lower()
        )


@pytest.mark.parametrize("threshold", [0.4, 0.6, 0.8, 1.0])
def test_length_pruning_preserves_all_matches(threshold):
    rng, match_count = random.Random(0), 0

    def generate_phrase(min_words, max_words):
        return " ".join(rng.choices("abc", k=rng.randint(min_words, max_words)))

    for _ in range(40):
        templates = [(f"L{i}", generate_phrase(2, 14)) for i in range(5)]
        lines = [generate_phrase(1, 5) for _ in range(8)]
        expected = brute_force_license_matches(lines, templates, threshold)
        assert LicenseMatcher(templates, threshold).find("\n".join(lines)) == expected
        match_count += len(expected)
    assert match_count


def test_each_default_template_matches_only_its_own_license():
    matcher = LicenseMatcher(DEFAULT_TEMPLATES, 0.8)
    for name, template in DEFAULT_TEMPLATES:
        assert [match[:2] for match in matcher.find(template)] == [(name, 1.0)]


def test_detects_modified_license_at_end_of_long_text_and_handles_edge_cases(spark):
    # Format the license as a source code comment with a fictitious copyright holder.
    license_text = (
        dict(LICENSE_TEXTS)["BSD-3-Clause"]
        .strip()
        .replace("the copyright holder", "Café Example")
    )
    comment = license_text.replace("\n", "\r\n * ")
    text = f"🙂 {generate_text(0, 30_000)}\n{comment}\nmore. RELEASED under the MIT Licence! The end."
    rows = [(i, edge_case, None) for i, edge_case in enumerate(EDGE_CASE_TEXTS)] + [
        (None, text, None)
    ] * 2
    docs = add_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "license", "matches"
    )
    results = scan_licenses(docs).collect()
    assert [row[1:] for row in results if row.doc_id is not None] == [
        (None, None, [], [])
    ] * 12
    first, second = (row for row in results if row.doc_id is None)
    assert first == second and first.licenses == ["BSD-3-Clause", "MIT"]
    passages = [text[match.start : match.end] for match in first.matches]
    assert passages == ["RELEASED under the MIT Licence!", comment]
    assert scan_licenses(docs.limit(0)).collect() == []
