"""Test each corpus pipeline stage by comparing its output with its input."""

from collections import Counter
from hashlib import sha256

import pytest

import corpus_pipeline
from clickloom.workspace import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    mutate_text,
    generate_text,
    add_conflicting_columns,
    words,
)


@pytest.fixture
def stage_results(monkeypatch):
    results = []

    def materialize_and_capture(df):
        results.append(materialize(df))
        return results[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_and_capture)
    return results


def write_corpus(spark, data_dir, rows, labels):
    docs = add_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "kept", "ids"
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels = spark.createDataFrame(labels, "doc_id BIGINT, quality INT")
    labels.write.parquet(f"{data_dir}/labels.parquet")
    return docs.columns


def test_pipeline_filters_deduplicates_mixes_and_tokenizes(spark, out, stage_results):
    clean_rows = [
        (n, generate_text(n, 100 + n), [None, "a", "b", "b"][n % 4]) for n in range(60)
    ]
    clean_rows += [
        (None, generate_text("no id", 80), "a"),
        (60, EDGE_CASE_TEXTS[-1], "long"),
    ]
    duplicate_rows = [
        (100 + n, mutate_text(text, n, n % 2), "a") for n, text, _ in clean_rows[:10]
    ] + clean_rows[20:22]
    # Synthetic low-quality text that can only be filtered by rules learned from the labels.
    low_quality_rows = [
        (200 + n, generate_text(200 + n, 100).upper(), "a") for n in range(30)
    ]
    short_rows = [(300 + n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS[:-1])]
    labels = [(n, 1) for n in range(40)] + [(200 + n, 0) for n in range(15)]
    columns = write_corpus(
        spark, out, clean_rows + duplicate_rows + low_quality_rows + short_rows, labels
    )

    tokenized_rows = corpus_pipeline.run(spark, out).collect()
    assert [stage.columns for stage in stage_results[:3]] == [columns] * 3
    filtered, deduplicated, mixed = (
        Counter(r[:3] for r in s.collect()) for s in stage_results[:3]
    )
    assert filtered == Counter(clean_rows + duplicate_rows)
    assert deduplicated == Counter(clean_rows)
    assert mixed.keys() <= deduplicated.keys() and max(mixed.values()) == 2
    assert (
        sum(len(words(text)) for _, text, _ in (mixed - deduplicated).elements()) > 5000
    )
    digests = Counter(
        (n, sha256(text.encode()).hexdigest()) for n, text, _ in mixed.elements()
    )
    assert (
        Counter((row.doc_id, row.decoded_sha256) for row in tokenized_rows) == digests
    )


def test_empty_corpus(spark, out):
    write_corpus(spark, out, [], [])
    assert corpus_pipeline.run(spark, out).collect() == []
