"""Test text statistics against a Python reference, and learned rules on held-out examples."""

import re
from collections import Counter

import numpy as np

from clickloom.llm import quality, queries
from clickloom.llm.decision_list import Condition, DecisionList, learn_decision_list
from tests.helpers import get_physical_plan
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    add_conflicting_columns,
    words,
)

LABELS_SCHEMA = "doc_id BIGINT, quality INT"
BASE_STAT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_reference_statistics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return [
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens),
    ]


def test_sample_corpus(spark, sample_dir, sample_texts):
    rows = collect_by_id(queries.evaluate_document_quality(spark, sample_dir))
    for doc_id, text in sample_texts.items():
        assert [
            rows[doc_id][name] for name in BASE_STAT_COLUMNS
        ] == compute_reference_statistics(text)
    assert not any(row.kept for row in rows.values() if row.base_failed)
    labels = queries.read_corpus_table(spark, sample_dir, "labels").collect()
    is_correct = [
        rows[r.doc_id].kept == r.quality
        for r in labels
        if not rows[r.doc_id].base_failed
    ]
    assert np.mean(is_correct) > 0.97


def test_edge_case_statistics_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, 45 + n, vocabulary=2 + n % 7) for n in range(40)),
        "a a a a",
    ]
    rows = [(None, text, None) for text in texts + texts[:4]]
    docs = add_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "KEPT", "n_words", "all"
    )
    evaluated_df = quality.evaluate_quality(docs, quality.QualityRules())
    results = evaluated_df.collect()
    assert len(results) == len(rows) and "KEPT" not in evaluated_df.columns
    for row in results:
        assert [
            row[name] for name in BASE_STAT_COLUMNS
        ] == compute_reference_statistics(row.text)
        assert (row.kept, row.words) == (not row.base_failed, "extra")


def test_learned_rules_generalize_to_unlabelled_documents(spark):
    # Synthetic low-quality text: all uppercase, or words separated by symbols.
    transforms = [str, str, str, str, str.upper, lambda text: text.replace(" ", "## ")]
    docs = documents(
        spark, [transforms[n % 6](generate_text(n, 60 + n % 50)) for n in range(600)]
    )
    labels = [(n, int(n % 6 < 4)) for n in range(300)] + [
        (0, None),
        (None, 1),
        (1, 1),
        (999, 0),
    ]
    labels = spark.createDataFrame(labels, LABELS_SCHEMA)
    docs = add_conflicting_columns(docs, "kept", "quality")
    rules = quality.learn_quality_rules(docs, labels, max_examples=200)
    filtered_df = quality.drop_low_quality(docs, rules)
    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        n for n in range(600) if n % 6 < 4
    ]
    plan = get_physical_plan(filtered_df)
    assert "Exchange" not in plan and plan.count("regexp_extract_all") == 1


def test_conjunctions_are_recovered_from_noisy_labels(spark):
    rng = np.random.default_rng(0)
    features = rng.random((4000, 4))
    x, y, z, _ = features.T
    true_labels = ~((x > 0.7) & (y <= 0.4) | (z > 0.9))
    noisy_labels = true_labels ^ (rng.random(4000) < 0.03)
    model = learn_decision_list(
        dict(zip("xyzw", features[:3000].T)), noisy_labels[:3000]
    )
    assert len(model.rules) <= 5
    eval_df = spark.createDataFrame(features[3000:].tolist(), list("xyzw"))
    predictions = [row[0] for row in eval_df.select(model.decision()).collect()]
    assert np.mean(predictions == true_labels[3000:]) > 0.98


def test_learns_no_rules_from_random_labels_or_constant_features():
    rng = np.random.default_rng(0)
    assert not learn_decision_list({"x": rng.random(900)}, rng.random(900) < 0.9).rules
    assert learn_decision_list({"x": np.ones(10)}, np.arange(10) < 5) == DecisionList()


def test_explanation_reports_first_matching_rule(spark):
    rules = DecisionList(
        (
            (Condition("id", True, 0.5), Condition("id", False, 1.0)),
            (Condition("id", True, 0.0),),
        )
    )
    rows = spark.range(3).select(rules.decision(), rules.explanation()).collect()
    assert rows == [(True, None), (False, "id > 0.5 AND id <= 1"), (False, "id > 0")]


def test_empty_tables(spark):
    docs = documents(spark, [])
    rules = quality.learn_quality_rules(docs, spark.createDataFrame([], LABELS_SCHEMA))
    assert rules == quality.QualityRules()
    assert quality.evaluate_quality(docs, rules).collect() == []
