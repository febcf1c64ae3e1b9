"""Test the GRU language model against a reference loop, finite differences and held-out text."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from clickloom.llm import queries
from clickloom.llm.gru import Gru
from clickloom.llm.lm_scoring import ModelSize, train_language_model
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    lower,
    generate_text,
    add_conflicting_columns,
    words,
)

SYMBOLS, HIDDEN = 12, 3


@pytest.fixture
def network():
    return Gru(1 / np.arange(1, SYMBOLS + 1) ** 2, HIDDEN, classes=4)


@pytest.fixture
def parameters(network):
    return np.random.default_rng(0).normal(0, 0.7, len(network.initial_parameters(0)))


def tokenize_with_eos(text):
    return [*words(lower(text)), None]


def assert_base_scores(rows, texts, train_texts):
    counts = Counter(token for text in train_texts for token in tokenize_with_eos(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    assert rows.keys() == texts.keys()
    for doc_id, row in rows.items():
        frequencies = [counts[token] for token in tokenize_with_eos(texts[doc_id])]
        assert (row.n_tokens, row.n_known) == (
            len(frequencies),
            sum(map(bool, frequencies)),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.1) / smoothed_total) for c in frequencies)
        )
        assert -math.inf < row.score < 0
    return counts


def compute_reference_score(network, parameters, document):
    weights = network._views(parameters)
    classes = network._class_of
    state, previous, total = np.zeros(HIDDEN), 0, 0.0
    for symbol in document:
        input_proj = (
            weights["input"] @ weights["embedding"][previous]
            + weights["gate_bias"][:, 0]
        )
        input_proj = input_proj.reshape(3, -1)
        hidden_proj = (weights["recurrent"] @ state).reshape(3, -1)
        update_gate, reset_gate = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = update_gate * state + (1 - update_gate) * np.tanh(
            input_proj[2] + reset_gate * hidden_proj[2]
        )
        class_scores = np.exp(weights["class"] @ state + weights["class_bias"][:, 0])
        symbol_scores = np.exp(weights["symbol"] @ state + weights["symbol_bias"][:, 0])
        total += math.log(class_scores[classes[symbol]] / class_scores.sum())
        total += math.log(
            symbol_scores[symbol] / symbol_scores[classes == classes[symbol]].sum()
        )
        previous = symbol
    return total


def test_hidden_state_resets_only_at_document_boundaries(network, parameters):
    rng = np.random.default_rng(1)
    texts = [
        [*rng.integers(1, SYMBOLS, n), 0] for n in (0, 700, 1, 63, 64, 0, 300, 500, 129)
    ]
    scores = network.log_likelihoods(parameters, np.concatenate(texts))
    assert scores == pytest.approx(
        [compute_reference_score(network, parameters, text) for text in texts]
    )


def test_next_symbol_probabilities_sum_to_one(network, parameters):
    state = np.full((HIDDEN, SYMBOLS), 0.3)
    inputs = np.full((1, SYMBOLS), 5)
    log_probs, _ = network.window(parameters, state, inputs, np.arange(SYMBOLS)[None])
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_large_weights_do_not_overflow_float32(network, parameters):
    state = np.full((HIDDEN, SYMBOLS), 0.3, np.float32)
    inputs = np.full((1, SYMBOLS), 5)
    large_weights = (200 * parameters).astype(np.float32)
    log_probs, _ = network.window(
        large_weights, state, inputs, np.arange(SYMBOLS)[None]
    )
    assert np.isfinite(log_probs).all() and np.exp(log_probs).sum() == pytest.approx(
        1, 1e-4
    )


def test_gradient_is_independent_of_softmax_block_size(
    network, parameters, monkeypatch
):
    rng = np.random.default_rng(3)
    window = np.zeros((HIDDEN, 5)), *rng.integers(0, SYMBOLS, (2, 7, 5))
    expected_gradient, blockwise_gradient = np.zeros((2, len(parameters)))
    network.window(parameters, *window, expected_gradient)
    monkeypatch.setattr("clickloom.llm.gru.SOFTMAX_BLOCK", 3)
    network.window(parameters, *window, blockwise_gradient)
    assert blockwise_gradient == pytest.approx(expected_gradient)


def test_gradient_matches_finite_differences(network, parameters):
    rng = np.random.default_rng(2)
    window = rng.normal(0, 0.5, (HIDDEN, 5)), *rng.integers(0, SYMBOLS, (2, 7, 5))
    window[2][-2:, 0] = -1
    gradient = np.zeros_like(parameters)
    network.window(parameters, *window, gradient)

    def compute_loss(delta):
        return -network.window(parameters + delta, *window)[0].sum()

    numerical_gradient = [
        (compute_loss(step) - compute_loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(parameters))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_dir, sample_texts
):
    rows = collect_by_id(queries.score_documents(spark, sample_dir))
    held_out_ids = {n for n in sample_texts if zlib.crc32(str(n).encode()) % 10 == 0}
    assert {n for n, row in rows.items() if row.held_out} == held_out_ids
    train_texts = [text for n, text in sample_texts.items() if n not in held_out_ids]
    counts = assert_base_scores(rows, sample_texts, train_texts)
    assert {row.train_tokens for row in rows.values()} == {counts.total()}
    assert sum(rows[n].score > rows[n].base_score for n in held_out_ids) > 0.7 * len(
        held_out_ids
    )


def test_model_learns_word_order(spark):
    sentence = "the quick brown fox jumps over a lazy dog".split()
    texts = [" ".join((sentence * 30)[n % 9 : 100 + n % 150]) for n in range(300)]
    model = train_language_model(documents(spark, texts).coalesce(2))
    eval_texts = [" ".join(tokens * 3) for tokens in (sentence, sentence[::-1])]
    forward_row, reversed_row = sorted(
        model.score(documents(spark, eval_texts)).collect()
    )
    assert forward_row.base_score == pytest.approx(reversed_row.base_score)
    assert (
        forward_row.score > forward_row.base_score / 2
        and reversed_row.score < reversed_row.base_score
    )


def test_edge_case_scores_match_for_joined_and_broadcast_counts(spark, at_scale):
    train_texts = [
        *EDGE_CASE_TEXTS[:-1],
        *(generate_text(n, 50, vocabulary=300) for n in range(20)),
        "one",
        "one",
    ]
    texts = {
        **dict(enumerate([*EDGE_CASE_TEXTS, generate_text(99, 80, vocabulary=600)])),
        None: "no id",
    }
    rows = [(doc_id, text, None) for doc_id, text in texts.items()]
    docs = add_conflicting_columns(
        spark.createDataFrame(rows + rows[3:5], DOCUMENTS_SCHEMA), "score", "row"
    )
    results = []
    for common_words in (8, 1000):
        size = ModelSize(
            hidden=4, words=8, endings=5, classes=3, common_words=common_words
        )
        scored = (
            train_language_model(documents(spark, train_texts), size)
            .score(docs)
            .collect()
        )
        assert len(scored) == len(rows) + 2
        assert_base_scores({row.doc_id: row for row in scored}, texts, train_texts)
        results.append(sorted(row.score for row in scored))
    assert results[0] == pytest.approx(results[1])


def test_empty_table(spark):
    model = train_language_model(documents(spark, []))
    assert model.score(documents(spark, [])).collect() == []
    assert_base_scores(
        collect_by_id(model.score(documents(spark, ["a b"]))), {0: "a b"}, []
    )
