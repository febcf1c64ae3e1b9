"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import uuid

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom import workspace
from clickloom.llm import jaccard_join, queries
from clickloom.llm.components import find_connected_components
from clickloom.llm.shingles import ShingleSimilarity
from tests.helpers import assert_same_table, run_sql
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    brute_force_similar_pairs,
    documents,
    mutate_text,
    generate_text,
    shingles,
    smallest_in_component,
    add_conflicting_columns,
    words,
)


def generate_near_threshold_texts():
    """Generate texts of varying length with variants above and below the similarity threshold.

    The result also includes a chain of transitively similar texts.
    """
    texts = []
    for length in (6, 9, 14, 25, 44, 76, 130, 230):
        base = generate_text(length, length)
        texts += [mutate_text(base, i, 1 + i * length // 250) for i in range(9)]
        texts += [
            " ".join(words(base)[: length * pct // 100])
            for pct in (78, 81, 85, 88, 100)
        ]
    chain_words = words(generate_text("chain", 400))
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 140, 7)]
    texts += [generate_text(seed, 40, vocabulary=2) for seed in range(25)]
    texts += [
        *EDGE_CASE_TEXTS,
        mutate_text(EDGE_CASE_TEXTS[-1], 0, 300),
        None,
        "",
        texts[0],
        texts[40],
    ]
    random.Random(0).shuffle(texts)
    return texts


def test_sample_corpus_matches_sql(spark, sample_dir):
    result = queries.group_similar_documents(spark, sample_dir).toArrow()
    assert_same_table(result, run_sql(sample_dir, queries.SHINGLE_GROUPS_SQL))


def test_groups_match_brute_force(spark, at_scale):
    texts = dict(enumerate(generate_near_threshold_texts()))
    docs = add_conflicting_columns(documents(spark, texts.values()))
    roots = smallest_in_component(texts, brute_force_similar_pairs(texts, 4, 85))
    expected = [
        (doc_id, len(shingles(text, 4)), roots[doc_id])
        for doc_id, text in texts.items()
    ]
    assert (
        sorted(
            jaccard_join.find_similar_groups(docs, ShingleSimilarity(4, 85)).collect()
        )
        == expected
    )


def test_link_counts_include_exact_duplicates_on_both_sides(spark):
    base = generate_text(0, 200)
    texts = (
        [base] * 3
        + [f"{base} more", generate_text(1, 50), ""] * 2
        + [generate_text(2, 50), None]
    )
    links = brute_force_similar_pairs(dict(enumerate(texts)), 5, 80)
    link_counts_df = jaccard_join.find_similar_pairs(
        documents(spark, texts)
    ).link_counts()
    expected = {
        doc_id: sum(doc_id in link for link in links) for doc_id in range(len(texts))
    }
    assert dict(link_counts_df.select("doc_id", "n_links").collect()) == expected
    assert set(expected.values()) == {0, 1, 4}


@pytest.mark.parametrize("similarity", [ShingleSimilarity(), ShingleSimilarity(2, 50)])
def test_finds_all_similar_pairs_of_distinct_texts(spark, similarity):
    texts = generate_near_threshold_texts()
    links_df, members_df = jaccard_join.find_similar_pairs(
        documents(spark, texts), similarity
    )
    class_ids = {
        i: texts.index(text) if words(text) else i for i, text in enumerate(texts)
    }
    assert {row.doc_id: row.class_id for row in members_df.collect()} == class_ids
    representatives = {class_id: texts[class_id] for class_id in class_ids.values()}
    expected = brute_force_similar_pairs(
        representatives, similarity.words, similarity.percent
    )
    assert sorted(row[:2] for row in links_df.collect()) == sorted(expected)


def test_large_group_avoids_all_pairs_comparison(spark, monkeypatch):
    candidate_counts = []
    original_verify = jaccard_join._SegmentIndex.verify

    def verify_spy(index, candidates):
        candidate_counts.append(
            candidates.select("left_id", "right_id").distinct().count()
        )
        return original_verify(index, candidates)

    monkeypatch.setattr(jaccard_join._SegmentIndex, "verify", verify_spy)
    base = generate_text("template", 200)
    texts = [mutate_text(base, i, 2) + f" end{i}" for i in range(600)]
    groups = jaccard_join.find_similar_groups(documents(spark, texts)).collect()
    assert {row.component_id for row in groups} == {0}
    assert sum(candidate_counts) < 20 * len(texts)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text_a = generate_text(1, 100)
    text_b = generate_text(2, 100)
    rows = [
        (5, text_a, "a"),
        (5, text_a, "a"),
        (6, text_a, None),
        (7, text_a + " more", "a"),
    ]
    rows += [(None, text_a, "a"), (8, None, "a"), (9, None, "a")]
    rows += [(10, text_b, "a"), (10, "the same id with another text", "a")]
    docs = add_conflicting_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    deduplicated_df = jaccard_join.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        0,
        5,
        8,
        9,
        10,
    ]


def test_drop_near_duplicates_cleans_up_temporary_index(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(
        workspace, "scratch_folder", lambda *_: str(tmp_path / uuid.uuid4().hex)
    )
    monkeypatch.setattr(jaccard_join, "SETS_PER_TURN", 1)
    texts = dict(enumerate(generate_near_threshold_texts()))
    deduplicated_df = jaccard_join.drop_near_duplicates(
        documents(spark, texts.values())
    )
    assert list(tmp_path.iterdir()) == []
    roots = smallest_in_component(texts, brute_force_similar_pairs(texts, 5, 80))
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(
        set(roots.values())
    )


def test_null_doc_ids_have_null_component_id(spark):
    docs = spark.createDataFrame([(None, "a b", "s")] * 2, DOCUMENTS_SCHEMA)
    assert jaccard_join.find_similar_groups(docs).collect() == [(None, 1, None)] * 2


@settings(deadline=None, max_examples=200)
@given(
    st.integers(1, 300), st.integers(0, 40), st.integers(0, 40), st.integers(30, 100)
)
def test_similar_sets_share_band_within_distance_bound(
    overlap, left_only, right_only, threshold_pct
):
    similarity = ShingleSimilarity(1, threshold_pct)
    texts = (
        range(overlap + left_only),
        range(left_only, overlap + left_only + right_only),
    )
    hash_sets = [similarity.hashes(" ".join(map(str, text)).encode()) for text in texts]
    smaller, larger = (
        list(similarity.partitions(s)) for s in sorted(hash_sets, key=len)
    )
    if 100 * overlap >= threshold_pct * (overlap + left_only + right_only):
        (match,) = (part for part in larger if part.band == smaller[0].band)
        assert (
            left_only + right_only
            <= min(smaller[0].allowance, match.allowance)
            < len(match.signatures)
        )
        assert (
            np.sum(smaller[0].signatures != match.signatures) <= left_only + right_only
        )


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(-20, 40), 60)
    edges = [
        *zip(path, path[1:]),
        *((150, leaf) for leaf in range(100, 200)),
        (100, 150),
    ]
    edges_df = spark.createDataFrame([*edges, (None, 1)], "x BIGINT, y BIGINT")
    roots = smallest_in_component([*path, *range(100, 200)], edges)
    assert dict(find_connected_components(edges_df).collect()) == {
        n: r for n, r in roots.items() if n != r
    }
