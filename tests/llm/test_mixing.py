"""Test source targets against iterative redistribution, and systematic sampling guarantees."""

from collections import Counter, defaultdict
from math import ceil, floor

import pytest
from pyspark.sql import functions as F

from clickloom.llm import mixing, queries
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    add_conflicting_columns,
    words,
)


def compute_reference_targets(sizes, weights, volume, max_epochs):
    targets, uncapped_sources = {}, set(sizes)
    while uncapped_sources:
        remaining_budget = volume * sum(sizes.values()) - sum(targets.values())
        scale = remaining_budget / sum(weights[source] for source in uncapped_sources)
        capped_sources = {
            s for s in uncapped_sources if scale * weights[s] > max_epochs * sizes[s]
        }
        if not capped_sources:
            return targets | {
                source: scale * weights[source] for source in uncapped_sources
            }
        targets |= {source: max_epochs * sizes[source] for source in capped_sources}
        uncapped_sources -= capped_sources
    return targets


def assert_follows_cycle(plan):
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_reference_targets(
        sizes, {s: (5, 2, 1)[n % 3] for n, s in enumerate(sorted_sources)}, 1.5, 2
    )
    for source, rows in by_source.items():
        sampling_rate = targets[source] / (sizes[source] or 1)
        assert {row.source_size for row in rows} == {sizes[source]}
        assert [row.target for row in rows] == pytest.approx(
            [targets[source]] * len(rows)
        )
        assert {row.copies for row in rows} <= {
            floor(sampling_rate),
            ceil(sampling_rate),
        }
        assert (
            abs(sum(r.taken for r in rows) - targets[source])
            <= max(r.size for r in rows) + 1
        )


def test_sample_corpus_meets_source_targets(spark, sample_dir, sample_texts):
    plan = queries.mix_sources(spark, sample_dir).collect()
    assert {r.doc_id: r.size for r in plan} == {
        n: len(words(t)) for n, t in sample_texts.items()
    }
    assert_follows_cycle(plan)


def test_edge_case_mix_is_independent_of_partitioning(spark, at_scale):
    sources = ["hot"] * 5 + [None, "", "Z", "é", "\uffff", "🙂"]
    rows = [
        (n, generate_text(n, 5 + n % 7), sources[n % len(sources)]) for n in range(220)
    ]
    rows += [(1000 + n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(None, "no id", "hot"), (7, "id again", "hot"), (2000, None, "wordless")]
    rows += [(3000, "twice", "hot")] * 2
    docs = add_conflicting_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    weights = mixing.assign_cyclic_weights(docs, (5, 2, 1))

    plan = mixing.plan_mix(docs, weights, 1.5, 2).collect()
    assert len(plan) == len(rows)
    assert_follows_cycle(plan)

    mixed_df = mixing.mix(docs.repartition(7), weights, 1.5, 2)
    assert mixed_df.columns == docs.columns
    expected = Counter(row.doc_id for row in plan for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected


def test_excludes_sources_without_positive_weight_and_sample_depends_on_seed(spark):
    rows = [(n, f"word{n}", "abcd"[n % 4]) for n in range(200)]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    weights = [("a", 1.0), ("a", 0.5), ("b", None), ("c", -1.0), ("absent", 9.0)]
    weights = spark.createDataFrame(weights, "source STRING, weight DOUBLE")
    first, second = (
        mixing.mix(docs, weights, 0.125, seed=seed).collect() for seed in (1, 2)
    )
    assert [row.source for row in first] == [row.source for row in second] == ["a"] * 25
    assert set(first) != set(second)


def test_plan_spreads_heavily_duplicated_row_across_partitions(spark):
    docs = spark.range(400_000).selectExpr(
        "BIGINT(NULL) doc_id", "'a b' text", "'web' source"
    )
    plan = mixing.plan_mix(
        docs, spark.createDataFrame([("web", 1.0)], ["source", "weight"])
    )
    partition_sizes = [
        size for _, size in plan.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 400_000 and max(partition_sizes) < 200_000


def test_empty_table(spark):
    docs = spark.createDataFrame([], DOCUMENTS_SCHEMA)
    assert (
        mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, [1])).collect() == []
    )
