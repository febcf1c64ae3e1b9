"""Test approximation error bounds against exact results, and metrics against known cases."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pytest

from clickloom import WIDE_SPEC
from clickloom.operators import cross_sizes, sketches
from clickloom.operators.uncertainty import approx_auc
from clickloom.queries import estimates
from clickloom.queries import sql_fragments as sql
from tests import plain_model as model
from tests.helpers import to_multiset, index_by_key, run_sql, read_table_rows


def read_wide_log_rows(data_dir, *splits):
    return [
        row for row in read_table_rows(data_dir, "wide_log") if row["split"] in splits
    ]


def approx_count(count):
    return pytest.approx(count, abs=max(0.05 * count, 2) if count else 0)


def test_distinct_token_counts_within_tolerance(spark, data_dir):
    subsets = [
        read_wide_log_rows(data_dir, *splits)
        for splits in (["train"], ["eval"], ["train", "eval"])
    ]
    actual = index_by_key(estimates.approx_distinct_tokens(spark, data_dir))
    assert actual == {
        name: (
            sum(bool(row[name]) for row in subsets[-1]),
            *(
                approx_count(len({row[name] for row in subset if row[name]}))
                for subset in subsets
            ),
        )
        for name in WIDE_SPEC.categoricals
    }


def test_cross_cardinalities_within_tolerance(spark, data_dir):
    rows = read_wide_log_rows(data_dir, "train")
    columns = {
        n: [row[f"categorical_feature_{n}"] for row in rows] for n in range(14, 40)
    }
    actual = index_by_key(estimates.approx_cross_sizes(spark, data_dir), 2)
    assert sorted(actual) == list(combinations(columns, 2))
    for (left, right), (non_empty_count, cardinality, load_factor) in actual.items():
        pairs = [pair for pair in zip(columns[left], columns[right]) if all(pair)]
        assert (non_empty_count, cardinality, load_factor) == (
            len(pairs),
            approx_count(len(set(pairs))),
            cardinality / 1e6,
        )


def test_large_distinct_counts_ignore_order_and_duplicates(spark):
    original_df = spark.range(0, 200_000, 1, 1).selectExpr(
        "IF(id < 199000, 'train', 'eval') AS split",
        "string(id) AS a",
        "string(id % 5000) AS b",
    )
    duplicated_df = original_df.union(original_df).repartition(7)
    for estimator in (
        sketches.approx_distinct_tokens,
        cross_sizes.estimate_cross_cardinalities,
    ):
        baseline, with_duplicates = (
            to_multiset(estimator(df, ["a", "b"]).drop("filled_rows"))
            for df in (original_df, duplicated_df)
        )
        assert baseline == with_duplicates
        assert min(baseline)[-1] == approx_count(200_000)


def assert_frequent_tokens(actual, exact_counts, total_rows):
    assert {
        token for token, count in exact_counts.items() if count >= 0.01 * total_rows
    } <= actual.keys()
    for token, (estimate, row_count) in actual.items():
        assert exact_counts[token] >= 0.005 * total_rows
        assert abs(estimate - exact_counts[token]) <= 0.005 * total_rows
        assert row_count == total_rows


def test_frequent_token_counts_within_tolerance(spark, data_dir):
    rows = read_wide_log_rows(data_dir, "train")
    exact_counts = Counter(
        (n, row[n]) for row in rows for n in WIDE_SPEC.categoricals if row[n]
    )
    actual = index_by_key(estimates.approx_frequent_tokens(spark, data_dir), 2)
    assert_frequent_tokens(actual, exact_counts, len(rows))


def test_finds_frequent_tokens_when_cardinality_exceeds_sketch_capacity(spark):
    token_expr = """CASE WHEN id < 3000 THEN 'burst' WHEN id % 99 = 0 THEN 'steady'
        WHEN id % 205 = 1 THEN 'rare' ELSE string(id) END AS a"""
    df = spark.range(0, 300_000, 1, 9).selectExpr(token_expr)
    actual = {
        row.token: row[2:]
        for row in sketches.approx_frequent_tokens(df, ["a"]).collect()
    }
    assert actual.keys() == {"burst", "steady"}
    assert_frequent_tokens(actual, Counter(df.toArrow()["a"].to_pylist()), 300_000)


def test_integer_quantiles_within_rank_error(spark, data_dir):
    rows = read_wide_log_rows(data_dir, "train")
    values = {}
    for name in WIDE_SPEC.integers:
        numbers = [
            int(row[name])
            for row in rows
            if re.fullmatch("[+-]?[0-9]+", row[name] or "")
        ]
        if numbers:
            values[name] = np.array(
                [number for number in numbers if -(2**63) <= number < 2**63]
            )
    actual = estimates.approx_integer_quantiles(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        product(values, (25, 50, 75, 90, 99))
    )
    for name, percentile, count, estimate, boundary_count in actual:
        assert count == len(values[name]) and estimate in values[name]
        assert (values[name] < estimate).sum() <= (percentile / 100 + 0.005) * count + 1
        assert (values[name] <= estimate).sum() >= (
            percentile / 100 - 0.005
        ) * count - 1
        boundaries = (
            Fraction(3, 2) ** power - Fraction(51, 100) for power in range(200)
        )
        assert boundary_count == sum(boundary <= estimate for boundary in boundaries)


def test_daily_auc_within_tolerance(spark, data_dir):
    scored_sql = sql.scored(
        """(SELECT *, logged_at::DATE AS day FROM click_log
        WHERE clicked IN (0, 1) AND logged_at IS NOT NULL)""",
        "(SELECT DISTINCT export_id FROM export_weights)",
    )
    expected = run_sql(
        data_dir,
        f"""SELECT export_id, day, count(*), sum(clicked)::BIGINT, {sql.ROC_AUC}
        FROM {sql.ranked(scored_sql, "export_id, day")} GROUP BY ALL""",
    )
    assert index_by_key(estimates.approx_daily_auc(spark, data_dir), 2) == {
        (export_id, day): pytest.approx(tuple(values), abs=0.01)
        for export_id, day, *values in map(dict.values, expected.to_pylist())
    }


def test_auc_is_refined_when_histogram_bins_are_too_coarse(spark):
    scored_df = spark.range(200).selectExpr(
        "id < 100 AS close",
        "IF(id < 100, 1e-9, 0.1) * id AS logit",
        "int(id % 100 >= 50) AS y",
    )
    assert to_multiset(approx_auc(scored_df, "y", ["close"])) == to_multiset(
        [(True, 100, 50, 1), (False, 100, 50, 1)]
    )


def test_confidence_intervals_match_row_level_bootstrap(spark, data_dir):
    token_ids, weights = model.deployed(data_dir)
    examples = model.Examples.of(
        model.split(read_table_rows(data_dir, "click_log"), "eval"), token_ids
    )
    logits = examples.logits(weights)
    losses = examples.losses(weights)
    metric_fns = {
        "log_loss": lambda indices: losses[indices].mean(),
        "roc_auc": lambda indices: model.roc_auc(
            logits[indices], examples.labels[indices]
        ),
    }
    bootstrap_indices = np.random.default_rng(0).integers(
        len(logits), size=(400, len(logits))
    )
    first_run, second_run = (
        sorted(estimates.metric_confidence_intervals(spark, data_dir).collect())
        for _ in range(2)
    )
    assert [row.metric for row in first_run] == list(metric_fns)
    for row, rerun_row in zip(first_run, second_run):
        replicates = [metric_fns[row.metric](indices) for indices in bootstrap_indices]
        assert row.estimate == pytest.approx(metric_fns[row.metric](slice(None)))
        bounds = tuple(np.percentile(replicates, [2.5, 97.5]))
        assert row[2:] == pytest.approx(bounds, abs=0.6 * np.std(replicates))
        assert rerun_row[1:] == pytest.approx(row[1:], rel=1e-12)
