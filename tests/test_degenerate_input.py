"""Test that queries handle empty tables, single-class labels and a single export without errors."""

import pytest

from clickloom.queries import (
    estimates,
    evaluation,
    records,
    reports,
    training,
    vocabularies,
)
from clickloom.sources.tables import SCHEMAS
from tests.helpers import assert_same_table, run_sql
from tests.statements import STATEMENTS
from tests.warehouse import START, build_warehouse


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return build_warehouse(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, [])
    )


@pytest.fixture(scope="module")
def clickless_dir(tmp_path_factory):
    splits = ("train", "eval")
    return build_warehouse(
        tmp_path_factory.mktemp("clickless"),
        click_log=[
            (n, split, START, START, 0, 1, "z", "NA") for n, split in enumerate(splits)
        ],
        ad_report=[("a", split, START, START, 1, 0, 0) for split in splits],
        example_shards=[],
        export_weights=[(100, "bias", 0, -1.0)],
    )


@pytest.mark.parametrize(
    "query",
    [
        reports.prepare_click_logs,
        records.preprocess_click_logs,
        vocabularies.vocabulary_threshold_sweep,
        evaluation.evaluate_classifier,
        evaluation.compare_exports,
        evaluation.serving_drift,
    ],
)
def test_queries_match_sql_on_empty_tables(spark, empty_dir, query):
    assert_same_table(
        query(spark, empty_dir).toArrow(), run_sql(empty_dir, STATEMENTS[query])
    )


@pytest.mark.parametrize(
    "query",
    [
        evaluation.threshold_curve,
        evaluation.calibration_by_decile,
        evaluation.export_score_shift,
    ],
)
def test_reports_match_sql_with_no_clicks_and_single_export(
    spark, clickless_dir, query
):
    expected = run_sql(clickless_dir, STATEMENTS[query])
    assert_same_table(query(spark, clickless_dir).toArrow(), expected)


@pytest.mark.parametrize(
    "query",
    [
        training.train_classifier,
        training.train_with_crosses,
        training.continue_training,
        training.run_experiment,
        training.report_to_model,
        training.l2_regularization_path,
        estimates.metric_confidence_intervals,
    ],
)
def test_model_queries_return_no_rows_for_single_class_labels(
    spark, clickless_dir, query
):
    assert query(spark, clickless_dir).collect() == []
