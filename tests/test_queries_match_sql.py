"""Test that every query with a SQL equivalent matches DuckDB on realistic and edge-case tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from clickloom.queries import evaluation, reports, streams, vocabularies
from tests.helpers import assert_same_table, run_sql
from tests.statements import STATEMENTS


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected queries concurrently, since one small query leaves most cores idle."""

    def run_query(query, data_dir):
        return query(spark, data_dir).toArrow()

    cases = [
        (
            item.callspec.params["query"],
            request.getfixturevalue(item.callspec.params["data_dir"]),
        )
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {case: pool.submit(run_query, *case) for case in cases}


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_sql(results, data_dir, query):
    expected = run_sql(data_dir, STATEMENTS[query])
    assert expected.num_rows > 0
    assert_same_table(results[query, data_dir].result(), expected)


@pytest.mark.parametrize(
    "query",
    [
        reports.read_ad_report,
        vocabularies.fit_transform,
        evaluation.compare_exports,
        evaluation.calibration_by_decile,
        streams.stream_hourly_model_quality,
    ],
)
def test_query_matches_sql_on_large_data_code_paths(
    spark, awkward_dir, at_scale, query
):
    assert_same_table(
        query(spark, awkward_dir).toArrow(), run_sql(awkward_dir, STATEMENTS[query])
    )
