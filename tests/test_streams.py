"""Tests that streaming jobs match batch results regardless of micro-batch boundaries or restarts."""

from collections import Counter
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from clickloom import DEFAULT_SPEC
from clickloom.queries import streams
from clickloom.queries.logs import PARSED_LINES_SQL
from clickloom.sources import files, versions
from clickloom.sources.tables import stream_table
from clickloom.streaming import ingest, learning, monitors, serving
from tests import plain_model as model
from tests.helpers import (
    assert_same_table,
    to_multiset,
    index_by_key,
    run_sql,
    read_table_rows,
)
from tests.plain_records import parse_request


@pytest.fixture
def deliver(spark, awkward_dir, tmp_path):
    """Return a function that streams a table to a job in two random batches, restarting in between.

    With ``crash``, the job also fails once after publishing the output of the second batch
    but before Spark commits it to the checkpoint, so that Spark replays the batch.
    """

    def run_in_batches(table_name, start_query, crash=True):
        table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
        input_dir = tmp_path / f"{table_name}.parquet"
        input_dir.mkdir()
        batches = np.array_split(np.random.default_rng(0).permutation(len(table)), 2)
        original_write_bytes = files.write_bytes

        def write_then_fail(*args):
            original_write_bytes(*args)
            raise OSError("made-up crash")

        for batch_id, row_indices in enumerate(batches):
            pq.write_table(table.take(row_indices), input_dir / f"{batch_id}.parquet")
            if crash and batch_id:
                with pytest.MonkeyPatch.context() as patch:
                    patch.setattr(files, "write_bytes", write_then_fail)
                    with pytest.raises(StreamingQueryException, match="made-up crash"):
                        start_query(
                            stream_table(spark, str(tmp_path), table_name)
                        ).awaitTermination()
            start_query(
                stream_table(spark, str(tmp_path), table_name)
            ).awaitTermination()

    return run_in_batches


def test_appended_click_log_is_partitioned_by_split_and_date(
    spark, awkward_dir, deliver, out
):
    deliver("ad_report", lambda df: ingest.start_click_log(df, out), crash=False)
    expected = run_sql(awkward_dir, streams.DATED_CLICK_LOG_SQL)
    assert_same_table(ingest.read_appended_log(spark, out).toArrow(), expected)
    assert Path(out, "log", "split=train", "report_date=2024-03-04").is_dir()


def test_every_line_is_encoded_or_rejected_exactly_once(
    spark, awkward_dir, deliver, deployed, out
):
    deliver("log_lines", lambda df: ingest.start_encoding(df, deployed.transform, out))
    expected = run_sql(awkward_dir, streams.DEPLOYED_LINE_ENCODING_SQL)
    assert_same_table(
        ingest.build_encoded_examples_table().read(spark, out).toArrow(), expected
    )
    rejected_sql = f"""SELECT line_id, status AS reason {PARSED_LINES_SQL}
        WHERE status <> 'ok' AND file_name IN ('train.tsv', 'eval.tsv')"""
    rejected_df = ingest.REJECTED_LINES.read(spark, out).select("line_id", "reason")
    assert_same_table(rejected_df.toArrow(), run_sql(awkward_dir, rejected_sql))


def test_late_rows_update_their_hourly_window(
    spark, awkward_dir, deliver, deployed, out
):
    deliver(
        "click_log", lambda df: monitors.start_hourly_quality_monitor(df, deployed, out)
    )
    expected = run_sql(awkward_dir, streams.HOURLY_QUALITY_SQL)
    assert_same_table(monitors.HOURLY_QUALITY.read(spark, out).toArrow(), expected)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"


def test_running_token_counts_survive_restarts(
    spark, awkward_dir, deliver, deployed, out
):
    deliver(
        "click_log",
        lambda df: monitors.start_new_token_monitor(df, deployed.transform, out),
    )
    expected = run_sql(awkward_dir, streams.NEW_TOKENS_SQL)
    assert_same_table(monitors.NEW_TOKENS.read(spark, out).toArrow(), expected)


def test_sliding_windows_survive_restarts(spark, awkward_dir, deliver, deployed, out):
    transform = deployed.transform
    deliver(
        "predict_log",
        lambda df: monitors.start_unknown_token_rate_monitor(df, transform, out),
    )
    expected = run_sql(awkward_dir, streams.UNKNOWN_RATES_SQL)
    assert_same_table(monitors.UNKNOWN_RATES.read(spark, out).toArrow(), expected)


def compute_expected_predictions(data_dir):
    token_ids, weights = model.deployed(data_dir)
    rows = read_table_rows(data_dir, "prediction_requests")
    expected = {}
    for (request_id, body), count in Counter(
        (r["request_id"], r["body"]) for r in rows
    ).items():
        if values := parse_request(body):
            slots = model.get_active_slots(
                dict(zip(DEFAULT_SPEC.features, values)), token_ids
            )
            (probability,) = model.Examples([slots], [0]).probabilities(weights)
            expected[request_id] = (pytest.approx(probability), count)
    return expected


def test_duplicate_requests_are_counted_across_batches(
    spark, awkward_dir, deliver, deployed, out
):
    deliver("prediction_requests", lambda df: serving.start_scoring(df, deployed, out))
    expected = compute_expected_predictions(awkward_dir)
    assert index_by_key(serving.PREDICTIONS.read(spark, out)) == expected
    request_ids = (
        row["request_id"] for row in read_table_rows(awkward_dir, "prediction_requests")
    )
    quarantined_df = serving.BAD_REQUESTS.read(spark, out).select("request_id")
    assert to_multiset(quarantined_df) == to_multiset(
        (req_id,) for req_id in request_ids if req_id not in expected
    )


def test_sample_requests_are_scored(spark, sample_dir):
    predictions_df = streams.stream_score_requests(spark, sample_dir)
    assert index_by_key(predictions_df) == compute_expected_predictions(sample_dir)


def test_snapshots_limit_number_of_files_read(spark, out):
    table = replace(serving.PREDICTIONS, batches_per_snapshot=2)
    assert table.read(spark, out).isEmpty()
    for batch_id in (0, 1, 2, 2, 3):
        batch_df = spark.createDataFrame(
            [(0, batch_id / 10, 1), (batch_id + 1, 0.5, 1)], table.schema
        )
        table.add(batch_df, out, batch_id)
    merged_df = table.read(spark, out)
    assert to_multiset(merged_df) == to_multiset(
        [(0, 0.3, 4), *((key, 0.5, 1) for key in range(1, 5))]
    )
    assert len({Path(path).parent for path in merged_df.inputFiles()}) == 2


def test_compaction_skips_larger_segments_and_handles_batch_id_gaps(spark, out):
    table = replace(serving.PREDICTIONS, batches_per_snapshot=1)
    batch_ids = (0, 2, 3, 4, 5)
    for batch_id in batch_ids:
        batch_df = spark.createDataFrame(
            [(-1, batch_id / 10, 1), (batch_id, 0.5, 1)], table.schema
        )
        table.add(batch_df, out, batch_id)
    merged_df = table.read(spark, out)
    assert to_multiset(merged_df) == to_multiset(
        [(-1, 0.5, 5), *((key, 0.5, 1) for key in batch_ids)]
    )
    segments = sorted({path.rpartition("/")[0] for path in merged_df.inputFiles()})
    assert [set(index_by_key(spark.read.parquet(segment))) for segment in segments] == [
        {-1, 0, 2, 3},
        {-1, 4, 5},
    ]


def test_online_training_applies_each_batch_exactly_once(
    spark, awkward_dir, deliver, deployed, out
):
    deliver("click_log", lambda df: learning.start_online_training(df, deployed, out))
    assert len(list(Path(out, "weights").glob("*/*"))) == 2
    for batch_id in (0, 1):
        assert list(
            versions.list_published_versions(spark, f"{out}/weights/batch-{batch_id}")
        ) == [batch_id]
    token_ids, initial_weights = model.deployed(awkward_dir)
    examples = model.Examples.of(read_table_rows(awkward_dir, "click_log"), token_ids)
    trained_weights = {
        row[:2]: row.weight
        for row in learning.load_latest_weights(deployed, out).collect()
    }
    initial_loss, final_loss, min_loss = (
        examples.losses(w).mean()
        for w in (initial_weights, trained_weights, examples.minimiser())
    )
    assert final_loss < (initial_loss + min_loss) / 2 < initial_loss


def test_online_training_reduces_train_and_eval_loss(spark, sample_dir):
    token_ids, initial_weights = model.deployed(sample_dir)
    weight_rows = streams.stream_online_training(spark, sample_dir).collect()
    trained_weights = {row[:2]: row.weight for row in weight_rows}
    assert len(trained_weights) == len(weight_rows)
    for split in ("train", "eval"):
        examples = model.Examples.of(
            model.split(read_table_rows(sample_dir, "click_log"), split), token_ids
        )
        assert (
            examples.losses(trained_weights).mean()
            < examples.losses(initial_weights).mean()
        )
