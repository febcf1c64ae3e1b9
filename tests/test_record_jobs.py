"""Tests for jobs that write, read, audit and score TFRecord shards and prediction requests."""

import json
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark import TaskContext

from clickloom import DEFAULT_SPEC
from clickloom.plans import preprocess, serve
from clickloom.queries import records
from clickloom.queries.logs import PARSED_LINES_SQL
from clickloom.sources import shard_reader, shard_writer
from clickloom.sources.quarantine import read_quarantine
from clickloom.sources.shard_writer import write_examples
from clickloom.sources.tables import get_table_path
from clickloom.sources.transforms import load_schemas, load_transform
from tests import plain_model as model
from tests import plain_records as plain
from tests.helpers import (
    to_multiset,
    index_by_key,
    run_sql,
    read_table_rows,
    write_file,
)


def read_payloads(directory, pattern):
    payloads = []
    for path in sorted(Path(directory).glob(pattern)):
        status, shard_payloads = plain.read_shard(path.read_bytes())
        assert status == "ok"
        payloads += shard_payloads
    return payloads


def test_audit_reports_first_error_per_shard(spark, data_dir):
    expected = []
    for row in read_table_rows(data_dir, "example_shards"):
        status, payloads = plain.read_shard(row.pop("content"))
        expected.append((*row.values(), status, len(payloads), sum(map(len, payloads))))
    assert to_multiset(records.audit_example_shards(spark, data_dir)) == to_multiset(
        expected
    )


def test_read_examples_skips_corrupt_shards(spark, data_dir):
    expected = plain.read_encoded_records(read_table_rows(data_dir, "example_shards"))
    assert to_multiset(records.read_examples(spark, data_dir)) == to_multiset(expected)


def test_shard_validation_is_independent_of_chunk_size(spark, awkward_dir, monkeypatch):
    queries = (records.read_examples, records.audit_example_shards)
    expected = [to_multiset(query(spark, awkward_dir)) for query in queries]
    monkeypatch.setattr(shard_reader, "RUN_BYTES", 1)
    monkeypatch.setattr(shard_reader, "POOL_BYTES", 2000)
    monkeypatch.setattr("clickloom.functions.record_framing.INFLATE_BYTES", 200)
    assert [to_multiset(query(spark, awkward_dir)) for query in queries] == expected


def test_corrupt_shards_are_reported_once_with_reason(spark, awkward_dir):
    path = get_table_path(awkward_dir, "example_shards")
    shards = shard_reader.find_shards(spark, path, ["features_train"])
    examples_df = shard_reader.read_examples(shards, DEFAULT_SPEC.encoded_schema())
    assert Counter(
        row.status for row in examples_df.where("status <> 'ok'").collect()
    ) == {
        "bad_gzip": 5,
        "truncated": 2,
        "bad_checksum": 2,
        "bad_example": 5,
    }


def test_encoded_shards_are_evaluated_per_run(spark, data_dir):
    _, weights = model.deployed(data_dir)
    rows_by_run = {}
    encoded_records = plain.read_encoded_records(
        read_table_rows(data_dir, "example_shards")
    )
    for _, _, run, split, label, *values in encoded_records:
        if split == "eval" and label in (0, 1):
            rows_by_run.setdefault(run, []).append(
                (model.get_encoded_active_slots(*values), label)
            )
    actual = index_by_key(records.evaluate_example_shards(spark, data_dir))
    assert actual.keys() == rows_by_run.keys()
    for run, rows in rows_by_run.items():
        examples = model.Examples(*zip(*rows))
        logits = examples.logits(weights)
        labels = examples.labels
        assert actual[run] == pytest.approx(
            (
                len(rows),
                labels.sum(),
                examples.losses(weights).mean(),
                np.mean((logits > 0) == labels),
                model.roc_auc(logits, labels),
            )
        )


def test_every_request_gets_one_prediction(spark, data_dir):
    token_ids, weights = model.deployed(data_dir)
    bodies = {
        row["request_id"]: row["body"]
        for row in read_table_rows(data_dir, "prediction_requests")
    }
    predictions = records.score_prediction_requests(spark, data_dir).collect()
    assert sorted(row.request_id for row in predictions) == sorted(bodies)
    for row in predictions:
        values = plain.parse_request(bodies[row.request_id])
        if values is None:
            assert row[1:] == ("bad", None, None, None)
            continue
        slots = model.get_active_slots(
            dict(zip(DEFAULT_SPEC.features, values)), token_ids
        )
        logit = sum(weights.get(slot, 0) for slot in slots)
        assert row[1:] == (
            "ok",
            logit,
            pytest.approx(1 / (1 + np.exp(-logit))),
            int(logit > 0),
        )


def test_invalid_requests_are_quarantined_with_reason(spark, awkward_dir, out):
    requests_path = get_table_path(awkward_dir, "prediction_requests")
    serve.score_prediction_requests(spark, requests_path, awkward_dir, out)
    assert Counter(row.reason for row in read_quarantine(spark, out).collect()) == {
        "no_body": 1,
        "bad_json": 8,
        "bad_base64": 2,
        "bad_example": 1,
        "bad_feature": 4,
    }


def test_exported_requests_match_valid_unlabelled_rows(spark, data_dir):
    expected = run_sql(
        data_dir,
        f"""SELECT config_id, {", ".join(DEFAULT_SPEC.features)}
        {PARSED_LINES_SQL} WHERE file_name = 'test.tsv' AND status = 'ok'""",
    )
    requests = records.export_prediction_requests(spark, data_dir).collect()
    assert to_multiset((row[0], *row[2:]) for row in requests) == to_multiset(
        r.values() for r in expected.to_pylist()
    )
    for row in requests:
        assert row.body == json.dumps(json.loads(row.body))
        assert plain.parse_request(row.body) == list(row[2:])


def test_request_shards_match_request_lines(spark, tmp_path, out):
    write_file(
        tmp_path / "in" / "a" / "test.tsv", f"1\t{'z' * 200}\tNA\n\t\t\n\t\t\nshort\n"
    )
    output_dir = preprocess.export_prediction_requests(spark, str(tmp_path / "in"), out)
    payloads = read_payloads(output_dir, "config_id=a/features_predict-*.tfrecord.gz")
    assert len(payloads) == 3
    assert to_multiset(preprocess.read_request_lines(spark, out)) == to_multiset(
        ("a", plain.build_request(payload)) for payload in payloads
    )
    assert to_multiset(read_quarantine(spark, out)) == to_multiset(
        [("a", "short", "bad_fields")]
    )


def test_preprocessing_writes_shuffled_shards_and_transform(spark, tmp_path, out):
    train_text = "".join(f"{i % 2}\t{i}\tz{i % 3}\tNA\n" for i in range(1000))
    write_file(tmp_path / "in" / "a" / "train.tsv", train_text + "x\t1\tz\tNA\n")
    write_file(tmp_path / "in" / "a" / "eval.tsv", "1\t\tz2\tDE\n" * 5)
    write_file(tmp_path / "in" / "b" / "eval.tsv", "1\t1\tz2\tNA\n")
    output_dir = preprocess.preprocess_click_logs(spark, str(tmp_path / "in"), out, 2)

    def read_feature_values(pattern):
        examples = map(plain.parse_example, read_payloads(output_dir, pattern))
        return [
            plain.extract_scalar_features(features, plain.ENCODED_TYPES)
            for features in examples
        ]

    row_order = [
        record[1] for record in read_feature_values("config_id=a/features_train-*")
    ]
    assert sorted(row_order) == list(range(1000))
    assert abs(np.corrcoef(row_order, range(1000))[0, 1]) < 0.15
    assert read_feature_values("config_id=a/features_eval-*") == [[1, -1, 1, -1]] * 5
    assert read_feature_values("config_id=b/features_eval-*") == [[1, 1, -1, -1]]
    assert to_multiset(
        load_transform(spark, out).only(config_id="a").vocabulary.drop("feature")
    ) == to_multiset([("z0", 334, 0), ("z2", 333, 1), ("z1", 333, 2), ("NA", 1000, 0)])
    expected_schemas = (DEFAULT_SPEC.raw_schema(), DEFAULT_SPEC.encoded_schema())
    assert load_schemas(spark, f"{output_dir}/config_id=b") == expected_schemas
    assert to_multiset(read_quarantine(spark, out)) == to_multiset(
        [("a", "train", "x\t1\tz\tNA", "bad_integer")]
    )


def test_export_round_trips_typed_columns_and_overwrites_on_rerun(spark, out):
    schema = "split STRING, flag BOOLEAN, small INT, bid DOUBLE, blob BINARY, `odd-name` STRING"
    rows = [
        ("train", True, -1, 0.25, b"\xff", "é"),
        ("a/b c", None, None, None, None, ""),
    ]
    df = spark.createDataFrame(rows, schema)
    preprocess.export_examples(df.union(df).repartition(4), df.columns[1:], out)
    output_dir = preprocess.export_examples(df, df.columns[1:], out)
    assert len(list(Path(output_dir).glob("*.tfrecord.gz"))) == 2
    assert to_multiset(
        preprocess.read_exported_examples(spark, out).drop("config_id")
    ) == to_multiset(rows)


def test_shards_are_complete_and_sequentially_numbered_after_task_retries(
    spark, out, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    original_encode_batch = shard_writer.encode_batch

    def fail_on_first_attempt(batch, columns):
        if (
            TaskContext.get().attemptNumber() == 0
            and batch["id"][0].as_py() % 1000 == 500
        ):
            raise OSError("made-up loss of an executor")
        return original_encode_batch(batch, columns)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(shard_writer, "encode_batch", fail_on_first_attempt)
        df = spark.range(2000, numPartitions=2)
        manifest_df = write_examples(df, out, ["id"], "'p'", shard_bytes=10_000)
    num_shards = manifest_df.count()
    assert num_shards > 2
    assert sorted(path.name for path in Path(out).glob("p-*")) == [
        f"p-{i:05d}-of-{num_shards:05d}.tfrecord.gz" for i in range(num_shards)
    ]
    assert list(Path(out).glob("_draft-*"))
    written_ids = [
        plain.parse_example(payload)["id"] for payload in read_payloads(out, "p-*")
    ]
    assert sorted(written_ids) == [[i] for i in range(2000)]


def test_write_examples_rejects_unsupported_column_types(spark, out):
    with pytest.raises(TypeError, match="cannot store day"):
        write_examples(
            spark.range(1).selectExpr("current_date() AS day"), out, ["day"], "'p'"
        )
