"""Test rare inputs and settings against handwritten results. All malformed text is synthetic."""

import shutil

import pytest

from clickloom import DEFAULT_SPEC, FeatureSpec
from clickloom.functions.text import json_member
from clickloom.operators import training
from clickloom.operators.features import assemble_features
from clickloom.operators.profiling import profile_slot_collisions
from clickloom.operators.vocabulary import Transform
from clickloom.plans import experiment, preprocess
from clickloom.plans.logs_to_predictions import predict_from_logs, read_line_results
from clickloom.plans.report_to_model import report_to_model
from clickloom.queries import evaluation, records
from clickloom.sources import click_logs, exports, shard_reader
from clickloom.sources.encoded_sets import read_encoded_sets, write_parquet_sets
from clickloom.sources.folder_names import shorten_name
from clickloom.sources.requests import read_requests
from clickloom.sources.tables import SCHEMAS, read_table
from tests import plain_model as model
from tests.helpers import (
    assert_same_table,
    to_multiset,
    index_by_key,
    run_sql,
    read_table_rows,
    write_file,
)
from tests.plain_records import read_encoded_records


def test_unclosed_quote_does_not_merge_lines_in_log_with_multiline_record(
    spark, out, configure
):
    config_id = "я" * 45
    lines = [
        '1\t1\t"open\tUS',
        *["0\t2\tz\tDE"] * 50,
        '0\t1\t5"\tUS',
        '1\t1\t"p\nq"\tUS',
    ]
    rows = [(0, config_id, "train.tsv", line) for line in lines]
    rows += [(0, config_id, "test.tsv", line[2:]) for line in lines]
    click_logs.write_log_folders(
        spark.createDataFrame(rows, SCHEMAS["log_lines"]), f"{out}/in"
    )
    output_dir = preprocess.preprocess_click_logs(
        spark, f"{out}/in", f"{out}/out", with_test=True
    )
    for reader in (preprocess.read_exported_examples, preprocess.read_request_lines):
        assert to_multiset(reader(spark, output_dir).select("config_id")) == {
            (config_id,): 52
        }

    configure({"spark.sql.files.maxPartitionBytes": "100"})
    partitioned_df = click_logs.read_log_folders(spark, f"{out}/in", ["train.tsv"])
    assert partitioned_df.rdd.getNumPartitions() > 4
    assert to_multiset(partitioned_df.select("line")) == to_multiset(zip(lines))


LONG_IDS = ["я" * 400, "?" * 80, "?" * 81, shorten_name("?" * 81), "a"]


def test_config_ids_can_exceed_file_name_length_limit(spark, out):
    logs = {"train.tsv": "1\t1\tz\tDE", "test.tsv": "1\tz\tDE"}
    rows = [(0, config_id, *log) for config_id in LONG_IDS for log in logs.items()]
    click_logs.write_log_folders(
        spark.createDataFrame(rows, SCHEMAS["log_lines"]), f"{out}/in"
    )
    output_dir = preprocess.preprocess_click_logs(
        spark, f"{out}/in", f"{out}/out", with_test=True
    )
    for reader in (
        preprocess.read_exported_examples,
        preprocess.read_request_lines,
        read_requests,
    ):
        assert to_multiset(
            reader(spark, output_dir).select("config_id")
        ) == to_multiset(zip(LONG_IDS))
    assert (
        read_encoded_sets(
            spark, output_dir, DEFAULT_SPEC.encoded_schema(), LONG_IDS[0]
        ).count()
        == 1
    )


def test_reads_parquet_sets_by_long_config_id(spark, out):
    rows = [(n, config_id, "train") for n, config_id in enumerate(LONG_IDS)]
    encoded_df = spark.createDataFrame(rows, ["clicked", "config_id", "split"])
    write_parquet_sets(encoded_df, out)
    for n, config_id, _ in rows:
        actual_df = read_encoded_sets(
            spark, out, encoded_df.select("clicked").schema, config_id
        )
        assert to_multiset(actual_df.select("clicked")) == {(n,): 1}


def test_multiline_records_are_reassembled_across_input_splits(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "16"})
    lines = [
        '"\n"',
        '"\n\n"\t"\n""\n"',
        '"cut',
        'a\t"b"',
        '1\t"p\r\nplain\nq"\t2',
        '"end',
        "z",
    ]
    path = write_file(tmp_path / "train.tsv", "\r\n".join(lines))
    records_df = click_logs.read_lines(spark, path, multi_line=True)
    assert to_multiset(records_df.select("line")) == to_multiset(zip(lines))


def test_json_member_returns_null_on_trailing_text(spark):
    expected = {
        '{"a":"x"}': "x",
        '{"a":"x","_end":[]}': "x",
        '{"a":"x"},{}] junk': None,
        "]": None,
    }
    json_df = spark.createDataFrame(list(expected), "string")
    parsed_df = json_df.selectExpr("value", json_member("value", "a", "string"))
    assert dict(parsed_df.collect()) == expected


def test_empty_vocabulary_token_counts_empty_strings_but_not_nulls(spark):
    vocabulary_df = spark.createDataFrame(
        [("zone", "", 0)], "feature STRING, token STRING, id BIGINT"
    )
    spec = FeatureSpec(categoricals=["zone"])
    transform = Transform(spec, vocabulary_df.withColumnRenamed("id", "token_index"))
    df = spark.createDataFrame([("",), ("",), (None,), ("a",)], "zone STRING")
    assert profile_slot_collisions(df, transform).first().token_rows == 2


def test_decodes_shards_exceeding_buffer_limit(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(shard_reader, "HELD_BYTES", 0)
    expected = read_encoded_records(read_table_rows(awkward_dir, "example_shards"))
    assert to_multiset(records.read_examples(spark, awkward_dir)) == to_multiset(
        expected
    )


def test_schema_stays_small_for_million_slot_vectors(spark):
    spec = FeatureSpec(crosses=[(2, 3)])
    vectors_df = assemble_features(
        spark.createDataFrame([(1, 2, 3, 4)], spec.encoded_schema()), spec
    )
    vector = vectors_df.first().features
    assert (vector.size, list(vector.indices[:3])) == (1_020_005, [3, 8, 10_009])
    assert len(vectors_df.schema.json()) < 2000


def test_new_export_in_warehouse_is_latest_of_five_retained(
    spark, awkward_dir, deployed, out
):
    shutil.copytree(awkward_dir, out)
    *retained_ids, oldest_id = exports.get_latest_export_ids(spark, out)
    for _ in range(5 - len(retained_ids)):
        exports.export_model(deployed, out)
    assert exports.load_model(spark, out).export_id == max(
        exports.list_active_exports(spark, out)
    )
    assert [
        exports.load_model(spark, out, export_id).export_id
        for export_id in retained_ids
    ] == retained_ids
    with pytest.raises(FileNotFoundError):
        exports.load_model(spark, out, oldest_id)


def test_ranks_all_exports_across_multiple_scans(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr("clickloom.operators.monitoring.EXPORTS_PER_SCAN", 2)
    ranking = evaluation.compare_exports(spark, awkward_dir).toArrow()
    assert len(ranking) > 2
    assert_same_table(ranking, run_sql(awkward_dir, evaluation.EXPORT_RANKING_SQL))


def test_training_raises_on_non_convergence(
    spark, awkward_dir, deployed, out, monkeypatch
):
    monkeypatch.setattr(training, "MAX_PASSES", 1)
    with pytest.raises(ArithmeticError, match="did not converge"):
        experiment.continue_training(
            read_table(spark, awkward_dir, "click_log"), deployed, out
        )


def test_pipeline_retrains_only_when_hyperparameter_changes(spark, awkward_dir, out):
    for l2 in (60, 600, 600):
        report_to_model(read_table(spark, awkward_dir, "ad_report"), out, l2=l2)
    assert len(exports.list_active_exports(spark, f"{out}/model")) == 2
    assert exports.load_metrics(spark, f"{out}/model")["l2"] == 600


def test_scores_each_test_line_with_model_for_its_config(spark, out):
    lines, expected = [], {}
    for config_id, labels in (("a b", (1, 0)), ("", (0, 1)), ("unclicked", (0, 0))):
        labeled_zones = list(zip(labels, "xy")) * 100
        lines += [
            (config_id, "train.tsv", f"{label}\t1\t{zone}\tDE")
            for label, zone in labeled_zones
        ]
        train_rows = [
            dict(zip(DEFAULT_SPEC.fields(), (label, 1, zone, "DE")))
            for label, zone in labeled_zones
        ]
        examples = model.Examples.of(train_rows, model.vocabulary(train_rows))
        valid_line_result = ("no_model", None)
        if any(labels):
            valid_line_result = (
                "ok",
                pytest.approx(examples.probabilities(examples.minimiser())[0], 1e-3),
            )
        for line, result in [("1\tx\tDE", valid_line_result)] * 2 + [
            ("?", ("rejected", None))
        ]:
            expected[len(lines)] = (config_id, *result)
            lines.append((config_id, "test.tsv", line))
    numbered_lines = [(n, *line) for n, line in enumerate(lines)]
    lines_df = spark.createDataFrame(numbered_lines, SCHEMAS["log_lines"])
    assert (
        index_by_key(read_line_results(spark, predict_from_logs(lines_df, out)))
        == expected
    )
