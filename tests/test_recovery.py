"""Tests that interrupted jobs never publish partial output and complete when rerun."""

from pathlib import Path

import pytest

from clickloom import DEFAULT_SPEC
from clickloom.operators.vocabulary import fit_vocabulary
from clickloom.plans import experiment, report_to_model
from clickloom.plans.token_store import TokenStore
from clickloom.sources import exports, files, versions
from clickloom.sources.quarantine import read_quarantine
from clickloom.sources.tables import read_table
from tests.helpers import to_multiset


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


def simulate_crash(*_, **__):
    raise SimulatedCrash


def test_incomplete_version_is_not_published(spark, out):
    with versions.publish_version(spark, out) as first_version_dir:
        files.write_text(spark, f"{first_version_dir}/note", "é")
    with pytest.raises(SimulatedCrash), versions.publish_version(
        spark, out
    ) as second_version_dir:
        files.write_text(spark, f"{second_version_dir}/note", "half")
        simulate_crash()
    assert files.read_text(spark, f"{versions.resolve(spark, out)}/note") == "é"


def test_token_store_merge_is_atomic_and_idempotent(spark, awkward_dir, out):
    df = read_table(spark, awkward_dir, "click_log")
    store = TokenStore(spark, out, DEFAULT_SPEC.categoricals)
    assert store.merge("first", df.where("example_id < 0"))
    counts_before = to_multiset(store.counts())
    second_batch_df = df.where("example_id >= 0")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "write_text", simulate_crash)
        store.merge("second", second_batch_df)
    assert (to_multiset(store.counts()), store.deliveries()) == (
        counts_before,
        ["first"],
    )
    assert store.merge("second", second_batch_df)
    assert not store.merge("second", second_batch_df)
    assert to_multiset(store.vocabulary(100)) == to_multiset(
        fit_vocabulary(df, DEFAULT_SPEC)
    )


def test_exports_round_trip_and_retain_latest_five_versions(
    spark, awkward_dir, deployed, out
):
    df = read_table(spark, awkward_dir, "predict_log")
    export_dirs = [exports.export_model(deployed, out, {"number": i}) for i in range(7)]
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(exports, "write_grouped", simulate_crash)
        exports.export_model(deployed, out)
    assert list(exports.list_active_exports(spark, out).values()) == export_dirs[2:]
    assert exports.list_retired_exports(spark, out) == export_dirs[:2]
    assert exports.load_metrics(spark, out) == {"number": 6}
    assert to_multiset(exports.load_model(spark, out).score(df)) == to_multiset(
        deployed.score(df)
    )
    with pytest.raises(FileNotFoundError):
        exports.load_model(
            spark, out, min(versions.list_published_versions(spark, f"{out}/export"))
        )


def test_paused_training_resumes_from_saved_state(spark, awkward_dir, deployed, out):
    df = read_table(spark, awkward_dir, "click_log")
    statuses = []
    # Each call has too few passes to converge from the deployed weights.
    while "exported" not in statuses and len(statuses) < 5:
        assert not exports.list_active_exports(spark, out)
        statuses.append(
            experiment.continue_training(df, deployed, out, max_passes=4).status
        )
    assert statuses[0] == "paused" and statuses[-1] == "exported"
    assert exports.load_training_state(spark, out) is None
    assert exports.load_model(spark, out).export_id > deployed.export_id


def test_pipeline_resumes_from_last_completed_stage(spark, awkward_dir, out):
    report_df = read_table(spark, awkward_dir, "ad_report")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(report_to_model, "run_experiment", simulate_crash)
        report_to_model.report_to_model(report_df, out)
    assert not report_to_model.report_to_model(report_df.where("false"), out).isEmpty()
    assert [
        len(list(Path(out, stage).iterdir())) for stage in ("logs", "features")
    ] == [1, 1]
    for stage, reason in (
        ("features", "missing_label"),
        ("model/rejects", "bad_label"),
    ):
        quarantined_df = read_quarantine(spark, f"{out}/{stage}")
        assert {row.reason for row in quarantined_df.collect()} == {reason}
