"""Every training job reaches the minimum that Newton's method finds on a dense matrix."""

import json
import re
from datetime import datetime, timedelta
from functools import partial

import numpy as np
import pytest

from clickloom import DEFAULT_SPEC, WIDE_SPEC
from clickloom.functions.logistic import (
    ExampleBlock,
    LbfgsOptimizer,
    accumulate_loss_sums,
)
from clickloom.operators import group_training, passes
from clickloom.operators.patterns import count_patterns
from clickloom.operators.training import run_searches, train_classifier, train_in_passes
from clickloom.operators.vocabulary import fit_transform
from clickloom.plans import configurations, serve, tuning
from clickloom.queries import training
from clickloom.queries.inputs import read_labeled_split
from clickloom.sources.exports import load_metrics, load_model, load_report
from clickloom.sources.quarantine import read_quarantine
from clickloom.sources.tables import SCHEMAS, read_table, get_table_path
from clickloom.workspace import checkpoint
from tests import plain_model as model
from tests.helpers import to_multiset, index_by_key, read_table_rows
from tests.plain_records import read_encoded_records


def fit_reference_model(train, held_out, threshold=100, l2=60):
    """The train and held-out examples under the train vocabulary, and the best weights."""
    ids = model.vocabulary(train, threshold=threshold)
    examples = model.Examples.of(train, ids)
    return examples, model.Examples.of(held_out, ids), examples.minimiser(l2)


def load_click_splits(data_dir):
    rows = read_table_rows(data_dir, "click_log")
    return model.split(rows, "train"), model.split(rows, "eval")


def assert_minimizes_objective(rows, examples):
    assert {row[:2]: row.examples for row in rows} == examples.support()
    weights = {row[:2]: row.weight for row in rows}
    assert examples.objective(weights) == pytest.approx(
        examples.objective(examples.minimiser())
    )


def assert_same_probabilities(found, keys, expected):
    assert sorted(found) == sorted(keys)
    np.testing.assert_allclose([found[key] for key in keys], expected, atol=5e-4)


def test_default_model(spark, data_dir):
    train, _, _ = fit_reference_model(*load_click_splits(data_dir))
    assert_minimizes_objective(
        training.train_classifier(spark, data_dir).collect(), train
    )


def test_own_passes_find_the_same_weights_as_mllib(spark, awkward_dir):
    encoded, _ = fit_transform(
        read_labeled_split(spark, awkward_dir, "train"), DEFAULT_SPEC
    )
    patterns = checkpoint(count_patterns(encoded, DEFAULT_SPEC))
    theirs, ours = (
        train(patterns, DEFAULT_SPEC) for train in (train_classifier, train_in_passes)
    )
    assert ours.converged and theirs.converged
    assert ours.objective == pytest.approx(theirs.objective)
    np.testing.assert_allclose(ours.values, theirs.values, atol=1e-3)


def test_training_recomputes_blocks_that_are_lost_between_passes(
    spark, awkward_dir, deployed
):
    encoded = deployed.transform.encode(read_labeled_split(spark, awkward_dir, "train"))
    patterns = checkpoint(count_patterns(encoded, DEFAULT_SPEC))
    fit = train_in_passes(
        patterns, DEFAULT_SPEC, on_progress=lambda _: spark.catalog.clearCache()
    )
    examples = model.Examples.of(
        load_click_splits(awkward_dir)[0], model.deployed(awkward_dir)[0]
    )
    assert_minimizes_objective(fit.weights(spark).collect(), examples)


@pytest.mark.parametrize("scale", [0, 1, 40])
@pytest.mark.parametrize("l2", [0.01, 60])
def test_search_converges_from_any_start(scale, l2):
    rng = np.random.default_rng(scale)
    first = rng.integers(1, 6, 300)
    # The second feature nearly repeats the first, and is inactive at position 11.
    second = np.where(rng.random(300) < 0.9, first + 5, 11)
    labels = rng.random(300) < first / 8
    block = ExampleBlock(
        np.stack([0 * first, first, second], axis=1), np.ones(300), labels * 1.0
    )
    feature_of = np.repeat([0, 1, 2], [1, 5, 5])
    search = LbfgsOptimizer(
        feature_of, rng.normal(size=11) * scale, np.where(feature_of > 0, l2, 0.0)
    )
    run_searches(
        {0: search}, lambda trials: {0: accumulate_loss_sums(block, trials[0])}
    )
    slots = [
        [("bias", 0), *(("x", at) for at in row[1:] if at < 11)]
        for row in block.positions
    ]
    plain = model.Examples(slots, labels)
    assert search.objective == pytest.approx(
        plain.objective(plain.minimiser(l2), l2), rel=1e-5
    )


def test_continued_training(spark, awkward_dir):
    ids, start = model.deployed(awkward_dir)
    rows = training.continue_training(spark, awkward_dir).collect()
    assert_minimizes_objective(
        rows, model.Examples.of(load_click_splits(awkward_dir)[0], ids)
    )
    assert [row.start_weight for row in rows] == [start.get(row[:2], 0) for row in rows]


def test_model_with_a_cross(spark, awkward_dir):
    scored = training.train_with_crosses(spark, awkward_dir)
    found = {row.example_id: row for row in scored.collect()}
    train, held_out = load_click_splits(awkward_dir)
    ids = model.vocabulary(train)

    def crossed(rows):
        examples = model.Examples.of(rows, ids)
        keys = [row["example_id"] for row in rows if row["clicked"] in (0, 1)]
        for key, slots in zip(keys, examples.slots):
            assert (found[key].cross_bucket is None) == (len(slots) < 4)
            slots += [("cross", found[key].cross_bucket)] * (len(slots) == 4)
        return keys, examples

    keys, everything = crossed(train + held_out)
    expected = everything.probabilities(crossed(train)[1].minimiser())
    assert_same_probabilities(
        {key: row.probability for key, row in found.items()}, keys, expected
    )


def test_wide_model(spark, sample_dir):
    rows = []
    for row in read_table_rows(sample_dir, "wide_log"):
        texts = {"clicked": row["clicked"] or "?"} | {
            n: row[n] or "-1" for n in WIDE_SPEC.integers
        }
        if all(re.fullmatch("[+-]?[0-9]{1,18}", text) for text in texts.values()):
            rows.append(row | {name: int(text) for name, text in texts.items()})
    train = model.split(rows, "train")
    held_out = model.split(rows, "eval")
    ids = model.vocabulary(train, WIDE_SPEC.categoricals)
    layout = (ids, WIDE_SPEC.integers, WIDE_SPEC.categoricals)
    weights = model.Examples.of(train, *layout).minimiser()
    assert_same_probabilities(
        dict(
            training.train_wide_classifier(spark, sample_dir).drop("clicked").collect()
        ),
        [row["example_id"] for row in held_out if row["clicked"] in (0, 1)],
        model.Examples.of(held_out, *layout).probabilities(weights),
    )


def test_model_from_shards(spark, awkward_dir):
    stored = read_encoded_records(read_table_rows(awkward_dir, "example_shards"))
    records = [record for record in stored if record[4] in (0, 1)]

    def examples(split):
        own = [record for record in records if record[3] == split]
        return model.Examples(
            [model.get_encoded_active_slots(*r[5:]) for r in own], [r[4] for r in own]
        )

    assert_same_probabilities(
        {
            row[:2]: row.probability
            for row in training.run_experiment(spark, awkward_dir).collect()
        },
        [record[:2] for record in records if record[3] == "eval"],
        examples("eval").probabilities(examples("train").minimiser()),
    )


def test_chain_from_report_to_model(spark, awkward_dir):
    rows = model.report_to_examples(read_table_rows(awkward_dir, "ad_report"))
    held_out = [row for row in model.split(rows, "eval") if row["clicked"] in (0, 1)]
    _, examples, weights = fit_reference_model(model.split(rows, "train"), held_out)
    expected = {}
    for row, probability in zip(held_out, examples.probabilities(weights)):
        key = tuple(row[name] for name in DEFAULT_SPEC.features)
        count, positives, _ = expected.get(key, (0, 0, 0))
        close = pytest.approx(probability, abs=5e-4)
        expected[key] = (count + 1, positives + row["clicked"], close)
    assert index_by_key(training.report_to_model(spark, awkward_dir), 3) == expected


def test_a_model_per_configuration(spark, awkward_dir, out):
    report = read_table(spark, awkward_dir, "ad_report")
    summary = configurations.train_per_configuration(report, out)
    rows = model.report_to_examples(read_table_rows(awkward_dir, "ad_report"))
    rows = [row for row in rows if row["clicked"] in (0, 1)]
    expected = {}
    for config_id in {row["config_id"] for row in rows} - {"only positives"}:
        own = [row for row in rows if row["config_id"] == config_id]
        train, held_out, weights = fit_reference_model(
            model.split(own, "train"), model.split(own, "eval")
        )
        losses = (examples.losses(weights).mean() for examples in (train, held_out))
        figures = (
            len(train.slots),
            len(held_out.slots),
            train.objective(weights),
            *losses,
        )
        expected[config_id] = pytest.approx(figures, rel=2e-4)
        if config_id == "big":
            assert_minimizes_objective(
                load_model(spark, out).only(config_id="big").weights.collect(), train
            )
    assert {row.config_id: row[1:] for row in summary.collect()} == expected
    assert to_multiset(load_report(spark, out, "skipped")) == to_multiset(
        [("only positives", "no_negatives"), ("only refunds", "no_usable_rows")]
    )

    paths = (get_table_path(awkward_dir, "prediction_requests"), out, f"{out}/scores")
    with pytest.raises(ValueError, match="choose one"):
        serve.score_prediction_requests(spark, *paths)
    scores = serve.score_prediction_requests(spark, *paths, config_id="big")
    assert serve.read_predictions(spark, scores).where("probability > 0").count() == 83


def test_large_groups_reach_the_same_minimum_across_tasks(spark, at_scale, monkeypatch):
    monkeypatch.setattr(passes, "FAN_IN", 2)
    monkeypatch.setattr(group_training, "WAVE_WEIGHTS", 2 * (DEFAULT_SPEC.width + 1))
    rng = np.random.default_rng(3)
    rows = [
        (team, int(rng.random() < 0.3), *map(int, rng.integers(-1, spread, 3)))
        for team, spread in enumerate([9, 9, 9, 1])
        for _ in range(300)
    ]
    encoded = spark.createDataFrame(
        rows, ["team", *DEFAULT_SPEC.encoded_schema().names]
    )
    train = encoded.selectExpr("*", "'train' AS split")
    patterns = count_patterns(train, DEFAULT_SPEC, ["team", "split"])
    fit = group_training.train_per_group(
        patterns, DEFAULT_SPEC, ["team"], task_entries=400
    )
    weights = fit.weights.select(
        "feature", "slot", "examples", "weight", "team"
    ).collect()
    for team in range(4):
        own = [
            (model.get_encoded_active_slots(*row[2:]), row[1])
            for row in rows
            if row[0] == team
        ]
        assert_minimizes_objective(
            [row for row in weights if row.team == team], model.Examples(*zip(*own))
        )


def test_configured_models_use_exactly_their_factors(spark, sample_dir, out):
    rng = np.random.default_rng(5)
    header = "revenue conversions geo bid_floor campaign_clicks browser"
    listed = {
        "rich": ["geo", "bid_floor", "conversions", "campaign_clicks", "unknown"],
        "lean": ["browser"],
    }
    lines = [(9, 0, "rich", "train", "conversions geo")]
    rows = {}
    for file_id, key in enumerate(
        (c, split) for c in listed for split in ("train", "eval")
    ):
        lines.append((file_id, 0, *key, header))
        for line_no in range(1, 300):
            row = {name: str(rng.choice(["a", "b"])) for name in ("geo", "browser")}
            row |= {
                "bid_floor": rng.integers(200) / 100,
                "campaign_clicks": rng.integers(4),
            }
            row["clicked"] = int(rng.random() < 0.1 + row["bid_floor"] / 3)
            rows.setdefault(key, []).append(row)
            line = "{clicked} {clicked} {geo} {bid_floor} {campaign_clicks} {browser}".format(
                **row
            )
            lines.append((file_id, line_no, *key, line))
    lines.append((0, 300, "rich", "train", "0 0 a cheap 1 a"))
    documents = [
        (name, json.dumps({"factors": names})) for name, names in listed.items()
    ]
    reports = spark.createDataFrame(lines, SCHEMAS["report_lines"])
    summary = configurations.train_configured_models(
        reports,
        spark.createDataFrame(documents, SCHEMAS["feature_configs"]),
        read_table(spark, sample_dir, "factor_catalog"),
        out,
    )
    scores = configurations.score_configured_reports(
        reports.where("split = 'eval'"), out
    )
    scores = scores.orderBy("line_no").collect()
    layouts = {
        "rich": (["campaign_clicks", "bid_floor"], ["geo"]),
        "lean": ([], ["browser"]),
    }
    expected = {}
    for config_id, (numerics, columns) in layouts.items():
        ids = model.vocabulary(rows[config_id, "train"], columns)
        train, held_out = (
            model.Examples.of(rows[config_id, split], ids, numerics, columns)
            for split in ("train", "eval")
        )
        weights = train.minimiser()
        figures = (train.objective(weights), held_out.losses(weights).mean())
        expected[config_id] = pytest.approx(figures, rel=2e-4)
        assert load_model(spark, out).only(config_id=config_id).weights.count() == len(
            weights
        )
        own = [row.probability for row in scores if row.config_id == config_id]
        np.testing.assert_allclose(own, held_out.probabilities(weights), atol=5e-4)
    assert {
        r.config_id: (r.objective, r.eval_log_loss) for r in summary.collect()
    } == expected
    rejects = read_quarantine(spark, f"{out}/export").select(
        "file_id", "line_no", "reason"
    )
    assert to_multiset(rejects) == to_multiset(
        [(9, 0, "bad_header"), (0, 300, "bad_float")]
    )


def test_regularization_path_exports_its_best_model(spark, awkward_dir, out):
    rows = read_table(spark, awkward_dir, "click_log")
    path = tuning.l2_regularization_path(
        rows, DEFAULT_SPEC, training.L2_STRENGTHS, out
    ).collect()
    assert sorted(row.l2 for row in path) == list(training.L2_STRENGTHS)
    for row in path:
        train, held_out, weights = fit_reference_model(
            *load_click_splits(awkward_dir), l2=row.l2
        )
        losses = (examples.losses(weights).mean() for examples in (train, held_out))
        assert row[3:] == pytest.approx(
            (train.objective(weights, row.l2), *losses), rel=2e-4
        )
    best = min(path, key=lambda row: row.eval_log_loss)
    exported = {row[:2]: row.weight for row in load_model(spark, out).weights.collect()}
    assert load_metrics(spark, out)["l2"] == best.l2
    assert held_out.losses(exported).mean() == pytest.approx(best.eval_log_loss)


def test_threshold_tuning(spark, awkward_dir):
    splits = load_click_splits(awkward_dir)
    expected = {}
    for threshold in training.FREQUENCY_THRESHOLDS:
        train, held_out, weights = fit_reference_model(*splits, threshold)
        size = len(model.vocabulary(splits[0], threshold=threshold))
        figures = (size, train.objective(weights), held_out.losses(weights).mean())
        expected[threshold] = pytest.approx(figures, rel=2e-4)
    found = training.tune_frequency_threshold(spark, awkward_dir).collect()
    assert {row.threshold: row[1:] for row in found} == expected


def test_backtest_trains_only_on_what_had_been_delivered(spark, data_dir):
    rows = [
        row
        for row in read_table_rows(data_dir, "click_log")
        if row["clicked"] in (0, 1)
    ]
    expected = {}
    for start in (datetime(2024, 3, 4) + timedelta(weeks=week) for week in range(5)):
        known = [row for row in rows if row["delivered_at"] < start]
        logged = (
            row for row in rows if row["logged_at"] and row["delivered_at"] >= start
        )
        coming = [
            row
            for row in logged
            if start <= row["logged_at"] < start + timedelta(weeks=1)
        ]
        if known and coming:
            _, held_out, weights = fit_reference_model(known, coming)
            loss = pytest.approx(held_out.losses(weights).mean(), rel=2e-4)
            expected[start.date()] = (len(known), len(coming), loss)
    found = training.backtest_weekly_retraining(spark, data_dir).collect()
    assert {row.week_start: row[1:] for row in found} == expected


@pytest.mark.parametrize("job", ["path", "thresholds", "backtest"])
def test_tuning_with_models_too_large_for_a_task(
    spark, awkward_dir, out, monkeypatch, job
):
    across_tasks = partial(group_training.train_per_group, task_entries=20)
    monkeypatch.setattr(tuning, "train_per_group", across_tasks)
    if job == "path":
        test_regularization_path_exports_its_best_model(spark, awkward_dir, out)
    elif job == "thresholds":
        test_threshold_tuning(spark, awkward_dir)
    else:
        test_backtest_trains_only_on_what_had_been_delivered(spark, awkward_dir)
