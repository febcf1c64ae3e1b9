"""Test feature ablation against a dense Newton reference fit for each excluded feature."""

import random

import pytest

from clickloom import WIDE_SPEC, FeatureSpec
from clickloom.plans import ablation
from clickloom.queries import training
from tests import plain_model as model
from tests.helpers import index_by_key

SPEC = FeatureSpec(integers=["visits"], categoricals=["zone", "twin", "noise", "rare"])
SCHEMA = "split STRING, clicked INT, visits INT, zone STRING, twin STRING, noise STRING, rare STRING"


@pytest.fixture(scope="module")
def clicks():
    """Generate synthetic click rows whose labels depend on ``visits`` and ``zone``.

    ``twin`` duplicates ``zone``, and the eval split has a bucket not seen in training.
    """
    rng, rows = random.Random(3), []
    for index in range(3000):
        split = "train" if index < 2000 else "eval"
        visits = rng.choice([None, 1, 9, 2 if split == "eval" else 1])
        zone = rng.choice("abc")
        clicked = int(rng.random() < 0.1 + 0.5 * (visits == 9) + 0.2 * (zone == "a"))
        label = rng.choices([clicked, None, -1], [48, 1, 1])[0]
        values = (
            split,
            label,
            visits,
            zone,
            zone,
            rng.choice(["x", "y", "", None]),
            str(index),
        )
        rows.append(dict(zip(["split", *SPEC.fields()], values)))
    return rows


@pytest.mark.parametrize("wave_weights", [ablation.WAVE_WEIGHTS, 25])
def test_ablation_losses_match_reference_refits(
    spark, clicks, monkeypatch, wave_weights
):
    monkeypatch.setattr(ablation, "WAVE_WEIGHTS", wave_weights)
    train_rows = model.split(clicks, "train")
    eval_rows = model.split(clicks, "eval")
    token_ids = model.vocabulary(train_rows, SPEC.categoricals)

    def compute_loss_without(feature):
        feature_groups = [
            [n for n in group if n != feature]
            for group in (SPEC.integers, SPEC.categoricals)
        ]
        weights = model.Examples.of(train_rows, token_ids, *feature_groups).minimiser()
        return (
            model.Examples.of(eval_rows, token_ids, *feature_groups)
            .losses(weights)
            .mean()
        )

    ranking = index_by_key(
        ablation.rank_features_by_ablation(spark.createDataFrame(clicks, SCHEMA), SPEC)
    )
    assert next(iter(ranking)) == "visits"
    for feature, num_slots in {
        "visits": 3,
        "zone": 3,
        "twin": 3,
        "noise": 2,
        "rare": 0,
    }.items():
        loss = compute_loss_without(feature)
        expected = (num_slots, loss, loss - compute_loss_without(None))
        assert ranking.pop(feature) == pytest.approx(expected, abs=2e-5)
    assert not ranking


@pytest.mark.parametrize("kept", ["split = 'train'", "split = 'eval'", "clicked = 0"])
def test_ranking_requires_eval_rows_and_both_training_classes(spark, clicks, kept):
    filtered_df = spark.createDataFrame(clicks, SCHEMA).where(kept)
    assert ablation.rank_features_by_ablation(filtered_df, SPEC).collect() == []


def test_ranks_all_wide_log_features(spark, sample_dir):
    ranking = index_by_key(training.rank_features_by_ablation(spark, sample_dir))
    assert set(ranking) == set(WIDE_SPEC.features)
    assert max(loss_increase for _, _, loss_increase in ranking.values()) > 0
    assert all(
        loss_increase == 0
        for num_slots, _, loss_increase in ranking.values()
        if not num_slots
    )
