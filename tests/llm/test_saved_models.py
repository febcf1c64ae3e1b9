"""Test that models behave identically after a save/load round trip."""

import pytest

from clickloom.llm import saved_models
from clickloom.llm.decision_list import Condition, DecisionList
from clickloom.llm.lm_scoring import ModelSize, train_language_model
from clickloom.llm.quality import QualityRules
from clickloom.llm.url_filter import UrlModel
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def test_loads_latest_rules_from_root_or_specific_version_from_path(spark, out):
    rule = (
        Condition("word_length", True, 1 / 3),
        Condition("capital_share", False, 0.5),
    )
    latest_rules = QualityRules(10, 40, DecisionList((rule, rule[:1]), verdict=True))
    first_version_path = saved_models.save_quality_rules(spark, QualityRules(), out)
    saved_models.save_quality_rules(spark, latest_rules, out)
    assert saved_models.load_quality_rules(spark, out) == latest_rules
    assert saved_models.load_quality_rules(spark, first_version_path) == QualityRules()


def test_url_model_round_trip(spark, out):
    model = UrlModel((0.1, -1e-6, 0.0), -1 / 3)
    saved_models.save_url_model(spark, model, out)
    assert saved_models.load_url_model(spark, out) == model


@pytest.mark.parametrize("count", [0, 30])
def test_language_model_round_trip(spark, out, count):
    size = ModelSize(hidden=4, words=8, endings=5, classes=3, common_words=20)
    train_df = documents(
        spark, [generate_text(n, 40, vocabulary=100) for n in range(count)]
    )
    model = train_language_model(train_df, size, seed=5)
    saved_models.save_language_model(spark, model, out)
    docs = documents(
        spark, [*EDGE_CASE_TEXTS[:-1], generate_text(0, 80, vocabulary=200)]
    )
    original_scores, reloaded_scores = (
        [value for row in sorted(lm.score(docs).collect()) for value in row]
        for lm in (model, saved_models.load_language_model(spark, out))
    )
    assert reloaded_scores == pytest.approx(original_scores)
