"""Check reports on small synthetic tables against hand-computed results."""

from math import exp, log

import pytest
from pytest import approx

from clickloom.queries import configurations, evaluation, logs, reports, vocabularies
from tests.helpers import to_multiset, index_by_key
from tests.plain_model import COUNTRY, INTEGER, ZONE
from tests.warehouse import START, build_warehouse

COUNTERS = "impressions clicks conversions revenue"


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory):
    zones = ["a"] * 102 + ["b"] * 100 + ["c"] * 100 + ["d"] * 98
    clicks = [
        *(("train", 0, zone) for zone in zones),
        ("train", None, "d"),
        ("eval", 1, "d"),
    ]
    serving_features = [(1, "a", "NA"), (1, "b", "NA"), (1, "d", None), (5, "c", "")]
    raw_counts = ["007", "7", "-2", "3.0", None]
    report_files = {
        (1, "shop"): [
            f"{COUNTERS} geo",
            "007 2.0 1,204  NA",
            "+4 1e3 1  ",
            "too short",
        ],
        (2, "shop"): [f"geo {COUNTERS}"],
        (3, "shop"): ["impressions clicks proxy proxy"],
        (4, "twice"): [COUNTERS],
    }

    def build_report_row(config_id, split, conversions, geo):
        return config_id, split, START, START, 1, 1, conversions, 0, 0, 7, 7, geo

    return build_warehouse(
        tmp_path_factory.mktemp("tiny"),
        click_log=[
            (n, split, START, START, clicked, 1, zone, "")
            for n, (split, clicked, zone) in enumerate(clicks)
        ],
        predict_log=[
            (n, START, *features) for n, features in enumerate(serving_features)
        ],
        export_vocabulary=[(1, ZONE, "b", 0)]
        + [
            (2, ZONE, token, index)
            for token, index in (("a", 0), ("b", 1), ("d", 10_000))
        ],
        export_weights=[(1, ZONE, 0, 1.0), (2, ZONE, 0, 2.0), (2, ZONE, 1, -1.0)],
        report_lines=[
            (file_id, line_no, config_id, "train", line)
            for (file_id, config_id), lines in report_files.items()
            for line_no, line in enumerate(lines)
        ],
        feature_configs=[
            (name, '{"factors": ["geo"]}') for name in ("shop", "twice", "twice")
        ],
        factor_catalog=[("geo", "categorical"), ("zone_id", "categorical")],
        ad_report=[
            build_report_row("shop", "train", 99, "DE"),
            build_report_row("shop", "train", 99, "de"),
            build_report_row("shop", "train", 98, "US"),
            build_report_row("shop", "eval", 1, "US"),
            build_report_row("shop", "train", None, "US"),
            build_report_row("shop", "train", 500, ""),
            build_report_row("twice", "train", 500, "DE"),
        ],
        wide_log=[(n, "train", "0", text) for n, text in enumerate(raw_counts)],
    )


def test_infers_column_types(spark, tiny_dir):
    actual_df = (
        reports.infer_report_schema(spark, tiny_dir)
        .where("file_id = 1")
        .drop("file_id")
    )
    assert index_by_key(actual_df) == {
        0: ("impressions", "long", 2, 0),
        1: ("clicks", "double", 2, 0),
        2: ("conversions", "string", 2, 0),
        3: ("revenue", "empty", 0, 2),
        4: ("geo", "string", 1, 1),
    }


def test_validates_report_headers(spark, tiny_dir):
    assert index_by_key(configurations.check_report_headers(spark, tiny_dir)) == {
        1: ("shop", "match", 0, 0),
        2: ("shop", "reordered", 0, 0),
        3: ("shop", "mismatch", 3, 1),
        4: ("twice", "no_config", None, None),
    }


def test_builds_vocabularies_for_configured_factors(spark, tiny_dir):
    actual_df = configurations.configured_vocabularies(spark, tiny_dir)
    assert to_multiset(actual_df) == to_multiset(
        [("shop", "geo", "de", 100, 0), ("shop", "geo", "DE", 100, 1)]
    )


def test_field_profile(spark, tiny_dir):
    actual = index_by_key(logs.profile_wide_log(spark, tiny_dir), 2)
    assert len(actual) == 40
    assert actual["train", "int_feature_1"] == (5, 1, 1, -2, 7, 4, "7", 1)
    assert actual["train", "int_feature_2"] == (5, 5, 0, None, None, 0, None, 0)


def test_vocabulary_changes(spark, tiny_dir):
    assert index_by_key(vocabularies.vocabulary_changes(spark, tiny_dir), 2) == {
        (ZONE, "a"): (0, 0, 102, "kept"),
        (ZONE, "b"): (1, 2, 100, "moved"),
        (ZONE, "c"): (None, 1, 100, "added"),
        (ZONE, "d"): (10_000, None, 98, "dropped"),
    }


def test_serving_drift(spark, tiny_dir):
    def approx_psi(*bins):
        smoothing = len(bins) / 2
        proportions = [
            ((n_train + 0.5) / (400 + smoothing), (n_serving + 0.5) / (4 + smoothing))
            for n_train, n_serving in bins
        ]
        return approx(sum((q - p) * log(q / p) for p, q in proportions))

    assert index_by_key(evaluation.serving_drift(spark, tiny_dir)) == {
        INTEGER: (2, approx_psi((400, 3), (0, 1)), 0, 0),
        ZONE: (4, approx_psi((102, 1), (100, 1), (100, 1), (98, 1)), 100, 1),
        COUNTRY: (2, approx_psi((400, 2), (0, 2)), 0, 2),
    }


def test_score_shift(spark, tiny_dir):
    new_b, old_b, new_a = (1 / (1 + exp(-logit)) for logit in (-1, 1, 2))
    increase, decrease = new_a - 0.5, old_b - new_b
    assert index_by_key(evaluation.export_score_shift(spark, tiny_dir)) == {
        "NA": approx(
            (
                2,
                (0.5 + old_b) / 2,
                (new_a + new_b) / 2,
                (increase + decrease) / 2,
                decrease,
                2,
            )
        ),
        "": approx((2, 0.5, (new_a + 0.5) / 2, increase / 2, increase, 1)),
    }


def test_tokens_sharing_a_slot_contribute_the_same_weight(spark, tiny_dir):
    assert index_by_key(evaluation.top_token_contributions(spark, tiny_dir), 3) == {
        (ZONE, "up", 1): ("a", 2.0, 1, 2.0),
        (ZONE, "up", 2): ("d", 2.0, 1, 2.0),
        (ZONE, "down", 1): ("b", -1.0, 1, -1.0),
    }
