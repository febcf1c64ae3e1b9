"""Test URL parsing, rule precedence and model accuracy on held-out URLs."""

import random

import pytest

from clickloom.llm.url_filter import UrlModel, UrlRule, judge_urls, train_url_model
from tests.helpers import get_physical_plan
from tests.llm.corpus import generate_text, add_conflicting_columns

LABELLED_URLS_SCHEMA = "url STRING, blocked BOOLEAN"
RULES = [
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("allow", "com", "/tie"),
    UrlRule("block", "a.com", "/t"),
]

# All URLs in these tests are synthetic.
CASES = {
    None: ("", "", None, "block"),
    "": ("", "", None, "block"),
    "example.org/es/": ("", "", None, "block"),
    "HTTP://WWW.Example.ORG/es/A?x#y": (
        "www.example.org",
        "/es/A",
        "example.org/es/",
        "block",
    ),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://org/": ("org", "/", "org/", "allow"),
    "http://example.org": ("example.org", "", None, "block"),
    "http://example.org?u=http://b.org/": ("example.org", "", None, "block"),
    "http://example.org:80/": ("example.org:80", "/", None, "block"),
    "://É.org/a\nb🙂#/c": ("É.org", "/a\nb🙂", "org/", "allow"),
    "x://a.com/tie": ("a.com", "/tie", "a.com/t", "block"),
    "x://b.org/" + "é" * 100_000: ("b.org", "/" + "é" * 100_000, "org/", "allow"),
}


def generate_labelled_urls(seed, count):
    rng = random.Random(seed)
    for n in range(count):
        blocked = rng.random() < 0.3
        word = rng.choice(
            ["casino", "pills", "jackpot"] if blocked else ["news", "wiki", "maps"]
        )
        name = generate_text((seed << 20) + n, 1)
        url_variants = [
            f"http://{word}-{name}.test/",
            f"http://{name}.test/{word}s/{n}",
        ]
        yield rng.choice(url_variants), blocked


def test_rules_take_precedence_over_model(spark):
    pages = spark.createDataFrame([(url,) for url in CASES] * 2, "url STRING")
    block_all_model = UrlModel((0.0,), 3.0)
    classified_df = judge_urls(
        add_conflicting_columns(pages, "host", "verdict"), block_all_model, RULES
    )
    rows = classified_df.collect()
    assert len(rows) == 2 * len(CASES)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == CASES
    assert "Exchange" not in get_physical_plan(
        classified_df
    ) and "Python" not in get_physical_plan(classified_df)


def test_model_is_accurate_and_calibrated(spark):
    train_rows = list(generate_labelled_urls(1, 300))
    train_df = spark.createDataFrame(
        [*train_rows, (None, True), ("http://a", None)], LABELLED_URLS_SCHEMA
    )
    model = train_url_model(train_df)
    eval_predictions = judge_urls(
        spark.createDataFrame(generate_labelled_urls(2, 300), LABELLED_URLS_SCHEMA),
        model,
    ).collect()
    assert (
        sum((row.verdict == "block") == row.blocked for row in eval_predictions) >= 297
    )

    # With an unregularized intercept, the fitted probabilities sum to the number of blocked rows.
    train_predictions = judge_urls(
        spark.createDataFrame(set(train_rows), LABELLED_URLS_SCHEMA), model
    ).collect()
    probability_sum = sum(row.block_probability for row in train_predictions)
    assert probability_sum == pytest.approx(
        sum(row.blocked for row in train_predictions), rel=0.01
    )


@pytest.mark.parametrize(
    ("rows", "verdict"), [([], "allow"), ([("http://a", True)], "block")]
)
def test_training_on_empty_or_single_class_data(spark, rows, verdict):
    model = train_url_model(spark.createDataFrame(rows, LABELLED_URLS_SCHEMA))
    pages = spark.createDataFrame([("http://b/c",)], "url STRING")
    assert judge_urls(pages, model).first().verdict == verdict
    assert judge_urls(pages.limit(0), model).collect() == []
