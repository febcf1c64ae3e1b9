"""Allow or block URLs using rules, falling back to logistic regression when no rule matches.

The model's features are hashed character n-grams of the host and path. Weights and rules are
inlined as literals in one projection, so classifying a crawl takes one URL scan and no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.expressions import ascii_lower, number_array, text_or_empty
from clickloom.workspace import checkpoint

NGRAM_SIZES = (3, 4, 5)
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, with an optional path prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block") or not self.host:
            raise ValueError(f"expected allow or block, and a host: {self}")

    @property
    def name(self) -> str:
        """The rule's display name, such as ``example.org/en/``."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL's host and path."""
        domain_suffix = ascii_lower(F.lit(f".{self.host}"))
        return F.concat(F.lit("."), host).endswith(domain_suffix) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per hash bucket and a bias."""

    weights: tuple[float, ...]
    bias: float

    def block_probability(self, host: Column, path: Column) -> Column:
        """Return the predicted probability that a URL should be blocked."""
        weights = number_array(self.weights, "DOUBLE")
        logit = F.aggregate(
            _hashed_url_features(host, path),
            F.lit(self.bias),
            # Use the same bucket that HashingTF assigns to a 64-bit term.
            lambda acc, term: acc
            + weights[F.pmod(F.hash(term), F.lit(len(self.weights)))],
        )
        return 1 / (1 + F.exp(-logit))


def parse_host_and_path(url: Column | str = "url") -> tuple[Column, Column]:
    """Extract the lowercased host after the first ``://`` and the path without query or fragment.

    Both are empty if the URL is null or has no ``://``.
    """
    host, path = (
        F.regexp_extract(text_or_empty(url), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return ascii_lower(host), path


def train_url_model(
    labeled_df: DataFrame,
    num_buckets: int = 1 << 15,
    l2: float = 1.0,
    max_rows: int = 100_000,
) -> UrlModel:
    """Fit the model to a DataFrame with a ``url`` column and a boolean ``blocked`` label.

    Args:
        l2: L2 regularization strength, relative to the summed log loss.
        max_rows: Maximum number of training rows. Larger inputs are sampled deterministically.

    Rows with nulls and duplicate rows are dropped. Unless both labels are present, the model has
    only a bias, derived from the smoothed block rate. With empty input, it blocks nothing.
    """
    examples_df = labeled_df.select(
        "url", F.col("blocked").cast("double").alias("label")
    ).dropna()
    sample_df = (
        examples_df.distinct()
        .orderBy(F.xxhash64("url"), "url", "label")
        .limit(max_rows)
    )
    terms_df = checkpoint(
        sample_df.select(
            "label", _hashed_url_features(*parse_host_and_path()).alias("terms")
        )
    )
    num_blocked, num_allowed = terms_df.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    if not num_blocked or not num_allowed:
        return UrlModel((0.0,), math.log((num_blocked + 1) / (num_allowed + 1)))

    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_buckets
    )
    estimator = LogisticRegression(
        regParam=l2 / (num_blocked + num_allowed),
        standardization=False,
        family="binomial",
        tol=1e-4,
    )
    model = estimator.fit(hashing_tf.transform(terms_df))
    return UrlModel(
        tuple(model.coefficients.toArray().round(6).tolist()), model.intercept
    )


def judge_urls(
    pages_df: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` for each ``url``.

    The longest matching rule takes precedence, with ties going to block rules. If no rule matches,
    ``rule`` is null and the URL is blocked when its probability exceeds ``threshold``. Rows are
    classified independently, so duplicates get the same verdict. A null or empty URL has no
    n-grams, so its verdict depends only on the model's bias.
    """
    host, path = F.col("host"), F.col("path")
    parsed_df = pages_df.withColumns(dict(zip(("host", "path"), parse_host_and_path())))
    ranked_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )

    def get_matching_rule_attribute(attribute: str, default: Column) -> Column:
        matches = (
            F.when(rule.fits(host, path), getattr(rule, attribute))
            for rule in ranked_rules
        )
        return F.coalesce(*matches, default)

    probability = F.col("block_probability")
    scored_df = parsed_df.withColumn(
        "block_probability", model.block_probability(host, path)
    )
    model_verdict = F.when(probability > threshold, "block").otherwise("allow")
    return scored_df.withColumns(
        {
            "rule": get_matching_rule_attribute("name", F.lit(None).cast("string")),
            "verdict": get_matching_rule_attribute("verdict", model_verdict),
        }
    )


def _hashed_url_features(host: Column, path: Column) -> Column:
    """Return a 64-bit hash of each distinct n-gram, with separate namespaces for host and path."""
    return F.array_distinct(
        F.concat(_hashed_ngrams("host", host), _hashed_ngrams("path", path))
    )


def _hashed_ngrams(field: str, value: Column) -> Column:
    padded = F.concat(F.lit("^"), value, F.lit("$"))
    ngrams = (
        F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{n}}}))."), 1)
        for n in NGRAM_SIZES
    )
    return F.transform(F.concat(*ngrams), lambda ngram: F.xxhash64(F.lit(field), ngram))
