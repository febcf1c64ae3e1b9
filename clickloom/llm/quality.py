"""Evaluate document quality with two fixed rules and a decision list learned from labelled data."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.decision_list import DecisionList, learn_decision_list
from clickloom.llm.expressions import ROW_COLUMN, pack_rows, unpack_rows
from clickloom.llm.text_statistics import COUNT_COLUMNS, RATIO_COLUMNS, with_statistics


@dataclass(frozen=True)
class QualityRules:
    """Quality filter: a minimum word count, a repetition limit and a learned decision list."""

    min_words: int = 50
    max_repeat_percent: int = 50
    learned: DecisionList = DecisionList()

    def base_failed(self) -> Column:
        """Return a predicate that is true when a row's statistics violate a fixed rule."""
        too_short = F.col("n_words") < self.min_words
        return too_short | F.expr(
            f"100 * n_repeat_words > {self.max_repeat_percent:d} * n_words"
        )


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    base_rules: QualityRules = QualityRules(),
    max_examples: int = 20_000,
    seed: int = 0,
) -> QualityRules:
    """Train the decision list on the labelled documents that pass the fixed rules.

    Args:
        labels: ``doc_id`` and ``quality`` (1 for good, 0 for bad). Other values, nulls and unknown
            ids are ignored. A document with conflicting labels is treated as bad.
        max_examples: Maximum training set size. Larger inputs are sampled deterministically.

    Examples are deduplicated by id. With no examples, the decision list accepts every document.
    """
    valid_labels = (
        labels.select("doc_id", F.col("quality").try_cast("int"))
        .where("quality IN (0, 1)")
        .join(docs.select("doc_id"), "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("good"))
    )
    sample = valid_labels.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(
        max_examples
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    doc_stats = with_statistics(
        texts.select(F.struct("doc_id", "good").alias("key"), "text"), "key"
    )
    examples = (
        doc_stats.where(~base_rules.base_failed())
        .groupBy("key")
        .agg(F.min(F.array(*RATIO_COLUMNS)).alias("ratios"))
        .select("key.*", "ratios")
    )
    rows = sorted(examples.collect())
    ratios = np.array([row.ratios for row in rows]).reshape(
        len(rows), len(RATIO_COLUMNS)
    )
    is_good = np.array([row.good for row in rows], bool)
    return replace(
        base_rules,
        learned=learn_decision_list(dict(zip(RATIO_COLUMNS, ratios.T)), is_good, seed),
    )


def evaluate_quality(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Add the text counts, ``base_failed``, ``kept`` and the matching learned ``rule``, if any.

    Rows are evaluated independently, regardless of id. A null or empty text fails the minimum
    word count.
    """
    return unpack_rows(
        _apply_quality_rules(docs, rules), *COUNT_COLUMNS, "base_failed", "kept", "rule"
    )


def drop_low_quality(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, unchanged."""
    return unpack_rows(_apply_quality_rules(docs, rules).where("kept"))


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    return with_statistics(pack_rows(docs, "text"), ROW_COLUMN).withColumns(
        {
            "base_failed": rules.base_failed(),
            "kept": ~rules.base_failed() & rules.learned.decision(),
            "rule": rules.learned.explanation(),
        }
    )
