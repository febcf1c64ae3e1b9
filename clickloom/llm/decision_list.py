"""Ordered threshold rules, learned by sequential covering with reduced-error pruning.

Each rule is grown on two thirds of the uncovered examples, one condition at a time by information
gain, then pruned to the prefix that scores best on the held-out third (Cohen, 1995). The examples
it covers are removed, and the process repeats until no further reliable rule is found.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

FeatureTable = dict[str, np.ndarray]

# Stop after this many consecutive rejected rules, each learned on a new random split.
MAX_ATTEMPTS = 3


class Condition(NamedTuple):
    """Predicate ``feature > threshold`` if ``above`` is set, else ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        """Evaluate the condition on the given feature values."""
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Predicts ``verdict`` at the first matching rule, or its negation if no rule matches."""

    rules: tuple[Rule, ...] = ()
    verdict: bool = False

    def decision(self) -> Column:
        """Return the prediction expression for a DataFrame with one column per feature."""
        return self._case([self.verdict] * len(self.rules), F.lit(not self.verdict))

    def explanation(self) -> Column:
        """Return the first matching rule as text, or null if no rule matches."""
        descriptions = [" AND ".join(map(str, rule)) for rule in self.rules]
        return self._case(descriptions, F.lit(None).cast("string"))

    def _case(self, values: Sequence, default: Column) -> Column:
        expr = None
        for rule, value in zip(self.rules, values):
            predicate = reduce(
                operator.and_, (cond.holds(F.col(cond.feature)) for cond in rule)
            )
            expr = (
                F.when(predicate, value)
                if expr is None
                else expr.when(predicate, value)
            )
        return default if expr is None else expr.otherwise(default)


def learn_decision_list(
    features: FeatureTable, labels: np.ndarray, seed: int = 0
) -> DecisionList:
    """Learn rules for the minority class, which defaults to ``False`` on a tie or empty input."""
    minority_label = bool(2 * labels.sum() < len(labels))
    targets = labels == minority_label
    rules = []
    failures = 0
    rng = np.random.default_rng(seed)
    while targets.any() and failures < MAX_ATTEMPTS:
        is_holdout = np.zeros(len(targets), bool)
        is_holdout[np.lexsort((rng.random(len(targets)), ~targets))[2::3]] = True
        rule = _grow_rule(_select_rows(features, ~is_holdout), targets[~is_holdout])
        rule = _prune_rule(
            rule, _select_rows(features, is_holdout), targets[is_holdout]
        )
        covered = _coverage_mask(rule, features) if rule else np.zeros_like(targets)
        if _is_reliable(targets[covered], targets[covered & is_holdout]):
            rules.append(rule)
            features = _select_rows(features, ~covered)
            targets = targets[~covered]
            failures = 0
        else:
            failures += 1
    return DecisionList(tuple(rules), minority_label)


def _select_rows(features: FeatureTable, mask: np.ndarray) -> FeatureTable:
    return {name: values[mask] for name, values in features.items()}


def _coverage_mask(rule: Rule, features: FeatureTable) -> np.ndarray:
    return np.all([cond.holds(features[cond.feature]) for cond in rule], axis=0)


def _is_reliable(outcomes: np.ndarray, holdout: np.ndarray) -> bool:
    """Check that a rule's precision exceeds 50% on the holdout set and beats chance overall."""
    margin = 2 * outcomes.sum() - len(outcomes)
    return 2 * holdout.sum() > len(holdout) and margin > 1.5 * np.sqrt(len(outcomes))


def _grow_rule(features: FeatureTable, targets: np.ndarray) -> Rule:
    rule: Rule = ()
    while targets.any() and not targets.all():
        splits = [
            split
            for item in features.items()
            for split in _find_best_splits(*item, targets)
        ]
        gain, _, cond = max(splits, default=(0, 0, None))
        if gain <= 0:
            break
        covered = cond.holds(features[cond.feature])
        rule, features, targets = (
            (*rule, cond),
            _select_rows(features, covered),
            targets[covered],
        )
    return rule


def _find_best_splits(
    feature: str, values: np.ndarray, targets: np.ndarray
) -> list[tuple]:
    """Return (gain, tie-breaking margin, condition) for the best threshold in each direction."""
    levels, level_ids = np.unique(values, return_inverse=True)
    if len(levels) < 2:
        return []
    positives = np.bincount(level_ids, targets).cumsum()
    totals = np.bincount(level_ids).cumsum()
    sides = {
        False: (positives[:-1], totals[:-1]),
        True: (positives[-1] - positives[:-1], totals[-1] - totals[:-1]),
    }
    splits = []
    for above, (num_correct, num_covered) in sides.items():
        gains = num_correct * np.log2(
            np.maximum(num_correct, 1) / num_covered / targets.mean()
        )
        low, high = levels[gains.argmax() :][:2]
        cond = Condition(feature, above, float(low + high) / 2)
        splits.append((round(gains.max(), 9), (high - low) / values.std(), cond))
    return splits


def _prune_rule(rule: Rule, features: FeatureTable, targets: np.ndarray) -> Rule:
    """Return the shortest rule prefix with the highest Laplace-smoothed precision."""

    def precision(prefix: Rule) -> float:
        outcomes = targets[_coverage_mask(prefix, features)]
        return (outcomes.sum() + 1) / (len(outcomes) + 2)

    return max(
        (rule[: length + 1] for length in range(len(rule))), key=precision, default=()
    )
