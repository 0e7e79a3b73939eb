"""Ordered threshold rules, learned by sequential covering with reduced-error pruning (Cohen, 1995)."""

import math
import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Values = TypeVar("Values", Column, np.ndarray)
_Z_SCORE = 1.96


@dataclass(frozen=True)
class Threshold:
    feature: str
    above: bool
    value: float

    def holds(self, features: Mapping[str, Values]) -> Values:
        return (
            features[self.feature] > self.value
            if self.above
            else features[self.feature] <= self.value
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value:.6g}"


@dataclass(frozen=True)
class Rule:
    thresholds: tuple[Threshold, ...]

    def holds(self, features: Mapping[str, Values]) -> Values:
        return reduce(
            operator.and_, (threshold.holds(features) for threshold in self.thresholds)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.thresholds))


@dataclass(frozen=True)
class DecisionList:
    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a CASE expression that returns the first matching rule as a string, or null if none matches."""
        case_expr = F.when(F.lit(False), F.lit(""))
        for rule in self.rules:
            case_expr = case_expr.when(rule.holds(features), str(rule))
        return case_expr


def learn_decision_list(
    features: Mapping[str, np.ndarray], labels: np.ndarray
) -> DecisionList:
    """Learn rules that predict the positive ``labels``. The examples must already be in random order.

    Each rule is grown on two thirds of the examples that no earlier rule covers, and pruned on the held-out third.
    Training stops at the first rule whose holdout precision is not significantly above 0.5, so noise or too few
    examples produce an empty list. Ties between splits go to the first feature, then to the lowest threshold.
    """
    holdout = np.arange(len(labels)) % 3 == 2
    uncovered = np.ones(len(labels), bool)
    rules = []
    while thresholds := _grow_rule(features, labels, uncovered & ~holdout):
        candidates = [
            Rule(thresholds[:length]) for length in range(1, len(thresholds) + 1)
        ]
        covered_labels = {
            rule: labels[rule.holds(features) & uncovered & holdout]
            for rule in candidates
        }
        best_rule = max(
            candidates, key=lambda rule: _precision_lower_bound(covered_labels[rule])
        )
        if _precision_lower_bound(covered_labels[best_rule]) <= 0.5:
            break
        rules.append(best_rule)
        uncovered &= ~best_rule.holds(features)
    return DecisionList(tuple(rules))


def _grow_rule(
    features: Mapping[str, np.ndarray], labels: np.ndarray, covered: np.ndarray
) -> tuple[Threshold, ...]:
    """Greedily add thresholds by information gain until only positive examples are covered or no split helps."""
    thresholds = []
    while labels[covered].any() and not labels[covered].all():
        splits = [
            _find_best_split(name, values[covered], labels[covered])
            for name, values in features.items()
        ]
        _, threshold = max(splits, key=lambda split: split[0])
        if threshold is None:
            break
        thresholds.append(threshold)
        covered = covered & threshold.holds(features)
    return tuple(thresholds)


def _find_best_split(
    feature: str, values: np.ndarray, labels: np.ndarray
) -> tuple[float, Threshold | None]:
    """Return the FOIL gain and threshold of the best midpoint split, or ``(0.0, None)`` if no gain is positive."""
    order = np.argsort(values)
    values = values[order]
    cum_positives = np.cumsum(labels[order])
    splits = np.flatnonzero(values[1:] > values[:-1])
    true_positives = np.column_stack(
        [cum_positives[splits], cum_positives[-1] - cum_positives[splits]]
    )
    coverage = np.column_stack([splits + 1, len(values) - splits - 1])
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1) * len(values) / (coverage * cum_positives[-1])
    )
    if not (gains > 0).any():
        return 0.0, None
    best_index, above = np.unravel_index(gains.argmax(), gains.shape)
    lower = values[splits[best_index]]
    upper = values[splits[best_index] + 1]
    midpoint = min((lower + upper) / 2, np.nextafter(upper, lower))
    return float(gains.max()), Threshold(feature, bool(above), float(midpoint))


def _precision_lower_bound(labels: np.ndarray) -> float:
    """Return the Wilson score lower bound on precision, which favours both high precision and high coverage."""
    if not len(labels):
        return 0.0
    true_positives = int(labels.sum())
    z_squared = _Z_SCORE**2
    margin = _Z_SCORE * math.sqrt(
        true_positives * (len(labels) - true_positives) / len(labels) + z_squared / 4
    )
    return (true_positives + z_squared / 2 - margin) / (len(labels) + z_squared)
