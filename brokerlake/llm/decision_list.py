"""Learn a decision list of threshold rules by sequential covering.

Implements incremental reduced-error pruning (Fürnkranz and Widmer, 1994): grow a rule on two thirds of
the examples, prune it on the remaining third, remove the examples it covers, and repeat.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold test on a single feature: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, features: Mapping):
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions that can be evaluated on NumPy arrays or Spark columns."""

    conditions: tuple[Condition, ...]

    def covers(self, features: Mapping):
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a CASE WHEN expression that returns the first matching rule as a string, or null if none match."""
    case_expr = when(lit(False), "")
    for rule in rules:
        case_expr = case_expr.when(rule.covers(features), str(rule))
    return case_expr


def learn_rules(
    examples: Examples,
    labels: np.ndarray,
    min_precision: float = 0.75,
    min_support: int = 3,
) -> list[Rule]:
    """Learn rules that cover the positive examples (where ``labels`` is true), most informative first.

    Stops at the first rule that covers fewer than ``min_support`` positives or falls below ``min_precision``
    on either all remaining examples or the holdout set. Returns no rules if only one class is present.
    """
    rules = []
    while labels.any():
        is_holdout = np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % 3 == 0
        conditions = _grow_rule(_subset(examples, ~is_holdout), labels[~is_holdout])
        if not conditions:
            break
        rule = _prune_rule(
            conditions, _subset(examples, is_holdout), labels[is_holdout]
        )
        covered = rule.covers(examples)
        meets_precision = all(
            labels[mask].sum() >= min_precision * mask.sum()
            for mask in (covered, covered & is_holdout)
        )
        is_validated = (covered & is_holdout).any() or len(rule.conditions) == 1
        if (
            not (meets_precision and is_validated)
            or labels[covered].sum() < min_support
        ):
            break
        rules.append(rule)
        examples, labels = _subset(examples, ~covered), labels[~covered]
    return rules


def _subset(examples: Examples, mask: np.ndarray) -> Examples:
    return {name: values[mask] for name, values in examples.items()}


def _grow_rule(examples: Examples, labels: np.ndarray) -> tuple[Condition, ...]:
    """Greedily add the condition with the highest information gain until none has positive gain."""
    conditions = []
    while not labels.all():
        candidates = (
            split
            for name, values in examples.items()
            for split in _find_best_splits(name, values, labels)
        )
        gain, condition = max(candidates, key=operator.itemgetter(0), default=(0, None))
        if gain <= 0:
            break
        conditions.append(condition)
        covered = condition.holds(examples)
        examples, labels = _subset(examples, covered), labels[covered]
    return tuple(conditions)


def _find_best_splits(
    name: str, values: np.ndarray, labels: np.ndarray
) -> list[tuple[float, Condition]]:
    """Find the best upper and lower bound for one feature, each midway between two observed values."""
    unique_values, value_idx = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []
    total_below = np.cumsum(np.bincount(value_idx))[:-1]
    positives_below = np.cumsum(np.bincount(value_idx, labels))[:-1]
    counts_by_side = {
        False: (positives_below, total_below),
        True: (labels.sum() - positives_below, len(labels) - total_below),
    }
    splits = []
    for above, (true_positives, n_covered) in counts_by_side.items():
        gains = true_positives * np.log2(
            np.maximum(true_positives, 1) / n_covered / labels.mean()
        )
        low, high = unique_values[gains.argmax() :][:2]
        threshold = min((low + high) / 2, np.nextafter(high, low))
        splits.append((gains.max(), Condition(name, above, float(threshold))))
    return splits


def _prune_rule(
    conditions: tuple[Condition, ...], examples: Examples, labels: np.ndarray
) -> Rule:
    """Keep the prefix of ``conditions`` with the highest smoothed precision on the holdout examples.

    Ties go to the shortest prefix. Bounds made redundant by a later, tighter condition are dropped.
    """

    def smoothed_precision(rule: Rule) -> float:
        covered = rule.covers(examples)
        return (labels[covered].sum() + 1) / (covered.sum() + 2)

    best_rule = max(
        (Rule(conditions[:size]) for size in range(1, len(conditions) + 1)),
        key=smoothed_precision,
    )
    return Rule(
        tuple(
            {
                (bound.statistic, bound.above): bound for bound in best_rule.conditions
            }.values()
        )
    )
