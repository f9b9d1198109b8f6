"""Learn an ordered list of threshold rules by sequential covering (IREP*; Cohen, 1995).

Each rule is grown on two thirds of the examples by greedily adding the highest-gain condition, then
pruned on the remaining third. Covered examples are removed and the process repeats until no rule
yields clearly more true positives than false positives.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Features = Mapping[str, np.ndarray]

_GROW_SET_FRACTION = 2 / 3

# A rule's margin (true minus false positives) must reach both this count and this fraction of rows.
_MIN_MARGIN = 2
_MIN_MARGIN_FRACTION = 0.001

# Stop after this many consecutive rejected rules, each from a new random split.
_EARLY_STOPPING_PATIENCE = 4


@dataclass(frozen=True)
class Condition:
    """The predicate `feature > threshold` if `above`, otherwise `feature <= threshold`."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Features | Mapping[str, Column]) -> np.ndarray | Column:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, features: Features | Mapping[str, Column]) -> np.ndarray | Column:
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Rules that predict the positive class, in evaluation order."""

    rules: tuple[Rule, ...]

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a CASE WHEN expression returning the first matching rule as a string, or null."""
        cases = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            cases = cases.when(rule.holds(features), str(rule))
        return cases


def learn_decision_list(
    features: Features, labels: np.ndarray, seed: int
) -> DecisionList:
    """Learn a decision list that predicts the boolean `labels`."""
    rng = np.random.default_rng(seed)
    rules = []
    failures = 0
    uncovered = np.ones(len(labels), bool)
    min_margin = max(_MIN_MARGIN, _MIN_MARGIN_FRACTION * len(labels))
    while failures < _EARLY_STOPPING_PATIENCE and (labels & uncovered).any():
        grow_mask = rng.random(len(labels)) < _GROW_SET_FRACTION
        conditions = _grow_rule(features, labels, uncovered & grow_mask)
        failures += 1
        if conditions:
            rule = _prune_rule(conditions, features, labels, uncovered & ~grow_mask)
            covered = uncovered & rule.holds(features)
            passes_holdout = _compute_margin(labels[covered & ~grow_mask]) >= 0
            if passes_holdout and _compute_margin(labels[covered]) >= min_margin:
                rules.append(rule)
                uncovered, failures = uncovered & ~covered, 0
    return DecisionList(tuple(rules))


def _compute_margin(labels: np.ndarray) -> int:
    return 2 * np.count_nonzero(labels) - len(labels)


def _grow_rule(
    features: Features, labels: np.ndarray, covered: np.ndarray
) -> list[Condition]:
    """Greedily add conditions until only positives are covered or no split has positive gain."""
    conditions = []
    while labels[covered].any() and not labels[covered].all():
        candidates = [
            candidate
            for name, values in features.items()
            for candidate in _find_best_splits(name, values[covered], labels[covered])
        ]
        if not candidates:
            break
        conditions.append(max(candidates, key=lambda candidate: candidate[0])[1])
        covered = covered & conditions[-1].holds(features)
    return conditions


def _find_best_splits(
    feature: str, values: np.ndarray, labels: np.ndarray
) -> list[tuple[tuple[float, float], Condition]]:
    """Return the best split by FOIL gain in each direction, scored as (gain, normalised gap)."""
    order = np.argsort(values)
    values = values[order]
    cum_positives = np.cumsum(labels[order])
    splits = np.flatnonzero(values[1:] > values[:-1])
    counts = {
        False: (cum_positives[splits], splits + 1),
        True: (cum_positives[-1] - cum_positives[splits], len(values) - splits - 1),
    }
    candidates = []
    for above, (true_positives, num_covered) in counts.items():
        gains = true_positives * np.log(
            np.maximum(true_positives, 1) / num_covered / labels.mean()
        )
        if len(splits) and gains.max() > 0:
            low, high = values[splits[gains.argmax()] :][:2]
            condition = Condition(feature, above, float((low + high) / 2))
            candidates.append(((gains.max(), (high - low) / values.std()), condition))
    return candidates


def _prune_rule(
    conditions: list[Condition],
    features: Features,
    labels: np.ndarray,
    holdout_mask: np.ndarray,
) -> Rule:
    """Return the prefix of `conditions` with the best holdout score. Ties go to the longest."""

    def score_rule(rule: Rule) -> float:
        covered_labels = labels[holdout_mask & rule.holds(features)]
        return _compute_margin(covered_labels) / (len(covered_labels) + 2)

    lengths = range(len(conditions), 0, -1)
    return max((Rule(tuple(conditions[:length])) for length in lengths), key=score_rule)
