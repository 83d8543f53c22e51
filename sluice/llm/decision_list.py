"""Decision lists learned by sequential covering with reduced-error pruning (Cohen, 1995)."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice.functions.columns import all_of

Features = Mapping[str, np.ndarray]

# The z-score for a one-sided 95% confidence level.
_CONFIDENCE_Z = 1.645
_NEAR_BEST_RATIO = 0.7
_MIN_SPREAD = 1e-12


@dataclass(frozen=True)
class Threshold:
    """A condition of the form ``feature > value`` or ``feature <= value``."""

    feature: str
    is_above: bool
    value: float

    def holds(self, features):
        """Evaluate the condition on features given as NumPy arrays or Spark columns."""
        feature = features[self.feature]
        return feature > self.value if self.is_above else feature <= self.value

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.is_above else '<='} {self.value!r}"


Rule = tuple[Threshold, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered conjunctions of thresholds. The first match flags a row; unmatched rows pass."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a ``CASE`` expression returning the first matching rule's SQL text, or null."""
        expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            expr = expr.when(
                all_of(cond.holds(features) for cond in rule), _format_rule(rule)
            )
        return expr

    def __str__(self) -> str:
        return "\n".join(
            f"{n}. {_format_rule(rule)}" for n, rule in enumerate(self.rules, 1)
        )


def learn_decision_list(
    features: Features, labels: np.ndarray, is_holdout: np.ndarray
) -> DecisionList:
    """Learn rules that cover the positive (flagged) examples.

    Each rule is grown on the training set and pruned on the holdout set. The examples it covers are
    then removed, and the next rule is learned from the rest. Learning stops at the first rule whose
    precision is not significantly above 50%.
    """
    rules = []
    uncovered = np.ones(len(labels), bool)
    while rule := _grow_rule(features, labels, uncovered & ~is_holdout):
        rule = _prune_rule(rule, features, labels, uncovered & is_holdout)
        covered = uncovered & _coverage_mask(rule, features)
        holdout = labels[covered & is_holdout]
        if _wilson_lower_bound(labels[covered]) <= 0.5 or 2 * holdout.sum() < len(
            holdout
        ):
            break
        rules.append(rule)
        uncovered &= ~covered
    return DecisionList(tuple(rules))


def _format_rule(rule: Rule) -> str:
    return " AND ".join(map(str, rule))


def _coverage_mask(rule: Sequence[Threshold], features: Features) -> np.ndarray:
    return np.logical_and.reduce([cond.holds(features) for cond in rule])


def _grow_rule(features: Features, labels: np.ndarray, covered: np.ndarray) -> Rule:
    """Greedily add thresholds until the rule covers only positives or no split improves it."""
    rule = []
    while 0 < labels[covered].sum() < covered.sum():
        scores = {
            threshold: score
            for name, values in features.items()
            for threshold, score in _find_best_splits(
                name, values[covered], labels[covered]
            )
        }
        if not scores:
            break
        rule.append(max(scores, key=scores.get))
        covered = covered & rule[-1].holds(features)
    return tuple(rule)


def _find_best_splits(name: str, values: np.ndarray, labels: np.ndarray):
    """Yield the best threshold and its score for each direction.

    A direction is skipped unless its best information gain exceeds a split's description length.

    A split that barely excludes the training negatives will produce false positives on unseen data.
    Near-best splits are therefore selected and scored using a lower bound on precision, derived by
    Cantelli's inequality from the mean and standard deviation of the negatives.
    """
    order = np.argsort(values, kind="stable")
    values, labels = values[order], labels[order]
    splits = np.flatnonzero(values[1:] > values[:-1])
    negatives = values[~labels]
    below = np.cumsum(labels)[splits]
    mean_offsets = (values[splits] + values[splits + 1]) / 2 - negatives.mean()

    sides = {
        False: (below, splits + 1),
        True: (labels.sum() - below, len(values) - splits - 1),
    }
    for is_above, (hits, n_covered) in sides.items():
        gains = hits * np.log2(np.maximum(hits, 1) / n_covered / labels.mean())
        if gains.max(initial=0) <= math.log2(len(values)):
            continue
        top = np.flatnonzero(gains >= _NEAR_BEST_RATIO * gains.max())
        margin = np.maximum(mean_offsets[top] * (1 if is_above else -1), 0)
        max_false_pos = len(negatives) / (
            1 + (margin / max(negatives.std(), _MIN_SPREAD)) ** 2
        )
        precisions = hits[top] / (
            np.maximum(n_covered[top], hits[top] + max_false_pos) + 1
        )
        best = np.argmax(gains[top] * np.sqrt(precisions))
        low, high = values[splits[top[best]] :][:2].tolist()
        yield Threshold(name, is_above, _pick_round_threshold(low, high)), precisions[
            best
        ]


def _pick_round_threshold(low: float, high: float) -> float:
    """Pick a value with few digits from the middle half of the interval, for readable rules."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 16))
    return next(
        (value for value in rounded if abs(value - midpoint) < (high - low) / 4), low
    )


def _prune_rule(
    rule: Rule, features: Features, labels: np.ndarray, is_holdout: np.ndarray
) -> Rule:
    """Return the shortest prefix of the rule that minimizes errors on the holdout set."""

    def score_prefix(length: int) -> int:
        covered_labels = labels[is_holdout & _coverage_mask(rule[:length], features)]
        return 2 * covered_labels.sum() - len(covered_labels)

    return rule[: max(range(1, len(rule) + 1), key=score_prefix)]


def _wilson_lower_bound(labels: np.ndarray) -> float:
    """Return the lower bound of the Wilson score interval for the fraction of positive labels."""
    n = len(labels)
    hits = labels.sum()
    z = _CONFIDENCE_Z
    margin = z * math.sqrt(hits * (n - hits) / n + z * z / 4)
    return (hits + z * z / 2 - margin) / (n + z * z)
