"""Decision lists learned by sequential covering, with reduced-error pruning (Cohen, ICML 1995).

A rule is grown on two thirds of the examples, one threshold at a time, and pruned on the rest. The
examples that it covers are then removed, and the next rule is learned from the remaining ones.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

# Features by name, as either in-memory arrays or Spark column expressions.
Features = Mapping[str, np.ndarray] | Mapping[str, Column]


@dataclass(frozen=True)
class Threshold:
    """A predicate of the form ``feature > limit`` or ``feature <= limit``."""

    feature: str
    above: bool
    limit: float

    def holds(self, features: Features):
        values = features[self.feature]
        return values > self.limit if self.above else values <= self.limit

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.limit:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of thresholds."""

    thresholds: tuple[Threshold, ...]

    def holds(self, features: Features):
        return reduce(
            operator.and_, (threshold.holds(features) for threshold in self.thresholds)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.thresholds))


def first_match(rules: Sequence[Rule], features: Mapping[str, Column]) -> Column:
    """Build a CASE expression that returns the first matching rule as a string, or null."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def learn_rules(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    min_precision: float = 0.8,
    min_examples: int = 3,
) -> list[Rule]:
    """Learn an ordered list of rules covering the positive examples, where ``labels`` is true.

    Examples must be in random order. Learning stops at the first rule that covers fewer than
    ``min_examples`` of the remaining positives, or whose precision is below ``min_precision``,
    either overall or on the pruning set.
    """
    rules = []
    while labels.sum() >= min_examples:
        rank_in_class = np.where(labels, np.cumsum(labels), np.cumsum(~labels))
        prune_mask = rank_in_class % 3 == 0
        thresholds = _grow_rule(
            _select_examples(features, ~prune_mask), labels[~prune_mask]
        )
        if not thresholds:
            break
        rule = _prune_rule(
            thresholds, _select_examples(features, prune_mask), labels[prune_mask]
        )
        covered = rule.holds(features)
        samples = labels[covered], labels[covered & prune_mask]
        low_precision = any(
            sample.sum() < min_precision * len(sample) for sample in samples
        )
        if low_precision or labels[covered].sum() < min_examples:
            break
        rules.append(rule)
        features = _select_examples(features, ~covered)
        labels = labels[~covered]
    return rules


def _grow_rule(
    features: Mapping[str, np.ndarray], labels: np.ndarray
) -> list[Threshold]:
    """Greedily add thresholds by information gain until only positive examples are covered."""
    thresholds = []
    while not labels.all():
        splits = (
            _find_best_split(name, values, labels) for name, values in features.items()
        )
        gain, _, threshold = max(splits, key=lambda split: split[:2])
        if gain <= 0:
            break
        thresholds.append(threshold)
        covered = threshold.holds(features)
        features, labels = _select_examples(features, covered), labels[covered]
    return thresholds


def _find_best_split(
    name: str, values: np.ndarray, labels: np.ndarray
) -> tuple[float, float, Threshold | None]:
    """Return the FOIL gain, relative margin (a tie-breaker) and threshold of the best split."""
    levels, level_idx = np.unique(values, return_inverse=True)
    if len(levels) < 2:
        return 0.0, 0.0, None
    cum_counts = np.cumsum(np.bincount(level_idx))[:-1]
    cum_positives = np.cumsum(np.bincount(level_idx, labels))[:-1]
    num_covered = np.stack([cum_counts, len(values) - cum_counts])
    true_positives = np.stack([cum_positives, labels.sum() - cum_positives])
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1) / num_covered / labels.mean()
    )
    above, split_idx = np.unravel_index(gains.argmax(), gains.shape)
    lower, upper = levels[split_idx : split_idx + 2]
    margin = (upper - lower) / (levels[-1] - levels[0])
    return gains.max(), margin, Threshold(name, bool(above), float(lower + upper) / 2)


def _prune_rule(
    thresholds: list[Threshold], features: Mapping[str, np.ndarray], labels: np.ndarray
) -> Rule:
    """Return the rule prefix most accurate on held-out examples, preferring the shortest."""

    def score_rule(rule: Rule) -> int:
        covered_labels = labels[rule.holds(features)]
        return 2 * covered_labels.sum() - len(covered_labels)

    prefixes = (
        Rule(tuple(thresholds[:length])) for length in range(1, len(thresholds) + 1)
    )
    return max(prefixes, key=score_rule)


def _select_examples(
    features: Mapping[str, np.ndarray], mask: np.ndarray
) -> dict[str, np.ndarray]:
    return {name: values[mask] for name, values in features.items()}
