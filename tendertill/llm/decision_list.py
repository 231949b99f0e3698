"""Ordered threshold rules, learned by sequential covering with reduced-error pruning.

Follows Fürnkranz and Widmer (1994) as refined by Cohen (1995): grow a conjunction on two thirds
of the examples, prune it on the remaining third, remove the examples it covers, and repeat.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_RULES = 16
MAX_CONDITIONS = 4
# Minimum fraction of a rule's covered examples that must be bad, after Laplace smoothing.
MIN_PRECISION = 0.75

# Number of retries on a new grow/prune split after a rule is rejected, before training stops.
_MAX_RETRIES = 2


@dataclass(frozen=True)
class Condition:
    """A predicate: ``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping[str, Column] | np.ndarray) -> Column | np.ndarray:
        """Evaluate the condition on Spark columns or a NumPy structured array."""
        values = features[self.feature]
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rejection rules. The first matching rule applies; rows with no match are kept."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a CASE expression returning the first matching rule as text, or null if none."""
        case_expr = F.when(F.lit(False), "")
        for rule in self.rules:
            case_expr = case_expr.when(_covers(rule, features), _format_rule(rule))
        return case_expr

    def __str__(self) -> str:
        return "\n".join(
            [*(f"reject if {_format_rule(rule)}" for rule in self.rules), "else keep"]
        )


def learn_decision_list(
    feature_names: Sequence[str], examples: Sequence[tuple], seed: int = 0
) -> DecisionList:
    """Learn a decision list from ``(is_bad, *features)`` tuples, in ``feature_names`` order.

    The list is empty unless both classes are present. Example order does not affect the result.
    Examples are deduplicated so that copies of an outlier cannot support a rule overfitted to it.
    """
    fields = [("is_bad", bool), *((name, float) for name in feature_names)]
    remaining = np.array(sorted(set(map(tuple, examples))), fields)
    rng = np.random.default_rng(seed)
    rules = []
    failures = 0
    while (
        remaining["is_bad"].any()
        and len(rules) < MAX_RULES
        and failures <= _MAX_RETRIES
    ):
        remaining = rng.permutation(remaining)
        remaining = remaining[np.argsort(~remaining["is_bad"], kind="stable")]
        is_holdout = np.arange(len(remaining)) % 3 == 2
        rule = _prune_rule(
            _grow_rule(remaining[~is_holdout], feature_names), remaining[is_holdout]
        )
        if rule and _precision(rule, remaining) >= MIN_PRECISION:
            rules.append(rule)
            remaining = remaining[~_covers(rule, remaining)]
            failures = 0
        else:
            failures += 1
    return DecisionList(tuple(rules))


def _grow_rule(examples: np.ndarray, names: Sequence[str]) -> Rule:
    """Greedily add the highest-gain condition until the rule covers no good examples."""
    rule = []
    while len(rule) < MAX_CONDITIONS and 0 < examples["is_bad"].sum() < len(examples):
        splits = (
            _find_best_split(examples, name, above)
            for name in names
            for above in (True, False)
        )
        (gain, _), condition = max(splits, key=lambda split: split[0])
        if gain <= 0:
            break
        rule.append(condition)
        examples = examples[condition.holds(examples)]
    return tuple(rule)


def _find_best_split(
    examples: np.ndarray, feature: str, above: bool
) -> tuple[tuple[float, float], Condition | None]:
    """Return ``((gain, margin), condition)`` for the split with the highest FOIL gain."""
    order = np.argsort(examples[feature])[:: -1 if above else 1]
    values = examples[feature][order]
    is_bad = examples["is_bad"][order]
    bad_counts = np.cumsum(is_bad)[:-1]
    splits = np.flatnonzero((values[:-1] != values[1:]) & (bad_counts > 0))
    if not len(splits):
        return (0.0, 0.0), None
    gains = bad_counts[splits] * np.log2(
        bad_counts[splits] / (splits + 1) / is_bad.mean()
    )
    best_split = splits[gains.argmax()]
    low, high = sorted(values[best_split : best_split + 2].tolist())
    return (gains.max(), (high - low) / values.std()), Condition(
        feature, above, _choose_threshold(low, high)
    )


def _choose_threshold(low: float, high: float) -> float:
    """Return the value with the fewest significant digits in the middle half of the interval."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(value for value in rounded if abs(value - midpoint) <= (high - low) / 4)


def _prune_rule(rule: Rule, holdout: np.ndarray) -> Rule:
    """Return the shortest prefix with the best holdout purity, or ``()`` if that is negative."""

    def purity(prefix: Rule) -> float:
        is_bad = holdout["is_bad"][_covers(prefix, holdout)]
        return (is_bad.sum() - (~is_bad).sum()) / max(len(is_bad), 1)

    best = max(
        (rule[:length] for length in range(1, len(rule) + 1)), key=purity, default=()
    )
    return best if best and purity(best) >= 0 else ()


def _precision(rule: Rule, examples: np.ndarray) -> float:
    is_bad = examples["is_bad"][_covers(rule, examples)]
    return (is_bad.sum() + 1) / (len(is_bad) + 2)


def _covers(
    rule: Rule, features: Mapping[str, Column] | np.ndarray
) -> Column | np.ndarray:
    return reduce(and_, (condition.holds(features) for condition in rule))


def _format_rule(rule: Rule) -> str:
    return " and ".join(map(str, rule))
