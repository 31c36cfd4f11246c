"""Learn a decision list of interpretable threshold rules by sequential covering.

Each rule is grown on two thirds of the examples by FOIL gain and pruned on the rest; the examples that it covers are
then removed (Cohen, "Fast effective rule induction", 1995).
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

Features = dict[str, np.ndarray]


class Condition(NamedTuple):
    """A threshold predicate: `feature > threshold` if `above`, otherwise `feature <= threshold`."""

    feature: str
    above: bool
    threshold: float

    def test(self, get_values: Callable[[str], Any]) -> Any:
        """Evaluate the condition on the array or column that `get_values` returns for its feature."""
        values = get_values(self.feature)
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}"


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rules, each a conjunction of conditions. The first matching rule applies."""

    rules: Sequence[Sequence[Condition]]

    def first_match(self) -> Column:
        """Build a CASE expression over the feature columns that returns the first matching rule's text, or null."""
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            predicate = reduce(
                operator.and_, (condition.test(col) for condition in rule)
            )
            case_expr = case_expr.when(predicate, " AND ".join(map(str, rule)))
        return case_expr


def learn_decision_list(
    features: Features,
    labels: np.ndarray,
    prune_mask: np.ndarray,
    *,
    min_precision: float,
    min_cover: int,
) -> DecisionList:
    """Learn positive-class rules until the next covers fewer than `min_cover` positives or is below `min_precision`."""
    rules, remaining = [], np.ones(len(labels), bool)
    while rule := _grow_rule(features, labels, remaining & ~prune_mask):
        rule = _prune_rule(rule, features, labels, remaining & prune_mask)
        covered = remaining & _coverage_masks(rule, features)[-1]
        is_precise = all(
            labels[mask].sum() >= min_precision * mask.sum()
            for mask in (covered, covered & prune_mask)
        )
        if not is_precise or labels[covered].sum() < min_cover:
            break
        rules.append(_drop_redundant_conditions(rule))
        remaining &= ~covered
    return DecisionList(rules)


def _grow_rule(
    features: Features, labels: np.ndarray, covered: np.ndarray
) -> list[Condition]:
    rule = []
    while labels[covered].any() and not labels[covered].all():
        splits = (
            _find_best_split(name, values[covered], labels[covered])
            for name, values in features.items()
        )
        gain, condition = max(splits, key=operator.itemgetter(0))
        if gain <= 0:
            break
        rule.append(condition)
        covered = covered & condition.test(features.get)
    return rule


def _find_best_split(
    feature: str, values: np.ndarray, labels: np.ndarray
) -> tuple[float, Condition | None]:
    uniques, inverse = np.unique(values, return_inverse=True)
    if len(uniques) < 2:
        return 0.0, None
    cum_counts = np.cumsum([np.bincount(inverse, labels), np.bincount(inverse)], axis=1)
    positives, totals = np.concatenate(
        [cum_counts[:, :-1], cum_counts[:, -1:] - cum_counts[:, :-1]], axis=1
    )
    gains = positives * (
        np.log(np.maximum(positives, 1) / totals) - np.log(labels.mean())
    )
    above, index = divmod(int(gains.argmax()), len(uniques) - 1)
    return gains.max(), Condition(
        feature, bool(above), _rounded_midpoint(uniques[index], uniques[index + 1])
    )


def _rounded_midpoint(low: float, high: float) -> float:
    """Return the midpoint, rounded to the fewest significant digits that keep it in the middle half of the interval."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in rounded
            if abs(value - midpoint) <= (high - low) / 4 and value < high
        ),
        float(low),
    )


def _prune_rule(
    rule: list[Condition], features: Features, labels: np.ndarray, mask: np.ndarray
) -> list[Condition]:
    """Return the shortest prefix of the rule that maximizes accuracy on the examples selected by `mask`."""
    if not labels[mask].any():
        return rule
    scores = [
        2 * labels[mask & covered].sum() - (mask & covered).sum()
        for covered in _coverage_masks(rule, features)
    ]
    return rule[: int(np.argmax(scores)) + 1]


def _coverage_masks(rule: list[Condition], features: Features) -> list[np.ndarray]:
    return list(
        accumulate((condition.test(features.get) for condition in rule), operator.and_)
    )


def _drop_redundant_conditions(rule: list[Condition]) -> list[Condition]:
    """Drop conditions implied by a later condition with the same feature and comparison operator."""
    return list(
        {(condition.feature, condition.above): condition for condition in rule}.values()
    )
