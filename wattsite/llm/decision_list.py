"""Learn an ordered list of threshold rules by sequential covering.

Implements incremental reduced-error pruning, as in Cohen, "Fast Effective Rule Induction" (1995).
Each rule is grown on two thirds of the examples not covered by earlier rules, and pruned on the
remaining third. Learning stops when no further rule meets the minimum precision.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, when

_FOLDS = 3


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def sql(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions, with support and precision measured on the examples it is first to match."""

    conditions: tuple[Condition, ...]
    support: int
    precision: float

    def sql(self) -> str:
        return " AND ".join(condition.sql() for condition in self.conditions)


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Build a ``CASE WHEN`` expression that returns the SQL of the first matching rule, or null if none match."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(expr(rule.sql()), rule.sql())
    return case_expr


def learn_rules(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 3,
) -> list[Rule]:
    """Learn rules that match the positive examples in the boolean ``labels``. Examples should be in random order.

    Each rule must cover at least ``min_support`` positives not covered by earlier rules. Ties
    between conditions are broken by the widest margin.
    """
    rules = []
    uncovered_rows = np.arange(len(labels))
    while rule := _learn_next_rule(
        features, labels, uncovered_rows, min_precision, min_support
    ):
        rules.append(rule)
        uncovered_rows = np.setdiff1d(
            uncovered_rows,
            _filter_covered_rows(features, rule.conditions, uncovered_rows),
        )
    return rules


def _learn_next_rule(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    rows: np.ndarray,
    min_precision: float,
    min_support: int,
) -> Rule | None:
    """Try each fold as the pruning set and return the first rule that passes holdout validation, or None."""
    rows_by_label = rows[np.argsort(labels[rows], kind="stable")]
    for fold in range(_FOLDS):
        pruning_rows = rows_by_label[fold::_FOLDS]
        conditions = _prune_rule(
            features,
            labels,
            pruning_rows,
            _grow_rule(features, labels, np.setdiff1d(rows, pruning_rows)),
        )
        covered_labels, holdout_labels = (
            labels[_filter_covered_rows(features, conditions, subset)]
            for subset in (rows, pruning_rows)
        )
        if conditions and len(holdout_labels) and covered_labels.sum() >= min_support:
            if min(covered_labels.mean(), holdout_labels.mean()) >= min_precision:
                return Rule(
                    conditions, len(covered_labels), float(covered_labels.mean())
                )
    return None


def _filter_covered_rows(
    features: dict[str, np.ndarray], conditions: Sequence[Condition], rows: np.ndarray
) -> np.ndarray:
    for feature, above, threshold in conditions:
        rows = rows[(features[feature][rows] > threshold) == above]
    return rows


def _grow_rule(
    features: dict[str, np.ndarray], labels: np.ndarray, rows: np.ndarray
) -> tuple[Condition, ...]:
    """Greedily add the condition with the highest information gain until no negative examples are covered."""
    conditions = ()
    while labels[rows].any() and not labels[rows].all():
        splits = [
            split
            for name, values in features.items()
            for split in _find_best_splits(name, values[rows], labels[rows])
        ]
        if not splits:
            break
        *_, best_condition = max(splits)
        conditions += (best_condition,)
        rows = _filter_covered_rows(features, [best_condition], rows)
    return conditions


def _find_best_splits(
    feature: str, values: np.ndarray, labels: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return (gain, margin, condition) for the best split in each direction, if its gain is positive."""
    order = np.argsort(values)
    values = values[order]
    cumulative_positives = np.cumsum(labels[order])
    split_indices = np.flatnonzero(values[1:] > values[:-1])
    if not len(split_indices):
        return []
    counts_by_direction = {
        False: (cumulative_positives[split_indices], split_indices + 1),
        True: (
            cumulative_positives[-1] - cumulative_positives[split_indices],
            len(values) - split_indices - 1,
        ),
    }
    best_splits = []
    for above, (true_positives, num_covered) in counts_by_direction.items():
        gains = np.round(
            true_positives
            * np.log2(np.maximum(true_positives, 1) / num_covered / labels.mean()),
            9,
        )
        if gains.max() > 0:
            low, high = values[split_indices[gains.argmax()] :][:2].tolist()
            best_splits.append(
                (
                    gains.max(),
                    (high - low) / values.std(),
                    Condition(feature, above, _choose_threshold(low, high)),
                )
            )
    return best_splits


def _choose_threshold(low: float, high: float) -> float:
    """Choose a threshold in the middle half of the interval, with few significant digits to keep rules readable."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in candidates
            if abs(value - midpoint) <= (high - low) / 4 and value < high
        ),
        low,
    )


def _prune_rule(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    rows: np.ndarray,
    conditions: tuple[Condition, ...],
) -> tuple[Condition, ...]:
    """Return the shortest prefix of ``conditions`` with the fewest errors on the pruning set."""

    def score_prefix(prefix: tuple[Condition, ...]) -> int:
        covered_labels = labels[_filter_covered_rows(features, prefix, rows)]
        return int(covered_labels.sum() - (~covered_labels).sum())

    return max(
        (conditions[: length + 1] for length in range(len(conditions))),
        key=score_prefix,
        default=(),
    )
