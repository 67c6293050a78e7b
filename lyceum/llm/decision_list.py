"""Learns an ordered list of threshold rules by sequential covering, after Cohen, "Fast effective rule induction", 1995.

Each rule is grown on two thirds of the remaining examples and pruned on the rest. The examples it covers are then
removed, and the next rule is learned from the remainder.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

# A poor random split can cause a rule to be rejected, so only stop after this many consecutive failures.
MAX_ATTEMPTS = 3


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on a pandas DataFrame or a mapping of Spark columns."""
        return (
            features[self.feature] > self.threshold
            if self.above
            else features[self.feature] <= self.threshold
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]
    verdict: bool

    def covers(self, features):
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Classifies each row by the first matching rule, falling back to ``default`` if none matches."""

    rules: tuple[Rule, ...] = ()
    default: bool = True

    def verdict(self, features: Mapping[str, Column]) -> Column:
        return self._case(features, [rule.verdict for rule in self.rules], self.default)

    def deciding_rule(self, features: Mapping[str, Column]) -> Column:
        """Return the first matching rule as a string, or null if the default applies."""
        return self._case(features, [str(rule) for rule in self.rules], None).cast(
            "string"
        )

    def _case(
        self, features: Mapping[str, Column], outcomes: list, otherwise: object
    ) -> Column:
        case_expr = when(lit(False), otherwise)
        for rule, outcome in zip(self.rules, outcomes):
            case_expr = case_expr.when(rule.covers(features), outcome)
        return case_expr.otherwise(otherwise)

    def __str__(self) -> str:
        """Render the list as a SQL expression, using feature names as column names."""
        branches = "".join(
            f"  WHEN {rule} THEN {rule.verdict}\n" for rule in self.rules
        )
        return (
            f"CASE\n{branches}  ELSE {self.default}\nEND"
            if branches
            else str(self.default)
        )


def learn_decision_list(
    features: pd.DataFrame, labels: np.ndarray, min_support: int = 2, seed: int = 0
) -> DecisionList:
    """Learn rules for the minority class of boolean labels. The default is the majority class, or true on a tie.

    A rule is accepted if its true positives exceed its false positives by at least ``min_support`` overall, and false
    positives do not outnumber true positives on the pruning set.
    """
    default = bool(2 * labels.sum() >= len(labels))
    wanted, rng = labels != default, np.random.default_rng(seed)
    rules, failures = [], 0
    while wanted.any() and failures < MAX_ATTEMPTS:
        grow_set = rng.random(len(wanted)) < 2 / 3
        conditions = _grow_rule(features[grow_set], wanted[grow_set])
        prefixes = [
            Rule(_simplify_conditions(conditions[:n]), not default)
            for n in range(1, len(conditions) + 1)
        ]

        def gain(rule: Rule, mask: np.ndarray) -> int:
            covered = rule.covers(features).to_numpy() & mask
            return int(2 * wanted[covered].sum() - covered.sum())

        best = max(
            prefixes,
            key=lambda rule: (
                gain(rule, ~grow_set),
                gain(rule, grow_set) >= min_support,
            ),
            default=None,
        )
        if (
            best
            and gain(best, ~grow_set) >= 0
            and gain(best, ~grow_set) + gain(best, grow_set) >= min_support
        ):
            uncovered = ~best.covers(features).to_numpy()
            features, wanted, rules, failures = (
                features[uncovered],
                wanted[uncovered],
                [*rules, best],
                0,
            )
        else:
            failures += 1
    return DecisionList(tuple(rules), default)


def _grow_rule(features: pd.DataFrame, wanted: np.ndarray) -> list[Condition]:
    """Greedily add conditions by FOIL gain until only target-class examples are covered or no gain is positive."""
    conditions = []
    while wanted.any() and not wanted.all():
        candidates = (
            _best_threshold(name, features[name].to_numpy(), wanted)
            for name in features
        )
        gain, condition = max(candidates, key=lambda candidate: candidate[0])
        if gain <= 0:
            break
        conditions.append(condition)
        covered = condition.holds(features).to_numpy()
        features, wanted = features[covered], wanted[covered]
    return conditions


def _best_threshold(
    name: str, values: np.ndarray, wanted: np.ndarray
) -> tuple[float, Condition | None]:
    """Return the best FOIL gain and its condition for one feature, trying every split point in both directions."""
    uniques, codes = np.unique(values, return_inverse=True)
    if len(uniques) < 2:
        return 0.0, None
    n_below = np.bincount(codes).cumsum()[:-1]
    pos_below = np.bincount(codes, wanted).cumsum()[:-1]
    sizes = np.stack([n_below, len(wanted) - n_below])
    positives = np.stack([pos_below, wanted.sum() - pos_below])
    gains = positives * (
        np.log(np.maximum(positives, 1) / sizes) - np.log(wanted.mean())
    )
    above, split = np.unravel_index(gains.argmax(), gains.shape)
    return float(gains[above, split]), Condition(
        name,
        bool(above),
        _rounded_midpoint(float(uniques[split]), float(uniques[split + 1])),
    )


def _rounded_midpoint(low: float, high: float) -> float:
    """Return a value near the midpoint of ``low`` and ``high`` with as few significant digits as possible."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in rounded
            if abs(value - midpoint) <= (high - low) / 4 and value < high
        ),
        low,
    )


def _simplify_conditions(conditions: list[Condition]) -> tuple[Condition, ...]:
    """Keep only the last condition per feature and direction, since it is always the tightest bound."""
    return tuple(
        {
            (condition.feature, condition.above): condition for condition in conditions
        }.values()
    )
