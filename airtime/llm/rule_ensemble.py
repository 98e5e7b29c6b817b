"""Sparse rule ensembles (Friedman and Popescu, "Predictive Learning via Rule Ensembles", 2008).

Shallow trees are boosted on a sample. The path to each of their nodes is a conjunction of
thresholds, and a lasso keeps the few conjunctions that matter. The result is a short, readable
list that compiles to one column expression, so scoring needs no Python and no model file.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from airtime.llm.logistic import fit_logistic, prior_log_odds, probability, sigmoid

_LEARNING_RATE = 0.3
_MIN_LEAF_ROWS = 2


class Condition(NamedTuple):
    """A statistic is above a threshold, or it isn't."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics: Mapping):
        """Test columns or arrays."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """The log odds are the intercept plus the weights of the rules that hold."""

    intercept: float
    weights: Mapping[Rule, float]

    def statistics(self) -> list[str]:
        """The names of the statistics that the rules test."""
        return sorted(
            {condition.statistic for rule in self.weights for condition in rule}
        )

    def score(self, statistics: Mapping[str, Column] | Column) -> Column:
        """The probability of label 1, from columns by name or from a struct of them."""
        terms = (
            F.when(_evaluate_rule(rule, statistics), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return probability(sum(terms, F.lit(self.intercept)))

    def __str__(self) -> str:
        rules = (
            f"{w:+.2f} if {' and '.join(map(str, rule))}"
            for rule, w in self.weights.items()
        )
        return "\n".join([f"{self.intercept:+.2f}", *rules])


def fit_rule_ensemble(
    statistics: Mapping[str, np.ndarray],
    labels: np.ndarray,
    trees: int = 30,
    depth: int = 3,
    lasso: float = 0.5,
) -> RuleEnsemble:
    """Fit rules to 0/1 labels. A longer rule costs a little more, so short ones are preferred."""
    covers: dict[bytes, tuple[Rule, np.ndarray]] = {}
    for rule in sorted(
        set(_iter_boosted_paths(statistics, labels, trees, depth)), key=_rule_sort_key
    ):
        holds = _evaluate_rule(rule, statistics)
        covers.setdefault(np.packbits(holds).tobytes(), (rule, np.flatnonzero(holds)))
    rules = [rule for rule, _ in covers.values()]
    features = [(rows, np.ones(len(rows))) for _, rows in covers.values()]
    penalties = np.array([lasso * (1 + 0.1 * len(rule)) for rule in rules])
    intercept, weights = fit_logistic(features, labels, penalties)
    return RuleEnsemble(
        intercept, {rule: w for rule, w in zip(rules, weights.tolist()) if w}
    )


def _rule_sort_key(rule: Rule) -> tuple:
    return len(rule), rule


def _evaluate_rule(rule: Rule, statistics):
    return reduce(operator.and_, (condition.holds(statistics) for condition in rule))


def _iter_boosted_paths(
    statistics: Mapping[str, np.ndarray], labels: np.ndarray, trees: int, depth: int
) -> Iterator[Rule]:
    """The path to every node of every tree. Each tree sees a random half of the statistics."""
    margins = np.full(len(labels), prior_log_odds(labels))
    random = np.random.default_rng(0)
    orders = {
        name: np.argsort(values, kind="stable") for name, values in statistics.items()
    }
    for _ in range(trees):
        fitted = sigmoid(margins)
        errors = labels - fitted
        curves = fitted * (1 - fitted)
        names = random.permutation(sorted(statistics)).tolist()[
            : (len(statistics) + 1) // 2
        ]
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.ones(len(labels), bool))]
        while nodes:
            path, inside = nodes.pop()
            splits = [(0.0, 0.0, 0.0, "")]
            for name in names if len(path) < depth else []:
                rows = orders[name][inside[orders[name]]]
                splits.append(
                    (*_split(statistics[name][rows], errors[rows], curves[rows]), name)
                )
            gain, _, threshold, name = max(splits)
            if gain <= 0:
                step = errors[inside].sum() / (curves[inside].sum() + 1)
                margins[inside] += _LEARNING_RATE * step
                continue
            for condition in (
                Condition(name, above, threshold) for above in (False, True)
            ):
                nodes.append(((*path, condition), inside & condition.holds(statistics)))
                yield tuple(sorted(nodes[-1][0]))


def _split(
    values: np.ndarray, errors: np.ndarray, curves: np.ndarray
) -> tuple[float, ...]:
    """The gain of the best cut through ascending values, its relative gap, and its threshold."""
    cuts = np.flatnonzero(np.diff(values) > 0)
    cuts = cuts[
        (cuts + 1 >= _MIN_LEAF_ROWS) & (cuts + 1 <= len(values) - _MIN_LEAF_ROWS)
    ]
    if not len(cuts):
        return 0.0, 0.0, 0.0
    error = np.cumsum(errors)
    curve = np.cumsum(curves)
    gains = (
        error[cuts] ** 2 / (curve[cuts] + 1)
        + (error[-1] - error[cuts]) ** 2 / (curve[-1] - curve[cuts] + 1)
        - error[-1] ** 2 / (curve[-1] + 1)
    )
    below, above = values[cuts[np.argmax(gains)] :][:2].tolist()
    return (
        round(gains.max(), 6),
        (above - below) / (values[-1] - values[0]),
        (below + above) / 2,
    )
