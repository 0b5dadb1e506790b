"""A sparse rule ensemble based on RuleFit (Friedman and Popescu, 2008).

Shallow boosted trees generate candidate rules: the path to each node is a conjunction of thresholds.
Lasso logistic regression then selects a sparse subset, which is compiled to one Spark column expression.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_TREES, _DEPTH, _LEARNING_RATE = 40, 3, 0.3
_ROW_SHARE, _FEATURE_SHARE = 0.7, 0.5
_LEAST_LEAF_ROWS, _LEAST_GAIN = 2, 1.0
_LASSO_SWEEPS, _LASSO_TOLERANCE = 200, 1e-3


class Condition(NamedTuple):
    feature: int
    above: bool
    threshold: float

    def test(self, values):
        return values > self.threshold if self.above else values <= self.threshold


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log odds are the intercept plus the weights of all matching rules."""

    features: Sequence[str]
    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 as an expression over the `features` struct."""
        terms = [F.lit(self.intercept)]
        for rule, weight in self.weights.items():
            matches = reduce(
                and_,
                (
                    condition.test(features[self.features[condition.feature]])
                    for condition in rule
                ),
            )
            terms.append(F.when(matches, weight).otherwise(0.0))
        return 1 / (1 + F.exp(-_pairwise_sum(terms)))

    def __str__(self) -> str:
        lines = [f"{self.intercept:+.2f} always"]
        for rule, weight in sorted(
            self.weights.items(), key=lambda item: -abs(item[1])
        ):
            conditions = (
                f"{self.features[feature]} {'>' if above else '<='} {threshold:.4g}"
                for feature, above, threshold in rule
            )
            lines.append(f"{weight:+.2f} if {' and '.join(conditions)}")
        return "\n".join(lines)


def fit_rule_ensemble(
    feature_names: Sequence[str], rows: np.ndarray, labels: np.ndarray, penalty: float
) -> RuleEnsemble:
    """Fit to 0/1 `labels`. The L1 strength is `penalty` * sqrt(row count), the scale of an uninformative rule's gain.

    With no rows, every probability is 0.5. With a single class, the model has no rules.
    """
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    # Deduplicate rules that match the same rows, keeping the shortest.
    candidates = sorted(
        set(_generate_boosted_rules(rows, labels, prior)),
        key=lambda rule: (-len(rule), rule),
    )
    rules = list(
        {
            np.packbits(_evaluate_rule(rule, rows)).tobytes(): rule
            for rule in candidates
        }.values()
    )[::-1]
    if not rules:
        return RuleEnsemble(feature_names, prior, {})
    rows_by_rule = [np.flatnonzero(_evaluate_rule(rule, rows)) for rule in [(), *rules]]
    intercept, *weights = _fit_lasso_logistic(
        rows_by_rule, labels, penalty * np.sqrt(len(labels))
    ).tolist()
    return RuleEnsemble(
        feature_names,
        intercept,
        {rule: w for rule, w in zip(rules, weights, strict=True) if w},
    )


def _evaluate_rule(rule: Rule, rows: np.ndarray) -> np.ndarray:
    return reduce(
        and_,
        (condition.test(rows[:, condition.feature]) for condition in rule),
        np.ones(len(rows), bool),
    )


def _generate_boosted_rules(
    rows: np.ndarray, labels: np.ndarray, prior: float
) -> Iterator[Rule]:
    """Yield the path to each non-root node of trees grown by Newton boosting with row and feature subsampling."""
    rng = np.random.default_rng(0)
    log_odds = np.full(len(labels), prior)
    for _ in range(_TREES):
        probability = _sigmoid(log_odds)
        residual = labels - probability
        hessian = probability * (1 - probability)
        features = rng.permutation(rows.shape[1])[
            : max(round(_FEATURE_SHARE * rows.shape[1]), 1)
        ]
        nodes = [((), np.flatnonzero(rng.random(len(labels)) < _ROW_SHARE))]
        for path, indices in nodes:
            split = len(path) < _DEPTH and _find_best_split(
                rows[indices], features, residual[indices], hessian[indices]
            )
            if not split:
                log_odds[_evaluate_rule(path, rows)] += (
                    _LEARNING_RATE
                    * residual[indices].sum()
                    / (hessian[indices].sum() + 1)
                )
                continue
            for condition in (split, split._replace(above=True)):
                nodes.append(
                    (
                        (*path, condition),
                        indices[condition.test(rows[indices, condition.feature])],
                    )
                )
        yield from (tuple(sorted(path)) for path, _ in nodes[1:])


def _find_best_split(
    rows: np.ndarray, features: np.ndarray, residual: np.ndarray, hessian: np.ndarray
) -> Condition | None:
    if len(rows) < 2 * _LEAST_LEAF_ROWS:
        return None
    columns = rows.T[features]
    order = np.argsort(columns)
    values = np.take_along_axis(columns, order, axis=1)
    left_residual, left_hessian = (
        np.cumsum(term[order], axis=1)[:, :-1] for term in (residual, hessian)
    )
    right_residual = residual.sum() - left_residual
    right_hessian = hessian.sum() - left_hessian
    gain = left_residual**2 / (left_hessian + 1) + right_residual**2 / (
        right_hessian + 1
    )
    left_counts = np.arange(1, len(rows))
    gain[
        (values[:, 1:] == values[:, :-1])
        | (np.minimum(left_counts, len(rows) - left_counts) < _LEAST_LEAF_ROWS)
    ] = 0
    feature, split_index = np.unravel_index(gain.argmax(), gain.shape)
    if (
        gain[feature, split_index] - residual.sum() ** 2 / (hessian.sum() + 1)
        < _LEAST_GAIN
    ):
        return None
    return Condition(
        int(features[feature]),
        False,
        float(values[feature, split_index : split_index + 2].mean()),
    )


def _fit_lasso_logistic(
    rows_by_rule: list[np.ndarray], labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit one weight per array of row indices by coordinate descent. The first is the unpenalized intercept."""
    weights = np.zeros(len(rows_by_rule))
    log_odds = np.zeros(len(labels))
    converged = True
    for sweep in range(_LASSO_SWEEPS):
        # Most sweeps only need to update the active set (the nonzero weights).
        full_sweep = converged or sweep % 10 == 0
        prev_weights = weights.copy()
        for i in range(len(rows_by_rule)) if full_sweep else np.flatnonzero(weights):
            indices = rows_by_rule[i]
            probability = _sigmoid(log_odds[indices])
            hessian = (probability * (1 - probability)).sum() + 1e-6
            unpenalized = weights[i] + (labels[indices] - probability).sum() / hessian
            soft_thresholded = np.sign(unpenalized) * max(
                abs(unpenalized) - bool(i) * penalty / hessian, 0
            )
            step = np.clip(soft_thresholded - weights[i], -1, 1)
            weights[i] += step
            log_odds[indices] += step
        converged = np.abs(weights - prev_weights).max() < _LASSO_TOLERANCE
        if converged and full_sweep:
            break
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _pairwise_sum(terms: list[Column]) -> Column:
    mid = len(terms) // 2
    return _pairwise_sum(terms[:mid]) + _pairwise_sum(terms[mid:]) if mid else terms[0]
