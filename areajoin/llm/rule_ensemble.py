"""A sparse rule ensemble (Friedman and Popescu, "Predictive learning via rule ensembles", 2008).

Shallow gradient-boosted trees generate candidate rules: the path to each node is a conjunction of threshold
conditions. Lasso logistic regression selects a small subset, which is compiled into a single Spark expression.
"""

import json
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

_THRESHOLDS_PER_STATISTIC = 64
_LEARNING_RATE = 0.3
# Label noise floor: assume this fraction of labels is wrong, however well the model fits.
_LEAST_ERROR_RATE = 0.002
_NEWTON_STEPS, _SWEEPS, _TOLERANCE = 25, 40, 1e-3


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def holds[T: (np.ndarray, Column)](self, values: T) -> T:
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


type Rule = tuple[Condition, ...]
type Statistics = dict[str, np.ndarray]


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log-odds of label 1 are ``intercept`` plus the weights of all matching rules."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...] = ()

    def probability(self, statistics: Column) -> Column:
        """Build a Spark expression for the probability of label 1 from a struct of statistics."""
        terms = [lit(self.intercept)]
        for rule, weight in self.rules:
            matches = reduce(
                operator.and_,
                (
                    condition.holds(statistics[condition.statistic])
                    for condition in rule
                ),
            )
            terms.append(when(matches, weight).otherwise(0))
        return 1 / (1 + exp(-_balanced_sum(terms)))

    def to_json(self) -> str:
        return json.dumps({"intercept": self.intercept, "rules": self.rules})

    @classmethod
    def from_json(cls, text: str) -> "RuleEnsemble":
        payload = json.loads(text)
        rules = tuple(
            (tuple(map(Condition._make, rule)), weight)
            for rule, weight in payload["rules"]
        )
        return cls(payload["intercept"], rules)

    def __str__(self) -> str:
        lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.rules
        )
        return "\n".join([f"{self.intercept:+.2f}", *lines])


@dataclass(frozen=True)
class RuleLearner:
    """A trainer for rule ensembles. ``penalty`` is the L1 regularisation strength, relative to the residual noise."""

    trees: int = 60
    depth: int = 3
    smallest_leaf: int = 3
    penalty: float = 0.35
    seed: int = 0

    def fit(self, statistics: Statistics, labels: np.ndarray) -> RuleEnsemble:
        """Fit a model to 0/1 labels. With fewer than two classes, it always predicts the smoothed positive rate."""
        prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        if len(np.unique(labels)) < 2:
            return RuleEnsemble(prior)
        # Deduplicate rules that match the same rows, keeping the shortest.
        rules_by_mask = {
            np.packbits(_rule_mask(rule, statistics)).tobytes(): rule
            for rule in sorted(
                self._propose(statistics, labels, prior),
                key=lambda rule: (-len(rule), rule),
            )
        }
        rules = sorted(rules_by_mask.values(), key=lambda rule: (len(rule), rule))
        design = np.column_stack(
            [
                np.ones(len(labels), bool),
                *(_rule_mask(rule, statistics) for rule in rules),
            ]
        )
        # Penalise longer rules more heavily to favour interpretable ones.
        penalties = np.sqrt([0, *map(len, rules)]) * self.penalty
        intercept, *weights = _scaled_lasso(
            design.astype(float), labels, penalties, prior
        ).tolist()
        selected_rules = [
            (rule, weight)
            for rule, weight in zip(rules, weights, strict=True)
            if weight
        ]
        return RuleEnsemble(
            intercept, tuple(sorted(selected_rules, key=lambda pair: -abs(pair[1])))
        )

    def _propose(
        self, statistics: Statistics, labels: np.ndarray, prior: float
    ) -> set[Rule]:
        """Fit boosted trees, each on a random half of the statistics, and return all node paths as candidate rules."""
        rng = np.random.default_rng(self.seed)
        splitters = [_Splitter(name, values) for name, values in statistics.items()]
        log_odds = np.full(len(labels), prior)
        candidates: set[Rule] = set()
        for tree_index in range(self.trees):
            probability = _sigmoid(log_odds)
            residuals, hessian = labels - probability, probability * (1 - probability)
            tree_splitters = [
                splitters[i]
                for i in rng.permutation(len(splitters))[: len(splitters) // 2 + 1]
            ]
            nodes: list[tuple[Rule, np.ndarray]] = [((), np.arange(len(labels)))]
            for path, rows in nodes:
                node_splitters = (
                    tree_splitters if len(path) <= tree_index % self.depth else []
                )
                splits = [
                    splitter.best(rows, residuals, hessian, self.smallest_leaf)
                    for splitter in node_splitters
                ]
                if best_split := max(filter(None, splits), default=None):
                    for condition in (
                        best_split[1],
                        best_split[1]._replace(above=True),
                    ):
                        nodes.append(
                            (
                                (*path, condition),
                                rows[
                                    condition.holds(
                                        statistics[condition.statistic][rows]
                                    )
                                ],
                            )
                        )
                else:
                    log_odds[rows] += (
                        _LEARNING_RATE
                        * residuals[rows].sum()
                        / (hessian[rows].sum() + 1)
                    )
            candidates.update(_simplify_path(path) for path, _ in nodes[1:])
        return candidates


class _Splitter:
    """A split finder for one statistic. Quantile bins are finer in the tails, to isolate rare kinds of bad text."""

    def __init__(self, name: str, values: np.ndarray):
        self.name, self.values = name, values
        tail = 0.5 ** np.arange(6, 15, 0.5)
        quantiles = np.concatenate(
            [np.linspace(0, 1, _THRESHOLDS_PER_STATISTIC + 1), tail, 1 - tail]
        )
        uniform_edges = np.linspace(
            values.min(), values.max(), _THRESHOLDS_PER_STATISTIC + 1
        )
        self.bins = np.searchsorted(
            np.union1d(np.quantile(values, quantiles, method="lower"), uniform_edges),
            values,
        )

    def best(
        self,
        rows: np.ndarray,
        residuals: np.ndarray,
        hessian: np.ndarray,
        min_samples_leaf: int,
    ) -> tuple[float, Condition] | None:
        """Return the best split's gain and left-branch condition, with the threshold midway between adjacent values."""
        bins = self.bins[rows]
        count, cum_grad, cum_hess = (
            np.cumsum(np.bincount(bins, weights))
            for weights in (None, residuals[rows], hessian[rows])
        )
        gain = (
            cum_grad**2 / (cum_hess + 1)
            + (cum_grad[-1] - cum_grad) ** 2 / (cum_hess[-1] - cum_hess + 1)
            - cum_grad[-1] ** 2 / (cum_hess[-1] + 1)
        )
        gain[np.minimum(count, len(rows) - count) < min_samples_leaf] = 0
        if gain.max() <= 0:
            return None
        values = self.values[rows]
        is_left = bins <= gain.argmax()
        return gain.max(), Condition(
            self.name, False, float(values[is_left].max() + values[~is_left].min()) / 2
        )


def _simplify_path(path: Rule) -> Rule:
    """Keep only the last condition for each statistic and direction, since it is the tightest bound."""
    return tuple(
        sorted(
            {
                (condition.statistic, condition.above): condition for condition in path
            }.values()
        )
    )


def _rule_mask(rule: Rule, statistics: Statistics) -> np.ndarray:
    return np.logical_and.reduce(
        [condition.holds(statistics[condition.statistic]) for condition in rule]
    )


def _scaled_lasso(
    design: np.ndarray, labels: np.ndarray, penalties: np.ndarray, prior: float
) -> np.ndarray:
    """Scale the penalties by the residual norm and refit while it keeps decreasing (Sun and Zhang, 2012).

    Noisy labels therefore yield few rules, while clean labels allow rules for rare kinds of low-quality text.
    """
    weights = np.append(prior, np.zeros(len(penalties) - 1))
    noise = np.inf
    noise_floor = np.sqrt(_LEAST_ERROR_RATE * len(labels))
    while (
        new_noise := np.hypot(
            np.linalg.norm(labels - _sigmoid(design @ weights)), noise_floor
        )
    ) < 0.9 * noise:
        noise = new_noise
        weights = _lasso_logistic(design, labels, penalties * noise, weights)
    return weights


def _lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalties: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Minimise log loss plus ``penalties @ abs(weights)`` with proximal Newton steps solved by coordinate descent."""

    def objective(trial_weights: np.ndarray) -> float:
        return np.logaddexp(
            0, (1 - 2 * labels) * (design @ trial_weights)
        ).sum() + penalties @ np.abs(trial_weights)

    for _ in range(_NEWTON_STEPS):
        probability = _sigmoid(design @ weights)
        neg_gradient = design.T @ (labels - probability)
        active = np.flatnonzero((weights != 0) | (np.abs(neg_gradient) >= penalties))
        scaled = (
            design[:, active]
            * np.sqrt(np.maximum(probability * (1 - probability), 1e-6))[:, None]
        )
        step = np.zeros_like(weights)
        step[active] = (
            _descend(
                weights[active],
                neg_gradient[active],
                scaled.T @ scaled,
                penalties[active],
            )
            - weights[active]
        )
        while np.abs(step).max() > _TOLERANCE and objective(weights + step) > objective(
            weights
        ):
            step /= 2
        weights = weights + step
        if np.abs(step).max() <= _TOLERANCE:
            break
    return weights


def _descend(
    weights: np.ndarray,
    neg_gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    for _ in range(_SWEEPS):
        for i, row in enumerate(hessian):
            rho = neg_gradient[i] + row[i] * weights[i]
            new_weight = np.sign(rho) * max(abs(rho) - penalties[i], 0) / row[i]
            if new_weight != weights[i]:
                neg_gradient -= row * (new_weight - weights[i])
                weights[i] = new_weight
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum the terms as a balanced binary tree to keep the expression depth logarithmic."""
    middle = len(terms) // 2
    return (
        _balanced_sum(terms[:middle]) + _balanced_sum(terms[middle:])
        if middle
        else terms[0]
    )
