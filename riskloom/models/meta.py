"""The logistic regression that combines the base learners' probabilities."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.values import double_literal

_MAX_PASSES = 100
_CONVERGED_STEP = 1e-6


@dataclass(frozen=True)
class MetaLearner:
    """A fitted logistic regression: an intercept and weights keyed by input column name."""

    intercept: float
    weights: dict[str, float]

    @property
    def score(self) -> str:
        """SQL expression for the combined probability."""
        terms = (
            f"{double_literal(weight)} * {name}"
            for name, weight in self.weights.items()
        )
        return (
            f"1 / (1 + exp(-({double_literal(self.intercept)} + {' + '.join(terms)})))"
        )


def fit_meta_learner(
    df: DataFrame, input_cols: Sequence[str], l2: float = 1.0
) -> tuple[MetaLearner, float]:
    """Minimize the summed log loss plus ``l2 / 2`` times the squared weights; return the model and mean log loss.

    With so few coefficients, Newton's method converges in a few iterations. Each iteration computes the
    loss, gradient and Hessian in a single aggregation. The step is halved if the objective increases.
    """
    terms = ["1D", *input_cols]
    penalty = np.diag([0.0, *[l2] * len(input_cols)])
    margin = " + ".join(
        f"coefficients[{index}] * {term}" for index, term in enumerate(terms)
    )
    aggregates = [
        "count(*)",
        "sum(label)",
        "sum(greatest(margin, 0D) + log1p(exp(-abs(margin))) - label * margin)",
        *(f"sum((p - label) * {term})" for term in terms),
        *(
            f"sum(p * (1 - p) * {term_i} * {term_j})"
            for term_i in terms
            for term_j in terms
        ),
    ]
    coefficients = np.zeros(len(terms))
    step = np.zeros(len(terms))
    best_objective = np.inf
    for _ in range(_MAX_PASSES):
        candidate = coefficients - step
        scored = df.withColumn("coefficients", F.lit(candidate.tolist())).selectExpr(
            *input_cols,
            "double(is_default) AS label",
            f"{margin} AS margin",
            f"1 / (1 + exp(-({margin}))) AS p",
        )
        row_count, default_count, loss, *sums = scored.selectExpr(*aggregates).first()
        if not row_count or default_count in (0, row_count):
            raise ValueError("the meta-learner needs both defaults and non-defaults")
        objective = loss + candidate @ penalty @ candidate / 2
        if objective > best_objective * (1 + 1e-10):
            step = step / 2
            continue
        gradient = np.array(sums[: len(terms)])
        hessian = np.reshape(sums[len(terms) :], penalty.shape)
        coefficients = candidate
        best_objective = objective
        step = np.linalg.solve(hessian + penalty, gradient + penalty @ candidate)
        if np.abs(step).max() < _CONVERGED_STEP:
            intercept, *weights = (candidate - step).tolist()
            return (
                MetaLearner(intercept, dict(zip(input_cols, weights))),
                float(loss - gradient @ step) / row_count,
            )
    raise RuntimeError(f"the meta-learner did not converge within {_MAX_PASSES} passes")
