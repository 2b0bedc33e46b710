"""Scoring and prediction explanations for a fitted stacked ensemble."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.values import double_literal, string_array_literal
from riskloom.models.forest import (
    Forest,
    contributions,
    feature_vector,
    predict_probability,
)
from riskloom.models.meta import MetaLearner
from riskloom.models.network import Network
from riskloom.schemas import REASON_COUNT, require_columns

PROBABILITY_A = "probability_a"
PROBABILITY_B = "probability_b"
PROBABILITY_NETWORK = "probability_network"

# Contributions equal to twelve decimal places are ties; smaller differences are floating-point noise.
_TIE_SCALE = "1e12D"


@dataclass(frozen=True)
class StackedModel:
    """Two forests and an optional network, combined by a meta-learner.

    ``calibration`` is an optional monotonic step function, given as (score lower bound, calibrated score) pairs.
    """

    features: tuple[str, ...]
    forest_a: Forest
    forest_b: Forest
    meta: MetaLearner
    network: Network | None = None
    calibration: tuple[tuple[float, float], ...] = ()

    def score(self, df: DataFrame) -> DataFrame:
        """Add each base learner's probability, ``stacked_score`` and the calibrated ``risk_score``."""
        require_columns(df, self.features, "the input to be scored")
        vector = feature_vector(self.features)
        scored = df.withColumns(
            {
                PROBABILITY_A: predict_probability(self.forest_a, vector),
                PROBABILITY_B: predict_probability(self.forest_b, vector),
            }
        )
        if self.network:
            scored = self.network.score(scored, PROBABILITY_NETWORK)
        stacked = scored.selectExpr("*", f"{self.meta.score} AS stacked_score")
        calibrated_expr = (
            _step_function_sql(self.calibration)
            if self.calibration
            else "stacked_score"
        )
        return stacked.selectExpr("*", f"{calibrated_expr} AS risk_score")

    def attribute(self, df: DataFrame) -> DataFrame:
        """Add ``effects``: each feature's Shapley contribution to the first forest's log-odds."""
        require_columns(df, self.features, "the input to be explained")
        return df.withColumn(
            "effects", contributions(self.forest_a, feature_vector(self.features))
        )

    def explain(self, df: DataFrame, top_n: int = REASON_COUNT) -> DataFrame:
        """Add ``reasons``: the ``top_n`` contributions by magnitude, with their direction. Ties break by feature name."""
        feature_effects = F.arrays_zip(
            F.expr(string_array_literal(self.features)).alias("name"),
            feature_vector(self.features).alias("value"),
            "effects",
        )
        reason_expr = f"""struct(
            -rint(abs(item.effects) * {_TIE_SCALE}) AS sort_key, item.name AS feature_name,
            item.value AS feature_value, abs(item.effects) AS contribution,
            IF(rint(item.effects * {_TIE_SCALE}) > 0, 'increases_risk', 'decreases_risk') AS direction)"""
        top_reasons_expr = f"slice(sort_array(transform(_described, item -> {reason_expr})), 1, {int(top_n)}) AS reasons"
        return (
            self.attribute(df)
            .withColumn("_described", feature_effects)
            .selectExpr(*df.columns, top_reasons_expr)
        )


def _step_function_sql(steps: tuple[tuple[float, float], ...]) -> str:
    """Build a SQL expression that evaluates a step function at ``stacked_score`` by binary search."""
    if len(steps) == 1:
        return double_literal(steps[0][1])
    mid = len(steps) // 2
    lower = _step_function_sql(steps[:mid])
    upper = _step_function_sql(steps[mid:])
    return f"IF(stacked_score < {double_literal(steps[mid][0])}, {lower}, {upper})"
