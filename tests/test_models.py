"""Test the learners on small synthetic problems with known solutions."""

from __future__ import annotations

import math
import random
from dataclasses import replace
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from riskloom.models.forest import Forest
from riskloom.models.meta import fit_meta_learner
from riskloom.models.network import NetworkLearner
from riskloom.models.training_set import SHARD_ROWS, TrainingSet
from tests import awkward
from tests.compare import auc

FEATURES = ["x", "y", "noise", "constant", "absent"]


def make_xor_dataset(spark, start: int, end: int):
    """Build a dataset whose label depends on whether x and y share a sign, so neither is predictive alone."""
    uniform_sql = "hash(id, '{}') / 2147483648D"
    df = spark.range(start, end).selectExpr(
        "id", *(f"{uniform_sql.format(name)} AS {name}" for name in ("x", "y", "noise"))
    )
    return df.selectExpr(
        "string(id) AS customer_id",
        "date_add(DATE '2023-01-01', int(id % 50)) AS event_date",
        f"(x * y > 0) != ({uniform_sql.format('flip')} > 0.9) AS is_default",
        "x",
        "y",
        "IF(id % 9 = 0, NULL, noise) AS noise",
        "1D AS constant",
        "double(NULL) AS absent",
    )


def as_arrays(df):
    pdf = df.toPandas()
    return pdf[FEATURES].to_numpy(float), pdf["is_default"].to_numpy(float)


@pytest.fixture(scope="module")
def training(spark) -> TrainingSet:
    return TrainingSet.prepare(make_xor_dataset(spark, 0, 8000), FEATURES).with_folds(5)


def expected_value(tree, row, coalition, node_index=0) -> float:
    node = tree[node_index]
    if node["feature"] is None:
        return node["leaf_value"]
    children = node["left_node"], node["right_node"]
    if node["feature"] not in coalition:
        weighted = (
            tree[child]["cover"] * expected_value(tree, row, coalition, child)
            for child in children
        )
        return sum(weighted) / node["cover"]
    value = row[node["feature"]]
    goes_left = (
        value < node["threshold"] if math.isfinite(value) else node["missing_left"]
    )
    return expected_value(tree, row, coalition, children[0 if goes_left else 1])


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.integers(),
    st.lists(
        st.sampled_from([-1, 0, 1, 1.5, 3, math.nan, math.inf, -math.inf]),
        min_size=5,
        max_size=5,
    ),
)
def test_margins_and_shapley_values_match_brute_force(seed, values):
    rng = random.Random(seed)
    row = dict(zip(FEATURES, values))
    trees = [awkward.random_tree(rng, FEATURES, depth) for depth in (0, 3, 6)]
    coalitions = [
        frozenset(c) for size in range(6) for c in combinations(FEATURES, size)
    ]
    payoffs = {
        c: sum(expected_value(tree, row, c) for tree in trees) for c in coalitions
    }
    shapley_values = [
        sum(
            (payoffs[c | {name}] - payoffs[c]) / (5 * math.comb(4, len(c)))
            for c in coalitions
            if name not in c
        )
        for name in FEATURES
    ]
    forest = Forest.from_records(trees, FEATURES)
    matrix = np.array([values], float)
    assert forest.margin(matrix)[0] == pytest.approx(payoffs[frozenset(FEATURES)])
    assert forest.contributions(matrix)[0] == pytest.approx(shapley_values, abs=1e-12)
    assert forest.to_records(FEATURES) == trees


def relabel(training: TrainingSet, **column_exprs: str) -> TrainingSet:
    df = training.rows
    for name, sql in column_exprs.items():
        df = df.withColumn(name, F.expr(sql))
    return replace(training, rows=df)


def test_network_learns_across_shards_and_enforces_epoch_limit(
    spark, training, configure
):
    configure({SHARD_ROWS: "4000"})
    (network,) = NetworkLearner(passes=5, learning_rate=0.003).fit(training, [4])
    scored_pdf = network.score(
        make_xor_dataset(spark, 8000, 10_000), "score"
    ).toPandas()
    assert network.passes == 5 and auc(scored_pdf.is_default, scored_pdf.score) > 0.93
    with pytest.raises(ValueError, match="passes must be"):
        NetworkLearner(passes=101)


def test_folds_are_stratified_and_contiguous_across_slices(training, at_scale):
    rows = (
        replace(training, rows=training.rows.drop("fold")).with_folds(5).rows.collect()
    )
    for label in (True, False):
        ordered = sorted(
            (row.event_date, row.customer_id, row.fold)
            for row in rows
            if row.is_default == label
        )
        assert [fold for *_, fold in ordered] == [
            5 * position // len(ordered) for position in range(len(ordered))
        ]


@pytest.mark.parametrize(
    "signal", ["(x * y + 1) / 2", "double(is_default)"], ids=["noisy", "separable"]
)
def test_meta_learner_minimises_regularised_loss(training, signal):
    df = training.rows.selectExpr("is_default", f"{signal} AS a", "(x + 1) / 2 AS b")
    meta_model, loss = fit_meta_learner(df, ["a", "b"])
    pdf = df.selectExpr("*", f"{meta_model.score} AS p").toPandas()
    error = pdf.p - pdf.is_default
    gradient = [
        error.sum(),
        *(
            (error * pdf[name]).sum() + weight
            for name, weight in meta_model.weights.items()
        ),
    ]
    assert gradient == pytest.approx([0, 0, 0], abs=1e-7)
    assert loss == pytest.approx(-np.log(1 - error.abs()).mean(), rel=1e-9)


def test_meta_learner_requires_both_classes(training):
    with pytest.raises(ValueError, match="both"):
        fit_meta_learner(training.rows.where("is_default"), ["x"])
