"""Tests that imputation values are computed without leaking data from the held-out fold."""

from __future__ import annotations

import pytest
from riskloom.models.training_set import TrainingSet, train_fold_filter
from riskloom.store.gaps import compute_fill_values
from tests.costs import counting_costs

FEATURES = ["spread", "tied", "rare", "absent"]


def make_training_folds(spark, fill_strategy: str) -> TrainingSet:
    df = spark.range(101).selectExpr(
        "id AS customer_id",
        "DATE '2023-01-01' AS event_date",
        "id % 4 = 0 AS is_default",
        "IF(id % 7 = 0, NULL, id * id / 4) AS spread",
        "id DIV 40 AS tied",
        "IF(id < 2, id + 5, NULL) AS rare",
        "double(NULL) AS absent",
    )
    return TrainingSet.prepare(df, FEATURES, fill_strategy).with_folds(3)


@pytest.mark.parametrize("missing", ["median", "mean"])
def test_fill_values_exclude_held_out_fold(spark, missing):
    training_set = make_training_folds(spark, missing)
    folds = [2, -1, 0]
    expected = [
        compute_fill_values(
            training_set.rows.filter(train_fold_filter(fold)), FEATURES, missing
        )
        for fold in folds
    ]
    assert training_set.fills_without(folds) == [
        {name: value or 0.0 for name, value in fill_values.items()}
        for fill_values in expected
    ]


def test_medians_for_all_folds_shuffle_same_row_count_as_single_fold(spark):
    training_set = make_training_folds(spark, "median")
    with counting_costs(spark) as single_fold_costs:
        training_set.fills_without([0])
    with counting_costs(spark) as all_folds_costs:
        training_set.fills_without([0, 1, 2])
    assert all_folds_costs.shuffled_rows == single_fold_costs.shuffled_rows


@pytest.mark.parametrize("missing", ["median", "mean"])
def test_fill_values_computed_with_ranks_match_standalone_values(spark, missing):
    training_set = make_training_folds(spark, missing)
    folds = [2, -1, 0]
    assert training_set.ranks_and_fills(folds)[1] == training_set.fills_without(folds)
