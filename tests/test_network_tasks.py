"""Check that per-fold networks train in parallel when there are fewer shards than task slots."""

from __future__ import annotations

from riskloom.models.network import NetworkLearner
from riskloom.models.training_set import SHARD_ROWS, TrainingSet
from tests.costs import counting_costs
from tests.test_models import FEATURES, make_xor_dataset


def test_folds_train_in_parallel_and_match_single_fold_training(spark, configure):
    training = TrainingSet.prepare(
        make_xor_dataset(spark, 0, 600), FEATURES
    ).with_folds(3)
    learner = NetworkLearner(hidden_layers=(4,), passes=2)
    configure({SHARD_ROWS: "300"})
    epochs = learner._train(training, [0, 1, 2])
    next(epochs)
    with counting_costs(spark) as costs:
        (fold_networks,) = epochs
    assert costs.widest_stage >= 2 * min(3, spark.sparkContext.defaultParallelism // 2)
    assert learner.fit(training, [1]) == fold_networks[1:2]
