"""The feed-forward base learner, trained with parameter averaging after every epoch (McDonald et al., 2010).

Each shard runs one epoch of mini-batch Adam, starting from the shared weights, and Spark averages the
resulting weights. All folds are trained together in each epoch. MLlib's multilayer perceptron exposes neither
an epoch count nor intermediate models, which are needed for an epoch limit and early stopping.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.values import double_literal, finite_or_null
from riskloom.models.forest import feature_vector, logistic, to_matrix
from riskloom.models.training_set import TrainingSet, train_fold_filter
from riskloom.policy import SEED

MAX_EPOCHS = 100
_MOMENTUM_DECAY, _VARIANCE_DECAY = 0.9, 0.999


def _layer_views(sizes: Sequence[int], weights: np.ndarray) -> list[np.ndarray]:
    """Split a flat weight vector into one matrix view per layer, with the bias in the last row."""
    shapes = [(fan_in + 1, fan_out) for fan_in, fan_out in pairwise(sizes)]
    parts = np.split(weights, np.cumsum([math.prod(shape) for shape in shapes]))
    return [part.reshape(shape) for part, shape in zip(parts, shapes)]


@dataclass(frozen=True)
class Network:
    """A ReLU network trained for ``passes`` epochs, with its input imputation and scaling parameters."""

    sizes: Sequence[int]
    weights: Sequence[float]
    fills: dict[str, float]
    means: Sequence[float]
    deviations: Sequence[float]
    passes: int = 0

    def inputs(self, matrix: np.ndarray) -> np.ndarray:
        """Impute and standardize features. ``asinh`` compresses large amounts and leaves ratios nearly unchanged."""
        imputed = np.where(np.isfinite(matrix), matrix, list(self.fills.values()))
        return (np.arcsinh(imputed) - self.means) / self.deviations

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted probability of default as ``output_col``."""
        *hidden, output = _layer_views(self.sizes, np.array(self.weights))

        @F.arrow_udf("double")
        def network_probability(vectors: pa.Array) -> pa.Array:
            activations = self.inputs(to_matrix(vectors))
            for layer in hidden:
                activations = np.maximum(activations @ layer[:-1] + layer[-1], 0)
            return pa.array(logistic(activations @ output[:-1, 0] + output[-1, 0]))

        return df.withColumn(
            output_col, network_probability(feature_vector(list(self.fills)))
        )


@dataclass(frozen=True)
class NetworkLearner:
    """Network trainer and its hyperparameters. Runs exactly ``passes`` epochs unless stopped early."""

    hidden_layers: Sequence[int] = (128, 64, 32)
    passes: int = 12
    learning_rate: float = 0.001
    batch_rows: int = 128
    dropout: float = 0.3
    seed: int = SEED

    def __post_init__(self):
        if not (
            1 <= self.passes <= MAX_EPOCHS
            and 0 <= self.dropout < 1
            and self.batch_rows > 0
        ):
            raise ValueError(
                f"passes must be 1 to {MAX_EPOCHS}, dropout below 1 and batches not empty: {self}"
            )

    def fit(
        self, training: TrainingSet, holdout_folds: Sequence[int] = (-1,)
    ) -> list[Network]:
        """Fit one network per holdout fold, excluding it from imputation, scaling and training; -1 uses all rows."""
        *_, networks = self._train(training, holdout_folds)
        return networks

    def fit_until_stalled(
        self, training: TrainingSet, validation: DataFrame, patience: int = 10
    ) -> tuple[Network, list[float | None]]:
        """Fit with early stopping; return the best network and the validation log loss of every epoch.

        Training stops ``patience`` epochs after the earliest minimum, or after epoch 1 + ``patience`` if validation is empty.
        """
        best, losses = None, []
        loss_expr = "avg(-ln(greatest(IF(is_default, _score, 1 - _score), 1e-300D)))"
        for (network,) in self._train(training, (-1,)):
            losses.append(
                network.score(validation, "_score").selectExpr(loss_expr).first()[0]
            )
            if best is None or (
                losses[-1] is not None and losses[-1] < losses[best.passes - 1]
            ):
                best = network
            if network.passes >= best.passes + patience:
                break
        return best, losses

    def _train(
        self, training: TrainingSet, holdout_folds: Sequence[int]
    ) -> Iterator[list[Network]]:
        networks = [
            self._untrained(training, *args)
            for args in zip(holdout_folds, training.fills_without(holdout_folds))
        ]
        columns = (
            feature_vector(training.features).alias("features"),
            "is_default",
            training.fold.alias("fold"),
        )
        shards = training.sharded().select(*columns).persist()
        parallelism = shards.sparkSession.sparkContext.defaultParallelism
        num_groups = min(len(networks), max(1, parallelism // training.shard_count))
        try:
            for _ in range(self.passes):
                networks = self._pass(shards, networks, holdout_folds, num_groups)
                yield networks
        finally:
            shards.unpersist()

    def _untrained(
        self, training: TrainingSet, fold: int, fills: dict[str, float]
    ) -> Network:
        inputs = ", ".join(
            f"asinh(coalesce({finite_or_null(name)}, {double_literal(fill)}))"
            for name, fill in fills.items()
        )
        values = training.rows.filter(train_fold_filter(fold)).selectExpr(
            f"posexplode(array({inputs}))"
        )
        moments = sorted(
            values.groupBy("pos").agg(F.avg("col"), F.stddev_pop("col")).collect()
        )
        _, means, stddevs = zip(*(moments or [(0, 0.0, 1.0)] * len(fills)))
        sizes = (len(fills), *self.hidden_layers, 1)
        rng = np.random.default_rng(self.seed)
        layers = [
            np.append(
                rng.normal(0, math.sqrt(2 / fan_in), fan_in * fan_out),
                np.zeros(fan_out),
            )
            for fan_in, fan_out in pairwise(sizes)
        ]
        scales = [stddev if stddev > 1e-12 else 1.0 for stddev in stddevs]
        return Network(sizes, np.concatenate(layers).tolist(), fills, means, scales)

    def _pass(
        self,
        shards: DataFrame,
        networks: Sequence[Network],
        holdout_folds: Sequence[int],
        num_groups: int,
    ) -> list[Network]:
        """Train the networks for one epoch in ``num_groups`` round-robin groups, with one task per group and shard."""

        def train_partition(
            group: int, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            if not (shard_batches := list(batches)):
                return
            shard = pa.concat_batches(shard_batches)
            matrix = to_matrix(shard["features"])
            labels = shard["is_default"].to_numpy(zero_copy_only=False)
            for index, (network, fold) in list(enumerate(zip(networks, holdout_folds)))[
                group::num_groups
            ]:
                if (train_mask := shard["fold"].to_numpy() != fold).any():
                    weights = self._descend(
                        network, matrix[train_mask], labels[train_mask]
                    )
                    constant_cols = {
                        "network": np.full(len(weights), index),
                        "n": np.full(len(weights), train_mask.sum()),
                    }
                    yield pa.record_batch(
                        {
                            **constant_cols,
                            "place": np.arange(len(weights)),
                            "weight": weights,
                        }
                    )

        schema = "network bigint, n bigint, place bigint, weight double"
        shard_weights = reduce(
            DataFrame.union,
            (
                shards.mapInArrow(partial(train_partition, group), schema)
                for group in range(num_groups)
            ),
        )
        averaged = (
            shard_weights.groupBy("network", "place")
            .agg(F.expr("sum(n * weight) / sum(n)"))
            .toArrow()
        )
        weights = np.array([network.weights for network in networks])
        weights[averaged[0].to_numpy(), averaged[1].to_numpy()] = averaged[2].to_numpy()
        return [
            replace(old, weights=new.tolist(), passes=old.passes + 1)
            for old, new in zip(networks, weights)
        ]

    def _descend(
        self, network: Network, matrix: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Run one epoch of Adam over a shard's rows in random order and return the updated weights."""
        inputs = network.inputs(matrix).astype(np.float32)
        rng = np.random.default_rng([self.seed, network.passes])
        weights = np.array(network.weights, np.float32)
        grad, momentum, variance = np.zeros((3, len(weights)), np.float32)
        layers = _layer_views(network.sizes, weights)
        layer_grads = _layer_views(network.sizes, grad)
        batches = np.array_split(
            rng.permutation(len(labels)), -(-len(labels) // self.batch_rows)
        )
        for step, batch_indices in enumerate(batches, 1):
            activations = [inputs[batch_indices]]
            for layer in layers[:-1]:
                hidden = np.maximum(activations[-1] @ layer[:-1] + layer[-1], 0)
                activations.append(
                    hidden
                    * (rng.random(hidden.shape, np.float32) >= self.dropout)
                    / (1 - self.dropout)
                )
            margin = (activations[-1] @ layers[-1][:-1] + layers[-1][-1]).astype(float)
            error = (
                (logistic(margin) - labels[batch_indices, None]) / len(batch_indices)
            ).astype(np.float32)
            for layer, layer_grad, layer_input in zip(
                layers[::-1], layer_grads[::-1], activations[::-1]
            ):
                layer_grad[:-1], layer_grad[-1] = layer_input.T @ error, error.sum(
                    axis=0
                )
                if layer is not layers[0]:
                    error = (
                        error @ layer[:-1].T * (layer_input > 0) / (1 - self.dropout)
                    )
            momentum += (1 - _MOMENTUM_DECAY) * (grad - momentum)
            variance += (1 - _VARIANCE_DECAY) * (grad * grad - variance)
            step_size = (
                self.learning_rate
                * math.sqrt(1 - _VARIANCE_DECAY**step)
                / (1 - _MOMENTUM_DECAY**step)
            )
            weights -= step_size * momentum / (np.sqrt(variance) + 1e-8)
        return weights.astype(float)
