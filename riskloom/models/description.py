"""Feature importances of saved models, computed from their trees without refitting."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.models.forest import Forest
from riskloom.policy import DEPLOYED_VERSION

_GAINS_SCHEMA = """
    model_version string, feature_name string, feature_count bigint, tree_count bigint,
    split_count bigint, gain double"""


def _split_gains(forest: Forest) -> tuple[np.ndarray, np.ndarray]:
    """Return each split's feature index and gain: the cover-weighted sum of squared changes in node value."""
    feature = forest.nodes["feature"]
    cover = forest.nodes["cover"]
    value = forest.nodes["value"].copy()
    levels, nodes = [], forest.roots
    while len(nodes := nodes[feature[nodes] >= 0]):
        levels.append(nodes)
        nodes = forest.children[nodes].ravel()
    gain = np.zeros(len(feature))
    for splits in reversed(levels):
        left, right = forest.children[splits].T
        right_share = cover[right] / (cover[left] + cover[right])
        delta = value[right] - value[left]
        value[splits], gain[splits] = (
            value[left] + right_share * delta,
            cover[left] * right_share * delta**2,
        )
    return feature[feature >= 0], gain[feature >= 0]


def describe_models(
    saved_models: DataFrame, deployed_version: str = DEPLOYED_VERSION
) -> DataFrame:
    """Return the split count and normalized gain importance per model and feature, including unused features.

    Models are processed on the executors, so the registry is never collected to the driver.
    """

    def compute_gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for model in (
            batch[row : row + 1].to_pylist()[0]
            for batch in batches
            for row in range(len(batch))
        ):
            names = list(dict.fromkeys(model["feature_names"]))
            trees = model["trees_a"] + model["trees_b"]
            features, gains = _split_gains(Forest.from_records(trees, names))
            yield pa.record_batch(
                {
                    "model_version": pa.repeat(model["model_version"], len(names)),
                    "feature_name": pa.array(names, pa.string()),
                    "feature_count": np.full(len(names), len(model["feature_names"])),
                    "tree_count": np.full(len(names), len(trees)),
                    "split_count": np.bincount(features, minlength=len(names)),
                    "gain": np.bincount(features, gains, len(names)).astype(float),
                }
            )

    gains = saved_models.select(
        "model_version", "feature_names", "trees_a", "trees_b"
    ).mapInArrow(compute_gains, _GAINS_SCHEMA)
    model_window = Window.partitionBy("model_version")
    importances = gains.withColumn(
        "importance",
        F.coalesce(F.try_divide("gain", F.sum("gain").over(model_window)), F.lit(0.0)),
    )
    return importances.select(
        "model_version",
        "feature_name",
        (F.col("model_version") == deployed_version).alias("is_deployed"),
        F.col("feature_count").cast("int"),
        F.col("tree_count").cast("int"),
        "split_count",
        "importance",
        F.row_number()
        .over(model_window.orderBy(F.round("importance", 9).desc(), "feature_name"))
        .alias("importance_rank"),
    )
