"""Model persistence: rows of a ``saved_models`` table, or versions in a registry directory."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace
from datetime import datetime, timezone
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.models.forest import Forest
from riskloom.models.meta import MetaLearner
from riskloom.models.network import Network
from riskloom.models.stacked import (
    PROBABILITY_A,
    PROBABILITY_B,
    PROBABILITY_NETWORK,
    StackedModel,
)
from riskloom.schemas import SAVED_MODELS
from riskloom.sources.files import read_json, read_report, write_json, write_report
from riskloom.sources.inputs import read_table


class UnknownModelError(LookupError):
    """No model is saved under the requested version."""


def model_from_table(saved_models: DataFrame, version: str) -> StackedModel:
    """Load a model version from its row in a ``saved_models`` table."""
    matches = (
        saved_models.where(F.col("model_version") == version).toArrow().to_pylist()
    )
    if not matches:
        raise UnknownModelError(f"there is no saved model of version {version!r}")
    row = matches[0]
    features = tuple(row["feature_names"])
    meta = MetaLearner(
        row["meta_intercept"],
        {PROBABILITY_A: row["meta_weight_a"], PROBABILITY_B: row["meta_weight_b"]},
    )
    return StackedModel(
        features,
        *(Forest.from_records(row[name], features) for name in ("trees_a", "trees_b")),
        meta,
    )


def load_model(
    spark: SparkSession, data_dir: str, version: str, model_dir: str | None = None
) -> StackedModel:
    """Load a model version from the registry at ``model_dir`` if given, else from the ``saved_models`` table."""
    if model_dir:
        return ModelRegistry(spark, model_dir).load(version)
    return model_from_table(read_table(spark, data_dir, "saved_models"), version)


def model_info(
    spark: SparkSession, data_dir: str, version: str, model_dir: str | None = None
) -> dict[str, Any]:
    """Return a model's ``version``, ``features``, ``feature_count``, ``learners`` and any other saved metadata."""
    if model_dir:
        return ModelRegistry(spark, model_dir).info(version)
    return _model_summary(load_model(spark, data_dir, version), version)


def _model_summary(model: StackedModel, version: str) -> dict[str, Any]:
    features = list(model.features)
    learners = list(model.meta.weights)
    return {
        "version": version,
        "feature_count": len(features),
        "features": features,
        "learners": learners,
    }


def new_version() -> str:
    """Generate a version name from the current UTC timestamp."""
    return f"{datetime.now(timezone.utc):%Y%m%d_%H%M%S}"


class ModelRegistry:
    """A directory of versioned models. Saving a version again supersedes it but retains the earlier artifacts.

    A model's forests are stored as one row in the ``saved_models`` schema. Its info file is written last
    and acts as the commit marker.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def save(
        self,
        model: StackedModel,
        version: str,
        metadata: Mapping[str, Any] | None = None,
    ) -> None:
        """Save all model components under one version and add ``metadata`` to its info file."""
        artifact = f"artifact-{uuid.uuid4().hex}"
        artifact_dir = f"{self._folder(version)}/{artifact}"
        row = {
            "model_version": version,
            "saved_at": datetime.now(timezone.utc).replace(tzinfo=None),
            "feature_names": model.features,
            "trees_a": model.forest_a.to_records(model.features),
            "trees_b": model.forest_b.to_records(model.features),
            "meta_intercept": model.meta.intercept,
            "meta_weight_a": model.meta.weights[PROBABILITY_A],
            "meta_weight_b": model.meta.weights[PROBABILITY_B],
        }
        schema = StructType.fromDDL(SAVED_MODELS)
        table = pa.Table.from_pylist([row], to_arrow_schema(schema))
        self.spark.createDataFrame(table, schema).write.parquet(
            f"{artifact_dir}/saved_models.parquet"
        )
        if model.network:
            write_json(
                self.spark, f"{artifact_dir}/network.json", asdict(model.network)
            )
        write_report(
            self.spark,
            self._folder(version),
            "model_info",
            {
                **(metadata or {}),
                **_model_summary(model, version),
                "artifact": artifact,
                "meta_weights": model.meta.weights,
                "calibration": model.calibration,
            },
        )

    def info(self, version: str) -> dict[str, Any]:
        """Return a version's metadata: features, learners, fill values, importances and settings."""
        try:
            return read_report(self.spark, self._folder(version), "model_info")
        except FileNotFoundError:
            raise UnknownModelError(
                f"there is no model of version {version!r} in {self.root}"
            ) from None

    def load(self, version: str) -> StackedModel:
        """Load the latest model saved under ``version``."""
        info = self.info(version)
        artifact_dir = f"{self._folder(version)}/{info['artifact']}"
        model = model_from_table(
            self.spark.read.parquet(f"{artifact_dir}/saved_models.parquet"), version
        )
        has_network = PROBABILITY_NETWORK in info["learners"]
        return replace(
            model,
            meta=MetaLearner(model.meta.intercept, info["meta_weights"]),
            network=(
                Network(**read_json(self.spark, f"{artifact_dir}/network.json"))
                if has_network
                else None
            ),
            calibration=tuple(map(tuple, info["calibration"])),
        )

    def save_forest(
        self, forest: Forest, features: Sequence[str], version: str
    ) -> None:
        """Save a standalone forest that is not part of a stacked model."""
        artifact = f"forest-{uuid.uuid4().hex}.json"
        write_json(
            self.spark,
            f"{self._folder(version)}/{artifact}",
            forest.to_records(features),
        )
        info = {"version": version, "artifact": artifact, "features": features}
        write_report(self.spark, self._folder(version), "model_info", info)

    def load_forest(self, version: str) -> tuple[Forest, list[str]]:
        """Load a forest saved by :meth:`save_forest`, along with its feature names."""
        info = self.info(version)
        trees = read_json(self.spark, f"{self._folder(version)}/{info['artifact']}")
        return Forest.from_records(trees, info["features"]), info["features"]

    def _folder(self, version: str) -> str:
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", version):
            raise ValueError(
                f"{version!r} can't name a model version; use letters, digits, '_', '-' and '.'"
            )
        return f"{self.root}/{version}"
