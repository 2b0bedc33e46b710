"""Save and load fitted classifiers so that later batches of a corpus are scored with the same model.

Each model is serialized to a single JSON file of settings and arrays. Loading never executes code from the file.
"""

from __future__ import annotations

import base64
import io
from dataclasses import fields, is_dataclass
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from riskloom.llm.language_id import KernelSettings, LanguageIdentifier
from riskloom.llm.quality_classifier import EmbeddingSettings, QualityClassifier
from riskloom.llm.secret_scan import RandomnessModel
from riskloom.sources import files

Model = LanguageIdentifier | QualityClassifier | RandomnessModel

_SERIALIZABLE_CLASSES = {
    cls.__name__: cls
    for cls in (
        LanguageIdentifier,
        KernelSettings,
        QualityClassifier,
        EmbeddingSettings,
        RandomnessModel,
    )
}


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Atomically write the model to a new file. An existing file is never overwritten."""
    files.write_json(spark, path, _encode(model))


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model written by :func:`save_model`. Its predictions are identical to the original's."""
    return _decode(files.read_json(spark, path))


def _encode(value: Any) -> Any:
    if is_dataclass(value):
        encoded_fields = {
            field.name: _encode(getattr(value, field.name)) for field in fields(value)
        }
        return {"kind": type(value).__name__, "parts": encoded_fields}
    if isinstance(value, np.ndarray):
        buffer = io.BytesIO()
        np.save(buffer, value, allow_pickle=False)
        return {"array": base64.b64encode(buffer.getvalue()).decode()}
    return value


def _decode(value: Any) -> Any:
    match value:
        case {"kind": class_name, "parts": encoded_fields} if (
            class_name in _SERIALIZABLE_CLASSES
        ):
            return _SERIALIZABLE_CLASSES[class_name](
                **{name: _decode(item) for name, item in encoded_fields.items()}
            )
        case {"array": data}:
            return np.load(io.BytesIO(base64.b64decode(data)), allow_pickle=False)
        case dict():
            raise ValueError("the file holds no model of a known kind")
        case list():
            return tuple(value)
    return value
