"""Size-limited stratified sampling of labelled texts for classifier training."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.frames import text_column, uniform_hash

MAX_CLASSES = 1000


@dataclass(frozen=True)
class LabelledExamples:
    """Sampled texts, their indices into ``classes``, and the row count of each class in the full table."""

    texts: pa.Array
    targets: np.ndarray
    classes: tuple
    class_rows: np.ndarray


def sample_examples(
    docs: DataFrame,
    label: Column,
    max_examples: int,
    byte_budget: int,
    labels: DataFrame | None = None,
) -> LabelledExamples:
    """Sample up to ``max_examples`` distinct, untruncated texts with an expected total size within ``byte_budget``.

    ``label`` is read from ``docs``, or from ``labels`` joined on ``doc_id``; unlabelled rows are dropped.
    Both limits are split evenly across classes, so that rare classes are represented. Sampling is based on a
    hash of the text, which makes it independent of ids, row order and partitioning.
    """
    text = text_column()
    sampling_columns = [
        text.alias("text"),
        F.octet_length(text).alias("bytes"),
        uniform_hash(text).alias("draw"),
    ]
    if labels is None:
        labelled_docs = docs.select(*sampling_columns, label.alias("label"))
    else:
        labelled_docs = docs.select("doc_id", *sampling_columns).join(
            labels.select("doc_id", label.alias("label")).distinct(), "doc_id"
        )
    labelled_docs = labelled_docs.filter(F.col("label").isNotNull())

    class_stats_df = labelled_docs.groupBy("label").agg(
        F.count("*"), F.approx_count_distinct("draw"), F.avg("bytes"), F.min("draw")
    )
    class_stats = sorted(class_stats_df.limit(MAX_CLASSES + 1).collect())
    if len(class_stats) > MAX_CLASSES:
        raise ValueError(f"the labels have more than {MAX_CLASSES} different values")
    if not class_stats:
        return LabelledExamples(
            pa.array([], pa.string()), np.zeros(0, np.int64), (), np.zeros(0)
        )

    sampling_rates = []
    for class_label, _, distinct_count, mean_bytes, min_hash in class_stats:
        quota = min(max_examples, byte_budget / max(mean_bytes, 1.0)) / len(class_stats)
        sampling_rates += [
            F.lit(class_label),
            F.lit(max(quota / max(distinct_count, 1), min_hash)),
        ]
    # The first filter doesn't depend on the label, so it is pushed down before texts are shuffled for the join.
    candidates = labelled_docs.filter(
        F.col("draw") <= F.array_max(F.array(*sampling_rates[1::2]))
    )
    candidates = candidates.filter(
        F.col("draw") <= F.create_map(*sampling_rates)[F.col("label")]
    )
    sort_key = F.col("draw") / F.create_map(*sampling_rates)[F.col("label")]
    deduplicated = candidates.select(sort_key.alias("turn"), "label", "text").distinct()
    sample = deduplicated.orderBy("turn", "label").limit(max_examples).toArrow()

    label_to_index = {row[0]: index for index, row in enumerate(class_stats)}
    targets = np.array(
        [label_to_index[class_label] for class_label in sample["label"].to_pylist()],
        np.int64,
    )
    return LabelledExamples(
        sample["text"].combine_chunks(),
        targets,
        tuple(label_to_index),
        np.array([row[1] for row in class_stats]),
    )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
