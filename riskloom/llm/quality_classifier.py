"""A fastText-style text classifier over averaged subword embeddings (Joulin et al., 2017).

Word unigrams, word bigrams and character n-grams are hashed to learned embeddings, which are mean-pooled per text
and fed to a softmax layer. Mean pooling can't detect repetition, so every word trigram that occurs more than
once in a text also contributes a single embedding shared by all repeated trigrams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import lengths_to_offsets, run_start_mask, segment_reduce
from riskloom.llm.examples import sample_examples, softmax
from riskloom.llm.frames import map_text_batches
from riskloom.llm.text import (
    Words,
    hash_char_ngrams,
    iter_chunk_slices,
    code_points,
    count_occurrences,
)

_REPEAT_BUCKET = 0


@dataclass(frozen=True)
class EmbeddingSettings:
    """Model and training hyperparameters. ``max_examples`` and ``example_bytes`` cap the labelled sample."""

    bucket_bits: int = 18
    dimensions: int = 8
    shortest_gram: int = 2
    longest_gram: int = 4
    updates: int = 12_000
    learning_rate: float = 0.2
    max_examples: int = 4000
    example_bytes: int = 16 << 20
    seed: int = 0

    def features(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each feature group's hash buckets, flattened across all texts, with per-text offsets."""
        words = Words(texts)
        for n in (1, 2):
            yield (words.grams(n) >> (64 - self.bucket_bits)).astype(
                np.uint32
            ), words.offsets
        repeat_offsets = lengths_to_offsets(
            segment_reduce(
                count_occurrences(words.grams(3), words.offsets) > 1, words.offsets
            )
        )
        yield np.full(repeat_offsets[-1], _REPEAT_BUCKET, np.uint32), repeat_offsets
        chars, offsets = code_points(texts, max(self.longest_gram - 1, 1))
        for buckets in hash_char_ngrams(
            chars, self.shortest_gram, self.longest_gram, self.bucket_bits
        ):
            yield buckets, offsets


def _iter_feature_bags(
    texts: pa.Array, settings: EmbeddingSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct feature buckets and their relative frequencies."""
    for rows in iter_chunk_slices(texts, 1 << 19):
        feature_groups = list(settings.features(texts[rows]))
        for i in range(rows.stop - rows.start):
            buckets = np.sort(
                np.concatenate(
                    [
                        values[offsets[i] : offsets[i + 1]]
                        for values, offsets in feature_groups
                    ]
                )
            )
            run_starts = np.flatnonzero(run_start_mask(buckets))
            yield buckets[run_starts], (
                np.diff(run_starts, append=len(buckets)) / len(buckets)
            ).astype(np.float32)


@dataclass(frozen=True)
class QualityClassifier:
    """A classifier with one embedding per hash bucket and a softmax layer mapping the mean embedding to ``classes``."""

    settings: EmbeddingSettings
    classes: tuple
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        settings: EmbeddingSettings = EmbeddingSettings(),
    ) -> QualityClassifier:
        """Train with stochastic gradient descent on the documents that match ``labels`` on ``doc_id``.

        Null labels and ids are dropped, duplicates count once, and a text with two labels is an example of both.
        """
        examples = sample_examples(
            docs,
            F.col(label_col),
            settings.max_examples,
            settings.example_bytes,
            labels,
        )
        bags = list(_iter_feature_bags(examples.texts, settings))
        num_classes = len(examples.classes)
        rng = np.random.default_rng(settings.seed)
        embeddings = np.zeros(
            (1 << settings.bucket_bits, settings.dimensions), np.float32
        )
        output = rng.normal(
            0, settings.dimensions**-0.5, (settings.dimensions, num_classes)
        ).astype(np.float32)
        bias = np.zeros(num_classes, np.float32)
        if num_classes < 2:
            return cls(settings, examples.classes, embeddings, output, bias)

        epochs = [
            rng.permutation(len(bags)) for _ in range(-(-settings.updates // len(bags)))
        ]
        for step, example_index in enumerate(
            np.concatenate(epochs)[: settings.updates]
        ):
            buckets, weights = bags[example_index]
            vectors = embeddings.take(buckets, axis=0)
            mean = weights @ vectors
            error = softmax(mean @ output + bias)
            error[examples.targets[example_index]] -= 1
            error *= settings.learning_rate * (1 - step / settings.updates)
            # Normalise the update so the mean embedding moves equally far regardless of the number of features.
            embeddings[buckets] = vectors - np.outer(
                weights / (weights @ weights), output @ error
            )
            output -= np.outer(mean, error)
            bias -= error

        # Sampling balances the classes, so correct the bias to restore the true class priors.
        sample_counts = np.maximum(
            np.bincount(examples.targets, minlength=num_classes), 1
        )
        return cls(
            settings,
            examples.classes,
            embeddings,
            output,
            bias + np.log(examples.class_rows / sample_counts),
        )

    def score(self, docs: DataFrame, positive_class=1) -> DataFrame:
        """Add a ``score`` column with the probability of ``positive_class``, based only on each row's full text.

        Null and empty texts are scored as blank text. If training saw only one class, all scores are 1 or 0;
        if it saw none, they are 0.5. Executors receive one weight per bucket and class, and no shuffle is needed.
        """
        if positive_class not in self.classes:
            return docs.withColumn("score", F.lit(0.0 if self.classes else 0.5))
        settings = self.settings
        positive_index = self.classes.index(positive_class)
        # The output layer is linear, so it can be applied before averaging. Logits are relative to the first class.
        logit_tables = (
            self.embeddings @ (self.output[:, 1:] - self.output[:, :1])
        ).T.copy()
        bias = self.bias

        def score_batch(texts: pa.Array) -> dict:
            logit_sums = np.zeros((len(texts), len(bias)))
            feature_counts = np.zeros(len(texts))
            for buckets, offsets in settings.features(texts):
                feature_counts += np.diff(offsets)
                for class_index, table in enumerate(logit_tables, 1):
                    logit_sums[:, class_index] += segment_reduce(
                        table.take(buckets), offsets
                    )
            return {
                "score": softmax(logit_sums / feature_counts[:, None] + bias)[
                    :, positive_index
                ]
            }

        return map_text_batches(docs, score_batch, "score double")
