"""Language identification with a string kernel (Ionescu, Popescu and Cahill, 2014).

The blended-spectrum presence kernel counts the distinct character n-grams, up to a maximum length, shared
by two passages, normalized so that self-similarity is 1. One-vs-rest kernel ridge regression is fitted
in the span of a sample of landmark passages (the Nystroem approximation).
A sufficiently long text contains nearly every n-gram, so texts are scored per passage.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import lengths_to_offsets, concat_ranges, segment_reduce
from riskloom.llm.examples import sample_examples, softmax
from riskloom.llm.frames import map_text_batches, temp_column_name
from riskloom.llm.text import hash_char_ngrams, code_points

UNDETERMINED = "und"
_PASSAGES_PER_MATMUL = 16
_LOGIT_SCALE = 6.0
_MAX_EXACT_FLOAT32_INT = 1 << 24


@dataclass(frozen=True)
class KernelSettings:
    """Kernel and regression hyperparameters. ``max_examples`` and ``example_bytes`` cap the training sample."""

    longest_gram: int = 4
    bucket_bits: int = 16
    passage_characters: int = 2048
    landmarks_per_language: int = 64
    max_landmarks: int = 1024
    ridge: float = 0.1
    max_examples: int = 2000
    example_bytes: int = 8 << 20
    seed: int = 0


class _Passages:
    """Lowercased texts split into evenly sized passages, with all but letters and marks replaced by spaces."""

    def __init__(self, texts: pa.Array, settings: KernelSettings):
        chars, text_offsets = code_points(texts, max(settings.longest_gram - 1, 1))
        alphabet = np.flatnonzero(np.bincount(chars))
        char_map = np.full(alphabet[-1] + 1, ord(" "), np.uint32)
        is_letter = np.zeros(alphabet[-1] + 1, bool)
        for code_point in alphabet.tolist():
            if (category := unicodedata.category(chr(code_point))[0]) in "LM":
                char_map[code_point], is_letter[code_point] = (
                    ord(chr(code_point).lower()[0]),
                    category == "L",
                )

        lengths = np.diff(text_offsets)
        counts = -(-lengths // settings.passage_characters)
        self.offsets = lengths_to_offsets(counts)
        self.owners = np.repeat(np.arange(len(texts)), counts)
        passage_indices = concat_ranges(np.zeros_like(counts), counts)
        starts = (
            text_offsets[self.owners]
            + passage_indices * lengths[self.owners] // counts[self.owners]
        )
        self._bounds = np.append(starts, len(chars))
        self._points = char_map.take(chars)
        self._settings = settings
        self.letters = segment_reduce(is_letter.take(chars), self._bounds)

    def presence(self, start: int, stop: int) -> np.ndarray:
        """Return one row per passage in ``[start, stop)``, flagging the hash buckets of the n-grams starting in it."""
        max_n = self._settings.longest_gram
        bits = self._settings.bucket_bits
        bounds = self._bounds[start : stop + 1]
        row_offsets = np.repeat(np.arange(len(bounds) - 1) << bits, np.diff(bounds))
        matrix = np.zeros((len(bounds) - 1) << bits, bool)
        for buckets in hash_char_ngrams(
            self._points[bounds[0] : bounds[-1] + max_n], 1, max_n, bits
        ):
            matrix[row_offsets + buckets[: len(row_offsets)]] = True
        return matrix.reshape(-1, 1 << bits)

    def products(
        self, columns: np.ndarray, weights: np.ndarray, rows: int = _PASSAGES_PER_MATMUL
    ) -> np.ndarray:
        """Multiply each L2-normalized presence vector by ``weights``, whose rows correspond to ``columns``."""

        def iter_batches() -> Iterator[np.ndarray]:
            for start in range(0, len(self.owners), rows):
                presence = self.presence(start, start + rows)
                norms = np.sqrt([np.count_nonzero(row) for row in presence])
                yield presence.take(columns, axis=1).astype(
                    np.float32
                ) @ weights / norms[:, None]

        return np.concatenate(list(iter_batches()))


@dataclass(frozen=True)
class LanguageIdentifier:
    """Primal-form model with integer ``weights``, quantized in units of ``step``, for the buckets in ``columns``.

    Integer sums are exact, so predictions don't depend on batching or on the CPU.
    """

    settings: KernelSettings
    languages: tuple[str, ...]
    columns: np.ndarray
    weights: np.ndarray
    step: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        label_col: str = "lang",
        settings: KernelSettings = KernelSettings(),
    ) -> LanguageIdentifier:
        """Fit a model to the texts and ``label_col``, ignoring null labels and passages without letters."""
        examples = sample_examples(
            docs,
            F.col(label_col).cast("string"),
            settings.max_examples,
            settings.example_bytes,
        )
        num_classes = len(examples.classes)
        passages = _Passages(examples.texts, settings) if num_classes else None
        if not num_classes or not passages.letters.any():
            return cls(
                settings, (), np.zeros(0, np.int64), np.zeros((0, 0), np.float32), 0.0
            )
        labels = np.where(passages.letters > 0, examples.targets[passages.owners], -1)

        rng = np.random.default_rng(settings.seed)
        landmarks_per_class = max(
            1,
            min(settings.landmarks_per_language, settings.max_landmarks // num_classes),
        )
        shuffled = (
            rng.permutation(np.flatnonzero(labels == label))
            for label in range(num_classes)
        )
        landmark_indices = np.concatenate(
            [indices[:landmarks_per_class] for indices in shuffled]
        )
        presence = np.concatenate(
            [passages.presence(i, i + 1) for i in landmark_indices]
        )
        columns = np.flatnonzero(presence.any(axis=0))
        landmarks = presence.take(columns, axis=1).astype(np.float32).T
        norms = np.sqrt(presence.sum(axis=1))
        kernel = passages.products(columns, landmarks, rows=128) / norms

        eigenvalues, eigenvectors = np.linalg.eigh(kernel[landmark_indices])
        above_cutoff = eigenvalues > 1e-8 * eigenvalues[-1]
        whitening = eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff])
        features = kernel[labels >= 0] @ whitening
        targets = np.where(
            labels[labels >= 0, None] == np.arange(num_classes), 1.0, -1.0
        )
        ridge = settings.ridge * np.eye(features.shape[1])
        dual_coef = whitening @ np.linalg.solve(
            features.T @ features + ridge, features.T @ targets
        )

        weights = landmarks @ (dual_coef / norms[:, None]).astype(np.float32)
        max_ngrams = settings.passage_characters * settings.longest_gram
        step = (
            float(np.abs(weights).max()) / max(_MAX_EXACT_FLOAT32_INT // max_ngrams, 1)
            or 1.0
        )
        return cls(settings, examples.classes, columns, np.rint(weights / step), step)

    def identify(
        self, docs: DataFrame, lang_col: str = "lang_pred", score_col: str = "score"
    ) -> DataFrame:
        """Add each text's predicted language as ``lang_col`` and a score from 0 to 1 as ``score_col``.

        Decision values are averaged over all passages, weighted by letter count. The score is the top softmax
        probability, and ties go to the first language in code point order. Null texts and texts without letters
        get ``und`` with score 0, as do all texts if the model has no languages. Requires no shuffle.
        """
        if not self.languages:
            return docs.withColumns(
                {lang_col: F.lit(UNDETERMINED), score_col: F.lit(0.0)}
            )

        def classify(texts: pa.Array) -> dict:
            passages = _Passages(texts, self.settings)
            votes = passages.products(self.columns, self.weights) * (
                self.step * passages.letters[:, None]
            )
            letter_counts = segment_reduce(passages.letters, passages.offsets)
            decisions = (
                np.add.reduceat(votes, passages.offsets[:-1])
                / np.maximum(letter_counts, 1)[:, None]
            )
            predictions = np.where(
                letter_counts > 0, decisions.argmax(axis=1), len(self.languages)
            )
            return {
                lang_col: pa.array([*self.languages, UNDETERMINED]).take(predictions),
                score_col: np.where(
                    letter_counts > 0,
                    softmax(_LOGIT_SCALE * decisions).max(axis=1),
                    0.0,
                ),
            }

        return map_text_batches(
            docs, classify, f"`{lang_col}` string, `{score_col}` double"
        )

    def keep(
        self,
        docs: DataFrame,
        languages: Collection[str] | None = None,
        min_score: float = 0.4,
    ) -> DataFrame:
        """Filter to rows in ``languages`` (default: all trained languages) that score at least ``min_score``."""
        lang_col = temp_column_name()
        score_col = temp_column_name()
        allowed = sorted(
            set(self.languages if languages is None else languages) - {UNDETERMINED}
        )
        scored = self.identify(docs, lang_col, score_col)
        return scored.filter(
            F.col(lang_col).isin(allowed) & (F.col(score_col) >= min_score)
        ).drop(lang_col, score_col)
