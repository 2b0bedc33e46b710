"""MinHash signatures of word shingles, and the two tests that a candidate pair must pass."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from riskloom.llm.arrays import (
    GOLDEN_GAMMA,
    factorize_hashes,
    lengths_to_offsets,
    run_start_mask,
    segment_reduce,
)
from riskloom.llm.text import Words

_MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class MinHash:
    """What makes two texts near duplicates, and how such pairs are searched for.

    A pair exactly at ``threshold`` is lost with about ``miss_probability`` at most, and more similar pairs
    far less often. Half of that is spent on the bands and half on pruning. Signatures are compared
    ``batch`` values at a time.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-5
    permutations: int = 256
    batch: int = 32
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise ValueError("threshold and miss_probability must be between 0 and 1")
        if (
            self.shingle_words < 1
            or self.permutations % self.batch
            or self.permutations > 1024
        ):
            raise ValueError(
                "shingles need a word, and up to 1024 permutations must fill whole batches"
            )
        if not self.band_width:
            raise ValueError(
                "too few permutations for this threshold and miss probability"
            )

    @cached_property
    def band_width(self) -> int:
        """The most values per band at which a pair at the threshold still shares a band surely enough."""
        missed = {
            n: (1 - self.threshold**n) ** (self.permutations // n)
            for n in range(1, self.permutations + 1)
        }
        return max(
            (
                width
                for width, chance in missed.items()
                if chance <= self.miss_probability / 2
            ),
            default=0,
        )

    @property
    def bands(self) -> int:
        return self.permutations // self.band_width

    @cached_property
    def fewest_matches(self) -> list[int]:
        """After each batch, the fewest equal values with which a pair stays (Satuluri and Parthasarathy, 2012).

        With a uniform prior and m matches of n, the similarity follows Beta(m + 1, n - m + 1). Its mass above
        the threshold t equals the chance of at most m successes in n + 1 trials of probability t.
        """
        t = self.threshold
        bound = self.miss_probability / 2 * self.batch / self.permutations

        def fewest(n: int) -> int:
            masses = accumulate(
                math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
                for m in range(n + 1)
            )
            return next((m for m, mass in enumerate(masses) if mass >= bound), n)

        return [fewest(n) for n in range(self.batch, self.permutations + 1, self.batch)]

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each text's different shingle hashes in ascending order, and the texts' offsets among them."""
        words = Words(texts, lower_case=True)
        whole = words.remaining() >= self.shingle_words
        whole[words.offsets[:-1][words.counts > 0]] = True
        shingles = words.grams(self.shingle_words)[whole]
        offsets = lengths_to_offsets(segment_reduce(whole, words.offsets))
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        new = run_start_mask(shingles)
        new[offsets[:-1][words.counts > 0]] = True
        return shingles[new], lengths_to_offsets(segment_reduce(new, offsets))

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """A row per set with 16 bits of its minimum under each permutation. Chance matches only add candidates."""
        filled = np.diff(offsets) > 0
        values = (shingles >> 32).astype(np.uint32) | 1
        starts = offsets[:-1][filled]
        factors = (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=self.permutations, dtype=np.uint32
            )
            | 1
        )
        permuted = np.empty_like(values)
        minima = np.stack(
            [
                np.minimum.reduceat(np.multiply(values, f, out=permuted), starts)
                for f in factors
            ],
            axis=1,
        )
        signatures = np.zeros((len(filled), self.permutations), np.uint16)
        signatures[filled] = minima * np.uint32(0x9E3779B1) >> 16
        return signatures

    def band_keys(self, signatures: np.ndarray, bands: int) -> np.ndarray:
        """A hash of each of the first ``bands`` bands of each signature."""
        values = signatures[:, : bands * self.band_width].reshape(
            len(signatures), bands, self.band_width
        )
        return values @ np.cumprod(np.full(self.band_width, GOLDEN_GAMMA))

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The pairs of rows that may reach the threshold. A pair is dropped after the first batch that rules it out."""
        matches = np.zeros(len(left), np.int16)
        for number, fewest in enumerate(self.fewest_matches):
            if not len(left):
                break
            values = signatures[:, number * self.batch : (number + 1) * self.batch]
            matches += (values[left] == values[right]).sum(axis=1, dtype=np.int16)
            stays = matches >= fewest
            left = left[stays]
            right = right[stays]
            matches = matches[stays]
        return left, right

    def confirms(
        self,
        shingles: np.ndarray,
        offsets: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> np.ndarray:
        """Whether the full sets of each pair reach the threshold, in whole numbers."""
        sizes = np.diff(offsets)
        common = _intersection_sizes(shingles, offsets, left, right)
        return self.reaches(common, sizes[left] + sizes[right] - common)

    def reaches(self, common, union):
        """Whether these sizes of intersections and unions, as arrays or as columns, reach the threshold."""
        numerator, denominator = self._ratio
        return denominator * common >= numerator * union


def _intersection_sizes(
    shingles: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """The intersection sizes of pairs of sets, as products of their incidence matrix, a slab of columns at a time."""
    count = len(offsets) - 1
    _, places = factorize_hashes(shingles)
    is_shared = np.bincount(places) > 1
    entries = is_shared[places]
    rows = np.repeat(np.arange(count), np.diff(offsets))[entries]
    columns = (np.cumsum(is_shared) - 1)[places[entries]]
    lefts, left_places = np.unique(left, return_inverse=True)
    common = np.zeros(len(left), np.int64)
    total = int(is_shared.sum())
    width = max(_MAX_MATRIX_CELLS // count, 1)
    for first in range(0, total, width):
        inside = (columns >= first) & (columns < first + width)
        incidence = np.zeros((count, min(width, total - first)), np.float32)
        incidence[rows[inside], columns[inside] - first] = 1
        common += (incidence[lefts] @ incidence.T)[left_places, right].astype(np.int64)
    return common
