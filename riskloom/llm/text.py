"""Vectorized word and character operations on text batches, using flat arrays to avoid per-word Python loops."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from riskloom.llm.arrays import (
    GOLDEN_GAMMA,
    factorize_hashes,
    lengths_to_offsets,
    mix64,
    segment_reduce,
    to_binary,
    to_lists,
)

WHITESPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LANE_BYTES = 8
_MAX_VECTORIZED_WORD_BYTES = 32
_LANE_MASKS = np.array(
    [(1 << 8 * length) - 1 for length in range(_LANE_BYTES + 1)], np.uint64
)


def iter_chunk_slices(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield batch slices of about ``target_bytes`` each. Texts are never split, so a chunk may exceed the target."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    n_chunks = max(1, -(-int(ends.max(initial=0)) // target_bytes))
    split_points = np.searchsorted(
        ends, np.arange(1, n_chunks) * (ends.max(initial=0) / n_chunks)
    )
    for start, end in pairwise(sorted({0, *split_points.tolist(), len(texts)})):
        yield slice(start, end)


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


class Words:
    """A batch of texts split into words, defined as maximal runs of bytes not in ``separators``.

    ``data`` holds the concatenated, newline-terminated texts, and ``bounds`` their byte offsets. Words are indexed
    across the batch, and ``offsets`` holds the index of each text's first word. Words are compared by 64-bit hash.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITESPACE, lower_case: bool = False
    ):
        encoded_texts = encode_utf8(texts)
        raw = b"\n".join([*encoded_texts, b" " * _LANE_BYTES])
        self._raw = raw.lower() if lower_case else raw
        self.bounds = lengths_to_offsets([len(text) + 1 for text in encoded_texts])
        self.data = np.frombuffer(self._raw, np.uint8)[: self.bounds[-1]]
        is_word_byte = np.frombuffer(
            raw.translate(bytes(code not in separators for code in range(256))), bool
        )
        self._edges = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts, self.ends = self._edges[0::2].copy(), self._edges[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.offsets)
        self.hashes = self.hash_spans(self.starts, self.ends)

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash byte ranges of ``data``. Short ranges are vectorized in 8-byte lanes; long ones are hashed in a loop."""
        lanes = np.ndarray(
            len(self._raw) - _LANE_BYTES + 1, "<u8", self._raw, strides=(1,)
        )
        lengths = ends - starts
        hashes = (
            mix64(lanes[starts] & _LANE_MASKS[np.minimum(lengths, _LANE_BYTES)])
            + lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        pending = np.flatnonzero(lengths > _LANE_BYTES)
        for offset in range(_LANE_BYTES, _MAX_VECTORIZED_WORD_BYTES, _LANE_BYTES):
            lane = (
                lanes[starts[pending] + offset]
                & _LANE_MASKS[np.minimum(lengths[pending] - offset, _LANE_BYTES)]
            )
            hashes[pending] = mix64(hashes[pending] ^ lane)
            pending = pending[lengths[pending] > offset + _LANE_BYTES]
        long_spans = zip(starts[pending].tolist(), ends[pending].tolist())
        hashes[pending] = np.fromiter(
            (xxhash.xxh3_64_intdigest(self._raw[a:b]) for a, b in long_spans), np.uint64
        )
        return hashes

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.hashes))

    def grams(self, length: int) -> np.ndarray:
        """Hash the n-gram of ``length`` words starting at each word, truncated at the end of its text."""
        ngram_hashes = self.hashes.copy()
        shifted_hashes = self.hashes
        last_word_indices = self.offsets[1:][self.counts > 0] - 1
        for _ in range(length - 1):
            shifted_hashes = np.roll(shifted_hashes, -1)
            shifted_hashes[last_word_indices] = 0
            ngram_hashes *= GOLDEN_GAMMA
            ngram_hashes += shifted_hashes
        return mix64(ngram_hashes)

    def phrases(self, start_indices: np.ndarray, length: int) -> pa.Array:
        """Return the ``length`` words starting at each given word index as a space-separated byte string."""
        words = to_binary(self.data, self._edges).take(
            (2 * (start_indices[:, None] + np.arange(length))).ravel()
        )
        return pc.binary_join(
            to_lists(words, np.arange(len(start_indices) + 1) * length), b" "
        )

    def marks(self, byte_set: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in ``data`` that belong to ``byte_set``."""
        return np.frombuffer(
            self._raw.translate(bytes(code in byte_set for code in range(256))),
            bool,
            len(self.data),
        )

    def count_bytes(self, byte_set: bytes) -> np.ndarray:
        """Count the bytes in each text that belong to ``byte_set``, which must not include the line feed."""
        return segment_reduce(self.marks(byte_set), self.bounds)


def group_within_texts(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Assign each hash a group ID that is shared only by equal hashes within the same text."""
    salts = mix64(np.arange(len(offsets) - 1, dtype=np.uint64))
    return factorize_hashes(hashes + np.repeat(salts, np.diff(offsets)))[1]


def count_occurrences(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the occurrences of each hash within its own text."""
    group_ids = group_within_texts(hashes, offsets)
    return np.bincount(group_ids)[group_ids]


def code_points(texts: pa.Array, padding: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and per-text offsets, left-padding each text with ``padding`` spaces."""
    padded = [
        " " * padding + text.decode(errors="replace") for text in encode_utf8(texts)
    ]
    return np.frombuffer(
        "".join(padded).encode("utf-32-le"), "<u4"
    ), lengths_to_offsets([len(text) for text in padded])


def hash_char_ngrams(
    chars: np.ndarray, min_n: int, max_n: int, hash_bits: int
) -> Iterator[np.ndarray]:
    """Yield one array per n-gram length, holding the hash bucket of the n-gram starting at each character.

    If texts are padded with ``max_n - 1`` spaces, n-grams that extend past the end of a text read only padding.
    """
    padded = np.concatenate([chars, np.full(max_n, ord(" "), np.uint32)])
    hashes = np.ones(len(chars), np.uint32)
    for length in range(1, max_n + 1):
        hashes ^= padded[length - 1 : length - 1 + len(chars)]
        hashes *= np.uint32(0x9E3779B1)
        if length >= min_n:
            yield hashes >> (32 - hash_bits)
