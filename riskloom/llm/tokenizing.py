"""Tokenize text with the ``tokenizers`` library, caching results so each distinct word is encoded only once."""

from __future__ import annotations

import json
import os
import string
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from riskloom.llm.arrays import from_binary, lengths_to_offsets, to_binary

_GAPS = " \n"
# UTF-8 continuation bytes (following 0xC3) of the accented Latin-1 letters.
_ACCENTED = bytes(
    chr(code_point).encode()[1]
    for code_point in range(0xC0, 0x100)
    if chr(code_point).isalpha()
)
_KNOWN_PIECES, _KNOWN_IDS = 1_500_000, 8_000_000
_PIECES_PER_CALL = 200


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer definition that is shipped to executors, so only the driver needs the file.

    Text can be split safely before any byte in ``cut_before``, which is empty if no safe split points are known.
    """

    definition: str
    size: int
    cut_before: bytes
    special_tokens_as_text: bool

    @classmethod
    def load(cls, path: str, special_tokens_as_text: bool = False) -> Vocabulary:
        """Load a tokenizer JSON file. By default, special token strings in the text encode to their special IDs."""
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        can_presplit = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not (
                pre_tokenizer.get("add_prefix_space")
                or config.get("normalizer")
                or config["model"].get("dropout")
            )
            and not any(
                token["rstrip"] or token["single_word"]
                for token in config["added_tokens"]
            )
        )
        added_token_chars = {
            character
            for token in config["added_tokens"]
            for character in token["content"]
        }
        delimiters = (
            "".join(sorted(set(_GAPS + string.punctuation) - added_token_chars))
            if can_presplit
            else ""
        )
        size = max(Tokenizer.from_str(definition).get_vocab().values()) + 1
        return cls(definition, size, delimiters.encode(), special_tokens_as_text)


def _byte_mask(data: bytes, byte_set: bytes) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(code in byte_set for code in range(256))), bool
    )


def _word_end_mask(data: bytes) -> np.ndarray:
    """Return a boolean mask marking the last byte of each Latin-1 letter or digit."""
    mask = _byte_mask(data, (string.ascii_letters + string.digits).encode()).copy()
    mask[1:] |= (np.frombuffer(data, np.uint8)[:-1] == 0xC3) & _byte_mask(
        data, _ACCENTED
    )[1:]
    return mask


def _split_boundary_mask(data: bytes, delimiters: bytes) -> np.ndarray:
    """Return a mask of the offsets where punctuation follows a word, or a space or newline follows either.

    A byte-level tokenizer always splits at these offsets, so splitting or joining there preserves the token IDs.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    after_punctuation = (
        _byte_mask(data, string.punctuation.encode())[:-1]
        & _byte_mask(data, _GAPS.encode())[1:]
    )
    is_boundary[1:-1] = (_word_end_mask(data)[:-1] | after_punctuation) & _byte_mask(
        data, delimiters
    )[1:]
    return is_boundary


class Encoder:
    """A tokenizer with a bounded cache of encoded text pieces. Caching never changes the output."""

    def __init__(self, vocabulary: Vocabulary):
        # Avoid CPU oversubscription, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._cut_before = vocabulary.cut_before
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.encode_special_tokens = vocabulary.special_tokens_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Byte-level tokens use one character per byte, so string length equals byte length.
        self._token_bytes = np.array(
            [len(self._tokenizer.id_to_token(i) or "") for i in range(vocabulary.size)]
        )
        self._forget()

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.binary())
        self._ids, self._offsets = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _encode_apart(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = [piece.decode(errors="replace") for piece in pieces.to_pylist()]
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return np.array(encoding.ids, np.uint32), lengths

    def _encode_joined(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces as one string and split the IDs by byte offset. This fast path needs safe boundaries at both ends."""
        data, bounds = from_binary(pieces, np.uint8)
        text = data.tobytes().decode(errors="replace")
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        ends = lengths_to_offsets(self._token_bytes.take(ids))
        return (
            (ids, np.diff(np.searchsorted(ends, bounds)))
            if ends[-1] == len(data)
            else self._encode_apart(pieces)
        )

    def _numbers(self, pieces: pa.Array) -> np.ndarray:
        """Return each piece's cache index, encoding and adding any cache misses. ``pieces`` must be distinct."""
        input_indices = (
            pc.index_in(self._pieces, value_set=pieces).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(pieces), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        data, bounds = from_binary(pieces, np.uint8)
        joinable = (
            _byte_mask(data[bounds[:-1]].tobytes(), self._cut_before)
            & _word_end_mask(data.tobytes())[bounds[1:] - 1]
        )
        for mask, encode in (
            (joinable, self._encode_joined),
            (~joinable, self._encode_apart),
        ):
            if len(miss_indices := np.flatnonzero(mask & (cache_indices < 0))):
                misses = pieces.take(miss_indices)
                batches = (
                    misses[i : i + _PIECES_PER_CALL]
                    for i in range(0, len(misses), _PIECES_PER_CALL)
                )
                ids, lengths = zip(*map(encode, batches))
                cache_indices[miss_indices] = len(self._pieces) + np.arange(len(misses))
                self._pieces, self._ids = pa.concat_arrays(
                    [self._pieces, misses]
                ), np.concatenate([self._ids, *ids])
                self._offsets = np.append(
                    self._offsets,
                    self._offsets[-1] + np.cumsum(np.concatenate(lengths)),
                )
        return cache_indices

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and per-text offsets, identical to tokenizing each full text directly."""
        if len(self._pieces) > _KNOWN_PIECES or len(self._ids) > _KNOWN_IDS:
            self._forget()
        data, bounds = from_binary(texts.fill_null(""), np.uint8)
        is_boundary = _split_boundary_mask(data.tobytes(), self._cut_before)
        is_boundary[bounds] = True
        split_points = np.flatnonzero(is_boundary)
        pieces = to_binary(data, split_points).dictionary_encode()
        cache_indices = self._numbers(pieces.dictionary)
        encoded = to_binary(self._ids, self._offsets).take(cache_indices)
        ids, offsets = from_binary(encoded.take(pieces.indices), np.uint32)
        return ids, offsets[np.searchsorted(split_points, bounds)]
