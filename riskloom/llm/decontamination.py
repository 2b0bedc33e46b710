"""Benchmark contamination detection using winnowing (Schleimer, Wilkerson and Aiken, 2003).

A segment of ``span`` words contains ``span - ngram_size + 1`` hashed n-grams, and the minimum is its fingerprint.
Adjacent segments usually share a fingerprint, so each text has few of them. Identical segments always share
one, so no common passage of ``span`` words is missed. When a document fingerprint matches the benchmark,
it is expanded to the surrounding segments with that fingerprint. The join key includes both the fingerprint and
the segment's words, so results are exact and short phrases common to many items and documents cause no fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import concat_ranges, run_start_mask, to_lists
from riskloom.llm.frames import (
    map_text_batches,
    document_key,
    materialize,
    temp_column_name,
)
from riskloom.llm.spans import bind
from riskloom.llm.text import NOT_ALPHANUMERIC, Words

_BLOOM_FILTER_BITS = 1 << 26
# Each fingerprint sets two bits. Its highest bits aren't used, since they are mostly 0 in a minimum hash.
_BLOOM_FILTER_SHIFTS = (0, 26)
_SEGMENTS_SCHEMA = "n_words bigint, stretches array<struct<fingerprint: bigint, words: binary, start: int, length: int>>"


def winnow(
    hashes: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sliding-window minima of ``hashes``, run-length encoded as values, start positions and lengths."""
    minima = hashes.copy()
    for shift in range(1, window_size):
        np.minimum(minima[:-shift], hashes[shift:], out=minima[:-shift])
    run_starts = np.flatnonzero(run_start_mask(minima))
    return minima[run_starts], run_starts, np.diff(run_starts, append=len(minima))


def _extract_candidate_segments(
    words: Words,
    length: int,
    ngram_size: int,
    bloom_filter: np.ndarray | None,
    start_mask: np.ndarray | bool = True,
) -> pa.Table:
    """Return the segments of ``length`` words that start within ``start_mask`` and pass the Bloom filter, if any."""
    ngram_size = min(ngram_size, length)
    fingerprints, run_starts, run_lengths = winnow(
        words.grams(ngram_size), length - ngram_size + 1
    )
    for shift in _BLOOM_FILTER_SHIFTS if bloom_filter is not None else ():
        bit_indices = fingerprints >> shift & np.uint64(_BLOOM_FILTER_BITS - 1)
        is_set = (bloom_filter[bit_indices >> 6] >> (bit_indices & 63) & 1).astype(bool)
        fingerprints = fingerprints[is_set]
        run_starts = run_starts[is_set]
        run_lengths = run_lengths[is_set]
    starts = concat_ranges(run_starts, run_lengths)
    fingerprints = np.repeat(fingerprints, run_lengths)
    is_valid = ((words.remaining() >= length) & start_mask)[starts]
    starts = starts[is_valid]
    fingerprints = fingerprints[is_valid]
    text_indices = np.searchsorted(words.offsets, starts, side="right") - 1
    return pa.table(
        {
            "fingerprint": fingerprints.view(np.int64),
            "words": (
                words.phrases(starts, length)
                if len(starts)
                else pa.array([], pa.binary())
            ),
            "start": starts - words.offsets[text_indices],
            "length": np.full(len(starts), length),
            "owner": text_indices,
        }
    )


def _group_segments_by_text(words: Words, segment_tables: Sequence[pa.Table]) -> dict:
    segments = pa.concat_tables(segment_tables).sort_by("owner")
    offsets = np.searchsorted(
        segments["owner"].to_numpy(), np.arange(len(words.offsets))
    )
    fields = segments.drop_columns("owner")
    values = pa.StructArray.from_arrays(
        [column.combine_chunks() for column in fields.columns], fields.column_names
    )
    return {"n_words": words.counts, "stretches": to_lists(values, offsets)}


def _extract_benchmark_segments(
    benchmark: DataFrame, span: int, ngram_size: int
) -> DataFrame:
    def extract_segments(texts: pa.Array) -> dict:
        words = Words(texts, NOT_ALPHANUMERIC, lower_case=True)
        span_per_word = np.repeat(np.minimum(words.counts, span), words.counts)
        lengths = {span, *np.unique(span_per_word).tolist()}
        return _group_segments_by_text(
            words,
            [
                _extract_candidate_segments(
                    words, length, ngram_size, None, span_per_word == length
                )
                for length in lengths
            ],
        )

    items = map_text_batches(
        benchmark.select("item_id", "text"), extract_segments, _SEGMENTS_SCHEMA
    )
    return materialize(
        items.select("item_id", F.inline("stretches")).drop("start").distinct()
    )


def _build_bloom_filter(segments: DataFrame) -> np.ndarray:
    """Build a fixed-size Bloom filter of benchmark fingerprints. False positives only add candidates to the join."""
    probes = F.array(
        *(
            F.shiftright("fingerprint", shift).bitwiseAND(_BLOOM_FILTER_BITS - 1)
            for shift in _BLOOM_FILTER_SHIFTS
        )
    )
    bit_indices = segments.select(F.explode(probes.cast("array<int>")).alias("slot"))
    bitmasks = (
        bit_indices.groupBy(F.shiftright("slot", 6))
        .agg(F.expr("bit_or(shiftleft(1L, slot & 63))"))
        .toArrow()
    )
    bloom_filter = np.zeros(_BLOOM_FILTER_BITS // 64, np.int64)
    bloom_filter[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    return bloom_filter.view(np.uint64)


def _merge_consecutive_positions(positions: Column) -> Column:
    """Merge consecutive positions in a sorted array into ``[start, end)`` ranges."""
    run_starts = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    run_ends = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        run_starts,
        run_ends,
        lambda start, last: F.struct(start.alias("start"), (last + 1).alias("end")),
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, span: int = 10, ngram_size: int = 5
) -> DataFrame:
    """Compute the overlap between each row of ``docs`` and the items (``item_id``, ``text``) of ``benchmark``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A word matches if it
    is part of ``span`` consecutive words shared with an item, or of a full match of a shorter item. The output
    columns are ``doc_id``, ``doc_key``, ``n_words``, ``n_hit``, the sorted ``item_ids``, the merged ``passages``
    (zero-based word positions, end exclusive) and ``contaminated``.

    Null and empty texts have no words in either input. Duplicate documents get identical results, and item ids
    are deduplicated. An item with a null id can match but isn't listed. Other columns are ignored.
    """
    if span < 1 or ngram_size < 1:
        raise ValueError("span and gram must be at least 1")
    benchmark_segments = _extract_benchmark_segments(benchmark, span, ngram_size)
    lengths = sorted(
        {span, *benchmark_segments.agg(F.collect_set("length")).first()[0]}
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(benchmark_segments)
    )

    def extract_segments(texts: pa.Array) -> dict:
        words = Words(texts, NOT_ALPHANUMERIC, lower_case=True)
        return _group_segments_by_text(
            words,
            [
                _extract_candidate_segments(
                    words, length, ngram_size, bloom_filter.value
                )
                for length in lengths
            ],
        )

    keyed_docs = docs.select("doc_id", "text", document_key().alias("doc_key"))
    doc_segments = map_text_batches(
        keyed_docs, extract_segments, _SEGMENTS_SCHEMA
    ).drop("text")
    doc_segments = materialize(
        doc_segments.withColumn("row", F.monotonically_increasing_id())
    )
    matched_segments = doc_segments.select("row", F.inline("stretches")).join(
        benchmark_segments, ["fingerprint", "words", "length"]
    )
    doc_matches = matched_segments.groupBy("row").agg(
        F.collect_set(F.struct("start", "length")).alias("found"),
        F.collect_set("item_id").alias("item_ids"),
    )
    matched_positions = F.transform(
        "found",
        lambda match: F.sequence(match["start"], match["start"] + match["length"] - 1),
    )
    doc_matches = doc_matches.withColumn(
        "passages",
        bind(
            F.sort_array(F.array_distinct(F.flatten(matched_positions))),
            _merge_consecutive_positions,
        ),
    )

    passages = F.coalesce("passages", F.array())
    return doc_segments.join(doc_matches, "row", "left").select(
        "doc_id",
        "doc_key",
        "n_words",
        F.aggregate(
            passages,
            F.lit(0).cast("bigint"),
            lambda acc, p: acc + p["end"] - p["start"],
        ).alias("n_hit"),
        F.sort_array(F.coalesce("item_ids", F.array())).alias("item_ids"),
        passages.alias("passages"),
        (F.size(passages) > 0).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, span: int = 10, ngram_size: int = 5
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by :func:`find_contamination`, leaving the rest unchanged."""
    join_key = temp_column_name()
    contaminated = find_contamination(docs, benchmark, span, ngram_size).filter(
        "contaminated"
    )
    contaminated_keys = materialize(
        contaminated.select(F.col("doc_key").alias(join_key)).distinct()
    )
    return docs.join(contaminated_keys, document_key() == F.col(join_key), "left_anti")
