"""Find and replace text spans using only Spark built-in functions.

A span is a struct of ``start`` and ``end`` (zero-based code point offsets, end exclusive), its ``kind``, the
kind's ``rank`` and the matched ``value``. Span arrays sort by start, then by rank. The text is never
rescanned per span, which keeps long texts with many matches efficient.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_SCHEMA = (
    "array<struct<start: int, rank: int, end: int, kind: string, value: string>>"
)


@dataclass(frozen=True)
class Detector:
    """Finds the leftmost non-overlapping matches of a Java regex ``pattern``, which must not match the empty string.

    Matches rejected by ``accepts`` are dropped, and their text is not searched again. ``clue`` is a literal
    substring present in every match, used as a prefilter to skip texts that don't contain it.
    """

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] | None = None
    clue: str = ""

    def spans(self, text: Column, rank: int) -> Column:
        def locate_matches(matches: Column) -> Column:
            gaps = F.slice(F.split(text, self.pattern), 1, F.size(matches))
            ends = prefix_scan(
                F.zip_with(
                    gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
                ),
                operator.add,
            )
            return F.when(F.size(matches) > 0, F.zip_with(matches, ends, build_span))

        def build_span(value: Column, end: Column) -> Column:
            return F.struct(
                end - F.length(value), F.lit(rank), end, F.lit(self.kind), value
            )

        raw_spans = F.when(
            text.contains(self.clue),
            bind(F.regexp_extract_all(text, F.lit(self.pattern), 0), locate_matches),
        )
        candidates = F.coalesce(
            raw_spans.cast(SPANS_SCHEMA), F.array().cast(SPANS_SCHEMA)
        )
        return (
            F.filter(candidates, lambda match: self.accepts(match["value"]))
            if self.accepts
            else candidates
        )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once regardless of how often ``func`` references it."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in log2(n) passes, doubling the stride each pass (Hillis-Steele)."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(initial: Column) -> Column:
        powers = F.sequence(F.lit(0), F.log2(F.size(initial) + 1).cast("int"))
        return F.aggregate(
            F.transform(powers, lambda power: F.pow(F.lit(2), power).cast("int")),
            initial,
            scan_step,
        )

    return bind(values, scan)


def find_spans(text: Column, detectors: Sequence[Detector]) -> Column:
    """Return the spans from all detectors, sorted by start offset and then by detector order."""
    return F.sort_array(
        F.concat(
            *(detector.spans(text, rank) for rank, detector in enumerate(detectors))
        )
    )


def with_excerpts(
    text: Column, func: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Return ``func(excerpt)``, where ``excerpt(start, end)`` slices the text without scanning up to ``start``."""

    def apply_func(utf32: Column) -> Column:
        return func(
            lambda start, end: F.decode(
                F.substring(utf32, 4 * start + 1, 4 * (end - start)), "UTF-32"
            )
        )

    return bind(F.encode(F.make_valid_utf8(text), "UTF-32"), apply_func)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace the sorted ``spans`` in the text. Overlapping spans are merged and use the first span's replacement."""

    def build_text(
        matches: Column, max_ends: Column, excerpt: Callable[[Column, Column], Column]
    ) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            return F.when(
                span["start"] >= max_ends[i],
                F.concat(excerpt(max_ends[i], span["start"]), replacement(span)),
            )

        return F.concat_ws(
            "",
            F.transform(matches, build_segment),
            excerpt(F.element_at(max_ends, -1), F.length(text)),
        )

    def replace(matches: Column) -> Column:
        ends = prefix_scan(
            F.array_prepend(F.transform(matches, lambda span: span["end"]), 0),
            F.greatest,
        )
        rewritten = bind(
            ends,
            lambda max_ends: with_excerpts(
                text, lambda excerpt: build_text(matches, max_ends, excerpt)
            ),
        )
        return F.when(F.size(matches) > 0, rewritten).otherwise(text)

    return bind(spans, replace)


def placeholder(span: Column) -> Column:
    """Return the ``[kind]`` placeholder for a span."""
    return F.concat(F.lit("["), span["kind"], F.lit("]"))


def filter_spans_by_kind(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, without exposing the matched values."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )
