"""Tests comparing winnowing-based decontamination with a brute-force n-gram lookup."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from riskloom.llm.decontamination import drop_contaminated, find_contamination, winnow
from tests.llm.corpus import (
    documents,
    sort_rows,
    lower,
    generate_text,
    with_edge_case_rows,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
RNG = random.Random(0)
LONG_TEXTS = [generate_text(RNG, 30, "south") for _ in range(6)]
BENCHMARK = [
    *enumerate(LONG_TEXTS),
    (0, LONG_TEXTS[0]),
    (10, LONG_TEXTS[1]),
    (11, "One, two!"),
    (12, "x"),
    (13, None),
    (14, "..."),
    (None, generate_text(RNG, 12, "east")),
    (15, "a b " * 8),
    (16, "a a b a b b a"),
]


def split_words(text) -> list[bytes]:
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def random_excerpt() -> str:
    words = RNG.choice(LONG_TEXTS).split()
    start = RNG.randrange(20)
    return RNG.choice([" ", " -\n"]).join(
        words[start : start + RNG.choice([5, 9, 10, 11, 25])]
    )


ROWS = with_edge_case_rows(
    [
        *(
            f"{generate_text(RNG, RNG.randrange(9))} {random_excerpt()} {random_excerpt()} {generate_text(RNG, RNG.randrange(9))}"
            for _ in range(150)
        ),
        *(" ".join(RNG.choices("aB", k=200)) for _ in range(20)),
        generate_text(RNG, 50_000) + " " + LONG_TEXTS[3],
        " ".join(LONG_TEXTS[2].split()[:6]),
        " ".join(LONG_TEXTS[2].split()[6:12]),
        BENCHMARK[12][1],
    ]
)


def expected_overlap(text, span: int) -> tuple:
    ngram_index = {}
    for item_id, item in BENCHMARK:
        item = split_words(item)
        for start in range(max(len(item) - span, 0) + 1 if item else 0):
            ngram_index.setdefault(tuple(item[start : start + span]), set()).add(
                item_id
            )
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for length in {len(ngram) for ngram in ngram_index}:
        for start in range(len(words) - length + 1):
            if item_ids := ngram_index.get(tuple(words[start : start + length])):
                hit_positions.update(range(start, start + length))
                matched_ids |= item_ids
    passages = zip(
        sorted(i for i in hit_positions if i - 1 not in hit_positions),
        sorted(i + 1 for i in hit_positions if i + 1 not in hit_positions),
    )
    return (
        len(words),
        len(hit_positions),
        sorted(matched_ids - {None}),
        list(passages),
        bool(hit_positions),
    )


@pytest.mark.parametrize("span, gram", [(10, 5), (6, 2)])
def test_find_contamination_matches_brute_force(spark, many_partitions, span, gram):
    result_rows = find_contamination(
        documents(spark, ROWS),
        documents(spark, BENCHMARK, BENCHMARK_SCHEMA),
        span,
        gram,
    ).collect()
    actual = (
        (
            r.doc_id,
            r.n_words,
            r.n_hit,
            r.item_ids,
            list(map(tuple, r.passages)),
            r.contaminated,
        )
        for r in result_rows
    )
    assert sort_rows(actual) == sort_rows(
        (doc_id, *expected_overlap(text, span)) for doc_id, text in ROWS
    )


def test_winnow_selects_window_minima_at_expected_density():
    ngram_hashes = (
        np.random.default_rng(0).integers(2**63, size=20_000).astype(np.uint64)
    )
    fingerprints, _, run_lengths = winnow(ngram_hashes, 6)
    assert np.repeat(fingerprints, run_lengths).tolist() == [
        ngram_hashes[i : i + 6].min() for i in range(len(ngram_hashes))
    ]
    assert len(fingerprints) / len(ngram_hashes) == pytest.approx(2 / 7, abs=0.01)


def test_drop_contaminated_preserves_clean_rows(spark):
    docs_df = documents(spark, ROWS)
    clean_rows = [
        row for row in docs_df.collect() if not expected_overlap(row.text, 10)[-1]
    ]
    assert sort_rows(
        drop_contaminated(
            docs_df, documents(spark, BENCHMARK, BENCHMARK_SCHEMA)
        ).collect()
    ) == sort_rows(clean_rows)


def test_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), documents(spark, BENCHMARK, BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    (row,) = find_contamination(
        documents(spark, [(1, "a b")]), documents(spark, [], BENCHMARK_SCHEMA)
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (2, 0, [], False)
