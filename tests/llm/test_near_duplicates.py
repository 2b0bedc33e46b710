"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from riskloom.llm import near_duplicates
from riskloom.llm.components import connected_components
from riskloom.llm.minhash import MinHash
from riskloom.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    documents,
    sort_rows,
    lower,
    generate_text,
    with_edge_case_rows,
)

RNG = random.Random(0)


def mutate_text(text: str, num_changes: int) -> str:
    words = text.split()
    for index in RNG.sample(range(len(words)), num_changes):
        words[index] = f"x{RNG.randrange(10**6)}"
    return " ".join(words)


def generate_variants(num_texts: int, num_words: int) -> list[str]:
    """Generate texts by mutating earlier ones, so that similarities fall on both sides of any threshold."""
    texts = [generate_text(RNG, num_words)]
    while len(texts) < num_texts:
        texts.append(mutate_text(RNG.choice(texts), RNG.randint(0, 4)))
    return texts


LONG_TEXT = generate_text(RNG, 30_000)
TEXTS = [
    *generate_variants(120, 90),
    *(text for _ in range(15) for text in generate_variants(5, 60)),
    LONG_TEXT,
    mutate_text(LONG_TEXT, 50),
    "one  two",
]
RNG.shuffle(TEXTS)
# The last two texts share 17 of 20 word trigrams, a Jaccard similarity of exactly 0.85.
ROWS = with_edge_case_rows(
    [*TEXTS, " ".join(map(str, range(22))), " ".join(map(str, range(19)))]
)


def expected_groups(rows, shingle_size: int, threshold: str) -> list[tuple]:
    tokenized = [lower(text).split() for _, text in rows]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size, 0) + 1)
            if words
        }
        for words in tokenized
    ]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and Fraction(
            overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ) >= Fraction(threshold):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    member_ids = [
        [
            row[0]
            for row, row_label in zip(rows, labels)
            if row_label == label and row[0] is not None
        ]
        for label in labels
    ]
    return [
        (row[0], len(shingles), min(ids, default=None))
        for row, shingles, ids in zip(rows, shingle_sets, member_ids)
    ]


@pytest.mark.parametrize(
    "length, threshold, chunk_nodes", [(3, "0.85", 1024), (5, "0.8", 12)]
)
def test_groups_match_brute_force(
    spark, many_partitions, length, threshold, chunk_nodes
):
    actual = find_near_duplicates(
        documents(spark, ROWS), MinHash(length, float(threshold)), chunk_nodes
    ).collect()
    expected = expected_groups(ROWS, length, threshold)
    assert sort_rows(
        (row.doc_id, row.n_shingles, row.component_id) for row in actual
    ) == sort_rows(expected)
    assert all(row.kept == (row.doc_id == row.component_id) for row in actual)
    assert 5 < max(Counter(row.component_id for row in actual).values()) < 120


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    text_a = generate_text(RNG, 200)
    text_b = generate_text(RNG, 200)
    rows = [
        *[(4, text_a)] * 50,
        (9, mutate_text(text_a, 1)),
        (None, text_a),
        (2, text_b),
        (2, mutate_text(text_b, 1)),
        (5, ""),
        (6, ""),
        (7, None),
    ]
    docs_df = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs_df).collect()
    assert sorted(row.doc_id for row in deduplicated) == [2, 4, 5, 6, 7] and set(
        deduplicated
    ) <= set(docs_df.collect())


def test_handles_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def generate_pair_signatures(
    minhash: MinHash, num_shared: int, num_unique: int, num_pairs: int
) -> np.ndarray:
    hashes = np.random.default_rng(0).integers(
        2**64, size=(num_pairs, num_shared + 2 * num_unique), dtype=np.uint64
    )
    shingle_sets = np.concatenate([hashes[:, :-num_unique], hashes[:, num_unique:]])
    return minhash.signatures(
        shingle_sets.ravel(), np.arange(2 * num_pairs + 1) * (num_shared + num_unique)
    )


def test_pruning_respects_miss_probability_and_drops_dissimilar_pairs():
    minhash = MinHash(threshold=0.8, miss_probability=0.05)
    pair_ids = np.arange(4000)
    at_threshold = generate_pair_signatures(minhash, 80, 10, 4000)
    dissimilar = generate_pair_signatures(minhash, 60, 20, 4000)
    match_rates = (at_threshold[:4000] == at_threshold[4000:]).mean(axis=1)
    assert (match_rates.mean(), match_rates.std()) == pytest.approx(
        (0.8, 0.025), abs=0.002
    )
    band_keys = minhash.band_keys(at_threshold, minhash.bands)
    candidates = pair_ids[(band_keys[:4000] == band_keys[4000:]).any(axis=1)]
    assert (
        0.95 * 4000
        <= len(minhash.survivors(at_threshold, candidates, candidates + 4000)[0])
        < 4000
    )
    assert len(minhash.survivors(dissimilar, pair_ids, pair_ids + 4000)[0]) < 5


def test_pruning_bounds_match_beta_posterior():
    minhash = MinHash()
    similarity = np.linspace(0, 1, 200_001)

    def compute_tail_probability(num_matches: int, num_compared: int) -> float:
        density = similarity**num_matches * (1 - similarity) ** (
            num_compared - num_matches
        )
        return density[similarity >= 0.8].sum() / density.sum()

    for num_compared, min_matches in zip(range(32, 257, 32), minhash.fewest_matches):
        assert (
            compute_tail_probability(min_matches - 1, num_compared)
            < 1e-5 / 16
            <= compute_tail_probability(min_matches, num_compared)
        )


def test_connected_components_of_long_chain_and_large_star(spark):
    chain = RNG.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((900, node) for node in range(200, 900)),
        (1000, 1000),
    ]
    roots = connected_components(
        spark.createDataFrame(edges, "node bigint, root bigint")
    ).collect()
    assert sorted(map(tuple, roots)) == [(node, 0) for node in range(1, 100)] + [
        (node, 200) for node in range(201, 901)
    ]


def test_skips_pairs_sharing_only_boilerplate_without_missing_duplicates(
    spark, monkeypatch
):
    def make_text(*passages: tuple[int, int]) -> str:
        return " ".join(
            f"w{passage_id}x{i}"
            for passage_id, num_words in ((-1, 75), *passages)
            for i in range(num_words)
        )

    def spy_tiles(members_df):
        unresolved_rows.extend(members_df.collect())
        return original_tiles(members_df)

    unresolved_rows = []
    original_tiles = near_duplicates._tiles_across_components
    monkeypatch.setattr(near_duplicates, "_tiles_across_components", spy_tiles)
    # The last two texts share 80 of 100 words, exactly the threshold, and no other text has the remaining 20.
    texts = [
        *(make_text((passage_id, 25)) for passage_id in range(400)),
        make_text((400, 5), (401, 20)),
        make_text((400, 5)),
    ]
    actual = find_near_duplicates(
        documents(spark, list(enumerate(texts))), MinHash(1, 0.8), chunk_nodes=4
    ).collect()
    assert {row.doc_id: row.component_id for row in actual} == {
        **{i: i for i in range(401)},
        401: 400,
    }
    # The boilerplate puts about 70 texts into one LSH bucket per band. Only the few small buckets are compared in full.
    assert all(
        row.outer_chunks <= near_duplicates._CROWDED_CHUNKS for row in unresolved_rows
    )
    assert len(unresolved_rows) < len(texts) / 4


def test_node_is_pruned_only_if_unique_shingles_keep_it_below_threshold(spark):
    shared = list(range(80))
    shingle_sets = {
        1: shared,
        2: [*shared, *range(100, 120)],
        3: [*shared, *range(200, 221)],
        4: [*shared, *range(200, 221)],
    }
    rows = [
        (node, np.array(shingles, np.uint64).tobytes())
        for node, shingles in shingle_sets.items()
    ]
    shingles_df = spark.createDataFrame(rows, "node bigint, shingles binary")
    comparer = near_duplicates._CandidateComparer(
        MinHash(threshold=0.8), None, shingles_df
    )
    assert comparer.loners(shingles_df.select("node")).collect() == []
    assert comparer.loners(shingles_df.select("node").filter("node < 4")).collect() == [
        (3,)
    ]
