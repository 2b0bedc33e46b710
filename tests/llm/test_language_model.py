"""Tests for the deleted interpolation language model against a pure Python reference implementation."""

from __future__ import annotations

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm.language_model import fit_weights, score_corpus, score_texts
from riskloom.llm.ngram_counts import count_ngrams
from tests.llm.corpus import documents, sort_rows, lower, with_edge_case_rows


def generate_markov_text(rng: random.Random, num_words: int) -> str:
    """Generate synthetic text in which most words are determined by the previous two."""
    words = [rng.randrange(30), rng.randrange(30)]
    while len(words) < num_words:
        words.append(
            (7 * words[-2] + words[-1] ** 2) % 30
            if rng.random() < 0.7
            else rng.randrange(30)
        )
    return " ".join(f"W{word}" for word in words)


RNG = random.Random(1)
ROWS = with_edge_case_rows(
    [
        *(generate_markov_text(RNG, 80) for _ in range(149)),
        generate_markov_text(RNG, 20_000),
    ]
)


def trains(doc_id) -> bool:
    return doc_id is not None and doc_id % 5 != 1


def trigrams(text) -> list[tuple]:
    tokens = ["start", "start", *lower(text).split(), "end"]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def tally(texts) -> tuple[Counter, Counter]:
    ngrams = [
        trigram[3 - n :]
        for text in texts
        for trigram in trigrams(text)
        for n in (1, 2, 3)
    ]
    return Counter(ngrams), Counter(ngram[:-1] for ngram in ngrams)


GRAMS, CONTEXTS = tally(text for doc_id, text in ROWS if trains(doc_id))
VOCAB_SIZE = sum(len(ngram) == 1 for ngram in GRAMS)


def reference_estimates(text, deleted: bool = False):
    deleted_ngrams, deleted_contexts = tally([text] if deleted else [])
    for trigram in trigrams(text):
        counts = [
            GRAMS[trigram[3 - n :]] - deleted_ngrams[trigram[3 - n :]]
            for n in (1, 2, 3)
        ]
        context_counts = [
            CONTEXTS[trigram[3 - n : 2]] - deleted_contexts[trigram[3 - n : 2]]
            for n in (1, 2, 3)
        ]
        depth = sum(count > 0 for count in context_counts)
        bucket = depth, context_counts[depth - 1].bit_length() - 1 if depth > 1 else 0
        yield bucket, [
            1 / (VOCAB_SIZE + 1),
            *(count / max(total, 1) for count, total in zip(counts, context_counts)),
        ]


@pytest.fixture(scope="module")
def corpus(spark):
    return count_ngrams(
        documents(spark, ROWS), F.pmod("doc_id", F.lit(5)) != 1, block_bytes=4000
    )


@pytest.fixture(scope="module")
def weights(corpus):
    return fit_weights(corpus)


def test_counts_and_scores_match_reference(corpus, weights):
    assert corpus.blocks.count() > 10
    assert (corpus.train_tokens, corpus.train_types) == (CONTEXTS[()], VOCAB_SIZE)

    def build_expected_row(doc_id, text):
        counts = [GRAMS[trigram[2:]] for trigram in trigrams(text)]
        unigram_score = sum(
            math.log10((count + 0.5) / (CONTEXTS[()] + 0.5 * (VOCAB_SIZE + 1)))
            for count in counts
        )
        score = sum(
            math.log10(weights[bucket] @ probs)
            for bucket, probs in reference_estimates(text)
        )
        return (
            doc_id,
            trains(doc_id),
            len(counts),
            sum(count > 0 for count in counts),
            unigram_score,
            score,
        )

    scored = score_corpus(corpus, weights).collect()
    expected = sort_rows(build_expected_row(*row) for row in ROWS)
    assert sort_rows(row[:6] for row in scored) == [
        pytest.approx(row) for row in expected
    ]
    held_out = [row for row in scored if not row.trained and row.n_tokens > 50]
    assert len(held_out) > 20 and all(
        row.score > 0.85 * row.unigram_score for row in held_out
    )


def test_multilevel_sharding_gives_same_scores(spark, corpus, monkeypatch):
    monkeypatch.setattr("riskloom.llm.ngram_counts._TEAM_SIZE", 3)
    multilevel_corpus = count_ngrams(
        documents(spark, ROWS),
        F.pmod("doc_id", F.lit(5)) != 1,
        order=2,
        block_bytes=4000,
    )
    uniform_weights = np.full((3, 48, 3), 1 / 3)
    assert multilevel_corpus.train_types == VOCAB_SIZE
    expected_df = score_corpus(replace(corpus, order=2), uniform_weights)
    assert sort_rows(
        score_corpus(multilevel_corpus, uniform_weights).collect()
    ) == sort_rows(expected_df.collect())


def test_fitted_weights_match_likelihood_of_per_token_em(weights):
    probs_by_bucket = {}
    for bucket, probs in (
        pair
        for doc_id, text in ROWS
        if trains(doc_id)
        for pair in reference_estimates(text, deleted=True)
    ):
        probs_by_bucket.setdefault(bucket, []).append(probs)
    excess_loss = 0.0
    for bucket, probs in probs_by_bucket.items():
        probs = np.array(probs)
        em_weights = np.full(4, 0.25)
        for _ in range(300):
            em_weights = (probs * em_weights / (probs @ em_weights)[:, None]).mean(
                axis=0
            )
        excess_loss += np.log(probs @ em_weights / (probs @ weights[bucket])).sum()
    assert excess_loss / CONTEXTS[()] < 0.002


def test_bucket_weights_form_probability_distribution(weights):
    assert weights.sum(axis=2) == pytest.approx(1)
    for depth in range(4):
        assert (weights[depth, :, : depth + 1] > 0).all() and not weights[
            depth, :, depth + 1 :
        ].any()


def test_empty_input_empty_training_set_and_invalid_order(spark):
    assert score_texts(documents(spark, []), F.lit(True), order=2).collect() == []
    scored = score_texts(
        documents(spark, [(1, "a b"), (2, None)]), F.lit(False), order=1
    ).collect()
    assert sorted(
        (row.n_tokens, row.n_known, row.train_tokens, row.score) for row in scored
    ) == [(1, 0, 0, 0), (3, 0, 0, 0)]
    with pytest.raises(ValueError, match="order"):
        score_texts(documents(spark, []), F.lit(True), order=0)
