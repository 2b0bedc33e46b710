"""Text scoring with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability interpolates a uniform distribution and the maximum-likelihood estimates of every order.
The mixture weights depend on the token's bucket: its longest context seen in training, and that context's
log2 frequency band. Each bucket's weights are fitted by expectation-maximisation (EM) on leave-one-out
counts: each training document is removed from the counts in turn and predicted from the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import segment_reduce
from riskloom.llm.frames import keeps_only_result, materialize
from riskloom.llm.ngram_counts import TokenBlock, CountedCorpus, count_ngrams

MAX_ORDER = 6
_FREQUENCY_BANDS = 48
_GRID_CELLS, _GRID_OCTAVES = 4096, 16
_TOLERANCE = 1e-6
_TOKENS_PER_CHUNK = 1 << 14
_SCORES_SCHEMA = "doc_id bigint, trained boolean, n_tokens bigint, n_known bigint, unigram_score double, score double"


@keeps_only_result
def score_texts(docs: DataFrame, trains: Column, order: int = 3) -> DataFrame:
    """Train a model on the rows where ``trains`` is true, then score every row.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end-of-sequence (EOS) token is appended. Returns
    ``doc_id``, ``trained``, ``n_tokens``, ``n_known`` (tokens seen in training), ``unigram_score`` (log10
    probability under add-half unigrams), ``score`` (under the full model), ``perplexity`` and ``train_tokens``.

    A null or empty text has only the EOS token. Rows with a null ``trains`` are scored but not trained on. Rows
    are not deduplicated. If there are no training rows, every score is 0. Other columns are ignored.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}")
    corpus = count_ngrams(docs, trains, order)
    return score_corpus(corpus, fit_weights(corpus))


def _iter_component_probabilities(
    block: TokenBlock,
    counts: list[np.ndarray],
    num_tokens: np.ndarray | int,
    num_docs: int,
    vocab_size: int,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield ``(slice, buckets, probabilities)`` per token chunk, with one probability row per mixture component."""
    # Every word is followed by exactly one token, so a context's count equals that of the matching n-gram.
    contexts = [
        np.broadcast_to(num_tokens, len(block.tokens)),
        *(block.previous(c, num_docs) for c in counts[:-1]),
    ]
    for start in range(0, len(block.tokens), _TOKENS_PER_CHUNK):
        chunk = slice(start, start + _TOKENS_PER_CHUNK)
        probs = np.full(
            (len(counts) + 1, len(block.tokens[chunk])), 1 / (vocab_size + 1)
        )
        buckets = np.zeros(probs.shape[1], np.int64)
        for n, (ngram_counts, context_counts) in enumerate(zip(counts, contexts), 1):
            np.divide(
                ngram_counts[chunk], np.maximum(context_counts[chunk], 1), out=probs[n]
            )
            band = (
                np.minimum(np.frexp(context_counts[chunk])[1], _FREQUENCY_BANDS) - 1
                if n > 1
                else 0
            )
            buckets = np.maximum(
                buckets, (context_counts[chunk] > 0) * (n * _FREQUENCY_BANDS + band)
            )
        yield chunk, buckets, probs


def _leave_one_out_stats(corpus: CountedCorpus) -> pa.Table:
    """Aggregate leave-one-document-out statistics of the training tokens by bucket and probability ratios.

    The weights depend only on the ratios between component probabilities. These are binned on a fixed-size
    logarithmic grid, and each cell stores their exact sums, so EM iterations don't rescan the corpus.
    """
    num_tokens = corpus.train_tokens
    num_docs = corpus.train_texts
    vocab_size = corpus.train_types
    num_bins = min(_GRID_OCTAVES, round(_GRID_CELLS ** (1 / corpus.order)))
    sum_cols = ["tokens", *(f"ratio_{n}" for n in range(corpus.order + 1))]

    def aggregate_block(block: TokenBlock, counts: list[np.ndarray]) -> pa.Table:
        remaining = np.repeat(num_tokens - block.lengths, block.lengths)
        trains = np.repeat(block.trains, block.lengths)
        parts = []
        for chunk, buckets, probs in _iter_component_probabilities(
            block, counts, remaining, num_docs - 1, vocab_size
        ):
            cells, ratios = buckets.compress(trains[chunk]), probs.compress(
                trains[chunk], axis=1
            )
            ratios /= ratios.max(axis=0)
            for octave in np.maximum(
                -np.frexp(np.maximum(ratios, 0.5**_GRID_OCTAVES))[1], 0
            ):
                cells = cells * num_bins + octave * num_bins // _GRID_OCTAVES
            parts.append((cells, ratios))
        cells, ratios = (np.concatenate(arrays, axis=-1) for arrays in zip(*parts))
        encoded = pa.array(cells).dictionary_encode()
        cell_indices = encoded.indices.to_numpy()
        cells = encoded.dictionary.to_numpy()
        totals = (
            np.bincount(cell_indices, values).astype(float)
            for values in (None, *ratios)
        )
        return pa.table(
            {
                "cell": cells,
                "bucket": cells // num_bins ** len(ratios),
                **dict(zip(sum_cols, totals)),
            }
        )

    schema = "cell bigint, bucket bigint, " + ", ".join(
        f"{name} double" for name in sum_cols
    )
    partial_stats = corpus.map_blocks(aggregate_block, schema, deleted=True)
    stats = partial_stats.groupBy("cell", "bucket").agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    return materialize(stats).toArrow().sort_by("cell")


def fit_weights(corpus: CountedCorpus) -> np.ndarray:
    """Fit mixture weights with EM, indexed by highest seen order, frequency band and component (0 is uniform).

    Orders with an unseen context get weight 0, so each distribution sums to 1. The other components share a
    pseudocount of 1, which keeps their weights positive. An empty band inherits the weights of the band below.
    """
    num_components = corpus.order + 1
    stats = _leave_one_out_stats(corpus)
    buckets = stats["bucket"].to_numpy()
    counts = stats["tokens"].to_numpy()
    ratios = np.stack(
        [stats[f"ratio_{n}"].to_numpy() / counts for n in range(num_components)]
    )
    prior = np.repeat(
        np.tri(num_components) / np.arange(1, num_components + 1)[:, None],
        _FREQUENCY_BANDS,
        axis=0,
    ).T

    weights, prev_objective = prior, -np.inf
    while True:
        joint = weights[:, buckets] * ratios
        mixture = joint.sum(axis=0)
        objective = (counts * np.log(mixture)).sum() + (
            prior * np.log(np.where(prior > 0, weights, 1))
        ).sum()
        if objective - prev_objective <= _TOLERANCE * max(counts.sum(), 1):
            break
        expected_counts = prior + [
            np.bincount(buckets, mass, prior.shape[1])
            for mass in joint * (counts / mixture)
        ]
        weights = expected_counts / expected_counts.sum(axis=0)
        prev_objective = objective

    weights = weights.T.copy()
    for bucket in np.setdiff1d(np.arange(len(weights)), buckets):
        if bucket % _FREQUENCY_BANDS:
            weights[bucket] = weights[bucket - 1]
    return weights.reshape(num_components, _FREQUENCY_BANDS, num_components)


def score_corpus(corpus: CountedCorpus, weights: np.ndarray) -> DataFrame:
    """Score every document of a counted corpus; see :func:`score_texts`."""
    num_tokens = corpus.train_tokens
    num_docs = corpus.train_texts
    vocab_size = corpus.train_types
    component_weights = weights.reshape(-1, corpus.order + 1).T.copy()

    def score_block(block: TokenBlock, counts: list[np.ndarray]) -> pa.Table:
        mixture_probs = np.empty(len(block.tokens))
        for chunk, buckets, probs in _iter_component_probabilities(
            block, counts, num_tokens, num_docs, vocab_size
        ):
            mixture_probs[chunk] = (
                component_weights.take(buckets, axis=1) * probs
            ).sum(axis=0)
        unigram_probs = (counts[0] + 0.5) / (num_tokens + 0.5 * (vocab_size + 1))
        return pa.table(
            {
                "doc_id": pa.array(block.doc_ids, pa.int64()),
                "trained": block.trains,
                "n_tokens": block.lengths,
                "n_known": segment_reduce(counts[0] > 0, block.offsets),
                "unigram_score": segment_reduce(np.log10(unigram_probs), block.offsets),
                "score": segment_reduce(np.log10(mixture_probs), block.offsets),
            }
        )

    return corpus.map_blocks(score_block, _SCORES_SCHEMA).withColumns(
        {
            "perplexity": F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")),
            "train_tokens": F.lit(num_tokens).cast("bigint"),
        }
    )
