"""Distributed n-gram counting: for each corpus token, look up the training counts of the n-grams ending at it.

Documents are packed into blocks of a few megabytes. Each block sends its distinct n-grams and their local
counts to shards that partition the hash range evenly. A shard sums the counts and responds to each block in
request order, so responses need no keys. Counts are never pruned and no count table is broadcast.

Each shard serves a group (*team*) of at most about a thousand blocks. With multiple groups, each shard merges its
group's requests and forwards them to the next level, as in a tree aggregation. Regardless of corpus size or n-gram
skew, a shard holds about a million entries, which are shuffled in packed batches rather than one per row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    GOLDEN_GAMMA,
    from_binary,
    factorize_hashes,
    lengths_to_offsets,
    run_lengths,
    run_start_mask,
    sort_hashes,
    to_binary,
)
from riskloom.llm.frames import materialize, text_column
from riskloom.llm.text import Words, iter_chunk_slices
from riskloom.session import shuffle_partitions

_START = np.uint64(0x243F6A8885A308D3)
_END = np.uint64(0xB7E151628AED2A6A)
_ENTRIES_PER_SHARD = 1_000_000
_TEAM_SIZE = 1024
_BLOCK_SCHEMA = (
    "doc_ids array<bigint>, trains array<boolean>, lengths array<bigint>, vocabulary binary, tokens binary, "
    "n_tokens bigint, train_tokens bigint, train_texts bigint"
)
_COUNT_REQUEST_SCHEMA = "shard bigint, asker bigint, grams binary, counts binary"
_COUNT_RESPONSE_SCHEMA = "shard bigint, asker bigint, counts binary, shard_types bigint"


class TokenBlock:
    """A batch of whole documents as one array of token hashes, with an end token after each text's words."""

    def __init__(self, row: dict):
        self.doc_ids = row["doc_ids"]
        self.trains = np.array(row["trains"], bool)
        self.lengths = np.array(row["lengths"], np.int64)
        self.offsets = lengths_to_offsets(self.lengths)
        byte_planes = np.frombuffer(
            pa.decompress(row["tokens"], 4 * row["n_tokens"], "zstd"), np.uint8
        ).reshape(4, -1)
        self.tokens = np.frombuffer(row["vocabulary"], np.uint64)[
            np.stack(byte_planes, axis=1).view("<u4").ravel()
        ]

    @staticmethod
    def pack(docs: pa.RecordBatch) -> dict:
        """Encode ``docs`` as a block row. Token ids follow descending frequency, so high bytes are mostly zero."""
        words = Words(docs["text"], lower_case=True)
        vocabulary, inverse = factorize_hashes(
            np.insert(words.hashes, words.offsets[1:], _END)
        )
        by_frequency = np.argsort(-np.bincount(inverse), kind="stable")
        token_ids = np.argsort(by_frequency).astype("<u4")[inverse]
        lengths = words.counts + 1
        is_train = docs["trains"].to_numpy(zero_copy_only=False)
        return {
            "doc_ids": docs["doc_id"].to_pylist(),
            "trains": is_train,
            "lengths": lengths,
            "vocabulary": vocabulary[by_frequency].tobytes(),
            "tokens": pa.compress(
                token_ids.view(np.uint8).reshape(-1, 4).T.tobytes(),
                "zstd",
                asbytes=True,
            ),
            "n_tokens": len(token_ids),
            "train_tokens": int(lengths[is_train].sum()),
            "train_texts": int(is_train.sum()),
        }

    def previous(self, values: np.ndarray, fill_value) -> np.ndarray:
        """Lag ``values`` by one token within each text, using ``fill_value`` for the first token."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1]] = fill_value
        return shifted

    def grams(self) -> Iterator[np.ndarray]:
        """Yield the hash of the n-gram ending at each token, for n = 1, 2, ...

        The low bit of each hash is cleared. Texts are left-padded with start tokens.
        """
        ngrams = self.tokens
        while True:
            yield ngrams & ~np.uint64(1)
            ngrams = self.previous(ngrams, _START)
            ngrams *= GOLDEN_GAMMA
            ngrams += self.tokens


@dataclass(frozen=True)
class CountedCorpus:
    """A corpus packed into blocks, with the training counts of each block's n-grams and the training set totals."""

    order: int
    blocks: DataFrame
    answers: DataFrame
    train_tokens: int
    train_texts: int
    train_types: int

    def map_blocks(
        self,
        func: Callable[[TokenBlock, list[np.ndarray]], pa.Table],
        schema: str,
        deleted: bool = False,
    ) -> DataFrame:
        """Call ``func`` with each block and, for n from 1 to ``order``, the count of the n-gram ending at each token.

        If ``deleted`` is true, counts are leave-one-out: each training text's own occurrences are subtracted.
        """
        order = self.order
        count_dtype = _count_dtype(self.train_tokens)

        def process_block(blocks: pa.Table, responses: pa.Table) -> pa.Table:
            block = TokenBlock(blocks.to_pylist()[0])
            totals, _ = from_binary(
                responses.sort_by([("n", "ascending"), ("shard", "ascending")])[
                    "counts"
                ],
                count_dtype,
            )
            doc_indices = np.repeat(
                np.arange(len(block.lengths), dtype=np.int32), block.lengths
            )
            counts = []
            for ngrams in islice(block.grams(), order):
                sorted_ngrams, sort_indices = sort_hashes(ngrams)
                is_run_start = run_start_mask(sorted_ngrams)
                sorted_counts = totals.take(np.cumsum(is_run_start, dtype=np.int32) - 1)
                if deleted:
                    sorted_doc_indices = doc_indices.take(sort_indices)
                    doc_counts = run_lengths(
                        is_run_start | run_start_mask(sorted_doc_indices)
                    )
                    sorted_counts -= np.repeat(
                        doc_counts.astype(count_dtype), doc_counts
                    ) * block.trains.take(sorted_doc_indices)
                counts.append(np.empty_like(sorted_counts))
                counts[-1][sort_indices] = sorted_counts
                totals = totals[np.count_nonzero(is_run_start) :]
            return func(block, counts)

        return (
            self.blocks.groupBy("block")
            .cogroup(self.answers.groupBy("asker"))
            .applyInArrow(process_block, schema)
        )


def count_ngrams(
    docs: DataFrame, is_train: Column, order: int = 3, block_bytes: int = 4 << 20
) -> CountedCorpus:
    """Count n-grams up to ``order`` in rows where ``is_train`` is true, and look up the counts for all rows' tokens."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_chunk_slices(batch["text"], block_bytes):
                row = TokenBlock.pack(batch[rows])
                doc_ids = pa.array([row.pop("doc_ids")], pa.list_(pa.int64()))
                yield pa.record_batch(
                    {
                        "doc_ids": doc_ids,
                        **{name: [value] for name, value in row.items()},
                    }
                )

    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        text_column().alias("text"),
        F.coalesce(is_train, F.lit(False)).alias("trains"),
    )
    blocks = materialize(
        texts.mapInArrow(pack_blocks, _BLOCK_SCHEMA).withColumn(
            "block", F.monotonically_increasing_id()
        )
    )
    totals = blocks.agg(
        F.count("*"), *map(F.sum, ("n_tokens", "train_tokens", "train_texts"))
    ).first()
    num_blocks, num_tokens, train_tokens, train_texts = (total or 0 for total in totals)

    num_shards = max(
        shuffle_partitions(docs.sparkSession), num_tokens // _ENTRIES_PER_SHARD
    )
    level = _ShardLevel(
        max(num_blocks, 1), num_shards, _count_dtype(train_tokens)
    ).above()
    # Process one order at a time so that shuffle files hold only one order's n-grams.
    responses, root_responses = zip(
        *(
            _resolve_count_requests(level, _build_count_requests(blocks, n, level))
            for n in range(1, order + 1)
        )
    )
    train_types = (
        root_responses[0]
        .select("shard", "shard_types")
        .distinct()
        .agg(F.sum("shard_types"))
        .first()[0]
        or 0
    )
    all_responses = reduce(
        DataFrame.union,
        (df.withColumn("n", F.lit(n)) for n, df in enumerate(responses, 1)),
    )
    return CountedCorpus(
        order, blocks, all_responses, train_tokens, train_texts, train_types
    )


def _count_dtype(train_tokens: int) -> type:
    return np.int32 if train_tokens < 2**31 else np.int64


def _build_count_requests(blocks: DataFrame, n: int, level: _ShardLevel) -> DataFrame:
    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            block = TokenBlock(row)
            # The unused low bit flags occurrences in training texts, which are the only ones counted.
            flagged = np.sort(
                next(islice(block.grams(), n - 1, None))
                | np.repeat(block.trains, block.lengths)
            )
            run_ends = np.flatnonzero(np.append(run_start_mask(flagged >> 1)[1:], True))
            counts = np.diff(
                np.cumsum(flagged & 1).take(run_ends), prepend=np.uint64(0)
            )
            yield level.ask(
                row["block"], row["lot"], flagged.take(run_ends) & ~np.uint64(1), counts
            )

    return blocks.withColumn("lot", F.xxhash64("block")).mapInArrow(
        emit_requests, _COUNT_REQUEST_SCHEMA
    )


@dataclass(frozen=True)
class _ShardLevel:
    """An aggregation level of about ``all_shards`` shards in ``teams`` groups, each covering the full hash range."""

    teams: int
    all_shards: int
    count_type: type

    @property
    def team_shards(self) -> int:
        return -(-self.all_shards // self.teams)

    def above(self) -> _ShardLevel:
        return replace(self, teams=-(-self.teams // _TEAM_SIZE))

    def ask(
        self,
        requester_id: int,
        routing_key: int,
        ngrams: np.ndarray,
        counts: np.ndarray,
    ) -> pa.RecordBatch:
        """Split sorted, distinct n-grams and their counts into per-shard requests. ``routing_key`` selects the group."""
        shard = ((ngrams >> 32) * np.uint64(self.team_shards) >> 32).view(np.int64)
        offsets = np.append(np.flatnonzero(run_start_mask(shard)), len(ngrams))
        return pa.record_batch(
            {
                "shard": routing_key % self.teams * self.team_shards
                + shard[offsets[:-1]],
                "asker": np.full(len(offsets) - 1, requester_id),
                "grams": to_binary(ngrams, offsets),
                "counts": to_binary(counts.astype(self.count_type), offsets),
            }
        )


def _resolve_count_requests(
    level: _ShardLevel, requests_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return global counts for each request, and the responses of the root level, where each n-gram has one shard."""

    def sum_counts(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ngrams, inverse = factorize_hashes(from_binary(requests["grams"], np.uint64)[0])
        totals = np.bincount(
            inverse, from_binary(requests["counts"], level.count_type)[0]
        )
        return ngrams, totals.astype(level.count_type), inverse

    def build_responses(
        requests: pa.Table, totals: np.ndarray, inverse: np.ndarray
    ) -> pa.Table:
        offsets = lengths_to_offsets(
            pc.binary_length(requests["counts"]).to_numpy() // totals.itemsize
        )
        return pa.table(
            {
                "shard": requests["shard"],
                "asker": requests["asker"],
                "counts": to_binary(totals.take(inverse), offsets),
                "shard_types": np.full(len(requests), np.count_nonzero(totals)),
            }
        )

    if level.teams == 1:
        responses = materialize(
            requests_df.groupBy("shard").applyInArrow(
                lambda t: build_responses(t, *sum_counts(t)[1:]), _COUNT_RESPONSE_SCHEMA
            )
        )
        return responses, responses

    def forward_requests(requests: pa.Table) -> pa.Table:
        shard = requests["shard"][0].as_py()
        return pa.table(
            parent_level.ask(
                shard, shard // level.team_shards, *sum_counts(requests)[:2]
            )
        )

    def relay_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        totals, _ = from_binary(responses.sort_by("shard")["counts"], level.count_type)
        return build_responses(requests, totals, sum_counts(requests)[2])

    parent_level = level.above()
    by_shard = materialize(requests_df).groupBy("shard")
    parent_responses, root_responses = _resolve_count_requests(
        parent_level, by_shard.applyInArrow(forward_requests, _COUNT_REQUEST_SCHEMA)
    )
    return (
        materialize(
            by_shard.cogroup(parent_responses.groupBy("asker")).applyInArrow(
                relay_responses, _COUNT_RESPONSE_SCHEMA
            )
        ),
        root_responses,
    )
