"""Tests for the array and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.llm.arrays import factorize_hashes
from riskloom.llm.examples import sample_examples
from riskloom.llm.frames import materialize, with_prefix_sums
from riskloom.llm.text import Words, iter_chunk_slices
from tests.llm.corpus import documents, generate_text

TEXTS = st.lists(
    st.none()
    | st.lists(
        st.sampled_from(["a", "B", "é", "\0", " ", "\n", "a" * 7, "b" * 16])
    ).map("".join)
)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 4))
def test_ngram_hashes_match_iff_ngrams_match(texts, ngram_size):
    tokenized_texts = [(text or "").encode().split() for text in texts]
    ngrams = [
        tuple(words[i : i + ngram_size])
        for words in tokenized_texts
        for i in range(len(words))
    ]
    actual_words = Words(pa.array(texts, pa.string()))
    hashes = actual_words.grams(ngram_size).tolist()
    assert actual_words.counts.tolist() == [len(words) for words in tokenized_texts]
    assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 60))
def test_chunks_cover_every_text_once(texts, chunk_size):
    chunks = [
        texts[chunk_slice]
        for chunk_slice in iter_chunk_slices(pa.array(texts, pa.string()), chunk_size)
    ]
    assert all(chunks) and [text for chunk in chunks for text in chunk] == texts


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1)))
def test_factorize_hashes_distinguishes_low_bit_differences(values):
    uniques, codes = factorize_hashes(np.array(values, np.uint64))
    assert uniques.tolist() == sorted(set(values)) and uniques[codes].tolist() == values


def test_prefix_sums_accumulate_across_partitions(spark, many_partitions):
    result_df = with_prefix_sums(
        spark.range(500), [F.desc("id")], rank=F.lit(1), before=F.col("id")
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (i, 499 - i, sum(range(i + 1, 500))) for i in range(500)
    ]


def test_materialize_uses_checkpoint_dir_and_preserves_config(spark):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(conf_key)
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )
    assert spark.conf.get(conf_key) == original_value


def test_sample_is_bounded_stratified_deduplicated_and_partition_independent(spark):
    rng = random.Random(0)
    rows = [
        (i, generate_text(rng, 10), "rare" if i < 5 else "usual") for i in range(600)
    ] + [(0, "a copy", "usual")] * 300
    docs_df = documents(spark, rows, "doc_id bigint, text string, lang string")
    sample = sample_examples(docs_df, F.col("lang"), 60, 1 << 20)
    texts = sample.texts.to_pylist()
    assert 20 < len(set(texts)) == len(texts) <= 60 and (sample.targets == 0).sum() == 5
    assert sample.class_rows.tolist() == [5, 895]
    assert (
        sample_examples(
            docs_df.repartition(5), F.col("lang"), 60, 1 << 20
        ).texts.to_pylist()
        == texts
    )
    assert (
        sum(
            map(
                len,
                sample_examples(docs_df, F.col("lang"), 600, 2000).texts.to_pylist(),
            )
        )
        < 3000
    )
