"""Tests for source mixing: targets against a bisection reference, selection against weighted sampling probabilities."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from riskloom.llm.mixing import mix_documents, plan_mix, with_document_weights
from tests.llm.corpus import (
    documents,
    sort_rows,
    lower,
    generate_text,
    with_edge_case_rows,
)

SIZED_DOCUMENT_SCHEMA = (
    "doc_id bigint, source string, size bigint, quality_weight double"
)
RNG = random.Random(0)
SOURCES = ["B", "a", "hot", "small", "é", "￿", "😀", None]
ROWS = [
    *(
        (
            i,
            RNG.choices(SOURCES, [2, 3, 20, 1, 4, 2, 6, 3])[0],
            RNG.randint(1, 90),
            RNG.random(),
        )
        for i in range(900)
    ),
    *[(7, "hot", 50, 0.5)] * 300,
    (None, "a", 5, None),
    (None, "a", None, 1.0),
    (1, "a", 0, 1.0),
    (2, "a", 9, math.nan),
    (3, "a", 9, -1.0),
]


def targets(sizes: dict, weights: dict, budget_share: float, max_epochs: float) -> dict:
    low, high = 0.0, 1e9
    for _ in range(200):
        mid = (low + high) / 2
        allocations = {
            source: min(weights[source] * mid, max_epochs * size)
            for source, size in sizes.items()
        }
        low, high = (
            (mid, high)
            if sum(allocations.values()) < budget_share * sum(sizes.values())
            else (low, mid)
        )
    return allocations


@pytest.mark.parametrize(
    "weights, share, epochs",
    [
        ((3, 1, 2), 1.5, 2),
        ({"hot": 1, "a": 5, None: 1}, 0.4, 1.5),
        ((1,), 9, 3),
    ],
)
def test_targets_are_allocated_by_weight_and_use_full_epochs_first(
    spark, many_partitions, weights, share, epochs
):
    plan = plan_mix(
        documents(spark, ROWS, SIZED_DOCUMENT_SCHEMA), weights, share, epochs
    ).collect()
    sizes = {
        source: sum(row[2] or 0 for row in ROWS if row[1] == source)
        for source in SOURCES
    }
    source_weights = {
        source: (
            weights.get(source, 0)
            if isinstance(weights, dict)
            else weights[index % len(weights)]
        )
        for index, source in enumerate(SOURCES)
    }
    assert len(plan) == len(ROWS) and {row.key for row in plan} == {"extra"}
    for source, target in targets(sizes, source_weights, share, epochs).items():
        source_rows = [row for row in plan if row.source == source]
        full_epochs = int(target / sizes[source])
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 45
        assert all(row.taken == row.copies * (row.size or 0) for row in source_rows)
        assert {row.copies for row in source_rows if row.size} <= {
            full_epochs,
            min(full_epochs + 1, math.ceil(epochs)),
        }


def test_sampling_follows_quality_weights_and_is_deterministic(spark):
    docs_df = spark.range(6000).selectExpr(
        "id AS doc_id", "'only' AS source", "1 AS size", "id % 3 * 2 AS quality_weight"
    )

    def sample_doc_ids(df, seed: int = 0) -> set[int]:
        return {
            row.doc_id
            for row in plan_mix(df, [1], 0.25, seed=seed).filter("copies > 0").collect()
        }

    sampled_ids = sample_doc_ids(docs_df)
    drop_rates = {
        group: 1 - count / 2000
        for group, count in Counter(doc_id % 3 for doc_id in sampled_ids).items()
    }
    assert (
        len(sampled_ids) == 1500
        and 0 not in drop_rates
        and drop_rates[2] == pytest.approx(drop_rates[1] ** 2, abs=0.04)
    )
    assert (
        sample_doc_ids(docs_df.repartition(3))
        == sampled_ids
        != sample_doc_ids(docs_df, seed=1)
    )


def test_upsampling_repeats_rows_unchanged(spark):
    texts = [generate_text(RNG, 40) for _ in range(20)] + ["again " * 50_000]
    docs_df = documents(
        spark,
        [(*row, None) for row in with_edge_case_rows(texts)],
        "doc_id bigint, text string, source string",
    )
    weighted_rows = with_document_weights(docs_df).collect()
    assert all(
        row.size == len(lower(row.text).split()) and 0 <= row.quality_weight <= 1
        for row in weighted_rows
    )
    assert (
        weighted_rows[0].quality_weight > 0.9 > 0.01 > weighted_rows[20].quality_weight
    )
    nonblank_rows = [row for row in docs_df.collect() if lower(row.text).split()]
    assert sort_rows(
        mix_documents(docs_df, [1], budget_share=2).collect()
    ) == sort_rows(nonblank_rows * 2)


def test_handles_empty_table_and_rejects_negative_weights(spark):
    assert plan_mix(documents(spark, [], SIZED_DOCUMENT_SCHEMA), [1]).collect() == []
    with pytest.raises(ValueError, match="weights"):
        plan_mix(documents(spark, [], SIZED_DOCUMENT_SCHEMA), [-1])
