"""Mix sources to target weights by weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source first contributes as many full epochs as fit its target. To fill the remainder, each document gets an
exponential sampling key divided by its quality weight, and documents are selected in ascending key order until
the target is met. Prefix sums are range-partitioned, so even a very large source is spread across many tasks.
"""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import segment_reduce
from riskloom.llm.frames import (
    map_text_batches,
    document_key,
    literal_array,
    materialize,
    with_prefix_sums,
    uniform_hash,
    temp_column_name,
)
from riskloom.llm.text import Words, count_occurrences
from riskloom.operators.skew import salted_join

SourceWeights = Mapping[str | None, float] | Sequence[float]


def with_document_weights(docs: DataFrame) -> DataFrame:
    """Add ``size`` (word count, split on ASCII whitespace) and a heuristic ``quality_weight`` from 0 to 1.

    The weight is the fraction of distinct word bigrams times the fraction of word bytes that aren't
    punctuation. Both columns are 0 for null or empty text. A classifier score can be used as the weight instead.
    """

    def compute_weights(texts: pa.Array) -> dict:
        words = Words(texts)
        distinct_bigrams = np.rint(
            segment_reduce(
                1 / count_occurrences(words.grams(2), words.offsets), words.offsets
            )
        )
        word_bytes = np.maximum(
            segment_reduce(words.ends - words.starts, words.offsets), 1
        )
        non_punct_frac = 1 - words.count_bytes(string.punctuation.encode()) / word_bytes
        return {
            "size": words.counts,
            "quality_weight": distinct_bigrams
            / np.maximum(words.counts, 1)
            * non_punct_frac,
        }

    return map_text_batches(docs, compute_weights, "size bigint, quality_weight double")


def _source_weight(weights: SourceWeights) -> Column:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or not all(0 <= weight < float("inf") for weight in values):
        raise ValueError("source weights must be given, finite and not negative")
    if not isinstance(weights, Mapping):
        return literal_array(values, "double")[
            (F.col("rank") % len(values)).cast("int")
        ]
    map_args = [
        F.lit(item)
        for pair in zip(weights, values)
        if pair[0] is not None
        for item in pair
    ]
    lookup = F.try_element_at(
        F.create_map(*map_args).cast("map<string, double>"), F.col("source")
    )
    return F.when(F.col("source").isNull(), float(weights.get(None, 0))).otherwise(
        F.coalesce(lookup, F.lit(0.0))
    )


def _compute_source_targets(
    sizes: DataFrame, weights: SourceWeights, budget_share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's ``source_size``, ``target`` and ``source_start`` (total size of preceding sources)."""
    totals = materialize(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sources = with_prefix_sums(
        totals,
        [F.asc_nulls_last("source")],
        rank=F.lit(1),
        source_start=F.col("source_size"),
    )
    weight = _source_weight(weights)
    cap = F.col("source_size") * float(max_epochs)

    # Each iteration caps the sources that exceed max_epochs and redistributes the remaining budget to the others.
    scale, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * scale > cap
        num_capped, total, capped_size, active_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("source_size"))),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not active_weight:
            return sources.withColumn("target", F.least(weight * scale, cap))
        scale = (budget_share * total - max_epochs * (capped_size or 0)) / active_weight
        prev_num_capped = num_capped


def plan_mix(
    docs: DataFrame,
    weights: SourceWeights,
    budget_share: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Add per-source ``source_size`` and ``target``, and per-document ``copies`` and ``taken`` (sampled size).

    Requires ``doc_id``, ``source``, ``size`` and ``quality_weight``. The budget, ``budget_share`` times the total
    size, is allocated by ``weights``: either a mapping, where unlisted sources get weight 0, or a sequence assigned
    round-robin to the sources in code point order, nulls last. Each target is capped at ``max_epochs`` times the
    source's size, and the excess is redistributed. Documents are never split and the last one is included if half
    of it fits, so a target is missed by at most half a document. The mix is deterministic for a given input and seed.

    A null source is treated as a separate source. Documents with a null or non-positive size are never sampled.
    Those with a null, NaN or non-positive quality weight are sampled last. Ties are broken by ID, and duplicate
    rows are treated as separate documents.
    """
    row_id = temp_column_name()
    indexed_docs = materialize(docs.withColumn(row_id, F.monotonically_increasing_id()))
    quality = F.nanvl(F.col("quality_weight").cast("double"), F.lit(0.0))
    exponential_draw = -F.log(uniform_hash(F.lit(seed), "doc_id", "size", quality))
    keyed = indexed_docs.select(
        row_id,
        "doc_id",
        F.col("source").cast("string").alias("source"),
        F.greatest(F.col("size").cast("bigint"), F.lit(0)).alias("size"),
        F.when(quality > 0, exponential_draw / quality)
        .otherwise(float("inf"))
        .alias("key"),
    )
    sources = _compute_source_targets(
        keyed, weights, budget_share, max_epochs
    ).withColumnRenamed("source", "of_source")
    ranked = with_prefix_sums(
        keyed,
        [F.asc_nulls_last("source"), "key", "doc_id", "size", row_id],
        start=F.col("size"),
    )

    full_epochs = F.floor(F.try_divide("target", "source_size"))
    midpoint = F.col("start") - F.col("source_start") + F.col("size") / 2
    in_partial_epoch = midpoint <= F.col("target") - full_epochs * F.col("source_size")
    copies = F.when(
        F.col("size") > 0, full_epochs + in_partial_epoch.cast("bigint")
    ).otherwise(0)
    plan = ranked.join(sources, F.col("source").eqNullSafe(F.col("of_source"))).select(
        row_id,
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )
    return (
        indexed_docs.drop("source_size", "target", "copies", "taken")
        .join(plan, row_id)
        .drop(row_id)
    )


def mix_documents(
    docs: DataFrame,
    weights: SourceWeights,
    budget_share: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Return each row of ``docs``, unchanged, repeated as many times as :func:`plan_mix` specifies.

    Planning excludes the text column, so the texts are shuffled only once, to join them to the plan.
    """
    join_key = temp_column_name()
    metadata = F.struct(docs.colRegex("`(?!text$).*`")).cast("string")
    keyed = docs.withColumn(
        join_key, F.concat_ws(":", document_key(), F.xxhash64(metadata))
    )
    weighted_docs = with_document_weights(
        keyed.select(join_key, "doc_id", "source", "text")
    ).drop("text")
    plan = plan_mix(weighted_docs, weights, budget_share, max_epochs, seed)
    sampled = materialize(
        plan.select(
            F.explode(F.array_repeat(join_key, F.col("copies").cast("int"))).alias(
                join_key
            )
        )
    )
    return salted_join(sampled, keyed.dropDuplicates([join_key]), [join_key]).drop(
        join_key
    )
