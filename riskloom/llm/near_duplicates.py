"""Near-duplicate detection with MinHash LSH banding, sequential Bayesian pruning and exact verification.

Texts with identical shingle sets collapse into one *node*, and nodes that match in a band share a *bucket*. Buckets
are never capped or exploded into pairs. Each node is first compared with the pivot (smallest node) of its buckets,
which resolves dense clusters of any size in linear time. Nodes of a bucket that remain in different components
are then compared pairwise, except those that provably have no match there. Both passes operate on *tiles*:
pairs of chunks from a bucket, bounded in rows and bytes. Each tile emits only a spanning forest of its edges.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import from_binary, lengths_to_offsets, to_binary, to_lists
from riskloom.llm.components import connected_components, find_local_roots
from riskloom.llm.frames import (
    map_text_batches,
    document_key,
    keeps_only_result,
    prefilter_by_keys,
    materialize,
    temp_column_name,
)
from riskloom.llm.minhash import MinHash

_SHINGLES_PER_NODE = 512
_CROWDED_CHUNKS = 4
_PAIRS_AT_ONCE = 1 << 15
_TILE = ["bucket", "low", "high"]


@keeps_only_result
def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), chunk_nodes: int = 1024
) -> DataFrame:
    """Return ``doc_id``, ``doc_key``, ``n_shingles``, ``component_id``, ``kept`` and ``leads`` for each input row.

    Texts are split on ASCII whitespace with A-Z lowercased; a text shorter than a shingle yields one shingle.
    Two texts are linked if the Jaccard similarity of their full shingle sets meets the threshold. ``component_id``
    is the smallest id in the connected component, and ``kept`` is true if it equals the row's id. ``chunk_nodes``
    bounds per-task memory and doesn't affect the result.

    Null texts and texts without words are never linked. Links depend only on the text, so duplicate rows get
    identical results. A null id is chosen only if its component has no other id. When ids tie, ``leads``
    flags exactly one ``doc_key`` per component. Other input columns are ignored.
    """
    keyed_docs = docs.select("doc_id", "text", document_key().alias("doc_key"))
    sketches = materialize(
        _compute_signatures(keyed_docs, minhash).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    # Nulls sort first by default, so lead with an is-null flag to sort them last.
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        "doc_key",
        "node",
        "n_shingles",
        "signature",
    )
    nodes = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min(sort_key).alias("first"))
    )
    nodes = materialize(nodes.select("digest", "first.*"))

    members = _bucket_members(nodes, minhash, chunk_nodes)
    candidates = materialize(
        nodes.join(members.select("node").distinct(), "node").select(
            "node", "doc_key", "signature"
        )
    )
    comparer = _CandidateComparer(
        minhash,
        candidates.drop("doc_key"),
        _build_shingle_sets(keyed_docs, candidates, minhash),
    )
    roots = connected_components(comparer.links(_build_pivot_tiles(members)))
    extra_edges = materialize(
        comparer.links(
            _tiles_across_components(_find_unresolved_members(members, roots, comparer))
        )
    )
    if not extra_edges.isEmpty():
        roots = connected_components(roots.union(extra_edges))

    with_roots = nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    leaders = materialize(
        with_roots.groupBy("root").agg(
            F.min(F.struct("unnamed", "doc_id", "doc_key")).alias("leader")
        )
    )
    leaders_by_digest = materialize(
        with_roots.join(leaders, "root").select("digest", "leader")
    )
    component_id = F.coalesce("leader.doc_id", "doc_id")
    return sketches.join(leaders_by_digest, "digest", "left").select(
        "doc_id",
        "doc_key",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        (F.coalesce("leader.doc_key", "doc_key") == F.col("doc_key")).alias("leads"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the row with the smallest id in each component, unchanged. Rows with equal id and text are deduplicated."""
    key_col = temp_column_name()
    leaders = (
        find_near_duplicates(docs, minhash)
        .filter("leads")
        .select(F.col("doc_key").alias(key_col))
        .distinct()
    )
    return (
        docs.withColumn(key_col, document_key())
        .dropDuplicates([key_col])
        .join(leaders, key_col, "left_semi")
        .drop(key_col)
    )


def _compute_signatures(keyed_docs: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> dict:
        shingles, offsets = minhash.shingle_sets(texts)
        return {
            "n_shingles": np.diff(offsets),
            "digest": [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(offsets)
            ],
            "signature": [
                row.tobytes() for row in minhash.signatures(shingles, offsets)
            ],
        }

    return map_text_batches(
        keyed_docs, sketch_batch, "n_shingles bigint, digest binary, signature binary"
    ).drop("text")


def _build_shingle_sets(
    keyed_docs: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Build full shingle sets only for nodes that share a bucket, since the sets are larger than their texts."""
    texts = prefilter_by_keys(
        keyed_docs, F.col("doc_key"), candidates.select("doc_key")
    ).dropDuplicates(["doc_key"])
    texts = texts.join(candidates, "doc_key").select("node", "text")
    shingle_sets = map_text_batches(
        texts,
        lambda batch: {"shingles": to_binary(*minhash.shingle_sets(batch))},
        "shingles binary",
    )
    return materialize(shingle_sets.drop("text"))


def _bucket_members(nodes: DataFrame, minhash: MinHash, chunk_nodes: int) -> DataFrame:
    """Return the members of all multi-node buckets, each with its ``load``, the fraction of a chunk it occupies.

    Buckets with identical members are deduplicated, keeping the one from the earliest band.
    """
    band_bytes = 2 * minhash.band_width
    load = (
        F.greatest(F.col("n_shingles") / _SHINGLES_PER_NODE, F.lit(1.0)) / chunk_nodes
    )
    banded = nodes.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(minhash.bands - 1)))
    )
    band_hash = F.xxhash64(
        "band", F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
    )
    # Store the band unhashed in the key's low bits so that buckets from different bands never collide.
    banded = banded.select(
        "node",
        load.alias("load"),
        (F.shiftleft(band_hash, 10) + F.col("band")).alias("bucket"),
    )
    band = F.col("bucket").bitwiseAND(1023)

    buckets = banded.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.min("node").alias("pivot"),
        F.bit_xor(F.xxhash64("node")).alias("membership"),
    )
    by_membership = buckets.filter("size > 1").groupBy("size", "pivot", "membership")
    unique_buckets = materialize(
        by_membership.agg(F.min_by("bucket", band).alias("bucket")).drop("membership")
    )
    members = prefilter_by_keys(
        banded, F.col("bucket"), unique_buckets.select("bucket")
    ).join(unique_buckets, "bucket")
    return materialize(members.withColumn("band", band))


def _chunk_id(num_chunks_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(num_chunks_col))


def _build_pivot_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each pivot (chunk -1) with each chunk of the nodes that share a bucket with it."""
    neighbours = materialize(
        members.filter("node != pivot").select("pivot", "node", "load").distinct()
    )
    pivots = materialize(
        neighbours.groupBy("pivot").agg(F.ceil(F.sum("load")).alias("chunks"))
    )
    chunked = neighbours.join(pivots, "pivot").select(
        "pivot", "node", _chunk_id("chunks").alias("high")
    )
    replicated_pivots = pivots.selectExpr(
        "pivot", "pivot AS node", "explode(sequence(0, chunks - 1)) AS high"
    )
    return chunked.union(replicated_pivots).selectExpr(
        "pivot AS bucket",
        "-1L AS low",
        "high",
        "IF(node = pivot, -1, high) AS chunk",
        "node",
        "node AS root",
        "0L AS band",
    )


def _find_multi_component_buckets(with_roots: DataFrame) -> DataFrame:
    """Return buckets that span multiple components, with chunk counts for the largest component and for the rest."""
    component_loads = with_roots.groupBy("bucket", "root").agg(
        F.sum("load").alias("load")
    )
    buckets = component_loads.groupBy("bucket").agg(
        F.count("*").alias("components"),
        F.max_by("root", "load").alias("largest"),
        F.ceil(F.max("load")).alias("inner_chunks"),
        F.ceil(F.sum("load") - F.max("load")).alias("outer_chunks"),
    )
    return materialize(buckets.filter("components > 1"))


def _find_unresolved_members(
    members: DataFrame, roots: DataFrame, comparer: _CandidateComparer
) -> DataFrame:
    """Return members that could still link two components, each with its ``root`` and its bucket's chunk counts.

    Boilerplate shared by many texts creates oversized buckets of nodes that don't match each other. Filtering
    those out takes linear time and loses no edges, so it is done wherever pairwise comparison would cost more.
    """
    with_roots = members.filter("size > 2 AND node != pivot").join(
        roots, "node", "left"
    )
    with_roots = materialize(
        with_roots.select(
            "bucket", "band", "node", "load", F.coalesce("root", "node").alias("root")
        )
    )
    unresolved_buckets = _find_multi_component_buckets(with_roots)
    is_oversized = F.col("outer_chunks") > _CROWDED_CHUNKS
    if not unresolved_buckets.filter(is_oversized).isEmpty():
        flagged = materialize(
            with_roots.join(
                unresolved_buckets.select("bucket", is_oversized.alias("crowded")),
                "bucket",
            )
        )
        isolated_nodes = comparer.loners(
            flagged.filter("crowded").select("node")
        ).withColumn("crowded", F.lit(True))
        with_roots = materialize(
            flagged.join(isolated_nodes, ["node", "crowded"], "left_anti").drop(
                "crowded"
            )
        )
        unresolved_buckets = _find_multi_component_buckets(with_roots)
    return with_roots.join(unresolved_buckets, "bucket")


def _tiles_across_components(unsettled: DataFrame) -> DataFrame:
    """Build tiles covering every pair in a bucket that has at least one node outside the largest component.

    Chunks of the largest component get negative ids and are never paired with each other.
    """
    in_largest = F.col("root") == F.col("largest")
    chunked = unsettled.withColumn(
        "chunk",
        F.when(in_largest, -1 - _chunk_id("inner_chunks")).otherwise(
            _chunk_id("outer_chunks")
        ),
    )
    paired_chunks = F.sequence(
        F.when(in_largest, 0).otherwise(-F.col("inner_chunks")),
        F.col("outer_chunks") - 1,
    )
    return chunked.withColumn("other", F.explode(paired_chunks)).selectExpr(
        "bucket",
        "least(chunk, other) AS low",
        "greatest(chunk, other) AS high",
        "chunk",
        "node",
        "root",
        "band",
    )


@dataclass(frozen=True)
class _CandidateComparer:
    minhash: MinHash
    signatures: DataFrame
    sets: DataFrame

    def links(self, tiles: DataFrame) -> DataFrame:
        """Return edges between components in ``tiles``. Shingle sets are joined only to nodes that pass pruning."""
        minhash = self.minhash
        candidates = (
            tiles.join(self.signatures, "node")
            .groupBy(_TILE)
            .applyInArrow(
                lambda tile: _prune_candidate_pairs(tile, minhash),
                "bucket bigint, low bigint, high bigint, node bigint, root bigint, partners array<bigint>",
            )
        )
        with_sets = candidates.join(self.sets, "node")
        return with_sets.groupBy(_TILE).applyInArrow(
            lambda tile: _verify_candidate_pairs(tile, minhash),
            "node bigint, root bigint",
        )

    def loners(self, nodes: DataFrame) -> DataFrame:
        """Return isolated nodes: those with too many unique shingles to match any other node in ``nodes``."""
        shingle_sets = self.sets.join(nodes.distinct(), "node").withColumn(
            "size", F.expr("length(shingles) DIV 8")
        )
        # Rehash only to get a numeric key. Collisions are safe: the shingle looks shared, so its node stays a candidate.
        shingle_hashes = F.expr(
            "transform(sequence(0, size - 1), i -> xxhash64(substring(shingles, int(8 * i + 1), 8)))"
        )
        node_shingles = shingle_sets.select(
            "node", "size", F.explode(shingle_hashes).alias("shingle")
        )
        shingle_counts = node_shingles.groupBy("shingle").agg(
            F.count("*").alias("holders"),
            F.min("node").alias("node"),
            F.min("size").alias("size"),
        )
        unique_counts = (
            shingle_counts.filter("holders = 1")
            .groupBy("node", "size")
            .agg(F.count("*").alias("own"))
        )
        return materialize(
            unique_counts.filter(
                ~self.minhash.reaches(F.col("size") - F.col("own"), F.col("size"))
            ).select("node")
        )


def _prune_candidate_pairs(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Return the nodes of a tile's pairs that pass pruning. Lower-chunk nodes list their candidates in ``partners``."""
    nodes, roots, chunks = (tile[name].to_numpy() for name in ("node", "root", "chunk"))
    low, high, band = (tile[name][0].as_py() for name in ("low", "high", "band"))
    signatures = from_binary(tile["signature"], np.uint16)[0].reshape(len(nodes), -1)
    earlier_bands = minhash.band_keys(signatures, band)
    low_rows = np.flatnonzero(chunks == low)
    high_rows = np.flatnonzero(chunks == high)

    pair_batches = []
    for batch in np.array_split(
        low_rows, len(low_rows) * len(high_rows) // _PAIRS_AT_ONCE + 1
    ):
        roots_differ = (np.less if low == high else np.not_equal).outer(
            roots[batch], roots[high_rows]
        )
        # Compare each pair only in the first band where it matches.
        left, right = np.nonzero(
            roots_differ
            & (earlier_bands[batch, None] != earlier_bands[high_rows]).all(axis=2)
        )
        pair_batches.append(
            minhash.survivors(signatures, batch[left], high_rows[right])
        )
    left, right = (np.concatenate(side) for side in zip(*pair_batches))

    counts = np.bincount(left, minlength=len(nodes))
    adjacency = tile.select([*_TILE, "node", "root"]).append_column(
        "partners", to_lists(nodes[right], lengths_to_offsets(counts))
    )
    return adjacency.filter(counts + np.bincount(right, minlength=len(nodes)) > 0)


def _verify_candidate_pairs(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Verify a tile's candidate pairs exactly and return a spanning forest of the components they connect."""
    nodes = tile["node"].to_numpy()
    partners = tile["partners"].combine_chunks()
    order = np.argsort(nodes)
    left = pc.list_parent_indices(partners).to_numpy()
    right = order[np.searchsorted(nodes[order], partners.flatten().to_numpy())]
    is_match = minhash.confirms(*from_binary(tile["shingles"], np.uint64), left, right)
    components, inverse = np.unique(tile["root"].to_numpy(), return_inverse=True)
    new_roots = components[
        find_local_roots(
            len(components), inverse[left[is_match]], inverse[right[is_match]]
        )
    ]
    return pa.table(
        {
            "node": components[new_roots != components],
            "root": new_roots[new_roots != components],
        }
    )
