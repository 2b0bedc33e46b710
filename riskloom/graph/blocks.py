"""Edge blocks partitioned by customer, for algorithms that propagate values from merchants to customers and back.

All edges of a customer are in one block, so both steps run within a single task. Spark then transfers one value
per merchant and block, whereas a join with the edges would transfer one per edge in each direction.
"""

from __future__ import annotations

import struct
from collections.abc import Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.graph.model import IndexedGraph
from riskloom.sources.scratch import materialize

BLOCK_EDGES = "spark.riskloom.blockEdges"
_DEFAULT_BLOCK_EDGES = 10_000_000
_MIN_BLOCKS = 3
_HEADER, _CODEC = "<cI", "zstd"
_BLOCK_SCHEMA = "block int, customers binary, merchants binary, degrees binary, ends binary, weights binary"


def pack(values: np.ndarray) -> bytes:
    """Serialize non-negative numbers by losslessly downcasting, byte-shuffling and compressing them."""
    if (max_value := values.max(initial=0)) < 2**32:
        downcast = values.astype(np.min_scalar_type(int(max_value)))
        values = downcast if np.array_equal(downcast, values) else values
    shuffled_bytes = (
        values.view(np.uint8).reshape(-1, values.itemsize).T.copy().tobytes()
    )
    return struct.pack(_HEADER, values.dtype.char.encode(), len(values)) + pa.compress(
        shuffled_bytes, _CODEC, asbytes=True
    )


def unpack(packed: bytes) -> np.ndarray:
    """Deserialize an array written by :func:`pack`."""
    type_code, count = struct.unpack_from(_HEADER, packed)
    dtype = np.dtype(type_code.decode())
    shuffled_bytes = pa.decompress(
        packed[struct.calcsize(_HEADER) :], count * dtype.itemsize, _CODEC
    )
    return (
        np.stack(
            np.frombuffer(shuffled_bytes, np.uint8).reshape(dtype.itemsize, count),
            axis=1,
        )
        .ravel()
        .view(dtype)
    )


def build_customer_blocks(graph: IndexedGraph, weighted: bool) -> tuple[DataFrame, int]:
    """Return one row per non-empty block, and the block count. ``weighted`` keeps only positive-weight edges."""
    edges_per_block = int(
        graph.arcs.sparkSession.conf.get(BLOCK_EDGES, str(_DEFAULT_BLOCK_EDGES))
    )
    num_blocks = max(_MIN_BLOCKS, -(-graph.arc_count // (2 * edges_per_block)))

    def build_block(edges: pa.Table) -> pa.Table:
        customers, customer_indices, degrees = np.unique(
            edges["node"].to_numpy(), return_inverse=True, return_counts=True
        )
        merchants, merchant_indices = np.unique(
            edges["target"].to_numpy(), return_inverse=True
        )
        order = np.argsort(customer_indices * len(merchants) + merchant_indices)
        arrays = {
            "customers": np.diff(customers, prepend=0),
            "merchants": np.diff(merchants, prepend=0),
            "degrees": degrees,
            "ends": merchant_indices[order],
            "weights": edges["weight"].to_numpy()[order] if weighted else np.zeros(0),
        }
        return pa.table(
            {
                "block": edges["block"][:1],
                **{name: [pack(values)] for name, values in arrays.items()},
            }
        )

    edges = graph.arcs.filter("NOT to_customer").selectExpr(
        f"int(node % {num_blocks}) AS block", "node", "target", "weight"
    )
    edges = edges.filter("weight > 0") if weighted else edges.drop("weight")
    return (
        materialize(
            edges.repartitionById(num_blocks, "block")
            .groupBy("block")
            .applyInArrow(build_block, _BLOCK_SCHEMA)
        ),
        num_blocks,
    )


class EdgeBlock:
    """A row of :func:`build_customer_blocks`, decoded in a task. Value arrays follow its customer or merchant order.

    Edges are stored by customer in compressed sparse row (CSR) layout; ``ends`` holds each edge's merchant index.
    """

    def __init__(self, row: Mapping[str, bytes]):
        self.customers, self.merchants = (
            unpack(row[side]).cumsum(dtype=int) for side in ("customers", "merchants")
        )
        self.degrees = unpack(row["degrees"]).astype(int)
        self.ends = unpack(row["ends"])
        self.weights = unpack(row["weights"]).astype(float, copy=False)
        self.starts = self.degrees.cumsum() - self.degrees

    def at_merchants(self, nodes: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Align the values of ``nodes`` to this block's merchants, using 0 for merchants not in ``nodes``."""
        indices = np.minimum(
            np.searchsorted(self.merchants, nodes), len(self.merchants) - 1
        )
        in_block = self.merchants.take(indices) == nodes
        aligned = np.zeros(len(self.merchants))
        aligned[indices[in_block]] = values[in_block]
        return aligned

    def to_customers(self, values: np.ndarray) -> np.ndarray:
        """Return the unweighted sum of adjacent merchants' values for each customer."""
        return _scatter_add(values, *self._by_merchant, len(self.customers))

    def to_merchants(self, values: np.ndarray) -> np.ndarray:
        """Return the unweighted sum of adjacent customers' values for each merchant."""
        return _scatter_add(
            values, self.starts, self.degrees, self.ends, len(self.merchants)
        )

    @cached_property
    def _by_merchant(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        num_customers = len(self.customers)
        degrees = np.bincount(self.ends)
        customer_indices = (
            np.sort(
                self.ends.astype(int) * num_customers
                + np.arange(num_customers).repeat(self.degrees)
            )
            % num_customers
        )
        return (
            degrees.cumsum() - degrees,
            degrees,
            customer_indices.astype(np.min_scalar_type(num_customers)),
        )


def _scatter_add(
    values: np.ndarray,
    starts: np.ndarray,
    degrees: np.ndarray,
    targets: np.ndarray,
    size: int,
) -> np.ndarray:
    """Sum source node values into their edges' targets, skipping sources whose value is zero."""
    sources = np.flatnonzero(values != 0)
    if not len(sources):
        return np.zeros(size)
    edge_counts = degrees.take(sources)
    edge_indices = (starts.take(sources) - edge_counts.cumsum() + edge_counts).repeat(
        edge_counts
    )
    edge_indices += np.arange(len(edge_indices))
    return np.bincount(
        targets.take(edge_indices), values.take(sources).repeat(edge_counts), size
    )
