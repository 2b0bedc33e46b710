"""Tests for the shuffle volume of iterative graph algorithms when there are too many node values to broadcast."""

from __future__ import annotations

import numpy as np
import pytest

from riskloom.graph.adjacency import BROADCAST_NODES
from riskloom.graph.blocks import pack, unpack
from riskloom.graph.model import IndexedGraph, TransactionGraph
from tests.costs import counting_costs


@pytest.fixture(scope="module")
def dense(spark) -> IndexedGraph:
    """Build a graph of 600 synthetic customers, each linked to about 30 of 200 merchants, including merchant 0."""
    transactions_df = spark.range(18_000).selectExpr(
        "id AS transaction_id",
        "id % 600 AS customer_id",
        "IF(id < 600, 0, pmod(hash(id), 200)) AS merchant_id",
        "CAST(1 + id % 97 AS DECIMAL(12,2)) AS amount",
        "TIMESTAMP_NTZ '2024-01-01' AS txn_ts",
    )
    return IndexedGraph.of(TransactionGraph(transactions_df))


@pytest.fixture(autouse=True)
def without_broadcasts(configure) -> None:
    configure({BROADCAST_NODES: "0"})


def collect_by_node(df) -> dict:
    return {(node_type, node_id): value for node_type, node_id, value in df.collect()}


@pytest.mark.parametrize(
    "values",
    [[], [0, 255], [256, 1], [2**32 - 1], [2**32, 3], [1.5, 2.0], [1e300, 0.0]],
)
def test_pack_unpack_round_trip_is_lossless(values):
    assert unpack(pack(np.array(values))).tolist() == values


def test_graph_construction_shuffles_each_transaction_once(spark):
    transactions_df = spark.range(5_000).selectExpr(
        "id AS transaction_id",
        "id % 500 AS customer_id",
        "id DIV 500 AS merchant_id",
        "CAST(1 + id % 97 AS DECIMAL(12,2)) AS amount",
        "TIMESTAMP_NTZ '2024-01-01' AS txn_ts",
    )
    with counting_costs(spark) as costs:
        assert TransactionGraph(transactions_df).edge_count == 5_000
    assert costs.shuffled_rows < 1.1 * 5_000
