"""Tests for graph algorithms with no SQL equivalent, against textbook reference implementations."""

from __future__ import annotations

import random
import statistics
from datetime import datetime
from decimal import Decimal

import pytest
from riskloom.plans import graph as jobs
from riskloom.plans import graph_sql
from riskloom.sources.files import read_report
from riskloom.sources.inputs import read_table
from tests import awkward, graphs
from tests.compare import fetch_sql_rows


def write_pairs(data_dir, edges) -> str:
    rows = [
        {
            "transaction_id": str(index),
            "customer_id": customer,
            "merchant_id": merchant,
            "amount": Decimal(amount),
            "posted_at": datetime(2024, 1, 1),
        }
        for index, (customer, merchant, amount) in enumerate(edges)
    ]
    awkward.write_table(data_dir, "card_transactions", rows)
    return str(data_dir)


def index_by_node(rows, column):
    return {(row.node_type, row.node_id): row[column] for row in rows}


def test_betweenness_is_exact_on_small_graph(spark, awkward_dir):
    exact = graphs.betweenness(graphs.load_graph(awkward_dir))
    expected = {
        node_id: value
        for (node_type, node_id), value in exact.items()
        if node_type == "customer"
    }
    assert dict(
        jobs.betweenness_centrality(spark, awkward_dir).collect()
    ) == pytest.approx(expected, rel=1e-9, abs=0)


def assert_good_communities(rows, data_dir):
    graph = graphs.load_graph(data_dir)
    community_by_node = index_by_node(rows, "community_id")
    assert len(rows) == len(graph)
    assert graphs.modularity(graph, community_by_node) >= 0.9 * graphs.modularity(
        graph, graphs.sequential_louvain(graph)
    )
    merchant_risks = {
        row["merchant_id"]: row["risk_score"]
        for row in fetch_sql_rows("SELECT * FROM merchants", data_dir)
    }
    for community_id, size, density, risk in {tuple(row)[2:] for row in rows}:
        members = {node for node in graph if community_by_node[node] == community_id}
        internal_degree = sum(
            neighbor in members for node in members for neighbor in graph[node]
        )
        scores = [
            merchant_risks.get(node_id) or 0
            for node_type, node_id in members
            if node_type == "merchant"
        ]
        assert members <= set(graphs.shortest_paths(graph, min(members)))
        assert size == len(members)
        assert density == pytest.approx(internal_degree / max(size * (size - 1), 1))
        assert risk == pytest.approx(statistics.mean(scores or [0]))


def test_louvain_on_sample_graph(spark, sample_dir):
    assert_good_communities(
        jobs.louvain_communities(spark, sample_dir).collect(), sample_dir
    )


def test_louvain_on_sparse_graph_requiring_multiple_levels(spark, tmp_path):
    rng = random.Random(5)
    ring = [
        (f"c{n}", f"m{(n + step) % 90}", rng.randint(5, 500))
        for n in range(90)
        for step in (0, 1)
    ]
    awkward.write_table(
        tmp_path, "merchants", [{"merchant_id": "m1", "risk_score": 0.8}]
    )
    assert_good_communities(
        jobs.louvain_communities(spark, write_pairs(tmp_path, ring)).collect(),
        str(tmp_path),
    )


def test_communities_are_independent_of_partitioning(spark, awkward_dir, request):
    broadcast_rows = sorted(jobs.louvain_communities(spark, awkward_dir).collect())
    request.getfixturevalue("at_scale")
    partitioned_rows = sorted(jobs.louvain_communities(spark, awkward_dir).collect())
    assert index_by_node(broadcast_rows, "community_id") == index_by_node(
        partitioned_rows, "community_id"
    )
    assert_good_communities(partitioned_rows, awkward_dir)


def test_approximate_peer_counts_are_within_ten_percent(
    spark, sample_dir, awkward_dir, at_scale
):
    for data_dir in (sample_dir, awkward_dir):
        estimated = {
            row.customer_id: row
            for row in jobs.ego_network_reach(spark, data_dir).collect()
        }
        exact = fetch_sql_rows(graph_sql.EXACT_PEER_COUNTS, data_dir)
        assert len(estimated) == len(exact)
        for row in exact:
            assert estimated[row["customer_id"]].num_merchants == row["num_merchants"]
            assert estimated[row["customer_id"]].peer_count == pytest.approx(
                row["peer_count"], rel=0.1
            )


@pytest.mark.parametrize("depth", [1, 4])
def test_ego_networks_of_selected_customers(spark, awkward_dir, depth):
    graph = graphs.load_graph(awkward_dir)
    egos = ["timeless", "bridge", "refunded"]
    expected = []
    for ego in egos:
        hops = {
            node: distance
            for node, (distance, _) in graphs.shortest_paths(
                graph, ("customer", ego)
            ).items()
            if distance <= depth
        }
        expected += [
            (ego, node[1], neighbor[1], hops[node])
            for node in hops
            if node[0] == "customer"
            for neighbor in graph[node]
            if neighbor in hops
        ]
    actual = (
        jobs.ego_network(
            spark, awkward_dir, egos=[*egos, "bridge", "nobody"], depth=depth
        )
        .drop("weight")
        .collect()
    )
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_min_edge_weight_drops_edges_but_keeps_nodes(spark, awkward_dir, tmp_path):
    graph = graphs.load_graph(awkward_dir)
    expected_edge_count = (
        sum(
            weight >= 5 for neighbors in graph.values() for weight in neighbors.values()
        )
        // 2
    )
    assert (
        jobs.graph_edges(spark, awkward_dir, str(tmp_path), min_edge_weight=5).count()
        == expected_edge_count
    )
    assert read_report(spark, str(tmp_path), "graph") == {
        "nodes": len(graph),
        "edges": expected_edge_count,
    }


def test_propagated_risk_decays_over_multiple_hops(spark, tmp_path):
    awkward.write_table(
        tmp_path, "merchants", [{"merchant_id": "m", "risk_score": 0.8}]
    )
    awkward.write_table(
        tmp_path, "customer_profiles", [{"customer_id": "c", "risk_score": 0.2}]
    )
    rows = jobs.risk_propagation(
        spark, write_pairs(tmp_path, [("c", "m", 9)]), depth=3, decay=0.1
    ).collect()
    assert index_by_node(rows, "propagated_risk") == pytest.approx(
        {("customer", "c"): 0.828, ("merchant", "m"): 0.282}
    )
