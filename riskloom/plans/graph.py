"""Analytics jobs for the customer-merchant graph."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.graph import pagerank as ranking
from riskloom.graph import risk, structure
from riskloom.graph.betweenness import betweenness, source_count
from riskloom.graph.communities import Louvain, community_features
from riskloom.graph.features import GraphSettings, customer_graph_features
from riskloom.graph.model import (
    NODE_COLUMNS,
    IndexedGraph,
    TransactionGraph,
    customers_of,
)
from riskloom.policy import SEED
from riskloom.sources import files
from riskloom.sources.inputs import read_table, read_tables
from riskloom.sources.scratch import resolve_output_dir
from riskloom.sources.tables import publish


def _load_graph(
    spark: SparkSession, data_dir: str, min_edge_weight: float = 0.0
) -> TransactionGraph:
    return TransactionGraph(
        read_table(spark, data_dir, "card_transactions"), min_edge_weight
    )


def _write_size_report(graph: TransactionGraph, output_dir: str) -> None:
    files.write_report(
        graph.spark,
        output_dir,
        "graph",
        {"nodes": graph.node_count, "edges": graph.edge_count},
    )


def graph_edges(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_edge_weight: float = 0.0,
) -> DataFrame:
    """Build the weighted graph, write its nodes and edges, and return the edges."""
    output_dir = resolve_output_dir(spark, output_dir)
    graph = _load_graph(spark, data_dir, min_edge_weight)
    publish(graph.nodes, f"{output_dir}/graph/nodes", NODE_COLUMNS)
    edges = publish(
        graph.edges, f"{output_dir}/graph/edges", ["customer_id", "merchant_id"]
    )
    _write_size_report(graph, output_dir)
    return edges


def graph_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Compute all centrality, community, structural and merchant-risk features for each customer."""
    graph = _load_graph(spark, data_dir)
    output_dir = resolve_output_dir(spark, output_dir)
    _write_size_report(graph, output_dir)
    has_merchants_table = files.exists(spark, f"{data_dir}/merchants.parquet")
    merchants = (
        read_table(spark, data_dir, "merchants") if has_merchants_table else None
    )
    features, report = customer_graph_features(graph, merchants, settings)
    files.write_report(spark, output_dir, "graph_features", report)
    return features


def graph_structure_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute degree, weighted degree, clustering coefficient and average neighbour degree for each node."""
    return structure.structure_features(_load_graph(spark, data_dir))


def pagerank(
    spark: SparkSession,
    data_dir: str,
    *,
    damping: float = 0.85,
    max_iterations: int = 100,
) -> DataFrame:
    """Compute weighted PageRank for all customers and merchants."""
    return ranking.pagerank(
        IndexedGraph.of(_load_graph(spark, data_dir)), damping, max_iterations
    )


def pagerank_directed(
    spark: SparkSession, data_dir: str, *, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over directed customer-to-merchant edges, weighted by total amount."""
    return ranking.money_flow_pagerank(_load_graph(spark, data_dir), damping)


def betweenness_centrality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    exact_up_to: int = 5_000,
    pivots: int = 500,
) -> DataFrame:
    """Compute betweenness centrality per customer, approximating on large graphs, and report whether it is exact."""
    graph = IndexedGraph.of(_load_graph(spark, data_dir))
    num_sources = source_count(graph.node_count, exact_up_to, pivots)
    report = {"exact": num_sources == graph.node_count, "sources": num_sources}
    files.write_report(
        spark, resolve_output_dir(spark, output_dir), "betweenness_centrality", report
    )
    return customers_of(betweenness(graph, exact_up_to, pivots))


def louvain_communities(
    spark: SparkSession,
    data_dir: str,
    *,
    resolution: float = 1.0,
    seed: int = SEED,
    tolerance: float = Louvain.tolerance,
    max_sweeps: int = Louvain.max_sweeps,
) -> DataFrame:
    """Detect Louvain communities and compute their size, density and mean merchant risk."""
    merchants = read_table(spark, data_dir, "merchants")
    louvain = Louvain(resolution, seed, tolerance, max_sweeps)
    return community_features(
        IndexedGraph.of(_load_graph(spark, data_dir)), merchants, louvain
    )


def merchant_risk_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the risk scores of the merchants each customer transacts with."""
    return risk.merchant_risk_exposure(
        _load_graph(spark, data_dir), read_table(spark, data_dir, "merchants")
    )


def peer_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the risk scores of each customer's peers (other customers with a merchant in common)."""
    return risk.peer_risk(
        _load_graph(spark, data_dir), read_table(spark, data_dir, "customer_profiles")
    )


def risk_propagation(
    spark: SparkSession, data_dir: str, *, depth: int = 2, decay: float = 0.5
) -> DataFrame:
    """Propagate known merchant and customer risk scores through the graph with per-hop decay."""
    risk_tables = read_tables(spark, data_dir, "merchants", "customer_profiles")
    return risk.propagate_risk(_load_graph(spark, data_dir), *risk_tables, depth, decay)


def ego_network(
    spark: SparkSession,
    data_dir: str,
    *,
    egos: Sequence[str] | None = None,
    riskiest: int = 3,
    depth: int = 2,
) -> DataFrame:
    """Extract the ego networks of ``egos`` for investigation, defaulting to the top ``riskiest`` customers by risk."""
    graph = _load_graph(spark, data_dir)
    if egos is None:
        ego_customers = structure.riskiest_customers(
            graph, read_table(spark, data_dir, "customer_profiles"), riskiest
        )
    else:
        ego_customers = spark.createDataFrame(
            [(ego_id,) for ego_id in egos], "customer_id string"
        )
    return structure.ego_networks(graph, ego_customers, depth)


def ego_network_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct peers that share a merchant with each customer."""
    return structure.peer_counts(_load_graph(spark, data_dir))
