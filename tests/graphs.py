"""In-memory reference implementations used to validate the distributed graph algorithms."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import permutations

from riskloom.plans.graph_sql import GRAPH
from tests.compare import fetch_sql_rows

Graph = dict[tuple, dict[tuple, float]]


def load_graph(data_dir: str) -> Graph:
    """Load the graph as an adjacency map of ``{node: {neighbour: edge weight}}``."""
    graph: Graph = {
        tuple(row.values()): {}
        for row in fetch_sql_rows(
            f"WITH {GRAPH} SELECT * FROM nodes ORDER BY ALL", data_dir
        )
    }
    for row in fetch_sql_rows(
        f"WITH {GRAPH} SELECT * FROM arcs ORDER BY ALL", data_dir
    ):
        graph[row["node_type"], row["node_id"]][row["to_type"], row["to_id"]] = row[
            "weight"
        ]
    return graph


def shortest_paths(graph: Graph, source: tuple) -> dict[tuple, tuple[int, int]]:
    """Run a BFS from ``source`` and return each reachable node's distance and number of shortest paths."""
    visited, frontier, distance = {}, {source: 1}, 0
    while frontier:
        visited |= {
            node: (distance, path_count) for node, path_count in frontier.items()
        }
        next_frontier: Counter = Counter()
        for node, path_count in frontier.items():
            next_frontier.update(
                {
                    neighbour: path_count
                    for neighbour in graph[node]
                    if neighbour not in visited
                }
            )
        frontier, distance = next_frontier, distance + 1
    return visited


def betweenness(graph: Graph, sources=None) -> dict[tuple, float]:
    """Compute brute-force betweenness centrality over ordered pairs starting in ``sources``, scaled to all nodes."""
    sources = set(graph if sources is None else sources)
    paths = {node: shortest_paths(graph, node) for node in graph}
    centrality = dict.fromkeys(graph, 0.0)
    for source, via, target in permutations(graph, 3):
        if source in sources and via in paths[source] and target in paths[source]:
            (distance_in, paths_in), (distance_out, paths_out) = (
                paths[source][via],
                paths[via][target],
            )
            distance, path_count = paths[source][target]
            centrality[via] += (
                paths_in * paths_out / path_count
                if distance_in + distance_out == distance
                else 0
            )
    num_nodes = len(graph)
    return {
        node: score * num_nodes / len(sources) / (num_nodes - 1) / (num_nodes - 2)
        for node, score in centrality.items()
    }


def modularity(graph: Graph, community: dict) -> float:
    total_weight = sum(sum(edges.values()) for edges in graph.values())
    internal_weight, volumes = 0.0, Counter()
    for node, edges in graph.items():
        volumes[community[node]] += sum(edges.values())
        internal_weight += sum(
            weight
            for neighbour, weight in edges.items()
            if community[neighbour] == community[node]
        )
    return internal_weight / total_weight - sum(
        (volume / total_weight) ** 2 for volume in volumes.values()
    )


def sequential_louvain(graph: Graph) -> dict:
    """Run Louvain: move one node at a time until modularity stops improving, then contract the graph and recurse."""
    strength = {node: sum(edges.values()) for node, edges in graph.items()}
    total_weight = sum(strength.values())
    volume = dict(strength)
    community = {node: node for node in graph}
    previous_community = None
    while previous_community != community:
        previous_community = dict(community)
        for node, edges in graph.items():
            volume[community[node]] -= strength[node]
            weight_by_label = Counter({community[node]: 1e-9})
            for neighbour, weight in edges.items():
                weight_by_label[community[neighbour]] += (
                    weight if neighbour != node else 0
                )
            community[node] = max(
                weight_by_label,
                key=lambda label: weight_by_label[label]
                - strength[node] * volume[label] / total_weight,
            )
            volume[community[node]] += strength[node]
    if len(set(community.values())) == len(graph):
        return community
    contracted: dict = defaultdict(Counter)
    for node, edges in graph.items():
        contracted[community[node]].update({})
        for neighbour, weight in edges.items():
            contracted[community[node]][community[neighbour]] += weight
    parent_community = sequential_louvain(contracted)
    return {node: parent_community[label] for node, label in community.items()}
