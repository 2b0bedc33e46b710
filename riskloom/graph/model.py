"""The bipartite customer-merchant graph as node and edge tables, with neighbour aggregation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.features.ledger import KEY_COLUMNS, STANDARD_COLUMNS, LedgerColumns
from riskloom.functions import money
from riskloom.operators.numbering import with_row_index
from riskloom.operators.skew import HotKeys, salted_join
from riskloom.operators.timeline import apply_timeline_windows
from riskloom.sources.scratch import materialize, materialize_and_measure

CUSTOMER, MERCHANT = SIDES = ("customer", "merchant")
NODE_COLUMNS = ["node_type", "node_id"]
NEIGHBOR_COLUMNS = ["neighbor_type", "neighbor_id"]
EDGE_COLUMNS = (
    "customer_id",
    "merchant_id",
    "txn_count",
    "total_amount",
    "avg_amount",
    "first_txn",
    "last_txn",
    "weight",
)

_BUCKET_BITS = 8
_OPPOSITE_NODE_TYPE = {CUSTOMER: MERCHANT, MERCHANT: CUSTOMER}


def pair_sums(transactions: DataFrame) -> DataFrame:
    """Aggregate deduplicated transactions by customer and merchant. Results can be merged across loads."""
    return transactions.groupBy("customer_id", "merchant_id").agg(
        F.expr("count(amount) AS txn_count"),
        F.expr(f"coalesce(sum({money.to_cents('amount')}), 0) AS total_cents"),
        F.expr("min(txn_ts) AS first_txn"),
        F.expr("max(txn_ts) AS last_txn"),
    )


def with_edge_weights(pair_totals: DataFrame) -> DataFrame:
    """Add a weight that increases with transaction count and total amount, or null if refunds exceed purchases."""
    totals = pair_totals.selectExpr(
        "customer_id",
        "merchant_id",
        "txn_count",
        "total_cents / 100D AS total_amount",
        "first_txn",
        "last_txn",
    )
    return totals.selectExpr(
        "*",
        "IF(total_amount >= 0, log1p(txn_count) * log1p(total_amount), NULL) AS weight",
    )


def to_node_values(df: DataFrame, side: str, *value_exprs: str) -> DataFrame:
    """Re-key a table from ``customer_id`` or ``merchant_id`` to the node columns and select ``value_exprs``."""
    return df.selectExpr(
        f"'{side}' AS node_type", f"CAST({side}_id AS STRING) AS node_id", *value_exprs
    )


def customers_of(nodes: DataFrame) -> DataFrame:
    """Return the customer rows of a node table, keyed by ``customer_id``."""
    return (
        nodes.filter(f"node_type = '{CUSTOMER}'")
        .drop("node_type")
        .withColumnRenamed("node_id", "customer_id")
    )


class TransactionGraph:
    """An undirected graph with a node per customer and merchant in the ledger, and an edge per transacting pair.

    Pairs whose weight is null or below ``min_edge_weight`` are excluded from the edges, but their nodes are kept.
    Building the graph reads the ledger once; all other operations use the much smaller ``pairs`` table.
    """

    def __init__(
        self,
        transactions: DataFrame,
        min_edge_weight: float = 0.0,
        columns: LedgerColumns = STANDARD_COLUMNS,
    ):
        selected = columns.select(transactions, *KEY_COLUMNS, "merchant_id", "amount")
        with_string_ids = selected.withColumns(
            {f"{side}_id": F.col(f"{side}_id").cast("string") for side in SIDES}
        )
        # Deduplication and aggregation share a single shuffle by customer.
        pair_totals = apply_timeline_windows(
            with_string_ids,
            ["customer_id"],
            ["txn_ts"],
            lambda df, _: pair_sums(df),
            drop_copies=True,
        )
        pairs = with_edge_weights(pair_totals)
        is_edge = f"customer_id IS NOT NULL AND merchant_id IS NOT NULL AND weight >= {float(min_edge_weight)}D"
        self.pairs, counts = materialize_and_measure(
            pairs.selectExpr(
                "*",
                "try_divide(total_amount, txn_count) AS avg_amount",
                f"({is_edge}) IS TRUE AS is_edge",
            ),
            pairs=F.expr("count(*)"),
            edges=F.expr("count_if(is_edge)"),
        )
        self.spark = transactions.sparkSession
        self.pair_count: int = counts["pairs"]
        self.edge_count: int = counts["edges"]

    @property
    def edges(self) -> DataFrame:
        """One row per edge, with its totals and weight."""
        return self.pairs.filter("is_edge").select(*EDGE_COLUMNS)

    @property
    def nodes(self) -> DataFrame:
        """All nodes with their ``degree`` and ``weighted_degree``."""
        return self._counted_nodes[0]

    @property
    def node_count(self) -> int:
        return self._counted_nodes[1]["nodes"]

    @cached_property
    def _counted_nodes(self) -> tuple[DataFrame, dict[str, int]]:
        nodes = (
            self.links()
            .groupBy(*NODE_COLUMNS)
            .agg(
                F.expr("count_if(is_edge) AS degree"),
                F.expr("sum(IF(is_edge, weight, 0D)) AS weighted_degree"),
            )
        )
        return materialize_and_measure(nodes, nodes=F.expr("count(*)"))

    @cached_property
    def hubs(self) -> HotKeys:
        """High-degree nodes that require salted joins, keyed by the neighbour columns."""
        endpoints = reduce(
            DataFrame.union, (to_node_values(self.pairs, side) for side in SIDES)
        ).toDF(*NEIGHBOR_COLUMNS)
        return HotKeys.find(endpoints, *NEIGHBOR_COLUMNS, row_count=self.pair_count)

    def links(self, sides: Sequence[str] = SIDES) -> DataFrame:
        """Return the pairs as node-neighbour rows for ``sides``. Non-edges are included to retain isolated nodes."""
        links_by_side = (
            to_node_values(
                self.pairs.filter(f"{side}_id IS NOT NULL"),
                side,
                f"'{_OPPOSITE_NODE_TYPE[side]}' AS neighbor_type",
                f"{_OPPOSITE_NODE_TYPE[side]}_id AS neighbor_id",
                "weight",
                "total_amount",
                "is_edge",
            )
            for side in sides
        )
        return reduce(DataFrame.union, links_by_side)

    def join_neighbors(
        self, links: DataFrame, node_values: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join each link to its neighbour's row in ``node_values``."""
        return salted_join(
            links,
            node_values.withColumnsRenamed(dict(zip(NODE_COLUMNS, NEIGHBOR_COLUMNS))),
            NEIGHBOR_COLUMNS,
            how,
            self.hubs,
        )

    def gather(
        self,
        node_values: DataFrame,
        aggregates: Mapping[str, str],
        sides: Sequence[str] = SIDES,
        condition: str = "is_edge",
    ) -> DataFrame:
        """Compute SQL aggregates over the edges and neighbour values of every node of ``sides``."""
        joined = self.join_neighbors(self.links(sides), node_values, "left")
        return joined.groupBy(*NODE_COLUMNS).agg(
            *(
                F.expr(f"{aggregate} FILTER (WHERE {condition}) AS {name}")
                for name, aggregate in aggregates.items()
            )
        )


@dataclass(frozen=True)
class IndexedGraph:
    """A graph with integer indices in place of node ids, assigned in a deterministic pseudo-random order.

    ``nodes`` holds each node's zero-based index in ``node``. ``arcs`` holds every edge in both
    directions, with the columns ``node``, ``target``, ``to_customer`` and ``weight``.
    """

    nodes: DataFrame
    arcs: DataFrame
    node_count: int
    arc_count: int

    @classmethod
    def of(cls, graph: TransactionGraph) -> IndexedGraph:
        hash_expr = "xxhash64(node_type, node_id)"
        hashed_nodes = graph.nodes.selectExpr(
            *NODE_COLUMNS,
            f"{hash_expr} AS draw",
            f"shiftright({hash_expr}, {64 - _BUCKET_BITS}) AS bucket",
        )
        nodes = materialize(
            with_row_index(
                hashed_nodes, ["bucket"], ["draw", *NODE_COLUMNS], "node"
            ).select(*NODE_COLUMNS, "node")
        )
        with_merchant_index = graph.join_neighbors(
            graph.links([CUSTOMER]).filter("is_edge"), nodes
        ).selectExpr(
            "node_type AS neighbor_type",
            "node_id AS neighbor_id",
            "node AS merchant",
            "weight",
        )
        edges = materialize(
            graph.join_neighbors(with_merchant_index, nodes).selectExpr(
                "node AS customer", "merchant", "weight"
            )
        )
        arcs_expr = "stack(2, merchant, customer, true, customer, merchant, false) AS (node, target, to_customer)"
        return cls(
            nodes,
            edges.selectExpr(arcs_expr, "weight"),
            graph.node_count,
            2 * graph.edge_count,
        )
