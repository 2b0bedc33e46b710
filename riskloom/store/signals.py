"""A summary for analysts: one row per customer with the main signals from all four feature families."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskloom.features.diversity import behaviour_scores
from riskloom.features.economic import sector_exposure, unemployment_at_dates
from riskloom.features.temporal import inclusive_velocity
from riskloom.graph.communities import community_features
from riskloom.graph.model import IndexedGraph, TransactionGraph, customers_of
from riskloom.graph.pagerank import pagerank
from riskloom.graph.risk import propagate_risk
from riskloom.operators.concurrent import side_by_side
from riskloom.operators.latest import latest_per_key
from riskloom.sources.scratch import materialize


def build_customer_signals(
    transactions: DataFrame,
    merchants: DataFrame,
    profiles: DataFrame,
    unemployment: DataFrame,
    sectors: DataFrame,
) -> DataFrame:
    """Build temporal, behavioural, graph and economic signals, with time-based ones as of each customer's last transaction."""
    graph = TransactionGraph(transactions)
    indexed_graph = IndexedGraph.of(graph)
    velocity_df = inclusive_velocity(transactions, ["1h", "24h"]).drop("transaction_id")
    latest_velocity_df, *node_feature_dfs = side_by_side(
        graph.spark,
        [
            lambda: materialize(
                latest_per_key(velocity_df, ["customer_id"], ["txn_ts"])
            ),
            lambda: pagerank(indexed_graph),
            lambda: propagate_risk(graph, merchants, profiles),
            lambda: community_features(indexed_graph, merchants),
        ],
    )
    last_txn_dates_df = latest_velocity_df.selectExpr(
        "customer_id", "CAST(txn_ts AS DATE) AS event_date"
    )
    regional_df = unemployment_at_dates(last_txn_dates_df, profiles, unemployment)

    signals_df = sector_exposure(transactions, sectors)
    for feature_df in (
        latest_velocity_df,
        behaviour_scores(transactions),
        regional_df,
        *map(customers_of, node_feature_dfs),
    ):
        signals_df = signals_df.join(feature_df, "customer_id", "left")
    return signals_df.selectExpr(
        "customer_id",
        "txn_velocity_1h",
        "txn_velocity_24h",
        "spending_volatility_7d",
        "merchant_diversity_score",
        "category_concentration",
        "weekend_ratio",
        "pagerank_score AS account_centrality",
        "propagated_risk AS merchant_risk_propagation",
        "community_risk_score",
        "regional_unemployment_delta",
        "sector_exposure_score",
    )
