"""The feature catalogue and schema definitions for all tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

# Model features by group. Training runs select features by group name.
FEATURE_GROUPS: dict[str, tuple[str, ...]] = {
    "temporal": (
        "txn_count_1h",
        "txn_count_6h",
        "txn_count_24h",
        "txn_count_7d",
        "txn_count_30d",
    ),
    "amount": (
        "avg_amount_24h",
        "avg_amount_7d",
        "avg_amount_30d",
        "max_amount_7d",
        "max_amount_30d",
        "std_amount_7d",
        "std_amount_30d",
        "total_amount_30d",
    ),
    "velocity": (
        "txn_velocity_change_7d",
        "txn_velocity_change_30d",
        "amount_velocity_change_7d",
    ),
    "volatility": ("spending_cv_7d", "spending_cv_30d", "amount_zscore"),
    "diversity": (
        "unique_merchants_7d",
        "unique_merchants_30d",
        "unique_categories_30d",
        "merchant_concentration_30d",
    ),
    "pattern": (
        "weekend_ratio_7d",
        "weekend_ratio_30d",
        "night_ratio_7d",
        "night_ratio_30d",
    ),
    "graph": (
        "pagerank_score",
        "degree_centrality",
        "weighted_degree",
        "betweenness_centrality",
        "community_size",
        "community_density",
        "clustering_coefficient",
        "num_merchants",
        "avg_neighbor_degree",
    ),
    "risk_propagation": (
        "merchant_risk_exposure",
        "high_risk_merchant_ratio",
        "max_merchant_risk",
        "weighted_avg_merchant_risk",
        "peer_risk_exposure",
        "high_risk_peer_ratio",
    ),
}

MODEL_FEATURES: tuple[str, ...] = tuple(
    name for group in FEATURE_GROUPS.values() for name in group
)


def _get_stored_features() -> tuple[str, ...]:
    names = [*MODEL_FEATURES, "account_age_days"]
    names.insert(names.index("avg_amount_24h"), "avg_amount_1h")
    names.insert(names.index("community_size"), "community_id")
    return tuple(names)


# Feature store columns in table order: the model features plus three that no model uses.
STORED_FEATURES = _get_stored_features()

# Features stored as integers; all others are doubles.
INTEGER_FEATURES = frozenset(
    {
        *FEATURE_GROUPS["temporal"],
        "unique_merchants_7d",
        "unique_merchants_30d",
        "unique_categories_30d",
        "community_id",
        "community_size",
        "num_merchants",
        "account_age_days",
    }
)

REASON_COUNT = 5


def feature_columns_ddl(names: Iterable[str]) -> str:
    """Return the DDL column list for the given features."""
    return ", ".join(
        f"{name} {'bigint' if name in INTEGER_FEATURES else 'double'}" for name in names
    )


def select_features(groups: Sequence[str], exclude: Sequence[str] = ()) -> list[str]:
    """Return the features in ``groups``, omitting those in ``exclude``. Unknown groups are ignored."""
    names = (name for group in groups for name in FEATURE_GROUPS.get(group, ()))
    return [name for name in dict.fromkeys(names) if name not in exclude]


def require_columns(
    df: DataFrame, required_columns: Iterable[str], dataset_name: str
) -> None:
    """Raise a ``ValueError`` listing any ``required_columns`` missing from ``df``."""
    actual_columns = set(df.columns)
    missing_columns = [name for name in required_columns if name not in actual_columns]
    if missing_columns:
        raise ValueError(
            f"{dataset_name} lacks the columns: {', '.join(missing_columns)}"
        )


_REASON_COLUMNS_DDL = ", ".join(
    f"top_feature_{rank} string, top_feature_{rank}_contribution double"
    for rank in range(1, REASON_COUNT + 1)
)

CARD_TRANSACTIONS = """
    transaction_id string, customer_id string, merchant_id string, merchant_category string,
    amount decimal(12,2), txn_ts timestamp_ntz, is_online boolean, currency string,
    posted_at timestamp_ntz, memo string"""

TRANSACTION_MESSAGES = (
    "message_id bigint, topic_partition int, received_at timestamp_ntz, payload string"
)

SCORING_REQUESTS = """
    request_id bigint, received_at timestamp_ntz, endpoint string, customer_id string,
    customer_ids array<string>, include_explanation boolean, latency_seconds double, feature_fetch_seconds double"""

PREDICTION_LOG = f"""
    prediction_id string, customer_id string, prediction_timestamp timestamp_ntz, risk_score double,
    model_version string, feature_version string, {_REASON_COLUMNS_DDL}, created_at timestamp_ntz"""

CUSTOMER_FEATURES = f"""
    customer_id string not null, feature_timestamp timestamp_ntz not null, feature_version string,
    {feature_columns_ddl(STORED_FEATURES)}, created_at timestamp_ntz"""

LABELS = """
    customer_id string not null, event_date date not null, is_default boolean, default_amount double,
    days_past_due bigint, label_type string, created_at timestamp_ntz"""

MODEL_PREDICTIONS = f"""
    prediction_id string not null, customer_id string not null, prediction_timestamp timestamp_ntz not null,
    risk_score double not null, risk_level string not null, model_version string not null,
    feature_version string, {_REASON_COLUMNS_DDL}, created_at timestamp_ntz"""

FEATURE_DRIFT_METRICS = """
    metric_id string not null, feature_name string not null, metric_date date not null, value_count bigint,
    mean_value double, std_value double, min_value double, max_value double,
    p25 double, p50 double, p75 double, p99 double,
    psi_score double, ks_statistic double, drift_detected boolean, created_at timestamp_ntz"""

MODEL_PERFORMANCE_METRICS = """
    metric_id string not null, model_version string not null, metric_date date not null, total_predictions bigint,
    low_risk_count bigint, medium_risk_count bigint, high_risk_count bigint, labelled_count bigint,
    auc_roc double, auc_pr double, ks_statistic double, gini_coefficient double,
    precision_at_10 double, recall_at_10 double, f1_at_threshold double, alert boolean, created_at timestamp_ntz"""

_FOREST_TYPE = """array<array<struct<
    feature: string, threshold: double, left_node: int, right_node: int,
    missing_left: boolean, leaf_value: double, cover: double>>>"""

SAVED_MODELS = f"""
    model_version string, saved_at timestamp_ntz, feature_names array<string>,
    trees_a {_FOREST_TYPE}, trees_b {_FOREST_TYPE}, meta_intercept double, meta_weight_a double, meta_weight_b double"""
