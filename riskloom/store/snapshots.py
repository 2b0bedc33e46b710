"""Queries over the feature snapshot history, which may contain duplicate and restated rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.features.ledger import KEY_COLUMNS, HAS_CUSTOMER_AND_TS
from riskloom.functions import times
from riskloom.functions.values import finite_or_null
from riskloom.operators.asof import asof_join
from riskloom.operators.distribution import unpivot
from riskloom.operators.latest import latest_per_key
from riskloom.operators.skew import HotKeys, find_hot_customers, salted_join
from riskloom.operators.timeline import (
    WindowFrame,
    WindowAggregate,
    apply_timeline_windows,
)
from riskloom.policy import FRESHNESS_LIMIT_HOURS
from riskloom.schemas import STORED_FEATURES, require_columns

SNAPSHOT_KEY = ("customer_id", "feature_timestamp")
SNAPSHOT_PRECEDENCE = ("feature_timestamp", "created_at")
VERSIONED_FEATURES = ("feature_version", *STORED_FEATURES)

_END_OF_TIME = "TIMESTAMP_NTZ '9999-12-31 23:59:59.999999'"


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite doubles with null, so that missing values have a single representation."""
    return df.selectExpr(
        *(
            f"{finite_or_null(name)} AS {name}" if dtype == "double" else name
            for name, dtype in df.dtypes
        )
    )


def select_snapshot_columns(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the key, ``columns`` and ``created_at``, nulling non-finite values. Raise an error listing any missing columns."""
    require_columns(history, columns, "the feature store")
    return nullify_non_finite(history.selectExpr(*SNAPSHOT_KEY, *columns, "created_at"))


def deduplicate_snapshots(
    history: DataFrame, columns: Sequence[str] = VERSIONED_FEATURES
) -> DataFrame:
    """Return the latest version of each snapshot."""
    return latest_per_key(
        select_snapshot_columns(history, columns), SNAPSHOT_KEY, ["created_at"]
    )


def get_latest_snapshots(
    history: DataFrame, columns: Sequence[str] = VERSIONED_FEATURES
) -> DataFrame:
    """Return the latest snapshot for each customer. Nulls are never forward-filled from older snapshots."""
    return latest_per_key(
        select_snapshot_columns(history, columns), ["customer_id"], SNAPSHOT_PRECEDENCE
    )


def join_snapshots_as_of(
    df: DataFrame,
    history: DataFrame,
    as_of: str,
    columns: Sequence[str],
    *,
    as_then_known: bool = False,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join each row to its customer's latest snapshot at or before the timestamp ``as_of``.

    ``as_then_known`` also excludes rows written after that time, including restatements, to
    reproduce the state of the store at that time.
    """
    return asof_join(
        df,
        select_snapshot_columns(history, columns),
        ["customer_id"],
        at=as_of,
        valid_from=_valid_from_sql(as_then_known),
        precedence=SNAPSHOT_PRECEDENCE,
        how=how,
        hot=hot,
    )


def get_snapshot_validity_intervals(
    history: DataFrame,
    columns: Sequence[str],
    as_then_known: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return the snapshots :func:`join_snapshots_as_of` can match, with their ``[valid_from, valid_until)`` intervals."""
    descending_sort_keys = {
        f"_before_{name}": F.expr(f"-({times.to_micros(name)})")
        for name in SNAPSHOT_PRECEDENCE
    }
    snapshots = select_snapshot_columns(history, columns).withColumn(
        "valid_from", F.expr(_valid_from_sql(as_then_known))
    )
    aggregates = {
        "_superseded": WindowAggregate("min", "valid_from", WindowFrame.BEFORE)
    }
    windowed_df = apply_timeline_windows(
        snapshots.withColumns(descending_sort_keys),
        ["customer_id"],
        list(descending_sort_keys),
        lambda df, timeline: timeline.scan(df, aggregates),
        hot=hot,
        drop_copies=True,
    )
    valid_df = windowed_df.filter("_superseded IS NULL OR valid_from < _superseded")
    return valid_df.selectExpr(
        *snapshots.columns, f"coalesce(_superseded, {_END_OF_TIME}) AS valid_until"
    )


def _valid_from_sql(as_then_known: bool) -> str:
    return (
        "greatest(feature_timestamp, created_at)"
        if as_then_known
        else "feature_timestamp"
    )


def filter_history_by_customers(
    history: DataFrame, customers: DataFrame, hot: HotKeys
) -> DataFrame:
    """Filter the history to ``customers`` to avoid sorting the whole store for a small batch."""
    return salted_join(
        history,
        customers.select("customer_id").distinct(),
        ["customer_id"],
        "left_semi",
        hot,
    )


def look_up_latest_features(customers: DataFrame, history: DataFrame) -> DataFrame:
    """Add the latest features and an ``is_found`` flag to ``customers``, which has one row per customer."""
    latest_df = get_latest_snapshots(
        filter_history_by_customers(history, customers, find_hot_customers(history)),
        STORED_FEATURES,
    )
    return customers.join(latest_df, "customer_id", "left").selectExpr(
        *customers.columns,
        "feature_timestamp IS NOT NULL AS is_found",
        "feature_timestamp",
        *STORED_FEATURES,
    )


def compute_feature_statistics(
    history: DataFrame, feature_name: str | None = None
) -> DataFrame:
    """Compute count, mean, standard deviation, min and max over the latest snapshots, for one or all stored features."""
    if feature_name is not None and feature_name not in STORED_FEATURES:
        raise ValueError(f"{feature_name!r} is not a stored feature")
    features = STORED_FEATURES if feature_name is None else [feature_name]
    return (
        unpivot(get_latest_snapshots(history, features), features, every_name=True)
        .groupBy("feature_name")
        .agg(
            F.expr("count(value) AS value_count"),
            F.expr("avg(value) AS mean_value"),
            F.expr("stddev_samp(value) * sign(max(value) - min(value)) AS std_value"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
        )
    )


def compute_freshness(
    history: DataFrame,
    transactions: DataFrame,
    limit_hours: float = FRESHNESS_LIMIT_HOURS,
) -> DataFrame:
    """Compute how far each customer's features lag behind the store's latest snapshot and the customer's transactions."""
    latest_timestamps_df = history.groupBy("customer_id").agg(
        F.max("feature_timestamp").alias("feature_timestamp")
    )
    valid_txns_df = (
        transactions.filter(HAS_CUSTOMER_AND_TS).select(*KEY_COLUMNS).distinct()
    )
    joined_df = salted_join(
        valid_txns_df,
        latest_timestamps_df,
        ["customer_id"],
        "left",
        find_hot_customers(transactions),
    )
    activity_df = joined_df.groupBy("customer_id").agg(
        F.expr("max(txn_ts) AS last_txn_ts"),
        F.expr(
            "count_if(feature_timestamp IS NULL OR txn_ts > feature_timestamp) AS unseen"
        ),
    )
    reference_ts = history.select(F.max("feature_timestamp")).scalar()
    return (
        latest_timestamps_df.join(activity_df, "customer_id", "full")
        .withColumn("now", reference_ts)
        .selectExpr(
            "customer_id",
            "feature_timestamp",
            "last_txn_ts",
            f"{times.hours_between('feature_timestamp', 'now')} AS age_hours",
            f"IF(last_txn_ts < feature_timestamp, 0D, {times.hours_between('feature_timestamp', 'last_txn_ts')}) "
            "AS source_lag_hours",
            "coalesce(unseen, 0) AS unseen_txn_count",
            f"{times.exceeds_hours('feature_timestamp', 'now', limit_hours)} IS NOT FALSE AS is_stale",
        )
    )
