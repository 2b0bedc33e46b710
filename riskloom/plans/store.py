"""Jobs that populate and query the feature store and prepare training data.

Query jobs read snapshots from the store at ``store_dir`` if provided, otherwise from the input table.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import policy
from riskloom.functions.times import month_starts
from riskloom.graph.features import GraphSettings
from riskloom.models.requests import extract_requested_customers
from riskloom.operators.concurrent import side_by_side
from riskloom.operators.loads import split_into_batches
from riskloom.policy import Period
from riskloom.schemas import MODEL_FEATURES, STORED_FEATURES, select_features
from riskloom.sources.files import write_report
from riskloom.sources.inputs import read_table, read_tables
from riskloom.sources.scratch import (
    materialize,
    materialize_and_measure,
    resolve_output_dir,
)
from riskloom.sources.tables import publish
from riskloom.store import gaps, gold, labels, signals, snapshots
from riskloom.store.feature_store import FeatureStore, read_history, read_labels
from riskloom.store.labels import LABEL_KEY


def _read_labels_and_history(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    return read_labels(spark, data_dir, store_dir), read_history(
        spark, data_dir, store_dir
    )


def store_setup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create the store's tables and views, load historical data by primary key, and return their row counts."""
    store = FeatureStore(spark, resolve_output_dir(spark, output_dir))
    store.create()
    inputs = {
        "customer_features": read_history(spark, data_dir),
        "labels": read_table(spark, data_dir, "default_labels"),
        "model_predictions": read_table(spark, data_dir, "model_predictions"),
    }
    side_by_side(
        spark,
        [
            lambda: store.load_snapshots(inputs["customer_features"]),
            lambda: store.load_labels(inputs["labels"]),
            lambda: store.log_predictions(inputs["model_predictions"]),
        ],
    )

    def summarize_row_counts(name: str, kind: str, df: DataFrame) -> DataFrame:
        input_count = inputs[name].count() if name in inputs else 0
        return df.selectExpr(
            f"'{name}' AS object_name",
            f"'{kind}' AS object_kind",
            "count(*) AS row_count",
            f"greatest({input_count} - count(*), 0) AS superseded_rows",
        )

    table_counts = [
        summarize_row_counts(name, "table", table.read())
        for name, table in store.tables.items()
    ]
    view_counts = [
        summarize_row_counts(name, "view", spark.table(name))
        for name in store.register_views()
    ]
    return reduce(DataFrame.union, table_counts + view_counts)


def feature_store_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, loads: int = 3
) -> DataFrame:
    """Upsert snapshot batches by primary key, handling duplicates, restatements and late-arriving rows."""
    store = FeatureStore(spark, resolve_output_dir(spark, output_dir))
    for batch_df in split_into_batches(
        read_history(spark, data_dir), "created_at", loads
    ):
        store.load_snapshots(batch_df)
    return store.customer_features.read()


def feature_store_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    graph: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Run the nightly refresh: compute all features for every customer from transactions and upsert the snapshots.

    Snapshots are timestamped 00:00 on the day after the last transaction. An empty store is first seeded with
    historical snapshots.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    store = FeatureStore(spark, output_dir)
    store.customer_features.create()
    if not store.customer_features.has_loads():
        store.load_history(read_history(spark, data_dir))

    transactions = read_table(spark, data_dir, "card_transactions")
    null_customer_df = transactions.filter("customer_id IS NULL").distinct()
    quarantined_count = publish(
        null_customer_df, f"{output_dir}/rows_without_customer", ["transaction_id"]
    ).count()

    dimension_dfs = read_tables(spark, data_dir, "merchants", "customer_profiles")
    refreshed_df, stats = gold.refresh(store, transactions, *dimension_dfs, graph)
    write_report(
        spark,
        output_dir,
        "feature_store_refresh",
        {**stats, "rows_without_customer": quarantined_count},
    )
    return refreshed_df.drop("created_at")


def feature_store_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoffs: Period = Period(date(2023, 2, 1), date(2024, 4, 1)),
    redo: bool = False,
) -> DataFrame:
    """Backfill temporal features as of the first of each month, using only the transactions known at that time.

    Months already stored are skipped so an interrupted run can resume; set ``redo`` to overwrite them.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    table = gold.monthly_snapshot_table(spark, output_dir)
    transactions = read_table(spark, data_dir, "card_transactions")
    gold.backfill(
        FeatureStore(spark, output_dir),
        table,
        transactions,
        month_starts(*cutoffs),
        redo=redo,
    )
    return table.read().filter(cutoffs.holds("feature_timestamp"))


def customer_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key temporal, behavioural, graph and economic signals for each customer."""
    table_names = (
        "card_transactions",
        "merchants",
        "customer_profiles",
        "regional_unemployment",
        "sector_weights",
    )
    return signals.build_customer_signals(*read_tables(spark, data_dir, *table_names))


def latest_features(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Return the latest snapshot for each customer."""
    return snapshots.get_latest_snapshots(read_history(spark, data_dir, store_dir))


def feature_lookup(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Look up the latest features for customers in scoring requests, flagging customers missing from the store."""
    requested_df = extract_requested_customers(
        read_table(spark, data_dir, "scoring_requests")
    )
    request_counts_df = materialize(
        requested_df.groupBy("customer_id").agg(F.expr("count(*) AS request_count"))
    )
    return snapshots.look_up_latest_features(
        request_counts_df, read_history(spark, data_dir, store_dir)
    )


def feature_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    feature_name: str | None = None,
) -> DataFrame:
    """Compute the mean, standard deviation and range of stored features across customers' latest snapshots."""
    return snapshots.compute_feature_statistics(
        read_history(spark, data_dir, store_dir), feature_name
    )


def feature_freshness(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    limit_hours: float = policy.FRESHNESS_LIMIT_HOURS,
) -> DataFrame:
    """Compute the age of each customer's stored features and their lag behind the source transactions."""
    transactions = read_table(spark, data_dir, "card_transactions")
    return snapshots.compute_freshness(
        read_history(spark, data_dir, store_dir), transactions, limit_hours
    )


def training_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    period: Period | None = None,
    features: Sequence[str] = STORED_FEATURES,
    label_column: str = "is_default",
) -> DataFrame:
    """Join each label to its customer's features as of the label date, avoiding look-ahead bias."""
    return labels.build_training_dataset(
        *_read_labels_and_history(spark, data_dir, store_dir),
        features,
        period,
        label_column,
    )


def point_in_time_audit(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Count the labels per month that the point-in-time join drops or matches to stale or late-arriving features."""
    return labels.audit_training_join(
        *_read_labels_and_history(spark, data_dir, store_dir)
    )


def training_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    store_dir: str | None = None,
    period: Period = policy.TRAIN_PERIOD,
    strategy: str = "median",
) -> DataFrame:
    """Build the model's feature matrix for the training period, impute missing values and save the fill values."""
    df = labels.build_labelled_dataset(
        *_read_labels_and_history(spark, data_dir, store_dir), period=period
    )
    df, metrics = materialize_and_measure(
        df.drop("feature_timestamp"), rows=F.expr("count(*)")
    )
    if not metrics["rows"]:
        raise ValueError(
            f"there are no training rows from {period.first} to {period.last}"
        )
    matrix_df, fill_values = gaps.handle_missing_values(df, MODEL_FEATURES, strategy)
    write_report(
        spark,
        resolve_output_dir(spark, output_dir),
        "fill_values",
        {"strategy": strategy, "values": fill_values},
    )
    return matrix_df


def training_matrix_complete(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    period: Period = policy.TRAIN_PERIOD,
    groups: Sequence[str] = ("temporal", "volatility", "graph", "economic"),
    exclude: Sequence[str] = ("betweenness_centrality", "clustering_coefficient"),
) -> DataFrame:
    """Build a training matrix from the features in ``groups`` minus ``exclude``, dropping rows with missing values."""
    features = select_features(groups, exclude)
    df = labels.build_labelled_dataset(
        *_read_labels_and_history(spark, data_dir, store_dir), features, period
    )
    return gaps.handle_missing_values(df.drop("feature_timestamp"), features, "drop")[0]


def missing_value_strategies(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    period: Period = policy.TRAIN_PERIOD,
) -> DataFrame:
    """Profile missing training values and compare the median, mean, zero and drop strategies for each feature."""
    df = labels.build_labelled_dataset(
        *_read_labels_and_history(spark, data_dir, store_dir), period=period
    )
    return gaps.compare_strategies(
        materialize(df.selectExpr(*MODEL_FEATURES)), MODEL_FEATURES
    )


def date_splits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    store_dir: str | None = None,
) -> DataFrame:
    """Split labelled rows by date into train, validation and test sets, and write each with its features."""
    output_dir = resolve_output_dir(spark, output_dir)
    full_period = Period(policy.TRAIN_PERIOD.first, policy.TEST_PERIOD.last)
    labelled_df = labels.build_labelled_dataset(
        *_read_labels_and_history(spark, data_dir, store_dir), period=full_period
    )
    df = materialize(labels.split_by_date(labelled_df))
    split_dfs = [
        publish(
            df.filter(F.col("split") == name), f"{output_dir}/splits/{name}", LABEL_KEY
        )
        for name in labels.SPLITS
    ]
    return reduce(DataFrame.union, split_dfs).select(
        *LABEL_KEY, "split", "is_default", "feature_timestamp"
    )


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    *,
    test_share: float = 0.2,
    seed: int = policy.SEED,
) -> DataFrame:
    """Split resolved labels by customer, deterministically holding out a fraction of customers for testing."""
    return labels.split_by_customer(
        labels.get_resolved_labels(read_table(spark, data_dir, "default_labels")),
        test_share,
        seed,
    )
