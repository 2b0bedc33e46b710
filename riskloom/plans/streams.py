"""Streaming jobs. Each processes the available input files and returns its result table.

When rerun with the same ``output_dir``, a job resumes from its checkpoint; with ``Pace(interval=...)``
it runs continuously. Results are independent of arrival order, batch boundaries and restarts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import policy, schemas
from riskloom.features.incremental import TrailingFeatureTable
from riskloom.features.ledger import KEY_COLUMNS, HAS_CUSTOMER_AND_TS
from riskloom.graph.model import pair_sums, with_edge_weights
from riskloom.models.registry import load_model
from riskloom.operators.skew import find_hot_customers
from riskloom.sources.files import write_report
from riskloom.sources.inputs import stream_topic
from riskloom.sources.scratch import resolve_output_dir
from riskloom.sources.tables import KeyedTable, TotalsTable
from riskloom.store.feature_store import read_history
from riskloom.store.snapshots import SNAPSHOT_PRECEDENCE, select_snapshot_columns
from riskloom.streaming import aggregates
from riskloom.streaming.history import StreamHistory
from riskloom.streaming.runner import (
    StreamDeduplicator,
    Pace,
    append_to_parquet,
    merge_batches,
)
from riskloom.streaming.scoring import LiveScorer, RequestScorer
from riskloom.streaming.sessions import SessionTable


def _read_transaction_stream(
    spark: SparkSession, data_dir: str, pace: Pace
) -> DataFrame:
    return pace.read(spark, data_dir, "card_transactions", schemas.CARD_TRANSACTIONS)


def _read_complete_transactions(
    spark: SparkSession, data_dir: str, pace: Pace, *columns: str
) -> DataFrame:
    return (
        _read_transaction_stream(spark, data_dir, pace)
        .filter(HAS_CUSTOMER_AND_TS)
        .select(*KEY_COLUMNS, *columns)
    )


def _aggregate_incrementally(
    stream_df: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    merge_aggs: Mapping[str, str],
    path: str,
    pace: Pace,
    key: str = "transaction_id",
    time_col: str = "txn_ts",
) -> DataFrame:
    """Deduplicate and aggregate each micro-batch, merge it into the table at ``path``, and return that table.

    Per-customer aggregations redistribute the rows first to handle skew, so each task sums a bounded number of rows.
    """
    deduplicator = StreamDeduplicator(stream_df, f"{path}.arrivals", key, time_col)
    table = TotalsTable(
        stream_df.sparkSession,
        path,
        aggregate_fn(stream_df).schema.toNullable(),
        merge_aggs,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = deduplicator.admit(batch_df, batch_id)
        split_dfs = [new_df]
        if "customer_id" in table.key:
            hot_customers = find_hot_customers(new_df)
            split_dfs = [
                hot_customers.deal_others(new_df),
                new_df.filter(hot_customers.holds()),
            ]
        table.upsert(
            reduce(DataFrame.union, map(aggregate_fn, split_dfs)),
            unique=True,
            batch=batch_id,
        )

    merge_batches(stream_df, table, upsert_batch, pace)
    return table.read()


def bronze_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    kafka_servers: str | None = None,
    topic: str = "transactions",
    pace: Pace = Pace(),
) -> DataFrame:
    """Ingest raw transaction messages unchanged into the bronze layer, exactly once.

    If ``kafka_servers`` is set, messages are read from that cluster's ``topic`` instead of from files.
    """
    if kafka_servers:
        messages_df = stream_topic(spark, kafka_servers, topic)
        source = F.lit(f"kafka:{topic}")
    else:
        messages_df = pace.read(
            spark, data_dir, "transaction_messages", schemas.TRANSACTION_MESSAGES
        )
        source = F.col("_metadata.file_path")
    path = (
        f"{resolve_output_dir(spark, output_dir)}/bronze/transaction_messages.parquet"
    )
    bronze_df = append_to_parquet(
        aggregates.add_ingestion_metadata(messages_df, source),
        path,
        "ingest_date",
        pace,
    )
    return bronze_df.drop("loaded_at", "source")


def stream_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Deduplicate the transaction stream and partition the output into on-time, late and invalid rows."""
    routed_df = aggregates.route_transactions(
        _read_transaction_stream(spark, data_dir, pace)
    )
    path = f"{resolve_output_dir(spark, output_dir)}/routed_transactions"
    deduplicator = StreamDeduplicator(
        routed_df, path, "transaction_id", "txn_ts", folders=("route",)
    )
    merge_batches(routed_df, deduplicator.table, deduplicator.admit, pace)
    return deduplicator.table.read()


def stream_velocity_tumbling(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    windows: Sequence[str] = ("1h", "6h", "24h"),
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain each customer's transaction count and spending in tumbling windows of several durations."""
    aggregate_fn = partial(
        aggregates.window_totals, slides={label: label for label in windows}
    )
    path = f"{resolve_output_dir(spark, output_dir)}/tumbling_velocity"
    totals_df = _aggregate_incrementally(
        _read_complete_transactions(spark, data_dir, pace, "amount"),
        aggregate_fn,
        aggregates.WINDOW_AGGREGATES,
        path,
        pace,
    )
    return aggregates.finalize_window_totals(totals_df)


def stream_velocity_sliding(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    window: str = "24h",
    slide: str = "6h",
    lateness_hours: float = policy.LATENESS_LIMIT_HOURS,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain per-customer counts and spending in sliding windows, and count rows past the lateness limit."""
    output_dir = resolve_output_dir(spark, output_dir)
    aggregate_fn = partial(
        aggregates.window_totals, slides={window: slide}, lateness_hours=lateness_hours
    )
    transactions_df = _read_complete_transactions(
        spark, data_dir, pace, "amount", "posted_at"
    )
    totals_df = _aggregate_incrementally(
        transactions_df,
        aggregate_fn,
        aggregates.WINDOW_AGGREGATES,
        f"{output_dir}/sliding_velocity",
        pace,
    )
    report = (
        totals_df.selectExpr("coalesce(sum(too_late_count), 0) AS rows_too_late")
        .first()
        .asDict()
    )
    write_report(spark, output_dir, "stream_velocity_sliding", report)
    return aggregates.finalize_window_totals(totals_df).drop("window_label")


def stream_trailing_velocity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    windows: Sequence[str] = policy.VELOCITY_WINDOWS,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain exact trailing counts per transaction; late arrivals update the counts of subsequent transactions."""
    velocity = TrailingFeatureTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/trailing_velocity", windows
    )
    transactions_df = _read_transaction_stream(spark, data_dir, pace).select(
        *velocity.inputs
    )
    merge_batches(
        transactions_df,
        velocity.table,
        lambda batch_df, batch_id: velocity.apply(velocity.changes(batch_df), batch_id),
        pace,
    )
    return velocity.table.read()


def stream_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    gap_minutes: int = 30,
    pace: Pace = Pace(),
) -> DataFrame:
    """Sessionize each customer's transactions; a late-arriving transaction may merge two sessions."""
    sessions = SessionTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/sessions", gap_minutes
    )
    transactions_df = _read_complete_transactions(spark, data_dir, pace, "amount")
    deduplicator = StreamDeduplicator(
        transactions_df, f"{sessions.table.path}.arrivals", "transaction_id", "txn_ts"
    )
    merge_batches(
        transactions_df,
        sessions.table,
        lambda batch_df, batch_id: sessions.merge(
            deduplicator.admit(batch_df, batch_id), batch_id
        ),
        pace,
    )
    return sessions.read()


def stream_graph_edges(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain the customer-merchant edges; a refund can remove an edge and a purchase can restore it."""
    transactions_df = _read_transaction_stream(spark, data_dir, pace).filter(
        "customer_id IS NOT NULL AND merchant_id IS NOT NULL"
    )
    path = f"{resolve_output_dir(spark, output_dir)}/pair_totals"
    totals_df = _aggregate_incrementally(
        transactions_df.select(*KEY_COLUMNS, "merchant_id", "amount"),
        pair_sums,
        aggregates.PAIR_AGGREGATES,
        path,
        pace,
    )
    return with_edge_weights(totals_df).filter("weight IS NOT NULL")


def stream_latest_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert a stream of snapshots into a serving table of each customer's latest model features."""
    stream_df = pace.read(
        spark, data_dir, "customer_features", schemas.CUSTOMER_FEATURES
    )
    features = schemas.MODEL_FEATURES
    snapshots_df = select_snapshot_columns(stream_df, features).selectExpr(
        "customer_id", *SNAPSHOT_PRECEDENCE, *features
    )
    path = f"{resolve_output_dir(spark, output_dir)}/serving_features"
    table = KeyedTable(
        spark, path, snapshots_df.schema, ["customer_id"], SNAPSHOT_PRECEDENCE
    )
    merge_batches(
        snapshots_df,
        table,
        lambda batch_df, batch_id: table.upsert(batch_df, batch=batch_id),
        pace,
    )
    return table.read()


def stream_risk_level_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Count logged predictions by model version, risk level and day, with running totals."""
    risk_levels_df = aggregates.select_risk_levels(
        pace.read(spark, data_dir, "model_predictions", schemas.PREDICTION_LOG)
    )
    path = f"{resolve_output_dir(spark, output_dir)}/risk_level_counts"
    counts_df = _aggregate_incrementally(
        risk_levels_df,
        aggregates.level_counts,
        aggregates.RISK_LEVEL_AGGREGATES,
        path,
        pace,
        "prediction_id",
        "metric_date",
    )
    return aggregates.with_running_totals(counts_df)


def stream_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    store_dir: str | None = None,
    model_version: str = policy.DEPLOYED_VERSION,
    model_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Score a stream of requests using features known as of each request time, and log each prediction once."""
    model = load_model(spark, data_dir, model_version, model_dir)
    scorer = RequestScorer(
        spark, resolve_output_dir(spark, output_dir), model, model_version
    )
    requests_df = pace.read(
        spark, data_dir, "scoring_requests", schemas.SCORING_REQUESTS
    ).drop("customer_ids")
    load_history = partial(read_history, spark, data_dir, store_dir)
    with StreamHistory(
        load_history, ["feature_version", *model.features], as_then_known=True
    ) as history:
        merge_batches(
            requests_df,
            scorer.answers,
            lambda batch_df, batch_id: scorer.merge(batch_df, history, batch_id),
            pace,
        )
    return scorer.answers.read()


def stream_live_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    store_dir: str | None = None,
    model_version: str = policy.DEPLOYED_VERSION,
    model_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Rescore the customer on each transaction, overriding stored velocity features with live counts."""
    scorer = LiveScorer(
        spark,
        resolve_output_dir(spark, output_dir),
        load_model(spark, data_dir, model_version, model_dir),
    )
    transactions_df = _read_transaction_stream(spark, data_dir, pace).select(
        *scorer.velocity.inputs
    )
    with StreamHistory(
        partial(read_history, spark, data_dir, store_dir), scorer.stored_features
    ) as history:
        merge_batches(
            transactions_df,
            scorer.velocity.table,
            lambda batch_df, batch_id: scorer.merge(batch_df, history, batch_id),
            pace,
        )
    return scorer.scores.read()
