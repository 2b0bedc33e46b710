"""Streaming risk scoring for requests and transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import policy
from riskloom.features.incremental import TrailingFeatureTable
from riskloom.features.ledger import HAS_CUSTOMER_AND_TS
from riskloom.functions import times
from riskloom.functions.values import risk_level
from riskloom.models.scoring import request_log, single_requests
from riskloom.models.stacked import StackedModel
from riskloom.operators.skew import find_hot_customers
from riskloom.sources.scratch import materialize, materialize_and_measure
from riskloom.sources.tables import KeyedTable
from riskloom.store.feature_store import FeatureStore
from riskloom.streaming.history import StreamHistory

_ANSWERS = """
    request_id bigint not null, customer_id string, prediction_timestamp timestamp_ntz, feature_timestamp timestamp_ntz,
    risk_score double, risk_level string, is_stale boolean"""
_UNSCORED = "request_id bigint not null, customer_id string, received_at timestamp_ntz, reason string"
_LIVE_SCORES = """
    transaction_id string not null, customer_id string, feature_timestamp timestamp_ntz,
    txn_count_24h bigint, txn_count_30d bigint, risk_score double, risk_level string"""
_MOST_BROADCAST_CUSTOMERS = 100_000


class RequestScorer:
    """Scores requests using point-in-time features, so replays produce the same results."""

    def __init__(
        self, spark: SparkSession, root: str, model: StackedModel, version: str
    ):
        self.answers = KeyedTable(
            spark, f"{root}/request_answers", _ANSWERS, ["request_id"]
        )
        self.unscored = KeyedTable(
            spark, f"{root}/unscored_requests", _UNSCORED, ["request_id"]
        )
        self._store = FeatureStore(spark, root)
        self._model = model
        self._version = version

    def merge(
        self, requests: DataFrame, history: StreamHistory, batch: int = -1
    ) -> None:
        """Score a batch of requests. All writes upsert by request, so duplicates and replays add no rows."""
        joined_df = history.join(single_requests(requests), "received_at", how="left")
        results_df = materialize(
            self._model.score(joined_df).selectExpr(
                "request_id",
                "customer_id",
                "received_at",
                "feature_timestamp",
                "feature_version",
                "IF(feature_timestamp IS NULL, NULL, risk_score) AS risk_score",
            )
        )
        reason = F.expr("IF(customer_id IS NULL, 'invalid', 'not_found')")
        unscored_df = results_df.filter("risk_score IS NULL").withColumn(
            "reason", reason
        )
        self.unscored.upsert(
            unscored_df.select(*self.unscored.schema.names), unique=True
        )
        self._store.log_predictions(request_log(results_df, self._version), unique=True)
        responses_df = results_df.filter("risk_score IS NOT NULL").selectExpr(
            "request_id",
            "customer_id",
            "received_at AS prediction_timestamp",
            "feature_timestamp",
            "risk_score",
            f"{risk_level('risk_score')} AS risk_level",
            f"{times.exceeds_hours('feature_timestamp', 'received_at', policy.FRESHNESS_LIMIT_HOURS)} AS is_stale",
        )
        self.answers.upsert(responses_df, unique=True, batch=batch)


class LiveScorer:
    """Scores each transaction using its customer's stored features, overridden by live velocity counts."""

    def __init__(self, spark: SparkSession, root: str, model: StackedModel):
        self.velocity = TrailingFeatureTable(
            spark, f"{root}/live_velocity", policy.VELOCITY_WINDOWS
        )
        self.scores = KeyedTable(
            spark, f"{root}/live_scores", _LIVE_SCORES, ["transaction_id"]
        )
        self._model = model
        self.stored_features = [
            name for name in model.features if name not in self.velocity.features
        ]

    def merge(
        self, transactions: DataFrame, history: StreamHistory, batch: int = -1
    ) -> None:
        """Score new transactions and rescore any whose velocity counts changed due to late data.

        The counts are written first and read back from their table's files for scoring, but committed last. A
        retry before that commit therefore finds the same changes and rewrites the same scores.
        """
        valid_df = transactions.filter(HAS_CUSTOMER_AND_TS)
        window_hot_keys = join_hot_keys = None
        if not self.velocity.table.has_loads():
            # The first batch changes only its own rows, so detect hot keys once for both the counts and the join.
            window_hot_keys = find_hot_customers(valid_df, fit_tasks=True)
            join_hot_keys = window_hot_keys.beyond_fair_share(valid_df.sparkSession)

        def upsert_scores(changed_df: DataFrame) -> None:
            joined_df = history.join(
                changed_df,
                "txn_ts",
                customers=_get_distinct_customers(valid_df),
                hot=join_hot_keys,
            )
            scored_df = self._model.score(joined_df).selectExpr(
                "*", f"{risk_level('risk_score')} AS risk_level"
            )
            self.scores.upsert(scored_df.select(*self.scores.schema.names), unique=True)

        self.velocity.apply(
            self.velocity.changes(transactions, window_hot_keys),
            batch,
            before_commit=upsert_scores,
        )


def _get_distinct_customers(batch: DataFrame) -> DataFrame:
    """Return the batch's distinct customer IDs. IDs compress well, so broadcasts are capped by row count, not bytes."""
    customers_df, metrics = materialize_and_measure(
        batch.select("customer_id").distinct(), size=F.expr("count(*)")
    )
    return (
        customers_df.hint("merge")
        if metrics["size"] > _MOST_BROADCAST_CUSTOMERS
        else customers_df
    )
