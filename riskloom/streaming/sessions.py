"""Incremental sessionization that handles arbitrarily late transactions.

``session_window`` requires a watermark, which drops late rows, and merges all of a customer's sessions
in one task. Instead, sessions are stored in a table and new transactions are merged in as intervals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.features.incremental import NEW_TIME_RANGE_AGGS
from riskloom.functions import money, times
from riskloom.operators.skew import find_hot_customers, salted_join
from riskloom.operators.timeline import (
    WindowFrame,
    WindowAggregate,
    Timeline,
    apply_timeline_windows,
)
from riskloom.sources.layout import partition_by_day, day_range_filter
from riskloom.sources.scratch import materialize
from riskloom.sources.tables import KeyedTable

_SESSION_KEY = ("customer_id", "first_txn_ts")
_SESSION_SCHEMA = """
    customer_id string, first_txn_ts timestamp_ntz, last_txn_ts timestamp_ntz,
    txn_count bigint, total_cents bigint, max_cents bigint"""
_MERGE_AGGREGATES = (
    "max(last_txn_ts) AS last_txn_ts",
    "sum(txn_count) AS txn_count",
    "sum(total_cents) AS total_cents",
    "max(max_cents) AS max_cents",
)


class SessionTable:
    """Per-customer sessions in which consecutive transactions are at most ``gap_minutes`` apart.

    A session that is merged into an earlier one is overwritten by a tombstone row with a count of 0.
    """

    def __init__(self, spark: SparkSession, path: str, gap_minutes: int = 30):
        self.table = KeyedTable(
            spark,
            path,
            _SESSION_SCHEMA,
            _SESSION_KEY,
            layout=partition_by_day("last_txn_ts", "first_txn_ts"),
        )
        self._gap = f"INTERVAL {int(gap_minutes)} MINUTES"
        self._gap_days = -(-gap_minutes * times.MINUTE // times.DAY)

    def read(self) -> DataFrame:
        """Return sessions with their transaction counts and amounts, excluding tombstones."""
        return (
            self.table.read()
            .filter("txn_count > 0")
            .selectExpr(
                *_SESSION_KEY,
                "last_txn_ts",
                "txn_count",
                "total_cents / 100D AS total_amount",
                "max_cents / 100D AS max_amount",
            )
        )

    def merge(self, transactions: DataFrame, batch: int = -1) -> None:
        """Merge in transactions, updating only nearby sessions. The transactions must not have been merged before."""
        cents = money.to_cents("amount")
        intervals_df = transactions.selectExpr(
            "customer_id",
            "txn_ts AS first_txn_ts",
            "txn_ts AS last_txn_ts",
            "1L AS txn_count",
            f"{cents} AS total_cents",
            f"{cents} AS max_cents",
            "false AS is_stored",
        )
        if self.table.has_loads():
            stored_df = materialize(self._stored_near(transactions))
            intervals_df = intervals_df.unionByName(
                stored_df.selectExpr("*", "true AS is_stored")
            )
        changes_df = apply_timeline_windows(
            intervals_df,
            ["customer_id"],
            ["first_txn_ts"],
            self._join_pieces,
            hot=find_hot_customers(intervals_df),
        )
        self.table.upsert(changes_df, unique=True, batch=batch)

    def _stored_near(self, transactions: DataFrame) -> DataFrame:
        """Return non-tombstoned sessions within the session gap of each customer's new transaction time range.

        A session's end time never decreases, so if any version matches the filter, the latest version does too.
        """
        time_ranges_df = transactions.groupBy("customer_id").agg(
            *map(F.expr, NEW_TIME_RANGE_AGGS)
        )

        def filter_within_gap(stored_df: DataFrame) -> DataFrame:
            joined_df = salted_join(stored_df, time_ranges_df, ["customer_id"])
            overlap_condition = f"first_txn_ts <= last_new + {self._gap} AND last_txn_ts >= first_new - {self._gap}"
            return joined_df.filter(overlap_condition).select(*stored_df.columns)

        partition_filter = day_range_filter(
            transactions, "txn_ts", self._gap_days, lasting=True
        )
        return self.table.read(filter_within_gap, partition_filter).filter(
            "txn_count > 0"
        )

    def _join_pieces(self, intervals_df: DataFrame, timeline: Timeline) -> DataFrame:
        """Merge intervals that overlap or fall within the session gap of each other into sessions."""
        intervals_df = intervals_df.groupBy(*_SESSION_KEY).agg(
            *map(F.expr, _MERGE_AGGREGATES), F.bool_or("is_stored").alias("is_stored")
        )
        with_prior_end_df = timeline.scan(
            intervals_df,
            {"reached": WindowAggregate("max", "last_txn_ts", WindowFrame.BEFORE)},
        )
        session_start_expr = (
            f"IF(first_txn_ts <= reached + {self._gap}, NULL, first_txn_ts)"
        )
        sessionized_df = timeline.scan(
            with_prior_end_df, {"opened": WindowAggregate("max", session_start_expr)}
        ).selectExpr(
            "customer_id",
            """stack(2,
                opened, last_txn_ts, txn_count, total_cents, max_cents,
                IF(is_stored, first_txn_ts, NULL), last_txn_ts, 0L, NULL, NULL
            ) AS (first_txn_ts, last_txn_ts, txn_count, total_cents, max_cents)""",
        )
        return (
            sessionized_df.filter("first_txn_ts IS NOT NULL")
            .groupBy(*_SESSION_KEY)
            .agg(*map(F.expr, _MERGE_AGGREGATES))
        )
