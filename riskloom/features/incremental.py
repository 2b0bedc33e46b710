"""A trailing-window feature table that is updated incrementally with new and late-arriving transactions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.features.ledger import KEY_COLUMNS, HAS_CUSTOMER_AND_TS
from riskloom.features.temporal import trailing_totals
from riskloom.functions import times
from riskloom.operators.skew import HotKeys, salted_join
from riskloom.sources.layout import partition_by_day, day_range_filter
from riskloom.sources.scratch import materialize
from riskloom.sources.tables import KeyedTable

_INPUT_TYPES = {
    "transaction_id": "string",
    "customer_id": "string",
    "txn_ts": "timestamp_ntz",
    "amount": "decimal(12,2)",
}

NEW_TIME_RANGE_AGGS = ("min(txn_ts) AS first_new", "max(txn_ts) AS last_new")


class TrailingFeatureTable:
    """Trailing counts and totals keyed by ``transaction_id``, always consistent with a full recomputation.

    A new transaction affects only that customer's rows up to one window length later, and those rows
    depend only on rows up to one window length earlier. Only that time range is read and recomputed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        count_windows: Sequence[str],
        total_windows: Sequence[str] = (),
    ):
        self._windows = (count_windows, total_windows)
        self._longest = max(map(times.window_length, (*count_windows, *total_windows)))
        self._reach = f"INTERVAL {self._longest} MICROSECONDS"
        self.inputs = [*KEY_COLUMNS, *(["amount"] if total_windows else [])]
        column_types = {f"txn_count_{label}": "bigint" for label in count_windows}
        column_types |= {f"total_amount_{label}": "double" for label in total_windows}
        self.features = list(column_types)
        column_types |= _INPUT_TYPES
        schema = ", ".join(
            f"{name} {column_types[name]}" for name in (*self.inputs, *self.features)
        )
        self.table = KeyedTable(
            spark, path, schema, ["transaction_id"], layout=partition_by_day("txn_ts")
        )

    def changes(
        self, transactions: DataFrame, hot_keys: HotKeys | None = None
    ) -> DataFrame:
        """Return the rows a load would insert or update, tagged with ``change_type``, without modifying the table.

        ``hot_keys`` skips hot key detection on the initial load. Later loads rerun it, including nearby stored rows.
        """
        incoming = transactions.select(*self.inputs).filter(HAS_CUSTOMER_AND_TS)
        if not self.table.has_loads():
            return trailing_totals(incoming, *self._windows, hot_keys).selectExpr(
                "*", "'insert' AS change_type"
            )

        if not transactions.is_cached:
            # Materialize the batch: it is read four times below and may be a small subset of a large ledger.
            incoming = materialize(incoming)
        existing = materialize(self.stored_near(incoming))
        recomputed = trailing_totals(
            incoming.union(existing.select(*self.inputs)), *self._windows
        )
        stored_features = existing.selectExpr(
            "transaction_id",
            "is_affected",
            f"struct({', '.join(self.features)}) AS stored",
        )
        changed = recomputed.join(stored_features, "transaction_id", "left").filter(
            f"stored IS NULL OR (is_affected AND stored != struct({', '.join(self.features)}))"
        )
        return changed.selectExpr(
            *recomputed.columns, "IF(stored IS NULL, 'insert', 'update') AS change_type"
        )

    def apply(
        self,
        changes: DataFrame,
        batch_id: int = -1,
        before_commit: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Upsert the output of :meth:`changes`. ``before_commit`` is called with the written, uncommitted rows."""
        self.table.upsert(
            changes.drop("change_type"),
            unique=True,
            batch=batch_id,
            before_commit=before_commit,
        )

    def stored_near(self, incoming: DataFrame) -> DataFrame:
        """Return stored rows within one window length of the batch; ``is_affected`` is false for lookback-only rows.

        Time ranges are computed per window-sized bucket and its adjacent buckets, so a very late
        transaction doesn't pull in the customer's entire subsequent history.
        """
        bucket_expr = (
            f"{times.block_number(times.to_micros('txn_ts'), self._longest)} AS block"
        )
        exploded = incoming.selectExpr(
            "*", bucket_expr, "explode(array(-1, 0, 1)) AS step"
        )
        time_ranges = exploded.groupBy(
            "customer_id", F.expr("block + step AS block")
        ).agg(*map(F.expr, NEW_TIME_RANGE_AGGS))

        def filter_to_time_ranges(stored: DataFrame) -> DataFrame:
            joined = salted_join(
                stored.selectExpr("*", bucket_expr),
                time_ranges,
                ["customer_id", "block"],
            )
            in_range = joined.filter(
                f"txn_ts > first_new - {self._reach} AND txn_ts < last_new + {self._reach}"
            )
            return in_range.selectExpr(
                *stored.columns, "txn_ts >= first_new AS is_affected"
            )

        return self.table.read(
            filter_to_time_ranges,
            day_range_filter(incoming, "txn_ts", -(-self._longest // times.DAY)),
        )
