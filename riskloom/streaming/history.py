"""Feature history lookups for streaming jobs, pruned to the snapshots valid on each micro-batch's dates."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame

from riskloom.operators.skew import HotKeys, find_hot_customers
from riskloom.sources import files
from riskloom.sources.layout import partition_by_day, day_range_filter
from riskloom.sources.scratch import working_folder
from riskloom.sources.tables import KeyedTable
from riskloom.store.snapshots import (
    SNAPSHOT_KEY,
    filter_history_by_customers,
    get_snapshot_validity_intervals,
    join_snapshots_as_of,
)


class StreamHistory:
    """Point-in-time joins between successive micro-batches and the current history returned by ``read``.

    The first batch after the history's files change scans the full history. If the files are unchanged at the next
    batch, the snapshots are cached in a temporary table, organized by the day each was superseded, so that batches
    can skip snapshots that expired before their dates. Results are the same either way. The temporary table is deleted
    when the history changes again or the ``with`` block exits, so consume each joined batch before joining the next.
    """

    def __init__(
        self,
        read: Callable[[], DataFrame],
        columns: Sequence[str],
        as_then_known: bool = False,
    ):
        self._read = read
        self._columns = columns
        self._as_then_known = as_then_known
        self._version: int | None = None
        self._hot: HotKeys | None = None
        self._periods: KeyedTable | None = None
        self._cleanup = ExitStack()

    def __enter__(self) -> StreamHistory:
        return self

    def __exit__(self, *_) -> None:
        self._release()

    def join(
        self,
        batch_df: DataFrame,
        as_of: str,
        how: str = "inner",
        *,
        customers: DataFrame | None = None,
        hot: HotKeys | None = None,
    ) -> DataFrame:
        """Join each row of ``batch_df`` to its customer's snapshot valid at the timestamp ``as_of``.

        ``customers`` (which must cover the whole batch) and ``hot`` (its hot keys) each save a scan of the batch.
        """
        snapshots = self.candidates(batch_df, as_of)
        batch_hot_keys = find_hot_customers(batch_df) if hot is None else hot
        hot = HotKeys(self._hot.columns, {**batch_hot_keys.pieces, **self._hot.pieces})
        filtered_df = filter_history_by_customers(
            snapshots, batch_df if customers is None else customers, hot
        )
        return join_snapshots_as_of(
            batch_df,
            filtered_df,
            as_of,
            self._columns,
            as_then_known=self._as_then_known,
            how=how,
            hot=hot,
        )

    def candidates(self, batch_df: DataFrame, as_of: str) -> DataFrame:
        """Return a superset of the snapshots valid at any ``as_of`` timestamp in ``batch_df``."""
        history = self._read()
        if (version := files.fingerprint_input_files(history)) != self._version:
            self._release()
            self._version, self._hot = version, find_hot_customers(history)
            return history
        if self._periods is None:
            self._periods = self._write_periods(history)
        return self._periods.read(where=day_range_filter(batch_df, as_of, lasting=True))

    def _write_periods(self, history: DataFrame) -> KeyedTable:
        spark = history.sparkSession
        intervals_df = get_snapshot_validity_intervals(
            history, self._columns, self._as_then_known, self._hot
        )
        temp_dir = self._cleanup.enter_context(working_folder(spark))
        layout = partition_by_day("valid_until", "valid_from")
        table = KeyedTable(
            spark,
            temp_dir,
            intervals_df.schema.toNullable(),
            [*SNAPSHOT_KEY, "created_at"],
            layout=layout,
        )
        table.replace_all(intervals_df)
        return table

    def _release(self) -> None:
        self._periods = None
        self._cleanup.close()
