"""Write streams to tables with exactly-once semantics across restarts.

Arbitrarily late rows are accepted, so state could never be expired by a watermark. The queries are therefore
stateless: state is stored in tables, and each micro-batch reads only the day partitions it affects.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from riskloom.sources.inputs import stream_table
from riskloom.sources.layout import partition_by_day, day_range_filter
from riskloom.sources.tables import AppendOnlyTable, KeyedTable


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a streaming query.

    Without an ``interval`` (such as ``"1 minute"``), the query processes all available data and stops. A backlog
    is split into micro-batches of ``files_per_batch`` files, each committed independently.
    """

    files_per_batch: int = 256
    interval: str | None = None

    def read(
        self, spark: SparkSession, data_dir: str, name: str, schema: str
    ) -> DataFrame:
        """Read an input table as a stream with the configured micro-batch size."""
        return stream_table(spark, data_dir, name, schema, self.files_per_batch)

    def run(self, writer: DataStreamWriter, checkpoint: str) -> None:
        """Start the query, resuming from ``checkpoint``, and block until it terminates."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def append_to_parquet(
    stream: DataFrame, path: str, partition_by: str, pace: Pace
) -> DataFrame:
    """Append the stream to a Parquet sink and read it back. The sink's commit log hides uncommitted batches."""
    spark = stream.sparkSession
    writer = (
        stream.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(partition_by)
    )
    pace.run(writer, f"{path}.checkpoint")
    return spark.read.schema(stream.schema).parquet(path).select(*stream.columns)


def _is_new_batch(table: KeyedTable, batch_id: int) -> bool:
    last_committed_id = table.last_batch()
    if batch_id < last_committed_id:
        raise RuntimeError(
            f"{table.path} is ahead of its stream's checkpoint; they must be kept together"
        )
    return batch_id > last_committed_id


def merge_batches(
    stream: DataFrame,
    table: KeyedTable,
    merge: Callable[[DataFrame, int], None],
    pace: Pace,
) -> None:
    """Call ``merge`` for each micro-batch exactly once. Its last step must commit the batch to ``table``.

    The batch is cached during the call so ``merge`` can reuse it; lost partitions are recomputed from the source.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if _is_new_batch(table, batch_id):
            try:
                merge(batch_df.persist(), batch_id)
            finally:
                batch_df.unpersist()

    pace.run(stream.writeStream.foreachBatch(process_batch), f"{table.path}.checkpoint")


class StreamDeduplicator:
    """Deduplicates a stream, regardless of how far apart duplicates arrive.

    Duplicates match on all columns, including ``time_col``, so only a row's own day partition needs to be checked.
    """

    def __init__(
        self,
        stream: DataFrame,
        path: str,
        key: str,
        time_col: str,
        folders: tuple[str, ...] = (),
    ):
        layout = partition_by_day(time_col, within=folders)
        self.table = AppendOnlyTable(
            stream.sparkSession, path, stream.schema.toNullable(), [key], layout=layout
        )
        self._key, self._time = key, time_col

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the distinct rows of ``df`` that are not yet in the table."""
        if not self.table.has_loads():
            return df.distinct()
        stored_df = self.table.read(where=day_range_filter(df, self._time))
        return df.distinct().join(stored_df.select(self._key), self._key, "left_anti")

    def admit(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Store and return a micro-batch's new rows. Replaying a batch returns the same rows."""
        if _is_new_batch(self.table, batch_id):
            self.table.upsert(self.unseen(batch_df), unique=True, batch=batch_id)
        return self.table.read_last_load()
