"""Parquet result tables with atomic upserts and safe reruns.

A table is a directory of numbered loads. A load becomes visible once its commit marker exists. The
marker is written last, so an interrupted job exposes no partial data and can be rerun. Data files
are immutable, so write cost depends on the size of the load, not of the table. Each table supports
one writer at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from riskloom.operators.latest import latest_per_key
from riskloom.sources import files
from riskloom.sources.layout import TableLayout

# Maximum number of key hashes (8 bytes each) to broadcast.
_MOST_BROADCAST_KEYS = 5_000_000
_LOAD = "_load"
_MARKER = "_committed.json"


class _BaseTable:
    """Base class for tables with a declared schema, a layout and a list of committed loads."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        layout: TableLayout = TableLayout(),
    ):
        self.spark = spark
        self.layout = layout
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def create(self) -> None:
        """Record the schema if the table is new; otherwise check that it hasn't changed."""
        schema_path = f"{self.path}/_schema.json"
        declared_schema = self.schema.jsonValue()
        if not files.exists(self.spark, schema_path):
            files.write_json(self.spark, schema_path, declared_schema)
        elif files.read_json(self.spark, schema_path) != declared_schema:
            raise ValueError(
                f"the table at {self.path} was created with another schema"
            )

    def _folder(self, load_id: int) -> str:
        return f"{self.path}/load-{load_id:010d}"

    def _started_loads(self) -> list[int]:
        names = files.list_directory(self.spark, self.path)
        return [
            int(name.removeprefix("load-"))
            for name in names
            if name.startswith("load-")
        ]

    def _committed_loads(self) -> dict[int, dict[str, Any]]:
        """Return commit markers by load ID, newest first, excluding superseded loads."""
        markers, replaced_from = {}, math.inf
        for load_id in reversed(self._started_loads()):
            marker_path = f"{self._folder(load_id)}/{_MARKER}"
            if load_id < replaced_from and files.exists(self.spark, marker_path):
                markers[load_id] = files.read_json(self.spark, marker_path)
                replaced_from = markers[load_id].get("replaces_from", load_id)
        return markers

    def _write(self, rows: DataFrame) -> int:
        load_id = max(self._started_loads(), default=0) + 1
        output_df = self.layout.arrange(
            rows.selectExpr(*self._checked_columns(rows), f"{load_id}L AS {_LOAD}")
        )
        output_df.write.partitionBy(*self.layout.folders).parquet(self._folder(load_id))
        return load_id

    def _commit(self, load_id: int, **marker: Any) -> None:
        files.write_json(self.spark, f"{self._folder(load_id)}/{_MARKER}", marker)

    def _checked_columns(self, rows: DataFrame) -> list[str]:
        """Validate column names and types, and return expressions that enforce ``not null`` at write time."""
        actual = {f"{name} {dtype}" for name, dtype in rows.dtypes}
        expected = {
            f"{field.name} {field.dataType.simpleString()}" for field in self.schema
        }
        if actual != expected:
            raise ValueError(
                f"the load doesn't fit {self.path}: missing {sorted(expected - actual)}, "
                f"unexpected {sorted(actual - expected)}"
            )
        return [
            (
                field.name
                if field.nullable
                else f"coalesce({field.name}, raise_error('{field.name} must not be null')) AS {field.name}"
            )
            for field in self.schema
        ]

    def _scan(self, load_ids: Iterable[int], where: Column | None = None) -> DataFrame:
        derived_fields = [
            StructField(name, IntegerType()) for name in self.layout.derived
        ]
        storage_schema = StructType(
            [*self.schema.toNullable(), StructField(_LOAD, LongType()), *derived_fields]
        )
        if load_paths := [self._folder(load_id) for load_id in load_ids]:
            # Each load is the root of its own partition directories.
            rows = (
                self.spark.read.schema(storage_schema)
                .option("ignoreInvalidPartitionPaths", True)
                .parquet(*load_paths)
            )
        else:
            rows = self.spark.createDataFrame([], storage_schema).limit(0)
        return (rows if where is None else rows.filter(where)).selectExpr(
            *self.schema.names, _LOAD
        )


class KeyedTable(_BaseTable):
    """A merge-on-read table with a primary key.

    For each key, the entire row with the greatest ``precedence`` values is kept, with ties going to
    the later load. Apart from ties, a precedence makes the result independent of load order.
    Only ``sticky`` flags are merged across versions: once true for a key, they stay true.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        key: Sequence[str],
        precedence: Sequence[str] = (),
        sticky: Sequence[str] = (),
        max_loads: int = 64,
        layout: TableLayout = TableLayout(),
    ):
        super().__init__(spark, path, schema, layout)
        self.key = list(key)
        self.precedence = list(precedence)
        self.sticky = list(sticky)
        self.max_loads = max_loads

    def has_loads(self) -> bool:
        return bool(self._committed_loads())

    def last_batch(self) -> int:
        """Return the ID of the latest committed micro-batch, or -1 if there is none."""
        return max(
            (marker["batch"] for marker in self._committed_loads().values()), default=-1
        )

    def upsert(
        self,
        rows: DataFrame,
        *,
        unique: bool = False,
        batch: int = -1,
        before_commit: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Insert or replace rows. Set ``unique`` to skip the deduplication shuffle if keys are already unique.

        ``before_commit`` is called with the written rows; the load is committed only after it returns.
        """
        if not unique:
            self._checked_columns(rows)
            rows = latest_per_key(rows, self.key, self.precedence or self.key)
        if len(self._committed_loads()) >= self.max_loads:
            self._fold_small_loads()
        load_id = self._write(rows)
        if before_commit:
            before_commit(self._scan([load_id]).drop(_LOAD))
        self._commit(load_id, batch=batch)

    def read(
        self,
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Return the current row for each key.

        ``where`` may reference the layout's derived columns, and ``prefilter`` may add columns. Both filter the
        stored rows before deduplication, so if they keep any version of a key, they must keep the current one.
        """
        load_ids = list(self._committed_loads())
        if prefilter is None and len(load_ids) > 1:
            updates_df = self._scan(load_ids[:-1], where)
            if updates_df.count() <= _MOST_BROADCAST_KEYS:
                return self._patch(self._scan(load_ids[-1:], where), updates_df)
        rows = self._scan(load_ids, where)
        return self._current(prefilter(rows) if prefilter else rows, len(load_ids))

    def _patch(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Merge updates into the base load, shuffling a base row only if its key hash matches an update."""
        key_hash = F.xxhash64(*self.key)
        updated_hashes = F.broadcast(updates_df.select(key_hash.alias("_digest")))
        join_condition = key_hash == F.col("_digest")
        merged_df = self._merge(
            base_df.join(updated_hashes, join_condition, "left_semi").union(updates_df)
        )
        return (
            base_df.join(updated_hashes, join_condition, "left_anti")
            .union(merged_df)
            .drop(_LOAD)
        )

    def read_last_load(self) -> DataFrame:
        """Return the rows of the latest committed load without merging earlier loads."""
        return self._scan(list(self._committed_loads())[:1]).drop(_LOAD)

    def replace_all(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which must have unique keys. Earlier loads may then be archived."""
        self._commit(self._write(rows), batch=self.last_batch(), replaces_from=0)

    def compact(self) -> None:
        """Compact all loads into one, which can be read without a shuffle."""
        self.replace_all(self.read())

    def _fold_small_loads(self) -> None:
        """Compact recent loads into one, skipping the oldest while it is larger than all later ones combined."""
        markers = self._committed_loads()
        load_ids = list(markers)
        sizes = [
            files.size_in_bytes(self.spark, self._folder(load_id))
            for load_id in load_ids
        ]
        while len(load_ids) > 2 and sizes[-1] > sum(sizes[:-1]):
            del load_ids[-1], sizes[-1]
        compacted_df = self._current(self._scan(load_ids), len(load_ids))
        oldest_load_id = markers[load_ids[-1]].get("replaces_from", load_ids[-1])
        self._commit(
            self._write(compacted_df),
            batch=self.last_batch(),
            replaces_from=oldest_load_id,
        )

    def _current(self, rows: DataFrame, load_count: int) -> DataFrame:
        return (self._merge(rows) if load_count > 1 else rows).drop(_LOAD)

    def _merge(self, versions: DataFrame) -> DataFrame:
        return latest_per_key(
            versions, self.key, [*self.precedence, _LOAD], self.sticky
        )


class TotalsTable(KeyedTable):
    """A keyed table of partial aggregates, so appends need no read. Not idempotent: never write a load twice.

    ``combine`` maps each non-key column to its aggregate function: ``sum``, ``min`` or ``max``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        combine: Mapping[str, str],
    ):
        super().__init__(
            spark, path, schema, [name for name in schema.names if name not in combine]
        )
        self._combine = {**combine, _LOAD: "max"}

    def _merge(self, versions: DataFrame) -> DataFrame:
        dtypes = dict(versions.dtypes)
        agg_exprs = (
            F.expr(f"CAST({op}({name}) AS {dtypes[name]}) AS {name}")
            for name, op in self._combine.items()
        )
        return versions.groupBy(*self.key).agg(*agg_exprs).selectExpr(*versions.columns)


class AppendOnlyTable(KeyedTable):
    """A keyed table whose loads contain only new keys, so reads never shuffle."""

    def read(
        self,
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        rows = self._scan(self._committed_loads(), where)
        return (prefilter(rows) if prefilter else rows).drop(_LOAD)

    def _merge(self, versions: DataFrame) -> DataFrame:
        return versions


class DailyOverwriteTable(_BaseTable):
    """A table written by day, where writing a day again overwrites all of that day's rows."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str | StructType, day_column: str
    ):
        super().__init__(spark, path, schema)
        self._day = f"CAST(CAST({day_column} AS DATE) AS STRING)"

    def _load_of_day(self) -> dict[str, int]:
        return {
            day: load_id
            for load_id, marker in sorted(self._committed_loads().items())
            for day in marker["days"]
        }

    def days(self) -> set[date]:
        """Return the days that have been committed."""
        return {date.fromisoformat(day) for day in self._load_of_day()}

    def replace(
        self,
        rows: DataFrame,
        days: Iterable[date] = (),
        before_commit: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the days present in ``rows``, and clear any of ``days`` that have no new rows.

        ``before_commit`` is called with the written rows; the load is committed only after it returns.
        """
        load_id = self._write(rows)
        if before_commit:
            before_commit(self._scan([load_id]).drop(_LOAD))
        written_days = {
            row[0]
            for row in self._scan([load_id]).selectExpr(self._day).distinct().collect()
        }
        self._commit(
            load_id, days=sorted(written_days | {day.isoformat() for day in days})
        )

    def read(self) -> DataFrame:
        """Return each day's rows from the latest load that covers it, without a shuffle."""
        load_id_by_day = self._load_of_day()
        load_ids = set(load_id_by_day.values())
        rows = self._scan(sorted(load_ids))
        if len(load_ids) > 1:
            day_load_key = F.expr(f"concat({self._day}, '/', {_LOAD})")
            rows = rows.filter(
                day_load_key.isin(
                    [f"{day}/{load_id}" for day, load_id in load_id_by_day.items()]
                )
            )
        return rows.drop(_LOAD)


def publish(rows: DataFrame, path: str, key: Sequence[str]) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return the result read back from storage."""
    table = KeyedTable(rows.sparkSession, path, rows.schema.toNullable(), key)
    table.replace_all(rows)
    return table.read()


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest published version of the table at ``path``."""
    for name in reversed(files.list_directory(spark, path)):
        if files.exists(spark, f"{path}/{name}/{_MARKER}"):
            return spark.read.parquet(f"{path}/{name}").drop(_LOAD)
    raise FileNotFoundError(f"nothing has been published at {path}")
