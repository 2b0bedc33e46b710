"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import shuffle_partitions

HOT_KEY_ROWS = "spark.riskloom.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 100_000
TASK_ROWS = "spark.riskloom.taskRows"
_DEFAULT_TASK_ROWS = 200_000
_SAMPLED_ROWS_PER_HOT_KEY = 1_000
_MIN_TASKS = 16
_SPLITS_PER_TASK = 4
_MAX_OVERSIZED_KEYS = 10_000
_SALT_COLUMN = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """A table's skewed keys, identified by hash, with the number of splits for each.

    Marking a key as hot only changes how it is processed, so neither a hash collision nor a poor
    estimate can affect results. ``row_estimate`` is the table's row count as estimated from the
    sample, or 0 if the table is too small to have a hot key.
    """

    columns: tuple[str, ...]
    pieces: Mapping[int, int]
    row_estimate: int = field(default=0, compare=False)

    @classmethod
    def find(
        cls,
        df: DataFrame,
        *columns: str,
        row_count: int | None = None,
        fit_tasks: bool = False,
    ) -> HotKeys:
        """Sample the key columns to find keys that exceed both the average rows per task and ``HOT_KEY_ROWS``.

        Keys above the average can't outnumber the tasks, which bounds the result by
        ``spark.sql.shuffle.partitions`` regardless of table size. ``row_count`` is a known upper bound on
        rows per key, such as the table's size, and is used to skip sampling when no key can be hot.

        The average grows with the table. ``fit_tasks`` caps it at ``TASK_ROWS``, so that no key overloads a task
        in :meth:`deal_others`. If over 10,000 keys qualify, the largest are split and the rest are processed unsplit.
        """
        if row_count is not None and row_count <= _get_hot_key_threshold(
            df.sparkSession
        ):
            return cls(columns, {})
        sample = df.select(*columns).sample(
            fraction=get_sample_fraction(df.sparkSession), seed=0
        )
        return cls.of_sample(sample, *columns, fit_tasks=fit_tasks)

    @classmethod
    def of_sample(
        cls, sample: DataFrame, *columns: str, fit_tasks: bool = False
    ) -> HotKeys:
        """Find a table's hot keys from a ``sample`` drawn at the rate given by :func:`get_sample_fraction`."""
        spark = sample.sparkSession
        min_rows = _get_hot_key_threshold(spark)
        fraction = get_sample_fraction(spark)
        num_tasks = max(shuffle_partitions(spark), _MIN_TASKS)
        max_keys = max(num_tasks, _MAX_OVERSIZED_KEYS) if fit_tasks else num_tasks
        key_hashes = sample.select(F.xxhash64(*columns).alias("digest"))
        counts = (
            key_hashes.rollup("digest").count().filter(f"count > {min_rows * fraction}")
        )
        top_counts = dict(
            counts.orderBy(F.desc("count"), "digest").limit(max_keys + 1).collect()
        )
        sample_size = top_counts.pop(None, 0)
        rows_per_task = (
            min(sample_size / num_tasks, _get_rows_per_task(spark) * fraction)
            if fit_tasks
            else sample_size / num_tasks
        )
        threshold = max(rows_per_task, min_rows * fraction)
        splits = {
            key: math.ceil(_SPLITS_PER_TASK * count / threshold)
            for key, count in top_counts.items()
            if count > threshold
        }
        return cls(columns, splits, round(sample_size / fraction))

    def beyond_fair_share(self, spark: SparkSession) -> HotKeys:
        """Estimate the hot keys for ``fit_tasks=False`` by rescaling split counts found with ``fit_tasks=True``."""
        min_rows = _get_hot_key_threshold(spark)
        rows_per_task = self.row_estimate / max(shuffle_partitions(spark), _MIN_TASKS)
        scale = max(min(rows_per_task, _get_rows_per_task(spark)), min_rows) / max(
            rows_per_task, min_rows
        )
        scaled_splits = {
            key: math.ceil(count * scale) for key, count in self.pieces.items()
        }
        splits = {
            key: count
            for key, count in scaled_splits.items()
            if count > _SPLITS_PER_TASK
        }
        return HotKeys(self.columns, splits, self.row_estimate)

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def holds(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return F.expr(self._is_hot)

    def deal_others(self, df: DataFrame) -> DataFrame:
        """Filter out hot keys and repartition by key, targeting at most ``TASK_ROWS`` rows per task.

        Spark sizes partitions by compressed bytes, a poor estimate of the memory that narrow rows need
        once windows or aggregates have widened them. For small tables, Spark picks the partition count.
        """
        spark = df.sparkSession
        non_hot_rows = df.filter(~self.holds()) if self else df
        num_tasks = math.ceil(self.row_estimate / _get_rows_per_task(spark))
        if num_tasks <= 1:
            return non_hot_rows.repartition(*self.columns)
        return non_hot_rows.repartition(
            max(num_tasks, spark.sparkContext.defaultParallelism), *self.columns
        )

    @property
    def salt(self) -> list[str]:
        """The salt columns added by :meth:`spread` and :meth:`repeat`; empty if there are no hot keys."""
        return [_SALT_COLUMN] if self else []

    def spread(self, df: DataFrame, by: str = "*") -> DataFrame:
        """Salt the rows of each hot key using a hash of the whole row or of the column ``by``."""
        return (
            df.selectExpr(
                "*", f"pmod(hash({by}), {self._piece_count}) AS {_SALT_COLUMN}"
            )
            if self
            else df
        )

    def repeat(self, df: DataFrame) -> DataFrame:
        """Replicate the rows of each hot key once per salt value."""
        return (
            df.selectExpr(
                "*", f"explode(sequence(0, {self._piece_count} - 1)) AS {_SALT_COLUMN}"
            )
            if self
            else df
        )

    @property
    def _digest(self) -> str:
        return f"xxhash64({', '.join(self.columns)})"

    @property
    def _is_hot(self) -> str:
        return (
            f"{self._digest} IN ({', '.join(f'{key_hash}L' for key_hash in self.pieces)})"
            if self
            else "false"
        )

    @property
    def _piece_count(self) -> str:
        entries = ", ".join(
            f"{key_hash}L, {count}" for key_hash, count in self.pieces.items()
        )
        return f"IF({self._is_hot}, map({entries})[{self._digest}], 1)"


def _get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS, str(_DEFAULT_HOT_KEY_ROWS)))


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS, str(_DEFAULT_TASK_ROWS)))


def get_sample_fraction(spark: SparkSession) -> float:
    """Return the sampling fraction needed to detect a table's hot keys."""
    return min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / _get_hot_key_threshold(spark))


def find_hot_customers(*tables: DataFrame, fit_tasks: bool = False) -> HotKeys:
    """Find hot customer IDs across the union of ``tables``. Cheapest on raw tables, where only one column is read."""
    customer_ids = reduce(
        DataFrame.union, (table.select("customer_id") for table in tables)
    )
    return HotKeys.find(customer_ids, "customer_id", fit_tasks=fit_tasks)


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join, using salting to handle skew in ``facts``.

    Fact rows of a hot key are spread over several tasks, and only that key's dimension rows are
    replicated to each of them. ``dimension`` must have few rows per key.
    """
    hot = HotKeys.find(facts, *on) if hot is None else hot
    return (
        hot.spread(facts)
        .join(hot.repeat(dimension), [*on, *hot.salt], how)
        .drop(*hot.salt)
    )
