"""Partitioning and sort order of result tables, for partition pruning and data skipping.

Spark can't use Parquet statistics for ``timestamp_ntz``, so timestamps are also stored as epoch days.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DAYS_PER_PARTITION = 32
_MAX_DAY_RANGES = 32
_NULL_DAY = -(2**30)


@dataclass(frozen=True)
class TableLayout:
    """``derived`` maps hidden integer columns to SQL. Writes are partitioned by ``folders`` and sorted by ``order``."""

    derived: Mapping[str, str] = field(default_factory=dict)
    folders: tuple[str, ...] = ()
    order: tuple[str, ...] = ()

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add the hidden columns, then rebalance and sort for writing. Spark splits large partitions across tasks."""
        df = df.selectExpr(
            "*",
            *(f"CAST({sql} AS INT) AS {name}" for name, sql in self.derived.items()),
        )
        if self.folders:
            df = df.hint("rebalance", *self.folders)
        return df.sortWithinPartitions(*self.folders, *self.order) if self.order else df


def epoch_day_sql(time_expr: str) -> str:
    """Return a SQL expression for days since the Unix epoch. Nulls map to a sentinel day."""
    return f"coalesce(unix_date(CAST({time_expr} AS DATE)), {_NULL_DAY})"


def partition_by_day(
    end_col: str, start_col: str | None = None, within: tuple[str, ...] = ()
) -> TableLayout:
    """Return a layout partitioned by ``within``, then by ``end_col`` period. Set ``start_col`` for interval rows."""
    derived_columns = {
        "_period": f"floor({epoch_day_sql(end_col)} / {_DAYS_PER_PARTITION})",
        "_last_day": epoch_day_sql(end_col),
        "_first_day": epoch_day_sql(start_col or end_col),
    }
    return TableLayout(derived_columns, (*within, "_period"), ("_last_day",))


def day_range_filter(
    batch_df: DataFrame, time_col: str, margin_days: int = 0, lasting: bool = False
) -> Column:
    """Build a filter on a :func:`partition_by_day` table for rows within ``margin_days`` of the batch's dates.

    Comparing with literals enables partition pruning and page skipping. Dates are grouped into disjoint ranges
    so that one late row doesn't force a scan of every day since. Set ``lasting`` if rows may span multiple days.
    """
    days = sorted(
        batch_df.selectExpr(f"collect_set({epoch_day_sql(time_col)})").first()[0]
    )
    largest_gap_indices = sorted(
        range(1, len(days)), key=lambda i: days[i - 1] - days[i]
    )[: _MAX_DAY_RANGES - 1]
    split_indices = sorted(
        i for i in largest_gap_indices if days[i] - days[i - 1] > 2 * margin_days + 1
    )
    index_ranges = zip([0, *split_indices], [*split_indices, len(days)]) if days else []
    day_ranges = [
        (days[start] - margin_days, days[end - 1] + margin_days)
        for start, end in index_ranges
    ]

    def overlaps_range(first_day: int, last_day: int) -> Column:
        predicate = f"_last_day >= {first_day} AND _first_day <= {last_day} AND _period >= {first_day // _DAYS_PER_PARTITION}"
        return F.expr(
            predicate
            if lasting
            else f"{predicate} AND _period <= {last_day // _DAYS_PER_PARTITION}"
        )

    return reduce(
        operator.or_,
        (overlaps_range(*day_range) for day_range in day_ranges),
        F.lit(False),
    )


def partition_by_hash(column: str, num_buckets: int) -> TableLayout:
    """Return a layout for lookups by ``column``: partitioned by hash bucket and sorted by that column."""
    return TableLayout(
        {"_bucket": f"pmod(xxhash64({column}), {num_buckets})"}, ("_bucket",), (column,)
    )


def hash_bucket_filter(column: str, values: list[str], num_buckets: int) -> Column:
    """Build a filter on a :func:`partition_by_hash` table that matches ``values`` and scans only their partitions."""
    lookup_values = F.lit(values).cast("array<string>")
    bucket_ids = F.transform(
        lookup_values,
        lambda value: F.pmod(F.xxhash64(value), F.lit(num_buckets)).cast("int"),
    )
    return F.array_contains(bucket_ids, F.col("_bucket")) & F.col(column).isin(values)
