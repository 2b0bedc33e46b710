"""Deduplication that keeps the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.sources.scratch import materialize_and_measure

_MOST_RECURRING_KEYS = 5_000_000


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sticky: Sequence[str] = (),
) -> DataFrame:
    """Return the row with the greatest ``order`` columns for each key, with nulls ranked lowest.

    ``sticky`` lists boolean columns that are ORed across all of a key's rows. This is an aggregation,
    so each task shuffles at most one row per key, regardless of key skew or duplicate rows.
    """
    value_columns = [name for name in rows.columns if name not in (*keys, *sticky)]
    latest_expr = f"max_by(struct({', '.join(value_columns)}), struct({', '.join(order)})) AS _winner"
    grouped = rows.groupBy(*keys).agg(
        F.expr(latest_expr), *(F.bool_or(name).alias(name) for name in sticky)
    )
    return grouped.selectExpr(
        *(
            f"_winner.{name} AS {name}" if name in value_columns else name
            for name in rows.columns
        )
    )


def latest_per_key_wide(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Like :func:`latest_per_key`, but shuffle only rows with duplicate keys. Suits wide rows that are cheap to reread.

    Keys are counted by hash, so a collision only shuffles an extra row. Falls back to a full shuffle
    if there are too many duplicate keys to broadcast.
    """
    key_hash = F.xxhash64(*keys)
    counts = rows.groupBy(key_hash.alias("_digest")).count()
    duplicate_hashes, metrics = materialize_and_measure(
        counts.filter("count > 1").drop("count"), size=F.expr("count(*)")
    )
    if metrics["size"] > _MOST_RECURRING_KEYS:
        return latest_per_key(rows, keys, order)
    unique_rows, duplicate_rows = (
        rows.join(F.broadcast(duplicate_hashes), key_hash == F.col("_digest"), how)
        for how in ("left_anti", "left_semi")
    )
    return unique_rows.union(latest_per_key(duplicate_rows, keys, order))
