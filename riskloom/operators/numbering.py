"""Global row numbering without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.skew import HotKeys
from riskloom.operators.timeline import WindowAggregate, add_window_aggregates


def with_row_index(
    df: DataFrame,
    bucket_columns: Sequence[str],
    order: Sequence[str],
    index_column: str,
) -> DataFrame:
    """Add a zero-based row index, ordered by ``bucket_columns`` and then ``order``.

    Bucket sizes are collected to the driver to compute each bucket's offset, so the bucket columns must be
    non-null and have a cardinality that doesn't grow with the data, such as calendar days or a hash prefix.
    """
    bucket_sizes = (
        df.groupBy(*bucket_columns)
        .count()
        .toArrow()
        .sort_by([(column, "ascending") for column in bucket_columns])
    )
    offsets = bucket_sizes.append_column(
        "_offset",
        pc.subtract(pc.cumulative_sum(bucket_sizes["count"]), bucket_sizes["count"]),
    )
    hot = HotKeys.find(
        df, *bucket_columns, row_count=pc.max(bucket_sizes["count"]).as_py() or 0
    )
    ranked = add_window_aggregates(
        df, bucket_columns, order, {"_rank": WindowAggregate("sum", "1")}, hot
    )
    with_offsets = ranked.join(
        F.broadcast(df.sparkSession.createDataFrame(offsets.drop("count"))),
        list(bucket_columns),
    )
    return with_offsets.selectExpr(
        *df.columns, f"_offset + _rank - 1 AS {index_column}"
    )
