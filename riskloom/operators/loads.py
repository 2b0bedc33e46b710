"""Split a backlog into batches that are loaded and committed independently."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskloom.functions import times


def split_into_batches(
    df: DataFrame, arrived_at: str, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` equal intervals of arrival time, oldest first. Nulls go in the first batch."""
    if num_batches < 1:
        raise ValueError("need at least one load")
    min_micros, max_micros = df.selectExpr(
        *(times.to_micros(f"{agg}({arrived_at})") for agg in ("min", "max"))
    ).first()
    if min_micros is None or num_batches == 1:
        return [df]
    bounds = [
        times.from_micros(
            f"{min_micros + (max_micros - min_micros) * i // num_batches}L"
        )
        for i in range(1, num_batches)
    ]
    return [
        df.filter(f"{arrived_at} IS NULL OR {arrived_at} < {bounds[0]}"),
        *(
            df.filter(f"{arrived_at} >= {start} AND {arrived_at} < {end}")
            for start, end in zip(bounds, bounds[1:])
        ),
        df.filter(f"{arrived_at} >= {bounds[-1]}"),
    ]
