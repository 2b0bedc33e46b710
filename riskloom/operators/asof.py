"""Point-in-time (as-of) join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.operators.skew import HotKeys
from riskloom.operators.timeline import WindowAggregate, add_window_aggregates


def asof_join(
    left: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    *,
    at: str,
    valid_from: str,
    precedence: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join each ``left`` row to the ``history`` row that was in effect for its key at time ``at``.

    Among history rows with ``valid_from <= at`` (SQL expressions of the same type), the match is the one
    with the greatest ``precedence`` columns. ``how="left"`` keeps unmatched left rows. Null join keys
    and null times never match.

    Both sides are unioned into one timeline per key and the highest-precedence history row is forward-filled.
    The work is linear, whereas a range join would pair every left row with its key's entire history.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"an as-of join is 'inner' or 'left', not {how!r}")
    value_columns = [name for name in history.columns if name not in keys]
    struct_fields = ", ".join(
        [*precedence, *(name for name in value_columns if name not in precedence)]
    )
    hot = (
        HotKeys.find(left.select(*keys).union(history.select(*keys)), *keys)
        if hot is None
        else hot
    )
    if hot:
        # Deduplicate the history of hot keys, since identical rows would all land in the same slice.
        history = history.filter(~hot.holds()).union(
            history.filter(hot.holds()).distinct()
        )

    history_events = history.filter(
        " AND ".join(f"{expr} IS NOT NULL" for expr in (*keys, valid_from))
    ).selectExpr(
        *keys,
        f"{valid_from} AS _at",
        "false AS _is_probe",
        f"xxhash64({', '.join(precedence)}) AS _spread",
        f"struct({struct_fields}) AS _offer",
    )
    left_events = left.selectExpr(
        "*", f"{at} AS _at", "true AS _is_probe", "xxhash64(*) AS _spread"
    )
    events = left_events.unionByName(history_events, allowMissingColumns=True)
    filled = add_window_aggregates(
        events,
        keys,
        ["_at", "_is_probe", "_spread"],
        {"_match": WindowAggregate("max", "_offer")},
        hot,
    )
    joined = filled.filter(
        "_is_probe" if how == "left" else "_is_probe AND _match IS NOT NULL"
    )
    return joined.selectExpr(
        *left.columns, *(f"_match.{name} AS {name}" for name in value_columns)
    )
