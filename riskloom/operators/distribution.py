"""Exact order statistics without collecting a column's values on a single node."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.values import double_literal, string_array_literal
from riskloom.operators.skew import HotKeys
from riskloom.operators.timeline import (
    WindowFrame,
    WindowAggregate,
    add_window_aggregates,
)
from riskloom.sources.scratch import materialize_and_measure

_SKETCH_ACCURACY = 1_000
_BRACKET_MARGIN = 10 / _SKETCH_ACCURACY


def unpivot(
    df: DataFrame,
    columns: Sequence[str],
    id_columns: Sequence[str] = (),
    every_name: bool = False,
) -> DataFrame:
    """Unpivot ``columns`` into ``feature_name`` and ``value`` (cast to double), keeping null values.

    ``every_name`` adds a null placeholder row per column, so each appears after grouping even if the input is empty.
    """
    labels = string_array_literal(columns)
    values = ", ".join(f"CAST({name} AS DOUBLE)" for name in columns)
    exploded = df.selectExpr(
        *id_columns, f"posexplode(array({values})) AS (_position, value)"
    )
    unpivoted = exploded.selectExpr(
        *id_columns, f"{labels}[_position] AS feature_name", "value"
    )
    if not every_name:
        return unpivoted
    placeholders = df.sparkSession.sql(f"SELECT explode({labels}) AS feature_name")
    return unpivoted.unionByName(placeholders, allowMissingColumns=True)


def count_by_value(
    df: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
    *count_exprs: Column,
) -> tuple[DataFrame, HotKeys]:
    """Aggregate ``df`` to one row per key and distinct value, materialize it for windowing, and find its hot keys."""
    counts, metrics = materialize_and_measure(
        df.groupBy(*keys, *value_columns).agg(*count_exprs), rows=F.expr("count(*)")
    )
    return counts, HotKeys.find(counts, *keys, row_count=metrics["rows"])


def rank_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct non-null values with their cumulative count (``through``) and the ``total`` count."""
    values = unpivot(df, columns).filter("value IS NOT NULL")
    counts, hot = count_by_value(
        values, ["feature_name"], ["value"], F.expr("count(*) AS n")
    )
    aggregates = {
        "through": WindowAggregate("sum", "n"),
        "total": WindowAggregate("sum", "n", WindowFrame.ALL),
    }
    return add_window_aggregates(counts, ["feature_name"], ["value"], aggregates, hot)


def rank_values_by_condition(
    df: DataFrame, columns: Sequence[str], conditions: Sequence[str]
) -> DataFrame:
    """Rank each column's distinct values among the rows matching each of the SQL ``conditions``, in a single scan.

    For condition ``i``, ``n_i`` rows have the value, and ``rows_through_i`` of ``rows_total_i`` are at or below it.
    ``values_through_i`` and ``values_total_i`` count distinct values instead of rows.
    """
    indices = range(len(conditions))
    flagged = df.selectExpr(
        *columns,
        *(f"{condition} AS _seen_{i}" for i, condition in enumerate(conditions)),
    )
    values = unpivot(flagged, columns, [f"_seen_{i}" for i in indices]).filter(
        "value IS NOT NULL"
    )
    count_exprs = (F.count_if(f"_seen_{i}").alias(f"n_{i}") for i in indices)
    counts, hot = count_by_value(values, ["feature_name"], ["value"], *count_exprs)
    aggregates = {
        f"{name}_{scope}_{i}": WindowAggregate("sum", weight, *frame_args)
        for i in indices
        for name, weight in (("rows", f"n_{i}"), ("values", f"least(n_{i}, 1)"))
        for scope, frame_args in (("through", ()), ("total", (WindowFrame.ALL,)))
    }
    return add_window_aggregates(counts, ["feature_name"], ["value"], aggregates, hot)


def interpolated_quantile(
    quantile: float, value: str, cumulative_count: str, total_count: str
) -> str:
    """Build a SQL aggregate that interpolates a quantile from a group's distinct values and cumulative row counts."""

    def value_at_rank(rounding: str) -> str:
        return f"min(IF({cumulative_count} > {rounding}(({total_count} - 1) * {quantile}D), {value}, NULL))"

    fraction = f"mod((max({total_count}) - 1) * {quantile}D, 1D)"
    return f"({value_at_rank('floor')} + {fraction} * ({value_at_rank('ceil')} - {value_at_rank('floor')}))"


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each column's non-null values, or ``None`` if it has none.

    The first pass bounds each median with a quantile sketch, using a margin of ten times its error bound
    on each side. Clamping values to these bounds preserves the median, so the second pass counts
    every row but shuffles and ranks only the distinct values within the bounds, about 2% of them.
    """
    quantiles = f"array({0.5 - _BRACKET_MARGIN}D, {0.5 + _BRACKET_MARGIN}D)"
    sketches = (
        f"percentile_approx(CAST({name} AS DOUBLE), {quantiles}, {_SKETCH_ACCURACY})"
        for name in columns
    )
    median_bounds = {
        name: bounds
        for name, bounds in zip(columns, df.selectExpr(*sketches).first())
        if bounds
    }
    if not median_bounds:
        return dict.fromkeys(columns)
    clamped = df.selectExpr(
        *(
            f"IF({name} IS NULL, NULL, least(greatest({name}, {double_literal(low)}), {double_literal(high)})) AS {name}"
            for name, (low, high) in median_bounds.items()
        )
    )
    ranked = rank_values(clamped, list(median_bounds))
    medians = ranked.groupBy("feature_name").agg(
        F.expr(interpolated_quantile(0.5, "value", "through", "total"))
    )
    return dict.fromkeys(columns) | dict(medians.collect())


def medians_by_condition(
    df: DataFrame, columns: Sequence[str], conditions: Sequence[str]
) -> list[dict[str, float | None]]:
    """Return the :func:`exact_medians` of the rows matching each of the SQL ``conditions``, in a single scan."""
    return medians_from_ranks(
        rank_values_by_condition(df, columns, conditions), columns, len(conditions)
    )


def medians_from_ranks(
    ranked: DataFrame, columns: Sequence[str], num_conditions: int
) -> list[dict[str, float | None]]:
    """Compute the medians for each condition from the output of :func:`rank_values_by_condition`."""
    median_exprs = (
        F.expr(
            interpolated_quantile(
                0.5, "value", f"rows_through_{i}", f"nullif(rows_total_{i}, 0)"
            )
        )
        for i in range(num_conditions)
    )
    median_rows = ranked.groupBy("feature_name").agg(*median_exprs).collect()
    return [
        dict.fromkeys(columns) | {name: values[i] for name, *values in median_rows}
        for i in range(num_conditions)
    ]
