"""Strategies for imputing or dropping missing feature values in training data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.values import double_literal
from riskloom.operators.distribution import exact_medians, medians_by_condition, unpivot

STRATEGIES = ("median", "mean", "zero", "drop")


def validate_strategy(strategy: str) -> None:
    if strategy not in STRATEGIES:
        raise ValueError(
            f"the strategy for missing values must be one of {STRATEGIES}, not {strategy!r}"
        )


def compute_fill_values(
    df: DataFrame, features: Sequence[str], strategy: str
) -> dict[str, float | None]:
    """Return each feature's fill value under ``strategy``, or ``None`` where it is undefined."""
    validate_strategy(strategy)
    if strategy == "median":
        return exact_medians(df, features)
    if strategy == "mean":
        return (
            df.selectExpr(*(f"avg({name}) AS {name}" for name in features))
            .first()
            .asDict()
        )
    return dict.fromkeys(features, 0.0 if strategy == "zero" else None)


def compute_fill_values_by_condition(
    df: DataFrame, features: Sequence[str], strategy: str, conditions: Sequence[str]
) -> list[dict[str, float | None]]:
    """Return the result of :func:`compute_fill_values` for the rows matching each SQL condition."""
    if not conditions:
        return []
    if strategy == "median":
        return medians_by_condition(df, features, conditions)
    masked_df = df.selectExpr(
        *(
            f"IF({condition}, {name}, NULL) AS {name}_{i}"
            for i, condition in enumerate(conditions)
            for name in features
        )
    )
    fill_values = compute_fill_values(masked_df, masked_df.columns, strategy)
    return [
        {name: fill_values[f"{name}_{i}"] for name in features}
        for i in range(len(conditions))
    ]


def fill_missing_values(
    df: DataFrame, fill_values: Mapping[str, float | None]
) -> DataFrame:
    """Cast the features in ``fill_values`` to double and fill their nulls."""
    return df.selectExpr(
        *(
            (
                f"coalesce(CAST({name} AS DOUBLE), {double_literal(fill_values[name])}) AS {name}"
                if name in fill_values
                else name
            )
            for name in df.columns
        )
    )


def handle_missing_values(
    df: DataFrame, features: Sequence[str], strategy: str
) -> tuple[DataFrame, dict[str, float | None]]:
    """Apply ``strategy`` and return the result with its fill values, which must be reused for scoring."""
    fill_values = compute_fill_values(df, features, strategy)
    return (
        fill_missing_values(
            df.dropna(subset=list(features)) if strategy == "drop" else df, fill_values
        ),
        fill_values,
    )


def compare_strategies(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's missing rate, and its mean and standard deviation under each strategy.

    No values are imputed: the statistics are derived from the fill value and the moments of the non-null values.
    """
    null_count_sql = " + ".join(f"CAST({name} IS NULL AS INT)" for name in features)
    unpivoted_df = unpivot(
        df.selectExpr("*", f"{null_count_sql} AS row_gaps"),
        features,
        ["row_gaps"],
        every_name=True,
    )
    stats_df = (
        unpivoted_df.selectExpr("*", "IF(row_gaps = 0, value, NULL) AS kept")
        .groupBy("feature_name")
        .agg(
            F.expr("count(row_gaps) AS total"),
            F.expr(f"avg(row_gaps) / {len(features)} AS overall_missing_rate"),
            F.expr("count(value) AS present"),
            F.expr("IF(max(value) = min(value), min(value), avg(value)) AS mean"),
            F.expr(
                "coalesce(var_pop(value) * count(value) * sign(max(value) - min(value)), 0D) AS scatter"
            ),
            F.expr("count(kept) AS complete"),
            F.expr("avg(kept) AS complete_mean"),
            F.expr("stddev_samp(kept) * sign(max(kept) - min(kept)) AS complete_std"),
        )
    )

    def build_imputed_stats_sql(strategy: str, fill_value: str) -> str:
        mean_diff = f"coalesce(mean - {fill_value}, 0D)"
        sum_of_squares = f"scatter + power({mean_diff}, 2) * try_divide(present, total) * (total - present)"
        std = f"IF(total > 1 AND {fill_value} IS NOT NULL, sqrt(({sum_of_squares}) / (total - 1)), NULL)"
        return f"'{strategy}', {fill_value}, total, {fill_value} + {mean_diff} * try_divide(present, total), {std}"

    medians = ", ".join(
        f"'{name}', {double_literal(value)}"
        for name, value in exact_medians(df, features).items()
    )
    strategy_exprs = [
        build_imputed_stats_sql("median", "median"),
        build_imputed_stats_sql("mean", "mean"),
        build_imputed_stats_sql("zero", "0D"),
        "'drop', NULL, complete, complete_mean, complete_std",
    ]
    stacked_df = stats_df.selectExpr(
        "*", f"map({medians})[feature_name] AS median"
    ).selectExpr(
        "*",
        f"stack(4, {', '.join(strategy_exprs)}) AS (strategy, fill_value, sample_count, mean_after, std_after)",
    )
    return stacked_df.selectExpr(
        "strategy",
        "feature_name",
        "try_divide(total - present, total) AS missing_rate",
        "overall_missing_rate",
        "fill_value",
        "sample_count",
        "mean_after",
        "std_after",
    )
