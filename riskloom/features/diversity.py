"""Merchant and category diversity features for customer purchases.

Sliding-window distinct counts are exact and avoid collecting sets: each row contributes an increment
when it enters the window and a decrement when it exits, and both depend only on the other rows
for the same merchant. The windowed value is then the difference of two running sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.features.ledger import (
    KEY_COLUMNS,
    STANDARD_COLUMNS,
    LedgerColumns,
    apply_per_customer,
)
from riskloom.functions.times import window_length
from riskloom.functions.values import normalize_text
from riskloom.operators.timeline import WindowFrame, WindowAggregate, Timeline

_WEEK = window_length("7d")
_MONTH = window_length("30d")


def diversity_features(
    transactions: DataFrame, columns: LedgerColumns = STANDARD_COLUMNS
) -> DataFrame:
    """Compute distinct merchant and category counts and the merchant Herfindahl index over trailing windows."""
    # Running total name -> (window length, increment when a row enters, decrement when it exits).
    deltas = {
        "merchants_7d": (
            _WEEK,
            "CAST(merchant_7d_before = 0 AS INT)",
            "CAST(merchant_7d_after = 0 AS INT)",
        ),
        "merchants_30d": (
            _MONTH,
            "CAST(merchant_30d_before = 0 AS INT)",
            "CAST(merchant_30d_after = 0 AS INT)",
        ),
        "categories_30d": (
            _MONTH,
            "CAST(category_30d_before = 0 AS INT)",
            "CAST(category_30d_after = 0 AS INT)",
        ),
        "visits": (
            _MONTH,
            "CAST(merchant_id IS NOT NULL AS INT)",
            "CAST(merchant_id IS NOT NULL AS INT)",
        ),
        "squared_visits": (
            _MONTH,
            "CAST(2 * merchant_30d_before + 1 AS DECIMAL(20,0))",
            "CAST(2 * merchant_30d_after + 1 AS DECIMAL(20,0))",
        ),
    }
    aggs = {
        f"{name}_in": WindowAggregate("sum", increment)
        for name, (_, increment, _) in deltas.items()
    }
    aggs |= {
        f"{name}_out": WindowAggregate("sum", decrement, WindowFrame.OLDER, lag)
        for name, (lag, _, decrement) in deltas.items()
    }
    window_totals = {
        name: f"(coalesce({name}_in, 0) - coalesce({name}_out, 0))" for name in deltas
    }

    def compute(df: DataFrame, timeline: Timeline) -> DataFrame:
        df = df.selectExpr(
            *KEY_COLUMNS,
            "txn_us",
            "merchant_id",
            f"{normalize_text('merchant_category')} AS category",
        )
        df = _count_repeats(
            df, timeline, "merchant_id", {"merchant_7d": _WEEK, "merchant_30d": _MONTH}
        )
        df = _count_repeats(df, timeline, "category", {"category_30d": _MONTH})
        return timeline.scan(df, aggs).selectExpr(
            *KEY_COLUMNS,
            *(
                f"{window_totals[name]} AS unique_{name}"
                for name in ("merchants_7d", "merchants_30d", "categories_30d")
            ),
            f"try_divide({window_totals['squared_visits']}, power({window_totals['visits']}, 2)) AS merchant_concentration_30d",
        )

    return apply_per_customer(
        transactions, compute, ["merchant_id", "merchant_category"], columns
    )


def _count_repeats(
    df: DataFrame, timeline: Timeline, item_col: str, windows: dict[str, int]
) -> DataFrame:
    """For each row, count the other rows with the same ``item_col`` in each window when it enters and exits."""
    non_null_flag = f"IF({item_col} IS NULL, NULL, 1)"
    aggs = {"_position": WindowAggregate("sum", non_null_flag)}
    count_exprs = []
    for name, length in windows.items():
        aggs[f"_left_{name}"] = WindowAggregate(
            "sum", non_null_flag, WindowFrame.OLDER, length
        )
        aggs[f"_joined_{name}"] = WindowAggregate(
            "sum", non_null_flag, WindowFrame.OLDER, 1 - length
        )
        count_exprs += [
            f"_position - 1 - coalesce(_left_{name}, 0) AS {name}_before",
            f"_joined_{name} - _position AS {name}_after",
        ]
    return (
        timeline.within(item_col).scan(df, aggs).selectExpr(*df.columns, *count_exprs)
    )


def daily_unique_merchants(
    transactions: DataFrame, columns: LedgerColumns = STANDARD_COLUMNS
) -> DataFrame:
    """Count distinct merchants over the trailing 7 and 30 calendar days for each customer and active day.

    Transactions are pre-aggregated by day, so window partition size is bounded by the number of calendar days.
    """
    window_sizes = (7, 30)
    merchant_window = Window.partitionBy("customer_id", "merchant_id").orderBy("day")
    cumulative_window = (
        Window.partitionBy("customer_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def is_unique_in_window(gap_col: str, window_days: int) -> str:
        return f"CAST(merchant_id IS NOT NULL AND coalesce({gap_col} >= {window_days}, true) AS INT)"

    def compute(df: DataFrame, _: Timeline) -> DataFrame:
        daily_counts = df.groupBy(
            "customer_id",
            "merchant_id",
            F.expr("unix_date(CAST(txn_ts AS DATE)) AS day"),
        ).count()
        gaps = daily_counts.withColumns(
            {
                "since": F.col("day") - F.lag("day").over(merchant_window),
                "until": F.lead("day").over(merchant_window) - F.col("day"),
            }
        )
        deltas = gaps.selectExpr(
            "customer_id",
            f"""stack(3,
                day, true, count, {is_unique_in_window('since', 7)}, {is_unique_in_window('since', 30)},
                day + 7, false, 0L, -{is_unique_in_window('until', 7)}, 0,
                day + 30, false, -count, 0, -{is_unique_in_window('until', 30)}
            ) AS (day, active, txn_count_30d, unique_merchants_7d, unique_merchants_30d)""",
        )
        feature_cols = [
            "txn_count_30d",
            *(f"unique_merchants_{window_days}d" for window_days in window_sizes),
        ]
        daily_deltas = deltas.groupBy("customer_id", "day").agg(
            F.bool_or("active").alias("active"),
            *(F.sum(name).alias(name) for name in feature_cols),
        )
        running_totals = daily_deltas.withColumns(
            {name: F.sum(name).over(cumulative_window) for name in feature_cols}
        )
        return running_totals.filter("active").selectExpr(
            "customer_id", "date_from_unix_date(day) AS activity_date", *feature_cols
        )

    return apply_per_customer(transactions, compute, ["merchant_id"], columns)


def behaviour_scores(
    transactions: DataFrame, columns: LedgerColumns = STANDARD_COLUMNS
) -> DataFrame:
    """Compute merchant entropy, category concentration and weekend ratio over each customer's full history."""

    def compute(df: DataFrame, _: Timeline) -> DataFrame:
        unpivoted = df.selectExpr(
            "customer_id",
            "weekends",
            f"stack(2, true, CAST(merchant_id AS STRING), false, {normalize_text('merchant_category')}) AS (is_merchant, item)",
        )
        item_counts = unpivoted.groupBy("customer_id", "is_merchant", "item").agg(
            F.expr("count(*) AS txns"),
            F.expr("count(item) AS visits"),
            F.expr("sum(weekends) AS weekends"),
        )
        customer_totals = item_counts.groupBy("customer_id").agg(
            F.expr("sum(txns) FILTER (WHERE is_merchant) AS txn_count"),
            F.expr("sum(weekends) FILTER (WHERE is_merchant) AS weekends"),
            F.expr("count(item) FILTER (WHERE is_merchant) AS merchant_count"),
            F.expr("sum(visits) FILTER (WHERE is_merchant) AS merchant_visits"),
            F.expr("sum(visits * ln(visits)) FILTER (WHERE is_merchant) AS log_visits"),
            F.expr("sum(visits) FILTER (WHERE NOT is_merchant) AS category_visits"),
            F.expr(
                "sum(power(visits, 2)) FILTER (WHERE NOT is_merchant) AS squared_visits"
            ),
        )
        entropy = "(ln(merchant_visits) - log_visits / merchant_visits)"
        return customer_totals.selectExpr(
            "customer_id",
            "txn_count",
            "merchant_count",
            f"IF(merchant_count > 1, least({entropy} / ln(merchant_count), 1D), 0D) AS merchant_diversity_score",
            "try_divide(squared_visits, power(category_visits, 2)) AS category_concentration",
            "weekends / txn_count AS weekend_ratio",
        )

    return apply_per_customer(
        transactions, compute, ["merchant_id", "merchant_category"], columns
    )
