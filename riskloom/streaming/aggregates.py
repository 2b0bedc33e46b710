"""Micro-batch transformations whose partial aggregates can be merged across batches regardless of arrival order."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import money, times
from riskloom.functions.values import risk_level
from riskloom.ingest.messages import IS_COMPLETE
from riskloom.ingest.quality import IS_LATE

RISK_LEVEL_KEY = ("model_version", "risk_level", "metric_date")

# Aggregate functions that merge each column across batches. Amounts stay in integer cents until read.
WINDOW_AGGREGATES = {
    "txn_count": "sum",
    "total_cents": "sum",
    "max_cents": "max",
    "too_late_count": "sum",
}
PAIR_AGGREGATES = {
    "txn_count": "sum",
    "total_cents": "sum",
    "first_txn": "min",
    "last_txn": "max",
}
RISK_LEVEL_AGGREGATES = {"prediction_count": "sum"}


def add_ingestion_metadata(messages: DataFrame, source: Column) -> DataFrame:
    """Add the ingest date, load timestamp and source to the raw messages."""
    return messages.withColumns(
        {
            "ingest_date": F.col("received_at").cast("date"),
            "loaded_at": F.current_timestamp(),
            "source": source,
        }
    )


def route_transactions(stream: DataFrame) -> DataFrame:
    """Assign each transaction a ``route``. Lateness is based on the row's own timestamps, so no rows are dropped."""
    return stream.selectExpr(
        "transaction_id",
        "customer_id",
        "merchant_id",
        "amount",
        "txn_ts",
        "posted_at",
        f"CASE WHEN NOT ({IS_COMPLETE}) THEN 'invalid' WHEN {IS_LATE} THEN 'late' ELSE 'on_time' END AS route",
    )


def window_totals(
    transactions: DataFrame,
    slides: Mapping[str, str],
    lateness_hours: float | None = None,
) -> DataFrame:
    """Aggregate count and spend per customer in windows aligned to 00:00; ``slides`` maps window to slide duration.

    Windows are assigned arithmetically because ``window()`` allows only one duration per aggregation.
    A row posted more than ``lateness_hours`` late contributes only to ``too_late_count``, and only
    in its latest window, so that this column sums to the number of excluded rows.
    """
    window_exprs = []
    for label, slide in slides.items():
        window_us, slide_us = times.window_length(label), times.window_length(slide)
        if window_us % slide_us:
            raise ValueError(
                f"a window of {label} can't slide by {slide}, which doesn't divide it"
            )
        window_exprs += [
            f"struct('{label}' AS window_label, txn_us - pmod(txn_us, {slide_us}) - {offset_us}L AS start_us, "
            f"{window_us}L AS length, {offset_us == 0} AS is_newest)"
            for offset_us in range(0, window_us, slide_us)
        ]
    is_too_late = "false"
    if lateness_hours is not None:
        is_too_late = (
            f"{times.exceeds_hours('txn_ts', 'posted_at', lateness_hours)} IS TRUE"
        )
    df = transactions.selectExpr(
        "customer_id",
        f"{times.to_micros('txn_ts')} AS txn_us",
        f"{is_too_late} AS too_late",
        f"IF({is_too_late}, NULL, {money.to_cents('amount')}) AS cents",
    )
    windowed_df = df.selectExpr(
        "*", f"inline(array({', '.join(window_exprs)}))"
    ).filter("is_newest OR NOT too_late")
    totals = windowed_df.groupBy(
        "customer_id", "window_label", "start_us", "length"
    ).agg(
        F.expr("count_if(NOT too_late) AS txn_count"),
        F.expr("sum(cents) AS total_cents"),
        F.expr("max(cents) AS max_cents"),
        F.expr("count_if(too_late) AS too_late_count"),
    )
    return totals.selectExpr(
        "customer_id",
        "window_label",
        f"{times.from_micros('start_us')} AS window_start",
        f"{times.from_micros('start_us + length')} AS window_end",
        *WINDOW_AGGREGATES,
    )


def finalize_window_totals(totals: DataFrame) -> DataFrame:
    """Drop empty windows and convert amounts from cents to currency units."""
    return totals.filter("txn_count > 0").selectExpr(
        "customer_id",
        "window_label",
        "window_start",
        "window_end",
        "txn_count",
        "total_cents / 100D AS total_amount",
        "max_cents / 100D AS max_amount",
    )


def select_risk_levels(predictions: DataFrame) -> DataFrame:
    """Select each prediction's ID, model version, risk level and date."""
    return predictions.selectExpr(
        "prediction_id",
        "model_version",
        f"{risk_level('risk_score')} AS risk_level",
        "CAST(prediction_timestamp AS DATE) AS metric_date",
    )


def level_counts(levelled: DataFrame) -> DataFrame:
    """Count predictions by model version, risk level and date."""
    return levelled.groupBy(*RISK_LEVEL_KEY).agg(F.expr("count(*) AS prediction_count"))


def with_running_totals(
    counts: DataFrame, partition_columns: Sequence[str] = RISK_LEVEL_KEY[:2]
) -> DataFrame:
    """Add ``running_total``. Each window partition has one row per day, so this is cheap to compute on read."""
    cumulative_window = Window.partitionBy(*partition_columns).orderBy("metric_date")
    return counts.withColumn(
        "running_total", F.sum("prediction_count").over(cumulative_window)
    )
