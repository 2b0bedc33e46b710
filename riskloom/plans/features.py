"""Jobs that compute features from the card ledger."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskloom.features import (
    diversity,
    economic,
    ledger,
    point_in_time,
    summary,
    temporal,
)
from riskloom.features.incremental import TrailingFeatureTable
from riskloom.features.ledger import STANDARD_COLUMNS, LedgerColumns
from riskloom.policy import VELOCITY_WINDOWS
from riskloom.sources.files import write_report
from riskloom.sources.inputs import read_table, read_tables
from riskloom.sources.scratch import materialize, resolve_output_dir


def _read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_transactions")


def temporal_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    windows: Sequence[str] = VELOCITY_WINDOWS,
    columns: LedgerColumns = STANDARD_COLUMNS,
) -> DataFrame:
    """Compute velocity, amount, volatility and calendar features for every transaction."""
    transactions = _read_transactions(spark, data_dir)
    hot, incomplete_row_count = ledger.profile_ledger(transactions, columns)
    report = {"rows_without_customer_or_time": incomplete_row_count}
    write_report(
        spark, resolve_output_dir(spark, output_dir), "temporal_features", report
    )
    return temporal.temporal_features(transactions, windows, columns, hot)


def customer_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    windows: Sequence[str] = VELOCITY_WINDOWS,
    columns: LedgerColumns = STANDARD_COLUMNS,
) -> DataFrame:
    """Return each customer's temporal features as of their latest transaction, along with their account age."""
    return summary.customer_summary(
        _read_transactions(spark, data_dir), windows, columns
    )


def rolling_custom_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    windows: Sequence[str] = ("12h", "2w", "1m"),
    aggregates: Sequence[str] = temporal.ROLLING_AGGREGATES,
    min_observations: int = 3,
) -> DataFrame:
    """Compute rolling amount statistics over custom windows with at least ``min_observations`` observations."""
    return temporal.rolling_amounts(
        _read_transactions(spark, data_dir), windows, aggregates, min_observations
    )


def velocity_inclusive(
    spark: SparkSession, data_dir: str, *, windows: Sequence[str] = VELOCITY_WINDOWS
) -> DataFrame:
    """Compute velocity and volatility over windows that include both bounds and all same-timestamp transactions."""
    return temporal.inclusive_velocity(_read_transactions(spark, data_dir), windows)


def amount_velocity_change(
    spark: SparkSession, data_dir: str, *, window: str = "7d"
) -> DataFrame:
    """Compute the relative change in a customer's rolling spend (weekly by default) between consecutive transactions."""
    return temporal.spending_change(_read_transactions(spark, data_dir), window)


def zscore_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each amount's z-score using only the customer's history up to that transaction."""
    return temporal.point_in_time_zscore(_read_transactions(spark, data_dir))


def diversity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distinct merchant and category counts and merchant concentration over each transaction's windows."""
    return diversity.diversity_features(_read_transactions(spark, data_dir))


def unique_merchants_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct merchants over the trailing 7 and 30 days, per customer and active day."""
    return diversity.daily_unique_merchants(_read_transactions(spark, data_dir))


def behaviour_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute merchant diversity, category concentration and weekend share over each customer's history."""
    return diversity.behaviour_scores(_read_transactions(spark, data_dir))


def sector_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's spending exposure to recession-sensitive sectors."""
    return economic.sector_exposure(
        _read_transactions(spark, data_dir),
        read_table(spark, data_dir, "sector_weights"),
    )


def regional_unemployment_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer's regional unemployment rate and its monthly change, as published at each label date."""
    tables = ("default_labels", "customer_profiles", "regional_unemployment")
    return economic.unemployment_at_dates(*read_tables(spark, data_dir, *tables))


def features_at_label_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing features as of each label date, using only the transactions known at that time."""
    return point_in_time.activity_at_dates(
        read_table(spark, data_dir, "default_labels"),
        _read_transactions(spark, data_dir),
    )


def late_rows_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    load_from: date = date(2024, 3, 1),
) -> DataFrame:
    """Incrementally update the trailing feature table with rows posted since ``load_from`` and return the changes.

    If the table doesn't exist yet, it is first backfilled from the rows posted earlier.
    """
    transactions = _read_transactions(spark, data_dir)
    is_new = f"posted_at >= TIMESTAMP_NTZ '{load_from}'"
    feature_table = TrailingFeatureTable(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/trailing_features",
        ["24h", "30d"],
        ["30d"],
    )
    if not feature_table.table.has_loads():
        feature_table.apply(
            feature_table.changes(transactions.filter(f"NOT ({is_new})"))
        )
    changes = materialize(feature_table.changes(transactions.filter(is_new)))
    feature_table.apply(changes)
    return changes.select(*ledger.KEY_COLUMNS, "change_type", *feature_table.features)
