"""Economic features from external data: regional unemployment and sector exposure.

Sector weights and unemployment statistics don't grow with the portfolio. They are joined without a hint,
so Spark broadcasts them if they are small enough and otherwise falls back to adaptive skew join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import money, times
from riskloom.functions.values import normalize_text, ratio_or_zero


def sector_exposure(transactions: DataFrame, sector_weights: DataFrame) -> DataFrame:
    """Compute each customer's spend-weighted mean of sector downturn risk weights.

    Only positive amounts count as spend. Spend in an unrated sector gets a weight of 0
    and is also reported separately as ``unrated_spend``.
    """
    purchases = transactions.filter("customer_id IS NOT NULL").selectExpr(
        "transaction_id",
        "customer_id",
        f"{normalize_text('merchant_category')} AS merchant_category",
        f"greatest({money.to_cents('amount')}, 0) AS cents",
    )
    weighted_purchases = purchases.distinct().join(
        sector_weights, "merchant_category", "left"
    )
    return weighted_purchases.groupBy("customer_id").agg(
        F.expr("sum(cents) / 100D AS total_spend"),
        F.expr("sum(IF(risk_weight IS NULL, cents, 0)) / 100D AS unrated_spend"),
        F.expr(
            f"least({ratio_or_zero('sum(cents * risk_weight)', 'sum(cents)')}, 1D) AS sector_exposure_score"
        ),
    )


def unemployment_at_dates(
    dates: DataFrame, profiles: DataFrame, unemployment: DataFrame
) -> DataFrame:
    """Return each customer's latest published regional unemployment rate and monthly change as of ``event_date``."""
    regions = profiles.selectExpr(
        "customer_id", f"{normalize_text('region_name')} AS region"
    )
    dates_with_region = (
        dates.select("customer_id", "event_date")
        .distinct()
        .join(regions, "customer_id", "left")
    )
    # One row per region. The arrays stay small, with only a few releases per calendar month.
    releases = (
        _build_release_snapshots(unemployment)
        .groupBy("region")
        .agg(F.collect_list("release").alias("releases"))
    )
    joined = dates_with_region.join(releases, "region", "left")
    latest_release = f"array_max(filter(releases, release -> release.as_of <= {times.midnight('event_date')}))"
    return joined.selectExpr(
        "customer_id", "event_date", f"{latest_release} AS known"
    ).selectExpr(
        "customer_id",
        "event_date",
        "known.period_start AS period_start",
        "known.rate AS unemployment_rate",
        "known.delta AS regional_unemployment_delta",
    )


def _build_release_snapshots(unemployment: DataFrame) -> DataFrame:
    """Build a snapshot of each region's latest rate and monthly change as of each publication time."""
    published = unemployment.filter("unemployment_rate IS NOT NULL").selectExpr(
        f"{normalize_text('region_name')} AS region",
        "published_at",
        "struct(period_start, published_at, unemployment_rate AS rate) AS figure",
    )
    cumulative_window = Window.partitionBy("region").orderBy("published_at")
    snapshots = published.withColumns(
        {
            "known": F.collect_list("figure").over(cumulative_window),
            "newest": F.max("figure").over(cumulative_window),
        }
    )
    previous_month = "array_max(filter(known, other -> other.period_start = add_months(newest.period_start, -1)))"
    return snapshots.selectExpr(
        "region",
        "struct(published_at AS as_of, newest.period_start AS period_start, newest.rate AS rate, "
        f"newest.rate - {previous_month}.rate AS delta) AS release",
    )
