"""Tests for ledger features: parameters, numerical edge cases, incremental refresh and physical plans."""

from __future__ import annotations

import statistics
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from riskloom.features import point_in_time
from riskloom.features.incremental import TrailingFeatureTable
from riskloom.features.ledger import profile_ledger
from riskloom.functions import times
from riskloom.operators import timeline
from riskloom.operators.skew import HOT_KEY_ROWS
from riskloom.plans import features, features_sql
from riskloom.sources.files import read_report
from riskloom.sources.inputs import read_table
from tests.compare import (
    assert_matches_sql,
    sum_operator_metric,
    get_physical_plan,
    fetch_sql_rows,
)


def make_hourly_transactions(spark, amounts):
    rows = [
        (
            f"t{hour}",
            "c",
            datetime(2024, 1, 1) + timedelta(hours=hour),
            amount and Decimal(amount),
        )
        for hour, amount in enumerate(amounts)
    ]
    return spark.createDataFrame(
        rows,
        "transaction_id string, customer_id string, txn_ts timestamp_ntz, amount decimal(12,2)",
    )


@pytest.mark.parametrize(
    "label, hours", [("1h", 1), ("7d", 168), ("2w", 336), ("1m", 720)]
)
def test_window_labels(label, hours):
    assert times.window_length(label) == hours * times.HOUR


def test_month_starts():
    assert times.month_starts(date(2023, 11, 2), date(2024, 2, 1)) == [
        date(2023, 12, 1),
        date(2024, 1, 1),
        date(2024, 2, 1),
    ]


def test_counts_rows_with_null_customer_or_timestamp(spark, awkward_dir, tmp_path):
    features.temporal_features(spark, awkward_dir, str(tmp_path))
    expected = """SELECT count(DISTINCT transaction_id) AS rows_without_customer_or_time
                  FROM card_transactions WHERE customer_id IS NULL OR txn_ts IS NULL"""
    assert [read_report(spark, str(tmp_path), "temporal_features")] == fetch_sql_rows(
        expected, awkward_dir
    )


def test_profiling_detects_hot_key_and_counts_invalid_rows_exactly(spark, configure):
    configure({HOT_KEY_ROWS: "10000"})
    transactions_df = spark.range(90_000).selectExpr(
        "string(id) AS transaction_id",
        "CASE id % 3 WHEN 0 THEN 'fleet' WHEN 1 THEN string(id % 500) END AS customer_id",
        "TIMESTAMP_NTZ '2024-01-01' AS txn_ts",
    )
    hot_keys, invalid_count = profile_ledger(transactions_df.union(transactions_df))
    assert invalid_count == 30_000
    assert transactions_df.filter(hot_keys.holds()).select(
        "customer_id"
    ).distinct().collect() == [("fleet",)]


def test_incremental_load_scans_only_nearby_days_despite_outlier_timestamp(
    spark, tmp_path
):
    def make_transactions(ids_df):
        """Generate 50 transactions per day, with ID 0 at the start of 2020."""
        return ids_df.selectExpr(
            "string(id) AS transaction_id",
            "string(id % 7) AS customer_id",
            "timestampadd(SECOND, id * 1728, TIMESTAMP_NTZ '2020-01-01') AS txn_ts",
        )

    table = TrailingFeatureTable(spark, str(tmp_path), ["24h"])
    rows_per_year = 50 * 365
    for start in (0, 2 * rows_per_year):
        table.apply(
            table.changes(
                make_transactions(spark.range(start, start + 2 * rows_per_year))
            )
        )
    batch_df = make_transactions(
        spark.range(3 * rows_per_year, 3 * rows_per_year + 50).union(
            spark.range(-20 * rows_per_year, -20 * rows_per_year + 1)
        )
    )
    assert (
        50
        <= sum_operator_metric(
            table.stored_near(batch_df), "FileSourceScanExec", "numOutputRows"
        )
        <= 4 * rows_per_year / 20
    )
    assert (
        sum_operator_metric(
            table.stored_near(batch_df), "FileSourceScanExec", "numFiles"
        )
        <= 2
    )


def test_merchant_risk_is_point_in_time_correct(spark, awkward_dir):
    tables = (
        read_table(spark, awkward_dir, name)
        for name in ("default_labels", "card_transactions", "merchants")
    )
    expected = f"""
        WITH {features_sql.PLACED},
        known AS (
            SELECT d.*, merchant_id, night, IF(merchant_id IS NULL, NULL, coalesce(risk_score, 0)) AS risk,
                row_number() OVER (PARTITION BY d.customer_id, event_date, merchant_id) = 1 AS once
            FROM (SELECT DISTINCT customer_id, event_date FROM default_labels) d
            LEFT JOIN placed p ON p.customer_id = d.customer_id AND p.merchant_id IS NOT NULL
                AND greatest(txn_ts, posted_at) <= event_date::TIMESTAMP
            LEFT JOIN merchants USING (merchant_id))
        SELECT customer_id, event_date, count(DISTINCT merchant_id) AS num_merchants,
            coalesce(sum(risk) FILTER (WHERE once), 0) AS merchant_risk_exposure,
            coalesce(avg((risk > 0.5)::INT) FILTER (WHERE once), 0) AS high_risk_merchant_ratio,
            coalesce(max(risk), 0) AS max_merchant_risk, coalesce(avg(risk), 0) AS risk_per_visit,
            coalesce(avg((risk > 0.5)::INT), 0) AS high_risk_visit_ratio, coalesce(avg(night), 0) AS night_visit_ratio
        FROM known GROUP BY ALL"""
    assert_matches_sql(
        point_in_time.merchant_risk_at_dates(*tables), expected, awkward_dir
    )


@pytest.mark.parametrize(
    "job",
    [
        features.temporal_features,
        features.diversity_features,
        features.unique_merchants_daily,
        features.behaviour_scores,
    ],
)
def test_plan_without_hot_keys_shuffles_once_and_prunes_memo_column(
    spark, tiny_dir, configure, job
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(job(spark, tiny_dir))
    assert plan.count("Exchange") == 1
    assert "memo" not in plan
    assert "PushedFilters: [IsNotNull(customer_id), IsNotNull(txn_ts)]" in plan


def test_hot_key_rows_are_materialized_once(spark, awkward_dir, at_scale, monkeypatch):
    materialized_dfs = []
    original_materialize = timeline.materialize_and_measure

    def spy_materialize(df, **metrics):
        materialized_dfs.append(df)
        return original_materialize(df, **metrics)

    monkeypatch.setattr(timeline, "materialize_and_measure", spy_materialize)
    assert_matches_sql(
        features.temporal_features(spark, awkward_dir),
        features_sql.TEMPORAL_FEATURES,
        awkward_dir,
    )
    assert len(materialized_dfs) == 1
