"""Test the feature store: reruns, lookups, the nightly refresh, backfills and training data."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest
from riskloom.plans import features_sql, graph_sql, store_sql
from riskloom.plans import store as jobs
from riskloom.policy import Period
from riskloom.schemas import MODEL_FEATURES, STORED_FEATURES, select_features
from riskloom.sources.files import read_report
from riskloom.sources.inputs import read_table
from riskloom.store import gaps, labels
from riskloom.store.feature_store import FeatureStore
from tests.compare import assert_matches_sql, sum_operator_metric


@pytest.fixture(scope="module")
def store_dir(spark, awkward_dir, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("store"))
    jobs.store_setup(spark, awkward_dir, output_dir)
    return output_dir


def test_feature_catalogue_counts_and_selection():
    assert (len(set(MODEL_FEATURES)), len(set(STORED_FEATURES))) == (42, 45)
    selected_features = select_features(
        ["volatility", "unheard of"], exclude=["spending_cv_7d"]
    )
    assert selected_features == ["spending_cv_30d", "amount_zscore"]


def test_store_setup_is_idempotent(spark, awkward_dir, store_dir):
    assert_matches_sql(
        jobs.store_setup(spark, awkward_dir, store_dir),
        store_sql.STORE_SETUP,
        awkward_dir,
    )


def test_default_values_and_risk_levels_are_populated_on_load(spark, store_dir):
    store = FeatureStore(spark, store_dir)
    assert {
        row.feature_version for row in store.customer_features.read().collect()
    } == {"v1", "v2"}
    assert {row.label_type for row in store.labels.read().collect()} == {"default_30d"}
    levels = {
        row.risk_score: row.risk_level
        for row in store.model_predictions.read().collect()
    }
    assert [levels[score] for score in (0.0, 0.3, 0.5, 0.7)] == [
        "low",
        "medium",
        "medium",
        "high",
    ]


def test_customer_lookups_are_safe_from_sql_injection(spark, store_dir):
    store = FeatureStore(spark, store_dir)
    # The second ID simulates a SQL injection attempt.
    customer_ids = ["o'brien", "x' OR '1'='1"]
    query = "SELECT * FROM v_latest_customer_features WHERE customer_id = :id"
    assert [
        store.sql(query, id=customer_id).count() for customer_id in customer_ids
    ] == [1, 0]
    assert [row.customer_id for row in store.features_of(customer_ids).collect()] == [
        "o'brien"
    ]
    assert store.features_of([]).isEmpty()
    assert store.features_of_customer("zoë")["customer_id"] == "zoë"
    with pytest.raises(KeyError):
        store.features_of_customer("nobody")
    assert store.find_customer("nobody") is None


def test_single_customer_lookup_prunes_most_files(spark, tiny_dir, tmp_path):
    stored_df = jobs.feature_store_upsert(spark, tiny_dir, str(tmp_path))
    lookup_df = FeatureStore(spark, str(tmp_path)).features_of(
        [stored_df.first().customer_id]
    )
    assert lookup_df.count() == 1
    assert (
        sum_operator_metric(lookup_df, "FileSourceScanExec", "numFiles")
        <= len(stored_df.inputFiles()) / 4
    )


def test_restatement_overrides_future_created_at_and_preserves_other_features(
    spark, tmp_path
):
    store = FeatureStore(spark, str(tmp_path))
    day = datetime(2024, 1, 1)
    future_ts = datetime(2999, 1, 1)
    key_ddl = "customer_id string, feature_timestamp timestamp_ntz"
    store.restate_snapshots(
        spark.createDataFrame(
            [("c", day, 1, 0.5)], f"{key_ddl}, txn_count_1h long, pagerank_score double"
        ),
        [day.date()],
    )
    store.load_snapshots(
        store.customer_features.read().selectExpr(
            "* EXCEPT (created_at)", f"TIMESTAMP_NTZ '{future_ts}' AS created_at"
        )
    )
    store.restate_snapshots(
        spark.createDataFrame(
            [("c", day, 2), ("d", day, 3)], f"{key_ddl}, txn_count_1h long"
        ),
        [day.date()],
    )
    rows = sorted(store.customer_features.read().collect())
    assert [
        (row.txn_count_1h, row.pagerank_score, row.created_at == future_ts)
        for row in rows
    ] == [(2, 0.5, True), (3, None, False)]


def test_snapshot_loads_are_order_independent(spark, awkward_dir, tmp_path):
    store = FeatureStore(spark, str(tmp_path))
    for bucket in (2, 0, 1, 2):
        store.load_snapshots(
            read_table(spark, awkward_dir, "customer_features").filter(
                f"pmod(hash(created_at), 3) = {bucket}"
            )
        )
    assert_matches_sql(
        store.customer_features.read(), store_sql.FEATURE_STORE_UPSERT, awkward_dir
    )


def test_customer_signals_match_upstream_jobs(spark, tiny_dir):
    signals_df = jobs.customer_signals(spark, tiny_dir)
    last_dates_sql = "SELECT customer_id, max(txn_ts)::DATE AS event_date FROM card_transactions GROUP BY ALL"
    regional_sql = features_sql.REGIONAL_UNEMPLOYMENT_DELTA.replace(
        "FROM default_labels", f"FROM ({last_dates_sql})"
    )
    expected_sql = f"""
        SELECT customer_id, txn_velocity_1h, txn_velocity_24h, spending_volatility_7d, merchant_diversity_score,
            category_concentration, weekend_ratio, pagerank_score AS account_centrality,
            propagated_risk AS merchant_risk_propagation, regional_unemployment_delta, sector_exposure_score
        FROM (SELECT *, node_id AS customer_id
              FROM ({graph_sql.PAGERANK}) JOIN ({graph_sql.RISK_PROPAGATION}) USING (node_type, node_id)
              WHERE node_type = 'customer')
        JOIN ({features_sql.SECTOR_EXPOSURE}) USING (customer_id)
        LEFT JOIN ({features_sql.BEHAVIOUR_SCORES}) USING (customer_id)
        LEFT JOIN ({regional_sql}) USING (customer_id)
        LEFT JOIN (FROM ({features_sql.VELOCITY_INCLUSIVE})
                   QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY txn_ts DESC) = 1) USING (customer_id)"""
    assert_matches_sql(signals_df.drop("community_risk_score"), expected_sql, tiny_dir)
    assert all(0 <= row.community_risk_score <= 1 for row in signals_df.collect())


def test_training_dataset_respects_period_features_and_label_column(spark, tiny_dir):
    june = Period(date(2023, 6, 1), date(2023, 6, 30))
    training_df = jobs.training_dataset(
        spark,
        tiny_dir,
        period=june,
        features=["amount_zscore"],
        label_column="days_past_due",
    )
    assert training_df.columns[2] == "days_past_due"
    expected_sql = f"""SELECT customer_id, event_date, feature_timestamp, feature_version, amount_zscore
                   FROM ({store_sql.TRAINING_DATASET}) WHERE event_date BETWEEN '2023-06-01' AND '2023-06-30'"""
    assert_matches_sql(training_df.drop("days_past_due"), expected_sql, tiny_dir)


def test_training_matrix_raises_when_period_has_no_rows(spark, tiny_dir):
    with pytest.raises(ValueError, match="no training rows"):
        jobs.training_matrix(
            spark, tiny_dir, period=Period(date(1990, 1, 1), date(1990, 12, 31))
        )


def test_missing_value_strategies(spark):
    df = spark.createDataFrame([(1, 1), (2, 2), (3, 9), (4, None)], "id int, x long")
    for strategy, fill_value in (
        ("median", 2.0),
        ("mean", 4.0),
        ("zero", 0.0),
        ("drop", None),
    ):
        result_df, fill_values = gaps.handle_missing_values(df, ["x"], strategy)
        assert fill_values == {"x": fill_value}
        assert dict(result_df.collect()) == {1: 1.0, 2: 2.0, 3: 9.0} | (
            {} if fill_value is None else {4: fill_value}
        )
    with pytest.raises(ValueError, match="guess"):
        gaps.handle_missing_values(df, ["x"], "guess")


def test_feature_stats_for_single_feature(spark, awkward_dir):
    (row,) = jobs.feature_stats(
        spark, awkward_dir, feature_name="clustering_coefficient"
    ).collect()
    assert (row.std_value, row.max_value) == (0.0, 0.1)
    with pytest.raises(ValueError, match="not a stored feature"):
        jobs.feature_stats(spark, awkward_dir, feature_name="customer_id")


def test_holdout_is_a_deterministic_20_percent_of_customers(spark, sample_dir):
    split_df = jobs.holdout_split(spark, sample_dir)
    assert_matches_sql(
        split_df.drop("split"),
        f"WITH {store_sql.STORE} FROM kept_labels WHERE is_default IS NOT NULL",
        sample_dir,
    )
    splits = sorted(split_df.select("customer_id", "split").distinct().collect())
    assert len(splits) == len(dict(splits))
    for subset in (splits, splits[: len(splits) // 2]):
        assert abs(
            sum(split == "test" for _, split in subset) / len(subset) - 0.2
        ) <= 1.6 / math.sqrt(len(subset))
    sample_df = spark.createDataFrame(
        [row[:1] for row in splits[::7]], "customer_id string"
    )
    assert sorted(labels.split_by_customer(sample_df).collect()) == splits[::7]
    assert sorted(labels.split_by_customer(sample_df, seed=1).collect()) != splits[::7]
