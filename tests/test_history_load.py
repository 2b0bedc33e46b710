"""Tests for backfilling an empty feature store from historical snapshots."""

from __future__ import annotations

import pytest

from riskloom.operators import latest
from riskloom.store.feature_store import FeatureStore, read_history
from tests.costs import counting_costs


def test_load_history_matches_load_snapshots_with_less_shuffle(
    spark, sample_dir, tmp_path
):
    history_df = read_history(spark, sample_dir)
    baseline_store, backfill_store = (
        FeatureStore(spark, str(tmp_path / name)) for name in ("plain", "lean")
    )
    with counting_costs(spark) as baseline_costs:
        baseline_store.load_snapshots(history_df)
    with counting_costs(spark) as backfill_costs:
        backfill_store.load_history(history_df)
    expected, actual = (
        sorted(store.customer_features.read().collect(), key=str)
        for store in (baseline_store, backfill_store)
    )
    assert actual == expected
    assert backfill_costs.shuffled_bytes < 0.7 * baseline_costs.shuffled_bytes


@pytest.mark.parametrize("limit", [0, 100], ids=["shuffled", "broadcast"])
def test_keeps_latest_row_for_duplicate_and_null_keys(spark, monkeypatch, limit):
    monkeypatch.setattr(latest, "_MOST_RECURRING_KEYS", limit)
    versions = [
        ("a", 1),
        ("a", 2),
        ("b", 1),
        ("b", 1),
        ("c", None),
        (None, 3),
        (None, None),
    ]
    latest_df = latest.latest_per_key_wide(
        spark.createDataFrame(versions, "key string, version int"), ["key"], ["version"]
    )
    assert sorted(map(tuple, latest_df.collect()), key=str) == [
        ("a", 2),
        ("b", 1),
        ("c", None),
        (None, 3),
    ]
