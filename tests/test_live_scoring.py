"""Check that live scoring writes and reads each batch's counts once, using synthetic data and a stub model."""

from __future__ import annotations

from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame

from riskloom.operators.skew import HOT_KEY_ROWS, TASK_ROWS, find_hot_customers
from riskloom.streaming import scoring
from riskloom.streaming.history import StreamHistory
from riskloom.streaming.scoring import LiveScorer
from tests.compare import get_physical_plan
from tests.costs import counting_costs


class CountingModel:
    features = ("base", "txn_count_24h")

    def score(self, df: DataFrame) -> DataFrame:
        return df.selectExpr("*", "base + txn_count_24h / 8 AS risk_score")


@pytest.fixture
def scorer(spark, tmp_path):
    return LiveScorer(spark, str(tmp_path), CountingModel())


@pytest.fixture
def history(spark):
    snapshots_df = spark.range(10).selectExpr(
        "string(id) AS customer_id",
        "TIMESTAMP_NTZ '2024-01-01' AS feature_timestamp",
        "feature_timestamp AS created_at",
        "0.5D AS base",
    )
    with StreamHistory(lambda: snapshots_df, ["base"]) as stream_history:
        yield stream_history


def minutes_to_timestamps(df: DataFrame) -> DataFrame:
    return df.toDF("transaction_id", "customer_id", "minutes").selectExpr(
        "transaction_id",
        "customer_id",
        "timestampadd(MINUTE, minutes, TIMESTAMP_NTZ '2024-01-01') AS txn_ts",
    )


def make_transactions(spark, *rows: tuple) -> DataFrame:
    return minutes_to_timestamps(
        spark.createDataFrame(rows, "id string, customer string, minutes int")
    )


def test_merge_reads_batch_once_and_writes_and_reads_counts_once(
    spark, scorer, history
):
    num_rows = 10_000
    batch_df = minutes_to_timestamps(
        spark.range(num_rows).selectExpr("string(id)", "string(id % 10)", "id")
    ).persist()
    with counting_costs(spark) as costs:
        scorer.merge(batch_df, history, 0)
    batch_df.unpersist()
    assert (
        scorer.scores.read().count() == scorer.velocity.table.read().count() == num_rows
    )
    assert costs.rows_read < 2.1 * num_rows
    assert costs.rows_written < 2.1 * num_rows


def test_merge_handles_incomplete_duplicate_and_late_rows(spark, scorer, history):
    batches = [
        [("x", None, 0), ("y", "1", None)],
        [
            ("b", "1", 20),
            ("b", "1", 20),
            ("no snapshot yet", "1", -5),
            ("unknown", "1 ", 20),
            ("x", None, 0),
        ],
        [("a", "1", 10), ("b", "1", 20)],
    ]
    for batch_id, rows in enumerate(batches):
        scorer.merge(make_transactions(spark, *rows), history, batch_id)
    scores = (
        scorer.scores.read()
        .select("transaction_id", "txn_count_24h", "risk_score")
        .collect()
    )
    assert sorted(scores) == [("a", 2, 0.75), ("b", 3, 0.875)]


def test_counts_are_committed_only_after_scores(spark, scorer, history):
    batch_df = make_transactions(spark, ("a", "1", 10))
    error = RuntimeError("a crash made up for the test")
    with patch.object(scorer.scores, "upsert", side_effect=error), pytest.raises(
        RuntimeError, match="made up"
    ):
        scorer.merge(batch_df, history, 0)
    assert not scorer.velocity.table.has_loads()
    scorer.merge(batch_df, history, 0)
    assert (
        scorer.velocity.table.last_batch(),
        scorer.velocity.table.read().count(),
    ) == (0, 1)
    assert scorer.scores.read().select("transaction_id", "risk_score").collect() == [
        ("a", 0.625)
    ]


def test_customers_are_not_broadcast_above_limit(spark, scorer, history, monkeypatch):
    monkeypatch.setattr(scoring, "_MOST_BROADCAST_CUSTOMERS", 1)
    with patch.object(scorer.scores, "upsert") as mock_upsert:
        scorer.merge(
            make_transactions(spark, ("a", "1", 10), ("b", "2", 10)), history, 0
        )
    assert "Broadcast" not in get_physical_plan(mock_upsert.call_args.args[0])


def test_join_hot_keys_can_be_derived_from_window_hot_keys(spark, configure):
    configure({HOT_KEY_ROWS: "50", TASK_ROWS: "100"})
    df = spark.range(8_000).selectExpr(
        "CASE WHEN id < 2000 THEN -1 WHEN id < 2300 THEN -2 ELSE id END customer_id"
    )
    window_hot_keys = find_hot_customers(df, fit_tasks=True)
    join_hot_keys = find_hot_customers(df)
    assert (len(window_hot_keys.pieces), len(join_hot_keys.pieces)) == (2, 1)
    assert window_hot_keys.beyond_fair_share(spark) == join_hot_keys
