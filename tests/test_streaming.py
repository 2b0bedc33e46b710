"""Streaming results must match batch results regardless of arrival order, micro-batch boundaries and restarts."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from riskloom.cli import JOBS
from riskloom.features.incremental import TrailingFeatureTable
from riskloom.plans import features_sql, ingest, ingest_sql, streams, streams_sql
from riskloom.sources.files import exists, read_report
from riskloom.sources.tables import KeyedTable, TotalsTable
from riskloom.store.feature_store import FeatureStore
from riskloom.store.snapshots import join_snapshots_as_of
from riskloom.streaming.history import StreamHistory
from riskloom.streaming.runner import StreamDeduplicator, Pace
from riskloom.streaming.scoring import RequestScorer
from riskloom.streaming.sessions import SessionTable
from tests import awkward
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    sum_operator_metric,
    fetch_sql_rows,
)

STREAMING_JOBS = [
    name for name, job in JOBS.items() if job.__module__ == streams.__name__
]
SOURCE_TABLE_BY_JOB = {
    "bronze_ingest": "transaction_messages",
    "stream_latest_features": "customer_features",
    "stream_risk_level_counts": "model_predictions",
    "stream_scoring": "scoring_requests",
}


def write_stream_input(data_dir: Path, job_name: str, *parts: int) -> str:
    """Write the given thirds of the job's randomly ordered source table, plus any missing static tables."""
    for name, rows in awkward.tables().items():
        if name == SOURCE_TABLE_BY_JOB.get(job_name, "card_transactions"):
            for part in parts:
                awkward.write_table(data_dir, name, rows[part::3], part)
        elif not (data_dir / f"{name}.parquet").exists():
            awkward.write_table(data_dir, name, rows)
    return str(data_dir)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_out_of_order_input_matches_batch_result_across_restarts(
    spark, tmp_path, at_scale, name
):
    for parts in ([0], [1, 2], []):
        data_dir = write_stream_input(tmp_path / "in", name, *parts)
        result = JOBS[name](
            spark, data_dir, f"{tmp_path}/out", pace=Pace(files_per_batch=1)
        )
    assert_matches_sql(result, getattr(streams_sql, name.upper()), data_dir)
    assert list(tmp_path.glob("out/**/*.checkpoint/commits/2")) and not list(
        tmp_path.glob("out/**/*.checkpoint/state")
    )


@pytest.mark.parametrize(
    "name, owner, step, completes",
    [
        ("stream_sessions", SessionTable, "merge", True),
        ("stream_graph_edges", KeyedTable, "upsert", True),
        ("stream_velocity_tumbling", TotalsTable, "upsert", True),
        ("stream_live_scoring", TrailingFeatureTable, "apply", False),
    ],
)
def test_mid_batch_failure_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch, name, owner, step, completes
):
    original = getattr(owner, step)

    def inject_failure(*args, **kwargs):
        if completes:
            original(*args, **kwargs)
        raise RuntimeError("a crash made up for the test")

    JOBS[name](spark, write_stream_input(tmp_path / "in", name, 0), f"{tmp_path}/out")
    data_dir = write_stream_input(tmp_path / "in", name, 1, 2)
    with monkeypatch.context() as patcher, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        patcher.setattr(owner, step, inject_failure)
        JOBS[name](spark, data_dir, f"{tmp_path}/out")
    assert_matches_sql(
        JOBS[name](spark, data_dir, f"{tmp_path}/out"),
        getattr(streams_sql, name.upper()),
        data_dir,
    )


def test_running_stream_picks_up_new_files(spark, tmp_path):
    def await_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while not (
            tmp_path / f"out/serving_features.checkpoint/commits/{batch_id}"
        ).exists():
            assert time.monotonic() < deadline and not job_future.done()
            time.sleep(0.1)

    name = "stream_latest_features"
    table = "customer_features.parquet"
    data_dir = write_stream_input(tmp_path / "in", name, 0, 1)
    staging_dir = write_stream_input(tmp_path / "staged", name, 2)
    with ThreadPoolExecutor(1) as pool:
        job_future = pool.submit(
            JOBS[name],
            spark,
            data_dir,
            f"{tmp_path}/out",
            pace=Pace(interval="200 milliseconds"),
        )
        try:
            await_batch(0)
            Path(data_dir, table, "part-2.parquet").hardlink_to(
                Path(staging_dir, table, "part-2.parquet")
            )
            await_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_matches_sql(
        job_future.result(), streams_sql.STREAM_LATEST_FEATURES, data_dir
    )


def test_deduplication_has_constant_batch_cost_and_does_not_shuffle_duplicates(
    spark, tmp_path
):
    def make_batch(batch_id: int):
        """Build 2,000 rows for one day, 1,000 duplicates of one row, and a null-date row shared by all batches."""
        ids_df = spark.range(0, 3000, 1, 2).selectExpr(
            f"least(id, 1999) + {batch_id} * 2000 AS id"
        )
        dated_df = ids_df.selectExpr(
            "id", f"date_add(DATE '2020-01-01', {batch_id} * 100) AS day"
        )
        return dated_df.union(spark.sql("SELECT -1L, DATE(NULL)"))

    deduplicator = StreamDeduplicator(make_batch(0), str(tmp_path), "id", "day")
    assert (
        sum_operator_metric(
            deduplicator.unseen(make_batch(0)),
            "ShuffleExchangeExec",
            "shuffleRecordsWritten",
        )
        == 2001
    )
    for batch_id in range(5):
        assert deduplicator.admit(make_batch(batch_id), batch_id).count() == 2000 + (
            batch_id == 0
        )
        assert (
            sum_operator_metric(
                deduplicator.unseen(make_batch(0).union(make_batch(9))),
                "FileSourceScanExec",
                "numOutputRows",
            )
            == 2001
        )
    assert (
        deduplicator.unseen(make_batch(0)).isEmpty()
        and deduplicator.admit(make_batch(4), 4).count() == 2000
    )


@pytest.mark.parametrize("as_then_known", [False, True])
def test_batch_scans_only_effective_snapshots_and_picks_up_new_ones(
    spark, tmp_path, as_then_known
):
    def timestamp_sql(day_offset: str) -> str:
        return f"timestampadd(DAY, {day_offset}, TIMESTAMP_NTZ '2020-01-01')"

    def read_snapshots():
        return spark.read.parquet(history_dir)

    def assert_join_matches_full_scan() -> None:
        expected_df = join_snapshots_as_of(
            mixed_date_events_df,
            read_snapshots(),
            "at",
            ["value"],
            as_then_known=as_then_known,
            how="left",
        )
        assert_same_rows(
            history.join(mixed_date_events_df, "at", "left").toArrow(),
            expected_df.toArrow(),
        )

    # Four years of weekly snapshots for 50 customers, some of them written ten days late.
    history_dir = f"{tmp_path}/feature history"
    ids_df = spark.range(50 * 208)
    snapshots_df = ids_df.selectExpr(
        "string(id % 50) AS customer_id",
        f"{timestamp_sql('id DIV 50 * 7')} AS feature_timestamp",
        f"{timestamp_sql('id DIV 50 * 7 + IF(id % 3 = 0, 10, 0)')} AS created_at",
        "id AS value",
    )
    snapshots_df.write.parquet(history_dir)
    current_events_df = spark.range(5).selectExpr(
        "string(id) AS customer_id", f"{timestamp_sql('1500')} AS at"
    )
    mixed_date_events_df = spark.range(300).selectExpr(
        "string(id % 53) AS customer_id",
        f"{timestamp_sql('id % 12 * 140 - id % 5')} AS at",
    )

    with StreamHistory(read_snapshots, ["value"], as_then_known) as history:
        rows_scanned = [
            sum_operator_metric(
                history.candidates(current_events_df, "at"),
                "FileSourceScanExec",
                "numOutputRows",
            )
            for _ in range(3)
        ]
        assert rows_scanned == [50 * 208, 50, 50]
        assert_join_matches_full_scan()
        cache_file = history.candidates(current_events_df, "at").inputFiles()[0]

        restated_df = snapshots_df.filter("value % 4 = 0").selectExpr(
            "customer_id",
            "feature_timestamp",
            "created_at + INTERVAL 2 DAYS AS created_at",
            "-value AS value",
        )
        restated_df.write.mode("append").parquet(history_dir)
        assert_join_matches_full_scan()
        assert not exists(spark, cache_file)
        assert_join_matches_full_scan()


def test_late_transaction_merges_two_sessions(spark, tmp_path):
    start = datetime(2024, 1, 1)
    sessions = SessionTable(spark, str(tmp_path))
    for minutes in ([0, 60, 91], [30]):
        rows = [
            ("c", start + timedelta(minutes=minute), Decimal(minute))
            for minute in minutes
        ]
        sessions.merge(
            spark.createDataFrame(
                rows, "customer_id string, txn_ts timestamp_ntz, amount decimal(12,2)"
            )
        )
    assert [row[3:] for row in sorted(sessions.read().collect())] == [
        (3, 90.0, 60.0),
        (1, 91.0, 91.0),
    ]


def test_bronze_records_load_time_and_source_and_feeds_silver(
    spark, awkward_dir, tmp_path
):
    streams.bronze_ingest(spark, awkward_dir, str(tmp_path))
    bronze_rows = spark.read.parquet(
        f"{tmp_path}/bronze/transaction_messages.parquet"
    ).collect()
    assert all(
        row.loaded_at and "transaction_messages" in row.source for row in bronze_rows
    )
    assert_matches_sql(
        ingest.silver_transactions(spark, f"{tmp_path}/bronze"),
        ingest_sql.SILVER_TRANSACTIONS,
        awkward_dir,
    )


def test_rows_too_late_for_sliding_windows_are_counted_once(
    spark, awkward_dir, tmp_path
):
    streams.stream_velocity_sliding(spark, awkward_dir, str(tmp_path))
    late_count_sql = f"""WITH {features_sql.PLACED}
               SELECT count(*) AS rows_too_late FROM placed WHERE posted_at > txn_ts + INTERVAL 24 HOUR"""
    assert [
        read_report(spark, str(tmp_path), "stream_velocity_sliding")
    ] == fetch_sql_rows(late_count_sql, awkward_dir)


def test_every_streamed_request_is_logged_as_scored_or_unscored(
    spark, awkward_dir, tmp_path
):
    scored_ids = [
        row.request_id
        for row in streams.stream_scoring(spark, awkward_dir, str(tmp_path)).collect()
    ]
    unscored_ids = [
        row.request_id
        for row in RequestScorer(spark, str(tmp_path), None, "latest")
        .unscored.read()
        .collect()
    ]
    request_ids = {
        row["request_id"]
        for row in awkward.tables()["scoring_requests"]
        if row["endpoint"] == "/predict"
    }
    assert unscored_ids and sorted(scored_ids + unscored_ids) == sorted(request_ids)
    logged_predictions = (
        FeatureStore(spark, str(tmp_path)).model_predictions.read().collect()
    )
    assert [row.model_version for row in logged_predictions] == ["latest"] * len(
        scored_ids
    )
