"""Test monitoring jobs: approximation error bounds, reruns, alerts and missing baselines."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from riskloom.plans import monitoring as jobs
from riskloom.plans import monitoring_sql
from riskloom.policy import QUALITY_GATES, Period
from riskloom.sources.tables import read_published
from riskloom.store.feature_store import FeatureStore
from tests import awkward
from tests.compare import assert_matches_sql, fetch_sql_rows


def assert_quantiles(
    row, values, probabilities: dict[str, float], relative_error: float
):
    tolerance = relative_error + 1 / len(values)
    for name, probability in probabilities.items():
        assert min(values) <= row[name] <= max(values)
        assert (
            sum(value <= row[name] for value in values) / len(values)
            >= probability - tolerance
        )
        assert (
            sum(value < row[name] for value in values) / len(values)
            <= probability + tolerance
        )


def fetch_grouped_values(sql: str, data_dir: str) -> dict:
    return {
        (name, period): values
        for name, period, values in (
            row.values() for row in fetch_sql_rows(sql, data_dir)
        )
    }


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_latency_percentiles_are_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = fetch_grouped_values(
        """SELECT endpoint, received_at::DATE, list(latency_seconds) FROM (SELECT DISTINCT * FROM scoring_requests)
           WHERE latency_seconds IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    for row in jobs.latency_percentiles(spark, data_dir).collect():
        values = expected.pop((row.endpoint, row.request_date))
        assert (row.request_count, row.max_latency) == (len(values), max(values))
        assert_quantiles(row, values, {"p50": 0.5, "p95": 0.95, "p99": 0.99}, 0.002)
    assert not expected


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_feature_quantiles_are_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = fetch_grouped_values(
        f"""WITH {monitoring_sql.FEATURE_VALUES}
            SELECT subject, date_trunc('month', day)::DATE, list(value) FROM cells GROUP BY ALL""",
        data_dir,
    )
    for row in jobs.feature_quantiles_approx(spark, data_dir).collect():
        values = expected.pop((row.feature_name, row.month_start))
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            min(values),
            max(values),
        )
        assert_quantiles(
            row, values, {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}, 0.005
        )
    assert not expected


def test_drift_monitor_is_idempotent_and_publishes_alerts(spark, awkward_dir, tmp_path):
    day = date(2024, 3, 1)
    full_run_rows = jobs.drift_monitor(spark, awkward_dir, str(tmp_path)).collect()
    rerun_rows = jobs.drift_monitor(
        spark, awkward_dir, str(tmp_path), days=Period(day, day)
    ).collect()
    assert {row.metric_date for row in rerun_rows} == {day}
    stored_df = FeatureStore(spark, str(tmp_path)).feature_drift_metrics.read()
    assert_matches_sql(
        stored_df.drop("metric_id", "created_at"),
        monitoring_sql.DRIFT_MONITOR,
        awkward_dir,
    )
    assert len({row.metric_id for row in stored_df.collect()}) == len(full_run_rows)
    alerts_df = read_published(spark, f"{tmp_path}/alerts/drift")
    assert alerts_df.count() == sum(row.drift_detected for row in full_run_rows) > 0


def test_late_labels_overwrite_daily_performance_metrics(spark, tmp_path):
    ts = datetime(2024, 3, 1, 12)

    def make_label(customer_id: str, is_default: bool) -> dict:
        return {
            "customer_id": customer_id,
            "event_date": date(2024, 3, 31),
            "is_default": is_default,
            "created_at": ts,
        }

    awkward.write_table(
        tmp_path,
        "model_predictions",
        [
            {
                "prediction_id": customer_id,
                "customer_id": customer_id,
                "prediction_timestamp": ts,
                "risk_score": score,
                "model_version": "m",
            }
            for customer_id, score in (("sound", 0.9), ("failing", 0.1))
        ],
    )
    awkward.write_table(tmp_path, "default_labels", [make_label("sound", False)])
    (initial,) = jobs.performance_monitor(
        spark, str(tmp_path), f"{tmp_path}/out"
    ).collect()
    awkward.write_table(
        tmp_path, "default_labels", [make_label("failing", True)], part=1
    )
    (updated,) = jobs.performance_monitor(
        spark, str(tmp_path), f"{tmp_path}/out"
    ).collect()
    assert (initial.labelled_count, initial.auc_roc, initial.alert) == (1, None, False)
    assert (updated.labelled_count, updated.auc_roc, updated.alert) == (2, 0.0, True)
    assert read_published(spark, f"{tmp_path}/out/alerts/performance").count() == 1


def test_failed_quality_gates_are_published_with_value_and_threshold(
    spark, awkward_dir, tmp_path
):
    expected = {
        (row.model_version, metric, row[metric], threshold)
        for row in jobs.model_evaluation(spark, awkward_dir, str(tmp_path)).collect()
        for metric, threshold in QUALITY_GATES.items()
        if row[metric] is None or row[metric] < threshold
    }
    assert (
        set(
            map(
                tuple,
                read_published(spark, f"{tmp_path}/alerts/missed_gates").collect(),
            )
        )
        == expected
        != set()
    )


@pytest.mark.parametrize(
    "job",
    [jobs.drift_monitor, jobs.retrain_trigger, jobs.target_drift, jobs.drift_chi2],
)
def test_drift_jobs_handle_missing_baseline(spark, tmp_path, job):
    tables = awkward.tables()
    for name, column in (
        ("customer_features", "feature_timestamp"),
        ("default_labels", "event_date"),
        ("card_transactions", "txn_ts"),
    ):
        awkward.write_table(
            tmp_path,
            name,
            [row for row in tables[name] if str(row[column]) >= "2024-03-15"],
        )
    assert_matches_sql(
        job(spark, str(tmp_path)),
        getattr(monitoring_sql, job.__name__.upper()),
        str(tmp_path),
    )


def test_recalibration_uses_saved_maps_without_refitting(
    spark, tiny_dir, tmp_path, monkeypatch
):
    expected = {
        row[:2]: row.calibrated_score
        for row in jobs.isotonic_calibration(spark, tiny_dir, str(tmp_path)).collect()
    }
    monkeypatch.delattr(jobs, "fit_calibration")
    rows = jobs.recalibrated_predictions(
        spark, tiny_dir, maps_dir=str(tmp_path)
    ).collect()
    matched = [row for row in rows if (row.model_version, row.risk_score) in expected]
    assert matched and all(
        row.calibrated_score == expected[row.model_version, row.risk_score]
        for row in matched
    )
