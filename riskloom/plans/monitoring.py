"""Monitoring jobs for data drift, model performance and the scoring service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.values import risk_level
from riskloom.models.calibration import calibrate, fit_calibration
from riskloom.monitoring import drift, performance, service
from riskloom.monitoring.metrics import missed_gate_rows
from riskloom.operators.skew import HotKeys, find_hot_customers
from riskloom.policy import TRAIN_PERIOD, Period
from riskloom.sources.inputs import read_table, read_tables
from riskloom.sources.scratch import resolve_output_dir
from riskloom.sources.tables import publish, read_published
from riskloom.store.feature_store import FeatureStore, read_history


def _read_predictions_with_outcomes(
    spark: SparkSession, data_dir: str, days: Period | None = None
) -> DataFrame:
    predictions = read_table(spark, data_dir, "model_predictions")
    if days:
        predictions = predictions.filter(days.holds("prediction_timestamp"))
    return performance.with_outcomes(
        predictions, read_table(spark, data_dir, "default_labels")
    )


def _select_metrics(metrics: DataFrame, days: Period | None) -> DataFrame:
    return (metrics.filter(days.holds("metric_date")) if days else metrics).drop(
        "metric_id", "created_at"
    )


def drift_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    store_dir: str | None = None,
    baseline: Period = TRAIN_PERIOD,
    days: Period | None = None,
) -> DataFrame:
    """Write daily statistics, PSI and KS for each model feature to the drift table and publish alerts.

    When ``days`` is set, the ranked baseline is persisted for reuse. Otherwise, the full history is ranked at once.
    """
    output_dir = resolve_output_dir(spark, output_dir or store_dir)
    store = FeatureStore(spark, output_dir)
    history = read_history(spark, data_dir, store_dir)
    if days:
        metrics = drift.drift_from_stored_baseline(
            history, f"{output_dir}/drift_baselines", days, baseline
        )
    else:
        metrics = drift.daily_feature_drift(history, baseline)
    store.write_drift(metrics, days)
    stored_metrics = store.feature_drift_metrics.read()
    publish(
        stored_metrics.filter("drift_detected"),
        f"{output_dir}/alerts/drift",
        ["metric_id"],
    )
    return _select_metrics(stored_metrics, days)


def performance_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    days: Period | None = None,
) -> DataFrame:
    """Write daily metrics and volumes for each model version to the performance table and publish alerts."""
    output_dir = resolve_output_dir(spark, output_dir)
    store = FeatureStore(spark, output_dir)
    store.write_performance(
        performance.daily_performance(
            _read_predictions_with_outcomes(spark, data_dir, days)
        ),
        days,
    )
    stored_metrics = store.model_performance_metrics.read()
    publish(
        stored_metrics.filter("alert"),
        f"{output_dir}/alerts/performance",
        ["metric_id"],
    )
    return _select_metrics(stored_metrics, days)


def retrain_trigger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    store_dir: str | None = None,
    baseline: Period = TRAIN_PERIOD,
) -> DataFrame:
    """Publish monthly retraining decisions, based on feature drift, to a table that a scheduler can read."""
    decisions = drift.retraining_decisions(
        read_history(spark, data_dir, store_dir), baseline
    )
    return publish(
        decisions,
        f"{resolve_output_dir(spark, output_dir)}/retraining_decisions",
        ["month_start"],
    )


def score_drift(
    spark: SparkSession, data_dir: str, *, baseline_days: int = 14
) -> DataFrame:
    """Compute daily score drift for each model version against its first ``baseline_days`` days."""
    return drift.daily_score_drift(
        read_table(spark, data_dir, "model_predictions"), baseline_days
    )


def target_drift(
    spark: SparkSession, data_dir: str, *, baseline: Period = TRAIN_PERIOD
) -> DataFrame:
    """Compute monthly default-rate drift against ``baseline`` (the training period unless specified)."""
    return drift.monthly_target_drift(
        read_table(spark, data_dir, "default_labels"), baseline
    )


def drift_chi2(
    spark: SparkSession, data_dir: str, *, baseline: Period = TRAIN_PERIOD
) -> DataFrame:
    """Compute daily chi-square drift of the transaction category, currency and channel distributions."""
    return drift.daily_mix_drift(
        read_table(spark, data_dir, "card_transactions"), baseline
    )


def feature_quantiles_approx(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Compute approximate monthly quantiles for each model feature over the full feature store history."""
    return drift.monthly_feature_quantiles(read_history(spark, data_dir, store_dir))


def model_evaluation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish lifetime metrics and failed quality gates for each logged model version."""
    output_dir = resolve_output_dir(spark, output_dir)
    metrics = performance.lifetime_performance(
        _read_predictions_with_outcomes(spark, data_dir)
    )
    stored_metrics = publish(
        metrics, f"{output_dir}/model_evaluation", ["model_version"]
    )
    publish(
        missed_gate_rows(stored_metrics, ["model_version"]),
        f"{output_dir}/alerts/missed_gates",
        ["model_version", "metric"],
    )
    return stored_metrics


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of predicted versus actual defaults for each model version."""
    return performance.confusion_matrix(
        _read_predictions_with_outcomes(spark, data_dir)
    )


def calibration_curve(
    spark: SparkSession, data_dir: str, *, bins: int = 10
) -> DataFrame:
    """Compare predicted probability with observed default rate, per model version and score bin."""
    return performance.calibration_curve(
        _read_predictions_with_outcomes(spark, data_dir), bins
    )


def isotonic_calibration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit, save and apply an isotonic calibration map from scores to default rates for each model version."""
    calibration_maps, score_counts = fit_calibration(
        _read_predictions_with_outcomes(spark, data_dir)
    )
    stored_maps = publish(
        calibration_maps,
        f"{resolve_output_dir(spark, output_dir)}/calibration_maps",
        ["model_version", "lowest_score"],
    )
    return calibrate(score_counts, stored_maps).withColumnsRenamed(
        {"labelled": "prediction_count", "defaults": "default_count"}
    )


def recalibrated_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    learn_from: Period = TRAIN_PERIOD,
    maps_dir: str | None = None,
) -> DataFrame:
    """Calibrate predictions made after ``learn_from``, adding the original and calibrated risk levels.

    Calibration maps are fitted on ``learn_from`` by default. To reuse saved maps instead, set ``maps_dir`` to the
    ``output_dir`` of an :func:`isotonic_calibration` run.
    """
    if maps_dir:
        calibration_maps = read_published(spark, f"{maps_dir}/calibration_maps")
    else:
        calibration_maps, _ = fit_calibration(
            _read_predictions_with_outcomes(spark, data_dir, learn_from)
        )
    predictions = read_table(spark, data_dir, "model_predictions")
    holdout_predictions = performance.deduplicate_predictions(predictions).filter(
        f"metric_date > DATE '{learn_from.last}'"
    )
    return calibrate(
        holdout_predictions,
        calibration_maps,
        HotKeys.find(predictions, "model_version"),
    ).selectExpr(
        "*",
        f"{risk_level('risk_score')} AS risk_level",
        f"{risk_level('calibrated_score')} AS calibrated_level",
    )


def rolling_auc(spark: SparkSession, data_dir: str, *, days: int = 7) -> DataFrame:
    """Compute daily AUC for each model version over a rolling window of ``days`` days."""
    return performance.rolling_auc(
        _read_predictions_with_outcomes(spark, data_dir), days
    )


def segment_bias_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise scores, decisions and errors by age band, income band and region for the model card."""
    hot_keys = find_hot_customers(read_table(spark, data_dir, "model_predictions"))
    return performance.segment_report(
        _read_predictions_with_outcomes(spark, data_dir),
        read_table(spark, data_dir, "customer_profiles"),
        hot=hot_keys,
    )


def prediction_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged prediction's explanations with the point-in-time feature values."""
    return performance.audit_trail(
        *read_tables(spark, data_dir, "model_predictions", "customer_features")
    )


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily cumulative histograms of request latency and feature-fetch time."""
    return service.latency_histograms(read_table(spark, data_dir, "scoring_requests"))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily p50, p95 and p99 latency per endpoint."""
    return service.latency_percentiles(read_table(spark, data_dir, "scoring_requests"))


def request_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly mean and peak requests per second for each endpoint."""
    return service.hourly_throughput(read_table(spark, data_dir, "scoring_requests"))
