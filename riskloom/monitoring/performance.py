"""Evaluate logged predictions against observed outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom import policy
from riskloom.functions.values import normalize_text, predicts_default, risk_level
from riskloom.monitoring.metrics import METRICS, ranking_metrics, reaches
from riskloom.operators.asof import asof_join
from riskloom.operators.skew import HotKeys, find_hot_customers, salted_join
from riskloom.schemas import REASON_COUNT, STORED_FEATURES
from riskloom.store.labels import get_resolved_labels
from riskloom.store.snapshots import join_snapshots_as_of

PROTECTED_ATTRIBUTES = ("age_band", "income_band", "region_name")


def deduplicate_predictions(predictions: DataFrame) -> DataFrame:
    """Deduplicate retried writes in the prediction log, drop the reasons and add the prediction date as ``metric_date``."""
    return predictions.selectExpr(
        "prediction_id",
        "customer_id",
        "model_version",
        "risk_score",
        "CAST(prediction_timestamp AS DATE) AS metric_date",
    ).distinct()


def with_outcomes(
    predictions: DataFrame,
    labels: DataFrame,
    horizon_days: int = policy.OUTCOME_HORIZON_DAYS,
) -> DataFrame:
    """Add ``is_default`` to each prediction from the customer's first resolved label within the horizon, or null."""
    resolved_labels = get_resolved_labels(labels).selectExpr(
        "customer_id", "-unix_date(event_date) AS countdown", "is_default"
    )
    # Negate the dates so that the backward as-of join finds the first label on or after the prediction date.
    joined = asof_join(
        deduplicate_predictions(predictions),
        resolved_labels,
        ["customer_id"],
        at="-unix_date(metric_date)",
        valid_from="countdown",
        precedence=["countdown"],
        how="left",
        hot=find_hot_customers(predictions, labels),
    )
    label_within_horizon = F.expr(
        f"IF(-countdown - unix_date(metric_date) <= {int(horizon_days)}, is_default, NULL)"
    )
    return joined.withColumn("is_default", label_within_horizon).drop("countdown")


def filter_labelled(outcomes: DataFrame) -> DataFrame:
    """Return the predictions that have an outcome."""
    return outcomes.filter("is_default IS NOT NULL")


def daily_performance(outcomes: DataFrame) -> DataFrame:
    """Compute counts, metrics and an ``alert`` flag per model version and prediction date."""
    return ranking_metrics(outcomes, ["model_version", "metric_date"]).selectExpr(
        "model_version",
        "metric_date",
        "total_predictions",
        "low_risk_count",
        "medium_risk_count",
        "high_risk_count",
        "labelled_count",
        *METRICS,
        f"{reaches(policy.ALERT_THRESHOLDS)} IS FALSE AS alert",
    )


def lifetime_performance(outcomes: DataFrame) -> DataFrame:
    """Compute lifetime metrics per model version and check them against the quality gates."""
    return ranking_metrics(filter_labelled(outcomes), ["model_version"]).selectExpr(
        "model_version",
        "labelled_count",
        "default_count",
        *METRICS,
        f"{reaches(policy.QUALITY_GATES)} IS TRUE AS gate_passed",
    )


def rolling_auc(outcomes: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute the AUC of the pooled predictions in each rolling window of ``window_days`` calendar days."""
    daily_counts = (
        filter_labelled(outcomes)
        .groupBy("model_version", "metric_date", "risk_score", "is_default")
        .count()
    )
    windows = daily_counts.selectExpr(
        "*", f"explode(sequence(0, {int(window_days) - 1})) AS later"
    ).selectExpr("*", "date_add(metric_date, later) AS window_end_date")
    return ranking_metrics(
        windows, ["model_version", "window_end_date"], weight="count"
    ).select(
        "model_version", "window_end_date", "labelled_count", "default_count", "auc_roc"
    )


def confusion_matrix(outcomes: DataFrame) -> DataFrame:
    """Compute the confusion matrix per model version, including cells with a zero count."""
    prediction_expr = predicts_default("risk_score")
    cells = ", ".join(
        f"struct({actual} AS is_default, {predicted} AS predicted_default, "
        f"count_if(is_default = {actual} AND {prediction_expr} = {predicted}) AS prediction_count, "
        f"avg(IF(is_default = {actual}, CAST({prediction_expr} = {predicted} AS INT), NULL)) AS class_share)"
        for actual in ("true", "false")
        for predicted in ("true", "false")
    )
    cell_counts = (
        filter_labelled(outcomes)
        .groupBy("model_version")
        .agg(F.expr(f"array({cells}) AS cells"))
    )
    return cell_counts.selectExpr("model_version", "inline(cells)")


def calibration_curve(outcomes: DataFrame, bins: int = 10) -> DataFrame:
    """Compute the mean score and observed default rate per equal-width score bin; lower bounds are inclusive."""
    bin_expr = " + ".join(
        [
            "0",
            *(
                f"CAST(risk_score >= {index / bins}D AS INT)"
                for index in range(1, bins)
            ),
        ]
    )
    return (
        filter_labelled(outcomes)
        .groupBy("model_version", F.expr(f"{bin_expr} AS score_bin"))
        .agg(
            F.expr("count(*) AS prediction_count"),
            F.expr("avg(risk_score) AS mean_score"),
            F.expr("avg(CAST(is_default AS INT)) AS default_rate"),
        )
    )


def segment_report(
    outcomes: DataFrame,
    profiles: DataFrame,
    attributes: Sequence[str] = PROTECTED_ATTRIBUTES,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Compute score, decision and error metrics per model version and attribute segment, for bias analysis."""
    enriched = salted_join(
        filter_labelled(outcomes),
        profiles.select("customer_id", *attributes),
        ["customer_id"],
        "left",
        hot,
    )
    segments = ", ".join(
        f"'{name}', coalesce({normalize_text(name)}, 'unknown')" for name in attributes
    )
    unpivoted = enriched.selectExpr(
        "*", f"stack({len(attributes)}, {segments}) AS (attribute_name, segment)"
    )
    return ranking_metrics(
        unpivoted, ["model_version", "attribute_name", "segment"]
    ).selectExpr(
        "model_version",
        "attribute_name",
        "segment",
        "labelled_count",
        "default_count / labelled_count AS default_rate",
        "mean_score",
        "flagged_count / labelled_count AS flagged_rate",
        "try_divide(flagged_defaults, default_count) AS true_positive_rate",
        "try_divide(flagged_count - flagged_defaults, labelled_count - default_count) AS false_positive_rate",
        "auc_roc",
    )


def audit_trail(predictions: DataFrame, history: DataFrame) -> DataFrame:
    """Return one row per logged reason, with the feature store value as known at prediction time."""
    reasons = ", ".join(
        f"struct({rank} AS reason_rank, top_feature_{rank} AS feature_name, "
        f"top_feature_{rank}_contribution AS contribution)"
        for rank in range(1, REASON_COUNT + 1)
    )
    deduplicated = predictions.drop(
        "model_version", "feature_version", "created_at"
    ).distinct()
    joined = join_snapshots_as_of(
        deduplicated,
        history,
        "prediction_timestamp",
        STORED_FEATURES,
        as_then_known=True,
        how="left",
        hot=find_hot_customers(predictions, history),
    )
    cases = " ".join(
        f"WHEN '{name}' THEN CAST({name} AS DOUBLE)" for name in STORED_FEATURES
    )
    return (
        joined.selectExpr("*", f"inline(array({reasons}))")
        .filter("feature_name IS NOT NULL")
        .selectExpr(
            "prediction_id",
            "reason_rank",
            "customer_id",
            f"{risk_level('risk_score')} AS risk_level",
            "feature_name",
            "contribution",
            "feature_timestamp",
            f"CASE feature_name {cases} END AS feature_value",
        )
    )
