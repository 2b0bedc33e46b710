"""Latency and throughput metrics from the scoring service's request log. Log entries are deduplicated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.values import double_literal
from riskloom.models.requests import SCORING_ENDPOINTS

# Upper bounds of the latency buckets, in seconds.
LATENCY_BOUNDS = (0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 1.0)

_DURATION_COLUMNS = ("latency_seconds", "feature_fetch_seconds")
_REQUEST_DATE = "CAST(received_at AS DATE) AS request_date"


def _deduplicate_requests(requests: DataFrame, *columns: str) -> DataFrame:
    return requests.select("request_id", "endpoint", "received_at", *columns).distinct()


def latency_histograms(
    requests: DataFrame, bounds: Sequence[float] = LATENCY_BOUNDS
) -> DataFrame:
    """Count and sum the observations at or below each bound, per day, scoring endpoint and duration metric."""
    scoring_requests = _deduplicate_requests(
        requests.filter(F.col("endpoint").isin(*SCORING_ENDPOINTS)), *_DURATION_COLUMNS
    )
    stack_args = ", ".join(f"'{name}', {name}" for name in _DURATION_COLUMNS)
    observations = scoring_requests.selectExpr(
        _REQUEST_DATE,
        "endpoint",
        f"stack({len(_DURATION_COLUMNS)}, {stack_args}) AS (measure, seconds)",
    )
    bucket_conditions = {
        str(float(bound)): f"seconds <= {double_literal(bound)}" for bound in bounds
    } | {"+Inf": "true"}
    buckets = ", ".join(
        f"struct('{label}' AS upper_bound, count_if({condition}) AS cumulative_count, "
        f"sum(IF({condition}, seconds, 0D)) AS cumulative_seconds)"
        for label, condition in bucket_conditions.items()
    )
    keys = ("request_date", "endpoint", "measure")
    histograms = (
        observations.filter("seconds IS NOT NULL")
        .groupBy(*keys)
        .agg(F.expr(f"array({buckets}) AS buckets"))
    )
    return histograms.selectExpr(*keys, "inline(buckets)")


def latency_percentiles(requests: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute daily p50, p95 and p99 latency per endpoint, with a relative rank error of at most ``1 / accuracy``."""
    latencies = _deduplicate_requests(
        requests.filter("latency_seconds IS NOT NULL"), "latency_seconds"
    )
    daily_stats = latencies.groupBy("endpoint", F.expr(_REQUEST_DATE)).agg(
        F.expr("count(*) AS request_count"),
        F.max("latency_seconds").alias("max_latency"),
        F.percentile_approx("latency_seconds", [0.5, 0.95, 0.99], accuracy).alias(
            "quantiles"
        ),
    )
    return daily_stats.selectExpr(
        "* EXCEPT (quantiles)",
        "quantiles[0] AS p50",
        "quantiles[1] AS p95",
        "quantiles[2] AS p99",
    )


def hourly_throughput(requests: DataFrame) -> DataFrame:
    """Compute mean requests per second and the peak second (earliest on ties) per endpoint and clock hour."""
    hour_start = "timestampadd(HOUR, hour(received_at), CAST(CAST(received_at AS DATE) AS TIMESTAMP_NTZ))"
    per_second_counts = (
        _deduplicate_requests(requests)
        .groupBy(
            "endpoint",
            F.expr(f"{hour_start} AS hour_start"),
            F.expr("60 * minute(received_at) + second(received_at) AS elapsed"),
        )
        .count()
    )
    hourly_stats = per_second_counts.groupBy("endpoint", "hour_start").agg(
        F.expr("sum(count) AS request_count"),
        F.expr("max(struct(count, -elapsed AS earliness)) AS peak"),
    )
    return hourly_stats.selectExpr(
        "endpoint",
        "hour_start",
        "request_count",
        "request_count / 3600 AS requests_per_second",
        "peak.count AS peak_per_second",
        "timestampadd(SECOND, -peak.earliness, hour_start) AS peak_second",
    )
