"""Bronze-to-silver ingestion of responses from external data services.

A fetcher supplies one row per request: ``service``, ``fetched_at``, ``status_code`` and ``body``. A valid
body is a page of measurements, such as agency scores or unemployment rates::

    {"results": [{"id": "...", "period": "2024-03-01", "published_at": "2024-04-02T09:00:00Z", "value": 0.4}]}
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import times
from riskloom.functions.parsing import (
    is_blank,
    parse_json_envelope,
    extract_json_object,
    parse_timestamp,
)
from riskloom.functions.values import stable_id
from riskloom.sources.scratch import materialize, materialize_and_measure
from riskloom.sources.tables import KeyedTable

# Valid value range (inclusive) for each known service.
VALUE_RANGES = {
    "credit_agency": (0.0, 1.0),
    "merchant_ratings": (0.0, 1.0),
    "labour_statistics": (0.0, 100.0),
}

_RESPONSE_COLUMNS = ("service", "fetched_at", "status_code", "body")
_PAGE_SCHEMA = (
    "results array<struct<id string, period string, published_at string, value string>>"
)
_BRONZE_SCHEMA = """
    response_id string not null, service string, fetched_at timestamp_ntz, status_code int, body string,
    loaded_at timestamp_ntz"""
_SILVER_SCHEMA = """
    service string not null, subject_id string not null, period_start date not null, value double not null,
    published_at timestamp_ntz not null, fetched_at timestamp_ntz, response_id string"""
_QUARANTINE_SCHEMA = (
    "response_id string not null, position int not null, service string, reason string"
)


class ExternalData:
    """Tables of raw responses, the latest valid measurement per service, subject and period, and rejected records."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        value_ranges: Mapping[str, tuple[float, float]] = VALUE_RANGES,
    ):
        self.bronze = KeyedTable(
            spark, f"{root}/bronze", _BRONZE_SCHEMA, ["response_id"]
        )
        self.silver = KeyedTable(
            spark,
            f"{root}/silver",
            _SILVER_SCHEMA,
            ["service", "subject_id", "period_start"],
            ["published_at", "fetched_at", "response_id", "value"],
        )
        self.quarantine = KeyedTable(
            spark, f"{root}/quarantine", _QUARANTINE_SCHEMA, ["response_id", "position"]
        )
        self._value_ranges = value_ranges

    def load(self, responses: DataFrame) -> dict[str, int]:
        """Write a batch of raw responses to bronze and upsert its valid measurements into silver. Idempotent.

        A quarantined record references its bronze row and its position in the page, or -1 if the whole response failed.
        """
        with_ids = responses.selectExpr(
            f"{stable_id(*_RESPONSE_COLUMNS)} AS response_id", *_RESPONSE_COLUMNS
        ).distinct()
        staged = materialize(with_ids)
        self.bronze.upsert(
            staged.selectExpr("*", f"{times.utc_now()} AS loaded_at"), unique=True
        )
        validated, counts = materialize_and_measure(
            self._validate(staged), read=F.expr("count(*)"), rejected=F.count("reason")
        )
        self.quarantine.upsert(
            validated.filter("reason IS NOT NULL").select(
                *self.quarantine.schema.names
            ),
            unique=True,
        )
        self.silver.upsert(
            validated.filter("reason IS NULL").select(*self.silver.schema.names)
        )
        return counts

    def _validate(self, responses: DataFrame) -> DataFrame:
        body, value = F.col("body"), F.col("value")
        with_envelope = responses.withColumn(
            "envelope", parse_json_envelope(body, _PAGE_SCHEMA)
        )
        pages = with_envelope.withColumn(
            "results", extract_json_object(F.col("envelope"), body)["results"]
        ).withColumn(
            "failure",
            F.when(~F.col("status_code").eqNullSafe(200), "bad_status")
            .when(
                F.isnull("service") | ~F.col("service").isin(list(self._value_ranges)),
                "unknown_service",
            )
            .when(F.isnull("results"), "bad_json"),
        )
        records = pages.selectExpr(
            "response_id",
            "service",
            "fetched_at",
            "failure",
            "posexplode_outer(IF(failure IS NULL, results, NULL)) AS (position, record)",
        ).filter("failure IS NOT NULL OR position IS NOT NULL")
        typed = records.fillna({"position": -1}).withColumns(
            {
                "subject_id": F.col("record.id"),
                "period_start": parse_timestamp(
                    F.concat("record.period", F.lit(" 00:00:00"))
                ).cast("date"),
                "published_at": parse_timestamp(F.col("record.published_at")),
                "value": F.col("record.value").try_cast("double"),
            }
        )
        in_range = F.lit(False)
        for service, (low, high) in self._value_ranges.items():
            in_range |= (F.col("service") == service) & value.between(low, high)
        record_error = (
            F.when(is_blank(F.col("subject_id")), "missing_id")
            .when(F.isnull("period_start") | F.isnull("published_at"), "bad_timestamp")
            .when(F.isnull(value) | ~in_range, "bad_value")
        )
        return typed.withColumn("reason", F.coalesce("failure", record_error)).drop(
            "record", "failure"
        )
