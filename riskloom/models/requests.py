"""The request log of the scoring service."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SINGLE, BATCH = SCORING_ENDPOINTS = ("/predict", "/predict/batch")


def extract_requested_customers(
    requests: DataFrame, endpoints: Sequence[str] = SCORING_ENDPOINTS
) -> DataFrame:
    """Return the distinct (``request_id``, ``customer_id``) pairs for requests to ``endpoints``."""
    exploded = requests.filter(F.col("endpoint").isin(*endpoints)).selectExpr(
        "request_id",
        f"explode(IF(endpoint = '{BATCH}', customer_ids, array(customer_id))) AS customer_id",
    )
    return exploded.filter("customer_id IS NOT NULL").distinct()
