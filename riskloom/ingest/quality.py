"""Daily data quality report for the card ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import times
from riskloom.operators.skew import HotKeys, salted_join
from riskloom.policy import LATENESS_LIMIT_HOURS

IS_LATE = times.exceeds_hours("txn_ts", "posted_at", LATENESS_LIMIT_HOURS)

_QUALITY_CHECKS = {
    "missing_customer": "customer_id IS NULL",
    "missing_merchant": "merchant_id IS NULL",
    "missing_amount": "amount IS NULL",
    "missing_time": "txn_ts IS NULL",
    "unknown_customer": "customer_id IS NOT NULL AND known_customer_id IS NULL",
    "unknown_merchant": "merchant_id IS NOT NULL AND known_merchant_id IS NULL",
    "late_count": IS_LATE,
    "early_count": "posted_at < txn_ts",
}


def daily_quality(
    transactions: DataFrame, profiles: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Count rows, duplicates and the distinct transactions that fail each quality check, per posting date."""
    checked_columns = (
        "transaction_id",
        "customer_id",
        "merchant_id",
        "amount",
        "txn_ts",
        "posted_at",
    )
    deduplicated = transactions.groupBy(*checked_columns).agg(
        F.expr("count(*) AS copies")
    )
    for join_key, dimension in (("customer_id", profiles), ("merchant_id", merchants)):
        known_keys = dimension.selectExpr(join_key, f"true AS known_{join_key}")
        deduplicated = salted_join(
            deduplicated,
            known_keys,
            [join_key],
            "left",
            HotKeys.find(transactions, join_key),
        )
    return deduplicated.groupBy(F.expr("CAST(posted_at AS DATE) AS posted_date")).agg(
        F.expr("sum(copies) AS row_count"),
        F.expr("count(*) AS txn_count"),
        F.expr("sum(copies - 1) AS repeated_count"),
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in _QUALITY_CHECKS.items()
        ),
    )
