"""Test point-in-time features: shuffle volume and consistent results when a hot customer key is split."""

from __future__ import annotations

import pytest

from riskloom.features.point_in_time import activity_at_dates, merchant_risk_at_dates
from riskloom.operators.skew import HOT_KEY_ROWS, find_hot_customers
from tests.costs import counting_costs

TRANSACTIONS, DATES = 6_000, 130


@pytest.fixture
def ledger(spark):
    # Synthetic transactions: one customer has a third of the rows, and some rows are posted 40 days late.
    return spark.range(TRANSACTIONS).selectExpr(
        "string(id) AS transaction_id",
        "string(IF(id % 3 = 0, 0, id % 23)) AS customer_id",
        "string(nullif(id % 101, 0)) AS merchant_id",
        "CAST(nullif(id % 97, 0) AS DECIMAL(12,2)) AS amount",
        "timestampadd(HOUR, id, TIMESTAMP_NTZ '2023-01-01') AS txn_ts",
        "timestampadd(DAY, IF(id % 11 = 0, 40, id % 2), txn_ts) AS posted_at",
    )


@pytest.fixture(params=["activity", "merchant_risk"])
def describe(spark, request):
    dates_df = spark.range(DATES).selectExpr(
        "string(id % 26) AS customer_id",
        "date_add(DATE '2023-01-01', int(pow(id DIV 26, 2) * 14)) AS event_date",
    )
    merchants_df = spark.range(90).selectExpr(
        "string(id) AS merchant_id", "id / 90 AS risk_score"
    )
    if request.param == "activity":
        return lambda transactions_df: sorted(
            activity_at_dates(dates_df, transactions_df).collect()
        )
    return lambda transactions_df: sorted(
        merchant_risk_at_dates(dates_df, transactions_df, merchants_df).collect()
    )


def test_point_in_time_features_shuffle_each_transaction_once(spark, ledger, describe):
    with counting_costs(spark) as costs:
        assert len(describe(ledger)) == DATES
    assert costs.shuffled_rows < 1.2 * TRANSACTIONS


def test_features_are_unaffected_by_duplicates_and_hot_key_splitting(
    ledger, describe, configure
):
    expected = describe(ledger)
    configure({HOT_KEY_ROWS: "1000", "spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert len(find_hot_customers(ledger, ledger, fit_tasks=True).pieces) == 1
    assert describe(ledger.union(ledger)) == expected
