"""Check that an incremental refresh of trailing features scans its source once. All data is synthetic."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from riskloom.features.incremental import TrailingFeatureTable
from riskloom.sources.scratch import materialize
from tests.costs import counting_costs


@pytest.fixture
def stored(spark, tmp_path):
    return TrailingFeatureTable(spark, str(tmp_path), ["24h"], ["24h"])


def make_single_day_transactions(spark, *rows: tuple):
    return spark.createDataFrame(
        [
            (
                transaction_id,
                customer_id,
                hour and datetime(2024, 1, 1, hour),
                amount and Decimal(amount),
            )
            for transaction_id, customer_id, hour, amount in rows
        ],
        "transaction_id string, customer_id string, txn_ts timestamp_ntz, amount decimal(12,2)",
    )


def test_small_batch_scans_source_table_once(spark, stored):
    num_rows = 20_000
    transactions_df = materialize(
        spark.range(num_rows).selectExpr(
            "id",
            "string(id) AS transaction_id",
            "string(id % 7) AS customer_id",
            "timestampadd(HOUR, id, TIMESTAMP_NTZ '2020-01-01') AS txn_ts",
            "CAST(1 AS DECIMAL(12,2)) AS amount",
        )
    )
    stored.apply(stored.changes(transactions_df.filter("id < 100")))
    with counting_costs(spark) as costs:
        assert (
            len(stored.changes(transactions_df.filter("id DIV 100 = 1")).collect())
            == 100
        )
    assert num_rows <= costs.rows_read < 1.1 * num_rows


def test_cached_batch_is_not_rematerialized(spark, stored):
    stored.apply(
        stored.changes(make_single_day_transactions(spark, ("a", "c", 1, "1.00")))
    )
    batch_df = make_single_day_transactions(spark, ("b", "other", 2, "1.00")).persist()
    with counting_costs(spark) as costs:
        assert len(stored.changes(batch_df).collect()) == 1
    batch_df.unpersist()
    assert costs.rows_written == 0


def test_refresh_handles_incomplete_rows_duplicates_and_empty_batches(spark, stored):
    def refresh(*rows: tuple) -> set:
        changes_df = materialize(
            stored.changes(make_single_day_transactions(spark, *rows))
        )
        stored.apply(changes_df)
        changed_rows = changes_df.select(
            "transaction_id", "change_type", "txn_count_24h", "total_amount_24h"
        ).collect()
        assert len(changed_rows) == len(set(changed_rows))
        return set(changed_rows)

    assert refresh(("b", "c", 3, None)) == {("b", "insert", 1, None)}
    assert (
        refresh() == refresh(("x", None, 1, "1.00"), ("y", "c", None, "1.00")) == set()
    )
    late_row = ("a", "c", 2, "5.00")
    assert refresh(
        late_row, late_row, ("b", "c", 3, None), (None, "other", 1, "2.00")
    ) == {("a", "insert", 1, 5.0), ("b", "update", 2, 5.0), (None, "insert", 1, 2.0)}
    assert refresh(late_row) == set()
