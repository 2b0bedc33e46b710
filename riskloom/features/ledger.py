"""Card ledger helpers for feature code: standard column names and per-customer timelines."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import money, times
from riskloom.operators.skew import HotKeys, get_sample_fraction
from riskloom.operators.timeline import Timeline, apply_timeline_windows
from riskloom.sources.scratch import materialize

KEY_COLUMNS = ("transaction_id", "customer_id", "txn_ts")
HAS_CUSTOMER_AND_TS = "customer_id IS NOT NULL AND txn_ts IS NOT NULL"

# Columns that are summed to derive the count, mean and standard deviation of amounts.
MOMENT_COLUMNS = ("amounts", "cents", "squares")


@dataclass(frozen=True)
class LedgerColumns:
    """Mapping from standard ledger column names to the names in the caller's table."""

    transaction_id: str = "transaction_id"
    customer_id: str = "customer_id"
    merchant_id: str = "merchant_id"
    merchant_category: str = "merchant_category"
    amount: str = "amount"
    txn_ts: str = "txn_ts"
    posted_at: str = "posted_at"

    def select(self, transactions: DataFrame, *names: str) -> DataFrame:
        """Select columns under their standard names. Time columns may be strings, dates or timestamps."""
        source_cols = {name: F.col(getattr(self, name)) for name in names}
        return transactions.select(
            *(
                (
                    source_col.cast("timestamp_ntz")
                    if name in ("txn_ts", "posted_at")
                    else source_col
                ).alias(name)
                for name, source_col in source_cols.items()
            )
        )

    def restore(self, result: DataFrame) -> DataFrame:
        """Rename standard ledger columns back to the caller's names."""
        return result.toDF(*(asdict(self).get(name, name) for name in result.columns))


STANDARD_COLUMNS = LedgerColumns()


def profile_ledger(
    transactions: DataFrame, columns: LedgerColumns = STANDARD_COLUMNS
) -> tuple[HotKeys, int]:
    """In one scan, detect hot customer keys and count transactions excluded for a null customer or timestamp."""
    is_valid = F.expr(HAS_CUSTOMER_AND_TS)
    is_sampled = F.rand(0) < get_sample_fraction(transactions.sparkSession)
    sampled_or_invalid = materialize(
        columns.select(transactions, *KEY_COLUMNS).filter(~is_valid | is_sampled)
    )
    hot_keys = HotKeys.of_sample(
        sampled_or_invalid.filter(is_valid), "customer_id", fit_tasks=True
    )
    return hot_keys, sampled_or_invalid.filter(~is_valid).distinct().count()


def with_measures(df: DataFrame) -> DataFrame:
    """Add ``txn_us`` (epoch microseconds) and the additive measure columns. The optimizer prunes unused ones."""
    measures = [
        f"{times.to_micros('txn_ts')} AS txn_us",
        "1 AS txns",
        f"{times.is_weekend('txn_ts')} AS weekends",
        f"{times.is_night('txn_ts')} AS nights",
    ]
    if "amount" in df.columns:
        cents = money.to_cents("amount")
        measures += [
            f"CAST({cents} IS NOT NULL AS INT) AS amounts",
            f"{cents} AS cents",
            f"{money.squared(cents)} AS squares",
        ]
    return df.selectExpr("*", *measures)


def apply_per_customer(
    transactions: DataFrame,
    compute: Callable[[DataFrame, Timeline], DataFrame],
    extra_cols: Sequence[str] = (),
    columns: LedgerColumns = STANDARD_COLUMNS,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Apply ``compute`` to each customer's deduplicated transactions, ordered by timestamp and then by id.

    ``extra_cols`` lists the ledger columns it needs in addition to ``KEY_COLUMNS``; no others are scanned.
    """
    valid_txns = columns.select(transactions, *KEY_COLUMNS, *extra_cols).filter(
        HAS_CUSTOMER_AND_TS
    )
    result = apply_timeline_windows(
        valid_txns,
        ["customer_id"],
        ["txn_us", "transaction_id"],
        lambda df, timeline: compute(with_measures(df), timeline),
        hot=hot_keys,
        drop_copies=True,
    )
    return columns.restore(result)
