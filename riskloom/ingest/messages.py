"""Ingestion of raw transaction messages into the silver and quarantine tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.parsing import (
    is_blank,
    parse_json_envelope,
    extract_json_object,
    parse_amount,
    parse_timestamp,
)
from riskloom.operators.latest import latest_per_key
from riskloom.sources.scratch import materialize_and_measure
from riskloom.sources.tables import KeyedTable

TRANSACTION_COLUMNS = (
    "transaction_id",
    "customer_id",
    "merchant_id",
    "merchant_category",
    "amount",
    "txn_ts",
    "is_online",
    "currency",
)
IS_COMPLETE = "customer_id IS NOT NULL AND txn_ts IS NOT NULL AND amount IS NOT NULL"

_PAYLOAD_SCHEMA = """
    transaction_id string, customer_id string, merchant_id string, merchant_category string,
    amount string, timestamp string, is_online boolean, currency string"""
_TRANSACTION_SCHEMA = """
    transaction_id string not null, customer_id string, merchant_id string, merchant_category string,
    amount decimal(12,2), txn_ts timestamp_ntz, is_online boolean, currency string"""
_SILVER_SCHEMA = f"{_TRANSACTION_SCHEMA}, message_id bigint, received_at timestamp_ntz, in_history boolean"
_QUARANTINE_SCHEMA = "message_id bigint not null, received_at timestamp_ntz, payload string, reason string"
_MESSAGE_ORDER_COLUMNS = ("received_at", "message_id")


def validate_messages(messages: DataFrame) -> DataFrame:
    """Parse each message into typed columns and add ``reason``: the first failed check, or null if it is valid.

    Only rejected messages keep their payload.
    """
    payload = F.col("payload")
    with_envelope = messages.withColumn(
        "envelope",
        parse_json_envelope(payload, _PAYLOAD_SCHEMA, numbers_as_written=True),
    )
    parsed = with_envelope.withColumn(
        "body", extract_json_object(F.col("envelope"), payload)
    )
    typed = parsed.withColumns(
        {
            **{name: F.col(f"body.{name}") for name in TRANSACTION_COLUMNS},
            "amount": parse_amount(F.col("body.amount")),
            "txn_ts": parse_timestamp(F.col("body.timestamp")),
        }
    )
    reason = (
        F.when(F.isnull("body"), "bad_json")
        .when(
            is_blank(F.col("transaction_id")) | is_blank(F.col("customer_id")),
            "missing_id",
        )
        .when(F.isnull("txn_ts"), "bad_timestamp")
        .when(F.isnull("amount"), "bad_amount")
    )
    return typed.withColumn("reason", reason).selectExpr(
        *TRANSACTION_COLUMNS,
        "message_id",
        "received_at",
        "IF(reason IS NULL, NULL, payload) AS payload",
        "reason",
    )


class SilverLayer:
    """Validated transactions keyed by ``transaction_id``, with quarantine tables for rejected records.

    A transaction's latest valid message supersedes older messages and the ledger history, so loads
    are idempotent, can run in any order, and never need to read the table.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.transactions = KeyedTable(
            spark,
            f"{root}/transactions",
            _SILVER_SCHEMA,
            ["transaction_id"],
            _MESSAGE_ORDER_COLUMNS,
            sticky=["in_history"],
        )
        self.rejected_messages = KeyedTable(
            spark, f"{root}/quarantine/messages", _QUARANTINE_SCHEMA, ["message_id"]
        )
        self.incomplete_history = KeyedTable(
            spark, f"{root}/quarantine/history", _TRANSACTION_SCHEMA, ["transaction_id"]
        )

    def read(self) -> DataFrame:
        """Return the transactions with their ``origin``: 'history', 'amended' or 'new'."""
        origin = "CASE WHEN message_id IS NULL THEN 'history' WHEN in_history THEN 'amended' ELSE 'new' END"
        return self.transactions.read().selectExpr(
            "* EXCEPT (in_history)", f"{origin} AS origin"
        )

    def load_history(self, ledger: DataFrame) -> None:
        """Backfill from the ledger, quarantining rows with a null customer, timestamp or amount."""
        deduplicated = ledger.select(*TRANSACTION_COLUMNS).distinct()
        self.incomplete_history.upsert(
            deduplicated.filter(f"NOT ({IS_COMPLETE})"), unique=True
        )
        history = deduplicated.filter(IS_COMPLETE).selectExpr(
            "*",
            "CAST(NULL AS BIGINT) AS message_id",
            "CAST(NULL AS TIMESTAMP_NTZ) AS received_at",
            "true AS in_history",
        )
        self.transactions.upsert(history, unique=True)

    def quarantine(self, messages: DataFrame) -> tuple[DataFrame, dict[str, int]]:
        """Parse the messages once, quarantine invalid ones, and return the valid ones with read and rejected counts."""
        validated, counts = materialize_and_measure(
            validate_messages(messages),
            read=F.expr("count(*)"),
            rejected=F.count("reason"),
        )
        rejected = validated.filter("reason IS NOT NULL").select(
            *self.rejected_messages.schema.names
        )
        self.rejected_messages.upsert(rejected, unique=True)
        return validated.filter("reason IS NULL").drop("payload", "reason"), counts

    def load_messages(self, messages: DataFrame) -> dict[str, int]:
        """Upsert one batch and return the counts of messages read, kept, superseded and rejected."""
        valid_messages, counts = self.quarantine(messages)
        latest_messages = latest_per_key(
            valid_messages, ["transaction_id"], _MESSAGE_ORDER_COLUMNS
        ).selectExpr("*", "false AS in_history")
        observation = Observation()
        self.transactions.upsert(
            latest_messages.observe(observation, F.expr("count(*) AS kept")),
            unique=True,
        )
        upserted_count = observation.get["kept"]
        return {
            **counts,
            "kept": upserted_count,
            "superseded": counts["read"] - counts["rejected"] - upserted_count,
        }
