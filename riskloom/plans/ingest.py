"""Jobs that clean raw input and report on its quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.ingest.external import ExternalData
from riskloom.ingest.messages import TRANSACTION_COLUMNS, SilverLayer
from riskloom.ingest.quality import daily_quality
from riskloom.operators.loads import split_into_batches
from riskloom.sources.files import write_report
from riskloom.sources.inputs import read_table, read_tables
from riskloom.sources.scratch import resolve_output_dir


def silver_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse, validate and deduplicate the transaction messages into the silver table."""
    output_dir = resolve_output_dir(spark, output_dir)
    silver = SilverLayer(spark, f"{output_dir}/silver")
    counts = silver.load_messages(read_table(spark, data_dir, "transaction_messages"))
    write_report(spark, output_dir, "silver_transactions", counts)
    return silver.read().drop("origin")


def silver_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid messages with their rejection reason so they can be repaired and replayed."""
    silver = SilverLayer(spark, f"{resolve_output_dir(spark, output_dir)}/silver")
    silver.quarantine(read_table(spark, data_dir, "transaction_messages"))
    return silver.rejected_messages.read()


def silver_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, loads: int = 3
) -> DataFrame:
    """Upsert new and amended transactions from the topic into the transaction history in batches."""
    output_dir = resolve_output_dir(spark, output_dir)
    silver = SilverLayer(spark, f"{output_dir}/silver_history")
    if not silver.transactions.has_loads():
        silver.load_history(read_table(spark, data_dir, "card_transactions"))
    batches = split_into_batches(
        read_table(spark, data_dir, "transaction_messages"), "received_at", loads
    )
    write_report(
        spark,
        output_dir,
        "silver_upsert",
        {"loads": [silver.load_messages(batch) for batch in batches]},
    )
    return silver.read().select(*TRANSACTION_COLUMNS, "origin")


def external_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest ``service_responses`` into bronze and merge its valid measurements into silver."""
    output_dir = resolve_output_dir(spark, output_dir)
    external = ExternalData(spark, f"{output_dir}/external")
    counts = external.load(read_table(spark, data_dir, "service_responses"))
    write_report(spark, output_dir, "external_responses", counts)
    return external.silver.read()


def transaction_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate transactions, missing fields, unknown IDs and late-arriving rows per day."""
    table_names = ("card_transactions", "customer_profiles", "merchants")
    return daily_quality(*read_tables(spark, data_dir, *table_names))
