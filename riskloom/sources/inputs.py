"""Batch and streaming readers for input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources import files

_OFFSET_BITS = 47
_TOPIC_DEFAULTS = {"startingOffsets": "earliest", "maxOffsetsPerTrigger": "100000000"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read an input table as a stream with an explicit schema. New files in its directory are picked up."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = f"{data_dir}/{name}.parquet"
    if not files.exists(spark, path):
        raise FileNotFoundError(path)
    # The streaming file source rejects a single-file path but accepts a glob pattern that matches it.
    return reader.parquet(
        path if files.is_directory(spark, path) else f"{data_dir}/{{{name}}}.parquet"
    )


def stream_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = "transactions",
    **options: str,
) -> DataFrame:
    """Read a Kafka topic as a stream of transaction messages. Requires Spark's Kafka connector."""
    kafka_options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        **_TOPIC_DEFAULTS,
        **options,
    }
    return parse_kafka_records(
        spark.readStream.format("kafka").options(**kafka_options).load()
    )


def parse_kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Map Kafka records to the ``transaction_messages`` schema, deriving the ID from partition and offset."""
    return kafka_df.selectExpr(
        f"shiftleft(CAST(`partition` AS BIGINT), {_OFFSET_BITS}) + `offset` AS message_id",
        "`partition` AS topic_partition",
        "timestampadd(MICROSECOND, unix_micros(`timestamp`), TIMESTAMP_NTZ '1970-01-01') AS received_at",
        "CAST(value AS STRING) AS payload",
    )
