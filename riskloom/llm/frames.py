"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from itertools import accumulate
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from riskloom.llm.text import iter_chunk_slices
from riskloom.sources.scratch import new_scratch_path, working_folder

_CHUNK_BYTES = 1 << 19
_FILTER_SLOTS = 1 << 21
_STAGING_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 << 20),
}
# A single row can be several megabytes, so start Parquet size checks at the first row.
_STAGING_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}
_STAGING_DIR: ContextVar[str | None] = ContextVar("working_folder", default=None)


def text_column() -> Column:
    """Return the ``text`` column as a string, replacing nulls with the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key() -> Column:
    """Build a composite key from ``doc_id`` and a text hash, since IDs may be null or duplicated."""
    return F.concat_ws(
        ":",
        F.col("doc_id").cast("string"),
        F.hex(F.xxhash64(F.col("text").cast("string"))),
    )


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a uniformly distributed value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / float(1 << 52)


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex.translate(str.maketrans('0123456789', 'ghijklmnop'))}"


@contextmanager
def _settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so the result survives executor loss.

    The upstream shuffle files aren't needed after the write, so Spark is configured to clean them up eagerly.
    Materializing an aggregate before joining it back also enables skew join optimization, which Spark
    can't apply while the join reuses the aggregate's shuffle.
    """
    spark = df.sparkSession
    staging_dir = _STAGING_DIR.get()
    path = (
        f"{staging_dir}/{uuid.uuid4().hex}"
        if staging_dir
        else new_scratch_path(spark, "corpus")
    )
    with _settings(spark, _STAGING_CONF):
        df.write.options(**_STAGING_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def keeps_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result and then clean up its intermediate staging tables."""

    @wraps(operator)
    def wrapper(docs: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        with working_folder(docs.sparkSession) as staging_dir:
            reset_token = _STAGING_DIR.set(staging_dir)
            try:
                result = operator(docs, *args, **kwargs)
            finally:
                _STAGING_DIR.reset(reset_token)
            return materialize(result)

    return wrapper


def map_text_batches(
    docs: DataFrame, batch_fn: Callable[[pa.Array], Mapping[str, Any]], schema: str
) -> DataFrame:
    """Add the columns in ``schema`` to ``docs`` by applying ``batch_fn`` to cache-sized chunks of texts."""
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def process_batch(texts: pa.Array) -> pa.Array:
        chunk_results = (
            batch_fn(texts[chunk]) for chunk in iter_chunk_slices(texts, _CHUNK_BYTES)
        )
        columns = (
            [pa.array(part[field.name]).cast(field.type) for field in fields]
            for part in chunk_results
        )
        return pa.concat_arrays(
            [pa.StructArray.from_arrays(part, fields=fields) for part in columns]
        )

    # Mark the UDF nondeterministic so the optimizer doesn't evaluate it again for a filter on its result.
    batch_udf = F.arrow_udf(process_batch, result_type).asNondeterministic()
    result_col = temp_column_name()
    result_df = docs.withColumn(result_col, batch_udf(text_column()))
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in result_type.names}
    ).drop(result_col)


def prefilter_by_keys(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Filter ``df`` before a shuffle to the keys in the single-column ``keys_df``, allowing false positives.

    Only hash slots are broadcast, so the broadcast has at most ``_FILTER_SLOTS`` rows however large ``keys_df`` is.
    """
    slot_col = temp_column_name()
    slots = keys_df.select(
        F.pmod(F.xxhash64(*keys_df.columns), F.lit(_FILTER_SLOTS)).alias(slot_col)
    ).distinct()
    return df.join(
        F.broadcast(slots),
        F.pmod(F.xxhash64(key), F.lit(_FILTER_SLOTS)) == F.col(slot_col),
        "left_semi",
    )


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], **exprs: Column
) -> DataFrame:
    """Add the exclusive prefix sum of each integer expression, ordered by ``order_by``.

    Rows are range-partitioned and each partition is summed independently. Only the per-partition totals are
    collected to the driver. ``order_by`` must uniquely identify each row, and ``df`` is scanned twice.
    """
    pid_col = temp_column_name()
    window = (
        Window.partitionBy(pid_col)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranged = df.repartitionByRange(*order_by).withColumn(
        pid_col, F.spark_partition_id()
    )
    summed = materialize(
        ranged.withColumns(
            {name: F.sum(expr).over(window) - expr for name, expr in exprs.items()}
        )
    )
    totals = (
        summed.groupBy(pid_col)
        .agg(*(F.sum(expr).alias(name) for name, expr in exprs.items()))
        .collect()
    )
    by_partition = {row[pid_col]: row for row in totals}

    def get_partition_offset(name: str) -> Column:
        sums = (
            by_partition[pid][name] if pid in by_partition else 0
            for pid in range(max(by_partition, default=0))
        )
        return literal_array(list(accumulate(sums, initial=0)), "bigint")[
            F.col(pid_col)
        ]

    return summed.withColumns(
        {name: F.col(name) + get_partition_offset(name) for name in exprs}
    ).drop(pid_col)


def literal_array(values: Sequence[float], element_type: str) -> Column:
    """Build a constant array from a single string literal, avoiding one expression per element."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast(
        f"array<{element_type}>"
    )
