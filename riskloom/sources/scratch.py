"""Intermediate tables, written to shared storage so they survive executor loss."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from riskloom.session import is_local_mode
from riskloom.sources.files import resolve_hadoop_path

LOCAL_SCRATCH_ENV_VAR = "RISKLOOM_LOCAL_SCRATCH"


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. A local session without one takes ``$RISKLOOM_LOCAL_SCRATCH``."""
    scratch_root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not scratch_root and is_local_mode(spark):
        scratch_root = os.environ.get(LOCAL_SCRATCH_ENV_VAR)
    if not scratch_root:
        raise RuntimeError(
            f"set spark.checkpoint.dir to a folder that every executor can reach, or on one machine ${LOCAL_SCRATCH_ENV_VAR}"
        )
    return scratch_root


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch directory, which can be deleted once the application ends."""
    return f"{get_scratch_root(spark).rstrip('/')}/riskloom/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def working_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory and delete it when the context exits."""
    temp_dir = new_scratch_path(spark, "work")
    file_system, hadoop_path = resolve_hadoop_path(spark, temp_dir)
    file_system.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        file_system.delete(hadoop_path, True)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new scratch path."""
    return output_dir or new_scratch_path(spark, "output")


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once by writing it to a scratch table and reading it back.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size
    statistics, so it broadcasts the table only when it is actually small.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_measure(
    rows: DataFrame, /, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return aggregate metrics observed during the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(column.alias(name) for name, column in measures.items())
        )
    )
    return materialized_df, observation.get
