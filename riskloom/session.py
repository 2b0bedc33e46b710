"""Spark session configuration tuned for these jobs. None of the settings affects results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Generated code for wide feature projections can exceed the JVM's method size limit for JIT compilation.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def small_local_settings(cores: str = "*", partitions: int = 8) -> dict[str, str]:
    """Return overrides for small datasets in local mode, where class loading and memory allocation dominate."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms3g",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.buffer.pageSize": "2m",
        "spark.sql.shuffle.partitions": str(partitions),
    }


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. Master, memory and partition counts are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName("riskloom")
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
