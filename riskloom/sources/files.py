"""Helpers for small control files (markers, reports) on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import logging
import uuid
from datetime import datetime, timezone
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def absolute_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, with the scheme and authority that Spark would use."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def is_directory(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def fingerprint_input_files(rows: DataFrame) -> int:
    """Hash the paths, sizes and modification times of the input files of ``rows`` without reading their contents."""
    if not (paths := [unquote(uri) for uri in rows.inputFiles()]):
        return 0
    files_df = rows.sparkSession.read.format("binaryFile").load(paths)
    return files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder`` (non-recursive), or an empty list if it doesn't exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a JSON file atomically. An existing file is never overwritten."""
    file_system, target_path = resolve_hadoop_path(spark, path)
    if file_system.exists(target_path):
        raise FileExistsError(path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(bytearray(json.dumps(document, default=str), "utf-8"))
    finally:
        stream.close()
    if not file_system.rename(temp_path, target_path):
        raise OSError(f"could not publish {path}")


def read_json(spark: SparkSession, path: str) -> Any:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_report(
    spark: SparkSession, output_dir: str, name: str, report: dict[str, Any]
) -> None:
    """Log a run's metrics and write them under ``reports/<name>/``, preserving earlier reports."""
    log.info("%s: %s", name, report)
    write_json(
        spark,
        f"{output_dir}/reports/{name}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}.json",
        report,
    )


def read_report(spark: SparkSession, output_dir: str, name: str) -> dict[str, Any]:
    """Return the latest report with the given name."""
    report_dir = f"{output_dir}/reports/{name}"
    file_names = [
        entry for entry in list_directory(spark, report_dir) if entry.endswith(".json")
    ]
    if not file_names:
        raise FileNotFoundError(f"no report in {report_dir}")
    return read_json(spark, f"{report_dir}/{file_names[-1]}")
