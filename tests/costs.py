"""Collect Spark execution metrics for a block of code."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    """Job, I/O and shuffle metrics. ``widest_stage`` is the maximum number of completed tasks in any stage."""

    jobs: int = 0
    rows_read: int = 0
    rows_written: int = 0
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    widest_stage: int = 0


@contextmanager
def counting_costs(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Collect metrics for jobs started inside the block. The yielded object is populated on exit."""
    metrics = ExecutionMetrics()
    job_tag = uuid.uuid4().hex
    jvm_sc = spark._jsc.sc()
    jvm_sc.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        jvm_sc.removeJobTag(job_tag)
    jvm_sc.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = [
        tracker.getJobInfo(job_id)
        for job_id in jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    ]
    # Long-running sessions evict skipped stages first, regardless of age. They do no work, so ignoring them is safe.
    retained_stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    stages = [
        jvm_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in retained_stage_ids
    ]
    metrics.rows_read = sum(stage.inputRecords() for stage in stages)
    metrics.rows_written = sum(stage.outputRecords() for stage in stages)
    metrics.jobs, metrics.shuffled_rows = len(jobs), sum(
        stage.shuffleWriteRecords() for stage in stages
    )
    metrics.shuffled_bytes = sum(stage.shuffleWriteBytes() for stage in stages)
    metrics.widest_stage = max(stage.numCompleteTasks() for stage in stages)
