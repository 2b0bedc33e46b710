"""Fault injection that simulates executor loss in a local Spark session."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def losing_executors(spark: SparkSession, pause: float = 0.2) -> Iterator[Counter]:
    """Periodically kill the latest task and unregister all shuffle output while the block runs.

    At most one fault is injected per job, because Spark aborts a stage after several consecutive failures.
    The yielded counter tracks the number of ``losses`` and ``killed_tasks``.
    """
    jvm_sc = spark._jsc.sc()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    fault_counts = Counter()
    stop_event = threading.Event()

    def inject_faults() -> None:
        faulted_job_ids = set()
        while not stop_event.wait(pause):
            active_job_ids = set(spark.sparkContext.statusTracker().getActiveJobsIds())
            if active_job_ids and not active_job_ids & faulted_job_ids:
                faulted_job_ids |= active_job_ids
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                latest_task_id = jvm_sc.taskScheduler().nextTaskId() - 1
                fault_counts["killed_tasks"] += jvm_sc.killTaskAttempt(
                    latest_task_id, False, "a loss made up for the test"
                )
                fault_counts["losses"] += 1

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_faults)
        try:
            yield fault_counts
        finally:
            stop_event.set()
        future.result()
