"""Check that iterative, upsert and streaming jobs stay correct when tasks are killed and shuffle output is lost."""

from __future__ import annotations

import pytest

from riskloom.plans import graph, graph_sql, ingest, ingest_sql, streams, streams_sql
from tests.compare import assert_matches_sql
from tests.faults import losing_executors


@pytest.mark.parametrize(
    "job, sql",
    [
        (graph.pagerank, graph_sql.PAGERANK),
        (ingest.silver_upsert, ingest_sql.SILVER_UPSERT),
        (streams.stream_velocity_tumbling, streams_sql.STREAM_VELOCITY_TUMBLING),
    ],
    ids=["iteration", "upsert", "stream"],
)
def test_executor_loss_does_not_change_results(spark, tiny_dir, job, sql):
    with losing_executors(spark) as fault_stats:
        assert_matches_sql(job(spark, tiny_dir), sql, tiny_dir)
    assert fault_stats["losses"]
