"""Check that every job with a reference SQL query matches that query's result."""

from __future__ import annotations

import pytest

from riskloom.cli import JOBS
from riskloom.plans import (
    features_sql,
    graph_sql,
    ingest_sql,
    monitoring_sql,
    scoring_sql,
    store_sql,
    streams_sql,
)
from tests.compare import assert_matches_sql

_REFERENCE_QUERIES = {
    name: getattr(module, name.upper())
    for module in (
        ingest_sql,
        features_sql,
        graph_sql,
        store_sql,
        scoring_sql,
        monitoring_sql,
        streams_sql,
    )
    for name in JOBS
    if hasattr(module, name.upper())
}
_BATCH_JOBS = [
    name for name in _REFERENCE_QUERIES if not hasattr(streams_sql, name.upper())
]


@pytest.mark.parametrize("name", _REFERENCE_QUERIES)
def test_job_matches_sql_on_sample_data(spark, tiny_dir, name):
    assert_matches_sql(JOBS[name](spark, tiny_dir), _REFERENCE_QUERIES[name], tiny_dir)


@pytest.mark.parametrize("name", _BATCH_JOBS)
def test_batch_job_matches_sql_on_edge_cases_with_hot_keys(
    spark, awkward_dir, at_scale, name
):
    assert_matches_sql(
        JOBS[name](spark, awkward_dir), _REFERENCE_QUERIES[name], awkward_dir
    )
