"""Fixtures for the corpus operators."""

from __future__ import annotations

import pytest


@pytest.fixture
def many_partitions(configure) -> None:
    """Disable AQE partition coalescing and automatic broadcast joins to mimic query plans for large data."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
