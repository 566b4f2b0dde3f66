"""Shared fixtures for the corpus operator tests."""

import pytest

from tests.llm.corpora import make_edge_case_rows


@pytest.fixture(params=["odd", "empty"])
def rows(request):
    return make_edge_case_rows() if request.param == "odd" else []


@pytest.fixture
def like_a_cluster(settings):
    """Disable shuffle partition coalescing and auto-broadcast joins, and use tiny Arrow batches."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
