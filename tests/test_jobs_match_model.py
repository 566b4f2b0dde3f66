"""Test that each job's output matches the row-by-row Python reference model."""

import pytest

from eventloom.jobs.registry import JOBS
from tests.comparing import EXPECTED, assert_matches_model


def test_model_covers_all_deterministic_jobs():
    assert JOBS.keys() - EXPECTED.keys() == {"approx_hot_keys"}


@pytest.mark.parametrize("job", [name for name in JOBS if name in EXPECTED])
@pytest.mark.parametrize("tables", ["awkward", "sample", "empty"])
def test_job_output_matches_model(runs, tables, job):
    run = runs[tables]
    assert_matches_model(run.world, job, run.types(job), run.rows(job))


def test_datasets_produce_non_empty_job_results(awkward_runs, sample_runs):
    assert [job for job in JOBS if not awkward_runs.rows(job)] == []
    # The sample dataset's stored tables happen to have no dangling references.
    assert [job for job in JOBS if not sample_runs.rows(job)] == ["dangling_references"]
