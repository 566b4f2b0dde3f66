"""Tests that reruns into the same output directory add new data without loss or duplicates."""

import shutil
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark import inheritable_thread_target

from eventloom.consumer import SUSPENSE
from eventloom.jobs.registry import JOBS
from eventloom.sources.tables import AUDIT_TABLE
from eventloom.sources.warehouse import Warehouse
from tests.builders import make_arrow_table
from tests.comparing import CONSUMER_OUTPUTS, assert_matches_model, assert_same_rows
from tests.model import table_jobs

STREAMING_JOBS = [
    "consume_events_stream",
    "source_events",
    *(n for n in JOBS if n.startswith("stream_")),
]
INCREMENTAL_JOBS = [*STREAMING_JOBS, "consume_events", "load_targets"]
REPLAY_JOBS = ["suspense_replay", "suspense_replay_until_stable"]


def delete_last_commit(output_dir):
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    [commits_dir] = output_dir.glob("_checkpoints/*/commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    return tmp_path_factory.mktemp("second")


@pytest.fixture(scope="module")
def second_runs(spark, awkward, root):
    """Run each job on the first half of the topic, then all of it, and return futures by name."""
    partial_dir = shutil.copytree(awkward.folder, root / "early")
    first_half = [
        message.row for message in awkward.messages[: len(awkward.messages) // 2]
    ]
    pq.write_table(
        make_arrow_table("event_messages", first_half),
        partial_dir / "event_messages.parquet",
    )

    def run_twice(name):
        JOBS[name](spark, str(partial_dir), str(root / name))
        if name in STREAMING_JOBS:
            delete_last_commit(root / name)
        result_df = JOBS[name](spark, awkward.folder, str(root / name))
        return result_df.dtypes, result_df.collect()

    with ThreadPoolExecutor(6) as pool:
        wrap_target = inheritable_thread_target(spark)
        return {
            name: pool.submit(wrap_target(run_twice), name)
            for name in INCREMENTAL_JOBS + REPLAY_JOBS
        }


@pytest.mark.parametrize("name", INCREMENTAL_JOBS + REPLAY_JOBS)
def test_incremental_runs_match_single_full_run(awkward, second_runs, name):
    assert_matches_model(awkward, name, *second_runs[name].result())


@pytest.mark.parametrize("name", [*CONSUMER_OUTPUTS, "consume_events", "load_targets"])
def test_outputs_retain_both_runs_and_third_run_is_idempotent(
    spark, awkward, root, second_runs, name
):
    output_dir = root / ("consume_events" if name in CONSUMER_OUTPUTS else name)
    result_df = JOBS[name](spark, awkward.folder, str(output_dir))
    assert_matches_model(awkward, name, result_df.dtypes, result_df.collect())


def test_repeated_replay_does_not_duplicate_suspense_or_audit_rows(
    spark, root, second_runs
):
    _, outcomes = second_runs["suspense_replay"].result()
    warehouse = Warehouse(spark, str(root / "suspense_replay"))
    assert warehouse.read(SUSPENSE).count() == sum(
        row.outcome == "SUSPENSE" for row in outcomes
    )
    started_df = warehouse.read(AUDIT_TABLE).filter("stat = 'Process Started'")
    assert started_df.count() == sum(row.domain_nm is not None for row in outcomes)


def test_advancing_archive_cutoff_adds_rows_without_duplicates(
    spark, awkward, tmp_path
):
    timestamps = sorted(row["audit_ts"] for row in awkward.table(AUDIT_TABLE))
    for cutoff in (
        timestamps[len(timestamps) * quartile // 4] for quartile in (2, 3, 3)
    ):
        rows = JOBS["audit_archive"](
            spark, awkward.folder, str(tmp_path), cutoff
        ).collect()
        assert_same_rows(rows, table_jobs.audit_archive(awkward, cutoff))
    assert any(row.n_live for row in rows) and any(row.n_archived for row in rows)


def test_full_refresh_job_rejects_consumer_output_directory(spark, awkward, tmp_path):
    with Warehouse(spark, str(tmp_path)).batches.new_batch(), pytest.raises(ValueError):
        JOBS["row_rejects"](spark, awkward.folder, str(tmp_path))
