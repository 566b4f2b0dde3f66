"""Tests for micro-batch sizing and merging. Stream restarts are covered in `test_second_runs`."""

from eventloom.jobs.registry import JOBS
from eventloom.sources.warehouse import Warehouse
from eventloom.streaming.batches import IncrementalAggregateTable
from tests.comparing import assert_matches_model


def test_max_files_limits_micro_batch_size(spark, awkward, tmp_path):
    result_df = JOBS["source_events"](spark, awkward.folder, str(tmp_path), max_files=1)
    assert_matches_model(
        awkward, "source_events", result_df.dtypes, result_df.collect()
    )
    n_batches = len(list(tmp_path.glob("landed_messages/*/*")))
    assert n_batches == len(list(tmp_path.glob("*.inbox/*.parquet")))


def test_aggregate_merge_is_idempotent_across_retries_and_compactions(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    table = IncrementalAggregateTable(
        warehouse, "totals", ["id"], {"n": "sum", "last": "max"}, compact_every=2
    )
    for batch_id in (0, 1, 1, 2, 2, 3):
        table.merge(
            spark.range(batch_id, 4).selectExpr("id", "1L AS n", f"{batch_id} AS last"),
            batch_id,
        )
    assert sorted(table.read().collect()) == [
        (0, 1, 0),
        (1, 2, 1),
        (2, 3, 2),
        (3, 4, 3),
    ]
    assert warehouse.read("totals").count() == 5
