"""Tests for the warehouse, scratch space and Kafka adapters."""

from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from eventloom.sources import files, kafka
from eventloom.sources.outputs import OutputUnavailable
from eventloom.sources.scratch import ScratchSpace, shared_folder
from eventloom.sources.tables import ExternalTables
from eventloom.sources.warehouse import Warehouse
from tests.shop import column


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path), {"t": spark.range(1)})


def test_retried_batch_overwrites_first_attempt(spark, warehouse):
    warehouse.append("t", spark.range(1, 2), batch=0)
    warehouse.replace("t", spark.range(8, 9), batch=1)
    warehouse.append("t", spark.range(2, 3), batch=1)
    assert column(warehouse, "t", "id") == [0, 1, 2]
    assert warehouse.read("t", before=1).count() == 2


def test_partial_write_is_ignored(spark, warehouse, tmp_path):
    warehouse.append("t", spark.range(5, 9), batch=0)
    [success_marker] = tmp_path.glob("t/**/_SUCCESS")
    success_marker.unlink()
    restarted = Warehouse(spark, warehouse.root)
    assert restarted.read("t") is None and restarted.last_batch("t") is None
    restarted.append("t", spark.range(2), batch=0)
    assert column(restarted, "t", "id") == [0, 1]


def test_batch_rollback_restores_replaced_rows(spark, warehouse):
    warehouse.replace("t", spark.range(5, 9))
    warehouse.withdraw("t", 0)
    assert column(warehouse, "t", "id") == [0]


def test_compaction_preserves_rows_in_fewer_directories(spark, warehouse):
    for batch_id in range(3):
        warehouse.append("t", spark.range(batch_id + 1, batch_id + 2), batch_id)
    warehouse.compact("t")
    warehouse.append("t", spark.range(4, 5), batch=3)
    assert column(warehouse, "t", "id") == [0, 1, 2, 3, 4]
    assert len({Path(file).parent for file in warehouse.read("t").inputFiles()}) == 2
    assert sorted(warehouse.read_added("t", range(1, 3)).collect()) == [(2,), (3,)]


def test_batch_is_visible_only_after_commit(spark, warehouse):
    with pytest.raises(KeyError), warehouse.batches.new_batch("lost") as batch_id:
        warehouse.append("t", spark.range(5, 9), batch_id)
        raise KeyError
    assert column(warehouse, "t", "id") == [0]
    with warehouse.batches.new_batch("other") as batch_id:
        warehouse.append("t", spark.range(1, 2), batch_id)
    assert column(warehouse, "t", "id") == [0, 1]
    assert list(map(warehouse.batches.number_of, ["lost", "other"])) == [None, 0]


def test_directory_listings_do_not_grow_with_compacted_batch_count(
    spark, warehouse, patch_library
):
    for i in range(13):
        with warehouse.batches.new_batch(f"run {i}") as batch_id:
            warehouse.append("t", spark.sql(f"SELECT {batch_id + 1}L AS id"), batch_id)
    warehouse.compact("t")
    listings = []
    original_list_names = files.list_names

    def spy_list_names(*args):
        listings.append(original_list_names(*args))
        return listings[-1]

    patch_library.setattr(files, "list_names", spy_list_names)
    restarted = Warehouse(spark, warehouse.root)
    assert (restarted.batches.next_number(), restarted.batches.number_of("run 7")) == (
        13,
        7,
    )
    assert restarted.read("t").count() == 13
    assert max(map(len, listings)) == 2


def test_table_name_does_not_allow_path_traversal(spark, tmp_path):
    Warehouse(spark, str(tmp_path / "root")).append(
        "../outside", spark.range(1), batch=0
    )
    assert [path.name for path in tmp_path.iterdir()] == ["root"]


def test_external_table_reflects_appends_from_other_writers(spark, tmp_path):
    tables = ExternalTables(
        spark, {"codes": {"format": "orc", "path": str(tmp_path / "codes")}}
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), tables)
    for n_rows in (1, 2):
        spark.sql(f"SELECT {n_rows} AS CODE").write.orc(
            str(tmp_path / "codes"), mode="append"
        )
        assert warehouse.read("codes").count() == n_rows
    assert (
        warehouse.read("codes").columns == ["code"] and warehouse.read("other") is None
    )


def test_scratch_tables_use_checkpoint_directory_and_are_deleted_on_exit(spark):
    with ScratchSpace(spark) as scratch:
        file = Path(
            scratch.keep(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists()


def test_cluster_session_never_falls_back_to_local_directory():
    mock_spark = Mock(sparkContext=Mock(master="yarn"))
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)


def test_kafka_records_with_invalid_utf8_are_converted_to_messages(spark):
    records_df = spark.sql(
        """SELECT CAST(NULL AS BINARY) AS key, X'7BFF7D' AS value, 'events' AS topic,
           2 AS partition, 7L AS offset, timestamp_seconds(60) AS timestamp"""
    )
    assert kafka.to_messages(records_df).collect() == [
        (7, 2, "events", None, datetime(1970, 1, 1, 0, 1), "{\ufffd}")
    ]


@pytest.mark.parametrize(
    ("cause", "raised"),
    [
        ("TimeoutException", OutputUnavailable),
        ("NotEnoughReplicasException", OutputUnavailable),
        ("RecordTooLargeException", OutputUnavailable),
        ("SaslAuthenticationException", PySparkException),
    ],
)
def test_send_failures_raise_output_unavailable_and_config_errors_propagate(
    cause, raised
):
    mock_df = Mock()
    error = PySparkException(f"org.apache.kafka.common.errors.{cause}")
    mock_df.selectExpr.return_value.write.save.side_effect = error
    with pytest.raises(raised):
        kafka.topic_output("notices", "notice", {})(mock_df, 0)
