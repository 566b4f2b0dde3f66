"""Tests for the consumer across batches, crashes, outages and mapping changes."""

import json
from functools import partial

import pyarrow.parquet as pq
import pytest

from eventloom.accounting import summarize_table_changes
from eventloom.consumer import (
    EXCEPTION,
    PUBLISHED,
    QUARANTINE,
    SUSPENSE,
    UNSENT_EXCEPTION,
    UNSENT_SUSPENSE,
    EmptyMappingError,
)
from eventloom.jobs.registry import JOBS
from eventloom.operators.audit import SUSPENSE_PUBLISH_FAILED_TEXT, get_finished_events
from eventloom.operators.loading import KEY_COLLISIONS
from eventloom.operators.mapping_table import load_mapping
from eventloom.plans import targets
from eventloom.sources.outputs import Outputs, OutputUnavailable
from eventloom.sources.tables import AUDIT_TABLE, DELIVERED_AT
from eventloom.streaming import intake
from eventloom.streaming.replay import Inbox
from tests.builders import (
    METADATA_COLUMNS,
    make_dataframe,
    messages,
    spec,
    write_tables,
)
from tests.comparing import CONSUMER_OUTPUTS, assert_matches_model
from tests.shop import (
    ADDRESS_SPEC,
    CUSTOMER_SPEC,
    make_batch,
    column,
    create_shop_consumer,
    make_order_event,
    read_outcomes,
    make_sign_up_event,
)


class SimulatedCrash(Exception):
    pass


def crash(*arguments):
    raise SimulatedCrash


def down(rows, batch):
    raise OutputUnavailable("made-up outage")


def test_batch_is_idempotent_across_crashes_and_retries(spark, tmp_path):
    batch_df = make_batch(
        spark,
        make_order_event("o1", "ann", 1),
        make_sign_up_event("c1", "ann"),
        make_order_event("o1", "ann", 1, 2),
        make_order_event("o1", "ann", 3),
        make_order_event("o2", "ann", 4, "many"),
        make_sign_up_event("c2", "ann"),
        make_order_event("old", "zoe", 5),
        "{",
    )
    publish_crash_consumer = create_shop_consumer(
        spark, tmp_path, outputs=Outputs(published=crash)
    )
    with pytest.raises(SimulatedCrash):
        publish_crash_consumer.consume(batch_df, "first")
    assert (
        get_finished_events(publish_crash_consumer.warehouse.read(AUDIT_TABLE)).count()
        == 1
    )

    commit_crash_consumer = create_shop_consumer(
        spark, tmp_path, outputs=Outputs(suspense=down)
    )
    commit_crash_consumer.batches.complete = crash
    with pytest.raises(SimulatedCrash):
        commit_crash_consumer.consume(batch_df, "first")

    consumer = create_shop_consumer(spark, tmp_path)
    consumer.consume(batch_df, "first")
    assert consumer.consume(batch_df, "first").count() == 8

    warehouse = consumer.warehouse
    assert read_outcomes(warehouse) == [
        *("SUSPENSE", "PUBLISHED", "PUBLISHED", "DUP"),
        *("DB_INSERT_ERR", "OOFORDR", "DUP", "BAD_JSON"),
    ]
    assert column(warehouse, "customer", "id") == ["ann", "zoe"]
    assert column(warehouse, "line", "qty") == [1, 2]
    assert column(warehouse, PUBLISHED, "event_id") == ["c1", "o1"]
    assert column(warehouse, SUSPENSE, "ri_value") == ["ann"]
    assert column(warehouse, UNSENT_SUSPENSE, "ri_value") == []
    assert column(warehouse, EXCEPTION, "event_id") == ["o1", "o2", "old"]
    assert column(warehouse, QUARANTINE, "msg_value") == ["{"]
    assert warehouse.read(AUDIT_TABLE).count() == 1 + 7 + 8


def test_outage_rolls_back_rows_and_events_can_be_resent(spark, tmp_path):
    events = [
        make_sign_up_event("c1", "ann"),
        make_order_event("o1", "ann", 1),
        make_order_event("o2", "zoe", 2),
    ]
    outage_consumer = create_shop_consumer(
        spark, tmp_path, outputs=Outputs(down, down, down)
    )
    outage_consumer.consume(make_batch(spark, *events))

    assert read_outcomes(outage_consumer.warehouse) == [
        "KAFKA_ERR",
        "SUSPENSE",
        "KAFKA_ERR",
    ]
    assert column(outage_consumer.warehouse, "customer", "id") == ["zoe"]
    assert column(outage_consumer.warehouse, "line", "qty") == []
    assert column(outage_consumer.warehouse, UNSENT_SUSPENSE, "event_id") == ["o1"]
    assert column(outage_consumer.warehouse, UNSENT_EXCEPTION, "error_type") == [
        "KAFKA_ERR"
    ]
    assert (
        column(outage_consumer.warehouse, AUDIT_TABLE, "rslt").count(
            SUSPENSE_PUBLISH_FAILED_TEXT
        )
        == 1
    )

    recovered_consumer = create_shop_consumer(spark, tmp_path)
    recovered_consumer.consume(make_batch(spark, *events, first_offset=3))

    assert read_outcomes(recovered_consumer.warehouse)[3:] == ["PUBLISHED"] * 3
    assert column(recovered_consumer.warehouse, "customer", "id") == ["ann", "zoe"]
    assert column(recovered_consumer.warehouse, "line", "qty") == [1, 2]


def test_mapping_change_evolves_schema_and_preserves_rows(spark, tmp_path):
    create_shop_consumer(spark, tmp_path, CUSTOMER_SPEC).consume(
        make_batch(spark, make_sign_up_event("c1", "ann", age=30))
    )

    columns = ("id id", "age age NUMBER", *METADATA_COLUMNS)
    new_mapping = (
        spec(100, "Customer", "payload", 1, "customer", *columns) + ADDRESS_SPEC
    )
    consumer = create_shop_consumer(spark, tmp_path, new_mapping)
    consumer.consume(
        make_batch(spark, make_sign_up_event("c2", "bob", age=40), first_offset=1)
    )

    customers_df = consumer.warehouse.read("customer").orderBy("id")
    [address] = consumer.warehouse.read("address").collect()
    assert customers_df.select("id", "name", "age", "address_key").collect() == [
        ("ann", "Ann", None, None),
        ("bob", None, 40, address.address_key),
        ("zoe", "Zoe", None, None),
    ]
    changes_df = summarize_table_changes(consumer.warehouse, ["customer"], since=1)
    assert changes_df.collect() == [("customer", False, ["address_key", "age"], 2, 3)]


def test_key_propagates_to_parent_row_from_unfinished_event(spark, tmp_path):
    consumer = create_shop_consumer(spark, tmp_path)
    consumer.consume(make_batch(spark, make_sign_up_event("c1", "ann", "Ashby")))
    updates = [
        make_sign_up_event("left", "zoe", "Brill"),
        make_sign_up_event("c2", "ann", "Crewe"),
    ]
    updates = [{**update, "eventType": "UPDATE"} for update in updates]
    consumer.consume(make_batch(spark, *updates, first_offset=1))

    customers_df, addresses_df = map(consumer.warehouse.read, ["customer", "address"])
    customer_cities_df = customers_df.join(addresses_df, "address_key").select(
        "id", "city"
    )
    assert sorted(customer_cities_df.collect()) == [("ann", "Ashby"), ("zoe", "Brill")]
    data_files = tmp_path.glob("customer/**/*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in data_files) == 1


def test_surrogate_key_collisions_go_to_collision_table(spark, tmp_path, patch_library):
    patch_library.setattr(
        targets, "surrogate_key", lambda key_expr: f"length({key_expr})"
    )
    consumer = create_shop_consumer(spark, tmp_path)
    update_event = make_sign_up_event("c3", "ann") | {"eventType": "UPDATE"}
    consumer.consume(
        make_batch(
            spark,
            make_sign_up_event("c1", "ann"),
            make_sign_up_event("c2", "bob"),
            update_event,
        )
    )
    consumer.consume(
        make_batch(
            spark,
            make_sign_up_event("c4", "eve"),
            make_sign_up_event("c5", "jo"),
            first_offset=3,
        )
    )

    assert column(consumer.warehouse, "address", "bn_event_id") == ["c1", "c5"]
    assert column(consumer.warehouse, KEY_COLLISIONS, "msg_offset") == [1, 3]


def test_external_feed_row_is_visible_from_its_delivery_time(spark, tmp_path):
    consumer = create_shop_consumer(spark, tmp_path)
    consumer.consume(make_batch(spark, make_sign_up_event("c1", "ann")))
    delivered_at = (
        f"TIMESTAMP_NTZ '{messages([None], first_offset=5)[0]['received_at']}'"
    )
    feed_df = spark.sql(
        f"VALUES ('bob', NULL), ('cy', {delivered_at}), ('di', {delivered_at})"
    )
    seeds = consumer.warehouse.seeds
    seeds["customer"] = seeds["customer"].unionByName(
        feed_df.toDF("id", DELIVERED_AT), True
    )
    early_events = [
        make_order_event("o1", "bob", 1),
        make_sign_up_event("c2", "bob"),
        make_sign_up_event("c3", "di"),
        make_order_event("o2", "cy", 1),
    ]
    consumer.consume(
        make_batch(
            spark, *early_events, make_order_event("o2", "cy", 1), first_offset=1
        )
    )

    assert read_outcomes(consumer.warehouse)[1:] == [
        *("PUBLISHED", "OOFORDR"),
        *("PUBLISHED", "SUSPENSE", "PUBLISHED"),
    ]
    assert column(consumer.warehouse, "customer", "name") == [
        None,
        None,
        "Ann",
        "Di",
        "Zoe",
    ]


def test_oversized_records_are_rejected_without_blocking_others(spark, tmp_path):
    sent_ids = []

    def capture_sink(rows, batch):
        sent_ids.extend(row.event_id for row in rows.collect())

    padding = {"padding": "x" * 2000}
    events = [
        make_order_event("o1", "max", 1) | padding,
        make_order_event("o2", "max", 1),
        make_sign_up_event("c1", "ann") | padding,
    ]
    events += [
        make_sign_up_event("c2", "bob", **padding),
        make_order_event("old", "zoe", 1) | {"eventClass": "x" * 2000},
    ]
    consumer = create_shop_consumer(
        spark,
        tmp_path,
        outputs=Outputs(capture_sink, capture_sink, capture_sink, max_bytes=1000),
    )
    consumer.consume(make_batch(spark, *events))

    warehouse = consumer.warehouse
    assert sorted(sent_ids) == ["c2", "o2"]
    assert read_outcomes(warehouse) == [
        "SUSPENSE",
        "SUSPENSE",
        "KAFKA_ERR",
        "PUBLISHED",
        "DUP",
    ]
    assert column(warehouse, "customer", "id") == ["bob", "zoe"]
    assert column(warehouse, UNSENT_SUSPENSE, "event_id") == ["o1"]
    assert column(warehouse, UNSENT_EXCEPTION, "event_id") == ["old"]
    assert (
        column(warehouse, AUDIT_TABLE, "rslt").count(SUSPENSE_PUBLISH_FAILED_TEXT) == 1
    )


def test_catalog_tables_receive_rows_exactly_once_after_interrupted_write(
    spark, tmp_path
):
    table_names = {
        table: f"shop_{table}" for table in ("customer", "line", AUDIT_TABLE)
    }
    consumer = create_shop_consumer(
        spark, tmp_path, outputs=Outputs(tables=table_names)
    )
    for table in ("customer", AUDIT_TABLE):
        consumer.warehouse.seeds[table].write.saveAsTable(table_names[table])
    consumer.consume(
        make_batch(
            spark, make_sign_up_event("c1", "ann"), make_order_event("o1", "ann", 1)
        )
    )
    update_event = make_sign_up_event("left", "zoe") | {"eventType": "UPDATE"}
    second_batch_df = make_batch(
        spark,
        update_event,
        make_sign_up_event("c2", "bob"),
        make_order_event("o2", "zoe", 2, 2),
        first_offset=2,
    )
    consumer.consume(second_batch_df, "second")
    for name in table_names.values():
        [commit_marker] = (
            spark.sql(f"SHOW TBLPROPERTIES {name}")
            .filter("key LIKE '%.done'")
            .collect()
        )
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{commit_marker.key}' = 1)")
    consumer.consume(second_batch_df, "second")

    def read_raw_parquet(table):
        [table_dir] = {
            file.rpartition("/")[0]
            for file in spark.table(table_names[table]).inputFiles()
        }
        return spark.read.parquet(table_dir).collect()

    customers = sorted(
        (row.id, bool(row.address_key)) for row in read_raw_parquet("customer")
    )
    assert customers == [("ann", True), ("bob", True), ("zoe", True)]
    assert sorted(row.qty for row in read_raw_parquet("line")) == [1, 2, 2]
    assert len(read_raw_parquet(AUDIT_TABLE)) == 1 + 2 * 5


def test_stream_resumes_after_batch_consumed_by_another_job(spark, tmp_path):
    consumer = create_shop_consumer(spark, tmp_path)
    consumer.consume(make_batch(spark, make_sign_up_event("c1", "ann")))
    next_batch_df = make_batch(spark, make_order_event("o1", "ann", 1), first_offset=1)
    Inbox(consumer.warehouse).deliver(
        next_batch_df, partial(intake.consume, consumer=consumer)
    )

    assert read_outcomes(consumer.warehouse) == ["PUBLISHED", "PUBLISHED"]
    [metadata_path] = tmp_path.glob("_checkpoints/*/metadata")
    stream_id = json.loads(metadata_path.read_text())["id"]
    assert consumer.batches.number_of(f"stream {stream_id}, batch 0") == 1


def test_replay_publishes_suspended_event_once_reference_is_loaded(spark, tmp_path):
    consumer = create_shop_consumer(spark, tmp_path, is_new=True)
    events = [
        make_order_event("o1", "ann", 1),
        make_order_event("o2", "nobody", 2),
        make_sign_up_event("c1", "ann"),
    ]
    consumer.consume(make_batch(spark, *events))

    def run_replay():
        return sorted(consumer.replay_parked().select("event_id", "outcome").collect())

    assert run_replay() == [("o1", "PUBLISHED"), ("o2", "SUSPENSE")]
    assert run_replay() == [("o2", "SUSPENSE")]
    assert column(consumer.warehouse, SUSPENSE, "event_id") == ["o1", "o2"]


def test_rejects_target_table_with_reserved_output_name(spark, tmp_path):
    with pytest.raises(ValueError, match=SUSPENSE):
        create_shop_consumer(
            spark, tmp_path, [{**row, "table_name": SUSPENSE} for row in CUSTOMER_SPEC]
        )


@pytest.mark.parametrize(
    "name",
    [*CONSUMER_OUTPUTS, "consume_events", "consume_events_stream", "resume_after_stop"],
)
def test_job_consumes_nothing_with_empty_mapping(spark, empty, tmp_path, name):
    write_tables(tmp_path, event_messages=messages([make_sign_up_event("c1", "ann")]))
    result_df = JOBS[name](spark, str(tmp_path), str(tmp_path / "output"))
    assert_matches_model(empty, name, result_df.dtypes, result_df.collect())
    assert not (tmp_path / "output").exists()


def test_mapping_over_row_limit_raises(spark):
    with pytest.raises(ValueError, match="more than 3 rows"):
        load_mapping(make_dataframe(spark, "event_map", CUSTOMER_SPEC), max_rows=3)


def test_empty_mapping_raises_and_writes_nothing(spark, tmp_path):
    with pytest.raises(EmptyMappingError):
        create_shop_consumer(
            spark, tmp_path, [{**row, "current_ind": "N"} for row in CUSTOMER_SPEC]
        )
    assert not list(tmp_path.iterdir())
