"""Tests for how much data the consumer reads, shuffles and writes. All messages are synthetic."""

import json
from datetime import timedelta
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from eventloom.consumer import EXCEPTION, SUSPENSE, UNSENT_SUSPENSE
from eventloom.operators import (
    audit_reports,
    log_records,
    packed,
    sequencing,
    shredding,
)
from eventloom.operators.loading import Loader
from eventloom.operators.sequencing import NEEDS
from eventloom.sources.outputs import Outage, Outputs
from eventloom.sources.scratch import ScratchSpace
from eventloom.sources.tables import AUDIT_TABLE
from eventloom.sources.warehouse import Warehouse
from eventloom.streaming import intake
from eventloom.streaming.replay import Inbox
from tests.builders import START, make_audit_row, make_dataframe
from tests.shop import (
    make_batch,
    column,
    create_shop_consumer,
    make_order_event,
    read_outcomes,
    make_sign_up_event,
)


@pytest.fixture
def is_shuffled(settings, capsys):
    """Disable auto broadcast joins and return a function that detects hash shuffles in a plan."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def has_hash_exchange(df):
        df.explain()
        return "Exchange hashpartitioning" in capsys.readouterr().out

    return has_hash_exchange


@pytest.fixture
def kept_plans(settings, patch_library):
    """Disable auto broadcast joins and capture the physical plan of each intermediate table."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    original_keep, plans = ScratchSpace.keep, []

    def keep_spy(scratch, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_keep(scratch, df)

    patch_library.setattr(ScratchSpace, "keep", keep_spy)
    return plans


def test_joins_outcomes_to_shredded_events_without_shuffle(
    spark, tmp_path, is_shuffled
):
    batch_df = make_batch(
        spark,
        make_order_event("a", "zoe", 1),
        make_order_event("a", "zoe", 1),
        make_order_event("b", "nobody", 1),
    )
    with ScratchSpace(spark) as scratch:
        _, router = create_shop_consumer(spark, tmp_path)._prepare(0, scratch)
        routed_df = router.decide(
            scratch.keep(router.examine(batch_df, "false")), scratch
        )
        assert not is_shuffled(routed_df)
        outcomes = dict(routed_df.select("msg_offset", "outcome").collect())
    assert outcomes == {0: "PUBLISHED", 1: "DUP", 2: "SUSPENSE"}


@pytest.mark.parametrize("max_bytes", [0, 1 << 20])
def test_bitmap_lookup_matches_left_join_with_and_without_broadcast(
    spark, patch_library, is_shuffled, max_bytes
):
    patch_library.setattr(packed, "_MAX_BROADCAST_BYTES", max_bytes)
    df = spark.range(-70, 200).union(spark.range(2**33 - 70, 2**33 + 70))
    lookup_df = df.filter("id % 3 = 0 OR id BETWEEN 60 AND 130").selectExpr(
        "id", "hash(id) AS value"
    )
    with ScratchSpace(spark) as scratch:
        result_df = packed.bitmap_lookup(df, lookup_df, "id", "value", scratch)
        assert is_shuffled(result_df) == (max_bytes == 0)
        assert sorted(result_df.collect()) == sorted(
            df.join(lookup_df, "id", "left").collect()
        )


def test_catch_up_finds_new_messages_without_shuffle(spark, tmp_path, is_shuffled):
    consumer = create_shop_consumer(spark, tmp_path)
    calls = []
    batch_df = make_batch(spark, *["no event"] * 130)
    consumer.consume(batch_df.filter("msg_offset NOT IN (0, 63, 64, 129)"))
    other_topic_df = batch_df.filter("msg_offset = 5").replace(
        "events", "others", "topic_nm"
    )

    def record_call(new_df):
        calls.append(
            (is_shuffled(new_df), sorted(row.msg_offset for row in new_df.collect()))
        )

    consumer.consume = record_call
    consumer.catch_up(batch_df.union(other_topic_df))
    assert calls == [(False, [0, 5, 63, 64, 129])]


def create_inbox(messages_df, root):
    warehouse = Warehouse(messages_df.sparkSession, str(root))
    inbox = Inbox(warehouse)
    inbox.deliver(messages_df, lambda stream: intake.land(stream, warehouse))
    return inbox


def test_restart_finds_undelivered_messages_without_shuffle(
    spark, tmp_path, is_shuffled
):
    batch_df = make_batch(spark, *["no event"] * 70)
    undelivered_df = create_inbox(
        batch_df.filter("msg_offset BETWEEN 1 AND 67"), tmp_path
    ).undelivered(batch_df)
    assert not is_shuffled(undelivered_df)
    assert sorted(row.msg_offset for row in undelivered_df.collect()) == [0, 68, 69]


def get_compression_codecs(paths):
    footers = [pq.read_metadata(urlparse(str(path)).path) for path in paths]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_inbox_uses_zstd_compression(spark, tmp_path):
    create_inbox(make_batch(spark, make_order_event("a", "zoe", 1)), tmp_path)
    assert get_compression_codecs(tmp_path.glob("stream.inbox/*.parquet")) == {"ZSTD"}


def with_read_counter(messages_df):
    """Return an instrumented DataFrame and an accumulator that counts the rows read from it."""
    rows_read = messages_df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return messages_df.mapInArrow(count_rows, messages_df.schema), rows_read


def test_suspending_events_does_not_rescan_source(spark, tmp_path):
    consumer = create_shop_consumer(spark, tmp_path)
    batch_df = make_batch(
        spark, make_order_event("a", "zoe", 1), make_order_event("b", "nobody", 1)
    )
    messages_df, rows_read = with_read_counter(batch_df)
    consumer.consume(messages_df)
    assert rows_read.value == 2
    suspense_df = consumer.warehouse.read(SUSPENSE).select(batch_df.columns)
    assert suspense_df.collect() == batch_df.filter("msg_offset = 1").collect()


def test_outage_does_not_rescan_source(spark, tmp_path):
    outage = Outage(SUSPENSE, START + timedelta(seconds=1))
    consumer = create_shop_consumer(spark, tmp_path, outputs=Outputs(outages=[outage]))
    messages_df, rows_read = with_read_counter(
        make_batch(
            spark,
            make_order_event("a", "nobody", 1),
            make_order_event("b", "nobody", 1),
        )
    )
    consumer.consume(messages_df)
    assert rows_read.value == 2
    assert column(consumer.warehouse, SUSPENSE, "event_id") == ["a"]
    assert column(consumer.warehouse, UNSENT_SUSPENSE, "event_id") == ["b"]


def test_finds_pending_messages_without_shuffle(spark, is_shuffled):
    audit_rows = [
        make_audit_row("a", "Process Finished", (offset % 3, offset))
        for offset in (1, 3, 3, 6)
    ]
    audit_rows += [
        make_audit_row("b", "Process Started", (0, 0)),
        make_audit_row("c", "Process Finished"),
    ]
    batch_df = make_batch(spark, *["no event"] * 8)
    pending_df = audit_reports.find_pending_messages(
        batch_df, make_dataframe(spark, AUDIT_TABLE, audit_rows)
    )
    assert not is_shuffled(pending_df)
    assert sorted(row.msg_offset for row in pending_df.collect()) == [0, 2, 4, 5, 7]


def test_log_records_serialize_json_once_per_message(spark, settings, capsys):
    settings({"spark.sql.debug.maxToStringFields": "9999"})
    validated_df = spark.range(1).selectExpr(
        "0 AS msg_partition",
        "id AS msg_offset",
        "'{' AS domain_nm",
        "id || '\"é}' AS event_id",
    )
    records_df = log_records.build_validation_records(validated_df, "event_id", "test")
    records_df.explain()
    per_line_plan, _, per_message_plan = (
        capsys.readouterr().out.lower().partition("generate")
    )
    assert "json" in per_message_plan and "json" not in per_line_plan
    for row in records_df.collect():
        record = json.loads(row.log_record)
        assert row.log_record.isascii()
        assert (record["message"], record["level"]) == (row.log_message, row.log_level)
        assert (record["application"], record["Identity"]) == ("{", '0"é}')


def test_facts_for_different_ids_have_distinct_prefixes(spark, tmp_path):
    _, router = create_shop_consumer(spark, tmp_path)._prepare(0, ScratchSpace(spark))
    validated_df = router.judge(
        make_batch(spark, make_sign_up_event("a", "ann"), make_sign_up_event("b", "a"))
    )
    facts = {
        claim.fact
        for row in validated_df.select("claims").collect()
        for claim in row.claims
    }
    assert len({fact[:8] for fact in facts}) == len(facts) == 4


def test_notice_column_is_materialized_once(spark, tmp_path, patch_library):
    original_keep = ScratchSpace.keep
    materialized_columns = []

    def keep_spy(scratch, df):
        materialized_columns.extend(df.columns)
        return original_keep(scratch, df)

    patch_library.setattr(ScratchSpace, "keep", keep_spy)
    consumer = create_shop_consumer(spark, tmp_path)
    consumer.consume(make_batch(spark, make_order_event("a", "zoe", 1)))
    assert read_outcomes(consumer.warehouse) == ["PUBLISHED"]
    assert materialized_columns.count("notice") == 1


def test_warehouse_tables_use_zstd_compression(spark, tmp_path):
    audit_df = make_dataframe(
        spark, AUDIT_TABLE, [make_audit_row("a", "Process Finished")]
    )
    written_df = Warehouse(spark, str(tmp_path)).append(AUDIT_TABLE, audit_df, 0)
    assert get_compression_codecs(written_df.inputFiles()) == {"ZSTD"}
    assert written_df.collect() == audit_df.collect()


def test_intermediate_tables_use_zstd_compression(spark, tmp_path):
    codecs = set()
    outputs = Outputs(
        published=lambda df, _: codecs.update(get_compression_codecs(df.inputFiles()))
    )
    create_shop_consumer(spark, tmp_path, outputs=outputs).consume(
        make_batch(spark, make_order_event("a", "zoe", 1))
    )
    assert codecs == {"ZSTD"}


def test_exception_table_uses_zstd_compression(spark, tmp_path):
    consumer = create_shop_consumer(spark, tmp_path)
    consumer.consume(make_batch(spark, make_order_event("old", "zoe", 1)))
    assert column(consumer.warehouse, EXCEPTION, "error_type") == ["DUP"]
    assert get_compression_codecs(consumer.warehouse.read(EXCEPTION).inputFiles()) == {
        "ZSTD"
    }


def test_loader_input_is_not_shuffled(spark, tmp_path, patch_library, is_shuffled):
    original_load, shuffle_flags = Loader.load, []

    def load_spy(loader, events_df, scratch):
        shuffle_flags.append(is_shuffled(events_df))
        original_load(loader, events_df, scratch)

    patch_library.setattr(Loader, "load", load_spy)
    consumer = create_shop_consumer(spark, tmp_path)
    consumer.consume(
        make_batch(
            spark, make_sign_up_event("a", "ann"), make_sign_up_event("a", "bob")
        )
    )
    assert shuffle_flags == [False]
    assert column(consumer.warehouse, "customer", "id") == ["ann", "zoe"]


def test_joins_multi_block_claims_to_stored_facts_in_one_shuffle(spark, kept_plans):
    claims_expr = f"array({sequencing.claim(NEEDS, 'string(id)')}) AS claims"
    steps_df = spark.range(20).selectExpr(
        f"{sequencing.turn('id')} turn", "true viable", claims_expr
    )
    stored_facts_df = spark.range(18, 90).selectExpr(
        "string(id) AS fact", f"{sequencing.MIN_SEQUENCE_KEY} turn"
    )
    with ScratchSpace(spark) as scratch:
        resolved_df = sequencing.resolve_facts(
            steps_df, stored_facts_df, scratch, steps_per_block=10
        )
        assert sorted(row.fact for row in resolved_df.collect()) == ["18", "19"]
    assert kept_plans[0].count("Exchange hashpartitioning") == 1


def test_composite_key_avoids_json_round_trip(spark, tmp_path, settings, capsys):
    settings({"spark.sql.debug.maxToStringFields": "9999"})
    batch_df = make_batch(
        spark, make_sign_up_event("a", "ann"), make_sign_up_event("b", "bob", city=5.0)
    )
    valid_df = shredding.get_valid_rows(
        shredding.shred(batch_df, create_shop_consumer(spark, tmp_path).mapping)
    )
    valid_df.explain()
    assert "as variant" not in capsys.readouterr().out
    keys = sorted(row.texts[0] for row in valid_df.filter("spec_no = 1").collect())
    assert keys == ["ann-Ashby", "bob-5.0"]


def test_batch_shuffles_row_keys_but_not_values(spark, tmp_path, kept_plans):
    consumer = create_shop_consumer(spark, tmp_path)
    update_event = make_sign_up_event("b", "ann", name="Other") | {
        "eventType": "CHANGE"
    }
    consumer.consume(
        make_batch(
            spark,
            make_sign_up_event("a", "ann"),
            update_event,
            make_order_event("old", "zoe", 1),
        )
    )
    shuffle_plans = [plan for plan in kept_plans if "Exchange hashpartitioning" in plan]
    assert not [
        plan for plan in shuffle_plans if "texts" in plan and "from_json" not in plan
    ]
    assert column(consumer.warehouse, "customer", "name") == ["Ann", "Zoe"]
    assert column(consumer.warehouse, "address", "bn_event_id") == ["a"]
    assert column(consumer.warehouse, EXCEPTION, "error_type") == ["DUP"]


@pytest.mark.parametrize("max_bytes", [0, 1 << 20])
def test_bitmap_semi_join_is_exact_with_and_without_broadcast(
    spark, patch_library, is_shuffled, max_bytes
):
    patch_library.setattr(packed, "_MAX_BROADCAST_BYTES", max_bytes)
    df = spark.range(-1100, 2100).union(spark.range(2**33 - 70, 2**33 + 70))
    keys_df = df.filter("id % 191 = 0 OR id BETWEEN 1000 AND 1100")
    with ScratchSpace(spark) as scratch:
        result_df = packed.bitmap_semi_join(df, keys_df.union(keys_df), "id", scratch)
        assert is_shuffled(result_df) == (max_bytes == 0)
        assert sorted(result_df.collect()) == sorted(keys_df.collect())
