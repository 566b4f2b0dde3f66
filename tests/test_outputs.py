"""Tests for written job outputs and for result columns checked by invariants, not fixed values."""

import json
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, datetime, time
from pathlib import Path

import pytest

from eventloom.consumer import (
    CONSUMER_LOG,
    LATEST_ERRORS,
    QUARANTINE,
    REJECTED_VALUES,
    SUSPENSE,
)
from eventloom.jobs import monitoring
from eventloom.operators.frames import from_records
from eventloom.plans.targets import INTERNAL_COLUMNS
from eventloom.streaming.monitors import LATE_EVENTS
from tests.comparing import assert_same_rows
from tests.model import consumer_jobs, table_jobs
from tests.model.results import group_by
from tests.model.values import Key, typed


def compute_surrogate_keys(spark, tables):
    rows = (row for table in tables.rows.values() for row in table)
    key_texts = {
        value for row in rows for value in row.values() if isinstance(value, Key)
    }
    keys_df = from_records(
        spark, [{"text": text} for text in key_texts], "text: string"
    )
    return dict(keys_df.selectExpr("text", "xxhash64(text)").collect())


@pytest.mark.parametrize(
    ("job", "model"),
    [
        ("consume_events", lambda world: world.consumed.tables),
        ("consume_events_stream", lambda world: world.consumed.tables),
        ("load_targets", consumer_jobs.load_all),
        (
            "suspense_replay_until_stable",
            lambda world: consumer_jobs.replay_until_stable(world)[0],
        ),
    ],
)
def test_target_tables_match_sequential_load(spark, awkward_runs, job, model):
    tables = model(awkward_runs.world)
    surrogate_keys = compute_surrogate_keys(spark, tables)

    def resolve_key(value):
        return surrogate_keys[value] if isinstance(value, Key) else value

    for table in tables.rows.keys() - {"currency_codes"}:
        target_df = awkward_runs.loaded(job).read(table)
        target_df = target_df.drop("ld_dt_tm", *INTERNAL_COLUMNS)
        expected = [
            [resolve_key(row.get(c)) for c in target_df.columns]
            for row in tables.rows[table]
        ]
        assert_same_rows(target_df.collect(), expected)


def test_loaded_funds_include_propagated_keys(awkward_runs):
    result_rows = awkward_runs.rows("loaded_fund_master")
    funds_df = awkward_runs.loaded("consume_events_stream").read("fund_master")
    assert any(row.domicile_key for row in result_rows)
    stored_columns = [name for name in result_rows[0].asDict() if name != "is_new"]
    expected = ([row[name] for name in stored_columns] for row in result_rows)
    assert_same_rows(funds_df.select(stored_columns).collect(), expected)


def test_shredded_values_are_written_to_typed_columns(sample_runs):
    values = sample_runs.rows("shred_by_mapping")
    warehouse = sample_runs.written("shred_by_mapping")
    for table, table_values in group_by(values, lambda value: value.table_name):
        rows = warehouse.read(table).collect()
        assert len(rows) == len({value[:4] for value in table_values})
        non_text_values = (value for value in table_values if value.value_text is None)
        for column, cells in group_by(non_text_values, lambda value: value.column_name):
            actual = [row[column] for row in rows if row[column] is not None]
            normalized = [
                datetime.combine(v, time()) if type(v) is date else v for v in actual
            ]
            assert sorted(normalized) == sorted(
                c.value_time or c.value_number for c in cells
            )


def test_envelope_validation_quarantines_rejected_messages(awkward_runs):
    messages = awkward_runs.world.messages
    reasons = (
        (m, m.refusal or (None if m.has_header else "ETORECMISSING")) for m in messages
    )
    expected = [(*m.position, m.value, reason) for m, reason in reasons if reason]
    assert_same_rows(
        awkward_runs.written("envelope_gate").read(QUARANTINE).collect(), expected
    )


def test_unparseable_log_lines_are_quarantined(awkward_runs):
    parsed_keys = {row[:2] for row in awkward_runs.rows("log_parse")}
    lines = {tuple(row.values()) for row in awkward_runs.world.table("consumer_log")}
    quarantined_rows = (
        awkward_runs.written("log_parse").read("log_quarantine").collect()
    )
    assert quarantined_rows
    assert_same_rows(
        quarantined_rows, [line for line in lines if line[:2] not in parsed_keys]
    )


def test_load_records_failed_events_and_rejected_values(awkward_runs):
    warehouse = awkward_runs.written("load_targets")
    events = awkward_runs.world.events()
    failed = [
        (*m.position, m.event_id, m.load_status)
        for m in events
        if m.load_status != "OK"
    ]
    assert_same_rows(warehouse.read("failed_events").collect(), failed)
    assert_same_rows(
        warehouse.read(REJECTED_VALUES).collect(), awkward_runs.rows("row_rejects")
    )


def test_unresolved_events_remain_in_suspense_unchanged(awkward_runs):
    _, replay_rounds = consumer_jobs.replay_until_stable(awkward_runs.world)
    expected = [m.row for m in awkward_runs.world.parked if m not in replay_rounds]
    suspense_df = awkward_runs.written("suspense_replay_until_stable").read(
        "still_parked"
    )
    assert_same_rows(
        suspense_df.select(*expected[0]).collect(), [row.values() for row in expected]
    )


def test_log_jobs_can_parse_consumer_log(spark, awkward_runs, tmp_path):
    job = "consumer_stage_log"
    log_df = awkward_runs.written(job).read(CONSUMER_LOG)
    log_df.write.parquet(str(tmp_path / "consumer_log.parquet"))
    parsed_df = monitoring.log_parse(spark, str(tmp_path))
    log_columns = ["log_level", "log_message", "application", "event_id"]
    # The log jobs parse a null token in an ID or domain as null.
    expected = (map(typed, line) for line in log_df.select(log_columns).collect())
    assert_same_rows(parsed_df.select(log_columns).collect(), expected)

    by_stage = monitoring.log_stage_durations(spark, str(tmp_path)).groupBy("stage")
    stage_counts = {
        row[0]: row[1:] for row in by_stage.sum("n_failed", "n_open").collect()
    }
    results = awkward_runs.world.consumed.results
    outcomes = Counter(result.outcome for result in results if typed(result.m.event_id))
    assert stage_counts["integrity"] == (outcomes["SUSPENSE"], 0)
    assert stage_counts["load"] == (outcomes["DB_INSERT_ERR"], 0)
    assert stage_counts["publish"] == (outcomes["KAFKA_ERR"], 0)


def test_notice_matches_event_without_payload(awkward_runs):
    messages_by_position = {
        message.position: message for message in awkward_runs.world.messages
    }
    for row in awkward_runs.rows("published_events"):
        message = messages_by_position[row.msg_partition, row.msg_offset]
        expected = {**message.event, "eventTimestamp": str(message.time)}
        del expected["payload"]
        assert json.loads(row.notice) == expected


def test_error_document_matches_row_values(awkward_runs):
    for row in awkward_runs.rows("error_documents"):
        document = json.loads(row.document)
        assert float(document.pop("lastModified")) > 1e9
        assert document == {
            "eventId": row.event_id,
            "eventType": "Exception",
            "createdAt": row.created_at,
            "domainName": row.domain_name,
            "payload": {
                "domainName": row.domain_name,
                "eventType": row.event_type,
                "eventClass": row.event_class,
                "sourceEventId": row.source_event_id,
                "sourceEntityId": "sourceEntityId",
                "sourcePublisherId": row.source_publisher_id,
            },
            "errorList": [
                {"errorCode": row.error_code, "errorDescription": row.error_description}
            ],
        }


def test_each_domain_has_one_file_with_its_latest_error(awkward_runs):
    job = "latest_error_per_domain"
    errors_dir = Path(awkward_runs.written(job).root, LATEST_ERRORS)
    documents_by_domain = {
        file.stem: file.read_text() for file in errors_dir.glob("*.json")
    }
    assert documents_by_domain == {
        row.domain_nm: row.document for row in awkward_runs.rows(job)
    }


def test_log_records_are_written_as_json_lines(awkward_runs):
    files = Path(awkward_runs.written("event_log").root).glob("event_log/**/*.txt")
    records = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    assert_same_rows(
        [
            (record["message"], record["application"], record["Identity"])
            for record in records
        ],
        [
            (r.log_message, r.application, r.event_id)
            for r in awkward_runs.rows("event_log")
        ],
    )


@pytest.mark.parametrize(
    ("job", "table", "belongs"),
    [
        ("consume_events", SUSPENSE, lambda result: result.outcome == "SUSPENSE"),
        ("consume_events", QUARANTINE, lambda result: result.m.refusal),
        (
            "stream_late_events",
            LATE_EVENTS,
            lambda result: not result.m.refusal
            and result.m.time
            and (result.m.received_at - result.m.time) // consumer_jobs.MILLISECOND
            > 3_600_000,
        ),
    ],
)
def test_side_outputs_preserve_original_messages(awkward_runs, job, table, belongs):
    expected = [
        result.m.row
        for result in awkward_runs.world.consumed.results
        if belongs(result)
    ]
    output_df = awkward_runs.written(job).read(table).select(*expected[0])
    assert_same_rows(output_df.collect(), [row.values() for row in expected])


@pytest.mark.parametrize(
    ("job", "table", "changed"),
    [
        ("column_backfill", "fund_master", ["risk_band"]),
        (
            "fund_upsert_latest",
            "fund_master",
            ["fd_nm", "open_ind", "tot_assets", "bn_event_id"],
        ),
        ("insert_ignore_duplicates", "share_class", []),
    ],
)
def test_merge_preserves_columns_it_does_not_update(sample_runs, job, table, changed):
    merged_df = sample_runs.written(job).read(table).drop(*changed)
    rows_by_key = {row[0]: row.asDict() for row in merged_df.collect()}
    for row in sample_runs.world.table(table):
        assert rows_by_key[row[merged_df.columns[0]]] == {
            c: row[c] for c in row.keys() - changed
        }


def test_compensating_delete_preserves_other_rows(sample_runs):
    job = "compensating_delete"
    world = sample_runs.world
    deleted_keys = {
        (row.table_name, row.row_key) for row in sample_runs.rows(job) if row.deleted
    }
    assert deleted_keys
    for table, rows in group_by(
        table_jobs.iter_target_rows(world), lambda entry: entry[0]
    ):
        expected = [
            row.values() for _, key, row in rows if (table, key) not in deleted_keys
        ]
        assert_same_rows(sample_runs.written(job).read(table).collect(), expected)


@pytest.mark.parametrize(
    ("job", "text", "key"),
    [
        ("surrogate_key", "key_text", "fee_key"),
        ("entity_transfer", "custodian_text", "custodian_key"),
        ("key_move_up", "moved_key_text", "dealing_key"),
    ],
)
def test_surrogate_keys_map_one_to_one_to_key_strings(awkward_runs, job, text, key):
    pairs = {(row[text], row[key]) for row in awkward_runs.rows(job)}
    texts, keys = map(set, zip(*pairs))
    assert len(pairs) == len(texts) == len(keys)
    assert all((text is None) == (key is None) for text, key in pairs)


def test_distinct_counts_are_within_five_percent(sample_runs):
    for row in sample_runs.rows("approx_distinct_traffic"):
        events = [
            message
            for message in sample_runs.world.events(row.domain_nm)
            if row.traffic_day in ("ALL", str(message.received_at.date()))
        ]
        event_ids = {m.event_id for m in events}
        fund_ids = {m.fund_id for m in events} - {None}
        estimates = [row.approx_event_ids, row.approx_funds]
        assert estimates == pytest.approx(
            [len(event_ids), len(fund_ids)], rel=0.05, abs=2
        )


def test_approx_duplicate_check_has_no_false_negatives_and_few_false_positives(
    sample_runs,
):
    finished_ids = sample_runs.world.finished
    rows = sample_runs.rows("approx_duplicate_screen")
    counts = Counter((row.event_id in finished_ids, row.maybe_finished) for row in rows)
    assert counts[True, True] > 0 and counts[True, False] == 0
    assert counts[False, True] <= 0.01 * counts[False, False]


def test_hot_keys_are_detected_and_counted(sample_runs):
    counts = Counter(message.row["msg_key"] for message in sample_runs.world.messages)
    del counts[None]
    total = counts.total()
    rows = sample_runs.rows("approx_hot_keys")
    hot_keys, allowed_keys = (
        {key for key in counts if counts[key] >= ratio * total}
        for ratio in (0.01, 0.005)
    )
    assert hot_keys and hot_keys <= {row.msg_key for row in rows} <= allowed_keys
    for row in rows:
        assert row.n_keyed == total
        assert row.approx_messages == pytest.approx(
            counts[row.msg_key], abs=0.005 * total
        )


def test_duration_quantiles_are_within_rank_tolerance(sample_runs):
    by_domain = dict(
        group_by(table_jobs.get_completed_runs(sample_runs.world), lambda run: run[0])
    )
    for row in sample_runs.rows("approx_processing_quantiles"):
        durations = sorted(run[1] for run in by_domain[row.domain_nm])
        for quantile, value in (
            (0.5, row.p50_ms),
            (0.95, row.p95_ms),
            (0.99, row.p99_ms),
        ):
            ranks = range(
                bisect_left(durations, value) + 1, bisect_right(durations, value) + 1
            )
            assert (
                min(abs(rank - quantile * row.n_runs) for rank in ranks)
                <= 0.005 * row.n_runs + 1
            )


def test_types_are_predicted_for_held_out_attributes(sample_runs):
    labelled_rows = [
        row for row in sample_runs.rows("learn_attribute_types") if row.mapped_type
    ]
    n_correct = sum(row.predicted_type == row.mapped_type for row in labelled_rows)
    assert len(labelled_rows) >= 30 and n_correct >= 0.85 * len(labelled_rows)
