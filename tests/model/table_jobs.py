"""Reference implementations of the mapping, exception catalog, audit trail and log jobs."""

import re
import statistics
from collections import Counter
from datetime import datetime
from itertools import pairwise

from tests.model.consumer_jobs import MILLISECOND, RESULT_TEXTS
from tests.model.mapping import items
from tests.model.results import MESSAGE_POSITION_SCHEMA, group_by, returns
from tests.model.values import LOGICAL_TYPES, decode, get, typed
from tests.model.world import STORED_KEYS, position_of

STARTED = "Process Started"
FINISHED = "Process Finished"
REJECTED = "Process Rejected"


def filter_by_status(rows, stat):
    return sorted(
        (row for row in rows if row.stat == stat), key=lambda row: row.audit_ts
    )


def iter_target_rows(world):
    for table in ("fund_master", "share_class", "party_master"):
        for row in world.table(table):
            yield table, row[STORED_KEYS[table]], row


def get_completed_runs(world):
    """Yield run metrics for each message position and domain that started and then finished.

    Each tuple holds the domain, the duration in milliseconds, the processed row count,
    and whether there was exactly one start and one finish.
    """
    rows = [row for row in world.audit if row.position and row.domain_nm is not None]
    for (_, domain), run_rows in group_by(
        rows, lambda row: (row.position, row.domain_nm)
    ):
        starts = filter_by_status(run_rows, STARTED)
        finishes = filter_by_status(run_rows, FINISHED)
        if starts and finishes and starts[0].audit_ts <= finishes[0].audit_ts:
            duration_ms = (finishes[0].audit_ts - starts[0].audit_ts) / MILLISECOND
            yield domain, duration_ms, finishes[0].rec_pros, len(starts + finishes) == 2


@returns("""field_id string, domain_nm string, entity_name string, table_name string,
    attribute_name string, column_name string, logical_datatype string, parent_column string,
    is_root boolean, is_key_gen boolean, is_key_moveup boolean, parent_entity string,
    parent_spec_id string, key_members array<string>, key_slots array<string>""")
def mapping_normalize(world):
    names = """field_id domain entity_name table_name attribute_name column_name logical_datatype
        parent_column root""".split()
    for row in world.mapping.current:
        flags = (row.is_key_gen == "T", row.is_key_moveup == "T")
        key_arrays = (items(row.feild_for_key), items(row.key_transfer))
        yield *(getattr(row, name) for name in names), *flags, *row.parent, *key_arrays


@returns("spec_id string, path_status string, spec_path string, n_steps int")
def mapping_paths(world):
    for spec in world.mapping.specs:
        path_and_depth = (
            (None, None) if spec.path is None else ("|".join(spec.path), len(spec.path))
        )
        yield spec.field_id, spec.status, *path_and_depth


@returns(
    """field_id string, link_kind string, item_no int, resolved boolean, target_field_id string,
    target_table string, link_name string"""
)
def mapping_links(world):
    for row, kind, item_no, ref_field, link_name in world.mapping.links():
        target = (
            (ref_field.field_id, ref_field.table_name, link_name)
            if ref_field
            else [None] * 3
        )
        yield row.field_id, kind, item_no, ref_field is not None, *target


@returns(
    """spec_id string, domain_nm string, entity_name string, node_level string, table_name string,
    spec_path string, attribute_names array<string>, column_names array<string>,
    logical_types array<string>, key_slots array<string>, ri_attribute string, ri_table string,
    ri_column string"""
)
def mapping_compile(world):
    for spec in world.mapping.specs:
        ri_rule = [None] * 3
        for column in filter(lambda column: column.ri_node, spec.columns):
            ref_field = world.mapping.fields.get(column.ri_node)
            ri_rule = (
                column.attribute_name,
                ref_field and ref_field.table_name,
                ref_field and ref_field.column_name,
            )
        column_arrays = [
            [getattr(column, name) for column in spec.columns]
            for name in ("attribute_name", "column_name", "logical_datatype")
        ]
        spec_fields = (
            spec.field_id,
            spec.domain,
            spec.entity_name,
            spec.node_level,
            spec.table_name,
        )
        path = None if spec.path is None else "|".join(spec.path)
        yield *spec_fields, path, *column_arrays, items(spec.key_fields), *ri_rule


@returns("field_id string, problem string, domain_nm string")
def mapping_check(world):
    mapping = world.mapping
    spec_field_ids = {
        column.field_id for spec in mapping.specs for column in spec.columns
    }
    violations = [
        (row, "BAD_LINK")
        for row, _, _, ref_field, _ in mapping.links()
        if not ref_field
    ]
    violations += [(spec, "NO_PATH") for spec in mapping.specs if spec.path is None]
    for row in mapping.current:
        if row.logical_datatype not in LOGICAL_TYPES:
            violations.append((row, "UNKNOWN_TYPE"))
        if row.field_id not in spec_field_ids:
            violations.append((row, "NO_SPEC"))
    for spec in mapping.specs:
        key_slots = {f"KEY{index}" for index, _ in enumerate(items(spec.key_fields))}
        seen_columns = set()
        for column in spec.columns:
            if not key_slots.issuperset(items(column.key_transfer)):
                violations.append((column, "BAD_SLOT"))
            if column.column_name and column.column_name in seen_columns:
                violations.append((column, "REPEATED_COLUMN"))
            seen_columns.add(column.column_name)
    return {(row.field_id, problem, row.domain) for row, problem in violations}


@returns(
    """domain_nm string, exception_type string, exception_code string, exception_msg string,
    code_text string, n_entries bigint"""
)
def exception_catalog(world):
    for key, entries in world.catalog.items():
        yield *key, *entries[-1], "~".join(part or "" for part in entries[-1]), len(
            entries
        )


@returns(
    """evnt_id string, n_starts bigint, n_rejects bigint, n_finishes bigint, first_ts timestamp_ntz,
    last_ts timestamp_ntz, last_stat string, recovered boolean"""
)
def audit_event_status(world):
    for event_id, rows in group_by(world.audit, lambda row: row.evnt_id):
        if event_id in (None, "-99"):
            continue
        starts, rejects, finishes = (
            filter_by_status(rows, stat) for stat in (STARTED, REJECTED, FINISHED)
        )
        timestamps = [row.audit_ts for row in rows]
        last_stat = min(row.stat for row in rows if row.audit_ts == max(timestamps))
        recovered = bool(
            rejects and finishes and rejects[0].audit_ts < finishes[0].audit_ts
        )
        counts = map(len, (starts, rejects, finishes))
        yield event_id, *counts, min(timestamps), max(timestamps), last_stat, recovered


@returns(
    f"""{MESSAGE_POSITION_SCHEMA}, evnt_id string, started_at timestamp_ntz, n_starts bigint,
    finished_elsewhere boolean"""
)
def audit_stuck_messages(world):
    for position, rows in group_by(world.audit, lambda row: row.position):
        if position and all(row.stat == STARTED for row in rows):
            event_id = min({row.evnt_id for row in rows} - {None}, default=None)
            start_times = {row.audit_ts for row in rows}
            yield *position, event_id, min(start_times), len(
                start_times
            ), event_id in world.finished


@returns(
    """rollup_level int, audit_day string, domain_nm string, reason string, n_rows bigint,
    n_event_ids bigint, rows_loaded bigint"""
)
def audit_daily_rollup(world):
    def get_dimensions(row):
        prefixes = {
            name: template.format("") for name, template in RESULT_TEXTS.items()
        }
        reasons = [
            name for name, prefix in prefixes.items() if row.rslt.startswith(prefix)
        ]
        domain = "DEFAULT-DOMAIN" if row.domain_nm is None else row.domain_nm
        return str(row.audit_ts.date()), domain, (reasons or ["OTHER"])[0]

    terminal_rows = [row for row in world.audit if row.stat != STARTED]
    for level in range(4):
        for key, rows in group_by(
            terminal_rows, lambda row: get_dimensions(row)[: 3 - level]
        ):
            event_ids = {row.evnt_id for row in rows} - {None, "-99"}
            yield level, *key, *["ALL"] * level, len(rows), len(event_ids), sum(
                r.rec_pros for r in rows
            )


@returns("msg_partition int, gap_start bigint, gap_end bigint, n_missing bigint")
def audit_offset_gaps(world):
    positions = sorted({row.position for row in world.audit} - {None})
    for (partition, offset), (next_partition, next_offset) in pairwise(positions):
        if partition == next_partition and next_offset - offset > 1:
            yield partition, offset + 1, next_offset - 1, next_offset - offset - 1


@returns(
    "table_name string, row_key string, bn_event_id string, finding string, "
    "last_audit_ts timestamp_ntz"
)
def audit_target_reconcile(world):
    audit_by_event = dict(group_by(world.audit, lambda row: row.evnt_id))
    for table, key, row in iter_target_rows(world):
        event_id = row["bn_event_id"]
        if event_id is None or event_id not in audit_by_event:
            yield table, key, event_id, (
                "NO_ID" if event_id is None else "UNAUDITED"
            ), None
        elif event_id not in world.finished:
            audit_rows = audit_by_event[event_id]
            finding = (
                "OPEN" if all(row.stat == STARTED for row in audit_rows) else "REJECTED"
            )
            yield table, key, event_id, finding, max(row.audit_ts for row in audit_rows)


@returns(
    """msg_partition int, end_offset bigint, committed_offset bigint, n_waiting bigint,
    oldest_waiting_at timestamp_ntz"""
)
def consumer_lag(world):
    processed_positions = sorted(
        row.position for row in world.audit if row.position and row.stat != STARTED
    )
    committed_offsets = {
        partition: offset + 1 for partition, offset in processed_positions
    }
    for partition, messages in group_by(world.messages, lambda msg: msg.position[0]):
        start_offset, end_offset = (
            committed_offsets.get(partition),
            max(msg.position[1] for msg in messages) + 1,
        )
        pending_times = [
            msg.received_at
            for msg in messages
            if start_offset is None or msg.position[1] >= start_offset
        ]
        yield partition, end_offset, start_offset, len(pending_times), min(
            pending_times, default=None
        )


@returns(
    "domain_nm string, n_runs bigint",
    unchecked="p50_ms double, p95_ms double, p99_ms double",
)
def approx_processing_quantiles(world):
    return Counter(domain for domain, *_ in get_completed_runs(world)).items()


@returns(
    "domain_nm string, n_runs bigint, base_ms double, ms_per_row double, rmse_ms double"
)
def learn_processing_time(world):
    for domain, runs in group_by(
        (run for run in get_completed_runs(world) if run[3]), lambda run: run[0]
    ):
        _, durations, row_counts, _ = zip(*runs)
        if len(runs) < 3 or len(set(row_counts)) < 2:
            yield domain, len(runs), None, None, None
            continue
        slope, intercept = statistics.linear_regression(row_counts, durations)
        squared_errors = [
            (y - intercept - slope * x) ** 2 for x, y in zip(row_counts, durations)
        ]
        yield domain, len(runs), intercept, slope, statistics.fmean(
            squared_errors
        ) ** 0.5


@returns("table_name string, row_key string, bn_event_id string, deleted boolean")
def compensating_delete(world):
    failed_events = {
        (row.domain_nm, row.evnt_id)
        for row in world.audit
        if row.rslt.startswith("Not Finished - Kafka Server down")
        and row.evnt_id is not None
        and row.evnt_id not in world.finished
    }
    for table, key, row in iter_target_rows(world):
        domain = "PARTY" if table == "party_master" else "FUND"
        yield table, key, row["bn_event_id"], (
            domain,
            row["bn_event_id"],
        ) in failed_events


@returns("table_name string, row_key string, distance int")
def compensation_impact(world):
    foreign_keys = {
        "party_master": ("party_master", "parent_party_id"),
        "fund_master": ("party_master", "mgr_party_id"),
        "share_class": ("fund_master", "ub_fd_id"),
    }
    parents = {
        (t, key): (foreign_keys[t][0], row[foreign_keys[t][1]])
        for t, key, row in iter_target_rows(world)
    }
    frontier = {
        (table, key) for table, key, _, deleted in compensating_delete(world) if deleted
    }
    visited, distance = set(), 0
    while frontier:
        yield from ((*row, distance) for row in frontier)
        visited, distance = visited | frontier, distance + 1
        frontier = {
            row for row, parent in parents.items() if parent in frontier
        } - visited


@returns("""log_file string, line_no bigint, logged_at timestamp_ntz, log_level string,
    log_message string, application string, event_id string, caller_method string,
    caller_line int""")
def log_parse(world):
    pattern = r"(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}) - [^ ]+ - ([^ ]+) - (.*)"
    for file, line_no, line in sorted(
        {tuple(row.values()) for row in world.table("consumer_log")}
    ):
        match = re.fullmatch(pattern, line, re.DOTALL | re.ASCII)
        if not match or not isinstance(record := decode(match[3]), dict):
            continue
        try:
            logged_at = datetime.fromisoformat(match[1])
        except ValueError:
            continue
        paths = (["message"], ["application"], ["Identity"], ["caller", "method"])
        caller_line = get(record, "caller", "line")
        is_int32 = type(caller_line) is int and -(2**31) <= caller_line < 2**31
        string_fields = (typed(get(record, *path)) for path in paths)
        yield file, line_no, logged_at, match[2], *string_fields, (
            caller_line if is_int32 else None
        )


@returns(
    """application string, stage string, n_completed bigint, n_failed bigint, n_open bigint,
    total_ms bigint, max_ms bigint"""
)
def log_stage_durations(world):
    transitions, stage_runs = [], []
    for file, _, logged_at, _, message, application, event_id, *_ in log_parse(world):
        match = re.fullmatch("([^ ]+) (started|completed|failed)", message or "")
        if match and event_id is not None:
            stage, status = match.groups()
            transitions.append(
                (
                    (file, event_id, stage),
                    status,
                    logged_at,
                    application or "DEFAULT-DOMAIN",
                )
            )
    for (_, _, stage), group in group_by(transitions, lambda transition: transition[0]):
        for (_, status, logged_at, application), next_transition in zip(
            group, group[1:] + [None]
        ):
            if status == "started":
                _, end_status, ended_at, _ = next_transition or (
                    None,
                    "started",
                    logged_at,
                    None,
                )
                stage_runs.append(
                    (
                        application,
                        stage,
                        end_status,
                        (ended_at - logged_at) // MILLISECOND,
                    )
                )
    for key, group in group_by(stage_runs, lambda run: run[:2]):
        counts = Counter(run[2] for run in group)
        durations = [run[3] for run in group if run[2] == "completed"]
        duration_stats = (sum(durations), max(durations)) if durations else (None, None)
        yield *key, counts["completed"], counts["failed"], counts[
            "started"
        ], *duration_stats


@returns(
    "domain_nm string, traffic_day string, n_events bigint",
    unchecked="approx_event_ids bigint, approx_funds bigint",
)
def approx_distinct_traffic(world):
    group_keys = [
        (msg.domain, day)
        for msg in world.events()
        for day in (str(msg.received_at.date()), "ALL")
    ]
    return [(*key, n_events) for key, n_events in Counter(group_keys).items()]


@returns("event_id string, n_events bigint", unchecked="maybe_finished boolean")
def approx_duplicate_screen(world):
    return Counter(msg.event_id for msg in world.events()).items()


@returns("evnt_id string, n_live bigint, n_archived bigint, finished_at timestamp_ntz")
def audit_archive(world, cutoff=datetime(2024, 3, 1)):
    rows = world.table("audit_history")
    for position, message_rows in group_by(rows, position_of):
        has_terminal_status = any(row["stat"] != STARTED for row in message_rows)
        is_archivable = has_terminal_status and all(
            row["audit_ts"] < cutoff for row in message_rows
        )
        for row in message_rows:
            row["moves"] = is_archivable if position else row["audit_ts"] < cutoff
            row["known_as"] = "-99" if row["evnt_id"] is None else row["evnt_id"]
    for event_id, event_rows in group_by(rows, lambda row: row["known_as"]):
        rows_with_id = (row for row in event_rows if row["evnt_id"] is not None)
        finish_times = [
            row["audit_ts"] for row in rows_with_id if row["stat"] == FINISHED
        ]
        n_archived = sum(row["moves"] for row in event_rows)
        yield event_id, len(event_rows) - n_archived, n_archived, min(
            finish_times, default=None
        )
