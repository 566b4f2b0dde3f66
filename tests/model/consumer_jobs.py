"""Reference implementations of the consumer, load and streaming jobs that depend on message order."""

from collections import Counter
from datetime import datetime, timedelta
from itertools import count

import pyarrow.parquet as pq

from tests.model.event_jobs import (
    SHARE_CLASSES,
    PRICES,
    event_log,
    read,
    share_class,
    iter_nodes,
)
from tests.model.results import DECIMAL, MESSAGE_POSITION_SCHEMA, group_by, returns
from tests.model.values import BAD, get, text
from tests.model.world import STORED_KEYS, Tables, World

MILLISECOND = timedelta(milliseconds=1)

RESULT_TEXTS = {
    "STARTED": "In Progress",
    "PUBLISHED": "Successfully Finished",
    "SUSPENSE": "RI Validation Fail",
    "BAD_JSON": "JSON event processing has been denied due to incorrect JSON format."
    "Please check the Log file",
    "NO_EVENT_ID": "JSON message can not process without EVENT ID-eventId TAG.",
    "NO_PAYLOAD_OR_DOMAIN": "JSON message can not proceess without PAYLOAD-payload and "
    "DOMAIN_NAME-domainName TAG.",
    "ETORECMISSING": "eventType or eventClass Not found - {}",
    "DUP": "Duplicate Event ID - {}",
    "EXCLUSION": "Exclusion - Validation Fail",
    "OOFORDR": "Out of Order - Validation Fail",
    "DB_INSERT_ERR": "Data Insertion Fail. Please check the Log file",
    "KAFKA_ERR": "Not Finished - Kafka Server down. Please check the Log file",
}
OUTCOMES_SCHEMA = f"{MESSAGE_POSITION_SCHEMA}, event_id string, domain_nm string, outcome string, row_count bigint"


def outcomes(run):
    return [
        (*r.m.position, r.m.event_id, r.m.domain, r.outcome, r.row_count)
        for r in run.results
    ]


def filter_by_outcome(world, *names):
    return [result for result in world.consumed.results if result.outcome in names]


def get_documented_results(world, run=None):
    error_outcomes = (
        "ETORECMISSING DUP EXCLUSION OOFORDR DB_INSERT_ERR KAFKA_ERR".split()
    )
    for result in (run or world.consumed).results:
        domain_in_catalog = any(
            domain == result.m.domain for domain, _ in world.catalog
        )
        if domain_in_catalog and result.outcome in error_outcomes:
            entries = world.catalog.get((result.m.domain, result.outcome), [("", "")])
            yield result.m, result.outcome, *entries[-1]


@returns(OUTCOMES_SCHEMA)
def consume_events(world):
    return outcomes(world.consumed)


@returns(
    f"""{MESSAGE_POSITION_SCHEMA}, event_id string, outcome string, field_id string, ri_table string,
    ri_value string"""
)
def strict_reference_preview(world):
    for r in world.consume(
        world.messages, check=world.mapping.smallest_failure
    ).results:
        yield *r.m.position, r.m.event_id, r.outcome, *(r.failure or [None] * 3)


@returns(OUTCOMES_SCHEMA)
def suspense_replay(world):
    return outcomes(world.consume(world.parked))


@returns(
    f"{MESSAGE_POSITION_SCHEMA}, was_started boolean, event_id string, outcome string, row_count bigint"
)
def resume_after_stop(world):
    started = {row.position for row in world.audit if row.stat == "Process Started"}
    completed = {row.position for row in world.audit if row.stat != "Process Started"}
    for r in world.consume(
        [m for m in world.messages if m.position not in completed]
    ).results:
        yield *r.m.position, r.m.position in started, r.m.event_id, r.outcome, r.row_count


@returns(
    f"""ub_fd_id string, fd_nm string, base_ccy string, mgr_party_id string, launch_dt date,
    open_ind string, tot_assets {DECIMAL}, objective_txt string, bn_event_id string,
    is_new boolean""",
    unchecked="domicile_key bigint",
)
def loaded_fund_master(world):
    columns = "ub_fd_id fd_nm base_ccy mgr_party_id launch_dt open_ind tot_assets objective_txt"
    for row in world.consumed.tables.rows["fund_master"]:
        yield *map(row.get, columns.split()), row.get("bn_event_id"), "message" in row


@returns(
    f"{MESSAGE_POSITION_SCHEMA}, event_id string, event_timestamp string, member_names array<string>",
    unchecked="notice string",
)
def published_events(world):
    for r in filter_by_outcome(world, "PUBLISHED"):
        yield *r.m.position, r.m.event_id, str(r.m.time), sorted(
            r.m.event.keys() - {"payload"}
        )


@returns(
    f"""{MESSAGE_POSITION_SCHEMA}, event_id string, failed_spec_id string, ri_table string, ri_value string,
    msg_value string"""
)
def suspense_events(world):
    for r in filter_by_outcome(world, "SUSPENSE"):
        yield *r.m.position, r.m.event_id, *r.failure, r.m.value


@returns(
    f"""{MESSAGE_POSITION_SCHEMA}, event_id string, error_type string, error_code string, error_description string,
    domain_name string, event_type string, event_class string, created_at string,
    source_event_id string, source_publisher_id string""",
    unchecked="document string",
)
def error_documents(world):
    header_paths = (
        """domainName eventType eventClass eventTimestamp eventHeader.sourceEventId
        eventHeader.publisherId""".split()
    )
    for m, *error in get_documented_results(world):
        header = (text(get(m.event, *path.split("."))) for path in header_paths)
        yield *m.position, m.event_id, *error, *header


@returns(
    f"""domain_nm string, {MESSAGE_POSITION_SCHEMA}, event_id string, error_type string, error_code string,
    n_errors bigint""",
    unchecked="document string",
)
def latest_error_per_domain(world):
    for domain, errors in group_by(
        get_documented_results(world), lambda error: error[0].domain
    ):
        m, outcome, code, _ = errors[-1]
        yield domain, *m.position, m.event_id, outcome, code, len(errors)


@returns(
    """partition_nm string, offset_nm string, stat string, evnt_id string, job_id string,
    topic_nm string, domain_nm string, rslt string, rec_pros bigint""",
    unchecked="audit_ts timestamp_ntz",
)
def audit_trail(world):
    for r in world.consumed.results:
        m = r.m
        domain = "DEFAULT-DOMAIN" if r.m.refusal else r.m.domain
        event_id = "-99" if m.event_id is None else m.event_id
        common_fields = (event_id, f"PreProcessor_{domain}", m.row["topic_nm"], domain)
        if not m.refusal:
            yield *map(
                str, m.position
            ), "Process Started", *common_fields, "In Progress", 0
        if r.outcome != "DB_INSERT_ERR" or m.load_status == "BAD_NUMBER":
            status = (
                "Process Finished" if r.outcome == "PUBLISHED" else "Process Rejected"
            )
            result_text = RESULT_TEXTS[r.outcome].format(event_id)
            yield *map(
                str, m.position
            ), status, *common_fields, result_text, r.row_count


@returns("output_name string, domain_nm string, n_rows bigint")
def consume_events_stream(world):
    counts = Counter(("audit", row[6]) for row in audit_trail(world))
    counts.update(("exception", m.domain) for m, *_ in get_documented_results(world))
    for result in filter_by_outcome(world, "PUBLISHED", "SUSPENSE"):
        counts[result.outcome.lower(), result.m.domain] += 1
    for table, rows in world.consumed.tables.rows.items():
        counts.update(
            (f"table:{table}", row["message"].domain)
            for row in rows
            if "message" in row
        )
    return [(*key, n_rows) for key, n_rows in counts.items()]


@returns(
    f"""{MESSAGE_POSITION_SCHEMA}, step_no int, log_level string, log_message string, application string,
    event_id string""",
    unchecked="log_line string",
)
def consumer_stage_log(world):
    yield from (record for record in event_log(world) if record[5] is None)
    failed_stage_by_outcome = {
        "SUSPENSE": "integrity",
        "DB_INSERT_ERR": "load",
        "KAFKA_ERR": "publish",
    }
    for m, outcome, *_ in filter(lambda r: not r.m.refusal, world.consumed.results):
        log_records = []
        for stage in ("validation", "integrity", "load", "publish"):
            log_records.append(("INFO", f"{stage} started"))
            if outcome != "PUBLISHED" and stage == failed_stage_by_outcome.get(
                outcome, "validation"
            ):
                log_records.append(("ERROR", f"{stage} failed"))
                break
            log_records.append(("INFO", f"{stage} completed"))
        if outcome == "SUSPENSE":
            log_records.append(("ERROR", "RI Validation failed"))
            log_records.append(
                ("INFO", "Event is published in Suspense Topic = suspense")
            )
        if outcome == "DB_INSERT_ERR" and all(
            domain != m.domain for domain, _ in world.catalog
        ):
            log_records.append(("ERROR", "Data insertion failed"))
        if outcome in ("PUBLISHED", "KAFKA_ERR"):
            log_records.append(
                (
                    "INFO",
                    f"Audit table is inserted with status = {RESULT_TEXTS[outcome]}",
                )
            )
        for step_no, record in enumerate(log_records, 1):
            yield *m.position, step_no, *record, m.domain, m.event_id


@returns("output_name string, domain_nm string, outcome string, n_rows bigint")
def publish_outage_recovery(world):
    outages = world.table("outages")

    def resolve_sink(output, m):
        is_rejected = any(
            outage["output_name"] == output
            and outage["down_from"]
            <= m.received_at
            < (outage["down_until"] or datetime.max)
            and (
                outage["over_bytes"] is None
                or len(m.value.encode()) > outage["over_bytes"]
            )
            for outage in outages
        )
        return f"unsent_{output}" if is_rejected else output

    run = world.consume(
        world.messages, lambda m: resolve_sink("published", m) == "published"
    )
    errors = get_documented_results(world, run)
    counts = Counter(
        (resolve_sink("exception", m), m.domain, outcome) for m, outcome, *_ in errors
    )
    for m, outcome, *_ in run.results:
        n_audit_rows = (not m.refusal) + (
            outcome != "DB_INSERT_ERR" or m.load_status == "BAD_NUMBER"
        )
        if outcome in ("PUBLISHED", "SUSPENSE"):
            counts[resolve_sink(outcome.lower(), m), m.domain, outcome] += 1
            n_audit_rows += resolve_sink(outcome.lower(), m) == "unsent_suspense"
        counts[
            "audit", "DEFAULT-DOMAIN" if m.refusal else m.domain, outcome
        ] += n_audit_rows
    for table, rows in run.tables.rows.items():
        loaded = (row["message"] for row in rows if "message" in row)
        counts.update((f"table:{table}", m.domain, "PUBLISHED") for m in loaded)
    return [(*key, n_rows) for key, n_rows in counts.items()]


def get_mapped_columns(world):
    specs = (s for s in world.mapping.specs if s.path is not None and s.columns)
    return {
        table: {column.column_name for spec in table_specs for column in spec.columns}
        - {None}
        for table, table_specs in group_by(specs, lambda spec: spec.table_name)
        if table != "DUMMY"
    }


@returns(
    """table_name string, is_new boolean, added_columns array<string>, n_before bigint,
    n_after bigint"""
)
def mapping_change_restart(world):
    updated_world = World(world.folder, "event_map_next")
    times = [m.received_at for m in world.messages]
    restart_index = sum(time <= times[0] + (times[-1] - times[0]) / 2 for time in times)
    run = world.consume(world.messages[:restart_index])
    n_before = {table: len(rows) for table, rows in run.tables.rows.items()}
    rows_after = updated_world.consume(
        updated_world.messages[restart_index:], after=run
    ).tables.rows
    old_columns = get_mapped_columns(world)
    new_columns = get_mapped_columns(updated_world)
    for table in old_columns.keys() | new_columns.keys():
        if table in STORED_KEYS:
            stored_columns = pq.read_schema(f"{world.folder}/{table}.parquet").names
            old_columns.setdefault(table, set()).update(stored_columns)
        added_columns = sorted(
            new_columns.get(table, set()) - old_columns.get(table, set())
        )
        yield table, table not in old_columns, added_columns, n_before.get(
            table, 0
        ), len(rows_after[table])


def load_all(world):
    tables = Tables(world)
    for m in world.events():
        tables.load(m)
    return tables


@returns(
    """table_name string, n_offered bigint, n_inserted bigint, n_ignored bigint, n_events bigint,
    n_after bigint"""
)
def load_targets(world):
    tables = load_all(world)
    candidate_counts = Counter(
        candidate.spec.table_name for m in world.events() for candidate in m.offers
    )
    for table, n_candidates in candidate_counts.items():
        inserted = [row["message"] for row in tables.rows[table] if "message" in row]
        n_after = len(tables.rows[table])
        yield table, n_candidates, len(inserted), n_candidates - len(inserted), len(
            set(inserted)
        ), n_after


def replay_until_stable(world):
    tables, release_rounds = Tables(world), {}
    for round_no in count(1):
        pending = [m for m in world.parked if not m.refusal and m not in release_rounds]
        released = [m for m in pending if not world.mapping.first_failure(m, tables)]
        if not released:
            return tables, release_rounds
        for m in released:
            release_rounds[m] = round_no
            tables.load(m)


@returns(
    f"{MESSAGE_POSITION_SCHEMA}, event_id string, released_round int, loaded boolean"
)
def suspense_replay_until_stable(world):
    _, release_rounds = replay_until_stable(world)
    for m in filter(lambda m: not m.refusal, world.parked):
        yield *m.position, m.event_id, release_rounds.get(
            m
        ), m in release_rounds and m.load_status == "OK"


@returns("""ri_table string, ri_value string, n_messages bigint, n_event_ids bigint,
    parked_since timestamp_ntz, blocker_rank bigint""")
def suspense_missing_keys(world):
    def get_missing_key(m):
        failure = not m.refusal and world.mapping.first_failure(m, world.stored)
        return failure and (failure[1], str(failure[2]))

    rows = [
        (
            *key,
            len(messages),
            len({m.event_id for m in messages}),
            messages[0].received_at,
        )
        for key, messages in group_by(
            filter(get_missing_key, world.parked), get_missing_key
        )
    ]
    for row in rows:
        yield *row, 1 + sum(other[0] == row[0] and other[3] > row[3] for other in rows)


@returns(
    f"""class_id string, ub_fd_id string, class_nm string, class_ccy string, hedged_ind string,
    min_invest {DECIMAL}, incept_dt date, bn_event_id string, is_new boolean"""
)
def insert_ignore_duplicates(world):
    columns = """class_id ub_fd_id class_nm class_ccy hedged_ind min_invest incept_dt
        bn_event_id""".split()
    merged = {
        row["class_id"]: (*map(row.get, columns), False)
        for row in world.table("share_class")
    }
    for m, node, _ in iter_nodes(world, *SHARE_CLASSES):
        class_id, *values = share_class(node)
        if class_id is not None and BAD not in values:
            fund = read(node.parent, "uBERFundId")
            merged.setdefault(class_id, (class_id, *fund, *values, m.event_id, True))
    return merged.values()


@returns(
    "class_id string, column_name string, n_conflicts bigint, n_values bigint, last_event_id string"
)
def ignored_insert_conflicts(world):
    stored = {row["class_id"]: row for row in world.table("share_class")}
    conflicts = []
    for m, node, _ in iter_nodes(world, *SHARE_CLASSES):
        class_id, *values = share_class(node)
        for column, value in zip(
            ("class_nm", "class_ccy", "hedged_ind", "min_invest"), values
        ):
            if class_id in stored and value not in (
                None,
                BAD,
                stored[class_id][column],
            ):
                conflicts.append((class_id, column, value, m.event_id))
    for key, group in group_by(conflicts, lambda conflict: conflict[:2]):
        yield *key, len(group), len({conflict[2] for conflict in group}), group[-1][3]


@returns(
    f"""ub_fd_id string, fd_nm string, open_ind string, tot_assets {DECIMAL}, bn_event_id string,
    merge_action string"""
)
def fund_upsert_latest(world):
    columns = ("fd_nm", "open_ind", "tot_assets", "bn_event_id")
    stored = {
        row["ub_fd_id"]: (*map(row.get, columns), "KEPT")
        for row in world.table("fund_master")
    }
    merged = dict(stored)
    valid_events = [m for m in world.events("FUND") if m.time and m.fund_id]
    for m in sorted(valid_events, key=lambda m: m.time):
        values = read(
            m.event["payload"], "fundName", "isOpen:CHAR", "totalAssets:NUMBER"
        )
        if BAD not in values:
            action = "UPDATED" if m.fund_id in stored else "INSERTED"
            merged[m.fund_id] = (*values, m.event_id, action)
    return [(fund_id, *row) for fund_id, row in merged.items()]


@returns(
    f"ub_fd_id string, bn_event_id string, risk_band {DECIMAL}, filled_from string"
)
def column_backfill(world):
    bands = [
        (m, *read(m.event["payload"], "riskBand:NUMBER")) for m in world.events("FUND")
    ]
    latest = {
        m.fund_id: (band, m.event_id) for m, band in bands if band not in (None, BAD)
    }
    for row in world.table("fund_master"):
        yield row["ub_fd_id"], row["bn_event_id"], *latest.get(
            row["ub_fd_id"], (None, None)
        )


@returns(
    """msg_partition int, n_messages bigint, n_null_values bigint, value_bytes bigint,
    first_offset bigint, commit_offset bigint"""
)
def source_events(world):
    for partition, messages in group_by(world.messages, lambda m: m.position[0]):
        values, offsets = [m.value for m in messages], [m.position[1] for m in messages]
        value_bytes = sum(len(value.encode()) for value in values if value)
        yield partition, len(messages), values.count(None), value_bytes, min(
            offsets
        ), max(offsets) + 1


@returns(
    f"event_id string, {MESSAGE_POSITION_SCHEMA}, domain_nm string, received_at timestamp_ntz"
)
def stream_dedupe(world):
    for event_id, (first, *_) in group_by(world.events(), lambda m: m.event_id):
        if event_id not in world.finished:
            yield event_id, *first.position, first.domain, first.received_at


@returns("""fund_id string, n_events bigint, n_adds bigint, n_behind bigint,
    last_event_time timestamp_ntz, last_event_type string""")
def stream_fund_registry(world):
    valid_events = [m for m in world.events("FUND") if m.fund_id and m.time]
    for fund_id, events in group_by(valid_events, lambda m: m.fund_id):
        latest, n_out_of_order = events[0], 0
        for m in events:
            n_out_of_order += m.time < latest.time
            latest = latest if m.time < latest.time else m
        n_adds = sum(m.event_type == "FUND_ADD" for m in events)
        yield fund_id, len(
            events
        ), n_adds, n_out_of_order, latest.time, latest.event_type


@returns(
    "hour_start timestamp_ntz, domain_nm string, verdict string, n_messages bigint"
)
def stream_hourly_rejects(world):
    def get_group_key(m):
        hour = m.received_at.replace(minute=0, second=0, microsecond=0)
        return (
            hour,
            "DEFAULT-DOMAIN" if m.refusal else m.domain,
            m.refusal or world.verdict(m),
        )

    return [
        (*key, len(messages))
        for key, messages in group_by(world.messages, get_group_key)
    ]


@returns(
    "event_day date, domain_nm string, n_on_time bigint, n_late bigint, max_delay_ms bigint"
)
def stream_late_events(world):
    timestamped_events = [m for m in world.events() if m.time]
    for key, events in group_by(
        timestamped_events, lambda m: (m.time.date(), m.domain)
    ):
        delays = [(m.received_at - m.time) // MILLISECOND for m in events]
        n_late = sum(delay > 3_600_000 for delay in delays)
        yield *key, len(delays) - n_late, n_late, max(delays)


@returns(f"""class_id string, valued_dt date, nav_amt {DECIMAL}, event_id string,
    event_time timestamp_ntz, n_offers bigint""")
def stream_price_upsert(world):
    updates = []
    for m, node, _ in iter_nodes(world, *PRICES):
        class_id, nav = read(node.value, "classId", "nav:NUMBER")
        update = (
            class_id,
            *read(node.parent, "valuedAt:DATE"),
            nav,
            m.event_id,
            m.time,
        )
        if None not in update and BAD not in update:
            updates.append(update)
    for _, group in group_by(
        sorted(updates, key=lambda update: update[4]), lambda update: update[:2]
    ):
        yield *group[-1], len(group)


@returns(
    f"{MESSAGE_POSITION_SCHEMA}, fund_id string, hold_status string, wait_ms bigint"
)
def stream_suspense_release(world):
    parents = {m.fund_id: m for m in reversed(world.events("FUND"))}
    for m in world.events("PRICE") + world.events("HOLDING"):
        if m.fund_id is None or world.stored.holds(
            "fund_master", "ub_fd_id", m.fund_id
        ):
            continue
        parent = parents.get(m.fund_id)
        if parent and (parent.received_at, parent.position) < (
            m.received_at,
            m.position,
        ):
            yield *m.position, m.fund_id, "READY", 0
        elif parent and (wait := parent.received_at - m.received_at) <= timedelta(
            hours=24
        ):
            yield *m.position, m.fund_id, "RELEASED", wait // MILLISECOND
        else:
            yield *m.position, m.fund_id, "UNRESOLVED", None
