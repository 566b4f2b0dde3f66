"""Reference implementations of the jobs that process each event independently."""

from collections import Counter
from datetime import date, datetime, time
from decimal import Decimal

from tests.model.mapping import LOAD_TIME, trim_to_none, items
from tests.model.results import (
    DECIMAL,
    NODE_POSITION_SCHEMA,
    MESSAGE_POSITION_SCHEMA,
    group_by,
    returns,
)
from tests.model.values import (
    BAD,
    MISSING,
    as_list,
    get,
    kind,
    nodes,
    text,
    get_transferred_value,
    typed,
)
from tests.model.world import STORED_KEYS

SHARE_CLASSES = ("FUND", "payload|ShareClasses")
FEES = ("FUND", "payload|ShareClasses|Fees")
PRICES = ("PRICE", "payload|Prices")
POSITIONS = ("HOLDING", "payload|Portfolios|Positions")


def iter_nodes(world, domain, path):
    for msg in world.events(domain):
        for node in nodes(msg.event, items(path)):
            yield msg, node, (*msg.position, node.pos)


def read(obj, *fields):
    """Extract and cast JSON fields, each specified as `name` or `name:TYPE`."""
    return [
        typed(get(obj, name), *type_args)
        for name, *type_args in (field.split(":") for field in fields)
    ]


def drop_invalid_rows(rows):
    return [row for row in rows if BAD not in row]


def with_status(*values):
    if BAD in values:
        return "BAD", *[None] * len(values)
    return "EMPTY" if None in values else "OK", *values


def share_class(node):
    fields = "classId className currency isHedged:CHAR minInvestment:NUMBER inceptionDate:DATE"
    return read(node.value, *fields.split())


def get_fee_key_parts(node):
    ancestor_ids = (
        node.enclosing("payload").get("uBERFundId"),
        node.parent.get("classId"),
    )
    return tuple(
        map(text, (*ancestor_ids, get(node.value, "feeType"), get(node.value, "basis")))
    )


def joined(parts):
    return "-".join(part for part in parts if part is not None)


@returns(
    f"{MESSAGE_POSITION_SCHEMA}, decode_status string, json_kind string, n_keys int"
)
def json_decode(world):
    for msg in world.messages:
        if msg.event is not MISSING:
            n_keys = len(msg.event) if isinstance(msg.event, dict) else None
            yield *msg.position, "OK", kind(msg.event), n_keys
        elif msg.value is None:
            yield *msg.position, "NO_VALUE", None, None
        else:
            yield *msg.position, (
                "MALFORMED" if msg.value.isascii() else "NON_ASCII"
            ), None, None


@returns(f"{MESSAGE_POSITION_SCHEMA}, gate string, event_id string, domain_nm string")
def envelope_gate(world):
    for msg in world.messages:
        status = msg.refusal or ("OK" if msg.has_header else "ETORECMISSING")
        yield *msg.position, status, msg.event_id, msg.domain


@returns(
    f"""{MESSAGE_POSITION_SCHEMA}, event_id string, domain_nm string, event_type string, event_class string,
    event_time timestamp_ntz, source_event_id string, publisher_id string, fund_id string"""
)
def envelope_project(world):
    for msg in world.events():
        type_and_class = [
            value and value.upper() for value in (msg.event_type, msg.event_class)
        ]
        source_id = text(get(msg.event, "eventHeader", "sourceEventId"))
        yield *msg.position, msg.event_id, msg.domain, *type_and_class, msg.time, source_id, msg.publisher_id, msg.fund_id


@returns(f"{MESSAGE_POSITION_SCHEMA}, is_valid boolean, time_text string")
def epoch_ms_to_text(world):
    return [
        (*msg.position, msg.time is not None, msg.time and str(msg.time))
        for msg in world.events()
    ]


@returns(
    "domain_nm string, n_events bigint, n_specs bigint, n_targets bigint, n_catalog_rows bigint"
)
def domain_filter(world):
    active_rows = [
        row for row in world.table("event_exception") if row["is_active"] == "Y"
    ]
    catalog_counts = Counter(
        name.upper()
        for row in active_rows
        if (name := trim_to_none(row["domain_name"]))
    )
    for domain, events in group_by(world.events(), lambda msg: msg.domain):
        tables = [
            spec.table_name for spec in world.mapping.specs if spec.domain == domain
        ]
        yield domain, len(events), len(tables), len(
            set(tables) - {None, "DUMMY"}
        ), catalog_counts[domain]


@returns(
    f"{MESSAGE_POSITION_SCHEMA}, event_id string, domain_nm string, verdict string"
)
def validation_verdict(world):
    return [
        (*msg.position, msg.event_id, msg.domain, world.verdict(msg))
        for msg in world.events()
    ]


@returns(
    f"{MESSAGE_POSITION_SCHEMA}, event_id string, is_duplicate boolean, first_finished_at timestamp_ntz"
)
def duplicate_check(world):
    finished_rows = [row for row in world.audit if row.stat == "Process Finished"]
    by_id = group_by(finished_rows, lambda row: row.evnt_id)
    first_finished_at = {
        event_id: min(row.audit_ts for row in rows) for event_id, rows in by_id
    }
    for msg in world.events():
        yield *msg.position, msg.event_id, msg.event_id in first_finished_at, first_finished_at.get(
            msg.event_id
        )


@returns(
    f"""{MESSAGE_POSITION_SCHEMA}, event_id string, arrival_no bigint, first_partition int, first_offset bigint,
    repeat_kind string"""
)
def duplicate_in_batch(world):
    for event_id, (first, *duplicates) in group_by(
        world.events(), lambda msg: msg.event_id
    ):
        yield *first.position, event_id, 1, *first.position, "FIRST"
        for arrival_no, msg in enumerate(duplicates, 2):
            duplicate_kind = "SAME" if msg.value == first.value else "CHANGED"
            yield *msg.position, event_id, arrival_no, *first.position, duplicate_kind


@returns(
    f"{MESSAGE_POSITION_SCHEMA}, domain_nm string, event_class string, event_type string, excluded boolean"
)
def exclusion_check(world):
    for msg in filter(lambda msg: msg.has_header, world.events()):
        exclusion_key = (msg.domain, msg.event_class.upper(), msg.event_type.upper())
        yield *msg.position, *exclusion_key, world.is_excluded(msg)


@returns(
    f"{MESSAGE_POSITION_SCHEMA}, event_id string, fund_id string, order_status string"
)
def out_of_order_check(world):
    status_by_fund = {
        row["ub_fd_id"]: "STORED" for row in world.table("fund_master")
    } | {None: "NO_ID"}
    for msg in world.events():
        if msg.event_type == "FUND_ADD":
            yield *msg.position, msg.event_id, msg.fund_id, status_by_fund.get(
                msg.fund_id, "IN_ORDER"
            )
        if msg.domain == "FUND":
            status_by_fund.setdefault(msg.fund_id, "SEEN_EARLIER")


@returns(
    f"""{MESSAGE_POSITION_SCHEMA}, event_id string, passed boolean, failed_spec_id string, ri_table string,
    ri_value string"""
)
def ri_check(world):
    for msg in world.events():
        failure = world.mapping.first_failure(msg, world.stored)
        yield *msg.position, msg.event_id, not failure, *(failure or [None] * 3)


@returns(
    f"""{MESSAGE_POSITION_SCHEMA}, spec_id string, field_id string, node_pos string, ri_table string,
    ri_column string, ri_value string"""
)
def ri_check_all_nodes(world):
    for msg in world.events():
        for failure in world.mapping.all_failures(msg, world.stored):
            yield *msg.position, *failure


@returns(
    """table_name string, row_key string, column_name string, ri_table string, ri_column string,
    ri_value string"""
)
def dangling_references(world):
    rules = {
        (spec.table_name, column.column_name, *referenced)
        for spec in world.mapping.specs
        if spec.path is not None and spec.table_name in STORED_KEYS
        for column, *referenced in world.mapping.rules(spec, every=True)
    }
    for table, column, *referenced in rules:
        for row in world.table(table):
            if row.get(column) is not None and not world.stored.holds(
                *referenced, row[column]
            ):
                yield table, row[STORED_KEYS[table]], column, *referenced, row[column]


@returns(
    f"""{MESSAGE_POSITION_SCHEMA}, step_no int, log_level string, log_message string, application string,
    event_id string""",
    unchecked="log_record string",
)
def event_log(world):
    rejection_messages = {
        "BAD_JSON": "Event processing is denied due to incorrect JSON format",
        "NO_EVENT_ID": "JSON message cannot be processed without EVENT ID",
        "NO_PAYLOAD_OR_DOMAIN": "JSON message cannot be processed without PAYLOAD and DOMAIN_NAME",
    }
    for msg in world.messages:
        if msg.refusal:
            yield *msg.position, 1, "ERROR", rejection_messages[
                msg.refusal
            ], None, msg.event_id
            continue
        flag = "T|None" if world.verdict(msg) == "OK" else f"F|{world.verdict(msg)}"
        completion_message = f"Validation is completed with ValidationFlag = {flag}"
        yield *msg.position, 1, "INFO", "Validation is started", msg.domain, msg.event_id
        yield *msg.position, 2, "INFO", completion_message, msg.domain, msg.event_id
        if flag != "T|None":
            yield *msg.position, 3, "ERROR", "Validation Failed", msg.domain, msg.event_id


@returns("""publisher_id string, n_events bigint, n_invalid bigint, n_ri_failed bigint,
    n_unloadable bigint, n_bad_time bigint, clean_share double""")
def publisher_scorecard(world):
    def get_failure_flags(msg):
        ri_failure = world.mapping.first_failure(msg, world.stored)
        return (
            world.verdict(msg) != "OK",
            bool(ri_failure),
            msg.load_status != "OK",
            msg.time is None,
        )

    for publisher, events in group_by(
        world.events(), lambda msg: msg.publisher_id or "None"
    ):
        failure_flags = list(map(get_failure_flags, events))
        pass_rate = sum(not any(flags) for flags in failure_flags) / len(failure_flags)
        yield publisher, len(failure_flags), *map(sum, zip(*failure_flags)), pass_rate


@returns(f"{NODE_POSITION_SCHEMA}, fund_name string, objective string")
def coerce_text(world):
    for _, node, position in iter_nodes(world, "FUND", "payload"):
        yield *position, *read(node.value, "fundName", "objective:CLOB")


@returns(f"{NODE_POSITION_SCHEMA}, raw_text string, final_ind string")
def coerce_flag(world):
    for _, node, position in iter_nodes(world, *PRICES):
        yield *position, text(get(node.value, "isFinal")), *read(
            node.value, "isFinal:CHAR"
        )


@returns(f"{NODE_POSITION_SCHEMA}, value_status string, market_val {DECIMAL}")
def coerce_number(world):
    for _, node, position in iter_nodes(world, *POSITIONS):
        yield *position, *with_status(*read(node.value, "marketValue:NUMBER"))


@returns(
    f"{NODE_POSITION_SCHEMA}, value_status string, valued_dt date, valued_ts timestamp_ntz"
)
def coerce_date_time(world):
    for _, node, position in iter_nodes(world, "PRICE", "payload"):
        yield *position, *with_status(
            *read(node.value, "valuedAt:DATE", "valuedAt:TIMESTAMP")
        )


@returns(
    f"""{MESSAGE_POSITION_SCHEMA}, evnt_id string, evnt_type string, evnt_class string, domain_name string,
    bus_dt date, schema_ver {DECIMAL}"""
)
def shred_master(world):
    fields = (
        "eventId eventType eventClass domainName businessDate:DATE schemaVersion:NUMBER"
    )
    return drop_invalid_rows(
        (*msg.position, *read(msg.event, *fields.split())) for msg in world.events()
    )


@returns(
    f"""{NODE_POSITION_SCHEMA}, event_id string, entity_id string, country_cd string, regulator_nm string,
    registered_dt date"""
)
def shred_object(world):
    fields = ("countryCode", "regulator", "registeredOn:DATE")
    return drop_invalid_rows(
        (*position, msg.event_id, "NA", *read(node.value, *fields))
        for msg, node, position in iter_nodes(world, "FUND", "payload|Domicile")
    )


@returns(
    f"""{NODE_POSITION_SCHEMA}, event_id string, class_id string, class_nm string, class_ccy string,
    hedged_ind string, min_invest {DECIMAL}, incept_dt date"""
)
def shred_child_rows(world):
    classes = iter_nodes(world, *SHARE_CLASSES)
    return drop_invalid_rows(
        (*position, msg.event_id, *share_class(node)) for msg, node, position in classes
    )


@returns(
    f"""{NODE_POSITION_SCHEMA}, class_id string, fee_type string, tier_no {DECIMAL}, up_to {DECIMAL},
    tier_rate {DECIMAL}"""
)
def shred_nested_lists(world):
    return drop_invalid_rows(
        (
            *position,
            *read(node.enclosing("ShareClasses"), "classId"),
            *read(node.parent, "feeType"),
            *read(node.value, "tierNo:NUMBER", "upTo:NUMBER", "rate:NUMBER"),
        )
        for _, node, position in iter_nodes(
            world, "FUND", "payload|ShareClasses|Fees|Tiers"
        )
    )


@returns(
    f"{MESSAGE_POSITION_SCHEMA}, item_no int, event_id string, entity_id string, tag string"
)
def shred_scalar_list(world):
    for msg in world.events("FUND"):
        for item_no, tag in enumerate(as_list(get(msg.event, "payload", "tags"))):
            if isinstance(tag, (str, int, float)):
                yield *msg.position, item_no, msg.event_id, "NA", text(tag)


@returns(
    f"{NODE_POSITION_SCHEMA}, class_id string, nav_amt {DECIMAL}, ub_fd_id string, valued_ts timestamp_ntz"
)
def parent_attribute(world):
    return drop_invalid_rows(
        (
            *position,
            *read(node.value, "classId", "nav:NUMBER"),
            *read(node.parent, "uBERFundId", "valuedAt:TIMESTAMP"),
        )
        for _, node, position in iter_nodes(world, *PRICES)
    )


@returns(
    f"{NODE_POSITION_SCHEMA}, ub_fd_id string, as_of_dt date, portfolio_cd string, sec_id string, qty {DECIMAL}"
)
def ancestor_keys(world):
    return drop_invalid_rows(
        (
            *position,
            *read(node.enclosing("payload"), "uBERFundId", "asOfDate:DATE"),
            *read(node.parent, "portfolioCode"),
            *read(node.value, "securityId", "quantity:NUMBER"),
        )
        for _, node, position in iter_nodes(world, *POSITIONS)
    )


@returns(
    f"{NODE_POSITION_SCHEMA}, sec_id string, account_no string, custodian_text string",
    unchecked="custodian_key bigint",
)
def entity_transfer(world):
    accounts_path = ["payload", "Custody", "Accounts"]
    for msg, node, position in iter_nodes(world, *POSITIONS):
        account, party = (
            get_transferred_value(msg.event, accounts_path, name)
            for name in ("accountNo", "partyId")
        )
        yield *position, *read(node.value, "securityId"), typed(account), text(party)


@returns(
    f"{NODE_POSITION_SCHEMA}, agency_nm string, grade_cd string, rated_dt date, bn_event_id string",
    unchecked="ld_dt_tm timestamp_ntz",
)
def drop_all_null_rows(world):
    for msg, node, position in iter_nodes(world, "FUND", "payload|Ratings"):
        values = read(node.value, "agency", "grade", "ratedOn:DATE")
        if BAD not in values and values != [None] * 3:
            yield *position, *values, msg.event_id


@returns(f"{NODE_POSITION_SCHEMA}, key_text string", unchecked="fee_key bigint")
def surrogate_key(world):
    return [
        (*position, joined(get_fee_key_parts(node)))
        for _, node, position in iter_nodes(world, *FEES)
    ]


@returns(
    "key_text string, n_natural_keys bigint, n_nodes bigint, first_event_id string"
)
def key_text_collisions(world):
    fees = [
        (get_fee_key_parts(node), msg.event_id)
        for msg, node, _ in iter_nodes(world, *FEES)
    ]
    for key_text, group in group_by(fees, lambda fee: joined(fee[0])):
        if len(dict(group)) > 1:
            yield key_text, len(dict(group)), len(group), group[0][1]


@returns(
    f"{NODE_POSITION_SCHEMA}, class_id string, moved_key_text string",
    unchecked="dealing_key bigint",
)
def key_move_up(world):
    classes = [
        (msg, node, position, share_class(node)[0])
        for msg, node, position in iter_nodes(world, *SHARE_CLASSES)
    ]
    dealing_keys = {
        (msg, class_id): joined(
            [class_id, text(get(node.value, "Dealing", "frequency"))]
        )
        for msg, node, _, class_id in classes
        if class_id is not None and isinstance(node.value.get("Dealing"), dict)
    }
    return [
        (*position, class_id, dealing_keys.get((msg, class_id)))
        for msg, _, position, class_id in classes
    ]


def get_mapped_cells(world):
    return [
        (msg, row, cell)
        for msg in world.events()
        for row in msg.rows
        for cell in row.cells
    ]


def get_cell_location(msg, row, cell):
    column = cell.column
    names = (column.field_id, column.table_name, column.column_name)
    return *msg.position, row.spec.field_id, row.node.pos, *names


CELL_LOCATION_SCHEMA = f"""{MESSAGE_POSITION_SCHEMA}, spec_id string, node_pos string, field_id string, table_name string,
    column_name string"""


@returns(
    f"{CELL_LOCATION_SCHEMA}, value_text string, value_number {DECIMAL}, value_time timestamp_ntz"
)
def shred_by_mapping(world):
    for msg, row, cell in get_mapped_cells(world):
        value = (
            datetime.combine(cell.value, time())
            if type(cell.value) is date
            else cell.value
        )
        if row.status == "OK" and value is not None and value is not LOAD_TIME:
            values = (
                value if isinstance(value, value_type) else None
                for value_type in (str, Decimal, datetime)
            )
            yield *get_cell_location(msg, row, cell), *values


@returns(f"{CELL_LOCATION_SCHEMA}, logical_datatype string, raw_text string")
def row_rejects(world):
    for msg, row, cell in get_mapped_cells(world):
        if cell.value is BAD:
            yield *get_cell_location(
                msg, row, cell
            ), cell.column.logical_datatype, text(cell.sent)


@returns(
    f"""{MESSAGE_POSITION_SCHEMA}, event_id string, load_status string, row_count bigint, n_dropped bigint,
    n_blank bigint"""
)
def rows_per_event(world):
    for msg in world.events():
        counts = Counter(row.status for row in msg.rows)
        yield *msg.position, msg.event_id, msg.load_status, len(msg.offers), counts[
            "DROPPED"
        ], counts["BLANK"]


@returns(
    """spec_id string, field_id string, table_name string, column_name string, n_rows bigint,
    n_filled bigint, n_null bigint, n_bad bigint"""
)
def mapping_coverage(world):
    state_by_value = {None: "null", BAD: "bad"}
    counts = Counter(
        (
            row.spec.field_id,
            cell.column.field_id,
            state_by_value.get(cell.value, "filled"),
        )
        for _, row, cell in get_mapped_cells(world)
    )
    for spec in world.mapping.specs:
        for column in (
            spec.columns if spec.path is not None and spec.table_name != "DUMMY" else []
        ):
            ids = (spec.field_id, column.field_id)
            state_counts = [
                counts[(*ids, state)] for state in ("filled", "null", "bad")
            ]
            yield *ids, spec.table_name, column.column_name, sum(
                state_counts
            ), *state_counts


@returns(
    "domain_nm string, json_path string, json_kind string, n_values bigint, n_events bigint"
)
def payload_profile(world):
    def iter_path_types(value, path):
        yield path, kind(value)
        for key, child in value.items() if isinstance(value, dict) else ():
            yield from iter_path_types(child, f"{path}|{key}")
        for element in value if isinstance(value, list) else ():
            yield from iter_path_types(element, f"{path}|[]")

    value_counts, event_counts = Counter(), Counter()
    for msg in world.events():
        profile_keys = [
            (msg.domain, *path_type)
            for path_type in iter_path_types(msg.event["payload"], "payload")
        ]
        value_counts.update(profile_keys)
        event_counts.update(set(profile_keys))
    return [
        (*profile_key, count, event_counts[profile_key])
        for profile_key, count in value_counts.items()
    ]


@returns(
    """domain_nm string, spec_path string, member_name string, n_nodes bigint, n_publishers bigint,
    first_seen_at timestamp_ntz"""
)
def schema_drift(world):
    specs = [spec for spec in world.mapping.specs if spec.path and spec.domain]
    for domain, path in {(spec.domain, "|".join(spec.path)) for spec in specs}:
        mapped_fields = set()
        for row in filter(lambda row: row.domain == domain, world.mapping.current):
            mapped_fields |= {row.entity_name, row.attribute_name, row.parent_column}
            mapped_fields |= {
                item.partition(".")[2] for item in items(row.key_fields) if "." in item
            }
        observed_fields = [
            (name, msg)
            for msg, node, _ in iter_nodes(world, domain, path)
            for name in node.value
        ]
        for name, occurrences in group_by(
            observed_fields, lambda occurrence: occurrence[0]
        ):
            if name not in mapped_fields:
                publishers = {msg.publisher_id for _, msg in occurrences} - {None}
                yield domain, path, name, len(occurrences), len(
                    publishers
                ), occurrences[0][1].received_at


@returns(
    "domain_nm string, node_path string, attribute_name string, mapped_type string",
    unchecked="predicted_type string",
)
def learn_attribute_types(world):
    def iter_scalar_attributes(value, path):
        for node in filter(lambda node: isinstance(node, dict), as_list(value)):
            for name, child in node.items():
                if isinstance(child, (str, int, float)):
                    yield path, name
                yield from iter_scalar_attributes(child, f"{path}|{name}")

    observed_attributes = {
        (msg.domain, *attribute)
        for msg in world.events()
        for attribute in iter_scalar_attributes(msg.event["payload"], "payload")
    }
    labels = {
        name: name for name in ("VARCHAR2", "CHAR", "NUMBER", "DATE", "TIMESTAMP")
    }
    for domain, path, name in observed_attributes:
        declared_types = [
            (column.field_id, column.logical_datatype)
            for spec in world.mapping.sound_specs(domain)
            for column in spec.columns
            if "|".join(spec.path) == path and column.attribute_name == name
        ]
        label = min(declared_types, default=(None, None))[1]
        yield domain, path, name, {**labels, "CLOB": "VARCHAR2"}.get(label)
