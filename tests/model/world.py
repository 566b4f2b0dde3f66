"""Reference model of a directory of tables and a consumer that processes messages sequentially."""

from collections import defaultdict
from functools import cached_property
from types import SimpleNamespace
from typing import NamedTuple

import pyarrow.parquet as pq

from tests.model.mapping import Mapping, trim_to_none, load_status
from tests.model.values import BAD, Key, decode, parse_epoch_millis, get, text, typed

STORED_KEYS = {
    "fund_master": "ub_fd_id",
    "share_class": "class_id",
    "party_master": "party_id",
    "security_master": "sec_id",
    "currency_codes": "ccy_cd",
}


class Message:
    def __init__(self, row, mapping):
        self.row, self._mapping = row, mapping
        self.position = (row["msg_partition"], row["msg_offset"])
        self.received_at = row["received_at"]
        self.value = row["msg_value"]
        self.event = event = decode(self.value)
        self.event_id = text(get(event, "eventId"))
        self.refusal = self.domain = None
        if not isinstance(event, dict):
            self.refusal = "BAD_JSON"
        elif "eventId" not in event:
            self.refusal = "NO_EVENT_ID"
        elif "payload" not in event or "domainName" not in event:
            self.refusal = "NO_PAYLOAD_OR_DOMAIN"
        else:
            self.domain = text(event["domainName"]).upper()
        self.event_type = text(get(event, "eventType"))
        self.event_class = text(get(event, "eventClass"))
        self.has_header = None not in (self.event_type, self.event_class)
        self.time = parse_epoch_millis(get(event, "eventTimestamp"))
        self.fund_id = typed(get(event, "payload", "uBERFundId"))
        self.publisher_id = typed(get(event, "eventHeader", "publisherId"))

    @cached_property
    def rows(self):
        return self._mapping.rows(self)

    @cached_property
    def load_status(self):
        return load_status(self.rows)

    @property
    def offers(self):
        return [
            row for row in self.rows if row.status == "OK" and self.load_status == "OK"
        ]


class Result(NamedTuple):
    m: Message
    outcome: str
    failure: tuple | None
    row_count: int


class Tables:
    """In-memory state of the stored and target tables, updated as messages are loaded."""

    def __init__(self, world):
        self.mapping = world.mapping
        self.rows = defaultdict(list)
        self._values = set()
        self._by_event = defaultdict(list)
        for table in STORED_KEYS:
            for row in world.table(table):
                self._insert(table, dict(row))

    def holds(self, table, column, value):
        return value is not None and (table, column, value) in self._values

    def _insert(self, table, row):
        self.rows[table].append(row)
        self._values.update((table, *item) for item in row.items())
        self._by_event[table, row.get("bn_event_id")].append(row)

    def feed(self, table, row):
        if not self.holds(table, STORED_KEYS[table], row[STORED_KEYS[table]]):
            self._insert(table, dict(row))

    def _unique_key(self, table):
        specs = [
            s
            for s in self.mapping.specs
            if s.table_name == table and s.path is not None
        ]
        key_columns = [
            c.column_name for s in specs for c in s.columns if c.is_key_gen == "T"
        ]
        return STORED_KEYS.get(table) or next(filter(None, key_columns), None)

    def load(self, message):
        for candidate in message.offers:
            table = candidate.spec.table_name
            row = {
                cell.column.column_name: cell.value
                for cell in reversed(candidate.cells)
            }
            key = self._unique_key(table)
            if key is None or not (
                row.get(key) is None or self.holds(table, key, row[key])
            ):
                self._insert(table, {**row, "message": message})
        for candidate in message.offers:
            self._move_up(message, candidate)

    def _move_up(self, message, candidate):
        column, _, field_id = (candidate.spec.key_moveup_feilds or "").rpartition("|")
        join_field = self.mapping.fields.get(field_id)
        moveup_values = [
            cell.value for cell in candidate.cells if cell.column.is_key_moveup == "T"
        ]
        keys = [value for value in moveup_values if isinstance(value, Key)]
        if not (column and join_field and join_field.column_name and keys):
            return
        if not isinstance(candidate.node.parent[candidate.spec.path[-1]], dict):
            return
        join_key = typed(
            get(candidate.node.parent, join_field.attribute_name),
            join_field.logical_datatype,
        )
        for row in self._by_event[join_field.table_name, message.event_id]:
            if (
                join_key not in (None, BAD)
                and row.get(join_field.column_name) == join_key
            ):
                row[column] = keys[-1]


class World:
    def __init__(self, folder, mapping_table="event_map"):
        self.folder = str(folder)
        self._mapping_table = mapping_table

    def table(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    def read_messages(self, name):
        messages = [Message(row, self.mapping) for row in self.table(name)]
        return sorted(
            messages, key=lambda message: (message.received_at, message.position)
        )

    @cached_property
    def mapping(self):
        return Mapping(self.table(self._mapping_table))

    @cached_property
    def messages(self):
        return self.read_messages("event_messages")

    @cached_property
    def parked(self):
        return self.read_messages("suspense_messages")

    def events(self, domain=None):
        return [
            m for m in self.messages if not m.refusal and domain in (None, m.domain)
        ]

    @cached_property
    def stored(self):
        return Tables(self)

    @cached_property
    def audit(self):
        rows = [
            dict(row)
            for row in {tuple(row.items()) for row in self.table("audit_history")}
        ]
        return [SimpleNamespace(**row, position=position_of(row)) for row in rows]

    @cached_property
    def finished(self):
        return {row.evnt_id for row in self.audit if row.stat == "Process Finished"} - {
            None
        }

    @cached_property
    def exclusions(self):
        rows = [list(row.values()) for row in self.table("event_exclusion")]
        return {tuple(map(str.upper, row)) for row in rows if None not in row}

    @cached_property
    def catalog(self):
        entries = defaultdict(list)
        for row in sorted(
            self.table("event_exception"), key=lambda row: row["entry_no"]
        ):
            domain = trim_to_none(row["domain_name"])
            exception_type = trim_to_none(row["exception_type"])
            if row["is_active"] == "Y" and domain and exception_type:
                entry = (
                    trim_to_none(row["exception_code"]),
                    trim_to_none(row["exception_msg"]),
                )
                entries[domain.upper(), exception_type].append(entry)
        return dict(entries)

    def is_excluded(self, event):
        exclusion_key = (
            event.domain,
            event.event_class.upper(),
            event.event_type.upper(),
        )
        return exclusion_key in self.exclusions

    def verdict(self, event, tables=None, published_ids=()):
        if not event.has_header:
            return "ETORECMISSING"
        if event.event_id in self.finished or event.event_id in published_ids:
            return "DUP"
        if self.is_excluded(event):
            return "EXCLUSION"
        fund_exists = (tables or self.stored).holds(
            "fund_master", "ub_fd_id", event.fund_id
        )
        return "OOFORDR" if event.event_type == "FUND_ADD" and fund_exists else "OK"

    def consume(
        self,
        messages,
        can_publish=lambda message: True,
        check=None,
        after=None,
        feed_rows=(),
    ):
        """Process messages, resuming from run `after` if given. `feed_rows` are (table, row) pairs."""
        check = check or self.mapping.first_failure
        results = []
        tables, published_ids = (
            (after.tables, after.published) if after else (Tables(self), set())
        )
        tables.mapping, feed_rows = self.mapping, sorted(
            feed_rows, key=lambda pair: pair[1]["ld_dt_tm"]
        )
        for message in messages:
            while feed_rows and feed_rows[0][1]["ld_dt_tm"] <= message.received_at:
                tables.feed(*feed_rows.pop(0))
            outcome = message.refusal or self.verdict(message, tables, published_ids)
            failure = None
            if outcome == "OK":
                failure = check(message, tables)
                if failure:
                    outcome = "SUSPENSE"
                elif message.load_status != "OK":
                    outcome = "DB_INSERT_ERR"
                elif message.time is None or not can_publish(message):
                    outcome = "KAFKA_ERR"
                else:
                    outcome = "PUBLISHED"
                    tables.load(message)
                    published_ids.add(message.event_id)
            row_count = len(message.offers) if outcome == "PUBLISHED" else 0
            results.append(Result(message, outcome, failure, row_count))
        return SimpleNamespace(results=results, tables=tables, published=published_ids)

    @cached_property
    def consumed(self):
        return self.consume(self.messages)


def position_of(row):
    fields = [(row["partition_nm"] or "", 9), (row["offset_nm"] or "", 18)]
    if all(
        value.isascii() and value.isdigit() and len(value) <= max_digits
        for value, max_digits in fields
    ):
        return tuple(int(value) for value, _ in fields)
    return None
