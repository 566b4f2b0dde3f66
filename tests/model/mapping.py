"""Parse the source-to-target mapping table and use it to flatten an event into target rows."""

import re
from types import SimpleNamespace

from tests.model.values import (
    BAD,
    MISSING,
    Key,
    get_first_at_path,
    get,
    nodes,
    text,
    get_transferred_value,
    typed,
)

LOAD_TIME = object()


def trim_to_none(string):
    return (string or "").strip(" ") or None


def items(delimited):
    return delimited.split("|") if delimited else []


class Mapping:
    def __init__(self, table):
        self.fields = {}
        for raw in sorted(table, key=lambda raw: raw["field_id"]):
            row = SimpleNamespace(
                **{k: trim_to_none(v) for k, v in raw.items() if k != "root_flag"}
            )
            row.current, row.root = raw["current_ind"] == "Y", raw["root_flag"] == 1
            row.domain = row.domain_name and row.domain_name.upper()
            row.group = (row.domain, row.entity_name, row.parent_node, row.table_name)
            row.parent = [
                item or None for item in (items(row.parent_node) + ["", ""])[:2]
            ]
            self.fields[row.field_id] = row
        self.current = [row for row in self.fields.values() if row.current]
        self.specs = [row for row in self.current if row.root]
        for spec in self.specs:
            has_group_key = None not in spec.group
            spec.columns = [
                row for row in self.current if has_group_key and row.group == spec.group
            ]
            spec.status, spec.path = self._path(spec, ())

    def spec(self, entity, spec_id):
        row = self.fields.get(spec_id)
        return (
            row if entity and row in self.specs and row.entity_name == entity else None
        )

    def _path(self, spec, visited):
        if spec is None:
            return "ORPHAN", None
        if spec.node_level == "0":
            return "OK", []
        if spec.node_level == "1":
            return ("OK", items(spec.node_path)) if spec.node_path else ("ORPHAN", None)
        if spec.field_id in visited:
            return "CYCLE", None
        status, path = self._path(self.spec(*spec.parent), (*visited, spec.field_id))
        if status != "OK":
            return status, None
        return (
            ("OK", [*path, spec.entity_name]) if spec.entity_name else ("ORPHAN", None)
        )

    def sound_specs(self, domain):
        return [
            s
            for s in self.specs
            if s.domain == domain and s.path is not None and s.columns
        ]

    def transfer(self, item):
        parts = item.split("_")
        spec = self.spec(parts[0], parts[2]) if len(parts) == 4 else None
        return (spec, parts[1], parts[3] == "T") if spec else (None, None, False)

    def links(self):
        for row in self.current:
            if row.ri_node:
                ref_field = self.fields.get(row.ri_node)
                yield row, "RI", 0, ref_field, ref_field and ref_field.column_name
            if row.key_moveup_feilds:
                column, separator, field_id = row.key_moveup_feilds.rpartition("|")
                yield row, "MOVE_UP", 0, (
                    self.fields.get(field_id) if separator else None
                ), column or None
            for item_no, item in enumerate(items(row.entity_transfer)):
                yield row, "TRANSFER", item_no, *self.transfer(item)[:2]

    def rules(self, spec, every=False):
        ri_columns = [column for column in spec.columns if column.ri_node]
        for column in ri_columns if every else ri_columns[-1:]:
            ref_field = self.fields.get(column.ri_node)
            if ref_field and ref_field.table_name and ref_field.column_name:
                yield column, ref_field.table_name, ref_field.column_name

    def first_failure(self, message, tables):
        for spec in self.sound_specs(message.domain):
            for column, ref_table, ref_column in self.rules(spec):
                value = text(
                    get(
                        get_first_at_path(message.event, spec.path),
                        column.attribute_name,
                    )
                )
                if not tables.holds(ref_table, ref_column, value):
                    return spec.field_id, ref_table, value
        return None

    def all_failures(self, message, tables):
        for spec in self.sound_specs(message.domain):
            for column, ref_table, ref_column in self.rules(spec, every=True):
                for node in nodes(message.event, spec.path):
                    value = text(get(node.value, column.attribute_name))
                    if not tables.holds(ref_table, ref_column, value):
                        yield spec.field_id, column.field_id, node.pos, ref_table, ref_column, value

    def smallest_failure(self, message, tables):
        failures = [
            (spec_id, field_id, value is not None, value, ref_table)
            for spec_id, field_id, _, ref_table, _, value in self.all_failures(
                message, tables
            )
        ]
        _, field_id, _, value, ref_table = min(failures, default=[None] * 5)
        return field_id and (field_id, ref_table, value)

    def rows(self, message):
        return [
            self._row(message, spec, node)
            for spec in self.sound_specs(message.domain)
            if spec.table_name != "DUMMY"
            for node in nodes(message.event, spec.path)
        ]

    def _row(self, message, spec, node):
        cells = [self._cell(message, spec, node, column) for column in spec.columns]
        invalid_types = {
            cell.column.logical_datatype for cell in cells if cell.value is BAD
        }
        is_blank = len(cells) > 2 and all(cell.value is None for cell in cells[:-2])
        status = (
            "DROPPED"
            if invalid_types - {"NUMBER"}
            else "BLANK" if is_blank else "BAD" if invalid_types else "OK"
        )
        return SimpleNamespace(spec=spec, node=node, cells=cells, status=status)

    def _cell(self, message, spec, node, column):
        def make_literal_cell(value):
            return SimpleNamespace(column=column, value=value)

        def make_typed_cell(raw_value):
            value = typed(raw_value, column.logical_datatype)
            return SimpleNamespace(column=column, value=value, sent=raw_value)

        key_slots = {}
        for index, item in enumerate(items(spec.key_fields)):
            ancestor_name, separator, key = item.partition(".")
            key_slots[f"KEY{index}"] = (
                node.enclosing(ancestor_name).get(key) if separator else None
            )
        reserved = {
            "eventId": message.event_id,
            "entityId": "NA",
            "LD_DT_TM": LOAD_TIME,
        }
        if spec.node_level == "0":
            return make_typed_cell(get(node.value, column.attribute_name))
        if column.attribute_name in reserved:
            return make_literal_cell(reserved[column.attribute_name])
        if column.is_key_gen == "T":
            key_parts = [key_slots.get(slot) for slot in items(column.key_transfer)]
            key_parts += [
                node.value[key]
                for key in items(column.feild_for_key)
                if key in node.value
            ]
            return make_literal_cell(Key("-".join(map(text, key_parts))))
        if column.key_transfer:
            return make_typed_cell(key_slots.get(column.key_transfer))
        if column.field_for_entity_transfer:
            digits = re.findall("[0-9]", column.field_for_entity_transfer)
            item = dict(enumerate(items(spec.entity_transfer))).get(
                digits and int(digits[-1]) or 0
            )
            source, attribute, is_key = self.transfer(item if digits and item else "")
            if source is None or source.path is None:
                return make_literal_cell(None)
            raw = get_transferred_value(message.event, source.path, attribute)
            return (
                make_literal_cell(Key(text(raw)))
                if is_key and raw is not MISSING
                else make_typed_cell(raw)
            )
        if column.parent_column:
            return make_typed_cell(get(node.parent, column.parent_column))
        return make_typed_cell(get(node.value, column.attribute_name))


def load_status(rows):
    statuses = {row.status for row in rows}
    if any(row.status == "DROPPED" and row.spec.node_level == "0" for row in rows):
        return "BAD_MASTER"
    return (
        "BAD_NUMBER" if "BAD" in statuses else "OK" if "OK" in statuses else "NO_ROWS"
    )
