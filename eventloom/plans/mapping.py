"""Typed mapping specs from which the shredding expressions are generated."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Row

from eventloom.functions.coerce import SPARK_TYPES, STRICT_TYPES, VERBATIM
from eventloom.plans import bindings
from eventloom.plans.bindings import Binding
from eventloom.plans.walk import Path

# Placeholder table name for an intermediate spec that only provides a path to other specs.
NO_TABLE = "DUMMY"

# A spec's trailing columns hold the event ID and load time. A row with only these set is blank.
N_METADATA_COLUMNS = 2

# Grouping key: mapping rows that share these fields define the columns of one spec.
SPEC_KEY = ("domain_nm", "entity_name", "parent_node", "table_name")

# Below level 0, these attribute names resolve to built-in bindings instead of JSON fields.
_RESERVED_ATTRIBUTES = {
    "eventId": bindings.EVENT_ID,
    "entityId": bindings.ENTITY_ID,
    "LD_DT_TM": bindings.LOAD_TIME,
}


@dataclass(frozen=True)
class Column:
    """A mapped column, with its source binding and the type it is parsed as."""

    field_id: str
    name: str | None
    attribute: str | None
    declared_type: str | None
    is_unique_key: bool
    binding: Binding
    read_type: str

    @property
    def is_surrogate_key(self) -> bool:
        return isinstance(self.binding, (bindings.CompositeKey, bindings.ReferenceKey))

    @property
    def is_load_time(self) -> bool:
        return self.binding == bindings.LOAD_TIME

    @property
    def is_never_null(self) -> bool:
        return isinstance(
            self.binding, (bindings.CompositeKey, bindings.StringExpression)
        )

    @property
    def spark_type(self) -> str:
        if self.is_surrogate_key:
            return "bigint"
        return (
            "timestamp_ntz"
            if self.is_load_time
            else SPARK_TYPES.get(self.read_type, "string")
        )


@dataclass(frozen=True)
class ReferenceRule:
    """A referential integrity rule.

    The string value of `attribute`, loaded as `own_column`, must exist in `column` of `table`.
    """

    field_id: str
    attribute: str | None
    own_column: str | None
    table: str | None
    column: str | None


@dataclass(frozen=True)
class KeyPropagation:
    """Propagates a child's surrogate key to the rows produced by its parent object."""

    key_column_no: int
    table: str
    set_column: str
    match_column: str
    match_attribute: str
    match_type: str


@dataclass(frozen=True)
class Spec:
    """Maps each object at `path`, in events of `domain`, to a row of `table`."""

    spec_id: str
    domain: str | None
    table: str | None
    path: Path | None
    columns: tuple[Column, ...]
    rules: tuple[ReferenceRule, ...]
    move_up: KeyPropagation | None

    @property
    def is_sound(self) -> bool:
        """Whether the spec has the path and columns required to produce rows and apply rules."""
        return self.path is not None and bool(self.columns)

    def column_no(self, name: str | None) -> int | None:
        """Return the index of the first column with this name, or None."""
        names = [column.name for column in self.columns]
        return names.index(name) if name is not None and name in names else None

    def feeds(self, tables: Collection[str]) -> bool:
        """Return whether the spec writes rows or propagates a key to any of `tables`."""
        return self.table in tables or (
            self.move_up is not None and self.move_up.table in tables
        )

    def for_judging(self) -> Spec:
        """Return a copy that reads only the values needed to detect invalid or blank rows."""
        blank_check_columns = self.columns[:-N_METADATA_COLUMNS]
        if any(column.is_never_null for column in blank_check_columns):
            blank_check_columns = ()
        columns = (
            (
                column
                if column in blank_check_columns or column.read_type in STRICT_TYPES
                else replace(column, binding=bindings.UNREAD)
            )
            for column in self.columns
        )
        return replace(self, columns=tuple(columns), move_up=None)


@dataclass(frozen=True)
class Mapping:
    """All specs ordered by ID, and the JSON field names used by each domain's mapping rows."""

    specs: tuple[Spec, ...]
    known_names: dict[str, set[str]]

    @cached_property
    def row_specs(self) -> tuple[Spec, ...]:
        """The specs that produce rows. A row's `spec_no` is an index into this tuple."""
        return tuple(
            spec for spec in self.specs if spec.is_sound and spec.table != NO_TABLE
        )

    @cached_property
    def targets(self) -> dict[str, dict[int, Spec]]:
        """The specs of each target table, keyed by `spec_no`."""
        targets = defaultdict(dict)
        for spec_no, spec in enumerate(self.row_specs):
            targets[spec.table][spec_no] = spec
        return dict(targets)

    def for_judging(self, except_tables: Collection[str] = ()) -> Mapping:
        """Return a pruned mapping with the same validation results and row counts.

        It costs about half as much to evaluate. Specs that write to `except_tables` aren't pruned.
        """
        specs = (
            spec if spec.feeds(except_tables) else spec.for_judging()
            for spec in self.specs
        )
        return replace(self, specs=tuple(specs))

    @classmethod
    def from_fields(cls, fields: list[Row]) -> Mapping:
        """Build a mapping from the cleaned rows of the mapping table."""
        known_names = defaultdict(set)
        for row in filter(lambda row: row.is_current, fields):
            names = {row.entity_name, row.attribute_name, row.parent_column}
            known_names[row.domain_nm] |= names.union(
                slot.key for slot in row.slots
            ) - {None}
        return cls(_LinkResolver(fields).specs(), dict(known_names))


class _LinkResolver:
    """Resolves references between mapping rows. Dangling references resolve to null."""

    def __init__(self, fields: list[Row]):
        self.fields = {
            row.field_id: row for row in sorted(fields, key=lambda row: row.field_id)
        }
        current_rows = [row for row in self.fields.values() if row.is_current]
        self.roots = {row.field_id: row for row in current_rows if row.is_root}
        self.groups = defaultdict(list)
        for row in current_rows:
            if None not in self._group(row):
                self.groups[self._group(row)].append(row)

    def specs(self) -> tuple[Spec, ...]:
        return tuple(self._spec(root) for root in self.roots.values())

    @staticmethod
    def _group(row: Row) -> tuple:
        return tuple(row[name] for name in SPEC_KEY)

    def _root(self, entity: str | None, spec_id: str | None) -> Row | None:
        root = self.roots.get(spec_id)
        return (
            root if root and entity is not None and root.entity_name == entity else None
        )

    def _spec(self, root: Row) -> Spec:
        rows = self.groups[self._group(root)]
        columns = tuple(self._column(root, row) for row in rows)
        return Spec(
            spec_id=root.field_id,
            domain=root.domain_nm,
            table=root.table_name,
            path=self._path(root),
            columns=columns,
            rules=tuple(self._rule(row) for row in rows if row.ri_node),
            move_up=self._move_up(root, rows, columns),
        )

    def _path(self, root: Row | None) -> Path | None:
        nested_steps: dict[str, str] = {}
        while root and root.node_level not in ("0", "1"):
            if root.field_id in nested_steps or root.entity_name is None:
                return None
            nested_steps[root.field_id] = root.entity_name
            root = self._root(root.parent_entity, root.parent_spec_id)
        if root is None or root.first_steps is None:
            return None
        return (*root.first_steps, *reversed(nested_steps.values()))

    def _column(self, root: Row, row: Row) -> Column:
        binding, read_type = self._source(root, row)
        return Column(
            field_id=row.field_id,
            name=row.column_name,
            attribute=row.attribute_name,
            declared_type=row.logical_datatype,
            is_unique_key=row.is_key_gen,
            binding=binding,
            read_type=read_type,
        )

    def _source(self, root: Row, row: Row) -> tuple[Binding, str]:
        def with_type(binding: Binding) -> tuple[Binding, str]:
            is_supported = row.logical_datatype in SPARK_TYPES
            return (
                (binding, row.logical_datatype)
                if is_supported
                else (bindings.NULL_BINDING, VERBATIM)
            )

        if root.node_level == "0":
            return with_type(bindings.Field(row.attribute_name))
        if row.attribute_name in _RESERVED_ATTRIBUTES:
            return _RESERVED_ATTRIBUTES[row.attribute_name], VERBATIM
        slot_bindings = {
            slot.name: bindings.AncestorField(slot.node, slot.key)
            for slot in root.slots
        }
        slots = tuple(
            slot_bindings.get(name, bindings.NULL_BINDING) for name in row.key_slots
        )
        if row.is_key_gen:
            return bindings.CompositeKey(slots, tuple(row.key_members)), VERBATIM
        if slots:
            return with_type(slots[0] if len(slots) == 1 else bindings.NULL_BINDING)
        if row.transfer_no is not None:
            transfer, is_key = self._transfer(root, row.transfer_no)
            return (
                (bindings.ReferenceKey(transfer), VERBATIM)
                if is_key
                else with_type(transfer)
            )
        if row.parent_column:
            return with_type(bindings.ParentField(row.parent_column))
        return with_type(bindings.Field(row.attribute_name))

    def _transfer(self, root: Row, transfer_no: int) -> tuple[Binding, bool]:
        transfer = (
            root.transfers[transfer_no]
            if 0 <= transfer_no < len(root.transfers)
            else None
        )
        path = (
            self._path(self._root(transfer.entity, transfer.spec_id))
            if transfer
            else None
        )
        if path is None:
            return bindings.NULL_BINDING, False
        return bindings.CrossBranchField(path, transfer.attribute), transfer.is_key

    def _rule(self, row: Row) -> ReferenceRule:
        target = self.fields.get(row.ri_node)
        table, column = (
            (target.table_name, target.column_name) if target else (None, None)
        )
        return ReferenceRule(
            row.field_id, row.attribute_name, row.column_name, table, column
        )

    def _move_up(
        self, root: Row, rows: list[Row], columns: tuple[Column, ...]
    ) -> KeyPropagation | None:
        target = self.fields.get(root.move_up_field_id)
        key_indexes = [
            column_no
            for column_no, (row, column) in enumerate(zip(rows, columns))
            if row.is_key_moveup and isinstance(column.binding, bindings.CompositeKey)
        ]
        if not (
            key_indexes
            and target
            and root.move_up_column
            and target.logical_datatype in SPARK_TYPES
        ):
            return None
        if None in (target.table_name, target.column_name, target.attribute_name):
            return None
        return KeyPropagation(
            key_column_no=key_indexes[-1],
            table=target.table_name,
            set_column=root.move_up_column,
            match_column=target.column_name,
            match_attribute=target.attribute_name,
            match_type=target.logical_datatype,
        )
