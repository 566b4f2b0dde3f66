"""Bindings that locate a column's source value, relative to the object that produces the row."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from eventloom.functions import sql, variant
from eventloom.functions.keys import key_text
from eventloom.plans.walk import NULL_VARIANT, Node, Path

# Events have no entity id, so target rows use this placeholder.
NO_ENTITY = "NA"


class Binding(Protocol):
    """The source of a column's value."""

    def value(self, node: Node) -> str:
        """Return a VARIANT expression for the value in `node`'s row; null if it is missing."""


@dataclass(frozen=True)
class Field:
    """A field of the current object."""

    name: str | None

    def value(self, node: Node) -> str:
        return node.member(self.name)


@dataclass(frozen=True)
class ChildField:
    """A field of the current object's `child`, if that is a plain object."""

    child: str
    name: str

    def value(self, node: Node) -> str:
        return variant.member(node.member(self.child), self.name)


@dataclass(frozen=True)
class ParentField:
    """A field of the parent object."""

    name: str | None

    def value(self, node: Node) -> str:
        return node.parent.member(self.name)


@dataclass(frozen=True)
class AncestorField:
    """A field of the nearest enclosing object named `ancestor`."""

    ancestor: str
    name: str | None

    def value(self, node: Node) -> str:
        ancestor_node = self._holder(node)
        return ancestor_node.member(self.name) if ancestor_node else NULL_VARIANT

    def text(self, node: Node) -> str:
        """Return the value as a string expression, evaluated once for all descendant rows."""
        ancestor_node = self._holder(node)
        text = variant.text(self.value(node))
        return ancestor_node.share(text) if ancestor_node else text

    def _holder(self, node: Node) -> Node | None:
        return next(
            (other for other in node.ancestors() if other.name == self.ancestor), None
        )


@dataclass(frozen=True)
class FirstFieldAtPath:
    """A field of the object at `path` from the event root, taking each array's first element."""

    path: Path
    name: str | None

    def value(self, node: Node) -> str:
        if self.name is None:
            return NULL_VARIANT
        first, *rest = (*self.path, self.name)
        return variant.get_first_at_path(node.event.member(first), rest)


@dataclass(frozen=True)
class CrossBranchField:
    """A field from another branch of the event.

    Intermediate arrays resolve to their first element. An array at the end of the path yields the
    field of its last element, but only if every element has that field.
    """

    path: Path
    name: str

    def value(self, node: Node) -> str:
        if not self.path:
            return node.event.member(self.name)
        container = FirstFieldAtPath(self.path[:-1], self.path[-1]).value(node)
        items = sql.let("holder", container, variant.elements("holder"))
        field_values = (
            f"transform({items}, item -> {variant.member('item', self.name)})"
        )
        last = "IF(forall(members, one -> one IS NOT NULL), try_element_at(members, -1), NULL)"
        return node.event.share(sql.let("members", field_values, last))


@dataclass(frozen=True)
class CompositeKey:
    """A row's composite key: its ancestors' keys followed by selected fields of its own.

    A missing ancestor key is rendered as `None`; a missing field of its own is omitted.
    """

    inherited: tuple[Binding, ...]
    members: tuple[str, ...]

    def value(self, node: Node) -> str:
        return f"CAST({self.text(node)} AS VARIANT)"

    def text(self, node: Node) -> str:
        """Return the composite key as a string expression."""
        ancestor_keys = (
            (
                key.text(node)
                if isinstance(key, AncestorField)
                else variant.text(key.value(node))
            )
            for key in self.inherited
        )
        inherited_parts = [
            f"coalesce({key_expr}, 'None')" for key_expr in ancestor_keys
        ]
        local_parts = [variant.text(node.member(name)) for name in self.members]
        return key_text(inherited_parts + local_parts)


@dataclass(frozen=True)
class ChildKey:
    """The composite key of the current object's `child`, if that is a plain object.

    It concatenates the current object's `inherited` field with the child's `members`.
    """

    child: str
    inherited: str
    members: tuple[str, ...]

    def value(self, node: Node) -> str:
        parts = [
            Field(self.inherited),
            *(ChildField(self.child, name) for name in self.members),
        ]
        key = key_text(variant.text(part.value(node)) for part in parts)
        return f"IF({variant.is_object(node.member(self.child))}, CAST({key} AS VARIANT), NULL)"


@dataclass(frozen=True)
class ReferenceKey:
    """A foreign key to another entity: a single source value converted to a string."""

    source: Binding

    def value(self, node: Node) -> str:
        return f"CAST({variant.text(self.source.value(node))} AS VARIANT)"


@dataclass(frozen=True)
class StringExpression:
    """A string expression over the event's own columns."""

    expression: str

    def value(self, node: Node) -> str:
        return f"CAST({self.expression} AS VARIANT)"


NULL_BINDING = Field(None)
EVENT_ID = StringExpression("event_id")
ENTITY_ID = StringExpression(sql.literal(NO_ENTITY))

# Placeholder for the load time, which is only known when the row is written.
LOAD_TIME = StringExpression("'now'")

# Placeholder for a value that the job doesn't use.
UNREAD = StringExpression("''")
