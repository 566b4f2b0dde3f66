"""Traverse an event's nested objects along any number of paths in a single expression.

Each path step becomes a nested `transform`, so an object can reference its ancestors without
copying them into every row, and common path prefixes are evaluated once. Events are scanned and
parsed once, regardless of the number of paths.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

from eventloom.functions import sql, variant

Path = tuple[str, ...]

NULL_VARIANT = "CAST(NULL AS VARIANT)"

# Formats a node's `position`, stored in the `indexes` column, as a string such as `0.2`.
NODE_POS = "array_join(indexes, '.') AS node_pos"


class Node:
    """A JSON object in the event, as referenced by the expression being built.

    At runtime it is a struct containing only the fields requested through `member`.
    """

    def __init__(
        self, variable: str, name: str | None = None, parent: Node | None = None
    ):
        self.variable = variable
        self.name = name
        self.parent = parent
        self.event: Node = parent.event if parent else self
        self.depth: int = parent.depth + 1 if parent else 0
        self._fields: dict[str, str] = {}
        self._shared: dict[str, str] = {}

    def member(self, name: str | None) -> str:
        """Return an expression for a field's value, which is null if the field is missing."""
        if name is None:
            return NULL_VARIANT
        if name not in self._fields:
            # Spark field names are case-insensitive, but JSON keys are case-sensitive.
            used_names = {field.lower() for field in self._fields.values()}
            is_safe_name = (
                name.isascii() and name.isalpha() and name.lower() not in used_names
            )
            self._fields[name] = name if is_safe_name else f"member_{len(self._fields)}"
        return f"{self.variable}.{sql.identifier(self._fields[name])}"

    def ancestors(self) -> Iterator[Node]:
        """Yield the ancestor nodes, nearest first."""
        node = self.parent
        while node:
            yield node
            node = node.parent

    @property
    def position(self) -> str:
        """An expression for the array indexes along the path from the event to this object."""
        indexes = sql.array(f"index_{depth}" for depth in range(1, self.depth + 1))
        return f"CAST({indexes} AS array<int>)"

    def share(self, expr: str) -> str:
        """Register `expr` to be evaluated once for all descendants and return a reference to it."""
        field = self._shared.setdefault(expr, f"value_{len(self._shared)}")
        return f"shared_{self.depth}.{field}"

    def _instances(self) -> str:
        elements = variant.elements(
            self.parent.member(self.name), _variant_struct_type(self._fields)
        )
        return (
            f"CAST({elements} AS array<{_variant_struct_type(self._fields.values())}>)"
        )

    def _gather(self, visits: list[Visit], empty_array: str) -> str:
        arrays = [visit.emit(self) for visit in visits if len(visit.path) == self.depth]
        nested_visits = [visit for visit in visits if len(visit.path) > self.depth]
        for name, child_visits in _group_visits(
            nested_visits, lambda visit: visit.path[self.depth]
        ).items():
            child = Node(f"node_{self.depth + 1}", name, self)
            child_expr = child._gather(child_visits, empty_array)
            body = f"CASE WHEN {child.variable} IS NULL THEN {empty_array} ELSE {child_expr} END"
            lambda_expr = f"({child.variable}, index_{child.depth}) -> {body}"
            arrays.append(f"flatten(transform({child._instances()}, {lambda_expr}))")
        combined = arrays[0] if len(arrays) == 1 else f"concat({', '.join(arrays)})"
        shared, self._shared = {field: expr for expr, field in self._shared.items()}, {}
        if not shared:
            return combined
        return sql.let(f"shared_{self.depth}", sql.struct(**shared), combined)


class Event(Node):
    """The root node. At runtime it is the `event` column, a map of all top-level fields."""

    def __init__(self):
        super().__init__("event")

    def member(self, name: str | None) -> str:
        return NULL_VARIANT if name is None else f"{self.variable}[{sql.literal(name)}]"


class Visit(NamedTuple):
    """Applies the array expression built by `emit` to every object at `path` in a domain.

    A visit without a domain is the fallback for domains that have no visits of their own.
    """

    domain: str | None
    path: Path
    emit: Callable[[Node], str]


def walk(visits: Iterable[Visit], element_type: str) -> str:
    """Build one array expression of all visits' results for an event, each in document order.

    A path step selects the named field if it is an object, or the objects directly in it if it is
    an array. Any other value ends the path.
    """
    by_domain = _group_visits(visits, lambda visit: visit.domain)
    empty_array = f"CAST(array() AS array<{element_type}>)"
    branches = {
        domain: Event()._gather(group, empty_array)
        for domain, group in by_domain.items()
    }
    otherwise = branches.pop(None, empty_array)
    return sql.case_when("domain_nm", branches, otherwise)


def _variant_struct_type(names: Iterable[str]) -> str:
    return f"struct<{', '.join(f'{sql.identifier(name)}: variant' for name in names)}>"


def _group_visits(
    visits: Iterable[Visit], key: Callable[[Visit], str]
) -> dict[str, list[Visit]]:
    groups = defaultdict(list)
    for visit in visits:
        groups[key(visit)].append(visit)
    return groups
