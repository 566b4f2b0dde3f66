"""Literals, identifiers and variable bindings for generated Spark SQL expressions."""

import json
from collections import defaultdict
from collections.abc import Iterable, Mapping


def literal(value: str | int | None | Iterable) -> str:
    """Render a string, integer, null or (nested) list as a SQL literal."""
    if value is None:
        return "CAST(NULL AS STRING)"
    if isinstance(value, str):
        escaped = (
            value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
        )
        return f"'{escaped}'"
    if isinstance(value, int):
        return str(value)
    return array(map(literal, value))


def typed_literal(value: list | dict, data_type: str) -> str:
    """Render nested lists and dicts as a `data_type` expression that Spark constant-folds."""
    return f"from_json({literal(json.dumps(value))}, {literal(data_type)})"


def identifier(name: str) -> str:
    """Quote a column or field name so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def array(items: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(items)})"


def struct(**fields: str) -> str:
    """Build a struct from the given named expressions."""
    return f"named_struct({', '.join(f'{literal(name)}, {sql}' for name, sql in fields.items())})"


def case_when(selector: str, branches: Mapping[str | int, str], default: str) -> str:
    """Build a CASE expression that matches `selector` to a branch key, else returns `default`.

    Branches with identical SQL are merged into one WHEN clause.
    """
    if not branches:
        return default
    keys_by_sql = defaultdict(list)
    for key, sql in branches.items():
        keys_by_sql[sql].append(literal(key))
    cases = (
        f"WHEN ({selector}) IN ({', '.join(keys)}) THEN {sql}"
        for sql, keys in keys_by_sql.items()
    )
    return f"CASE {' '.join(cases)} ELSE {default} END"


def let(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` within `body`, evaluating `value` only once.

    Spark eliminates common subexpressions in a projection, but not inside lambda functions.
    `aggregate` over an empty array passes its initial value directly to the finish function,
    whereas `transform` would copy the result.
    """
    return f"aggregate(array(), {value}, (_bound, _none) -> _bound, {name} -> {body})"
