"""Parse and traverse JSON, format values as strings, and cast them to logical types."""

import json
import re
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal
from typing import NamedTuple

MISSING = object()
BAD = object()
EPOCH = datetime(1970, 1, 1)
LOGICAL_TYPES = ("VARCHAR2", "CLOB", "CHAR", "NUMBER", "DATE", "TIMESTAMP")

_DECIMAL_CONTEXT = Context(prec=100, rounding=ROUND_HALF_UP)


class Key(str):
    """A natural key string used as a placeholder for its surrogate key."""


class Node(NamedTuple):
    """A JSON object in an event, with its array indexes and (name, object) ancestor pairs."""

    value: dict
    indexes: tuple
    ancestors: tuple

    @property
    def pos(self):
        return ".".join(map(str, self.indexes))

    @property
    def parent(self):
        return self.ancestors[-1][1]

    def enclosing(self, name):
        return next(
            (
                value
                for ancestor_name, value in reversed(self.ancestors)
                if ancestor_name == name
            ),
            {},
        )


def decode(raw_json):
    if raw_json is None or not raw_json.isascii():
        return MISSING
    try:
        return json.loads(raw_json, strict=False)
    except ValueError:
        return MISSING


def get(value, *path):
    for key in path:
        value = value.get(key, MISSING) if isinstance(value, dict) else MISSING
    return value


def kind(value):
    json_types = {
        dict: "OBJECT",
        list: "ARRAY",
        str: "STRING",
        bool: "BOOLEAN",
        type(None): "NULL",
    }
    return json_types.get(type(value), "NUMBER")


def text(value):
    if value is MISSING:
        return None
    if isinstance(value, (dict, list)):
        return json.dumps(
            value, separators=(",", ":"), sort_keys=True, ensure_ascii=False
        )
    if isinstance(value, float) and "e" in repr(value):
        # The scientific notation format is unspecified, so match the JVM's.
        mantissa, exponent = repr(value).split("e")
        return f"{float(mantissa)}E{int(exponent)}"
    return str(value)


def typed(value, logical_type="VARCHAR2"):
    string = text(value)
    if string is None or string.lower() == "null" or string in ("None", "", " "):
        return None
    if logical_type in ("VARCHAR2", "CLOB"):
        return string
    if logical_type == "CHAR":
        if string.lower() in ("true", "yes") or string in ("T", "Y"):
            return "Y"
        return (
            "N" if string.lower() in ("false", "no") or string in ("F", "N") else string
        )
    if logical_type == "NUMBER":
        return _parse_number(string, quoted=isinstance(value, str))
    if logical_type in ("DATE", "TIMESTAMP"):
        timestamp = _parse_timestamp(string)
        return (
            timestamp.date()
            if logical_type == "DATE" and timestamp is not BAD
            else timestamp
        )
    return None


def _parse_number(string, quoted):
    if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", string, re.ASCII):
        return BAD
    number = Decimal(string.strip())
    if number.copy_abs() >= 10**28:
        return BAD
    use_reduced_scale = (
        "e" in string.lower() if quoted else number.copy_abs() < Decimal("0.0001")
    )
    number = _DECIMAL_CONTEXT.quantize(
        number, Decimal("1e-2" if use_reduced_scale else "1e-10")
    )
    return number if number.copy_abs() < 10**28 else BAD


def _parse_timestamp(string):
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?Z", string, re.ASCII
    ):
        return BAD
    try:
        timestamp = datetime.fromisoformat(string[:-1])
    except ValueError:
        return BAD
    return timestamp.replace(microsecond=timestamp.microsecond // 1000 * 1000)


def parse_epoch_millis(value):
    if not re.fullmatch(r" *[+-]?\d+ *", text(value) or "", re.ASCII):
        return None
    try:
        return EPOCH + timedelta(milliseconds=int(text(value)))
    except OverflowError:
        return None


def nodes(event, path):
    current_nodes, parent_name = [Node(event, (), ())], None
    for segment in path:
        current_nodes = [
            Node(
                item,
                (*node.indexes, index),
                (*node.ancestors, (parent_name, node.value)),
            )
            for node in current_nodes
            for index, item in enumerate(as_list(get(node.value, segment)))
            if isinstance(item, dict)
        ]
        parent_name = segment
    return current_nodes


def as_list(value):
    return value if isinstance(value, list) else [value]


def get_first_at_path(event, path):
    for segment in path:
        event = (as_list(get(event, segment)) or [MISSING])[0]
    return event


def get_transferred_value(event, path, attribute):
    source = get(get_first_at_path(event, path[:-1]), *path[-1:])
    values = [get(item, attribute) for item in as_list(source)]
    return (
        values[-1]
        if values and all(value is not MISSING for value in values)
        else MISSING
    )
