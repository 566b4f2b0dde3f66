"""Shred an event into rows with two expressions: one extracts raw values, the other parses them.

Extraction is specific to each spec. Parsing is shared and looks up each column's type in a
literal, so each conversion appears in the query plan only once, regardless of mapping size.
"""

from functools import partial

from eventloom.functions import coerce, sql, variant
from eventloom.functions.coerce import DATE, TIMESTAMP
from eventloom.plans.bindings import CompositeKey, ParentField, StringExpression
from eventloom.plans.mapping import N_METADATA_COLUMNS, Column, Mapping, Spec
from eventloom.plans.walk import NULL_VARIANT, Node, Visit, walk

_RAW_ROW_SCHEMA = """struct<spec_no: int, indexes: array<int>, anchor: string, key: string,
                     sent: array<variant>>"""

# The current column's value in `raw`, the raw row being parsed.
_RAW_VALUE = "raw.sent[column_no]"

# Fast path: a row without nulls is neither invalid nor blank. Whatever the search string,
# `array_contains` can only return false if the array has no nulls.
_IS_FILLED = "array_contains(texts, ' ') IS FALSE"
_PASSED_CHECK = sql.struct(faults="array()", status="'OK'")


def extract_raw_rows(mapping: Mapping) -> str:
    """Build an array expression of raw rows, each holding its columns' JSON values in `sent`."""
    visits = [
        Visit(spec.domain, spec.path, partial(_raw_row_expr, spec_no, spec))
        for spec_no, spec in enumerate(mapping.row_specs)
    ]
    return walk(visits, _RAW_ROW_SCHEMA)


def parse_rows(raw_rows: str, mapping: Mapping) -> str:
    """Build an expression that parses raw rows by column type. Each parsed row is a struct of:

    - `spec_no`, `indexes`: the row's spec and the position of its source object in the event;
    - `texts`: the values from `coerce.normalize`, one per column of the spec;
    - `anchor`: the parent value to match on for key propagation, if any;
    - `check.faults`: the columns that failed to parse, with their raw text;
    - `check.status`: DROPPED for an invalid date or timestamp, BLANK if only the trailing
      metadata columns are populated, BAD_NUMBER, or OK.
    """
    check = sql.struct(faults="faults", status=_status_expr(mapping))
    row = sql.struct(
        spec_no="raw.spec_no",
        indexes="raw.indexes",
        texts="texts",
        anchor="raw.anchor",
        check=f"IF({_IS_FILLED}, {_PASSED_CHECK}, {sql.let('faults', _value_errors_expr(mapping), check)})",
    )
    return f"transform({raw_rows}, raw -> {sql.let('texts', _normalized_values_expr(mapping), row)})"


def _raw_row_expr(spec_no: int, spec: Spec, node: Node) -> str:
    anchor = sql.literal(None)
    if spec.move_up:
        parent_value = ParentField(spec.move_up.match_attribute).value(node)
        match_value = coerce.normalize(parent_value, spec.move_up.match_type)
        anchor = f"IF({variant.is_object(node.parent.member(node.name))}, {match_value}, NULL)"
    composite_key = _get_composite_key(spec)
    values = sql.array(
        (
            NULL_VARIANT
            if isinstance(binding, StringExpression) or binding == composite_key
            else binding.value(node)
        )
        for binding in (column.binding for column in spec.columns)
    )
    key = composite_key.text(node) if composite_key else sql.literal(None)
    row = sql.struct(
        spec_no=str(spec_no), indexes=node.position, anchor=anchor, key=key, sent=values
    )
    return sql.array([row])


def _get_composite_key(spec: Spec) -> CompositeKey | None:
    """Return the first composite key. Raw rows store it as a string to avoid a JSON round trip."""
    bindings = (column.binding for column in spec.columns)
    return next(
        (binding for binding in bindings if isinstance(binding, CompositeKey)), None
    )


def _normalized_values_expr(mapping: Mapping) -> str:
    by_spec = [
        [_normalize_column_expr(spec, column) for column in spec.columns]
        for spec in mapping.row_specs
    ]
    unique_exprs = list(dict.fromkeys(expr for exprs in by_spec for expr in exprs))
    expr_indexes = _lookup_by_spec(
        [[unique_exprs.index(expr) + 1 for expr in exprs] for exprs in by_spec]
    )
    return f"""transform(
        CAST(raw.sent AS array<string>),
        (sent, column_no) -> elt({expr_indexes}[column_no], {", ".join(unique_exprs or ["sent"])}))"""


def _normalize_column_expr(spec: Spec, column: Column) -> str:
    if column.binding == _get_composite_key(spec):
        return "raw.key"
    if isinstance(column.binding, StringExpression):
        return column.binding.expression
    return coerce.normalize(_RAW_VALUE, column.read_type, "sent")


def _value_errors_expr(mapping: Mapping) -> str:
    is_invalid = f"texts[column_no] IS NULL AND NOT {coerce.is_empty(_RAW_VALUE)}"
    invalid_columns = f"filter({_column_indexes_of_types(mapping, *coerce.STRICT_TYPES)}, column_no -> {is_invalid})"
    error = sql.struct(column_no="column_no", raw_text=variant.text(_RAW_VALUE))
    return f"transform({invalid_columns}, column_no -> {error})"


def _status_expr(mapping: Mapping) -> str:
    time_columns = _column_indexes_of_types(mapping, DATE, TIMESTAMP)
    n_data_columns = f"size(texts) - {N_METADATA_COLUMNS}"
    return f"""CASE
        WHEN exists(faults, fault -> array_contains({time_columns}, fault.column_no)) THEN 'DROPPED'
        WHEN {n_data_columns} > 0 AND texts[0] IS NULL
            AND forall(slice(texts, 1, {n_data_columns}), text -> text IS NULL)
            AND forall(faults, fault -> fault.column_no >= {n_data_columns}) THEN 'BLANK'
        WHEN size(faults) > 0 THEN 'BAD_NUMBER'
        ELSE 'OK'
    END"""


def _column_indexes_of_types(mapping: Mapping, *types: str) -> str:
    return _lookup_by_spec(
        [
            [
                index
                for index, column in enumerate(spec.columns)
                if column.read_type in types
            ]
            for spec in mapping.row_specs
        ]
    )


def _lookup_by_spec(by_spec: list[list[int]]) -> str:
    return f"{sql.typed_literal(by_spec, 'array<array<int>>')}[raw.spec_no]"
