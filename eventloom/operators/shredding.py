"""Shred nested events into flat, typed rows according to the mapping.

The task that parses an event builds all of its rows as one array, so neither shredding nor
computing the event's load status requires a shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from eventloom.functions.sql import typed_literal
from eventloom.operators.envelope import POSITION, parse_messages
from eventloom.plans.mapping import Mapping
from eventloom.plans.rows import extract_raw_rows, parse_rows
from eventloom.plans.targets import Target

# SQL expressions over the `rows` array column.
_LOAD_STATUS = """CASE
    WHEN exists(rows, row -> row.check.status = 'DROPPED' AND size(row.indexes) = 0)
        THEN 'BAD_MASTER'
    WHEN array_contains(rows.check.status, 'BAD_NUMBER') THEN 'BAD_NUMBER'
    WHEN array_contains(rows.check.status, 'OK') THEN 'OK'
    ELSE 'NO_ROWS'
END"""
_BAD_VALUES = """flatten(transform(
    filter(rows, row -> size(row.check.faults) > 0),
    row -> transform(
        row.check.faults,
        fault -> struct(row.spec_no, row.indexes, fault.column_no, fault.raw_text))))"""


def parse_and_shred(messages: DataFrame, mapping: Mapping) -> DataFrame:
    """Parse messages and add their shredded `rows` and load status.

    `offers` holds the rows to load, and `moves` the move-up keys. Both are empty unless
    `load_status` is OK, so a load is all or nothing per event. `bad_values` lists invalid values.
    """
    return (
        parse_messages(messages)
        .selectExpr("*", f"{extract_raw_rows(mapping)} AS raw_rows")
        .selectExpr("* EXCEPT (raw_rows)", f"{parse_rows('raw_rows', mapping)} AS rows")
        .selectExpr("*", f"{_LOAD_STATUS} AS load_status")
        .selectExpr(
            "*",
            f"IF(load_status = 'OK', {_count('OK')}, 0) AS row_count",
            f"{_count('DROPPED')} AS n_dropped",
            f"{_count('BLANK')} AS n_blank",
            f"IF(load_status = 'OK', {_valid_rows_expr('spec_no', 'texts')}, array()) AS offers",
            f"IF(load_status = 'OK', {_moves(mapping)}, array()) AS moves",
            f"{_BAD_VALUES} AS bad_values",
        )
    )


def shred(messages: DataFrame, mapping: Mapping) -> DataFrame:
    """Apply `parse_and_shred` and keep only the messages that parse as events."""
    return parse_and_shred(messages, mapping).filter("refusal IS NULL")


def get_valid_rows(shredded: DataFrame) -> DataFrame:
    """Explode shredded events into rows, excluding blank rows and rows with invalid values."""
    return shredded.selectExpr(
        *POSITION, f"inline({_valid_rows_expr('spec_no', 'indexes', 'texts')})"
    )


def cast_to_target_schema(
    rows: DataFrame, target: Target, *passthrough_cols: str
) -> DataFrame:
    """Select the shredded rows of one target and cast them to that table's schema."""
    target_rows = rows.filter(col("spec_no").isin(*target.specs))
    return target_rows.selectExpr(*target.projection(), *passthrough_cols)


def _moves(mapping: Mapping) -> str:
    key_indexes = [
        spec.move_up and spec.move_up.key_column_no for spec in mapping.row_specs
    ]
    key_text = f"row.texts[{typed_literal(key_indexes, 'array<int>')}[row.spec_no]]"
    return f"""transform(
        filter(rows, row -> row.anchor IS NOT NULL AND row.check.status = 'OK'),
        (row, move_no) -> struct(row.spec_no, move_no, row.anchor, {key_text} AS key_text))"""


def _rows_with_status(status: str) -> str:
    return f"filter(rows, row -> row.check.status = '{status}')"


def _valid_rows_expr(*fields: str) -> str:
    return f"transform({_rows_with_status('OK')}, row -> struct(row.{', row.'.join(fields)}))"


def _count(status: str) -> str:
    return f"CAST(size({_rows_with_status(status)}) AS BIGINT)"
