"""Lineage and reconciliation reports built from a consumer's warehouse tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from eventloom.consumer import (
    EXCEPTION,
    OUTCOMES,
    PUBLISHED,
    SUSPENSE,
    UNSENT_EXCEPTION,
    UNSENT_SUSPENSE,
)
from eventloom.functions.sql import literal
from eventloom.operators.envelope import DEFAULT_DOMAIN, POSITION
from eventloom.operators.frames import aggregate, from_records, union_all
from eventloom.plans.targets import INTERNAL_COLUMNS, LINEAGE_COLUMNS
from eventloom.sources.tables import AUDIT_TABLE
from eventloom.sources.warehouse import Warehouse

_OUTPUTS = (PUBLISHED, SUSPENSE, EXCEPTION, UNSENT_SUSPENSE, UNSENT_EXCEPTION)


def trace_output_rows(warehouse: Warehouse, targets: Iterable[str]) -> DataFrame:
    """Join each row written to an output or target table to its source message's outcome.

    `output_name` is the name of an output, `audit`, or `table:<target>`.
    """

    def select_lineage(
        name: str, df: DataFrame, partition_col: str, offset_col: str
    ) -> DataFrame:
        exprs = (
            f"int({partition_col}) AS msg_partition",
            f"bigint({offset_col}) AS msg_offset",
        )
        return df.selectExpr(f"{literal(name)} AS output_name", *exprs)

    unseeded = warehouse.without_seeds()
    outputs = unseeded.read_existing(_OUTPUTS)
    tables = unseeded.read_existing(targets)
    lineage_dfs = [
        select_lineage(
            "audit", unseeded.read(AUDIT_TABLE), "partition_nm", "offset_nm"
        ),
        *(select_lineage(name, df, *POSITION) for name, df in outputs.items()),
        *(
            select_lineage(f"table:{name}", df, *LINEAGE_COLUMNS)
            for name, df in tables.items()
        ),
    ]
    outcomes_df = unseeded.read(OUTCOMES).fillna(DEFAULT_DOMAIN, "domain_nm")
    return union_all(lineage_dfs).join(outcomes_df, list(POSITION))


def count_inserted_rows(warehouse: Warehouse, targets: Iterable[str]) -> DataFrame:
    """Return each message's outcome and how many of its rows were inserted rather than skipped."""
    count_expr = "count_if(startswith(output_name, 'table:')) AS n_inserted"
    group_keys = [*POSITION, "event_id", "outcome", "row_count"]
    return aggregate(trace_output_rows(warehouse, targets), group_keys, count_expr)


def summarize_table_changes(
    warehouse: Warehouse, tables: Iterable[str], since: int
) -> DataFrame:
    """Summarize changes from batch `since` onward: added columns (sorted) and row counts."""
    after = warehouse.read_existing(tables)
    before = warehouse.read_existing(after, before=since)
    previous_columns = {name: _get_data_columns(df) for name, df in before.items()}
    schema_changes = [
        {
            "table_name": name,
            "is_new": name not in before,
            "added_columns": sorted(
                _get_data_columns(df) - previous_columns.get(name, set())
            ),
        }
        for name, df in after.items()
    ]
    fields = "table_name: string, is_new: boolean, added_columns: array<string>"
    changes_df = from_records(warehouse.spark, schema_changes, fields)
    if not after:
        return changes_df.selectExpr("*", "0L AS n_before", "0L AS n_after")
    tagged_df = union_all(
        df.selectExpr(
            f"{literal(name)} AS table_name", f"{snapshot is after} AS is_after"
        )
        for snapshot in (before, after)
        for name, df in snapshot.items()
    )
    counts_df = aggregate(
        tagged_df,
        ["table_name"],
        "count_if(NOT is_after) AS n_before",
        "count_if(is_after) AS n_after",
    )
    return changes_df.join(counts_df, "table_name", "left").fillna(0)


def _get_data_columns(df: DataFrame) -> set[str]:
    return {*df.columns} - {*INTERNAL_COLUMNS}
