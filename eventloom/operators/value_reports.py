"""Value-level reports on shredded rows: parsed values, parse failures and column coverage."""

from pyspark.sql import DataFrame

from eventloom.functions import coerce, sql
from eventloom.functions.coerce import DATE, NUMBER, TIMESTAMP
from eventloom.operators.envelope import POSITION
from eventloom.operators.frames import aggregate
from eventloom.plans.mapping import Mapping
from eventloom.plans.walk import NODE_POS

_FIELD_SCHEMA = """struct<spec_id: string, field_id: string, table_name: string, column_name: string,
                   read_type: string, is_load_time: boolean>"""


def _fields(mapping: Mapping) -> str:
    """Build a SQL literal of mapped column metadata, indexed by `spec_no` and then `column_no`."""
    metadata = [
        [
            {
                "spec_id": spec.spec_id,
                "field_id": column.field_id,
                "table_name": spec.table,
                "column_name": column.name,
                "read_type": column.read_type,
                "is_load_time": column.is_load_time,
            }
            for column in spec.columns
        ]
        for spec in mapping.row_specs
    ]
    return sql.typed_literal(metadata, f"array<array<{_FIELD_SCHEMA}>>")


def list_values(rows: DataFrame, mapping: Mapping) -> DataFrame:
    """Unpivot all targets' shredded rows to one row per non-null value, excluding load times."""
    values = rows.selectExpr(
        *POSITION, "spec_no", NODE_POS, "posexplode(texts) AS (column_no, text)"
    ).selectExpr("*", f"{_fields(mapping)}[spec_no][column_no] AS field")
    is_number = f"field.read_type = '{NUMBER}'"
    is_time = f"field.read_type IN ('{DATE}', '{TIMESTAMP}')"
    return values.filter("text IS NOT NULL AND NOT field.is_load_time").selectExpr(
        *POSITION,
        "field.spec_id",
        "node_pos",
        "field.field_id",
        "field.table_name",
        "field.column_name",
        f"IF({is_number} OR {is_time}, NULL, text) AS value_text",
        f"IF({is_number}, CAST(text AS {coerce.SPARK_TYPES[NUMBER]}), NULL) AS value_number",
        f"IF({is_time}, CAST(text AS TIMESTAMP_NTZ), NULL) AS value_time",
    )


def list_bad_values(shredded: DataFrame, mapping: Mapping) -> DataFrame:
    """Return one row per value that can't be parsed as its type, with its location and raw text."""
    errors = shredded.selectExpr(*POSITION, "inline_outer(bad_values)").filter(
        "spec_no IS NOT NULL"
    )
    return errors.selectExpr(
        "*", f"{_fields(mapping)}[spec_no][column_no] AS field"
    ).selectExpr(
        *POSITION,
        "field.spec_id",
        NODE_POS,
        "field.field_id",
        "field.table_name",
        "field.column_name",
        "field.read_type AS logical_datatype",
        "raw_text",
    )


def measure_coverage(shredded: DataFrame, mapping: Mapping) -> DataFrame:
    """Count the populated, null and invalid values of each mapped column across its spec's rows."""
    values = shredded.selectExpr("inline_outer(rows)").selectExpr(
        "spec_no",
        "check.faults.column_no AS bad_columns",
        "posexplode(texts) AS (column_no, text)",
    )
    counts = aggregate(
        values,
        ["spec_no", "column_no"],
        "count(*) AS n_rows",
        "count(text) AS n_filled",
        "count_if(array_contains(bad_columns, column_no)) AS n_bad",
    ).selectExpr("*", "n_rows - n_filled - n_bad AS n_null")
    fields = shredded.sparkSession.sql(
        f"SELECT posexplode({_fields(mapping)}) AS (spec_no, fields)"
    ).selectExpr("spec_no", "posexplode(fields) AS (column_no, field)")
    return fields.join(counts, ["spec_no", "column_no"], "left").selectExpr(
        "field.spec_id",
        "field.field_id",
        "field.table_name",
        "field.column_name",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("n_rows", "n_filled", "n_null", "n_bad")
        ),
    )
