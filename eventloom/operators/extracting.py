"""Extract flat, typed rows from an event path specified in code rather than in the mapping."""

from pyspark.sql import DataFrame

from eventloom.functions import coerce, sql, variant
from eventloom.operators.envelope import (
    EVENT_TIME,
    PAYLOAD,
    POSITION,
    read_domain_events,
    read_events,
)
from eventloom.plans.bindings import NO_ENTITY, Binding
from eventloom.plans.walk import NODE_POS, Node, Visit, walk


def shred_path(
    messages: DataFrame, domain: str | None, path: str, **columns: tuple[Binding, str]
) -> DataFrame:
    """Return one row per object at the `|`-delimited event `path`, optionally filtered by domain.

    Each keyword argument defines a column as a binding and a logical type. Values that fail
    coercion become null and set `has_bad_value`. Rows also include the message's position,
    `received_at`, `event_id`, `event_time` and the object's location (`indexes`, `node_pos`).
    """

    def emit_row(node: Node) -> str:
        raw_values = {
            f"sent_{name}": binding.value(node)
            for name, (binding, _) in columns.items()
        }
        return sql.array([sql.struct(indexes=node.position, **raw_values)])

    fields_ddl = "".join(f", sent_{name}: variant" for name in columns)
    visit = Visit(None, tuple(filter(None, path.split("|"))), emit_row)
    rows_expr = walk([visit], f"struct<indexes: array<int>{fields_ddl}>")
    events = read_domain_events(messages, domain) if domain else read_events(messages)

    string_exprs = [f"CAST(sent_{name} AS STRING) AS shown_{name}" for name in columns]
    typed_exprs = {
        name: coerce.coerce_value(f"sent_{name}", logical_type, f"shown_{name}")
        for name, (_, logical_type) in columns.items()
    }
    error_conditions = [
        f"({name} IS NULL AND NOT {coerce.is_empty(f'sent_{name}')})"
        for name, (_, logical_type) in columns.items()
        if logical_type in coerce.STRICT_TYPES
    ]
    lineage_columns = [
        name for name in (*POSITION, "received_at", "event_id") if name not in columns
    ]
    # Pass the typed values through a generator so that downstream filters don't re-evaluate them.
    return (
        events.selectExpr(
            *lineage_columns, f"{EVENT_TIME} AS event_time", f"{rows_expr} AS found"
        )
        .selectExpr(*lineage_columns, "event_time", "inline_outer(found)")
        .filter("indexes IS NOT NULL")
        .selectExpr("*", *string_exprs)
        .selectExpr("*", f"inline(array({sql.struct(**typed_exprs)}))")
        .selectExpr(
            *lineage_columns,
            "event_time",
            "indexes",
            NODE_POS,
            *columns,
            f"{' OR '.join(error_conditions) or 'false'} AS has_bad_value",
        )
    )


def shred_scalars(
    messages: DataFrame, domain: str, array_field: str, output_column: str
) -> DataFrame:
    """Explode a payload array's strings, numbers and booleans into `output_column` as text."""
    items = sql.let(
        "list", variant.member(PAYLOAD, array_field), variant.elements("list")
    )
    return (
        read_domain_events(messages, domain)
        .selectExpr(*POSITION, "event_id", f"posexplode({items}) AS (item_no, item)")
        .filter(variant.is_scalar("item"))
        .selectExpr(
            *POSITION,
            "item_no",
            "event_id",
            f"{sql.literal(NO_ENTITY)} AS entity_id",
            f"{variant.text('item')} AS {output_column}",
        )
    )
