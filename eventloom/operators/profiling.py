"""Profile the structure of published payloads and detect unmapped fields."""

from functools import partial

from pyspark.sql import DataFrame

from eventloom.functions import sql, variant
from eventloom.operators.envelope import PAYLOAD, PUBLISHER_ID, read_events
from eventloom.operators.frames import aggregate
from eventloom.plans.mapping import Mapping
from eventloom.plans.walk import Node, Visit, walk

_PATH_VALUE_SCHEMA = "struct<path: string, name: string, value: variant>"


def _flatten_payload(root_path: str, root_name: str, children_expr: str) -> str:
    """Build an array expression containing the payload and all of its nested values.

    `children_expr` yields the children of one `parent`. Nesting depth varies by event, so each
    row is expanded level by level with the `aggregate` higher-order function.
    """
    root_level = f"CAST(array(struct({root_path}, {root_name}, {PAYLOAD})) AS array<{_PATH_VALUE_SCHEMA}>)"
    next_level = (
        f"flatten(transform(element_at(levels, -1), parent -> {children_expr}))"
    )
    return f"""aggregate(
        array_repeat(0, {variant.nesting_depth("msg_value")} - 1),
        array({root_level}),
        (levels, step) -> concat(levels, array({next_level})),
        levels -> flatten(levels))"""


def profile_payloads(messages_df: DataFrame) -> DataFrame:
    """Count values, and the events containing them, per domain, JSON path and JSON type."""
    null_name = sql.literal(None)
    member = sql.struct(
        path="concat(parent.path, '|', one.key)", name=null_name, value="one.value"
    )
    element = sql.struct(path="concat(parent.path, '|[]')", name=null_name, value="one")
    children_expr = f"""coalesce(
        transform(map_entries(try_cast(parent.value AS map<string, variant>)), one -> {member}),
        transform(try_cast(parent.value AS array<variant>), one -> {element}),
        array())"""
    values_expr = _flatten_payload("'payload'", null_name, children_expr)
    typed_paths_expr = f"transform({values_expr}, one -> concat({variant.kind('one.value')}, ' ', one.path))"
    # Emit each event's typed paths twice, once in full and once deduplicated, to save a shuffle.
    exploded_df = (
        read_events(messages_df, exact_integers=False)
        .selectExpr("domain_nm", f"{typed_paths_expr} AS shapes")
        .selectExpr(
            "*", "posexplode(array(shapes, array_distinct(shapes))) AS (list, listed)"
        )
        .selectExpr("domain_nm", "list", "explode(listed) AS shape")
    )
    counts_df = aggregate(
        exploded_df,
        ["domain_nm", "shape"],
        "count_if(list = 0) AS n_values",
        "count_if(list = 1) AS n_events",
    )
    return counts_df.selectExpr(
        "domain_nm",
        "split(shape, ' ', 2)[1] AS json_path",
        "split(shape, ' ', 2)[0] AS json_kind",
        "n_values",
        "n_events",
    )


def extract_scalar_attributes(messages_df: DataFrame) -> DataFrame:
    """Extract every string, number and boolean attribute of the payload nodes, at any depth."""
    member = sql.struct(
        path="concat_ws('|', parent.path, parent.name)",
        name="one.key",
        value="one.value",
    )
    children_expr = f"""flatten(transform(
        array_compact({variant.elements("parent.value", "map<string, variant>")}),
        node -> transform(map_entries(node), one -> {member})))"""
    values_expr = _flatten_payload(sql.literal(None), "'payload'", children_expr)
    return (
        read_events(messages_df)
        .selectExpr("domain_nm", f"inline({values_expr})")
        .filter(f"path IS NOT NULL AND {variant.is_scalar('value')}")
        .selectExpr("domain_nm", "path AS node_path", "name AS attribute_name", "value")
    )


def find_unmapped_fields(messages_df: DataFrame, mapping: Mapping) -> DataFrame:
    """Find fields of mapped nodes whose names appear nowhere in the domain's mapping."""

    def emit(domain: str, path: tuple[str, ...], parent: Node) -> str:
        nodes = variant.elements(parent.member(path[-1]), "map<string, struct<>>")
        known_names = sql.literal(sorted(mapping.known_names[domain]))
        field_struct = sql.struct(
            spec_path=sql.literal("|".join(path)), member_name="name"
        )
        field_names = (
            f"flatten(transform(array_compact({nodes}), node -> map_keys(node)))"
        )
        unmapped_names = (
            f"filter({field_names}, name -> NOT array_contains({known_names}, name))"
        )
        return f"transform({unmapped_names}, name -> {field_struct})"

    mapped_paths = {
        (spec.domain, spec.path) for spec in mapping.specs if spec.domain and spec.path
    }
    visits = [
        Visit(domain, path[:-1], partial(emit, domain, path))
        for domain, path in sorted(mapped_paths)
    ]
    unmapped_expr = walk(visits, "struct<spec_path: string, member_name: string>")
    unmapped_df = (
        read_events(messages_df)
        .selectExpr("*", f"{PUBLISHER_ID} AS publisher", f"{unmapped_expr} AS found")
        .selectExpr("domain_nm", "received_at", "publisher", "inline_outer(found)")
        .filter("member_name IS NOT NULL")
    )
    return aggregate(
        unmapped_df,
        ["domain_nm", "spec_path", "member_name"],
        "count(*) AS n_nodes",
        "count(DISTINCT publisher) AS n_publishers",
        "min(received_at) AS first_seen_at",
    )
