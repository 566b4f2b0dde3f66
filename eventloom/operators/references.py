"""Referential integrity checks for values that the mapping requires to exist in a stored table.

References from all rules are joined to all referenced columns at once, so the number of joins
doesn't grow with the number of rules.
"""

import logging
from collections import abc, defaultdict
from functools import partial

from pyspark.sql import DataFrame

from eventloom.functions import sql, variant
from eventloom.operators.envelope import POSITION, read_events
from eventloom.operators.frames import aggregate, union_all
from eventloom.operators.skew import without_match
from eventloom.plans.bindings import FirstFieldAtPath
from eventloom.plans.mapping import Mapping, ReferenceRule, Spec
from eventloom.plans.walk import NODE_POS, Event, Node, Visit, walk
from eventloom.sources.scratch import ScratchSpace

Tables = abc.Mapping[str, DataFrame]
Rules = list[tuple[Spec, ReferenceRule]]

_REFERENCE_SCHEMA = """struct<spec_id: string, field_id: string,
                       ri_table: string, ri_column: string, ri_value: string>"""
_STORED_REFERENCE_SCHEMA = """struct<column_name: string,
                              ri_table: string, ri_column: string, ri_value: string>"""
_REFERENCE_JOIN_KEYS = ["ri_table", "ri_column", "ri_value"]

log = logging.getLogger(__name__)


def get_applicable_rules(
    mapping: Mapping, tables: Tables, every: bool = False
) -> Rules:
    """Return the rules that reference a stored string column.

    Only the last rule of each spec is considered unless `every` is set.
    """
    applicable_rules = []
    for spec in filter(lambda spec: spec.is_sound, mapping.specs):
        for rule in spec.rules if every else spec.rules[-1:]:
            if (
                rule.table in tables
                and (rule.column, "string") in tables[rule.table].dtypes
            ):
                applicable_rules.append((spec, rule))
            elif rule.table:
                log.warning(
                    "The rule of field %s names no stored string column.", rule.field_id
                )
    return applicable_rules


def first_references(rules: Rules) -> str:
    """Build an array of an event's references in spec order, using each list's first element."""
    references_by_domain = defaultdict(list)
    for spec, rule in rules:
        value = FirstFieldAtPath(spec.path, rule.attribute).value(Event())
        references_by_domain[spec.domain].append(
            sql.let("found", value, _reference_struct(spec, rule, "found"))
        )
    branches = {
        domain: sql.array(references)
        for domain, references in references_by_domain.items()
    }
    return sql.case_when(
        "domain_nm", branches, f"CAST(array() AS array<{_REFERENCE_SCHEMA}>)"
    )


def all_references(rules: Rules) -> str:
    """Build an array of an event's references in spec order, using every list element."""
    return f"sort_array(({_indexed_references_expr(rules)}).reference)"


def find_failing_events(
    events_df: DataFrame, rules: Rules, tables: Tables
) -> DataFrame:
    """Return events with unmatched `references`, replacing that column with the first `failure`."""
    passthrough_cols = [name for name in events_df.columns if name != "references"]
    unmatched_df = _find_unmatched_references(
        events_df.selectExpr(*passthrough_cols, "inline(references)"), rules, tables
    )
    return aggregate(
        unmatched_df,
        passthrough_cols,
        "min(struct(spec_id, ri_table, ri_value)) AS failure",
    )


def first_failure(events_df: DataFrame, rules: Rules, tables: Tables) -> DataFrame:
    """Replace each event's `references` with `failure`: the first unmatched reference, or null.

    Only unmatched references are aggregated. Events are materialized to avoid parsing them twice.
    """
    events_df = ScratchSpace(events_df.sparkSession).keep(events_df)
    failures_df = find_failing_events(
        events_df.select(*POSITION, "references"), rules, tables
    )
    return events_df.drop("references").join(failures_df, [*POSITION], "left")


def check_first_nodes(
    messages_df: DataFrame, mapping: Mapping, tables: Tables
) -> DataFrame:
    """Return each event with its `failure`, checking each spec's last rule on the first node."""
    rules = get_applicable_rules(mapping, tables)
    return first_failure(_extract_event_references(messages_df, rules), rules, tables)


def find_first_node_failures(
    messages_df: DataFrame, mapping: Mapping, tables: Tables
) -> DataFrame:
    """Run the same check as `check_first_nodes`, but return only the failing events."""
    rules = get_applicable_rules(mapping, tables)
    return find_failing_events(
        _extract_event_references(messages_df, rules), rules, tables
    )


def check_all_nodes(
    messages_df: DataFrame, mapping: Mapping, tables: Tables
) -> DataFrame:
    """Check every rule on every node and return all unmatched references."""
    rules = get_applicable_rules(mapping, tables, every=True)
    references_expr = _indexed_references_expr(rules)
    references_df = (
        read_events(messages_df)
        .selectExpr(*POSITION, f"inline({references_expr})")
        .selectExpr(*POSITION, NODE_POS, "reference.*")
    )
    unmatched_df = _find_unmatched_references(references_df, rules, tables)
    return unmatched_df.select(
        *POSITION, "spec_id", "field_id", "node_pos", *_REFERENCE_JOIN_KEYS
    )


def check_stored_rows(
    mapping: Mapping, tables: Tables, key_columns: abc.Mapping[str, str]
) -> DataFrame:
    """Return the stored values that violate a reference rule on their column.

    `key_columns` maps each table to check to the column that identifies its rows.
    Null references are ignored.
    """
    rules = get_applicable_rules(mapping, tables, every=True)

    def extract_references(table: str, key: str) -> DataFrame:
        foreign_keys = {
            (rule.own_column, rule.table, rule.column)
            for spec, rule in rules
            if spec.table == table and rule.own_column in tables[table].columns
        }
        references_expr = sql.array(
            sql.struct(
                column_name=sql.literal(name),
                ri_table=sql.literal(ri_table),
                ri_column=sql.literal(ri_column),
                ri_value=f"CAST({sql.identifier(name)} AS STRING)",
            )
            for name, ri_table, ri_column in sorted(foreign_keys)
        )
        return tables[table].selectExpr(
            f"{sql.literal(table)} AS table_name",
            f"CAST({sql.identifier(key)} AS STRING) AS row_key",
            f"inline(CAST({references_expr} AS array<{_STORED_REFERENCE_SCHEMA}>))",
        )

    references_df = union_all(
        extract_references(*item) for item in key_columns.items()
    ).dropna(subset="ri_value")
    return _find_unmatched_references(references_df, rules, tables).select(
        references_df.columns
    )


def _extract_event_references(messages_df: DataFrame, rules: Rules) -> DataFrame:
    references_expr = f"{first_references(rules)} AS references"
    return read_events(messages_df).selectExpr(
        *POSITION, "received_at", "event_id", references_expr
    )


def _indexed_references_expr(rules: Rules) -> str:
    def emit(spec: Spec, rule: ReferenceRule, node: Node) -> str:
        reference = _reference_struct(spec, rule, node.member(rule.attribute))
        return sql.array([sql.struct(indexes=node.position, reference=reference)])

    visits = [
        Visit(spec.domain, spec.path, partial(emit, spec, rule)) for spec, rule in rules
    ]
    return walk(visits, f"struct<indexes: array<int>, reference: {_REFERENCE_SCHEMA}>")


def _reference_struct(spec: Spec, rule: ReferenceRule, value: str) -> str:
    return sql.struct(
        spec_id=sql.literal(spec.spec_id),
        field_id=sql.literal(rule.field_id),
        ri_table=sql.literal(rule.table),
        ri_column=sql.literal(rule.column),
        ri_value=variant.text(value),
    )


def _find_unmatched_references(
    references_df: DataFrame, rules: Rules, tables: Tables
) -> DataFrame:
    lookup_dfs = [
        tables[table].selectExpr(
            f"{sql.literal(table)} AS ri_table",
            f"{sql.literal(column)} AS ri_column",
            f"{sql.identifier(column)} AS ri_value",
        )
        for table, column in sorted({(rule.table, rule.column) for _, rule in rules})
    ]
    return (
        without_match(references_df, union_all(lookup_dfs), *_REFERENCE_JOIN_KEYS)
        if lookup_dfs
        else references_df
    )
