"""Compensating deletes for loaded but unpublished events, and their impact on dependent rows."""

from pyspark.sql import DataFrame

from eventloom.functions.sql import literal
from eventloom.operators.audit import get_finished_events
from eventloom.operators.chains import resolve_chains
from eventloom.operators.skew import lookup, without_match
from eventloom.plans.targets import EVENT_COLUMN
from eventloom.sources.scratch import ScratchSpace

# Prefix of the audit result for an event that was loaded but not published.
_PUBLISH_FAILED_TEXT = "Not Finished - Kafka Server down"


def find_unpublished_events(audit: DataFrame) -> DataFrame:
    """Return the `event_id` and `domain_nm` of events that failed to publish and never finished."""
    publish_failures = audit.filter(
        f"startswith(rslt, {literal(_PUBLISH_FAILED_TEXT)})"
    )
    failed_events = (
        publish_failures.selectExpr("evnt_id AS event_id", "domain_nm")
        .dropna()
        .distinct()
    )
    return without_match(failed_events, get_finished_events(audit), "event_id")


def flag_deleted(df: DataFrame, domain: str, failed_events: DataFrame) -> DataFrame:
    """Add a `deleted` flag marking the target rows loaded by the domain's failed events."""
    failed_ids = failed_events.filter(f"domain_nm = {literal(domain)}").selectExpr(
        f"event_id AS {EVENT_COLUMN}", "true AS has_failed"
    )
    flagged = lookup(df, failed_ids, EVENT_COLUMN)
    return flagged.selectExpr(*df.columns, "has_failed IS TRUE AS deleted")


def find_cascading_deletes(df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return deleted rows and their transitive dependents, with their `distance` in hops.

    `df` has `table_name`, `row_key` and `deleted`, plus `parent_table` and `parent_key`, which
    identify each row's parent.
    """
    edges = df.selectExpr(
        "concat(table_name, ':', row_key) AS node",
        "concat(parent_table, ':', parent_key) AS next",
        "deleted AS is_end",
        "IF(deleted, 0, 1) AS trail",
    )
    return resolve_chains(edges, "far + trail", scratch).selectExpr(
        "split(node, ':', 2)[0] AS table_name",
        "split(node, ':', 2)[1] AS row_key",
        "trail AS distance",
    )
