"""Archiving of old audit rows for closed messages, while retaining all finished event ids."""

from datetime import datetime

from pyspark.sql import DataFrame

from eventloom.operators import audit
from eventloom.operators.frames import aggregate, union_all
from eventloom.operators.skew import lookup


def flag_archivable(audit_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Add an `is_archivable` flag to each audit row.

    Rows with the same partition and offset are archived together, once all are older than `cutoff`
    and one has a terminal status. This keeps open messages in the live table. Rows without a valid
    partition and offset are archived by age alone.
    """
    is_before_cutoff = f"audit_ts < TIMESTAMP_NTZ '{cutoff}'"
    with_position = audit_df.selectExpr("*", f"{audit.POSITION_EXPR} AS position")
    position_flags = aggregate(
        with_position,
        ["position"],
        f"bool_and({is_before_cutoff}) AND bool_or({audit.IS_CLOSING}) AS is_over",
    )
    return lookup(with_position, position_flags, "position").selectExpr(
        *audit_df.columns,
        f"IF(position IS NULL, {is_before_cutoff}, is_over) IS TRUE AS is_archivable",
    )


def get_first_finish_times(
    audit_df: DataFrame, previous: DataFrame | None
) -> DataFrame:
    """Return the earliest `finished_at` per `event_id` across `audit_df` and a previous result."""
    current = audit.get_finished_events(audit_df).withColumnRenamed(
        "audit_ts", "finished_at"
    )
    combined = union_all(df for df in (current, previous) if df is not None)
    return aggregate(combined, ["event_id"], "min(finished_at) AS finished_at").orderBy(
        "event_id"
    )


def count_by_id(
    live: DataFrame, archive: DataFrame, finish_times: DataFrame
) -> DataFrame:
    """Return the live and archived row counts and the first finish time for each event id."""
    id_expr = f"coalesce(evnt_id, '{audit.UNKNOWN_ID}') AS evnt_id"
    combined = live.selectExpr(id_expr, "true AS is_live").union(
        archive.selectExpr(id_expr, "false")
    )
    counts = aggregate(
        combined,
        ["evnt_id"],
        "count_if(is_live) AS n_live",
        "count_if(NOT is_live) AS n_archived",
    )
    return counts.join(
        finish_times.withColumnRenamed("event_id", "evnt_id"), "evnt_id", "left"
    )
