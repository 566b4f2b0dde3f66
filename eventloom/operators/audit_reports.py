"""Audit trail reports: event status, unprocessed messages and processing latency."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from eventloom.functions.sql import literal
from eventloom.functions.times import epoch_micros, micros_between
from eventloom.operators.audit import (
    IS_CLOSING,
    IS_FINISH,
    IS_REJECTION,
    IS_START,
    RESULT_TEXTS,
    UNKNOWN_ID,
    get_finished_events,
    parse_positions,
)
from eventloom.operators.envelope import DEFAULT_DOMAIN, POSITION
from eventloom.operators.frames import aggregate
from eventloom.operators.packed import bitmap_anti_join
from eventloom.operators.skew import (
    RunningAggregate,
    lookup,
    semi_join,
    with_running_aggregates,
)
from eventloom.sources.scratch import ScratchSpace

_IS_UNCOMMITTED = "(committed_offset IS NULL OR msg_offset >= committed_offset)"


def summarize_event_status(audit: DataFrame) -> DataFrame:
    """Return the start, rejection and finish counts and the latest status per event ID."""
    deduplicated = audit.filter(f"evnt_id <> '{UNKNOWN_ID}'").distinct()
    return aggregate(
        deduplicated,
        ["evnt_id"],
        f"count_if({IS_START}) AS n_starts",
        f"count_if({IS_REJECTION}) AS n_rejects",
        f"count_if({IS_FINISH}) AS n_finishes",
        "min(audit_ts) AS first_ts",
        "max(audit_ts) AS last_ts",
        f"min_by(stat, struct(-{epoch_micros('audit_ts')}, stat)) AS last_stat",
        f"""min(audit_ts) FILTER (WHERE {IS_REJECTION}) < min(audit_ts) FILTER (WHERE {IS_FINISH})
            IS TRUE AS recovered""",
    )


def find_stuck_messages(audit: DataFrame) -> DataFrame:
    """Find messages that started but never closed, flagging event IDs that finished elsewhere."""
    stuck = aggregate(
        parse_positions(audit),
        POSITION,
        "min(evnt_id) AS event_id",
        "min(audit_ts) AS started_at",
        "count(DISTINCT audit_ts) AS n_starts",
        f"bool_or({IS_CLOSING}) AS is_closed",
    ).filter("NOT is_closed")
    finished = (
        get_finished_events(audit)
        .selectExpr("event_id", "true AS is_finished")
        .distinct()
    )
    return lookup(stuck, finished, "event_id").selectExpr(
        *POSITION,
        "event_id AS evnt_id",
        "started_at",
        "n_starts",
        "is_finished IS TRUE AS finished_elsewhere",
    )


def get_committed_offsets(audit: DataFrame) -> DataFrame:
    """Return each partition's `committed_offset`: its highest closed offset plus one.

    The result is materialized so that Spark has size statistics without shuffling any messages.
    """
    closed = parse_positions(audit.filter(IS_CLOSING))
    offsets = aggregate(
        closed, ["msg_partition"], "max(msg_offset) + 1 AS committed_offset"
    )
    return ScratchSpace(audit.sparkSession).keep(offsets)


def find_pending_messages(messages: DataFrame, audit: DataFrame) -> DataFrame:
    """Find messages with no closing audit row, including any below the committed offset.

    Those below it are matched on partition and offset only, to avoid shuffling message values.
    """
    with_offsets = lookup(messages, get_committed_offsets(audit), "msg_partition")
    committed = with_offsets.filter("msg_offset < committed_offset").select(*POSITION)
    closed = semi_join(committed, parse_positions(audit.filter(IS_CLOSING)), *POSITION)
    return bitmap_anti_join(
        messages, closed, POSITION, ScratchSpace(audit.sparkSession)
    )


def flag_started(messages: DataFrame, audit: DataFrame) -> DataFrame:
    """Add `was_started`: whether the audit trail has a start row for the message's position."""
    starts = (
        parse_positions(audit.filter(IS_START))
        .selectExpr(*POSITION, "true AS started")
        .distinct()
    )
    return lookup(messages, starts, *POSITION).selectExpr(
        *messages.columns, "started IS TRUE AS was_started"
    )


def build_daily_rollup(audit: DataFrame) -> DataFrame:
    """Count closing rows, event IDs and loaded rows by day, domain and reason, with subtotals."""
    reason_cases = " ".join(
        f"WHEN startswith(rslt, {literal(prefix)}) THEN '{outcome}'"
        for outcome, prefix in RESULT_TEXTS.items()
    )
    dimensions = ("audit_day", "domain_nm", "reason")
    closing_rows = audit.filter(IS_CLOSING).distinct()
    totals = (
        closing_rows.selectExpr(
            "CAST(CAST(audit_ts AS DATE) AS STRING) AS audit_day",
            f"coalesce(domain_nm, '{DEFAULT_DOMAIN}') AS domain_nm",
            f"CASE {reason_cases} ELSE 'OTHER' END AS reason",
            f"nullif(evnt_id, '{UNKNOWN_ID}') AS known_id",
            "rec_pros",
        )
        .rollup(*dimensions)
        .agg(
            expr("bit_count(grouping_id()) AS rollup_level"),
            expr("count(*) AS n_rows"),
            expr("count(DISTINCT known_id) AS n_event_ids"),
            expr("sum(rec_pros) AS rows_loaded"),
        )
    )
    label_exprs = (f"coalesce({name}, 'ALL') AS {name}" for name in dimensions)
    return totals.selectExpr(
        "rollup_level", *label_exprs, "n_rows", "n_event_ids", "rows_loaded"
    )


def find_offset_gaps(audit: DataFrame) -> DataFrame:
    """Find ranges of missing offsets between the audited offsets of each partition."""
    positions = with_running_aggregates(
        parse_positions(audit).select(*POSITION).distinct(),
        ["msg_partition"],
        "msg_offset",
        ScratchSpace(audit.sparkSession),
        previous=RunningAggregate("max", "msg_offset"),
    )
    return positions.filter("msg_offset - previous > 1").selectExpr(
        "msg_partition",
        "previous + 1 AS gap_start",
        "msg_offset - 1 AS gap_end",
        "msg_offset - previous - 1 AS n_missing",
    )


def find_unreconciled_rows(loaded_rows: DataFrame, audit: DataFrame) -> DataFrame:
    """Find loaded rows whose `bn_event_id` has not finished, and add their audit status."""
    audit_status = aggregate(
        audit,
        ["evnt_id AS bn_event_id"],
        f"bool_or({IS_FINISH}) AS is_finished",
        f"bool_or({IS_CLOSING}) AS is_closed",
        "max(audit_ts) AS last_audit_ts",
    )
    finding_expr = """CASE
        WHEN bn_event_id IS NULL THEN 'NO_ID'
        WHEN last_audit_ts IS NULL THEN 'UNAUDITED'
        WHEN is_closed THEN 'REJECTED'
        ELSE 'OPEN'
    END AS finding"""
    unfinished = lookup(loaded_rows, audit_status, "bn_event_id").filter(
        "is_finished IS NOT TRUE"
    )
    return unfinished.selectExpr(*loaded_rows.columns, finding_expr, "last_audit_ts")


def compute_partition_lag(messages: DataFrame, audit: DataFrame) -> DataFrame:
    """Compute each partition's consumer lag and when its oldest uncommitted message arrived."""
    return aggregate(
        lookup(messages, get_committed_offsets(audit), "msg_partition"),
        ["msg_partition"],
        "max(msg_offset) + 1 AS end_offset",
        "max(committed_offset) AS committed_offset",
        f"count_if({_IS_UNCOMMITTED}) AS n_waiting",
        f"min(received_at) FILTER (WHERE {_IS_UNCOMMITTED}) AS oldest_waiting_at",
    )


def get_processing_runs(audit: DataFrame) -> DataFrame:
    """Return the `duration_ms` of each message position and domain that started and then finished.

    A run `is_unambiguous` if it has exactly one start and one finish.
    """
    run_rows = parse_positions(
        audit.filter(f"domain_nm IS NOT NULL AND ({IS_START} OR {IS_FINISH})")
    )
    elapsed_micros = micros_between(
        f"min(audit_ts) FILTER (WHERE {IS_START})",
        f"min(audit_ts) FILTER (WHERE {IS_FINISH})",
    )
    return aggregate(
        run_rows,
        [*POSITION, "domain_nm"],
        f"{elapsed_micros} / 1000 AS duration_ms",
        f"max(rec_pros) FILTER (WHERE {IS_FINISH}) AS row_count",
        "count(*) = 2 AS is_unambiguous",
    ).filter("duration_ms >= 0")


def compute_duration_quantiles(audit: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute p50, p95 and p99 processing time per domain, with rank error up to 1 / `accuracy`."""
    return aggregate(
        get_processing_runs(audit),
        ["domain_nm"],
        "count(*) AS n_runs",
        f"approx_percentile(duration_ms, array(0.5, 0.95, 0.99), {accuracy}) AS ms",
    ).selectExpr(
        "domain_nm", "n_runs", "ms[0] AS p50_ms", "ms[1] AS p95_ms", "ms[2] AS p99_ms"
    )


def fit_processing_time(audit: DataFrame) -> DataFrame:
    """Fit a least squares regression of processing time on rows per event for each domain."""
    regression_stats = aggregate(
        get_processing_runs(audit.distinct()).filter("is_unambiguous"),
        ["domain_nm"],
        "count(*) AS n_runs",
        "count(*) >= 3 AND min(row_count) < max(row_count) AS is_determined",
        *(
            f"regr_{name}(duration_ms, row_count) AS {name}"
            for name in ("intercept", "slope", "syy", "sxy")
        ),
    )
    return regression_stats.selectExpr(
        "domain_nm",
        "n_runs",
        "IF(is_determined, intercept, NULL) AS base_ms",
        "IF(is_determined, slope, NULL) AS ms_per_row",
        "IF(is_determined, sqrt(greatest(syy - slope * sxy, 0) / n_runs), NULL) AS rmse_ms",
    )
