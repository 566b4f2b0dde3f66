"""Jobs that monitor the consumer using its audit trail and logs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from eventloom.jobs.inputs import open_output_warehouse, open_warehouse
from eventloom.operators import archiving, audit_reports, logs
from eventloom.operators.frames import union_all
from eventloom.parallel import run_concurrently
from eventloom.sources.scratch import ScratchSpace
from eventloom.sources.tables import (
    AUDIT_TABLE,
    FINISHED_IDS,
    STORED_TARGET_DOMAINS,
    read_table,
    row_identity,
)


def audit_event_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retry history and current status of each audited event ID."""
    return audit_reports.summarize_event_status(
        read_table(spark, data_dir, AUDIT_TABLE)
    )


def audit_stuck_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that started processing but never reached a terminal status."""
    return audit_reports.find_stuck_messages(read_table(spark, data_dir, AUDIT_TABLE))


def audit_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outcomes and loaded rows per day, domain and reason, with subtotals."""
    return audit_reports.build_daily_rollup(read_table(spark, data_dir, AUDIT_TABLE))


def audit_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges that the consumer advanced past without writing audit records."""
    return audit_reports.find_offset_gaps(read_table(spark, data_dir, AUDIT_TABLE))


def audit_target_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find target rows with no matching finished event in the audit trail."""
    target_rows = union_all(
        read_table(spark, data_dir, table).selectExpr(
            *row_identity(table), "bn_event_id"
        )
        for table in STORED_TARGET_DOMAINS
    )
    return audit_reports.find_unreconciled_rows(
        target_rows, read_table(spark, data_dir, AUDIT_TABLE)
    )


def audit_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = datetime(2024, 3, 1),
) -> DataFrame:
    """Archive closed audit records from before `cutoff`, and return row counts per event ID.

    Appends to `audit_archive` and writes the remaining rows to `audit_live`. Together, `audit_live`
    and `finished_ids` can seed a consumer in place of the full audit trail. All three tables are
    updated atomically, and rows that are already archived are skipped.
    """
    warehouse = open_warehouse(spark, data_dir, output_dir)
    audit = read_table(spark, data_dir, AUDIT_TABLE)
    archived = warehouse.read("audit_archive")
    audit = audit if archived is None else audit.exceptAll(archived)
    with warehouse.batches.new_batch() as batch, ScratchSpace(spark) as scratch:
        flagged = scratch.keep(archiving.flag_archivable(audit, cutoff))
        finished_ids = archiving.get_first_finish_times(
            flagged, warehouse.read(FINISHED_IDS)
        )
        archivable_rows = flagged.filter("is_archivable").select(audit.columns)
        live_rows = flagged.filter("NOT is_archivable").select(audit.columns)
        run_concurrently(
            spark,
            [
                lambda: warehouse.append("audit_archive", archivable_rows, batch),
                lambda: warehouse.replace("audit_live", live_rows, batch),
                lambda: warehouse.replace(FINISHED_IDS, finished_ids, batch),
            ],
        )
    tables = map(warehouse.read, ["audit_live", "audit_archive", FINISHED_IDS])
    return archiving.count_by_id(*tables)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumer lag per topic partition from the audit trail."""
    return audit_reports.compute_partition_lag(
        read_table(spark, data_dir, "event_messages"),
        read_table(spark, data_dir, AUDIT_TABLE),
    )


def approx_processing_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 95th and 99th percentile of each domain's processing time."""
    return audit_reports.compute_duration_quantiles(
        read_table(spark, data_dir, AUDIT_TABLE)
    )


def learn_processing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each domain's fixed and per-row processing time, for capacity planning."""
    return audit_reports.fit_processing_time(read_table(spark, data_dir, AUDIT_TABLE))


def _read_parsed_log(
    spark: SparkSession, data_dir: str, scratch: ScratchSpace
) -> DataFrame:
    return scratch.keep(logs.parse_lines(read_table(spark, data_dir, "consumer_log")))


def log_parse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the console log into a typed table, and quarantine lines that aren't log records."""
    warehouse = open_output_warehouse(spark, output_dir)
    with ScratchSpace(spark) as scratch:
        lines = _read_parsed_log(spark, data_dir, scratch)
        records = lines.filter("is_record").select(*logs.RECORD_COLUMNS)
        unparsed_lines = lines.filter("NOT is_record").select(
            "log_file", "line_no", "log_line"
        )
        written_records, _ = run_concurrently(
            spark,
            [
                lambda: warehouse.replace("log_records", records),
                lambda: warehouse.replace("log_quarantine", unparsed_lines),
            ],
        )
    return written_records


def log_stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stage's duration and its failed and incomplete run counts from the logs."""
    with ScratchSpace(spark) as scratch:
        records = _read_parsed_log(spark, data_dir, scratch).filter("is_record")
        return ScratchSpace(spark).keep(logs.compute_stage_durations(records, scratch))
