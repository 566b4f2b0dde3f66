"""Ingestion jobs for raw messages and their envelopes."""

from pyspark.sql import DataFrame, SparkSession

from eventloom.consumer import QUARANTINE
from eventloom.functions.times import format_timestamp
from eventloom.jobs.inputs import open_output_warehouse, read_messages
from eventloom.operators import catalog, envelope, mapping_table
from eventloom.operators.envelope import POSITION
from eventloom.operators.frames import aggregate
from eventloom.plans.mapping import NO_TABLE
from eventloom.sources.scratch import ScratchSpace
from eventloom.sources.tables import read_table


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each message's JSON validity and type. Malformed messages never fail the job."""
    return envelope.describe_decoding(read_messages(spark, data_dir))


def envelope_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate message envelopes and quarantine incomplete messages with a rejection reason."""
    validated = envelope.gate(read_messages(spark, data_dir)).selectExpr(
        *POSITION,
        "gate",
        "event_id",
        "domain_nm",
        "IF(gate = 'OK', NULL, msg_value) AS msg_value",
    )
    validated = ScratchSpace(spark).keep(validated)
    reason = envelope.quarantine_reason("gate")
    rejected = validated.filter("gate <> 'OK'").selectExpr(
        *POSITION, "msg_value", reason
    )
    open_output_warehouse(spark, output_dir).replace(QUARANTINE, rejected)
    return validated.drop("msg_value")


def envelope_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's envelope as typed columns."""
    return envelope.project_envelope(read_messages(spark, data_dir))


def epoch_ms_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each event's timestamp as in notifications, flagging missing or invalid values."""
    events = envelope.read_events(read_messages(spark, data_dir))
    return events.selectExpr(*POSITION, f"{envelope.EVENT_TIME} AS time").selectExpr(
        *POSITION,
        "time IS NOT NULL AS is_valid",
        f"{format_timestamp('time')} AS time_text",
    )


def domain_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events, mapping specs, target tables and error catalog rows for each domain."""
    events = envelope.read_events(read_messages(spark, data_dir))
    fields = mapping_table.clean_fields(read_table(spark, data_dir, "event_map"))
    entries = catalog.get_active_entries(read_table(spark, data_dir, "event_exception"))
    spec_counts = aggregate(
        mapping_table.get_spec_roots(fields),
        ["domain_nm"],
        "count(*) AS n_specs",
        f"count(DISTINCT nullif(table_name, '{NO_TABLE}')) AS n_targets",
    )
    domain_counts = (
        aggregate(events, ["domain_nm"], "count(*) AS n_events")
        .join(spec_counts, "domain_nm", "left")
        .join(
            aggregate(entries, ["domain_nm"], "count(*) AS n_catalog_rows"),
            "domain_nm",
            "left",
        )
    )
    return domain_counts.fillna(0)
