"""Jobs that validate each event independently against the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from eventloom.consumer import ConsumerSettings
from eventloom.jobs.inputs import (
    open_output_warehouse,
    read_mapping,
    read_messages,
    read_reference_tables,
)
from eventloom.operators import envelope, log_records, references, shredding, validation
from eventloom.operators.envelope import POSITION
from eventloom.operators.frames import aggregate
from eventloom.sources.scratch import ScratchSpace
from eventloom.sources.tables import AUDIT_TABLE, STORED_KEYS, read_table, read_tables


def _validate_events(
    parsed: DataFrame, data_dir: str, *extra_columns: str
) -> DataFrame:
    spark = parsed.sparkSession
    tables = read_tables(spark, data_dir, AUDIT_TABLE, "event_exclusion", "fund_master")
    inputs = parsed.selectExpr(
        *POSITION, *validation.validation_columns(), *extra_columns
    )
    return validation.validate(inputs, *tables.values())


def validation_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's first failed check: header, duplicate, exclusion or ordering."""
    events = envelope.read_events(read_messages(spark, data_dir))
    return _validate_events(events, data_dir).select(
        *POSITION, "event_id", "domain_nm", "verdict"
    )


def duplicate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag events whose ID was completed by a previous run. Rejected IDs may be resent."""
    events = envelope.read_events(read_messages(spark, data_dir)).select(
        *POSITION, "event_id"
    )
    return validation.flag_duplicates(events, read_table(spark, data_dir, AUDIT_TABLE))


def duplicate_in_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank events that share an ID, distinguishing exact duplicates from changed content."""
    return validation.rank_duplicates(read_messages(spark, data_dir))


def exclusion_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag events whose domain, class and type match the exclusion list."""
    events = envelope.read_events(read_messages(spark, data_dir)).filter(
        envelope.HAS_HEADER
    )
    event_types = events.selectExpr(*POSITION, *validation.validation_columns()).drop(
        "event_id", "created_key"
    )
    return validation.flag_excluded(
        event_types, read_table(spark, data_dir, "event_exclusion")
    )


def out_of_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fund creation events that arrive after the fund was stored or first referenced."""
    creation_events = validation.check_creation_order(
        read_messages(spark, data_dir), read_table(spark, data_dir, "fund_master")
    )
    return creation_events.withColumnRenamed("entity_key", "fund_id")


def ri_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the consumer's referential integrity checks and report each event's first failure."""
    checked = references.check_first_nodes(
        read_messages(spark, data_dir),
        read_mapping(spark, data_dir),
        read_reference_tables(spark, data_dir),
    )
    return checked.selectExpr(
        *POSITION,
        "event_id",
        "failure IS NULL AS passed",
        "failure.spec_id AS failed_spec_id",
        "failure.ri_table",
        "failure.ri_value",
    )


def ri_check_all_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all broken references, including for rules and array elements the consumer skips."""
    return references.check_all_nodes(
        read_messages(spark, data_dir),
        read_mapping(spark, data_dir),
        read_reference_tables(spark, data_dir),
    )


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored rows that violate the mapping's referential integrity rules."""
    mapping = read_mapping(spark, data_dir)
    reference_tables = read_reference_tables(spark, data_dir)
    return references.check_stored_rows(mapping, reference_tables, STORED_KEYS)


def event_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write JSON log records for the ingestion and validation of each message."""
    validated = _validate_events(
        envelope.parse_messages(read_messages(spark, data_dir)), data_dir, "refusal"
    )
    records = ScratchSpace(spark).keep(
        log_records.build_validation_records(
            validated, "coalesce(refusal, verdict)", ConsumerSettings().environment
        )
    )
    open_output_warehouse(spark, output_dir).replace(
        "event_log", records.select("log_record"), form="text"
    )
    return records


def publisher_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality failures per publisher, counting each failure type independently."""
    mapping = read_mapping(spark, data_dir)
    reference_tables = read_reference_tables(spark, data_dir)
    rules = references.get_applicable_rules(mapping, reference_tables)
    validated = _validate_events(
        shredding.shred(read_messages(spark, data_dir), mapping.for_judging()),
        data_dir,
        f"coalesce({envelope.PUBLISHER_ID}, 'None') AS publisher_id",
        "load_status <> 'OK' AS unloadable",
        f"{envelope.EVENT_TIME} IS NULL AS bad_time",
        f"{references.first_references(rules)} AS references",
    )
    flags = ("verdict <> 'OK' AS invalid", "unloadable", "bad_time")
    flagged = validated.selectExpr(*POSITION, "publisher_id", *flags, "references")
    checked = references.first_failure(flagged, rules, reference_tables)
    failure_flags = ("invalid", "ri_failed", "unloadable", "bad_time")
    return aggregate(
        checked.selectExpr("*", "failure IS NOT NULL AS ri_failed"),
        ["publisher_id"],
        "count(*) AS n_events",
        *(f"count_if({flag}) AS n_{flag}" for flag in failure_flags),
        f"count_if(NOT ({' OR '.join(failure_flags)})) / count(*) AS clean_share",
    )
