"""Jobs that run the consumer and return one of its outputs, or reprocess suspended events.

Each consumer job processes the messages not yet consumed into its `output_dir`, writes all consumer
outputs, and returns the requested output for all of its input messages. The jobs are incremental
and idempotent, so they can share a directory and be rerun at any time. Nothing is consumed if the
mapping has no specs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventloom.consumer import (
    CONSUMER_LOG,
    EXCEPTION,
    OUTCOMES,
    PUBLISHED,
    SUSPENSE,
    ConsumerSettings,
)
from eventloom.jobs.inputs import (
    open_warehouse,
    read_mapping,
    read_messages,
    read_reference_tables,
    try_open_consumer,
)
from eventloom.operators import audit, audit_reports, documents, references, suspense
from eventloom.operators.envelope import MESSAGE_KEY, POSITION
from eventloom.operators.frames import empty_dataframe
from eventloom.operators.loading import Loader
from eventloom.operators.skew import last_per_key
from eventloom.sources.scratch import ScratchSpace
from eventloom.sources.tables import AUDIT_TABLE, read_table

_POSITION_SCHEMA = "msg_partition int, msg_offset bigint"
_OUTCOMES_SCHEMA = f"{_POSITION_SCHEMA}, event_id string, domain_nm string, outcome string, row_count bigint"
_ERRORS_SCHEMA = f"""{_POSITION_SCHEMA}, event_id string, error_type string, error_code string,
    error_description string, domain_name string, event_type string, event_class string,
    created_at string, source_event_id string, source_publisher_id string, document string"""


def consume_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Consume all messages, write all targets and outputs, and return each message's outcome."""
    return _consume_and_read(spark, data_dir, output_dir, OUTCOMES, _OUTCOMES_SCHEMA)


def resume_after_stop(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resume from a stopped consumer by processing the messages it did not complete."""
    audit_history = read_table(spark, data_dir, AUDIT_TABLE)
    pending = audit_reports.find_pending_messages(
        read_messages(spark, data_dir), audit_history
    )
    outcomes = _consume_and_read(
        spark, data_dir, output_dir, OUTCOMES, _OUTCOMES_SCHEMA, pending
    )
    flagged = audit_reports.flag_started(outcomes, audit_history)
    return flagged.select(*POSITION, "was_started", "event_id", "outcome", "row_count")


def loaded_fund_master(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the consumer and return the resulting fund table, with new funds flagged."""
    existing_funds = read_table(spark, data_dir, "fund_master").drop("ld_dt_tm")
    if (consumer := try_open_consumer(spark, data_dir, output_dir)) is None:
        return existing_funds.selectExpr("*", "false AS is_new")
    consumer.catch_up(read_messages(spark, data_dir))
    funds = consumer.warehouse.read("fund_master")
    return funds.selectExpr(*existing_funds.columns, "src_offset IS NOT NULL AS is_new")


def published_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a notification for each loaded event, containing its envelope without the payload."""
    columns = f"""{_POSITION_SCHEMA}, event_id string, event_timestamp string,
        member_names array<string>, notice string"""
    return _consume_and_read(spark, data_dir, output_dir, PUBLISHED, columns)


def suspense_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Suspend events missing a reference at processing time, storing them as replayable messages."""
    columns = f"""{_POSITION_SCHEMA}, event_id string, failed_spec_id string, ri_table string,
        ri_value string, msg_value string"""
    return _consume_and_read(spark, data_dir, output_dir, SUSPENSE, columns)


def error_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an error document with the catalog's code and message for each rejected event."""
    return _consume_and_read(spark, data_dir, output_dir, EXCEPTION, _ERRORS_SCHEMA)


def latest_error_per_domain(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each domain's latest error document to a separate file."""
    columns = f"{_ERRORS_SCHEMA}, domain_nm string, received_at timestamp_ntz"
    return documents.latest_errors(
        _consume_and_read(spark, data_dir, output_dir, EXCEPTION, columns)
    )


def audit_trail(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append a run's audit records: the start of each event and the outcome of each message."""
    columns = """partition_nm string, offset_nm string, stat string, evnt_id string, job_id string,
        topic_nm string, domain_nm string, rslt string, rec_pros bigint, audit_ts timestamp_ntz"""
    return _consume_and_read(spark, data_dir, output_dir, AUDIT_TABLE, columns)


def consumer_stage_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log each event's validation, reference check, load and publish stages."""
    columns = f"""{_POSITION_SCHEMA}, step_no int, log_level string, log_message string,
        application string, event_id string, log_line string"""
    return _consume_and_read(spark, data_dir, output_dir, CONSUMER_LOG, columns)


def strict_reference_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's outcome from a dry run that checks all references."""
    if consumer := try_open_consumer(
        spark, data_dir, None, settings=ConsumerSettings(every_reference=True)
    ):
        outcomes = consumer.preview(read_messages(spark, data_dir))
    else:
        failure_schema = (
            "failure struct<field_id: string, ri_table: string, ri_value: string>"
        )
        outcomes = empty_dataframe(spark, f"{_OUTCOMES_SCHEMA}, {failure_schema}")
    return outcomes.select(
        *POSITION,
        "event_id",
        "outcome",
        "failure.field_id",
        "failure.ri_table",
        "failure.ri_value",
    )


def suspense_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay suspended events once. Events still missing a reference are suspended again."""
    suspended = read_messages(spark, data_dir, "suspense_messages")
    return _consume_and_read(
        spark, data_dir, output_dir, OUTCOMES, _OUTCOMES_SCHEMA, suspended
    )


def suspense_replay_until_stable(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Release and load suspended events until no more are unblocked; the rest stay suspended.

    A rerun with the same output directory processes new events and retries those in `still_parked`.
    Previously released events keep their `released_round` and are not reloaded.
    """
    mapping = read_mapping(spark, data_dir)
    warehouse = open_warehouse(spark, data_dir, output_dir)
    suspended = pending = read_messages(spark, data_dir, "suspense_messages")
    if (previous_releases := warehouse.read("releases")) is not None:
        new_messages = suspended.join(previous_releases, [*POSITION], "left_anti")
        pending = new_messages.unionByName(
            warehouse.read("still_parked")
        ).dropDuplicates([*POSITION])
    with warehouse.batches.new_batch() as batch, ScratchSpace(spark) as scratch:
        loader = Loader(mapping, warehouse, batch)
        reference_tables = warehouse.read_existing(warehouse.unique_keys, batch)
        events = suspense.release_until_stable(
            pending, mapping, loader.targets, reference_tables, scratch
        )
        released = events.filter("wave IS NOT NULL")
        loader.load(released, scratch)
        warehouse.replace(
            "still_parked", pending.join(released, [*POSITION], "left_anti"), batch
        )
        loaded_expr = "wave IS NOT NULL AND load_status = 'OK' AS loaded"
        release_columns = [
            "event_id",
            "wave AS released_round",
            loaded_expr,
            f"{batch} AS batch",
        ]
        releases = warehouse.append(
            "releases", events.selectExpr(*POSITION, *release_columns), batch
        )
    if previous_releases is not None:
        input_releases = warehouse.read("releases").join(
            suspended, [*POSITION], "left_semi"
        )
        releases = last_per_key(input_releases, POSITION, "batch")
    return releases.drop("batch")


def suspense_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank missing reference keys by the number of suspended events they block."""
    failures = references.find_first_node_failures(
        read_messages(spark, data_dir, "suspense_messages"),
        read_mapping(spark, data_dir),
        read_reference_tables(spark, data_dir),
    )
    return suspense.rank_missing_keys(failures)


def _consume_and_read(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    table: str,
    columns: str,
    messages: DataFrame | None = None,
) -> DataFrame:
    """Consume unprocessed messages, then return the rows in `table` for all input messages."""
    if (consumer := try_open_consumer(spark, data_dir, output_dir)) is None:
        return empty_dataframe(spark, columns)
    messages = read_messages(spark, data_dir) if messages is None else messages
    has_previous_batches = consumer.batches.next_number() > 0
    consumer.catch_up(messages)
    df = consumer.warehouse.without_seeds().read(table)
    if has_previous_batches:
        df = audit.parse_positions(df) if table == AUDIT_TABLE else df
        df = df.join(messages, [*MESSAGE_KEY], "left_semi")
        # A suspended and replayed event has multiple outcomes, so keep only the latest.
        df = last_per_key(df, MESSAGE_KEY, "batch") if table == OUTCOMES else df
    return df.select(StructType.fromDDL(columns).names)
