"""Streaming jobs that replay the retained messages.

Each job replays the messages in several micro-batches, in arrival order where that matters, and
returns the final state of its output tables. To run one on a live topic instead, pass
`sources.kafka.read_topic` to the underlying `eventloom.streaming` function.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from eventloom.accounting import summarize_table_changes, trace_output_rows
from eventloom.consumer import SUSPENSE
from eventloom.jobs.inputs import (
    open_output_warehouse,
    open_warehouse,
    read_messages,
    try_open_consumer,
)
from eventloom.operators.envelope import POSITION
from eventloom.operators.frames import aggregate, collect_configuration, empty_dataframe
from eventloom.sources.outputs import Outage, Outputs
from eventloom.sources.tables import AUDIT_TABLE, read_table
from eventloom.streaming import funds, intake, monitors
from eventloom.streaming.replay import Inbox, split_at_arrival_midpoint


def source_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_files: int = 1000,
) -> DataFrame:
    """Ingest raw messages, up to `max_files` files per batch, and report offsets per partition."""
    warehouse = open_output_warehouse(spark, output_dir)
    messages = read_table(spark, data_dir, "event_messages")
    Inbox(warehouse, max_files).replay(
        messages, partial(intake.land, warehouse=warehouse)
    )
    return intake.describe_partitions(warehouse.read(intake.LANDED_MESSAGES))


def consume_events_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full consumer as a stream, and count the rows added to each output."""
    if (consumer := try_open_consumer(spark, data_dir, output_dir)) is None:
        return empty_dataframe(
            spark, "output_name string, domain_nm string, n_rows bigint"
        )
    job = partial(intake.consume, consumer=consumer)
    Inbox(consumer.warehouse).replay(read_messages(spark, data_dir), job)
    added_rows = trace_output_rows(consumer.warehouse, consumer.mapping.targets)
    return aggregate(added_rows, ["output_name", "domain_nm"], "count(*) AS n_rows")


def publish_outage_recovery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the consumer with the configured `outages`, and count added rows by output and outcome.

    An event whose notification fails to publish leaves no target rows, is audited and reported as
    KAFKA_ERR, and can be resent. Parked events and error documents that fail to publish are stored
    in the `unsent_` tables.
    """
    outages = read_table(spark, data_dir, "outages").select(*Outage._fields).distinct()
    outputs = Outputs(outages=[Outage(*row) for row in collect_configuration(outages)])
    if (consumer := try_open_consumer(spark, data_dir, output_dir, outputs)) is None:
        return empty_dataframe(
            spark, "output_name string, domain_nm string, outcome string, n_rows bigint"
        )
    job = partial(intake.consume, consumer=consumer)
    Inbox(consumer.warehouse).replay(read_messages(spark, data_dir), job, n_slices=2)
    added_rows = trace_output_rows(consumer.warehouse, consumer.mapping.targets)
    return aggregate(
        added_rows, ["output_name", "domain_nm", "outcome"], "count(*) AS n_rows"
    )


def mapping_change_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Consume with `event_map` up to the arrival-time midpoint, then restart with `event_map_next`.

    Returns each target's new columns, and its row counts before the restart and at the end.
    """
    warehouse = open_warehouse(spark, data_dir, output_dir)
    targets = set()
    inbox = Inbox(warehouse)
    splits = split_at_arrival_midpoint(read_messages(spark, data_dir))
    for messages, mapping_table in zip(splits, ("event_map", "event_map_next")):
        restart_batch = warehouse.batches.next_number()
        if consumer := try_open_consumer(
            spark, data_dir, warehouse.root, mapping=mapping_table
        ):
            inbox.deliver(
                inbox.undelivered(messages), partial(intake.consume, consumer=consumer)
            )
            targets |= consumer.mapping.targets.keys()
    return summarize_table_changes(warehouse, sorted(targets), since=restart_batch)


def stream_dedupe(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate events by ID, keeping the first and skipping IDs finished in earlier runs."""
    warehouse = open_output_warehouse(spark, output_dir)
    audit = read_table(spark, data_dir, AUDIT_TABLE)
    job = partial(intake.deduplicate, audit=audit, warehouse=warehouse)
    Inbox(warehouse).replay(read_messages(spark, data_dir), job)
    return warehouse.read(intake.FIRST_EVENTS)


def stream_hourly_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count accepted and rejected messages per hour, domain and validation result."""
    warehouse = open_output_warehouse(spark, output_dir)
    job = partial(
        monitors.count_verdicts,
        audit=read_table(spark, data_dir, AUDIT_TABLE),
        exclusions=read_table(spark, data_dir, "event_exclusion"),
        registry=read_table(spark, data_dir, "fund_master"),
        warehouse=warehouse,
    )
    Inbox(warehouse).replay_unordered(read_messages(spark, data_dir), job)
    return monitors.hourly_verdicts_table(warehouse).read()


def stream_late_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count events by event date, and route those over an hour late to a side output."""
    warehouse = open_output_warehouse(spark, output_dir)
    job = partial(monitors.divert_late_events, warehouse=warehouse)
    Inbox(warehouse).replay_unordered(read_messages(spark, data_dir), job)
    return monitors.daily_lateness_table(warehouse).read()


def stream_fund_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each fund's latest event and event counts, including out-of-order arrivals."""
    warehouse = open_output_warehouse(spark, output_dir)
    job = partial(funds.track_funds, warehouse=warehouse)
    Inbox(warehouse).replay(read_messages(spark, data_dir), job)
    activity = funds.fund_activity_table(warehouse).read()
    return activity.selectExpr(
        "* EXCEPT (latest)",
        "latest.event_time AS last_event_time",
        "latest.event_type AS last_event_type",
    )


def stream_price_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest price per share class and day. Stale late arrivals never overwrite it."""
    warehouse = open_output_warehouse(spark, output_dir)
    job = partial(funds.upsert_prices, warehouse=warehouse)
    Inbox(warehouse).replay_unordered(read_messages(spark, data_dir), job)
    prices = funds.class_prices_table(warehouse).read()
    latest_price_columns = ("winner.nav_amt", "winner.event_id", "winner.event_time")
    return prices.select("class_id", "valued_dt", *latest_price_columns, "n_offers")


def stream_suspense_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Buffer prices and holdings of unknown funds for up to a day, and report each outcome."""
    warehouse = open_output_warehouse(spark, output_dir)
    event_buffer = funds.FundEventBuffer(
        read_table(spark, data_dir, "fund_master"), warehouse
    )
    Inbox(warehouse).replay(read_messages(spark, data_dir), event_buffer.writer)
    event_buffer.give_up()
    outcomes = warehouse.read(funds.PASSED_EVENTS).unionByName(warehouse.read(SUSPENSE))
    return outcomes.select(*POSITION, "fund_id", "hold_status", "wait_ms")
