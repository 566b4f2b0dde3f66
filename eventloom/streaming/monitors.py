"""Streaming metrics: hourly validation results and late-arriving events."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from eventloom.functions import times
from eventloom.operators import envelope, validation
from eventloom.sources.scratch import ScratchSpace
from eventloom.sources.warehouse import Warehouse
from eventloom.streaming.batches import IncrementalAggregateTable, foreach_batch_writer

LATE_EVENTS = "late_events"


def hourly_verdicts_table(warehouse: Warehouse) -> IncrementalAggregateTable:
    """Return the output table of `count_verdicts`."""
    keys = ["hour_start", "domain_nm", "verdict"]
    return IncrementalAggregateTable(
        warehouse, "hourly_verdicts", keys, {"n_messages": "sum"}
    )


def count_verdicts(
    messages: DataFrame,
    audit: DataFrame,
    exclusions: DataFrame,
    registry: DataFrame,
    warehouse: Warehouse,
) -> DataStreamWriter:
    """Count messages by arrival hour, domain, and validation verdict or parse rejection reason."""

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        parsed = envelope.parse_messages(batch_df).selectExpr(
            "received_at", "refusal", *validation.validation_columns()
        )
        verdicts = validation.validate(parsed, audit, exclusions, registry).selectExpr(
            f"{times.truncate_to_hour('received_at')} AS hour_start",
            f"coalesce(domain_nm, '{envelope.DEFAULT_DOMAIN}') AS domain_nm",
            "coalesce(refusal, verdict) AS verdict",
            "1L AS n_messages",
        )
        hourly_verdicts_table(warehouse).merge(verdicts, batch)

    return foreach_batch_writer(messages, process_batch, warehouse, "hourly_verdicts")


def daily_lateness_table(warehouse: Warehouse) -> IncrementalAggregateTable:
    """Return the daily metrics table maintained by `divert_late_events`."""
    measures = {"n_on_time": "sum", "n_late": "sum", "max_delay_ms": "max"}
    return IncrementalAggregateTable(
        warehouse, "daily_lateness", ["event_day", "domain_nm"], measures
    )


def divert_late_events(
    messages: DataFrame,
    warehouse: Warehouse,
    allowed_delay: timedelta = timedelta(hours=1),
) -> DataStreamWriter:
    """Count events by event date and copy late ones to the `LATE_EVENTS` table.

    Lateness is the delay between event time and arrival time. A watermark would drop late events,
    and which ones it dropped would depend on the micro-batch boundaries.
    """
    delay_expr = f"{times.epoch_ms('received_at')} - {times.epoch_ms('event_time')}"

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        events_with_delay = envelope.read_events(batch_df).selectExpr(
            "domain_nm",
            f"{envelope.EVENT_TIME} AS event_time",
            f"{delay_expr} AS delay_ms",
            f"delay_ms > {allowed_delay // timedelta(milliseconds=1)} AS is_late",
            f"IF(is_late, struct({', '.join(batch_df.columns)}, event_id), NULL) AS message",
        )
        with ScratchSpace(batch_df.sparkSession) as scratch:
            events = scratch.keep(events_with_delay).filter("event_time IS NOT NULL")
            late_events = events.filter("is_late").select(
                "message.*", "event_time", "delay_ms"
            )
            warehouse.append(LATE_EVENTS, late_events, batch)
            counts = events.selectExpr(
                "CAST(event_time AS DATE) AS event_day",
                "domain_nm",
                "CAST(NOT is_late AS BIGINT) AS n_on_time",
                "CAST(is_late AS BIGINT) AS n_late",
                "delay_ms AS max_delay_ms",
            )
            daily_lateness_table(warehouse).merge(counts, batch)

    return foreach_batch_writer(messages, process_batch, warehouse, LATE_EVENTS)
