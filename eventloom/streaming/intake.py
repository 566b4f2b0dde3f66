"""Stream ingestion: landing raw messages, deduplicating events, or running the full consumer."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from eventloom.consumer import Consumer
from eventloom.operators.audit import get_finished_events
from eventloom.operators.envelope import ARRIVAL_ORDER, POSITION, read_events
from eventloom.operators.frames import aggregate
from eventloom.operators.skew import first_per_key, get_candidate_keys, without_match
from eventloom.sources.scratch import ScratchSpace
from eventloom.sources.warehouse import Warehouse
from eventloom.streaming.batches import foreach_batch_writer

LANDED_MESSAGES = "landed_messages"
FIRST_EVENTS = "first_events"


def consume(
    messages: DataFrame, consumer: Consumer, source: str = "messages"
) -> DataStreamWriter:
    """Run the consumer on each micro-batch, against the table state from previous batches.

    Each `source` has its own checkpoint, so several can write to one warehouse, one at a time.
    """

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        # The query ID is stable across restarts, but changes if the checkpoint is lost.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        consumer.consume(batch_df, label=f"stream {query_id}, batch {batch}")

    return foreach_batch_writer(
        messages, process_batch, consumer.warehouse, f"consumer-{source}"
    )


def land(messages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append every message, unchanged, to the `LANDED_MESSAGES` table."""
    return foreach_batch_writer(
        messages,
        lambda df, batch: warehouse.append(LANDED_MESSAGES, df, batch),
        warehouse,
        LANDED_MESSAGES,
    )


def describe_partitions(messages: DataFrame) -> DataFrame:
    """Return message statistics and the offset to commit for each partition."""
    return aggregate(
        messages,
        ["msg_partition"],
        "count(*) AS n_messages",
        "count_if(msg_value IS NULL) AS n_null_values",
        "coalesce(sum(octet_length(msg_value)), 0) AS value_bytes",
        "min(msg_offset) AS first_offset",
        "max(msg_offset) + 1 AS commit_offset",
    )


def deduplicate(
    messages: DataFrame, audit: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Append the first event per ID to `FIRST_EVENTS`, skipping IDs already finished in `audit`.

    `dropDuplicates` would keep an arbitrary duplicate within a batch and send them all to one
    task. An aggregation keeps the earliest and combines duplicates before the shuffle. An event
    can be redelivered after any delay, so IDs must never expire. The output table tracks the seen
    IDs, which avoids unbounded streaming state on the executors.
    """

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        events = read_events(batch_df).select(
            "event_id", *POSITION, "domain_nm", "received_at"
        )
        with ScratchSpace(batch_df.sparkSession) as scratch:
            deduped = scratch.keep(first_per_key(events, ["event_id"], ARRIVAL_ORDER))
            seen_tables = [
                get_finished_events(audit),
                warehouse.read(FIRST_EVENTS, before=batch),
            ]
            new_events = without_match(
                deduped,
                get_candidate_keys(deduped, "event_id", seen_tables),
                "event_id",
            )
            warehouse.append(FIRST_EVENTS, new_events, batch)

    return foreach_batch_writer(messages, process_batch, warehouse, FIRST_EVENTS)
