"""Streaming fund state: latest events, latest prices, and events buffered for unknown funds."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from eventloom.consumer import SUSPENSE
from eventloom.functions import times
from eventloom.functions.coerce import DATE, NUMBER, VARCHAR2
from eventloom.operators import envelope
from eventloom.operators.envelope import ARRIVAL_ORDER, POSITION
from eventloom.operators.extracting import shred_path
from eventloom.operators.frames import union_all
from eventloom.operators.skew import RunningAggregate, lookup, with_running_aggregates
from eventloom.operators.validation import CreationRule
from eventloom.parallel import run_concurrently
from eventloom.plans.bindings import Field, ParentField
from eventloom.sources.scratch import ScratchSpace
from eventloom.sources.warehouse import Warehouse
from eventloom.streaming.batches import IncrementalAggregateTable, foreach_batch_writer

HELD_EVENTS = "held_events"
PASSED_EVENTS = "passed_events"


def fund_activity_table(warehouse: Warehouse) -> IncrementalAggregateTable:
    """Return the output table of `track_funds`; `latest` is the latest event by event time."""
    measures = {"n_events": "sum", "n_adds": "sum", "n_behind": "sum", "latest": "max"}
    return IncrementalAggregateTable(warehouse, "fund_activity", ["fund_id"], measures)


def track_funds(messages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Count total, creation and out-of-order events for each fund.

    A stateful function keyed by fund would process all events for a hot key in one task. Instead,
    event times are compared with a running maximum that is computed in parallel.
    """
    table = fund_activity_table(warehouse)
    rule = CreationRule()

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        fund_events = envelope.read_domain_events(batch_df, rule.domain).selectExpr(
            *POSITION,
            "received_at",
            f"{envelope.FUND_ID} AS fund_id",
            f"{envelope.EVENT_TIME} AS event_time",
            f"{envelope.EVENT_TYPE} AS event_type",
        )
        with ScratchSpace(batch_df.sparkSession) as scratch:
            events = scratch.keep(fund_events).dropna(subset=["fund_id", "event_time"])
            running_max = RunningAggregate("max", "event_time")
            enriched = with_running_aggregates(
                events, ["fund_id"], ARRIVAL_ORDER, scratch, seen=running_max
            )
            max_time_expr, prior_state = "seen", table.read(
                before=batch, keys_of=events
            )
            if prior_state is not None:
                enriched = lookup(
                    enriched, prior_state.select("fund_id", "latest"), "fund_id"
                )
                max_time_expr = "greatest(seen, latest.event_time)"
            counts = enriched.selectExpr(
                "fund_id",
                "1L AS n_events",
                f"CAST(event_type <=> '{rule.event_type}' AS BIGINT) AS n_adds",
                f"CAST(event_time < {max_time_expr} IS TRUE AS BIGINT) AS n_behind",
                f"struct(event_time, {ARRIVAL_ORDER} AS arrival, event_type) AS latest",
            )
            table.merge(counts, batch)

    return foreach_batch_writer(messages, process_batch, warehouse, "fund_activity")


def class_prices_table(warehouse: Warehouse) -> IncrementalAggregateTable:
    """Return the output table of `upsert_prices`; `winner` is the latest price by event time."""
    measures = {"winner": "max", "n_offers": "sum"}
    return IncrementalAggregateTable(
        warehouse, "class_prices", ["class_id", "valued_dt"], measures
    )


def upsert_prices(messages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert the latest price by event time per share class and day, regardless of batch order."""
    prices = shred_path(
        messages,
        "PRICE",
        "payload|Prices",
        class_id=(Field("classId"), VARCHAR2),
        valued_dt=(ParentField("valuedAt"), DATE),
        nav_amt=(Field("nav"), NUMBER),
    )
    updates = prices.dropna(
        subset=["class_id", "valued_dt", "nav_amt", "event_time"]
    ).selectExpr(
        "class_id",
        "valued_dt",
        f"struct(event_time, {ARRIVAL_ORDER} AS arrival, indexes, nav_amt, event_id) AS winner",
        "1L AS n_offers",
    )
    return foreach_batch_writer(
        updates, class_prices_table(warehouse).merge, warehouse, "class_prices"
    )


class FundEventBuffer:
    """Buffers price and holding events of unregistered funds until the fund's first event arrives.

    Each such event is eventually written in full to `PASSED_EVENTS` (READY if the fund arrived
    first, RELEASED if it arrived within `timeout`) or to the suspense table (UNRESOLVED). An event
    that has to wait is written to `HELD_EVENTS` once, and is pending until it appears in either
    output. Using tables instead of per-fund state allows any number of pending events per fund.
    """

    def __init__(
        self,
        registry: DataFrame,
        warehouse: Warehouse,
        timeout: timedelta = timedelta(hours=24),
    ):
        self._registered = CreationRule().registered(registry, "fund_id")
        self._warehouse = warehouse
        self._patience = timeout
        self._funds = IncrementalAggregateTable(
            warehouse, "funds_seen", ["fund_id"], {"parent": "min"}
        )
        self._clock = IncrementalAggregateTable(
            warehouse, "last_arrival", [], {"received_at": "max"}
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return the stream writer for the buffering job."""
        return foreach_batch_writer(messages, self._hold, self._warehouse, HELD_EVENTS)

    def give_up(self) -> None:
        """Flush all pending events to the suspense table. Call after the stream has ended."""
        batch = self._warehouse.last_batch(HELD_EVENTS) + 1
        pending = self._unended(
            self._warehouse.read(HELD_EVENTS), batch, self._in_time(batch)
        )
        status_exprs = ["'UNRESOLVED' AS hold_status", "bigint(NULL) AS wait_ms"]
        self._warehouse.append(SUSPENSE, pending.selectExpr("*", *status_exprs), batch)

    def _hold(self, batch_df: DataFrame, batch: int) -> None:
        is_child = "domain_nm IN ('PRICE', 'HOLDING')"
        events = envelope.read_events(batch_df).selectExpr(
            *batch_df.columns, "event_id", "domain_nm", f"{envelope.FUND_ID} AS fund_id"
        )
        unregistered = events.filter(
            f"fund_id IS NOT NULL AND ({is_child} OR domain_nm = 'FUND')"
        ).join(self._registered, "fund_id", "left_anti")
        with ScratchSpace(batch_df.sparkSession) as scratch:
            unregistered = scratch.keep(unregistered)
            parents = unregistered.filter("domain_nm = 'FUND'")
            self._funds.merge(
                parents.selectExpr("fund_id", f"{ARRIVAL_ORDER} AS parent"), batch
            )
            self._clock.merge(batch_df.select("received_at"), batch)
            changes = scratch.keep(
                self._changed(unregistered.filter(is_child), batch, scratch)
            )
            outputs = {
                PASSED_EVENTS: changes.filter("hold_status IN ('READY', 'RELEASED')"),
                SUSPENSE: changes.filter("hold_status = 'UNRESOLVED'"),
                HELD_EVENTS: changes.filter("hold_status IS NULL").select(
                    *unregistered.columns
                ),
            }
            appends = [
                partial(self._warehouse.append, *item, batch)
                for item in outputs.items()
            ]
            run_concurrently(batch_df.sparkSession, appends)

    def _changed(
        self, new_events: DataFrame, batch: int, scratch: ScratchSpace
    ) -> DataFrame:
        """Return new events and those leaving the buffer, with their hold status.

        The status is computed from only the message position, fund ID and arrival time.
        """
        full_events = new_events
        candidates = new_events.selectExpr("*", "true AS is_new")
        if (buffered := self._warehouse.read(HELD_EVENTS, batch)) is not None:
            was_unexpired = self._in_time(batch)
            full_events = new_events.unionByName(buffered.filter(was_unexpired))
            pending = self._unended(buffered, batch, was_unexpired).selectExpr(
                "*", "false AS is_new"
            )
            candidates = candidates.unionByName(pending)
        wait_micros = times.micros_between("received_at", "parent.received_at")
        classified = lookup(
            candidates, self._funds.read(batch + 1, candidates), "fund_id"
        ).selectExpr(
            *POSITION,
            "is_new",
            f"""CASE
                WHEN parent < {ARRIVAL_ORDER} THEN 'READY'
                WHEN {wait_micros} <= {self._patience // timedelta(microseconds=1)} THEN 'RELEASED'
                WHEN parent IS NOT NULL OR NOT {self._in_time(batch + 1)} THEN 'UNRESOLVED'
            END AS hold_status""",
            f"""CASE hold_status WHEN 'READY' THEN 0 WHEN 'RELEASED' THEN {wait_micros} div 1000 END
                AS wait_ms""",
        )
        statuses = scratch.keep(
            classified.filter("is_new OR hold_status IS NOT NULL").drop("is_new")
        )
        return full_events.join(statuses, [*POSITION])

    def _in_time(self, batch: int) -> str:
        """Return a SQL predicate for events not expired before `batch`. Enables file skipping."""
        [last_arrival] = self._clock.read(batch).first()
        return (
            f"received_at >= TIMESTAMP_NTZ '{last_arrival - self._patience}'"
            if last_arrival
            else "true"
        )

    def _unended(self, buffered: DataFrame, batch: int, is_unexpired: str) -> DataFrame:
        outputs = self._warehouse.read_existing(
            [PASSED_EVENTS, SUSPENSE], batch
        ).values()
        return buffered.filter(is_unexpired).join(
            union_all(outputs).filter(is_unexpired), [*POSITION], "left_anti"
        )
