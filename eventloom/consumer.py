"""Event consumer: validate, shred and load each message, then publish, suspend or reject it."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame

from eventloom.operators import audit, documents, log_records
from eventloom.operators.catalog import deduplicate_catalog
from eventloom.operators.envelope import MESSAGE_COLUMNS, MESSAGE_KEY, POSITION
from eventloom.operators.frames import (
    MAX_CONFIGURATION_ROWS,
    collect_configuration,
    from_records,
    union_all,
)
from eventloom.operators.loading import KEY_COLLISIONS, Loader
from eventloom.operators.mapping_table import load_mapping
from eventloom.operators.packed import bitmap_anti_join
from eventloom.operators.routing import Router
from eventloom.operators.skew import without_match
from eventloom.operators.validation import CreationRule
from eventloom.operators.value_reports import list_bad_values
from eventloom.parallel import run_concurrently
from eventloom.plans.targets import Target
from eventloom.sources import files
from eventloom.sources.destination import deliver
from eventloom.sources.outputs import NEVER, Outputs, OutputUnavailable
from eventloom.sources.scratch import ScratchSpace
from eventloom.sources.tables import AUDIT_TABLE, EXCLUSION_TABLE, FINISHED_IDS
from eventloom.sources.warehouse import Warehouse

# Warehouse datasets the consumer writes in addition to the target tables and audit trail.
PUBLISHED = "published"
SUSPENSE = "suspense"
EXCEPTION = "exception"
OUTCOMES = "outcomes"
QUARANTINE = "quarantine"
REJECTED_VALUES = "rejected_values"
UNSENT_SUSPENSE = "unsent_suspense"
UNSENT_EXCEPTION = "unsent_exception"
CONSUMER_LOG = "consumer_log"
LATEST_ERRORS = "latest_errors"

_INTERNAL_TABLES = {
    *(
        AUDIT_TABLE,
        FINISHED_IDS,
        PUBLISHED,
        SUSPENSE,
        EXCEPTION,
        UNSENT_SUSPENSE,
        KEY_COLLISIONS,
    ),
    *(
        UNSENT_EXCEPTION,
        OUTCOMES,
        QUARANTINE,
        REJECTED_VALUES,
        CONSUMER_LOG,
        LATEST_ERRORS,
    ),
}
_OUTCOME_COLUMNS = (*POSITION, "event_id", "domain_nm", "outcome", "row_count")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ConsumerSettings:
    """Validation settings and the identifiers used in audit rows and log records.

    By default only a spec's last rule is checked, against the first element of each array on its
    path. With `every_reference`, all rules are checked against all elements. The mapping and error
    catalog are embedded in the query plan; an error is raised if either exceeds
    `max_configuration_rows`.
    """

    job_name: str = "PreProcessor"
    environment: str = "production"
    creation_rule: CreationRule = CreationRule()
    every_reference: bool = False
    max_configuration_rows: int = MAX_CONFIGURATION_ROWS


class EmptyMappingError(ValueError):
    """Raised when the mapping has no specs, which would cause every event to be rejected."""


class SuspenseTableNotFoundError(LookupError):
    """Raised when the warehouse has no suspense table, e.g. if suspended events go to a topic."""


class Consumer:
    """Consumes batches of messages into a warehouse.

    The mapping and error catalog are read once; everything else is read from the warehouse for
    each batch. The warehouse must be seeded with the historical audit trail, and must contain or
    be seeded with the exclusion list, the creation rule's registry and the mapping's lookup tables.
    """

    def __init__(
        self,
        mapping_df: DataFrame,
        exceptions_df: DataFrame,
        warehouse: Warehouse,
        outputs: Outputs = Outputs(),
        settings: ConsumerSettings = ConsumerSettings(),
    ):
        self.mapping = load_mapping(mapping_df, settings.max_configuration_rows)
        if not self.mapping.specs:
            raise EmptyMappingError(
                "The mapping has no current spec; nothing was consumed."
            )
        if conflicting_names := _INTERNAL_TABLES & self.mapping.targets.keys():
            raise ValueError(
                f"No target may be called {', '.join(sorted(conflicting_names))}."
            )
        self.warehouse = warehouse
        self.batches = warehouse.batches
        self.settings = settings
        self._exceptions = exceptions_df
        self._outputs = outputs

    @cached_property
    def catalog(self) -> DataFrame:
        """The deduplicated error catalog, snapshotted on first access."""
        deduped_df = deduplicate_catalog(self._exceptions)
        entries = collect_configuration(
            deduped_df, self.settings.max_configuration_rows
        )
        fields = ", ".join(
            f"{name}: {data_type}" for name, data_type in deduped_df.dtypes
        )
        return from_records(
            self.warehouse.spark, [entry.asDict() for entry in entries], fields
        )

    def preview(self, messages_df: DataFrame) -> DataFrame:
        """Dry-run the next batch: return each message's outcome and `failure`, writing no output."""
        with ScratchSpace(messages_df.sparkSession) as scratch:
            _, router = self._prepare(self.batches.next_number(), scratch)
            routed_df = router.decide(scratch.keep(router.judge(messages_df)), scratch)
            return ScratchSpace(messages_df.sparkSession).keep(
                routed_df.select(*_OUTCOME_COLUMNS, "failure")
            )

    def consume(self, messages_df: DataFrame, label: str | None = None) -> DataFrame:
        """Process one batch of messages as if in arrival order, and return the outcomes.

        A batch whose `label` is already committed is skipped. An interrupted batch is rerun
        against the pre-batch table state and overwrites its partial output.
        """
        return self._handle(messages_df, label, are_parked=False)

    def catch_up(self, messages_df: DataFrame) -> None:
        """Consume only the messages that have no recorded outcome in this warehouse."""
        processed_df = self.warehouse.read(OUTCOMES)
        with ScratchSpace(messages_df.sparkSession) as scratch:
            if processed_df is not None:
                messages_df = bitmap_anti_join(
                    messages_df, processed_df, MESSAGE_KEY, scratch
                )
            if processed_df is None or not messages_df.isEmpty():
                self.consume(messages_df)
            else:
                self._deliver()

    def replay_parked(self) -> DataFrame:
        """Reprocess the warehouse's unresolved suspended events and return the outcomes.

        Events that remain suspended stay in place and are not written to suspense again.
        """
        suspense_tables = self.warehouse.read_existing([SUSPENSE, UNSENT_SUSPENSE])
        if not suspense_tables:
            raise SuspenseTableNotFoundError("No events are parked in this warehouse.")
        resolved_df = self.warehouse.read(OUTCOMES).filter("outcome <> 'SUSPENSE'")
        pending_df = without_match(
            union_all(suspense_tables.values()), resolved_df, *MESSAGE_KEY
        )
        pending_df = pending_df.dropDuplicates([*MESSAGE_KEY]).select(*MESSAGE_COLUMNS)
        return self._handle(pending_df, None, are_parked=True)

    def _handle(
        self, messages_df: DataFrame, label: str | None, are_parked: bool
    ) -> DataFrame:
        batch = self.batches.number_of(label) if label else None
        if batch is None:
            scratch = ScratchSpace(
                messages_df.sparkSession, **files.COMPRESSION_OPTIONS
            )
            with self.batches.new_batch(label) as batch, scratch:
                routed_df = self._load_and_publish(messages_df, batch, scratch)
                self._close(routed_df, are_parked, batch, scratch)
            log.info("Batch %d (%s) is complete.", batch, label)
        else:
            log.info("Batch %d (%s) was complete already.", batch, label)
        self._deliver()
        outcomes_df = self.warehouse.read_added(OUTCOMES, range(batch, batch + 1))
        return outcomes_df.select(*_OUTCOME_COLUMNS)

    def _prepare(self, batch: int, scratch: ScratchSpace) -> tuple[Loader, Router]:
        loader = Loader(self.mapping, self.warehouse, batch)
        settings = self.settings
        tables = self._looked_up_tables(batch, loader.targets)
        if not tables[EXCLUSION_TABLE].inputFiles():
            # Materialize the table: Spark can't estimate the size of a database source, so it
            # would shuffle the events instead of using a broadcast join.
            tables[EXCLUSION_TABLE] = scratch.keep(tables[EXCLUSION_TABLE])
        router = Router(
            self.mapping,
            loader.targets,
            tables,
            settings.creation_rule,
            settings.every_reference,
        )
        return loader, router

    def _looked_up_tables(
        self, batch: int, targets: list[Target]
    ) -> dict[str, DataFrame]:
        """Return the lookup tables for validation. Targets not yet written are treated as empty."""
        required = {AUDIT_TABLE, EXCLUSION_TABLE, self.settings.creation_rule.table}
        rules = (rule for spec in self.mapping.specs for rule in spec.rules)
        table_names = {
            FINISHED_IDS,
            *required,
            *(rule.table for rule in rules if rule.table),
        }
        tables = self.warehouse.read_existing(table_names - {AUDIT_TABLE}, before=batch)
        # Read only the seeded audit history. The much smaller finished IDs table covers the
        # audit rows written to this warehouse.
        if (audit_history_df := self.warehouse.seeds.get(AUDIT_TABLE)) is not None:
            tables[AUDIT_TABLE] = audit_history_df
        for target in targets:
            if target.name in table_names - tables.keys():
                tables[target.name] = from_records(
                    self.warehouse.spark, [], target.fields
                )
        if missing := required - tables.keys():
            raise ValueError(f"The warehouse lacks {', '.join(sorted(missing))}.")
        return tables

    def _load_and_publish(
        self, messages_df: DataFrame, batch: int, scratch: ScratchSpace
    ) -> DataFrame:
        """Load the rows, then publish notifications. Roll back the load if publishing fails."""
        loader, router = self._prepare(batch, scratch)
        reject_condition = self._outputs.refusal(
            PUBLISHED, "octet_length(notice.notice)"
        )
        validated_df = scratch.keep(router.examine(messages_df, reject_condition))
        routed_df, *_ = self._concurrently(
            partial(router.decide, validated_df, scratch),
            partial(self._set_aside, validated_df, batch),
            lambda: self.catalog,
        )
        loader.load(routed_df.filter("outcome = 'PUBLISHED'"), scratch)
        if self._sent(PUBLISHED, documents.build_notifications(routed_df), batch):
            return routed_df
        loader.unload()
        return router.decide(validated_df, scratch, can_publish=False)

    def _set_aside(self, validated_df: DataFrame, batch: int) -> None:
        self.warehouse.append(
            QUARANTINE, documents.get_rejected_messages(validated_df), batch
        )
        self.warehouse.append(
            REJECTED_VALUES, list_bad_values(validated_df, self.mapping), batch
        )

    def _close(
        self, routed_df: DataFrame, are_parked: bool, batch: int, scratch: ScratchSpace
    ) -> None:
        """Write suspense and error outputs for unpublished events, and record every outcome."""
        outcomes_df = routed_df.selectExpr(
            *_OUTCOME_COLUMNS, "topic_nm", f"{batch} AS batch"
        )
        reject_condition = self._outputs.refusal(SUSPENSE, "value_bytes")
        suspense_available, *_ = self._concurrently(
            partial(
                self._park,
                routed_df.limit(0) if are_parked else routed_df,
                reject_condition,
                batch,
            ),
            partial(self._account, routed_df, reject_condition, batch),
            partial(self._report, routed_df, batch, scratch),
            partial(self.warehouse.append, OUTCOMES, outcomes_df, batch),
            partial(
                self.warehouse.append,
                FINISHED_IDS,
                audit.get_newly_finished_ids(routed_df),
                batch,
            ),
        )
        if not suspense_available:
            self._account(routed_df, "true", batch)

    def _park(self, routed_df: DataFrame, reject_condition: str, batch: int) -> bool:
        suspended_df = documents.get_suspended_messages(routed_df)
        return self._send_or_keep(
            SUSPENSE, suspended_df, reject_condition, UNSENT_SUSPENSE, batch
        )

    def _account(
        self, routed_df: DataFrame, suspense_failed_expr: str, batch: int
    ) -> None:
        """Write the batch's audit rows and log lines, overwriting any it has already written."""
        audit_df = audit.build_audit_rows(
            routed_df, self.settings.job_name, suspense_failed_expr
        )
        records_df = log_records.build_stage_records(
            routed_df, self.catalog, self.settings.environment, suspense_failed_expr
        )
        log_lines_df = log_records.to_log_lines(records_df, f"batch-{batch}")
        self._concurrently(
            partial(self.warehouse.append, AUDIT_TABLE, audit_df, batch),
            partial(self.warehouse.append, CONSUMER_LOG, log_lines_df, batch),
        )

    def _report(self, routed_df: DataFrame, batch: int, scratch: ScratchSpace) -> None:
        """Send the error documents and write the latest one per domain to `latest_errors`.

        Only domains in the catalog have documents, so the collect is bounded by the catalog size.
        """
        errors_df = scratch.keep(documents.error_documents(routed_df, self.catalog))
        reject_condition = self._outputs.refusal(EXCEPTION, "octet_length(document)")
        latest_errors, _ = self._concurrently(
            documents.latest_errors(errors_df).select("domain_nm", "document").collect,
            partial(
                self._send_or_keep,
                EXCEPTION,
                errors_df,
                reject_condition,
                UNSENT_EXCEPTION,
                batch,
            ),
        )
        for domain, document in latest_errors:
            path = f"{self.warehouse.root}/{LATEST_ERRORS}/{files.escape_path_segment(domain)}.json"
            files.write_bytes(self.warehouse.spark, path, document.encode())

    def _send_or_keep(
        self,
        output_name: str,
        df: DataFrame,
        reject_condition: str,
        unsent_table: str,
        batch: int,
    ) -> bool:
        """Send rows to an output, diverting those matching `reject_condition` to `unsent_table`.

        If the output is unavailable, divert all rows and return False.
        """
        is_available = self._sent(
            output_name, df.filter(f"NOT {reject_condition}"), batch
        )
        if is_available and reject_condition == NEVER:
            # Clear any unsent rows left by an earlier attempt at this batch that hit an outage.
            self.warehouse.withdraw(unsent_table, batch)
        else:
            self.warehouse.append(
                unsent_table, df.filter(reject_condition) if is_available else df, batch
            )
        return is_available

    def _sent(self, output_name: str, df: DataFrame, batch: int) -> bool:
        sink = getattr(self._outputs, output_name) or partial(
            self.warehouse.append, output_name
        )
        try:
            sink(df, batch)
        except OutputUnavailable as error:
            log.warning(
                "The output %s is down in batch %d: %s", output_name, batch, error
            )
            return False
        return True

    def _deliver(self) -> None:
        destinations = self._outputs.tables.items()
        self._concurrently(
            *(partial(deliver, self.warehouse, *names) for names in destinations)
        )

    def _concurrently(self, *actions: Callable[[], object]) -> list:
        return run_concurrently(self.warehouse.spark, actions)
