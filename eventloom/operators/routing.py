"""Determine each message's outcome exactly as if messages were processed in arrival order.

A single pass evaluates everything that depends only on the message itself. Checks that depend on
earlier messages (ID already finished, entity already created, reference already loaded) become
claims for `sequencing`, which shuffles only IDs and keys.
"""

from pyspark.sql import DataFrame

from eventloom.functions import sql
from eventloom.operators import (
    documents,
    envelope,
    references,
    sequencing,
    shredding,
    validation,
)
from eventloom.operators.audit import get_finished_events
from eventloom.operators.facts import LookupColumns
from eventloom.operators.frames import union_all
from eventloom.operators.packed import bitmap_lookup
from eventloom.operators.sequencing import FORBIDS, GIVES, NEEDS, claim
from eventloom.operators.skew import get_candidate_keys
from eventloom.operators.validation import CreationRule
from eventloom.plans.mapping import Mapping
from eventloom.plans.targets import Target
from eventloom.sources.scratch import ScratchSpace
from eventloom.sources.tables import AUDIT_TABLE, EXCLUSION_TABLE, FINISHED_IDS

# Message columns that downstream outputs need in addition to the outcome.
_DETAIL_EXPRS = {
    "bad_values": "bad_values",
    "header": documents.HEADER,
    "notice": f"IF(load_status = 'OK', {documents.notice('event_time')}, NULL)",
    "as_sent": "IF(refusal IS NULL AND size(references) = 0, NULL, struct(msg_key, msg_value))",
}

# Indexes into an event's claims array: its ID, the key it creates, then its references.
_ID_CLAIM = 0
_CREATION_CLAIM = 1
_FIRST_REFERENCE = 2

# The fact type is a suffix because Spark sorts strings fastest when their leading bytes differ.
_FINISHED_FACT = "concat(event_id, ':f')"
_PUBLISHED_FACT = "concat(base64(turn), ':p')"


class Router:
    """Route messages using one mapping, starting from a snapshot of the stored tables.

    `tables` holds the audit trail, any additional finished IDs, the exclusion list and the lookup
    tables.
    """

    def __init__(
        self,
        mapping: Mapping,
        targets: list[Target],
        tables: references.Tables,
        creation_rule: CreationRule,
        every_reference: bool = False,
    ):
        self._mapping = mapping
        self._stored = tables
        self._exclusions = tables[EXCLUSION_TABLE]
        self._creation = creation_rule
        self._rules = references.get_applicable_rules(mapping, tables, every_reference)
        self._find = (
            references.all_references
            if every_reference
            else references.first_references
        )
        lookup_rules = [creation_rule, *(rule for _, rule in self._rules)]
        self._watched = LookupColumns(
            ((rule.table, rule.column) for rule in lookup_rules), targets
        )

    def examine(self, messages_df: DataFrame, unsendable_expr: str) -> DataFrame:
        """Parse and shred each message once, returning its `claims` and the columns outputs need.

        A message is `viable` if it will be published provided that all its claims hold. The result
        also includes `offers` and `moves` for a `Loader`. `unsendable_expr` is true for messages
        whose notification would be rejected.
        """
        detail_exprs = [f"{expr} AS {name}" for name, expr in _DETAIL_EXPRS.items()]
        return self._assess(
            messages_df,
            self._mapping,
            unsendable_expr,
            *detail_exprs,
            "offers",
            "moves",
        )

    def judge(self, messages_df: DataFrame) -> DataFrame:
        """Evaluate messages like `examine`, but compute only the columns that `decide` needs."""
        return self._assess(
            messages_df, self._mapping.for_judging(self._watched.tables), "false"
        )

    def _assess(
        self,
        messages_df: DataFrame,
        mapping: Mapping,
        unsendable_expr: str,
        *detail_exprs: str,
    ) -> DataFrame:
        parsed_df = shredding.parse_and_shred(messages_df, mapping).selectExpr(
            "*",
            f"{self._find(self._rules)} AS references",
            f"{envelope.EVENT_TIME} AS event_time",
            f"{sequencing.ARRIVAL_SEQUENCE_KEY} AS turn",
        )
        evaluated_df = parsed_df.selectExpr(
            *envelope.POSITION,
            "received_at",
            "topic_nm",
            "turn",
            "refusal",
            *validation.validation_columns(self._creation),
            "references",
            "load_status",
            "row_count",
            "event_time",
            f"{self._watched.offered('offers')} AS row_facts",
            "octet_length(msg_value) AS value_bytes",
            *detail_exprs,
        ).selectExpr(
            "*", f"event_time IS NOT NULL AND NOT {unsendable_expr} AS is_sendable"
        )
        return validation.flag_excluded(evaluated_df, self._exclusions).selectExpr(
            "*",
            f"{self._claims()} AS claims",
            f"{_outcome_expr('CAST(NULL AS INT)', 'true')} = 'PUBLISHED' AS viable",
            "monotonically_increasing_id() AS message_no",
        )

    def decide(
        self, evaluated_df: DataFrame, scratch: ScratchSpace, can_publish: bool = True
    ) -> DataFrame:
        """Add `outcome` to each message, and `failure` to events routed to suspense.

        `evaluated_df` must be the materialized result of `examine` or `judge`. If `can_publish` is
        false, no event finishes, so no event's rows or ID are visible to any other.
        """
        steps_df = evaluated_df.selectExpr(
            "turn", f"viable AND {can_publish} AS viable", "claims"
        )
        row_step_dfs = (
            [_build_row_steps(evaluated_df)] if self._watched.has_non_key else []
        )
        row_step_dfs += self._watched.deliveries(self._stored)
        all_steps_df = union_all(
            df.toDF(*steps_df.columns) for df in [steps_df, *row_step_dfs]
        )
        stored_facts_df = union_all(
            [self._finished(evaluated_df), *self._watched.stored(self._stored)]
        )
        resolved_facts_df = sequencing.resolve_facts(
            all_steps_df, stored_facts_df, scratch
        )
        failed_claims_df = sequencing.find_first_failed_claim(
            evaluated_df, resolved_facts_df, "message_no"
        )
        checked_df = bitmap_lookup(
            evaluated_df, failed_claims_df, "message_no", "failed_claim", scratch
        )
        failure_expr = f"references[failed_claim - {_FIRST_REFERENCE}]"
        excluded_cols = {
            "claims",
            "row_facts",
            "references",
            "viable",
            "row_count",
            "message_no",
        }
        return checked_df.selectExpr(
            *(name for name in evaluated_df.columns if name not in excluded_cols),
            f"{_outcome_expr('failed_claim', str(can_publish))} AS outcome",
            "IF(outcome = 'PUBLISHED', row_count, 0) AS row_count",
            f"IF(outcome = 'SUSPENSE', {failure_expr}, NULL) AS failure",
        )

    def _finished(self, evaluated_df: DataFrame) -> DataFrame:
        """Return facts for the finished event IDs that may match the incoming messages."""
        sources = [
            get_finished_events(self._stored[AUDIT_TABLE]),
            self._stored.get(FINISHED_IDS),
        ]
        candidates_df = get_candidate_keys(evaluated_df, "event_id", sources)
        return candidates_df.selectExpr(
            f"{_FINISHED_FACT} AS fact", f"{sequencing.MIN_SEQUENCE_KEY} AS turn"
        )

    def _claims(self) -> str:
        """Build the expression for an event's claims.

        Its ID and the key it creates must be new (FORBIDS), its references must exist (NEEDS),
        and it provides its ID and rows to later events (GIVES).
        """
        created_fact = self._watched.fact(
            self._creation.table, self._creation.column, "created_key"
        )
        event_facts = (
            [_FINISHED_FACT, _PUBLISHED_FACT]
            if self._watched.has_non_key
            else [_FINISHED_FACT]
        )
        unconditional_facts = (
            "flatten(filter(row_facts, row -> row.key_fact IS NULL).facts)"
        )
        return f"""concat(
            array({claim(FORBIDS, _FINISHED_FACT)}, {claim(FORBIDS, created_fact)}),
            transform({self._watched.needed("references")}, fact -> {claim(NEEDS, "fact")}),
            transform(concat({sql.array(event_facts)}, {unconditional_facts}), fact -> {claim(GIVES, "fact")}))"""


def _outcome_expr(failed_claim: str, can_publish: str) -> str:
    """Build a message's outcome expression from the index of its first failed claim, or null."""
    verdict_expr = validation.verdict(
        f"{failed_claim} = {_ID_CLAIM}", f"{failed_claim} = {_CREATION_CLAIM}"
    )
    return f"""coalesce(refusal, {verdict_expr}, CASE
        WHEN {failed_claim} IS NOT NULL THEN 'SUSPENSE'
        WHEN load_status <> 'OK' THEN 'DB_INSERT_ERR'
        WHEN NOT is_sendable OR NOT {can_publish} THEN 'KAFKA_ERR'
        ELSE 'PUBLISHED'
    END)"""


def _build_row_steps(evaluated_df: DataFrame) -> DataFrame:
    """Build a separate sequencing step for each keyed row.

    A row is inserted only if its event is published and its key does not already exist.
    """
    rows_df = evaluated_df.filter("viable").selectExpr(
        "turn", "viable", "inline(row_facts)"
    )
    return rows_df.filter("key_fact IS NOT NULL").selectExpr(
        f"concat(turn, {sequencing.turn('spec_no', 'row_no')}) AS row_turn",
        "viable",
        f"""concat(array({claim(NEEDS, _PUBLISHED_FACT)}, {claim(FORBIDS, "key_fact")}),
                   transform(facts, fact -> {claim(GIVES, "fact")})) AS claims""",
    )
