"""Event envelope validation: header, duplicate, exclusion and creation order checks."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from eventloom.functions.sql import identifier, literal
from eventloom.operators import envelope
from eventloom.operators.audit import get_finished_events
from eventloom.operators.envelope import ARRIVAL_ORDER, POSITION
from eventloom.operators.frames import aggregate
from eventloom.operators.skew import RunningAggregate, lookup, with_running_aggregates
from eventloom.sources.scratch import ScratchSpace

FAILED_VERDICTS = ("ETORECMISSING", "DUP", "EXCLUSION", "OOFORDR")


@dataclass(frozen=True)
class CreationRule:
    """An event of `event_type` is out of order if its payload's `member` is already registered."""

    event_type: str = "FUND_ADD"
    member: str = "uBERFundId"
    domain: str = "FUND"
    table: str = "fund_master"
    column: str = "ub_fd_id"

    @property
    def applies(self) -> str:
        """SQL predicate for whether a parsed event is a creation event."""
        return f"{envelope.EVENT_TYPE} <=> {literal(self.event_type)}"

    @property
    def entity_key(self) -> str:
        """SQL expression for a parsed event's entity key."""
        return envelope.nested_field("payload", self.member)

    @property
    def created_key(self) -> str:
        """SQL expression for the key that a parsed event creates; null for other events."""
        return f"IF({self.applies}, {self.entity_key}, NULL)"

    def registered(self, registry: DataFrame, alias: str) -> DataFrame:
        """Select the registry's keys as `alias`, with an `is_registered` flag."""
        return registry.selectExpr(
            f"{identifier(self.column)} AS {alias}", "true AS is_registered"
        )


def flag_duplicates(events: DataFrame, audit: DataFrame) -> DataFrame:
    """Add `is_duplicate` and `first_finished_at`: whether and when the id was already processed."""
    finished = aggregate(
        get_finished_events(audit), ["event_id"], "min(audit_ts) AS first_finished_at"
    )
    return lookup(events, finished, "event_id").selectExpr(
        *events.columns,
        "first_finished_at IS NOT NULL AS is_duplicate",
        "first_finished_at",
    )


def flag_excluded(events: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Add `excluded`: whether `(domain_nm, event_class, event_type)` matches an exclusion."""
    exclusion_keys = exclusions.selectExpr(
        "upper(domain_name) AS domain_nm",
        "upper(event_class) AS event_class",
        "upper(event_type) AS event_type",
        "true AS is_listed",
    ).distinct()
    return lookup(
        events, exclusion_keys, "domain_nm", "event_class", "event_type"
    ).selectExpr(*events.columns, "is_listed IS NOT NULL AS excluded")


def validation_columns(rule: CreationRule = CreationRule()) -> list[str]:
    """Return the column expressions that `validate` requires from a parsed message."""
    return [
        "event_id",
        "domain_nm",
        f"upper({envelope.EVENT_CLASS}) AS event_class",
        f"upper({envelope.EVENT_TYPE}) AS event_type",
        f"{rule.created_key} AS created_key",
    ]


def verdict(is_duplicate: str, is_registered: str) -> str:
    """Build SQL for an event's first failed check, in precedence order; null if all pass."""
    return f"""CASE
        WHEN event_type IS NULL OR event_class IS NULL THEN 'ETORECMISSING'
        WHEN {is_duplicate} THEN 'DUP'
        WHEN excluded THEN 'EXCLUSION'
        WHEN {is_registered} THEN 'OOFORDR'
    END"""


def validate(
    events: DataFrame,
    audit: DataFrame,
    exclusions: DataFrame,
    registry: DataFrame,
    rule: CreationRule = CreationRule(),
) -> DataFrame:
    """Add `verdict` by validating each event independently against the tables.

    `events` must include the `validation_columns`.
    """
    flagged = flag_duplicates(flag_excluded(events, exclusions), audit)
    return lookup(
        flagged, rule.registered(registry, "created_key"), "created_key"
    ).selectExpr(
        *events.columns,
        f"coalesce({verdict('is_duplicate', 'is_registered')}, 'OK') AS verdict",
    )


def rank_duplicates(messages: DataFrame) -> DataFrame:
    """Rank the events of each id by arrival order and compare each with the first occurrence."""
    events = envelope.read_events(messages).selectExpr(
        *POSITION, "received_at", "event_id", "unhex(sha2(msg_value, 256)) AS digest"
    )
    occurrence = "struct(received_at, msg_partition, msg_offset, digest)"
    scratch = ScratchSpace(messages.sparkSession)
    ranked = with_running_aggregates(
        scratch.keep(events),
        ["event_id"],
        ARRIVAL_ORDER,
        scratch,
        n_earlier=RunningAggregate("sum", "1L"),
        original=RunningAggregate("min", occurrence),
    )
    return ranked.selectExpr(
        *POSITION,
        "event_id",
        "n_earlier + 1 AS arrival_no",
        "coalesce(original.msg_partition, msg_partition) AS first_partition",
        "coalesce(original.msg_offset, msg_offset) AS first_offset",
        "nvl2(original, IF(original.digest = digest, 'SAME', 'CHANGED'), 'FIRST') AS repeat_kind",
    )


def check_creation_order(
    messages: DataFrame, registry: DataFrame, rule: CreationRule = CreationRule()
) -> DataFrame:
    """Return each creation event with its `entity_key` and `order_status`.

    A creation event is out of order if its entity is STORED in the registry, or was SEEN_EARLIER in
    any event of the rule's domain.
    """
    in_domain = f"domain_nm = {literal(rule.domain)}"
    events = ScratchSpace(messages.sparkSession).keep(
        envelope.read_events(messages)
        .filter(f"{in_domain} OR {rule.applies}")
        .selectExpr(
            *POSITION,
            "received_at",
            "event_id",
            "domain_nm",
            f"{rule.applies} AS is_creation",
            f"{rule.entity_key} AS entity_key",
        )
    )
    seen = aggregate(
        events.filter(in_domain), ["entity_key"], f"min({ARRIVAL_ORDER}) AS first_seen"
    )
    creations = lookup(events.filter("is_creation"), seen, "entity_key")
    return lookup(
        creations, rule.registered(registry, "entity_key"), "entity_key"
    ).selectExpr(
        *POSITION,
        "event_id",
        "entity_key",
        f"""CASE
            WHEN entity_key IS NULL THEN 'NO_ID'
            WHEN is_registered THEN 'STORED'
            WHEN first_seen < {ARRIVAL_ORDER} THEN 'SEEN_EARLIER'
            ELSE 'IN_ORDER'
        END AS order_status""",
    )
