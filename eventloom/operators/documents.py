"""The consumer's downstream outputs: notifications, suspended events and error documents."""

from pyspark.sql import DataFrame

from eventloom.functions import sql, times, variant
from eventloom.functions.coerce import VERBATIM
from eventloom.operators import envelope
from eventloom.operators.envelope import ARRIVAL_ORDER, MESSAGE_COLUMNS, MESSAGE_KEY
from eventloom.operators.frames import aggregate
from eventloom.operators.skew import lookup
from eventloom.operators.validation import FAILED_VERDICTS

_ERROR_OUTCOMES = (*FAILED_VERDICTS, "DB_INSERT_ERR", "KAFKA_ERR")

# Matches numbers that the parser may have rounded or converted to strings.
_INEXACT_NUMBER = r"NaN|Infinity|[0-9]{39}|\.[0-9]++(?:E-?[0-9]++)?[,}\]]"

# The envelope fields of a parsed message that are included in its error document.
HEADER = sql.struct(
    domain_name=envelope.DOMAIN_NAME,
    event_type=envelope.EVENT_TYPE,
    event_class=envelope.EVENT_CLASS,
    created_at=envelope.RAW_EVENT_TIME,
    source_event_id=envelope.SOURCE_EVENT_ID,
    source_publisher_id=envelope.nested_field("eventHeader", "publisherId", VERBATIM),
)


def _to_json(expr: str) -> str:
    return f"to_json({expr}, map('ignoreNullFields', 'false'))"


def notice(event_time: str) -> str:
    """Build a `struct<member_names, notice>` expression for a parsed event's notification.

    The payload is dropped and the timestamp is formatted. In the rare case that a number may have
    lost precision, the notification is rebuilt from the raw message.
    """

    def transform_fields(fields: str) -> str:
        return f"""map_concat(
            map_filter({fields}, (name, value) -> name NOT IN ('payload', 'eventTimestamp')),
            map('eventTimestamp', CAST({times.format_timestamp(event_time)} AS VARIANT)))"""

    escaped_fields = sql.let(
        "sent", variant.escape_numbers("msg_value"), variant.decode_members("sent")
    )
    lossless_json = variant.unescape_numbers(_to_json(transform_fields(escaped_fields)))
    json_expr = f"IF(json RLIKE {sql.literal(_INEXACT_NUMBER)}, {lossless_json}, json)"
    notification_struct = sql.struct(
        member_names="sort_array(map_keys(kept))",
        notice=sql.let("json", _to_json("kept"), json_expr),
    )
    return sql.let("kept", transform_fields("event"), notification_struct)


def build_notifications(outcomes: DataFrame) -> DataFrame:
    """Build a notification for each published event."""
    timestamp_expr = f"{times.format_timestamp('event_time')} AS event_timestamp"
    published = outcomes.filter("outcome = 'PUBLISHED'")
    return published.selectExpr(*MESSAGE_KEY, "event_id", timestamp_expr, "notice.*")


def get_suspended_messages(outcomes: DataFrame) -> DataFrame:
    """Return suspended messages unchanged, each with its missing reference."""
    return outcomes.filter("outcome = 'SUSPENSE'").selectExpr(
        *MESSAGE_KEY,
        "as_sent.msg_key",
        "received_at",
        "as_sent.msg_value",
        "event_id",
        "value_bytes",
        "failure.spec_id AS failed_spec_id",
        "failure.ri_table",
        "failure.ri_value",
    )


def get_rejected_messages(outcomes: DataFrame) -> DataFrame:
    """Return messages that are not valid events unchanged, with the rejection `reason`."""
    rejected = outcomes.filter("refusal IS NOT NULL").select("*", "as_sent.*")
    return rejected.selectExpr(*MESSAGE_COLUMNS, envelope.quarantine_reason("refusal"))


def error_documents(outcomes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build a document for each failed event whose domain is in the deduplicated error catalog."""
    entries_by_domain = aggregate(
        catalog,
        ["domain_nm"],
        """map_from_entries(collect_list(
            struct(exception_type, struct(exception_code, exception_msg)))) AS entries""",
    )
    failed_events = outcomes.filter(
        f"array_contains({sql.literal(_ERROR_OUTCOMES)}, outcome)"
    )
    errors = (
        lookup(failed_events, entries_by_domain, "domain_nm")
        .filter("entries IS NOT NULL")
        .selectExpr(
            "domain_nm",
            "received_at",
            "value_bytes",
            *MESSAGE_KEY,
            "event_id",
            "outcome AS error_type",
            "nvl2(entries[outcome], entries[outcome].exception_code, '') AS error_code",
            "nvl2(entries[outcome], entries[outcome].exception_msg, '') AS error_description",
            "header.*",
        )
    )
    document = sql.struct(
        eventId="event_id",
        eventType="'Exception'",
        createdAt="created_at",
        lastModified="CAST(unix_millis(current_timestamp()) * 0.001 AS STRING)",
        domainName="domain_name",
        payload=sql.struct(
            domainName="domain_name",
            eventType="event_type",
            eventClass="event_class",
            sourceEventId="source_event_id",
            sourceEntityId="'sourceEntityId'",
            sourcePublisherId="source_publisher_id",
        ),
        errorList=sql.array(
            [sql.struct(errorCode="error_code", errorDescription="error_description")]
        ),
    )
    return errors.selectExpr("*", f"{_to_json(document)} AS document")


def latest_errors(errors: DataFrame) -> DataFrame:
    """Return the latest error document and the error count for each domain."""
    error_struct = "struct(msg_partition, msg_offset, event_id, error_type, error_code)"
    return aggregate(
        errors,
        ["domain_nm"],
        f"max_by({error_struct}, {ARRIVAL_ORDER}) AS latest",
        "count(*) AS n_errors",
        f"max_by(document, {ARRIVAL_ORDER}) AS document",
    ).select("domain_nm", "latest.*", "n_errors", "document")
