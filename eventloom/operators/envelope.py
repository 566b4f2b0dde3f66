"""Parse raw messages into events, validate their envelopes and extract envelope fields."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, upper

from eventloom.functions import sql, times, variant
from eventloom.functions.coerce import VARCHAR2, VERBATIM, coerce_value
from eventloom.plans.walk import Event

POSITION = ("msg_partition", "msg_offset")
MESSAGE_KEY = ("topic_nm", *POSITION)
MESSAGE_COLUMNS = (*POSITION, "topic_nm", "msg_key", "received_at", "msg_value")
ARRIVAL_ORDER = "struct(received_at, msg_partition, msg_offset)"

# The domain used to report messages that are not valid events.
DEFAULT_DOMAIN = "DEFAULT-DOMAIN"

# Uppercase string representations of the non-string JSON values that render as words.
_UNQUOTED_WORDS = ("NONE", "TRUE", "FALSE", "NAN", "INFINITY")

_top_level_field = Event().member


def nested_field(parent: str, name: str, logical_type: str = VARCHAR2) -> str:
    """Build SQL for a field of `payload` or `eventHeader`; null if the parent is not an object."""
    field_expr = variant.member(_top_level_field(parent), name)
    return sql.let("field", field_expr, coerce_value("field", logical_type))


# Expressions over the `event` column added by `parse_messages`.
PAYLOAD = _top_level_field("payload")
DOMAIN_NAME = variant.text(_top_level_field("domainName"))
EVENT_TYPE = variant.text(_top_level_field("eventType"))
EVENT_CLASS = variant.text(_top_level_field("eventClass"))
RAW_EVENT_TIME = variant.text(_top_level_field("eventTimestamp"))
EVENT_TIME = times.from_epoch_ms(_top_level_field("eventTimestamp"))
HAS_HEADER = f"({_top_level_field('eventType')} IS NOT NULL AND {_top_level_field('eventClass')} IS NOT NULL)"
SOURCE_EVENT_ID = nested_field("eventHeader", "sourceEventId", VERBATIM)
PUBLISHER_ID = nested_field("eventHeader", "publisherId")
FUND_ID = nested_field("payload", "uBERFundId")


def parse_messages(messages: DataFrame, exact_integers: bool = True) -> DataFrame:
    """Parse each message once, adding `event`, `event_id`, `domain_nm` and `refusal`.

    `event` is a map of the top-level fields. `refusal` is the rejection reason, or null for a valid
    event. Integers with more than 38 digits fit no numeric type exactly, so they become strings, or
    are rounded if `exact_integers` is false.
    """
    variant.allow_duplicate_keys(messages.sparkSession)
    decoded = variant.decode_members("msg_value", exact_integers)
    event_id = _top_level_field("eventId")
    # The generator blocks predicate pushdown, which would reparse the message for each filter.
    parsed = messages.selectExpr("*", f"explode(array({decoded})) AS event")
    rejection_reason = f"""CASE
        WHEN event IS NULL THEN 'BAD_JSON'
        WHEN {event_id} IS NULL THEN 'NO_EVENT_ID'
        WHEN {PAYLOAD} IS NULL OR {_top_level_field("domainName")} IS NULL THEN 'NO_PAYLOAD_OR_DOMAIN'
    END"""
    return parsed.selectExpr(
        "*",
        f"{variant.text(event_id)} AS event_id",
        f"IF({rejection_reason} IS NULL, upper({DOMAIN_NAME}), NULL) AS domain_nm",
        f"{rejection_reason} AS refusal",
    )


def read_events(messages: DataFrame, exact_integers: bool = True) -> DataFrame:
    """Parse messages and return the valid events: objects with an ID, a domain and a payload."""
    return parse_messages(messages, exact_integers).filter("refusal IS NULL")


def read_domain_events(messages: DataFrame, domain: str) -> DataFrame:
    """Return the events of one domain, filtering out most other messages before parsing.

    The prefilter relies on the raw message containing the quoted domain name or a Unicode escape.
    """
    if domain.isalpha() and domain not in _UNQUOTED_WORDS:
        value = col("msg_value")
        messages = messages.filter(
            upper(value).contains(f'"{domain}"') | value.contains("\\u")
        )
    return read_events(messages).filter(col("domain_nm") == domain)


def gate(messages: DataFrame) -> DataFrame:
    """Validate each message's envelope, setting `gate` to OK or the first failed check."""
    status_expr = f"coalesce(refusal, IF({HAS_HEADER}, 'OK', 'ETORECMISSING')) AS gate"
    return parse_messages(messages).selectExpr(
        *messages.columns, status_expr, "event_id", "domain_nm"
    )


def quarantine_reason(rejection_reason: str) -> str:
    """Build SQL for the rejection reason, or OVER_LIMIT if parser limits may be the only cause."""
    is_over_limit = (
        f"{rejection_reason} = 'BAD_JSON' AND {variant.exceeds_limits('msg_value')}"
    )
    return f"IF({is_over_limit}, 'OVER_LIMIT', {rejection_reason}) AS reason"


def project_envelope(messages: DataFrame) -> DataFrame:
    """Return each event's envelope as typed columns, with domain, type and class in uppercase."""
    return read_events(messages).selectExpr(
        *POSITION,
        "event_id",
        "domain_nm",
        f"upper({EVENT_TYPE}) AS event_type",
        f"upper({EVENT_CLASS}) AS event_class",
        f"{EVENT_TIME} AS event_time",
        f"{SOURCE_EVENT_ID} AS source_event_id",
        f"{PUBLISHER_ID} AS publisher_id",
        f"{FUND_ID} AS fund_id",
    )


def describe_decoding(messages: DataFrame) -> DataFrame:
    """Report each message's decode status, JSON type and, for objects, number of keys."""
    variant.allow_duplicate_keys(messages.sparkSession)
    decoded = messages.selectExpr("*", f"{variant.decode('msg_value')} AS value")
    return decoded.selectExpr(
        *POSITION,
        f"""CASE
            WHEN value IS NOT NULL THEN 'OK'
            WHEN msg_value IS NULL THEN 'NO_VALUE'
            WHEN {variant.is_ascii("msg_value")} THEN 'MALFORMED'
            ELSE 'NON_ASCII'
        END AS decode_status""",
        f"{variant.kind('value')} AS json_kind",
        "array_size(map_keys(try_variant_get(value, '$', 'map<string, struct<>>'))) AS n_keys",
    )
