"""Expression builders for UTC TIMESTAMP_NTZ values, independent of the session time zone."""

from eventloom.functions.sql import literal

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_INTEGER_PATTERN = r"^ *+[+-]?[0-9]++ *+\z"

# Supported range: the first millisecond of year 1 through the last of year 9999.
_MIN_EPOCH_MS = -62_135_596_800_000
_MAX_EPOCH_MS = 253_402_300_799_999


def to_utc(timestamp: str) -> str:
    """Convert a TIMESTAMP to a TIMESTAMP_NTZ in UTC."""
    return f"timestampadd(MICROSECOND, unix_micros({timestamp}), {_EPOCH})"


UTC_NOW = to_utc("current_timestamp()")


def from_epoch_ms(value: str) -> str:
    """Parse a JSON integer or integer string as epoch milliseconds, returning null if invalid."""
    string = f"CAST({value} AS STRING)"
    millis = f"try_cast({string} AS BIGINT)"
    return f"""CASE
        WHEN {string} RLIKE {literal(_INTEGER_PATTERN)}
            AND schema_of_variant({value}) IN ('BIGINT', 'STRING')
            AND {millis} >= {_MIN_EPOCH_MS} AND {millis} <= {_MAX_EPOCH_MS}
        THEN timestampadd(MILLISECOND, {millis}, {_EPOCH})
    END"""


def format_timestamp(timestamp: str) -> str:
    """Format as `YYYY-MM-DD HH:MM:SS`, adding six fractional digits if the fraction is nonzero."""
    string = f"CAST({timestamp} AS STRING)"
    return f"IF(length({string}) > 19, rpad({string}, 26, '0'), {string})"


def micros_between(start: str, end: str) -> str:
    """Return the microseconds from `start` to `end`.

    Avoids `timestampdiff`, which depends on the session time zone.
    """
    return f"(({end} - {start}) div INTERVAL '0.000001' SECOND)"


def epoch_micros(timestamp: str) -> str:
    """Convert a timestamp to microseconds since the epoch."""
    return micros_between(_EPOCH, timestamp)


def epoch_ms(timestamp: str) -> str:
    """Convert a timestamp to milliseconds since the epoch, rounding down."""
    micros = epoch_micros(timestamp)
    return f"(({micros} - pmod({micros}, 1000)) div 1000)"


def truncate_to_hour(timestamp: str) -> str:
    """Truncate a timestamp to the hour.

    Avoids `date_trunc`, which converts through the session time zone.
    """
    return f"timestampadd(HOUR, hour({timestamp}), CAST(CAST({timestamp} AS DATE) AS TIMESTAMP_NTZ))"
