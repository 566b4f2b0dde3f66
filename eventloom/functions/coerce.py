"""Coercion of JSON values to the mapping's logical types."""

from eventloom.functions.sql import let, literal
from eventloom.functions.variant import content, text

VARCHAR2 = "VARCHAR2"
CLOB = "CLOB"
CHAR = "CHAR"
NUMBER = "NUMBER"
DATE = "DATE"
TIMESTAMP = "TIMESTAMP"

# Not a mapping type: preserves the value's raw text, including null tokens.
VERBATIM = "VERBATIM"

SPARK_TYPES = {
    VARCHAR2: "string",
    CLOB: "string",
    CHAR: "string",
    NUMBER: "decimal(38,10)",
    DATE: "date",
    TIMESTAMP: "timestamp_ntz",
}

# Types for which coercion can fail.
STRICT_TYPES = (NUMBER, DATE, TIMESTAMP)

# Accepted formats for numbers and UTC timestamps.
_DIGITS = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"
_PLAIN_NUMBER = rf"^ *+{_DIGITS} *+\z"
_SCIENTIFIC_NUMBER = rf"^ *+{_DIGITS}[eE][+-]?[0-9]++ *+\z"
_FAST_PATH_NUMBER = r"^-?(?!0\.0000)(?:0|[1-9][0-9]{0,27}+)(?:\.[0-9]{1,10}+)?\z"
_UTC_TIME = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?Z\z"


def is_null_token(string: str) -> str:
    """Check for a null token: `null` (any case), `None`, an empty string or a single space."""
    return f"""(octet_length({string}) <= 4
                AND ({string} IN ('None', '', ' ') OR lower({string}) = 'null'))"""


def is_empty(value: str) -> str:
    """Check whether a value is missing, JSON null or a null token."""
    return f"coalesce({is_null_token(f'CAST({value} AS STRING)')}, true)"


def coerce_value(value: str, logical_type: str, string: str | None = None) -> str:
    """Coerce a JSON value to its logical type, returning null if it is empty or invalid.

    `string` is an optional expression for the value already cast to STRING.
    """
    spark_type = SPARK_TYPES.get(logical_type, "string")
    return f"CAST({normalize(value, logical_type, string)} AS {spark_type})"


def normalize(value: str, logical_type: str, string: str | None = None) -> str:
    """Like `coerce_value`, but return a string that casts losslessly to the target type.

    This allows a row of mixed types to be stored in a single array.
    """
    if string is None:
        return let(
            "shown", f"CAST({value} AS STRING)", normalize(value, logical_type, "shown")
        )
    return _COERCERS[logical_type](value, string)


def _value_or_null(condition: str, string: str) -> str:
    """Return `string` if `condition` is true, otherwise null.

    Spark evaluates lambda functions in interpreted mode, where IF is much faster than CASE.
    """
    return f"IF({condition}, {string}, {literal(None)})"


def _coerce_text(value: str, string: str) -> str:
    return _value_or_null(f"NOT {is_null_token(string)}", content(value, string))


def _coerce_flag(value: str, string: str) -> str:
    return f"""CASE
        WHEN {string} IN ('T', 'Y') OR lower({string}) IN ('true', 'yes') THEN 'Y'
        WHEN {string} IN ('F', 'N') OR lower({string}) IN ('false', 'no') THEN 'N'
        WHEN NOT {is_null_token(string)} THEN {string}
    END"""


def _coerce_number(value: str, string: str) -> str:
    """Normalize a JSON value to a decimal string.

    Strings in scientific notation and unquoted numbers with magnitude below 0.0001 are rounded to
    two decimal places. Most numbers already fit the type and take the fast path. For the rest, the
    magnitude is checked as a double first so that an extreme exponent is never expanded.
    """
    magnitude = f"abs(CAST({string} AS DOUBLE))"
    is_quoted = f"schema_of_variant({value}) = 'STRING'"
    rounded = f"CAST(try_cast({string} AS DECIMAL(30, 2)) AS STRING)"
    numeric_string = f"""CASE
        WHEN {string} RLIKE {literal(_PLAIN_NUMBER)}
            THEN IF({magnitude} < 1e-4 AND NOT {is_quoted}, '0', {string})
        WHEN {string} RLIKE {literal(_SCIENTIFIC_NUMBER)} THEN CASE
            WHEN {magnitude} < 1e-4 THEN '0'
            WHEN {magnitude} < 1e29 THEN IF({is_quoted}, {rounded}, {_recover_decimal_literal(string)})
        END
    END"""
    converted = f"CAST(try_cast({numeric_string} AS {SPARK_TYPES[NUMBER]}) AS STRING)"
    return f"IF({string} RLIKE {literal(_FAST_PATH_NUMBER)}, {string}, {converted})"


def _recover_decimal_literal(double_str: str) -> str:
    """Format a double with 15 significant digits if that round-trips to the same value.

    Unquoted numbers with an exponent are parsed as doubles, and Java 17 renders 2e23 as
    1.99...98E23.
    """
    rounded = f"format_string('%.14e', CAST({double_str} AS DOUBLE))"
    return f"IF(CAST({rounded} AS DOUBLE) = CAST({double_str} AS DOUBLE), {rounded}, {double_str})"


def _is_valid_timestamp(string: str) -> str:
    is_parseable = f"try_cast(substr({string}, 1, 19) AS TIMESTAMP_NTZ) IS NOT NULL"
    return f"{string} RLIKE {literal(_UTC_TIME)} AND {is_parseable}"


def _coerce_timestamp(value: str, string: str) -> str:
    truncated_to_millis = f"substr({string}, 1, least(octet_length({string}) - 1, 23))"
    return _value_or_null(_is_valid_timestamp(string), truncated_to_millis)


def _coerce_date(value: str, string: str) -> str:
    return _value_or_null(_is_valid_timestamp(string), f"substr({string}, 1, 10)")


_COERCERS = {
    VERBATIM: text,
    VARCHAR2: _coerce_text,
    CLOB: _coerce_text,
    CHAR: _coerce_flag,
    NUMBER: _coerce_number,
    DATE: _coerce_date,
    TIMESTAMP: _coerce_timestamp,
}
