"""Strict JSON parsing and SQL expression builders for accessing VARIANT values.

Values stay VARIANT until their type is known, because only VARIANT distinguishes a missing key
from JSON null, `true` from `"true"`, and an object from a string containing a serialized object.
"""

import secrets
from collections.abc import Sequence

from pyspark.sql import SparkSession

from eventloom.functions.sql import identifier, let, literal

_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'

# Matches an unquoted JSON integer value that exceeds the maximum decimal precision.
_DECIMAL_DIGITS = 38
_LONG_INTEGER = rf"(?<=[:,\[\s])-?[1-9][0-9]{{{_DECIMAL_DIGITS},}}+(?=\s*+[,}}\]])"

# Tags content that this module injects into a message. Random, so producers cannot forge it.
_SENTINEL = secrets.token_hex(8)

# Parser limits that cannot be disabled. The parser is recursive, so stack size bounds the nesting
# depth; the maximum key length and VARIANT size are hardcoded in Spark.
MAX_DEPTH = 1500
_MAX_KEY_CHARS = 50_000
_MAX_BYTES = 128 << 20
_UNLIMITED = 2**31 - 1


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Configure the session to keep the last value of a duplicate key. Required by `decode`."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def is_ascii(string: str) -> str:
    """Check whether a string contains only ASCII characters.

    Counting characters is slow, so it is skipped when decoding as Latin-1 preserves the byte length.
    """
    n_bytes = f"octet_length({string})"
    as_latin1 = f"decode(binary({string}), 'ISO-8859-1')"
    return f"(octet_length({as_latin1}) = {n_bytes} OR length({string}) = {n_bytes})"


def decode(string: str, schema: str = "variant", exact_integers: bool = False) -> str:
    """Parse an ASCII string containing exactly one JSON value as a VARIANT or map, else null.

    NaN, Infinity and -Infinity are accepted as numbers. Enabling them in Spark also enables INF
    and +Infinity, so they are only allowed in a fallback parse of strings without those two tokens.
    The fallback also handles numbers over 38 digits, which no type stores exactly. These are
    rounded, except that `exact_integers` preserves integers in arrays and objects as strings.
    """
    without_strings = f"regexp_replace({string}, {literal(_JSON_STRING)}, '')"
    lenient_input = (
        _quote_tokens(string, _LONG_INTEGER, "") if exact_integers else string
    )
    lenient = _parse_json(lenient_input, schema, any_number=True)
    fallback = f"IF({without_strings} RLIKE 'INF|[+]Inf', NULL, {lenient})"
    return f"IF({is_ascii(string)}, coalesce({_parse_json(string, schema)}, {fallback}), NULL)"


def decode_members(string: str, exact_integers: bool = True) -> str:
    """Parse a JSON object into a map of its fields, or return null for any other input.

    Parsing directly to a map costs a third as much as going through a VARIANT, but retains
    duplicate keys. These are deduplicated afterwards, keeping the last occurrence.
    """
    keys = "map_keys(members)"
    is_last = f"array_position(reverse({keys}), entry.key) = size(members) - index"
    deduplicated = (
        f"map_from_entries(filter(map_entries(members), (entry, index) -> {is_last}))"
    )
    has_duplicates = f"size(array_distinct({keys})) < size(members)"
    decoded = decode(string, "map<string, variant>", exact_integers)
    return let("members", decoded, f"IF({has_duplicates}, {deduplicated}, members)")


def escape_numbers(string: str) -> str:
    """Escape each number in valid JSON as a sentinel-prefixed string. See `unescape_numbers`."""
    return _quote_tokens(string, "[-0-9NI][-+.0-9A-Za-z]*+", _SENTINEL)


def unescape_numbers(json: str) -> str:
    """Restore numbers escaped by `escape_numbers` to their exact original representation."""
    return f"""regexp_replace({json}, '"{_SENTINEL}([^"]+)"', '$1')"""


def _quote_tokens(string: str, pattern: str, prefix: str) -> str:
    """Prefix and quote matching tokens. Matches are contiguous, so none starts in a JSON string."""
    up_to_token = rf'\G((?:{_JSON_STRING}|(?!{pattern})[^"])*+)({pattern})'
    return f"""regexp_replace({string}, {literal(up_to_token)}, '$1"{prefix}$2"')"""


def _parse_json(string: str, schema: str, any_number: bool = False) -> str:
    """Parse a single JSON value, rejecting the trailing content that Spark's parser would ignore.

    The input is wrapped in an array whose second and last element must be the sentinel. Trailing
    content would either appear between the two elements or close the array early.
    """
    wrapped = f"""concat('{{"{_SENTINEL}":[', {string}, ',{{"{_SENTINEL}":0}}]}}')"""
    values = f"frame.`{_SENTINEL}`"
    wrapper_schema = f"`{_SENTINEL}` array<{schema}>, _frame_error string"
    options = f"""map(
        'allowUnquotedControlChars', 'true',
        'allowSingleQuotes', 'false',
        'allowNonNumericNumbers', '{any_number}',
        'maxNestingDepth', '{MAX_DEPTH + 2}',
        'maxStringLen', '{_UNLIMITED}',
        'maxNumLen', '{_UNLIMITED if any_number else _DECIMAL_DIGITS}',
        'columnNameOfCorruptRecord', '_frame_error')"""
    has_sentinel = (
        f"try_cast({values}[1] AS map<string, variant>)['{_SENTINEL}'] IS NOT NULL"
    )
    return let(
        "frame",
        f"from_json({wrapped}, {literal(wrapper_schema)}, {options})",
        f"""IF(frame._frame_error IS NULL AND size({values}) = 2 AND {has_sentinel},
               {values}[0], NULL)""",
    )


def exceeds_limits(string: str) -> str:
    """Check whether a string exceeds the parser's size, nesting depth or key length limits."""
    long_key = rf'"(?:[^"\\]|\\.){{{_MAX_KEY_CHARS + 1},}}+"\s*+:'
    has_long_key = rf'^(?:[^"]++|(?!{long_key}){_JSON_STRING})*+{long_key}'
    return f"""(octet_length({string}) > {2 * MAX_DEPTH} AND (
        octet_length({string}) > {_MAX_BYTES}
        OR {string} RLIKE {literal(has_long_key)}
        OR {nesting_depth(string)} > {MAX_DEPTH}))"""


def nesting_depth(string: str) -> str:
    """Return the maximum nesting depth of objects and arrays in a valid JSON string."""
    non_brackets = rf'(?:{_JSON_STRING}|[^"\[\]{{}}]++)++'
    brackets = f"split(regexp_replace({string}, {literal(non_brackets)}, ''), '')"
    return f"""aggregate(
        {brackets},
        struct(0 AS depth, 0 AS deepest),
        (so_far, bracket) -> struct(
            so_far.depth + IF(bracket IN ('[', '{{'), 1, -1) AS depth,
            greatest(so_far.depth, so_far.deepest) AS deepest)).deepest"""


def member(value: str, name: str) -> str:
    """Return the field `name` of an object, or null if it is missing or `value` is not an object."""
    if name.isidentifier():
        return f"try_variant_get({value}, {literal('$.' + name)}, 'variant')"
    as_struct = f"try_variant_get({value}, '$', {literal(f'struct<{identifier(name)}: variant>')})"
    return f"CAST({as_struct} AS struct<member: variant>).member"


def elements(value: str, element_type: str = "variant") -> str:
    """Return the elements of an array, treating any other value as a single-element array.

    Elements that are not of `element_type` become null and keep their index.
    """
    as_array = f"try_variant_get({value}, '$', {literal(f'array<{element_type}>')})"
    return f"coalesce({as_array}, array(try_variant_get({value}, '$', {literal(element_type)})))"


def get_first_at_path(value: str, path: Sequence[str]) -> str:
    """Return the value at `path`, taking the first element of each intermediate array."""
    if not path:
        return value
    parent = _object_or_first_element(value)
    for name in path[:-1]:
        is_identifier = name.isidentifier()
        parent = (
            _object_or_first_element(parent, f"$.{name}")
            if is_identifier
            else _object_or_first_element(member(parent, name))
        )
    return member(parent, path[-1])


def _object_or_first_element(value: str, path: str = "$") -> str:
    """Return the object at `path`, or the first element if it is an array, without copying the array.

    Spark handles a path mismatch with an exception, which is far slower than checking the type first.
    """

    def extract(json_path: str, data_type: str = "variant") -> str:
        return f"try_variant_get(step, {literal(json_path)}, '{data_type}')"

    node = "step" if path == "$" else extract(path)
    first_element = extract(f"{path}[0]")
    return let(
        "step",
        value,
        f"IF({extract(path, 'struct<>')} IS NULL, {first_element}, {node})",
    )


def is_object(value: str) -> str:
    """Check whether a value is a JSON object."""
    return f"(try_variant_get({value}, '$', 'struct<>') IS NOT NULL)"


def is_list(value: str) -> str:
    """Check whether a value is a JSON array."""
    return f"(try_variant_get({value}, '$', 'array<struct<>>') IS NOT NULL)"


def is_scalar(value: str) -> str:
    """Check whether a value is a string, number or boolean."""
    is_non_scalar = (
        f"{is_object(value)} OR {is_list(value)} OR is_variant_null({value})"
    )
    return f"({value} IS NOT NULL AND NOT ({is_non_scalar}))"


def kind(value: str) -> str:
    """Return the JSON type (OBJECT, ARRAY, STRING, NUMBER, BOOLEAN or NULL), or null if missing."""
    type_map = "map('STRING', 'STRING', 'BOOLEAN', 'BOOLEAN', 'VOID', 'NULL')"
    return f"""CASE
        WHEN {is_object(value)} THEN 'OBJECT'
        WHEN {is_list(value)} THEN 'ARRAY'
        WHEN {value} IS NOT NULL THEN coalesce({type_map}[schema_of_variant({value})], 'NUMBER')
    END"""


def text(value: str, string: str | None = None) -> str:
    """Format a value as text: an unquoted string, a number, True, False, None or compact JSON.

    Returns null only for a missing value. Pass `string` to reuse an existing cast to STRING.
    """
    if string is None:
        return let("shown", f"CAST({value} AS STRING)", text(value, "shown"))
    return f"coalesce({content(value, string)}, IF({value} IS NULL, {literal(None)}, 'None'))"


def content(value: str, string: str) -> str:
    """Format a value like `text`, but also return null for JSON null.

    Spark renders 5.0 as 5, which would collide with the integer ID. Only the type distinguishes
    them: an integer of up to 18 digits is never parsed as a decimal. The type lookup is slow, so
    it is skipped for strings that sort after all numbers and are not boolean literals.
    """
    json_type = f"schema_of_variant({value})"
    is_plain_text = f"{string} >= ':' AND {string} <> 'true' AND {string} <> 'false'"
    formatted = f"""IF({json_type} = 'BOOLEAN',
        IF({string} = 'true', 'True', 'False'),
        concat({string}, IF({json_type} RLIKE '^DECIMAL[(](.|1[0-8]),0', '.0', '')))"""
    return f"IF({is_plain_text} OR {json_type} = 'STRING' OR {json_type} = 'BIGINT', {string}, {formatted})"
