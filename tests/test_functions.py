"""Tests for the scalar functions. All JSON inputs, valid and corrupted, are synthetic."""

import random
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest

from eventloom.functions import coerce, keys, sql, times, variant
from tests.model import values

COERCION_CASES = {
    coerce.VERBATIM: {
        '" a "': " a ",
        '"null"': "null",
        "null": "None",
        "true": "True",
        '"true"': "true",
        "5": "5",
        "5.0": "5.0",
        "100000000000000000000": "100000000000000000000",
        '{"a": [1, null]}': '{"a":[1,null]}',
    },
    coerce.VARCHAR2: {
        **dict.fromkeys(["null", '"nUlL"', '"None"', '""', '" "']),
        '"none"': "none",
        '"  "': "  ",
        '"a|b, \\u00e9"': "a|b, é",
        "false": "False",
    },
    coerce.CHAR: {
        **dict.fromkeys(["true", '"TRUE"', '"yEs"', '"T"', '"Y"'], "Y"),
        **dict.fromkeys(["false", '"No"', '"F"', '"N"'], "N"),
        '"t"': "t",
        '"Y "': "Y ",
        "1": "1",
        '"None"': None,
    },
    coerce.NUMBER: {
        '" +007.50 "': Decimal("7.5"),
        '"1.005e0"': Decimal("1.01"),
        "1.005e0": Decimal("1.005"),
        "2e23": Decimal("2e23"),
        "1.2345678901234567e20": Decimal("1.2345678901234567e20"),
        '"0.00001"': Decimal("0.00001"),
        "0.00001": Decimal(0),
        '"-0.00000000005"': Decimal("-0.0000000001"),
        "9" * 28: Decimal("9" * 28),
        **dict.fromkeys(["9" * 29, '"1,000"', '"1e999999999"', "true", "NaN", '"  "']),
    },
    coerce.DATE: {
        '"2024-02-29T23:59:59Z"': date(2024, 2, 29),
        **dict.fromkeys(['"2023-02-29T00:00:00Z"', '"2024-02-29"', "1710034200000"]),
    },
    coerce.TIMESTAMP: {
        '"2024-03-10T02:30:00.999999Z"': datetime(2024, 3, 10, 2, 30, 0, 999_000),
        '"2024-03-10T02:30:00.5Z"': datetime(2024, 3, 10, 2, 30, 0, 500_000),
        **dict.fromkeys(['"2024-03-10T24:00:00Z"', '"2024-03-10T02:30:00+00:00"']),
    },
}


def evaluate(spark, expression, json_strings):
    """Decode each JSON string as `value` and return the expression's results, keyed by input."""
    variant.allow_duplicate_keys(spark)
    df = spark.createDataFrame(pa.table({"text": list(json_strings)})).repartition(2)
    decoded_df = df.selectExpr("text", f"{variant.decode('text')} AS value")
    return dict(decoded_df.selectExpr("text", expression).collect())


def generate_corrupted_texts(seed_texts, fragments, count):
    rng = random.Random(0)
    for _ in range(count):
        text = rng.choice(seed_texts)
        for _ in range(rng.choice([1, 1, 2])):
            pos = rng.randrange(len(text) + 1)
            text = text[:pos] + rng.choice(fragments) + text[pos + rng.randrange(3) :]
        yield text


@pytest.mark.parametrize("logical_type", COERCION_CASES)
def test_coerces_values_to_logical_type(spark, logical_type):
    expected = COERCION_CASES[logical_type]
    assert (
        evaluate(spark, coerce.coerce_value("value", logical_type), expected)
        == expected
    )


@pytest.mark.parametrize("logical_type", [coerce.NUMBER, coerce.TIMESTAMP])
def test_coercion_of_fuzzed_numbers_and_timestamps_matches_model(spark, logical_type):
    seed_texts = [
        text[1:-1] for text in COERCION_CASES[logical_type] if text.startswith('"')
    ]
    texts = {
        f'"{text}"'
        for text in generate_corrupted_texts(
            seed_texts, [*"0123456789eE+-.: TZ", ""], 4000
        )
    }
    coerced = {text: values.typed(values.decode(text), logical_type) for text in texts}
    expected = {
        text: None if value is values.BAD else value for text, value in coerced.items()
    }
    assert (
        evaluate(spark, coerce.coerce_value("value", logical_type), texts) == expected
    )


def test_json_decoder_accepts_same_inputs_as_python(spark):
    seed_texts = [
        '{"a": [1, -2.5e3, true, null], "b": {"c": "d\\n\\u00e9"}}',
        '[NaN, "x"]',
        "0",
        "{}",
    ]
    tokens = ["NaN", "Infinity", "-Infinity", "INF", "null", "/**/", "\\u", ""]
    texts = set(
        generate_corrupted_texts(
            seed_texts, [*"{}[]\",:\\'+-.0e \t\n\f\0\x7fé", *tokens], 8000
        )
    )
    decoded = {text: values.decode(text) for text in texts}
    json_types = {
        text: values.kind(value)
        for text, value in decoded.items()
        if value is not values.MISSING
    }
    assert (
        evaluate(spark, variant.kind("value"), texts)
        == dict.fromkeys(texts) | json_types
    )
    is_object = f"{variant.decode_members('text')} IS NOT NULL"
    assert evaluate(spark, is_object, texts) == {
        text: json_types.get(text) == "OBJECT" for text in texts
    }


def test_duplicate_json_keys_keep_last_value_at_every_level(spark):
    text = '{"a": 1, "b": {"c": 1, "c": 2}, "a": 3}'
    members_expr = f"CAST({variant.decode_members('text')} AS map<string, string>)"
    assert evaluate(spark, members_expr, [text]) == {text: {"a": "3", "b": '{"c":2}'}}


def test_formats_epoch_millis_as_timestamp_string(spark):
    expected = {
        "0": "1970-01-01 00:00:00",
        '" -1 "': "1969-12-31 23:59:59.999000",
        "1710037800100": "2024-03-10 02:30:00.100000",
        "-62135596800000": "0001-01-01 00:00:00",
        **dict.fromkeys(["253402300800000", "1.0", '"1e3"', "null", "true"]),
    }
    assert (
        evaluate(spark, times.format_timestamp(times.from_epoch_ms("value")), expected)
        == expected
    )


def test_surrogate_key_is_stable_across_releases(spark):
    key_expr = keys.key_text(["'7'", sql.literal(None), "''", "'A'"])
    actual = spark.sql(f"SELECT {key_expr}, {keys.surrogate_key(key_expr)}").first()
    assert actual == ("7--A", -7284921614278240534)


def test_escapes_special_characters_in_literals_and_identifiers(spark):
    text = 'it\'s \\ `odd` "${spark.app.name}" \n -- é'
    result_df = spark.range(1).selectExpr(
        f"{sql.literal(text)} AS {sql.identifier(text[:13])}"
    )
    assert result_df.first().asDict() == {text[:13]: text}
