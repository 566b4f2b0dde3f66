"""Tests for very large or deeply nested messages, using synthetic data."""

import json
from decimal import Decimal

import pytest

from eventloom.consumer import QUARANTINE
from eventloom.functions.variant import MAX_DEPTH
from eventloom.jobs.registry import JOBS
from eventloom.operators import documents, envelope
from eventloom.sources.warehouse import Warehouse
from tests.builders import METADATA_COLUMNS, event, messages, spec, write_tables
from tests.comparing import assert_matches_model
from tests.model.world import World
from tests.shop import make_batch

_MAPPED_DEPTH = 12


def build_nested_node(depth):
    # Brackets inside strings must not be parsed as closing a nesting level.
    node = {"text": "]}" * 50}
    for level in range(depth):
        node = {"text": '\\"}]', "level": level, "Part": [node] if level % 2 else node}
    return node


@pytest.fixture(scope="module")
def large(tmp_path_factory):
    columns = ("level level NUMBER", "text text", *METADATA_COLUMNS)
    mapping = spec(100, "Tree", "payload", 1, "part", *columns)
    for depth in range(_MAPPED_DEPTH):
        parent = f"{'Part' if depth else 'payload'}|{100 + 10 * depth}"
        mapping += spec(110 + 10 * depth, "Tree", "Part", parent, "part", *columns)
    payloads = [
        build_nested_node(150),
        {"Part": [{"level": i, "text": "x"} for i in range(30_000)]},
        {"text": 'a "quoted" line\n' * 100_000},
        {f"member{i}": i for i in range(5000)},
    ]
    input_dir = tmp_path_factory.mktemp("large")
    message_rows = messages(
        event(i, "Tree", payload) for i, payload in enumerate(payloads)
    )
    write_tables(input_dir, event_map=mapping, event_messages=message_rows)
    return World(input_dir)


@pytest.mark.parametrize(
    "name",
    ["payload_profile", "learn_attribute_types", "schema_drift", "published_events"],
)
def test_large_messages_are_not_truncated(spark, large, name):
    result_df = JOBS[name](spark, large.folder)
    assert_matches_model(large, name, result_df.dtypes, result_df.collect())


def with_member(value, event_id=1):
    """Return an event as a JSON string, with `value` inserted verbatim as its `extra` field."""
    return json.dumps(event(event_id, "Tree", {}))[:-1] + f', "extra": {value}}}'


def test_over_limit_reason_applies_only_beyond_hard_limits(spark, tmp_path):
    expected_reasons = {
        "[" * (MAX_DEPTH - 1) + "]" * (MAX_DEPTH - 1): None,
        json.dumps("x" * 21_000_000): None,
        "7" * 1100: None,
        "0." + "7" * 1100: None,
        "[" * MAX_DEPTH + "]" * MAX_DEPTH: "OVER_LIMIT",
        "[" * 200_000 + "]" * 200_000: "OVER_LIMIT",
        json.dumps({"k" * 50_001: 1}): "OVER_LIMIT",
        json.dumps("x" * 60_000) + " junk": "BAD_JSON",
    }
    write_tables(tmp_path, event_messages=messages(map(with_member, expected_reasons)))
    result_df = JOBS["envelope_gate"](spark, str(tmp_path), str(tmp_path / "output"))
    quarantine_df = Warehouse(spark, str(tmp_path / "output")).read(QUARANTINE)
    actual = dict(quarantine_df.select("msg_offset", "reason").collect())
    assert [actual.get(offset) for offset in range(result_df.count())] == [
        *expected_reasons.values()
    ]
    assert (
        JOBS["json_decode"](spark, str(tmp_path)).filter("decode_status = 'OK'").count()
        == 4
    )


def test_message_at_max_depth_can_be_profiled_and_published(spark, tmp_path):
    nested_json = '{"a":' * (MAX_DEPTH - 1) + "1" + "}" * (MAX_DEPTH - 1)
    message = with_member(nested_json).replace(
        '"payload": {}', f'"payload": {nested_json}'
    )
    mapping = spec(
        100, "Tree", "payload", 1, "part", "a text", "a flag CHAR", *METADATA_COLUMNS
    )
    write_tables(tmp_path, event_map=mapping, event_messages=messages([message]))
    assert JOBS["payload_profile"](spark, str(tmp_path)).count() == MAX_DEPTH
    assert nested_json in JOBS["published_events"](spark, str(tmp_path)).first().notice


def test_parser_rejects_trailing_content_and_malformed_json(spark):
    suffixes = [
        '],"Fees":[{"b":2}',
        '],"_frame_end":true} junk',
        ',{}],"a":[{}',
        ",{}]}",
        "]}",
        ',"',
    ]
    texts = [with_member(1) + suffix for suffix in suffixes]
    texts += [with_member(value) for value in ("{%s: 1}" % ("1" * 40), "0" + "1" * 40)]
    assert {row.gate for row in envelope.gate(make_batch(spark, *texts)).collect()} == {
        "BAD_JSON"
    }


def test_long_ids_stay_distinct_and_notices_preserve_numeric_precision(spark):
    digits = "1" * 39
    extras = [
        "NaN",
        "[-Infinity, 1e400]",
        "1e-400",
        f"0.{digits}7",
        f'[-{digits}, "NaN"]',
    ]
    extras.append(json.dumps(f'\\":{digits}, " {digits}]'))
    texts = [with_member(extra, int(f"{digits}{i}")) for i, extra in enumerate(extras)]
    notice = f"{documents.notice(envelope.EVENT_TIME)}.notice"
    rows = (
        envelope.read_events(make_batch(spark, *texts))
        .selectExpr("event_id", notice)
        .collect()
    )

    def parse_losslessly(text):
        fields = json.loads(
            text, parse_float=Decimal, parse_constant=lambda name: [name]
        )
        return fields["eventId"], fields["extra"]

    assert {event_id: parse_losslessly(text) for event_id, text in rows} == {
        f"{digits}{i}": parse_losslessly(text) for i, text in enumerate(texts)
    }
