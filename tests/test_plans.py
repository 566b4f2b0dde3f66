"""Tests for the physical plan properties that determine how jobs scale to large tables."""

import re

import pytest

from eventloom.jobs.inputs import read_mapping
from eventloom.jobs.registry import JOBS
from eventloom.operators import envelope, shredding
from eventloom.sources.tables import read_table


@pytest.fixture
def plan_of(settings, capsys):
    truncation_configs = (
        "spark.sql.maxMetadataStringLength",
        "spark.sql.debug.maxToStringFields",
    )
    settings(dict.fromkeys(truncation_configs, "9999"))

    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def test_all_targets_are_shredded_from_one_parse_without_a_shuffle(
    spark, sample, plan_of
):
    messages_df = read_table(spark, sample.folder, "event_messages")
    shredded_df = shredding.shred(messages_df, read_mapping(spark, sample.folder))
    plan = plan_of(shredding.get_valid_rows(shredded_df))
    assert "Exchange" not in plan and plan.count("FileScan") == 1
    assert plan.count("from_json") == plan_of(
        envelope.parse_messages(messages_df)
    ).count("from_json")


@pytest.mark.parametrize(
    "name",
    ["validation_verdict", "ri_check", "publisher_scorecard", "dangling_references"],
)
def test_checks_require_no_broadcast_nested_loop_join_or_python_udf(
    spark, sample, settings, plan_of, name
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not re.search(
        "Broadcast|Cartesian|Python", plan_of(JOBS[name](spark, sample.folder))
    )


def test_audit_scan_uses_predicate_pushdown_and_column_pruning(spark, sample, plan_of):
    plan = plan_of(JOBS["duplicate_check"](spark, sample.folder))
    assert "EqualTo(stat,Process Finished)" in plan
    assert (
        "ReadSchema: struct<evnt_id:string,stat:string,audit_ts:timestamp_ntz>" in plan
    )


@pytest.mark.parametrize("name", ["consumer_lag", "approx_hot_keys"])
def test_offset_and_key_jobs_prune_message_value_column(spark, sample, plan_of, name):
    assert "msg_value" not in plan_of(JOBS[name](spark, sample.folder))
