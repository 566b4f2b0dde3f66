"""Tests that distributed operators match their sequential semantics across many partitions."""

import random
from itertools import accumulate

import pytest

from eventloom.operators import sequencing, sketches
from eventloom.operators.chains import resolve_chains
from eventloom.operators.frames import empty_dataframe
from eventloom.operators.sequencing import FORBIDS, GIVES, NEEDS
from eventloom.operators.skew import (
    RunningAggregate,
    repartition_if_skewed,
    get_candidate_keys,
    lookup,
    with_running_aggregates,
    without_match,
)
from eventloom.sources.scratch import ScratchSpace


@pytest.fixture
def many_pieces(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def random_steps(seed, n_facts=90):
    rng = random.Random(seed)
    for _ in range(400):
        roles = rng.choices([NEEDS, FORBIDS, GIVES], k=rng.randrange(1, 4))
        yield rng.random() < 0.9, [
            (role, str(rng.randrange(n_facts))) for role in roles
        ]


def make_duplicate_steps():
    return random.Random(3).choices(list(random_steps(3, n_facts=12))[:25], k=400)


def make_dependency_chain():
    return [(True, [(NEEDS, str(i)), (GIVES, str(i + 1))]) for i in range(2000)]


@pytest.mark.parametrize(
    "steps",
    [random_steps(1), random_steps(2), make_duplicate_steps(), make_dependency_chain()],
)
def test_step_resolution_matches_sequential_execution(spark, steps):
    indexed_steps = []
    facts = {"0", "7"}
    expected = {}
    for index, (viable, claims) in enumerate(steps):
        indexed_steps.append((index, viable, claims))
        satisfied = [
            role == GIVES or (fact in facts) == (role == NEEDS) for role, fact in claims
        ]
        if not all(satisfied):
            expected[index] = satisfied.index(False)
        elif viable:
            facts.update(fact for role, fact in claims if role == GIVES)

    schema = "number int, viable boolean, claims array<struct<role: int, fact: string>>"
    steps_df = spark.createDataFrame(indexed_steps, schema)
    steps_df = steps_df.selectExpr("*", f"{sequencing.turn('number - 50')} AS turn")
    stored_df = spark.sql(
        "SELECT explode(array('0', '7', '7', NULL)) AS fact, X'' AS turn"
    )
    with ScratchSpace(spark) as scratch:
        steps_df = scratch.keep(steps_df)
        facts_df = sequencing.resolve_facts(
            steps_df, stored_df, scratch, steps_per_block=len(indexed_steps) // 8
        )
        failed_df = sequencing.find_first_failed_claim(steps_df, facts_df)
        actual = (
            failed_df.join(steps_df, "turn").select("number", "failed_claim").collect()
        )
    assert dict(actual) == expected


def test_conflict_free_steps_skip_python_evaluation(spark, patch_library):
    patch_library.delattr(sequencing, "_sweep")
    gives_expr, needs_expr = (
        sequencing.claim(role, "string(id % 50)") for role in (GIVES, NEEDS)
    )
    claims_expr = f"array(IF(id < 50, {gives_expr}, {needs_expr})) AS claims"
    steps_df = spark.range(100).selectExpr(
        f"{sequencing.turn('id')} turn", "true viable", claims_expr
    )
    with ScratchSpace(spark) as scratch:
        facts_df = sequencing.resolve_facts(
            steps_df, empty_dataframe(spark, "fact string, turn binary"), scratch
        )
        assert facts_df.count() == 50


def test_candidate_key_lookup_prunes_older_keys(spark, tmp_path):
    spark.range(9000).selectExpr("concat('id', 1000 + id) AS key").write.parquet(
        f"{tmp_path}/keys"
    )
    probe_df = spark.sql(
        "SELECT explode(array('id9990', 'id9995', '7', 'other', NULL)) AS key"
    )
    candidates_df = get_candidate_keys(
        probe_df, "key", [spark.read.parquet(f"{tmp_path}/keys"), None]
    )
    assert sorted(row.key for row in candidates_df.collect()) == [
        f"id{n}" for n in range(9990, 9996)
    ]


def test_running_aggregates_span_partitions_of_a_hot_key(spark, many_pieces):
    df = spark.range(3000).selectExpr(
        "id", "IF(id % 3 = 0, id % 7, 0) AS key", "id * 37 % 991 v"
    )
    aggregates = {
        "total": RunningAggregate("sum", "v"),
        "peak": RunningAggregate("max", "v"),
    }
    with ScratchSpace(spark) as scratch:
        rows = (
            with_running_aggregates(df, ["key"], "id", scratch, **aggregates)
            .orderBy("id")
            .collect()
        )
    for key in range(7):
        key_rows = [row for row in rows if row.key == key]
        preceding_values = [row.v for row in key_rows[:-1]]
        assert [row.total for row in key_rows] == [0, *accumulate(preceding_values)]
        assert [row.peak for row in key_rows] == [
            None,
            *accumulate(preceding_values, max),
        ]
    assert len(rows) == 3000


@pytest.mark.parametrize("join", [lookup, without_match])
def test_hot_key_uses_skew_join_when_table_is_too_large_to_broadcast(
    spark, settings, join
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id", "IF(id % 9 = 0, id, 1) AS key"
    )
    odd_keys_df = skewed_df.filter("key % 2 = 1").groupBy("key").count()
    joined_df = join(skewed_df, odd_keys_df, "key").groupBy("key").max()
    joined_df.toArrow()
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_only_skewed_input_is_repartitioned(spark):
    cores = spark.sparkContext.defaultParallelism
    balanced_df = spark.range(0, 1000 * cores, 1, 4 * cores)
    skewed_df = balanced_df.union(spark.range(0, 1000 * cores, 1, 1))
    assert repartition_if_skewed(balanced_df, "id") is balanced_df
    assert repartition_if_skewed(skewed_df, "id") is not skewed_df
    assert (
        repartition_if_skewed(balanced_df.coalesce(1), "id").rdd.getNumPartitions()
        == cores
    )


def test_resolve_chains_handles_any_depth_and_drops_cycles(spark):
    edges_df = spark.range(140).selectExpr(
        "id AS node",
        "IF(id = 130, 135, id - 1) AS next",
        "id = 0 AS is_end",
        "sign(id) AS trail",
    )
    with ScratchSpace(spark) as scratch:
        distances = dict(resolve_chains(edges_df, "far + trail", scratch).collect())
    assert distances == {node: node for node in range(130)}


def test_hot_keys_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 60 = 1 THEN 'warm' ELSE string(id) END"
    hot_keys_df = sketches.find_hot_keys(
        spark.range(0, 300_000, 1, 8).selectExpr(f"{key_expr} AS msg_key")
    )
    counts = dict(hot_keys_df.select("msg_key", "approx_messages").collect())
    assert counts == pytest.approx({"hot": 100_000, "warm": 5000}, abs=300)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    ids_df = spark.range(200_000).selectExpr(
        "id < 100000 AS is_listed", "string(id) AS event_id"
    )
    bloom_filter = sketches.build_bloom_filter(ids_df.filter("is_listed"))
    probed_df = sketches.probe_bloom_filter(ids_df, bloom_filter, "hit")
    hits = dict(probed_df.filter("hit").groupBy("is_listed").count().collect())
    assert hits[True] == 100_000 and hits[False] < 500
    assert bloom_filter.selectExpr("sum(bit_length(bitmap))").first()[0] < 13 * 100_000
