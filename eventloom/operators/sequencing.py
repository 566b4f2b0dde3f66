"""Parallel evaluation of ordered steps, with the same result as sequential processing.

A step has a sequence key (`turn`) and `claims` about facts (strings). It is accepted if every fact
it NEEDS, and none that it FORBIDS, was already stored or produced by an earlier accepted step.
An accepted step produces the facts it GIVES.

Joins alone resolve most steps: those that produce nothing a later step checks, and those with no
unresolved preconditions. Only the remaining steps are range-partitioned into blocks of consecutive
sequence keys. One task scans each block and resolves every step that doesn't depend on an earlier
block, however long its dependency chain. Joins then propagate the results across blocks, and the
unresolved steps are scanned again. The first block is always fully resolved, so the number of
passes is bounded by both the block count and the length of the longest dependency chain.
"""

import math
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from eventloom.functions import sql, times
from eventloom.operators.frames import aggregate, union_all
from eventloom.operators.skew import lookup, semi_join
from eventloom.sources.scratch import ScratchSpace
from eventloom.sources.tables import DELIVERED_AT

NEEDS, FORBIDS, GIVES = 0, 1, 2

# Sorts before every other sequence key; used for facts that are already stored.
MIN_SEQUENCE_KEY = "X''"


def turn(*int_exprs: str) -> str:
    """Build SQL that packs integers into a binary sequence key, preserving their tuple order."""
    hex_parts = (
        f"lpad(hex(CAST({n} AS BIGINT) ^ shiftleft(1L, 63)), 16, '0')"
        for n in int_exprs
    )
    return f"unhex(concat({', '.join(hex_parts)}))"


ARRIVAL_SEQUENCE_KEY = turn(
    times.epoch_micros("received_at"), "msg_partition", "msg_offset"
)


def stored_sequence_key(table: DataFrame) -> str:
    """Build the sequence key expression for a stored row.

    The row sorts before messages received at its delivery time, or before all if it has none.
    """
    if DELIVERED_AT not in table.columns:
        return MIN_SEQUENCE_KEY
    return f"coalesce({turn(times.epoch_micros(DELIVERED_AT))}, {MIN_SEQUENCE_KEY})"


def claim(role: int, fact: str) -> str:
    """Build the struct expression for one element of a step's `claims`."""
    return sql.struct(role=str(role), fact=fact)


def resolve_facts(
    steps: DataFrame,
    stored: DataFrame,
    scratch: ScratchSpace,
    steps_per_block: int = 100_000,
) -> DataFrame:
    """Return `(fact, given_at)`: the sequence key at which each checked fact became true.

    `steps` has `turn`, `claims` and `viable`; a non-viable step checks facts but is never
    accepted. `stored` has `fact` and `turn`, and may be far larger than `steps`.
    `steps_per_block` bounds the state that each task holds in memory.
    """
    state = scratch.keep(
        _init_fact_state(steps, stored, are_few=steps.count() <= steps_per_block)
    )
    resolved_dfs = [state.filter("given_at IS NOT NULL").select("fact", "given_at")]
    is_unconditional = f"forall(claims, one -> one.role = {GIVES})"
    results = scratch.keep(
        _deduplicate_steps(_prune_steps(steps.filter("viable"), state)).selectExpr(
            "*", f"IF({is_unconditional}, true, NULL) AS accepted"
        )
    )
    while True:
        outputs = results.selectExpr("turn", "accepted", "inline(claims)").filter(
            f"role = {GIVES}"
        )
        resolved_dfs.append(
            outputs.filter("accepted").selectExpr("fact", "turn AS given_at")
        )
        pending = results.filter("accepted IS NULL")
        if not (n_pending := pending.count()):
            break
        state = aggregate(
            outputs,
            ["fact"],
            "min(IF(accepted, turn, NULL)) AS given_at",
            "min(IF(accepted IS NULL, turn, NULL)) AS first_offer",
        )
        n_blocks = math.ceil(n_pending / steps_per_block)
        results = scratch.keep(
            _sweep(_deduplicate_steps(_prune_steps(pending, state)), n_blocks)
        )
    return aggregate(union_all(resolved_dfs), ["fact"], "min(given_at) AS given_at")


def find_first_failed_claim(
    steps: DataFrame, facts: DataFrame, key: str = "turn"
) -> DataFrame:
    """Return each failing step's `key` and the index of its first failed claim (`failed_claim`)."""
    checks = (
        steps.filter("turn IS NOT NULL")
        .selectExpr("*", "posexplode(claims) AS (claim_no, claim)")
        .selectExpr(*dict.fromkeys([key, "turn"]), "claim_no", "claim.*")
        .filter(f"role = {NEEDS} OR role = {FORBIDS} AND fact IS NOT NULL")
    )
    failed = lookup(checks, facts, "fact").filter(
        f"(given_at < turn IS TRUE) <> (role = {NEEDS})"
    )
    return aggregate(failed, [key], "min(claim_no) AS failed_claim")


def _init_fact_state(steps: DataFrame, stored: DataFrame, are_few: bool) -> DataFrame:
    """Return each relevant fact's `given_at` and earliest candidate producer (`first_offer`).

    A fact is relevant if a step checks it, and it is stored or an earlier step may produce it. With
    few steps, the facts they check can be broadcast to prefilter the stored facts. With many, that
    would only add another shuffle of both sides.
    """
    claims = steps.selectExpr("turn", "viable", "inline(claims)").filter(
        "fact IS NOT NULL"
    )
    existing = (
        semi_join(stored, claims.filter(f"role <> {GIVES}"), "fact")
        if are_few
        else stored
    )
    combined = claims.unionByName(existing, allowMissingColumns=True)
    state = aggregate(
        combined,
        ["fact"],
        "min(IF(role IS NULL, turn, NULL)) AS given_at",
        f"min(IF(role = {GIVES} AND viable, turn, NULL)) AS first_offer",
        f"max(IF(role <> {GIVES}, turn, NULL)) AS last_ask",
    )
    checked_facts = state.filter("last_ask IS NOT NULL")
    return checked_facts.filter("given_at IS NOT NULL OR first_offer < last_ask").drop(
        "last_ask"
    )


def _prune_steps(steps: DataFrame, state: DataFrame) -> DataFrame:
    """Keep the steps that may still produce a relevant fact, with only their unresolved claims."""
    claims = steps.selectExpr("turn", "inline(claims)").select("turn", "role", "fact")
    joined = lookup(
        claims.filter(f"role = {NEEDS} OR fact IS NOT NULL"), state, "fact"
    ).selectExpr(
        "*",
        "given_at < turn IS TRUE AS holds",
        "first_offer < turn IS TRUE AS may_hold",
    )
    is_unresolved = (
        f"NOT holds AND IF(role = {GIVES}, first_offer IS NOT NULL, may_hold)"
    )
    is_violated = f"IF(holds, role = {FORBIDS}, role = {NEEDS} AND NOT may_hold)"
    pruned = aggregate(
        joined.filter(f"{is_violated} OR {is_unresolved}"),
        ["turn"],
        f"bool_or({is_violated}) AS refused",
        f"collect_list(IF({is_unresolved}, struct(role, fact, first_offer), NULL)) AS claims",
    )
    return pruned.filter(f"NOT refused AND array_contains(claims.role, {GIVES})").drop(
        "refused"
    )


def _deduplicate_steps(steps: DataFrame) -> DataFrame:
    """Deduplicate steps that have identical claims and no NEEDS claim, keeping the earliest.

    If the earliest is accepted the rest produce nothing new, and if it is rejected so are they.
    This removes any number of duplicates of an event before the block scan.
    """
    tie_key = f"IF(array_contains(claims.role, {NEEDS}), turn, NULL) AS needy"
    deduplicated = aggregate(
        steps, ["sort_array(claims) AS same", tie_key], "min(turn) AS turn"
    )
    return deduplicated.selectExpr("turn", "same AS claims")


def _sweep(steps: DataFrame, n_blocks: int) -> DataFrame:
    """Scan each block in order and drop rejected steps; `accepted` is null for unresolved ones."""

    def evaluate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block_start, produced, unresolved = None, set(), set()

        def evaluate_claim(role: int, fact: str, first_offer: bytes) -> bool | None:
            if fact not in produced and (
                first_offer < block_start or fact in unresolved
            ):
                return None
            return (fact in produced) == (role == NEEDS)

        def evaluate_step(claims: list[tuple]) -> bool | None:
            checks = {evaluate_claim(*entry) for entry in claims if entry[0] != GIVES}
            if False in checks:
                return False
            outputs = (fact for role, fact, _ in claims if role == GIVES)
            (unresolved if None in checks else produced).update(outputs)
            return None if None in checks else True

        for batch in batches:
            block_start = block_start or batch["turn"][0].as_py()
            fields = batch["claims"].flatten().flatten()
            claims = zip(
                *(field.to_numpy(zero_copy_only=False).tolist() for field in fields)
            )
            sizes = batch["claims"].value_lengths().to_numpy()
            results = [evaluate_step(list(islice(claims, size))) for size in sizes]
            yield batch.append_column("accepted", pa.array(results, pa.bool_()))

    schema = StructType(list(steps.schema)).add("accepted", "boolean")
    partitioned = steps.repartitionByRange(n_blocks, "turn").sortWithinPartitions(
        "turn"
    )
    return partitioned.mapInArrow(evaluate_partition, schema).filter(
        "accepted IS NOT FALSE"
    )
