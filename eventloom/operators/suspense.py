"""Report the missing references that block parked events, and release the events as they load."""

from itertools import count

from pyspark.sql import DataFrame

from eventloom.operators import references, sequencing, shredding
from eventloom.operators.facts import LookupColumns
from eventloom.operators.frames import aggregate, union_all
from eventloom.operators.loading import LOAD_INPUTS
from eventloom.operators.skew import first_per_key, lookup, semi_join, without_match
from eventloom.plans.mapping import Mapping
from eventloom.plans.targets import Target
from eventloom.sources.scratch import ScratchSpace

# Sentinel dependency, satisfied from the start, so that every event has at least one.
_NO_DEPENDENCY = "''"


def rank_missing_keys(failed_events: DataFrame) -> DataFrame:
    """Rank the events' first missing keys within each table by the number of blocked event ids."""
    missing_keys = aggregate(
        failed_events,
        [
            "failure.ri_table AS ri_table",
            "coalesce(failure.ri_value, 'None') AS ri_value",
        ],
        "count(*) AS n_messages",
        "count(DISTINCT event_id) AS n_event_ids",
        "min(received_at) AS parked_since",
    )
    missing_keys = ScratchSpace(failed_events.sparkSession).keep(missing_keys)
    # Rank only the distinct counts: N events produce at most sqrt(2 N) of them.
    ranks = aggregate(
        missing_keys, ["ri_table", "n_event_ids"], "count(*) AS n_tied"
    ).selectExpr(
        "ri_table",
        "n_event_ids",
        """sum(n_tied) OVER (PARTITION BY ri_table ORDER BY n_event_ids DESC) - n_tied + 1
           AS blocker_rank""",
    )
    ranked = lookup(missing_keys, ranks, "ri_table", "n_event_ids")
    return ranked.select(*missing_keys.columns, "blocker_rank")


def release_until_stable(
    messages: DataFrame,
    mapping: Mapping,
    targets: list[Target],
    tables: references.Tables,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return parked events for `Loader.load`, each with its release `wave` (null if still blocked).

    The first wave releases events whose references are already stored. Each later wave releases
    those whose references were loaded by earlier waves. Dependencies are materialized once, and
    each wave writes only the ones it satisfies. `turn` orders the events so that a single final
    load is equivalent to loading after every wave.
    """
    rules = references.get_applicable_rules(mapping, tables)
    lookup_cols = LookupColumns(
        ((rule.table, rule.column) for _, rule in rules), targets
    )
    first_refs = references.first_references(rules)
    events = scratch.keep(
        shredding.shred(messages, mapping).selectExpr(
            *LOAD_INPUTS,
            "load_status",
            f"{lookup_cols.needed(first_refs)} AS missing",
            f"{lookup_cols.offered('offers')} AS row_facts",
        )
    )

    empty_df = events.selectExpr("event_id AS fact").limit(0)
    stored_facts = union_all(
        [empty_df, *(df.select("fact") for df in lookup_cols.stored(tables))]
    )
    rows = events.selectExpr("turn", "inline(row_facts)")
    if lookup_cols.has_non_key:
        rows = without_match(rows, stored_facts.toDF("key_fact"), "key_fact")
    rows = scratch.keep(rows)
    deps = scratch.keep(_find_unmet_dependencies(events, rows, stored_facts, scratch))

    with ScratchSpace(messages.sparkSession) as state:
        # The state has one row per satisfied dependency, with the first wave that can use it.
        delta = state.keep(
            deps.filter(f"fact = {_NO_DEPENDENCY}").selectExpr("*", "1 AS wave")
        )
        for wave in count(1):
            satisfied_deps = state.all_kept(delta.schema)
            released = _get_released_events(satisfied_deps)
            if delta.isEmpty():
                break
            inserted = _get_inserted_rows(
                rows.join(released, "turn"), lookup_cols.has_non_key
            )
            new_facts = inserted.filter(f"wave = {wave}").selectExpr(
                "explode(facts) AS fact"
            )
            newly_met = semi_join(
                deps, without_match(new_facts, satisfied_deps, "fact"), "fact"
            )
            delta = state.keep(
                newly_met.selectExpr(*deps.columns, f"{wave + 1} AS wave")
            )
        waves = scratch.keep(released)

    return events.join(waves, "turn", "left").selectExpr(
        "* EXCEPT (turn, missing, row_facts)",
        f"concat({sequencing.turn('wave')}, turn) AS turn",
    )


def _find_unmet_dependencies(
    events: DataFrame, rows: DataFrame, stored_facts: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return one row per event and missing `fact`, with the event's dependency count (`n_needs`).

    Events that are missing a fact which no row provides are excluded.
    """
    required_facts = (
        f"explode(array_distinct(array_append(missing, {_NO_DEPENDENCY}))) AS fact"
    )
    provided = rows.selectExpr(
        "explode(facts) AS fact", "true AS is_offered"
    ).distinct()
    unmet = without_match(
        events.selectExpr("turn", required_facts), stored_facts, "fact"
    )
    unmet = scratch.keep(lookup(unmet, provided, "fact"))
    is_resolvable = (
        f"bool_and(is_offered IS TRUE OR fact <=> {_NO_DEPENDENCY}) AS has_hope"
    )
    resolvable = aggregate(
        unmet, ["turn"], "count(*) AS n_needs", is_resolvable
    ).filter("has_hope")
    return unmet.join(resolvable, "turn").select("turn", "fact", "n_needs")


def _get_released_events(satisfied: DataFrame) -> DataFrame:
    """Return the events with all dependencies satisfied, each with the `wave` of the last one."""
    counts = aggregate(
        satisfied, ["turn", "n_needs"], "count(*) AS n_met", "max(wave) AS wave"
    )
    return counts.filter("n_met = n_needs").select("turn", "wave")


def _get_inserted_rows(rows: DataFrame, deduplicate: bool) -> DataFrame:
    """Return the released rows, keeping only the first per non-null key if `deduplicate` is set."""
    if not deduplicate:
        return rows
    order = "struct(wave, turn, spec_no, row_no)"
    first_rows = first_per_key(rows.dropna(subset="key_fact"), ["key_fact"], order)
    return first_rows.unionByName(rows.filter("key_fact IS NULL"))
