"""Load shredded rows into targets, keeping the first row per key and propagating child keys.

Candidate rows are assigned IDs and materialized once, sorted by spec, so that each table's write
can skip the pages of other tables. Only the keys are shuffled, for all targets together. The rows
to insert are then selected with a bitmap of their IDs.
"""

from collections import defaultdict
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from eventloom.functions import sql
from eventloom.functions.keys import surrogate_key
from eventloom.operators.amendments import amendments_table_name, to_amendments
from eventloom.operators.envelope import POSITION
from eventloom.operators.frames import aggregate, empty_dataframe, union_all
from eventloom.operators.packed import bitmap_semi_join
from eventloom.operators.sequencing import ARRIVAL_SEQUENCE_KEY, stored_sequence_key
from eventloom.operators.shredding import cast_to_target_schema
from eventloom.operators.skew import lookup, semi_join
from eventloom.parallel import run_concurrently
from eventloom.plans.mapping import Mapping, KeyPropagation
from eventloom.plans.targets import (
    EVENT_COLUMN,
    KEY_CHECK,
    LINEAGE_COLUMNS,
    Target,
    plan_targets,
)
from eventloom.sources.scratch import ScratchSpace
from eventloom.sources.warehouse import Warehouse

# The columns of a shredded event that the loader requires.
LOAD_INPUTS = (
    *POSITION,
    f"{ARRIVAL_SEQUENCE_KEY} AS turn",
    "event_id",
    "offers",
    "moves",
)

KEY_COLLISIONS = "key_collisions"

# Identifies a unique key across targets. `key_no` is first and decides almost every comparison.
_KEY_COLUMNS = ("key_no", "target_no", "key_text")
_NULL_BIGINT = "CAST(NULL AS BIGINT)"


class Loader:
    """Incrementally loads one batch into all targets, on top of seed data and earlier batches.

    Only new rows are written. A key propagated to an existing row is stored as an amendment.
    """

    def __init__(self, mapping: Mapping, warehouse: Warehouse, batch: int):
        self._warehouse = warehouse
        self._batch = batch
        self._existing = warehouse.read_existing(mapping.targets, before=batch)
        self.targets = plan_targets(mapping, self._existing, warehouse.unique_keys)

    def load(
        self, events: DataFrame, scratch: ScratchSpace, counts: str | None = None
    ) -> None:
        """Load events with the `LOAD_INPUTS` columns into every target, in `turn` order.

        `counts` optionally names a table to which the metrics for `report` are appended. Reloading
        the same batch overwrites the previous attempt.
        """
        spark = events.sparkSession
        candidates, key_updates = run_concurrently(
            spark,
            [
                lambda: scratch.keep(self._offered(events)),
                lambda: scratch.keep(self._moves(events)),
            ],
        )
        keyed_specs = [
            spec_no
            for target in self.targets
            if target.unique_key
            for spec_no in target.specs
        ]
        has_key = col("spec_no").isin(keyed_specs)
        keyed_rows = candidates.filter(has_key)
        first_per_key = scratch.keep(self._first_of_each_key(keyed_rows))
        deduplicated = bitmap_semi_join(
            candidates, first_per_key.filter("is_new"), "offer_no", scratch
        )
        write_tasks = [
            partial(
                self._write,
                target,
                deduplicated if target.unique_key else candidates,
                key_updates,
            )
            for target in self.targets
        ]
        write_tasks += [
            partial(self._amend, target, key_updates, scratch)
            for target in self.targets
        ]
        write_tasks.append(
            partial(self._set_collisions_aside, keyed_rows, first_per_key)
        )
        if counts:
            inserted = deduplicated.union(candidates.filter(~has_key))
            write_tasks.append(partial(self._count, events, inserted, counts))
        # Start the last tasks first, since they each take several steps.
        run_concurrently(spark, reversed(write_tasks))

    def unload(self) -> None:
        """Roll back the batch's rows and propagated keys in every target."""
        tables = [
            name
            for target in self.targets
            for name in (target.name, amendments_table_name(target.name))
        ]
        tables.append(KEY_COLLISIONS)
        rollback_tasks = [
            partial(self._warehouse.withdraw, name, self._batch) for name in tables
        ]
        run_concurrently(self._warehouse.spark, rollback_tasks)

    def report(self, counts: DataFrame) -> DataFrame:
        """Return each table's cumulative load metrics and its row count after this load."""
        sum_exprs = (
            f"sum({name}) AS {name}" for name in ("n_offered", "n_inserted", "n_events")
        )
        tables = self._warehouse.read_existing(
            (target.name for target in self.targets), self._batch + 1
        )
        labeled_dfs = [
            tables[name].selectExpr(f"{sql.literal(name)} AS table_name")
            for name in tables
        ]
        row_counts = aggregate(
            union_all(labeled_dfs or [counts]), ["table_name"], "count(*) AS n_after"
        )
        totals = aggregate(counts, ["table_name"], *sum_exprs).join(
            row_counts, "table_name", "left"
        )
        return totals.fillna(0).selectExpr(
            "table_name",
            "n_offered",
            "n_inserted",
            "n_offered - n_inserted AS n_ignored",
            "n_events",
            "n_after",
        )

    def _offered(self, events: DataFrame) -> DataFrame:
        """Explode events into candidate rows with an `offer_no`, key and surrogate `key_check`."""
        key_nos = {}
        target_nos = {}
        key_texts = {}
        key_checks = {}
        for target_no, target in enumerate(self.targets):
            if target.unique_key:
                key_exprs = _key_exprs(
                    target_no, target, target.value(target.unique_key)
                )
                for spec_no in target.specs:
                    key_nos[spec_no], target_nos[spec_no], key_texts[spec_no] = (
                        key_exprs
                    )
                key_checks |= target.key_checks()
        exploded = events.selectExpr(
            *POSITION, "turn", "posexplode(offers) AS (row_no, row)"
        )
        candidates = exploded.selectExpr(
            *POSITION, "turn", "row_no", "row.*"
        ).selectExpr(
            "*",
            f"{sql.case_when('spec_no', key_nos, _NULL_BIGINT)} AS key_no",
            f"{sql.case_when('spec_no', target_nos, 'CAST(NULL AS INT)')} AS target_no",
            f"{sql.case_when('spec_no', key_texts, sql.literal(None))} AS key_text",
            f"{sql.case_when('spec_no', key_checks, _NULL_BIGINT)} AS key_check",
        )
        sorted_by_spec = candidates.sortWithinPartitions("spec_no")
        return sorted_by_spec.withColumn("offer_no", monotonically_increasing_id())

    def _first_of_each_key(self, keyed_rows: DataFrame) -> DataFrame:
        """Return the first `offer_no` of each key that is new or has a collision (`shared`)."""
        schema = "key_no bigint, target_no int, key_text string, since binary, taken_check bigint"
        key_dfs = [empty_dataframe(keyed_rows.sparkSession, schema)]
        for target_no, target in enumerate(self.targets):
            table = self._existing.get(target.name)
            if table is not None and target.unique_key in table.columns:
                key_exprs = _key_exprs(
                    target_no, target, sql.identifier(target.unique_key)
                )
                key_check = KEY_CHECK if KEY_CHECK in table.columns else _NULL_BIGINT
                table_keys = table.selectExpr(
                    *key_exprs, stored_sequence_key(table), key_check
                )
                key_dfs.append(table_keys.toDF(*key_dfs[0].columns))
        existing_keys = union_all(key_dfs).withColumnsRenamed(
            {name: f"taken_{name}" for name in _KEY_COLUMNS}
        )
        first_per_key = aggregate(
            keyed_rows,
            _KEY_COLUMNS,
            "min(struct(turn, spec_no, row_no, offer_no, key_check)) AS first",
            "min(key_check) <> max(key_check) AS is_mixed",
        ).select(*_KEY_COLUMNS, "is_mixed", "first.*")
        join_condition = " AND ".join(
            [*(f"{name} = taken_{name}" for name in _KEY_COLUMNS), "since < turn"]
        )
        collision_struct = f"struct({', '.join(_KEY_COLUMNS)}, IF(since IS NULL, key_check, taken_check) AS holder)"
        joined = first_per_key.join(existing_keys, expr(join_condition), "left")
        return joined.selectExpr(
            "offer_no",
            "since IS NULL AND key_no IS NOT NULL AS is_new",
            f"IF(is_mixed OR key_check <> taken_check, {collision_struct}, NULL) AS shared",
        ).filter("is_new OR shared IS NOT NULL")

    def _set_collisions_aside(
        self, keyed_rows: DataFrame, first_per_key: DataFrame
    ) -> None:
        """Quarantine rows skipped only because another natural key has the same surrogate key."""
        colliding_keys = first_per_key.filter("shared.key_no IS NOT NULL").select(
            "shared.*"
        )
        if colliding_keys.isEmpty():
            self._warehouse.withdraw(KEY_COLLISIONS, self._batch)
            return
        skipped_rows = lookup(keyed_rows, colliding_keys, *_KEY_COLUMNS).filter(
            "key_check <> holder"
        )
        collisions = skipped_rows.selectExpr(*POSITION, self._table_name(), "texts")
        self._warehouse.append(KEY_COLLISIONS, collisions, self._batch)

    def _count(self, events: DataFrame, inserted: DataFrame, counts_table: str) -> None:
        """Write per-table counts of candidate rows, inserted rows and events that inserted rows."""
        group_keys = [self._table_name()]
        candidates = events.selectExpr("explode(offers.spec_no) AS spec_no")
        candidate_counts = aggregate(candidates, group_keys, "count(*) AS n_offered")
        insert_counts = aggregate(
            inserted, group_keys, "count(*) n_inserted", "count(DISTINCT turn) n_events"
        )
        counts = candidate_counts.unionByName(insert_counts, allowMissingColumns=True)
        self._warehouse.append(counts_table, counts, self._batch)

    def _table_name(self) -> str:
        names = {
            spec_no: sql.literal(target.name)
            for target in self.targets
            for spec_no in target.specs
        }
        return f"{sql.case_when('spec_no', names, sql.literal(None))} AS table_name"

    def _moves(self, events: DataFrame) -> DataFrame:
        """Return the latest propagated key per event ID, spec and parent join value."""
        return aggregate(
            events.selectExpr("turn", "event_id", "inline(moves)"),
            ["event_id", "spec_no", "anchor"],
            f"max(struct(turn, spec_no, move_no, {surrogate_key('key_text')} AS key)) AS move",
        )

    def _write(
        self, target: Target, inserted: DataFrame, key_updates: DataFrame
    ) -> None:
        new_rows = _apply_propagated_keys(
            cast_to_target_schema(inserted, target, "turn AS _turn"),
            target,
            key_updates,
        )
        self._warehouse.append(target.name, new_rows, self._batch)

    def _amend(
        self, target: Target, key_updates: DataFrame, scratch: ScratchSpace
    ) -> None:
        """Write amendments for keys propagated to existing rows with a matching event ID."""
        if not target.move_ups or target.name not in self._existing:
            return
        empty_target = empty_dataframe(key_updates.sparkSession, target.fields)
        existing = self._existing[target.name].unionByName(
            empty_target, allowMissingColumns=True
        )
        event_ids = key_updates.selectExpr(f"event_id AS {EVENT_COLUMN}")
        matched_ids = scratch.keep(
            semi_join(existing.select(EVENT_COLUMN), event_ids, EVENT_COLUMN)
        )
        if matched_ids.isEmpty():
            self._warehouse.withdraw(amendments_table_name(target.name), self._batch)
            return
        matched = semi_join(existing, matched_ids, EVENT_COLUMN)
        key_updates = semi_join(key_updates, matched_ids.toDF("event_id"), "event_id")
        propagations = target.move_ups.values()
        fallback_key = [
            *LINEAGE_COLUMNS,
            *(propagation.match_column for propagation in propagations),
        ]
        key_columns = {
            EVENT_COLUMN,
            *([target.unique_key] if target.unique_key else fallback_key),
        }
        update_columns = {propagation.set_column for propagation in propagations}
        updated = _apply_propagated_keys(
            matched.selectExpr("*", f"{stored_sequence_key(matched)} _turn"),
            target,
            key_updates,
        )
        amendments = to_amendments(
            updated, sorted(key_columns), sorted(update_columns), self._batch
        )
        self._warehouse.append(
            amendments_table_name(target.name), amendments, self._batch
        )


def _key_exprs(target_no: int, target: Target, value: str) -> tuple[str, str, str]:
    """Build the `_KEY_COLUMNS` expressions for a unique key. Non-bigint keys compare as text."""
    if target.column_types[target.unique_key] == "bigint":
        return value, str(target_no), "''"
    key_text = f"CAST({value} AS STRING)"
    return surrogate_key(key_text), str(target_no), key_text


def _apply_propagated_keys(
    df: DataFrame, target: Target, key_updates: DataFrame
) -> DataFrame:
    """Update each target row with the latest key propagated to it at or after its `_turn`."""
    updates_by_column = defaultdict(list)
    for spec_no, propagation in target.move_ups.items():
        spec_updates = _get_key_propagations(spec_no, propagation, target, key_updates)
        df = lookup(
            df, spec_updates, *dict.fromkeys([EVENT_COLUMN, propagation.match_column])
        )
        update_column = f"_move_{spec_no}"
        updates_by_column[propagation.set_column].append(
            f"IF({update_column}.turn >= _turn, {update_column}, NULL)"
        )

    def build_column_expr(name: str) -> str:
        if name not in updates_by_column:
            return sql.identifier(name)
        latest_key = f"array_max({sql.array(updates_by_column[name])}).key"
        typed_key = f"try_cast({latest_key} AS {target.column_types[name]})"
        return (
            f"coalesce({typed_key}, {sql.identifier(name)}) AS {sql.identifier(name)}"
        )

    return df.selectExpr(*map(build_column_expr, target.column_types))


def _get_key_propagations(
    spec_no: int, propagation: KeyPropagation, target: Target, key_updates: DataFrame
) -> DataFrame:
    spec_updates = key_updates.filter(f"spec_no = {spec_no}").selectExpr(
        f"event_id AS {EVENT_COLUMN}", "anchor AS _anchor", f"move AS _move_{spec_no}"
    )
    if propagation.match_column == EVENT_COLUMN:
        return spec_updates.filter(f"_anchor = {EVENT_COLUMN}").drop("_anchor")
    join_key = expr(
        f"try_cast(_anchor AS {target.column_types[propagation.match_column]})"
    )
    return spec_updates.withColumn(propagation.match_column, join_key).drop("_anchor")
