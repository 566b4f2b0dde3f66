"""Encode the table values that events reference and insert as facts for `sequencing`."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from eventloom.functions import sql
from eventloom.operators.references import Tables
from eventloom.operators.sequencing import FORBIDS, GIVES, claim, stored_sequence_key
from eventloom.plans.targets import Target
from eventloom.sources.tables import DELIVERED_AT

_ROW_FACTS_SCHEMA = (
    "struct<spec_no: int, row_no: int, key_fact: string, facts: array<string>>"
)


class LookupColumns:
    """The columns tracked for lookup checks. A fact states that a value exists in one of them.

    A row skipped because of its key contributes none of its other values, so a target's unique key
    is also tracked whenever any of its other columns is.
    """

    def __init__(self, columns: Iterable[tuple[str, str]], targets: Iterable[Target]):
        columns = set(columns)
        self._targets = [
            target
            for target in targets
            if any(target.name == name for name, _ in columns)
        ]
        columns |= {
            (target.name, target.unique_key)
            for target in self._targets
            if target.unique_key
        }
        self._columns = sorted(columns)

    @property
    def tables(self) -> set[str]:
        """The names of the tables with a tracked column."""
        return {table for table, _ in self._columns}

    @property
    def has_non_key(self) -> bool:
        """Whether any check depends on which of the rows with the same key is inserted."""
        return any(self._guarding_key(target) for target in self._targets)

    def fact(self, table: str, column: str, value: str) -> str:
        """Build SQL for the fact that `value` exists in a column; null if the value is null."""
        return f"concat(CAST({value} AS STRING), ':{self._columns.index((table, column))}')"

    def needed(self, references: str) -> str:
        """Build SQL that maps an array of references to the facts they require."""
        cases = " ".join(
            f"WHEN one.ri_table = {sql.literal(table)} AND one.ri_column = {sql.literal(column)} "
            f"THEN {self.fact(table, column, 'one.ri_value')}"
            for table, column in self._columns
        )
        return f"transform({references}, one -> {f'CASE {cases} END' if cases else 'one.ri_value'})"

    def stored(self, tables: Tables) -> list[DataFrame]:
        """Return each stored `fact` and its sequence key `turn`, excluding those in `deliveries`."""
        fact_dfs = []
        conflict_keys = self._contested(tables)
        for table, column in self._columns:
            df = tables[table]
            df = df.filter(f"{DELIVERED_AT} IS NULL") if table in conflict_keys else df
            fact = self._held(table, column)
            fact_dfs.append(
                df.selectExpr(f"{fact} AS fact", f"{stored_sequence_key(df)} AS turn")
            )
        return fact_dfs

    def deliveries(self, tables: Tables) -> list[DataFrame]:
        """Convert delivered rows to sequencing steps.

        A step adds its facts only if no earlier event has inserted the same key.
        """
        steps = []
        for table, key in self._contested(tables).items():
            df = tables[table].dropna(subset=DELIVERED_AT)
            key_fact = self._held(table, key)
            facts = (
                self._held(*column_ref)
                for column_ref in self._columns
                if column_ref[0] == table
            )
            claims = [claim(FORBIDS, key_fact), *(claim(GIVES, fact) for fact in facts)]
            sequence_key = (
                f"concat({stored_sequence_key(df)}, X'00', CAST({key_fact} AS BINARY))"
            )
            steps.append(df.selectExpr(sequence_key, "true", sql.array(claims)))
        return steps

    def offered(self, candidate_rows: str) -> str:
        """Build SQL for the `facts` that each of an event's candidate rows would add.

        If `key_fact` is set, only the first candidate row with that key adds its facts.
        """
        exprs_by_spec = {}
        for target in self._targets:
            facts = {
                column: self.fact(
                    table, column, target.value(column, "row.spec_no", "row.texts")
                )
                for table, column in self._columns
                if table == target.name
            }
            key_fact = facts.get(self._guarding_key(target), sql.literal(None))
            row_expr = sql.struct(
                spec_no="row.spec_no",
                row_no="row_no",
                key_fact=key_fact,
                facts=f"array_compact({sql.array(facts.values())})",
            )
            if target.unique_key:
                row_expr = f"IF({facts[target.unique_key]} IS NULL, NULL, {row_expr})"
            exprs_by_spec.update(dict.fromkeys(target.specs, row_expr))
        case_expr = sql.case_when(
            "row.spec_no", exprs_by_spec, f"CAST(NULL AS {_ROW_FACTS_SCHEMA})"
        )
        return (
            f"array_compact(transform({candidate_rows}, (row, row_no) -> {case_expr}))"
        )

    def _held(self, table: str, column: str) -> str:
        return self.fact(table, column, sql.identifier(column))

    def _contested(self, tables: Tables) -> dict[str, str]:
        """Return the unique key of each table where the order of events and deliveries matters."""
        delivery_targets = (
            target
            for target in self._targets
            if DELIVERED_AT in tables[target.name].columns
        )
        return {
            target.name: target.unique_key
            for target in delivery_targets
            if self._guarding_key(target)
        }

    def _guarding_key(self, target: Target) -> str | None:
        n_tracked_columns = sum(table == target.name for table, _ in self._columns)
        return target.unique_key if n_tracked_columns > 1 else None
