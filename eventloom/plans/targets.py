"""Target tables derived from a mapping: their schemas, keys and key propagations."""

from __future__ import annotations

from collections import abc
from dataclasses import dataclass

from pyspark.sql import DataFrame

from eventloom.functions import sql
from eventloom.functions.keys import surrogate_key
from eventloom.functions.times import UTC_NOW
from eventloom.plans.mapping import Column, Mapping, KeyPropagation, Spec

# The column that holds the ID of a target row's source event.
EVENT_COLUMN = "bn_event_id"

# Added to every target to trace a row to its source message, as name -> (source column, type).
LINEAGE_COLUMNS = {
    "src_partition": ("msg_partition", "int"),
    "src_offset": ("msg_offset", "bigint"),
}

# Targets whose unique key is a surrogate key also get a checksum of the natural key string, to
# distinguish duplicate keys from hash collisions.
KEY_CHECK = "src_key_check"

INTERNAL_COLUMNS = (*LINEAGE_COLUMNS, KEY_CHECK)


@dataclass(frozen=True)
class Target:
    """A target table with its specs and incoming key propagations, both keyed by `spec_no`."""

    name: str
    specs: dict[int, Spec]
    column_types: dict[str, str]
    unique_key: str | None
    move_ups: dict[int, KeyPropagation]

    @property
    def fields(self) -> str:
        """The table's schema, formatted as the fields of a struct type."""
        types = self.column_types.items()
        return ", ".join(
            f"{sql.identifier(name)}: {column_type}" for name, column_type in types
        )

    def value(self, name: str, spec_no: str = "spec_no", texts: str = "texts") -> str:
        """Return a typed expression for a shredded row's column; null if its spec lacks it."""
        if name in LINEAGE_COLUMNS:
            return LINEAGE_COLUMNS[name][0]
        if name == KEY_CHECK:
            return sql.case_when(
                spec_no, self.key_checks(texts), "CAST(NULL AS BIGINT)"
            )
        column_type = self.column_types[name]
        exprs_by_spec = {}
        for spec_index, spec in self.specs.items():
            column_no = spec.column_no(name)
            if column_no is not None:
                cast_expr = _cast_column(
                    spec.columns[column_no], f"{texts}[{column_no}]"
                )
                exprs_by_spec[spec_index] = f"try_cast({cast_expr} AS {column_type})"
        if (
            exprs_by_spec.keys() == self.specs.keys()
            and len(set(exprs_by_spec.values())) == 1
        ):
            return exprs_by_spec.popitem()[1]
        return sql.case_when(spec_no, exprs_by_spec, f"CAST(NULL AS {column_type})")

    def key_checks(self, texts: str = "texts") -> dict[int, str]:
        """Return key checksum expressions by `spec_no`, for specs with a surrogate unique key."""
        key_indexes = {
            spec_no: spec.column_no(self.unique_key)
            for spec_no, spec in self.specs.items()
        }
        return {
            spec_no: f"crc32({texts}[{column_no}])"
            for spec_no, column_no in key_indexes.items()
            if column_no is not None
            and self.specs[spec_no].columns[column_no].is_surrogate_key
        }

    def projection(self) -> list[str]:
        """Return the select expressions that project a shredded row onto this table's schema."""
        return [
            f"{self.value(name)} AS {sql.identifier(name)}"
            for name in self.column_types
        ]


def plan_targets(
    mapping: Mapping,
    existing: abc.Mapping[str, DataFrame] | None = None,
    unique_keys: abc.Mapping[str, str] | None = None,
) -> list[Target]:
    """Build the mapping's targets, preserving existing columns and types and adding new columns.

    A table without a declared unique key falls back to its generated key, if it has one.
    """
    existing = existing or {}
    unique_keys = unique_keys or {}
    targets = []
    for name, specs in mapping.targets.items():
        columns = [
            column for spec in specs.values() for column in spec.columns if column.name
        ]
        types = dict(existing[name].dtypes) if name in existing else {}
        for column in columns:
            types.setdefault(column.name, column.spark_type)
        propagations = {
            spec_no: spec.move_up
            for spec_no, spec in enumerate(mapping.row_specs)
            if spec.move_up
            and spec.move_up.table == name
            and types.keys() >= {EVENT_COLUMN, spec.move_up.match_column}
        }
        for propagation in propagations.values():
            types.setdefault(propagation.set_column, "bigint")
        generated_key = next(
            (column.name for column in columns if column.is_unique_key), None
        )
        types.update(
            {name: column_type for name, (_, column_type) in LINEAGE_COLUMNS.items()}
        )
        unique_key = unique_keys.get(name, generated_key)
        if any(
            column.name == unique_key and column.is_surrogate_key for column in columns
        ):
            types[KEY_CHECK] = "bigint"
        targets.append(Target(name, specs, types, unique_key, propagations))
    return targets


def _cast_column(column: Column, text: str) -> str:
    if column.is_surrogate_key:
        return surrogate_key(text)
    return UTC_NOW if column.is_load_time else f"CAST({text} AS {column.spark_type})"
