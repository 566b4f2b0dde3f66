"""Skew-tolerant joins, deduplication and running aggregates for data with hot keys."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, lit, spark_partition_id

from eventloom.functions.sql import identifier
from eventloom.operators.frames import aggregate, union_all
from eventloom.sources.scratch import ScratchSpace

# With this many input splits per core, slow and fast tasks balance out.
_MIN_SPLITS_PER_CORE = 4

# Enough for each key format to get its own range.
_KEY_RANGES = 16

# SQL templates for merging two partial aggregates, either of which may be null.
_COMBINE_TEMPLATES = {
    "min": "least({}, {})",
    "max": "greatest({}, {})",
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
}


class RunningAggregate(NamedTuple):
    """An aggregate (min, max or sum) of an expression over the rows preceding the current row."""

    aggregate: str
    value: str


def repartition_if_skewed(rows: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a scanned table only if one split could be a straggler in an expensive stage.

    This happens when there are few splits per core, or when one has far more rows than the rest:
    repeated values compress so well that a split may hold any number of them. Counting the rows per
    split reads no columns.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    n_splits = rows.rdd.getNumPartitions()
    if n_splits >= _MIN_SPLITS_PER_CORE * cores:
        split_sizes = aggregate(rows, ["spark_partition_id()"], "count(*) AS n_rows")
        if not split_sizes.selectExpr(
            f"max(n_rows) > sum(n_rows) / {cores} / 2"
        ).first()[0]:
            return rows
    return rows.repartition(cores * max(1, math.ceil(n_splits / cores)), *unique_key)


def first_per_key(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the row with the smallest `order` per key. Each task shuffles one row per key."""
    return _deduplicate_by_key(rows, keys, "min_by", order)


def last_per_key(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the row with the largest `order` per key. Each task shuffles one row per key."""
    return _deduplicate_by_key(rows, keys, "max_by", order)


def _deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], agg_fn: str, order: str
) -> DataFrame:
    value_cols = ", ".join(
        identifier(name) for name in rows.columns if name not in keys
    )
    deduplicated = aggregate(
        rows, keys, f"{agg_fn}(struct({value_cols}), {order}) AS winner"
    )
    return deduplicated.select(*keys, "winner.*")


def lookup(rows: DataFrame, table: DataFrame, *keys: str) -> DataFrame:
    """Left-join a table that has at most one row per key."""
    return _join_unique(rows, table, keys, "left")


def semi_join(rows: DataFrame, others: DataFrame, *keys: str) -> DataFrame:
    """Left-semi join `rows` to `others`, which may contain any number of duplicate keys."""
    return _join_unique(rows, others.select(*keys).distinct(), keys, "left_semi")


def without_match(rows: DataFrame, others: DataFrame, *keys: str) -> DataFrame:
    """Left-anti join `rows` to `others`, which may contain any number of duplicate keys."""
    return _join_unique(rows, others.select(*keys).distinct(), keys, "left_anti")


def get_candidate_keys(
    rows: DataFrame, key: str, tables: Iterable[DataFrame | None]
) -> DataFrame:
    """Return values of the string column `key` from `tables`, including all that occur in `rows`.

    The keys in `rows` are covered by a few ranges, grouped by length and first character. If keys
    increase over time, these predicates let the scans skip nearly all older files. A database's
    collation may differ from Spark's, so tables that aren't file-based are read in full.
    """
    bucket = f"pmod(hash(length({key}), left({key}, 1)), {_KEY_RANGES})"
    ranges = aggregate(
        rows.dropna(subset=key), [bucket], f"min({key})", f"max({key})"
    ).collect()
    in_range = reduce(
        or_, (col(key).between(low, high) for _, low, high in ranges), lit(False)
    )
    key_dfs = (table.select(key) for table in tables if table is not None)
    return union_all(df.filter(in_range) if df.inputFiles() else df for df in key_dfs)


def _join_unique(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join a table with unique keys, letting Spark broadcast it or split the hot keys of `rows`.

    Spark skips skew join optimization if a join shares its partitioning with an adjacent operator,
    such as an aggregate on the same keys. A no-op on the join keys hides that from the optimizer.
    """
    no_op = {key: greatest(identifier(key), identifier(key)) for key in keys}
    return rows.join(table.withColumns(no_op), list(keys), how).withColumns(no_op)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: str | Sequence[str],
    scratch: ScratchSpace,
    **measures: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per key, sorted by `order` and excluding the current row.

    A plain window would sort all rows of a key in one task. Instead, the rows are range-partitioned
    evenly, so a hot key spans many partitions. One window runs within each range, and a second over
    the range totals. Keys must not be null, and `rows` should be cheap to read twice. With no keys,
    all rows form one sequence.
    """
    range_keys = [*keys, "range_no"]
    order = [order] if isinstance(order, str) else order
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    across_ranges = (
        f"PARTITION BY {', '.join(keys) or 'range_no < 0'} ORDER BY range_no {frame}"
    )
    within_range = (
        f"PARTITION BY {', '.join(range_keys)} ORDER BY {', '.join(order)} {frame}"
    )
    totals, prefixes, running = [], [], []
    for name, (agg_fn, value) in measures.items():
        totals.append(f"{agg_fn}({value}) AS {name}")
        prefixes.append(f"{agg_fn}({name}) OVER ({across_ranges}) AS carried_{name}")
        local = f"{agg_fn}({value}) OVER ({within_range})"
        running.append(
            f"{_COMBINE_TEMPLATES[agg_fn].format(f'carried_{name}', local)} AS {name}"
        )

    # Materialize the ranges: their bounds are sampled, and both windows must use the same ones.
    ranges = rows.repartitionByRange(*keys, *map(expr, order))
    ranges = scratch.keep(ranges.withColumn("range_no", spark_partition_id()))
    prefix_totals = aggregate(ranges, range_keys, *totals).selectExpr(
        *range_keys, *prefixes
    )
    return ranges.join(prefix_totals, range_keys).selectExpr(*rows.columns, *running)
