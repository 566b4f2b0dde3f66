"""Merge rows from events into a target table that has a unique key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from eventloom.functions import sql
from eventloom.operators.envelope import ARRIVAL_ORDER
from eventloom.operators.frames import aggregate
from eventloom.operators.skew import first_per_key, last_per_key, lookup


def insert_ignore(
    target_df: DataFrame, source_df: DataFrame, key: str, order_by: str
) -> DataFrame:
    """Append the first source row by `order_by` for each new key, flagging it with `is_new`."""
    inserts_df = first_per_key(source_df.dropna(subset=key), [key], order_by).join(
        target_df, key, "left_anti"
    )
    common_cols = [name for name in target_df.columns if name in source_df.columns]
    return target_df.selectExpr("*", "false AS is_new").unionByName(
        inserts_df.selectExpr(*common_cols, "true AS is_new"), allowMissingColumns=True
    )


def upsert(
    target_df: DataFrame, source_df: DataFrame, key: str, order_by: str
) -> DataFrame:
    """Upsert the latest source row by `order_by` for each key.

    Only columns present in the source are set, and nulls overwrite existing values.
    `merge_action` is UPDATED, INSERTED or KEPT.
    """
    latest_df = last_per_key(source_df.dropna(subset=key), [key], order_by).alias("new")
    merged_df = target_df.alias("old").join(latest_df, key, "full")
    in_source = f"new.{key} IS NOT NULL"
    in_target = f"old.{key} IS NOT NULL"
    return merged_df.selectExpr(
        *(
            (
                f"IF({in_source}, new.{name}, old.{name}) AS {name}"
                if name in source_df.columns
                else name
            )
            for name in target_df.columns
        ),
        f"IF({in_source}, IF({in_target}, 'UPDATED', 'INSERTED'), 'KEPT') AS merge_action",
    )


def backfill(
    target_df: DataFrame,
    source_df: DataFrame,
    key: str,
    order_by: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add `columns` to the target rows from the latest source row by `order_by` for each key."""
    latest_df = last_per_key(source_df, [key], order_by).select(key, *columns)
    return target_df.join(latest_df, key, "left").select(*target_df.columns, *columns)


def find_ignored_updates(
    target_df: DataFrame, source_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Summarize the conflicting values that `insert_ignore` drops, per existing key and column."""
    differences_expr = sql.array(
        sql.struct(
            column_name=sql.literal(name),
            sent=f"IF({name} <=> old.{name}, NULL, CAST({name} AS STRING))",
        )
        for name in columns
    )
    existing_df = target_df.selectExpr(key, f"struct({', '.join(columns)}) AS old")
    conflicts_df = (
        lookup(source_df, existing_df, key)
        .filter("old IS NOT NULL")
        .selectExpr(
            key,
            f"struct({ARRIVAL_ORDER}, event_id) AS event",
            f"inline({differences_expr})",
        )
        .filter("sent IS NOT NULL")
    )
    return aggregate(
        conflicts_df,
        [key, "column_name"],
        "count(*) AS n_conflicts",
        "count(DISTINCT sent) AS n_values",
        "max(event).event_id AS last_event_id",
    )
