"""Merge-on-read row updates, stored in a side table to avoid rewriting the base table."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from eventloom.functions.sql import identifier
from eventloom.operators.skew import last_per_key


def amendments_table_name(table: str) -> str:
    """Return the name of the table that stores the amendments to `table`."""
    return f"{table}.amendments"


def to_amendments(
    df: DataFrame, key_cols: Iterable[str], value_cols: Iterable[str], batch: int
) -> DataFrame:
    """Convert updated rows to amendments, with keys in `_which` and new values in `_values`."""
    return df.select(
        struct(*map(identifier, key_cols)).alias("_which"),
        struct(*map(identifier, value_cols)).alias("_values"),
        lit(batch).alias("_batch"),
    )


def get_latest_amendments(amendments: DataFrame) -> DataFrame:
    """Return the latest amendment for each key."""
    return last_per_key(amendments, ["_which"], "_batch")


def apply_amendments(df: DataFrame, amendments: DataFrame | None) -> DataFrame:
    """Apply the latest amendments, if any, to `df`. Nulls do not overwrite existing values."""
    if amendments is None:
        return df

    def col_or_null(name: str) -> Column:
        return col(identifier(name)) if name in df.columns else lit(None)

    key_schema, value_schema = (
        amendments.schema[name].dataType for name in ("_which", "_values")
    )
    keyed = df.withColumn(
        "_which", struct(*map(col_or_null, key_schema.names)).cast(key_schema)
    )
    updated_cols = {
        name: coalesce(col("_values")[name], col_or_null(name))
        for name in value_schema.names
    }
    # Spark eliminates this join when a query reads none of the amended columns.
    joined = keyed.join(get_latest_amendments(amendments), "_which", "left")
    return joined.withColumns(updated_cols).drop(*amendments.columns)
