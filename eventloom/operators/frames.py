"""DataFrame helpers shared by the operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr

from eventloom.functions.sql import typed_literal

# Default row limit for configuration tables, since their contents are embedded in query plans.
MAX_CONFIGURATION_ROWS = 100_000


def aggregate(df: DataFrame, keys: Sequence[str], *measures: str) -> DataFrame:
    """Apply `groupBy(keys).agg(measures)`, with keys and measures given as SQL expressions."""
    return df.groupBy(*map(expr, keys)).agg(*map(expr, measures))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def from_records(spark: SparkSession, records: list[dict], schema: str) -> DataFrame:
    """Create a DataFrame from configuration records.

    Unlike `createDataFrame`, this does not start a Python worker.
    """
    return spark.sql(
        f"SELECT inline({typed_literal(records, f'array<struct<{schema}>>')})"
    )


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return from_records(spark, [], schema)


def collect_configuration(
    df: DataFrame, max_rows: int = MAX_CONFIGURATION_ROWS
) -> list[Row]:
    """Collect a manually maintained table, raising `ValueError` if it exceeds `max_rows`."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"The table of {df.columns[0]} has more than {max_rows} rows.")
    return rows
