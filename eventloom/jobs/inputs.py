"""Helpers for reading job inputs and opening job outputs."""

import logging

from pyspark.sql import DataFrame, SparkSession

from eventloom.consumer import Consumer, EmptyMappingError, ConsumerSettings
from eventloom.operators.envelope import POSITION
from eventloom.operators.mapping_table import load_mapping
from eventloom.operators.skew import repartition_if_skewed
from eventloom.plans.mapping import Mapping
from eventloom.sources.outputs import Outputs
from eventloom.sources.scratch import new_folder
from eventloom.sources.tables import (
    AUDIT_TABLE,
    EXCLUSION_TABLE,
    STORED_KEYS,
    FolderTables,
    read_table,
    read_tables,
)
from eventloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def read_messages(
    spark: SparkSession, data_dir: str, table_name: str = "event_messages"
) -> DataFrame:
    """Read a message table, repartitioning it if skewed because parsing is CPU-bound."""
    return repartition_if_skewed(read_table(spark, data_dir, table_name), *POSITION)


def read_mapping(spark: SparkSession, data_dir: str) -> Mapping:
    """Read and compile the mapping."""
    return load_mapping(read_table(spark, data_dir, "event_map"))


def read_reference_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the tables used for referential integrity checks."""
    return read_tables(spark, data_dir, *STORED_KEYS)


def open_output_warehouse(spark: SparkSession, output_dir: str | None) -> Warehouse:
    """Open a warehouse for a job that overwrites its tables or manages its own batch numbers."""
    warehouse = Warehouse(spark, output_dir or new_folder(spark, "output"))
    if warehouse.batches.is_kept():
        raise ValueError(
            f"{output_dir} holds a consumer's tables; this job needs its own folder."
        )
    return warehouse


def open_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Warehouse:
    """Open a warehouse seeded with the reference tables, audit history and exclusions."""
    seeds = FolderTables(spark, data_dir, [AUDIT_TABLE, EXCLUSION_TABLE, *STORED_KEYS])
    return Warehouse(
        spark, output_dir or new_folder(spark, "output"), seeds, STORED_KEYS
    )


def open_consumer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    outputs: Outputs = Outputs(),
    settings: ConsumerSettings = ConsumerSettings(),
    mapping: str = "event_map",
) -> Consumer:
    """Create a consumer using the mapping and error catalog in `data_dir`."""
    tables = read_tables(spark, data_dir, mapping, "event_exception")
    warehouse = open_warehouse(spark, data_dir, output_dir)
    return Consumer(*tables.values(), warehouse, outputs, settings)


def try_open_consumer(*args, **kwargs) -> Consumer | None:
    """Call `open_consumer`, logging an error and returning None if the mapping has no specs."""
    try:
        return open_consumer(*args, **kwargs)
    except EmptyMappingError as error:
        log.error("%s", error)
        return None
