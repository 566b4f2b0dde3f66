"""Incremental delivery of warehouse tables to Spark catalog tables.

New rows are inserted with Spark's built-in writer. Two table properties track progress. If they
show that a delivery was interrupted, the next one skips the rows that were already written.
"""

import uuid
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from eventloom.functions.sql import identifier, literal
from eventloom.operators.amendments import (
    apply_amendments,
    amendments_table_name,
    get_latest_amendments,
)
from eventloom.plans.targets import INTERNAL_COLUMNS
from eventloom.sources.warehouse import Warehouse

# Plain file formats, which don't support row-level updates.
_PLAIN_FORMATS = ("parquet", "orc")
_VERSION_MARKER = ".version-"


def deliver(warehouse: Warehouse, table: str, destination: str) -> None:
    """Sync the catalog table `destination` up to the warehouse's last committed batch.

    The table is created if needed, missing columns are added and existing rows are preserved.
    The call is idempotent: rerunning it, even after a failure, inserts no duplicates.
    """
    spark = warehouse.spark
    source_id = sha256(f"{warehouse.root.rstrip('/')}/{table}".encode()).hexdigest()[
        :16
    ]
    started_key = f"eventloom.{source_id}.begun"
    committed_key = f"eventloom.{source_id}.done"
    exists = spark.catalog.tableExists(destination)
    properties = (
        dict(spark.sql(f"SHOW TBLPROPERTIES {destination}").collect()) if exists else {}
    )
    pending_batches = range(
        int(properties.get(committed_key, 0)), warehouse.batches.next_number()
    )
    added_df = warehouse.read_added(table, pending_batches)
    if added_df is None:
        return
    amendments_df = warehouse.read_added(amendments_table_name(table), pending_batches)
    df = _evolve_and_align_schema(
        apply_amendments(added_df, amendments_df).drop(*INTERNAL_COLUMNS), destination
    )
    spark.sql(
        f"ALTER TABLE {destination} SET TBLPROPERTIES ('{started_key}' = {pending_batches.stop})"
    )
    if amendments_df is not None:
        _update_propagated_keys(destination, amendments_df)
    if properties.get(started_key) != properties.get(committed_key):
        df = df.exceptAll(spark.table(destination))
    df.write.insertInto(destination)
    spark.sql(
        f"ALTER TABLE {destination} SET TBLPROPERTIES ('{committed_key}' = {pending_batches.stop})"
    )


def _evolve_and_align_schema(df: DataFrame, destination: str) -> DataFrame:
    """Create the table or add missing columns, and return `df` aligned to the table's schema."""
    spark = df.sparkSession
    df.limit(0).write.saveAsTable(destination, mode="ignore")
    spark.catalog.refreshTable(destination)
    missing_fields = df.drop(*spark.table(destination).columns).schema.toNullable()
    if missing_fields.names:
        spark.sql(f"ALTER TABLE {destination} ADD COLUMNS ({missing_fields.toDDL()})")
    return spark.table(destination).limit(0).unionByName(df, allowMissingColumns=True)


def _update_propagated_keys(destination: str, amendments_df: DataFrame) -> None:
    """Update the table's existing rows with propagated keys.

    An unpartitioned, unbucketed Parquet or ORC table is rewritten to a sibling directory and its
    location is then switched, which is atomic for readers. The table's owner must clean up the old
    directory. Any other table must support MERGE.
    """
    spark = amendments_df.sparkSession
    metadata_rows = spark.sql(f"DESCRIBE TABLE EXTENDED {destination}").collect()
    details = {row.col_name: row.data_type for row in metadata_rows}
    provider = details.get("Provider", "").lower()
    if provider in _PLAIN_FORMATS and details.keys().isdisjoint(
        ["Partition Provider", "Num Buckets"]
    ):
        new_path = (
            details["Location"].partition(_VERSION_MARKER)[0]
            + _VERSION_MARKER
            + uuid.uuid4().hex
        )
        apply_amendments(spark.table(destination), amendments_df).write.save(
            new_path, provider
        )
        spark.sql(f"ALTER TABLE {destination} SET LOCATION {literal(new_path)}")
        return
    merge_keys, update_columns = (
        amendments_df.schema[name].dataType.names for name in ("_which", "_values")
    )
    condition = expr(
        " AND ".join(
            f"{name} <=> _which.{name}" for name in map(identifier, merge_keys)
        )
    )
    assignments = {
        name: coalesce(f"_values.{name}", name)
        for name in map(identifier, update_columns)
    }
    get_latest_amendments(amendments_df).mergeInto(
        destination, condition
    ).whenMatched().update(assignments).merge()
