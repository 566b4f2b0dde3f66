"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and gives
the optimizer accurate size statistics and column pruning for downstream steps.
"""

from __future__ import annotations

import uuid

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventloom.sources import files

# Limit read parallelism for small tables, where task startup overhead would outweigh the work.
_MIN_BYTES_PER_TASK = 4 << 20

# These tables hold mostly high-cardinality IDs and keys, for which Parquet would build a
# dictionary only to fall back to plain encoding.
_WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a local session may do without one. It gets Spark's own folder for the session's files,
    which goes when the session stops.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return SparkFiles.getRootDirectory()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


class ScratchSpace:
    """A temporary directory for one job's intermediate tables.

    As a context manager, it deletes the directory on exit. Otherwise the directory is retained,
    like a checkpoint, so lazy results can still read it. `write_options` apply to all its tables.
    """

    def __init__(self, spark: SparkSession, **write_options: str):
        self._spark = spark
        self._write_options = _WRITE_OPTIONS | write_options
        self._folder = new_folder(spark, "scratch")

    def keep(self, df: DataFrame, **write_options: str) -> DataFrame:
        """Eagerly materialize `df` to Parquet and return a DataFrame that reads it back."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        df.write.options(**self._write_options | write_options).parquet(path)
        materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
        n_tasks = 2 + files.size(self._spark, path) // _MIN_BYTES_PER_TASK
        is_small = n_tasks < self._spark.sparkContext.defaultParallelism
        return materialized_df.coalesce(n_tasks) if is_small else materialized_df

    def all_kept(self, schema: StructType) -> DataFrame:
        """Read all tables materialized in this scratch space as a single DataFrame."""
        return self._spark.read.schema(schema).parquet(
            self._folder, recursiveFileLookup=True
        )

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info) -> None:
        file_system, hadoop_path = files.resolve_hadoop_path(self._spark, self._folder)
        file_system.delete(hadoop_path, True)
