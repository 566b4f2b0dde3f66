"""Helpers for running memory-bounded Arrow code in Spark tasks and materializing the results."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib.resources import files as package_files
from importlib.resources.abc import Traversable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from eventloom.llm import ragged
from eventloom.sources import files
from eventloom.sources.scratch import ScratchSpace, new_folder

Batches = Iterable[pa.RecordBatch]

# Keep slices small: the arrays derived from a text take tens of times its size in memory.
SLICE_BYTES = 1 << 20

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 << 20
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PACKAGE = __name__.partition(".")[0]

_initialized_contexts = weakref.WeakSet()


class IntermediateTables(ScratchSpace):
    """Intermediate tables whose shuffle files are cleaned up as soon as each table is written.

    By default Spark retains shuffle files until garbage collection, so the disk would need to
    hold the shuffle data of every step at once.
    """

    def keep(self, df: DataFrame, **write_options: str) -> DataFrame:
        conf = df.sparkSession.conf
        previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
        conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        try:
            return super().keep(df, **write_options)
        finally:
            conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize(df: DataFrame, **write_options: str) -> DataFrame:
    """Write `df` to a shared scratch table that is retained so lazy results can read it later."""
    return IntermediateTables(df.sparkSession).keep(df, **write_options)


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow` after making this package available on the executors."""
    prepare_executors(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str, by: str = "text"
) -> DataFrame:
    """Apply `func`, which returns a dict of columns, to small slices of each Arrow batch."""

    def map_partition(batches: Batches) -> Batches:
        return (pa.record_batch(func(chunk)) for chunk in slice_batches(batches, by))

    return map_partitions(df, map_partition, schema)


def slice_batches(
    batches: Batches, by: str, n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that column `by` holds at most `n_bytes` plus one value per slice."""
    for batch in batches:
        byte_offsets = ragged.bounds(pc.binary_length(batch[by]).to_numpy())[:-1]
        for start, end in pairwise(ragged.run_bounds(byte_offsets // n_bytes)):
            yield batch.slice(start, end - start)


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key` so that no group spans batches. Groups must be small."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        keys = batch[key].to_numpy()
        last_group_start = np.searchsorted(keys, keys[-1])
        pending = batch.slice(last_group_start)
        if last_group_start:
            yield batch.slice(0, last_group_start)
    if pending is not None:
        yield pending


def prepare_executors(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size if it is not already set."""
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)
    if spark.sparkContext in _initialized_contexts:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _sources(package_files(_PACKAGE), _PACKAGE):
            archive.writestr(name, source)
    path = f"{new_folder(spark, 'code')}/{_PACKAGE}-{uuid.uuid4().hex}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _initialized_contexts.add(spark.sparkContext)


def _sources(directory: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
