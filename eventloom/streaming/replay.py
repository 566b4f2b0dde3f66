"""Read message files as a stream and replay retained messages through a streaming job."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from eventloom.operators.envelope import POSITION
from eventloom.operators.packed import bitmap_anti_join
from eventloom.sources import files
from eventloom.sources.scratch import ScratchSpace
from eventloom.sources.tables import MESSAGE_SCHEMA
from eventloom.sources.warehouse import Warehouse

StreamingJob = Callable[[DataFrame], DataStreamWriter]

# Table directory names never contain a dot, so this can't collide with one.
_INBOX = "stream.inbox"


def read_folder_stream(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream messages from the Parquet files in `path`, up to `max_files` files per micro-batch."""
    options = {"maxFilesPerTrigger": max_files} if max_files else {}
    return spark.readStream.schema(MESSAGE_SCHEMA).options(**options).parquet(path)


def split_by_arrival(messages: DataFrame, n_slices: int) -> list[DataFrame]:
    """Split messages by arrival time into consecutive slices of roughly equal size."""
    percentiles = ", ".join(str(i / n_slices) for i in range(1, n_slices + 1))
    bounds_expr = f"CAST(approx_percentile(received_at, array({percentiles}), 100) AS array<string>)"
    bounds = dict.fromkeys((messages.selectExpr(bounds_expr).first()[0] or [])[:-1])
    lower = ["true", *(f"received_at >= TIMESTAMP_NTZ '{bound}'" for bound in bounds)]
    upper = [*(f"received_at < TIMESTAMP_NTZ '{bound}'" for bound in bounds), "true"]
    return [messages.filter(f"{start} AND {end}") for start, end in zip(lower, upper)]


def split_at_arrival_midpoint(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split messages into those up to the midpoint of the arrival time range and those after."""
    first, last = messages.selectExpr("min(received_at)", "max(received_at)").first()
    is_early = (
        f"received_at <= TIMESTAMP_NTZ '{first + (last - first) / 2}'"
        if first
        else "true"
    )
    return messages.filter(is_early), messages.filter(f"NOT {is_early}")


class Inbox:
    """The input directory that feeds messages to a warehouse's streaming job.

    It is stored alongside the job's checkpoint, so a later run resumes where this one stopped.
    """

    def __init__(self, warehouse: Warehouse, max_files: int | None = None):
        self._spark = warehouse.spark
        self._folder = f"{warehouse.root}/{_INBOX}"
        self._max_files = max_files

    def undelivered(self, messages: DataFrame) -> DataFrame:
        """Return the messages that aren't in the inbox yet."""
        if not files.exists(self._spark, self._folder):
            return messages
        delivered = self._spark.read.schema(MESSAGE_SCHEMA).parquet(self._folder)
        return bitmap_anti_join(
            messages, delivered, POSITION, ScratchSpace(self._spark)
        )

    def deliver(self, messages: DataFrame, job: StreamingJob) -> None:
        """Append messages, then run the job from its checkpoint until it has caught up."""
        self._add(messages)
        self._catch_up(job, self._max_files)

    def replay(self, messages: DataFrame, job: StreamingJob, n_slices: int = 3) -> None:
        """Replay undelivered messages through a job in slices, restarting it for each slice.

        Each slice is one micro-batch, so batches follow arrival order unless `max_files` splits
        the slices further.
        """
        for message_slice in split_by_arrival(self.undelivered(messages), n_slices):
            self.deliver(message_slice, job)

    def replay_unordered(
        self, messages: DataFrame, job: StreamingJob, n_batches: int = 3
    ) -> None:
        """Like `replay`, but for order-independent jobs; avoids splitting by arrival time."""
        n_existing_files = len(files.list_names(self._spark, self._folder))
        self._add(self.undelivered(messages))
        n_new_files = (
            len(files.list_names(self._spark, self._folder)) - n_existing_files
        )
        self._catch_up(job, math.ceil(n_new_files / n_batches))

    def _add(self, messages: DataFrame) -> None:
        messages.write.options(**files.COMPRESSION_OPTIONS).parquet(
            self._folder, mode="append"
        )

    def _catch_up(self, job: StreamingJob, max_files: int | None) -> None:
        stream = read_folder_stream(self._spark, self._folder, max_files)
        job(stream).trigger(availableNow=True).start().awaitTermination()
