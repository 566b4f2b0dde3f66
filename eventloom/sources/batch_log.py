"""Commit log of the batches that are fully written to all warehouse tables."""

import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from hashlib import sha256

from pyspark.sql import SparkSession

from eventloom.sources import files


class BatchLog:
    """Stores a marker file, `<number>/<label hash>`, per committed batch, and an index by label.

    Batch numbers are sequential and gapless across all jobs. The label identifies a batch's input,
    so a job can check whether it has already processed that input. No operation lists all
    batches.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._n_known = 0

    def is_kept(self) -> bool:
        """Return whether any job has started a batch in this log."""
        return self._n_known > 0 or files.exists(self._spark, self._folder)

    @contextmanager
    def new_batch(self, label: str | None = None) -> Iterator[int]:
        """Yield the next batch number and commit the batch unless the block raises."""
        batch_no = self.next_number()
        label = label or uuid.uuid4().hex
        files.write_bytes(
            self._spark, f"{self._folder}/labels/{_digest(label)}/{batch_no}", b""
        )
        yield batch_no
        self.complete(batch_no, label)

    def complete(self, batch_no: int, label: str) -> None:
        """Write the commit marker for a fully written batch."""
        files.write_bytes(
            self._spark, f"{self._folder}/{batch_no}/{_digest(label)}", label.encode()
        )

    def next_number(self) -> int:
        """Return the first uncommitted batch number, found by exponential search."""
        low, step = self._n_known, 1
        while self._labels(low + step - 1):
            low, step = low + step, 2 * step
        candidates = range(low, low + step - 1)
        self._n_known = low + bisect_left(
            candidates, True, key=lambda n: not self._labels(n)
        )
        return self._n_known

    def number_of(self, label: str) -> int | None:
        """Return the number of the committed batch with this label, or None."""
        attempts = files.list_names(
            self._spark, f"{self._folder}/labels/{_digest(label)}"
        )
        return next(
            (n for n in map(int, attempts) if _digest(label) in self._labels(n)), None
        )

    def _labels(self, batch_no: int) -> list[str]:
        return files.list_names(self._spark, f"{self._folder}/{batch_no}")


def _digest(label: str) -> str:
    return sha256(label.encode()).hexdigest()
