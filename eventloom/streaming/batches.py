"""Shared streaming utilities: a checkpointed writer and incrementally aggregated tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from eventloom.operators.frames import aggregate
from eventloom.operators.skew import semi_join
from eventloom.sources.files import escape_path_segment
from eventloom.sources.warehouse import Warehouse


def foreach_batch_writer(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], object],
    warehouse: Warehouse,
    name: str,
) -> DataStreamWriter:
    """Return a writer that calls `handler` per micro-batch and checkpoints to the warehouse."""
    checkpoint = f"{warehouse.root}/_checkpoints/{escape_path_segment(name)}"
    return stream.writeStream.foreachBatch(handler).option(
        "checkpointLocation", checkpoint
    )


class IncrementalAggregateTable:
    """An aggregate table with one row per key, updated incrementally by each batch.

    `measures` maps each column to its aggregate function: sum, min or max. A batch appends partial
    aggregates for only the keys it touches, and these are merged on read. Every `compact_every`
    batches the table is compacted into a full snapshot, which bounds the cost of a read.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        keys: list[str],
        measures: dict[str, str],
        compact_every: int = 50,
    ):
        self._warehouse = warehouse
        self._name = name
        self._keys = keys
        self._measures = [
            f"{agg_fn}({column}) AS {column}" for column, agg_fn in measures.items()
        ]
        self._compact_every = compact_every

    def merge(self, batch_df: DataFrame, batch: int) -> None:
        """Aggregate a batch, which may contain duplicate keys, and merge it into the table."""
        updates = self._merged(batch_df)
        existing = (
            None
            if batch % self._compact_every
            else self._warehouse.read(self._name, batch)
        )
        if existing is None:
            self._warehouse.append(self._name, updates, batch)
        else:
            self._warehouse.replace(
                self._name, self._merged(existing.union(updates)), batch
            )

    def read(
        self, before: int | None = None, keys_of: DataFrame | None = None
    ) -> DataFrame | None:
        """Read the table as of batch `before` (exclusive), optionally only keys in `keys_of`."""
        df = self._warehouse.read(self._name, before)
        if df is None:
            return None
        return self._merged(
            df if keys_of is None else semi_join(df, keys_of, *self._keys)
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        return aggregate(df, self._keys, *self._measures)
