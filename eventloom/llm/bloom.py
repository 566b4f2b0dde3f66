"""A size-bounded Bloom filter for pruning non-matching rows before a shuffle join."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from eventloom.llm.tasks import prepare_executors
from eventloom.operators.frames import aggregate

# Allocate at least two 64-bit cells per hash, capped at 32 MiB. Each hash sets three bits in one
# cell, with the bit positions taken from the hash at these offsets.
_MAX_CELLS = 1 << 22
_SHIFTS = (40, 46, 52)


class BloomFilter:
    """A broadcast Bloom filter built from a single-column DataFrame of 64-bit hashes.

    There are no false negatives. The false positive rate grows beyond about ten million hashes.
    """

    def __init__(self, hashes: DataFrame):
        prepare_executors(hashes.sparkSession)
        cells = np.zeros(min(2 << hashes.count().bit_length(), _MAX_CELLS), np.int64)
        bitmask_expr = " | ".join(
            f"shiftleft(1L, int((hash >> {shift}) & 63))" for shift in _SHIFTS
        )
        cell_expr = f"hash & {len(cells) - 1} AS cell"
        cell_masks = aggregate(
            hashes.toDF("hash"), [cell_expr], f"bit_or({bitmask_expr}) AS bits"
        ).toArrow()
        cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
        self._cells = hashes.sparkSession.sparkContext.broadcast(cells)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that the filter might contain."""
        cells = self._cells.value
        cell_bits = cells[hashes & (len(cells) - 1)]
        return np.all(
            [cell_bits >> (hashes >> shift & 63) & 1 for shift in _SHIFTS], axis=0
        )

    def condition(self, hashes: Column) -> Column:
        """Return a predicate that applies `passes` to a column, which must not contain nulls."""

        @arrow_udf("boolean")
        def might_contain(batch: pa.Array) -> pa.Array:
            return pa.array(self.passes(batch.to_numpy()))

        return might_contain(hashes)
