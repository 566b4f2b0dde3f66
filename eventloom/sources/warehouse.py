"""Parquet tables with idempotent batch writes.

Every write goes to a new directory, `<root>/<table>/<generation>/<batch>-<attempt>-<kind>`, and is
committed once Spark writes its `_SUCCESS` marker. Only a batch's latest committed attempt is read,
so a retry supersedes earlier attempts and no files are ever overwritten or deleted. Writing a full
snapshot starts a new generation, and reads ignore the generations before it.
"""

from __future__ import annotations

import copy
import re
from collections.abc import Collection, Iterable, Iterator, Mapping
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventloom.functions.sql import identifier
from eventloom.operators.amendments import apply_amendments, amendments_table_name
from eventloom.sources import files
from eventloom.sources.batch_log import BatchLog

_ADDED, _WHOLE = "added", "whole"
_FOLDER_NAME = re.compile(rf"(\d+)-\d+-({_ADDED}|{_WHOLE})")
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_ALL_BATCHES = 10**10


class _Write(NamedTuple):
    batch: int
    kind: str
    path: str


class Warehouse:
    """The tables under `root`. Each table supports only one writer at a time.

    A table is the union of its seed and the rows written here. `seeds` may come from any source
    (Parquet, JDBC, a catalog). They are never copied or modified, so every read picks up rows
    added externally. `unique_keys` maps tables to their key column, if any; a written row
    overrides the seed row with the same key.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seeds: Mapping[str, DataFrame] | None = None,
        unique_keys: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.root = root
        self.seeds = seeds or {}
        self.unique_keys = dict(unique_keys or {})
        self.batches = BatchLog(spark, f"{root}/_batches")
        self._schemas: dict[str, StructType] = {}
        self._complete: set[str] = set()

    def append(self, table: str, df: DataFrame, batch: int) -> DataFrame:
        """Append a batch's rows to a table and return them as written."""
        return self._write(table, df, batch, _ADDED, "parquet")

    def replace(
        self, table: str, df: DataFrame, batch: int | None = None, form: str = "parquet"
    ) -> DataFrame:
        """Replace all writes up to `batch` (default: the latest) with the snapshot `df`."""
        batch = (self.last_batch(table) or 0) if batch is None else batch
        return self._write(table, df, batch, _WHOLE, form)

    def withdraw(self, table: str, batch: int) -> None:
        """Roll back a batch's changes to a table, at a cost independent of the data size."""
        write = next(self._newest_first(table, batch + 1), None)
        if write and write.batch == batch:
            self.append(table, self._read([write]).limit(0), batch)

    def compact(self, table: str) -> None:
        """Compact a table's completed batches into one snapshot to speed up later reads."""
        for name in (table, amendments_table_name(table)):
            writes = self._current_writes(name, None)
            if len(writes) > 1:
                self.replace(
                    name, self._read(writes).hint("rebalance"), writes[0].batch
                )

    def read(self, table: str, before: int | None = None) -> DataFrame | None:
        """Read a table as of batch `before` (exclusive), or return None if it doesn't exist.

        Defaults to the completed batches, or all batches if there is no batch log. The result has
        the columns of both the seed and the latest write, with missing values filled with null.
        """
        seed_df = self.seeds.get(table)
        df = self._read(self._current_writes(table, before))
        if df is None:
            return seed_df
        if seed_df is not None:
            key = self.unique_keys.get(table)
            if key in seed_df.columns and key in df.columns:
                seed_only_df = seed_df.join(
                    df.select(identifier(key)), key, "left_anti"
                )
                seed_df = seed_only_df.select(*map(identifier, seed_df.columns))
            df = seed_df.unionByName(df, allowMissingColumns=True)
        return apply_amendments(
            df, self._read(self._current_writes(amendments_table_name(table), before))
        )

    def read_added(self, table: str, batches: range) -> DataFrame | None:
        """Read the rows appended by a range of batches, or return None if there are no appends."""
        appends = self._newest_first(table, batches.stop, kinds=[_ADDED])
        return self._read(
            list(takewhile(lambda write: write.batch in batches, appends))
        )

    def read_existing(
        self, tables: Iterable[str], before: int | None = None
    ) -> dict[str, DataFrame]:
        """Return the given tables keyed by name, skipping any that don't exist."""
        dfs_by_table = {table: self.read(table, before) for table in tables}
        return {table: df for table, df in dfs_by_table.items() if df is not None}

    def without_seeds(self) -> Warehouse:
        """Return a view of this warehouse that excludes seed data."""
        view = copy.copy(self)
        view.seeds = {}
        return view

    def last_batch(self, table: str) -> int | None:
        """Return the latest batch that wrote to a table and is visible to `read`."""
        return next((write.batch for write in self._newest_first(table, None)), None)

    def _generations(self, table: str, before: int) -> list[str]:
        table_dir = f"{self.root}/{files.escape_path_segment(table)}"
        names = files.list_names(self.spark, table_dir)
        return [
            f"{table_dir}/{name}"
            for name in names
            if name.isdigit() and int(name) < before
        ]

    def _attempts(self, generation_dir: str) -> list[_Write]:
        matches = map(
            _FOLDER_NAME.fullmatch, files.list_names(self.spark, generation_dir)
        )
        return [
            _Write(int(m[1]), m[2], f"{generation_dir}/{m[0]}") for m in matches if m
        ]

    def _newest_first(
        self, table: str, before: int | None, kinds: Collection[str] = (_ADDED, _WHOLE)
    ) -> Iterator[_Write]:
        """Yield the latest committed attempt of each batch, newest batch first."""
        if before is None:
            before = (
                self.batches.next_number() if self.batches.is_kept() else _ALL_BATCHES
            )
        for generation_dir in reversed(self._generations(table, before)):
            for write in reversed(self._attempts(generation_dir)):
                if (
                    write.batch < before
                    and write.kind in kinds
                    and self._is_complete(write.path)
                ):
                    before = write.batch
                    yield write

    def _is_complete(self, path: str) -> bool:
        if path not in self._complete and files.exists(self.spark, f"{path}/_SUCCESS"):
            self._complete.add(path)
        return path in self._complete

    def _current_writes(self, table: str, before: int | None) -> list[_Write]:
        """Return a table's active writes, from the newest back to the latest full snapshot."""
        writes = []
        for write in self._newest_first(table, before):
            writes.append(write)
            if write.kind == _WHOLE:
                break
        return writes

    def _read(self, writes: list[_Write]) -> DataFrame | None:
        if not writes:
            return None
        paths = [write.path for write in writes]
        if paths[0] not in self._schemas:
            self._schemas[paths[0]] = self.spark.read.parquet(paths[0]).schema
        return self.spark.read.schema(self._schemas[paths[0]]).parquet(*paths)

    def _write(
        self, table: str, df: DataFrame, batch: int, kind: str, form: str
    ) -> DataFrame:
        generations = self._generations(table, batch + 1) if kind == _ADDED else []
        generation_dir = (
            generations[-1]
            if generations
            else f"{self.root}/{files.escape_path_segment(table)}/{batch:010d}"
        )
        attempt = sum(write.batch == batch for write in self._attempts(generation_dir))
        path = f"{generation_dir}/{batch:010d}-{attempt:04d}-{kind}"
        compression = files.COMPRESSION_OPTIONS if form == "parquet" else {}
        df.write.save(path, form, **_SUCCESS_MARKER_OPTIONS, **compression)
        self._complete.add(path)
        self._schemas[path] = df.schema
        return self.spark.read.load(path, form, df.schema)
