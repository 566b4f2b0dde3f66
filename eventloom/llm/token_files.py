"""A compact binary format for tokenized corpora that can be read with only NumPy.

Token ids are replaced by their frequency rank, so the 256 most frequent take one byte each, and the
ranks are encoded with Stream VByte. The directory layout is:

- `ids_by_rank.bin`: the token id for each rank, as unsigned 32-bit integers.
- `tokens/*.bin`: blocks of consecutive documents. Each block holds the magic bytes `SVB1`; the
  document, token and data byte counts and a CRC-32 of the body (unsigned, 32 bits each); arrays of
  document ids (64 bits), lengths (32 bits) and id validity flags (8 bits); the control bytes; and
  the data bytes. All values are little-endian.
- `blocks/`: a Parquet manifest with each block's `file`, `offset`, `n_bytes`, `n_tokens` and
  `start` (its global token offset).

Each task attempt writes its own file, and readers only use blocks listed in the manifest. The
manifest is written last, so lost executors and failed jobs never expose partial output.
"""

import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from eventloom.llm import ragged, stream_vbyte
from eventloom.llm.corpus import select_texts
from eventloom.llm.tasks import (
    Batches,
    IntermediateTables,
    map_partitions,
    slice_batches,
)
from eventloom.llm.tokenizing import TokenizerFile, tokenize
from eventloom.operators.frames import aggregate
from eventloom.operators.skew import RunningAggregate, with_running_aggregates
from eventloom.sources import files

_MAGIC = b"SVB1"
_HEADER = struct.Struct("<4sIIII")
_RANKS_FILE = "ids_by_rank.bin"
_BYTES_PER_READER = 32 << 20
_BLOCKS_SCHEMA = "file string, offset long, n_bytes long, n_tokens long, row_no long"


class Block(NamedTuple):
    """The ids, token counts and flattened token ranks of a run of consecutive documents."""

    doc_ids: pa.Array
    lengths: np.ndarray
    ranks: np.ndarray

    def to_bytes(self) -> bytes:
        control, data = stream_vbyte.encode(self.ranks)
        doc_ids = self.doc_ids.fill_null(0).to_numpy().astype("<i8")
        has_id = self.doc_ids.is_valid().to_numpy(zero_copy_only=False)
        body = b"".join([doc_ids, self.lengths.astype("<u4"), has_id, control, data])
        sizes = len(doc_ids), len(self.ranks), len(data)
        return _HEADER.pack(_MAGIC, *sizes, zlib.crc32(body)) + body

    @classmethod
    def from_bytes(cls, buffer: bytes) -> "Block":
        magic, n_docs, n_tokens, n_data_bytes, checksum = _HEADER.unpack_from(buffer)
        body = np.frombuffer(buffer, np.uint8, offset=_HEADER.size)
        sizes = [
            8 * n_docs,
            4 * n_docs,
            n_docs,
            stream_vbyte.control_size(n_tokens),
            n_data_bytes,
        ]
        if (magic, sum(sizes), checksum) != (_MAGIC, len(body), zlib.crc32(body)):
            raise ValueError("A block of tokens is damaged.")
        doc_ids, lengths, has_id, control, data = np.split(body, np.cumsum(sizes)[:-1])
        doc_ids = pa.array(doc_ids.view("<i8").copy(), mask=has_id == 0)
        return cls(
            doc_ids, lengths.view("<u4"), stream_vbyte.decode(control, data, n_tokens)
        )


def write_token_files(
    docs: DataFrame, tokenizer: TokenizerFile, eos_id: int, path: str
) -> None:
    """Write each document's token ids plus `eos_id` to a new directory, in ascending `doc_id` order.

    Null document ids sort first, and ties are broken by a hash of the text. Null and empty texts
    produce only `eos_id`, duplicate rows are preserved, and empty input produces a directory with
    no blocks. `path` must be accessible to both Spark and PyArrow on every executor.
    """
    spark = docs.sparkSession
    id_type = tokenizer.id_type(eos_id)
    if files.exists(spark, path):
        raise FileExistsError(f"{path} exists already.")
    texts = select_texts(docs).withColumn("tie_break", xxhash64("text"))
    sorted_texts = texts.orderBy("doc_id", "tie_break").drop("tie_break")
    with IntermediateTables(spark) as scratch:
        tokens = scratch.keep(
            tokenize(sorted_texts, tokenizer, eos_id), compression="zstd"
        )
        ids_by_rank = _rank_by_frequency(tokens, id_type)
        files.write_bytes(spark, f"{path}/{_RANKS_FILE}", ids_by_rank.tobytes())
        ranks = np.zeros(int(ids_by_rank.max(initial=0)) + 1, np.uint32)
        ranks[ids_by_rank] = np.arange(len(ids_by_rank))
        write_partition = partial(
            _write_token_file,
            uri=_resolve_uri(spark, path),
            ranks=ranks,
            id_type=id_type,
        )
        blocks = scratch.keep(map_partitions(tokens, write_partition, _BLOCKS_SCHEMA))
        manifest = with_running_aggregates(
            blocks, [], "row_no", scratch, start=RunningAggregate("sum", "n_tokens")
        )
        manifest.drop("row_no").write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    Token ids are packed as little-endian unsigned 32-bit integers.
    """
    manifest = spark.read.parquet(f"{path}/blocks")
    n_bytes = manifest.agg(F.sum("n_bytes")).first()[0] or 0
    n_partitions = max(
        spark.sparkContext.defaultParallelism, n_bytes // _BYTES_PER_READER
    )
    read_partition = partial(_read_blocks, uri=_resolve_uri(spark, path))
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_partitions(
        manifest.repartitionByRange(n_partitions, "start"), read_partition, schema
    )


def _resolve_uri(spark: SparkSession, path: str) -> str:
    """Resolve `path` with Spark's Hadoop file system and return a PyArrow-compatible URI."""
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    return (
        file_system.makeQualified(hadoop_path)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )


def _rank_by_frequency(tokens: DataFrame, id_type: np.dtype) -> np.ndarray:
    """Return the distinct token ids by descending frequency, breaking ties by id.

    The result is collected to the driver, but is bounded by the vocabulary size.
    """

    def count_ids(batches: Batches) -> Batches:
        totals = np.zeros(0, np.int64)
        for batch in slice_batches(batches, "ids"):
            counts = np.bincount(
                ragged.from_binary(batch["ids"], id_type)[0], minlength=len(totals)
            )
            counts[: len(totals)] += totals
            totals = counts
        yield pa.record_batch({"id": np.flatnonzero(totals), "n": totals[totals > 0]})

    partition_counts = map_partitions(
        tokens.select("ids"), count_ids, "id long, n long"
    )
    totals = aggregate(partition_counts, ["id"], "sum(n) AS n").toArrow()
    return (
        totals.sort_by([("n", "descending"), ("id", "ascending")])["id"]
        .to_numpy()
        .astype("<u4")
    )


def _iter_contiguous_slices(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield slices of consecutive rows, as a task may read disjoint ranges of the sorted table."""
    for batch in slice_batches(batches, "ids"):
        for start, end in pairwise(
            ragged.run_bounds(batch["row_no"].to_numpy() - np.arange(len(batch)))
        ):
            yield batch.slice(start, end - start)


def _write_token_file(
    batches: Batches, uri: str, ranks: np.ndarray, id_type: np.dtype
) -> Batches:
    slices = _iter_contiguous_slices(batches)
    if (first_slice := next(slices, None)) is None:
        return
    file_system, base_path = FileSystem.from_uri(uri)
    file_system.create_dir(f"{base_path}/tokens")
    file_name = f"tokens/{TaskContext.get().partitionId():06}-{uuid.uuid4().hex}.bin"
    entries = []
    with file_system.open_output_stream(f"{base_path}/{file_name}") as output:
        for batch in chain([first_slice], slices):
            ids, offsets = ragged.from_binary(batch["ids"], id_type)
            block_bytes = Block(
                batch["doc_id"], np.diff(offsets), ranks[ids]
            ).to_bytes()
            location = {
                "file": file_name,
                "offset": output.tell(),
                "n_bytes": len(block_bytes),
            }
            entries.append(
                location | {"n_tokens": len(ids), "row_no": batch["row_no"][0].as_py()}
            )
            output.write(block_bytes)
    yield pa.RecordBatch.from_pylist(entries)


def _read_blocks(batches: Batches, uri: str) -> Batches:
    file_system, base_path = FileSystem.from_uri(uri)
    with file_system.open_input_file(f"{base_path}/{_RANKS_FILE}") as source:
        ids_by_rank = np.frombuffer(source.read(), "<u4")
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with file_system.open_input_file(f"{base_path}/{entry['file']}") as source:
            block = Block.from_bytes(source.read_at(entry["n_bytes"], entry["offset"]))
        offsets = ragged.bounds(block.lengths)
        yield pa.record_batch(
            {
                "doc_id": block.doc_ids,
                "start": entry["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": ragged.to_binary(ids_by_rank[block.ranks], offsets),
            }
        )
