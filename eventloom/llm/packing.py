"""Pack documents into training sequences with a target mixture of sources.

Each source is a queue of its documents' tokens, split into fixed-size packets. The queues are
scheduled by deficit round robin (Shreedhar and Varghese, 1995): in every cycle a queue is credited
with its share of one sequence (its quantum), emits the whole packets that its credit covers, and
carries the remainder over as its deficit. The resulting token stream is split into full sequences.

After c cycles with a quantum of q tokens, a queue has emitted all packets that end by c * q. A
packet's cycle therefore depends only on its offset in the queue, so prefix sums replace the
scheduling loop: every partition starts with exactly the deficits a sequential scheduler would have.
"""

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    expr,
    lit,
    rpad,
    struct,
    when,
    xxhash64,
)

from eventloom.llm import ragged
from eventloom.llm.corpus import select_texts
from eventloom.llm.tasks import IntermediateTables, materialize, map_slices
from eventloom.llm.tokenizing import TokenizerFile, tokenize
from eventloom.operators.frames import aggregate
from eventloom.operators.skew import RunningAggregate, lookup, with_running_aggregates

_OUTPUT_ID_DTYPE = np.dtype("<u4")
_PIECES_SCHEMA = (
    "doc_id long, source string, doc_tokens long, start long, length long, "
    "sequence_id long, offset long, ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    eos_id: int,
    sequence_length: int = 4096,
    shares: Mapping[str | None, float] | None = None,
    packet_tokens: int = 16,
) -> DataFrame:
    """Split all documents into pieces and assign each piece a position in a sequence.

    Each output row has the document's `doc_id`, `source` and `doc_tokens`, the piece's `start` and
    `length` within the document, its `sequence_id` and `offset`, and its `ids` as little-endian
    uint32. Every sequence but the last is full, and every token, including each document's trailing
    `eos_id`, is in exactly one piece.

    `shares` maps each `source` to its target proportion. Unlisted sources default to their share of
    the corpus, and all shares are then normalized to sum to one. A queue's deficit stays below
    `packet_tokens`. When a queue is exhausted, the others keep their relative proportions.

    Each queue is ordered by `doc_id`, nulls first, with ties broken by a hash of the tokens. Null
    sources share one queue, a null or empty text yields only `eos_id`, and duplicate rows are kept.
    """
    if min(sequence_length, packet_tokens, *(shares or {}).values()) <= 0:
        raise ValueError(
            "The sequence length, the packet size and all shares must be positive."
        )
    texts = select_texts(docs, col("source").cast("string").alias("source"))
    tokens = tokenize(texts, tokenizer, eos_id).withColumn("tie_break", xxhash64("ids"))
    tokens = materialize(tokens, compression="zstd")
    with IntermediateTables(docs.sparkSession) as intermediates:
        queued = with_running_aggregates(
            tokens.withColumn("queue", struct("source")).drop("source", "ids"),
            ["queue"],
            ["doc_id", "tie_break", "row_no"],
            intermediates,
            ahead=RunningAggregate("sum", "n_tokens"),
        )
        quanta = intermediates.keep(
            _compute_quanta(tokens, shares or {}, sequence_length)
        )
        scheduled = with_running_aggregates(
            _schedule_cycles(lookup(queued, quanta, "queue"), packet_tokens),
            [],
            ["cycle", "queue.source", "ahead"],
            intermediates,
            position=RunningAggregate("sum", "length"),
        )
        layout = materialize(_assign_sequence_positions(scheduled, sequence_length))
    tokens_with_layout = tokens.drop("tie_break").join(layout, "row_no")
    return map_slices(
        tokens_with_layout,
        partial(_split_into_pieces, id_type=tokenizer.id_type(eos_id)),
        _PIECES_SCHEMA,
        by="ids",
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Concatenate pieces into one row per `sequence_id`.

    Each row has `ids`, `n_tokens` (excluding padding) and `piece_offsets`. A short sequence is
    padded to `sequence_length`, unless its length is a power of two.
    """
    sequences = aggregate(
        pieces,
        ["sequence_id"],
        "sum(length) AS n_tokens",
        "listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids",
        "sort_array(collect_list(offset)) AS piece_offsets",
    )
    pad_bytes = lit(np.array(pad_id, _OUTPUT_ID_DTYPE).tobytes())
    padded_ids = rpad("ids", sequence_length * _OUTPUT_ID_DTYPE.itemsize, pad_bytes)
    is_power_of_two = bit_count("n_tokens") == 1
    return sequences.withColumn(
        "ids", when(is_power_of_two, col("ids")).otherwise(padded_ids)
    )


def _compute_quanta(
    tokens: DataFrame, shares: Mapping[str | None, float], tokens_per_cycle: int
) -> DataFrame:
    """Compute each queue's quantum, the number of tokens it is credited per cycle."""
    share = col("n_tokens") / lit(tokens.agg(F.sum("n_tokens")).first()[0])
    for source, target_share in shares.items():
        share = when(col("source").eqNullSafe(source), float(target_share)).otherwise(
            share
        )
    source_totals = aggregate(tokens, ["source"], "sum(n_tokens) AS n_tokens")
    # Sum as decimals so the result doesn't depend on row order.
    total_share = source_totals.agg(
        F.sum(share.cast("decimal(38,20)")).cast("double")
    ).first()[0]
    quantum = share * tokens_per_cycle / lit(total_share)
    return source_totals.select(
        struct("source").alias("queue"), quantum.alias("quantum")
    )


def _schedule_cycles(queued: DataFrame, packet_tokens: int) -> DataFrame:
    """Split each document into segments, one per `cycle` in which its tokens are scheduled."""

    def cycle_sql(packet_index: str) -> str:
        return f"ceil(({packet_index} + 1) * {packet_tokens} / quantum)"

    first_packet = f"ahead div {packet_tokens}"
    last_packet = f"(ahead + n_tokens - 1) div {packet_tokens}"
    starts_segment = (
        f"(packet, i) -> i = 0 OR {cycle_sql('packet')} > {cycle_sql('packet - 1')}"
    )
    starts = (
        f"transform(filter(sequence({first_packet}, {last_packet}), {starts_segment}), "
        f"packet -> greatest(packet * {packet_tokens} - ahead, 0))"
    )
    ends = "array_append(slice(starts, 2, size(starts)), n_tokens)"
    segments = queued.withColumn("starts", expr(starts)).selectExpr(
        "row_no",
        "queue",
        "ahead",
        "quantum",
        f"inline(arrays_zip(starts, {ends})) AS (start, end)",
    )
    cycle = cycle_sql(f"(ahead + start) div {packet_tokens}")
    return segments.selectExpr(
        "row_no",
        "queue",
        "ahead",
        "start",
        "end - start AS length",
        f"{cycle} AS cycle",
    )


def _assign_sequence_positions(scheduled: DataFrame, sequence_length: int) -> DataFrame:
    """Split scheduled segments at sequence boundaries and collect the pieces for each document."""
    sequence_ids = f"sequence(position div {sequence_length}, (position + length - 1) div {sequence_length})"
    pieces = scheduled.selectExpr(
        "*", f"explode({sequence_ids}) AS sequence_id"
    ).selectExpr(
        "*",
        f"greatest(position, sequence_id * {sequence_length}) AS first",
        f"least(position + length, (sequence_id + 1) * {sequence_length}) AS end",
    )
    piece_fields = (
        "start + first - position AS start, end - first AS length, "
        f"sequence_id, first % {sequence_length} AS offset"
    )
    return aggregate(
        pieces,
        ["row_no"],
        f"sort_array(collect_list(struct({piece_fields}))) AS pieces",
    )


def _split_into_pieces(part: pa.RecordBatch, id_type: np.dtype) -> dict:
    ids, _ = ragged.from_binary(part["ids"], id_type)
    row_indices, starts, lengths, sequence_ids, offsets = ragged.from_structs(
        part["pieces"]
    )
    return {
        "doc_id": part["doc_id"].take(row_indices),
        "source": part["source"].take(row_indices),
        "doc_tokens": part["n_tokens"].take(row_indices),
        "start": starts,
        "length": lengths,
        "sequence_id": sequence_ids,
        "offset": offsets,
        "ids": ragged.to_binary(ids.astype(_OUTPUT_ID_DTYPE), ragged.bounds(lengths)),
    }
