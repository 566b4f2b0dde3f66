"""Tests that packing matches a sequential deficit round-robin scheduler and loses no tokens."""

import zlib
from collections import Counter, defaultdict, deque
from itertools import accumulate

import numpy as np
import pytest

from eventloom.llm import queries
from eventloom.llm.packing import assemble_sequences, pack_documents
from eventloom.llm.tokenizing import TokenizerFile
from tests.llm import plain
from tests.llm.corpora import (
    make_documents,
    make_numbered_rows,
    generate_text,
    sample_folder,
    read_sample_documents,
)
from tests.model.results import group_by


def pack(spark, rows, *args, **kwargs):
    tokenizer = TokenizerFile.read("word_bpe_49k.json")
    return pack_documents(make_documents(spark, rows), tokenizer, 2, *args, **kwargs)


def unpack_token_ids(buffer):
    return np.frombuffer(buffer, "<u4").tolist()


def sort_and_validate_pieces(pieces, sequence_length):
    """Sort pieces by position and assert they are contiguous and fill all but the last sequence."""
    pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    global_offsets = [
        piece.sequence_id * sequence_length + piece.offset for piece in pieces
    ]
    assert global_offsets == [0, *accumulate(piece.length for piece in pieces)][:-1]
    assert all(0 < piece.length <= sequence_length - piece.offset for piece in pieces)
    return pieces


def simulate_scheduler(rows, quanta, packet_tokens):
    """Return all tokens in the order a sequential deficit round-robin scheduler emits them."""
    queues = defaultdict(deque)
    deficits = Counter()
    emitted = []
    for _, text, source in sorted(rows):
        queues[source].extend([*plain.token_ids(text), 2])
    while any(queues.values()):
        for source, queue in sorted(queues.items()):
            deficits[source] += quanta[source]
            while queue and deficits[source] >= packet_tokens:
                deficits[source] -= packet_tokens
                emitted += [
                    queue.popleft() for _ in range(min(packet_tokens, len(queue)))
                ]
    return emitted


def test_preserves_tokens_of_edge_case_documents(spark, rows):
    reassembled = Counter()
    for _, pieces in group_by(
        sort_and_validate_pieces(pack(spark, rows).collect(), 4096),
        lambda row: row.source,
    ):
        ids = []
        for piece in pieces:
            assert piece.start == len(ids)
            ids += unpack_token_ids(piece.ids)
            if len(ids) == piece.doc_tokens:
                reassembled[piece.doc_id, piece.source, *ids] += 1
                ids = []
    assert reassembled == Counter(
        (n, source, *plain.token_ids(text), 2) for n, text, source in rows
    )


def test_deficits_carry_across_sequences_and_partitions(spark, like_a_cluster):
    rows = [(n, generate_text(n, n * 7 % 40), "aabc"[n % 4]) for n in range(120)]
    quanta = {"a": 21.5, "b": 39, "c": 3.5}
    pieces_df = pack(spark, rows, 64, shares=quanta, packet_tokens=5)
    sequences = assemble_sequences(pieces_df, 9, 64).orderBy("sequence_id").collect()
    expected = simulate_scheduler(rows, quanta, 5)
    expected += [9] * (-len(expected) % 64)
    assert [
        token for sequence in sequences for token in unpack_token_ids(sequence.ids)
    ] == expected


@pytest.mark.parametrize(("n_words", "padded"), [(3, 4), (4, 16)])
def test_pads_sequence_unless_length_is_power_of_two(spark, n_words, padded):
    [sequence] = assemble_sequences(
        pack(spark, make_numbered_rows(["cat " * n_words]), 16), 0, 16
    ).collect()
    assert (sequence.n_tokens, len(unpack_token_ids(sequence.ids))) == (
        n_words + 1,
        padded,
    )


def test_sample_sequences_match_corpus_source_mixture(spark):
    pieces = sort_and_validate_pieces(
        queries.mixture_packing(spark, sample_folder()).collect(), 4096
    )
    tokens_by_doc = {
        n: np.array([*plain.token_ids(text), 2], "<u4")
        for n, text, _ in read_sample_documents()
    }
    source_totals = Counter()
    doc_offsets = Counter()
    token_counts = Counter()
    for piece in pieces:
        tokens = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(tokens),
        )
        assert piece.ids_crc32 == zlib.crc32(
            tokens[piece.start : piece.start + piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
        source_totals[piece.source] += piece.length
        token_counts[piece.sequence_id, piece.source] += piece.length
    assert doc_offsets == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    for sequence_id in range(1, pieces[-1].sequence_id - 1):
        for source, total in source_totals.items():
            assert (
                abs(
                    token_counts[sequence_id, source]
                    - 4096 * total / source_totals.total()
                )
                <= 128
            )
