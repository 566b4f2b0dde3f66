"""Test that token files round-trip token IDs exactly and in document order."""

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventloom.llm import queries, stream_vbyte
from eventloom.llm.token_files import Block, read_token_files, write_token_files
from eventloom.llm.tokenizing import TokenizerFile
from tests.llm import plain
from tests.llm.corpora import (
    make_documents,
    make_numbered_rows,
    sample_folder,
    read_sample_documents,
)


def write(spark, rows, folder, end_id=2):
    tokenizer = TokenizerFile.read("word_bpe_49k.json")
    write_token_files(make_documents(spark, rows), tokenizer, end_id, str(folder))


@given(
    st.lists(
        st.sampled_from([8, 16, 24, 32]).flatmap(lambda n: st.integers(0, 2**n - 1))
    )
)
@settings(deadline=None, database=None)
def test_stream_vbyte_round_trips_with_minimal_bytes(values):
    control, data = stream_vbyte.encode(np.array(values, np.uint32))
    assert stream_vbyte.decode(control, data, len(values)).tolist() == values
    assert len(data) == sum(max((value.bit_length() + 7) // 8, 1) for value in values)


def test_stream_vbyte_byte_layout():
    control, data = stream_vbyte.encode(np.array([1, 256, 65536, 2**24, 255]))
    assert (
        bytes(control).hex() == "e400" and bytes(data).hex() == "01000100000100000001ff"
    )


def test_rejects_corrupted_block():
    content = Block(pa.array([7]), np.array([3]), np.array([1, 2, 300])).to_bytes()
    with pytest.raises(ValueError, match="damaged"):
        Block.from_bytes(content[:-1] + b"\x09")


def test_handles_edge_case_rows(spark, rows, like_a_cluster, tmp_path):
    folder, end_id = tmp_path / "with space", 70_000
    write(spark, rows, folder, end_id)
    actual = read_token_files(spark, str(folder)).orderBy("start").collect()
    assert Counter(
        (row.doc_id, *np.frombuffer(row.ids, "<u4")) for row in actual
    ) == Counter((doc_id, *plain.token_ids(text), end_id) for doc_id, text, _ in rows)
    doc_ids = [row.doc_id for row in actual]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is not None, doc_id))
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual),
    ][:-1]


def test_ranks_ids_by_frequency_and_ignores_failed_task_attempts(spark, tmp_path):
    folder = tmp_path / "tokens"
    write(spark, make_numbered_rows(["dog cat cat cat dog"]), folder)
    [block_path] = folder.glob("tokens/*.bin")
    block_path.with_name("000000-lost.bin").write_bytes(block_path.read_bytes())
    ids_by_rank = np.fromfile(folder / "ids_by_rank.bin", "<u4")
    assert tuple(ids_by_rank) == (*plain.token_ids("cat dog"), 2)
    assert Block.from_bytes(block_path.read_bytes()).ranks.tolist() == [
        1,
        0,
        0,
        0,
        1,
        2,
    ]
    assert read_token_files(spark, str(folder)).count() == 1
    with pytest.raises(FileExistsError):
        write(spark, [], folder)


def test_query_matches_reference_on_sample(spark, like_a_cluster):
    expected, start = [], 0
    for doc_id, text, _ in sorted(read_sample_documents()):
        ids = np.array([*plain.token_ids(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(queries.token_files(spark, sample_folder()).collect()) == expected
