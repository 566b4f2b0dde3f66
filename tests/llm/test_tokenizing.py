"""Test that batch encoding, and per-word encoding where safe, match the tokenizer libraries' IDs."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventloom.llm import tokenizing
from eventloom.llm.tokenizing import TokenizerFile
from eventloom.llm.words import Words
from tests.llm import plain
from tests.llm.corpora import generate_text

_EDGE_CASE_FRAGMENTS = [
    *" \t\n\v\f\r\x1c\x85  ́Σİ'.1^",
    "'s",
    "word",
    "a. ",
    ", ",
    "<|endoftext|>",
    "</s>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(_EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map("".join),
    min_size=1,
)


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [tuple(token_ids) for token_ids in np.split(ids, offsets[1:-1])]


@given(TEXTS)
@settings(deadline=None, database=None)
def test_splits_words_on_ascii_whitespace_only(texts):
    words = Words(pa.array(texts, pa.string()))
    assert words.values.to_pylist() == [
        word for text in texts for word in plain.split_words(text)
    ]
    assert list(words.counts) == [len(plain.split_words(text)) for text in texts]


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
@given(TEXTS)
@settings(deadline=None, database=None)
def test_token_ids_match_tokenizer_library(name, texts):
    encoder = TokenizerFile.read(name).encoder()
    assert encode_texts(encoder, texts) == [
        plain.token_ids(text, name) for text in texts
    ]


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 40)
    encoder = TokenizerFile.read("word_bpe_49k.json").encoder()
    for text in (generate_text(seed % 5, 30) for seed in range(12)):
        assert encode_texts(encoder, [text]) == [plain.token_ids(text)]


def test_rejects_unsupported_tokenizer_file_type():
    with pytest.raises(ValueError, match="ranks.txt"):
        TokenizerFile.read("ranks.txt")
