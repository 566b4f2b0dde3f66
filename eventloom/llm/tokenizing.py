"""Text tokenization using a `tokenizers` (.json) or `sentencepiece` (.model) file."""

import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from eventloom.llm import ragged
from eventloom.llm.tasks import SLICE_BYTES, Batches, map_partitions, slice_batches
from eventloom.llm.words import Words

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_WHITESPACE = " \t\n\v\f\r"
_SPLIT_PUNCTUATION = ".,"
_PROBE_WORDS = ("Word", "it's,", "e.g.", "42", "?!", "\u0301e", "ΟΔΟΣ", "語")
_REMEMBERED_WORDS = 1_000_000
_TEXTS_PER_CALL = 256
_RARE_WORD = "^"


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a tokenizer file, serialized with tasks so executors need no local copy."""

    suffix: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, path: str | Path) -> "TokenizerFile":
        """Read a tokenizer file, resolving relative paths against `TOKENIZER_DIR` if it is set."""
        path = Path(os.environ.get("TOKENIZER_DIR", ""), path)
        if path.suffix not in _ENCODERS:
            raise ValueError(
                f"A tokenizer is a .json or a .model file, not {path.name}."
            )
        return cls(path.suffix, path.read_bytes())

    @property
    def version(self) -> str:
        """A digest of the file contents and library version, which determine the token ids."""
        return hashlib.sha256(
            _ENCODERS[self.suffix].library.encode() + self.content
        ).hexdigest()

    @lru_cache(maxsize=2)
    def encoder(self) -> "_JsonEncoder | _PieceEncoder":
        """Return the loaded tokenizer, cached across tasks in each Python worker."""
        return _ENCODERS[self.suffix](self.content)

    def id_type(self, eos_id: int) -> np.dtype:
        """Return uint16 if it fits every token id, including `eos_id`, and uint32 otherwise."""
        return np.dtype(
            "<u2" if max(self.encoder().greatest_id, eos_id) < 1 << 16 else "<u4"
        )


def tokenize(texts: DataFrame, tokenizer: TokenizerFile, eos_id: int) -> DataFrame:
    """Replace `text` with `ids` (packed as `id_type`, ending in `eos_id`), `n_tokens` and `row_no`.

    Row numbers increase in input order and are consecutive within a partition. They are not
    stable until the result is materialized.
    """
    id_type = tokenizer.id_type(eos_id)

    def encode_partition(batches: Batches) -> Batches:
        encoder = tokenizer.encoder()
        for batch in slice_batches(batches, "text", 4 * SLICE_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids.astype(id_type), offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
            batch = batch.drop_columns("text").append_column(
                "ids", ragged.to_binary(ids, offsets)
            )
            yield batch.append_column("n_tokens", pa.array(np.diff(offsets)))

    passthrough_ddl = texts.drop("text").schema.toDDL()
    encoded = map_partitions(
        texts, encode_partition, f"{passthrough_ddl}, ids binary, n_tokens long"
    )
    return encoded.withColumn("row_no", monotonically_increasing_id())


class _SentencePieceEncoder:
    library = f"sentencepiece {sentencepiece.__version__}"

    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.greatest_id = self._model.vocab_size() - 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets that delimit each text."""
        return _flatten_id_lists(
            pa.array(map(self._model.encode, texts.to_pylist()), _TOKEN_IDS_TYPE)
        )

    def normal_form(self, text: str) -> str:
        """Normalize `text`. Texts with the same normalized form have the same token ids."""
        return self._model.normalize(text)


class _JsonEncoder:
    library = f"tokenizers {tokenizers.__version__}"

    def __init__(self, content: bytes):
        # Avoid CPU oversubscription: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._model = tokenizers.Tokenizer.from_buffer(content)
        self._model.no_truncation()
        self._model.no_padding()
        self._added = [
            token.content for token in self._model.get_added_tokens_decoder().values()
        ]
        self._split = next(
            filter(self._goes_word_by_word, (_split_words_and_punctuation, Words)), None
        )
        self._memo = _WordTokenCache(self._encode_words)
        self.greatest_id = max(self._model.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets that delimit each text."""
        if self._split is None:
            return _flatten_id_lists(self._encode_each(texts))
        words = self._split(texts)
        ids, offsets = _flatten_id_lists(
            self._memo.ids_of(words.vocabulary).take(words.codes)
        )
        return ids, offsets[words.bounds]

    def normal_form(self, text: str) -> str:
        """Normalize `text`. Texts with the same normalized form have the same token ids."""
        # Added tokens are matched before normalization, so texts containing them must stay raw.
        if self._model.normalizer is None or any(
            token in text for token in self._added
        ):
            return f"raw {text}"
        return f"normal {self._model.normalizer.normalize_str(text)}"

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        id_arrays = [pa.array([], _TOKEN_IDS_TYPE)]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = (
                texts.slice(start, _TEXTS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._model.encode_batch_fast(batch, add_special_tokens=False)
            id_arrays.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(id_arrays)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each batch of words as one delimited text, at about half the cost of `_encode_each`.

        Falls back to `_encode_each` for a batch if the delimiter's token id also appears elsewhere.
        """
        delimiter_ids = self._model.encode(_RARE_WORD, add_special_tokens=False).ids
        id_arrays = [pa.array([], _TOKEN_IDS_TYPE)]
        for start in range(0, len(words), _TEXTS_PER_CALL):
            batch = words.slice(start, _TEXTS_PER_CALL)
            text = f" {_RARE_WORD} ".join([*batch.to_numpy(zero_copy_only=False), ""])
            [encoding] = self._model.encode_batch_fast([text], add_special_tokens=False)
            ids = np.array(encoding.ids, np.uint32)
            delimiter_indices = (
                np.flatnonzero(ids == delimiter_ids[0])
                if len(delimiter_ids) == 1
                else []
            )
            if len(delimiter_indices) == len(batch):
                offsets = np.append(
                    0, delimiter_indices - np.arange(len(delimiter_indices))
                )
                id_arrays.append(
                    ragged.to_lists(np.delete(ids, delimiter_indices), offsets)
                )
            else:
                id_arrays.append(self._encode_each(batch))
        return pa.concat_arrays(id_arrays)

    def _goes_word_by_word(self, split: Callable[[pa.Array], Words]) -> bool:
        """Check whether the tokenizer splits text wherever `split` does and discards whitespace."""
        pre_tokenizer = self._model.pre_tokenizer
        if pre_tokenizer is None or set("".join(self._added)) & set(
            _WHITESPACE + _SPLIT_PUNCTUATION
        ):
            return False
        if any(pre_tokenizer.pre_tokenize_str(char) for char in _WHITESPACE):
            return False
        probes = pa.array(
            map("".join, product(_PROBE_WORDS, _WHITESPACE, _PROBE_WORDS))
        )
        per_word_ids = self._encode_each(split(probes).values)
        return self._encode_each(probes).flatten().equals(per_word_ids.flatten())


class _WordTokenCache:
    """An LFU cache of token ids by word, so that only cache misses are tokenized."""

    def __init__(self, encode: Callable[[pa.Array], pa.ListArray]):
        self._encode = encode
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)
        self._uses = np.zeros(0, np.int32)

    def ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        input_indices = pc.index_in(self._words, value_set=distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(distinct_words.take(misses))
        self._uses[cache_indices] += 1
        token_ids = self._ids.take(cache_indices)
        if len(self._words) > _REMEMBERED_WORDS:
            self._forget_least_used()
        return token_ids

    def _learn(self, words: pa.Array) -> None:
        self._ids = pa.concat_arrays([self._ids, self._encode(words)])
        self._words = pa.concat_arrays([self._words, words])
        self._uses = np.pad(self._uses, (0, len(words)))

    def _forget_least_used(self) -> None:
        top_indices = np.argsort(self._uses, kind="stable")[
            -(_REMEMBERED_WORDS * 3 // 4) :
        ]
        self._words, self._ids = self._words.take(top_indices), self._ids.take(
            top_indices
        )
        self._uses = self._uses[top_indices]


def _split_words_and_punctuation(texts: pa.Array) -> Words:
    """Split texts into words, separating a trailing period or comma after a lowercase letter.

    This greatly reduces misses in the word cache.
    """
    data, offsets = ragged.from_binary(texts, np.uint8)
    punct_indices = (
        np.flatnonzero(
            np.logical_or(*(data[1:-1] == ord(char) for char in _SPLIT_PUNCTUATION))
        )
        + 1
    )
    prev_bytes = data[punct_indices - 1]
    next_bytes = data[punct_indices + 1]
    punct_indices = punct_indices[
        (prev_bytes >= ord("a"))
        & (prev_bytes <= ord("z"))
        & np.isin(next_bytes, list(b" \n"))
    ]
    spaced = np.insert(data, punct_indices, ord(" "))
    return Words(
        ragged.to_binary(spaced, offsets + np.searchsorted(punct_indices, offsets))
    )


def _flatten_id_lists(id_lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return id_lists.flatten().to_numpy(), ragged.bounds(
        id_lists.value_lengths().to_numpy()
    )


_ENCODERS = {".json": _JsonEncoder, ".model": _SentencePieceEncoder}
