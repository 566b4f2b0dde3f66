"""Vectorized word splitting and hashing. Words are delimited by ASCII whitespace."""

from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from eventloom.llm import ragged

# An odd multiplier with evenly distributed bits: 2^64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """The words in a batch of texts, flattened into `values`. Text i starts at `bounds[i]`."""

    def __init__(self, texts: pa.Array):
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        flat = word_lists.flatten()
        is_word = pc.binary_length(flat).to_numpy() > 0
        self.values = flat if is_word.all() else flat.filter(is_word)
        self.bounds = ragged.bounds(is_word)[
            ragged.bounds(word_lists.value_lengths().to_numpy())
        ]
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.values)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return ragged.owners(self.counts)

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words, used to avoid repeating per-word computations."""
        return self._dictionary.dictionary

    @property
    def codes(self) -> np.ndarray:
        """The vocabulary index of each word."""
        return self._dictionary.indices.to_numpy()

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word. Unlike `codes`, hashes are stable across batches."""
        return hash_strings(self.vocabulary)[self.codes]

    @cached_property
    def _dictionary(self) -> pa.DictionaryArray:
        return self.values.dictionary_encode()

    def joined(self, indices: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join the words at `indices` into space-separated texts of `lengths` words each."""
        return pc.binary_join(
            ragged.to_lists(self.values.take(indices), ragged.bounds(lengths)), " "
        )


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string's UTF-8 bytes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(seed)), np.uint64, len(encoded)
    )


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the start index of every sliding window of `width` elements that fits in one row."""
    return ragged.concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0)
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a combined hash for every full sliding window of `width` elements."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = np.full(n_windows, width, np.uint64)
    for offset in range(width):
        combined ^= hashes[offset : offset + n_windows]
        combined *= _MULTIPLIER
        combined ^= combined >> np.uint64(32)
    return combined
