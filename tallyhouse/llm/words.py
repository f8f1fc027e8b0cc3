"""Split a block of texts into words and hashed word n-grams, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.blocks import (
    from_utf8_buffers,
    sizes_to_offsets,
    offsets_to_parent_indices,
    mix64,
    to_utf8_buffers,
)

NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
"""Word byte mask that splits only on ASCII whitespace (U+0020 and U+0009 to U+000D)."""

NOT_PUNCTUATION = np.array(
    [byte > 127 or bytes([byte]).isalnum() for byte in range(256)]
)
"""Word byte mask that splits on any non-alphanumeric ASCII character."""


@dataclass(frozen=True)
class Words:
    """All words of a block in order, each with its row index and starting byte offset."""

    values: pa.Array
    rows: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> "Words":
        """Split texts into maximal runs of ``word_bytes``."""
        data, offsets = to_utf8_buffers(texts)
        in_word = word_bytes[data]
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        rows = offsets_to_parent_indices(np.searchsorted(starts, offsets))
        return cls(
            from_utf8_buffers(data[in_word], sizes_to_offsets(ends - starts)),
            rows,
            starts,
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across blocks."""
        encoded = self.values.cast(pa.large_binary()).dictionary_encode()
        unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )
        return word_hashes[encoded.indices.to_numpy()]


def hash_shingles(
    hashes: np.ndarray, rows: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and row of each ``width``-word shingle. A shorter text forms one shingle."""
    n_words = len(hashes)
    padded_rows = np.concatenate([rows, np.full(width, -1)])
    padded_hashes = np.concatenate([hashes, np.zeros(width, np.uint64)])
    shingles = hashes
    is_full_width = np.ones(n_words, bool)
    for shift in range(1, width):
        is_full_width = padded_rows[shift : shift + n_words] == rows
        shingles = np.where(
            is_full_width,
            mix64(shingles) + padded_hashes[shift : shift + n_words],
            shingles,
        )
    keep_mask = is_full_width | (np.diff(rows, prepend=-1) != 0)
    return shingles[keep_mask], rows[keep_mask]


def sort_within_rows(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return a copy of ``values`` sorted within each row. A row's values must be contiguous."""
    values = values.copy()
    for row_values in np.split(values, np.flatnonzero(np.diff(rows)) + 1):
        row_values.sort()
    return values
