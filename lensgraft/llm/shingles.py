"""Represent texts as sets of hashed word shingles.

Texts are split into words on ASCII whitespace, and only A to Z are lowercased. A text with fewer words than the shingle
size produces one shingle, and a text with no words produces none. Shingles are identified by 64-bit hashes, so the
probability of a hash collision between two million-word documents is about one in ten million.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from lensgraft.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    utf8_bytes,
    sliding_uint64,
)

# Maximum number of cells in a set-by-shingle membership matrix.
_MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class ShingleSets:
    """Sorted sets of shingle hashes, stored as a flat array of values with per-set offsets."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, n_words: int) -> ShingleSets:
        """Build the set of distinct shingles of ``n_words`` words for each text."""
        word_hashes, word_offsets = _hash_words(texts)
        word_counts = np.diff(word_offsets)
        shingle_counts = np.maximum(word_counts - n_words + 1, word_counts > 0)
        shingle_starts = concat_ranges(word_offsets[:-1], shingle_counts)
        text_ends = np.repeat(word_offsets[1:], shingle_counts)
        hashes = np.zeros(len(shingle_starts), np.uint64)
        for i in range(n_words):
            hashes = mix64(
                hashes
                + word_hashes.take(shingle_starts + i, mode="clip")
                * (shingle_starts + i < text_ends)
            )

        offsets = lengths_to_offsets(shingle_counts)
        for start, end in pairwise(offsets):
            hashes[start:end].sort()
        is_first_occurrence = np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]
        is_first_occurrence[offsets[:-1][shingle_counts > 0]] = True
        return cls(
            hashes[is_first_occurrence],
            lengths_to_offsets(is_first_occurrence)[offsets],
        )

    @classmethod
    def from_column(cls, column: pa.Array) -> ShingleSets:
        """Deserialize a binary column produced by :meth:`to_column`."""
        data, offsets = utf8_bytes(column)
        return cls(data.view("<u8"), offsets // 8)

    def to_column(self) -> pa.Array:
        """Serialize each set as one binary value."""
        return to_binary_array(self.values, self.offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the set that each value belongs to."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def take(self, indices: np.ndarray) -> ShingleSets:
        """Return the sets at the given indices."""
        sizes = self.sizes[indices]
        return ShingleSets(
            self.values[concat_ranges(self.offsets[indices], sizes)],
            lengths_to_offsets(sizes),
        )

    def majority(self) -> ShingleSets:
        """Return a single set of the shingles that appear in more than half of the sets."""
        values, counts = np.unique(self.values, return_counts=True)
        majority_values = values[2 * counts > len(self)]
        return ShingleSets(majority_values, np.array([0, len(majority_values)]))

    def overlaps(self, other: ShingleSets) -> np.ndarray:
        """Return the matrix of pairwise intersection sizes between these sets and those in ``other``."""
        shingles = np.unique(other.values, return_counts=True)[0]
        intersection_sizes = np.zeros((len(self), len(other)), np.int64)
        chunk_size = max(1, _MAX_MATRIX_CELLS // (len(self) + len(other)))
        for start in range(0, len(shingles), chunk_size):
            chunk = shingles[start : start + chunk_size]
            intersection_sizes += (
                self._holding(chunk) @ other._holding(chunk).T
            ).astype(np.int64)
        return intersection_sizes

    def _holding(self, shingles: np.ndarray) -> np.ndarray:
        candidate_indices = np.flatnonzero(
            (self.values >= shingles[0]) & (self.values <= shingles[-1])
        )
        columns = np.searchsorted(shingles, self.values[candidate_indices])
        is_match = shingles[columns] == self.values[candidate_indices]
        matrix = np.zeros((len(self), len(shingles)), np.float32)
        matrix[
            np.searchsorted(self.offsets, candidate_indices[is_match], "right") - 1,
            columns[is_match],
        ] = 1
        return matrix


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and each text's offset into it."""
    data, offsets = utf8_bytes(texts)
    data = np.insert(data, offsets, ord(" "))
    data += (data - np.uint8(ord("A")) < 26) * np.uint8(ord("a") - ord("A"))
    is_space = (data == ord(" ")) | (data - np.uint8(ord("\t")) < 5)
    starts, ends = (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T

    # Read words in 8-byte chunks, and hash each chunk with the number of bytes remaining in its word.
    n_chunks = (ends - starts + 7) // 8
    chunk_starts = np.repeat(starts, n_chunks) + 8 * concat_ranges(
        np.zeros_like(starts), n_chunks
    )
    remaining_bytes = (np.repeat(ends, n_chunks) - chunk_starts).view(np.uint64)
    chunks = sliding_uint64(data)[chunk_starts] << (
        64 - 8 * np.minimum(remaining_bytes, 8)
    )
    hashes = np.add.reduceat(
        mix64(mix64(mix64(chunks)) + remaining_bytes), lengths_to_offsets(n_chunks)[:-1]
    )
    return hashes, np.searchsorted(starts, offsets + np.arange(len(offsets)))
