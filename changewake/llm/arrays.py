"""Numpy views of the Arrow batches that tasks receive: bytes, words and word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 1 << 20
_SLICE_ROWS = 4096
# The constants of the public SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class RaggedArray:
    """Rows of unequal length: row `i` is `values[offsets[i] : offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        return cls(values, np.r_[0, np.cumsum(sizes, dtype=np.int64)])

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
        values = pc.list_flatten(lists).to_numpy()
        return cls.from_sizes(values, pc.list_value_length(lists).to_numpy())

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def row_sums(self, amounts: np.ndarray, dtype=np.float64) -> np.ndarray:
        """Per row, the sum of `amounts`, which has an entry for each value."""
        sums = np.zeros((len(self), *amounts.shape[1:]), dtype)
        filled = self.sizes > 0
        sums[filled] = np.add.reduceat(amounts, self.offsets[:-1][filled], dtype=dtype)
        return sums

    def take(self, rows: np.ndarray) -> RaggedArray:
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        return RaggedArray.from_sizes(
            self.values[concat_ranges(self.offsets[rows], sizes)], sizes
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs `start, start + 1, ...` of the given sizes, one after the other."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One or more lists of equal length as the rows of a matrix."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    return RaggedArray(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_arrow()


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Cut a batch into runs of about a megabyte, which bounds working memory. No text is cut."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        stop = min(
            int(np.searchsorted(ends, ends[start] + _SLICE_BYTES)), start + _SLICE_ROWS
        )
        yield slice(start, stop)
        start = stop


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about a megabyte in their column `text`."""
    for batch in batches:
        for rows in text_slices(batch["text"]):
            yield batch[rows]


def encode_utf8(texts: pa.Array) -> RaggedArray:
    """The UTF-8 bytes of each text, followed by a line feed. Null counts as empty."""
    ended = pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", "\n")
    sizes = pc.binary_length(ended).to_numpy()
    return RaggedArray.from_sizes(
        np.frombuffer(ended.buffers()[2], np.uint8, sizes.sum()), sizes
    )


def hash_words(texts: pa.Array) -> RaggedArray:
    """A 64-bit hash for each word. Words lie between ASCII white space; A-Z is lower-cased."""
    text = encode_utf8(pc.ascii_lower(texts))
    is_space = (text.values == 0x20) | ((text.values >= 0x09) & (text.values <= 0x0D))
    edges = np.flatnonzero(np.diff(is_space, prepend=True))
    starts = edges[::2]
    lengths = edges[1::2] - edges[::2]

    # A word is read in lanes of eight bytes, each hashed with its distance from the word's end.
    padded = np.r_[text.values, np.zeros(8, np.uint8)]
    eight_bytes_at = np.ndarray(len(text.values), "<u8", padded, strides=(1,))
    counts = (lengths + 7) >> 3
    passed = concat_ranges(np.zeros_like(counts), counts) << 3
    left = np.repeat(lengths, counts) - passed
    beyond_end = (np.maximum(8 - left, 0) << 3).view(np.uint64)
    lanes = eight_bytes_at[np.repeat(starts, counts) + passed] << beyond_end
    hashes = np.add.reduceat(
        mix64(mix64(lanes) + left.view(np.uint64)), np.cumsum(counts) - counts
    )
    return RaggedArray(hashes, np.searchsorted(starts, text.offsets))


def build_shingle_sets(words: RaggedArray, width: int) -> RaggedArray:
    """Per text, the sorted distinct hashes of its runs of `width` words.

    A text with fewer words has one shingle, its whole sequence. One without words has none.
    """
    starts = words.offsets[:-1] + width * np.arange(len(words))
    spaced = np.zeros(len(words.values) + width * (len(words) + 1), np.uint64)
    spaced[concat_ranges(starts, words.sizes)] = words.values
    runs = np.zeros(len(spaced) - width, np.uint64)
    for place in range(width):
        runs = runs * GOLDEN_GAMMA + spaced[place : place + len(runs)]

    counts = np.maximum(words.sizes - width + 1, words.sizes > 0)
    shingles = RaggedArray.from_sizes(
        mix64(runs[concat_ranges(starts, counts)]).view(np.int64), counts
    )
    for row in shingles:
        row.sort()
    is_new = np.ones(len(shingles.values), bool)
    is_new[1:] = shingles.values[1:] != shingles.values[:-1]
    is_new[shingles.offsets[:-1][counts > 0]] = True
    return RaggedArray.from_sizes(
        shingles.values[is_new], shingles.row_sums(is_new, np.int64)
    )
