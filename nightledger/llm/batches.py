"""Vectorized NumPy and Arrow helpers for text batches, with the words or lines of all rows flattened into one array."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Words are delimited by ASCII whitespace.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"

# Tasks process about this many bytes of text at a time, which bounds memory use regardless of partition size.
SLICE_BYTES = 1 << 19

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB


def combine(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Combine 64-bit hashes with integers element-wise into new 64-bit hashes. Argument order matters."""
    mixed = left * np.uint64(_GAMMA) + np.asarray(right).astype(np.uint64, copy=False)
    for shift, multiplier in ((30, _FIRST_MULTIPLIER), (27, _SECOND_MULTIPLIER)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + count)` into one array."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def dense_ranks(values: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each value."""
    sort_order = np.argsort(values)
    ranks = np.empty(len(values), np.int64)
    ranks[sort_order] = counts_to_parent_indices(
        np.diff(run_offsets(values[sort_order]))
    )
    return ranks


def duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of duplicates, excluding the first occurrence of each value."""
    sort_order = np.argsort(values)
    is_duplicate = np.ones(len(values), bool)
    is_duplicate[
        np.minimum.reduceat(sort_order, run_offsets(values[sort_order])[:-1])
    ] = False
    return is_duplicate


def window_coverage_mask(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Return a boolean mask of `size` elements marking those covered by any window `[start, start + length)`."""
    coverage_deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        starts + length, minlength=size + 1
    )
    return np.cumsum(coverage_deltas[:size]) > 0


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, or 0 for a null list."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the size in bytes of each string, integer or list of either."""
    if pa.types.is_list(values.type):
        sizes = np.bincount(
            counts_to_parent_indices(list_lengths(values)),
            byte_lengths(values.flatten()),
            len(values),
        )
        return sizes.astype(np.int64)
    if pa.types.is_integer(values.type):
        return np.full(len(values), values.type.byte_width)
    return pc.binary_length(values).fill_null(0).to_numpy()


def concatenated_bytes(values: pa.Array) -> np.ndarray:
    """Concatenate all strings into one byte array."""
    return np.frombuffer(
        b"".join(values.cast(pa.binary()).to_numpy(zero_copy_only=False)), np.uint8
    )


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield consecutive row slices of about `target_size`. Any excess is less than the size of the slice's last row."""
    for start, end in pairwise(
        run_offsets(counts_to_offsets(sizes + 1)[:-1] // target_size).tolist()
    ):
        yield slice(start, end)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every sliding window of `length` hashes by repeatedly combining two windows of about half the length."""
    current_length = 1
    while current_length < length:
        step = min(current_length, length - current_length)
        hashes = combine(hashes[:-step], hashes[step:])
        current_length = current_length + step
    return hashes


@dataclass(frozen=True)
class TextSegments:
    """The flattened words or lines of a batch of texts.

    `values` holds the segments in order, `owners` their text indices, and `counts` the number of segments per text.
    """

    values: pa.StringArray
    owners: np.ndarray
    counts: np.ndarray

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each segment."""
        encoded = self.values.dictionary_encode()
        distinct = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        digests = np.fromiter(
            (xxhash.xxh3_64_intdigest(value, seed) for value in distinct),
            np.uint64,
            len(distinct),
        )
        return digests[encoded.indices.to_numpy()]

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of `length` segments that fits within a single text."""
        return concat_ranges(
            counts_to_offsets(self.counts)[:-1], np.maximum(self.counts - length + 1, 0)
        )

    def total(self, weights: np.ndarray) -> np.ndarray:
        """Sum the per-segment integer `weights` for each text."""
        return np.bincount(self.owners, weights, len(self.counts)).astype(np.int64)


def _flatten_segments(lists: pa.ListArray) -> TextSegments:
    values = lists.flatten()
    has_word = pc.and_not(pc.not_equal(values, ""), pc.ascii_is_space(values))
    text_indices = counts_to_parent_indices(list_lengths(lists))[
        has_word.to_numpy(zero_copy_only=False)
    ]
    return TextSegments(
        values.filter(has_word),
        text_indices,
        np.bincount(text_indices, minlength=len(lists)),
    )


def split_words(texts: pa.StringArray) -> TextSegments:
    """Split texts into words on ASCII whitespace."""
    return _flatten_segments(pc.ascii_split_whitespace(texts))


def split_lines(texts: pa.StringArray) -> TextSegments:
    """Split texts into lines, dropping blank lines."""
    return _flatten_segments(pc.split_pattern(texts, "\n"))
