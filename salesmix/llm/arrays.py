"""Executor-side helpers for processing Arrow batches and string columns as NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Sized so that a slice of text and its derived arrays fit in the CPU cache.
SLICE_BYTES = 2**19
_BYTES_PER_ROW = 64

# Lookup tables of word separator bytes. Non-ASCII bytes are never separators.
WHITESPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
NON_LETTERS = np.array([byte < 128 and not chr(byte).isalpha() for byte in range(256)])
NON_ALPHANUMERICS = np.array(
    [byte < 128 and not chr(byte).isalnum() for byte in range(256)]
)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_FIRST = 0xBF58476D1CE4E5B9
_MIX_SECOND = 0x94D049BB133111EB


class Words(NamedTuple):
    """Word spans for a batch of texts. Text i contains words `bounds[i]:bounds[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return SpanHasher(self.data)(self.starts, self.ends)


class SpanHasher:
    """Hashes any span of an unsigned integer array in O(1) using polynomial prefix sums."""

    def __init__(self, values: np.ndarray) -> None:
        self._powers = np.cumprod(np.full(len(values) + 1, _GOLDEN_GAMMA, np.uint64))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._powers[:-1], out=self._sums[1:])
        self._rewind = np.uint64(pow(_GOLDEN_GAMMA, -len(values), 2**64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        aligned = (self._sums[ends] - self._sums[starts]) * self._powers[::-1][starts]
        return mix_hash64(aligned * self._rewind + (ends - starts).astype(np.uint64))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_FIRST)
    values = (values ^ (values >> 27)) * np.uint64(_MIX_SECOND)
    return values ^ (values >> 31)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most `max_bytes` of `text`, or a single oversized row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        for start, stop in chunk_by_size(
            sizes.astype(np.int64) + _BYTES_PER_ROW, max_bytes
        ):
            yield batch.slice(start, stop - start)


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield (start, stop) ranges with a total size of at most `limit`, or one oversized item."""
    bounds, start = lengths_to_bounds(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield start, stop
        start = stop


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per run of rows with equal integer `keys`. Each run must fit in memory."""
    slices, current_key = [], None
    for batch in filter(len, batches):
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        group_starts = (
            np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        )
        for start, stop in pairwise([0, *group_starts.tolist(), len(batch)]):
            key = key_values[start].tolist()
            if slices and key != current_key:
                yield _concat_batches(slices)
                slices = []
            slices.append(batch.slice(start, stop - start))
            current_key = key
    if slices:
        yield _concat_batches(slices)


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a contiguous byte view of `texts` and their offsets. Texts must be non-null."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_words(texts: pa.Array, separators: np.ndarray = WHITESPACE) -> Words:
    """Split texts into words on the bytes flagged in `separators`."""
    data, text_bounds = utf8_bytes(texts)
    in_word = ~separators.take(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, text_bounds))


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode values, returning the codes and the index of one occurrence per code."""
    encoded = pa.array(values).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    positions = np.empty(len(encoded.dictionary), np.intp)
    positions[codes] = np.arange(len(codes))
    return codes, positions


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in the segments delimited by `bounds`."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from `values`, using `bounds` as the offsets."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
