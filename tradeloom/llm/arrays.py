"""NumPy helpers for ragged arrays (many short, contiguous segments) and 64-bit hashing.

For n segments, `offsets` has n + 1 entries: segment i is `values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def masked_offsets(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the segment offsets after filtering the values by `mask`."""
    return np.searchsorted(np.flatnonzero(mask), offsets)


def segment_counts(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the values selected by `mask` in each segment."""
    return np.diff(masked_offsets(mask, offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def batch_slices(sizes: np.ndarray, capacity: int) -> Iterator[slice]:
    """Slice consecutive items into batches that exceed `capacity` by at most their last item."""
    batch_ids = lengths_to_offsets(sizes)[:-1] // capacity
    boundaries = [*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(sizes)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def rows_as_lists(matrix: np.ndarray) -> pa.Array:
    return as_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def from_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten numeric lists into values and offsets. Null lists become empty segments."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment's bytes into one binary value."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(strings: pa.Array, dtype: str = "u1") -> tuple[np.ndarray, np.ndarray]:
    """Unpack a string or binary array into values and offsets. Nulls become empty segments."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    values = np.frombuffer(data[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def as_struct(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which each bit affects all others."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def chain_hash(hashes: np.ndarray | int, next_values: np.ndarray) -> np.ndarray:
    """Update each sequence hash with one more integer. The empty sequence has hash 0."""
    prefix_hashes = np.atleast_1d(hashes).astype(np.uint64)
    return mix64(
        (prefix_hashes + 1) * _GOLDEN_GAMMA + next_values.astype(np.uint64)
    ).view(np.int64)


def hash_tuples(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute one hash per row across the given integer columns."""
    hashes = 0
    for column in columns:
        hashes = chain_hash(hashes, column)
    return hashes


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each slice of a byte array, reading it in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)

    def hash_chunks(
        offsets: np.ndarray | int, chunk_starts: np.ndarray, remaining: np.ndarray
    ) -> np.ndarray:
        excess_bits = 8 * np.maximum(8 - remaining, 0)
        return chain_hash(
            offsets, uint64_view[chunk_starts] << excess_bits.view(np.uint64)
        )

    # Most words fit in one chunk, so only enumerate the extra chunks of longer words.
    lengths = ends - starts
    sums = hash_chunks(0, starts, lengths)
    sums[lengths == 0] = 0
    long_slices = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_slices] - 1) // 8
    slice_ids = np.repeat(long_slices, extra_chunks)
    offsets = 8 * concat_ranges(1, extra_chunks)
    extra_hashes = hash_chunks(
        offsets, starts[slice_ids] + offsets, lengths[slice_ids] - offsets
    )
    np.add.at(sums, slice_ids, extra_hashes)
    return chain_hash(lengths, sums)
