"""NumPy helpers for hashing, segmented flat arrays and Arrow conversion."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 finaliser.
MIX_FIRST = 0xBF58476D1CE4E5B9
MIX_SECOND = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers to unsigned 64-bit hashes with the bijective SplitMix64 finaliser."""
    hashes = values.astype(np.uint64)
    hashes ^= hashes >> 30
    hashes *= MIX_FIRST
    hashes ^= hashes >> 27
    hashes *= MIX_SECOND
    hashes ^= hashes >> 31
    return hashes


def spread(n_buckets: int | np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Hash each row of ``keys`` to a bucket in ``[0, n_buckets)``."""
    hashes = mix64(keys[0])
    for key in keys[1:]:
        hashes = mix64(hashes + key.astype(np.uint64))
    return (hashes >> 1).view(np.int64) % n_buckets


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + size - 1``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the array length."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def sorted_distinct(values: np.ndarray, cuts: Sequence[int] = ()) -> np.ndarray:
    """Return the sorted distinct values, several times faster than ``np.unique`` on large integer arrays.

    ``cuts`` are ascending offsets at which the values are already range-partitioned, so each slice is sorted separately.
    """
    sorted_values = values.copy()
    for start, end in pairwise([0, *cuts, len(values)]):
        sorted_values[start:end].sort()
    return sorted_values[run_offsets(sorted_values)[:-1]]


def min_by_group(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return the minimum value of each element's group. Group ids are zero-based."""
    group_mins = np.full(
        group_ids.max(initial=-1) + 1, np.iinfo(values.dtype).max, values.dtype
    )
    np.minimum.at(group_mins, group_ids, values)
    return group_mins[group_ids]


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return an array whose element ``i`` is the eight bytes at offset ``i``, read as a little-endian integer."""
    return np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


def keep_first_bytes(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Left-shift each uint64 to discard all but its first ``counts`` bytes. Counts must be at least 1."""
    return values << (64 - 8 * np.minimum(counts, 8)).astype(np.uint64)


def columns_to_numpy(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named columns to NumPy arrays."""
    return [table[name].to_numpy(zero_copy_only=False) for name in names]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and segment offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list sizes of an Arrow list array. Null lists are treated as empty."""
    sizes = lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(zero_copy_only=False), sizes


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets without copying the data."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
