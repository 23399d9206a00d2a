"""Index arithmetic for ragged arrays: variable-length segments concatenated in one NumPy array."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment id and its index within that segment."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(
        values[: offsets[-1]], offsets[non_empty], dtype=sums.dtype
    )
    return sums


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous in any column."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def find_duplicates(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of duplicate 64-bit hashes and of their first occurrences.

    Each index is packed into the low bits of its hash and sorted, which is faster than a hash table.
    """
    mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    keys = hashes.view(np.uint64) & ~mask
    keys |= np.arange(len(keys), dtype=np.uint64)
    keys.sort()
    matches = np.flatnonzero(keys[1:] ^ keys[:-1] <= mask)
    starts = np.maximum.accumulate(matches * (np.diff(matches, prepend=-2) > 1))
    dups, first = (
        (packed & mask).view(np.int64) for packed in (keys[1:][matches], keys[starts])
    )
    # Resolve collisions: hashes that differ only in their low bits were matched as duplicates.
    collisions = np.flatnonzero(hashes[dups] != hashes[first])
    if not len(collisions):
        return dups, first
    _, indices, codes = np.unique(
        hashes[dups[collisions]], return_index=True, return_inverse=True
    )
    first[collisions] = dups[collisions[indices[codes]]]
    return dups[dups != first], first[dups != first]


def factorize(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return 0-based codes for 64-bit hashes in first-seen order, and each code's first index."""
    dups, first = find_duplicates(hashes)
    unique_indices = np.flatnonzero(complement_mask(dups, len(hashes)))
    codes = np.empty(len(hashes), np.int64)
    codes[unique_indices] = np.arange(len(unique_indices))
    codes[dups] = codes[first]
    return codes, unique_indices


def complement_mask(indices: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is True everywhere except at ``indices``."""
    mask = np.ones(size, bool)
    mask[indices] = False
    return mask


def range_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is True inside any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def to_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each segment as one binary value to avoid per-element processing in Spark."""
    offset_buffer = pa.py_buffer((offsets * values.itemsize).astype(np.int32))
    data_buffer = pa.py_buffer(values.tobytes())
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, data_buffer]
    )


def from_blobs(
    blobs: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the output of ``to_blobs`` into values and offsets."""
    if isinstance(blobs, pa.ChunkedArray):
        blobs = blobs.combine_chunks()
    if not len(blobs):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    blobs = blobs.cast(pa.large_binary())
    _, offset_buffer, data_buffer = blobs.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, blobs.offset + len(blobs) + 1)[
        blobs.offset :
    ]
    values = np.frombuffer(
        memoryview(data_buffer).toreadonly()[offsets[0] : offsets[-1]], dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


@dataclass(frozen=True)
class Lockstep:
    """A time-major ordering for vectorizing a recurrence across many segments.

    The first elements of all segments come first, then the second elements, and so on. Segments are
    sorted longest first, so those active at each step are a prefix of those at the previous step.

    Attributes:
        order: The original element indices, in time-major order.
        steps: The slice of ``order`` for each step.
    """

    order: np.ndarray
    steps: list[slice]

    @classmethod
    def of(cls, offsets: np.ndarray, backward: bool = False) -> "Lockstep":
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        step_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        step, rank = segment_indices(step_sizes)
        if backward:
            order = offsets[longest_first + 1][rank] - 1 - step
        else:
            order = offsets[longest_first][rank] + step
        return cls(
            order,
            [
                slice(*bounds)
                for bounds in pairwise(lengths_to_offsets(step_sizes).tolist())
            ],
        )
