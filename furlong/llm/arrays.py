"""NumPy helpers for ragged arrays, stored as flat values plus ``offsets``."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash 64-bit integers with SplitMix64. Each seed defines a different bijection."""
    mixed = values.view(np.uint64) + np.uint64(
        (seed + 1) * int(HASH_MULTIPLIER) % 2**64
    )
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def stable_argsort(*columns: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort rows by the given non-negative integer columns.

    A value sort is much faster than an argsort, so keys and row indices are packed into a single
    int64 when they fit.
    """
    packed = np.arange(len(columns[0]))
    bits = len(columns[0]).bit_length()
    mask = (1 << bits) - 1
    for column in reversed(columns):
        packed |= column.astype(np.int64, copy=False) << bits
        bits += int(column.max(initial=0)).bit_length()
    return np.sort(packed) & mask if bits < 64 else np.lexsort(columns[::-1])


def run_start_indices(is_run_start: np.ndarray) -> np.ndarray:
    """Return the start index of the run that each row belongs to."""
    return np.maximum.accumulate(np.arange(len(is_run_start)) * is_run_start)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list along the first axis. Empty lists sum to 0."""
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], axis=0)
    return totals


def distinct_per_list(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each list in ascending order and deduplicate it, returning values and offsets."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        values[start:end].sort()
    is_first = changes(values)
    is_first[offsets[offsets < len(values)]] = True
    distinct_indices = np.flatnonzero(is_first)
    return values[distinct_indices], np.searchsorted(distinct_indices, offsets)


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the polynomial hash of the window starting at each position, zero-padding the end."""
    size = len(values)
    block = np.zeros(size + width, np.uint64)
    block[:size] = values
    hashes = np.zeros(size, np.uint64)
    covered = 0
    span = 1
    while True:
        shift = np.uint64(pow(int(HASH_MULTIPLIER), span, 2**64))
        if width & span:
            hashes *= shift
            hashes += block[covered : covered + size]
            covered += span
        if covered == width:
            hashes *= HASH_MULTIPLIER
            return hashes
        block, next_block = block[:-span] * shift, block[span:]
        block += next_block
        span *= 2


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of the window starting at each position, truncating it at the end."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.empty_like(values)
        minima[-step:] = values[-step:]
        np.minimum(values[:-step], values[step:], out=minima[:-step])
        values, covered = minima, covered + step
    return values


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals, returning sorted starts and ends."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = starts[1:] > max_ends[:-1]
    return starts[is_run_start], max_ends[np.roll(is_run_start, -1)]


def to_struct_array(**columns: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array with one field per keyword argument."""
    return pa.StructArray.from_arrays(list(columns.values()), names=list(columns))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flat(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten an Arrow list array into values and offsets, treating null lists as empty."""
    return column.flatten(), lengths_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    )


def numbers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array to a NumPy array; nulls become NaN."""
    return column.to_numpy(zero_copy_only=False)
