"""NumPy helpers for ragged arrays, stored as variable-length segments of one flat array."""

from collections.abc import Iterator

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers to well-mixed uint64 values with the bijective SplitMix64 finalizer."""
    values = values.view(np.uint64)
    values = values ^ (values >> 30)
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for all segments."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, sizes: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to zero."""
    non_empty = sizes > 0
    non_empty_sums = np.add.reduceat(
        values, sizes_to_offsets(sizes)[:-1][non_empty], dtype=dtype
    )
    if non_empty.all():
        return non_empty_sums
    sums = np.zeros((len(sizes), *values.shape[1:]), non_empty_sums.dtype)
    sums[non_empty] = non_empty_sums
    return sums


def split_spans(
    starts: np.ndarray, sizes: np.ndarray, max_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split spans into chunks of at most ``max_size`` elements.

    Returns:
        The chunk starts, the chunk sizes, and the number of chunks per span.
    """
    counts = -(-sizes // max_size)
    chunk_offsets = concat_ranges(0, counts) * max_size
    chunk_sizes = np.minimum(np.repeat(sizes, counts) - chunk_offsets, max_size)
    return np.repeat(starts, counts) + chunk_offsets, chunk_sizes, counts


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def run_lengths(values: np.ndarray) -> np.ndarray:
    """Return the length of each run of equal values."""
    return np.diff(np.flatnonzero(run_start_mask(values)), append=len(values))


def find_sorted(sorted_values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Binary-search an ascending array and return each key's index, or -1 if not found."""
    if not len(sorted_values):
        return np.full(len(keys), -1)
    positions = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return np.where(sorted_values[positions] == keys, positions, -1)


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield slices whose total size is at most ``budget``; an oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop
