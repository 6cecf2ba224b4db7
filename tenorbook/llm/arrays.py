"""NumPy helpers for ragged arrays and 64-bit hashing."""

import numpy as np

# The constants of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values with the bijective SplitMix64 mixing function."""
    hashes = values.astype(np.uint64)
    hashes += _GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= multiplier
    hashes ^= hashes >> np.uint64(31)
    return hashes


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` unsigned values. The result is indexed by window start."""
    num_windows = max(len(values) - width + 1, 0)
    sums = np.zeros(num_windows, np.uint64)
    for offset, multiplier in enumerate(mix64(np.arange(width)) | np.uint64(1)):
        sums += values[offset : offset + num_windows] * multiplier
    return mix64(sums)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets (an exclusive prefix sum)."""
    return np.cumsum(counts) - counts


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    return np.repeat(starts - counts_to_offsets(counts), counts) + np.arange(
        counts.sum()
    )


def counts_to_run_ids(counts: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_run_start)


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal keys."""
    starts = find_run_starts(*keys)
    return starts, np.diff(starts, append=len(keys[0]))


def lookup_sorted(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in a sorted lookup table, or `len(table)` if it is missing."""
    if not len(table):
        return np.zeros(len(values), np.int64)
    positions = np.searchsorted(table, values)
    return np.where(table.take(positions, mode="clip") == values, positions, len(table))


def sort_within_runs(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return a copy of `values` with each run sorted. `counts` gives the run lengths."""
    values = values.copy()
    for start, count in zip(counts_to_offsets(counts).tolist(), counts.tolist()):
        values[start : start + count].sort()
    return values


def unique_within_runs(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each run. Return the remaining values and the new run lengths."""
    values = sort_within_runs(values, counts)
    run_ids = counts_to_run_ids(counts)
    unique_indices = find_run_starts(values, run_ids)
    return values[unique_indices], np.bincount(
        run_ids[unique_indices], minlength=len(counts)
    )
