"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2005), to a fixed depth.

Suffixes are first bucketed by their leading q bytes, and each has a pointer to its bucket's position in the suffix
array. A bucket is refined by sorting its suffixes on the pointers found at a later offset. The updated pointers are the
sort keys of the next refinement, so the offset can double each round. Singleton buckets need no further refinement.
"""

import numpy as np

from halfstar.llm.arrays import changes
from halfstar.llm.hashing import uint64_windows


def find_shared_prefix_buckets(
    data: np.ndarray, offsets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes that share their first ``depth`` bytes with another, in sorted order, and their buckets.

    ``data`` holds concatenated texts delimited by ``offsets``. A suffix does not extend past the end of its text.
    """
    n_bits = len(data).bit_length()
    suffix_lengths = (
        np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    ).astype(np.int32)
    pointers = np.zeros(len(data), np.int32)

    sorted_depth = min(depth, (63 - n_bits) // 8)
    q_grams = (uint64_windows(data, ">") >> (64 - 8 * sorted_depth)).view(np.int64)
    suffixes = np.flatnonzero(suffix_lengths >= sorted_depth)
    suffixes, keys = _sort_by_key(suffixes, q_grams[suffixes], 8 * sorted_depth, n_bits)
    is_run_start = changes(keys)
    buckets = _find_run_starts(is_run_start)
    while True:
        pointers[suffixes] = buckets
        step = min(sorted_depth, depth - sorted_depth)
        is_active = ~(is_run_start & np.roll(is_run_start, -1)) & (
            suffix_lengths[suffixes] >= sorted_depth + step
        )
        suffixes = suffixes[is_active]
        buckets = buckets[is_active]
        if not step:
            return suffixes, buckets
        suffixes, keys = _sort_by_key(
            suffixes, buckets << n_bits | pointers[suffixes + step], 2 * n_bits, n_bits
        )
        is_run_start = changes(keys)
        buckets += _find_run_starts(is_run_start) - _find_run_starts(changes(buckets))
        sorted_depth += step


def _sort_by_key(
    suffixes: np.ndarray, keys: np.ndarray, key_bits: int, suffix_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes by key, packing both into one integer when they fit to avoid a much slower argsort."""
    if key_bits + suffix_bits > 63:
        order = np.argsort(keys)
        return suffixes[order], keys[order]
    packed = keys << suffix_bits | suffixes
    packed.sort()
    return packed & (2**suffix_bits - 1), packed >> suffix_bits


def _find_run_starts(is_run_start: np.ndarray) -> np.ndarray:
    """Return, for each position, the start index of the run that contains it."""
    return np.maximum.accumulate(np.arange(len(is_run_start)) * is_run_start)
