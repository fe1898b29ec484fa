"""Suffix array and longest common prefix (LCP) array construction for one shard's bytes."""

import numpy as np

from aerolag.llm.arrays import sliding_uint64

# Two ranks and a position fit into one 64-bit sort key.
_BITS = 21
_INITIAL_DEPTH = 5
MAX_TEXT_BYTES = 2**_BITS - _INITIAL_DEPTH

_LANE_LENGTH = 32


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order, using Larsson-Sadakane prefix doubling.

    Suffixes with the same first h bytes form a group, ranked by its first index in the array. Sorting each group by
    the rank h bytes ahead doubles h. Singleton groups are already sorted and are skipped in later passes.
    """
    if len(text) > MAX_TEXT_BYTES:
        raise ValueError(f"A shard holds at most {MAX_TEXT_BYTES} bytes")
    unsorted_indices = suffixes = np.arange(len(text))
    suffix_array = np.empty(len(text), np.int64)
    # Positions past the end rank lowest, so a suffix sorts before any longer suffix that starts with it.
    rank = np.concatenate([suffix_array, np.arange(_INITIAL_DEPTH)[::-1]])
    keys = (
        sliding_uint64(text).copy().byteswap() >> np.uint64(64 - 8 * _INITIAL_DEPTH)
    ).view(np.int64)
    depth = _INITIAL_DEPTH
    while len(unsorted_indices):
        keys <<= _BITS
        keys |= suffixes
        keys.sort()
        suffixes = keys & (2**_BITS - 1)
        keys >>= _BITS
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        suffix_array[unsorted_indices] = suffixes
        rank[suffixes] = (
            np.maximum.accumulate(unsorted_indices * is_group_start[:-1])
            + _INITIAL_DEPTH
        )
        tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        unsorted_indices = unsorted_indices[tied]
        suffixes = suffixes[tied]
        keys = rank[suffixes] << _BITS | rank[suffixes + depth]
        depth *= 2
    return suffix_array


def build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in ``suffix_array``, capped at ``limit`` bytes.

    Uses Kasai's algorithm: in text order, the LCP drops by at most one per suffix, so comparison resumes from there.
    The scan is vectorized across fixed-length chunks of the text (lanes) and compares eight bytes at a time.
    """
    size = len(text)
    windows = sliding_uint64(text).copy()
    predecessor = np.empty(size, np.int64)
    permuted_lcp = np.empty(size, np.int64)
    predecessor[suffix_array] = np.append(size, suffix_array)[:-1]
    match_lengths = np.zeros(-(-size // _LANE_LENGTH), np.int64)
    for step in range(_LANE_LENGTH):
        starts = np.arange(step, size, _LANE_LENGTH)
        prev_starts = predecessor[step::_LANE_LENGTH].copy()
        max_lengths = np.minimum(size - np.maximum(starts, prev_starts), limit)
        match_lengths = np.clip(match_lengths[: len(starts)] - 1, 0, max_lengths)
        active = np.flatnonzero(match_lengths < max_lengths)
        while len(active):
            offsets = match_lengths[active]
            diff_bits = (
                windows[starts[active] + offsets]
                ^ windows[prev_starts[active] + offsets]
            )
            match_lengths[active] = offsets + (
                np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
            )
            active = active[(diff_bits == 0) & (offsets + 8 < max_lengths[active])]
        permuted_lcp[step::_LANE_LENGTH] = match_lengths = np.minimum(
            match_lengths, max_lengths
        )
    return permuted_lcp[suffix_array]
