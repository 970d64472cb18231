"""Build suffix and longest common prefix (LCP) arrays for a text shard, and merge sorted runs across shards."""

from __future__ import annotations

from collections import deque
from itertools import pairwise

import numpy as np

_KEY_BITS = 63
_LANE_POSITIONS = 128


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of the suffixes of a non-empty byte array, in lexicographic order.

    Uses prefix doubling (Larsson and Sadakane, "Faster Suffix Sorting", 2007): suffixes are grouped by their first
    few bytes, and each pass sorts only the groups still tied, by the rank of the suffix ``depth`` bytes ahead.
    """
    size = len(text)
    index_bits = size.bit_length()
    keys, depth = _pack_prefix_keys(text, _KEY_BITS - index_bits)
    order = np.empty(size, np.int32)
    # A group's rank is the 1-based index of its first slot. The empty suffix at the end has rank 0 and sorts first.
    ranks = np.zeros(size + 1, np.int32)
    slots = suffixes = np.arange(size, dtype=np.int32)
    while len(slots):
        keys, suffixes = _sort_by_key(keys, suffixes, index_bits)
        order[slots] = suffixes
        is_group_start = np.ones(len(slots) + 1, bool)
        is_group_start[1:-1] = keys[1:] != keys[:-1]
        group_ranks = np.maximum.accumulate(slots * is_group_start[:-1]) + 1
        ranks[suffixes] = group_ranks
        tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = (
            group_ranks[tied].astype(np.int64) << index_bits | ranks[depth:][suffixes]
        )
        depth *= 2
    return order


def build_lcp_array(text: np.ndarray, order: np.ndarray, max_length: int) -> np.ndarray:
    """Return the LCP length of each suffix array entry and its predecessor, capped at ``max_length`` bytes.

    Kasai et al., "Linear-Time Longest-Common-Prefix Computation in Suffix Arrays", 2001: a suffix's LCP is at most
    one byte shorter than that of the previous text position, so the comparison resumes from there. The scan is
    vectorised over many segments of the text and compares eight bytes per step.
    """
    size = len(text)
    words = uint64_windows(text)
    predecessors = np.full(size, size, np.int32)
    predecessors[order[1:]] = order[:-1]
    lcp = np.empty(size, np.int32)
    positions = np.arange(0, size, _LANE_POSITIONS)
    lane_ends = np.minimum(positions + _LANE_POSITIONS, size)
    match_lengths = np.zeros(len(positions), np.int64)
    while len(positions):
        predecessor_positions = predecessors[positions]
        length_limits = np.minimum(
            size - np.maximum(positions, predecessor_positions), max_length
        )
        diff_bits = (
            words[positions + match_lengths]
            ^ words[predecessor_positions + match_lengths]
        )
        match_lengths = np.minimum(
            match_lengths + (np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3),
            length_limits,
        )
        lcp[positions] = match_lengths
        is_done = (diff_bits != 0) | (match_lengths == length_limits)
        positions = positions + is_done
        match_lengths = np.maximum(match_lengths - is_done, 0)
        if not (is_active := positions < lane_ends).all():
            positions = positions[is_active]
            lane_ends = lane_ends[is_active]
            match_lengths = match_lengths[is_active]
    return lcp[order]


def find_cross_run_duplicates(
    strings: np.ndarray, run_offsets: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the strings that occur in more than one run.

    Each run must be non-empty, sorted and deduplicated. Runs are merged pairwise using binary search.
    """
    is_duplicate = np.zeros(len(strings), bool)
    runs = deque(np.arange(start, end) for start, end in pairwise(run_offsets))
    while len(runs) > 1:
        left, right = runs.popleft(), runs.popleft()
        right_strings = strings[right]
        insertion_points = np.searchsorted(strings[left], right_strings)
        candidates = left[np.minimum(insertion_points, len(left) - 1)]
        is_match = strings[candidates] == right_strings
        is_duplicate[candidates[is_match]] = is_duplicate[right[is_match]] = True
        runs.append(np.insert(left, insertion_points[~is_match], right[~is_match]))
    return is_duplicate


def uint64_windows(text: np.ndarray) -> np.ndarray:
    """Return the zero-padded 8-byte window at each position, including ``len(text)``, as a little-endian uint64."""
    return np.ndarray(
        len(text) + 1,
        "<u8",
        np.concatenate((text, np.zeros(8, np.uint8))),
        strides=(1,),
    )


def _pack_prefix_keys(text: np.ndarray, key_bits: int) -> tuple[np.ndarray, int]:
    """Pack as many leading bytes of each suffix as fit in ``key_bits``, encoding only the byte values that occur."""
    codes = np.cumsum(np.bincount(text, minlength=256) > 0)
    symbol_bits = int(codes[-1]).bit_length()
    depth = key_bits // symbol_bits
    symbols = np.concatenate((codes[text], np.zeros(depth, np.int64)))
    keys = np.zeros(len(text), np.int64)
    for offset in range(depth):
        keys <<= symbol_bits
        keys |= symbols[offset : offset + len(text)]
    return keys, depth


def _sort_by_key(
    keys: np.ndarray, suffixes: np.ndarray, index_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by ``keys``. Packing each pair into one integer, when it fits, is several times faster."""
    if int(keys.max()).bit_length() + index_bits > _KEY_BITS:
        order = np.argsort(keys, kind="stable")
        return keys[order], suffixes[order]
    packed = keys << index_bits | suffixes
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)
