"""A log-frequency Bloom filter that stores approximate counts of 64-bit keys in a few bits each.

A key with count c is inserted as the events (key, 1) to (key, 1 + floor(log2 c)). Its count is estimated by
probing those events until one is absent. False positives can only cause overestimates. (Talbot and Osborne,
"Smoothed Bloom Filter Language Models: Tera-Scale LMs on the Cheap", 2007.)

The filter is sharded into equal key ranges, with each shard sized for its event count. All bits of an event are
stored in one 64-bit word, so a probe takes one memory access.
"""

from __future__ import annotations

import numpy as np

from annals.llm.arrays import mix64

_BITS_SET_PER_EVENT = 5
_MAX_LEVEL = 63


def assign_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    """Return each key's shard index, using range partitioning to preserve key order."""
    return ((keys >> 32) * shards >> 32).view(np.int64)


def build_shard(
    keys: np.ndarray, counts: np.ndarray, bits_per_event: int
) -> np.ndarray:
    """Build one shard, as an array of 64-bit words, from distinct keys and their counts."""
    levels = np.frexp(counts.astype(np.float64))[1]
    words = np.zeros(levels.sum() * bits_per_event // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        word_indices, masks = _hash_events(keys, level, len(words))
        np.bitwise_or.at(words, word_indices, masks)
        keys = keys[levels > level]
        levels = levels[levels > level]
    return words


def estimate_counts(
    words: np.ndarray,
    shard_starts: np.ndarray,
    shard_sizes: np.ndarray,
    keys: np.ndarray,
) -> np.ndarray:
    """Estimate each key's count as the midpoint of its level's count range, or 0 if the key is not found.

    ``shard_starts`` and ``shard_sizes`` give the offset and length of each key's shard in ``words``.
    """
    counts = np.zeros(len(keys))
    active = np.arange(len(keys))
    shard_sizes = shard_sizes.astype(np.uint64)
    for level in range(1, _MAX_LEVEL + 1):
        word_indices, masks = _hash_events(keys[active], level, shard_sizes[active])
        active = active[words[shard_starts[active] + word_indices] & masks == masks]
        if not len(active):
            break
        counts[active] = (2 ** (level - 1) + 2**level - 1) / 2
    return counts


def _hash_events(
    keys: np.ndarray, level: int, shard_sizes: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each event's word index within its shard and its bitmask for that word."""
    hashes = mix64(keys + level)
    masks = np.zeros(len(keys), np.uint64)
    for bit in range(_BITS_SET_PER_EVENT):
        masks |= np.uint64(1) << (hashes >> 6 * bit & 63)
    return ((hashes >> 32) * shard_sizes >> 32).view(np.int64), masks
