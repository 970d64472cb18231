"""A Burkhard-Keller tree (BK-tree) over 64-bit fingerprints, with construction and search vectorized by level."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Node 0 is the root. Every other node is linked to its parent by an edge labelled with their Hamming distance.
NODE_DTYPE = np.dtype(
    [("fingerprint", np.uint64), ("parent", np.int32), ("edge", np.uint8)]
)

_NUM_DISTANCES = 65
_QUERY_BATCH_SIZE = 256


def build_tree(fingerprints: np.ndarray) -> np.ndarray:
    """Build a BK-tree from distinct fingerprints and return its node array."""
    tree = np.zeros(len(fingerprints), NODE_DTYPE)
    tree["fingerprint"] = fingerprints
    pending = np.arange(1, len(tree))
    while len(pending):
        parents = tree["parent"][pending]
        edges = np.bitwise_count(fingerprints[pending] ^ fingerprints[parents])
        tree["edge"][pending] = edges
        # The first node for each (parent, edge) pair becomes the child. The rest are inserted into its subtree.
        _, first, inverse = np.unique(
            parents * np.int64(_NUM_DISTANCES) + edges,
            return_index=True,
            return_inverse=True,
        )
        children = pending[first][inverse]
        collided = children != pending
        pending = pending[collided]
        tree["parent"][pending] = children[collided]
    return tree


def search_tree(
    tree: np.ndarray, queries: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of query indices and node indices for all pairs within Hamming distance ``radius``.

    By the triangle inequality, a query at distance d from a node need only follow its edges d - radius to d + radius.
    """
    fingerprints = np.ascontiguousarray(tree["fingerprint"])
    children = np.zeros((len(tree), _NUM_DISTANCES + 2 * radius), np.int32)
    children[tree["parent"][1:], tree["edge"][1:] + radius] = np.arange(1, len(tree))
    child_windows = np.lib.stride_tricks.sliding_window_view(
        children, 2 * radius + 1, axis=1
    )
    for batch_start in range(0, len(queries), _QUERY_BATCH_SIZE):
        query_indices = np.arange(
            batch_start, min(batch_start + _QUERY_BATCH_SIZE, len(queries))
        )
        node_indices = np.zeros(len(query_indices), np.int32)
        while len(query_indices):
            distances = np.bitwise_count(
                queries[query_indices] ^ fingerprints[node_indices]
            )
            is_match = distances <= radius
            yield query_indices[is_match], node_indices[is_match]
            candidates = child_windows[node_indices, distances]
            rows, cols = np.nonzero(candidates)
            query_indices = query_indices[rows]
            node_indices = candidates[rows, cols]
