"""Near-duplicate detection for embeddings, using collision-counting locality-sensitive hashing (LSH).

Unit vectors are projected onto many random directions and sorted along each. A vector *collides* with a query in
a projection if it lies in a window centred on the query. Similar vectors collide in nearly every projection and
others in few, so cosine similarity is computed only for pairs with enough collisions. (Huang et al., "Query-Aware
Locality-Sensitive Hashing for Approximate Nearest Neighbor Search", 2015.)

Collision counting is quadratic in the number of vectors compared. A large label is therefore first partitioned
into cells by random hyperplanes, in several independent hash tables, and oversized cells are tiled. Tasks emit
neighbour counts and a spanning forest, never the pairs themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annals.llm.arrays import (
    lengths_to_offsets,
    list_offsets,
    to_list_array,
    concat_ranges,
    union_sets,
    combine_chunks,
)
from annals.llm.frames import (
    batched_arrow_udf,
    split_groups,
    replicate_to_tiles,
    with_struct_fields,
)
from annals.operators.identity import connected_components
from annals.operators.lookups import SizedLookup, lookup_join
from annals.storage.scratch import scratch_table

# Window half-width, in standard deviations of the projected difference of a pair at the similarity threshold.
_WINDOW_DEVIATIONS = 2.0
_QUERY_BATCH_SIZE = 128


@dataclass(frozen=True)
class SearchConfig:
    """LSH parameters for finding pairs with a cosine similarity of at least ``threshold``.

    A pair at the threshold is found with probability ``recall``, and closer pairs with higher probability. More
    ``projections`` leave fewer false positives to verify. Each task compares about ``cell_size`` x ``cell_size`` pairs.
    """

    threshold: float = 0.93
    recall: float = 0.9999
    projections: int = 48
    cell_size: int = 2048
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold < 1
            and 0 < self.recall < 1
            and 0 < self.projections < 256
        ):
            raise ValueError(
                "threshold and recall lie between 0 and 1, and there are 1 to 255 projections"
            )

    @property
    def half_window(self) -> float:
        return _WINDOW_DEVIATIONS * math.sqrt(2 - 2 * self.threshold)

    @property
    def min_collisions(self) -> int:
        """The highest collision cutoff that misses a pair at the threshold with probability <= ``(1 - recall) / 2``."""
        p = math.erf(_WINDOW_DEVIATIONS / math.sqrt(2))
        n = self.projections
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(
            miss_prob <= (1 - self.recall) / 2 for miss_prob in accumulate(binomial_pmf)
        )

    def cuts(self, num_vectors: int) -> tuple[int, int]:
        """Return the number of hash tables and hyperplanes per table, or ``(1, 0)`` if partitioning saves no work.

        Uses the half of the false-negative budget that :attr:`min_collisions` leaves.
        """
        num_planes = math.ceil(math.log2(max(2, num_vectors / self.cell_size)))
        same_cell_prob = (1 - math.acos(self.threshold) / math.pi) ** num_planes
        num_tables = math.ceil(
            math.log((1 - self.recall) / 2) / math.log1p(-same_cell_prob)
        )
        saves_work = num_vectors > self.cell_size and num_tables < 2**num_planes
        return (num_tables, num_planes) if saves_work else (1, 0)

    def cells(
        self, vectors: np.ndarray, num_tables: int, num_planes: int
    ) -> np.ndarray:
        """Return each vector's cell ID (its packed hyperplane sign bits) in the first ``num_tables`` hash tables."""
        sign_bits = self.project(vectors, num_tables * num_planes, purpose=0) > 0
        return sign_bits.reshape(len(vectors), num_tables, num_planes) @ (
            1 << np.arange(num_planes)
        )

    def project(
        self, vectors: np.ndarray, num_projections: int, purpose: int
    ) -> np.ndarray:
        """Project vectors onto the first ``num_projections`` random directions, which are the same in every task."""
        return (
            vectors
            @ np.random.default_rng([self.seed, purpose])
            .standard_normal((num_projections, vectors.shape[1]))
            .T
        )


def group_similar_vectors(
    embeddings: DataFrame, search: SearchConfig | None = None
) -> DataFrame:
    """Cluster near-duplicate vectors, given rows of ``vec_id``, ``embedding`` and ``label``.

    Vectors with the same label and dimension are linked if their cosine similarity, in double precision, reaches
    the threshold. No pair below it is ever linked. For each input row, returns ``vec_id``, ``n_links`` (the number
    of other rows linked directly), ``component_id`` (the minimum ``vec_id`` in its connected component) and
    ``kept`` (whether the row has that minimum ID).

    A row is kept with no links if its ``vec_id`` or label is null, or its vector is null, empty, zero, or contains
    a null or non-finite value. Identical vectors, including duplicate rows, are searched once and all link to each
    other. Rows that share a ``vec_id`` share a component. Other columns are ignored. Empty input gives empty output.
    """
    search = search or SearchConfig()
    group_key = F.to_json(F.struct("label", F.size("embedding").alias("dimensions")))
    digest = F.struct(
        *[
            F.xxhash64(F.lit(half), group_key, "embedding").alias(half)
            for half in ("high", "low")
        ]
    )
    keyed_df = embeddings.select(
        "vec_id",
        "embedding",
        group_key.alias("group"),
        F.when(_is_valid_embedding(), digest).alias("digest"),
    )
    distinct_df = scratch_table(
        keyed_df.dropna(subset="digest")
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("copies"),
            F.first("group").alias("group"),
            F.first("embedding").alias("embedding"),
        )
    )
    matches_df = scratch_table(_search_tiles(distinct_df, search))
    neighbour_counts_df = matches_df.groupBy("digest").agg(
        F.sum("neighbours").alias("neighbours")
    )
    results_df = (
        distinct_df.join(neighbour_counts_df, "digest", "left")
        .join(connected_components(matches_df.select("node", "root")), "node", "left")
        .selectExpr(
            "digest",
            "copies - 1 + coalesce(neighbours, 0) AS n_links",
            "coalesce(root, node) AS root",
        )
    )
    return (
        lookup_join(keyed_df.select("vec_id", "digest"), results_df, ["digest"])
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(root, vec_id) AS component_id",
        )
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def _is_valid_embedding() -> Column:
    # Spark orders NaN above infinity, so checking the minimum and maximum catches every non-finite value.
    max_abs = F.greatest(
        F.abs(F.array_min("embedding")), F.abs(F.array_max("embedding"))
    )
    has_no_nulls = F.isnotnull(F.array_contains("embedding", math.inf))
    return (
        F.isnotnull("vec_id")
        & F.isnotnull("label")
        & has_no_nulls
        & (max_abs > 0)
        & (max_abs < math.inf)
    )


def _search_tiles(distinct_df: DataFrame, search: SearchConfig) -> DataFrame:
    """Return each linked vector's neighbour count and component root (minimum node) within each tile."""
    group_sizes = SizedLookup.of(
        distinct_df.groupBy("group").agg(F.count("*").alias("size")), ["group"]
    )
    cells_udf = batched_arrow_udf(partial(_cells, search=search), "cells array<long>")
    cells_df = scratch_table(
        with_struct_fields(
            group_sizes.join(distinct_df), cells_udf("embedding", "size")
        )
    )
    exploded_df = cells_df.select("*", F.posexplode("cells").alias("cut", "cell")).drop(
        "cells"
    )
    tiles_df = replicate_to_tiles(
        split_groups(exploded_df, ["group", "cut", "cell"], "digest", search.cell_size)
    )
    schema = tiles_df.select(
        "digest",
        "node",
        F.col("node").alias("root"),
        F.col("copies").alias("neighbours"),
    ).schema
    return tiles_df.groupBy("group", "cut", "cell", "low", "high").applyInArrow(
        lambda tile: _link_tile_vectors(tile, search), schema
    )


def _cells(
    embeddings: pa.Array, group_sizes: pa.Array, search: SearchConfig
) -> list[pa.Array]:
    """Return each vector's cell ID in every hash table for its label."""
    shapes, shape_indices = np.unique(
        np.c_[np.diff(list_offsets(embeddings)), group_sizes],
        axis=0,
        return_inverse=True,
    )
    plans = np.array([(dimensions, *search.cuts(size)) for dimensions, size in shapes])[
        shape_indices
    ]
    offsets = lengths_to_offsets(plans[:, 1])
    cells = np.zeros(offsets[-1], np.int64)
    for dimensions, num_tables, num_planes in np.unique(plans[plans[:, 2] > 0], axis=0):
        rows = np.flatnonzero(
            (plans == (dimensions, num_tables, num_planes)).all(axis=1)
        )
        cells[concat_ranges(offsets[rows], plans[rows, 1])] = search.cells(
            _to_scaled_matrix(embeddings.take(rows)), num_tables, num_planes
        ).flat
    return [to_list_array(cells, offsets)]


def _link_tile_vectors(tile: pa.Table, search: SearchConfig) -> pa.Table:
    tile = tile.sort_by("node")
    vectors = _to_scaled_matrix(combine_chunks(tile["embedding"]))
    norms = np.linalg.norm(vectors, axis=1)
    earlier_cells = search.cells(
        vectors, tile["cut"][0].as_py(), search.cuts(tile["size"][0].as_py())[1]
    ).T
    pieces = tile["piece"].to_numpy()
    copies = tile["copies"].to_numpy()
    side_indices = [
        np.flatnonzero(pieces == tile[side][0].as_py()) for side in ("low", "high")
    ]

    neighbour_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for queries, targets, candidate_mask in _iter_candidates(
        vectors / norms[:, None], *side_indices, search
    ):
        similarities = (
            vectors[queries]
            @ vectors[targets].T
            / np.outer(norms[queries], norms[targets])
        )
        left, right = np.nonzero(candidate_mask & (similarities >= search.threshold))
        left, right = queries[left], targets[right]
        # To avoid double counting, keep a pair only in the first hash table where it shares a cell.
        for cells in earlier_cells:
            in_different_cells = cells[left] != cells[right]
            left = left[in_different_cells]
            right = right[in_different_cells]
        np.add.at(neighbour_counts, left, copies[right])
        np.add.at(neighbour_counts, right, copies[left])
        union_sets(roots, left, right)
    result = tile.select(["digest", "node"]).append_column(
        "root", tile["node"].take(roots)
    )
    return result.append_column("neighbours", pa.array(neighbour_counts)).filter(
        neighbour_counts > 0
    )


def _iter_candidates(
    unit_vectors: np.ndarray,
    queries: np.ndarray,
    targets: np.ndarray,
    search: SearchConfig,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of query indices, target indices and a mask of the pairs that reach ``min_collisions``."""
    projections = search.project(unit_vectors, search.projections, purpose=1).T
    rank_dtype = np.min_scalar_type(len(targets))
    ranks = np.empty((len(projections), len(targets)), rank_dtype)
    window_starts, window_widths = np.empty(
        (2, len(projections), len(queries), 1), rank_dtype
    )
    for i, values in enumerate(projections):
        order = np.argsort(values[targets])
        ranks[i, order] = np.arange(len(targets))
        sorted_values = values[targets[order]]
        centres = values[queries, None]
        window_starts[i] = np.searchsorted(
            sorted_values, centres - search.half_window, "left"
        )
        window_widths[i] = (
            np.searchsorted(sorted_values, centres + search.half_window, "right")
            - window_starts[i]
        )

    is_self_join = np.array_equal(queries, targets)
    min_collisions = search.min_collisions
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        query_slice = slice(start, start + _QUERY_BATCH_SIZE)
        target_slice = slice(start if is_self_join else 0, None)
        collisions = np.zeros(
            (len(queries[query_slice]), len(targets[target_slice])), np.uint8
        )
        for i in range(len(projections)):
            # Ranks are unsigned, so those before the window wrap around to beyond its width.
            collisions += (
                ranks[i, target_slice] - window_starts[i, query_slice]
                < window_widths[i, query_slice]
            ).view(np.uint8)
        candidate_mask = (
            np.triu(collisions >= min_collisions, 1)
            if is_self_join
            else collisions >= min_collisions
        )
        row_mask = candidate_mask.any(axis=1)
        col_mask = candidate_mask.any(axis=0)
        yield queries[query_slice][row_mask], targets[target_slice][
            col_mask
        ], candidate_mask[row_mask][:, col_mask]


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Convert same-dimension vectors to a float64 matrix, scaling each by a power of two so squaring cannot overflow."""
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
