"""Group near-duplicate documents using SimHash over word shingles and BK-tree search.

Each fingerprint is indexed under several keys built from blocks of its bits, and near duplicates share at least one.
Keys get longer as the corpus grows, to limit collisions between unrelated fingerprints. Keys are hashed to shards,
and each shard is indexed by a BK-tree. A shard skewed by near duplicates is split into several trees, each replicated
to the tasks of all the others. Trees are shuffled between executors, so no single machine holds them all.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annals.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    row_sums,
    split_words,
    union_sets,
    unpack_binary,
)
from annals.llm.bk_tree import NODE_DTYPE, build_tree, search_tree
from annals.llm.fingerprints import FINGERPRINT_BITS, PACKED_COUNTER_MASK, block_keys
from annals.llm.frames import (
    DOCUMENT_KEY,
    join_on_document_key,
    document_key,
    batched_arrow_udf,
    split_groups,
    text_or_empty,
    replicate_to_tiles,
    temp_column_name,
)
from annals.operators.identity import connected_components
from annals.operators.lookups import SizedLookup
from annals.storage.scratch import scratch_table

HASH_SEED = 42


def group_near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 2, tree_size: int = 2048
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its connected component's lowest ``doc_id``).

    Text is split on ASCII whitespace, with A-Z lowercased. Every ``shingle`` consecutive words, or all words of a
    shorter text, are joined with spaces and hashed with XXH64. A fingerprint bit is set if it is set in more than
    half of these hashes, so a tie gives 0. Fingerprints within Hamming distance ``radius`` are connected.

    Null or empty text has fingerprint 0 and is matched as usual. Duplicate rows are preserved. Rows with a null
    ``doc_id`` are also matched, and a component of only such rows has a null ``component_id``. Other columns are
    ignored. Empty input produces empty output. ``tree_size`` limits the work per task and does not affect the result.
    """
    grouped = _with_representatives(docs, shingle, radius, tree_size)
    return grouped.select(
        "doc_id",
        "fingerprint",
        F.coalesce("keeper", "self")["doc_id"].alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 2, tree_size: int = 2048
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each :func:`group_near_duplicates` group, with all its columns.

    If that ID is duplicated or null, ties are broken by row values so the result is deterministic. Only the keys
    of rows to drop are joined back, so the text is not shuffled as long as those keys are small enough to broadcast.
    """
    grouped = _with_representatives(docs, shingle, radius, tree_size)
    count_column = temp_column_name()
    representative_count = F.count_if(F.col("self") == F.col("keeper")).alias(
        count_column
    )
    duplicate_keys = scratch_table(
        grouped.dropna(subset="keeper")
        .groupBy(*DOCUMENT_KEY)
        .agg(representative_count)
        .filter(f"{count_column} != 1")
    )
    flagged = join_on_document_key(docs, duplicate_keys)
    unique_docs = flagged.filter(F.isnull(count_column)).drop(count_column)
    if duplicate_keys.filter(F.col(count_column) > 1).isEmpty():
        return unique_docs
    tied_docs = (
        flagged.filter(F.col(count_column) > 1)
        .drop(count_column)
        .select(*document_key(), F.struct("*").alias("row"))
    )
    deduplicated = tied_docs.groupBy(*DOCUMENT_KEY).agg(
        F.min_by("row", F.col("row").cast("string")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def cheapest_blocks(num_fingerprints: int, radius: int, tree_size: int) -> int:
    """Return the block count that minimises tiles per fingerprint, given ``num_fingerprints`` unrelated fingerprints.

    More blocks mean more tables, but also longer keys and therefore fewer trees per key.
    """

    def tiles_per_fingerprint(num_blocks: int) -> int:
        num_keys = 2 ** (FINGERPRINT_BITS * (num_blocks - radius) / num_blocks)
        return math.comb(num_blocks, radius) * math.ceil(
            num_fingerprints / num_keys / tree_size
        )

    return min(range(radius + 1, FINGERPRINT_BITS + 1), key=tiles_per_fingerprint)


def _with_representatives(
    docs: DataFrame, shingle: int, radius: int, tree_size: int
) -> DataFrame:
    """Return each row's key, ``fingerprint``, ``self`` struct and group representative, ``keeper``.

    ``keeper`` is the minimum ``self`` in the group, or null for single-row groups.
    """
    if shingle < 1 or not 0 <= radius < FINGERPRINT_BITS:
        raise ValueError(
            f"a shingle has at least one word, and the radius is 0 to {FINGERPRINT_BITS - 1} bits"
        )
    simhash_udf = batched_arrow_udf(
        partial(_compute_simhashes, shingle=shingle), "fingerprint long"
    )
    fingerprint = simhash_udf(text_or_empty())["fingerprint"].alias("fingerprint")
    fingerprints = scratch_table(docs.select("doc_id", *document_key(), fingerprint))
    with_sort_key = fingerprints.withColumn(
        "self", F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "tag")
    )

    components = connected_components(
        _find_spanning_edges(fingerprints, radius, tree_size)
    )
    root_lookup = SizedLookup.of(
        components.withColumnRenamed("node", "fingerprint"), ["fingerprint"]
    )
    with_root = root_lookup.join(with_sort_key).withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    representatives = (
        with_root.groupBy("root")
        .agg(F.when(F.count("*") > 1, F.min("self")).alias("keeper"))
        .dropna()
    )
    return SizedLookup.of(representatives, ["root"]).join(with_root)


def _find_spanning_edges(
    fingerprints: DataFrame, radius: int, tree_size: int
) -> DataFrame:
    """Return enough edges to connect each near-duplicate group. A tile emits fewer edges than it has fingerprints."""
    num_fingerprints = fingerprints.count()
    num_blocks = cheapest_blocks(num_fingerprints, radius, tree_size)
    num_shards = max(
        1, math.ceil(2 * math.comb(num_blocks, radius) * num_fingerprints / tree_size)
    )
    keyed = (
        fingerprints.select("fingerprint")
        .distinct()
        .select("fingerprint", block_keys(radius, num_blocks))
    )
    sharded = keyed.select(
        "fingerprint",
        F.pmod(F.xxhash64("table", "key"), F.lit(num_shards)).alias("shard"),
    )
    splits = split_groups(sharded, ["shard"], "fingerprint", tree_size)
    trees = splits.groupBy("shard", "piece").applyInArrow(
        _build_split_tree, "shard long, piece int, pieces int, tree binary"
    )

    def find_tile_edges(tile):
        return _link_trees(tile["tree"], radius)

    return (
        replicate_to_tiles(trees)
        .groupBy("shard", "low", "high")
        .applyInArrow(find_tile_edges, "one long, other long")
    )


def _build_split_tree(piece: pa.Table) -> pa.Table:
    tree = build_tree(np.unique(piece["fingerprint"].to_numpy().view(np.uint64)))
    return piece.select(["shard", "piece", "pieces"])[:1].append_column(
        "tree", pack_binary(tree, lengths_to_offsets([len(tree)]))
    )


def _link_trees(trees: pa.ChunkedArray, radius: int) -> pa.Table:
    """Return spanning edges for a tile of one or two trees by querying the first with the last one's fingerprints."""
    nodes, offsets = unpack_binary(trees, NODE_DTYPE)
    fingerprints = np.ascontiguousarray(nodes["fingerprint"])
    distinct, inverse = np.unique(fingerprints.view(np.int64), return_inverse=True)
    roots = np.arange(len(distinct))
    for queries, matches in search_tree(
        nodes[: offsets[1]], fingerprints[offsets[-2] :], radius
    ):
        union_sets(roots, inverse[queries + offsets[-2]], inverse[matches])
    has_parent = roots != np.arange(len(roots))
    return pa.table({"one": distinct[has_parent], "other": distinct[roots[has_parent]]})


def _compute_simhashes(texts: pa.Array, shingle: int) -> list[np.ndarray]:
    hashes, offsets = _hash_shingles(texts, shingle)
    majority_threshold = (np.diff(offsets) // 2).astype(np.uint64)
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(FINGERPRINT_BITS // 2):
        counts = row_sums((hashes >> bit) & PACKED_COUNTER_MASK, offsets)
        fingerprints |= ((counts & 0xFFFFFFFF) > majority_threshold).astype(
            np.uint64
        ) << bit
        fingerprints |= ((counts >> 32) > majority_threshold).astype(np.uint64) << (
            bit + 32
        )
    return [fingerprints.view(np.int64)]


def _hash_shingles(texts: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    words, row_offsets = split_words(texts)
    word_counts = np.diff(row_offsets)
    shingle_counts = np.maximum(word_counts - shingle + 1, word_counts > 0)
    starts = concat_ranges(row_offsets[:-1], shingle_counts)
    row_ends = np.repeat(row_offsets[1:], shingle_counts)
    shifted_words = [
        words.take(pa.array(starts + offset, mask=starts + offset >= row_ends))
        for offset in range(shingle)
    ]
    shingles = pc.binary_join_element_wise(
        *shifted_words, b" ", null_handling="skip"
    ).to_numpy(zero_copy_only=False)
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    return np.fromiter(hashes, np.uint64, len(shingles)), lengths_to_offsets(
        shingle_counts
    )
