"""Entity resolution for entities whose source keys change over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from annals.functions.versions import END_DATE, OPEN_END_DATE, START_DATE, all_of
from annals.operators.lookups import SizedLookup, lookup_join
from annals.operators.skew import find_hot_keys
from annals.storage.scratch import checkpoint, scratch_table


def assign_durable_keys(
    history: DataFrame, key: str, identity_cols: Sequence[str]
) -> DataFrame:
    """Map each key to the smallest key in its group (``durable_id``) and the ``group_size``.

    Two keys are linked if a version of one ends on the day a version of the other starts, and both
    versions match on ``identity_cols``, none of which may be null or empty.
    """
    keyed_df = history.filter(F.col(key).isNotNull())
    members = connected_components(_find_successor_edges(keyed_df, key, identity_cols))
    roots = members.groupBy("root").agg((F.count("*") + 1).alias("group_size"))
    components = lookup_join(members, roots, ["root"]).unionByName(
        roots.withColumn("node", F.col("root"))
    )
    return (
        keyed_df.select(F.col(key).alias("node"))
        .distinct()
        .join(components, "node", "left")
        .select(
            F.col("node").alias(key),
            F.coalesce("root", "node").alias("durable_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to the smallest node in its component (``root``).

    Each iteration replaces both endpoints of an edge with their smallest neighbours, and links every node to
    the smallest neighbour of its smallest neighbour. Path lengths halve, so a chain of n nodes takes about
    log2(n) iterations, and the edge count never grows. The loop converges when every component is a star.
    (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components", 2019.)
    """
    edges, converged = _materialize_edges(
        raw_edges.toDF("one", "other").withColumn("moved", F.lit(True))
    )
    while not converged:
        min_neighbours = edges.groupBy("node").agg(F.min("root"))
        hot_keys = find_hot_keys(
            edges.select(F.explode(F.array("node", "root")).alias("node")), ["node"]
        )
        joined_df = lookup_join(
            edges, min_neighbours.toDF("node", "least_of_node"), ["node"], hot_keys
        )
        joined_df = lookup_join(
            joined_df,
            min_neighbours.toDF("root", "least_of_root"),
            ["root"],
            hot_keys.renamed(["root"]),
        )
        is_min_edge = F.col("root") == F.col("least_of_node")
        updated_edges = joined_df.select(
            F.when(is_min_edge, F.col("node"))
            .otherwise(F.col("least_of_node"))
            .alias("one"),
            F.coalesce("least_of_root", "root").alias("other"),
            (~is_min_edge | F.isnotnull("least_of_root")).alias("moved"),
        )
        edges, converged = _materialize_edges(updated_edges, replaces=edges)
    return edges


def _materialize_edges(
    raw_edges: DataFrame, replaces: DataFrame | None = None
) -> tuple[DataFrame, bool]:
    """Materialize the distinct edges without self-loops, directed from the larger ``node`` to the smaller ``root``.

    Return the edges and a convergence flag, which is true if no edge is marked as ``moved``.
    """
    observation = Observation()
    edges = scratch_table(
        raw_edges.filter(F.col("one") != F.col("other"))
        .groupBy(
            F.greatest("one", "other").alias("node"),
            F.least("one", "other").alias("root"),
        )
        .agg(F.bool_or("moved").alias("moved"))
        .observe(observation, F.count_if("moved").alias("moved"))
        .drop("moved"),
        replaces,
    )
    return edges, observation.get["moved"] == 0


def _find_successor_edges(
    history: DataFrame, key: str, identity_cols: Sequence[str]
) -> DataFrame:
    """Return edges between keys with the same identity where one ends on the day another starts.

    All keys matching on identity and date are connected, so each is linked to the smallest instead of pairwise.
    """
    join_keys = [*identity_cols, "day__"]
    boundaries = F.array(
        F.struct(F.col(START_DATE).alias("day__"), F.lit(False).alias("ends__")),
        F.struct(F.col(END_DATE).alias("day__"), F.lit(True).alias("ends__")),
    )
    events = (
        _filter_shared_identities(history, key, identity_cols)
        .select(key, *identity_cols, F.inline(boundaries))
        .filter(F.col("day__") != OPEN_END_DATE)
    )
    is_key_change = (
        F.bool_or("ends__") & ~F.bool_and("ends__") & (F.min(key) != F.max(key))
    )
    key_changes = (
        events.groupBy(*join_keys)
        .agg(F.when(is_key_change, F.min(key)).alias("least__"))
        .dropna()
    )
    return lookup_join(events, key_changes, join_keys).select(key, "least__").dropna()


def _filter_shared_identities(
    history: DataFrame, key: str, identity_cols: Sequence[str]
) -> DataFrame:
    """Prefilter to the few versions whose identity may also occur under another key, aggregating on hashes only."""
    has_identity = all_of(F.col(name).cast("string") != "" for name in identity_cols)
    hashed_df = history.filter(has_identity).select(
        key,
        *identity_cols,
        START_DATE,
        END_DATE,
        F.xxhash64(*identity_cols).alias("hash__"),
    )
    shared_hashes = (
        hashed_df.groupBy("hash__")
        .agg((F.min(key) != F.max(key)).alias("shared__"))
        .filter("shared__")
    )
    return checkpoint(
        SizedLookup.of(shared_hashes, ["hash__"]).join(hashed_df).filter("shared__")
    )
