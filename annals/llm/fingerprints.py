"""SimHash fingerprints of weighted terms, and the search for close ones, in built-in functions only.

Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002. Manku, Jain and Das Sarma,
"Detecting Near-Duplicates for Web Crawling", 2007.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annals.llm.frames import (
    join_columns,
    bind,
    split_groups,
    text_or_empty,
    replicate_to_tiles,
)
from annals.storage.scratch import scratch_table

FINGERPRINT_BITS = 64
# The lowest bit of each half of a 64-bit word.
PACKED_COUNTER_MASK = 1 << 32 | 1

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_MAX_WEIGHTED_TERM_LENGTH = 12
# Weights are whole quarters, so that their sums do not depend on the order of adding.
_WEIGHT_STEPS = 4


def fingerprint_documents(docs: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, the ``carried`` columns and the 64-bit ``fingerprint`` of each whole text.

    Terms are runs of letters and digits, in lower case. Each votes for the set bits of its hash and against the
    others, with the weight (1 + ln count) x length. Length stands in for rarity, so a fingerprint depends on its
    text alone and can be compared with those of other corpora. A bit is 1 if its votes add up to more than 0.

    A null or empty text, or one without terms, has fingerprint 0. Rows equal in the text and these columns
    give one row, and a null ``doc_id`` is kept as it is. Other columns are ignored. No rows give no rows.
    """
    names = ["doc_id", *carried]
    keys = [f"key{index}" for index in range(len(names))]
    texts = docs.select(*names, F.xxhash64(text_or_empty()), text_or_empty()).toDF(
        *keys, "tag", "text"
    )
    terms = texts.select(*keys, "tag", F.inline_outer(_term_counts()))
    weight = (
        _WEIGHT_STEPS
        * (1 + F.ln("count"))
        * F.least(F.length("term"), F.lit(_MAX_WEIGHTED_TERM_LENGTH))
    )
    voters = terms.withColumns(
        {"hash": F.xxhash64("term"), "weight": F.zeroifnull(weight.cast("long"))}
    )
    # One sum adds up the weight in favour of two bits, 32 apart. The votes against are the rest of the total.
    half = FINGERPRINT_BITS // 2
    ayes = [
        F.expr(
            f"sum((shiftright(hash, {bit}) & {PACKED_COUNTER_MASK}L) * weight) AS ayes{bit}"
        )
        for bit in range(half)
    ]
    votes = [
        f"2 * (shiftright(ayes{bit % half}, {bit - bit % half}) & {2**half - 1}L) - total"
        for bit in range(FINGERPRINT_BITS)
    ]
    won = " | ".join(
        f"if({vote} > 0, shiftleft(1L, {bit}), 0L)" for bit, vote in enumerate(votes)
    )
    tallied = voters.groupBy(*keys, "tag").agg(F.sum("weight").alias("total"), *ayes)
    return tallied.selectExpr(*keys, won).toDF(*names, "fingerprint")


def hamming_similarity(one: Column, other: Column) -> Column:
    """The share of bits in which two fingerprints agree: 1 for equal texts, about 0.5 for unrelated ones."""
    return 1 - F.bit_count(one.bitwiseXOR(other)) / FINGERPRINT_BITS


def to_hex(fingerprint: Column) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), FINGERPRINT_BITS // 4, "0"))


def block_masks(radius: int, blocks: int) -> list[int]:
    """One signed mask for each way of choosing all but ``radius`` of the blocks.

    Fingerprints within the radius differ in at most that many blocks, so they agree under one of the masks.
    """
    if not 0 <= radius < blocks <= FINGERPRINT_BITS:
        raise ValueError(
            f"a radius of {radius} needs more blocks than that and at most {FINGERPRINT_BITS}, not {blocks}"
        )
    borders = [FINGERPRINT_BITS * block // blocks for block in range(blocks + 1)]
    single = [(1 << high) - (1 << low) for low, high in pairwise(borders)]
    masks = map(sum, combinations(single, blocks - radius))
    return [
        mask - (1 << FINGERPRINT_BITS) if mask >> (FINGERPRINT_BITS - 1) else mask
        for mask in masks
    ]


def block_keys(radius: int, blocks: int) -> Column:
    """Generates each block ``table`` and the ``key`` under which it files the column ``fingerprint``."""
    keys = ", ".join(f"fingerprint & {mask}L" for mask in block_masks(radius, blocks))
    return F.posexplode(F.expr(f"array({keys})")).alias("table", "key")


def find_near_pairs(
    fingerprinted: DataFrame, radius: int = 3, blocks: int = 6, piece_rows: int = 128
) -> DataFrame:
    """Every pair of different fingerprints (``one`` < ``other``) within ``radius`` bits, once, with its ``distance``.

    Each table permutes another choice of blocks to the front, and compares only fingerprints that agree in
    them. The defaults give 20 tables with keys of 31 bits or more, enough for billions of documents. Equal
    fingerprints enter once, a key with over ``piece_rows`` different ones is tiled, and nulls match nothing.
    """
    distinct = scratch_table(fingerprinted.select("fingerprint").dropna().distinct())
    tables = distinct.select("fingerprint", block_keys(radius, blocks))
    tiles = replicate_to_tiles(
        split_groups(tables, ["table", "key"], "fingerprint", piece_rows)
    )
    ones = tiles.withColumnsRenamed({"fingerprint": "one", "piece": "one_piece"})
    others = tiles.withColumnsRenamed({"fingerprint": "other", "piece": "other_piece"})
    masks = enumerate(block_masks(radius, blocks))
    first_agreeing = " ".join(
        f"WHEN (one ^ other) & {mask}L = 0 THEN {table}" for table, mask in masks
    )
    return (
        ones.join(others, ["table", "key", "low", "high"])
        .withColumn("distance", F.expr("bit_count(one ^ other)"))
        .filter(
            f"one < other AND distance <= {radius} AND (low = high OR one_piece != other_piece)"
        )
        .filter(f"`table` = CASE {first_agreeing} END")
        .select("one", "other", "distance")
    )


def count_neighbours(
    fingerprinted: DataFrame, radius: int = 3, blocks: int = 6
) -> DataFrame:
    """Add ``n_near``: the number of other rows whose ``fingerprint`` is within ``radius`` bits; null for null."""
    copies = scratch_table(
        fingerprinted.groupBy("fingerprint").agg(F.count("*").alias("copies"))
    )
    links = find_near_pairs(copies, radius, blocks).selectExpr(
        "stack(2, one, other, other, one) AS (fingerprint, near)"
    )
    neighbours = links.join(
        copies.withColumnRenamed("fingerprint", "near"), "near"
    ).drop("near")
    counted = (
        neighbours.unionByName(copies)
        .groupBy("fingerprint")
        .agg((F.sum("copies") - 1).alias("n_near"))
    )
    return join_columns(fingerprinted, counted, {"fingerprint": F.col("fingerprint")})


def _term_counts() -> Column:
    """The text's distinct terms with their counts, found by sorting within the row instead of by a shuffle."""

    def count_runs(terms: Column) -> Column:
        def run(borders: Column, start: Column, index: Column) -> Column:
            return F.struct(
                F.get(terms, start).alias("term"),
                (F.get(borders, index + 1) - start).alias("count"),
            )

        places = F.sequence(F.lit(0), F.size(terms))
        changes = F.filter(
            places,
            lambda place: ~F.get(terms, place - 1).eqNullSafe(F.get(terms, place)),
        )
        # The last border starts no run. Its count is null, which casts no vote.
        return bind(
            changes,
            lambda borders: F.transform(
                borders, lambda start, index: run(borders, start, index)
            ),
        )

    return bind(
        F.sort_array(
            F.regexp_extract_all(F.lower(text_or_empty()), F.lit(_TERM_PATTERN), 0)
        ),
        count_runs,
    )
