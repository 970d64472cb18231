"""Exact substring deduplication: remove every passage that occurs more than once in a corpus, using suffix arrays.

A *window* is any ``length`` consecutive bytes of a document. Comparing every pair of shards in a large corpus
would be quadratic, so the corpus is partitioned by content instead:

1. A window's *anchor* (its minimizer) is the minimum hash of its substrings of a fixed, shorter length. Equal
   windows have equal anchors. Adjacent windows usually share an anchor, and together form a *segment*.
2. A segment whose anchor occurs only once has no duplicates. All other segments are partitioned by anchor.
3. Each shard builds a suffix array and a longest common prefix (LCP) array to find its duplicate windows.
4. Skewed anchors are salted across several shards. Those shards emit the anchor's windows in suffix order, and
   the sorted runs from all shards are merged by binary search.

Hashes only determine where bytes are compared, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from annals.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    run_offsets,
    iter_slices,
    unpack_binary,
    combine_chunks,
)
from annals.llm.frames import (
    DOCUMENT_KEY,
    join_on_document_key,
    bind,
    document_key,
    text_or_empty,
)
from annals.llm.suffix_arrays import (
    build_lcp_array,
    find_cross_run_duplicates,
    build_suffix_array,
    uint64_windows,
)
from annals.operators.lookups import lookup_join
from annals.storage.scratch import scratch_table

MIN_LENGTH = 16

_SPAN_DTYPE = np.dtype(
    [("id", np.int64), ("tag", np.int64), ("start", np.int32), ("end", np.int32)]
)
_SPAN_SCHEMA = "id long, tag long, start int, end int"
# Anchors are selected in chunks that fit the CPU cache. The low bits of each hash are replaced with its position.
_CHUNK_WINDOWS = 1 << 15
_POSITION_MASK = np.uint64((1 << 32) - 1)
_ANCHORS_PER_SHARD = 4
_SHARDS_PER_MERGE = 16


def remove_repeated_passages(
    docs: DataFrame, length: int = 200, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Add ``removed`` (duplicate spans as ``start`` and ``end`` byte offsets) and ``kept`` (the remaining bytes).

    A byte of the UTF-8 text is removed if it lies in a window of ``length`` bytes that also occurs elsewhere, in
    the same document or another. All occurrences are removed, including overlapping ones. Spans are maximal, sorted
    and end-exclusive. ``kept`` is binary because a span may end inside a multi-byte character.

    Null text is treated as empty, and text shorter than ``length`` is unchanged. Duplicate rows are preserved and
    count as repeats of each other. ``doc_id`` may be null. Existing ``removed`` and ``kept`` columns are overwritten,
    and empty input gives empty output. ``shard_bytes`` bounds per-task memory and does not affect the result.
    """
    if length < MIN_LENGTH:
        raise ValueError(f"passages are at least {MIN_LENGTH} bytes long")
    bodies = docs.select(*document_key(), text_or_empty().cast("binary").alias("body"))
    spans = _find_repeated_windows(
        bodies,
        _find_candidate_segments(bodies, length, shard_bytes),
        length,
        shard_bytes,
    )
    docs_with_spans = join_on_document_key(docs, _merge_spans(spans)).withColumn(
        "removed", F.coalesce("removed", F.array())
    )
    return docs_with_spans.withColumn(
        "kept", _remove_spans(text_or_empty().cast("binary"), F.col("removed"))
    )


def _find_candidate_segments(
    bodies: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    """Return each document's ``segments`` whose anchor occurs more than once.

    ``bytes`` is their total size and ``spread`` is the number of windows with a salted anchor.
    """
    extract_segments = partial(_iter_segments, length=length)
    segments = scratch_table(
        bodies.mapInArrow(
            extract_segments, f"{_SPAN_SCHEMA}, anchor long, occurrences int"
        )
    )
    segment_bytes = F.col("end") - F.col("start")
    repeated_anchors = (
        segments.groupBy("anchor")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum(segment_bytes).alias("bytes"),
        )
        .filter("occurrences > 1")
        .select(
            "anchor",
            F.ceil(F.col("bytes") * _ANCHORS_PER_SHARD / shard_bytes).alias("pieces"),
        )
    )
    partition_key = F.xxhash64(
        "anchor", F.pmod(F.xxhash64(*DOCUMENT_KEY, "start"), "pieces")
    )
    is_salted = F.col("pieces") > 1
    return scratch_table(
        lookup_join(segments.drop("occurrences"), repeated_anchors, ["anchor"])
        .filter(F.isnotnull("pieces"))
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.collect_set(
                F.struct(
                    "start",
                    "end",
                    partition_key.alias("route"),
                    is_salted.alias("spread"),
                )
            ).alias("segments"),
            F.sum(segment_bytes).alias("bytes"),
            F.sum(F.when(is_salted, segment_bytes - length + 1).otherwise(0)).alias(
                "spread"
            ),
        ),
        replaces=segments,
    )


def _find_repeated_windows(
    bodies: DataFrame, candidates: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    """Return possibly overlapping spans whose union covers exactly the repeated windows."""
    total_bytes, num_salted_windows = (
        candidates.agg(F.sum("bytes"), F.sum("spread")).fillna(0).first()
    )
    num_shards = total_bytes // shard_bytes + 1
    num_merge_groups = math.ceil(
        (num_shards + num_salted_windows * length / shard_bytes) / _SHARDS_PER_MERGE
    )

    def slice_segment(body: Column, segment: Column) -> Column:
        return F.struct(
            F.pmod(segment.route, F.lit(num_shards)).alias("shard"),
            segment.start.alias("start"),
            segment.spread.alias("spread"),
            F.substring(body, segment.start + 1, segment.end - segment.start).alias(
                "bytes"
            ),
        )

    segment_slices = bind(
        F.col("body"),
        lambda body: F.transform(
            "segments", lambda segment: slice_segment(body, segment)
        ),
    )
    return (
        bodies.join(candidates.select(*DOCUMENT_KEY, "segments"), list(DOCUMENT_KEY))
        .select(*DOCUMENT_KEY, F.inline(segment_slices))
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _search_shard(shard, length, num_merge_groups),
            "merge long, spans binary, windows binary",
        )
        .groupBy("merge")
        .applyInArrow(
            lambda shard_results: _merge_shards(shard_results, length), _SPAN_SCHEMA
        )
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("passage", F.count_if("opens").over(window_spec))
        .groupBy(*DOCUMENT_KEY, "passage")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list("span")).alias("removed"))
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Concatenate the bytes of ``text`` that lie outside ``spans``."""

    def extract_gaps(body: Column) -> Column:
        starts = F.array_prepend(spans.end, 0)
        ends = F.array_append(spans.start, F.length(body))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(body, start + 1, end - start).cast("string"),
        )

    # array_join only accepts strings. The casts neither validate nor modify the bytes.
    return F.array_join(bind(text, extract_gaps), "").cast("binary")


def _iter_segments(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["body"]):
            text, offsets = unpack_binary(batch["body"][row_slice])
            chunk_starts = range(0, len(text) - length + 1, _CHUNK_WINDOWS)
            if chunks := [
                _segment_chunk(text, offsets, chunk_start, length)
                for chunk_start in chunk_starts
            ]:
                doc_indices, starts, ends, anchors, occurrences = map(
                    np.concatenate, zip(*chunks, strict=True)
                )
                yield pa.record_batch(
                    {
                        **{
                            key: batch[key][row_slice].take(doc_indices)
                            for key in DOCUMENT_KEY
                        },
                        "start": starts.astype(np.int32),
                        "end": ends.astype(np.int32),
                        "anchor": anchors.view(np.int64),
                        "occurrences": occurrences.astype(np.int32),
                    }
                )


def _segment_chunk(
    text: np.ndarray, offsets: np.ndarray, chunk_start: int, length: int
) -> tuple[np.ndarray, ...]:
    """Return the document index, start, end, anchor and anchor count (capped at 2) of each segment in a chunk."""
    hashes, anchor_positions = _choose_anchors(
        text[chunk_start : chunk_start + _CHUNK_WINDOWS + length - 1], length
    )
    position_changes = run_offsets(anchor_positions)[:-1]
    hash_changes = position_changes[
        run_offsets(hashes[anchor_positions[position_changes]])[:-1]
    ]
    # Windows that cross a document boundary are split into separate runs and dropped.
    split_points = np.concatenate(
        (hash_changes, offsets - chunk_start, offsets - chunk_start - length + 1)
    )
    split_points = np.unique(np.clip(split_points, 0, len(anchor_positions)))
    first_windows = split_points[:-1]
    last_windows = split_points[1:] - 1
    doc_indices = np.searchsorted(offsets, chunk_start + first_windows, "right") - 1
    in_bounds = chunk_start + last_windows + length <= offsets[doc_indices + 1]
    first_windows = first_windows[in_bounds]
    last_windows = last_windows[in_bounds]
    doc_indices = doc_indices[in_bounds]
    shift = chunk_start - offsets[doc_indices]
    return (
        doc_indices,
        first_windows + shift,
        last_windows + shift + length,
        hashes[anchor_positions[first_windows]],
        1 + (anchor_positions[first_windows] != anchor_positions[last_windows]),
    )


def _choose_anchors(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the substring hash at each position, and the leftmost position of each window's minimum hash."""
    hashes = uint64_windows(text)[: len(text) - 7] * GOLDEN_RATIO_64
    width = 8
    while 4 * width <= length:
        hashes ^= hashes >> 32
        hashes = (hashes[:-width] * GOLDEN_RATIO_64 + hashes[width:]) * GOLDEN_RATIO_64
        width = 2 * width
    rolling_min = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    num_covered = 1
    num_candidates = length - width + 1
    while num_covered < num_candidates:
        step = min(num_covered, num_candidates - num_covered)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        num_covered = num_covered + step
    return hashes, (rolling_min & _POSITION_MASK).view(np.int64)


def _search_shard(shard: pa.Table, length: int, num_merge_groups: int) -> pa.Table:
    """Return one row of spans duplicated within the shard, plus a sorted run of salted windows per merge group."""
    encoded = combine_chunks(shard["bytes"]).dictionary_encode()
    text, offsets = unpack_binary(encoded.dictionary)
    row_to_segment = encoded.indices.to_numpy()
    _, segment_to_row, segment_counts = np.unique(
        row_to_segment, return_index=True, return_counts=True
    )
    window_counts = np.diff(offsets) - length + 1
    window_starts = concat_ranges(offsets[:-1], window_counts)

    # Equal windows are adjacent in the suffix array and share a dense rank.
    suffix_array = build_suffix_array(text)
    rank_by_position = np.empty(len(text), np.int32)
    rank_by_position[suffix_array] = np.cumsum(
        build_lcp_array(text, suffix_array, length) < length, dtype=np.int32
    )
    ranks = rank_by_position[window_starts]
    duplicate_starts = window_starts[
        np.bincount(ranks, np.repeat(segment_counts, window_counts))[ranks] > 1
    ]

    def build_spans(
        row_indices: np.ndarray, first_windows: np.ndarray, last_windows: np.ndarray
    ) -> np.ndarray:
        shift = (
            shard["start"].to_numpy()[row_indices]
            - offsets[row_to_segment[row_indices]]
        )
        keys = [shard[key].to_numpy()[row_indices] for key in DOCUMENT_KEY]
        return np.rec.fromarrays(
            [*keys, first_windows + shift, last_windows + shift + length], _SPAN_DTYPE
        )

    span_offsets = run_offsets(duplicate_starts - np.arange(len(duplicate_starts)))
    first_duplicates = duplicate_starts[span_offsets[:-1]]
    last_duplicates = duplicate_starts[span_offsets[1:] - 1]
    segment_span_offsets = np.searchsorted(first_duplicates, offsets)
    spans_per_row = np.diff(segment_span_offsets)[row_to_segment]
    span_indices = concat_ranges(segment_span_offsets[row_to_segment], spans_per_row)
    local_spans = build_spans(
        np.repeat(np.arange(len(shard)), spans_per_row),
        first_duplicates[span_indices],
        last_duplicates[span_indices],
    )

    window_to_row = np.repeat(segment_to_row, window_counts)
    salted_indices = np.flatnonzero(shard["spread"].to_numpy()[window_to_row])
    candidates = salted_indices[np.unique(ranks[salted_indices], return_index=True)[1]]
    window_bytes = np.lib.stride_tricks.sliding_window_view(text, length)[
        window_starts[candidates]
    ]
    merge_ids = (
        np.fromiter(
            map(xxhash.xxh32_intdigest, window_bytes), np.int64, len(window_bytes)
        )
        % num_merge_groups
    )
    sort_indices = np.argsort(merge_ids, kind="stable")
    candidates = candidates[sort_indices]
    merge_ids = merge_ids[sort_indices]
    merge_offsets = run_offsets(merge_ids)
    return pa.table(
        {
            "merge": np.append(
                shard["shard"][0].as_py() % num_merge_groups,
                merge_ids[merge_offsets[:-1]],
            ),
            "spans": pa.concat_arrays(
                [
                    pack_binary(local_spans, lengths_to_offsets([len(local_spans)])),
                    pack_binary(
                        build_spans(
                            window_to_row[candidates],
                            window_starts[candidates],
                            window_starts[candidates],
                        ),
                        merge_offsets,
                    ),
                ]
            ),
            "windows": pa.concat_arrays(
                [
                    pa.nulls(1, pa.binary()),
                    pack_binary(
                        window_bytes[sort_indices].ravel(), merge_offsets * length
                    ),
                ]
            ),
        }
    )


def _merge_shards(shard_results: pa.Table, length: int) -> pa.Table:
    """Combine the duplicate spans found within shards with the spans of windows that occur in multiple shards."""
    local_spans, _ = unpack_binary(
        shard_results.filter(shard_results["windows"].is_null())["spans"], _SPAN_DTYPE
    )
    runs = shard_results.drop_null()
    candidate_spans, _ = unpack_binary(runs["spans"], _SPAN_DTYPE)
    spans = np.concatenate(
        (
            local_spans,
            candidate_spans[
                find_cross_run_duplicates(*unpack_binary(runs["windows"], f"S{length}"))
            ],
        )
    )
    return pa.table(
        {name: np.ascontiguousarray(spans[name]) for name in _SPAN_DTYPE.names}
    )
