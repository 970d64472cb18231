"""Score texts with an n-gram language model whose counts are stored in a log-frequency Bloom filter.

Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. The end token also serves as the
context of a text's first word. Each n-gram is identified by a 64-bit hash, its *key*. Every n-gram in the corpus is
counted, with no pruning.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annals.llm.arrays import (
    GOLDEN_RATIO_64,
    SLICE_BYTES,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    row_sums,
    run_offsets,
    mix64,
    iter_slices,
    split_words,
    unpack_binary,
    combine_chunks,
)
from annals.llm.bloom import build_shard, estimate_counts, assign_shards
from annals.llm.frames import (
    DOCUMENT_KEY,
    join_on_document_key,
    document_key,
    batched_arrow_udf,
    text_or_empty,
    with_struct_fields,
)
from annals.storage.scratch import scratch_table

MAX_BROADCAST_BYTES = 256 << 20

# Words are never empty, so the hash of the empty string can represent the end token.
_END_TOKEN_HASH = np.uint64(xxhash.xxh3_64_intdigest(b""))
_SCORE_TYPES = {
    "n_tokens": "long",
    "n_known": "long",
    "base_score": "double",
    "score": "double",
}
_SCORE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _SCORE_TYPES.items()
)
_COUNT_SCHEMA = "shard long, order long, keys binary, counts binary"
_SHARD_SCHEMA = "shard long, filter binary, words binary, counts binary, types array<long>, tokens array<long>"
_RESPONSE_SCHEMA = "shard long, order long, block long, estimates binary, counts binary"
_MAX_PENDING_BYTES = 32 << 20
_CHUNK_BYTES = 20 << 20

# Maps (n-gram order, sorted distinct keys) to (Bloom filter count estimates, exact unigram counts).
_LookupFn = Callable[[int, np.ndarray], tuple[np.ndarray, np.ndarray]]


class NgramTotals(NamedTuple):
    """Distinct (``types``) and total (``tokens``) n-gram counts for each order, starting at 1."""

    types: Sequence[int]
    tokens: Sequence[int]


@dataclass(frozen=True)
class NgramModel:
    """A sharded n-gram model of ``size`` bytes.

    ``table`` has at most ``shards`` rows, each containing a Bloom filter and exact word counts.
    """

    table: DataFrame
    shards: int
    size: int
    totals: NgramTotals

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 2,
        bits_per_event: int = 12,
        shard_bytes: int = 4 << 20,
    ) -> NgramModel:
        """Fit a model by counting the n-grams up to ``order`` in the full text of every document.

        Null text is treated as empty, and duplicate rows are counted each time. Each task pre-aggregates its counts
        and partitions them into shards by key range. There is one shard per ``shard_bytes`` of text. With
        ``bits_per_event=12``, the false positive rate is about 1%.
        """
        if order < 1 or bits_per_event < 1:
            raise ValueError("order and bits_per_event are at least 1")
        shards = _estimate_num_splits(docs, shard_bytes)

        def aggregate_shard(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield _build_shard(batches, order, bits_per_event)

        table = scratch_table(
            docs.select(text_or_empty().alias("text"))
            .mapInArrow(
                partial(_count_ngrams, order=order, shards=shards), _COUNT_SCHEMA
            )
            .groupBy("shard")
            .applyInArrow(aggregate_shard, _SHARD_SCHEMA)
            .withColumn(
                "size", F.length("filter") + F.length("words") + F.length("counts")
            )
        )
        stat_cols = [
            F.col("size"),
            *(
                F.col(name)[index]
                for name in NgramTotals._fields
                for index in range(order)
            ),
        ]
        size_bytes, *ngram_totals = (
            total or 0 for total in table.agg(*map(F.sum, stat_cols)).first()
        )
        return cls(
            table,
            shards,
            size_bytes,
            NgramTotals(ngram_totals[:order], ngram_totals[order:]),
        )

    def score(
        self, docs: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Add ``n_tokens``, ``n_known`` (tokens seen in training) and two log10 probabilities for each text.

        ``base_score`` uses exact unigram counts with add-one smoothing. ``score`` uses only the Bloom filter.
        It interpolates each order with the next lower one, weighted by the fraction of its training n-grams that
        were repeats. An n-gram's count is capped at those of its prefix and suffix, which removes many false positives.

        Models up to ``max_broadcast_bytes`` are broadcast. For larger models, lookup keys are shuffled to the
        shards, with the same result. Null or empty text is scored as a single end token. A model fitted on an empty
        corpus scores 0. Duplicate rows are preserved, ``doc_id`` may be null, and existing columns with the output
        names are overwritten. Empty input gives empty output.
        """
        return (
            self._score_in_place(docs)
            if self.size <= max_broadcast_bytes
            else self._score_by_shuffle(docs)
        )

    def _score_in_place(self, docs: DataFrame) -> DataFrame:
        totals = self.totals
        sc = docs.sparkSession.sparkContext
        # Broadcast the model in chunks so that the Python driver holds only one chunk in memory at a time.
        chunks = batched(
            self.table.toLocalIterator(),
            self.shards * _CHUNK_BYTES // (self.size + 1) + 1,
        )
        broadcasts = [
            sc.broadcast(tuple(_ShardStore.of(chunk, self.shards))) for chunk in chunks
        ]

        def lookup(order: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return _lookup_counts(
                [_ShardStore(*chunk.value) for chunk in broadcasts], order, keys
            )

        score_udf = batched_arrow_udf(
            lambda texts: _score_texts(texts, lookup, totals), _SCORE_SCHEMA
        )
        return with_struct_fields(docs, score_udf(text_or_empty()))

    def _score_by_shuffle(self, docs: DataFrame) -> DataFrame:
        totals, shards = self.totals, self.shards
        block_id = F.pmod(
            F.xxhash64(*DOCUMENT_KEY),
            F.lit(_estimate_num_splits(docs, 4 * SLICE_BYTES)),
        )
        texts = docs.select(
            *document_key(), text_or_empty().alias("text")
        ).dropDuplicates(list(DOCUMENT_KEY))
        blocks = texts.withColumn("block", block_id).groupBy("block")
        requests = blocks.applyInArrow(
            lambda block: _build_lookup_requests(block, len(totals.types), shards),
            "shard long, order long, keys binary, block long",
        )
        responses = (
            requests.unionByName(
                self.table.select("shard", "filter", "words", "counts"),
                allowMissingColumns=True,
            )
            .repartition("shard")
            .sortWithinPartitions("shard", F.isnotnull("block"))
            .mapInArrow(
                partial(_serve_lookup_requests, shards=shards), _RESPONSE_SCHEMA
            )
        )
        scores = blocks.cogroup(responses.groupBy("block")).applyInArrow(
            lambda block, block_responses: _score_block(block, block_responses, totals),
            f"id long, tag long, {_SCORE_SCHEMA}",
        )
        return join_on_document_key(docs, scores)


class _ShardStore(NamedTuple):
    """A subset of a model's shards, stored as flat arrays. ``held`` lists their IDs; other shards count as empty."""

    shards: int
    held: np.ndarray
    filters: np.ndarray
    filter_bounds: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, rows: Iterable[Mapping], shards: int) -> _ShardStore:
        rows = sorted(rows, key=lambda row: row["shard"])
        shard_ids = np.array([row["shard"] for row in rows], np.int64)
        filters, words, counts = (
            np.frombuffer(b"".join(row[name] for row in rows), np.uint64)
            for name in ("filter", "words", "counts")
        )
        downcast_counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
        return cls(
            shards,
            shard_ids,
            filters,
            lengths_to_offsets([len(row["filter"]) // 8 for row in rows]),
            words,
            downcast_counts,
        )


def _lookup_counts(
    stores: Sequence[_ShardStore], order: int, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    estimates = np.zeros(len(keys))
    counts = np.zeros(len(keys), np.int64)
    for store in stores:
        key_indices, shard_indices = _find_sorted_matches(
            assign_shards(keys, store.shards), store.held
        )
        starts = store.filter_bounds[shard_indices]
        sizes = np.diff(store.filter_bounds)[shard_indices]
        estimates[key_indices] = estimate_counts(
            store.filters, starts, sizes, keys[key_indices]
        )
        if order == 1:
            match_indices, word_indices = _find_sorted_matches(
                keys[key_indices], store.words
            )
            counts[key_indices[match_indices]] = store.counts[word_indices]
    return estimates, counts


def _find_sorted_matches(
    values: np.ndarray, sorted_array: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``values`` found in ``sorted_array``, and their positions in that array."""
    positions = np.searchsorted(sorted_array, values)
    in_bounds = np.flatnonzero(positions < len(sorted_array))
    match_indices = in_bounds[sorted_array[positions[in_bounds]] == values[in_bounds]]
    return match_indices, positions[match_indices]


def _estimate_num_splits(docs: DataFrame, split_bytes: int) -> int:
    return (
        docs.agg(F.sum(F.octet_length(text_or_empty()) + 1)).first()[0] or 0
    ) // split_bytes + 1


def _hash_ngrams(
    texts: pa.Array, order: int
) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """Hash the n-grams ending at each token. Return keys and validity masks per order, and token offsets per text."""
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    keys = [np.insert(hashes[encoded.indices.to_numpy()], offsets[1:], _END_TOKEN_HASH)]
    while len(keys) < order:
        keys.append(mix64(np.roll(keys[-1], 1) * GOLDEN_RATIO_64 + keys[0]))
    lengths = np.diff(offsets) + 1
    max_orders = concat_ranges(np.full(len(lengths), 2), lengths)
    return (
        keys,
        [max_orders > index for index in range(order)],
        lengths_to_offsets(lengths),
    )


def _count_distinct_keys(
    texts: pa.Array, order: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Count the n-grams in ``texts``: one row per ``shard`` and ``order``, with sorted ``keys`` and their ``counts``."""
    keys_by_order, valid_masks, _ = _hash_ngrams(texts, order)
    for ngram_order, (keys, is_valid) in enumerate(
        zip(keys_by_order, valid_masks, strict=True), 1
    ):
        keys, counts = np.unique(keys[is_valid], return_counts=True)
        shard_ids = assign_shards(keys, shards)
        offsets = run_offsets(shard_ids)
        columns = [
            shard_ids[offsets[:-1]],
            np.full(len(offsets) - 1, ngram_order),
            pack_binary(keys, offsets),
            pack_binary(counts, offsets),
        ]
        yield pa.record_batch(columns, ["shard", "order", "keys", "counts"])


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int, shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"], 4 * SLICE_BYTES):
            yield from _count_distinct_keys(batch["text"][row_slice], order, shards)


def _build_shard(
    batches: Iterator[pa.RecordBatch], order: int, bits_per_event: int
) -> pa.RecordBatch:
    """Build one shard, merging partial counts incrementally because every task sends the most frequent keys."""
    partial_counts = [
        [(np.empty(0, np.uint64), np.empty(0, np.int64))] for _ in range(order)
    ]
    pending_bytes = 0
    for batch in batches:
        shard_id = batch["shard"][0].as_py()
        for ngram_order, parts in enumerate(partial_counts, 1):
            rows = batch.filter(pc.equal(batch["order"], ngram_order))
            parts.append(
                (
                    unpack_binary(rows["keys"], np.uint64)[0],
                    unpack_binary(rows["counts"], np.int64)[0],
                )
            )
        if (pending_bytes := pending_bytes + batch.nbytes) > _MAX_PENDING_BYTES:
            partial_counts, pending_bytes = [
                [_merge_counts(parts)] for parts in partial_counts
            ], 0
    keys, counts = zip(*map(_merge_counts, partial_counts), strict=True)
    return pa.record_batch(
        {
            "shard": [shard_id],
            "filter": [
                build_shard(
                    np.concatenate(keys), np.concatenate(counts), bits_per_event
                ).tobytes()
            ],
            "words": [keys[0].tobytes()],
            "counts": [counts[0].tobytes()],
            "types": [[len(order_counts) for order_counts in counts]],
            "tokens": [[int(order_counts.sum()) for order_counts in counts]],
        }
    )


def _merge_counts(
    parts: Sequence[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*parts, strict=True))
    sort_indices = np.argsort(keys, kind="stable")
    offsets = run_offsets(keys := keys[sort_indices])
    return keys[offsets[:-1]], row_sums(counts[sort_indices], offsets)


def _score_texts(
    texts: pa.Array, lookup: _LookupFn, totals: NgramTotals
) -> list[np.ndarray]:
    keys, valid_masks, offsets = _hash_ngrams(texts, len(totals.types))

    def get_counts(order: int) -> tuple[np.ndarray, np.ndarray]:
        distinct_keys, inverse = np.unique(
            keys[order - 1][valid_masks[order - 1]], return_inverse=True
        )
        estimates, exact_counts = lookup(order, distinct_keys)
        token_estimates = np.zeros(offsets[-1])
        token_estimates[valid_masks[order - 1]] = estimates[inverse]
        return token_estimates, exact_counts[inverse]

    ngram_counts, exact_counts = get_counts(1)
    smoothed_total = totals.tokens[0] + totals.types[0] + 1
    probs = (np.minimum(ngram_counts, totals.tokens[0]) + 1) / smoothed_total
    for order in range(2, len(keys) + 1):
        context_counts = np.roll(ngram_counts, 1) * valid_masks[order - 1]
        ngram_counts = np.minimum(
            get_counts(order)[0], np.minimum(ngram_counts, context_counts)
        )
        weights = (context_counts > 0) * (
            1 - (totals.types[order - 1] + 1) / (totals.tokens[order - 1] + 1)
        )
        probs = (
            weights * ngram_counts / np.maximum(context_counts, 1)
            + (1 - weights) * probs
        )
    base_scores = row_sums(np.log10((exact_counts + 1) / smoothed_total), offsets)
    return [
        np.diff(offsets),
        row_sums(exact_counts > 0, offsets),
        base_scores,
        row_sums(np.log10(probs), offsets),
    ]


def _build_lookup_requests(block: pa.Table, order: int, shards: int) -> pa.Table:
    requests = pa.Table.from_batches(
        _count_distinct_keys(combine_chunks(block["text"]), order, shards)
    ).drop_columns("counts")
    return requests.append_column("block", pa.repeat(block["block"][0], len(requests)))


def _serve_lookup_requests(
    batches: Iterator[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    """Serve the lookup requests that follow each shard's model row.

    Requests are streamed rather than buffered because every block requests the most frequent keys.
    """
    store = _ShardStore.of([], shards)
    for batch in batches:
        for start, end in pairwise(run_offsets(batch["shard"].to_numpy()).tolist()):
            requests = batch[start:end]
            if requests["filter"][0].is_valid:
                store = _ShardStore.of(requests[:1].to_pylist(), shards)
                requests = requests[1:]
            keys, offsets = unpack_binary(requests["keys"], np.uint64)
            estimates, counts = _lookup_counts([store], 1, keys)
            responses = requests.select(["shard", "order", "block"]).append_column(
                "estimates", pack_binary(estimates, offsets)
            )
            yield responses.append_column("counts", pack_binary(counts, offsets))


def _score_block(block: pa.Table, responses: pa.Table, totals: NgramTotals) -> pa.Table:
    def lookup(order: int, _: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Sorting by shard aligns the responses with the sorted keys that this block requested.
        sorted_responses = responses.filter(
            pc.equal(responses["order"], order)
        ).sort_by("shard")
        return (
            unpack_binary(sorted_responses["estimates"], np.float64)[0],
            unpack_binary(sorted_responses["counts"], np.int64)[0],
        )

    scores = _score_texts(combine_chunks(block["text"]), lookup, totals)
    return pa.table(
        [*block.select(DOCUMENT_KEY).columns, *scores], [*DOCUMENT_KEY, *_SCORE_TYPES]
    )
