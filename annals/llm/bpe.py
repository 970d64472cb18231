"""Byte-level BPE tokenization over a ranked vocabulary, producing the same token ids as tiktoken.

A regex pre-tokenizes each text into pieces, and a task encodes each distinct piece once. Pieces of similar
length are bucketed into a padded matrix. Each pass merges the leftmost lowest-rank pair in every row,
shrinking the matrix by one column.
"""

from __future__ import annotations

import base64
import heapq
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from annals.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    list_offsets,
    to_list_array,
    pack_binary,
    concat_ranges,
    unpack_binary,
)
from annals.llm.frames import batched_arrow_udf, valid_utf8_text, with_struct_fields

# Pre-tokenization regex of the public GPT-2 style vocabularies: contractions, words, numbers, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_TOKEN_ID_DTYPE = np.dtype("<u4")
_BUCKET_WIDTHS = (0, 4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256)
# Sentinel used as matrix padding and as the rank of a pair that cannot be merged.
_NO_RANK = np.iinfo(np.int32).max
_EMPTY_SLOT = np.uint64(np.iinfo(np.uint64).max)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a rank file with one base64 token and its rank per line. Only the driver needs access to the file."""
    entries = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def encode(
    docs_df: DataFrame,
    ranks: dict[bytes, int],
    pattern: str = SPLIT_PATTERN,
    packed: bool = False,
    decoded: bool = False,
) -> DataFrame:
    """Tokenize each text in full, adding ``ids`` and ``n_tokens``. Special tokens are treated as ordinary text.

    ``ids`` is an array or, if ``packed``, a single binary value of little-endian unsigned 32-bit integers.
    ``decoded`` also adds the output of :func:`decode`, without needing a second Python worker per task.

    Ties between pairs are broken by merging the leftmost first. Null or empty text produces no tokens. Each row is
    encoded independently, regardless of its other columns. Existing columns with the same names as the output
    columns are replaced. Empty input returns an empty DataFrame.
    """
    if regex.compile(pattern).groups:
        raise ValueError("the split pattern must not capture groups")
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs a token for every byte")
    broadcast_tables = docs_df.sparkSession.sparkContext.broadcast(
        (_build_decode_table(ranks), *_build_pair_table(ranks))
    )

    def encode_batch(texts):
        encoder = _Encoder(*broadcast_tables.value)
        ids, offsets = encoder.encode(texts, pattern)
        ids_column = (
            pack_binary(ids.astype(_TOKEN_ID_DTYPE), offsets)
            if packed
            else to_list_array(ids, offsets)
        )
        return (
            ids_column,
            np.diff(offsets),
            *([_decode(ids_column, encoder.tokens)] if decoded else []),
        )

    output_schema = f"ids {'binary' if packed else 'array<int>'}, n_tokens long{', decoded binary' if decoded else ''}"
    return with_struct_fields(
        docs_df, batched_arrow_udf(encode_batch, output_schema)(valid_utf8_text())
    )


def decode(encoded_df: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Decode the packed or array ``ids`` column to bytes, adding or replacing the ``decoded`` column.

    The result is null if ``ids`` is null or contains a null or out-of-vocabulary id.
    """
    broadcast_table = encoded_df.sparkSession.sparkContext.broadcast(
        _build_decode_table(ranks)
    )
    decode_udf = batched_arrow_udf(
        lambda ids_column: [_decode(ids_column, broadcast_table.value)],
        "decoded binary",
    )
    return with_struct_fields(encoded_df, decode_udf("ids"))


def _decode(ids_column: pa.Array, tokens_by_id: pa.Array) -> pa.Array:
    if pa.types.is_nested(ids_column.type):
        ids = ids_column.flatten().fill_null(-1).to_numpy()
        offsets = list_offsets(ids_column)
    else:
        ids, offsets = unpack_binary(ids_column, _TOKEN_ID_DTYPE)
    tokens = tokens_by_id.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(tokens_by_id)))
    )
    return pc.if_else(
        ids_column.is_valid(), pc.binary_join(to_list_array(tokens, offsets), b""), None
    )


class _Encoder:
    def __init__(self, tokens: pa.Array, pair_keys: np.ndarray, pair_ranks: np.ndarray):
        self.tokens = tokens
        self.pair_keys = pair_keys
        self.pair_ranks = pair_ranks
        self.byte_ids = self._token_ids(
            pack_binary(np.arange(256, dtype=np.uint8), np.arange(257))
        )

    def encode(self, texts: pa.Array, pattern: str) -> tuple[np.ndarray, np.ndarray]:
        pretokenize = regex.compile(pattern).findall
        piece_lists = [
            pretokenize(text, concurrent=False) for text in texts.to_pylist()
        ]
        pieces = pa.array(
            list(chain.from_iterable(piece_lists)), pa.string()
        ).dictionary_encode()
        encoded = self._encode_pieces(pieces.dictionary.cast(pa.binary())).take(
            pieces.indices
        )
        return (
            encoded.flatten().to_numpy(),
            list_offsets(encoded)[
                lengths_to_offsets([len(row) for row in piece_lists])
            ],
        )

    def _token_ids(self, pieces: pa.Array) -> np.ndarray:
        return pc.index_in(pieces, self.tokens).fill_null(_NO_RANK).to_numpy()

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids. A piece in the vocabulary maps to its own id, even if no merges produce it."""
        data, offsets = unpack_binary(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        piece_ids = self._token_ids(pieces)
        is_token = piece_ids != _NO_RANK
        # A piece never has more tokens than bytes, so its ids can be stored at its byte offsets.
        ids = np.full(len(data), _NO_RANK, np.int32)
        ids[starts[is_token]] = piece_ids[is_token]
        starts = starts[~is_token]
        lengths = lengths[~is_token]
        for prev_width, width in pairwise(_BUCKET_WIDTHS):
            in_bucket = (lengths > prev_width) & (lengths <= width)
            byte_indices = concat_ranges(starts[in_bucket], lengths[in_bucket])
            valid_mask = np.arange(width) < lengths[in_bucket, None]
            matrix = np.full(valid_mask.shape, _NO_RANK, np.int32)
            matrix[valid_mask] = self.byte_ids[data[byte_indices]]
            ids[byte_indices] = self._merge_rows(matrix)[valid_mask]
        for index in np.flatnonzero(lengths > _BUCKET_WIDTHS[-1]):
            piece_slice = slice(starts[index], starts[index] + lengths[index])
            ids[piece_slice] = self._merge_long(
                self.byte_ids[data[piece_slice]].tolist()
            )
        has_id = ids != _NO_RANK
        return to_list_array(ids[has_id], lengths_to_offsets(has_id)[offsets])

    def _merge_rows(self, matrix: np.ndarray) -> np.ndarray:
        """Apply BPE merges to each row until no mergeable pairs remain. The result is padded to the input shape."""
        merged = np.full_like(matrix, _NO_RANK)
        rows = np.arange(len(matrix))
        ids = np.pad(matrix, ((0, 0), (1, 1)), constant_values=_NO_RANK)
        ranks = self._ranks(ids[:, :-1], ids[:, 1:])
        while len(rows):
            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(rows)), merge_pos]
            done, active = np.flatnonzero(min_ranks == _NO_RANK), np.flatnonzero(
                min_ranks != _NO_RANK
            )
            merged[rows[done], : ids.shape[1] - 2] = ids[done, 1:-1]
            rows, merge_pos, min_ranks, ids, ranks = (
                values.take(active, axis=0)
                for values in (rows, merge_pos, min_ranks, ids, ranks)
            )

            prefix_mask = np.arange(ranks.shape[1]) < merge_pos[:, None]
            ids = np.where(prefix_mask, ids[:, :-1], ids[:, 1:])
            ranks = np.where(prefix_mask[:, :-1], ranks[:, :-1], ranks[:, 1:])
            row_indices = np.arange(len(rows))
            ids[row_indices, merge_pos] = min_ranks
            ranks[row_indices, merge_pos - 1] = self._ranks(
                ids[row_indices, merge_pos - 1], min_ranks
            )
            ranks[row_indices, merge_pos] = self._ranks(
                min_ranks, ids[row_indices, merge_pos + 1]
            )
        return merged

    def _merge_long(self, ids: list[int]) -> list[int]:
        """Apply BPE merges to a long piece using a heap, avoiding the quadratic cost of one merge per pass."""
        ids = [_NO_RANK, *ids, _NO_RANK]
        prev_pos = list(range(-1, len(ids) - 1))
        next_pos = list(range(1, len(ids) + 1))

        def get_pair_rank(left: int) -> int:
            return self._rank_of_key.get(
                ids[left] << 32 | ids[next_pos[left]], _NO_RANK
            )

        heap = sorted((get_pair_rank(left), left) for left in range(len(ids) - 1))
        while (candidate := heapq.heappop(heap))[0] != _NO_RANK:
            rank, left = candidate
            if rank == get_pair_rank(left):
                right = next_pos[left]
                ids[left], ids[right] = rank, _NO_RANK
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                for changed_pos in (prev_pos[left], left):
                    heapq.heappush(heap, (get_pair_rank(changed_pos), changed_pos))
        return ids[1:-1]

    @cached_property
    def _rank_of_key(self) -> dict[int, int]:
        occupied = self.pair_keys != _EMPTY_SLOT
        return dict(
            zip(
                self.pair_keys[occupied].tolist(),
                self.pair_ranks[occupied].tolist(),
                strict=True,
            )
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up pair ranks in the hash table, using linear probing until the key or an empty slot is found."""
        keys = (left.astype(np.uint64) << 32 | right.astype(np.uint64)).ravel()
        slots = _hash_to_slots(keys, len(self.pair_keys))
        slot_keys = self.pair_keys[slots]
        pending = np.flatnonzero((slot_keys != keys) & (slot_keys != _EMPTY_SLOT))
        while len(pending):
            slots[pending] = (slots[pending] + 1) % len(self.pair_keys)
            slot_keys = self.pair_keys[slots[pending]]
            pending = pending[(slot_keys != keys[pending]) & (slot_keys != _EMPTY_SLOT)]
        return self.pair_ranks[slots].reshape(left.shape)


def _build_decode_table(ranks: dict[bytes, int]) -> pa.Array:
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array([tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary())


def _build_pair_table(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Build an open-addressing hash table mapping each mergeable pair of token ids to the merged token's rank."""
    pairs = {
        ranks[token[:split_pos]] << 32 | ranks[token[split_pos:]]: rank
        for token, rank in ranks.items()
        for split_pos in range(1, len(token))
        if token[:split_pos] in ranks and token[split_pos:] in ranks
    }
    table_size = 4 * len(pairs) + 1
    table_keys = np.full(table_size, _EMPTY_SLOT)
    table_ranks = np.full(table_size, _NO_RANK, np.int32)
    keys = np.fromiter(pairs, np.uint64)
    values = np.fromiter(pairs.values(), np.int32)
    slots = _hash_to_slots(keys, table_size)
    while len(keys):
        is_empty = table_keys[slots] == _EMPTY_SLOT
        table_keys[slots[is_empty]] = keys[is_empty]
        inserted = table_keys[slots] == keys
        table_ranks[slots[inserted]] = values[inserted]
        keys = keys[~inserted]
        values = values[~inserted]
        slots = (slots[~inserted] + 1) % table_size
    return table_keys, table_ranks


def _hash_to_slots(keys: np.ndarray, table_size: int) -> np.ndarray:
    return (((keys * GOLDEN_RATIO_64) >> 32) * table_size >> 32).view(np.int64)
