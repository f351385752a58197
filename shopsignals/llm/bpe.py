"""Byte-level BPE encoding and decoding of a text column. Neither requires a shuffle."""

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopsignals.llm.batches import (
    split_batches,
    lists,
    lengths_to_offsets,
    pack,
    unpack_binary_array,
)
from shopsignals.llm.columns import null_to_empty
from shopsignals.llm.merging import BpeMerger, Ranks, build_merge_table
from shopsignals.llm.pretokenizer import Pretokenizer

DEFAULT_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
_SLICE_SIZE = 1 << 20
_CACHE_BYTES = 1 << 19


def load_ranks(path: str | None = None) -> Ranks:
    """Load a file with one base64 token and rank per line, by default from ``TOKENIZER_DIR``."""
    ranks_file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
    )
    entries = (line.split() for line in ranks_file.read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{ranks_file} does not rank every single byte")
    return ranks


def encode(
    docs: DataFrame,
    ranks: Ranks,
    text_col: str = "text",
    packed: bool = False,
    verify: bool = False,
) -> DataFrame:
    """Replace ``text_col`` with ``n_tokens``, ``token_ids`` and ``token_offsets``.

    Each offset is the token's start position in the UTF-8 text, so any slice of ids decodes to a
    known byte range. Ids and offsets are arrays or, if ``packed``, binary values of little-endian
    32-bit integers. ``verify`` adds a ``lossless`` round-trip check without the second Python
    worker per task that calling ``decode`` would require.

    There are no special tokens. Null or empty text produces no tokens, and invalid UTF-8 is
    replaced with U+FFFD. Existing columns with the output names are overwritten; all other columns
    are preserved.
    """
    output_type, to_arrow = ("binary", pack) if packed else ("array<int>", lists)
    token_schema = StructType.fromDDL(
        f"n_tokens long, token_ids {output_type}, token_offsets {output_type}"
    )
    if verify:
        token_schema.add("lossless", "boolean")
    sanitized_df = docs.drop(*token_schema.names).withColumn(
        text_col, F.make_valid_utf8(null_to_empty(text_col))
    )
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(
        (dict(ranks), build_merge_table(ranks))
    )
    pretokenizer = Pretokenizer()

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(*broadcast_tables.value, pretokenizer)
        for batch in split_batches(batches, text_col, _SLICE_SIZE):
            ids, token_offsets, id_offsets = encoder.encode(batch[text_col])
            token_ids = to_arrow(ids, id_offsets)
            columns = [
                pa.array(np.diff(id_offsets)),
                token_ids,
                to_arrow(token_offsets, id_offsets),
            ]
            if verify:
                columns.append(
                    pc.equal(_decode_column(token_ids, encoder.tokens), batch[text_col])
                )
            for name, column in zip(token_schema.names, columns):
                batch = batch.append_column(name, column)
            yield batch.drop_columns([text_col])

    return sanitized_df.mapInArrow(
        encode_batches, StructType([*sanitized_df.drop(text_col).schema, *token_schema])
    )


def decode(
    encoded_df: DataFrame, ranks: Ranks, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode ``ids_col`` (array or packed) to bytes, adding or overwriting ``decoded``.

    The result is null if the ids are null or contain a null, a truncated id or an id missing from
    ``ranks``.
    """
    input_df = encoded_df.drop("decoded")
    broadcast_tokens = input_df.sparkSession.sparkContext.broadcast(
        build_token_table(ranks)
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, ids_col, _SLICE_SIZE):
            yield batch.append_column(
                "decoded", _decode_column(batch[ids_col], broadcast_tokens.value)
            )

    return input_df.mapInArrow(
        decode_batches, StructType([*input_df.schema]).add("decoded", "binary")
    )


class Encoder:
    """BPE encoder for text arrays. Merges each distinct uncached piece once per array.

    The cache is seeded with the vocabulary, since a piece that is already a token needs no merging.
    New pieces are then cached in first-seen order until it is full; frequent pieces tend to appear
    early enough to be included.
    """

    def __init__(
        self, ranks: Ranks, merge_table: np.ndarray, pretokenizer: Pretokenizer
    ):
        self._pretokenizer = pretokenizer
        self._merger = BpeMerger(ranks, merge_table)
        self.tokens = build_token_table(ranks)
        self._token_bytes = pc.binary_length(self.tokens).fill_null(0).to_numpy()
        self._cached_pieces = pa.array(list(ranks), pa.binary())
        self._cached_ids = pack(
            np.fromiter(ranks.values(), np.int32), np.arange(len(ranks) + 1)
        )
        self._cache_limit = self._cached_pieces.nbytes + _CACHE_BYTES

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return flat token ids, their byte offsets within each text, and per-text id offsets."""
        data, text_offsets = unpack_binary_array(texts)
        piece_offsets = self._pretokenizer.piece_offsets(data, text_offsets)
        pieces = pack(data, piece_offsets).dictionary_encode()
        packed, packed_offsets = unpack_binary_array(
            self._packed_ids(pieces.dictionary).take(pieces.indices)
        )
        ids = packed.view(np.int32)
        id_offsets = (
            packed_offsets[np.searchsorted(piece_offsets, text_offsets)] // ids.itemsize
        )
        token_offsets = lengths_to_offsets(self._token_bytes.take(ids))[:-1]
        token_offsets -= np.repeat(text_offsets[:-1], np.diff(id_offsets))
        return ids, token_offsets.astype(np.int32), id_offsets

    def _packed_ids(self, pieces: pa.Array) -> pa.Array:
        indices = pc.index_in(pieces, self._cached_pieces).fill_null(-1).to_numpy()
        is_cache_miss = indices < 0
        new_pieces = pieces.filter(is_cache_miss)
        all_ids = pa.concat_arrays([self._cached_ids, self._merger.merge(new_pieces)])
        indices = np.where(
            is_cache_miss, len(self._cached_ids) + np.cumsum(is_cache_miss) - 1, indices
        )
        if self._cached_pieces.nbytes < self._cache_limit:
            self._cached_pieces = pa.concat_arrays([self._cached_pieces, new_pieces])
            self._cached_ids = all_ids
        return all_ids.take(indices)


def build_token_table(ranks: Ranks) -> pa.Array:
    """Build an id-to-bytes lookup table with nulls for unused ids and a trailing null sentinel."""
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array([tokens.get(rank) for rank in range(max(tokens) + 2)], pa.binary())


def _decode_column(column: pa.Array, token_table: pa.Array) -> pa.Array:
    unknown_id = len(token_table) - 1
    if pa.types.is_nested(column.type):
        is_valid = column.is_valid()
        ids = column.flatten().fill_null(unknown_id).to_numpy()
        offsets = lengths_to_offsets(
            pc.list_value_length(column).fill_null(0).to_numpy()
        )
    else:
        is_valid = pc.binary_length(column).fill_null(1).to_numpy() % 4 == 0
        data, byte_offsets = unpack_binary_array(pc.if_else(is_valid, column, b""))
        ids, offsets = data.view("<i4"), byte_offsets // 4
    tokens = token_table.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
    return pc.if_else(is_valid, pc.binary_join(lists(tokens, offsets), b""), None)
