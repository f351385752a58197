"""BPE merging: merge the lowest-ranked adjacent pair, leftmost first, until no merge applies."""

import heapq
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa

from shopsignals.llm.batches import lengths_to_offsets, pack, unpack_binary_array

Ranks = Mapping[bytes, int]

_MAX_MATRIX_PIECE_LENGTH = 48
_NO_RANK = np.iinfo(np.int32).max


def build_merge_table(ranks: Ranks) -> np.ndarray:
    """Return a (left id, right id, merged id) row per split of a token into two known tokens."""
    splits = ((token[:i], token[i:]) for token in ranks for i in range(1, len(token)))
    merges = [
        (ranks[a], ranks[b], ranks[a + b])
        for a, b in splits
        if a in ranks and b in ranks
    ]
    return np.array(merges, np.int32).reshape(-1, 3)


class BpeMerger:
    """Applies BPE merges, vectorized across short pieces and with a heap for each long piece."""

    def __init__(self, ranks: Ranks, merge_table: np.ndarray):
        self._ranks = ranks
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = pd.Index(_pair_keys(merge_table[:, 0], merge_table[:, 1]))
        self._joined = np.append(merge_table[:, 2], np.int32(_NO_RANK))

    def merge(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece, packed as 32-bit integers."""
        data, offsets = unpack_binary_array(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        # Write each piece's ids at its byte offset; a piece never has more ids than bytes.
        ids = np.full(len(data), -1, np.int32)
        for piece_starts, tokens in self._merge_short(data, starts, lengths):
            ids[piece_starts[:, None] + np.arange(tokens.shape[1])] = tokens
        for piece_idx in np.flatnonzero(lengths > _MAX_MATRIX_PIECE_LENGTH):
            tokens = self._merge_long(pieces[piece_idx].as_py())
            ids[starts[piece_idx] : starts[piece_idx] + len(tokens)] = tokens
        return pack(ids[ids >= 0], lengths_to_offsets(ids >= 0)[offsets])

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        merge_indices = self._pairs.get_indexer(_pair_keys(left, right).ravel())
        return self._joined[merge_indices].reshape(left.shape)

    def _merge_short(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start offsets and tokens of fully merged pieces, one matrix per token count.

        Each pass merges one pair in every row, shrinking the matrix by one column. Pieces whose
        byte length equals the new width are then appended as new rows.
        """
        max_width = lengths.max(initial=1, where=lengths <= _MAX_MATRIX_PIECE_LENGTH)
        active_starts = starts[:0]
        tokens = np.empty((0, max_width), np.int32)
        ranks = tokens[:, 1:]
        for width in range(max_width, 0, -1):
            new_starts = starts[lengths == width]
            new_tokens = self._byte_ids[data[new_starts[:, None] + np.arange(width)]]
            active_starts = np.append(active_starts, new_starts)
            tokens = np.vstack([tokens, new_tokens])
            if width == 1:
                yield active_starts, tokens
                return
            ranks = np.vstack(
                [ranks, self._rank_of(new_tokens[:, :-1], new_tokens[:, 1:])]
            )
            merge_pos = ranks.argmin(axis=1)
            merged_ids = ranks[np.arange(len(merge_pos)), merge_pos]
            can_merge = merged_ids != _NO_RANK
            yield active_starts[~can_merge], tokens[~can_merge]

            keep_mask = (np.arange(width) != merge_pos[:, None]) & can_merge[:, None]
            active_starts = active_starts[can_merge]
            merge_pos = merge_pos[can_merge]
            merged_ids = merged_ids[can_merge]
            tokens = tokens[keep_mask].reshape(len(merge_pos), width - 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(len(merge_pos), width - 2)
            tokens[np.arange(len(merge_pos)), merge_pos] = merged_ids
            for pair_pos in (merge_pos - 1, merge_pos):
                rows = np.flatnonzero((pair_pos >= 0) & (pair_pos < width - 2))
                cols = pair_pos[rows]
                ranks[rows, cols] = self._rank_of(
                    tokens[rows, cols], tokens[rows, cols + 1]
                )

    def _merge_long(self, piece: bytes) -> list[int]:
        size, get_rank = len(piece), self._ranks.get
        # Linked list of tokens, indexed by start offset: its end and the previous token's start.
        ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        pairs = ((get_rank(piece[i : i + 2]), i, i + 1, i + 2) for i in range(size - 1))
        heap = sorted(pair for pair in pairs if pair[0] is not None)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if (
                start
                and (rank := get_rank(piece[prev_starts[start] : end])) is not None
            ):
                heapq.heappush(heap, (rank, prev_starts[start], start, end))
            if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
                heapq.heappush(heap, (rank, start, end, ends[end]))
        return [
            get_rank(piece[start:end]) for start, end in enumerate(ends[:size]) if end
        ]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right
