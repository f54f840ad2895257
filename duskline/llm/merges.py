"""Exact BPE merging: the pair with the lowest rank is always merged first, with ties broken left to right."""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np

from duskline.llm import ragged

LONG_PIECE_SYMBOLS = 64

# Sentinel appended to each piece. It appears in no merge rule, so merges never cross piece boundaries.
_END = 2**31 - 1


class MergeTable:
    """BPE merge rules (left id, right id, merged id), ordered by rank."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        self._rank_of = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(merges)
        }
        self._no_rank = len(merges)
        self._pairs, self._ranks = np.array(
            sorted([*self._rank_of.items(), (2**63 - 1, self._no_rank)])
        ).T.copy()
        self._merged = np.array([merged for _, _, merged in merges], np.int64)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Fully merge a batch of pieces, returning a flat array of token ids and each piece's offset into it."""
        counts = np.diff(offsets)
        is_short = counts <= LONG_PIECE_SYMBOLS
        results = self._merge_together(
            symbols[np.repeat(is_short, counts)],
            counts[is_short],
            np.flatnonzero(is_short),
        )
        for piece in np.flatnonzero(~is_short):
            ids = self._merge_alone(
                symbols[offsets[piece] : offsets[piece + 1]].tolist()
            )
            results.append(np.stack([np.full(len(ids), piece), ids]))
        pieces, ids = np.hstack(results)
        return ids[np.argsort(pieces, kind="stable")], ragged.counts_to_offsets(
            np.bincount(pieces, minlength=len(counts))
        )

    def _ranks_at(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        pairs = symbols[positions] << 32 | symbols.take(positions + 1, mode="wrap")
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._ranks[indices], self._no_rank
        )

    def _merge_together(
        self, symbols: np.ndarray, counts: np.ndarray, pieces: np.ndarray
    ) -> list[np.ndarray]:
        """Apply one merge to every unfinished piece per step. Returns two-row arrays of piece indices and token ids."""
        symbols = np.insert(symbols.astype(np.int64), np.cumsum(counts), _END)
        sizes = counts + 1
        ranks = self._ranks_at(symbols, np.arange(len(symbols)))
        results = [np.empty((2, 0), np.int64)]
        while len(pieces):
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)),
                ragged.counts_to_offsets(sizes)[:-1],
            )
            can_merge = best >> 32 < self._no_rank
            active = np.repeat(can_merge, sizes)
            finished = symbols[~active]
            results.append(
                np.stack(
                    [
                        np.repeat(pieces[~can_merge], sizes[~can_merge] - 1),
                        finished[finished != _END],
                    ]
                )
            )
            positions = best[can_merge] & 0xFFFFFFFF
            symbols[positions], ranks[positions], active[positions + 1] = (
                self._merged[ranks[positions]],
                -1,
                False,
            )
            symbols = symbols[active]
            ranks = ranks[active]
            pieces = pieces[can_merge]
            sizes = sizes[can_merge] - 1
            changed = (np.flatnonzero(ranks < 0)[:, None] - [0, 1]).ravel()
            ranks[changed] = self._ranks_at(symbols, changed)
        return results

    def _merge_alone(self, symbols: list[int]) -> list[int]:
        """Merge a single long piece in O(n log n), using a heap of pairs over a linked list."""
        symbols = [*symbols, _END]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))
        heap = []

        def rank_at(pos: int) -> int | None:
            return (
                None
                if symbols[pos] == _END
                else self._rank_of.get(symbols[pos] << 32 | symbols[next_pos[pos]])
            )

        def push_pair(pos: int) -> None:
            if (rank := rank_at(pos)) is not None:
                heapq.heappush(heap, (rank, pos))

        for pos in range(len(symbols)):
            push_pair(pos)
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank_at(pos) == rank:
                right_pos = next_pos[pos]
                symbols[pos], symbols[right_pos] = int(self._merged[rank]), _END
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                push_pair(prev_pos[pos])
                push_pair(pos)
        return [symbol for symbol in symbols if symbol != _END]
