"""Byte-pair encoding (BPE) merges for pre-tokens, using a min-heap over a doubly linked list.

Each byte starts as a list node, and the heap holds the merge rank of each adjacent pair. The lowest-ranked pair is
merged, leftmost first on ties, until no pair forms a token. A merge updates only three entries, so encoding stays
O(n log n) even for a pre-token of a million bytes.
"""

from collections.abc import Callable, Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa

from tagloom.functions.matrices import as_list_array
from tagloom.llm.perfect_hash import PerfectHash
from tagloom.llm.texts import get_bytes_and_offsets, mix64

# Pre-tokens of up to 2 ** _MAX_LEVELS bytes are merged in vectorized batches. Longer ones are too rare to benefit.
_MAX_LEVELS = 7
_NO_PAIR = np.iinfo(np.int32).max


class PairMerger:
    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = dict(ranks)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        splits = (
            (token[:i], token[i:], token)
            for token in ranks
            for i in range(1, len(token))
        )
        pairs = [
            [ranks[part] for part in split]
            for split in splits
            if split[0] in ranks and split[1] in ranks
        ]
        # Add a sentinel pair that never occurs, so the lookup table is never empty.
        left, right, merged = np.array([*pairs, (_NO_PAIR, _NO_PAIR, 0)], np.int32).T
        keys = _hash_pairs(left, right)
        self._pair_hash = PerfectHash(keys)
        slot_order = np.argsort(self._pair_hash.slots(keys))
        self._pair_in_slot = keys[slot_order]
        self._rank_in_slot = merged[slot_order]

    def merge(self, pretokens: pa.Array) -> pa.ListArray:
        """Return the token ids of each pre-token."""
        data, offsets = get_bytes_and_offsets(pretokens)
        starts, sizes = offsets[:-1], np.diff(offsets)
        levels = np.searchsorted(1 << np.arange(_MAX_LEVELS + 1), sizes).astype(np.int8)
        groups = [np.flatnonzero(levels == level) for level in range(_MAX_LEVELS + 2)]
        id_lists = [
            self._merge_together(data, starts[rows], sizes[rows], level)
            for level, rows in enumerate(groups[:-1])
        ]
        long_ids = (
            merge_bytes(self._ranks.get, pretoken)
            for pretoken in pretokens.take(groups[-1]).to_pylist()
        )
        return pa.concat_arrays([*id_lists, pa.array(long_ids, id_lists[0].type)]).take(
            np.argsort(np.concatenate(groups))
        )

    def _merge_together(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, levels: int
    ) -> pa.ListArray:
        """Run a vectorized ``merge_bytes`` over many pre-tokens, each in a row of ``2 * 2 ** levels`` cells.

        Each row is a tournament tree. The second half has one leaf per byte, and in the first half cell ``i`` holds
        the minimum of cells ``2i`` and ``2i + 1``. An entry packs a pair's rank (high bits) and position (low bits).
        """
        width = 1 << levels
        row_starts = 2 * width * np.arange(len(sizes))
        positions = np.arange(width)
        row_idx, byte_idx = np.nonzero(positions < sizes[:, None])
        leaves = row_starts[row_idx] + width + byte_idx
        is_last = byte_idx + 1 == sizes[row_idx]
        # Cell 0 is never a leaf, so it serves as the null pointer at both ends of a pre-token.
        ids, next_idx, prev_idx = np.zeros((3, 2 * width * len(sizes)), np.int32)
        ids[leaves] = self._byte_ids[data[starts[row_idx] + byte_idx]]
        next_idx[leaves], prev_idx[leaves] = (leaves + 1) * ~is_last, (leaves - 1) * (
            byte_idx > 0
        )

        def compute_entries(lefts: np.ndarray) -> np.ndarray:
            rights = next_idx[lefts]
            keys = _hash_pairs(ids[lefts], ids[rights])
            slots = self._pair_hash.slots(keys)
            is_token = (self._pair_in_slot[slots] == keys) & (rights > 0)
            return np.where(
                is_token,
                self._rank_in_slot[slots] << levels | lefts & width - 1,
                _NO_PAIR,
            )

        def update_heap(changed: np.ndarray, values: np.ndarray | int) -> None:
            row_start = changed & -2 * width
            cell = changed & 2 * width - 1
            heap[changed] = values
            for _ in range(levels):
                values = np.minimum(values, heap[row_start + (cell ^ 1)])
                cell = cell >> 1
                heap[row_start + cell] = values

        heap = np.full(len(ids), _NO_PAIR, np.int32)
        heap[leaves], trees = compute_entries(leaves), heap.reshape(-1, 2 * width)
        for low in reversed(1 << np.arange(levels)):
            trees[:, low : 2 * low] = np.minimum(
                trees[:, 2 * low : 4 * low : 2], trees[:, 2 * low + 1 : 4 * low : 2]
            )

        while len(row_starts := row_starts[heap[row_starts + 1] != _NO_PAIR]):
            min_entry = heap[row_starts + 1]
            left = row_starts + width + (min_entry & width - 1)
            right = next_idx[left].astype(np.intp)
            prev = prev_idx[left].astype(np.intp)
            ids[left], ids[right], next_idx[left] = (
                min_entry >> levels,
                -1,
                next_idx[right],
            )
            prev_idx[next_idx[left]] = left
            update_heap(right, _NO_PAIR)
            for changed in (left, prev[prev > 0]):
                update_heap(changed, compute_entries(changed))
        is_live = ids[leaves] >= 0
        return as_list_array(
            pa.array(ids[leaves[is_live]]),
            np.bincount(row_idx[is_live], minlength=len(sizes)),
        )


def merge_bytes(
    get_rank: Callable[[bytes], int | None], pretoken: bytes
) -> tuple[int, ...]:
    """Return the token ids of a single pre-token. Each list node is indexed by the offset of its first byte."""
    size = len(pretoken)
    next_idx = list(range(1, size + 1))
    prev_idx = list(range(-1, size))
    # Current rank of each node paired with its successor. Heap entries that no longer match are stale and skipped.
    pair_ranks = [
        *(get_rank(pretoken[start : start + 2]) for start in range(size - 1)),
        None,
    ]
    heap = [(rank, start) for start, rank in enumerate(pair_ranks) if rank is not None]
    heapify(heap)
    while heap:
        rank, start = heappop(heap)
        if pair_ranks[start] != rank:
            continue
        pair_ranks[start] = pair_ranks[next_idx[start]] = None
        end = next_idx[start] = next_idx[next_idx[start]]
        prev_idx[end] = start
        if (
            end < size
            and (rank := get_rank(pretoken[start : next_idx[end]])) is not None
        ):
            pair_ranks[start] = rank
            heappush(heap, (rank, start))
        if start:
            prev = prev_idx[start]
            rank = pair_ranks[prev] = get_rank(pretoken[prev:end])
            if rank is not None:
                heappush(heap, (rank, prev))
    ids, start = [], 0
    while start < size:
        ids.append(get_rank(pretoken[start : next_idx[start]]))
        start = next_idx[start]
    return tuple(ids)


def _hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix64(left.astype(np.uint64) << 32 | right.astype(np.uint64))
