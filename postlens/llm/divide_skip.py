"""T-occurrence search over one segment's inverted index.

DivideSkip (Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String
Searches", 2008) splits a query's posting lists into long and short lists. A set that occurs in T
lists must occur in enough of the short ones, so these are merged with heap-based MergeSkip to
generate candidates. Only the candidates are looked up in the long lists, by binary search.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from fractions import Fraction
from heapq import heapify, heappop, heappush

import numpy as np

from postlens.llm.ragged import RaggedArray, mark_run_starts
from postlens.llm.shingles import compute_min_overlap

# The paper's cost of a binary search relative to a heap step; it sets the number of long lists.
_PROBE_COST = 0.0085
_PROBES_PER_STEP = 2048


def merge_skip(
    posting_lists: Sequence[list[int]], min_occurrences: int
) -> Iterator[tuple[int, int]]:
    """Yield (value, count) for each value in at least ``min_occurrences`` of the sorted lists."""
    heap = [
        (values[0], list_id, 0)
        for list_id, values in enumerate(posting_lists)
        if values
    ]
    heapify(heap)
    while len(heap) >= min_occurrences:
        min_value = heap[0][0]
        popped = []
        while heap and heap[0][0] == min_value:
            popped.append(heappop(heap))
        if len(popped) >= min_occurrences:
            yield min_value, len(popped)
            target = min_value + 1
        else:
            popped += [heappop(heap) for _ in range(min_occurrences - 1 - len(popped))]
            target = heap[0][0]
        for _, list_id, position in popped:
            values = posting_lists[list_id]
            position = bisect_left(values, target, position)
            if position < len(values):
                heappush(heap, (values[position], list_id, position))


class InvertedIndex:
    """Maps each shingle to a posting list: the sorted ids of the sets that contain it.

    ``sizes`` are the full set sizes, in ascending order; ``sets`` may omit shingles that cannot
    occur in any query.
    """

    def __init__(self, sets: RaggedArray, sizes: np.ndarray) -> None:
        order = np.argsort(sets.values, kind="stable")
        is_first = mark_run_starts(sets.values[order])
        self._sizes = sizes
        self._shingles = sets.values[order[is_first]]
        self._lists = RaggedArray(
            sets.owners()[order], np.append(np.flatnonzero(is_first), len(order))
        )
        self._lengths = self._lists.lengths
        # Flatten the posting lists into one sorted array to allow vectorised binary search.
        self._postings = (np.cumsum(is_first) - 1) * len(sizes) + self._lists.values

    def similar(
        self, shingles: np.ndarray, query_size: int, threshold: Fraction, below: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and query overlaps of sets with id < ``below`` that meet the threshold."""
        empty_result = np.empty(0, np.int64), np.empty(0, np.int64)
        min_set_id = np.searchsorted(
            self._sizes, compute_min_overlap(threshold, query_size)
        )
        if min_set_id >= below:
            return empty_result
        min_overlaps = compute_min_overlap(
            threshold / (1 + threshold), self._sizes + query_size
        )
        min_occurrences = int(min_overlaps[min_set_id])
        positions = np.searchsorted(self._shingles, shingles)
        list_ids = positions[self._shingles.take(positions, mode="clip") == shingles]
        if len(list_ids) < min_occurrences:
            return empty_result

        list_ids = list_ids[np.argsort(self._lengths[list_ids])]
        n_long = int(
            min_occurrences / (_PROBE_COST * math.log2(self._lengths[list_ids[-1]]) + 1)
        )
        n_long = min(n_long, min_occurrences - 1)
        short_ids, long_ids = np.split(list_ids, [len(list_ids) - n_long])
        bounds = np.searchsorted(
            self._postings, short_ids[:, None] * len(min_overlaps) + [min_set_id, below]
        )
        short_lists = [
            self._lists.values[start:stop].tolist() for start, stop in bounds.tolist()
        ]
        merged = list(merge_skip(short_lists, min_occurrences - n_long))
        candidates, overlaps = np.array(merged, np.int64).reshape(-1, 2).T

        while True:
            can_meet_threshold = overlaps + len(long_ids) >= min_overlaps[candidates]
            candidates = candidates[can_meet_threshold]
            overlaps = overlaps[can_meet_threshold]
            if not len(candidates) or not len(long_ids):
                return candidates, overlaps
            probe_ids, long_ids = np.split(
                long_ids, [_PROBES_PER_STEP // len(candidates) + 1]
            )
            probe_keys = probe_ids[:, None] * len(min_overlaps) + candidates
            found_keys = self._postings.take(
                np.searchsorted(self._postings, probe_keys), mode="clip"
            )
            overlaps = overlaps + (found_keys == probe_keys).sum(axis=0)
