"""Solve the T-occurrence problem: find the sets that appear in at least T of a query's posting lists.

Implements DivideSkip (Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String
Searches", 2008). The short lists are merged with a heap that skips ahead, and the resulting candidates are looked up
in the long lists by binary search.
"""

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np

from halfstar.llm.arrays import find_group_offsets

# The paper's coefficient for the cost of a binary search relative to a heap operation.
PROBE_COST = 0.0085

# Pairs of (set id, number of posting lists that contain it).
SearchMatches = Iterator[tuple[int, int]]


class InvertedIndex:
    """Maps each token to the sorted ids of the sets that contain it."""

    def __init__(self, tokens: np.ndarray, set_ids: np.ndarray, n_sets: int) -> None:
        order = np.lexsort((set_ids, tokens))
        self._n_sets = n_sets
        self._bounds = find_group_offsets(tokens[order])
        self._tokens = tokens[order[self._bounds[:-1]]]
        self._postings = memoryview(set_ids[order])
        # Offsetting postings by list id * n_sets keeps them globally sorted, so one search covers many lists.
        self._raised = (
            np.repeat(np.arange(len(self._tokens)) * n_sets, np.diff(self._bounds))
            + set_ids[order]
        )

    def search(
        self, query: np.ndarray, min_overlap: int, next_eligible: Callable[[int], int]
    ) -> SearchMatches:
        """Yield ``(set id, overlap)`` in id order for each eligible set with at least ``min_overlap`` query tokens.

        ``next_eligible(n)`` returns the first eligible set id that is at least ``n``, or ``n_sets`` if there is none.
        Eligibility may change between results.
        """
        list_ids = np.searchsorted(self._tokens, query)
        list_ids = list_ids[self._tokens.take(list_ids, mode="clip") == query]
        if len(list_ids) < min_overlap:
            return
        lengths = self._bounds[list_ids + 1] - self._bounds[list_ids]
        n_long = min(
            min_overlap - 1,
            int(min_overlap / (PROBE_COST * math.log2(lengths.max()) + 1)),
        )
        short_lists, long_lists = np.split(
            list_ids[np.argsort(lengths)], [len(list_ids) - n_long]
        )
        for candidate, count in self._merge_skip(
            short_lists, min_overlap - n_long, next_eligible
        ):
            probes = long_lists * self._n_sets + candidate
            count += np.count_nonzero(
                self._raised.take(np.searchsorted(self._raised, probes), mode="clip")
                == probes
            )
            if count >= min_overlap:
                yield candidate, int(count)

    def _merge_skip(
        self,
        list_ids: np.ndarray,
        min_overlap: int,
        next_eligible: Callable[[int], int],
    ) -> SearchMatches:
        postings = self._postings
        starts = self._bounds[list_ids].tolist()
        ends = self._bounds[list_ids + 1].tolist()
        heap = [(postings[pos], pos, end) for pos, end in zip(starts, ends)]
        heapify(heap)
        while len(heap) >= min_overlap:
            min_id, popped = heap[0][0], []
            while heap and heap[0][0] == min_id:
                popped.append(heappop(heap))
            if len(popped) >= min_overlap:
                if next_eligible(min_id) == min_id:
                    yield min_id, len(popped)
                target = next_eligible(min_id + 1)
            else:
                # No set id below the min_overlap-th smallest list head can appear in enough lists.
                popped += [heappop(heap) for _ in range(min_overlap - 1 - len(popped))]
                target = next_eligible(heap[0][0])
            if target == self._n_sets:
                return
            for _, pos, end in popped:
                if (pos := bisect_left(postings, target, pos, end)) < end:
                    heappush(heap, (postings[pos], pos, end))
