"""Block-max WAND (Ding and Suel, SIGIR 2011) with a fixed threshold, vectorised across queries.

Posting lists are split into blocks by entry range, and each block stores its maximum impact. A query first sums
these maxima per range and prunes the ranges that cannot reach the threshold. In the remaining ranges, cursors
pivot and skip as in WAND. Impacts are integers, so the results match exhaustive scoring exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from raillake.llm.batches import find_run_starts, runs, expand_ranges

BLOCK_ENTRIES = 8
CURSORS_AT_ONCE = 1 << 17


class BlockMaxIndex:
    """An inverted index built from (term, entry, impact) postings. Term ids must be contiguous and start at 0."""

    def __init__(self, terms: np.ndarray, entries: np.ndarray, impacts: np.ndarray):
        self._ranges = int(entries.max()) // BLOCK_ENTRIES + 1
        self._beyond = self._ranges * BLOCK_ENTRIES
        order = np.lexsort((entries, terms))
        self._keys = (terms * self._beyond + entries)[order]
        self._impacts = impacts[order]
        starts = find_run_starts(self._keys // BLOCK_ENTRIES)
        self._block_starts = np.append(starts, len(order))
        self._block_ranges = entries[order][starts] // BLOCK_ENTRIES
        self._block_maxima = np.maximum.reduceat(self._impacts, starts)
        self._first_blocks = np.append(
            find_run_starts(terms[order][starts]), len(starts)
        )

    def search(
        self, query_ids: np.ndarray, terms: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Return a 3 x N array (query, entry, score) of all matches scoring at least ``threshold``.

        The inputs list each query's distinct terms, in ascending query id order. ``threshold`` must be positive.
        """
        matches = [np.zeros((3, 0), np.int64)]
        block_counts = np.diff(self._first_blocks)[terms]
        query_starts = find_run_starts(query_ids)
        offsets = np.append(query_starts, len(query_ids))
        costs = np.add.reduceat(block_counts, query_starts) + self._ranges
        for start, end in runs(np.cumsum(costs) // CURSORS_AT_ONCE):
            batch = slice(offsets[start], offsets[end])
            block = expand_ranges(self._first_blocks[terms[batch]], block_counts[batch])
            lane = np.repeat(
                np.arange(end - start) * self._ranges, costs[start:end] - self._ranges
            )
            lane += self._block_ranges[block]
            candidates = np.flatnonzero(
                (np.bincount(lane, self._block_maxima[block]) >= threshold)[lane]
            )
            for lanes, entries, scores in self._pivot(
                lane[candidates], block[candidates], threshold
            ):
                matches.append(
                    np.array(
                        [
                            query_ids[query_starts[start + lanes // self._ranges]],
                            entries,
                            scores,
                        ]
                    )
                )
        return np.hstack(matches)

    def _pivot(
        self, lane: np.ndarray, block: np.ndarray, threshold: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Run WAND in each lane (a query and entry range pair), using one cursor per block."""
        cursor = self._block_starts[block]
        while len(lane):
            entry = self._keys[cursor] % self._beyond
            order = np.argsort(lane * BLOCK_ENTRIES + entry % BLOCK_ENTRIES)
            lane = lane[order]
            block = block[order]
            cursor = cursor[order]
            entry = entry[order]
            lane_starts = find_run_starts(lane)
            lane_sizes = np.diff(lane_starts, append=len(lane))
            max_impacts = self._block_maxima[block]
            upper_bounds = np.cumsum(max_impacts)
            upper_bounds -= np.repeat(
                (upper_bounds - max_impacts)[lane_starts], lane_sizes
            )
            pivot = np.minimum.reduceat(
                np.where(upper_bounds >= threshold, entry, self._beyond), lane_starts
            )

            # No entry before the pivot can reach the threshold, so advance the cursors to the pivot and score it.
            target = self._keys[cursor] - entry + np.repeat(pivot, lane_sizes)
            to_advance = np.flatnonzero(
                np.repeat(pivot < self._beyond, lane_sizes)
                & (self._keys[cursor] <= target)
            )
            cursor[to_advance] = np.searchsorted(
                self._keys, target[to_advance], side="right"
            )
            hits = to_advance[self._keys[cursor[to_advance] - 1] == target[to_advance]]
            impacts = np.zeros(len(lane), np.int64)
            impacts[hits] = self._impacts[cursor[hits] - 1]
            scores = np.add.reduceat(impacts, lane_starts)
            yield lane[lane_starts][scores >= threshold], pivot[
                scores >= threshold
            ], scores[scores >= threshold]

            is_active = np.repeat(pivot < self._beyond, lane_sizes) & (
                cursor < self._block_starts[block + 1]
            )
            lane = lane[is_active]
            block = block[is_active]
            cursor = cursor[is_active]
