"""An R-tree for inner product search, bulk-loaded with Sort-Tile-Recursive (Leutenegger, Lopez and Edgington, 1997).

Along each axis, the product of a query coordinate with any point in a bounding box lies between its products with the
box's minimum and maximum. Summing these intervals gives lower and upper bounds on every score in the box.
"""

import heapq
import math
from collections.abc import Callable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from docketry.llm.vectors import SCORE_LIMIT, exact_dot_products

# Takes query indices and row indices, and returns a boolean matrix marking the eligible pairs.
BoxPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Relative padding for bounding boxes, chosen to be well above floating-point rounding error.
_EPSILON = 1e-9
_PROBES_PER_QUEUE = 512


class _Node(NamedTuple):
    """An internal node with its children's bounding boxes. Each child is a node or a leaf array of row indices."""

    centres: np.ndarray
    half_widths: np.ndarray
    children: list


class RTree:
    """An index over a non-empty set of integer-valued vectors.

    Attributes:
        pairs_scored: Total number of query-row scores computed across all searches.
    """

    def __init__(self, vectors: np.ndarray, leaf_size: int = 128, fanout: int = 16):
        self.pairs_scored = 0
        self._vectors = vectors
        entries = _sort_tile_partition(vectors, leaf_size)
        mins, maxs = _compute_bounding_boxes(entries, vectors, vectors)
        while len(entries) > 1 or not isinstance(entries[0], _Node):
            centres = mins / 2 + maxs / 2
            half_widths = maxs / 2 - mins / 2 + _EPSILON * np.maximum(-mins, maxs)
            groups = _sort_tile_partition(centres, fanout)
            entries = [
                _Node(centres[group], half_widths[group], [entries[i] for i in group])
                for group in groups
            ]
            mins, maxs = _compute_bounding_boxes(groups, mins, maxs)
        (self._root,) = entries

    def search(
        self,
        queries: np.ndarray,
        lowest: np.ndarray,
        highest: np.ndarray,
        k: int,
        predicate: BoxPredicate,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the range index, row index and score of the top ``k`` rows in each score range.

        ``lowest`` and ``highest`` are inclusive bounds, holding either one range or a row of ranges per query. Ranges
        are indexed in row-major order, and ranges of the same query reuse its scores. Ties are broken by the lower row
        index. Nearby queries share a priority queue, so each node is visited once per batch of queries.
        """
        top_k = _TopK(lowest.ravel(), k, len(self._vectors))
        thresholds, highest = (
            bounds.reshape(len(queries), -1) for bounds in (top_k.floors, highest)
        )
        for query_batch in _sort_tile_partition(queries, _PROBES_PER_QUEUE):
            for active, rows in self._leaves(queries, query_batch, thresholds, highest):
                scores = exact_dot_products(queries[active], self._vectors[rows])
                self.pairs_scored += scores.size
                lower = thresholds[active].min(axis=1, keepdims=True)
                upper = highest[active].max(axis=1, keepdims=True)
                query_idx, row_idx = np.nonzero(
                    (scores >= lower) & (scores <= upper) & predicate(active, rows)
                )
                query_idx, rows, scores = (
                    active[query_idx],
                    rows[row_idx],
                    scores[query_idx, row_idx],
                )
                pairs, ranges = np.nonzero(
                    (scores[:, None] >= thresholds[query_idx])
                    & (scores[:, None] <= highest[query_idx])
                )
                top_k.offer(
                    query_idx[pairs] * thresholds.shape[1] + ranges,
                    rows[pairs],
                    scores[pairs],
                )
        return top_k.found()

    def _leaves(
        self,
        queries: np.ndarray,
        active: np.ndarray,
        thresholds: np.ndarray,
        highest: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the candidate query indices and the row indices of each leaf, in descending order of upper bound.

        The caller may raise ``thresholds`` in place during iteration. A box whose upper bound equals a threshold is
        not pruned, because one of its rows may win the tie-break. Bounds are clipped to the same limits as scores.
        """

        def overlaps_range(query_idx: np.ndarray, bounds: np.ndarray) -> np.ndarray:
            return ~(
                (bounds[:, 1:] < thresholds[query_idx])
                | (bounds[:, :1] > highest[query_idx])
            ).all(axis=1)

        tiebreaker = count()
        queue = [
            (
                -math.inf,
                next(tiebreaker),
                self._root,
                active,
                np.array([[-math.inf, math.inf]]),
            )
        ]
        while queue:
            _, _, entry, active, bounds = heapq.heappop(queue)
            active = active[overlaps_range(active, bounds)]
            if not len(active):
                continue
            if not isinstance(entry, _Node):
                yield active, entry
                continue
            midpoints = entry.centres @ queries[active].T
            radii = entry.half_widths @ np.abs(queries[active]).T
            intervals = np.stack([midpoints - radii, midpoints + radii], axis=-1).clip(
                -SCORE_LIMIT, SCORE_LIMIT
            )
            for child, bounds in zip(entry.children, intervals):
                if (mask := overlaps_range(active, bounds)).any():
                    bounds = bounds[mask]
                    heapq.heappush(
                        queue,
                        (
                            -bounds[:, 1].max(),
                            next(tiebreaker),
                            child,
                            active[mask],
                            bounds,
                        ),
                    )


class _TopK:
    """Tracks the top ``k`` rows for each score range.

    ``floors`` holds each range's pruning threshold: initially its lower bound, then its k-th best score once it has
    ``k`` rows.
    """

    def __init__(self, lowest: np.ndarray, k: int, row_count: int):
        self.floors = lowest.copy()
        self._vacant = row_count
        self._rows = np.full((len(lowest), k), row_count)
        self._scores = np.full((len(lowest), k), -SCORE_LIMIT)

    def offer(
        self, range_idx: np.ndarray, rows: np.ndarray, scores: np.ndarray
    ) -> None:
        updated = np.unique(range_idx)
        k = self._rows.shape[1]
        range_idx = np.append(range_idx, np.repeat(updated, k))
        rows = np.append(rows, self._rows[updated])
        scores = np.append(scores, self._scores[updated])
        order = np.lexsort((rows, -scores, range_idx))
        top_idx = order[
            np.searchsorted(range_idx[order], updated)[:, None] + np.arange(k)
        ]
        self._rows[updated], self._scores[updated] = rows[top_idx], scores[top_idx]
        self.floors[updated] = np.maximum(
            self.floors[updated], self._scores[updated, -1]
        )

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        range_idx, ranks = np.nonzero(self._rows != self._vacant)
        return range_idx, self._rows[range_idx, ranks], self._scores[range_idx, ranks]


def _sort_tile_partition(points: np.ndarray, capacity: int) -> list[np.ndarray]:
    """Partition row indices into tiles of at most ``capacity`` by sorting and splitting on each axis, widest first."""
    axes = np.argsort(-np.ptp(points, axis=0), kind="stable")

    def split(rows: np.ndarray, depth: int) -> list[np.ndarray]:
        num_tiles = math.ceil(len(rows) / capacity)
        if num_tiles <= 1:
            return [rows]
        rows = rows[np.argsort(points[rows, axes[depth]], kind="stable")]
        size = capacity * math.ceil(
            num_tiles / math.ceil(num_tiles ** (1 / (len(axes) - depth)))
        )
        return [
            tile
            for start in range(0, len(rows), size)
            for tile in split(rows[start : start + size], depth + 1)
        ]

    return split(np.arange(len(points)), 0)


def _compute_bounding_boxes(
    groups: list[np.ndarray], mins: np.ndarray, maxs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.array([mins[idx].min(axis=0) for idx in groups]), np.array(
        [maxs[idx].max(axis=0) for idx in groups]
    )
