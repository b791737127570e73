"""An M-tree index (Ciaccia, Patella and Zezula, 1997) over the vectors of a single task.

Each page stores its entries with their distances to the page's routing point. An internal entry
also has a child page and a covering radius that bounds all points in its subtree. Searches use
these values and the triangle inequality to prune entries and subtrees without computing distances.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np

# Rounding error from computing distances via squared norms, relative to the largest vector norm.
_RELATIVE_ERROR = 1e-6
# Queries share a page visit if their bounds differ by less than this fraction of the tree's radius.
_VISIT_SLACK = 0.1


@dataclass(frozen=True)
class Page:
    """A tree node holding point indices and precomputed distances. Leaves have no children."""

    entries: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray
    children: list["Page"]


class MTree:
    """A bulk-loaded M-tree over one or more ``points``, using Euclidean distance."""

    def __init__(self, points: np.ndarray, page_size: int = 128):
        self._points = points
        self._page_size = page_size
        self._rng = np.random.default_rng(0)
        root_distances = pairwise_distances(points[:1], points)[0]
        self._radius = root_distances.max()
        self.root = self._load(np.arange(len(points)), root_distances)
        self.distances_computed = 0

    def search(
        self, queries: np.ndarray, search_radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield ``(query, point)`` index arrays for the points within each query's search radius.

        Pages are visited best-first, by the lower bound on the distance to their points. The caller
        may shrink ``search_radii`` in place after each yield as it finds nearer neighbours. Results
        may include a few points just outside the radius.
        """
        max_norm = max(
            np.linalg.norm(vectors, axis=1).max() for vectors in (queries, self._points)
        )
        tolerance = _RELATIVE_ERROR * max_norm
        slack = _VISIT_SLACK * self._radius
        tiebreaker = count()
        queue = []

        def enqueue(
            page: Page,
            query_ids: np.ndarray,
            parent_distances: np.ndarray,
            bounds: np.ndarray,
        ):
            if len(query_ids):
                visit = (page, query_ids, parent_distances, bounds)
                heapq.heappush(queue, (bounds.min(), next(tiebreaker), *visit))

        root_distances = pairwise_distances(queries, self._points[:1])[:, 0]
        enqueue(
            self.root, np.arange(len(queries)), root_distances, np.zeros(len(queries))
        )
        while queue:
            min_bound, _, page, query_ids, parent_distances, bounds = heapq.heappop(
                queue
            )
            is_active = bounds <= search_radii[query_ids] + tolerance
            is_ready = bounds <= min_bound + slack
            deferred = is_active & ~is_ready
            current = is_active & is_ready
            enqueue(
                page, query_ids[deferred], parent_distances[deferred], bounds[deferred]
            )

            query_ids, limit = (
                query_ids[current],
                search_radii[query_ids[current], None] + tolerance,
            )
            is_candidate = (
                np.abs(parent_distances[current, None] - page.parent_distances)
                - page.radii
                <= limit
            )
            has_candidates = is_candidate.any(axis=1)
            slots = np.flatnonzero(is_candidate.any(axis=0))
            query_ids, limit = query_ids[has_candidates], limit[has_candidates]
            distances = pairwise_distances(
                queries[query_ids], self._points[page.entries[slots]]
            )
            self.distances_computed += distances.size
            if page.children:
                for slot, entry_distances in zip(slots, distances.T):
                    bounds = np.maximum(entry_distances - page.radii[slot], 0)
                    in_range = bounds <= limit[:, 0]
                    enqueue(
                        page.children[slot],
                        query_ids[in_range],
                        entry_distances[in_range],
                        bounds[in_range],
                    )
            else:
                row, column = np.nonzero(distances <= limit)
                if len(row):
                    yield query_ids[row], page.entries[slots[column]]

    def _load(self, point_ids: np.ndarray, parent_distances: np.ndarray) -> Page:
        """Sample routing points, assign each point to the nearest, and load groups recursively."""
        if len(point_ids) <= self._page_size:
            return Page(point_ids, parent_distances, np.zeros(len(point_ids)), [])
        fanout = min(self._page_size, 1 + 3 * len(point_ids) // (2 * self._page_size))
        points = self._points[point_ids]
        pivots = self._rng.choice(len(point_ids), max(fanout, 2), replace=False)
        nearest = pairwise_distances(points, points[pivots]).argmin(axis=1)
        groups = [(pivots[i], np.flatnonzero(nearest == i)) for i in np.unique(nearest)]
        if max(len(group) for _, group in groups) > 0.9 * len(point_ids):
            # Duplicate points can't be separated by distance. Split evenly to bound the tree depth.
            balanced_groups = np.array_split(np.argsort(parent_distances), len(pivots))
            groups = [(group[0], group) for group in balanced_groups]

        pivots = [pivot for pivot, _ in groups]
        pivot_distances = [
            pairwise_distances(points[[pivot]], points[group])[0]
            for pivot, group in groups
        ]
        return Page(
            point_ids[pivots],
            parent_distances[pivots],
            np.array([distances.max() for distances in pivot_distances]),
            [
                self._load(point_ids[group], distances)
                for (_, group), distances in zip(groups, pivot_distances)
            ],
        )


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each row of ``left`` to each row of ``right``."""
    squared_distances = left @ (-2 * right.T)
    squared_distances += np.vecdot(left, left)[:, None]
    squared_distances += np.vecdot(right, right)
    return np.sqrt(
        np.maximum(squared_distances, 0, out=squared_distances), out=squared_distances
    )
