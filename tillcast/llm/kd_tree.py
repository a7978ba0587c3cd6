"""A balanced kd-tree with incremental nearest-neighbour search."""

from collections import deque
from collections.abc import Iterator

import numpy as np

_INITIAL_BATCH_SIZE = 256


def box_distances(lows: np.ndarray, highs: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Return the minimum squared distance from ``point`` to each bounding box."""
    deltas = np.maximum(np.maximum(lows - point, point - highs), 0)
    return np.einsum("ij,ij->i", deltas, deltas)


class KdTree:
    """A kd-tree that splits ``points`` at the median of the highest-variance axis, ``depth`` levels deep.

    Requires at least one point for each of the ``2 ** depth`` leaves. Node ``n`` has children ``2n`` and ``2n + 1``.
    """

    def __init__(self, points: np.ndarray, depth: int):
        self._depth = depth
        self._axes = np.zeros(2**depth, np.int64)
        self._cuts = np.zeros(2**depth)
        cells = deque([np.arange(len(points))])
        for node in range(1, 2**depth):
            rows = cells.popleft()
            axis = points[rows].var(axis=0).argmax()
            mid = len(rows) // 2
            rows = rows[np.argpartition(points[rows, axis], mid)]
            self._axes[node], self._cuts[node] = axis, points[rows[mid], axis]
            cells += [rows[:mid], rows[mid:]]
        self._lows = np.array([points[rows].min(axis=0) for rows in cells])
        self._highs = np.array([points[rows].max(axis=0) for rows in cells])
        # Store each leaf's points contiguously. Leaf sizes differ by at most one; ``_filled`` masks out the padding.
        leaf_sizes = np.array([len(rows) for rows in cells])
        self._rows = np.array([np.resize(rows, leaf_sizes.max()) for rows in cells])
        self._filled = np.arange(leaf_sizes.max()) < leaf_sizes[:, None]
        self._points = points[self._rows]
        self._squares = np.einsum("lij,lij->li", self._points, self._points)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf index for each point. The points need not be stored in the tree."""
        nodes = np.ones(len(points), np.int64)
        for _ in range(self._depth):
            nodes = 2 * nodes + (
                points[np.arange(len(points)), self._axes[nodes]] >= self._cuts[nodes]
            )
        return nodes - 2**self._depth

    def nearest_first(
        self, point: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Yield (rows, squared distances, cutoff) batches, nearest first. No later point is closer than the cutoff.

        Leaves are visited lazily in order of bounding box distance. A point is buffered until no unvisited
        leaf could contain a closer one.
        """
        bounds = box_distances(self._lows, self._highs, point)
        unvisited = np.argsort(bounds)
        rows = np.empty(0, np.int64)
        distances = np.empty(0)
        n_leaves = 4
        batch_size = _INITIAL_BATCH_SIZE
        while len(unvisited):
            leaves = unvisited[:n_leaves]
            unvisited = unvisited[n_leaves:]
            n_leaves = 6 * n_leaves
            new_distances = (
                self._squares[leaves]
                - self._points[leaves] @ (2 * point)
                + point @ point
            )
            rows = np.concatenate([rows, self._rows[leaves][self._filled[leaves]]])
            distances = np.concatenate([distances, new_distances[self._filled[leaves]]])
            next_bound = bounds[unvisited[0]] if len(unvisited) else np.inf
            cutoff = -np.inf
            while cutoff < next_bound:
                cutoff = (
                    min(np.partition(distances, batch_size)[batch_size], next_bound)
                    if batch_size < len(rows)
                    else next_bound
                )
                ready = np.flatnonzero(distances <= cutoff)
                pending = np.flatnonzero(distances > cutoff)
                yield rows[ready], distances[ready], cutoff
                rows = rows[pending]
                distances = distances[pending]
                batch_size = batch_size + 2 * len(ready)
