"""Maximum inner product search with Gaussian random projections and a chi-square stopping test (Sun et al., 2014).

Indexed vectors are divided by the largest norm and mapped onto the unit sphere by adding one coordinate, and
queries are normalized. Maximizing the inner product is then equivalent to minimizing the distance. Gaussian
projections are 2-stable: for two points at distance d, the squared distance between their m projections is d^2
times a chi-square variable with m degrees of freedom. Once the squared projected distance exceeds the p-quantile
of that distribution times the squared distance of the current k-th best, any better vector has already been
visited with probability at least p.
"""

import math
from dataclasses import dataclass

import numpy as np

from tillcast.llm.kd_tree import KdTree

_LEAF_POINTS = 64
# Prevents rounding error from excluding vectors equal to the query.
_TOLERANCE = 1e-9


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the power series of the incomplete gamma function."""
    half = value / 2
    shapes = (dof / 2 + term for term in range(int(value) + 100))
    return sum(
        math.exp(shape * math.log(half) - half - math.lgamma(shape + 1))
        for shape in shapes
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 4.0 * dof + 100
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


@dataclass(frozen=True)
class Projection:
    """The low-dimensional random projection shared by all tasks, and its stopping criterion."""

    directions: np.ndarray
    largest_norm: float
    quantile: float

    @classmethod
    def draw(
        cls,
        width: int,
        largest_norm: float,
        dimensions: int,
        confidence: float,
        seed: int,
    ) -> "Projection":
        directions = np.random.default_rng(seed).standard_normal(
            (width + 1, dimensions)
        )
        return cls(
            directions, largest_norm, chi_square_quantile(confidence, dimensions)
        )

    @property
    def width(self) -> int:
        return len(self.directions) - 1

    def of_stored(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.largest_norm
        extra_coordinate = np.sqrt(
            np.maximum(1 - np.einsum("ij,ij->i", scaled, scaled), 0)
        )
        return np.column_stack([scaled, extra_coordinate]) @ self.directions

    def of_query(self, query: np.ndarray) -> np.ndarray:
        return query / math.sqrt(query @ query) @ self.directions[:-1]

    def reach(self, query: np.ndarray, score: float) -> float:
        """Return the squared projected radius beyond which a vector scoring at least ``score`` is unlikely to lie."""
        return self.quantile * (
            2 - 2 * score / (math.sqrt(query @ query) * self.largest_norm) + _TOLERANCE
        )


class Shard:
    """An in-memory subset of the indexed vectors, with a kd-tree over their projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projection: Projection):
        id_order = np.argsort(ids)
        self._ids = ids[id_order]
        self._vectors = vectors[id_order]
        self._projection = projection
        self._shrunk = (self._vectors / projection.largest_norm).astype(np.float32)
        self._tree = KdTree(
            projection.of_stored(self._vectors),
            max(len(ids) // _LEAF_POINTS, 1).bit_length() - 1,
        )

    def search(
        self, query: np.ndarray, query_id: int, k: int, min_score: float
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top ``k`` ids and scores found at or above ``min_score``, and the count of candidates verified."""
        ids = np.empty(0, np.int64)
        scores = np.empty(0)
        n_verified = 0
        radius_sq = self._projection.reach(query, min_score)
        norm = math.sqrt(query @ query)
        unit_query = (query / norm).astype(np.float32)
        scale = norm * self._projection.largest_norm
        error_bound = (len(query) + 4) * float(np.finfo(np.float32).eps)
        for rows, distances, cutoff in self._tree.nearest_first(
            self._projection.of_query(query)
        ):
            rows = rows[distances <= radius_sq]
            n_verified += len(rows)
            # Prefilter in float32, allowing for rounding error, to prune most candidates at half the memory traffic.
            rows = rows[
                self._shrunk.take(rows, axis=0) @ unit_query
                >= min_score / scale - error_bound
            ]
            # Unlike a matrix product, einsum sums every row in the same order, so equal vectors tie exactly.
            exact_scores = np.einsum("ij,j->i", self._vectors.take(rows, axis=0), query)
            if (
                is_match := (exact_scores >= min_score) & (self._ids[rows] != query_id)
            ).any():
                ids = np.concatenate([ids, self._ids[rows[is_match]]])
                scores = np.concatenate([scores, exact_scores[is_match]])
                top_k = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[top_k], scores[top_k]
                if len(top_k) == k:
                    min_score = scores[-1]
                    radius_sq = self._projection.reach(query, scores[-1])
            if cutoff > radius_sq:
                break
        return ids, scores, n_verified
