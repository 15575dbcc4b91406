"""Branch-and-bound maximum inner product search, based on Ram and Gray, "Maximum Inner-Product Search using Cone
Trees" (2012). The score of any vector in a ball is at most ``dot(query, centre) + radius * norm(query)``.
"""

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

NO_SCORE = np.iinfo(np.int64).min + 1

# Relative padding for the radius, well above the floating-point error in the upper bound.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Ball:
    """A tree node bounding the vectors indexed by ``rows``. ``halves`` holds its two children, or none for a leaf."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    halves: tuple["Ball", ...]


class BallTree:
    """A ball tree index over integer ``vectors`` and their ``ids``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> None:
        self._ids = ids
        self._vectors = vectors
        self._leaf_size = leaf_size
        self._root = self._ball(np.arange(len(ids)))
        self.scored_pairs = 0

    def _ball(self, rows: np.ndarray) -> Ball:
        points = self._vectors[rows].astype(np.float64)
        centre = points.mean(axis=0)
        distances = np.linalg.norm(points - centre, axis=1)
        radius = distances.max() + _TOLERANCE * (
            distances.max() + np.linalg.norm(centre)
        )
        if len(rows) <= self._leaf_size:
            return Ball(rows, centre, radius, ())
        # A median split along the axis between two distant pivots keeps the tree balanced, even with duplicate vectors.
        pivot_a = points[distances.argmax()]
        pivot_b = points[np.linalg.norm(points - pivot_a, axis=1).argmax()]
        child_rows = np.array_split(rows[np.argsort(points @ (pivot_b - pivot_a))], 2)
        return Ball(rows, centre, radius, tuple(map(self._ball, child_rows)))

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-``k`` ids and scores per query, excluding its own id and scores below its minimum.

        Queries traverse the tree as a batch, visiting the node with the highest upper bound first. A query skips
        nodes whose bound is below its kth score. Ties go to the smaller id, and unfilled slots hold ``NO_SCORE``.
        """
        best_ids = np.zeros((len(queries), k), np.int64)
        best_scores = np.full((len(queries), k), NO_SCORE)
        thresholds = min_scores.copy()
        float_queries = queries.astype(np.float64)
        query_norms = np.linalg.norm(float_queries, axis=1)
        # Matrix multiplication is much faster on doubles than on integers, and exact while all sums stay below 2**53.
        max_abs_score = query_norms.max() * (
            np.linalg.norm(self._root.centre) + self._root.radius
        )
        query_matrix = float_queries if max_abs_score < 2**52 else queries

        tie_breaker = count()
        heap = [
            (
                0.0,
                next(tie_breaker),
                self._root,
                np.arange(len(queries)),
                np.full(len(queries), np.inf),
            )
        ]
        while heap:
            _, _, node, active, bounds = heapq.heappop(heap)
            active = active[bounds >= thresholds[active]]
            if len(active) == 0:
                continue
            for child in node.halves:
                bounds = (
                    float_queries[active] @ child.centre
                    + query_norms[active] * child.radius
                )
                heapq.heappush(
                    heap, (-bounds.max(), next(tie_breaker), child, active, bounds)
                )
            if node.halves:
                continue
            ids = self._ids[node.rows]
            scores = (
                query_matrix[active]
                @ self._vectors[node.rows].T.astype(query_matrix.dtype)
            ).astype(np.int64)
            self.scored_pairs += scores.size
            query_idx, vector_idx = np.nonzero(
                (scores >= thresholds[active, None]) & (query_ids[active, None] != ids)
            )
            updated = _merge_top_k(
                best_ids,
                best_scores,
                active[query_idx],
                ids[vector_idx],
                scores[query_idx, vector_idx],
            )
            thresholds[updated] = np.maximum(
                thresholds[updated], best_scores[updated, -1]
            )
        return best_ids, best_scores


def _merge_top_k(
    best_ids: np.ndarray,
    best_scores: np.ndarray,
    query_idx: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
) -> np.ndarray:
    """Merge candidates into each query's top-k results in place and return the distinct query indices."""
    updated = np.unique(query_idx)
    k = best_ids.shape[1]
    query_idx = np.concatenate([np.repeat(updated, k), query_idx])
    ids = np.concatenate([best_ids[updated].ravel(), ids])
    scores = np.concatenate([best_scores[updated].ravel(), scores])
    order = np.lexsort([ids, -scores, query_idx])
    top_k_idx = order[query_idx[order].searchsorted(updated)[:, None] + np.arange(k)]
    best_ids[updated], best_scores[updated] = ids[top_k_idx], scores[top_k_idx]
    return updated
