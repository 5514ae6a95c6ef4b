"""Maximum inner-product search within a shard, using branch and bound on a ball tree (Ram and Gray, 2012)."""

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

NO_ID = np.iinfo(np.int64).max

# Widen bounds by this relative tolerance so floating-point rounding never prunes a true result.
_BOUND_TOLERANCE = 1e-9


@dataclass(frozen=True)
class _Ball:
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    smallest_id: int
    children: tuple["_Ball", ...]


class TopKResults:
    """Running top ``k`` results per query, sorted by descending score with ties broken by ascending id.

    Every slot starts as the query's ``k``-th result from other shards, so only rows that outrank it are marked ``found``.
    """

    def __init__(
        self, k: int, cutoff_scores: np.ndarray, cutoff_ids: np.ndarray
    ) -> None:
        self.scores = np.repeat(cutoff_scores[:, None], k, axis=1)
        self.ids = np.repeat(cutoff_ids[:, None], k, axis=1)
        self.found = np.zeros(self.ids.shape, bool)

    def beaten_by(
        self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray | int
    ) -> np.ndarray:
        """Return a mask of the ``scores`` (one row per query) that qualify for the top ``k``."""
        cutoff_scores = self.scores[query_idx, -1:]
        cutoff_ids = self.ids[query_idx, -1:]
        return (scores > cutoff_scores) | (
            (scores == cutoff_scores) & (ids < cutoff_ids)
        )

    def offer(
        self,
        query_idx: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
        allowed: np.ndarray,
    ) -> None:
        qualifies = self.beaten_by(query_idx, scores, ids) & allowed
        changed = qualifies.any(axis=1)
        query_idx = query_idx[changed]
        scores = scores[changed]
        qualifies = qualifies[changed]
        # Replace rejected candidates with the current k-th result; the stable sort keeps them out of the top k.
        scores = np.hstack(
            [
                self.scores[query_idx],
                np.where(qualifies, scores, self.scores[query_idx, -1:]),
            ]
        )
        ids = np.hstack(
            [self.ids[query_idx], np.where(qualifies, ids, self.ids[query_idx, -1:])]
        )
        found = np.hstack([self.found[query_idx], qualifies])
        top_idx = np.lexsort((ids, -scores))[:, : self.ids.shape[1]]
        for target, candidates in (
            (self.scores, scores),
            (self.ids, ids),
            (self.found, found),
        ):
            target[query_idx] = np.take_along_axis(candidates, top_idx, axis=1)


class BallTree:
    """Ball tree over ``vectors``. Scores within a node are bounded above by ``q . centre + |q| * radius``."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = 128
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._leaf_size = leaf_size
        self._points = vectors.astype(np.float64, copy=False)
        self._root = self._ball(np.arange(len(ids)))

    def search(
        self,
        queries: np.ndarray,
        top_k: TopKResults,
        query_ids: np.ndarray | None = None,
    ) -> int:
        """Update ``top_k`` in place, excluding each query's own id, and return the number of inner products computed.

        Each query first descends greedily to a leaf. Nodes are then visited best-first by their maximum upper
        bound, and only for the queries whose ``k``-th result they could still improve.
        """
        points = queries.astype(np.float64, copy=False)
        all_query_idx = np.arange(len(queries))
        norms = np.linalg.norm(points, axis=1)
        operands = self._exact_factors(queries, points, norms)
        first_leaf = np.empty(len(queries), np.int64)

        def upper_bound(node: _Ball, query_idx: np.ndarray) -> np.ndarray:
            max_scores = (
                points[query_idx] @ node.centre + norms[query_idx] * node.radius
            )
            return np.floor(max_scores) if queries.dtype.kind == "i" else max_scores

        def scan_leaf(leaf: _Ball, query_idx: np.ndarray) -> int:
            scores = operands[0][query_idx] @ operands[1][leaf.rows].T
            ids = self._ids[leaf.rows]
            allowed = True if query_ids is None else query_ids[query_idx, None] != ids
            top_k.offer(
                query_idx, scores.astype(queries.dtype, copy=False), ids, allowed
            )
            return scores.size

        def descend(node: _Ball, query_idx: np.ndarray) -> int:
            if not len(query_idx):
                return 0
            if not node.children:
                first_leaf[query_idx] = node.rows[0]
                return scan_leaf(node, query_idx)
            left, right = node.children
            goes_left = upper_bound(left, query_idx) >= upper_bound(right, query_idx)
            return descend(left, query_idx[goes_left]) + descend(
                right, query_idx[~goes_left]
            )

        num_products = descend(self._root, all_query_idx)
        tiebreaker = count()
        heap = [
            (
                0.0,
                next(tiebreaker),
                self._root,
                all_query_idx,
                upper_bound(self._root, all_query_idx),
            )
        ]
        while heap:
            *_, node, query_idx, bounds = heapq.heappop(heap)
            query_idx = query_idx[
                top_k.beaten_by(query_idx, bounds[:, None], node.smallest_id)[:, 0]
            ]
            if not len(query_idx):
                continue
            if not node.children:
                num_products += scan_leaf(
                    node, query_idx[first_leaf[query_idx] != node.rows[0]]
                )
            for child in node.children:
                bounds = upper_bound(child, query_idx)
                heapq.heappush(
                    heap, (-bounds.max(), next(tiebreaker), child, query_idx, bounds)
                )
        return num_products

    def _exact_factors(
        self, queries: np.ndarray, points: np.ndarray, norms: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Choose the matmul operands. Floats are much faster than integers, and exact while all sums stay below 2^53."""
        max_product = (
            norms.max(initial=0.0)
            * np.linalg.norm(self._points, axis=1).max()
            * (1 + _BOUND_TOLERANCE)
        )
        if queries.dtype.kind != "i" or max_product < 2.0**53:
            return points, self._points
        if max_product >= 2.0**63:
            raise OverflowError(
                "the inner products of these integer vectors may not fit into 64 bits"
            )
        return queries, self._vectors

    def _ball(self, rows: np.ndarray) -> _Ball:
        """Build a subtree. A median split along the widest direction keeps it balanced even if all vectors are equal."""
        points = self._points[rows]
        centre = points.mean(axis=0)
        points -= centre
        distances = np.linalg.norm(points, axis=1)
        radius = distances.max() + _BOUND_TOLERANCE * (
            distances.max() + np.linalg.norm(centre)
        )
        children = ()
        if len(rows) > self._leaf_size:
            order = np.lexsort((self._ids[rows], points @ points[distances.argmax()]))
            children = tuple(
                self._ball(child_rows) for child_rows in np.array_split(rows[order], 2)
            )
        return _Ball(rows, centre, radius, self._ids[rows].min(), children)
