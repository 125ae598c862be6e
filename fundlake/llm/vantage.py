"""A vantage-point tree (Yianilos, 1993) for batched nearest-neighbour search over one shard of vectors.

Distances are Euclidean between unit vectors, so they satisfy the triangle inequality and give the same ranking as
cosine similarity. The tree is balanced and implicit: node ``n`` has children ``2n + 1`` and ``2n + 2``, which
hold the nearer and farther halves of its rows.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from fundlake.operators.matrices import unit_rows

# Upper bounds on floating-point error in a cosine similarity and in a near-zero distance, respectively.
SCORE_SLACK = 1e-12
DISTANCE_SLACK = 1e-6


def _cosine_to_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two so squaring cannot overflow or underflow its norm. Cosines are unchanged."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _rowwise_cosine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise cosine similarity. Unlike a matrix product, equal vectors score identically at any position."""
    return (left * right).sum(axis=1) / (
        np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
    )


class Hits(NamedTuple):
    """Per-query results: the current top ids and scores (``-inf`` for no hit) and the number of vectors compared."""

    ids: np.ndarray
    scores: np.ndarray
    compared: np.ndarray


class VantageTree(NamedTuple):
    """Rows stored in tree order, with each internal node's vantage point index and median distance."""

    ids: np.ndarray
    vectors: np.ndarray
    vantages: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int
    ) -> "VantageTree":
        """Build the tree by median splits down to the leaf size. Each vantage point is farthest from its node's centroid."""
        unit_vectors = unit_rows(_rescale_rows(vectors))
        order = np.argsort(ids)
        num_internal_nodes = 2 ** ((len(ids) - 1) // max(leaf_rows, 2)).bit_length() - 1
        vantages = np.zeros(num_internal_nodes, np.int64)
        radii = np.zeros(num_internal_nodes)
        spans = [(0, len(ids))]
        for node in range(num_internal_nodes):
            low, high = spans[node]
            rows, middle = order[low:high], (low + high) // 2
            node_vectors = unit_vectors[rows]
            vantages[node] = rows[np.argmin(node_vectors @ node_vectors.mean(axis=0))]
            distances = _cosine_to_distance(node_vectors @ unit_vectors[vantages[node]])
            ranking = np.argsort(distances, kind="stable")
            order[low:high], radii[node] = (
                rows[ranking],
                distances[ranking[middle - low]],
            )
            spans += [(low, middle), (middle, high)]
        return cls(ids[order], vectors[order], np.argsort(order)[vantages], radii)

    def search(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray | None,
        k: int,
        relaxation: float,
    ) -> Hits:
        """Return each query's ``k`` nearest neighbours, nearest first, excluding its own id. Smaller ids break ties.

        The query's distance to a node's median boundary is a lower bound for every row on the other side. That
        subtree is pruned if the bound times ``relaxation`` exceeds the distance to the query's worst hit. The
        search is exact when ``relaxation`` is 1.
        """
        vectors, queries = _rescale_rows(self.vectors), _rescale_rows(queries)
        unit_vectors = unit_rows(vectors)
        unit_queries = unit_rows(queries)
        count = len(queries)
        hits = Hits(
            np.zeros((count, k), np.int64),
            np.full((count, k), -np.inf),
            np.zeros(count, np.int64),
        )
        first_leaf = np.full(count, -1)

        def scan_leaf(rows: slice, active: np.ndarray) -> None:
            hits.compared[active] += rows.stop - rows.start
            is_candidate = (
                unit_queries[active] @ unit_vectors[rows].T
                >= hits.scores[active, -1:] - SCORE_SLACK
            )
            if query_ids is not None:
                is_candidate &= self.ids[rows] != query_ids[active, None]
            has_candidates = is_candidate.any(axis=1)
            active = active[has_candidates]
            is_candidate = is_candidate[has_candidates]
            query, row = np.nonzero(is_candidate)
            scores = np.full(is_candidate.shape, -np.inf)
            scores[query, row] = _rowwise_cosine(
                queries[active[query]], vectors[rows][row]
            )
            ids = np.hstack(
                [hits.ids[active], np.broadcast_to(self.ids[rows], scores.shape)]
            )
            scores = np.hstack([hits.scores[active], scores])
            top_k = np.lexsort((ids, -scores))[:, :k]
            hits.ids[active], hits.scores[active] = (
                np.take_along_axis(array, top_k, 1) for array in (ids, scores)
            )

        def descend(
            node: int,
            low: int,
            high: int,
            active: np.ndarray,
            should_visit_both: Callable,
        ) -> None:
            if node >= len(self.radii):
                scan_leaf(slice(low, high), active[first_leaf[active] != node])
                first_leaf[active[first_leaf[active] < 0]] = node
            elif len(active):
                margin = (
                    _cosine_to_distance(
                        unit_queries[active] @ unit_vectors[self.vantages[node]]
                    )
                    - self.radii[node]
                )
                visit_both = should_visit_both(np.abs(margin), active)
                middle = (low + high) // 2
                descend(
                    2 * node + 1,
                    low,
                    middle,
                    active[(margin <= 0) | visit_both],
                    should_visit_both,
                )
                descend(
                    2 * node + 2,
                    middle,
                    high,
                    active[(margin > 0) | visit_both],
                    should_visit_both,
                )

        def is_within_search_radius(
            lower_bound: np.ndarray, active: np.ndarray
        ) -> np.ndarray:
            return (lower_bound - DISTANCE_SLACK) * relaxation <= _cosine_to_distance(
                hits.scores[active, -1]
            )

        # Visit each query's own leaf first to get an initial search radius for pruning.
        descend(0, 0, len(unit_vectors), np.arange(count), lambda *_: False)
        descend(0, 0, len(unit_vectors), np.arange(count), is_within_search_radius)
        return hits
