"""Cover tree index for a block of vectors, and dual-tree maximum inner product search.

The pruning rule follows Curtin and Ram, "Dual-tree Fast Exact Max-Kernel Search", 2014. Sibling nodes are processed
in batches so that bounds and scores can be computed as matrix products.
"""

import io
from dataclasses import dataclass

import numpy as np

# Factor by which the covering radius shrinks from a node to its children.
_BASE = 1.3
# Number of scores the base case holds in memory at a time.
_BASE_CASE_CELLS = 1 << 19
_ROUNDING_MARGIN = 1e-9
_INT64_LIMITS = np.iinfo(np.int64)


@dataclass(frozen=True)
class CoverTree:
    """Array-backed cover tree rooted at node 0.

    Node n holds the points from ``starts[n]`` to ``stops[n]``, all within ``radii[n]`` of the first, its centre.
    Its children are the nodes from ``child_bounds[n]`` to ``child_bounds[n + 1]``. The first child shares the parent's
    centre (nesting), child radii are at most the parent's radius divided by the base (covering), and child centres
    are farther apart than that (separation).
    """

    ids: np.ndarray
    points: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    radii: np.ndarray
    child_bounds: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> "CoverTree":
        """Index at least one point. Nodes with at most ``leaf_size`` points, or only identical points, are leaves."""
        order = np.arange(len(ids))
        float_points = points.astype(np.float64)
        spans = [(0, len(ids))]
        radii = []
        child_bounds = [1]
        for start, stop in spans:
            offsets = float_points[order[start:stop]] - float_points[order[start]]
            radii.append(np.sqrt(np.einsum("ij,ij->i", offsets, offsets).max()))
            if stop - start > leaf_size and 0 < radii[-1] < np.inf:
                permutation, sizes = _build_greedy_cover(offsets, radii[-1] / _BASE)
                order[start:stop] = order[start:stop][permutation]
                ends = start + np.cumsum(sizes)
                spans.extend(zip(ends - sizes, ends, strict=True))
            child_bounds.append(len(spans))
        return cls(
            ids[order],
            points[order],
            *np.array(spans).T,
            np.array(radii),
            np.array(child_bounds),
        )

    @classmethod
    def from_bytes(cls, payload: bytes) -> "CoverTree":
        return cls(**np.load(io.BytesIO(payload)))

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    def centres(self, nodes: np.ndarray) -> np.ndarray:
        return self.points[self.starts[nodes]].astype(np.float64)

    def members(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the points under ``nodes``, and each node's start offset into those indices."""
        sizes = self.stops[nodes] - self.starts[nodes]
        offsets = np.cumsum(sizes) - sizes
        return (
            np.arange(sizes.sum()) + np.repeat(self.starts[nodes] - offsets, sizes),
            offsets,
        )

    def is_leaf(self, nodes: np.ndarray) -> np.ndarray:
        return self.child_bounds[nodes] == self.child_bounds[nodes + 1]

    def descend(self, nodes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the next level as (indices into ``nodes``, child nodes) pairs. Leaves carry over as one group."""
        leaf_mask = self.is_leaf(nodes)
        groups = (
            [(np.flatnonzero(leaf_mask), nodes[leaf_mask])] if leaf_mask.any() else []
        )
        for idx in np.flatnonzero(~leaf_mask):
            groups.append(
                (
                    np.array([idx]),
                    np.arange(*self.child_bounds[nodes[idx] : nodes[idx] + 2]),
                )
            )
        return groups


def _build_greedy_cover(
    offsets: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Cover points with balls of ``radius`` using farthest-first traversal.

    Return the permutation that groups the points by ball, each centre first, and the number of points per ball.
    """
    sq_norms = np.einsum("ij,ij->i", offsets, offsets)
    min_sq_dists = sq_norms.copy()
    assignments = np.zeros(len(offsets), np.int64)
    num_balls = 1
    min_sq_dists[0] = -np.inf
    while min_sq_dists[centre := min_sq_dists.argmax()] > radius**2 or num_balls == 1:
        sq_dists = sq_norms + (sq_norms[centre] - 2 * (offsets @ offsets[centre]))
        sq_dists[centre] = -np.inf
        assignments[sq_dists < min_sq_dists] = num_balls
        np.minimum(min_sq_dists, sq_dists, out=min_sq_dists)
        num_balls += 1
    return np.lexsort((min_sq_dists, assignments)), np.bincount(assignments)


class DualTreeSearch:
    """Track the top ``k`` matches for each point in a query tree, across all data trees searched so far.

    Matches are ranked by inner product descending, then id ascending. A query never matches its own id.
    """

    def __init__(self, queries: CoverTree, k: int):
        self.scored_pairs = 0
        self._queries, self._k = queries, k
        self._scores = np.zeros((len(queries.ids), k), queries.points.dtype)
        self._ids = np.zeros((len(queries.ids), k), np.int64)
        self._filled = np.zeros((len(queries.ids), k), bool)
        self._kth = np.full(len(queries.ids), -np.inf)

    def search(self, data: CoverTree) -> None:
        """Traverse the query and data trees together, visiting higher-scoring node pairs first."""
        queries = self._queries
        stack = [(np.array([0]), np.array([0]))]
        while stack:
            query_nodes, data_nodes = stack.pop()
            centre_scores, is_candidate = self._judge(query_nodes, data, data_nodes)
            row_mask = is_candidate.any(axis=1)
            column_mask = is_candidate.any(axis=0)
            if not row_mask.any():
                continue
            query_nodes = query_nodes[row_mask]
            data_nodes = data_nodes[column_mask]
            if queries.is_leaf(query_nodes).all() and data.is_leaf(data_nodes).all():
                self._score(
                    queries.members(query_nodes)[0], data, data.members(data_nodes)[0]
                )
                continue
            centre_scores = np.where(is_candidate, centre_scores, -np.inf)[row_mask][
                :, column_mask
            ]
            data_groups = data.descend(data_nodes)
            for query_idx, query_group in queries.descend(query_nodes):
                best_scores = centre_scores[query_idx].max(axis=0)
                ranked = sorted(
                    (best_scores[data_idx].max(), n)
                    for n, (data_idx, _) in enumerate(data_groups)
                )
                stack.extend(
                    (query_group, data_groups[n][1])
                    for score, n in ranked
                    if score > -np.inf
                )

    def matches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, matched ids and scores of the current top-k matches."""
        return (
            self._queries.ids.repeat(self._filled.sum(axis=1)),
            self._ids[self._filled],
            self._scores[self._filled],
        )

    def _judge(
        self, query_nodes: np.ndarray, data: CoverTree, data_nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node pair's centre score and whether its upper bound reaches the query node's lowest kth score.

        For points within r of q and within s of d, the score is at most q.d + r|d| + s|q| + rs. Pairs whose bound
        equals the kth score are not pruned, since a tied match may have a smaller id.
        """
        members, offsets = self._queries.members(query_nodes)
        min_kth_scores = np.minimum.reduceat(self._kth[members], offsets)
        query_centres = self._queries.centres(query_nodes)
        data_centres = data.centres(data_nodes)
        query_norms = np.linalg.norm(query_centres, axis=1)
        data_norms = np.linalg.norm(data_centres, axis=1)
        query_norm_bounds = (query_norms + self._queries.radii[query_nodes]) * (
            1 + _ROUNDING_MARGIN
        )
        slack = np.c_[query_norm_bounds, -query_norms] @ np.array(
            [data_norms + data.radii[data_nodes], data_norms]
        )
        centre_scores = query_centres @ data_centres.T
        return centre_scores, centre_scores + slack >= min_kth_scores[:, None]

    def _score(
        self, query_idx: np.ndarray, data: CoverTree, data_idx: np.ndarray
    ) -> None:
        """Score query points against data points (the base case), keeping matches that beat or tie the kth score."""
        ids = data.ids[data_idx]
        points = data.points[data_idx]
        self.scored_pairs += len(query_idx) * len(data_idx)
        for chunk in np.array_split(
            query_idx,
            min(len(query_idx) * len(data_idx) // _BASE_CASE_CELLS + 1, len(query_idx)),
        ):
            scores = _inner_products(self._queries.points[chunk], points)
            cutoffs = self._kth[chunk]
            if len(data_idx) > self._k + 1 and np.count_nonzero(
                scores >= cutoffs[:, None]
            ) > 2 * self._k * len(chunk):
                # Take the top k + 1, because one of them may be the query itself.
                cutoffs = np.maximum(
                    cutoffs, np.partition(scores, -self._k - 1, axis=1)[:, -self._k - 1]
                )
            rows, columns = np.nonzero(scores >= cutoffs[:, None])
            not_self = self._queries.ids[chunk[rows]] != ids[columns]
            if not_self.any():
                self._keep(
                    chunk[rows[not_self]],
                    ids[columns[not_self]],
                    scores[rows[not_self], columns[not_self]],
                )

    def _keep(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge new matches into each query's top-k list."""
        affected = np.unique(query_idx)
        rows, columns = np.nonzero(self._filled[affected])
        filled_slots = affected[rows], columns
        query_idx = np.r_[filled_slots[0], query_idx]
        ids = np.r_[self._ids[filled_slots], ids]
        scores = np.r_[self._scores[filled_slots], scores.astype(self._scores.dtype)]
        order = np.lexsort((ids, -scores, query_idx))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_k = order[ranks < self._k]
        slots = query_idx[top_k], ranks[ranks < self._k]
        self._ids[slots], self._scores[slots], self._filled[slots] = (
            ids[top_k],
            scores[top_k],
            True,
        )
        self._kth[affected] = np.where(
            self._filled[affected, -1], self._scores[affected, -1], -np.inf
        )


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products. Integer results are exact within the int64 range and saturate at its limits."""
    float_left = left.astype(np.float64)
    float_right = right.astype(np.float64)
    products = float_left @ float_right.T
    if (
        left.dtype.kind == "f"
        or np.linalg.norm(float_left) * np.linalg.norm(float_right) < 2**52
    ):
        return products
    return np.where(
        np.abs(products) < _INT64_LIMITS.max,
        left @ right.T,
        np.sign(products).astype(np.int64) * _INT64_LIMITS.max,
    )
