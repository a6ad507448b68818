"""A per-shard M-tree (Ciaccia, Patella and Zezula) for maximum inner product search.

The tree is a list of pages. Each entry in a page is either a leaf vector or a routing vector whose
covering radius encloses its entire subtree. Each entry also stores its distance to the parent
routing vector.

By the triangle and Cauchy-Schwarz inequalities, the score of any vector under entry e for query q
is at most q.e + |q| * radius, and at most q.parent + |q| * (parent distance + radius). The second
bound uses only precomputed values, so it can prune entries without computing their scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tradeloom.llm import arrays

# Slack added to every bound to absorb rounding error, relative to the maximum possible score.
_DISTANCE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MTree:
    """Tree entries as parallel arrays in page order. Page 0 is the root, and leaves have `child` -1."""

    page: np.ndarray
    vec_id: np.ndarray
    vector: np.ndarray
    child: np.ndarray
    radius: np.ndarray
    parent_distance: np.ndarray

    @classmethod
    def bulk_load(cls, ids: np.ndarray, vectors: np.ndarray, page_size: int) -> MTree:
        """Build a tree top-down, partitioning each oversized set around farthest-first seeds."""
        points = vectors.astype(float)
        pending = [(np.arange(len(ids)), 0)]
        entries = []
        for page, (members, parent) in enumerate(pending):
            if len(members) <= page_size:
                entries += [(page, member, parent, -1, 0.0) for member in members]
                continue
            n_clusters = min(page_size, -(-2 * len(members) // page_size))
            for cluster in _partition_points(points, members, n_clusters):
                centre = cluster[
                    _distances(points[cluster], points[cluster].mean(axis=0)).argmin()
                ]
                radius = _distances(points[cluster], points[centre]).max()
                entries.append((page, centre, parent, len(pending), radius))
                pending.append((cluster, centre))
        pages, rows, parents, children, radii = map(np.array, zip(*entries))
        parent_distances = _distances(points[rows], points[parents])
        return cls(pages, ids[rows], vectors[rows], children, radii, parent_distances)

    def search(
        self, queries: np.ndarray, k: int, query_ids: np.ndarray | None = None
    ) -> TopKMatches:
        """Return the top k vectors for each query, excluding self-matches if `query_ids` is given.

        The search is best-first: each query visits pages by descending upper bound until the highest
        remaining bound is below its k-th score. Each step is vectorised across queries, but every
        query follows its own page order.
        """
        page_offsets = arrays.lengths_to_offsets(np.bincount(self.page))
        norms = _distances(queries, 0.0)
        max_scores = norms * _distances(self.vector, 0.0).max()
        score_type = np.result_type(queries, self.vector)
        if score_type.kind == "i" and max_scores.max() >= 2.0**63:
            raise OverflowError("the scores of these vectors may not fit in 64 bits")
        slack = _DISTANCE_TOLERANCE * max_scores
        bounds = np.full((len(queries), len(page_offsets) - 1), -np.inf)
        parent_scores = np.empty_like(bounds)
        bounds[:, 0] = parent_scores[:, 0] = np.inf
        top_k = TopKMatches(len(queries), k, score_type)

        while True:
            pages = bounds.argmax(axis=1)
            max_bounds = bounds.max(axis=1)
            active = np.flatnonzero(
                (max_bounds > -np.inf) & (max_bounds >= top_k.to_beat)
            )
            if not len(active):
                return top_k
            pages = pages[active]
            bounds[active, pages] = -np.inf
            sizes = np.diff(page_offsets)[pages]
            query = np.repeat(active, sizes)
            entry = arrays.concat_ranges(page_offsets[pages], sizes)

            max_gain = (
                norms[query] * (self.parent_distance[entry] + self.radius[entry])
                + slack[query]
            )
            is_candidate = (
                parent_scores[query, self.page[entry]] + max_gain
                >= top_k.to_beat[query]
            )
            query = query[is_candidate]
            entry = entry[is_candidate]
            scores = np.einsum("ij,ij->i", queries[query], self.vector[entry])
            top_k.scores_computed += len(scores)

            is_routing = self.child[entry] >= 0
            child_idx = query[is_routing], self.child[entry[is_routing]]
            parent_scores[child_idx] = scores[is_routing]
            bounds[child_idx] = (
                scores + norms[query] * self.radius[entry] + slack[query]
            )[is_routing]

            leaf_mask = ~is_routing
            if query_ids is not None:
                leaf_mask &= self.vec_id[entry] != query_ids[query]
            top_k.offer(
                query[leaf_mask], self.vec_id[entry[leaf_mask]], scores[leaf_mask]
            )


class TopKMatches:
    """The running top k matches per query, sorted by descending score and then ascending ID."""

    def __init__(self, n_queries: int, k: int, score_type: np.dtype):
        self.k = k
        self.query = np.empty(0, np.int64)
        self.vec_id = np.empty(0, np.int64)
        self.score = np.empty(0, score_type)
        self.to_beat = np.full(n_queries, -np.inf)
        self.scores_computed = 0

    def offer(self, query: np.ndarray, vec_id: np.ndarray, score: np.ndarray) -> None:
        is_candidate = score >= self.to_beat[query]
        if not is_candidate.any():
            return
        query = np.concatenate([self.query, query[is_candidate]])
        vec_id = np.concatenate([self.vec_id, vec_id[is_candidate]])
        score = np.concatenate([self.score, score[is_candidate]])
        order = np.lexsort((vec_id, -score, query))
        rank = arrays.concat_ranges(1, np.bincount(query))
        kth_idx = order[rank == self.k]
        top_idx = order[rank <= self.k]
        self.to_beat[query[kth_idx]] = score[kth_idx]
        self.query, self.vec_id, self.score = (
            query[top_idx],
            vec_id[top_idx],
            score[top_idx],
        )


def _distances(points: np.ndarray, others: np.ndarray | float) -> np.ndarray:
    differences = points - others
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))


def _partition_points(
    points: np.ndarray, members: np.ndarray, n_clusters: int
) -> list[np.ndarray]:
    """Assign each member to its nearest seed, choosing the seeds by farthest-first traversal.

    Falls back to an even split if the clusters are heavily skewed, as with duplicate vectors.
    """
    member_points = points[members]
    min_distances = _distances(member_points, member_points[0])
    labels = np.zeros(len(members), int)
    for seed in range(1, n_clusters):
        seed_distances = _distances(
            member_points, member_points[min_distances.argmax()]
        )
        labels[seed_distances < min_distances] = seed
        min_distances = np.minimum(min_distances, seed_distances)
    if np.bincount(labels).max() > 0.9 * len(members):
        return np.array_split(members[np.lexsort((min_distances, labels))], n_clusters)
    return [members[labels == seed] for seed in np.unique(labels)]
