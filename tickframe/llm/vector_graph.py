"""Approximate nearest neighbours by beam search in a pruned graph.

Each vector of a shard points to a few neighbours. Greedy searches from fixed entry points
propose them; of the proposals, one is kept only if no kept one is nearer to it by a factor
``alpha`` than the vector itself, which leaves short edges in all directions and some long
ones. The same search, with a wider beam, answers queries.
"""

from __future__ import annotations

import numpy as np


def _distances(vectors: np.ndarray, norms: np.ndarray, queries: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Squared distances from each query to its row of vectors, short of the query's own norm."""
    return norms[at] - 2 * np.matmul(vectors[at], queries[:, :, None])[:, :, 0]


class Graph:
    """Neighbour lists (rows of ``edges``, -1 for none) over ``vectors``, and where searches start."""

    def __init__(self, vectors: np.ndarray, edges: np.ndarray, entries: np.ndarray):
        self.vectors, self.edges, self.entries = vectors, edges, entries
        self.norms = (vectors * vectors).sum(1)

    def search(self, queries: np.ndarray, beam: int, wide: int = 4) -> np.ndarray:
        """The ``beam`` nearest vectors that each query's search met, nearest first; -1 where there are fewer."""
        out = np.full((len(queries), beam), -1)
        for a in range(0, len(queries), 512):
            found = self._search(queries[a : a + 512], beam, wide)
            out[a : a + 512, : found.shape[1]] = found
        return out

    def _search(self, queries: np.ndarray, beam: int, wide: int) -> np.ndarray:
        rows = np.arange(len(queries))[:, None]
        at = np.broadcast_to(self.entries, (len(queries), len(self.entries)))
        far = _distances(self.vectors, self.norms, queries, at)
        open_ = np.ones(at.shape, bool)
        seen = np.zeros((len(queries), len(self.vectors)), bool)
        seen[rows, at] = True
        while True:
            order = np.argsort(far, 1, kind="stable")[:, :beam]
            at, far, open_ = at[rows, order], far[rows, order], open_[rows, order]
            # The nearest ones that weren't followed yet.
            pick = np.argsort(~open_, 1, kind="stable")[:, :wide]
            use = open_[rows, pick]
            if not use.any():
                return np.where(np.isfinite(far), at, -1)
            open_[rows, pick] = False
            near = np.where(use[:, :, None], self.edges[at[rows, pick]], -1).reshape(len(queries), -1)
            near.sort(1)
            new = near >= 0
            new[:, 1:] &= near[:, 1:] != near[:, :-1]
            new &= ~seen[rows, near]
            seen[np.nonzero(new)[0], near[new]] = True
            added = np.where(new, _distances(self.vectors, self.norms, queries, near), np.inf)
            at, far, open_ = np.c_[at, near], np.c_[far, added], np.c_[open_, new]


def _prune(vectors: np.ndarray, own: np.ndarray, near: np.ndarray, degree: int, alpha: float) -> np.ndarray:
    """Diverse neighbours for the vectors ``own`` among the rows of ``near`` (-1: none)."""
    out = np.full((len(own), degree), -1)
    for a in range(0, len(own), 256):
        me, others = own[a : a + 256], np.sort(near[a : a + 256], 1)
        alive = (others >= 0) & (others != me[:, None])
        alive[:, 1:] &= others[:, 1:] != others[:, :-1]
        points = vectors[others]
        norms = (points * points).sum(2)
        between = norms[:, :, None] + norms[:, None, :] - 2 * np.matmul(points, points.transpose(0, 2, 1))
        far = ((points - vectors[me][:, None]) ** 2).sum(2)
        rows = np.arange(len(me))
        for k in range(degree):
            first = np.where(alive, far, np.inf).argmin(1)
            some = alive[rows, first]
            if not some.any():
                break
            out[a + rows[some], k] = others[rows[some], first[some]]
            alive &= alpha * alpha * between[rows, first] > far
            alive[rows, first] = False
    return out


def build_graph(vectors: np.ndarray, degree: int = 24, beam: int = 40, entries: int = 32, alphas: tuple[float, ...] = (1.0, 1.2), seed: int = 7) -> Graph:
    """Graph over float32 ``vectors``, none of which should repeat."""
    n, random = len(vectors), np.random.default_rng(seed)
    graph = Graph(vectors, random.integers(0, n, (n, degree)), random.choice(n, min(n, entries), replace=False))
    for alpha in alphas:
        for batch in np.array_split(random.permutation(n), n // 1024 + 1):
            if not len(batch):
                continue
            met = graph.search(vectors[batch], beam)
            graph.edges[batch] = _prune(vectors, batch, np.c_[met, graph.edges[batch]], degree, alpha)
        # Edges count in both directions; of those that lead to a vector the shortest are considered.
        source, target = np.repeat(np.arange(n), degree), graph.edges.ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.lexsort((((vectors[source] - vectors[target]) ** 2).sum(1), target))
        source, target = source[order], target[order]
        first = np.searchsorted(target, np.arange(n))
        place = np.arange(len(target)) - first[target]
        back = np.full((n, beam), -1)
        back[target[place < beam], place[place < beam]] = source[place < beam]
        graph.edges = _prune(vectors, np.arange(n), np.c_[graph.edges, back], degree, alpha)
    return graph
