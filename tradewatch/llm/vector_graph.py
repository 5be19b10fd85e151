"""A hierarchical navigable small-world graph over unit vectors, built and searched in batches with numpy.

Each layer holds a random part of the one below it. A search starts from the nearest vectors of the layer above and keeps
a beam of the ``beam`` best vectors seen, following the links of the best ones not yet followed.
"""

from __future__ import annotations

import numpy as np

LINKS, BUILD_BEAM, BATCH, STEP = 24, 48, 512, 4


def _diverse(vectors: np.ndarray, similarity: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Up to ``LINKS`` of each row's candidates (best first, -1 for none), spread over directions.

    A candidate closer to a chosen one than to the row's own vector waits until others had their turn.
    """
    size = found.shape[1]
    between = np.einsum("ncd,nkd->nck", vectors[found], vectors[found])
    taken, nearest = np.zeros(found.shape, bool), np.full(found.shape, -np.inf)
    for k in range(size):
        taken[:, k] = (similarity[:, k] > nearest[:, k]) & (found[:, k] >= 0)
        nearest = np.maximum(nearest, np.where(taken[:, k, None], between[:, k], -np.inf))
    rank = np.where(found < 0, 2, ~taken)
    return np.take_along_axis(found, np.argsort(rank, axis=1, kind="stable")[:, :LINKS], axis=1)


def _search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """(ids, similarities) [query, beam], best first, from one layer; ids are -1 where fewer were found."""
    n, rows = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((n, len(vectors) + 1), bool)
    seen[:, -1] = True
    ids, similarity = np.full((n, beam), -1), np.full((n, beam), -np.inf, np.float32)
    followed, fresh, active = np.ones((n, beam), bool), entries, np.arange(n)
    while len(active):
        fresh = np.sort(fresh, axis=1)
        fresh[:, 1:][fresh[:, 1:] == fresh[:, :-1]] = -1
        new = ~seen[active[:, None], fresh]
        seen[active[:, None], fresh] = True
        closeness = np.where(new, np.einsum("nkd,nd->nk", vectors[fresh], queries[active]), -np.inf).astype(np.float32)
        all_ids = np.concatenate((ids[active], np.where(new, fresh, -1)), axis=1)
        all_closeness = np.concatenate((similarity[active], closeness), axis=1)
        order = np.argsort(-all_closeness, axis=1, kind="stable")[:, :beam]
        ids[active], similarity[active] = np.take_along_axis(all_ids, order, 1), np.take_along_axis(all_closeness, order, 1)
        followed[active] = np.take_along_axis(np.concatenate((followed[active], ~new), axis=1), order, 1)
        active = active[~followed[active].all(axis=1)]
        if len(active):
            nearest = np.argsort(followed[active], axis=1, kind="stable")[:, :STEP]
            sources = np.where(np.take_along_axis(followed[active], nearest, 1), -1, np.take_along_axis(ids[active], nearest, 1))
            followed[active[:, None], nearest] = True
            fresh = np.where(sources[:, :, None] >= 0, links[sources], -1).reshape(len(active), -1)
    return ids, similarity


class SmallWorldGraph:
    """``vectors`` [n, dimension] of length 1 and, from the top down, each layer's members and links."""

    def __init__(self, vectors: np.ndarray, seed: int = 0):
        self.vectors = vectors.astype(np.float32)
        heights = np.floor(-np.log(1 - np.random.default_rng(seed).random(len(vectors))) / np.log(LINKS)).astype(int)
        self.layers: list[tuple[np.ndarray, np.ndarray]] = []
        for height in range(heights.max(initial=0), -1, -1):
            members = np.flatnonzero(heights >= height)
            self.layers.append((members, self._linked(members)))

    def _entries(self, queries: np.ndarray, members: np.ndarray, depth: int) -> np.ndarray:
        """Start points in a layer, as places in ``members``, found in the layers above it."""
        found = np.zeros((len(queries), 1), int)
        for level in range(depth):
            upper, links = self.layers[level]
            found, _ = _search(self.vectors[upper], links, queries, found, 8)
            lower = members if level == depth - 1 else self.layers[level + 1][0]
            found = np.where(found >= 0, np.searchsorted(lower, upper[found]), -1)
        return found

    def _linked(self, members: np.ndarray) -> np.ndarray:
        """Insert a layer's members batch by batch; a batch also sees its own vectors."""
        vectors, links = self.vectors[members], np.full((len(members), LINKS), -1)
        entries = self._entries(vectors, members, len(self.layers)) if self.layers else np.zeros((len(members), 1), int)
        order, done = np.random.default_rng(1).permutation(len(members)), 0
        present = np.zeros(len(members) + 1, bool)
        while done < len(members):
            batch = order[done : done + min(BATCH, max(32, done))]
            inside = vectors[batch] @ vectors[batch].T
            np.fill_diagonal(inside, -np.inf)
            near = np.argsort(-inside, axis=1)[:, : min(BUILD_BEAM // 2, len(batch) - 1)]
            found, closeness = batch[near], np.take_along_axis(inside, near, 1)
            if done:
                start = np.where(present[entries[batch]], entries[batch], -1)
                start = np.concatenate((start, np.broadcast_to(order[: min(done, 4)], (len(batch), min(done, 4)))), axis=1)
                ids, similarity = _search(vectors, links, vectors[batch], start, BUILD_BEAM)
                found, closeness = np.concatenate((ids, found), axis=1), np.concatenate((similarity, closeness), axis=1)
            best = np.argsort(-closeness, axis=1)[:, :BUILD_BEAM]
            chosen = _diverse(vectors, np.take_along_axis(closeness, best, 1), np.take_along_axis(found, best, 1))
            links[batch, : chosen.shape[1]] = chosen
            self._link_back(vectors, links, batch, chosen)
            present[batch] = True
            done += len(batch)
        return links

    @staticmethod
    def _link_back(vectors: np.ndarray, links: np.ndarray, batch: np.ndarray, chosen: np.ndarray) -> None:
        """Offer each new vector to those that it links to, which keep a diverse choice."""
        source, target = np.repeat(batch, chosen.shape[1]), chosen.ravel()
        source, target = source[target >= 0], target[target >= 0]
        if not len(target):
            return
        order = np.lexsort((-np.einsum("nd,nd->n", vectors[source], vectors[target]), target))
        source, target = source[order], target[order]
        nodes, first, place = np.unique(target, return_index=True, return_inverse=True)
        rank = np.arange(len(target)) - first[place]
        offered = np.full((len(nodes), LINKS), -1)
        offered[place[rank < LINKS], rank[rank < LINKS]] = source[rank < LINKS]
        offered[(offered[:, :, None] == links[nodes][:, None, :]).any(axis=2)] = -1
        both = np.concatenate((links[nodes], offered), axis=1)
        for part in range(0, len(nodes), BATCH):
            own, ids = nodes[part : part + BATCH], both[part : part + BATCH]
            closeness = np.where(ids >= 0, np.einsum("nkd,nd->nk", vectors[ids], vectors[own]), -np.inf)
            best = np.argsort(-closeness, axis=1)
            links[own] = _diverse(vectors, np.take_along_axis(closeness, best, 1), np.take_along_axis(ids, best, 1))

    def within(self, queries: np.ndarray, least: float, beam: int = 32) -> tuple[np.ndarray, np.ndarray]:
        """(query, vector) places of pairs with a similarity of at least ``least``, as far as the beams reach.

        A query whose whole beam is that close is searched again with a beam four times as wide.
        """
        members, links = self.layers[-1]
        left, right, queries = [], [], queries.astype(np.float32)
        waiting = np.arange(len(queries))
        while len(waiting):
            again = []
            size = max(16, min(BATCH, (1 << 24) // (beam * 64)))
            for part in range(0, len(waiting), size):
                asked = waiting[part : part + size]
                ids, similarity = _search(self.vectors, links, queries[asked], self._entries(queries[asked], members, len(self.layers) - 1), beam)
                close = similarity >= least
                full = close.all(axis=1) & (beam < len(members))
                again.append(asked[full])
                close[full] = False
                row, column = np.nonzero(close)
                left.append(asked[row]), right.append(ids[row, column])
            waiting, beam = np.concatenate(again), beam * 4
        return np.concatenate([*left, np.empty(0, int)]), np.concatenate([*right, np.empty(0, int)])
