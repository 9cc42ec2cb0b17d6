"""Hierarchical navigable small-world graph over vectors held in memory, built and searched in batches.

Nodes are numbered by falling level, so each level holds the nodes up to some
number. A search finds good starting nodes on the sparse upper levels, then
widens a beam of the nearest nodes on the lowest one. All queries of a batch
take their steps together as array operations.
"""

from __future__ import annotations

import numpy as np

#: Nodes that the top level may hold; they are compared one by one.
TOP_NODES = 64


class SmallWorld:
    """Search structure over the rows of ``vectors``; distances are squared Euclidean ones."""

    def __init__(self, vectors: np.ndarray, neighbours: int = 16, beam: int = 48, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.order = rng.permutation(len(vectors))
        self.vectors = np.ascontiguousarray(vectors[self.order], dtype=np.float32)
        self.norms = np.einsum("ij,ij->i", self.vectors, self.vectors)
        self.neighbours, self.beam = neighbours, beam
        sizes = [len(vectors)]
        while sizes[-1] > TOP_NODES:
            sizes.append(max(TOP_NODES // 2, sizes[-1] // neighbours))
        self.links: list[np.ndarray] = []
        for size in reversed(sizes):
            self.links.append(self._level(size))

    @classmethod
    def restore(cls, vectors: np.ndarray, order: np.ndarray, links: list[np.ndarray]) -> SmallWorld:
        """The graph over ``vectors`` that was built earlier with this ``order`` and these ``links``."""
        graph = cls.__new__(cls)
        graph.order, graph.links = order, links
        graph.vectors = np.ascontiguousarray(vectors[order], dtype=np.float32)
        graph.norms = np.einsum("ij,ij->i", graph.vectors, graph.vectors)
        return graph

    def _level(self, size: int) -> np.ndarray:
        """Links of the first ``size`` nodes: those of the level above, and the others added in waves."""
        width = 2 * self.neighbours
        links = np.full((size, width), -1, dtype=np.int32)
        done = len(self.links[-1]) if self.links else min(size, TOP_NODES)
        if self.links:
            links[:done] = self.links[-1]
        elif done > 1:
            apart = self._between(self.vectors[:done], np.arange(done))
            np.fill_diagonal(apart, np.inf)
            near = np.argsort(apart, axis=1)[:, : min(width, done - 1)]
            links[:done, : near.shape[1]] = near
        while done < size:
            wave = np.arange(done, min(size, 2 * done, done + 1024))
            self._add(links, wave)
            done = int(wave[-1]) + 1
        return links

    def _between(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.maximum(0, np.einsum("ij,ij->i", queries, queries)[:, None] + self.norms[nodes] - 2 * queries @ self.vectors[nodes].T)

    def _add(self, links: np.ndarray, wave: np.ndarray) -> None:
        queries = self.vectors[wave]
        found, distance = self._search(queries, self.beam, [*self.links, links])
        inside = self._between(queries, wave)
        np.fill_diagonal(inside, np.inf)
        closest = np.argsort(inside, axis=1)[:, : self.neighbours]
        found = np.concatenate([found, wave[closest]], axis=1)
        distance = np.concatenate([distance, np.take_along_axis(inside, closest, axis=1)], axis=1)
        chosen, apart = self._diverse(found, distance, self.neighbours)
        links[wave, : self.neighbours] = chosen
        # The chosen nodes link back, each keeping its best links.
        row, column = np.nonzero(chosen >= 0)
        target, source, gap = chosen[row, column], wave[row], apart[row, column]
        sort = np.lexsort((gap, target))
        target, source, gap = target[sort], source[sort], gap[sort]
        nodes, first, count = np.unique(target, return_index=True, return_counts=True)
        rank = np.arange(len(target)) - np.repeat(first, count)
        place = np.repeat(np.arange(len(nodes)), count)
        width = links.shape[1]
        for start in range(0, len(nodes), 1024):
            part = nodes[start : start + 1024]
            fits = (place >= start) & (place < start + 1024) & (rank < width)
            new, new_gap = np.full((len(part), width), -1), np.full((len(part), width), np.inf, dtype=np.float32)
            new[place[fits] - start, rank[fits]], new_gap[place[fits] - start, rank[fits]] = source[fits], gap[fits]
            old = links[part]
            old_gap = np.where(old >= 0, self._to(self.vectors[part], old), np.inf)
            new_gap[(new[:, :, None] == old[:, None, :]).any(axis=2)] = np.inf
            links[part] = self._diverse(np.concatenate([old, new], axis=1), np.concatenate([old_gap, new_gap], axis=1), width)[0]

    def _to(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Distance of each query to each node of its own row."""
        dots = np.matmul(self.vectors[nodes], queries[:, :, None])[:, :, 0]
        return np.maximum(0, np.einsum("ij,ij->i", queries, queries)[:, None] + self.norms[nodes] - 2 * dots)

    def _diverse(self, nodes: np.ndarray, distance: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``keep`` of each row's nodes: first those not closer to a chosen one than to the row's own, then the nearest."""
        sort = np.argsort(distance, axis=1, kind="stable")[:, : 3 * keep]
        nodes, distance = np.take_along_axis(nodes, sort, axis=1), np.take_along_axis(distance, sort, axis=1)
        vectors, norms = self.vectors[nodes], self.norms[nodes]
        apart = norms[:, :, None] + norms[:, None, :] - 2 * np.matmul(vectors, vectors.transpose(0, 2, 1))
        chosen = np.zeros(nodes.shape, dtype=bool)
        for k in range(nodes.shape[1]):
            shadowed = (chosen[:, :k] & (apart[:, k, :k] < distance[:, k, None])).any(axis=1)
            chosen[:, k] = ~shadowed & np.isfinite(distance[:, k])
        best = np.argsort(np.where(np.isfinite(distance), ~chosen, 2), axis=1, kind="stable")[:, :keep]
        nodes, distance = np.take_along_axis(nodes, best, axis=1), np.take_along_axis(distance, best, axis=1)
        return np.where(np.isfinite(distance), nodes, -1), distance

    def _search(self, queries: np.ndarray, beam: int, levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        top = min(len(levels[0]), TOP_NODES)
        apart = self._between(queries, np.arange(top))
        start = np.argsort(apart, axis=1)[:, :4]
        for level in levels[1:-1]:
            start = self._walk(queries, start, 4, level)[0]
        return self._walk(queries, start, beam, levels[-1])

    def _walk(self, queries: np.ndarray, start: np.ndarray, beam: int, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest ``beam`` nodes of each query reached from ``start``; missing ones are -1 at infinite distance."""
        steps = min(4, beam)
        everyone = np.arange(len(queries))[:, None]
        met = np.full((len(queries), len(links)), -1, dtype=np.int32)
        ids = np.full((len(queries), beam), -1)
        gap = np.full((len(queries), beam), np.inf, dtype=np.float32)
        given = start[:, :beam]
        ids[:, : given.shape[1]], gap[:, : given.shape[1]] = given, np.where(given >= 0, self._to(queries, given), np.inf)
        met[np.nonzero(given >= 0)[0], given[given >= 0]] = 0
        open_ = np.isfinite(gap)
        own = np.einsum("ij,ij->i", queries, queries)
        while open_.any():
            waiting = np.where(open_, gap, np.inf)
            pick = np.argpartition(waiting, steps - 1, axis=1)[:, :steps]
            live = np.isfinite(np.take_along_axis(waiting, pick, axis=1))
            open_[everyone, pick] = False
            near = np.where(live[:, :, None], links[ids[everyone, pick]], -1).reshape(len(queries), -1)
            row, column = np.nonzero((near >= 0) & (met[everyone, near] < 0))
            met[row, near[row, column]] = column
            first = met[row, near[row, column]] == column
            row, column = row[first], column[first]
            nodes = near[row, column]
            new = np.full(near.shape, np.inf, dtype=np.float32)
            new[row, column] = np.maximum(0, own[row] + self.norms[nodes] - 2 * np.einsum("ij,ij->i", self.vectors[nodes], queries[row]))
            every = np.concatenate([gap, new], axis=1)
            best = np.argpartition(every, beam - 1, axis=1)[:, :beam]
            gap = np.take_along_axis(every, best, axis=1)
            ids = np.take_along_axis(np.concatenate([ids, near], axis=1), best, axis=1)
            open_ = np.take_along_axis(np.concatenate([open_, np.isfinite(new)], axis=1), best, axis=1) & np.isfinite(gap)
        best = np.argsort(gap, axis=1, kind="stable")
        gap = np.take_along_axis(gap, best, axis=1)
        return np.where(np.isfinite(gap), np.take_along_axis(ids, best, axis=1), -1), gap

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the given vectors nearest to each query, nearest first, and their distances; -1 where fewer were found."""
        if not len(self.vectors):
            return np.full((len(queries), 0), -1), np.zeros((len(queries), 0))
        found, distance = self._search(np.ascontiguousarray(queries, dtype=np.float32), min(beam, len(self.vectors)), self.links)
        return np.where(found >= 0, self.order[found], -1), distance
