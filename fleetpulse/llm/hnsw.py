"""Hierarchical navigable small-world graphs over the vectors of one shard, searched for many queries at once.

Every level links a random part of the nodes, each level about a sixteenth of the one below it. A search walks
from the top level down; on each level it keeps a beam of the nearest nodes seen and visits their neighbours
until all of the beam has been visited.

Vectors in tight groups link among themselves, and no way may lead to some groups. So a finished graph looks up each of
its nodes; those that it doesn't find become doors, as the nodes of the second level are. On the lowest level, a search
also starts from the doors nearest to the query.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

#: Links that a new node makes, links that a node can have, and nodes of one level for each of the next.
LINKS, MOST_LINKS, THINNING = 12, 24, 16
#: Beam while building; nodes inserted and queries answered at a time; beam members visited at a time.
BUILD_BEAM, BATCH, VISITS = 32, 512, 4


def _spread(near: np.ndarray, among: np.ndarray, keep: int) -> np.ndarray:
    """[row, candidate]: choose ``keep`` of each row's candidates, which are sorted by ``near`` (similarity to the
    row). Those that are nearer to a chosen one than to the row come last, so that links lead to all sides."""
    chosen = np.zeros(near.shape, bool)
    for c in range(near.shape[1]):
        beaten = (np.where(chosen, among[:, c], -np.inf) > near[:, c, None]).any(1)
        chosen[:, c] = np.isfinite(near[:, c]) & ~beaten
    order = np.argsort(np.where(chosen, 0, 1) + np.where(np.isfinite(near), 0, 2), axis=1, kind="stable")
    return order[:, :keep]


@dataclass
class Graph:
    """``vectors`` are unit rows in random order; the first ones are also on the upper levels."""

    vectors: np.ndarray
    levels: list[np.ndarray] = field(default_factory=list)  # from the lowest: [node, link], -1 for none
    doors: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    @classmethod
    def build(cls, vectors: np.ndarray) -> Graph:
        graph, sizes = cls(vectors), [len(vectors)]
        while sizes[-1] > 4 * THINNING:
            sizes.append(sizes[-1] // THINNING)
        graph.levels = [np.full((n, MOST_LINKS), -1, np.int32) for n in sizes]
        for level in reversed(range(len(sizes))):
            done = 0
            while done < sizes[level]:
                stop = min(sizes[level], done + min(BATCH, max(32, done)))
                graph._insert(level, done, stop)
                done = stop
        graph.doors = np.arange(sizes[1] if len(sizes) > 1 else 0)
        lost = []
        for start in range(0, len(vectors), BATCH):
            own = np.arange(start, min(start + BATCH, len(vectors)))
            found, _ = graph.search(vectors[own], BUILD_BEAM)
            lost.append(own[~(found == own[:, None]).any(1)])
        graph.doors = np.union1d(graph.doors, np.concatenate(lost)).astype(np.int64) if lost else graph.doors
        return graph

    def _insert(self, level: int, start: int, stop: int) -> None:
        new = np.arange(start, stop)
        own = self.vectors[new] @ self.vectors[new].T
        np.fill_diagonal(own, -np.inf)
        found, near = np.broadcast_to(new, own.shape), own
        if start:
            before, sims = self.search(self.vectors[new], BUILD_BEAM, level, start)
            found, near = np.hstack((before, found)), np.hstack((np.where(before < 0, -np.inf, sims), near))
        top = np.argsort(-near, axis=1, kind="stable")[:, :BUILD_BEAM]
        self._link(level, new, np.take_along_axis(found, top, 1), np.take_along_axis(near, top, 1), LINKS)
        links = self.levels[level][new]
        source, column = np.nonzero(links >= 0)
        if len(source):
            self._link_back(level, links[source, column], new[source])

    def _link(self, level: int, nodes: np.ndarray, found: np.ndarray, near: np.ndarray, keep: int) -> None:
        among = np.einsum("ncd,nkd->nck", v := self.vectors[found], v)
        order = _spread(near, among, keep)
        chosen = np.where(np.isfinite(np.take_along_axis(near, order, 1)), np.take_along_axis(found, order, 1), -1)
        self.levels[level][nodes] = -1
        self.levels[level][nodes, : chosen.shape[1]] = chosen

    def _link_back(self, level: int, targets: np.ndarray, sources: np.ndarray) -> None:
        """Link ``targets`` to ``sources``; a node with too many links keeps those that lead to all sides."""
        order = np.lexsort((-np.einsum("nd,nd->n", self.vectors[targets], self.vectors[sources]), targets))
        targets, sources = targets[order], sources[order]
        nodes, first, counts = np.unique(targets, return_index=True, return_counts=True)
        nth = np.arange(len(targets)) - np.repeat(first, counts)
        fits = nth < MOST_LINKS
        extra = np.full((len(nodes), min(MOST_LINKS, int(counts.max()))), -1, np.int32)
        extra[np.repeat(np.arange(len(nodes)), counts)[fits], nth[fits]] = sources[fits]
        old = self.levels[level][nodes]
        extra[(extra[:, :, None] == old[:, None]).any(2)] = -1
        for at in range(0, len(nodes), BATCH):
            found = np.hstack((old[at: at + BATCH], extra[at: at + BATCH]))
            near = np.einsum("nd,ncd->nc", self.vectors[nodes[at: at + BATCH]], self.vectors[found])
            near[found < 0] = -np.inf
            top = np.argsort(-near, axis=1, kind="stable")
            self._link(level, nodes[at: at + BATCH], np.take_along_axis(found, top, 1), np.take_along_axis(near, top, 1), MOST_LINKS)

    def search(self, queries: np.ndarray, beam: int, level: int = 0, among: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The nearest nodes to each query and their similarities, best first; -1 where there are fewer."""
        entry = np.zeros((len(queries), 1), np.int64)
        for upper in range(len(self.levels) - 1, level, -1):
            entry = self._walk(queries, entry, 2, upper, len(self.levels[upper]))[0][:, :1]
        if level == 0 and among is None and len(self.doors):
            near = queries @ self.vectors[self.doors].T
            count = min(len(self.doors), beam // 2)
            nearest = self.doors[np.argpartition(-near, count - 1, axis=1)[:, :count]]
            entry = np.hstack((entry, np.where(nearest == entry, -1, nearest)))
        among = among or len(self.levels[level])
        return self._walk(queries, np.where(entry < among, entry, 0), beam, level, among)

    def _walk(self, queries: np.ndarray, entry: np.ndarray, beam: int, level: int, among: int) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), among + 1), bool)  # the last column stands for "no node"
        seen[:, -1] = seen[rows, entry] = True
        nodes = np.full((len(queries), beam), -1, np.int64)
        near = np.full((len(queries), beam), -np.inf, np.float32)
        visited = np.ones((len(queries), beam), bool)
        nodes[:, : entry.shape[1]], visited[:, : entry.shape[1]] = entry, entry < 0
        near[:, : entry.shape[1]] = np.where(entry < 0, -np.inf, np.einsum("qd,qcd->qc", queries, self.vectors[entry]))
        live = np.arange(len(queries))
        while len(live):
            order = np.argsort(visited[live], axis=1, kind="stable")[:, : min(VISITS, beam)]  # best of the unvisited
            at = live[:, None]
            go = np.where(visited[at, order], -1, nodes[at, order])
            visited[at, order] = True
            next_ = np.where(go[..., None] >= 0, self.levels[level][go], -1).reshape(len(live), -1)
            next_[next_ >= among] = -1
            next_.sort(axis=1)
            next_[:, 1:][next_[:, 1:] == next_[:, :-1]] = -1
            next_[seen[at, next_]] = -1
            seen[at, next_] = True
            sims = np.einsum("qd,qcd->qc", queries[live], self.vectors[next_])
            sims[next_ < 0] = -np.inf
            all_near = np.hstack((near[live], sims))
            top = np.argsort(-all_near, axis=1, kind="stable")[:, :beam]
            near[live] = np.take_along_axis(all_near, top, 1)
            nodes[live] = np.take_along_axis(np.hstack((nodes[live], next_)), top, 1)
            visited[live] = np.take_along_axis(np.hstack((visited[live], next_ < 0)), top, 1)
            live = live[~visited[live].all(1)]
        return nodes, near
