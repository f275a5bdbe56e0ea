"""Hierarchical navigable small-world graphs over unit vectors, searched for many queries at once.

Vectors are inserted in a random order.  The first few form the top layer, which is compared
outright; the first ``MIDDLE`` have a graph of their own, which leads to good entry points; the
lowest layer holds all.  A vector very close to one already in the graph is folded into it, so
groups of near copies take one node each.  Searches keep to the nodes that lead to one another; the few
that may not be found that way are listed apart.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Links per node.
LINKS = 24
TOP, MIDDLE = 64, 1024
#: Entry points and beam when vectors are inserted.
ENTRIES, INSERT_WIDTH = 4, 24
#: Cosine from which a vector is folded into a node; any two vectors folded into one node then have a cosine over 0.9.
FOLD = 0.9753
#: Widest beam; beyond it, comparing outright costs less.
WIDEST = 256
_QUERIES = 1024


@dataclass
class Nodes:
    """The nodes of a graph without their links: what a shard brings along to ask another shard's graph."""

    vectors: np.ndarray
    leader: np.ndarray
    all_nodes: np.ndarray


class SmallWorld:
    """A graph over the rows of ``vectors``; ``leader`` names the node that stands for each row."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(np.float32)
        self.leader = np.arange(len(vectors))
        self.nodes = np.zeros(0, np.int64)
        # Links and their cosines, by row; -1 where a node has fewer.
        self.layers = [self._empty(min(MIDDLE, len(vectors))), self._empty(len(vectors))]
        start = 0
        while start < len(vectors):
            # Batches stay small beside what the graph holds already.
            stop = min(len(vectors), start + min(1024, max(TOP, len(self.nodes))))
            self._insert(np.arange(start, stop))
            start = stop
        self._part()

    def _part(self) -> None:
        """Split ``nodes`` into those that all lead to one another and, in ``apart``, the others.

        Links close in on groups of more than ``LINKS`` near vectors, and no beam leaves such a group.
        """
        links = self.layers[1][0]
        core = np.zeros(len(links), bool)
        for start in self.nodes[:: max(1, len(self.nodes) // 8)]:
            if not core[start]:
                found = self._around(links, start)
                core = found if found.sum() > core.sum() else core
        self.apart = self.nodes[~core[self.nodes]]
        self.all_nodes, self.nodes = self.nodes, self.nodes[core[self.nodes]]
        for ids, cosines in self.layers:
            away = (ids >= 0) & ~core[ids]
            ids[away], cosines[away] = -1, -2

    @staticmethod
    def _around(links: np.ndarray, start: int) -> np.ndarray:
        """Which rows ``start`` leads to that also lead back to it."""
        ends, places = np.nonzero(links >= 0)
        others = links[ends, places]
        both = np.ones(len(links), bool)
        for a, b in ((ends, others), (others, ends)):
            order = np.argsort(a, kind="stable")
            b, first = b[order], np.searchsorted(a[order], np.arange(len(links) + 1))
            seen, edge = np.zeros(len(links), bool), np.array([start])
            seen[start] = True
            while len(edge):
                sizes = first[edge + 1] - first[edge]
                at = np.repeat(first[edge] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                edge = np.unique(b[at])
                edge = edge[~seen[edge]]
                seen[edge] = True
            both &= seen
        return both

    def without_vectors(self) -> SmallWorld:
        """The finished graph alone, to be stored beside the vectors."""
        self.vectors = np.zeros((0, 0), np.float32)
        self.layers = [(links, None) for links, _ in self.layers]
        return self

    def with_vectors(self, vectors: np.ndarray) -> SmallWorld:
        self.vectors = vectors.astype(np.float32)
        return self

    @staticmethod
    def _empty(rows: int) -> tuple[np.ndarray, np.ndarray]:
        return np.full((rows, LINKS), -1, np.int32), np.full((rows, LINKS), -2, np.float32)

    def _insert(self, new: np.ndarray) -> None:
        ids, cosines = self.search(self.vectors[new], INSERT_WIDTH)
        among = self.vectors[new] @ self.vectors[new].T
        # Fold into an older node, or else into an earlier one of the batch that itself stays.
        folded = cosines[:, 0] >= FOLD
        self.leader[new[folded]] = ids[folded, 0]
        close = np.tril(among >= FOLD, -1)
        for i in np.flatnonzero(close.any(axis=1) & ~folded):
            stays = np.flatnonzero(close[i] & ~folded)
            if len(stays):
                folded[i] = True
                self.leader[new[i]] = new[stays[0]]
        keep = np.flatnonzero(~folded)
        among = among[np.ix_(keep, keep)]
        np.fill_diagonal(among, -2)
        width = min(LINKS, len(keep))
        near = np.argpartition(-among, width - 1, axis=1)[:, :width] if width else np.zeros((0, 0), np.int64)
        all_ids = np.concatenate([ids[keep], new[keep][near]], axis=1)
        all_cosines = np.concatenate([cosines[keep], np.take_along_axis(among, near, axis=1)], axis=1)
        self.nodes = np.concatenate([self.nodes, new[keep]])
        for size, layer in ((MIDDLE, self.layers[0]), (len(self.vectors), self.layers[1])):
            inside = new[keep] < size
            a = np.repeat(new[keep][inside], all_ids.shape[1])
            b, c = all_ids[inside].ravel(), all_cosines[inside].ravel()
            real = (b >= 0) & (b < size) & (c > -2)
            self._link(layer, a[real], b[real], c[real])

    @staticmethod
    def _link(layer: tuple[np.ndarray, np.ndarray], a: np.ndarray, b: np.ndarray, c: np.ndarray) -> None:
        """Link both ways; every node keeps its closest links."""
        links, cosines = layer
        ends, others, c = np.concatenate([a, b]), np.concatenate([b, a]), np.concatenate([c, c])
        touched = np.unique(ends)
        old = links[touched] >= 0
        ends = np.concatenate([ends, np.repeat(touched, old.sum(axis=1))])
        others, c = np.concatenate([others, links[touched][old]]), np.concatenate([c, cosines[touched][old]])
        _, once = np.unique(ends.astype(np.int64) << 32 | others, return_index=True)
        ends, others, c = ends[once], others[once], c[once]
        order = np.lexsort((-c, ends))
        ends, others, c = ends[order], others[order], c[order]
        place = np.arange(len(ends)) - np.searchsorted(ends, ends)
        fits = place < LINKS
        links[touched], cosines[touched] = -1, -2
        links[ends[fits], place[fits]], cosines[ends[fits], place[fits]] = others[fits], c[fits]

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Nodes close to each query and their cosines, best first; -1 and -2 where fewer are found."""
        found = [self._search(queries[i : i + _QUERIES], width) for i in range(0, len(queries), _QUERIES)]
        if not found:
            return np.full((0, width), -1), np.full((0, width), -2, np.float32)
        return tuple(np.concatenate(part) for part in zip(*found))

    def _search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        top = self.nodes[:TOP]
        ids = np.full((len(queries), width), -1, np.int64)
        cosines = np.full((len(queries), width), -2, np.float32)
        if not len(top):
            return ids, cosines
        direct = queries @ self.vectors[top].T
        # A graph no larger than its top layer is settled here.
        some = min(width, len(top), ENTRIES if len(self.nodes) > len(top) else width)
        best = np.argsort(-direct, axis=1)[:, :some]
        ids[:, :some], cosines[:, :some] = top[best], np.take_along_axis(direct, best, axis=1)
        if len(self.nodes) <= len(top):
            return ids, cosines
        # Where most of the first rows are copies, the top layer may reach beyond the middle one.
        if top[-1] < len(self.layers[0][0]):
            middle, middle_cosines = self._beam(queries, self.layers[0][0], ids[:, :some], cosines[:, :some], some)
            ids[:, :some], cosines[:, :some] = middle, middle_cosines
        return self._beam(queries, self.layers[1][0], ids, cosines, width)

    def _beam(self, queries, links, ids, cosines, width) -> tuple[np.ndarray, np.ndarray]:
        """Follow links from the best node not yet opened until none in the beam is left."""
        ids, cosines = ids.copy(), cosines.copy()
        opened = ids < 0
        seen = np.zeros((len(queries), len(links) + 1), bool)
        seen[np.arange(len(queries))[:, None], ids] = True
        seen[:, -1] = True
        active = np.arange(len(queries))
        while len(active):
            rank = np.where(opened[active], -3, cosines[active])
            best = rank.argmax(axis=1)
            going = rank[np.arange(len(active)), best] > -3
            active, best = active[going], best[going]
            if not len(active):
                break
            opened[active, best] = True
            near = links[ids[active, best]].astype(np.int64)
            fresh = ~seen[active[:, None], near]
            seen[active[:, None], near] = True
            scores = np.matmul(self.vectors[near], queries[active][:, :, None])[:, :, 0]
            scores[~fresh] = -2
            near[~fresh] = -1
            all_ids = np.concatenate([ids[active], near], axis=1)
            all_cosines = np.concatenate([cosines[active], scores], axis=1)
            all_opened = np.concatenate([opened[active], ~fresh], axis=1)
            order = np.argsort(-all_cosines, axis=1)[:, :width]
            ids[active] = np.take_along_axis(all_ids, order, axis=1)
            cosines[active] = np.take_along_axis(all_cosines, order, axis=1)
            opened[active] = np.take_along_axis(all_opened, order, axis=1)
        return ids, cosines

    def audited_width(self, cosine: float, goal: float = 0.99, probes: int = 512) -> int:
        """The narrowest beam, doubled from 8, that finds nodes again from probes exactly ``cosine`` away.

        A beam as wide as there are nodes finds them all.  Over ``WIDEST`` if no beam up to it finds enough.
        """
        random = np.random.default_rng(3)
        sources = random.choice(self.nodes, min(probes, len(self.nodes)), replace=False)
        x = self.vectors[sources]
        aside = random.normal(size=x.shape).astype(np.float32)
        aside -= np.sum(aside * x, axis=1, keepdims=True) * x
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
        probe = cosine * x + np.float32(np.sqrt(1 - cosine**2)) * aside
        width = 8
        while width < len(self.nodes) and width <= WIDEST:
            ids, _ = self.search(probe, width)
            if (ids == sources[:, None]).any(axis=1).mean() >= goal:
                break
            width *= 2
        return width
