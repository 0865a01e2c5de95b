"""A hierarchical navigable small-world graph over unit vectors, in NumPy.

Vectors are linked to near but diverse others.  A search walks from link to link
towards its query and keeps the best vectors met in a beam.  Sparse upper layers
bring it close in few steps.  Many queries walk side by side, which turns the
single steps into array operations.
"""

from __future__ import annotations

import numpy as np

LINKS = 24
#: Beam while the graph is built, and in the upper layers.
BUILDING, DESCENDING = 48, 4
_TOP = 64
_THINNING = 12
#: Beam entries that every query follows in one step.
_STRIDE = 4


class ProximityGraph:
    """Vectors must come in random order: each layer is a beginning of the list."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        sizes = [len(vectors)]
        while sizes[-1] > _TOP:
            sizes.append(-(-sizes[-1] // _THINNING))
        #: Vectors before this one also lie in upper layers, where searches start.
        self.upper = sizes[1] if len(sizes) > 1 else 0
        self._layers: list[np.ndarray] = []
        for size in reversed(sizes):
            self._layers.append(self._linked(size))

    def _linked(self, size: int) -> np.ndarray:
        links = np.full((size, LINKS), -1, dtype=np.int32)
        done = 0
        while done < size:
            new = np.arange(done, min(size, done + max(_TOP, done // 4)))
            ids, near = self._best_among(new)
            if done:
                old, old_near = self._walk(links, self.vectors[new], self._entries(self.vectors[new]), BUILDING)
                ids, near = np.hstack([ids, old]), np.hstack([near, old_near])
            links[new] = self._diverse(ids, near)
            self._link_back(links, new)
            done = new[-1] + 1
        return links

    def _best_among(self, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest others of the same batch, which a walk cannot meet yet."""
        near = self.vectors[new] @ self.vectors[new].T
        np.fill_diagonal(near, -np.inf)
        ids = np.argsort(-near, axis=1)[:, :LINKS]
        near = np.take_along_axis(near, ids, 1)
        return np.where(near > -np.inf, new[ids], -1), near

    def _diverse(self, ids: np.ndarray, near: np.ndarray) -> np.ndarray:
        """Up to ``LINKS`` ids per row: first those nearer to the row than to any chosen one, then the nearest."""
        order = np.argsort(-near, axis=1)[:, :BUILDING]
        ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
        own = self.vectors[ids]
        between = own @ own.transpose(0, 2, 1)
        chosen = np.zeros(ids.shape, dtype=bool)
        for i in range(ids.shape[1]):
            blocked = (chosen & (between[:, i] >= near[:, i, None])).any(axis=1)
            chosen[:, i] = (ids[:, i] >= 0) & ~blocked & (chosen.sum(axis=1) < LINKS // 2)
        rank = np.argsort(np.where(ids < 0, 2, ~chosen), axis=1, kind="stable")[:, :LINKS]
        out = np.full((len(ids), LINKS), -1, dtype=np.int32)
        out[:, :rank.shape[1]] = np.take_along_axis(ids, rank, 1)
        return out

    def _link_back(self, links: np.ndarray, new: np.ndarray) -> None:
        source, target = np.repeat(new, LINKS), links[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        near = np.einsum("ij,ij->i", self.vectors[source], self.vectors[target])
        order = np.lexsort((-near, target))
        source, target, near = source[order], target[order], near[order]
        touched, first, count = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, count)
        few = place < LINKS
        ids = np.full((len(touched), 2 * LINKS), -1)
        ids[:, :LINKS] = links[touched]
        again = (source[:, None] == np.repeat(links[touched], count, axis=0)).any(axis=1)
        few &= ~again
        ids[np.repeat(np.arange(len(touched)), count)[few], LINKS + place[few]] = source[few]
        near = np.einsum("ij,ikj->ik", self.vectors[touched], self.vectors[ids])
        links[touched] = self._diverse(ids, np.where(ids < 0, -np.inf, near))

    def _entries(self, queries: np.ndarray) -> np.ndarray:
        entries = np.zeros((len(queries), 1), dtype=np.int64)
        for links in self._layers:
            entries = self._walk(links, queries, entries, DESCENDING)[0]
        return entries

    def _walk(self, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and similarities of the ``width`` best vectors met; -1 fills up."""
        ids = np.full((len(queries), width), -1, dtype=np.int64)
        near = np.full(ids.shape, -np.inf, dtype=np.float32)
        ids[:, :entries.shape[1]] = entries[:, :width]
        near[:, :entries.shape[1]] = np.einsum("ij,ikj->ik", queries, self.vectors[entries[:, :width]])
        near[ids < 0] = -np.inf
        followed = ids < 0
        going = np.arange(len(queries))
        while len(going):
            open_near = np.where(followed[going], -np.inf, near[going])
            step = np.argpartition(-open_near, min(_STRIDE, width) - 1, axis=1)[:, :_STRIDE]
            valid = np.take_along_axis(open_near, step, 1) > -np.inf
            active = valid.any(axis=1)
            going, step, valid = going[active], step[active], valid[active]
            if not len(going):
                break
            followed[going[:, None], step] = True
            met = np.where(valid[:, :, None], links[ids[going[:, None], step]], -1).reshape(len(going), -1)
            met.sort(axis=1)
            met[:, 1:][met[:, 1:] == met[:, :-1]] = -1
            met_near = np.einsum("ij,ikj->ik", queries[going], self.vectors[met])
            met_near[(met < 0) | (met_near <= near[going].min(axis=1)[:, None])] = -np.inf
            row, column = np.nonzero(met_near > -np.inf)
            known = (ids[going[row]] == met[row, column][:, None]).any(axis=1)
            met_near[row[known], column[known]] = -np.inf
            all_near = np.hstack([near[going], met_near])
            best = np.argpartition(-all_near, width - 1, axis=1)[:, :width]
            near[going] = np.take_along_axis(all_near, best, 1)
            ids[going] = np.take_along_axis(np.hstack([ids[going], met]), best, 1)
            followed[going] = np.take_along_axis(np.hstack([followed[going], np.zeros(met.shape, bool)]), best, 1) | (near[going] == -np.inf)
        return np.where(near > -np.inf, ids, -1), near

    def nearest(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and similarities of the ``width`` best vectors met for every query; -1 fills up."""
        return self._walk(self._layers[-1], queries, self._entries(queries), min(width, len(self.vectors)))

    def within(self, queries: np.ndarray, least: float, width: int) -> tuple[np.ndarray, np.ndarray]:
        """``query, vector`` index pairs found with at least this similarity.

        Starts with a beam of ``width`` and widens it for queries whose whole beam is that near.
        """
        todo, rows, found = np.arange(len(queries)), [], []
        while len(todo):
            width = min(width, len(self.vectors))
            ids, near = self._walk(self._layers[-1], queries[todo], self._entries(queries[todo]), width)
            full = (near >= least).all(axis=1) & (width < len(self.vectors))
            row, column = np.nonzero((near >= least) & ~full[:, None])
            rows.append(todo[row])
            found.append(ids[row, column])
            todo, width = todo[full], width * 4
        return np.concatenate(rows or [todo]), np.concatenate(found or [todo])
