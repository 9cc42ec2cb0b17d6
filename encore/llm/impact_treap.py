"""Term-document grid as a compressed quadtree that keeps the greatest impact of each cell."""

from __future__ import annotations

import numpy as np

#: Set bits of each 4-bit mask.
SET_BITS = np.array([m.bit_count() for m in range(16)])
#: Document ranges that are halved at a time.
HALVED = 512


class ImpactTreap:
    """Impacts of terms (rows) in documents (columns), searched from the whole grid down to single documents.

    A node is a square of the grid that holds an impact. It keeps the greatest
    impact inside it, a mask of its non-empty quarters, and the place of the
    first of them; quarters of one node stand side by side. All levels lie in
    the same arrays, the whole grid first.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray, ids: np.ndarray):
        self.height = max(1, int(max(rows.max(initial=0), len(ids) - 1)).bit_length())
        code = np.zeros(len(rows), dtype=np.int64)
        for bit in range(self.height):
            code |= (rows >> bit & 1) << 2 * bit + 1 | (columns >> bit & 1) << 2 * bit
        order = np.argsort(code)
        code, most = code[order], impacts[order].astype(np.int32)
        levels = [(most, np.zeros(len(code), np.uint8))]
        while len(levels) <= self.height:
            start = np.flatnonzero(np.r_[True, code[1:] >> 2 != code[:-1] >> 2])
            mask = np.bitwise_or.reduceat(np.left_shift(1, code & 3), start).astype(np.uint8)
            code, most = code[start] >> 2, np.maximum.reduceat(most, start)
            levels.append((most, mask))
        most, mask = (np.concatenate(x) for x in zip(*levels[::-1]))
        self.most = np.r_[most, 0].astype(np.int64)  # the last entry stands for every empty square
        self.mask = np.r_[mask, 0].astype(np.int64)
        self.first = 1 + np.cumsum(SET_BITS[self.mask]) - SET_BITS[self.mask]
        # Smallest id of every document range: range r is halved into 2r and 2r + 1, range 1 holds all.
        self.ids, width = ids, 1 << self.height
        self.least = np.full(2 * width, np.iinfo(np.int64).max)
        self.least[width : width + len(ids)] = ids
        for level in range(self.height - 1, -1, -1):
            self.least[1 << level : 2 << level] = self.least[2 << level : 4 << level].reshape(-1, 2).min(axis=1)

    def best(self, rows: np.ndarray, weights: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Columns and scores of the ``count`` documents with the highest sum of weight times impact over ``rows``.

        Equal scores are ordered by id, scores of zero left out. The nodes of
        all rows go down together, over the same document range. The bound of a
        range is the score that its greatest impacts would give; the ranges
        with the highest bounds are halved first, and those that can't enter
        the best found so far are dropped.
        """
        empty, width = len(self.most) - 1, 1 << self.height
        ranges, nodes = np.ones(1, np.int64), np.zeros((1, len(rows)), np.int64)
        bounds = self.most[nodes] @ weights
        column, score = np.zeros(0, np.int64), np.zeros(0, np.int64)
        level = np.zeros(1, np.int64)
        while len(ranges):
            taken = np.lexsort((self.least[ranges], -bounds))[:HALVED] if len(ranges) > HALVED else np.arange(len(ranges))
            kept = np.ones(len(ranges), dtype=bool)
            kept[taken] = False
            quarter = 2 * (rows >> (self.height - 1 - level[taken])[:, None] & 1)
            above, halves = nodes[taken], []
            for half in (0, 1):
                present = self.mask[above] >> quarter + half & 1
                below = self.first[above] + SET_BITS[self.mask[above] & (1 << quarter + half) - 1]
                below = np.where(present, below, empty)
                halves.append((2 * ranges[taken] + half, level[taken] + 1, below, self.most[below] @ weights))
            ranges, level, nodes, bounds = (np.concatenate([old[kept], *new]) for old, new in zip((ranges, level, nodes, bounds), zip(*halves)))
            single = (level == self.height) & (bounds > 0)
            column, score = np.r_[column, ranges[single] - width], np.r_[score, bounds[single]]
            order = np.lexsort((self.ids[column], -score))[:count]
            column, score = column[order], score[order]
            open_ = (level < self.height) & (bounds > 0)
            if len(score) == count:
                open_ &= (bounds > score[-1]) | (bounds == score[-1]) & (self.least[ranges] < self.ids[column[-1]])
            ranges, level, nodes, bounds = ranges[open_], level[open_], nodes[open_], bounds[open_]
        return column, score
