"""A grid of terms by documents whose cells hold impacts, kept as a compressed quadtree.

Each tree node covers a square of the grid and knows the highest impact in it; squares without an
impact have no node.  Rows lie as far apart as the square allows, so the lower nodes cover one term
each and bound it tightly.  A search follows the rows of all its terms down at once: a range of
documents can score no more than the sum of its nodes' maxima, so the most promising range is always
opened next, and ranges that can't reach the best documents found stay closed.
"""

from __future__ import annotations

import numpy as np

_OPENED_AT_ONCE = 1 << 16  # nodes looked at in one step
_MOST_WAITING = 1 << 24  # nodes that wait; beyond this the smallest ranges are opened first


def _every_other_bit(values: np.ndarray, bits: int) -> np.ndarray:
    """Bit i of each value at bit 2i."""
    return sum(((values >> i) & 1) << 2 * i for i in range(bits))


class ImpactGrid:
    """Impacts of ``rows`` (terms) in ``columns`` (documents), both numbered from 0; a cell occurs once."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray, n_rows: int, n_columns: int):
        self.levels = max(n_rows - 1, n_columns - 1, 1).bit_length()
        self.gap = self.levels - (n_rows - 1).bit_length()
        cells = _every_other_bit(rows.astype(np.int64) << self.gap, self.levels) << 1 | _every_other_bit(columns.astype(np.int64), self.levels)
        order = np.argsort(cells)
        cells, highest = cells[order], impacts[order].astype(np.int64)
        # Node 0 stands for every empty square: its maximum is 0 and so are its children.
        maxima, children, first = [np.zeros(1, np.int64), highest], [np.zeros((1 + len(cells), 4), np.int32)], 1
        for _ in range(self.levels if len(cells) else 0):
            squares = cells >> 2
            opens = np.flatnonzero(np.concatenate([[True], squares[1:] != squares[:-1]]))
            child = np.zeros((len(opens), 4), np.int32)
            child[np.repeat(np.arange(len(opens)), np.diff([*opens, len(cells)])), cells & 3] = np.arange(first, first + len(cells))
            first += len(cells)
            cells, highest = squares[opens], np.maximum.reduceat(highest, opens)
            maxima.append(highest)
            children.append(child)
        self.maxima, self.children = np.concatenate(maxima), np.concatenate(children).ravel()
        self.root = len(self.maxima) - 1

    def best(self, rows: np.ndarray, weights: np.ndarray, limit: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Columns and scores (sums of weight times impact) of the ``limit`` best columns with a score of
        ``least`` or more, and of all that tie with the last of them."""
        found, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        nodes = np.full((1, len(rows)), self.root, np.int32)
        bound, level, column = self.maxima[nodes] @ weights, np.array([self.levels]), np.zeros(1, np.int64)
        at_once, places = max(1, _OPENED_AT_ONCE // max(1, len(rows))), rows.astype(np.int64) << self.gap
        while len(bound):
            hopeful = bound >= least
            if not hopeful.all():
                nodes, bound, level, column = nodes[hopeful], bound[hopeful], level[hopeful], column[hopeful]
            if not len(bound):
                break
            if len(bound) > at_once:
                by_size = nodes.size > _MOST_WAITING
                order = np.argpartition(level if by_size else -bound, at_once)
                now, later = order[:at_once], order[at_once:]
            else:
                now, later = np.arange(len(bound)), np.empty(0, np.int64)
            below = level[now] - 1
            quarter = nodes[now].astype(np.int64) * 4 + ((places >> below[:, None]) & 1) * 2
            opened = [self.children[quarter + half] for half in (0, 1)]
            new = np.concatenate(opened)
            new_bound, new_level = self.maxima[new] @ weights, np.tile(below, 2)
            new_column = np.concatenate([column[now], column[now] | np.left_shift(1, below)])
            done = (new_level == 0) & (new_bound >= least)
            if done.any():
                found, scores = np.concatenate([found, new_column[done]]), np.concatenate([scores, new_bound[done]])
                if len(scores) >= limit:
                    least = max(least, int(np.partition(scores, -limit)[-limit]))
                    found, scores = found[scores >= least], scores[scores >= least]
            open_still = (new_level > 0) & (new_bound >= least)
            nodes = np.concatenate([nodes[later], new[open_still]])
            bound = np.concatenate([bound[later], new_bound[open_still]])
            level = np.concatenate([level[later], new_level[open_still]])
            column = np.concatenate([column[later], new_column[open_still]])
        return found, scores
