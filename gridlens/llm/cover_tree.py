"""Exact top-k inner products with a cover tree over data and one over queries."""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np

LEAF = 256
#: Possible centres whose distances to all other points are taken at once.
CENTRES = 256


@dataclass
class Node:
    """A ball of points; a leaf has no children."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.norm = float(np.linalg.norm(self.centre))


def build(points: np.ndarray) -> Node:
    """Cover points with balls whose radius halves from level to level.

    Children's centres are points of their parent, further apart than the children's radius.
    Coordinates are whole numbers, so distances compare exactly.
    Equal points end in one leaf of radius 0, however many there are.  A node whose points all
    lie further apart than half its radius is a leaf too, since smaller balls would hold one each.
    """
    def node(rows: np.ndarray, centre: np.ndarray) -> Node:
        gaps = np.linalg.norm(points[rows] - centre, axis=1)
        return Node(centre, float(gaps.max(initial=0)), rows)

    root = node(np.arange(len(points)), points.mean(0) if len(points) else np.zeros(points.shape[1]))
    pending = [root]
    while pending:
        parent = pending.pop()
        if len(parent.rows) <= LEAF or parent.radius == 0:
            continue
        balls, alone = _cover(points, parent.rows, parent.radius / 2)
        parent.children = [node(rows, points[rows[0]]) for rows in balls]
        pending += parent.children
        if len(alone) and balls:
            parent.children.append(node(alone, points[alone].mean(0)))
    return root


def _cover(points: np.ndarray, rows: np.ndarray, radius: float) -> tuple[list[np.ndarray], np.ndarray]:
    """Balls of several points each, their centres first, and the points that are alone in theirs.

    The first point that no ball holds yet becomes the next centre.  Points alone in a ball
    stay alone in smaller ones, so they make one leaf instead of a node each.
    """
    balls, alone = [], []
    squares = np.einsum("ij,ij->i", points[rows], points[rows])
    while len(rows):
        gaps = squares[:CENTRES, None] + squares - 2 * (points[rows[:CENTRES]] @ points[rows].T)
        near = gaps <= radius * radius
        free = np.ones(len(rows), bool)
        for i in range(len(near)):
            if free[i]:
                own = free & near[i]
                own[i] = False
                free[i] = False
                if own.any():
                    free &= ~own
                    balls.append(np.concatenate([rows[i:i + 1], rows[own]]))
                else:
                    alone.append(rows[i])
        rows, squares = rows[free], squares[free]
    return balls, np.array(alone, np.int64)


class TopK:
    """The best ``k`` rows for each query so far; ties go to the smaller id."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int):
        self.queries, self.query_ids, self.points, self.ids, self.k = queries, query_ids, points, ids, k
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        #: Pairs of query and point whose product was taken.
        self.compared = 0

    def search(self) -> None:
        """Visit pairs of nodes, the most promising first, and skip those that can't matter."""
        if not len(self.queries) or not len(self.points):
            return
        order = 0
        heap = [(-np.inf, order, build(self.queries), build(self.points))]
        while heap:
            bound, _, group, data = heapq.heappop(heap)
            # An equal score may still win by its id, so only lower bounds are skipped.
            if -bound < self.scores[group.rows, -1].min():
                continue
            if not group.children and not data.children:
                self._compare(group.rows, data.rows)
                continue
            split_data = data.children and (data.radius >= group.radius or not group.children)
            for pair in ([(group, d) for d in data.children] if split_data else
                         [(g, data) for g in group.children]):
                order += 1
                heapq.heappush(heap, (-self._bound(*pair), order, *pair))

    @staticmethod
    def _bound(group: Node, data: Node) -> float:
        """No point of ``data`` scores higher with any query of ``group``."""
        reach = (float(group.centre @ data.centre) + group.radius * data.norm + data.radius * group.norm
                 + group.radius * data.radius)
        return reach + 1e-9 * (1 + group.norm + group.radius) * (1 + data.norm + data.radius)

    def _compare(self, rows: np.ndarray, data: np.ndarray) -> None:
        self.compared += len(rows) * len(data)
        for at in range(0, len(data), 4096):
            own = data[at:at + 4096]
            scores = self.queries[rows] @ self.points[own].T
            ids = self.ids[own]
            scores[self.query_ids[rows][:, None] == ids] = -np.inf
            worst = self.scores[rows, -1]
            for i in np.flatnonzero((scores >= worst[:, None]).any(1)):
                better = np.flatnonzero((scores[i] >= worst[i]) & (scores[i] > -np.inf))
                if not len(better):
                    continue
                all_scores = np.concatenate([self.scores[rows[i]], scores[i][better]])
                all_ids = np.concatenate([self.found[rows[i]], ids[better]])
                best = np.lexsort((all_ids, -all_scores))[:self.k]
                self.scores[rows[i]], self.found[rows[i]] = all_scores[best], all_ids[best]
